"""Role jobs against their reference SQL on sf0.01."""

import pytest

from custodian.plans import roles as RL
from tests.conftest import data_root
from tests.oracle import assert_matches

CASES = [
    (RL.role_change_preview, RL.ROLE_CHANGE_PREVIEW_SQL),
    (RL.role_promotions, RL.ROLE_PROMOTIONS_SQL),
    (RL.inactive_admins_kept, RL.INACTIVE_ADMINS_KEPT_SQL),
    (RL.reassign_roles, RL.REASSIGN_ROLES_SQL),
    (RL.role_rows_to_revoke, RL.ROLE_ROWS_TO_REVOKE_SQL),
    (RL.role_rows_to_grant, RL.ROLE_ROWS_TO_GRANT_SQL),
    (RL.demotion_candidates, RL.DEMOTION_CANDIDATES_SQL),
    (RL.demote_inactive, RL.DEMOTE_INACTIVE_SQL),
    (RL.create_role_group, RL.CREATE_ROLE_GROUP_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, folder, job, sql):
    tables = f"{data_root()}/{folder}"
    assert_matches(job(spark, tables), tables, sql)
