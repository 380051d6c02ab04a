"""Access-review and content jobs against their reference SQL on sf0.01."""

import pytest

from custodian.plans import access as AC
from custodian.plans import content as CO
from tests.conftest import data_root
from tests.oracle import assert_matches

CASES = [
    (AC.recent_admin_actors, AC.RECENT_ADMIN_ACTORS_SQL),
    (AC.all_time_admin_actors, AC.ALL_TIME_ADMIN_ACTORS_SQL),
    (AC.last_admin_action, AC.LAST_ADMIN_ACTION_SQL),
    (AC.admin_actions_by_month, AC.ADMIN_ACTIONS_BY_MONTH_SQL),
    (AC.dormant_accounts, AC.DORMANT_ACCOUNTS_SQL),
    (AC.access_review, AC.ACCESS_REVIEW_SQL),
    (AC.active_users_by_status, AC.ACTIVE_USERS_BY_STATUS_SQL),
    (AC.role_holder_counts, AC.ROLE_HOLDER_COUNTS_SQL),
    (AC.role_source_drift, AC.ROLE_SOURCE_DRIFT_SQL),
    (AC.orphan_role_assignments, AC.ORPHAN_ROLE_ASSIGNMENTS_SQL),
    (CO.content_purge_plan, CO.CONTENT_PURGE_PLAN_SQL),
    (CO.purge_content, CO.PURGE_CONTENT_SQL),
    (CO.orphan_invitations, CO.ORPHAN_INVITATIONS_SQL),
    (CO.purge_plan_by_owner, CO.PURGE_PLAN_BY_OWNER_SQL),
    (CO.orphaned_content_owners, CO.ORPHANED_CONTENT_OWNERS_SQL),
    (CO.reconcile_request_outcomes, CO.RECONCILE_REQUEST_OUTCOMES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, folder, job, sql):
    tables = f"{data_root()}/{folder}"
    assert_matches(job(spark, tables), tables, sql)
