"""Retention jobs against their reference SQL on the sf0.01 tables."""

import pytest

from custodian.plans import retention as R
from tests.conftest import data_root
from tests.oracle import assert_matches

CASES = [
    (R.stale_responses_by_survey, R.STALE_RESPONSES_BY_SURVEY_SQL, ()),
    (R.retention_summary, R.RETENTION_SUMMARY_SQL, ()),
    (R.answers_of_stale_responses, R.ANSWERS_OF_STALE_RESPONSES_SQL, ()),
    (R.answer_cascade_gaps, R.ANSWER_CASCADE_GAPS_SQL, ()),
    (R.responses_of_deleted_surveys, R.RESPONSES_OF_DELETED_SURVEYS_SQL, ()),
    (R.responses_by_respondent, R.RESPONSES_BY_RESPONDENT_SQL, ()),
    (R.expire_responses, R.EXPIRE_RESPONSES_SQL, ()),
    (R.response_retention_requests, R.RESPONSE_RETENTION_REQUESTS_SQL, ("body",)),
    (R.retention_forecast, R.RETENTION_FORECAST_SQL, ()),
    (R.stale_answer_volume, R.STALE_ANSWER_VOLUME_SQL, ()),
    (R.clean_up_deleted_responses, R.CLEAN_UP_DELETED_RESPONSES_SQL, ()),
]


@pytest.mark.parametrize("job,sql,json_cols", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, folder, job, sql, json_cols):
    tables = f"{data_root()}/{folder}"
    assert_matches(job(spark, tables), tables, sql, json_cols)
