"""Random small tables checked against plain-Python models of the rules."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from custodian.operators import content as C
from custodian.operators import retention as R
from custodian.schemas import TABLE_SCHEMAS

CUT = dt.datetime(2023, 6, 24)
dates = st.sampled_from([None, CUT - dt.timedelta(days=1), CUT, CUT + dt.timedelta(days=1)])
flags = st.sampled_from([None, True, False])

content_row = st.fixed_dictionaries({
    "kind": st.sampled_from(["Survey", "survey", "Invitation", "Report", "StyleTemplate", "styletemplate", "Folder"]),
    "name": st.sampled_from([None, "Default", " default", "DEFAULT", "x"]),
    "survey_ref": st.integers(0, 12),
    "report_type": st.sampled_from([None, "Dashboard", "dashboard", "Classic"]),
    "created_at": dates, "modified_at": dates, "last_sent": dates,
    "is_editable": flags, "in_use": flags, "deleted": flags,
})


def _content_df(spark, rows):
    schema = TABLE_SCHEMAS["content_items"]
    data = []
    for i, r in enumerate(rows):
        rec = dict(r, item_id=i, survey_id=None if r["survey_ref"] == 0 else r["survey_ref"] - 1)
        data.append(tuple(rec.get(f.name) for f in schema.fields))
    return spark.createDataFrame(data, schema), data


def _model_plan(data):
    f = TABLE_SCHEMAS["content_items"].names
    rows = [dict(zip(f, d)) for d in data]
    surveys = {r["item_id"] for r in rows if r["kind"].lower() == "survey"}
    plan = {}
    for r in rows:
        k = r["kind"].lower()
        if k == "invitation" and r["last_sent"] is not None and r["last_sent"] < CUT and r["survey_id"] in surveys:
            plan[r["item_id"]] = (1, r["survey_id"])
        elif k == "report" and (r["report_type"] or "").lower() == "dashboard" and r["modified_at"] is not None \
                and r["modified_at"] < CUT:
            plan[r["item_id"]] = (2, None)
        elif k == "survey" and r["created_at"] is not None and r["created_at"] < CUT:
            plan[r["item_id"]] = (3, r["item_id"])
        elif k == "styletemplate" and r["created_at"] is not None and r["created_at"] < CUT \
                and r["is_editable"] is True and r["in_use"] is False and (r["name"] is None or r["name"].lower() != "default"):
            plan[r["item_id"]] = (4, None)
    return plan


@settings(max_examples=25, deadline=None)
@given(st.lists(content_row, min_size=1, max_size=25))
def test_purge_plan_matches_model(spark, rows):
    df, data = _content_df(spark, rows)
    got = {r.item_id: (r.step, r.survey_id) for r in C.content_purge_plan(df, CUT).collect()}
    assert got == _model_plan(data)
    kept = {r.item_id: r.deleted for r in C.purge_content(df, CUT).collect()}
    plan = _model_plan(data)
    for i, d in enumerate(data):
        if i in plan and plan[i][0] != 3:
            assert i not in kept
        else:
            assert kept[i] == (True if i in plan else d[TABLE_SCHEMAS["content_items"].names.index("deleted")])


response_row = st.fixed_dictionaries({"response_id": st.integers(1, 8), "survey_id": st.integers(1, 3),
                                      "last_edit": dates, "deleted": flags})


@settings(max_examples=25, deadline=None)
@given(st.lists(response_row, min_size=1, max_size=30))
def test_stale_counts_match_model(spark, rows):
    # One row per response id, as copies of a response are identical.
    first = {}
    for r in rows:
        first.setdefault(r["response_id"], r)
    schema = TABLE_SCHEMAS["survey_responses"]
    df = spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in first.values()], schema)
    want = {}
    for r in first.values():
        if r["deleted"] is True:
            continue
        live, stale = want.get(r["survey_id"], (0, 0))
        is_stale = r["last_edit"] is not None and r["last_edit"] < CUT
        want[r["survey_id"]] = (live + 1, stale + is_stale)
    got = {r.survey_id: (r.n_live, r.n_stale) for r in R.stale_responses_by_survey(df, CUT).collect()}
    assert got == want
