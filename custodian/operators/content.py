"""Content purge: old invitations, dashboard reports, surveys and unused style
templates.

Each kind has its own date: invitations their last sending, reports their
last edit, surveys and style templates their creation.  Only invitations of
surveys that are in the content table are reached, as the purge walks the
survey list.  Surveys are soft-deleted; the other kinds are removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custodian.functions.identity import has_domain, identity_key
from custodian.functions.time import Instant, ts

STEPS = {1: "invitation", 2: "report", 3: "survey", 4: "style_template"}
MODES = {"invitation": "hard", "report": "hard", "survey": "soft", "style_template": "hard"}


def _true(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def _kind(name: str) -> Column:
    return F.lower(F.col("kind")) == name


def survey_ids(content: DataFrame) -> DataFrame:
    """Ids of the kind-Survey rows (the survey list)."""
    return content.filter(_kind("survey")).select(F.col("item_id").alias("_parent_id")).distinct()


def with_purge_step(content: DataFrame, cutoff: Instant) -> DataFrame:
    """``content`` plus ``purge_step`` (1-4, NULL when not planned) and ``purge_mode``.

    Only old invitations of some survey are joined, to know whether that
    survey is listed; every other row is decided by itself.
    """
    c = ts(cutoff)
    old_invitation = _true(_kind("invitation") & (F.col("last_sent") < c) & F.col("survey_id").isNotNull())
    parents = survey_ids(content).withColumn("_step", F.lit(1))
    invitations = content.filter(old_invitation).join(
        parents, F.col("survey_id") == F.col("_parent_id"), "left").drop("_parent_id")
    others = content.filter(~old_invitation).withColumn("_step", (
        F.when(_kind("report") & _true(F.lower("report_type") == "dashboard")
               & _true(F.col("modified_at") < c), 2)
        .when(_kind("survey") & _true(F.col("created_at") < c), 3)
        .when(_kind("styletemplate") & _true(F.col("created_at") < c) & _true(F.col("is_editable"))
              & _true(~F.col("in_use")) & ~_true(F.lower("name") == "default"), 4)
    ))
    mode = F.when(F.col("purge_step") == 3, F.lit("soft")).when(F.col("purge_step").isNotNull(), F.lit("hard"))
    return invitations.unionByName(others).withColumnRenamed("_step", "purge_step").withColumn("purge_mode", mode)


def _planned(content: DataFrame, cutoff: Instant, step: int) -> DataFrame:
    return with_purge_step(content, cutoff).filter(F.col("purge_step") == step).drop("purge_step", "purge_mode")


def stale_invitations(content: DataFrame, cutoff: Instant) -> DataFrame:
    """Invitations last sent before the cutoff whose survey is listed (never-sent ones stay)."""
    return _planned(content, cutoff, 1)


def stale_reports(content: DataFrame, cutoff: Instant) -> DataFrame:
    """Dashboard reports last edited before the cutoff."""
    return _planned(content, cutoff, 2)


def stale_surveys(content: DataFrame, cutoff: Instant) -> DataFrame:
    """Surveys created before the cutoff, however recently edited."""
    return _planned(content, cutoff, 3)


def stale_style_templates(content: DataFrame, cutoff: Instant) -> DataFrame:
    """Unused, editable style templates created before the cutoff and not named Default."""
    return _planned(content, cutoff, 4)


def _step_kind(step: Column) -> Column:
    expr = F.lit(None).cast("string")
    for number, name in sorted(STEPS.items(), reverse=True):
        expr = F.when(step == number, F.lit(name)).otherwise(expr)
    return expr


def content_purge_plan(content: DataFrame, cutoff: Instant) -> DataFrame:
    """``(step, kind, item_id, survey_id, mode)`` of every item the purge would remove or flag."""
    planned = with_purge_step(content, cutoff).filter(F.col("purge_step").isNotNull())
    return planned.select(
        F.col("purge_step").alias("step"),
        _step_kind(F.col("purge_step")).alias("kind"),
        "item_id",
        F.when(F.col("purge_step") == 1, F.col("survey_id"))
         .when(F.col("purge_step") == 3, F.col("item_id")).alias("survey_id"),
        F.col("purge_mode").alias("mode"),
    )


def purge_content(content: DataFrame, cutoff: Instant,
                  approved_kinds: tuple[str, ...] = tuple(STEPS.values())) -> DataFrame:
    """The content table after the purge of the approved kinds.

    Hard-deleted rows are dropped and planned surveys are flagged deleted; all
    other rows and values pass through unchanged.
    """
    approved = [n for n, k in STEPS.items() if k in set(approved_kinds)]
    df = with_purge_step(content, cutoff)
    planned = F.coalesce(F.col("purge_step").isin(approved), F.lit(False))
    out = df.filter(~(planned & (F.col("purge_mode") == "hard"))).withColumn(
        "deleted", F.when(planned & (F.col("purge_mode") == "soft"), F.lit(True)).otherwise(F.col("deleted")))
    return out.select(*content.columns)


def purge_requests(plan: DataFrame) -> DataFrame:
    """The REST request of each planned item: its key, method and resource."""
    resource = (
        F.when(F.col("step") == 1, F.format_string("/api/v1/surveys/%d/invitations/%d", "survey_id", "item_id"))
        .when(F.col("step") == 2, F.format_string("/api/v1/reports/%d", "item_id"))
        .when(F.col("step") == 3, F.format_string("/api/v1/surveys/%d", "item_id"))
        .when(F.col("step") == 4, F.format_string("/api/v1/style-templates/%d", "item_id")))
    return plan.select(
        "step", "item_id", F.lit("DELETE").alias("method"), resource.alias("resource"),
        F.lit(None).cast("string").alias("body"),
    ).withColumn("request_key", F.concat_ws(" ", "method", "resource"))


def orphan_invitations(content: DataFrame) -> DataFrame:
    """Invitations whose survey is missing from the content table (or NULL)."""
    inv = content.filter(_kind("invitation"))
    parents = survey_ids(content)
    return inv.join(parents, inv["survey_id"] == parents["_parent_id"], "left_anti").select(
        "item_id", "survey_id", "created_by", "last_sent")


def purge_plan_by_owner(content: DataFrame, cutoff: Instant) -> DataFrame:
    """Per creator and step, the number of planned items; NULL creators form one group."""
    planned = with_purge_step(content, cutoff).filter(F.col("purge_step").isNotNull())
    return planned.groupBy(identity_key("created_by").alias("owner_key"),
                           F.col("purge_step").alias("step")).agg(F.count("*").alias("n_items"))


def orphaned_content_owners(content: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per creator without an account and per kind: items and creation range."""
    owners = content.filter(F.col("created_by").isNotNull()).select(
        identity_key("created_by").alias("owner_key"), F.lower("kind").alias("kind"), "created_at")
    # Aggregate first: one creator may own a large share of all items.
    per_owner = owners.groupBy("owner_key", "kind").agg(
        F.count("*").alias("n_items"), F.min("created_at").alias("first_created"),
        F.max("created_at").alias("last_created"))
    keys = accounts.select(identity_key("unique_identifier").alias("owner_key")).distinct()
    return per_owner.join(keys, "owner_key", "left_anti")


def content_handover(content: DataFrame, accounts: DataFrame, dormant: DataFrame) -> DataFrame:
    """``(owner_key, kind, successor_key, reason, n_items)``: who could take over what departing accounts created.

    Accounts in ``dormant(unique_identifier)`` are removed, others with a
    domain in their name are migrated.  An invitation would go to the owner
    of its survey, any other item to its last editor - if that is another
    account that stays active and owns a survey; if not, the successor is
    NULL.  Items are counted by owner and candidate before anybody is looked
    up, so an owner of very many items makes few rows.
    """
    account = identity_key("unique_identifier").alias("key")
    leaving = dormant.select(account).distinct().withColumn("dormant", F.lit(True))
    known = (accounts.select(account, has_domain("unique_identifier").alias("domain")).groupBy("key")
             .agg(F.max("domain").alias("domain")).join(leaving, "key", "left"))
    departing = known.select(F.col("key").alias("owner_key"), F.when(F.col("dormant"), "remove").when(
        F.col("domain"), "migrate").alias("reason")).filter("reason is not null")
    surveys = content.filter(_kind("survey")).select(F.col("item_id").alias("_parent"), identity_key("created_by").alias("_parent_owner"))
    able = (known.filter("dormant is null").join(surveys.select(F.col("_parent_owner").alias("key")), "key", "left_semi")
            .select(F.col("key").alias("successor_key")))
    candidate = F.when(_kind("invitation"), F.col("_parent_owner")).otherwise(identity_key("modified_by"))
    items = (content.join(surveys, _kind("invitation") & (F.col("survey_id") == F.col("_parent")), "left")
             .groupBy(identity_key("created_by").alias("owner_key"), F.lower("kind").alias("kind"), candidate.alias("candidate"))
             .agg(F.count("*").alias("n")))
    return (items.join(departing, "owner_key")
            .join(able, (F.col("candidate") == F.col("successor_key")) & (F.col("candidate") != F.col("owner_key")), "left")
            .groupBy("owner_key", "kind", "successor_key", "reason").agg(F.sum("n").alias("n_items")))
