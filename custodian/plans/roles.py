"""Role jobs: the reassignment preview and its application, demotion of
inactive users, and groups built from role holders."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from custodian.functions.time import Instant
from custodian.operators import roles as RO
from custodian.operators.requests import group_membership
from custodian.plans.policy import ADMIN_ACTION_CUTOFF, GROUP_NAME, GROUP_ROLE, ROLE_LOGIN_CUTOFF
from custodian.schemas import KEEP
from custodian.sources import Tables, write_outbox, write_snapshot
from custodian.sources.runs import Run, completed_runs

log = logging.getLogger(__name__)


def _role_change(spark: SparkSession, tables_dir: str, cutoff: Instant, keep) -> RO.RoleChange:
    t = Tables(spark, tables_dir)
    return RO.RoleChange(spark, t.identity_roles, t.role_catalog, t.login_activity, t.accounts,
                         t.content_items, cutoff, keep)


# The id sets of the reassignment, as SQL shared by the SQL statements below.
ROLE_SETS_SQL = """
WITH ir AS (SELECT lower(rtrim(i.unique_identifier)) AS k, i.role_id, lower(c.role_name) AS name
            FROM identity_roles i LEFT JOIN role_catalog c USING (role_id)),
admins_before AS (SELECT DISTINCT k FROM ir WHERE k IS NOT NULL AND name IN
  ('system administrator', 'contact administrator', 'survey administrator', 'report administrator', 'survey editor')),
respondents_before AS (SELECT DISTINCT k FROM ir WHERE k IS NOT NULL AND name IN ('respondent', 'report viewer')
                       AND k NOT IN (SELECT k FROM admins_before)),
keep AS (SELECT 'admin' AS k),
actors AS (
  SELECT created_by AS actor FROM content_items
  UNION ALL SELECT modified_by FROM content_items WHERE lower(kind) NOT IN ('invitation', 'folder')
  UNION ALL SELECT created_by FROM accounts UNION ALL SELECT modified_by FROM accounts),
actor_keys AS (SELECT DISTINCT lower(rtrim(actor)) AS k FROM actors WHERE actor IS NOT NULL),
admins_after AS (SELECT DISTINCT lower(rtrim(unique_identifier)) AS k FROM login_activity
  WHERE last_login > TIMESTAMP '2024-05-23 00:00:00' AND unique_identifier IS NOT NULL
    AND lower(rtrim(unique_identifier)) IN (SELECT k FROM actor_keys)
    AND lower(rtrim(unique_identifier)) NOT IN (SELECT k FROM keep)),
respondents_after AS (SELECT DISTINCT lower(rtrim(unique_identifier)) AS k FROM accounts
  WHERE lower(rtrim(unique_identifier)) NOT IN (SELECT k FROM admins_after)
    AND lower(rtrim(unique_identifier)) NOT IN (SELECT k FROM keep)),
protected AS (SELECT k FROM keep UNION SELECT k FROM admins_before),
new_roles AS (
  SELECT DISTINCT k, role_id FROM ir WHERE k IN (SELECT k FROM protected) OR k IS NULL
  UNION SELECT a.k, c.role_id FROM admins_after a, role_catalog c
        WHERE lower(c.role_name) IN ('contact administrator', 'survey administrator', 'report administrator', 'survey editor')
  UNION SELECT r.k, c.role_id FROM respondents_after r, role_catalog c
        WHERE lower(c.role_name) IN ('respondent', 'report viewer'))
"""


def role_change_preview(spark: SparkSession, tables_dir: str, cutoff: Instant = ROLE_LOGIN_CUTOFF,
                        keep=KEEP) -> DataFrame:
    """The five id sets of the reassignment as ``(bucket, identity_key)``."""
    return _role_change(spark, tables_dir, cutoff, keep).preview()


ROLE_CHANGE_PREVIEW_SQL = ROLE_SETS_SQL + """
SELECT 'admins_before' AS bucket, k AS identity_key FROM admins_before
UNION ALL SELECT 'respondents_before', k FROM respondents_before
UNION ALL SELECT 'keep', k FROM keep
UNION ALL SELECT 'admins_after', k FROM admins_after
UNION ALL SELECT 'respondents_after', k FROM respondents_after
"""


def role_promotions(spark: SparkSession, tables_dir: str, cutoff: Instant = ROLE_LOGIN_CUTOFF,
                    keep=KEEP) -> DataFrame:
    """Target admins who hold no admin role today, with their last sign-in."""
    return _role_change(spark, tables_dir, cutoff, keep).promotions()


ROLE_PROMOTIONS_SQL = ROLE_SETS_SQL + """
SELECT a.k AS identity_key, (SELECT max(last_login) FROM login_activity l
                             WHERE lower(rtrim(l.unique_identifier)) = a.k) AS last_login
FROM admins_after a WHERE a.k NOT IN (SELECT k FROM admins_before)
"""


def inactive_admins_kept(spark: SparkSession, tables_dir: str, cutoff: Instant = ROLE_LOGIN_CUTOFF,
                         keep=KEEP) -> DataFrame:
    """Current admins previewed as respondents, who keep their admin roles."""
    return _role_change(spark, tables_dir, cutoff, keep).inactive_admins_kept()


INACTIVE_ADMINS_KEPT_SQL = ROLE_SETS_SQL + """
SELECT b.k AS identity_key,
       coalesce((SELECT list_sort(list(DISTINCT role_id)) FROM ir WHERE ir.k = b.k AND role_id BETWEEN 1 AND 5), [])
         AS admin_role_ids
FROM admins_before b WHERE b.k IN (SELECT k FROM respondents_after)
"""


def approve_all(*_facts) -> bool:
    return True


def _written_roles(roles: DataFrame, out: str) -> DataFrame:
    """Write ``(identity_key, role_id)`` as a role table that jobs can read; returns it as written."""
    key = "unique_identifier"
    path = write_snapshot(roles.withColumnRenamed("identity_key", key), f"{out}/identity_roles.parquet")
    return roles.sparkSession.read.parquet(path).withColumnRenamed(key, "identity_key")


def reassign_roles(spark: SparkSession, tables_dir: str, cutoff: Instant = ROLE_LOGIN_CUTOFF,
                   keep=KEEP, protect_admins: bool = True, out_dir: str | None = None,
                   approve: Callable[[dict[str, int]], bool] = approve_all) -> DataFrame:
    """Recompute role assignments and write the new role table.

    The preview is written first and its bucket sizes are shown to
    ``approve``; only then is the new table written.  The marker comes last,
    so a stopped run leaves an unmarked folder and can be rerun into a fresh
    one.  Without approval the preview is returned and nothing else written.
    """
    rc = _role_change(spark, tables_dir, cutoff, keep)
    run = Run(spark, out_dir, "reassign_roles")
    out = run.path
    write_snapshot(rc.status, f"{out}/status")
    status = spark.read.parquet(f"{out}/status")
    rc.status = status
    write_snapshot(rc.preview(), f"{out}/preview")
    preview = spark.read.parquet(f"{out}/preview")
    sizes = {r["bucket"]: r["n"] for r in preview.groupBy("bucket").agg(F.count("*").alias("n")).collect()}
    log.info("role change preview: %s", sizes)
    if not approve(sizes):
        return preview
    roles = _written_roles(rc.new_roles(protect_admins), out)
    run.complete(cutoff=cutoff, protect_admins=protect_admins)
    return roles


REASSIGN_ROLES_SQL = ROLE_SETS_SQL + "SELECT k AS identity_key, role_id FROM new_roles"


def role_rows_to_revoke(spark: SparkSession, tables_dir: str, cutoff: Instant = ROLE_LOGIN_CUTOFF,
                        keep=KEEP, protect_admins: bool = True) -> DataFrame:
    """Role assignments the reassignment would remove."""
    return _role_change(spark, tables_dir, cutoff, keep).rows_to_revoke(protect_admins)


ROLE_ROWS_TO_REVOKE_SQL = ROLE_SETS_SQL + """
SELECT DISTINCT ir.k AS identity_key, ir.role_id, c.role_name
FROM ir LEFT JOIN role_catalog c USING (role_id)
WHERE ir.k IS NOT NULL AND NOT EXISTS (SELECT 1 FROM new_roles n WHERE n.k = ir.k AND n.role_id = ir.role_id)
"""


def role_rows_to_grant(spark: SparkSession, tables_dir: str, cutoff: Instant = ROLE_LOGIN_CUTOFF,
                       keep=KEEP, protect_admins: bool = True) -> DataFrame:
    """Role assignments the reassignment would add."""
    return _role_change(spark, tables_dir, cutoff, keep).rows_to_grant(protect_admins)


ROLE_ROWS_TO_GRANT_SQL = ROLE_SETS_SQL + """
SELECT n.k AS identity_key, n.role_id, c.role_name
FROM new_roles n LEFT JOIN role_catalog c USING (role_id)
WHERE n.k IS NOT NULL AND NOT EXISTS (SELECT 1 FROM ir WHERE ir.k = n.k AND ir.role_id = n.role_id)
"""


def demotion_candidates(spark: SparkSession, tables_dir: str, cutoff: Instant = ADMIN_ACTION_CUTOFF,
                        keep=KEEP) -> DataFrame:
    """Contacts without a recent admin-like action, not kept, to be demoted."""
    t = Tables(spark, tables_dir)
    return RO.demotion_candidates(t.accounts, t.content_items, cutoff, RO.keep_keys(spark, keep))


DEMOTION_SQL = """
WITH recent_actions AS (
  SELECT created_by AS actor, created_at AS act_at FROM content_items
    WHERE lower(kind) IN ('survey', 'report', 'contactgroup', 'invitation', 'styletemplate')
  UNION ALL SELECT modified_by, modified_at FROM content_items WHERE lower(kind) IN ('survey', 'report', 'contactgroup')
  UNION ALL SELECT created_by, modified_at FROM content_items WHERE lower(kind) = 'styletemplate' AND modified_by IS NOT NULL
  UNION ALL SELECT created_by, created_at FROM accounts),
recent AS (SELECT DISTINCT lower(rtrim(actor)) AS k FROM recent_actions
           WHERE actor IS NOT NULL AND act_at > TIMESTAMP '2024-01-01 00:00:00'),
candidates AS (SELECT * FROM accounts WHERE length(unique_identifier) > 0
  AND lower(rtrim(unique_identifier)) NOT IN (SELECT k FROM recent)
  AND lower(rtrim(unique_identifier)) <> 'admin')
"""

DEMOTION_CANDIDATES_SQL = DEMOTION_SQL + """
SELECT unique_identifier, email, phone_sms, status, is_email_verified FROM candidates
"""


def demote_inactive(spark: SparkSession, tables_dir: str, cutoff: Instant = ADMIN_ACTION_CUTOFF,
                    keep=KEEP, new_roles=("Respondent",), out_dir: str | None = None,
                    approve: Callable[[int], bool] = approve_all) -> DataFrame:
    """Replace every demotion candidate's roles by ``new_roles``.

    Writes the candidates and asks ``approve`` with their number; after
    approval it writes one role-replacement request per candidate to the
    outbox and the new role table to a new path.  Without approval the
    candidates are returned and nothing else is written.
    """
    t = Tables(spark, tables_dir)
    run = Run(spark, out_dir, "demote_inactive")
    out = run.path
    write_snapshot(RO.demotion_candidates(t.accounts, t.content_items, cutoff, RO.keep_keys(spark, keep)),
                   f"{out}/candidates")
    candidates = spark.read.parquet(f"{out}/candidates")
    if not approve(candidates.count()):
        return candidates
    write_outbox(RO.role_replacement_requests(candidates, new_roles), f"{out}/outbox")
    roles = _written_roles(RO.replace_roles(t.identity_roles, candidates, t.role_catalog, new_roles), out)
    run.complete(cutoff=cutoff)
    return roles


DEMOTE_INACTIVE_SQL = DEMOTION_SQL + """
SELECT DISTINCT lower(rtrim(unique_identifier)) AS identity_key, role_id FROM identity_roles
WHERE unique_identifier IS NULL
   OR lower(rtrim(unique_identifier)) NOT IN (SELECT lower(rtrim(unique_identifier)) FROM candidates)
UNION
SELECT DISTINCT lower(rtrim(c.unique_identifier)), r.role_id FROM candidates c, role_catalog r
WHERE lower(r.role_name) = 'respondent'
"""


def add_request_key() -> Column:
    """The key of the request that adds ``member_key`` to ``group_name``; its reply carries the same."""
    return F.concat(F.lit("PUT /api/v1/contact-groups/"), F.col("group_name"), F.lit("/members/"), F.col("member_key"))


def finish_role_group(members: DataFrame, replies: DataFrame) -> DataFrame:
    """The final membership request of each group of ``members(group_name, member_key)``.

    It lists exactly the members whose own add request succeeded in
    ``replies``.  A group without any has no row and so is never emptied.
    """
    requested = members.groupBy("group_name").agg(F.count("*").alias("n_requested"))
    accepted = group_membership(members.withColumn("request_key", add_request_key()), replies)
    return requested.join(accepted, "group_name").select(
        "group_name", "n_requested", F.col("n_members").cast("long").alias("n_accepted"), F.lit("PUT").alias("method"),
        F.lit("/api/v1/contact-groups/{group_id}/members").alias("resource"), "body")


def create_role_group(spark: SparkSession, tables_dir: str, role_name: str = GROUP_ROLE,
                      group_name: str = GROUP_NAME, out_dir: str | None = None) -> DataFrame:
    """A contact group of every holder of ``role_name``, with its requests.

    The outbox holds the group creation (step ``create_group``), one
    add-member request per member (``add_member``), each with a
    ``request_key`` of its own, and the final membership request
    (``set_members``) of the members whose add succeeded in the reply log.
    While no add has succeeded there is no final request, so sending the
    outbox never empties the group; ``finish_role_group`` makes it from later
    replies.
    """
    t = Tables(spark, tables_dir)
    run = Run(spark, out_dir, "create_role_group")
    out = run.path
    write_snapshot(RO.role_group_members(t.identity_roles, t.role_catalog, role_name, group_name),
                   f"{out}/members")
    members = spark.read.parquet(f"{out}/members")
    group_body = F.to_json(F.struct(F.lit("").alias("description"), F.lit(group_name).alias("name")))
    create = spark.range(1).select(
        F.lit("create_group").alias("step"), F.lit("POST").alias("method"),
        F.lit("/api/v1/contact-groups").alias("resource"), group_body.alias("body"))
    resource = F.lit("/api/v1/contact-groups/{group_id}/members")
    adds = members.select(
        F.lit("add_member").alias("step"), F.lit("PUT").alias("method"), resource.alias("resource"),
        F.to_json(F.array("member_key")).alias("body"), add_request_key().alias("request_key"))
    final_req = finish_role_group(members, t.api_outcomes).select(
        F.lit("set_members").alias("step"), "method", "resource", "body")
    outbox = (create.unionByName(adds, allowMissingColumns=True)
              .unionByName(final_req, allowMissingColumns=True))
    write_outbox(outbox, f"{out}/outbox")
    run.complete(role=role_name, group=group_name)
    return members


CREATE_ROLE_GROUP_SQL = """
SELECT DISTINCT 'AllContactAdmins' AS group_name, lower(rtrim(unique_identifier)) AS member_key
FROM identity_roles WHERE unique_identifier IS NOT NULL
  AND role_id IN (SELECT role_id FROM role_catalog WHERE lower(role_name) = 'contact administrator')
"""


def role_history(spark: SparkSession, tables_dir: str, history: str) -> DataFrame:
    """Per past reassignment and person, the roles held before and after.

    ``history`` holds a folder for each run of ``reassign_roles``; runs that
    never completed are ignored, and the others are numbered from 1 in the
    order in which they completed.  The first one began with the role table
    of ``tables_dir``.
    """
    folders = [tables_dir, *completed_runs(spark, history)]
    return RO.role_history([Tables(spark, folder).identity_roles for folder in folders])
