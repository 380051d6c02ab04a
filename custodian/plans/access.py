"""Access-review jobs: admin activity, dormant accounts, role-table checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from custodian.functions.time import Instant
from custodian.operators import audit as A
from custodian.operators import roles as RO
from custodian.plans.policy import ACTIVE_LOGIN_CUTOFF, ADMIN_ACTION_CUTOFF
from custodian.sources import Tables, write_id_lists, write_snapshot
from custodian.sources.runs import Run

# Actions of the recent-activity audit (ten sources), as SQL.
RECENT_ACTIONS_SQL = """
recent_actions AS (
  SELECT created_by AS actor, created_at AS act_at FROM content_items WHERE lower(kind) IN ('survey', 'report', 'contactgroup', 'invitation', 'styletemplate')
  UNION ALL SELECT modified_by, modified_at FROM content_items WHERE lower(kind) IN ('survey', 'report', 'contactgroup')
  UNION ALL SELECT created_by, modified_at FROM content_items WHERE lower(kind) = 'styletemplate' AND modified_by IS NOT NULL
  UNION ALL SELECT created_by, created_at FROM accounts),
recent_actors AS (
  SELECT lower(rtrim(actor)) AS actor_key, min(actor) AS actor FROM recent_actions
  WHERE actor IS NOT NULL AND act_at > TIMESTAMP '2024-01-01 00:00:00' GROUP BY 1)
"""

# Actions of the role script (twelve sources, any date), as SQL.
ALL_ACTIONS_SQL = """
all_actions AS (
  SELECT lower(kind) || '.created' AS source, created_by AS actor, created_at AS act_at FROM content_items
  UNION ALL SELECT lower(kind) || '.modified', modified_by, modified_at FROM content_items
            WHERE lower(kind) NOT IN ('invitation', 'folder')
  UNION ALL SELECT 'account.created', created_by, created_at FROM accounts
  UNION ALL SELECT 'account.modified', modified_by, modified_at FROM accounts)
"""


def recent_admin_actors(spark: SparkSession, tables_dir: str, cutoff: Instant = ADMIN_ACTION_CUTOFF,
                        credit_style_editor: bool = False) -> DataFrame:
    """Users with an admin-like action after the cutoff (ten action sources)."""
    t = Tables(spark, tables_dir)
    return A.recent_admin_actors(t.content_items, t.accounts, cutoff, credit_style_editor)


RECENT_ADMIN_ACTORS_SQL = "WITH " + RECENT_ACTIONS_SQL + "SELECT actor_key, actor FROM recent_actors"


def all_time_admin_actors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users with any admin-like action at any time (twelve action sources)."""
    t = Tables(spark, tables_dir)
    return A.all_time_admin_actors(t.content_items, t.accounts)


ALL_TIME_ADMIN_ACTORS_SQL = "WITH " + ALL_ACTIONS_SQL + """
SELECT lower(rtrim(actor)) AS actor_key, min(actor) AS actor FROM all_actions WHERE actor IS NOT NULL GROUP BY 1
"""


def last_admin_action(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user, the number of admin-like actions and the latest one."""
    t = Tables(spark, tables_dir)
    return A.last_admin_action(t.content_items, t.accounts)


LAST_ADMIN_ACTION_SQL = "WITH " + ALL_ACTIONS_SQL + """
SELECT lower(rtrim(actor)) AS actor_key, count(*) AS n_actions, max(act_at) AS last_action_at
FROM all_actions WHERE actor IS NOT NULL GROUP BY 1
"""


def admin_actions_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly admin-like actions and distinct actors per action source."""
    t = Tables(spark, tables_dir)
    return A.admin_actions_by_month(t.content_items, t.accounts)


ADMIN_ACTIONS_BY_MONTH_SQL = "WITH " + ALL_ACTIONS_SQL + """
SELECT CAST(date_trunc('month', act_at) AS DATE) AS month, source, count(*) AS n_actions,
       count(DISTINCT lower(rtrim(actor))) AS n_actors
FROM all_actions WHERE actor IS NOT NULL AND act_at IS NOT NULL GROUP BY 1, 2
"""


def dormant_accounts(spark: SparkSession, tables_dir: str, cutoff: Instant = ADMIN_ACTION_CUTOFF) -> DataFrame:
    """Accounts with no sign-in and no admin-like action after the cutoff."""
    t = Tables(spark, tables_dir)
    facts = RO.identity_facts(t.identity_roles, t.login_activity, t.content_items, t.accounts, cutoff)
    return RO.dormant_accounts(t.accounts, facts)


DORMANT_ACCOUNTS_SQL = "WITH " + RECENT_ACTIONS_SQL + """,
lk AS (SELECT lower(rtrim(unique_identifier)) AS k, max(last_login) AS last_login,
              bool_or(coalesce(last_login > TIMESTAMP '2024-01-01 00:00:00', false)) AS recent
       FROM login_activity WHERE unique_identifier IS NOT NULL GROUP BY 1),
adm AS (SELECT DISTINCT lower(rtrim(unique_identifier)) AS k FROM identity_roles
        WHERE role_id BETWEEN 1 AND 5 AND unique_identifier IS NOT NULL)
SELECT a.unique_identifier, lk.last_login, (adm.k IS NOT NULL) AS holds_admin_role
FROM accounts a LEFT JOIN lk ON lk.k = lower(rtrim(a.unique_identifier))
LEFT JOIN adm ON adm.k = lower(rtrim(a.unique_identifier))
WHERE NOT coalesce(lk.recent, false)
  AND lower(rtrim(a.unique_identifier)) NOT IN (SELECT actor_key FROM recent_actors)
"""


def access_review(spark: SparkSession, tables_dir: str, cutoff: Instant = ADMIN_ACTION_CUTOFF) -> DataFrame:
    """One line per account: roles, admin status, last sign-in and last action."""
    t = Tables(spark, tables_dir)
    facts = RO.identity_facts(t.identity_roles, t.login_activity, t.content_items, t.accounts, cutoff)
    return RO.access_review(t.accounts, facts)


ACCESS_REVIEW_SQL = "WITH " + RECENT_ACTIONS_SQL + "," + ALL_ACTIONS_SQL + """,
la AS (SELECT lower(rtrim(actor)) AS k, max(act_at) AS last_action_at FROM all_actions WHERE actor IS NOT NULL GROUP BY 1),
rk AS (SELECT lower(rtrim(unique_identifier)) AS k, list_sort(list(DISTINCT role_id)) AS role_ids
       FROM identity_roles WHERE unique_identifier IS NOT NULL GROUP BY 1),
lk AS (SELECT lower(rtrim(unique_identifier)) AS k, max(last_login) AS last_login
       FROM login_activity WHERE unique_identifier IS NOT NULL GROUP BY 1)
SELECT a.unique_identifier, coalesce(rk.role_ids, []) AS role_ids,
       coalesce(list_has_any(rk.role_ids, [1, 2, 3, 4, 5]), false) AS is_admin,
       lk.last_login, la.last_action_at, (ra.actor_key IS NOT NULL) AS recent_actor
FROM accounts a
LEFT JOIN rk ON rk.k = lower(rtrim(a.unique_identifier))
LEFT JOIN lk ON lk.k = lower(rtrim(a.unique_identifier))
LEFT JOIN la ON la.k = lower(rtrim(a.unique_identifier))
LEFT JOIN recent_actors ra ON ra.actor_key = lower(rtrim(a.unique_identifier))
"""


def active_users_by_status(spark: SparkSession, tables_dir: str, cutoff: Instant = ACTIVE_LOGIN_CUTOFF,
                           out_dir: str | None = None) -> DataFrame:
    """Recent sign-in rows of contacts with their admin status; writes the admin
    and other id lists (one id per row) under a new run folder."""
    t = Tables(spark, tables_dir)
    run = Run(spark, out_dir, "active_users_by_status")
    out = run.path
    rows = RO.active_users_by_status(t.accounts, t.login_activity, cutoff)
    write_snapshot(rows, f"{out}/rows")
    written = spark.read.parquet(f"{out}/rows")
    write_id_lists(written, "unique_identifier", "is_admin", f"{out}/admins", f"{out}/others")
    run.complete(cutoff=cutoff)
    return written


ACTIVE_USERS_BY_STATUS_SQL = """
WITH a AS (SELECT unique_identifier,
                  CASE WHEN roles IS NULL THEN NULL
                       ELSE list_has_any(list_transform(list_filter(roles, lambda r: r IS NOT NULL), lambda r: lower(r)),
                            ['system administrator', 'contact administrator', 'survey administrator',
                             'report administrator', 'survey editor']) END AS is_admin
           FROM accounts)
SELECT a.unique_identifier, l.last_login, a.is_admin FROM a
JOIN login_activity l ON lower(rtrim(l.unique_identifier)) = lower(rtrim(a.unique_identifier))
WHERE a.is_admin IS NOT NULL AND l.last_login > TIMESTAMP '2023-12-16 00:00:00'
"""


def role_holder_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per catalogued role: distinct holders and those with an account."""
    t = Tables(spark, tables_dir)
    return RO.role_holder_counts(t.role_catalog, t.identity_roles, t.accounts)


ROLE_HOLDER_COUNTS_SQL = """
WITH h AS (SELECT DISTINCT lower(rtrim(unique_identifier)) AS k, role_id FROM identity_roles
           WHERE unique_identifier IS NOT NULL),
ak AS (SELECT DISTINCT lower(rtrim(unique_identifier)) AS k FROM accounts)
SELECT c.role_id, c.role_name, count(h.k) AS n_holders, count(ak.k) AS n_with_account
FROM role_catalog c LEFT JOIN h ON h.role_id = c.role_id LEFT JOIN ak ON ak.k = h.k
GROUP BY c.role_id, c.role_name
"""


def role_source_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts whose contact-side roles differ from the role table."""
    t = Tables(spark, tables_dir)
    return RO.role_source_drift(t.accounts, t.identity_roles, t.role_catalog)


ROLE_SOURCE_DRIFT_SQL = """
WITH ts AS (SELECT lower(rtrim(i.unique_identifier)) AS k, list(DISTINCT lower(c.role_name)) AS names
            FROM identity_roles i JOIN role_catalog c USING (role_id)
            WHERE i.unique_identifier IS NOT NULL GROUP BY 1),
a AS (SELECT unique_identifier,
             list_distinct(list_transform(list_filter(roles, lambda r: r IS NOT NULL), lambda r: lower(r))) AS contact,
             coalesce(ts.names, []) AS tbl
      FROM accounts LEFT JOIN ts ON ts.k = lower(rtrim(unique_identifier)) WHERE roles IS NOT NULL),
d AS (SELECT unique_identifier,
             list_sort(list_filter(contact, lambda x: NOT list_contains(tbl, x))) AS only_in_contact,
             list_sort(list_filter(tbl, lambda x: NOT list_contains(contact, x))) AS only_in_roles_table FROM a)
SELECT * FROM d WHERE len(only_in_contact) > 0 OR len(only_in_roles_table) > 0
"""


def orphan_role_assignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Role assignments with no identity, no account or no catalogued role."""
    t = Tables(spark, tables_dir)
    return RO.orphan_role_assignments(t.identity_roles, t.accounts, t.role_catalog)


ORPHAN_ROLE_ASSIGNMENTS_SQL = """
WITH p AS (SELECT unique_identifier, role_id, count(*) AS n_rows FROM identity_roles GROUP BY 1, 2),
q AS (SELECT unique_identifier, role_id, n_rows,
        CASE WHEN unique_identifier IS NULL THEN 'null_identity'
             WHEN lower(rtrim(unique_identifier)) NOT IN (SELECT lower(rtrim(unique_identifier)) FROM accounts)
               THEN 'unknown_identity'
             WHEN role_id NOT IN (SELECT role_id FROM role_catalog) THEN 'unknown_role' END AS problem FROM p)
SELECT unique_identifier, role_id, problem, n_rows FROM q WHERE problem IS NOT NULL
"""
