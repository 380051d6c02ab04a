"""Identity jobs: directory-name migration, its import list, and previews of
the accounts that would merge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custodian.operators import identity as ID
from custodian.operators.inventory import PLACES, personal_data_places
from custodian.sources import Tables, write_lines, write_snapshot
from custodian.sources.runs import Run


def _tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    t = Tables(spark, tables_dir)
    return {name: getattr(t, name) for name in {c.table for c in ID.MIGRATED_COLUMNS}}


def migrate_identities(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Strip domains from the migrated columns and report every rewritten value.

    The migrated tables, the report and the converted user names are written
    under one new version folder; the completion marker comes last.
    Migrating the output again changes nothing.
    """
    tables = _tables(spark, tables_dir)
    run = Run(spark, out_dir, "migrate_identities")
    out = run.path
    for name, df in tables.items():
        specs = tuple(c for c in ID.MIGRATED_COLUMNS if c.table == name)
        write_snapshot(ID.migrate_table(df, specs), f"{out}/{name}.parquet")
    write_snapshot(ID.rewritten_values(tables), f"{out}/rewritten_values")
    report = spark.read.parquet(f"{out}/rewritten_values")
    write_lines(ID.converted_usernames(report), "username", f"{out}/usernames")
    run.complete()
    return report


_REWRITES_SQL = """
WITH rw AS (
  SELECT 'identity_roles' AS table_name, 'unique_identifier' AS column_name, unique_identifier AS old_value
  FROM identity_roles WHERE strpos(unique_identifier, chr(92)) > 0
  UNION ALL SELECT 'survey_responses', 'unique_identifier', unique_identifier FROM survey_responses
  WHERE strpos(unique_identifier, chr(92)) > 0
  UNION ALL SELECT 'content_items', 'created_by', created_by FROM content_items
  WHERE strpos(created_by, chr(92)) > 0 AND lower(kind) IN ('survey', 'invitation', 'contactgroup', 'folder'))
"""

MIGRATE_IDENTITIES_SQL = _REWRITES_SQL + """
SELECT table_name, column_name, old_value, string_split(old_value, chr(92))[-1] AS new_value, count(*) AS n_rows
FROM rw GROUP BY 1, 2, 3
"""


def converted_usernames(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Distinct plain user names the migration produces; written one per line."""
    tables = _tables(spark, tables_dir)
    run = Run(spark, out_dir, "converted_usernames")
    out = run.path
    write_snapshot(ID.converted_usernames(ID.rewritten_values(tables)), f"{out}/usernames_table")
    names = spark.read.parquet(f"{out}/usernames_table")
    write_lines(names, "username", f"{out}/usernames")
    run.complete()
    return names


CONVERTED_USERNAMES_SQL = _REWRITES_SQL + """
SELECT lower(rtrim(string_split(old_value, chr(92))[-1])) AS username_key,
       min(string_split(old_value, chr(92))[-1]) AS username
FROM rw GROUP BY 1
"""


def identity_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts that become one user once domains and case are dropped."""
    return ID.identity_collisions(Tables(spark, tables_dir).accounts)


IDENTITY_COLLISIONS_SQL = """
WITH a AS (SELECT DISTINCT unique_identifier,
                  lower(rtrim(string_split(unique_identifier, chr(92))[-1])) AS merged_key FROM accounts)
SELECT merged_key, count(*) AS n_accounts, list_sort(list(unique_identifier)) AS identities
FROM a GROUP BY 1 HAVING count(*) >= 2
"""


def identity_merge_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts grouped per person through shared user names or addresses."""
    return ID.identity_merge_groups(Tables(spark, tables_dir).accounts)


def merge_accounts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the accounts of each person into one and move all that the others hold to it.

    The accounts of a group of ``identity_merge_groups`` become the one that
    names the group.  Writes the five tables with moved identities, each role
    once per survivor, and the removed accounts with their survivors.
    Returns a row for each survivor with what it holds afterwards.  Merging
    the output again moves nothing.
    """
    t = Tables(spark, tables_dir)
    tables = {name: getattr(t, name) for name in ID.IDENTITY_COLUMNS}
    run = Run(spark, out_dir, "merge_accounts")
    write_snapshot(ID.identity_merge_groups(tables["accounts"]), f"{run.path}/groups")
    groups = spark.read.parquet(f"{run.path}/groups")
    write_snapshot(ID.moved_identities(tables, groups), f"{run.path}/moves")
    moves = spark.read.parquet(f"{run.path}/moves")
    write_snapshot(groups.filter("unique_identifier <> group_id").select(
        "unique_identifier", F.col("group_id").alias("survivor")), f"{run.path}/removed_accounts")
    for name, columns in ID.IDENTITY_COLUMNS.items():
        df = tables[name]
        if name == "accounts":
            df = df.join(moves, F.col("unique_identifier") == F.col("value"), "left_anti")
        df = ID.move_identities(df, columns, moves)
        write_snapshot(df.distinct() if name == "identity_roles" else df, f"{run.path}/{name}.parquet")
    moved = Tables(spark, run.path)
    write_snapshot(ID.merged_accounts(groups, {name: getattr(moved, name) for name in tables}), f"{run.path}/report")
    run.complete()
    return spark.read.parquet(f"{run.path}/report")


def personal_data_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account, the places that hold its identity or address, and in how many rows."""
    t = Tables(spark, tables_dir)
    return personal_data_places(t.accounts, {name: getattr(t, name) for name in PLACES})


PERSONAL_DATA_INVENTORY_SQL = r"""
WITH identities AS (
  SELECT 'identity_roles.unique_identifier' AS place, unique_identifier AS value FROM identity_roles
  UNION ALL SELECT 'login_activity.unique_identifier', unique_identifier FROM login_activity
  UNION ALL SELECT 'survey_responses.unique_identifier', unique_identifier FROM survey_responses
  UNION ALL SELECT 'accounts.created_by', created_by FROM accounts
  UNION ALL SELECT 'accounts.modified_by', modified_by FROM accounts
  UNION ALL SELECT 'content_items.created_by', created_by FROM content_items
  UNION ALL SELECT 'content_items.modified_by', modified_by FROM content_items
  UNION ALL SELECT 'invitation_campaigns.created_by', created_by FROM invitation_campaigns),
texts AS (
  SELECT 'survey_exports.content' AS place, content AS text FROM survey_exports WHERE strpos(content, '@') > 0
  UNION ALL SELECT 'response_answers.answer_text', answer_text FROM response_answers WHERE strpos(answer_text, '@') > 0),
addresses AS (
  SELECT 'invitation_recipients.email' AS place, lower(trim(email)) AS value FROM invitation_recipients
  UNION ALL SELECT 'address_opt_outs.email', lower(trim(email)) FROM address_opt_outs
  UNION ALL SELECT place, unnest(list_distinct(list_transform(
    regexp_extract_all(text, '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}'), lambda x: lower(x)))) FROM texts)
SELECT a.unique_identifier, place, count(*) AS n_rows
FROM accounts a JOIN identities i ON lower(rtrim(a.unique_identifier)) = lower(rtrim(i.value)) GROUP BY 1, 2
UNION ALL
SELECT a.unique_identifier, place, count(*)
FROM accounts a JOIN addresses i ON strpos(a.email, '@') > 0 AND lower(trim(a.email)) = i.value GROUP BY 1, 2
"""


def import_converted_contacts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The contacts to import after identity migration, with the address and phone of their former accounts.

    Writes them as CSV, each file with a header line, and the user names
    without an address to a list of their own, to be looked up.
    """
    run = Run(spark, out_dir, "import_converted_contacts")
    names = ID.converted_usernames(ID.rewritten_values(_tables(spark, tables_dir)))
    write_snapshot(ID.converted_contacts(names, Tables(spark, tables_dir).accounts), f"{run.path}/contacts_table")
    contacts = spark.read.parquet(f"{run.path}/contacts_table")
    contacts.filter("email is not null").select("username", "email", "phone_sms").write.csv(
        f"{run.path}/contacts", header=True, escape='"')
    write_lines(contacts.filter("email is null"), "username", f"{run.path}/without_address")
    run.complete()
    return contacts


# Any of several spellings, addresses or phones may be taken; the job takes the least.
IMPORT_CONVERTED_CONTACTS_SQL = f"""
WITH u AS ({CONVERTED_USERNAMES_SQL}),
a AS (SELECT lower(rtrim(string_split(unique_identifier, chr(92))[-1])) AS username_key, phone_sms,
             CASE WHEN strpos(email, '@') > 0 THEN lower(trim(email)) END AS address FROM accounts)
SELECT username_key, username, min(address) AS email, min(phone_sms) AS phone_sms,
       count(a.username_key) AS n_accounts, count(DISTINCT address) AS n_emails
FROM u LEFT JOIN a USING (username_key) GROUP BY 1, 2
"""
