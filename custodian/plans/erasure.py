"""The erasure job: remove the personal data of people who leave."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from custodian.functions.identity import identity_key
from custodian.operators import erasure as ER
from custodian.operators.inventory import ADDRESS, PLACES
from custodian.plans.access import DORMANT_ACCOUNTS_SQL, dormant_accounts
from custodian.schemas import KEEP
from custodian.sources import Tables, write_snapshot
from custodian.sources.runs import Run


def approve_erasure(n_accounts: int) -> bool:
    return True


def erase_accounts(spark: SparkSession, tables_dir: str, people: DataFrame | None = None,
                   approve: Callable[[int], bool] = approve_erasure, placeholder: str = "[email]",
                   out_dir: str | None = None) -> DataFrame:
    """Erase people in every table and keep their survey results as anonymous ones.

    ``people(unique_identifier)`` are by default the dormant accounts; those
    in ``KEEP`` are never erased.  The accounts are listed first and
    ``approve`` is told their number; without its consent the job stops with
    PermissionError and leaves only the list.  All changed tables are written
    to new paths and the marker last.  Opt-outs stay, so that nobody is
    invited again.  Returns a row for each erased account.
    """
    t = Tables(spark, tables_dir)
    run = Run(spark, out_dir, "erase_accounts")
    people = dormant_accounts(spark, tables_dir) if people is None else people
    write_snapshot(ER.erasable_keys(t.accounts, people.filter(~identity_key("unique_identifier").isin(*KEEP))),
                   f"{run.path}/erased_keys")
    own_keys = spark.read.parquet(f"{run.path}/erased_keys")
    n_accounts = own_keys.select("unique_identifier").distinct().count()
    if not approve(n_accounts):
        raise PermissionError(f"erasure of {n_accounts} accounts was not approved; they are listed in {run.path}/erased_keys")
    keys = own_keys.select("key").distinct()
    before = {name: getattr(t, name) for name in (*ER.REMOVED, *ER.CLEARED)}
    before["accounts"] = ER.without_rows_of(t.accounts, "unique_identifier", keys)
    for name, column in ER.REMOVED.items():
        write_snapshot(ER.without_rows_of(before[name], column, keys, PLACES[name][column]), f"{run.path}/{name}.parquet")
    for name, columns in ER.CLEARED.items():
        write_snapshot(ER.with_cleared_identities(before[name], columns, keys), f"{run.path}/{name}.parquet")
    masked = []
    for name, (id_column, text) in ER.MASKED.items():
        df, path = getattr(t, name), f"{run.path}/masked/{name}"
        write_snapshot(ER.addresses_in_texts(df, id_column, text, keys), path)
        masked.append(spark.read.parquet(path))
        write_snapshot(ER.with_masked_addresses(df, id_column, text, masked[-1], placeholder), f"{run.path}/{name}.parquet")
    write_snapshot(ER.erasure_report(own_keys, before, reduce(DataFrame.unionByName, masked)), f"{run.path}/report")
    run.complete(erased_accounts=n_accounts)
    return spark.read.parquet(f"{run.path}/report")


ERASE_ACCOUNTS_SQL = rf"""
WITH a AS (SELECT *, 'identity:' || lower(rtrim(unique_identifier)) AS k, '{ADDRESS}:' || lower(trim(email, ' ')) AS e FROM accounts),
erased AS (SELECT * FROM a WHERE k <> 'identity:admin' AND unique_identifier IN (SELECT unique_identifier FROM ({DORMANT_ACCOUNTS_SQL}))),
remaining AS (SELECT * FROM a WHERE unique_identifier NOT IN (SELECT unique_identifier FROM erased)),
own AS (SELECT unique_identifier, k AS key FROM erased
        UNION SELECT unique_identifier, e FROM erased
        WHERE strpos(e, '@') > 0 AND e NOT IN (SELECT e FROM remaining WHERE e IS NOT NULL)),
identities AS (
  SELECT 1 AS removed, unique_identifier AS value FROM identity_roles UNION ALL SELECT 1, unique_identifier FROM login_activity
  UNION ALL SELECT 0, unique_identifier FROM survey_responses UNION ALL SELECT 0, created_by FROM invitation_campaigns
  UNION ALL SELECT 0, created_by FROM content_items UNION ALL SELECT 0, modified_by FROM content_items
  UNION ALL SELECT 0, created_by FROM remaining UNION ALL SELECT 0, modified_by FROM remaining),
texts AS (SELECT content AS text FROM survey_exports UNION ALL SELECT answer_text FROM response_answers),
matches AS (SELECT unnest(regexp_extract_all(text, '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{{2,}}')) AS address
            FROM texts WHERE strpos(text, '@') > 0),
facts AS (
  SELECT 'identity:' || lower(rtrim(value)) AS key, removed, 1 - removed AS cleared, 0 AS masked FROM identities
  UNION ALL SELECT '{ADDRESS}:' || lower(trim(email, ' ')), 1, 0, 0 FROM invitation_recipients
  UNION ALL SELECT '{ADDRESS}:' || lower(address), 0, 0, 1 FROM matches)
SELECT unique_identifier, CAST(coalesce(sum(removed), 0) AS BIGINT) AS n_removed,
       CAST(coalesce(sum(cleared), 0) AS BIGINT) AS n_cleared, CAST(coalesce(sum(masked), 0) AS BIGINT) AS n_masked
FROM own LEFT JOIN facts USING (key) GROUP BY 1
"""
