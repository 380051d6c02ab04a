"""Directory-identity migration and identity resolution.

Migration rewrites ``DOMAIN\\user`` to ``user`` in the migrated columns.  It
loses information - ``A\\bo`` and ``B\\bo`` merge and ``A\\`` becomes empty -
so ``identity_collisions`` previews the merges and ``identity_merge_groups``
links accounts of one person through shared user names or e-mail addresses.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custodian.functions.identity import has_domain, identity_key, person_key, strip_domain
from custodian.operators.components import connected_components


@dataclass(frozen=True)
class MigratedColumn:
    """A column to migrate; ``kinds`` limits content rows to those kinds (lower case)."""
    table: str
    column: str
    kinds: tuple[str, ...] | None = None


# The columns the migration rewrites in the governance tables.  Report and
# style-template creators, every editor column and the accounts table are
# deliberately left alone.
MIGRATED_COLUMNS = (
    MigratedColumn("identity_roles", "unique_identifier"),
    MigratedColumn("survey_responses", "unique_identifier"),
    MigratedColumn("content_items", "created_by", ("survey", "invitation", "contactgroup", "folder")),
)


def _applies(spec: MigratedColumn) -> Column:
    cond = has_domain(spec.column)
    if spec.kinds is not None:
        cond = cond & F.lower(F.col("kind")).isin(*spec.kinds)
    return F.coalesce(cond, F.lit(False))


def migrate_table(df: DataFrame, specs: tuple[MigratedColumn, ...]) -> DataFrame:
    """``df`` with each listed column stripped of its domain where it applies."""
    return df.withColumns({
        s.column: F.when(_applies(s), strip_domain(s.column)).otherwise(F.col(s.column)) for s in specs})


def rewritten_values(tables: dict[str, DataFrame],
                     columns: tuple[MigratedColumn, ...] = MIGRATED_COLUMNS) -> DataFrame:
    """``(table_name, column_name, old_value, new_value, n_rows)`` per rewritten value."""
    out = None
    for spec in columns:
        part = (tables[spec.table].filter(_applies(spec))
                .groupBy(F.col(spec.column).alias("old_value")).agg(F.count("*").alias("n_rows"))
                .select(F.lit(spec.table).alias("table_name"), F.lit(spec.column).alias("column_name"),
                        "old_value", strip_domain("old_value").alias("new_value"), "n_rows"))
        out = part if out is None else out.unionByName(part)
    return out


def converted_usernames(rewritten: DataFrame) -> DataFrame:
    """Distinct plain names produced by the migration, keyed without case and trailing blanks."""
    return rewritten.groupBy(identity_key("new_value").alias("username_key")).agg(
        F.min("new_value").alias("username"))


def identity_collisions(accounts: DataFrame) -> DataFrame:
    """Keys shared by two or more distinct accounts once domains and case are dropped."""
    ids = accounts.select("unique_identifier").distinct()
    return (ids.groupBy(person_key("unique_identifier").alias("merged_key"))
            .agg(F.count("*").alias("n_accounts"),
                 F.array_sort(F.collect_list("unique_identifier")).alias("identities"))
            .filter(F.col("n_accounts") >= 2))


def email_key(c: Column | str) -> Column:
    """Lower-cased trimmed address; NULL when empty or without '@'."""
    e = F.lower(F.trim(F.col(c) if isinstance(c, str) else c))
    return F.when(F.instr(e, "@") > 0, e)


def identity_merge_groups(accounts: DataFrame) -> DataFrame:
    """Connected components of accounts linked by user name or e-mail address.

    Accounts that share a key are linked to the least account with that key,
    so a key shared by very many accounts makes one link each, and chains of
    any length are followed.
    """
    ids = accounts.select("unique_identifier").distinct()
    keys = (accounts.select("unique_identifier",
                            F.array_compact(F.array(
                                F.concat(F.lit("u:"), person_key("unique_identifier")),
                                F.concat(F.lit("e:"), email_key("email")))).alias("_keys"))
            .select("unique_identifier", F.explode("_keys").alias("key"))
            .distinct())
    first = keys.groupBy("key").agg(F.min("unique_identifier").alias("v"))
    links = keys.join(first, "key").select(F.col("unique_identifier").alias("u"), "v")
    labels = (ids.join(connected_components(links), F.col("unique_identifier") == F.col("id"), "left")
              .select("unique_identifier", F.coalesce("component", "unique_identifier").alias("group_id")))
    sizes = labels.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return labels.join(sizes, "group_id").select("unique_identifier", "group_id", "group_size")


# Every column that holds an identity in the tables that a merge of accounts moves.
IDENTITY_COLUMNS = {
    "accounts": ("unique_identifier", "created_by", "modified_by"),
    "identity_roles": ("unique_identifier",),
    "login_activity": ("unique_identifier",),
    "survey_responses": ("unique_identifier",),
    "content_items": ("created_by", "modified_by"),
}


def moved_identities(tables: dict[str, DataFrame], groups: DataFrame) -> DataFrame:
    """``(value, survivor)``: every spelling found in the tables that has to become another one.

    ``groups(unique_identifier, group_id)`` names the survivor of each
    account.  Each table is first reduced to its distinct values, so an
    identity with very many rows counts once, and what is left are the few
    values that change.
    """
    survivors = groups.groupBy(identity_key("unique_identifier").alias("key")).agg(F.min("group_id").alias("survivor"))
    values = None
    for name, columns in IDENTITY_COLUMNS.items():
        found = tables[name].select(F.explode(F.array(*columns)).alias("value")).filter("value is not null").distinct()
        values = found if values is None else values.union(found)
    return (values.distinct().withColumn("key", identity_key("value")).join(survivors, "key")
            .filter("value <> survivor").select("value", "survivor"))


def move_identities(df: DataFrame, columns: tuple[str, ...], moves: DataFrame) -> DataFrame:
    """``df`` with the values of ``columns`` replaced as ``moves(value, survivor)`` says."""
    for i, column in enumerate(columns):
        own = moves.select(F.col("value").alias(f"_value{i}"), F.col("survivor").alias(f"_survivor{i}"))
        df = df.join(own, F.col(column) == F.col(f"_value{i}"), "left").withColumn(
            column, F.coalesce(f"_survivor{i}", column)).drop(f"_value{i}", f"_survivor{i}")
    return df


def merged_accounts(groups: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Per survivor what it holds in ``tables``, in which all identities have moved.

    Tables are reduced to a row for each identity before they are joined.
    """
    name = F.col("unique_identifier").alias("group_id")
    per_group = groups.groupBy("group_id").agg(F.count("*").alias("n_accounts"))
    roles = tables["identity_roles"].groupBy(name).agg(F.array_sort(F.collect_set("role_id")).alias("role_ids"))
    logins = tables["login_activity"].groupBy(name).agg(F.max("last_login").alias("last_login"))
    responses = (tables["survey_responses"].select(name, "response_id").distinct()
                 .groupBy("group_id").agg(F.count("response_id").alias("n_responses")))
    items = tables["content_items"].groupBy(F.col("created_by").alias("group_id")).agg(F.count("*").alias("n_items"))
    for held in (roles, logins, responses, items):
        per_group = per_group.join(held, "group_id", "left")
    return per_group.select(
        "group_id", "n_accounts", F.coalesce("role_ids", F.array().cast("array<int>")).alias("role_ids"), "last_login",
        F.coalesce("n_responses", F.lit(0)).alias("n_responses"), F.coalesce("n_items", F.lit(0)).alias("n_items"))


def converted_contacts(usernames: DataFrame, accounts: DataFrame) -> DataFrame:
    """Each of ``usernames(username_key, username)`` with the address and phone of its former accounts.

    Of several addresses or phones the least is taken; ``n_emails`` above 1
    calls for a review.
    """
    former = accounts.groupBy(person_key("unique_identifier").alias("username_key")).agg(
        F.min(email_key("email")).alias("email"), F.min("phone_sms").alias("phone_sms"),
        F.count("*").alias("n_accounts"), F.count_distinct(email_key("email")).alias("n_emails"))
    return usernames.join(former, "username_key", "left").select(
        "username_key", "username", "email", "phone_sms",
        F.coalesce("n_accounts", F.lit(0)).alias("n_accounts"), F.coalesce("n_emails", F.lit(0)).alias("n_emails"))
