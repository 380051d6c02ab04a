"""Erasing the personal data of people while their survey results stay.

Rows that exist only for a person are removed, identities in other rows
become NULL, and a person's address within a text gives way to a placeholder.
What is to be erased is a list of keys, ``identity:name`` and
``address:name@domain``, like those of the data inventory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custodian.functions.emails import SCAN_PATTERN, email_matches, may_hold_address
from custodian.functions.identity import identity_key
from custodian.operators.identity import email_key
from custodian.operators.inventory import ADDRESS, IDENTITY, PLACES, data_index

# Tables whose rows go, by the column that names the person.
REMOVED = {"identity_roles": "unique_identifier", "login_activity": "unique_identifier", "invitation_recipients": "email"}
# Tables whose rows stay, by the columns that are cleared.
CLEARED = {"accounts": ("created_by", "modified_by"), "content_items": ("created_by", "modified_by"),
           "survey_responses": ("unique_identifier",), "invitation_campaigns": ("created_by",)}
# Tables with texts, by the columns of the text's id and the text.
MASKED = {"survey_exports": ("survey_id", "content"), "response_answers": ("answer_id", "answer_text")}


def _key(column: str, holds: str) -> Column:
    return F.concat(F.lit(f"{holds}:"), identity_key(column) if holds == IDENTITY else email_key(column))


def erasable_keys(accounts: DataFrame, people: DataFrame) -> DataFrame:
    """``(unique_identifier, key)``: what identifies each account of ``people(unique_identifier)``.

    Accounts are theirs if the identities are equal.  An address that an
    account of someone else also has is left out.
    """
    theirs = people.select(identity_key("unique_identifier").alias("_person")).distinct()
    person = F.col("_person") == identity_key("unique_identifier")
    erased, others = accounts.join(theirs, person, "left_semi"), accounts.join(theirs, person, "left_anti")
    addresses = erased.select("unique_identifier", _key("email", ADDRESS).alias("key")).join(
        others.select(_key("email", ADDRESS).alias("key")), "key", "left_anti").select("unique_identifier", "key")
    return erased.select("unique_identifier", _key("unique_identifier", IDENTITY).alias("key")).unionByName(
        addresses).filter("key is not null").distinct()


def without_rows_of(df: DataFrame, column: str, keys: DataFrame, holds: str = IDENTITY) -> DataFrame:
    """``df`` without the rows whose ``column`` is among ``keys(key)``."""
    return df.join(keys.select("key"), F.col("key") == _key(column, holds), "left_anti")


def with_cleared_identities(df: DataFrame, columns: tuple[str, ...], keys: DataFrame) -> DataFrame:
    """``df`` with NULL for each identity in ``columns`` that is among the distinct ``keys(key)``."""
    for i, column in enumerate(columns):
        df = df.join(keys.select(F.col("key").alias(f"_key{i}")), F.col(f"_key{i}") == _key(column, IDENTITY), "left").withColumn(
            column, F.when(F.col(f"_key{i}").isNull(), F.col(column))).drop(f"_key{i}")
    return df


def addresses_in_texts(df: DataFrame, id_column: str, text: str, keys: DataFrame) -> DataFrame:
    """``(id, key, n)``: how often each text holds an address that is among the distinct ``keys(key)``."""
    found = df.filter(may_hold_address(text)).select(F.col(id_column).alias("id"), F.explode(email_matches(text)).alias("match"))
    return (found.groupBy("id", F.concat(F.lit(f"{ADDRESS}:"), F.lower("match")).alias("key"))
            .agg(F.count("*").alias("n")).join(keys, "key", "left_semi").select("id", "key", "n"))


def with_masked_addresses(df: DataFrame, id_column: str, text: str, found: DataFrame, placeholder: str) -> DataFrame:
    """``df`` with a placeholder for the addresses that ``addresses_in_texts`` found; other addresses stay.

    A text is cut at its addresses and joined again, so that each address is
    judged as a whole and never as a part of a longer one.
    """
    own = found.groupBy(F.col("id").alias("_id")).agg(F.collect_set("key").alias("_keys"))
    shown = F.transform(email_matches(text), lambda m: F.when(
        F.array_contains("_keys", F.concat(F.lit(f"{ADDRESS}:"), F.lower(m))), F.lit(placeholder)).otherwise(m))
    parts = F.zip_with(F.split(text, SCAN_PATTERN, -1), F.concat(shown, F.array(F.lit(""))), lambda part, m: F.concat(part, m))
    return df.join(own, F.col("_id") == F.col(id_column), "left").withColumn(
        text, F.when(F.col("_keys").isNull(), F.col(text)).otherwise(F.array_join(parts, ""))).drop("_id", "_keys")


def erasure_report(own_keys: DataFrame, tables: dict[str, DataFrame], found: DataFrame) -> DataFrame:
    """Per account of ``own_keys``: rows removed, values cleared and addresses masked.

    ``tables`` are those from before the erasure, but for ``accounts``, which
    holds the remaining ones; ``found`` lists the masked addresses.
    """
    places = {name: PLACES[name] for name in (*REMOVED, *CLEARED)}
    removed = F.split("place", r"\.")[0].isin(*REMOVED)
    index = data_index(tables, places).select(
        "key", F.when(removed, F.col("n_rows")).alias("removed"), F.when(~removed, F.col("n_rows")).alias("cleared"),
        F.lit(None).cast("long").alias("masked"))
    masks = found.groupBy("key").agg(F.sum("n").alias("masked"))
    facts = index.unionByName(masks, allowMissingColumns=True)
    return own_keys.join(facts, "key", "left").groupBy("unique_identifier").agg(*[
        F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(f"n_{c}") for c in ("removed", "cleared", "masked")])
