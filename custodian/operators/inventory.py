"""Where the data of a person lies.

Every table is read once.  Each of its rows becomes the keys that it holds -
identities, and addresses in columns or within texts - and these are counted
by key and place before anything is joined.  So a person with very many rows
is one row for each place when the accounts look theirs up.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custodian.functions.emails import email_matches, may_hold_address
from custodian.functions.identity import identity_key
from custodian.operators.identity import email_key

IDENTITY, ADDRESS, TEXT = "identity", "address", "text"

# What the columns of each table hold.
PLACES: dict[str, dict[str, str]] = {
    "accounts": {"created_by": IDENTITY, "modified_by": IDENTITY},
    "identity_roles": {"unique_identifier": IDENTITY},
    "login_activity": {"unique_identifier": IDENTITY},
    "content_items": {"created_by": IDENTITY, "modified_by": IDENTITY},
    "survey_responses": {"unique_identifier": IDENTITY},
    "invitation_campaigns": {"created_by": IDENTITY},
    "invitation_recipients": {"email": ADDRESS},
    "address_opt_outs": {"email": ADDRESS},
    "survey_exports": {"content": TEXT},
    "response_answers": {"answer_text": TEXT},
}


def _keys(column: str, holds: str) -> Column:
    """The distinct keys in a value: ``identity:name`` or ``address:name@domain``."""
    if holds == IDENTITY:
        return F.array(F.concat(F.lit("identity:"), identity_key(column)))
    if holds == ADDRESS:
        return F.array(F.concat(F.lit("address:"), email_key(column)))
    found = F.array_distinct(F.transform(email_matches(column), lambda m: F.concat(F.lit("address:"), F.lower(m))))
    return F.when(may_hold_address(column), found)


def data_index(tables: dict[str, DataFrame], places: dict[str, dict[str, str]] | None = None) -> DataFrame:
    """``(key, place, n_rows)``: how many rows of each place hold a key."""
    parts = []
    for name, columns in (places or PLACES).items():
        held = F.array(*[F.struct(F.lit(f"{name}.{column}").alias("place"), _keys(column, holds).alias("keys"))
                         for column, holds in columns.items()])
        parts.append(tables[name].select(F.inline(held)).select("place", F.explode("keys").alias("key"))
                     .filter("key is not null").groupBy("key", "place").agg(F.count("*").alias("n_rows")))
    return reduce(DataFrame.unionByName, parts)


def personal_data_places(accounts: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """``(unique_identifier, place, n_rows)`` for each account and place with a row about it.

    Accounts that share an identity key or an address each get its rows.
    Addresses count only where the account has one.
    """
    own = accounts.select("unique_identifier", F.explode(F.array(
        F.concat(F.lit("identity:"), identity_key("unique_identifier")),
        F.concat(F.lit("address:"), email_key("email")))).alias("key")).filter("key is not null").distinct()
    return own.join(data_index(tables), "key").select("unique_identifier", "place", "n_rows")
