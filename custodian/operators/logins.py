"""Sign-in log analysis: token attribution, mismatches and the last-login table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custodian.functions.identity import identity_key, person_key
from custodian.functions.tokens import token_claim


def login_token_claims(logins: DataFrame, claim: str = "contactId") -> DataFrame:
    """Every sign-in row with ``contact_id`` read from its token (unverified)."""
    return logins.withColumn("contact_id", token_claim("token", claim))


def login_token_mismatches(logins: DataFrame) -> DataFrame:
    """Sign-ins whose token names another person than the recorded account.

    The claim passes through ``explode``, past which filters are not pushed:
    otherwise each token would be decoded for the filter and again for the result.
    """
    c = login_token_claims(logins).select(
        person_key("unique_identifier").alias("identity_key"), "last_login",
        F.explode(F.array(person_key("contact_id"))).alias("claim_key"))
    c = c.filter(F.col("identity_key") != F.col("claim_key"))
    return c.groupBy("identity_key", "claim_key").agg(
        F.count("*").alias("n_logins"), F.max("last_login").alias("last_login"))


def last_login_summary(logins: DataFrame) -> DataFrame:
    """One row per identity key: latest sign-in and number of distinct rows."""
    rows = logins.select("unique_identifier", "last_login", "token").distinct()
    return (rows.withColumn("identity_key", identity_key("unique_identifier"))
            .filter(F.col("identity_key").isNotNull())
            .groupBy("identity_key").agg(F.max("last_login").alias("last_login"),
                                         F.count("*").alias("n_logins")))
