"""Invitation campaigns: the four requests that create, fill, populate and
schedule an invitation, and the recipient checks around them.

The server assigns the invitation id, so requests are keyed by the caller's
``campaign_id`` and resources keep a literal ``{invitation_id}``.  Invalid
recipients only warn; scheduling goes ahead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custodian.functions.emails import EMAIL_PATTERN
from custodian.functions.identity import identity_key
from custodian.functions.time import Instant, iso_utc_millis, ts
from custodian.operators.identity import email_key

# Defaults of an invitation created without explicit settings.
INVITATION_DEFAULTS = {
    "invitation_type": "Email", "created_by": "", "status": "", "allow_opt_out": True,
    "allow_auto_login": True, "invitation_link_expiration_in_hours": 168,
    "company_profile_id": 1000,
}
JSON_KEEP_NULLS = {"ignoreNullFields": "false"}


def _invitations_path() -> F.Column:
    return F.format_string("/api/v1/surveys/%d/invitations", "survey_id")


def _request(step: int, method: str, resource, body) -> list:
    return [F.lit(step).alias("step"), F.lit(method).alias("method"),
            resource.alias("resource"), body.alias("body")]


def build_invitations(campaigns: DataFrame) -> DataFrame:
    """Step 1: ``POST .../invitations`` with the nine-field creation body."""
    d = INVITATION_DEFAULTS
    body = F.to_json(F.struct(
        F.col("name").alias("name"),
        *[F.coalesce(F.col(k), F.lit(v)).alias(k) for k, v in d.items()],
        F.col("message_source_invitation_id").alias("message_source_invitation_id"),
    ), JSON_KEEP_NULLS)
    return campaigns.select("campaign_id", *_request(1, "POST", _invitations_path(), body))


def attach_messages(campaigns: DataFrame) -> DataFrame:
    """Step 2: ``PUT .../{invitation_id}/message``; ``@@`` placeholders pass through."""
    body = F.to_json(F.struct("from_email", "from_name", "subject", "body",
                              F.lit("Email").alias("invitation_type")), JSON_KEEP_NULLS)
    resource = F.concat(_invitations_path(), F.lit("/{invitation_id}/message"))
    return campaigns.select("campaign_id", *_request(2, "PUT", resource, body))


def recipient_batches(recipients: DataFrame, max_batch: int | None = None) -> DataFrame:
    """Per campaign, ``[{value: email, type: Email}, ...]`` in position order,
    repeats and NULL addresses kept.  With ``max_batch`` a campaign's list is
    cut into batches (column ``batch``) so no body grows with the data."""
    r = recipients.select("campaign_id", "position", "email")
    keys = ["campaign_id"]
    if max_batch:
        r = r.withColumn("batch", F.floor(F.col("position") / F.lit(max_batch)).cast("long"))
        keys.append("batch")
    grouped = r.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct("position", "email"))).alias("_r"))
    items = F.transform("_r", lambda x: F.struct(x["email"].alias("value"), F.lit("Email").alias("type")))
    return grouped.select(*keys, F.to_json(items, JSON_KEEP_NULLS).alias("recipients_json"))


def add_recipients(campaigns: DataFrame, recipients: DataFrame) -> DataFrame:
    """Step 3: ``POST .../panels/batch?skip_invalid_results=false``; ``[]`` without recipients."""
    batches = recipient_batches(recipients)
    j = campaigns.select("campaign_id", "survey_id").join(batches, "campaign_id", "left")
    resource = F.concat(_invitations_path(), F.lit("/{invitation_id}/panels/batch?skip_invalid_results=false"))
    body = F.coalesce(F.col("recipients_json"), F.lit("[]"))
    return j.select("campaign_id", *_request(3, "POST", resource, body))


def schedule_invitations(campaigns: DataFrame, now: Instant) -> DataFrame:
    """Step 4: ``POST .../{invitation_id}/schedules`` at ``now`` in UTC with milliseconds."""
    body = F.to_json(F.struct(iso_utc_millis(ts(now)).alias("scheduled_date")))
    resource = F.concat(_invitations_path(), F.lit("/{invitation_id}/schedules"))
    return campaigns.select("campaign_id", *_request(4, "POST", resource, body))


def invitation_campaign_requests(campaigns: DataFrame, recipients: DataFrame, now: Instant) -> DataFrame:
    """The four ordered requests of every campaign."""
    return (build_invitations(campaigns)
            .unionByName(attach_messages(campaigns))
            .unionByName(add_recipients(campaigns, recipients))
            .unionByName(schedule_invitations(campaigns, now)))


def invalid_recipients(recipients: DataFrame) -> DataFrame:
    """Recipients whose validation status is not exactly ``Valid`` (NULL included)."""
    return recipients.filter(~F.col("status").eqNullSafe("Valid"))


def recipient_email_key(c: str = "email") -> F.Column:
    return F.lower(F.trim(F.col(c)))


def recipient_duplicates(recipients: DataFrame) -> DataFrame:
    """Addresses listed twice or more in one campaign, ignoring case and blanks."""
    r = recipients.filter(F.col("email").isNotNull()).select(
        "campaign_id", recipient_email_key().alias("email_key"), "position")
    return (r.groupBy("campaign_id", "email_key")
            .agg(F.count("*").alias("n_rows"), F.sort_array(F.collect_list("position")).alias("positions"))
            .filter(F.col("n_rows") >= 2))


def campaign_recipient_summary(campaigns: DataFrame, recipients: DataFrame) -> DataFrame:
    """Per campaign: recipients, exactly-Valid ones, the others, distinct addresses."""
    per = recipients.groupBy("campaign_id").agg(
        F.count("*").alias("n_recipients"),
        F.count_if(F.col("status").eqNullSafe("Valid")).alias("n_valid"),
        F.count_distinct(recipient_email_key()).alias("n_addresses"))
    j = campaigns.select("campaign_id").join(per, "campaign_id", "left")
    zero = F.lit(0).cast("long")
    return j.select(
        "campaign_id", F.coalesce("n_recipients", zero).alias("n_recipients"),
        F.coalesce("n_valid", zero).alias("n_valid"),
        (F.coalesce("n_recipients", zero) - F.coalesce("n_valid", zero)).alias("n_invalid"),
        F.coalesce("n_addresses", zero).alias("n_addresses"))


# An address is well formed when the whole trimmed value is one address match.
ADDRESS_SHAPE = "^" + EMAIL_PATTERN + r"\z"


def validate_recipient_addresses(recipients: DataFrame) -> DataFrame:
    """The platform's validation of a posted recipient batch.

    Per recipient: ``Invalid`` when the address is missing or not one
    well-formed address after trimming (``x at y``, ``name@``), ``Duplicate``
    when an earlier position of the campaign holds the same address ignoring
    case and blanks, else ``Valid``; ``reason`` says why, and
    ``reported_status`` keeps the status the platform returned, for
    comparison.  The first position of an address is found by aggregation,
    not by a window, so a hot campaign or address is pre-aggregated map-side.
    """
    r = recipients.select("campaign_id", "position", "email", "status",
                          recipient_email_key().alias("email_key"))
    shaped = F.coalesce(F.col("email_key").rlike(ADDRESS_SHAPE), F.lit(False))
    first = (r.filter(shaped).groupBy("campaign_id", "email_key")
             .agg(F.min("position").alias("_first")))
    j = r.join(first, ["campaign_id", "email_key"], "left")
    reason = (F.when(F.col("email").isNull() | (F.col("email_key") == ""), F.lit("missing"))
              .when(~shaped, F.lit("malformed"))
              .when(F.col("position") > F.col("_first"), F.lit("duplicate")))
    status = (F.when(reason.isin("missing", "malformed"), F.lit("Invalid"))
              .when(reason == "duplicate", F.lit("Duplicate")).otherwise(F.lit("Valid")))
    return j.select("campaign_id", "position", "email", "email_key",
                    status.alias("status"), reason.alias("reason"), F.col("status").alias("reported_status"))


def recipient_verdicts(recipients: DataFrame, opt_outs: DataFrame) -> DataFrame:
    """Whether an invitation may go to each recipient: ``(campaign_id, position, email, status)``.

    ``Invalid`` is a missing or malformed address, ``Unsubscribed`` one that
    opted out, ``Duplicate`` one that a lower position of the campaign has,
    and ``Valid`` any other.  Addresses are judged once for each campaign, so
    one that very many campaigns or positions share is counted, not gathered.
    """
    address = recipient_email_key()
    posted = recipients.select("campaign_id", "position", "email", address.alias("address"))
    gone = opt_outs.select(address.alias("address"), F.lit(True).alias("_gone")).filter("address is not null").distinct()
    judged = (posted.filter(F.col("address").rlike(ADDRESS_SHAPE)).groupBy("campaign_id", "address")
              .agg(F.min("position").alias("_first")).join(gone, "address", "left"))
    status = (F.when(F.col("_first").isNull(), "Invalid").when(F.col("_gone"), "Unsubscribed")
              .when(F.col("position") > F.col("_first"), "Duplicate").otherwise("Valid"))
    return posted.join(judged, ["campaign_id", "address"], "left").select(
        "campaign_id", "position", "email", status.alias("status"))


def _contacts(accounts: DataFrame) -> DataFrame:
    return accounts.select(email_key("email").alias("address"), identity_key("unique_identifier").alias("key")).filter(
        "address is not null").distinct()


def _answered_surveys(contacts: DataFrame, responses: DataFrame) -> DataFrame:
    """``(survey_id, address)`` of the surveys that a contact with the address answered."""
    return (responses.select("survey_id", identity_key("unique_identifier").alias("key")).filter("key is not null")
            .distinct().join(contacts, "key").select("survey_id", "address").distinct())


def invitation_reminders(campaigns: DataFrame, recipients: DataFrame, opt_outs: DataFrame, accounts: DataFrame,
                         responses: DataFrame) -> DataFrame:
    """Valid recipients without an answer to their campaign's survey: ``(campaign_id, position, survey_id, email)``.

    Addresses without a contact are reminded, as anonymous answers cannot be told apart.
    """
    return (recipient_verdicts(recipients, opt_outs).filter("status = 'Valid'")
            .join(campaigns.select("campaign_id", "survey_id"), "campaign_id")
            .withColumn("address", email_key("email"))
            .join(_answered_surveys(_contacts(accounts), responses), ["survey_id", "address"], "left_anti")
            .select("campaign_id", "position", "survey_id", F.trim("email").alias("email")))


def campaign_response_reach(campaigns: DataFrame, recipients: DataFrame, accounts: DataFrame,
                            responses: DataFrame) -> DataFrame:
    """Per campaign the addresses invited, those of known contacts, and those whose contact answered its survey.

    A funnel of nested sets of addresses: which addresses answered a survey
    is worked out once for all campaigns, from one row for each respondent
    and survey.
    """
    invited = (campaigns.select("campaign_id", "survey_id").join(
        recipients.select("campaign_id", email_key("email").alias("address")).filter("address is not null").distinct(),
        "campaign_id"))
    contacts = _contacts(accounts)
    known = contacts.select("address", F.lit(1).alias("known")).distinct()
    answered = _answered_surveys(contacts, responses).withColumn("answered", F.lit(1))
    reach = (invited.join(known, "address", "left").join(answered, ["survey_id", "address"], "left")
             .groupBy("campaign_id").agg(F.count("*").alias("n_addresses"), F.count("known").alias("n_known"),
                                         F.count("answered").alias("n_answered")))
    return campaigns.select("campaign_id", "survey_id").join(reach, "campaign_id", "left").fillna(
        0, ["n_addresses", "n_known", "n_answered"])
