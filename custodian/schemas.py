"""Declared schemas of the governance tables and the platform's role names.

Tables are always read with these schemas; nothing is inferred.  Timestamps
are zone-less (``timestamp_ntz``) and held as UTC.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, B, TS = T.StringType(), T.LongType(), T.IntegerType(), T.BooleanType(), T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


TABLE_SCHEMAS: dict[str, T.StructType] = {
    "role_catalog": _schema(("role_id", I), ("role_name", S)),
    "accounts": _schema(
        ("unique_identifier", S), ("email", S), ("phone_sms", S), ("status", S),
        ("is_email_verified", B), ("roles", T.ArrayType(S, True)), ("created_by", S),
        ("created_at", TS), ("modified_by", S), ("modified_at", TS)),
    "identity_roles": _schema(("unique_identifier", S), ("role_id", I)),
    "login_activity": _schema(("unique_identifier", S), ("last_login", TS), ("token", S)),
    "content_items": _schema(
        ("item_id", L), ("kind", S), ("name", S), ("survey_id", L), ("report_type", S),
        ("created_by", S), ("created_at", TS), ("modified_by", S), ("modified_at", TS),
        ("last_sent", TS), ("is_editable", B), ("in_use", B), ("deleted", B)),
    "survey_responses": _schema(
        ("response_id", L), ("survey_id", L), ("unique_identifier", S), ("started_at", TS),
        ("last_edit", TS), ("deleted", B), ("deleted_date", TS), ("user_agent", S)),
    "response_answers": _schema(
        ("answer_id", L), ("response_id", L), ("item_id", L), ("answer_text", S), ("deleted", B)),
    "survey_exports": _schema(("survey_id", L), ("exported_at", TS), ("content", S)),
    "invitation_campaigns": _schema(
        ("campaign_id", L), ("survey_id", L), ("name", S), ("company_profile_id", I),
        ("invitation_type", S), ("created_by", S), ("status", S), ("allow_opt_out", B),
        ("allow_auto_login", B), ("invitation_link_expiration_in_hours", I),
        ("message_source_invitation_id", L), ("from_email", S), ("from_name", S),
        ("subject", S), ("body", S)),
    "invitation_recipients": _schema(
        ("campaign_id", L), ("position", L), ("email", S), ("status", S)),
    "api_outcomes": _schema(
        ("request_key", S), ("attempted_at", TS), ("ok", B), ("http_status", I), ("error", S)),
    "address_opt_outs": _schema(("email", S), ("opted_out_at", TS), ("source", S)),
    "documents": _schema(("doc_id", L), ("text", S), ("lang", S), ("source", S), ("n_chars", L)),
}

# The raw tables that the loader checks.
LOADED_TABLES = tuple(n for n in TABLE_SCHEMAS if n not in ("address_opt_outs", "documents"))

# Tables whose first column is an id that must be unique.
UNIQUE_KEY_TABLES = (
    "role_catalog", "accounts", "content_items", "survey_responses", "response_answers",
    "survey_exports", "invitation_campaigns",
)

# Role names of the platform.  Admin roles, in catalog order; the role grant
# of a reassignment leaves out System Administrator.
ADMIN_ROLES = (
    "System Administrator", "Contact Administrator", "Survey Administrator",
    "Report Administrator", "Survey Editor",
)
BASIC_ROLES = ("Respondent", "Report Viewer")
GRANTED_ADMIN_ROLES = ADMIN_ROLES[1:]

# Accounts that role changes never touch.
KEEP = ("admin",)
