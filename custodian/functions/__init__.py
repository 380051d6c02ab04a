"""Column expressions shared by the operators; all are built-in Spark SQL."""

from custodian.functions.identity import identity_key, person_key, strip_domain
from custodian.functions.emails import EMAIL_PATTERN, SCAN_PATTERN, email_matches
from custodian.functions.tokens import token_claim

__all__ = [
    "identity_key", "person_key", "strip_domain", "EMAIL_PATTERN", "SCAN_PATTERN",
    "email_matches", "token_claim",
]
