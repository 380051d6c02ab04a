"""Claims of login tokens.

Login rows carry a JWT-like token ``header.payload.signature`` in base64url,
possibly percent-encoded.  ``token_claim`` reads one member of the payload
without checking the signature, so it serves log analysis and never
authentication.  Every failure yields NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def token_claim(token: Column | str, claim: str = "contactId") -> Column:
    t = F.col(token) if isinstance(token, str) else token
    # A literal '+' must survive percent-decoding, which would read it as a blank.
    decoded = F.try_url_decode(F.replace(t, F.lit("+"), F.lit("%2B")))
    parts = F.split(decoded, r"\.", -1)
    payload = F.translate(F.get(parts, 1), "-_", "+/")
    # base64url may drop its padding; a length of 1 modulo 4 is never valid.
    padded = F.when(F.length(payload) % 4 == 1, F.lit(None).cast("string")).otherwise(
        F.concat(payload, F.repeat(F.lit("="), (4 - F.length(payload) % 4) % 4)))
    raw = F.try_to_binary(padded, F.lit("base64"))
    text = _utf8_or_null(raw)
    parsed, path = F.try_parse_json(text), f"$.{claim}"
    is_text = F.schema_of_variant(F.try_variant_get(parsed, path, "variant")) == "STRING"
    return F.when(_nothing_follows(text) & is_text, F.try_variant_get(parsed, path, "string"))


def _nothing_follows(text: Column) -> Column:
    # Parsers stop after the first value.  A checksum set behind the text is the
    # next one in a list only if the text holds nothing else.
    seal = F.md5(text)
    return F.get_json_object(F.concat(F.lit("["), text, F.lit(',"'), seal, F.lit('"]')), "$[1]") == seal


def _utf8_or_null(raw: Column) -> Column:
    # Invalid UTF-8 is a failed parse, not text with replacement characters.
    return F.try_validate_utf8(raw.cast("string"))
