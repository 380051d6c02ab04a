"""E-mail address matching.

``EMAIL_PATTERN`` is the platform's address pattern.  Matching follows the
usual leftmost, greedy, non-overlapping regular-expression scan.  A plain
backtracking engine takes quadratic time on long runs of letters without an
``@`` (base64 blobs in exports), so scans use ``SCAN_PATTERN``: the same
matches, but a match may only start at the beginning of a run of local-part
characters or where the previous match ended, and the local part is taken
possessively.  Both facts hold because '@' is not a local-part character.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The address pattern of the platform's e-mail scan.
EMAIL_PATTERN = r"[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}"

# Linear-time form of EMAIL_PATTERN with identical matches.
SCAN_PATTERN = r"(?:\G|(?<![a-zA-Z0-9._%+-]))[a-zA-Z0-9._%+-]++@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}"


def email_matches(text: Column | str, pattern: str = SCAN_PATTERN) -> Column:
    """All matches in ``text`` in order, repeats and case kept; NULL for NULL."""
    c = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract_all(c, F.lit(pattern), 0)


def may_hold_address(text: Column | str) -> Column:
    """Cheap pre-filter: a text without '@' holds no match."""
    c = F.col(text) if isinstance(text, str) else text
    return F.instr(c, "@") > 0
