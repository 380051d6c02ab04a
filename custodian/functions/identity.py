"""Identity keys.

The platform compares user names without case and without trailing blanks, so
every join and deduplication on an identity uses ``identity_key``.  Directory
names come as ``DOMAIN\\user`` or ``DOMAIN\\SUB\\user``; ``strip_domain``
keeps the part after the last backslash.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def identity_key(c: ColumnOrName) -> Column:
    """Lower-cased identity without trailing blanks; NULL stays NULL."""
    return F.lower(F.rtrim(_col(c)))


def strip_domain(c: ColumnOrName) -> Column:
    """Text after the last backslash; values without one (and NULL) unchanged."""
    return F.substring_index(_col(c), "\\", -1)


def person_key(c: ColumnOrName) -> Column:
    """Identity key of the plain user name, so all spellings of a person meet."""
    return identity_key(strip_domain(c))


def has_domain(c: ColumnOrName) -> Column:
    return F.instr(_col(c), "\\") > 0
