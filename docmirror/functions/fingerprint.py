"""Content fingerprint used for change detection."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Number of leading hex digits of the MD5 digest kept as the fingerprint.
FINGERPRINT_LENGTH = 12


def fingerprint(text: Column | str) -> Column:
    """First 12 lowercase hex digits of the MD5 of the text's UTF-8 bytes.

    No normalisation: a trailing newline, a space, case or Unicode form all
    change the value. Null text gives null; the empty text gives
    ``d41d8cd98f00``.
    """
    col = F.col(text) if isinstance(text, str) else text
    return F.substring(F.md5(col.cast("binary")), 1, FINGERPRINT_LENGTH)
