"""Document titles the receiver derives from origin-qualified account names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters kept in a title; every other UTF-16 code unit becomes '_'.
_OUTSIDE_TITLE_CHARS = r"[^a-zA-Z0-9._-]"
# Characters above U+FFFF are two UTF-16 code units, hence two underscores.
_SUPPLEMENTARY_CHARS = r"[\x{10000}-\x{10FFFF}]"


def document_title(name: Column | str) -> Column:
    """Drop everything through the first '_' (if any), then replace characters
    outside ``[a-zA-Z0-9._-]`` with '_' per UTF-16 code unit.

    ``vps1_a_b`` gives ``a_b``, ``eu_1_ann`` gives ``1_ann``, ``solo`` stays.
    """
    col = F.col(name) if isinstance(name, str) else name
    without_origin = F.regexp_replace(col, r"^[^_]*_", "")
    doubled = F.regexp_replace(without_origin, _SUPPLEMENTARY_CHARS, "__")
    return F.regexp_replace(doubled, _OUTSIDE_TITLE_CHARS, "_")
