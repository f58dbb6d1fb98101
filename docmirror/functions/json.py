"""Reading JSON texts of any length.

``parse_json`` gives null for values over its size limit, which would drop
large bodies without notice, and refuses objects that repeat a member. Texts
are read with declared types instead, as the first of two elements of an
array. The second is a hash of the text: if it doesn't arrive in its place,
the text wasn't one JSON value.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

JSON_OPTIONS = {"maxStringLen": "2000000000", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _read(text: Column, ddl: str, closing: Column, result: Callable[[Column, Column], Column]) -> Column:
    """``result`` of the text's value and the element after it, null if they are not just two; parses once."""
    parsed = F.from_json(F.concat(F.lit("["), text, F.lit(","), closing, F.lit("]")), f"array<{ddl}>", JSON_OPTIONS)
    one = F.transform(F.array(parsed), lambda values: F.when(F.size(values) == 2, result(F.get(values, F.lit(0)), F.get(values, F.lit(1)))))
    return F.get(one, F.lit(0))


def json_object(text: Column, members: str) -> Column:
    """The JSON object in ``text`` as a struct of ``members`` (DDL); null for other values and for text that is not JSON."""
    mark = F.xxhash64(text).cast("string")
    closing = F.concat(F.lit('{"closing mark":"'), mark, F.lit('"}'))
    return _read(text, f"struct<{members}, `closing mark`: string>", closing, lambda value, last: F.when(last["closing mark"] == mark, value))


def is_json(text: Column) -> Column:
    """Whether a text is one JSON value; false for null."""
    mark = F.xxhash64(text).cast("string")
    return F.coalesce(_read(text, "string", mark, lambda _, last: last == mark), F.lit(False))
