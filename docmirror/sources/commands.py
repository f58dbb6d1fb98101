"""Decoding and validation of the receiver's raw command log.

Rules, first match wins: a null or empty body is ``No body``; text that is
not JSON, or the JSON null, is ``Invalid JSON``; anything that is not an
object carrying the shared secret as a string is ``Unauthorized``; an action
other than exactly ``create``, ``update`` or ``delete`` is
``Unknown action: <action>`` (``undefined`` when missing, ``null`` when JSON
null). Accepted rows get defaults the receiver applies: an empty or
non-string username becomes ``user``, an empty or non-string content ``''``.
The secret itself is never part of the output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docmirror.config import DEFAULT_SECRET
from docmirror.functions import is_json, json_object

ACTIONS = ("create", "update", "delete")


MEMBERS = ("secret", "action", "username", "doc_id", "content")
#: How a number, a boolean, an object or an array reads once it is text.
_OTHER_VALUE = r"^([\[{]|(true|false|-?[0-9][0-9.eE+-]*)$)"


def _members(body: Column) -> Column:
    """The string members of a command, and ``label``, what the receiver calls its action; null if it is no object.

    Members are read as text of any length. Text that may have been another
    value, and a missing action, have their types looked up.
    """
    text = json_object(body, ", ".join(f"{name}: string" for name in MEMBERS))
    typed = json_object(body, ", ".join(f"{name}: variant" for name in MEMBERS))

    def strings(found: Column) -> Column:
        unclear = found["action"].isNull()
        for name in MEMBERS:
            unclear = unclear | F.coalesce(found[name].rlike(_OTHER_VALUE), F.lit(False))
        plain = F.struct(*(found[name].alias(name) for name in MEMBERS), found["action"].alias("label"))
        return F.when(unclear, F.get(F.transform(F.array(typed), lambda types: checked(found, types)), F.lit(0))).otherwise(plain)

    def checked(found: Column, types: Column) -> Column:
        # a value too large for its type to be looked up is a string
        kept = [F.when(F.coalesce(F.schema_of_variant(types[name]) == "STRING", types[name].isNull()), found[name]).alias(name) for name in MEMBERS]
        label = F.when(F.is_variant_null(types["action"]), F.lit("null")).otherwise(F.coalesce(found["action"], F.lit("undefined")))
        return F.struct(*kept, label.alias("label"))

    return F.get(F.transform(F.array(text), lambda found: F.when(found.isNotNull(), strings(found))), F.lit(0))


def decode_commands(raw: DataFrame, secret: str = DEFAULT_SECRET) -> DataFrame:
    """Validate every raw row (repeats included) and decode accepted ones."""
    body, none = F.col("body"), F.lit("")

    def decoded(m: Column) -> Column:
        error = (
            F.when(body.isNull() | (body == ""), F.lit("No body"))
            .when(m.isNull() & (~is_json(body) | (F.trim(body, F.lit(" \t\r\n")) == "null")), F.lit("Invalid JSON"))
            .when(m.isNull() | (F.coalesce(m["secret"], none) != secret), F.lit("Unauthorized"))
            .when(~F.coalesce(m["action"].isin(*ACTIONS), F.lit(False)), F.concat(F.lit("Unknown action: "), m["label"]))
        )
        username = F.when(m["username"] != "", m["username"]).otherwise(F.lit("user"))
        return F.struct(
            m["action"].alias("action"), username.alias("username"), m["doc_id"].alias("doc_id"),
            F.coalesce(m["content"], none).alias("content"), error.alias("error"),
        )

    # each lambda binds a parsed body, so that it is parsed once
    row = F.get(F.transform(F.array(_members(body)), decoded), F.lit(0))
    command = F.transform(F.array(row), lambda c: F.struct(
        *(F.when(c["error"].isNull(), c[name]).alias(name) for name in ("action", "username", "doc_id", "content")), c["error"].alias("error")
    ))
    return raw.select("command_id", "seq", F.inline(command))


def read_commands(raw_commands: DataFrame, secret: str = DEFAULT_SECRET) -> DataFrame:
    """One decoded row per distinct command id; redeliveries are exact copies.

    Repeats are removed before decoding, on the command id alone.
    """
    return decode_commands(raw_commands.dropDuplicates(["command_id"]), secret)
