"""Tokenising one CSV record per line with built-in regex functions.

Records are comma-separated; a field is either unquoted (no comma, no
quote) or enclosed in double quotes with inner quotes doubled.  A line that
is not a sequence of such fields is malformed as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive, so that matching a long field needs no stack.
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^,"]*+)'
WELL_FORMED = rf"^{_FIELD}(?:,{_FIELD})*+$"
_FIELD_THEN_COMMA = rf"({_FIELD}),"


def is_well_formed(line: Column) -> Column:
    return line.rlike(WELL_FORMED)


def split_fields(line: Column) -> Column:
    """Array of raw fields of a well-formed line, quotes still in place."""
    return F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_FIELD_THEN_COMMA), 1)


def unquote(raw: Column) -> Column:
    """Remove enclosing quotes and undouble inner quotes; '' becomes NULL."""
    inner = F.regexp_replace(F.regexp_extract(raw, r'^"((?:[^"]++|"")*+)"$', 1), '""', '"')
    value = F.when(raw.startswith('"'), inner).otherwise(raw)
    return F.when(value != "", value)
