"""What landed text is taken for a timestamp or a number.

The patterns state the accepted forms; ``sqltext`` checks the same forms
without regular expressions, which is faster in bulk.  Values that don't parse
become null.  Timestamps are zone-less, so results never depend on the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from landfall.functions import sqltext

# Zone-less ISO date, optionally followed by ' ' or 'T' and HH:mm:ss[.fraction].
ISO_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?$"

# A plain decimal number with optional sign, point and exponent, or infinity.
NUMBER = r"^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:inf|infinity))$"

# An integer literal with optional sign.
INTEGER = r"^[+-]?[0-9]+$"


def parse_timestamp(name: str) -> Column:
    """The column's ISO dates and date-times as ``timestamp_ntz``; anything else is null."""
    return F.expr(sqltext.parse_timestamp(sqltext.ident(name)))


def parse_double(name: str) -> Column:
    """The text column's numbers as double; NaN and other text are null."""
    return F.expr(sqltext.parse_double_text(sqltext.ident(name)))


def parse_long(name: str) -> Column:
    """The text column's whole numbers as bigint, ``40.0`` and ``4e1`` included; anything else is null."""
    return F.expr(sqltext.parse_long_text(sqltext.ident(name)))
