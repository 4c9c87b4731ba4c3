"""Accent folding, the one text operation Spark has no built-in for.

It runs as a vectorised pandas UDF (Arrow batches), and callers apply it to
distinct spellings only, never to every row.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall.functions.text import city_key_basic


def _fold(text: str | None) -> str | None:
    if text is None:
        return None
    return "".join(ch for ch in unicodedata.normalize("NFD", text) if not unicodedata.combining(ch))


@F.pandas_udf(T.StringType())
def fold_accents(s: pd.Series) -> pd.Series:
    """Canonical decomposition with combining marks removed: 'São' -> 'Sao'."""
    return s.map(_fold, na_action="ignore")


def city_key(c) -> Column:
    """Trimmed, white space collapsed, lower-cased, accents removed."""
    return fold_accents(city_key_basic(c))
