"""The shared expressions as Spark SQL text.

Building a ``Column`` from many small function calls costs one round trip to
the JVM per call, which adds up to seconds for wide tables.  These builders
return SQL text for the same expressions, so a whole per-column expression is
handed over (and parsed by Spark) in one call.  They compose: each takes the
SQL text of its input.
"""

from __future__ import annotations

from landfall.functions.text import CLEAN_NULL_TOKENS, CSV_NULL_TOKENS, WHITESPACE



def ident(name: str) -> str:
    """A column reference, quoted so dots and spaces are safe."""
    return "`" + name.replace("`", "``") + "`"


def lit(text: str) -> str:
    """A SQL string literal holding ``text`` exactly."""
    out = []
    for ch in text:
        if ch in "\\'":
            out.append("\\" + ch)
        elif ord(ch) < 0x20 or ch.isspace() and ch != " ":
            out.append("\\u%04x" % ord(ch))
        else:
            out.append(ch)
    return "'" + "".join(out) + "'"


def in_list(values) -> str:
    return ", ".join(lit(v) for v in values)


WS = lit(WHITESPACE)


WS_CHARS = ", ".join(lit(ch) for ch in WHITESPACE)


def strip(e: str) -> str:
    """``btrim`` with the Unicode white-space set."""
    return f"btrim({e}, {WS})"


def strip_checked(e: str) -> str:
    """:func:`strip`, called only when the first or last character is white
    space.  Most values have none and the check is several times cheaper than
    the general trim, but the expression is larger, so it is used only where a
    column's expression stands alone (the first projection of cleaning)."""
    return (f"CASE WHEN substr({e}, 1, 1) IN ({WS_CHARS}) OR substr({e}, -1, 1) IN ({WS_CHARS}) "
            f"THEN btrim({e}, {WS}) ELSE {e} END")


def csv_nulls(e: str) -> str:
    return f"CASE WHEN {e} = '' OR {e} IN ({in_list(CSV_NULL_TOKENS)}) THEN NULL ELSE {e} END"


def clean_text(e: str, checked: bool = False) -> str:
    t = strip_checked(e) if checked else strip(e)
    return f"CASE WHEN {t} = '' OR {t} IN ({in_list(CLEAN_NULL_TOKENS)}) THEN NULL ELSE {t} END"


def key_text(e: str) -> str:
    t = strip(e)
    return f"CASE WHEN {t} <> '' THEN {t} END"


# The punctuation left when the digits of an accepted ISO form are removed.
ISO_SKELETONS = ("--", "-- ::", "--T::", "-- ::.", "--T::.")
# Spellings of infinity a number may take.
INFINITIES = ("inf", "+inf", "-inf", "infinity", "+infinity", "-infinity")


def iso_shape(e: str) -> str:
    """True when ``e`` has the shape of ``landfall.functions.parse.ISO_TIMESTAMP``, checked without a regex:
    only digits and the form's punctuation, each separator at its place, and at
    least one digit after a decimal point."""
    skeleton = f"translate({e}, '0123456789', '')"
    return (f"({skeleton} IN ({in_list(ISO_SKELETONS)}) AND substr({e}, 5, 1) = '-' AND substr({e}, 8, 1) = '-' "
            f"AND (length({e}) = 10 OR (substr({e}, 14, 1) = ':' AND substr({e}, 17, 1) = ':' "
            f"AND (length({e}) = 19 OR (substr({e}, 20, 1) = '.' AND length({e}) > 20)))))")


def number_shape(e: str) -> str:
    """True when ``e`` uses only the characters of a plain decimal number (or
    spells infinity); ``try_cast`` then settles whether it is one."""
    return f"(translate({e}, '0123456789eE+-.', '') = '' OR lower({e}) IN ({in_list(INFINITIES)}))"


def numeral_shape(e: str) -> str:
    """:func:`number_shape` for texts that are mostly numbers: true when a text
    that ``try_cast`` takes as a double has no white space around it, no type
    suffix (``1d``) and no hexadecimal digits (``0x1p3``).  It looks at single
    characters, but leaves texts like dates to ``try_cast``, where failing is slow."""
    return (f"((substr({e}, 1, 1) BETWEEN '+' AND '9' AND (substr({e}, -1, 1) BETWEEN '0' AND '9' OR endswith({e}, '.')) "
            f"AND NOT contains({e}, 'x') AND NOT contains({e}, 'X')) OR lower({e}) IN ({in_list(INFINITIES)}))")


def integer_shape(e: str) -> str:
    return f"(translate({e}, '0123456789+-', '') = '')"


def parse_timestamp(e: str) -> str:
    return (f"CASE WHEN {iso_shape(e)} AND NOT startswith({e}, '0000') "
            f"THEN try_cast({e} AS TIMESTAMP_NTZ) END")


def parse_double_text(e: str) -> str:
    return f"CASE WHEN {numeral_shape(e)} THEN try_cast({e} AS DOUBLE) END"


def finite(e: str) -> str:
    return f"CASE WHEN NOT isnan({e}) THEN {e} END"


def parse_long_text(e: str) -> str:
    direct = f"CASE WHEN {integer_shape(e)} THEN try_cast({e} AS BIGINT) END"
    d = parse_double_text(e)
    whole = f"CASE WHEN {d} % 1 = 0 AND abs({d}) < 9.2e18 THEN CAST({d} AS BIGINT) END"
    return f"coalesce({direct}, {whole})"


def long_from_double(e: str) -> str:
    d = finite(e)
    return f"CASE WHEN {d} % 1 = 0 AND abs({d}) < 9.2e18 THEN CAST({d} AS BIGINT) END"


def is_integer_text(e: str) -> str:
    return f"({integer_shape(e)} AND try_cast({e} AS BIGINT) IS NOT NULL)"


def is_number(e: str) -> str:
    return f"({number_shape(e)} AND try_cast({e} AS DOUBLE) IS NOT NULL)"
