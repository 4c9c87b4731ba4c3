"""The shared expressions in DuckDB's SQL dialect, for reference queries.

Each query module keeps a plain-SQL statement of what it computes beside its
code (constants ending in ``_SQL``), written with these fragments so that the
trimming, missing tokens, timestamp parsing and rounding rules are spelled
the same way everywhere.  Tests run those statements in DuckDB over the same
tables and compare the results with the Spark queries.
"""

from __future__ import annotations

from landfall.functions.parse import ISO_TIMESTAMP, NUMBER
from landfall.functions.text import CLEAN_NULL_TOKENS, WHITESPACE

# The white-space set as a concatenation of chr() calls.
WS = " || ".join(f"chr({ord(ch)})" for ch in WHITESPACE)


def q(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def in_list(values) -> str:
    return ", ".join(q(v) for v in values)


def strip(e: str) -> str:
    return f"trim({e}, {WS})"


def key(e: str) -> str:
    """Trimmed id; empty is null."""
    return f"nullif({strip(e)}, '')"


def clean(e: str) -> str:
    """Trimmed text; empty and missing tokens are null."""
    return f"(CASE WHEN {strip(e)} IN ('', {in_list(CLEAN_NULL_TOKENS)}) THEN NULL ELSE {strip(e)} END)"


def ts(e: str) -> str:
    """ISO date or date-time, else null."""
    return (f"(CASE WHEN regexp_full_match({e}, {q(ISO_TIMESTAMP)}) AND NOT starts_with({e}, '0000') "
            f"AND position(chr(10) IN {e}) = 0 THEN TRY_CAST({e} AS TIMESTAMP) END)")


def clean_ts(e: str) -> str:
    return ts(clean(e))


def finite(e: str) -> str:
    return f"(CASE WHEN isnan({e}) THEN NULL ELSE {e} END)"


def number(e: str) -> str:
    return f"(CASE WHEN regexp_full_match({e}, {q(NUMBER)}) THEN TRY_CAST({e} AS DOUBLE) END)"


def pct(k: str, n: str) -> str:
    """round(k / n * 100, 2) on the exact binary value, 0.0 when n is 0."""
    return f"(CASE WHEN {n} = 0 THEN 0.0 ELSE CAST(printf('%.2f', {k} / {n} * 100) AS DOUBLE) END)"


def days(start: str, end: str) -> str:
    return f"((epoch_us({end}) - epoch_us({start})) / 86400000000.0)"


def distinct_orders() -> str:
    """Orders with trimmed ids and parsed times, one row per non-null id (the
    smallest, comparing the columns in order with nulls first)."""
    cols = (f"{key('order_id')} AS order_id, {key('customer_id')} AS customer_id, "
            f"lower({key('order_status')}) AS status, "
            f"{clean_ts('order_purchase_timestamp')} AS purchase_ts, "
            f"{clean_ts('order_approved_at')} AS approved_ts, "
            f"{clean_ts('order_delivered_carrier_date')} AS carrier_ts, "
            f"{clean_ts('order_delivered_customer_date')} AS delivered_ts, "
            f"{clean_ts('order_estimated_delivery_date')} AS estimated_ts")
    order = ", ".join(f"{c} ASC NULLS FIRST" for c in ("customer_id", "status", "purchase_ts", "approved_ts",
                                                        "carrier_ts", "delivered_ts", "estimated_ts"))
    return (f"(SELECT * FROM (SELECT {cols} FROM shop_orders) o WHERE order_id IS NOT NULL "
            f"QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY {order}) = 1 "
            f"UNION ALL SELECT * FROM (SELECT {cols} FROM shop_orders) o WHERE order_id IS NULL)")


def distinct_lines() -> str:
    """Order lines with trimmed ids, one per (order_id, order_item_id)."""
    return (f"(SELECT * FROM (SELECT {key('order_id')} AS order_id, order_item_id, "
            f"{key('product_id')} AS product_id, {key('seller_id')} AS seller_id, "
            f"{finite('price')} AS price, {finite('freight_value')} AS freight_value FROM order_lines) l "
            f"QUALIFY row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY product_id ASC NULLS FIRST, "
            f"seller_id ASC NULLS FIRST, price ASC NULLS FIRST, freight_value ASC NULLS FIRST) = 1)")


def distinct_reviews() -> str:
    return (f"(SELECT review_id, {key('order_id')} AS order_key, review_score FROM order_reviews "
            f"QUALIFY row_number() OVER (PARTITION BY review_id, order_id ORDER BY review_score ASC NULLS FIRST) = 1)")
