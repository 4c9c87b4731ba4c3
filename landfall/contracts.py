"""Table contracts: expected columns, cleaning types and quality rules.

A contract names a table, lists its expected columns in order, says which are
cleaned as timestamps or numbers, and carries the value rules checked on the
raw data.  Every job takes a contract, so the same code serves any table set;
``MARKETPLACE`` is the bundled contract for the nine marketplace tables.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

NOT_NULL = "not_null"
NON_NEGATIVE = "non_negative"
PARSEABLE_TIMESTAMP = "parseable_timestamp"
ACCEPTED_VALUES = "accepted_values"

ERROR = "error"
WARNING = "warning"

# Lineage columns appended to every cleaned row, in this order.
LINEAGE_COLUMNS = ("source_file_name", "ingested_at", "run_date")


@dataclass(frozen=True)
class Rule:
    """One value rule: a check of ``kind`` on ``table.column``."""

    rule_id: str
    table: str
    column: str
    kind: str
    severity: str = ERROR
    allowed: tuple[str, ...] = ()


@dataclass(frozen=True)
class TableContract:
    """What a landed table must hold and how it is cleaned.

    Columns not listed as timestamp or numeric are text.  ``whole_numbers``
    and ``decimals`` are the numeric columns that cleaning parses and counts;
    ``passthrough_longs`` are typed as bigint but not counted as processed.
    """

    name: str
    columns: tuple[str, ...]
    timestamps: tuple[str, ...] = ()
    decimals: tuple[str, ...] = ()
    whole_numbers: tuple[str, ...] = ()
    passthrough_longs: tuple[str, ...] = ()

    @property
    def file_name(self) -> str:
        return f"{self.name}.csv"

    @property
    def output_name(self) -> str:
        return f"{self.name}_clean"

    @property
    def numerics(self) -> tuple[str, ...]:
        return tuple(c for c in self.columns if c in self.decimals or c in self.whole_numbers)

    def cleaned_type(self, column: str) -> T.DataType:
        if column in self.timestamps:
            return T.TimestampNTZType()
        if column in self.decimals:
            return T.DoubleType()
        if column in self.whole_numbers or column in self.passthrough_longs:
            return T.LongType()
        return T.StringType()

    def is_text(self, column: str) -> bool:
        return isinstance(self.cleaned_type(column), T.StringType)

    def cleaned_schema(self) -> T.StructType:
        """Schema of the cleaned table, lineage columns included."""
        fields = [T.StructField(c, self.cleaned_type(c), True) for c in self.columns]
        fields += [
            T.StructField("source_file_name", T.StringType(), True),
            T.StructField("ingested_at", T.TimestampType(), True),
            T.StructField("run_date", T.DateType(), True),
        ]
        return T.StructType(fields)


@dataclass(frozen=True)
class Contract:
    """A set of tables and the value rules checked on them."""

    tables: tuple[TableContract, ...]
    rules: tuple[Rule, ...] = field(default_factory=tuple)

    def table(self, name: str) -> TableContract:
        for t in self.tables:
            if t.name == name:
                return t
        raise KeyError(name)

    def by_file(self, file_name: str) -> TableContract | None:
        for t in self.tables:
            if t.file_name == file_name:
                return t
        return None

    def rules_for(self, table: str) -> tuple[Rule, ...]:
        return tuple(r for r in self.rules if r.table == table)

    @property
    def names(self) -> tuple[str, ...]:
        return tuple(t.name for t in self.tables)


# Accepted order statuses, compared case-sensitively.
ORDER_STATUSES = (
    "approved", "canceled", "created", "delivered",
    "invoiced", "processing", "shipped", "unavailable",
)

# Payment types documented for the payments table.
PAYMENT_TYPES = ("credit_card", "boleto", "voucher", "debit_card", "not_defined")

ORDER_TIMESTAMPS = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)

PRODUCT_MEASURES = (
    "product_name_lenght",
    "product_description_lenght",
    "product_photos_qty",
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
)

MARKETPLACE_TABLES = (
    TableContract(
        "category_names",
        ("product_category_name", "product_category_name_english"),
    ),
    TableContract(
        "merchants",
        ("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"),
    ),
    TableContract(
        "products",
        ("product_id", "product_category_name") + PRODUCT_MEASURES,
        decimals=("product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm"),
        whole_numbers=("product_name_lenght", "product_description_lenght", "product_photos_qty"),
    ),
    TableContract(
        "buyers",
        ("customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state"),
    ),
    TableContract(
        "shop_orders",
        ("order_id", "customer_id", "order_status") + ORDER_TIMESTAMPS,
        timestamps=ORDER_TIMESTAMPS,
    ),
    TableContract(
        "order_lines",
        ("order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date", "price", "freight_value"),
        timestamps=("shipping_limit_date",),
        decimals=("price", "freight_value"),
        passthrough_longs=("order_item_id",),
    ),
    TableContract(
        "order_payments",
        ("order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value"),
        decimals=("payment_value",),
        whole_numbers=("payment_sequential", "payment_installments"),
    ),
    TableContract(
        "order_reviews",
        ("review_id", "order_id", "review_score", "review_comment_title", "review_comment_message",
         "review_creation_date", "review_answer_timestamp"),
        timestamps=("review_creation_date", "review_answer_timestamp"),
        whole_numbers=("review_score",),
    ),
    TableContract(
        "geo_points",
        ("geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng", "geolocation_city", "geolocation_state"),
        decimals=("geolocation_lat", "geolocation_lng"),
    ),
)

# The bundled value rules, in report order.
MARKETPLACE_RULES = (
    Rule("DQ_NOT_NULL_001", "shop_orders", "order_id", NOT_NULL),
    Rule("DQ_NOT_NULL_002", "shop_orders", "customer_id", NOT_NULL),
    Rule("DQ_NOT_NULL_003", "buyers", "customer_id", NOT_NULL),
    Rule("DQ_NOT_NULL_004", "order_lines", "order_id", NOT_NULL),
    Rule("DQ_NOT_NULL_005", "order_lines", "product_id", NOT_NULL),
    Rule("DQ_NOT_NULL_006", "order_lines", "seller_id", NOT_NULL),
    Rule("DQ_NOT_NULL_007", "order_payments", "order_id", NOT_NULL),
    Rule("DQ_NOT_NULL_008", "order_reviews", "review_id", NOT_NULL),
    Rule("DQ_NOT_NULL_009", "order_reviews", "order_id", NOT_NULL),
    Rule("DQ_NOT_NULL_010", "products", "product_id", NOT_NULL),
    Rule("DQ_NOT_NULL_011", "merchants", "seller_id", NOT_NULL),
    Rule("DQ_NON_NEG_001", "order_lines", "price", NON_NEGATIVE),
    Rule("DQ_NON_NEG_002", "order_lines", "freight_value", NON_NEGATIVE),
    Rule("DQ_NON_NEG_003", "order_payments", "payment_value", NON_NEGATIVE),
    Rule("DQ_NON_NEG_004", "order_reviews", "review_score", NON_NEGATIVE),
    Rule("DQ_NON_NEG_005", "products", "product_weight_g", NON_NEGATIVE, WARNING),
    Rule("DQ_NON_NEG_006", "products", "product_length_cm", NON_NEGATIVE, WARNING),
    Rule("DQ_NON_NEG_007", "products", "product_height_cm", NON_NEGATIVE, WARNING),
    Rule("DQ_NON_NEG_008", "products", "product_width_cm", NON_NEGATIVE, WARNING),
    Rule("DQ_TS_001", "shop_orders", "order_purchase_timestamp", PARSEABLE_TIMESTAMP),
    Rule("DQ_TS_002", "shop_orders", "order_approved_at", PARSEABLE_TIMESTAMP, WARNING),
    Rule("DQ_TS_003", "shop_orders", "order_delivered_carrier_date", PARSEABLE_TIMESTAMP, WARNING),
    Rule("DQ_TS_004", "shop_orders", "order_delivered_customer_date", PARSEABLE_TIMESTAMP, WARNING),
    Rule("DQ_TS_005", "shop_orders", "order_estimated_delivery_date", PARSEABLE_TIMESTAMP),
    Rule("DQ_TS_006", "order_lines", "shipping_limit_date", PARSEABLE_TIMESTAMP),
    Rule("DQ_TS_007", "order_reviews", "review_creation_date", PARSEABLE_TIMESTAMP),
    Rule("DQ_TS_008", "order_reviews", "review_answer_timestamp", PARSEABLE_TIMESTAMP),
    Rule("DQ_ACCEPTED_VALUES_001", "shop_orders", "order_status", ACCEPTED_VALUES, WARNING, ORDER_STATUSES),
)

MARKETPLACE = Contract(MARKETPLACE_TABLES, MARKETPLACE_RULES)
