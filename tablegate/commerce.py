"""Contracts of the nine marketplace tables, in registry (load) order.

The column names, declared types, NOT NULL flags, CHECK constraints and keys
below are the declared schema of the marketplace database; they must stay
exactly as written (including the spelling ``product_description_lenght``)
for loads to produce the declared tables.
"""

from __future__ import annotations

from .contracts import Check, Contract, Field

# Declared CHECK patterns: a zip prefix is four or five digits, a state two capitals.
ZIP_PATTERN = r"\A[0-9]{4,5}\z"
STATE_PATTERN = r"\A[A-Z]{2}\z"


def _zip(column: str) -> Check:
    return Check(f"{column}_valid", column, "pattern", pattern=ZIP_PATTERN)


def _state(column: str) -> Check:
    return Check(f"{column}_format", column, "pattern", pattern=STATE_PATTERN)


CUSTOMERS = Contract(
    "customers",
    source="raw_customers",
    fields=(
        Field("customer_id", "uuid"),
        Field("customer_unique_id", "uuid", True),
        Field("customer_zip_code_prefix", "varchar(5)", True),
        Field("customer_city", "varchar(32)"),
        Field("customer_state", "varchar(2)"),
    ),
    checks=(_zip("customer_zip_code_prefix"), _state("customer_state")),
    key=("customer_id",),
    key_rule="PK__customers",
)

GEOLOCATION = Contract(
    "geolocation",
    source="raw_geolocation",
    fields=(
        Field("geolocation_zip_code_prefix", "varchar(5)"),
        Field("geolocation_lat", "numeric(15,10)"),
        Field("geolocation_lng", "numeric(15,10)"),
        Field("geolocation_city", "varchar(38)"),
        Field("geolocation_state", "varchar(2)"),
    ),
    checks=(_zip("geolocation_zip_code_prefix"), _state("geolocation_state")),
)

ORDER_ITEMS = Contract(
    "order_items",
    source="raw_order_items",
    fields=(
        Field("order_id", "uuid"),
        Field("order_item_id", "smallint", True),
        Field("product_id", "uuid", True),
        Field("seller_id", "uuid", True),
        Field("shipping_limit_date", "timestamp", True),
        Field("price", "decimal(8,2)", True),
        Field("freight_value", "decimal(8,2)", True),
    ),
    key=("order_id", "order_item_id"),
    key_rule="PK__order_items",
)

ORDER_PAYMENTS = Contract(
    "order_payments",
    source="raw_order_payments",
    fields=(
        Field("order_id", "uuid"),
        Field("payment_sequential", "smallint", True),
        Field("payment_type", "varchar(11)", True),
        Field("payment_installments", "int", True),
        Field("payment_value", "decimal(8,2)", True),
    ),
    key=("order_id",),
    key_rule="PK__order_payments",
)

ORDER_REVIEWS = Contract(
    "order_reviews",
    source="raw_order_reviews",
    fields=(
        Field("review_id", "uuid"),
        Field("order_id", "uuid", True),
        Field("review_score", "int", True),
        Field("review_comment_title", "varchar(50)"),
        Field("review_comment_message", "varchar(255)"),
        Field("review_creation_date", "timestamp", True),
        Field("review_answer_timestamp", "timestamp", True),
    ),
    checks=(Check("review_score", "review_score", "range", low=1, high=5),),
    key=("review_id",),
    key_rule="PK__order_reviews",
)

ORDERS = Contract(
    "orders",
    source="raw_orders",
    fields=(
        Field("order_id", "uuid"),
        Field("customer_id", "uuid", True),
        Field("order_status", "varchar(11)", True),
        Field("order_purchase_timestamp", "timestamp", True),
        Field("order_approved_at", "timestamp"),
        Field("order_delivered_carrier_date", "timestamp"),
        Field("order_delivered_customer_date", "timestamp"),
        Field("order_estimated_delivery_date", "timestamp", True),
    ),
    key=("order_id",),
    key_rule="PK__orders",
)

PRODUCTS = Contract(
    "products",
    source="raw_products",
    fields=(
        Field("product_id", "uuid"),
        Field("product_category_name", "varchar(60)"),
        Field("product_name_length", "varchar(11)"),
        Field("product_description_lenght", "smallint"),
        Field("product_photos_qty", "smallint"),
        Field("product_weight_g", "int"),
        Field("product_length_cm", "smallint"),
        Field("product_height_cm", "smallint"),
        Field("product_width_cm", "smallint"),
    ),
    key=("product_id",),
    key_rule="PK__products",
)

SELLERS = Contract(
    "sellers",
    source="raw_sellers",
    fields=(
        Field("seller_id", "uuid"),
        Field("seller_zip_code_prefix", "varchar(5)", True),
        Field("seller_city", "varchar(45)", True),
        Field("seller_state", "varchar(2)", True),
    ),
    checks=(_zip("seller_zip_code_prefix"), _state("seller_state")),
    key=("seller_id",),
    key_rule="PK__sellers",
)

CATEGORY_TRANSLATION = Contract(
    "product_category_name_translation",
    source="raw_category_translation",
    fields=(
        Field("product_category_name", "varchar(50)", True),
        Field("product_category_name_english", "varchar(50)", True),
    ),
    key=("product_category_name", "product_category_name_english"),
    key_rule="unique_category_pair",
    key_is_primary=False,
)

# Registry order: tables are recreated and loaded in this sequence.
REGISTRY: tuple[Contract, ...] = (
    CUSTOMERS,
    GEOLOCATION,
    ORDER_ITEMS,
    ORDER_PAYMENTS,
    ORDER_REVIEWS,
    ORDERS,
    PRODUCTS,
    SELLERS,
    CATEGORY_TRANSLATION,
)

CONTRACTS: dict[str, Contract] = {c.name: c for c in REGISTRY}

# Raw extract table holding the landing records of each target table.
RAW_TABLE: dict[str, str] = {c.name: c.source for c in REGISTRY}

# Order items keyed on the order alone, as the row-by-row diagnostic load declares them.
ORDER_ITEMS_BY_ORDER = ORDER_ITEMS.with_key(("order_id",), name="order_items_by_order")

# Payments keyed on (order, sequence), a caller override that keeps every payment of an order.
ORDER_PAYMENTS_BY_SEQUENCE = ORDER_PAYMENTS.with_key(
    ("order_id", "payment_sequential"), rule="PK__order_payments"
)

# Links implied by column names; the schema declares no foreign keys, so orphans are legal.
IMPLIED_LINKS: tuple[tuple[str, str, str, str], ...] = (
    ("orders", "customer_id", "customers", "customer_id"),
    ("order_items", "order_id", "orders", "order_id"),
    ("order_payments", "order_id", "orders", "order_id"),
    ("order_reviews", "order_id", "orders", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("order_items", "seller_id", "sellers", "seller_id"),
    ("products", "product_category_name", "product_category_name_translation", "product_category_name"),
    ("customers", "customer_zip_code_prefix", "geolocation", "geolocation_zip_code_prefix"),
    ("sellers", "seller_zip_code_prefix", "geolocation", "geolocation_zip_code_prefix"),
)
