"""Reports over the loaded tables: one row per order, monthly sales per category, and how far lines were shipped.

Lines, payments and reviews are added up per order before they are joined, so that
they never multiply each other, and each is shuffled once, by order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..commerce import (CATEGORY_TRANSLATION, CUSTOMERS, GEOLOCATION, ORDER_ITEMS, ORDER_PAYMENTS_BY_SEQUENCE, ORDER_REVIEWS, ORDERS,
                        PRODUCTS, SELLERS)
from ..contracts import Contract
from ..operators.refresh import full_refresh_tolerant
from ..session import fresh_database, qualified
from ..sources.raw import read_records

MONEY = "decimal(18,2)"
EARTH_RADIUS_KM = 6371


def _loaded(spark: SparkSession, source_dir: str, contracts: Sequence[Contract]) -> list[DataFrame]:
    """The tables of ``contracts`` as a tolerant load leaves them."""
    database = fresh_database(spark, "sales")
    full_refresh_tolerant(spark, contracts, lambda c: read_records(spark, source_dir, c), database=database)
    return [spark.table(qualified(database, c.name)) for c in contracts]


def _total(column: str) -> Column:
    return F.sum(column).cast(MONEY)


def order_facts(orders: DataFrame, customers: DataFrame, items: DataFrame, payments: DataFrame, reviews: DataFrame) -> DataFrame:
    """One row per order with its customer, lines, payments and reviews; ``balance`` is what was paid beyond its value."""
    lines = items.groupBy("order_id").agg(F.count("*").alias("items"), F.count_distinct("seller_id").alias("sellers"),
                                          _total("price").alias("items_value"), _total("freight_value").alias("freight_value"))
    paid = payments.groupBy("order_id").agg(F.count("*").alias("payments"), _total("payment_value").alias("paid_value"))
    rated = reviews.groupBy("order_id").agg(F.count("*").alias("reviews"), F.avg("review_score").alias("review_score"))
    people = customers.select("customer_id", "customer_unique_id", "customer_state")
    facts = orders.join(people, "customer_id", "left").join(lines, "order_id", "left").join(paid, "order_id", "left").join(rated, "order_id", "left")
    facts = facts.fillna(0, ["items", "sellers", "items_value", "freight_value", "payments", "paid_value", "reviews"])
    balance = (F.col("paid_value") - F.col("items_value") - F.col("freight_value")).cast(MONEY)
    return facts.select("order_id", "order_status", "order_purchase_timestamp", "customer_unique_id", "customer_state", "items", "sellers",
                        *[F.col(c).cast(MONEY).alias(c) for c in ("items_value", "freight_value")], "payments",
                        F.col("paid_value").cast(MONEY).alias("paid_value"), balance.alias("balance"), "reviews", "review_score")


def category_sales(items: DataFrame, orders: DataFrame, products: DataFrame, translations: DataFrame) -> DataFrame:
    """Lines, orders and value per product category and month of purchase, with the category's English names."""
    months = orders.select("order_id", F.trunc("order_purchase_timestamp", "month").alias("month"))
    sold = items.join(months, "order_id").join(products.select("product_id", "product_category_name"), "product_id", "left")
    # First per order, so that distinct orders need no second shuffle of lines.
    per_order = sold.groupBy("product_category_name", "month", "order_id").agg(
        F.count("*").alias("lines"), _total("price").alias("items_value"), _total("freight_value").alias("freight_value"))
    sales = per_order.groupBy("product_category_name", "month").agg(
        F.sum("lines").alias("lines"), F.count("*").alias("orders"), _total("items_value").alias("items_value"), _total("freight_value").alias("freight_value"))
    names = translations.groupBy("product_category_name").agg(F.sort_array(F.collect_set("product_category_name_english")).alias("english_names"))
    return sales.join(names, "product_category_name", "left").select(
        "product_category_name", "month", F.coalesce("english_names", F.array().cast("array<string>")).alias("english_names"),
        "lines", "orders", "items_value", "freight_value")


def _prefix(column: str) -> Column:
    """A zip prefix without leading zeros, which some extracts have lost."""
    return F.ltrim(F.col(column).cast("string"), F.lit("0"))


def prefix_places(geolocation: DataFrame) -> DataFrame:
    """Mean latitude and longitude of every zip ``prefix``, from its rows with possible coordinates."""
    lat, lng = (F.col(f"geolocation_{c}").cast("double") for c in ("lat", "lng"))
    return (geolocation.filter(lat.between(-90, 90) & lng.between(-180, 180)).groupBy(_prefix("geolocation_zip_code_prefix").alias("prefix"))
            .agg(F.avg(lat).alias("lat"), F.avg(lng).alias("lng")))


def _distance_km(a: str, b: str) -> Column:
    """Great-circle distance between the places in the struct columns ``a`` and ``b``."""
    lat, other = F.radians(f"{a}.lat"), F.radians(f"{b}.lat")
    across = F.radians(F.col(f"{a}.lng") - F.col(f"{b}.lng"))
    chord = F.sin((lat - other) / 2) ** 2 + F.cos(lat) * F.cos(other) * F.sin(across / 2) ** 2
    # Rounding may take the chord of opposite places beyond 1; least() alone would turn a missing place into 1.
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.when(chord > 1, 1.0).otherwise(chord)))


def shipping(items: DataFrame, orders: DataFrame, customers: DataFrame, sellers: DataFrame, geolocation: DataFrame) -> DataFrame:
    """One row per order line: distance from seller to customer, freight, and calendar days from purchase to delivery."""
    places = prefix_places(geolocation).select("prefix", F.struct("lat", "lng").alias("place"))

    def placed(people: DataFrame, who: str) -> DataFrame:
        found = people.select(f"{who}_id", _prefix(f"{who}_zip_code_prefix").alias("prefix")).join(places, "prefix", "left")
        return found.select(f"{who}_id", F.col("place").alias(f"{who}_place"))

    days = F.datediff("order_delivered_customer_date", "order_purchase_timestamp")
    bought = orders.select("order_id", "customer_id", days.alias("delivery_days")).join(placed(customers, "customer"), "customer_id", "left")
    lines = items.select("order_id", "order_item_id", "seller_id", "freight_value")
    lines = lines.join(bought, "order_id", "left").join(placed(sellers, "seller"), "seller_id", "left")
    return lines.select("order_id", "order_item_id", _distance_km("seller_place", "customer_place").alias("distance_km"), "freight_value", "delivery_days")


def order_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every loaded order of the raw extracts with its customer, lines, payments and reviews."""
    return order_facts(*_loaded(spark, source_dir, (ORDERS, CUSTOMERS, ORDER_ITEMS, ORDER_PAYMENTS_BY_SEQUENCE, ORDER_REVIEWS)))


def category_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly sales of every product category of the raw extracts."""
    return category_sales(*_loaded(spark, source_dir, (ORDER_ITEMS, ORDERS, PRODUCTS, CATEGORY_TRANSLATION)))


def shipping_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every loaded order line of the raw extracts with the distance it was shipped."""
    return shipping(*_loaded(spark, source_dir, (ORDER_ITEMS, ORDERS, CUSTOMERS, SELLERS, GEOLOCATION)))
