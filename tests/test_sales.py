"""The sales reports agree with adding up the loaded rows one by one."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from tablegate.plans import loads, sales

from .compare import spark_rows

ZERO = Decimal("0.00")


def by(rows, column):
    groups = defaultdict(list)
    for r in rows:
        groups[r[column]].append(r)
    return groups


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_reports(spark, data_root, scale):
    source = str(data_root / scale)
    orders, items = (load(spark, source).collect() for load in (loads.load_orders, loads.load_order_items))
    customers = {r.customer_id: r for r in loads.load_customers(spark, source).collect()}
    lines = by(items, "order_id")
    payments = by(loads.load_order_payments_by_sequence(spark, source).collect(), "order_id")
    reviews = by(loads.load_order_reviews(spark, source).collect(), "order_id")
    expected = Counter()
    for o in orders:
        own, paid, rated, who = lines[o.order_id], payments[o.order_id], reviews[o.order_id], customers.get(o.customer_id)
        value, freight, total = (sum((r[c] for r in rows), ZERO) for rows, c in ((own, "price"), (own, "freight_value"), (paid, "payment_value")))
        score = round(sum(r.review_score for r in rated) / len(rated), 9) if rated else None
        expected[(o.order_id, o.order_status, o.order_purchase_timestamp.isoformat(), who and who.customer_unique_id, who and who.customer_state,
                  len(own), len({r.seller_id for r in own}), str(value.normalize()), str(freight.normalize()), len(paid), str(total.normalize()),
                  str((total - value - freight).normalize()), len(rated), score)] += 1
    assert spark_rows(sales.order_report(spark, source)) == expected

    category = {r.product_id: r.product_category_name for r in loads.load_products(spark, source).collect()}
    english = by(loads.load_category_translation(spark, source).collect(), "product_category_name")
    bought = {o.order_id: o.order_purchase_timestamp for o in orders}
    groups = defaultdict(list)
    for r in items:
        if r.order_id in bought:
            groups[(category.get(r.product_id), dt.date(bought[r.order_id].year, bought[r.order_id].month, 1))].append(r)
    got = {(r.product_category_name, r.month): tuple(r)[2:] for r in sales.category_report(spark, source).collect()}
    assert got == {key: (sorted({t.product_category_name_english for t in english.get(key[0], ())}), len(rows), len({r.order_id for r in rows}),
                         sum((r.price for r in rows), ZERO), sum((r.freight_value for r in rows), ZERO)) for key, rows in groups.items()}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_shipping(spark, data_root, scale):
    source = str(data_root / scale)
    orders, customers, sellers = ({r[key]: r for r in load(spark, source).collect()} for load, key in (
        (loads.load_orders, "order_id"), (loads.load_customers, "customer_id"), (loads.load_sellers, "seller_id")))
    found = defaultdict(list)
    for r in loads.load_geolocation(spark, source).collect():
        lat, lng = r.geolocation_lat, r.geolocation_lng
        if lat is not None and lng is not None and abs(lat) <= 90 and abs(lng) <= 180:
            found[str(r.geolocation_zip_code_prefix).zfill(5)].append((float(lat), float(lng)))

    def place(row, column):
        points = found.get(str(row[column]).zfill(5)) if row else None
        if not points:
            return None
        lat, lng = (math.radians(math.fsum(p[k] for p in points) / len(points)) for k in (0, 1))
        return math.cos(lat) * math.cos(lng), math.cos(lat) * math.sin(lng), math.sin(lat)

    got = {(r.order_id, r.order_item_id): r for r in sales.shipping_report(spark, source).collect()}
    items = loads.load_order_items(spark, source).collect()
    assert len(got) == len(items)
    for r in items:
        line, order = got[r.order_id, r.order_item_id], orders.get(r.order_id)
        ends = place(sellers.get(r.seller_id), "seller_zip_code_prefix"), place(order and customers.get(order.customer_id), "customer_zip_code_prefix")
        # Twice the angle whose sine is half the straight line between both places.
        expected = 2 * 6371 * math.asin(min(1.0, math.dist(*ends) / 2)) if all(ends) else None
        assert line.distance_km == (expected if expected is None else pytest.approx(expected, abs=1e-4))
        times = (order.order_purchase_timestamp, order.order_delivered_customer_date) if order else (None, None)
        assert line.delivery_days == ((times[1].date() - times[0].date()).days if all(times) else None)
        assert line.freight_value == r.freight_value


def test_distances_of_known_places(spark):
    # Made-up shops and buyers: a quarter of the equator apart, opposite each other, at one place, and without coordinates.
    places = spark.createDataFrame([("01037", 0.0, 10.0), ("1037", 0.0, -10.0), ("20000", 0.0, 90.0), ("30000", 0.0, 180.0), ("30000", 95.0, 0.0), ("40000", None, 1.0)],
                                   "geolocation_zip_code_prefix string, geolocation_lat double, geolocation_lng double")
    customers = spark.createDataFrame([("a", "20000"), ("b", "30000"), ("c", "1037"), ("d", "40000")], "customer_id string, customer_zip_code_prefix string")
    sellers = spark.createDataFrame([("s", "01037")], "seller_id string, seller_zip_code_prefix string")
    orders = spark.createDataFrame([(c, c, dt.datetime(2020, 1, 1, 23), dt.datetime(2020, 1, 3, 1)) for c in "abcd"],
                                   "order_id string, customer_id string, order_purchase_timestamp timestamp, order_delivered_customer_date timestamp")
    items = spark.createDataFrame([(o, 1, "s", 1.0) for o in "abcde"], "order_id string, order_item_id int, seller_id string, freight_value double")
    got = {r.order_id: (r.distance_km, r.delivery_days) for r in sales.shipping(items, orders, customers, sellers, places).collect()}
    half = math.pi * 6371
    assert got == {"a": (pytest.approx(half / 2), 2), "b": (pytest.approx(half), 2), "c": (pytest.approx(0), 2), "d": (None, 2), "e": (None, None)}
