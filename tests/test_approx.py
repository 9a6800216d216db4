"""Approximate queries stay within their stated error bounds against exact DuckDB answers."""

import math

from larder import queries
from larder.plans import analytics
from larder.plans.sql import oracle
from tests.helpers import duck

FIRST_LOAD = oracle("dm_users").split("\nSELECT user_id")[0]


def test_distinct_users_within_five_percent(spark, sf001):
    con = duck(sf001)
    exact = dict(
        ((r, d), (u, n))
        for r, d, u, n in con.execute(
            FIRST_LOAD
            + """
            SELECT restaurant_id, CAST(order_ts AS DATE), count(DISTINCT user_id), count(*) FROM orders_decoded
            WHERE upper(order_status) = 'CLOSED' AND user_id IS NOT NULL AND restaurant_id IS NOT NULL AND order_ts IS NOT NULL
            GROUP BY ALL"""
        ).fetchall()
    )
    got = {(r.restaurant_id, r.order_date): (r.users, r.orders) for r in queries.approx_distinct_users_daily(spark, sf001).collect()}
    assert got.keys() == exact.keys()
    close = sum(1 for k, (u, n) in exact.items() if abs(got[k][0] - u) <= 0.05 * u)
    assert close >= 0.95 * len(exact)
    assert all(got[k][1] == n and got[k][0] <= n for k, (u, n) in exact.items())


def test_distinct_users_of_small_groups_are_counted_exactly(spark):
    # Orders made up for the test: 40 restaurants with 80 customers a day, who order twice.
    body = """concat('{"date": "2024-01-05 10:00:00", "final_status": "CLOSED", "user": {"id": "u', id % 3200, '"}, "restaurant": {"id": "r', id % 40, '"}}')"""
    orders = spark.range(6400).selectExpr("concat('o', id) AS object_id", f"{body} AS object_value", "timestamp_ntz'2024-01-05 11:00:00' AS update_ts")
    got = analytics.approx_distinct_users_daily(orders).collect()
    assert len(got) == 40 and {(r.users, r.orders) for r in got} == {(80, 160)}


def test_delivery_quantiles_rank_within_one_percent(spark, sf001):
    con = duck(sf001)
    rows = con.execute(
        FIRST_LOAD
        + """
        SELECT json_extract_string(d.item, '$.courier_id'), year(d.delivery_ts), month(d.delivery_ts), epoch_us(d.delivery_ts - o.order_ts) / 1e6
        FROM stg_deliveries_raw d JOIN orders_decoded o ON o.order_key = json_extract_string(d.item, '$.order_id')
        WHERE o.order_ts IS NOT NULL AND o.restaurant_id IS NOT NULL"""
    ).fetchall()
    groups = {}
    for c, y, m, s in rows:
        groups.setdefault((c, y, m), []).append(s)
    got = {(r.courier_id, r.year, r.month): r for r in queries.approx_delivery_time_quantiles(spark, sf001).collect()}
    assert got.keys() == groups.keys()
    for k, vals in groups.items():
        vals.sort()
        n = len(vals)
        assert got[k].deliveries == n
        for q, est in ((0.5, got[k].p50), (0.9, got[k].p90)):
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if abs(v - est) < 1e-6]
            assert ranks, (k, q, est)
            assert min(abs(r - exact_rank) for r in ranks) <= max(0.01 * n, 1)


def test_top_dishes_thresholds(spark, sf001):
    con = duck(sf001)
    exact = dict(con.execute(oracle("fct_product_sales").split("\nSELECT product_id")[0] + "\nSELECT product_id, sum(quantity) FROM chosen_lines GROUP BY 1").fetchall())
    n = sum(exact.values())
    got = {r.product_id: r.quantity for r in queries.approx_top_dishes(spark, sf001).collect()}
    for p, qty in exact.items():
        if qty > 0.001 * n:
            assert p in got and abs(got[p] - qty) <= 0.0001 * n
        if qty < 0.0009 * n:
            assert p not in got


def test_landed_documents_are_canonical(spark, sf0001):
    df = queries.land_documents(spark, sf0001)
    rows = df.collect()
    import json

    for r in rows:
        assert json.loads(r.canonical) == json.loads(r.payload)
    by_value = {}
    for r in rows:
        by_value.setdefault(json.dumps(json.loads(r.payload), sort_keys=True), set()).add(r.canonical)
    assert all(len(v) == 1 for v in by_value.values())
