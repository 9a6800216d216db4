"""The small warehouse of ``tests.example``, with every expected figure written out."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from larder.operators.quality import DataQualityError, quarantined
from larder.plans import reports, runs
from larder.plans.erasure import erase_customer
from larder.plans.lookback import load_sales
from larder.plans.refresh import refresh
from tests import example as ex

FEBRUARY = dt.date(2024, 2, 15)


@pytest.fixture(scope="module")
def store(spark):
    s = runs.new_store(spark, "example")
    refresh(s, ex.first_batch(spark), FEBRUARY)
    return s


def settlement(store) -> dict:
    money = ("orders_total_sum", "orders_bonus_payment_sum", "orders_bonus_granted_sum", "order_processing_fee", "restaurant_reward_sum")
    return {(r.restaurant_id, str(r.settlement_date)): (r.orders_count, *(r[c] for c in money)) for r in store.read("settlement_report").collect()}


def ledger(rows) -> dict:
    money = ("orders_total_sum", "rate_avg", "order_processing_fee", "courier_order_sum", "courier_tips_sum", "courier_reward_sum")
    return {r.courier_id: (r.orders_count, *(r[c] for c in money)) for r in rows.collect()}


def test_first_load(spark, store):
    sizes = {"dm_users": 2, "dm_couriers": 2, "dm_restaurants": 2, "dm_products": 3, "dm_timestamps": 10, "dm_orders": 5, "fct_product_sales": 5, "dm_deliveries": 5}
    assert {t: store.read(t).count() for t in sizes} == sizes
    assert settlement(store) == {
        ("r1", "2024-01-10"): (2, D("1600.10"), D(100), D(75), D("400.03"), D("1100.08")),
        ("r2", "2024-01-31"): (1, D(6000), D(500), D(275), D(1500), D(4000)),
        ("r2", "2024-02-01"): (1, D(3000), D(0), D(150), D(750), D(2250)),
    }
    assert ledger(store.read("courier_ledger")) == {
        "c1": (2, D("1600.10"), D("4.33"), D("400.03"), D(450), D(100), D(545)),
        "c2": (2, D(6000), D("4.50"), D(1500), D(480), D(210), D("679.50")),
    }
    tables = [store.read(t) for t in ("dm_deliveries", "dm_orders", "dm_couriers", "fct_product_sales")]
    assert ledger(reports.courier_ledger(*tables, FEBRUARY, "order").rows) == {
        "c1": (2, D("1600.10"), D("4.00"), D("400.03"), D(300), D(50), D("347.50")),
        "c2": (2, D(6000), D("4.50"), D(1500), D(655), D(210), D("854.50")),
    }


def test_second_batch_versions_what_changed_and_loads_late_records(spark):
    store = runs.new_store(spark, "example-2")
    refresh(store, ex.first_batch(spark), FEBRUARY)
    late = ex.doc("2023-12-31 10:00:00", "2024-02-08 00:00:00", _id="u3", name="Late", login="late")
    second = ex.batch(
        spark,
        restaurant_docs=[
            ex.restaurant("r1", "Dumplings", "2024-02-05 10:00:00", {"p1": 550.00, "p2": 100.10}),
            ex.restaurant("r2", "Grill and more", "2024-02-06 08:00:00", {"p3": 3000.00}),
        ],
        user_docs=[ex.user("u1", "2024-02-06 00:00:00", login="new"), late],
        courier_feed=[ex.courier("c1", "2024-02-07 00:00:00", "Ada"), ex.courier("c2", "2024-02-07 00:00:00", "Bob")],
        order_docs=[ex.order("o6", "u9", "r1", "2024-02-07 12:00:00", "CLOSED")],
        # Sent again with an old time and another rating: the correction counts.
        delivery_feed=[ex.delivery("d2", "o2", "c1", "2024-01-10 19:00:00", 4, 0, fetched="2024-02-07 00:00:00")],
    )
    refresh(store, second, FEBRUARY)
    closed = {(r.product_id, str(r.active_to)) for r in store.read("dm_products").where("active_to < '2099-01-01'").collect()}
    assert closed == {("p1", "2024-02-05 09:59:59.999999"), ("p3", "2024-02-06 07:59:59.999999")}
    assert store.read("dm_restaurants").count() == 3 and store.read("dm_products").count() == 5
    assert {r.user_id: r.user_login for r in store.read("dm_users").collect()} == {"u1": "new", "u2": "login-u2", "u3": "late"}
    assert {r.object_id: r.processed_ts.month for r in store.read("stg_couriers").collect()} == {"c1": 1, "c2": 2}
    assert [tuple(r) for r in store.read("lookup_misses").collect()] == [("dm_orders", "o6", "user", "u9")]
    assert {r.delivery_id: r.rate for r in store.read("dm_deliveries").collect()}["d2"] == 4
    assert settlement(store)["r1", "2024-01-10"] == (1, D("100.10"), D(0), D(5), D("25.03"), D("75.08"))
    assert settlement(store)["r2", "2024-01-31"][-1] == 4000


def bad_batch(spark):
    start = "2024-01-01 00:00:00"
    return ex.batch(
        spark,
        user_docs=[ex.user("u1"), ex.doc(start, _id="u2", name="No login", login=None)],
        restaurant_docs=[ex.restaurant("r1", "Dumplings", start, {"p1": "5,00", "p2": 7}), ex.doc(start, _id="r2", menu=[])],
        courier_feed=[ex.courier("c1", start, "Ada"), ex.courier("c2", start, None)],
        order_docs=[ex.order("o1", "u1", "r1", "2024-01-10 12:00:00", "CLOSED")],
        bonus_outbox=[
            ex.event(1, "o1", "2024-01-10 12:00:00", ("p2", 1, 7, 7, 90, 0), ("p1", 2.5, 5, 5, 0, 0)),
            (2, ex.ts("2024-01-11 00:00:00"), "bonus_transaction", '{"order_id": "o'),
        ],
        delivery_feed=[
            ex.delivery("d1", "o1", "c1", "2024-01-10 12:40:00", 7, 50),
            ex.delivery("d2", "o1", "c1", "soon", 5, 50, fetched="2024-01-10 12:40:00"),
            ex.delivery("d3", "o1", "c1", "2024-01-10 12:50:00", 0, 0),
        ],
    )


def test_refused_records_are_set_aside_once_and_leave_when_mended(spark):
    store = runs.new_store(spark, "refused")
    refresh(store, bad_batch(spark), None)
    want = {
        ("dm_users", "u2"), ("dm_restaurants", "r2"), ("dm_couriers", "c2"), ("dm_products", "r1/p1"), ("fct_product_sales", "1/1"), ("fct_product_sales", "2"),
        ("stg_deliveries", "d2"), ("dm_deliveries", "d1"), ("settlement_report", "r1/2024-01-10"), ("courier_ledger_all_months", "c1/2024-01"),
    }
    found = quarantined(store).collect()
    assert {(r.job, r.record_key) for r in found} == want and len(found) == len(want) and all(r.reason for r in found)
    refresh(store, bad_batch(spark), None)
    assert quarantined(store).count() == len(want)
    refresh(store, ex.batch(spark, user_docs=[ex.user("u2", "2024-01-05 00:00:00")]), None)
    assert {(r.job, r.record_key) for r in quarantined(store).collect()} == want - {("dm_users", "u2")}


def test_a_refused_record_can_fail_the_load_and_changes_nothing(spark):
    store = runs.new_store(spark, "failing")
    refresh(store, ex.batch(spark, user_docs=[ex.user("u1")]), None, layers=("stg", "dds"), on_refused="fail")
    with pytest.raises(DataQualityError, match="stg_deliveries refuses 'd2'"):
        refresh(store, bad_batch(spark), None, on_refused="fail")
    assert store.read("dm_users").count() == store.read("stg_users").count() == 1 and not store.read("dm_couriers").count()
    assert store.cursor("stg_bonus_events") is None and quarantined(store).count() == 0


def test_erased_data_stays_away_and_payouts_stay_equal(spark):
    store = runs.new_store(spark, "erase")
    refresh(store, ex.first_batch(spark), FEBRUARY)
    before = settlement(store), ledger(store.read("courier_ledger"))
    records = {tuple(r) for r in erase_customer(store, "u1").collect()}
    assert records == {("stg_users", "u1"), ("dm_users", "u1"), *((t, d) for t in ("stg_deliveries", "dm_deliveries") for d in ("d1", "d3"))}
    assert erase_customer(store, "nobody").count() == 0
    again = ex.batch(
        spark, user_docs=[ex.user("u1", "2024-03-01 00:00:00", login="back")], delivery_feed=[ex.delivery("d1", "o1", "c1", "2024-01-10 12:40:00", 5, 50, fetched="2024-03-01 00:00:00")]
    )
    refresh(store, again, FEBRUARY)
    assert {r.user_id: (r.user_name, r.user_login) for r in store.read("dm_users").collect()} == {"u1": ("erased", "erased"), "u2": ("Name of u2", "login-u2")}
    addresses = {r.delivery_id: r.address for r in store.read("dm_deliveries").collect()}
    assert addresses == {"d1": "erased", "d2": "Street d2", "d3": "erased", "d4": "Street d4", "d5": "Street d5"}
    staged = store.read("stg_users").unionByName(store.read("stg_deliveries"), allowMissingColumns=True)
    assert staged.where(F.col("object_value").rlike("login-u1|back|Name of u1|Street d[13]")).count() == 0
    assert (settlement(store), ledger(store.read("courier_ledger"))) == before


def test_sales_runs_that_look_back_keep_the_newest_event(spark):
    store = runs.new_store(spark, "lookback")
    first = ex.first_batch(spark)
    refresh(store, ex.batch(spark), None, layers=("stg",))
    refresh(store, type(first)(**{**vars(first), "bonus_outbox": first.bonus_outbox.limit(0)}), None, layers=("stg", "dds"))
    load_sales(store, first.bonus_outbox.where("id <= 3"))
    late = [ex.event(5, "o3", "2024-01-30 00:00:00", ("p3", 9, 1, 9, 0, 0)), ex.event(6, "o2", "2024-01-30 00:00:00", ("p1", 3, 500, 1500, 0, 0)), ex.event(7, "o1", "2024-01-20 00:00:00", ("p1", 7, 1, 7, 0, 0))]
    arrived = first.bonus_outbox.unionByName(spark.createDataFrame(late, first.bonus_outbox.schema))
    load_sales(store, arrived)
    want = {("o1", "p1"): 2, ("o1", "p2"): 1, ("o2", "p1"): 3, ("o3", "p3"): 2, ("o5", "p3"): 1}
    for _ in range(2):
        assert {(r.order_key, r.product_id): r["count"] for r in store.read("fct_product_sales").collect()} == want
        load_sales(store, arrived)
    assert str(store.cursor("fct_product_sales_lookback")) == "2024-02-01 00:00:00"
