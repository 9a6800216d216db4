"""Stored runs: reruns change nothing, two staging batches equal a one-shot load up to cursor skips."""

import datetime as dt

from larder.plans import runs
from larder.plans.firstload import FirstLoad
from tests.helpers import duck

T = dt.datetime(2024, 2, 15)


def test_rerun_without_new_rows_changes_nothing(spark, sf0001):
    out = runs.refresh_and_rerun(spark, sf0001).collect()
    assert out and all(r.changed_rows == 0 and r.rows_first == r.rows_rerun for r in out)
    first = {r.table_name: r.rows_first for r in out}
    w = FirstLoad(spark, sf0001)
    assert first["dm_orders"] == w.dm_orders.count()
    assert first["fct_product_sales"] == w.fct_product_sales.count()


def test_two_staging_batches(spark, sf0001):
    got = {(r.job, r.object_key): r.version_ts for r in runs.staging_two_batches(spark, sf0001).collect()}
    w = FirstLoad(spark, sf0001)
    for job, df, key, ts in (
        ("stg_bonus_events", w.stg_bonus_events, "id", "event_ts"),
        ("stg_deliveries", w.stg_deliveries, "object_id", "delivery_ts"),
        ("stg_couriers", w.stg_couriers, "object_id", "processed_ts"),
    ):
        want = {(job, str(r[key])): r[ts] for r in df.collect()}
        assert {k: v for k, v in got.items() if k[0] == job} == want
    con = duck(sf0001)
    for job, table in (("stg_users", "user_docs"), ("stg_restaurants", "restaurant_docs"), ("stg_orders", "order_docs")):
        sql = f"""
          WITH b1 AS (SELECT * FROM {table} WHERE exported_at < TIMESTAMP '2024-02-15 00:00:00' AND update_ts > TIMESTAMP '2022-01-01 00:00:00'),
               c AS (SELECT coalesce(max(update_ts), TIMESTAMP '2022-01-01 00:00:00') AS m FROM b1),
               b2 AS (SELECT * FROM {table} WHERE exported_at >= TIMESTAMP '2024-02-15 00:00:00' AND update_ts > (SELECT m FROM c)),
               u AS (SELECT * FROM b1 UNION ALL SELECT * FROM b2)
          SELECT object_id, max(update_ts) FROM u GROUP BY object_id"""
        want = {(job, o): ts for o, ts in con.execute(sql).fetchall()}
        assert {k: v for k, v in got.items() if k[0] == job} == want


def test_retry_loads_records_whose_orders_arrive_later(spark, sf0001):
    from dataclasses import replace

    from pyspark.sql import functions as F

    from larder.plans.refresh import Batch, refresh
    from larder.sources.tables import Sources

    store = runs.new_store(spark, "retry-test")
    full = Batch.from_sources(Sources(spark, sf0001))
    no_orders = replace(full, order_docs=full.order_docs.where(F.lit(False)))
    only_orders = replace(
        full,
        **{f: getattr(full, f).where(F.lit(False)) for f in Batch.__dataclass_fields__ if f != "order_docs"},
    )
    refresh(store, no_orders, runs.DEFAULT_RUN_DATE, layers=("stg", "dds"))
    assert store.read("fct_product_sales").count() == 0
    assert store.read("lookup_misses").where(F.col("job") == "fct_product_sales").count() > 0
    refresh(store, only_orders, runs.DEFAULT_RUN_DATE, layers=("stg", "dds"), retry=True)
    w = FirstLoad(spark, sf0001)
    for table, df, key in (
        ("dm_orders", w.dm_orders, ["order_key"]),
        ("dm_deliveries", w.dm_deliveries, ["delivery_id"]),
        ("fct_product_sales", w.fct_product_sales, ["product_id", "order_key"]),
    ):
        got = store.read(table).select(*key)
        want = df.select(*key)
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0, table


def test_differences_count_rows_and_repeats(spark):
    before = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (3, "c")], "id int, name string")
    after = spark.createDataFrame([(1, "a"), (2, None), (3, "d")], "id int, name string")
    assert runs._differences(before, after) == (4, 3, 3)
    assert runs._differences(before.limit(0), after.limit(0)) == (0, 0, 0)
