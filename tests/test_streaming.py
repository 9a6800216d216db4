"""Streams cut into several micro-batches, stopped and restarted, end where one-shot loads end."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from larder.plans.firstload import FirstLoad
from larder.sources.tables import table_path
from larder.store import Store
from larder.streaming import ingest
from tests.helpers import duck


def _split(root: str, name: str, order: str, pieces: int, folder: str) -> list[str]:
    t = pq.read_table(table_path(root, name)).sort_by(order)
    n = t.num_rows
    paths = []
    for i in range(pieces):
        p = os.path.join(folder, f"piece-{i:03d}.parquet")
        paths.append(p)
        pq.write_table(t.slice(i * n // pieces, (i + 1) * n // pieces - i * n // pieces), p)
    return paths


def _run(spark, store, folder, schema, starter, ck):
    stream = ingest.file_stream(spark, folder, schema, max_files=1)
    starter(store, stream, ck).awaitTermination()


def test_outbox_stream_with_restart_equals_source(spark, sf0001):
    src = tempfile.mkdtemp(prefix="feed-")
    staged = tempfile.mkdtemp(prefix="later-")
    paths = _split(sf0001, "bonus_outbox", "id", 4, staged)
    schema = spark.read.parquet(table_path(sf0001, "bonus_outbox")).schema
    root, ck = tempfile.mkdtemp(prefix="wh-"), tempfile.mkdtemp(prefix="ck-")
    for p in paths[:2]:
        os.rename(p, os.path.join(src, os.path.basename(p)))
    _run(spark, Store(spark, root), src, schema, ingest.ingest_outbox, ck)
    for p in paths[2:]:
        os.rename(p, os.path.join(src, os.path.basename(p)))
    store = Store(spark, root)  # restart: a new process would read the recorded state
    _run(spark, store, src, schema, ingest.ingest_outbox, ck)
    want = spark.read.parquet(table_path(sf0001, "bonus_outbox"))
    got = store.read("stg_bonus_events")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert store.position("stream_ingest_outbox") >= 1


def test_replayed_batch_changes_nothing(spark, sf0001):
    store = Store(spark, tempfile.mkdtemp(prefix="wh-"))
    rows = spark.read.parquet(table_path(sf0001, "bonus_outbox")).limit(10)
    fn = ingest.idempotent(store, "s", lambda b: store.write("stg_bonus_events", b))
    fn(rows, 0)
    folders = store.folders("stg_bonus_events")
    fn(rows, 0)
    assert store.folders("stg_bonus_events") == folders


def test_document_stream_equals_one_shot_staging(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="docs-")
    _split(sf0001, "order_docs", "exported_at", 3, folder)
    schema = spark.read.parquet(table_path(sf0001, "order_docs")).schema
    store = Store(spark, tempfile.mkdtemp(prefix="wh-"))
    _run(spark, store, folder, schema, lambda s, st, ck: ingest.ingest_documents(s, "stg_orders", st, ck), tempfile.mkdtemp(prefix="ck-"))
    want = FirstLoad(spark, sf0001).stg_orders.select("object_id", "object_value", "update_ts")
    got = store.read("stg_orders")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_tips_hourly_stream_matches_brute_force(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="deliv-")
    _split(sf0001, "delivery_feed", "fetched_at", 3, folder)
    schema = spark.read.parquet(table_path(sf0001, "delivery_feed")).schema
    store = Store(spark, tempfile.mkdtemp(prefix="wh-"))
    _run(spark, store, folder, schema, ingest.maintain_tips_hourly, tempfile.mkdtemp(prefix="ck-"))
    got = {(r.courier_id, r.hour_start): (r.deliveries, r.tips) for r in ingest.tips_hourly(store).collect()}
    con = duck(sf0001)
    sql = """
      WITH d AS (
        SELECT item, row_number() OVER (PARTITION BY json_extract_string(item, '$.delivery_id') ORDER BY fetched_at DESC, item DESC) AS rn
        FROM delivery_feed WHERE TRY_CAST(json_extract_string(item, '$.delivery_ts') AS TIMESTAMP) IS NOT NULL)
      SELECT json_extract_string(item, '$.courier_id') AS c,
             date_trunc('hour', CAST(json_extract_string(item, '$.delivery_ts') AS TIMESTAMP)) AS h, count(*) AS n,
             sum(CASE WHEN json_type(item, '$.tip_sum') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract_string(item, '$.tip_sum') AS DECIMAL(14,2)) END) AS tips
      FROM d WHERE rn = 1 GROUP BY 1, 2"""
    want = {(c, h): (n, t) for c, h, n, t in con.execute(sql).fetchall()}
    assert got.keys() == want.keys()
    for k, (n, t) in want.items():
        assert got[k][0] == n and got[k][1] == (t if t is not None else 0)


def test_stream_driven_refresh_equals_first_load_settlement(spark, sf0001):
    from larder import queries

    got = queries.stream_warehouse_refresh(spark, sf0001)
    want = queries.settlement_report(spark, sf0001)
    cols = want.columns
    assert got.select(*cols).exceptAll(want).count() == 0 and want.exceptAll(got.select(*cols)).count() == 0


def test_folder_tables_are_read_and_a_failed_batch_runs_again(spark, sf0001, tmp_path):
    rows = spark.read.parquet(f"{sf0001}/bonus_outbox.parquet")
    rows.repartition(3).write.parquet(str(tmp_path / "in" / "bonus_outbox.parquet"))
    store = Store(spark, str(tmp_path / "store"))
    seen = []

    def apply(batch):
        seen.append(batch.count())
        if len(seen) == 2:
            raise RuntimeError("stopped for the test")

    def run():
        stream = ingest.table_stream(spark, str(tmp_path / "in"), "bonus_outbox", max_files=1)
        ingest.start(stream, ingest.idempotent(store, "test", apply), str(tmp_path / "checkpoint")).awaitTermination()

    with pytest.raises(Exception, match="stopped for the test"):
        run()
    run()
    assert len(seen) == 4 and seen[1] == seen[2]
    assert seen[0] + seen[2] + seen[3] == rows.count()
