"""Operators checked against brute-force versions on small rows built here, odd rows included."""

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from larder.functions import json as J
from larder.functions.money import ratio_half_up
from larder.operators.dedup import latest_per_key
from larder.operators.merge import insert_if_absent, scd2_changes, upsert

T = dt.datetime


def test_latest_per_key_picks_greatest_and_collapses_repeats(spark):
    rows = [("a", T(2024, 1, 1), "x"), ("a", T(2024, 1, 2), "y"), ("a", T(2024, 1, 2), "y"), ("b", T(2024, 1, 1), "z"), ("c", None, "n")]
    df = spark.createDataFrame(rows, "k string, ts timestamp_ntz, v string")
    got = sorted(tuple(r) for r in latest_per_key(df, ["k"], ["ts"]).collect())
    assert got == [("a", T(2024, 1, 2), "y"), ("b", T(2024, 1, 1), "z"), ("c", None, "n")]


def test_ratio_half_up_is_exact(spark):
    cases = [(449, 100), (4495, 1000), (1, 3), (2, 3), (0, 5), (44949999, 10_000_000), (5, 1)]
    df = spark.createDataFrame(cases, "n long, d long")
    got = [r[0] for r in df.select(ratio_half_up(F.col("n"), F.col("d"), 2)).collect()]
    want = [(Decimal(n) / Decimal(d)).quantize(Decimal("0.01"), rounding="ROUND_HALF_UP") for n, d in cases]
    assert got == want


def test_upsert_and_insert_if_absent(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    rows = spark.createDataFrame([(2, "B"), (3, "c")], "k int, v string")
    assert sorted(tuple(r) for r in upsert(target, rows, ["k"]).collect()) == [(1, "a"), (2, "B"), (3, "c")]
    dup = spark.createDataFrame([(3, "c"), (3, "c"), (1, "z")], "k int, v string")
    assert sorted(tuple(r) for r in insert_if_absent(target, dup, ["k"]).collect()) == [(3, "c")]


def test_scd2_changes_closes_and_opens(spark):
    open_end = T(2099, 12, 31)
    current = spark.createDataFrame(
        [("r1", "Dumplings", T(2024, 1, 1), open_end), ("r2", "Grill", T(2024, 1, 1), open_end)],
        "restaurant_id string, restaurant_name string, active_from timestamp_ntz, active_to timestamp_ntz",
    )
    changes = spark.createDataFrame(
        [("r1", "Dumplings", T(2024, 2, 5)), ("r2", "Grill ", T(2024, 2, 6, 8)), ("r3", "New", T(2024, 2, 7))],
        "restaurant_id string, restaurant_name string, active_from timestamp_ntz",
    )
    got = sorted(tuple(r) for r in scd2_changes(current, changes, ["restaurant_id"], ["restaurant_name"]).collect())
    assert got == [
        ("r2", "Grill", T(2024, 1, 1), T(2024, 2, 6, 7, 59, 59, 999999)),
        ("r2", "Grill ", T(2024, 2, 6, 8), open_end),
        ("r3", "New", T(2024, 2, 7), open_end),
    ]
    replay = spark.createDataFrame([("r1", "Other", T(2023, 12, 1))], "restaurant_id string, restaurant_name string, active_from timestamp_ntz")
    assert scd2_changes(current, replay, ["restaurant_id"], ["restaurant_name"]).count() == 0


def test_canonical_json_laws(spark):
    texts = [
        '{"b": 2, "a": {"y": [1, 2.50], "x": "Ωmega "}}',
        '{"a": {"x": "Ωmega ", "y": [1, 2.5]}, "b": 2.0}',
        '{"a": {"x": "omega", "y": [2.5, 1]}, "b": 2}',
        "{not json",
    ]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select("t", J.canonical(F.col("t")).alias("c"))
    df = df.select("t", "c", J.canonical(F.col("c")).alias("cc"))
    rows = df.collect()
    assert rows[0]["c"] == rows[1]["c"]
    assert rows[0]["c"] != rows[2]["c"]
    assert all(r["c"] == r["cc"] for r in rows)
    assert "Ω" in rows[0]["c"]
    assert rows[3]["c"] == "{not json"


def test_json_types_tell_numbers_from_text(spark):
    df = spark.createDataFrame([('{"q": 2, "p": "512,50", "m": 100.10, "n": null}',)], "t string")
    v = J.parse(F.col("t"))
    r = df.select(
        J.is_integer(v, "$.q").alias("qi"), J.is_number(v, "$.p").alias("pn"), J.is_number(v, "$.m").alias("mn"),
        J.is_present(v, "$.n").alias("np"), J.is_present(v, "$.absent").alias("ap"), J.get(v, "$.m", "decimal(14,2)").alias("m"),
    ).first()
    assert (r.qi, r.pn, r.mn, r.np, r.ap, r.m) == (True, False, True, False, False, Decimal("100.10"))


def test_upsert_on_change_moves_stamp_only_on_change(spark):
    from larder.operators.merge import upsert_on_change

    target = spark.createDataFrame(
        [("c1", '{"name":"A"}', T(2024, 1, 1)), ("c2", '{"name":"B"}', T(2024, 1, 1)), ("c3", '{"name":"C"}', T(2024, 1, 1))],
        "object_id string, object_value string, processed_ts timestamp_ntz",
    )
    rows = spark.createDataFrame([("c1", '{"name":"A"}'), ("c2", '{"name":"B2"}'), ("c4", '{"name":"D"}')], "object_id string, object_value string")
    batch = F.lit("2024-02-01 00:00:00").cast("timestamp_ntz")
    got = {r.object_id: r.processed_ts for r in upsert_on_change(target, rows, ["object_id"], "object_value", "processed_ts", batch).collect()}
    assert got == {"c1": T(2024, 1, 1), "c2": T(2024, 2, 1), "c3": T(2024, 1, 1), "c4": T(2024, 2, 1)}


def test_refused_records_fail_the_load_or_are_set_aside(spark):
    import pytest

    from larder.operators.quality import DataQualityError, Refusals, quarantined
    from larder.plans.runs import new_store

    refused = spark.createDataFrame([("2", "missing_v"), ("2", "negative_v"), (None, "missing_id")], "record_key string, reason string")
    with pytest.raises(DataQualityError, match="job refuses"):
        Refusals("fail").add("job", refused)
    Refusals("fail").add("job", refused.limit(0))
    store, refusals = new_store(spark, "refusals"), Refusals("divert")
    refusals.add("job", refused)
    refusals.write(store)
    assert sorted(tuple(r) for r in quarantined(store).collect()) == [("job", "", "missing_id"), ("job", "2", "missing_v")]


def test_equal_json_numbers_are_written_alike(spark):
    texts = ["1e2", "100", "100.0", '{"b": [1.5E1, -2e0], "a": 3}', '{"a":3.0,"b":[15,-2]}', "1e300", "{"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(J.canonical("t").alias("c"))
    got = [tuple(r) for r in rows.select("c", J.canonical("c")).collect()]
    assert all(once == twice for once, twice in got)
    written = [once for once, _ in got]
    assert written[:5] == ["100"] * 3 + ['{"a":3,"b":[15,-2]}'] * 2 and written[6] == "{"
