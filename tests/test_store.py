"""Stored tables: folders count only once their run is recorded; cursors never move back."""

import datetime as dt
import tempfile

import pytest

from larder.schemas import conform
from larder.store import Store


def _rows(spark, n0, n1):
    return spark.createDataFrame([(i, f"u{i}") for i in range(n0, n1)], "id long, order_user_id string")


def test_folders_of_an_unfinished_run_are_not_read(spark):
    root = tempfile.mkdtemp(prefix="store-")
    s = Store(spark, root)
    s.write("stg_bonus_users", _rows(spark, 0, 3))
    s.set_cursor("stg_bonus_users", 2)
    s.commit()
    s.write("stg_bonus_users", _rows(spark, 3, 6))
    s.set_cursor("stg_bonus_users", 5)
    # A new reader sees only the state that was recorded.
    fresh = Store(spark, root)
    assert fresh.read("stg_bonus_users").count() == 3
    assert fresh.cursor("stg_bonus_users") == 2


def test_latest_write_of_a_key_wins_until_the_table_is_replaced(spark):
    s = Store(spark, tempfile.mkdtemp(prefix="store-"))
    s.write("stg_bonus_users", _rows(spark, 0, 3))
    s.write("stg_bonus_users", spark.createDataFrame([(1, "changed")], "id long, order_user_id string"))
    s.commit()
    got = dict((r["id"], r["order_user_id"]) for r in s.read("stg_bonus_users").collect())
    assert got == {0: "u0", 1: "changed", 2: "u2"}
    assert [tuple(r) for r in s.changes("stg_bonus_users", 1).collect()] == [(1, "changed")]
    s.write("stg_bonus_users", _rows(spark, 7, 8), replace=True)
    assert [r["id"] for r in s.read("stg_bonus_users").collect()] == [7]
    s.discard()
    assert s.read("stg_bonus_users").count() == 3


def test_repeated_keys_of_one_write_collapse(spark):
    s = Store(spark, tempfile.mkdtemp(prefix="store-"))
    s.write("stg_bonus_users", spark.createDataFrame([(1, "a"), (1, "b"), (1, "b")], "id long, order_user_id string"))
    assert s.read("stg_bonus_users").count() == 1


def test_omitted_columns_take_their_declared_default(spark):
    rows = spark.createDataFrame([("d1", "o1", "c1")], "delivery_id string, order_key string, courier_id string")
    with pytest.raises(ValueError, match="address"):
        conform(rows, "dm_deliveries")
    report = spark.sql("SELECT 'r1' AS restaurant_id, 'Grill' AS restaurant_name, DATE'2024-01-01' AS settlement_date, 3 AS orders_count")
    row = conform(report, "settlement_report").first()
    assert row["orders_count"] == 3 and row["restaurant_reward_sum"] == 0 and row["order_processing_fee"] == 0


def test_cursor_never_moves_back(spark):
    s = Store(spark, tempfile.mkdtemp(prefix="store-"))
    s.set_cursor("stg_users", dt.datetime(2024, 1, 2))
    s.set_cursor("stg_users", dt.datetime(2024, 1, 1))
    s.set_cursor("stg_users", None)
    s.commit()
    assert Store(spark, s.root).cursor("stg_users") == dt.datetime(2024, 1, 2)


def test_changes_leave_out_rows_behind_a_later_version(spark):
    s = Store(spark, tempfile.mkdtemp())
    schema = "object_id string, object_value string, update_ts timestamp_ntz"
    first, last = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 3)
    s.write("stg_users", spark.createDataFrame([("a", "{}", last), ("b", "{}", first)], schema))
    s.write("stg_users", spark.createDataFrame([("a", "late", first), ("b", "new", first), ("c", "new", first)], schema))
    assert {(r.object_id, r.object_value) for r in s.changes("stg_users", 1).collect()} == {("b", "new"), ("c", "new")}


def test_kept_rows_are_computed_once_and_let_go_after_the_run(spark):
    s = Store(spark, tempfile.mkdtemp())
    rows = s.keep(spark.range(3).selectExpr("id", "rand() AS x"))
    assert rows.is_cached and rows.collect() == rows.collect()
    s.commit()
    assert not rows.is_cached
