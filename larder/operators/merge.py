"""Keyed merges for Parquet tables, which accept no MERGE statement.

Every merge is a pure function from the current table and a batch of rows to the rows the
table must hold afterwards (or the rows that changed), so it can be replayed: applying the
same batch twice gives the same result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.time import minus_one_microsecond, open_end


def upsert(target: DataFrame, rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Rows of ``target`` whose key is not in ``rows``, plus all of ``rows`` (rows win)."""
    key = list(key)
    rows = rows.select(*target.columns)
    return target.join(rows.select(*key), key, "left_anti").unionByName(rows)


def insert_if_absent(target: DataFrame, rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Rows whose key is not in ``target`` yet, one per key; existing rows never change."""
    key = list(key)
    return rows.dropDuplicates(key).join(target.select(*key), key, "left_anti").select(*target.columns)


def upsert_on_change(
    target: DataFrame,
    rows: DataFrame,
    key: Sequence[str],
    value: str,
    stamp: str,
    batch_ts: Column,
) -> DataFrame:
    """Upsert that moves ``stamp`` to ``batch_ts`` only where ``value`` really changed.

    Turns repeated full snapshots into a change feed: an unchanged resend keeps its stamp.
    """
    key = list(key)
    old = target.select(*key, F.col(value).alias("_old"), F.col(stamp).alias("_old_stamp"))
    j = rows.join(old, key, "left")
    changed = F.col("_old").isNull() | (F.col("_old") != F.col(value))
    new = j.select(
        *key, F.col(value), F.when(changed, batch_ts).otherwise(F.col("_old_stamp")).alias(stamp)
    )
    return upsert(target, new.select(*target.columns), key)


def scd2_changes(
    current: DataFrame,
    changes: DataFrame,
    key: Sequence[str],
    tracked: Sequence[str],
    at: str = "active_from",
) -> DataFrame:
    """Versioned-dimension merge: the rows to add or replace.

    ``current`` holds the open rows (``active_to`` at the open end) with ``key``, ``tracked``,
    ``active_from`` and ``active_to``; ``changes`` holds at most one row per key with ``key``,
    ``tracked`` and ``at``. A new key opens a version. A tracked value that differs (NULLs
    compare equal) closes the open row one microsecond before the change and opens another.
    Equal values, and changes at or before the open row's start (replays), change nothing.
    The result is keyed by (``key``, ``active_from``): closed rows replace their open
    originals, new rows are added.
    """
    key = list(key)
    tracked = list(tracked)
    cur = current.select(
        *key, *[F.col(c).alias(f"_cur_{c}") for c in tracked], F.col("active_from").alias("_cur_from")
    )
    j = changes.join(cur, key, "left")
    is_new = F.col("_cur_from").isNull()
    same = F.lit(True)
    for c in tracked:
        same = same & F.col(c).eqNullSafe(F.col(f"_cur_{c}"))
    newer = F.col(at) > F.col("_cur_from")
    opens = is_new | (newer & ~same)
    closes = ~is_new & newer & ~same
    j = j.where(opens)
    opened = j.select(*key, *tracked, F.col(at).alias("active_from"), open_end().alias("active_to"))
    closed = j.where(closes).select(
        *key,
        *[F.col(f"_cur_{c}").alias(c) for c in tracked],
        F.col("_cur_from").alias("active_from"),
        minus_one_microsecond(F.col(at)).alias("active_to"),
    )
    return opened.unionByName(closed)
