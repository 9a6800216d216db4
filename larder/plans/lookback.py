"""The sales fact in runs that read a few days back, so that events which come late still count."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.time import literal
from larder.operators.sequence import max_before
from larder.plans import decode, dimensions as dims, facts as fct
from larder.store import Store

LOOKBACK = dt.timedelta(days=3)
JOB = "fct_product_sales_lookback"


def load_sales(store: Store, outbox: DataFrame, lookback: dt.timedelta = LOOKBACK) -> None:
    """One run: load the sales of events later than the cursor minus ``lookback``.

    Events that were read before come again and change nothing. Of a product and order the latest event counts, whenever
    it is read, so an older one that comes late never replaces it.
    """
    cursor = store.cursor(JOB)
    events = outbox if cursor is None else outbox.where(F.col("event_ts") > literal(cursor - lookback))
    sales, _ = fct.sales_fact(events, dims.current(store.read("dm_products")), store.read("dm_orders"), keep=store.keep)
    store.write("fct_product_sales", sales.loaded)
    store.set_cursor(JOB, events.agg(F.max("event_ts")).first()[0])
    store.commit()


def with_arrival_date(outbox: DataFrame, name: str) -> DataFrame:
    """The events with the date on which each arrived: that of the latest event which has its own or a smaller id."""
    return max_before(outbox, "id", "event_ts", "before").withColumn(name, F.to_date(F.greatest("event_ts", "before")))


def read_in_daily_runs(outbox: DataFrame, lookback: dt.timedelta = LOOKBACK) -> DataFrame:
    """The events that daily runs would read, with the date of the first run that does.

    An event arrives on the date of the latest event that has its own or a smaller id. That day's run reads it unless it
    lies ``lookback`` or more behind the latest event of earlier runs; later runs don't either, as the cursor never moves
    back. So one pass over the outbox tells what all runs read.
    """
    arrived = with_arrival_date(outbox, "run_date")
    days = arrived.groupBy("run_date").agg(F.max("event_ts").alias("latest"))
    earlier = Window.orderBy("run_date").rowsBetween(Window.unboundedPreceding, -1)  # one row for each day
    cursors = days.select("run_date", F.max("latest").over(earlier).alias("cursor"))
    behind = F.col("event_ts") <= F.col("cursor") - F.lit(lookback)
    return arrived.join(F.broadcast(cursors), "run_date").where(F.col("cursor").isNull() | ~behind).select(*outbox.columns, "run_date")


def sales_of_daily_runs(outbox: DataFrame, products_current: DataFrame, dm_orders: DataFrame, lookback: dt.timedelta = LOOKBACK) -> DataFrame:
    """The sales fact after all daily runs, each row with the run that first read its event."""
    lines = decode.chosen_lines(decode.event_lines(read_in_daily_runs(outbox, lookback), extra=("run_date",)))
    return fct.resolve_lines(lines, products_current, dm_orders, extra=("run_date",)).loaded
