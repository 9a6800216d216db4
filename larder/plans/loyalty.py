"""Reports on loyalty users: ranks by payments, and balances against the transactions behind them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.functions import json as J
from larder.functions.money import MONEY, WIDE_MONEY
from larder.plans import decode


def transactions(events: DataFrame) -> DataFrame:
    """Readable bonus transactions; ``sent`` names the order, or the event itself where it names none."""
    v = J.parse(F.col("event_value"))
    rows = events.where(F.col("event_type") == "bonus_transaction").select("id", "event_ts", "event_value", v.alias("v")).where("v is not null")
    return rows.select(
        "id", "event_ts", "event_value", J.get("v", "$.user_id", "bigint").alias("user_id"),
        F.coalesce(J.text("v", "$.order_id"), F.concat(F.lit("#"), F.col("id").cast("string"))).alias("sent"),
        F.coalesce(F.when(J.is_number("v", "$.payment_sum"), J.get("v", "$.payment_sum", MONEY)), F.lit(0).cast(MONEY)).alias("paid"),
    )


def rank_by_month(events: DataFrame, users: DataFrame, ranks: DataFrame) -> DataFrame:
    """The rank of every loyalty user in every month, from all payments up to the month's end.

    Of an order that was sent several times, the latest transaction counts. Months run from the first payment to the
    last one of anybody, so users and months without payments have rows too. A user has the rank with the greatest
    threshold that the payments reach (ties: the smallest id), or none.
    """
    paid = transactions(events).groupBy("sent").agg(F.max(F.struct("event_ts", "id", "user_id", "paid")).alias("t")).select("t.*")
    paid = paid.groupBy("user_id", F.trunc("event_ts", "month").alias("month")).agg(F.sum("paid").alias("paid"))
    span = paid.agg(F.min("month").alias("first"), F.max("month").alias("last"))
    # One row, with the few ranks from the highest threshold down.
    steps = ranks.agg(F.sort_array(F.collect_list(F.struct((-F.col("min_payment_threshold")).alias("below"), "id", "name"))).alias("ranks"))
    months = span.select(F.explode(F.sequence("first", "last", F.expr("interval 1 month"))).alias("month"))
    grid = users.select(F.col("id").alias("user_id")).join(F.broadcast(months.crossJoin(steps)))
    so_far = Window.partitionBy("user_id").orderBy("month")
    total = F.coalesce(F.sum("paid").over(so_far), F.lit(0)).cast(WIDE_MONEY)
    rows = grid.join(paid, ["user_id", "month"], "left").withColumn("paid_total", total)
    rank = F.try_element_at(F.filter("ranks", lambda r: -r["below"] <= F.col("paid_total")), F.lit(1))
    return rows.select(
        "user_id", F.year("month").alias("year"), F.month("month").alias("month"), "paid_total", rank["id"].alias("rank_id"), rank["name"].alias("rank_name")
    )


def balance_steps(events: DataFrame) -> DataFrame:
    """By how much each transaction changes a user's balance at its own moment.

    An order that is sent again takes back what it gave before, from whoever got it, and gives its new amount.
    """
    sent = transactions(events)
    lines = decode.event_lines(sent.select("id", "event_ts", "event_value")).where("reason is null")
    gained = lines.groupBy("id").agg(F.sum(F.col("bonus_grant") - F.col("bonus_payment")).alias("gained"))
    sent = sent.join(gained, "id", "left").select("id", "event_ts", "sent", "user_id", F.coalesce("gained", F.lit(0)).cast(WIDE_MONEY).alias("gained"))
    before = F.lag(F.struct("user_id", (-F.col("gained")).alias("gained"))).over(Window.partitionBy("sent").orderBy("event_ts", "id"))
    steps = sent.withColumn("before", before).select("event_ts", F.explode(F.array(F.struct("user_id", "gained"), "before")).alias("step"))
    return steps.select("event_ts", "step.user_id", F.col("step.gained").cast(WIDE_MONEY).alias("gained")).where("user_id is not null")


def balances_against_transactions(events: DataFrame) -> DataFrame:
    """Each balance that the loyalty system reports, next to what its user's transactions add up to at that moment.

    Balances and steps stand in one sequence per user and are summed along it, month by month with the sum of earlier
    months carried in, so no balance meets all transactions and no task holds all of a busy user's.
    """
    v = J.parse(F.col("event_value"))
    told = events.where(F.col("event_type") == "user_balance").select("id", "event_ts", v.alias("v")).where(J.is_integer("v", "$.user_id"))
    told = told.select(
        "id", "event_ts", J.get("v", "$.user_id", "bigint").alias("user_id"), F.when(J.is_number("v", "$.balance"), J.get("v", "$.balance", MONEY)).alias("reported")
    )
    rows = told.unionByName(balance_steps(events), allowMissingColumns=True).withColumn("month", F.trunc("event_ts", "month"))
    # Ordered by time alone, a sum takes in all rows of its own moment.
    here = F.sum("gained").over(Window.partitionBy("user_id", "month").orderBy("event_ts"))
    earlier = Window.partitionBy("user_id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    carried = rows.groupBy("user_id", "month").agg(F.sum("gained").alias("gained")).select("user_id", "month", F.sum("gained").over(earlier).alias("carried"))
    summed = rows.withColumn("here", here).where("id is not null").join(carried, ["user_id", "month"])
    computed = (F.coalesce("here", F.lit(0)) + F.coalesce("carried", F.lit(0))).cast(WIDE_MONEY)
    return summed.select("id", "event_ts", "user_id", "reported", computed.alias("computed"), (F.col("reported") - computed).cast(WIDE_MONEY).alias("difference"))


def misnamed_ranks(events: DataFrame, ranks: DataFrame) -> DataFrame:
    """Rank events whose rank name isn't exactly the one that the rank table gives their rank id."""
    v = J.parse(F.col("event_value"))
    told = events.where(F.col("event_type") == "user_rank").select("id", "event_ts", v.alias("v")).where(J.type_of("v").startswith("OBJECT"))
    whole = {c: F.when(J.is_integer("v", f"$.{c}"), J.get("v", f"$.{c}", "bigint")).alias(c) for c in ("user_id", "rank_id")}
    told = told.select("id", "event_ts", *whole.values(), J.text("v", "$.rank_name").alias("rank_name"))
    names = ranks.select(F.col("id").alias("rank_id"), F.col("name").alias("expected_name"))
    wrong = F.col("rank_name").isNull() | F.col("expected_name").isNull() | (F.col("rank_name") != F.col("expected_name"))
    return told.join(names, "rank_id", "left").where(wrong).select("id", "event_ts", "user_id", "rank_id", "rank_name", "expected_name")
