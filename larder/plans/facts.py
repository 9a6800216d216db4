"""Sales fact: one row per product version and order, from loyalty transaction lines."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.operators.lookup import Lookup, Resolved, resolve
from larder.plans import decode


def sales_fact(
    stg_events: DataFrame, products_current: DataFrame, dm_orders: DataFrame, keep: Callable[[DataFrame], DataFrame] | None = None, at: str | None = None
) -> tuple[Resolved, DataFrame]:
    """Lines of every staged event (no event-type filter) resolved to products and orders.

    Invalid lines are quarantined with their reason. Of the valid lines for one (product,
    order), the event with the greatest event_ts, then id, wins; a resent event therefore
    replaces the earlier one. Returns (resolved, rejected lines). With ``at``, the events of each run are handled apart.
    """
    run = (at,) if at else ()
    lines = decode.event_lines(stg_events, run)
    if keep and at:
        lines = keep(lines)
    rejected = lines.where(F.col("reason").isNotNull()).select(
        F.concat_ws("/", F.col("id").cast("string"), F.col("idx").cast("string")).alias("record_key"),
        "order_key",
        "product_id",
        "reason",
        *run,
    )
    return resolve_lines(decode.chosen_lines(lines, run), products_current, dm_orders, keep, run, at), rejected


def resolve_lines(chosen: DataFrame, products_current: DataFrame, dm_orders: DataFrame, keep: Callable[[DataFrame], DataFrame] | None = None, extra: tuple[str, ...] = (), at: str | None = None) -> Resolved:
    """Chosen sales lines resolved to current product versions and orders; ``extra`` columns are carried along."""
    res = resolve(
        chosen,
        "fct_product_sales",
        F.concat_ws("/", F.coalesce("order_key", F.lit("")), F.coalesce("product_id", F.lit(""))),
        [
            Lookup("product", "product_id", products_current, "product_id", "product_ref"),
            Lookup("order", "order_key", dm_orders, "order_key", "order_ref"),
        ],
        keep,
        at,
    )
    loaded = res.loaded.select(
        "product_id",
        "order_key",
        F.col("quantity").alias("count"),
        "price",
        F.col("product_cost").alias("total_sum"),
        "bonus_payment",
        "bonus_grant",
        "event_ts",
        F.col("id").alias("event_id"),
        "product_ref",
        "order_ref",
        *extra,
    )
    return Resolved(loaded, res.misses, res.unresolved)
