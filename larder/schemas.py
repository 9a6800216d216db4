"""Declared tables of the warehouse: staging, dimensional, report and bookkeeping layers.

Each table has a typed schema and a key. Writers conform rows to the schema (selecting the
declared columns and casting), so a table's type never drifts between runs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_MONEY = "decimal(14,2)"


@dataclass(frozen=True)
class TableSpec:
    layer: str
    ddl: str
    key: tuple[str, ...]
    # Columns that decide which row of a key wins across writes (greatest wins); when empty,
    # the most recent write wins.
    order: tuple[str, ...] = ()
    # Columns that hold zero where a writer leaves them out.
    zero: tuple[str, ...] = ()

    @property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


_DOC = "object_id string, object_value string, update_ts timestamp_ntz"

TABLES: dict[str, TableSpec] = {
    "stg_bonus_events": TableSpec("stg", "id bigint, event_ts timestamp_ntz, event_type string, event_value string", ("id",)),
    "stg_bonus_ranks": TableSpec("stg", "id bigint, name string, bonus_percent decimal(19,5), min_payment_threshold decimal(19,5)", ("id",)),
    "stg_bonus_users": TableSpec("stg", "id bigint, order_user_id string", ("id",)),
    "stg_users": TableSpec("stg", _DOC, ("object_id",), ("update_ts",)),
    "stg_restaurants": TableSpec("stg", _DOC, ("object_id",), ("update_ts",)),
    "stg_orders": TableSpec("stg", _DOC, ("object_id",), ("update_ts",)),
    "stg_couriers": TableSpec("stg", "object_id string, object_value string, processed_ts timestamp_ntz", ("object_id",)),
    "stg_deliveries": TableSpec("stg", "object_id string, object_value string, delivery_ts timestamp_ntz", ("object_id",)),
    "dm_users": TableSpec("dds", "id bigint, user_id string, user_name string, user_login string", ("user_id",)),
    "dm_restaurants": TableSpec(
        "dds", "id bigint, restaurant_id string, restaurant_name string, active_from timestamp_ntz, active_to timestamp_ntz",
        ("restaurant_id", "active_from"),
    ),
    "dm_products": TableSpec(
        "dds",
        f"id bigint, product_id string, restaurant_id string, restaurant_ref bigint, product_name string, product_price {_MONEY}, "
        "active_from timestamp_ntz, active_to timestamp_ntz",
        ("product_id", "active_from"),
        zero=("product_price",),
    ),
    "dm_timestamps": TableSpec(
        "dds", "id bigint, ts timestamp_ntz, year smallint, month smallint, day smallint, time string, date date", ("ts",)
    ),
    "dm_orders": TableSpec(
        "dds",
        "id bigint, order_key string, user_id string, restaurant_id string, order_ts timestamp_ntz, order_status string, "
        "user_ref bigint, restaurant_ref bigint, timestamp_ref bigint",
        ("order_key",),
    ),
    "dm_couriers": TableSpec("dds", "id bigint, courier_id string, courier_name string", ("courier_id",)),
    "dm_deliveries": TableSpec(
        "dds",
        f"delivery_id string, order_key string, courier_id string, delivery_ts timestamp_ntz, address string, rate smallint, "
        f"tip_sum {_MONEY}, order_ref bigint, courier_ref bigint, timestamp_ref bigint",
        ("delivery_id",),
        zero=("rate", "tip_sum"),
    ),
    "fct_product_sales": TableSpec(
        "dds",
        f"product_id string, order_key string, count int, price {_MONEY}, total_sum {_MONEY}, bonus_payment {_MONEY}, "
        f"bonus_grant {_MONEY}, event_ts timestamp_ntz, event_id bigint, product_ref bigint, order_ref bigint",
        ("product_ref", "order_ref"),
        ("event_ts", "event_id"),
        zero=("count", "price", "total_sum", "bonus_payment", "bonus_grant"),
    ),
    "settlement_report": TableSpec(
        "cdm",
        f"restaurant_id string, restaurant_name string, settlement_date date, orders_count int, orders_total_sum {_MONEY}, "
        f"orders_bonus_payment_sum {_MONEY}, orders_bonus_granted_sum {_MONEY}, order_processing_fee {_MONEY}, "
        f"restaurant_reward_sum {_MONEY}",
        ("restaurant_id", "settlement_date"),
        zero=(
            "orders_count", "orders_total_sum", "orders_bonus_payment_sum", "orders_bonus_granted_sum", "order_processing_fee",
            "restaurant_reward_sum",
        ),
    ),
    "courier_ledger": TableSpec(
        "cdm",
        f"courier_id string, courier_name string, settlement_year int, settlement_month int, orders_count int, "
        f"orders_total_sum {_MONEY}, rate_avg decimal(3,2), order_processing_fee {_MONEY}, courier_order_sum {_MONEY}, "
        f"courier_tips_sum {_MONEY}, courier_reward_sum {_MONEY}",
        ("courier_id", "settlement_year", "settlement_month"),
        zero=(
            "orders_count", "orders_total_sum", "rate_avg", "order_processing_fee", "courier_order_sum", "courier_tips_sum",
            "courier_reward_sum",
        ),
    ),
    "courier_tips_hourly": TableSpec(
        "cdm", "courier_id string, hour_start timestamp_ntz, deliveries bigint, tips decimal(24,2)", ("courier_id", "hour_start")
    ),
    "lookup_misses": TableSpec("ops", "job string, source_key string, ref_kind string, ref_value string", ("job", "source_key", "ref_kind")),
    "missed_lines": TableSpec(
        "ops",
        f"product_id string, order_key string, event_ts timestamp_ntz, id bigint, user_id bigint, idx int, quantity int, "
        f"price {_MONEY}, product_cost {_MONEY}, bonus_payment {_MONEY}, bonus_grant {_MONEY}",
        ("order_key", "product_id"),
    ),
    "quarantine": TableSpec("ops", "job string, record_key string, reason string", ("job", "record_key")),
    "erasures": TableSpec("ops", "user_id string", ("user_id",)),
}


def conform(df: DataFrame, table: str, *extra: Column) -> DataFrame:
    """Rows shaped as ``table``: declared columns in order, cast to declared types (ANSI casts).

    Columns that ``df`` lacks take their declared default; one without a default is an error. ``extra`` columns come last.
    """
    spec = TABLES[table]
    missing = [c for c in spec.columns if c not in df.columns and c not in spec.zero]
    if missing:
        raise ValueError(f"{table} needs the columns {missing}")
    values = {c: F.col(c) if c in df.columns else F.lit(0) for c in spec.columns}
    return df.select(*[values[f.name].cast(f.dataType).alias(f.name) for f in spec.schema.fields], *extra)
