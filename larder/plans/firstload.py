"""A first full load of the warehouse from raw sources, as lazy DataFrames.

Builds staging, dimensions and facts in dependency order on empty targets. Nothing is
executed until a result is read; when one query uses a table twice, Spark reuses the
shuffle output of the shared subplan instead of computing it again.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from larder.plans import dimensions as dims
from larder.plans import facts as fct
from larder.plans import staging as stg
from larder.sources.tables import Sources


class FirstLoad:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.src = Sources(spark, root)

    # staging
    @cached_property
    def stg_bonus_events(self) -> DataFrame:
        return stg.stage_id_rows(self.src.read("bonus_outbox"))

    @cached_property
    def stg_bonus_ranks(self) -> DataFrame:
        return stg.stage_id_rows(self.src.read("bonus_ranks"))

    @cached_property
    def stg_bonus_users(self) -> DataFrame:
        return stg.stage_id_rows(self.src.read("bonus_users"))

    @cached_property
    def stg_users(self) -> DataFrame:
        return stg.stage_documents(self.src.read("user_docs"), keep_variant=True)

    @cached_property
    def stg_restaurants(self) -> DataFrame:
        return stg.stage_documents(self.src.read("restaurant_docs"), keep_variant=True)

    @cached_property
    def stg_orders(self) -> DataFrame:
        return stg.stage_documents(self.src.read("order_docs"), keep_variant=True)

    @cached_property
    def stg_couriers(self) -> DataFrame:
        return stg.stage_couriers(self.src.read("courier_feed"))

    @cached_property
    def stg_deliveries(self) -> DataFrame:
        return stg.stage_deliveries(self.src.read("delivery_feed"))

    # dimensions
    @cached_property
    def users(self) -> dims.Checked:
        return dims.users_dimension(self.stg_users)

    @cached_property
    def couriers(self) -> dims.Checked:
        return dims.couriers_dimension(self.stg_couriers)

    @cached_property
    def dm_restaurants(self) -> DataFrame:
        return dims.restaurants_first_load(self.stg_restaurants)

    @cached_property
    def products(self) -> dims.Checked:
        return dims.product_entries(self.stg_restaurants, dims.current(self.dm_restaurants))

    @cached_property
    def timestamps(self) -> dims.Checked:
        return dims.timestamps_dimension(dims.instants(self.stg_orders, self.stg_deliveries))

    # On a first load an order's own date is always among the order instants, and a delivery's
    # time among the delivery instants, so each lookup needs only its own half of the time
    # dimension; the ids are the same hashes of the instant.
    @cached_property
    def order_instants(self) -> DataFrame:
        return dims.timestamps_dimension(dims.instants(self.stg_orders, None)).loaded

    @cached_property
    def delivery_instants(self) -> DataFrame:
        return dims.timestamps_dimension(dims.instants(None, self.stg_deliveries)).loaded

    @cached_property
    def orders(self):
        return dims.orders_dimension(self.stg_orders, self.users.loaded, dims.current(self.dm_restaurants), self.order_instants)

    @cached_property
    def deliveries(self):
        return dims.deliveries_dimension(self.stg_deliveries, self.orders.loaded, self.couriers.loaded, self.delivery_instants)

    @cached_property
    def sales(self):
        return fct.sales_fact(self.stg_bonus_events, dims.current(self.products.loaded), self.orders.loaded)

    # shorthands for loaded tables
    @property
    def dm_users(self) -> DataFrame:
        return self.users.loaded

    @property
    def dm_couriers(self) -> DataFrame:
        return self.couriers.loaded

    @property
    def dm_products(self) -> DataFrame:
        return self.products.loaded

    @property
    def dm_timestamps(self) -> DataFrame:
        return self.timestamps.loaded

    @property
    def dm_orders(self) -> DataFrame:
        return self.orders.loaded

    @property
    def dm_deliveries(self) -> DataFrame:
        return self.deliveries[0].loaded

    @property
    def fct_product_sales(self) -> DataFrame:
        return self.sales[0].loaded
