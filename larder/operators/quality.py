"""Data-quality rules as jobs that return violating rows.

Parquet tables enforce no constraints, so each rule is a DataFrame of violations. What a load
refuses is either set aside in the quarantine table, while the rest is loaded, or fails the
whole load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class DataQualityError(RuntimeError):
    pass


class Refusals:
    """Records that the jobs of one run refuse, by job and record key, with a reason each."""

    def __init__(self, on_refused: str = "divert"):
        if on_refused not in ("divert", "fail"):
            raise ValueError(f"unknown on_refused {on_refused!r}")
        self.on_refused = on_refused
        self.found: list[DataFrame] = []
        self.loaded: list[DataFrame] = []

    def add(self, job: str, refused: DataFrame, loaded: DataFrame | None = None) -> None:
        """Set ``refused`` (record_key, reason) aside, or fail if there is one.

        ``loaded`` holds the keys, in its only column, of records that the job loads in this run. If they were refused
        before, they leave the quarantine.
        """
        if self.on_refused == "fail" and (first := refused.first()):
            raise DataQualityError(f"{job} refuses {first['record_key']!r}: {first['reason']}")
        name = F.lit(job).alias("job")
        self.found.append(refused.select(name, F.coalesce("record_key", F.lit("")).alias("record_key"), "reason"))
        if loaded is not None:
            self.loaded.append(loaded.select(name, F.col(loaded.columns[0]).alias("record_key")))

    def write(self, store) -> None:
        """Write one row for each record; a null reason marks those that have been loaded since."""
        if not self.found:
            return
        found = union(self.found).groupBy("job", "record_key").agg(F.min("reason").alias("reason"))
        if self.loaded and store.exists("quarantine"):
            mended = quarantined(store).select("job", "record_key").join(union(self.loaded), ["job", "record_key"], "left_semi")
            found = found.unionByName(mended.withColumn("reason", F.lit(None).cast("string")))
        store.write("quarantine", found)


def union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def quarantined(store) -> DataFrame:
    """Records that are set aside: ``job``, ``record_key`` and ``reason``."""
    return store.read("quarantine").where(F.col("reason").isNotNull())


def orphans(child: DataFrame, column: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Child rows whose non-null ``column`` matches no ``parent_key``."""
    p = parent.select(F.col(parent_key).alias("_pk")).distinct()
    c = child.where(F.col(column).isNotNull())
    return c.join(p, c[column] == p["_pk"], "left_anti")


def nulls(rows: DataFrame, key: str, required: dict) -> DataFrame:
    """One row (key, field) per required field that is missing; ``required`` maps names to presence columns."""
    checks = F.array(*[F.when(~present, F.lit(name)) for name, present in required.items()])
    return rows.select(F.col(key).alias("object_id"), F.explode(F.filter(checks, lambda x: x.isNotNull())).alias("field"))
