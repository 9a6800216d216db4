"""Latest row per key, without a global sort.

``max`` over a struct whose leading fields are the ordering columns returns the whole
winning row. Spark aggregates it partially on the map side before the shuffle on the key,
so a key with many versions does not land whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the row greatest by ``order``, ties broken by the remaining columns.

    Ordering by every non-key column makes the choice deterministic, so exact repeated rows
    collapse and reruns pick the same row.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys and c not in order]
    ordered = list(order) + rest
    best = df.groupBy(*keys).agg(F.max(F.struct(*ordered)).alias("_w"))
    return best.select(*keys, *[F.col(f"_w.{c}").alias(c) for c in ordered]).select(*df.columns)
