"""Surrogate keys.

Ids are 64-bit hashes of the natural key (plus ``active_from`` for a versioned row). They are
computed where the row is made, need no sequence or coordination between tasks, and never
change when a later run overwrites the row's attributes. Hash inputs must be non-null; the
quality checks verify uniqueness, since a 64-bit collision becomes likely only around
billions of keys.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def surrogate_id(*natural_key: Column | str) -> Column:
    cols = [F.col(c) if isinstance(c, str) else c for c in natural_key]
    return F.xxhash64(*[c.cast("string") for c in cols])
