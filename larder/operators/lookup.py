"""Dimension lookups that keep their misses.

A record whose reference does not resolve is not loaded. Instead of silently dropping it, the
lookup returns it as a miss (one row per failed reference) so it can be resubmitted once the
missing user, courier or order arrives.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MISS_COLUMNS = ("job", "source_key", "ref_kind", "ref_value")


@dataclass(frozen=True)
class Lookup:
    """Resolve ``column`` of the records against ``dim_key`` of ``dim``, adding ``dim_id`` as ``id_as``.

    ``ref_value`` is the text reported when the lookup fails (defaults to ``column``).
    ``dim`` must hold one row per ``dim_key``.
    """

    kind: str
    column: str
    dim: DataFrame
    dim_key: str
    id_as: str
    dim_id: str = "id"
    ref_value: str | None = None


def holds_at(run: Column, since: Column, until: Column) -> Column:
    """Whether what holds from run ``since`` on and before ``until`` (null: for good) holds in ``run``."""
    return (since <= run) & (until.isNull() | (run < until))


@dataclass(frozen=True)
class Resolved:
    loaded: DataFrame
    misses: DataFrame
    # The records that missed, with their own columns, so they can be retried as they are.
    unresolved: DataFrame | None = None
    # All records with what each lookup gave, null where it missed.
    joined: DataFrame | None = None


def resolve(
    rows: DataFrame,
    job: str,
    source_key,
    lookups: Sequence[Lookup],
    keep: Callable[[DataFrame], DataFrame] | None = None,
    at: str | None = None,
) -> Resolved:
    """Left-join every lookup, then split records into loaded ones and misses.

    With ``keep`` (for incremental batches against large dimensions) each dimension is first
    semi-joined to the keys the batch references; adaptive execution then broadcasts the
    measured-small key set, so the dimension is scanned, not shuffled. ``keep`` holds the rows
    and what they resolve to, so that loading, misses and later steps do the work once.

    With ``at`` the records of many runs are resolved together. That column tells the run of each, and a row of a
    dimension is found by runs from its ``since`` on and before its ``until``, if it has one.
    """
    narrow = keep is not None and at is None
    period = ("since", "until") if at else ()
    j = rows = keep(rows) if narrow else rows
    for lk in lookups:
        k = f"_k_{lk.kind}"
        d = lk.dim.select(F.col(lk.dim_key).alias(k), F.col(lk.dim_id).alias(lk.id_as), *[F.col(c).alias(f"_{c}") for c in period])
        if narrow:
            wanted = rows.select(F.col(lk.column).alias(k)).where(F.col(k).isNotNull()).distinct()
            d = d.join(wanted, k, "left_semi")
        match = j[lk.column] == d[k]
        if at:
            match = match & holds_at(j[at], d["_since"], d["_until"])
        j = j.join(d, match, "left").drop(k, "_since", "_until")
    j = keep(j) if keep else j
    found = F.lit(True)
    for lk in lookups:
        found = found & F.col(lk.id_as).isNotNull()
    loaded = j.where(found)
    failed = F.array(
        *[
            F.when(
                F.col(lk.id_as).isNull(),
                F.struct(F.lit(lk.kind).alias("ref_kind"), F.col(lk.ref_value or lk.column).cast("string").alias("ref_value")),
            )
            for lk in lookups
        ]
    )
    run = [at] if at else []
    sk = source_key if not isinstance(source_key, str) else F.col(source_key)
    misses = (
        j.where(~found)
        .select(sk.alias("source_key"), *run, F.explode(F.filter(failed, lambda x: x.isNotNull())).alias("m"))
        .select(F.lit(job).alias("job"), "source_key", "m.ref_kind", "m.ref_value", *run)
        .dropDuplicates(["job", "source_key", "ref_kind", *run])
    )
    unresolved = j.where(~found).select(*rows.columns)
    return Resolved(loaded, misses, unresolved, j)
