"""Near-duplicate embeddings, found through cells of a lattice."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.group import GroupedData

from larder.llm.components import connected
from larder.llm.lattice import DIMENSIONS, cells
from larder.llm.state import checkpointed, read_table
from larder.llm.words import mix, powers

MIN_COSINE = 0.93
TABLES = 4
NEIGHBOURS = 4
CELL_WIDTH = 1.8
MEETING_ROWS = 2000


def unit_rows(vectors: pa.Array) -> np.ndarray:
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(vectors), -1)
    flat = flat / np.abs(flat).max(1, keepdims=True)
    return flat / np.linalg.norm(flat, axis=1, keepdims=True)


def cell_names(unit: np.ndarray) -> np.ndarray:
    """For each vector and table, its own cell and its neighbours': vectors x TABLES x (1 + NEIGHBOURS)."""
    names = []
    for table in range(TABLES):
        plane = np.random.default_rng((table, unit.shape[1])).normal(size=(unit.shape[1], DIMENSIONS)) / CELL_WIDTH
        points = np.rint(2 * cells(unit @ plane, NEIGHBOURS)).astype(np.int64).astype(np.uint64)
        total = (points * powers(np.uint64(0x9E3779B97F4A7C15), DIMENSIONS + 1)[1:]).sum(2, dtype=np.uint64)
        names.append(mix(total + np.uint64(table)))
    return np.stack(names, axis=1).view(np.int64)


def find_cells(shapes: DataFrame) -> DataFrame:
    """``id``, ``kind``, ``cell`` and ``home``: a vector lives in one cell of each table and visits it and its neighbours."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.list_value_length(batch.column(2))
            for length in pc.unique(lengths):
                part = batch.filter(pc.equal(lengths, length))
                names = cell_names(unit_rows(part.column(2)))
                cell = np.concatenate((names[:, :, 0].ravel(), names.ravel()))
                row = np.concatenate((np.repeat(np.arange(len(names)), TABLES), np.repeat(np.arange(len(names)), TABLES * (1 + NEIGHBOURS))))
                home = np.arange(len(cell)) < len(names) * TABLES
                yield pa.RecordBatch.from_arrays([part.column(0).take(row), part.column(1).take(row), pa.array(cell), pa.array(home)], ["id", "kind", "cell", "home"])

    # Each label and vector length has cells of its own.
    kind = F.xxhash64("label", F.size("vector")).alias("kind")
    return shapes.select("id", kind, "vector").mapInArrow(find, "id bigint, kind bigint, cell bigint, home boolean")


def first_meeting(names: np.ndarray, ids: np.ndarray, living: np.ndarray, visiting: np.ndarray, cell: int) -> np.ndarray:
    """Which pairs of a cell's inhabitant and visitor meet nowhere before, tables and lower ids first."""
    mine, other = names[living], names[visiting]
    table = (mine[:, :, 0] == cell).argmax(1)
    at_mine = (mine[:, :, :1] == other).any(2)
    at_other = (other[:, :, :1] == mine).any(2)
    earlier = (at_mine | at_other) & (np.arange(TABLES) < table[:, None])
    here = np.arange(len(living))
    return ~earlier.any(1) & ((ids[living] < ids[visiting]) | ~at_other[here, table])


def links_in_cell(rows: pa.Table, min_cosine: float) -> pa.Table:
    """For each vector of one cell: the vectors it first meets here and links with, and the first one of its group."""
    home = rows.column("home").to_numpy(zero_copy_only=False)
    unit, ids, copies = unit_rows(rows.column("vector").combine_chunks()), rows.column("id").to_numpy(), rows.column("copies").to_numpy()
    living, visiting = np.flatnonzero(home), np.flatnonzero(~home)
    a, b = np.nonzero(unit[living] @ unit[visiting].T >= min_cosine)
    a, b = living[a], visiting[b]
    a, b = a[ids[a] != ids[b]], b[ids[a] != ids[b]]
    counts, names = np.zeros(len(ids), np.int64), cell_names(unit) if len(a) else None
    for k in range(0, len(a), 100_000):
        x, y = a[k : k + 100_000], b[k : k + 100_000]
        new = first_meeting(names, ids, x, y, rows.column("cell")[0].as_py())
        np.add.at(counts, x[new], copies[y[new]])
        np.add.at(counts, y[new], copies[x[new]])
    first = ids.copy()
    while True:
        low = np.minimum(first[a], first[b])
        if (first[a] == low).all() and (first[b] == low).all():
            break
        np.minimum.at(first, a, low)
        np.minimum.at(first, b, low)
    linked = np.unique(np.concatenate((a, b)))
    return pa.table({"id": ids[linked], "first": first[linked], "links": counts[linked]})


def link_vectors(vectors: DataFrame, id: str = "vec_id", vector: str = "embedding", label: str = "label", min_cosine: float = MIN_COSINE) -> DataFrame:
    """Groups of vectors of one label that links of at least ``min_cosine`` connect.

    Equal vectors are compared once. Random projections of the others are decoded to points of the E8 lattice, in
    several tables; a vector is compared with those that live in its cell or a neighbouring one, by exact cosine. A
    pair right at the threshold is found with a chance of about 0.999. Cells with many vectors are dealt to several
    tasks in blocks.

    Vectors that are null, empty, zero, or hold null or non-finite values link with nothing, and so do those without
    a label or id; vectors of different length never link. Rows that repeat an id count as one more copy. An empty
    table gives an empty result; other columns are not read.

    Returns per row: the id, ``n_links`` (other vectors linked directly), ``component_id`` and ``kept``.
    """
    rows = vectors.select(F.col(id).cast("bigint").alias("id"), F.col(label).alias("label"), F.col(vector).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) & F.exists("vector", lambda x: x != 0)
    usable = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & finite)
    distinct = usable.groupBy("label", "vector").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
    distinct = checkpointed(distinct.withColumn("shape", F.monotonically_increasing_id()))
    shapes = distinct.select(F.col("shape").alias("id"), "label", "vector", "copies")
    found = checkpointed(meetings(shapes).applyInArrow(lambda table: links_in_cell(table, min_cosine), "id bigint, first bigint, links bigint"))
    links = found.groupBy(F.col("id").alias("shape")).agg(F.sum("links").alias("links"))
    groups = connected(found, "id", "first").withColumnsRenamed({"id": "shape", "component_id": "group"})
    known = checkpointed(distinct.join(links, "shape", "left").join(groups, "shape", "left").withColumn("group", F.coalesce("group", "shape")))
    smallest = known.groupBy("group").agg(F.min("first").alias("component_id"))
    result = rows.join(known.join(smallest, "group"), ["label", "vector"], "left")
    component = F.coalesce("component_id", "id")
    n_links = F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1
    return result.select(F.col("id").alias(id), n_links.alias("n_links"), component.alias("component_id"), (F.col("id") == component).alias("kept"))


def meetings(shapes: DataFrame) -> GroupedData:
    """Vectors grouped by the cell where they meet, and by block in cells with more than MEETING_ROWS of them."""
    visits, cell = checkpointed(find_cells(shapes)), ["kind", "cell"]
    sizes = visits.groupBy(*cell).agg(F.count_if("home").alias("living"), F.count_if(~F.col("home")).alias("visiting"))
    living, visiting = (F.ceil(F.col(c) / MEETING_ROWS).cast("int") for c in ("living", "visiting"))
    number = F.xxhash64("id")
    in_blocks = F.when(
        F.col("home"), F.transform(F.sequence(F.lit(1), visiting), lambda j: F.struct(F.pmod(number, living).alias("i"), j.cast("bigint").alias("j")))
    ).otherwise(F.transform(F.sequence(F.lit(0), living - 1), lambda i: F.struct(i.cast("bigint").alias("i"), (F.pmod(number, visiting) + 1).alias("j"))))
    dealt = visits.join(checkpointed(sizes.where("living > 0 and visiting > 1")), cell).select("id", "home", *cell, F.explode(in_blocks).alias("block"))
    return dealt.join(shapes.select("id", "vector", "copies"), "id").groupBy(*cell, "block")


def linked_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding with its number of near-duplicates and the group that they form."""
    return link_vectors(read_table(spark, root, "embeddings"))
