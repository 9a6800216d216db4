"""Warehouse tables as plain Parquet folders, one for each table and run.

A run writes the rows that it adds or changes to a new folder of each table. A table's
current rows are the latest of each key over its folders, chosen by one aggregate. A run's
folders count once its record is written. That record also holds the cursors, so data and
positions move together, and a run that stops midway leaves everything as it was.

The root must be shared storage visible to every executor. Nothing is ever removed from it.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators.dedup import latest_per_key
from larder.schemas import TABLES, conform

# Number of the write that a stored row came with.
WRITE = "_write"


def _encode(v):
    return {"ts": v.isoformat()} if isinstance(v, dt.datetime) else {"id": v}


def _decode(d):
    if d is None:
        return None
    return dt.datetime.fromisoformat(d["ts"]) if "ts" in d else d["id"]


class Store:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # folders: table -> [[write number, folder], ...]; cursors: what loads report; positions: where jobs and streams go on.
        self._kept = self._last_record() or {"writes": 0, "folders": {}, "cursors": {}, "positions": {}}
        self._held: list[DataFrame] = []
        self.discard()

    # -------------------------------------------------------------- run records
    def _path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _last_record(self) -> dict | None:
        runs, fs = self._path(f"{self.root}/_runs")
        if not fs.exists(runs):
            return None
        for name in sorted((s.getPath().getName() for s in fs.listStatus(runs)), reverse=True):
            if fs.exists(self._path(f"{self.root}/_runs/{name}/_SUCCESS")[0]):
                return json.loads(self.spark.read.text(f"{self.root}/_runs/{name}").first()[0])
        return None

    def commit(self) -> int:
        """End a run: its folders, cursors and positions count from now on."""
        path = f"{self.root}/_runs/{self._now['writes']:012d}-{uuid.uuid4().hex[:8]}"
        self.spark.createDataFrame([(json.dumps(self._now),)], "value string").coalesce(1).write.text(path)
        self._kept = self._now
        self.discard()
        return self._kept["writes"]

    def discard(self) -> None:
        """Forget everything written since the last run ended."""
        while self._held:
            self._held.pop().unpersist()
        self._now = json.loads(json.dumps(self._kept))

    def keep(self, rows: DataFrame) -> DataFrame:
        """``rows`` held until the run ends, for what several of its steps read."""
        self._held.append(rows.persist())
        return rows

    # -------------------------------------------------------------- tables
    def folders(self, table: str) -> list[str]:
        return [folder for _, folder in self._now["folders"].get(table, [])]

    def exists(self, table: str) -> bool:
        return bool(self.folders(table))

    def _rows(self, table: str, folders: list[str]) -> DataFrame:
        schema = TABLES[table].schema.add(WRITE, "long")
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def read(self, table: str) -> DataFrame:
        """Current rows of ``table``, one per key."""
        folders = self.folders(table)
        rows = self._rows(table, folders)
        return (rows if len(folders) < 2 else self._latest(table, rows)).drop(WRITE)

    @staticmethod
    def _latest(table: str, rows: DataFrame) -> DataFrame:
        spec = TABLES[table]
        return latest_per_key(rows, spec.key, [*spec.order, WRITE])

    def read_folder(self, table: str, folder: str) -> DataFrame:
        return self._rows(table, [folder]).drop(WRITE)

    def read_folders(self, table: str) -> DataFrame:
        """All stored rows of ``table``, with those that later ones replace."""
        return self._rows(table, self.folders(table)).drop(WRITE)

    def changes(self, table: str, since: int | None) -> DataFrame:
        """Current rows of ``table`` that were written after write number ``since``.

        Earlier folders only matter where a column decides which row is current, and then only that column and the key
        are read of them, so the work follows the new rows.
        """
        spec, since = TABLES[table], since or 0
        folders = [folder for n, folder in self._now["folders"].get(table, []) if n > since]
        old = [folder for n, folder in self._now["folders"].get(table, []) if n <= since]
        new = self._rows(table, folders)
        if len(folders) > 1:
            new = self._latest(table, new)
        if old and spec.order:
            earlier = self._rows(table, old).select(*[F.col(k).alias(f"_{k}") for k in spec.key], F.struct(*spec.order).alias("_order"))
            beaten = earlier["_order"] > F.struct(*[new[c] for c in spec.order])
            for k in spec.key:
                beaten = beaten & (earlier[f"_{k}"] == new[k])
            new = new.join(earlier, beaten, "left_anti")
        return new.drop(WRITE)

    def write(self, table: str, rows: DataFrame, replace: bool = False) -> str:
        """Add ``rows`` to ``table``, or let them take the place of all its rows; returns their folder.

        A folder holds one row for each key. Rows that come grouped by key, as from most jobs, aren't shuffled again.
        """
        self._now["writes"] += 1
        number = self._now["writes"]
        folder = f"{self.root}/{table}/{number:012d}-{uuid.uuid4().hex[:8]}"
        self._latest(table, conform(rows, table).withColumn(WRITE, F.lit(number).cast("long"))).write.parquet(folder)
        earlier = [] if replace else self._now["folders"].get(table, [])
        self._now["folders"][table] = [*earlier, [number, folder]]
        return folder

    def write_runs(self, table: str, rows: DataFrame, run: str, runs: int, place: int, writes: int) -> DataFrame:
        """Add what each of ``runs`` runs writes to ``table``, at once: a folder for each run that has rows.

        Column ``run`` counts the runs from 0, and ``rows`` hold one row for each key and run. The folders are numbered as
        if the runs had come one after the other, each with as many ``writes``, of which this one is at ``place``. Returns
        the stored rows with their ``run``.
        """
        number = (F.col(run) * writes + place).cast("long")
        base = f"{self.root}/{table}/runs-{uuid.uuid4().hex[:8]}"
        conform(rows, table, number.alias(WRITE), number.alias("write")).write.partitionBy("write").parquet(base)
        path, fs = self._path(base)
        names = [s.getPath().getName() for s in fs.listStatus(path)]
        found = sorted((int(n.removeprefix("write=")), f"{base}/{n}") for n in names if n.startswith("write="))
        self._now["folders"][table] = [*self._now["folders"].get(table, []), *[list(f) for f in found]]
        self._now["writes"] = max(self._now["writes"], (runs - 1) * writes + place)
        stored = self._rows(table, [folder for _, folder in found])
        return stored.withColumn(run, ((F.col(WRITE) - place) / writes).cast("int")).drop(WRITE)

    def reset(self, table: str) -> None:
        self.write(table, self.spark.createDataFrame([], TABLES[table].schema), replace=True)

    def last_write(self, table: str) -> int:
        return max((n for n, _ in self._now["folders"].get(table, [])), default=0)

    # -------------------------------------------------------------- cursors and positions
    def cursor(self, key: str):
        return _decode(self._now["cursors"].get(key))

    def set_cursor(self, key: str, value) -> None:
        """Store a cursor; it never moves back, and an empty read (None) leaves it unchanged."""
        old = self.cursor(key)
        if value is not None and (old is None or value > old):
            self._now["cursors"][key] = _encode(value)

    def cursors(self) -> DataFrame:
        found = [(k, self.cursor(k)) for k in sorted(self._now["cursors"])]
        rows = [(k, None, v) if isinstance(v, dt.datetime) else (k, v, None) for k, v in found]
        return self.spark.createDataFrame(rows, "workflow_key string, last_id bigint, last_ts timestamp_ntz")

    def position(self, name: str):
        return _decode(self._now["positions"].get(name))

    def set_position(self, name: str, value) -> None:
        if value is not None:
            self._now["positions"][name] = _encode(value)
