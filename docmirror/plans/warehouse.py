"""Versioned Parquet tables committed together.

Plain Parquet folders have no transactions, yet a sync pass must publish the
next document store, the next accounts table and its outcomes as one step.
Each pass therefore writes every table into a fresh version folder and then
writes one small commit marker naming those folders; readers follow only
committed markers. A version folder is never overwritten once committed, so
no reader ever sees a half-written table, and a pass that dies before its
marker leaves nothing visible: re-running it rewrites its uncommitted folders.

Markers carry a ``key`` (for example the cycle id), so a pass that finds its
key already committed returns the committed result instead of applying the
work twice. A pass takes its version number before it looks for its key: two
passes that start together then claim the same version, only one is committed,
and both return its result.

A large table changed in a few rows per pass is committed as an overlay: the
latest snapshot plus delta folders that hold only the changed rows (one row
per key). Readers apply the deltas, newest last; once the deltas exceed a
bound, the next commit writes a new snapshot. Each pass then writes in
proportion to its changes, not to the table.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from docmirror.config import DEFAULT_DELTA_ROWS
from docmirror.operators.merge import overlay

_COMMITS = "_commits"


@dataclass
class Warehouse:
    spark: SparkSession
    root: str
    base: dict[str, str] = field(default_factory=dict)
    schemas: dict[str, StructType] = field(default_factory=dict)
    attempt: str = field(default_factory=lambda: uuid.uuid4().hex[:12])
    # A new snapshot is written once an overlay would hold more deltas or rows.
    max_deltas: int = 8
    max_delta_rows: int = DEFAULT_DELTA_ROWS
    # Markers never change once published, so each is read only once.
    _markers: dict = field(default_factory=dict, repr=False)

    # -- file system access through Hadoop, so any cluster file system works --
    def _path(self, path: str):
        return self.spark._jvm.org.apache.hadoop.fs.Path(path)

    def _fs(self, path: str):
        return self._path(path).getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _read_text(self, path: str) -> str:
        fs = self._fs(path)
        stream = fs.open(self._path(path))
        try:
            return self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def _write_text(self, path: str, text: str) -> None:
        fs = self._fs(path)
        temp = f"{path}.{self.attempt}.writing"
        out = fs.create(self._path(temp), False)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        if fs.exists(self._path(path)) or not fs.rename(self._path(temp), self._path(path)):
            raise FileExistsError(f"{path} was committed by another attempt")

    # -- commits --
    def commits(self) -> list[dict]:
        folder = f"{self.root}/{_COMMITS}"
        fs = self._fs(folder)
        if not fs.exists(self._path(folder)):
            return []
        names = [s.getPath().getName() for s in fs.listStatus(self._path(folder))]
        markers = sorted(n for n in names if n.endswith(".json"))
        for name in markers:
            if name not in self._markers:
                self._markers[name] = json.loads(self._read_text(f"{folder}/{name}"))
        return [self._markers[n] for n in markers]

    def find(self, key: str) -> dict | None:
        for commit in self.commits():
            if commit["key"] == key:
                return commit
        return None

    def next_version(self) -> int:
        done = self.commits()
        return (done[-1]["version"] + 1) if done else 1

    def commit(self, version: int, key: str, tables: dict[str, str], info: dict | None = None) -> dict:
        """Publish ``tables`` as ``version``; returns the committed marker.

        When another attempt at the same work (the same ``key``) published it
        first, that attempt's marker is returned and these tables stay unseen,
        so callers read their result from the marker.
        """
        marker = {"version": version, "key": key, "tables": tables, "info": info or {}}
        try:
            self._write_text(f"{self.root}/{_COMMITS}/{version:08d}.json", json.dumps(marker))
        except FileExistsError:
            first = self.find(key)
            if first is None:
                raise
            return first
        return marker

    # -- tables --
    def entry(self, name: str) -> str | dict | None:
        """Latest committed version of ``name`` (a folder or an overlay), else its base."""
        for commit in reversed(self.commits()):
            if name in commit["tables"]:
                return commit["tables"][name]
        return self.base.get(name)

    def has(self, name: str) -> bool:
        return self.entry(name) is not None

    def read_path(self, path: str) -> DataFrame:
        return self.spark.read.parquet(path)

    def _read_folder(self, name: str, path: str) -> DataFrame:
        if path == self.base.get(name) and name in self.schemas:
            return self.spark.read.schema(self.schemas[name]).parquet(path)
        return self.read_path(path)

    def read(self, name: str) -> DataFrame:
        """Latest committed version of ``name``; base tables are read with their schema."""
        found = self.entry(name)
        if found is None:
            raise KeyError(f"no version of table {name}")
        if isinstance(found, str):
            return self._read_folder(name, found)
        if "history" in found:
            return self.history(name)
        snapshot = self._read_folder(name, found["snapshot"])
        if not found["deltas"]:
            return snapshot
        layers = [
            self.read_path(d["path"]).withColumn("_layer", F.lit(i))
            for i, d in enumerate(found["deltas"])
        ]
        keys = found["key"]
        stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), layers)
        values = [c for c in stacked.columns if c not in keys and c != "_layer"]
        newest = stacked.groupBy(*keys).agg(
            F.max_by(F.struct(*values), "_layer").alias("_row")
        ).select(*keys, "_row.*")
        rows = sum(d["rows"] for d in found["deltas"])
        return overlay(snapshot, newest, keys, changed_rows=rows)

    def stage_changes(
        self, version: int, name: str, changed: DataFrame, key: list[str], rows: int | None = None
    ) -> str | dict:
        """Stage the next version of ``name`` from its changed rows (one per key).

        The changed rows are written first, so that a new snapshot doesn't
        compute them twice; ``rows`` bounds them, and they are counted when it
        is unknown. The result is an overlay entry, or a new snapshot folder
        when the overlay would grow past its bounds.
        """
        found = self.entry(name)
        if found is None:
            return self.stage(version, name, changed)
        path = self.stage(version, f"{name}_changes", changed)
        if rows is None:
            rows = self.read_path(path).count()
        current = (
            found if isinstance(found, dict) else {"snapshot": found, "deltas": [], "key": key}
        )
        total = rows + sum(d["rows"] for d in current["deltas"])
        if len(current["deltas"]) >= self.max_deltas or total > self.max_delta_rows:
            return self.stage(version, name, overlay(self.read(name), self.read_path(path), key, changed_rows=rows))
        return {
            "snapshot": current["snapshot"],
            "deltas": current["deltas"] + [{"path": path, "rows": rows}],
            "key": key,
        }

    def history_paths(self, name: str) -> list[str]:
        """Folders holding an append-only table: its last compaction, then later versions."""
        paths: list[str] = []
        for commit in self.commits():
            found = commit["tables"].get(name)
            if isinstance(found, dict) and "history" in found:
                paths = [found["history"]]
            elif found is not None:
                paths.append(found)
        return paths

    def history(self, name: str) -> DataFrame | None:
        """All committed versions of an append-only table, unioned."""
        paths = self.history_paths(name)
        return self.spark.read.parquet(*paths) if paths else None

    def compact_history(self, name: str, every: int = 64) -> bool:
        """Rewrite an append-only table's folders into one once there are ``every``.

        Readers keep reading the old folders until the compaction's marker is
        published; nothing is deleted. Returns whether it compacted.
        """
        paths = self.history_paths(name)
        if len(paths) < every:
            return False
        version = self.next_version()
        merged = self.stage(version, f"{name}_history", self.spark.read.parquet(*paths))
        self.commit(version, f"compact:{name}:{version}", {name: {"history": merged}})
        return True

    def stage(
        self, version: int, name: str, df: DataFrame, partition_by: list[str] | None = None
    ) -> str:
        """Write ``df`` as version ``version`` of ``name``; not visible until committed.

        Each attempt gets its own folder, so an unfinished earlier attempt is
        never overwritten.
        """
        path = f"{self.root}/{name}/v={version:08d}-{self.attempt}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path

    def exists(self, path: str) -> bool:
        return self._fs(path).exists(self._path(path))

    def partition_values(self, path: str, column: str) -> list[str]:
        """Values of ``column`` that have a partition folder below ``path``."""
        fs, prefix = self._fs(path), f"{column}="
        if not fs.exists(self._path(path)):
            return []
        names = [s.getPath().getName() for s in fs.listStatus(self._path(path)) if s.isDirectory()]
        return sorted(n[len(prefix):] for n in names if n.startswith(prefix))
