"""Layer tables stored as Parquet under one root folder: ``<root>/<layer>/<table>``.

Every write goes to a new numbered folder ``g=<n>`` of its table. Once it is complete, a small state file
``_states/<n>.json`` names the folders that make up the table from then on, with its schema and some facts about the
load. Readers take the newest state. So a job may read a table and write its next state in one plan, a failed write
leaves the previous state readable and never blocks the next one, and a write replaces only what it touches:

* :meth:`LayerStore.append` adds a folder,
* :meth:`LayerStore.replace` keeps none of the old ones,
* :meth:`LayerStore.amend` replaces chosen partitions; one left without rows is no longer listed.

The log and the quarantine only grow; replacing them is refused. Files are reached through Hadoop's FileSystem API, so
the root may be any file system the cluster can reach. One writer per table is assumed; of two that finish the same
number, the second fails.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Layers whose tables are only ever appended to.
APPEND_ONLY = ("log", "quarantine")
_FOLDER = re.compile(r"^g=(\d+)")
_OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


class AppendOnlyError(RuntimeError):
    """The log and the quarantine are never rebuilt; other layers are rebuilt from the log."""


class TableState(NamedTuple):
    number: int
    folders: list[str]
    schema: StructType
    facts: dict


def folder_number(folder: str) -> int:
    return int(_FOLDER.match(folder)[1])


def instant(text: str | None) -> datetime | None:
    """A time kept in a state's facts."""
    return datetime.fromisoformat(text) if text else None


class LayerStore:
    """Read and write the layer tables of one deployment root; its serving views live in ``database``."""

    def __init__(self, spark: SparkSession, root: str, database: str = "serving"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._written: list[str] = []
        # A partitioned write keeps a file open per partition; otherwise every task sorts all its rows in memory first.
        if int(spark.conf.get(_OPEN_FILES, "0")) == 0:
            spark.conf.set(_OPEN_FILES, "64")

    def path(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"

    def _fs_path(self, path: str):
        p = self._jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self._conf), p

    def _children(self, path: str) -> list[str]:
        fs, p = self._fs_path(path)
        return sorted(s.getPath().getName() for s in fs.listStatus(p)) if fs.exists(p) else []

    # -- states ------------------------------------------------------------------
    def _state_numbers(self, layer: str, table: str) -> list[int]:
        names = self._children(f"{self.path(layer, table)}/_states")
        return [int(n[:-5]) for n in names if n.endswith(".json")]

    def _load_state(self, layer: str, table: str, number: int) -> TableState:
        fs, p = self._fs_path(f"{self.path(layer, table)}/_states/{number:06d}.json")
        stream = fs.open(p)
        try:
            found = json.loads(self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()
        return TableState(number, found["folders"], StructType.fromJson(found["schema"]), found["facts"])

    def state(self, layer: str, table: str) -> TableState | None:
        """The newest state of a table, or None before its first write."""
        numbers = self._state_numbers(layer, table)
        return self._load_state(layer, table, numbers[-1]) if numbers else None

    def states_since(self, layer: str, table: str, number: int) -> list[TableState]:
        return [self._load_state(layer, table, n) for n in self._state_numbers(layer, table) if n > number]

    def _commit(self, layer: str, table: str, state: TableState) -> None:
        base = f"{self.path(layer, table)}/_states"
        fs, part = self._fs_path(f"{base}/.{state.number:06d}.part")
        out = fs.create(part, True)
        try:
            text = json.dumps({"folders": state.folders, "schema": state.schema.jsonValue(), "facts": state.facts})
            out.write(bytearray(text, "utf-8"))
        finally:
            out.close()
        if not fs.rename(part, self._fs_path(f"{base}/{state.number:06d}.json")[1]):
            raise RuntimeError(f"state {state.number} of {layer}.{table} was written by someone else")

    # -- reading -----------------------------------------------------------------
    def read(self, layer: str, table: str, since: int = 0, number_col: str | None = None) -> DataFrame | None:
        """The table, or None before its first write.

        ``since`` leaves out folders up to that number; ``number_col`` adds each row's folder number.
        """
        state = self.state(layer, table)
        if state is None:
            return None
        extra = [F.col("g").cast("int").alias(number_col)] if number_col else []
        columns = [F.col(f"`{n}`") for n in state.schema.names]
        folders = [f for f in state.folders if folder_number(f) > since]
        if not folders:
            return self.spark.createDataFrame([], state.schema).select(*columns, *([F.lit(0).alias(number_col)] if number_col else []))
        base = self.path(layer, table)
        reader = self.spark.read.schema(state.schema).option("basePath", base)
        return reader.parquet(*[f"{base}/{f}" for f in folders]).select(*columns, *extra)

    def _next(self, layer: str, table: str) -> int:
        """Number of the next write: above all folders, those of failed writes included."""
        written = [int(m[1]) for n in self._children(self.path(layer, table)) if (m := _FOLDER.match(n))]
        return max([0, *written, *self._state_numbers(layer, table)]) + 1

    # -- writing -----------------------------------------------------------------
    def _write(
        self, df: DataFrame, layer: str, table: str, partition_by: Sequence[str], measure: dict[str, Column]
    ) -> tuple[int, list[str], dict]:
        """Write ``df`` to a new folder; return its number, the folders to list, and what was measured on the way."""
        base = self.path(layer, table)
        number = self._next(layer, table)
        seen = Observation(f"write_{layer}_{table}")
        name = f"g={number:06d}"
        self._written.append(f"{base}/{name}")
        measures = [F.count(F.lit(1)).alias("rows"), *[c.alias(n) for n, c in measure.items()]]
        df.observe(seen, *measures).write.mode("errorifexists").option("compression", "zstd").partitionBy(*partition_by).parquet(f"{base}/{name}")
        folders = [f"{name}/{n}" for n in self._children(f"{base}/{name}") if "=" in n] if partition_by else [name]
        return number, folders, seen.get

    @staticmethod
    def _facts(*parts: dict | None) -> dict:
        merged = {k: v for part in parts for k, v in (part or {}).items()}
        return {k: v.isoformat(sep=" ") if isinstance(v, datetime) else v for k, v in merged.items()}

    def replace(
        self, df: DataFrame, layer: str, table: str, partition_by: Sequence[str] = (),
        facts: dict | None = None, measure: dict[str, Column] | None = None,
    ) -> dict:
        """Make ``df`` the whole table; return the row count and whatever ``measure`` aggregates."""
        if layer in APPEND_ONLY:
            raise AppendOnlyError(f"{layer}.{table} is append-only and is never rebuilt")
        return self.amend(df, layer, table, partition_by, lambda folder: True, facts, measure)

    def append(
        self, df: DataFrame, layer: str, table: str, facts: dict | None = None, measure: dict[str, Column] | None = None
    ) -> dict:
        """Add rows. Columns new to the table read NULL in older rows; without any row the table stays as it is."""
        number, folders, found = self._write(df, layer, table, (), measure or {})
        if found["rows"]:
            old = self.state(layer, table)
            known = set(df.columns)
            schema = StructType([*([f for f in old.schema if f.name not in known] if old else []), *df.schema])
            self._commit(layer, table, TableState(number, [*(old.folders if old else []), *folders], schema, self._facts(facts, found)))
        return found

    def amend(
        self, df: DataFrame, layer: str, table: str, partition_by: Sequence[str], drop: Callable[[str], bool],
        facts: dict | None = None, measure: dict[str, Column] | None = None,
    ) -> dict:
        """Write ``df`` in place of the folders that ``drop`` selects; all others stay as they are."""
        number, folders, found = self._write(df, layer, table, partition_by, measure or {})
        old = self.state(layer, table)
        kept = [f for f in old.folders if not drop(f)] if old else []
        self._commit(layer, table, TableState(number, kept + folders, df.schema, self._facts(facts, found)))
        return found

    def note(self, layer: str, table: str, **facts) -> None:
        """Record facts about a table without writing rows."""
        old = self.state(layer, table)
        self._commit(layer, table, old._replace(number=self._next(layer, table), facts=self._facts(old.facts, facts)))

    def file_sizes(self, layer: str, table: str) -> dict[str, list[int]]:
        """Sizes of the data files in every listed folder, from file metadata."""
        state, base = self.state(layer, table), self.path(layer, table)
        out = {}
        for folder in state.folders if state else []:
            fs, p = self._fs_path(f"{base}/{folder}")
            out[folder] = [s.getLen() for s in fs.listStatus(p) if not s.getPath().getName().startswith(("_", "."))]
        return out

    def purge(self, layer: str, table: str) -> list[str]:
        """Delete this store object's own writes that the table no longer lists; return the folders left to others.

        Folders of earlier runs are never deleted here. Once no reader needs them, whoever owns the storage removes
        the paths returned.
        """
        state, base = self.state(layer, table), self.path(layer, table)
        used = {f.split("/")[0] for f in state.folders} if state else set()
        left = []
        for name in self._children(base):
            if not _FOLDER.match(name) or name in used:
                continue
            path = f"{base}/{name}"
            if path in self._written:
                fs, p = self._fs_path(path)
                fs.delete(p, True)
            else:
                left.append(path)
        return left

    # -- serving views -------------------------------------------------------------
    def publish_view(self, name: str, layer: str, table: str, masks: dict[str, str] | None = None) -> str:
        """Point the lasting view ``name`` at the table's newest state; any session of the catalog can read it.

        ``masks`` gives an SQL expression for columns that must not be shown as stored. The table is one folder, as
        :meth:`replace` leaves it.
        """
        state = self.state(layer, table)
        masks = masks or {}
        shown = [f"{masks.get(f.name, f'CAST(`{f.name}` AS {f.dataType.simpleString()})')} AS `{f.name}`" for f in state.schema]
        if state.facts["rows"]:
            source = f"parquet.`{self.path(layer, table)}/{state.folders[0].split('/')[0]}`"
        else:
            nulls = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in state.schema)
            source = f"(SELECT {nulls}) WHERE false"
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{self.root}/views'")
        full = f"`{self.database}`.`{name}`"
        self.spark.sql(f"CREATE OR REPLACE VIEW {full} AS SELECT {', '.join(shown)} FROM {source}")
        self.note(layer, table, masks=masks)
        return full

    def republish_view(self, name: str, layer: str, table: str) -> str:
        """Point a view at the table's newest state with the masks it had."""
        return self.publish_view(name, layer, table, self.state(layer, table).facts.get("masks"))

    def view(self, name: str) -> DataFrame:
        return self.spark.table(f"`{self.database}`.`{name}`")
