"""The household store: base tables plus committed appends and replacements.

A table is read as its latest committed full version (or the base table when
there is none) united with every committed append made after it.  Each
append or replacement is written by Spark into its own numbered folder; Spark
writes ``_SUCCESS`` when the job commits, and folders without it are ignored,
so a job stopped half-way leaves the table as it was and a rerun can simply
repeat the load (the loaders skip keys already stored).  One writer at a time
is assumed; no file is ever rewritten in place.
"""

from __future__ import annotations

import re
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from foyer.operators import constraints
from foyer.session import saved
from foyer.sources.tables import table_path

_ENTRY = re.compile(r"^(\d{8})-(append|replace)-[A-Za-z0-9_.-]+$")

# Tables the store adds to the household tables, with their schemas.
EXTRA_SCHEMAS = {
    "banks": "id int, name string, country string",
    "currencies": "code_key string, name string, symbol string",
    "account_types": "name_key string, is_checking_account boolean",
    "file_status": ("path string, content_sha256 string, content binary, kind string, outcome string, "
                    "error string, run string, recorded_at timestamp"),
    "refused_rows": "table string, rule string, row_key string, detail string",
    "model_measures": "model string, measure string, value double, measured_on bigint",
    "inbox_rejects": "path string, position int, rule string, value string",
    "file_keys": "flow string, path string, modified_at timestamp_ntz, key string, rows bigint",
    "market_files": "path string, modified_at timestamp_ntz, length bigint, content binary",
}


class Store:
    """Tables under ``base`` (read-only, ``<table>.parquet``) and ``root`` (written).

    A strict store refuses appended rows that don't fit its columns (missing
    values, texts that are too long, amounts that are too large) and lists them in
    ``refused_rows``. Otherwise all rows are kept.
    """

    def __init__(self, spark: SparkSession, base: str | None, root: str, strict: bool = False):
        self.spark = spark
        self.strict = strict
        self.base = base
        self.root = root.rstrip("/")
        self._schemas: dict[str, T.StructType] = {}
        self._refusing = threading.Lock()  # all tables share the list of refused rows

    # Listing -------------------------------------------------------------

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        return hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), hpath

    def _exists(self, path: str) -> bool:
        fs, hpath = self._fs(path)
        return bool(fs.exists(hpath))

    def _entries(self, name: str) -> list[tuple[int, str, str]]:
        """Committed entries of a table as (sequence, kind, path), in order."""
        folder = f"{self.root}/{name}"
        fs, hpath = self._fs(folder)
        if not fs.exists(hpath):
            return []
        out = []
        for status in fs.listStatus(hpath):
            entry = status.getPath().getName()
            m = _ENTRY.match(entry)
            if m and self._exists(f"{folder}/{entry}/_SUCCESS"):
                out.append((int(m.group(1)), m.group(2), f"{folder}/{entry}"))
        return sorted(out)

    def _next_sequence(self, name: str) -> int:
        folder = f"{self.root}/{name}"
        fs, hpath = self._fs(folder)
        if not fs.exists(hpath):
            return 1
        seqs = [int(m.group(1)) for s in fs.listStatus(hpath) if (m := _ENTRY.match(s.getPath().getName()))]
        return max(seqs, default=0) + 1

    # Reading -------------------------------------------------------------

    def has_base(self, name: str) -> bool:
        return self.base is not None and self._exists(table_path(self.base, name))

    def read(self, name: str) -> DataFrame:
        entries = self._entries(name)
        replaced = [e for e in entries if e[1] == "replace"]
        start = replaced[-1][0] if replaced else 0
        frames = []
        if replaced:
            frames.append(self._written(name, replaced[-1][2]))
        elif self.has_base(name):
            frames.append(self.spark.read.parquet(table_path(self.base, name)))
        # Appends share the table's schema, so one scan reads them all however many there are.
        appended = [p for seq, kind, p in entries if kind == "append" and seq > start]
        if appended:
            frames.append(self._written(name, *appended))
        if not frames:
            return self.spark.createDataFrame([], self.schema(name))
        schema = frames[0].schema
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(conform(f, schema))
        return out

    def schema(self, name: str) -> T.StructType:
        """The columns of a table; looked up in its files once."""
        if name not in self._schemas:
            if name in EXTRA_SCHEMAS:
                self._schemas[name] = T.StructType.fromDDL(EXTRA_SCHEMAS[name])
            elif self.has_base(name):
                self._schemas[name] = self.spark.read.parquet(table_path(self.base, name)).schema
            else:
                raise KeyError(f"unknown table {name}")
        return self._schemas[name]

    def _written(self, name: str, *paths: str) -> DataFrame:
        """Rows that this store wrote. Where it knows the table's columns, Spark needn't open the files to find them."""
        try:
            return self.spark.read.schema(self.schema(name)).parquet(*paths)
        except KeyError:
            return self.spark.read.parquet(*paths)

    # Writing -------------------------------------------------------------

    def _write(self, name: str, df: DataFrame, kind: str, label: str) -> str:
        path = f"{self.root}/{name}/{self._next_sequence(name):08d}-{kind}-{label}"
        try:
            df = conform(df, self.schema(name))
        except KeyError:
            pass  # a table of its own schema, such as a published report
        df.write.mode("overwrite").parquet(path)
        return path

    def appended(self, name: str) -> DataFrame:
        """Rows this store has appended to a table (all committed appends)."""
        paths = [p for _, kind, p in self._entries(name) if kind == "append"]
        if not paths:
            return self.spark.createDataFrame([], self.schema(name))
        return self._written(name, *paths)

    def append(self, name: str, df: DataFrame, label: str = "load") -> DataFrame:
        """Append rows to a table in one committed step; returns the rows as written."""
        if self.strict and name in constraints.RULES:
            df = saved(conform(df, self.schema(name)), "checked")
            with self._refusing:
                self._write("refused_rows", constraints.row_rejects(name, df), "append", label)
            df = df.filter(F.size(constraints.broken_row_rules(constraints.RULES[name])) == 0)
        path = self._write(name, df, "append", label)
        return self._written(name, path)

    def replace(self, name: str, df: DataFrame, label: str = "version") -> DataFrame:
        """Write a new full version of a table in one committed step."""
        path = self._write(name, df, "replace", label)
        return self._written(name, path)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select and cast ``df`` to ``schema``; columns it lacks become NULL."""
    cols = set(df.columns)
    return df.select(*[
        (F.col(f.name) if f.name in cols else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema.fields])
