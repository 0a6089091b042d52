"""A folder of versioned tables with a commit log per table.

Each write lands in a new sub-folder; the table only switches to it when a log row naming
that folder is appended afterwards. A stop before the log row leaves the previous version
in force, and a rerun writes another new folder, so no reader ever sees a half-written
table. Dropping a table appends a log row without a location. Nothing is deleted: old
versions stay readable until an operator clears them.

The log rows double as the revision and transfer logs that the publishing jobs keep.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

LOG_SCHEMA = (
    "version long, table string, location string, committed_at timestamp, "
    "comment string, details string"
)


@dataclass
class LogEntry:
    version: int
    location: str | None
    comment: str
    details: dict
    committed_at: dt.datetime


class TableStore:
    """Versioned tables under ``root``; ``initial`` maps a table name to a read-only source
    that stands as version 0 until the first write.

    The log of a table is a folder of one small JSON file per version
    (``_log/00000000000000000001.json``), written by the Hadoop file system API: created
    under a temporary name and renamed into place, and never overwritten, so each version
    number is committed once. Reading the log lists that folder; no Spark job is needed
    for metadata.
    """

    def __init__(self, spark: SparkSession, root: str, initial: dict[str, str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.initial = dict(initial or {})
        self._cache: dict[str, list[LogEntry]] = {}

    # -- paths and the file system ------------------------------------------------------
    def _log_dir(self, name: str) -> str:
        return f"{self.root}/{name}/_log"

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        return hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), hpath

    def _read_text(self, path: str) -> str:
        fs, hpath = self._fs(path)
        stream = fs.open(hpath)
        try:
            jvm = self.spark.sparkContext._jvm
            return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def _entries(self, name: str) -> list[LogEntry]:
        if name in self._cache:
            return self._cache[name]
        fs, hpath = self._fs(self._log_dir(name))
        entries = []
        if fs.exists(hpath):
            for status in fs.listStatus(hpath):
                file_name = status.getPath().getName()
                if not file_name.endswith(".json") or file_name.startswith("."):
                    continue
                row = json.loads(self._read_text(status.getPath().toString()))
                entries.append(LogEntry(row["version"], row["location"], row.get("comment") or "",
                                        json.loads(row.get("details") or "{}"), dt.datetime.fromisoformat(row["committed_at"])))
        entries.sort(key=lambda e: e.version)
        self._cache[name] = entries
        return entries

    # -- the log -------------------------------------------------------------------------
    def log(self, name: str) -> DataFrame:
        """Every log row of a table, oldest first."""
        rows = [(e.version, name, e.location, e.committed_at, e.comment, json.dumps(e.details, default=str)) for e in self._entries(name)]
        return self.spark.createDataFrame(rows, LOG_SCHEMA)

    def latest(self, name: str) -> LogEntry | None:
        entries = self._entries(name)
        return entries[-1] if entries else None

    def _append_log(self, name: str, location: str | None, comment: str, details: dict) -> int:
        previous = self.latest(name)
        version = (previous.version if previous else 0) + 1
        now = dt.datetime.now(dt.timezone.utc)
        row = {
            "version": version, "table": name, "location": location,
            "committed_at": now.isoformat(), "comment": comment,
            "details": json.dumps(details, default=str),
        }
        final = f"{self._log_dir(name)}/{version:020d}.json"
        temp = f"{self._log_dir(name)}/.{version:020d}.{uuid.uuid4().hex}.tmp"
        fs, temp_path = self._fs(temp)
        out = fs.create(temp_path, False)
        try:
            out.write(bytearray(json.dumps(row).encode("utf-8")))
        finally:
            out.close()
        _, final_path = self._fs(final)
        if fs.exists(final_path) or not fs.rename(temp_path, final_path):
            raise RuntimeError(f"version {version} of {name} was committed by another writer")
        self._cache.setdefault(name, []).append(LogEntry(version, location, comment, details, now))
        return version

    # -- tables --------------------------------------------------------------------------
    def exists(self, name: str) -> bool:
        entry = self.latest(name)
        if entry is None:
            return name in self.initial
        return entry.location is not None

    def location(self, name: str) -> str | None:
        entry = self.latest(name)
        if entry is None:
            return self.initial.get(name)
        return entry.location

    def read(self, name: str) -> DataFrame:
        where = self.location(name)
        if where is None:
            raise LookupError(f"table {name!r} does not exist")
        return self.spark.read.parquet(where)

    def save(self, name: str, df: DataFrame) -> str:
        """Write ``df`` to a new folder of ``name``, to be committed or left alone."""
        where = f"{self.root}/{name}/v-{uuid.uuid4().hex}"
        df.write.parquet(where)
        return where

    def write(self, name: str, df: DataFrame, comment: str = "", **details) -> DataFrame:
        """Write ``df`` as the next version of ``name`` and return it read back."""
        where = self.save(name, df)
        self._append_log(name, where, comment, details)
        return self.spark.read.parquet(where)

    def commit(self, name: str, location: str, comment: str = "", **details) -> int:
        """Make ``location``, already written by the caller, the next version of ``name``;
        returns the version number."""
        return self._append_log(name, location, comment, details)

    def drop(self, name: str, comment: str = "dropped") -> None:
        """Make ``name`` absent; dropping an absent table is not an error."""
        if self.exists(name):
            self._append_log(name, None, comment, {})
        elif name in self.initial:
            self.initial.pop(name)
