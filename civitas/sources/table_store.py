"""Stored tables that jobs add to, load by load.

A table is a list of folders of Parquet files.  A change writes new folders first and then one small
record that names the folders of every table from now on.  Readers follow the last record, so they
see all of a change or nothing, and a job that stops half-way leaves the tables as they were.
Folders that no record names any more stay until someone clears them away.
"""

from __future__ import annotations

import json
import os
import uuid

from pyspark.sql import DataFrame, SparkSession

RECORD_SCHEMA = "version bigint, folders string"


class TableStore:
    """The tables ``schemas`` (name to DDL schema) stored under ``path``, one writer at a time.

    A table with a column in ``partitioned`` has a subfolder for each of its values, so a filter on
    it reads those only.
    """

    def __init__(self, spark: SparkSession, path: str, schemas: dict[str, str], partitioned: dict[str, str] | None = None):
        self.spark, self.path, self.schemas, self.partitioned = spark, path, schemas, partitioned or {}
        self.records = os.path.join(path, "records")
        # An empty record marks the folder as a store, so that the first read finds a table.
        spark.createDataFrame([], RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(self.records)

    def _last(self) -> tuple[int, dict[str, list[str]]]:
        last = self.spark.read.schema(RECORD_SCHEMA).parquet(self.records).orderBy("version", ascending=False).first()
        return (last["version"], json.loads(last["folders"])) if last else (0, {})

    @property
    def version(self) -> int:
        """The number of changes so far."""
        return self._last()[0]

    def read(self, name: str) -> DataFrame:
        folders = self._last()[1].get(name, [])
        if not folders:
            return self.spark.createDataFrame([], self.schemas[name])
        rows = self.spark.read.schema(self.schemas[name]).option("basePath", os.path.join(self.path, name))
        return rows.parquet(*(os.path.join(self.path, name, f) for f in folders)).drop("change")

    def change(self, add: dict[str, DataFrame] | None = None, replace: dict[str, DataFrame] | None = None) -> None:
        """Add rows to some tables and replace others, all at once."""
        version, folders = self._last()
        for rows_of, kept in ((add or {}, folders), (replace or {}, {})):
            for name, rows in rows_of.items():
                folder = f"change={version + 1}-{uuid.uuid4().hex[:12]}"
                writer = rows.write.partitionBy(self.partitioned[name]) if name in self.partitioned else rows.write
                writer.parquet(os.path.join(self.path, name, folder))
                folders = folders | {name: [*kept.get(name, []), folder]}
        record = self.spark.createDataFrame([(version + 1, json.dumps(folders))], RECORD_SCHEMA)
        record.coalesce(1).write.mode("append").parquet(self.records)
