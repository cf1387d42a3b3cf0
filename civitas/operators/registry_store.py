"""The registry kept as stored tables that take in new lines only.

Every line is split once, into a table with typed columns.  Businesses per owner, street and class,
and the numbers given to owners, are kept beside it, so a load costs what its new lines cost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.operators.ranking import global_positions
from civitas.operators.registry import DEFAULT_CITY, in_city
from civitas.session import saved_copy
from civitas.sources.registry import REGISTRY_SCHEMA, scan_registry
from civitas.sources.table_store import TableStore

COUNTED = {"owner": "owner_counts", "street": "street_counts", "class_code": "class_counts"}
SCHEMAS = {
    "lines": ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in REGISTRY_SCHEMA),
    "owner_ids": "owner string, owner_id bigint, first_load int",
    **{table: f"{key} string, n_businesses bigint" for key, table in COUNTED.items()},
}


class RegistryStore:
    """Registry lines stored at ``path`` with counts of the businesses in one city."""

    def __init__(self, spark: SparkSession, path: str, city: str = DEFAULT_CITY):
        self.city, self.store = city, TableStore(spark, path, SCHEMAS)

    def load(self, lines: DataFrame, number: int) -> int:
        """Take in the ``(line_no, line)`` rows with unknown numbers, as load ``number``.

        Returns how many there were; without any, no table changes.  Owners met for the first time get
        the next free ids in the order of their first lines.  Of the lines stored before, only the
        numbers are read.
        """
        fresh = lines.join(self.store.read("lines").select("line_no"), "line_no", "left_anti").dropDuplicates(["line_no"])
        fresh = saved_copy(scan_registry(fresh), "registry_store", "fresh")
        n_fresh = fresh.count()
        if not n_fresh:
            return 0
        businesses = fresh.where(in_city(F.col("city"), self.city))
        counts = {table: self._counts_with(businesses, key, table) for key, table in COUNTED.items()}
        known = self.store.read("owner_ids")
        new = businesses.groupBy("owner").agg(F.min("line_no").alias("first_line")).join(known, "owner", "left_anti")
        last = known.agg(F.coalesce(F.max("owner_id"), F.lit(0))).first()[0]
        numbered = global_positions(new, [F.col("first_line")]).select("owner", (F.col("position") + last).alias("owner_id"), F.lit(number).alias("first_load"))
        self.store.change(add={"lines": fresh, "owner_ids": numbered}, replace=counts)
        return n_fresh

    def _counts_with(self, businesses: DataFrame, key: str, table: str) -> DataFrame:
        own = businesses.groupBy(key).agg(F.count(F.lit(1)).alias("n_businesses"))
        return self.store.read(table).unionByName(own).groupBy(key).agg(F.sum("n_businesses").alias("n_businesses"))

    def counts(self, key: str) -> DataFrame:
        """``(key, n_businesses)`` for the key owner, street or class_code."""
        return self.store.read(COUNTED[key])

    def owners(self) -> DataFrame:
        """(owner, owner_id, first_load, n_businesses) of every owner."""
        return self.store.read("owner_ids").join(self.counts("owner"), "owner")
