"""Owners that are one party because they share account numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civitas.operators.components import connected_components
from civitas.operators.ranking import mark_ties_for_max


def owner_parties(registry: DataFrame) -> DataFrame:
    """(owner, n_businesses, main_owner, party_businesses, is_top) per owner of ``registry``.

    ``registry`` has a row per business with ``owner`` and ``account``.  Owners seen with the
    same account are one party, and so are owners that a chain of such pairs links.  Each account
    links its owners to the smallest of them, never all with all.  The main owner has the most
    businesses, ties going to the smallest name; ``is_top`` marks every party with the most.
    """
    owners = registry.where(F.col("owner") != "")
    counts = owners.groupBy("owner").agg(F.count(F.lit(1)).alias("n_businesses"))
    held = owners.where(F.col("account") != "").select("owner", "account").distinct()
    first = held.groupBy("account").agg(F.min("owner").alias("b"))
    links = held.join(first, "account").where("owner != b").select(F.col("owner").alias("a"), "b").distinct()
    roots = connected_components(links).withColumnRenamed("node", "owner")
    known = counts.join(roots, "owner", "left").withColumn("root", F.coalesce("root", "owner"))
    parties = known.groupBy("root").agg(
        F.sum("n_businesses").alias("party_businesses"), F.min(F.struct((-F.col("n_businesses")).alias("rank"), "owner")).alias("main")
    )
    marked = mark_ties_for_max(parties, "party_businesses")
    return known.join(marked, "root").select("owner", "n_businesses", F.col("main.owner").alias("main_owner"), "party_businesses", "is_top")
