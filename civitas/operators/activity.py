"""Businesses opened, closed and still open per class and year, and taxes that open ones did not file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def written_date(text: Column) -> Column:
    """The date of MM/DD/YYYY or YYYY-MM-DD text, NULL for anything else or no real date."""
    us = F.when(text.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"), F.try_to_timestamp(text, F.lit("MM/dd/yyyy")))
    iso = F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_timestamp(text, F.lit("yyyy-MM-dd")))
    return F.coalesce(us, iso).cast("date")


def activity_by_year(businesses: DataFrame) -> DataFrame:
    """(class_code, class_name, year, opened, closed, open_at_end) from start and end dates.

    ``businesses`` has class_code, class_name, ``opened_on`` and ``closed_on``; a closing before
    the opening does not count.  Each class has a row for every year between the first and the
    last event of any class.
    """
    closed_on = F.when(F.col("closed_on") >= F.col("opened_on"), F.col("closed_on"))
    events = F.array(
        F.struct(F.year("opened_on").alias("year"), F.lit(1).alias("opened"), F.lit(0).alias("closed")),
        F.struct(F.year(closed_on).alias("year"), F.lit(0).alias("opened"), F.lit(1).alias("closed")),
    )
    yearly = (
        businesses.select("class_code", "class_name", F.inline(events))
        .where("year IS NOT NULL")
        .groupBy("class_code", "class_name", "year")
        .agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))
    )
    span = yearly.agg(F.sequence(F.min("year"), F.max("year")).alias("years"))
    # One row of years beside each class: as many rows as classes times years.
    calendar = yearly.select("class_code", "class_name").distinct().join(F.broadcast(span)).select("class_code", "class_name", F.explode("years").alias("year"))
    filled = calendar.join(yearly, ["class_code", "class_name", "year"], "left").fillna(0, ["opened", "closed"])
    so_far = Window.partitionBy("class_code").orderBy("year")
    return filled.select("*", F.sum(F.col("opened") - F.col("closed")).over(so_far).alias("open_at_end"))


def unfiled_taxes(places: DataFrame, filings: DataFrame) -> DataFrame:
    """(owner, tax_year, n_due, n_unfiled) from places with the texts of their start and end dates.

    ``places`` has owner, location_id, line_no, ``start`` and ``end``.  The last line of a location
    counts.  A place is due in every tax year of ``filings`` in which it was open for a day at least,
    and has filed if any filing names it, the year and an amount.  Places and filings meet as one row for
    each location; due years become rows only after that, so no row per place and year is shuffled for the join.
    """
    known = places.where(F.col("location_id") != "").groupBy("location_id").agg(F.max_by(F.struct("owner", "start", "end"), "line_no").alias("last"))
    dated = known.select("location_id", "last.owner", written_date(F.col("last.start")).alias("opened"), written_date(F.col("last.end")).alias("closed"))
    open_until = F.when(F.col("closed") >= F.col("opened"), F.year("closed"))
    years = filings.agg(F.array_sort(F.collect_set("tax_year")).alias("years"))  # one row
    due_in = F.filter("years", lambda y: (y >= F.year("opened")) & (open_until.isNull() | (y <= open_until)))
    filed = filings.where(F.col("tax_paid").isNotNull()).groupBy("location_id").agg(F.collect_set("tax_year").alias("filed"))
    told = dated.where(F.col("opened").isNotNull()).join(filed, "location_id", "left").join(F.broadcast(years))
    due = told.select("owner", "filed", F.explode(due_in).alias("tax_year"))
    unfiled = F.col("filed").isNull() | ~F.array_contains("filed", F.col("tax_year"))
    return due.groupBy("owner", "tax_year").agg(F.count(F.lit(1)).alias("n_due"), F.count_if(unfiled).alias("n_unfiled"))
