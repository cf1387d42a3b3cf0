"""Counting jobs over the registry: businesses per owner, street, class and city value.

All operators take the named-field registry of ``sources.registry.scan_registry`` and
count lines, exact copies included.  "In city" is a case-sensitive substring test on the
raw city field, so 'South San Francisco' passes and 'SAN FRANCISCO' does not; owner and
street values are compared exactly as written.  Counting is a partial + final hash
aggregate, which absorbs hot keys (a chain owner, a tower address) before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civitas.operators import ranking
from civitas.operators.joins import small_side
from civitas.sources.lookup import class_names
from civitas.sources.registry import scan_registry

DEFAULT_CITY = "San Francisco"


def in_city(city: Column, city_name: str = DEFAULT_CITY) -> Column:
    return city.contains(city_name)


def class_in_range(code: Column) -> Column:
    """Class codes between '1' and '16' or between '2' and '9', compared as strings."""
    return code.between("1", "16") | code.between("2", "9")


def scan_in_city(lines: DataFrame, city_name: str = DEFAULT_CITY) -> DataFrame:
    """Registry fields of the lines whose city field contains ``city_name``.

    A line can only pass when its raw text contains the name, so that cheaper test runs
    first (and reaches the Parquet reader as a pushed filter) before the line is split.
    """
    candidates = lines.where(F.col("line").contains(city_name))
    return scan_registry(candidates).where(in_city(F.col("city"), city_name))


def count_by(registry: DataFrame, key: str, count_col: str = "n_businesses") -> DataFrame:
    return registry.groupBy(key).agg(F.count(F.lit(1)).alias(count_col))


def owner_counts(registry: DataFrame, city_name: str = DEFAULT_CITY) -> DataFrame:
    """(owner, n_businesses) over in-city lines."""
    return count_by(registry.where(in_city(F.col("city"), city_name)), "owner")


def owner_counts_all_cities(registry: DataFrame) -> DataFrame:
    """(owner, n_businesses) over every line that has an owner field, whatever its city."""
    return count_by(registry.where(F.col("owner").isNotNull()), "owner")


def street_counts(registry: DataFrame, city_name: str = DEFAULT_CITY) -> DataFrame:
    """(street, n_businesses) over in-city lines, street as written."""
    return count_by(registry.where(in_city(F.col("city"), city_name)), "street")


def class_counts(registry: DataFrame, city_name: str = DEFAULT_CITY) -> DataFrame:
    """(class_code, n_businesses) over in-city lines with an in-range class code text."""
    kept = registry.where(in_city(F.col("city"), city_name) & class_in_range(F.col("class_code")))
    return count_by(kept, "class_code")


def class_counts_labeled(registry: DataFrame, lookup: DataFrame, city_name: str = DEFAULT_CITY) -> DataFrame:
    """Class counts joined to lookup names on the exact code text; unmatched codes vanish.

    Counting happens before the join, so only one row per code meets the lookup, and the
    lookup (one row per business class) is broadcast once its size is checked.
    """
    counts = class_counts(registry, city_name)
    names = class_names(lookup)
    return counts.join(small_side(names), on="class_code", how="inner").select(
        "class_code", "class_name", "n_businesses"
    )


def class_counts_by_city(registry: DataFrame, lookup: DataFrame) -> DataFrame:
    """(city, class_code, class_name, n_businesses) for every raw city value at once.

    The class job for one city, run for all of them in a single pass: in-range codes are
    counted per (city, code) before the lookup join, so a dominant city is pre-aggregated
    in each task, and codes missing from the lookup vanish as in the one-city job.
    """
    kept = registry.where(F.col("city").isNotNull() & class_in_range(F.col("class_code")))
    counts = kept.groupBy("city", "class_code").agg(F.count(F.lit(1)).alias("n_businesses"))
    names = class_names(lookup)
    return counts.join(small_side(names), on="class_code", how="inner").select(
        "city", "class_code", "class_name", "n_businesses"
    )


# Report line of the class job: label, class name, label, count.
CLASS_REPORT_TEMPLATE = ("jenis_bisnis : ", " jumlah_stan: ")


def class_report_lines(labeled: DataFrame) -> DataFrame:
    head, mid = CLASS_REPORT_TEMPLATE
    return labeled.select(
        F.concat(F.lit(head), F.col("class_name"), F.lit(mid), F.col("n_businesses").cast("string")).alias("value")
    )


def city_spelling_profile(registry: DataFrame, city_name: str = DEFAULT_CITY) -> DataFrame:
    """(city, n_lines, in_city) for every raw city value of lines with a city field."""
    counted = count_by(registry.where(F.col("city").isNotNull()), "city", "n_lines")
    return counted.select("city", "n_lines", in_city(F.col("city"), city_name).alias("in_city"))


def top_owners(registry: DataFrame, city_name: str = DEFAULT_CITY) -> DataFrame:
    """Every owner tied for the most in-city businesses."""
    return ranking.ties_for_max(owner_counts(registry, city_name), "n_businesses").select("owner", "n_businesses")


def top_streets(registry: DataFrame, city_name: str = DEFAULT_CITY) -> DataFrame:
    """Every street tied for the most in-city businesses: the center of trade."""
    return ranking.ties_for_max(street_counts(registry, city_name), "n_businesses").select("street", "n_businesses")


def owner_counts_ordered(registry: DataFrame, city_name: str = DEFAULT_CITY) -> DataFrame:
    """Owner counts numbered by ascending count, then owner in code-point order."""
    counts = owner_counts(registry, city_name)
    positioned = ranking.global_positions(counts, [F.col("n_businesses").asc(), F.col("owner").asc()])
    return positioned.select("position", "owner", "n_businesses")


def class_top_owners(registry: DataFrame, lookup: DataFrame, city_name: str = DEFAULT_CITY) -> DataFrame:
    """Per labeled class, every owner tied for the most in-city businesses of that class."""
    names = class_names(lookup)
    kept = registry.where(in_city(F.col("city"), city_name) & class_in_range(F.col("class_code")))
    labeled = kept.join(small_side(names), on="class_code", how="inner")
    per_owner = labeled.groupBy("class_code", "class_name", "owner").agg(F.count(F.lit(1)).alias("n_businesses"))
    # At most one row per code of the lookup: broadcast, so a dominant class (and its many
    # one-business owners) is never gathered into one shuffle partition.
    best = per_owner.groupBy("class_code").agg(F.max("n_businesses").alias("n_businesses"))
    return per_owner.join(F.broadcast(best), on=["class_code", "n_businesses"], how="left_semi").select(
        "class_code", "class_name", "owner", "n_businesses"
    )


def duplicate_lines(lines: DataFrame) -> DataFrame:
    """Line texts found on two or more rows, with copy count and first position."""
    grouped = lines.groupBy("line").agg(
        F.count(F.lit(1)).alias("n_copies"), F.min("line_no").cast("bigint").alias("first_line_no")
    )
    return grouped.where(F.col("n_copies") >= 2)


# Report lines of the owner and street jobs: every key by ascending count, then the winners.
OWNER_REPORT_LABELS = ("owner: ", ", businesses: ", "most businesses, owner: ", ", businesses: ")
STREET_REPORT_LABELS = ("street: ", ", businesses: ", "center of trade, street: ", ", businesses: ")


def ranked_report_lines(marked: DataFrame, key: str, labels: tuple[str, str, str, str]) -> DataFrame:
    """Report lines with a sort key: all rows by (count, key), then the top rows by key."""
    row_head, row_mid, top_head, top_mid = labels
    n = F.col("n_businesses").cast("string")
    body = marked.select(
        F.lit(0).alias("section"),
        F.col("n_businesses").alias("sort_n"),
        F.col(key).alias("sort_key"),
        F.concat(F.lit(row_head), F.coalesce(F.col(key), F.lit("")), F.lit(row_mid), n).alias("value"),
    )
    tops = marked.where("is_top").select(
        F.lit(1).alias("section"),
        F.col("n_businesses").alias("sort_n"),
        F.col(key).alias("sort_key"),
        F.concat(F.lit(top_head), F.coalesce(F.col(key), F.lit("")), F.lit(top_mid), n).alias("value"),
    )
    return body.unionByName(tops)
