"""Corpus maintenance: repeated document ids and removal of requested documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civitas.operators.joins import small_side


def duplicate_doc_ids(docs: DataFrame) -> DataFrame:
    """(doc_id, n_lines, n_distinct_texts, first_line_no) for ids on two or more lines.

    Texts are told apart by their digest, so no text crosses the shuffle.
    """
    grouped = docs.groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct(F.sha2("text", 256)).alias("n_distinct_texts"),
        F.min("line_no").alias("first_line_no"),
    )
    return grouped.where(F.col("n_lines") >= 2).select(
        "doc_id", "n_lines", F.col("n_distinct_texts").cast("bigint"), F.col("first_line_no").cast("bigint")
    )


def remove_documents(lines: DataFrame, removals: DataFrame) -> DataFrame:
    """(line_no, line) of corpus lines whose id (text before the first tab) was not requested.

    Matching is exact text; repeated requests act once and NULL ids remove nothing.  The
    request ids are broadcast when their count is checked small; otherwise both sides are
    shuffled and AQE splits a partition swollen by a much-repeated id.
    """
    ids = removals.where(F.col("doc_id").isNotNull()).select("doc_id").distinct()
    keyed = lines.select(F.col("line_no").cast("bigint"), "line", F.substring_index(F.col("line"), "\t", 1).alias("doc_id"))
    return keyed.join(small_side(ids), on="doc_id", how="left_anti").select("line_no", "line")


def language_shares(texts: DataFrame) -> DataFrame:
    """(doc_id, lang, n_words, share, n_switches) for texts whose labeled words are in several languages.

    ``texts`` has ``doc_id`` and ``words``, an array of ``word`` and ``lang``.  Labels lose their case,
    and words without one are passed over.  ``n_switches`` tells how often the language changes from
    one labeled word to the next.  Each text is worked on where it is read; nothing is shuffled.
    """
    labels = F.filter(F.transform("words", lambda w: F.lower(w["lang"])), lambda lang: lang != "")
    langs = texts.select("doc_id", labels.alias("langs")).where(F.size(F.array_distinct("langs")) > 1)
    n = F.size("langs")
    changes = F.zip_with(F.slice("langs", F.lit(1), n - 1), F.slice("langs", F.lit(2), n - 1), lambda a, b: a != b)
    counts = F.transform(
        F.array_distinct("langs"), lambda lang: F.struct(lang.alias("lang"), (n - F.size(F.array_remove("langs", lang))).cast("bigint").alias("n_words"))
    )
    n_switches = F.size(F.array_remove(changes, F.lit(False))).cast("bigint")
    told = langs.select("doc_id", n.alias("n"), n_switches.alias("n_switches"), F.inline(counts))
    return told.select("doc_id", "lang", "n_words", (F.col("n_words") / F.col("n")).alias("share"), "n_switches")
