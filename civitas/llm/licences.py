"""Licence notices in documents, found by a trained paragraph classifier.

A multinomial logistic regression over hashed single words and word pairs tells licence families
apart from each other and from ordinary paragraphs.  It learns from excerpts of the notices below
and from a bounded random sample of the corpus's own paragraphs, which stand for everything else.
Paragraphs that were not trained on then calibrate the chance that a paragraph is a notice at
all.  A prediction counts only if it also shares enough word pairs with a notice of its family.

Everything runs as DataFrame and Spark ML operations in the JVM.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.llm.toxicity import calibrated
from civitas.session import materialize

UNKNOWN = "unknown"
MAX_ORDINARY_PARAGRAPHS = 4_000
MIN_CHANCE = 0.5
MIN_SHARED_PAIRS = 0.5
FEATURES = 1 << 14
EXCERPT_WORDS = (4, 6, 9, 14, 24)

# How works state their licence: usual short notices of each family, most restrictive last.
NOTICES = {
    "public-domain": [
        "This work has been released into the public domain.",
        "To the extent possible under law, the author has waived all copyright and related rights to this work. CC0 1.0 Universal.",
        "This is free and unencumbered software released into the public domain.",
    ],
    "mit": [
        "Released under the MIT License.",
        "Licensed under the MIT license. See the LICENSE file for details.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, "
        "to deal in the Software without restriction.",
        "SPDX-License-Identifier: MIT",
    ],
    "bsd": [
        "Released under the BSD License.",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met.",
        "SPDX-License-Identifier: BSD-3-Clause",
    ],
    "apache": [
        "Licensed under the Apache License, Version 2.0.",
        "You may not use this file except in compliance with the Apache License, Version 2.0. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0",
        "SPDX-License-Identifier: Apache-2.0",
    ],
    "mpl": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Released under the Mozilla Public License, version 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
    ],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License.",
        "Licensed under the GNU Affero General Public License, version 3.",
        "Licensed under the GNU Lesser General Public License, version 2.1 or later.",
        "SPDX-License-Identifier: GPL-3.0-or-later",
    ],
    "cc-by": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ],
    "cc-by-nc": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "Licensed under CC BY-NC-ND 4.0. Commercial use is not permitted.",
    ],
    "all-rights-reserved": [
        "Copyright. All rights reserved.",
        "All rights reserved. No part of this publication may be reproduced, distributed or transmitted in any form without prior written permission.",
        "Unauthorized copying of this file, via any medium, is strictly prohibited. Proprietary and confidential.",
    ],
}


def words(text: Column) -> Column:
    """Lower-case words; anything but letters and digits separates."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def word_pairs(tokens: Column) -> Column:
    """Each word joined with the next one."""
    n = F.greatest(F.size(tokens) - 1, F.lit(0))
    return F.zip_with(F.slice(tokens, F.lit(1), n), F.slice(tokens, F.lit(2), n), lambda a, b: F.concat_ws(" ", a, b))


def paragraphs(documents: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """One ``(id, tokens)`` row for each line.

    The lines are split into words before they become rows: a filter on what is computed from
    ``tokens`` would otherwise be moved down to the text and split it anew for every use.
    """
    lines = F.filter(F.split(text_col, "\n"), lambda line: line != "")
    return documents.select(F.col(id_col).alias("id"), F.explode(F.transform(lines, words)).alias("tokens"))


def with_terms(rows: DataFrame) -> DataFrame:
    return rows.withColumn("pairs", word_pairs(F.col("tokens"))).withColumn("terms", F.concat("tokens", "pairs"))


@dataclass
class LicenceModel:
    families: list[str]
    classifier: PipelineModel
    steps: tuple[list[float], list[float]]
    notices: DataFrame


def notice_table(spark: SparkSession, notices: dict[str, list[str]]) -> DataFrame:
    """``(label, tokens, pairs)`` of every notice, with labels from 1 on in the order given."""
    texts = F.array(*(F.struct(F.lit(i).alias("label"), F.lit(t).alias("text")) for i, ts in enumerate(notices.values(), 1) for t in ts))
    rows = spark.range(1, numPartitions=1).select(F.inline(texts)).select("label", words(F.col("text")).alias("tokens"))
    return rows.withColumn("pairs", word_pairs(F.col("tokens")))


def fit_licences(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    notices: dict[str, list[str]] | None = None,
    max_ordinary: int = MAX_ORDINARY_PARAGRAPHS,
) -> LicenceModel:
    """Learn the families of ``notices`` against ordinary paragraphs of ``documents``.

    At most ``max_ordinary`` documents give one random paragraph each; those that resemble a
    notice are left out of the ordinary ones.
    """
    notices = notices or NOTICES
    known = notice_table(documents.sparkSession, notices)
    excerpts = known.select("label", F.explode(F.array(*map(F.lit, EXCERPT_WORDS), F.size("tokens"))).alias("n"), "tokens").where("n <= size(tokens)")
    excerpts = excerpts.select("label", F.explode(F.sequence(F.lit(1), F.size("tokens") - F.col("n") + 1)).alias("at"), "n", "tokens")
    excerpts = excerpts.select("label", F.slice("tokens", F.col("at"), F.col("n")).alias("tokens"))

    # Whole notices count several times, as they are what documents hold.
    whole = known.select("label", "tokens", F.explode(F.sequence(F.lit(1), F.lit(8)))).drop("col")
    chosen = documents.select(F.col(id_col).alias("id")).orderBy(F.xxhash64(id_col), id_col).limit(max_ordinary)
    picked = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id")
    lines = F.split("text", "\n")
    picked = picked.select(F.get(lines, (F.pmod(F.xxhash64("id"), F.size(lines).cast("bigint"))).cast("int")).alias("line"))
    ordinary = picked.select(F.lit(0).alias("label"), words(F.col("line")).alias("tokens")).where("size(tokens) > 0")
    own_pairs = known.agg(F.flatten(F.collect_list("pairs")).alias("known_pairs"))
    ordinary = ordinary.crossJoin(F.broadcast(own_pairs)).where(  # one row: all word pairs of the notices
        F.size(F.array_intersect(word_pairs(F.col("tokens")), F.col("known_pairs"))) < 2
    )
    rows = with_terms(excerpts.unionByName(whole).unionByName(ordinary.select("label", "tokens")))
    rows = materialize(rows.select("label", "terms", (F.pmod(F.xxhash64("terms"), F.lit(5)) == 0).alias("unseen")).coalesce(2))

    hashing = HashingTF(inputCol="terms", outputCol="features", numFeatures=FEATURES, binary=True)
    regression = LogisticRegression(family="multinomial", maxIter=40, regParam=1e-3, standardization=False)
    ready = hashing.transform(rows)
    classifier = PipelineModel([hashing, regression.fit(ready.where("NOT unseen"))])
    held_out = classifier.stages[1].transform(ready.where("unseen"))
    notice_chance = (F.lit(1.0) - vector_to_array("probability")[0]).alias("raw")
    steps = IsotonicRegression(labelCol="is_notice", featuresCol="raw").fit(held_out.select(F.when(F.col("label") > 0, 1.0).otherwise(0.0).alias("is_notice"), notice_chance))
    bounds, values = steps.boundaries.toArray().tolist(), steps.predictions.toArray().tolist()
    return LicenceModel([UNKNOWN, *notices], classifier, (bounds, values), known)


def document_licences(documents: DataFrame, model: LicenceModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The licence notices of every document.

    Returns one row per input row: the id, ``licence`` (the most restrictive family found, by the
    order of the model's families; ``unknown`` if no notice is found), ``licences`` (all families,
    in that order), ``n_notices`` (paragraphs recognised) and ``score`` (chance that the surest of
    them is a notice, 0 without any).  Null and empty texts have no notice.  Rows repeated with the
    same id share what is found in any of them.  Other columns are ignored; an empty table gives no
    rows.
    """
    scored = model.classifier.transform(with_terms(paragraphs(documents, id_col, text_col)))
    likely = scored.where("prediction > 0").select("id", "pairs", F.col("prediction").cast("int").alias("label"), vector_to_array("probability")[0].alias("ordinary"))
    likely = likely.withColumn("chance", calibrated(F.lit(1.0) - F.col("ordinary"), *model.steps)).where(F.col("chance") >= MIN_CHANCE)
    templates = model.notices.select("label", F.col("pairs").alias("template"))
    templates = templates.groupBy("label").agg(F.collect_list("template").alias("templates"))
    likely = likely.join(F.broadcast(templates), "label")  # one row per family
    alike = F.exists(
        "templates",
        lambda t: F.size(F.array_intersect("pairs", t)) >= MIN_SHARED_PAIRS * F.greatest(F.least(F.size(F.array_distinct("pairs")), F.size(t)), F.lit(1)),
    )
    found = likely.where(alike).groupBy("id").agg(
        F.sort_array(F.collect_set("label")).alias("labels"), F.count(F.lit(1)).alias("n_notices"), F.max("chance").alias("score")
    )
    names = F.array(*map(F.lit, model.families))
    ids = documents.select(F.col(id_col).alias("id")).join(found, "id", "left")
    return ids.select(
        F.col("id").alias(id_col),
        F.coalesce(F.get(names, F.array_max("labels")), F.lit(UNKNOWN)).alias("licence"),
        F.coalesce(F.transform("labels", lambda i: F.get(names, i)), F.array().cast("array<string>")).alias("licences"),
        F.coalesce("n_notices", F.lit(0)).cast("bigint").alias("n_notices"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )
