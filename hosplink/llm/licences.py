"""Find licence notices with a trained classifier of passages, in DataFrame operations only.

Texts become words, across line ends but not across blank lines; version numbers become one and the
same word. A place where a text has the word pairs of a licence's name, or of the opening of
its text, is a notice at hand. The words around it are a passage, and a logistic regression with
few non-zero weights says for the named family alone, whatever else the passage names, whether it is
likelier than ``unknown``. It learns from notices put together from the names and usual wordings,
some words left out, set among words of the documents, and from passages of the documents without a
name. A probability counts from the level that only ``FALSE_SHARE`` of such passages held back reach.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import read

BEFORE, PASSAGE = 8, 32
UNKNOWN_SAMPLE = 6_000
FALSE_SHARE = 0.001
CONFIRMED_FROM = 0.75
SLOTS = 1 << 13
CONTEXTS, SEGMENT = 500, 100

#: Names by which notices call the licences of each family, and openings of texts that do not name
#: themselves. Any version number stands for all.
NAMES = {
    "Apache": ["Apache License", "Apache Licence", "Apache-2.0", "Apache Software License", "under Apache 2.0", "License: Apache"],
    "MIT": [
        "MIT License", "MIT Licence", "under MIT", "License-Identifier: MIT", "License: MIT", "Apache-2.0 OR MIT", "2.0 or MIT",
        "MIT OR Apache", "Permission is hereby granted, free of charge, to any person obtaining a copy",
    ],
    "BSD": [
        "BSD License", "BSD Licence", "BSD 3-Clause", "BSD-3-Clause", "License-Identifier: BSD", "under BSD",
        "Redistribution and use in source and binary forms, with or without modification",
    ],
    "GPL": ["GNU General Public License", "GNU GPL", "GPL-3.0", "GPL v3", "GPL License", "under the GPL", "License: GPL"],
    "LGPL": [
        "GNU Lesser General Public License", "GNU Library General Public License", "GNU LGPL", "LGPL-2.1", "LGPL v3",
        "LGPL License", "under the LGPL", "License: LGPL",
    ],
    "AGPL": ["GNU Affero General Public License", "GNU AGPL", "AGPL-3.0", "AGPL v3", "AGPL License", "under the AGPL", "License: AGPL"],
    "MPL": ["Mozilla Public License", "MPL-2.0", "MPL 2.0", "under the MPL", "License: MPL"],
    "CC BY": ["CC BY 4.0", "CC-BY-4.0", "Commons Attribution 4.0", "Commons Attribution License", "Commons Attribution International"],
    "CC BY-SA": ["CC BY-SA", "Commons Attribution-ShareAlike", "Commons Attribution Share Alike"],
    "CC BY-NC": ["CC BY-NC", "Commons Attribution-NonCommercial", "Commons Attribution Non Commercial"],
}
#: Usual wordings around a name.
WORDINGS = [
    "Licensed under the {}.", "Released under the {}.", "Licensed under {}.", "Distributed under the terms of the {}",
    "This work is licensed under the {}.", "This file is subject to the terms of the {}", "SPDX-License-Identifier: {}",
    "This program is free software; you can redistribute it and/or modify it under the terms of the {}", "{}",
    "You may not use this file except in compliance with the {}. You may obtain a copy of the License at",
]
#: Sentences with the same words that name no licence.
NO_NOTICE = [
    "All rights reserved.", "The licence plate is under the seat.", "She released the new version 3 of the work.",
    "A general public meeting, version 2.0 of the plan", "This file is subject to change.", "under the terms of the contract",
]


def _words(text: F.Column) -> F.Column:
    """Lower-case words; ``0`` stands for a version or other number, ``\u00b9`` for one after a hyphen."""
    text = F.regexp_replace(F.lower(text), r"-v?[0-9]+(?:\.[0-9]+)*", " \u00b9 ")
    text = F.regexp_replace(text, r"(?:\bversion\s+|v\.?\s*)?[0-9]+(?:\.[0-9]+)*", " 0 ")
    return F.array_remove(F.split(text, "[^\\p{L}0\u00b9]+"), "")


def _pairs(words: F.Column) -> F.Column:
    return F.zip_with(
        F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))), F.slice(words, 2, F.greatest(F.size(words), F.lit(1))),
        lambda a, b: F.concat_ws(" ", a, b),
    )


def _segments(rows: DataFrame) -> DataFrame:
    """``_key, skip, words, lines`` of every ``SEGMENT`` words of ``rows(_key, text)``, with words around them.

    ``lines`` has each word's line, ``skip`` the number of words before the segment's own. A line
    without words has one empty word, which no name goes across.
    """
    filled = lambda words: F.when(F.size(words) == 0, F.array(F.lit(""))).otherwise(words)
    by_line = F.transform(F.transform(F.split("text", "\n"), _words), filled)
    placed = F.transform(by_line, lambda words, i: F.transform(words, lambda w: F.struct(w.alias("word"), i.alias("line"))))
    rows = rows.where(F.col("text").isNotNull()).select("_key", F.flatten(placed).alias("_all"))
    starts = F.sequence(F.lit(0), F.size("_all") - 1, F.lit(SEGMENT))
    skip = lambda at: F.least(at, F.lit(BEFORE))
    cut = lambda at: F.struct(skip(at).alias("skip"), F.slice("_all", at - skip(at) + 1, skip(at) + SEGMENT + PASSAGE).alias("part"))
    cut = rows.select("_key", F.explode(F.transform(starts, cut)).alias("_cut"))
    return cut.select("_key", "_cut.skip", F.col("_cut.part.word").alias("words"), F.col("_cut.part.line").alias("lines"))


def _named(segments: DataFrame) -> DataFrame:
    """``_key, line, y, name_share, words`` of every name in ``segments``.

    ``y`` is the family's place in ``NAMES`` plus 1, ``words`` the passage around the name.
    """
    names = [(i, n) for i, names in enumerate(NAMES.values(), 1) for n in names]
    names = segments.sparkSession.createDataFrame(names, "y int, name string").select("y", _words(F.col("name")).alias("_name"))
    names = names.select(
        "y", F.get("_name", F.lit(0)).alias("word"), F.size("_name").alias("_n"), F.array_distinct(_pairs(F.col("_name"))).alias("_pairs")
    )
    # Few words begin a name, so they are picked within the row before it is copied for each.
    first = [r["word"] for r in names.select("word").distinct().collect()]
    own = lambda x: x["word"].isin(first) & (x["at"] >= F.col("skip")) & (x["at"] < F.col("skip") + SEGMENT)
    places = F.filter(F.transform("words", lambda w, i: F.struct(i.alias("at"), w.alias("word"))), own)
    met = segments.select("*", F.explode(places).alias("_met")).select("*", "_met.at", "_met.word").join(F.broadcast(names), "word")
    here = _pairs(F.slice("words", F.col("at") + 1, F.col("_n")))
    share = F.size(F.array_intersect("_pairs", here)) / F.size("_pairs")
    start = F.greatest(F.col("at") - BEFORE, F.lit(0)) + 1
    return met.where(share >= CONFIRMED_FROM).select(
        "_key", F.get("lines", "at").alias("line"), "y", share.alias("name_share"), F.slice("words", start, PASSAGE).alias("words")
    )


def _features(rows: DataFrame) -> DataFrame:
    rows = rows.withColumn("_grams", F.concat("words", _pairs(F.col("words"))))
    return HashingTF(inputCol="_grams", outputCol="features", numFeatures=SLOTS, binary=True).transform(rows)


@dataclass
class LicenceModel:
    regression: LogisticRegressionModel
    level: float


def _notices(spark: SparkSession) -> DataFrame:
    """``y, words`` of made-up notices; y is the family's place in ``NAMES`` plus 1, or 0."""
    rows = [(i, w.format(n)) for i, names in enumerate(NAMES.values(), 1) for n in names for w in WORDINGS]
    rows += [(0, t) for t in NO_NOTICE] * 4
    rows = spark.createDataFrame(rows, "y int, text string").withColumn("_all", _words(F.col("text")))
    copies = rows.withColumn("copy", F.explode(F.array(*[F.lit(i) for i in range(4)])))
    kept = F.expr("filter(_all, w -> copy = 0 or pmod(xxhash64(w, copy, text), 12) > 0)")
    return copies.select("y", kept.alias("words"), F.when(F.col("copy") > 0, F.pmod(F.xxhash64("text", "copy"), F.lit(CONTEXTS))).alias("n"))


def fit(docs: DataFrame, key: str = "doc_id", text: str = "text") -> LicenceModel:
    """Fit on the notices above and passages of ``UNKNOWN_SAMPLE`` documents, chosen by a hash.

    Passages that hold a licence's name are left out of the unknown ones.
    """
    ids = docs.select(F.col(key).alias("_id")).distinct().orderBy(F.xxhash64("_id"), "_id").limit(UNKNOWN_SAMPLE)
    some = docs.join(F.broadcast(ids), F.col(key) == F.col("_id")).select(F.col(key).alias("_key"), F.col(text).alias("text"))
    other = _segments(some).select(F.slice("words", F.col("skip") + 1, PASSAGE).alias("words")).distinct()
    other = other.orderBy(F.xxhash64("words"), "words").limit(UNKNOWN_SAMPLE)
    other = other.select(F.xxhash64("words").alias("_key"), F.lit(0).alias("skip"), "words", F.transform("words", lambda w: F.lit(0)).alias("lines")).cache()
    unknown = other.join(_named(other).select("_key").distinct(), "_key", "left_anti").select(
        F.lit(0).alias("y"), "words", (F.pmod("_key", F.lit(3)) == 0).alias("held")
    ).cache()
    around = unknown.where("not held").orderBy(F.xxhash64("words", F.lit(1))).limit(CONTEXTS).select(F.collect_list("words").alias("around"))
    notices = _notices(docs.sparkSession).crossJoin(F.broadcast(around)).withColumn("_near", F.coalesce(F.get("around", "n"), F.array().cast("array<string>")))
    notices = notices.select(
        "y", F.concat(F.slice("_near", 1, BEFORE), "words", F.slice("_near", BEFORE + 1, PASSAGE)).alias("_all"), F.lit(False).alias("held")
    ).select("y", F.slice("_all", 1, PASSAGE).alias("words"), "held")
    rows = _features(notices.unionByName(unknown)).select(F.col("y").cast("double").alias("label"), "features", "held").cache()
    learner = LogisticRegression(family="multinomial", regParam=2e-4, elasticNetParam=0.9, maxIter=40)
    regression = learner.fit(rows.where("not held"))
    likeliest = F.greatest(*[_own_probability(F.lit(i)) for i in range(1, len(NAMES) + 1)])
    level = regression.transform(rows.where("held")).agg(F.percentile(likeliest, F.lit(1 - FALSE_SHARE))).first()[0]
    for df in (rows, unknown, other):
        df.unpersist()
    return LicenceModel(regression, max(0.5, level or 0.0))


def _own_probability(y: F.Column) -> F.Column:
    """How likely family ``y`` is where only it and ``unknown`` are in question."""
    p = vector_to_array("probability")
    return F.get(p, y) / (F.get(p, y) + F.get(p, F.lit(0)))


def find_licences(docs: DataFrame, model: LicenceModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, line, family, probability, name_share`` of every line in which a confirmed notice's name begins.

    Lines count from 0. A family named several times in a line is one row, with its highest
    figures. Texts without a notice have no row; rows that repeat a key are scanned as one text.
    """
    named = _named(_segments(docs.select(F.col(key).alias("_key"), F.col(text).alias("text"))))
    scored = model.regression.transform(_features(named)).withColumn("probability", _own_probability(F.col("y")))
    family = F.get(F.array(*[F.lit(n) for n in NAMES]), F.col("y") - 1)
    return (
        scored.where(F.col("probability") >= model.level)
        .groupBy(F.col("_key").alias(key), "line", family.alias("family"))
        .agg(F.max("probability").alias("probability"), F.max("name_share").alias("name_share"))
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence notice in the documents."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return find_licences(docs, fit(docs))
