"""Find license names and license notices in whole texts.

Every rolling pair of words is hashed and joined to the positions of the same
pair in a small set of templates.  Hits on one diagonal (word position less
template position) belong to one copy of the template; neighbouring diagonals
are merged, since an inserted or missing word shifts what follows; and a span
counts once enough of the template is found in it.

Templates are of two kinds: a *phrase* must stand word for word, a *notice* may
be edited.  Word pairs made of function words alone stand in nearly every text
and are left out of the notices' index.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tables import ascii_lower, text_key

# Runs of ASCII letters and digits and of everything beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

FUNCTION_WORDS = frozenset("a an and are as at be by for from if in is it not of on or that the this to with you".split())


@dataclass(frozen=True)
class Template:
    """A text to look for and the label it gives."""

    label: str
    text: str
    phrase: bool = False

    def words(self) -> list[str]:
        return re.findall(WORD, self.text.lower())


PHRASES = (
    Template("gpl", "gnu general public license", True),
    Template("apache", "apache license", True),
    Template("cc-by", "cc by", True),
    Template("mit", "mit license", True),
)

# Opening sentences of common public license notices.
NOTICES = (
    Template("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
             "and associated documentation files, to deal in the Software without restriction"),
    Template("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
             "without fee is hereby granted"),
    Template("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted "
             "provided that the following conditions are met"),
    Template("apache", "you may not use this file except in compliance with the License. You may obtain a copy of "
             "the License at"),
    Template("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the "
             "GNU General Public License as published by the Free Software Foundation"),
    Template("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License"),
    Template("unlicense", "This is free and unencumbered software released into the public domain"),
    Template("cc-by", "This work is licensed under a Creative Commons Attribution International License"),
)


def _template_pairs(spark: SparkSession, templates: Sequence[Template]) -> DataFrame:
    rows = []
    for number, template in enumerate(templates):
        words = template.words()
        pairs = [(i, a, b) for i, (a, b) in enumerate(zip(words, words[1:]))
                 if template.phrase or not {a, b} <= FUNCTION_WORDS]
        if not pairs:
            raise ValueError(f"a template needs two words: {template}")
        rows += [(number, template.label, template.phrase, len(pairs), i, a, b) for i, a, b in pairs]
    table = spark.createDataFrame(
        rows, "template int, label string, phrase boolean, n_pairs int, place int, first string, second string")
    return table.withColumn("pair_hash", F.xxhash64("first", "second"))


def license_spans(docs: DataFrame, templates: Sequence[Template] = PHRASES + NOTICES, id_col: str = "doc_id",
                  text_col: str = "text", min_coverage: float = 0.6, max_shift: int = 4) -> DataFrame:
    """One row per template copy found: ``doc_id, text_key, label, phrase,
    start, coverage``.

    ``start`` is the word the copy starts at, from 0; ``coverage`` is the share
    of the template's word pairs found in it, 1 for a phrase.  Diagonals up to
    ``max_shift`` words apart are merged.  Null and empty texts have no spans,
    and repeated rows give their spans once.
    """
    spark = docs.sparkSession
    words = docs.select(F.col(id_col).alias("doc_id"), text_key(F.col(text_col)).alias("text_key"),
                        F.regexp_extract_all(F.col(text_col), F.lit(WORD), F.lit(0)).alias("words"))
    pairs = words.select(
        "doc_id", "text_key",
        F.posexplode(F.arrays_zip(F.col("words").alias("a"), F.slice("words", F.lit(2), F.size("words")).alias("b"))),
    ).select("doc_id", "text_key", F.col("pos"), F.col("col.a").alias("a"), F.col("col.b").alias("b")).where(
        F.col("b").isNotNull())
    # The templates are code or arguments, a few hundred pairs whatever the corpus.
    index = F.broadcast(_template_pairs(spark, templates))
    hits = pairs.withColumn("pair_hash", F.xxhash64(F.lower("a"), F.lower("b"))).join(index, "pair_hash").where(
        (ascii_lower(F.col("a")) == F.col("first")) & (ascii_lower(F.col("b")) == F.col("second")))
    copy = ["doc_id", "text_key", "template", "label", "phrase", "n_pairs"]
    diagonals = hits.groupBy(*copy, (F.col("pos") - F.col("place")).alias("diagonal")).agg(
        F.collect_set("place").alias("places"))

    ordered = Window.partitionBy("doc_id", "text_key", "template").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(ordered) > F.when(F.col("phrase"), 0).otherwise(max_shift)
    merged = (
        diagonals.withColumn("opens", F.coalesce(apart, F.lit(True)).cast("int"))
        .withColumn("span", F.sum("opens").over(ordered))
        .groupBy(*copy, "span")
        .agg(F.min(F.col("diagonal") + F.array_min("places")).alias("start"),
             F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("found"))
    )
    coverage = F.col("found") / F.col("n_pairs")
    return merged.withColumn("coverage", coverage).where(
        F.col("coverage") >= F.when(F.col("phrase"), 1.0).otherwise(min_coverage)
    ).select("doc_id", "text_key", "label", "phrase", F.col("start").cast("long").alias("start"), "coverage")


def license_labels(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """Every row's licenses: ``doc_id, n_words, n_base, first_word, last_word,
    base_labels, labels, score``.

    ``n_base`` counts the places where a phrase stands, ``first_word`` and
    ``last_word`` are the smallest and largest of them (null without any),
    ``base_labels`` are the phrases' labels and ``labels`` those of notices
    too, each sorted and comma-joined, empty without any.  ``score`` is the
    best coverage of any span, 0 without any.  A null text counts as empty;
    repeated rows and rows without an id each get their own result.
    """
    spans = license_spans(docs, id_col=id_col, text_col=text_col, **options)
    base = F.col("phrase")

    def joined(labels):
        return F.array_join(F.array_sort(F.collect_set(labels)), ",")

    found = spans.groupBy("doc_id", "text_key").agg(
        F.count_if(base).alias("n_base"), F.min(F.when(base, F.col("start"))).alias("first_word"),
        F.max(F.when(base, F.col("start"))).alias("last_word"), joined(F.when(base, F.col("label"))).alias("base_labels"),
        joined(F.col("label")).alias("labels"), F.max("coverage").alias("score"))
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc_id"), text_key(text).alias("text_key"),
                       F.regexp_count(text, F.lit(WORD)).cast("long").alias("n_words"))
    same = rows["doc_id"].eqNullSafe(found["doc_id"]) & (rows["text_key"] == found["text_key"])
    return rows.join(found, same, "left").select(
        rows["doc_id"], "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"), "first_word", "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licenses named or quoted in every document."""
    return license_labels(spark.read.parquet(f"{data_dir}/documents.parquet"))
