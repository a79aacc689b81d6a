"""License scans: find license names and notices in documents by diagonal voting.

All pairs of neighbouring words of all documents are joined to the places of
the same pairs in the templates.  A match votes for its diagonal, the place in
the document where the template would start.  A name needs every vote on one
diagonal, which is an exact occurrence.  For a notice, diagonals that lie
within a few words of each other are merged, so that it is found with words
added, dropped or changed.  If enough of its pairs have matched, the span they
cover is aligned with the notice, which tells whether they stand in its order;
the share of the best possible alignment is the score.

Words are runs of digits, letters a to z and characters beyond ASCII, after A
to Z are lower-cased.  Null texts count as empty and repeated rows are scanned alike.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plover.llm.decontaminate import align
from plover.llm.near_dedup import text_id, whole_text
from plover.llm.url_filter import _LOWER, _UPPER
from plover.session import cut_lineage

NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
NOTICES = {
    "this work is licensed under the gnu general public license version 3": "gpl-3.0",
    "licensed under the apache license version 2 0": "apache-2.0",
    "licensed under cc by nc 4 0": "cc-by-nc-4.0",
    "this work is licensed under a creative commons attribution 4 0 international license": "cc-by-4.0",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
    "documentation files": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the "
    "following conditions are met": "bsd",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public "
    "license as published by the free software foundation": "gpl",
}
SHARE = 0.7  # of a notice's word pairs, and of the score of an exact copy
SHIFT = 3  # words between diagonals that are merged


def words(text: Column) -> Column:
    split = F.split(F.translate(text, _UPPER, _LOWER), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", -1)
    return F.array_remove(split, "")


def _pairs(words_column: str) -> Column:
    following = F.slice(words_column, 2, F.greatest(F.size(words_column), F.lit(1)))
    return F.posexplode(F.arrays_zip(F.col(words_column).alias("word"), following.alias("next")))


def _templates(spark: SparkSession, names: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """One row per word pair of each template."""
    rows = [(text, label, exact, i, a, b, len(w) - 1)
            for texts, exact in ((names, True), (notices, False)) for text, label in texts.items()
            for w in [text.split()] for i, (a, b) in enumerate(zip(w, w[1:], strict=False))]
    table = spark.createDataFrame(rows, "template string, label string, exact boolean, place int, a string, b string, pairs int")
    return table.withColumn("pair", F.xxhash64("a", "b"))


def _aligned(notices: dict[str, str]):
    """Keep the spans that read like their notice, scored by alignment.

    A span's words are known from its matched pairs; all others differ from the notice anyway.
    """
    codes = {word: i for i, word in enumerate(sorted({w for text in notices for w in text.split()}), 2)}
    coded = {text: np.array([codes[w] for w in text.split()]) for text in notices}

    def run(batches):
        for batch in batches:
            templates = [coded[t] for t in batch["template"]]
            spans = []
            for template, matched, places in zip(templates, batch["matched"], batch["places"], strict=True):
                span = np.full(matched.max() - matched.min() + 2, -1)
                at = matched - matched.min()
                span[at], span[at + 1] = template[places], template[places + 1]
                spans.append(span)
            batch["score"] = align(templates, spans)
            yield batch.loc[batch["score"] >= SHARE, ["text_id", "label", "exact", "start", "score"]]
    return run


def license_places(docs: DataFrame, names=None, notices=None) -> DataFrame:
    """``text_id, label, exact, first_word, score`` of every name and notice found; words count from 0."""
    names, notices = NAMES if names is None else names, NOTICES if notices is None else notices
    # The templates come from this program's own lists, so they always fit a broadcast.
    templates = F.broadcast(_templates(docs.sparkSession, names, notices))
    split = docs.select(text_id().alias("text_id"), words(whole_text()).alias("words"))
    pairs = split.select("text_id", _pairs("words").alias("pos", "two")).select("text_id", "pos", "two.*")
    votes = cut_lineage(pairs.withColumn("pair", F.xxhash64("word", "next")).join(templates, "pair")
                        .where("word = a and next = b")
                        .select("text_id", "template", "label", "exact", "pairs", "place",
                                (F.col("pos") - F.col("place")).alias("start")).distinct())
    exact = (votes.where("exact").groupBy("text_id", "template", "label", "pairs", "start").agg(F.count("*").alias("n"))
             .where("n = pairs").select("text_id", "label", F.lit(True).alias("exact"), "start", F.lit(1.0).alias("score")))
    by_start = Window.partitionBy("text_id", "template").orderBy("start")
    apart = F.coalesce((F.col("start") - F.lag("start").over(by_start) > SHIFT).cast("int"), F.lit(0))
    merged = (votes.where("not exact").withColumn("apart", apart)
              .withColumn("place_group", F.sum("apart").over(by_start))
              .groupBy("text_id", "template", "label", "pairs", "place_group")
              .agg(F.mode("start", deterministic=True).alias("start"), F.countDistinct("place").alias("found"),
                   F.collect_list(F.col("start") + F.col("place")).alias("matched"), F.collect_list("place").alias("places"))
              .where(F.col("found") >= SHARE * F.col("pairs"))
              .select("text_id", "template", "label", F.lit(False).alias("exact"), F.greatest("start", F.lit(0)).alias("start"),
                      "matched", "places")
              .mapInPandas(_aligned(notices), "text_id long, label string, exact boolean, start int, score double"))
    return exact.unionByName(merged).withColumnRenamed("start", "first_word")


def license_report(docs: DataFrame) -> DataFrame:
    """One row per document: its word count, the places of license names, and all labels with the best score."""
    places = license_places(docs)
    named = F.col("exact")
    found = places.groupBy("text_id").agg(
        F.count_if(named).alias("n_base"),
        F.min(F.when(named, F.col("first_word"))).cast("long").alias("first_word"),
        F.max(F.when(named, F.col("first_word"))).cast("long").alias("last_word"),
        F.array_join(F.array_sort(F.collect_set(F.when(named, F.col("label")))), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.collect_set("label")), ",").alias("labels"),
        F.max("score").alias("score"))
    counted = docs.select("doc_id", text_id().alias("text_id"), F.size(words(whole_text())).cast("long").alias("n_words"))
    return counted.join(found, "text_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0).cast("long")).alias("n_base"), "first_word", "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"))
