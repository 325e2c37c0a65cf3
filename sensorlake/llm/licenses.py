"""License notices in texts by voting along diagonals.

Every run of two words of every document is hashed and joined to the places where
license templates have it. A place in a text minus the place in the template is a
diagonal: a notice copied word for word puts all its hits on one, an edited notice on
neighbouring ones. Neighbouring diagonals are merged, and spans in which enough
different places of a template are hit are kept.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlake.llm.rows import WordHashes, bytes_of, plain_words, slices, window_hashes
from sensorlake.sources.tables import read_table

GRAM = 2
#: Phrases that name a license, and the label of each.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Openings of well-known license notices, and the label of each.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
    "documentation files the software to deal in the software without restriction": "mit-notice",
    "redistribution and use in source and binary forms with or without modification are permitted provided that "
    "the following conditions are met": "bsd-notice",
    "licensed under the apache license version 2 0 the license you may not use this file except in compliance "
    "with the license": "apache-notice",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general "
    "public license as published by the free software foundation": "gpl-notice",
    "this source code form is subject to the terms of the mozilla public license": "mpl-notice",
    "this is free and unencumbered software released into the public domain": "unlicense-notice",
    "this work is licensed under a creative commons attribution": "cc-notice",
}
NEAR = 3  # diagonals this close belong to one edited copy
LEAST_COVER = 0.6
MOST_BROADCAST = 100_000  # words of templates that every task may hold; more are joined by shuffling

GRAM_ROWS = "document long, doc_id long, n_words long, at long, gram long"


def word_grams(documents: DataFrame) -> DataFrame:
    """The hash of every run of two words, with its place, after one row per document that has no hash."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        document, hashes = TaskContext.get().partitionId() << 36, WordHashes()
        for batch in slices(batches, 2_000_000):
            words = [hashes.of(plain_words(x)) for x in bytes_of(batch)]
            ids = document + np.arange(len(words))
            document += len(words)
            grams = [window_hashes(x, GRAM).view(np.int64) for x in words]
            sizes = np.fromiter(map(len, grams), np.int64, len(grams))
            of = np.repeat(np.arange(len(words)), sizes)
            places = np.arange(len(of)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            counts, docs = pa.array([len(x) for x in words], pa.int64()), batch["doc_id"].cast(pa.int64())
            none = pa.nulls(len(words), pa.int64())
            names = ["document", "doc_id", "n_words", "at", "gram"]
            yield pa.RecordBatch.from_arrays([pa.array(ids), docs, counts, none, none], names=names)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[of]), docs.take(pa.array(of)), pa.nulls(len(of), pa.int64()), pa.array(places),
                 pa.array(np.concatenate(grams))],
                names=names,
            )

    return documents.select("doc_id", "text").mapInArrow(run, GRAM_ROWS)


def template_grams(spark: SparkSession, templates: dict[str, str]) -> DataFrame:
    """``(gram, template, place, size)``: where each template has each run of two words, of ``size`` runs."""
    rows = []
    for template, text in enumerate(templates):
        grams = window_hashes(WordHashes().of(plain_words(text.encode())), GRAM).view(np.int64)
        rows += [(int(g), template, place, len(grams)) for place, g in enumerate(grams)]
    return spark.createDataFrame(rows, "gram long, template int, place int, size int")


def find_licenses(
    documents: DataFrame, phrases: dict[str, str] | None = None, notices: dict[str, str] | None = None
) -> DataFrame:
    """License phrases and notices of each row of ``documents``.

    Returns doc_id, n_words, n_phrases (places of all phrases), first_word and
    last_word (where the first and the last of them start, else null),
    phrase_labels and labels (both sorted, distinct) and score (the largest share of
    a template found, 0 if none). Templates have two words or more. Null texts have
    no words; repeated rows are scanned each; an empty table gives an empty result.
    """
    phrases, notices = phrases or PHRASES, notices or NOTICES
    labels = F.array(*map(F.lit, [*phrases.values(), *notices.values()]))
    places = template_grams(documents.sparkSession, phrases | notices)
    if sum(len(x.split()) for x in phrases | notices) <= MOST_BROADCAST:
        places = F.broadcast(places)
    grams = word_grams(documents).join(places, "gram", "left").where("template is not null or gram is null")
    document = ["document", "doc_id"]
    is_phrase, diagonal = F.col("template") < len(phrases), F.col("at") - F.col("place")
    # An exact phrase is one diagonal; an edited notice is a run of near ones.
    order = Window.partitionBy(*document, "template").orderBy("diagonal")
    gap = F.col("diagonal") - F.lag("diagonal", 1, -(1 << 40)).over(order)
    runs = grams.withColumn("diagonal", diagonal).withColumn("apart", (gap > F.when(is_phrase, 0).otherwise(NEAR)).cast("long"))
    # A place of the template counts once, however often the text repeats its words.
    places_hit = runs.withColumn("run", F.sum("apart").over(order)).groupBy(*document, "template", "size", "run", "place").agg(
        F.max("n_words").alias("n_words"), F.min("at").alias("first"), F.max("at").alias("last")
    )
    merged = places_hit.groupBy(*document, "template", "size", "run").agg(
        F.max("n_words").alias("n_words"), F.count("place").alias("hits"), F.min("first").alias("first"), F.max("last").alias("last")
    )
    cover = F.least(F.col("hits") / F.col("size"), F.lit(1.0))
    short = F.col("last") - F.col("first") < 2 * F.col("size")  # scattered hits are no notice
    found = F.when(is_phrase, F.col("hits") == F.col("size")).otherwise((cover >= LEAST_COVER) & short)
    phrase, label = found & is_phrase, F.get(labels, F.col("template"))
    return merged.groupBy(*document).agg(
        F.max("n_words").alias("n_words"),
        F.count(F.when(phrase, 1)).alias("n_phrases"),
        F.min(F.when(phrase, F.col("first"))).alias("first_word"),
        F.max(F.when(phrase, F.col("first"))).alias("last_word"),
        F.sort_array(F.collect_set(F.when(phrase, label))).alias("phrase_labels"),
        F.sort_array(F.collect_set(F.when(found, label))).alias("labels"),
        F.coalesce(F.max(F.when(found, cover)), F.lit(0.0)).alias("score"),
    ).drop("document")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License labels of every document, with the number and the ends of the places of license phrases."""
    return find_licenses(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", F.col("n_phrases").alias("n_base"), "first_word", "last_word",
        F.array_join("phrase_labels", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score",
    )
