"""License notices in documents, found by diagonal voting.

Every two-word sequence of a document is joined with the positions where
license templates have it.  Matches of one template that lie on a diagonal
(position in the document minus position in the template) are a copy of it;
diagonals next to each other belong to one copy with words added or missing.
Where enough of the template's sequences voted, the words of the document are
compared with those of the template one by one, and the copy counts when enough
of them are there.  Short phrases count only when complete.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.llm.phrases import gram_hashes, let, split_words
from orderlake.llm.tables import narrow, store

K = 2
BETWEEN = r"\x00-\x2F\x3A-\x60\x7B-\x7F"

#: Phrases that name a license wherever their words stand together.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

#: Sentences of license texts and notices, which may vary a little.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software": "mit",
    "licensed under the apache license version 2 0": "apache",
    "you may not use this file except in compliance with the license you may obtain a copy of the license at": "apache",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu": "gpl",
    "you should have received a copy of the gnu general public license along with this program": "gpl",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer": "bsd",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted": "isc",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "this work is licensed under a creative commons attribution": "cc-by",
}

#: Share of a notice's words that have to be there.
ENOUGH = 0.8
#: Share of its two-word sequences that have to vote; a changed word breaks two.
VOTES = 0.6
#: Diagonals at most so far apart belong to one copy of a notice.
NEAR = 3


def _templates(spark: SparkSession, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """(template, label, whole, grams, at, gram): one row per position."""
    rows = [(i, text, label, i < len(phrases)) for i, (text, label) in enumerate([*phrases.items(), *notices.items()])]
    texts = spark.createDataFrame(rows, "template int, text string, label string, whole boolean")
    grams = gram_hashes(split_words(F.col("text"), BETWEEN), K)
    return texts.select("template", "label", "whole", F.size(grams).alias("grams"), F.posexplode(grams).alias("at", "gram"))


def _copied_words(words: Column, template: Column, low: Column, high: Column) -> Column:
    """Where the document has the template's words, on the first diagonal from ``low`` to ``high`` that has each."""
    return F.array_compact(F.transform(template, lambda word, at: F.array_min(F.filter(
        F.transform(F.sequence(low, high), lambda diagonal: diagonal + at), lambda place: (place >= 0) & (F.get(words, place) == word)))))


def _candidates(texts: DataFrame, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """(doc_id, copies): where enough votes for a template lie on neighbouring diagonals."""
    found = texts.select("doc_id", F.posexplode(gram_hashes(split_words(F.col("text"), BETWEEN), K)).alias("place", "gram"))
    votes = found.join(F.broadcast(_templates(texts.sparkSession, phrases, notices)), "gram").withColumn("diagonal", F.col("place") - F.col("at"))
    copy = ["doc_id", "template", "label", "whole", "grams"]
    lines = votes.groupBy(*copy, "diagonal").agg(F.collect_set("at").alias("at"))

    order = Window.partitionBy("doc_id", "template").orderBy("diagonal")
    band = F.size(F.array_distinct(F.flatten(F.collect_list("at").over(order.rangeBetween(0, NEAR)))))
    # Only bands with enough votes are merged, so scattered votes beside a copy do not stretch it.
    full = lines.withColumn("votes", F.when(F.col("whole"), F.size("at")).otherwise(band)).where(
        F.col("votes") >= F.col("grams") * F.when(F.col("whole"), 1.0).otherwise(VOTES))
    apart = F.col("whole") | (F.col("diagonal") - F.lag("diagonal").over(order) > NEAR)
    merged = full.withColumn("part", F.sum(F.coalesce(apart, F.lit(True)).cast("int")).over(order)).groupBy(*copy, "part").agg(
        F.min("diagonal").alias("low"), (F.max("diagonal") + F.when(F.first("whole"), 0).otherwise(NEAR)).alias("high"))
    return merged.groupBy("doc_id").agg(F.collect_list(F.struct("template", "label", "whole", "low", "high")).alias("copies"))


def license_spans(documents: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, label, whole, first_word, last_word, score) of every copy found.

    ``whole`` marks phrases; ``score`` is the share of the template's words found.
    Phrases and notices need two words or more.  Null, empty and one-word texts
    have no copies; rows with a null id are left out.  Rows with the same doc_id
    count as one document, and a copy stands in one of them.
    """
    texts = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text")).where("doc_id is not null")
    candidates = store(_candidates(texts, phrases, notices), "license-candidates")
    templates = F.array(*[F.array(*map(F.lit, text.split())) for text in [*phrases, *notices]])
    checked = narrow(texts, "doc_id", candidates.select("doc_id")).join(candidates, "doc_id").select("doc_id", F.inline(let(
        split_words(F.col("text"), BETWEEN), lambda words: F.transform("copies", lambda c: F.struct(
            c["label"].alias("label"), c["whole"].alias("whole"), F.size(F.get(templates, c["template"])).alias("size"),
            _copied_words(words, F.get(templates, c["template"]), c["low"], c["high"]).alias("places"))))))
    return checked.where(F.size("places") >= F.col("size") * F.when(F.col("whole"), 1.0).otherwise(ENOUGH)).select(
        "doc_id", "label", "whole", F.array_min("places").cast("long").alias("first_word"), F.array_max("places").cast("long").alias("last_word"),
        (F.size("places") / F.col("size")).alias("score")).distinct()


def license_report(documents: DataFrame) -> DataFrame:
    """Words, places of license phrases, labels and score for every document.

    ``first_word`` and ``last_word`` are the first and last place where a
    phrase begins; ``score`` is that of the best copy, 0 without any.
    """
    phrase = F.when(F.col("whole"), F.col("first_word"))
    labels = lambda label: F.array_join(F.sort_array(F.collect_set(label)), ",")
    found = license_spans(documents).groupBy("doc_id").agg(
        F.count(phrase).alias("n_base"), F.min(phrase).alias("first_word"), F.max(phrase).alias("last_word"),
        labels(F.when(F.col("whole"), F.col("label"))).alias("base_labels"), labels("label").alias("labels"), F.max("score").alias("score"))
    counted = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.size(split_words(F.col("text"), BETWEEN)).cast("long").alias("n_words"))
    return counted.join(found, "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).alias("n_base"), "first_word", "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"))
