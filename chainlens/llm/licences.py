"""Licence scans with a positional index of rare words.

Known notices are short templates. Their words are weighed by how few
documents use them, and the rarest words of each template are indexed with
their positions. A document's rare words look up templates; words that agree
on where the template would begin are counted together, and the best place is
confirmed by the template's key phrase. Full names of licences are reported
wherever they stand. All work is done by built-in functions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Phrases that name a licence by themselves.
NAMES = (
    ("gnu general public license", "gpl"),
    ("apache license", "apache"),
    ("cc by", "cc-by"),
    ("mit license", "mit"),
)


@dataclass(frozen=True)
class Notice:
    label: str
    phrase: str  # must stand in the text
    words: str


#: Opening words of the notices that licences ask to be kept in files.
NOTICES = (
    Notice("apache-2.0", "apache license version 2 0",
           "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license"),
    Notice("apache-2.0", "apache license version 2 0", "licensed under the apache license version 2 0"),
    Notice("mit", "mit license", "released under the mit license"),
    Notice("mit", "permission is hereby granted free of charge",
           "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    Notice("gpl-3.0", "gnu general public license",
           "free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 3"),
    Notice("bsd", "redistribution and use in source and binary forms",
           "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    Notice("mpl-2.0", "mozilla public license",
           "this source code form is subject to the terms of the mozilla public license v 2 0"),
    Notice("cc-by-4.0", "cc by 4 0", "licensed under cc by 4 0"),
    Notice("cc-by-sa-4.0", "cc by sa 4 0", "licensed under cc by sa 4 0"),
    Notice("cc-by-nc-4.0", "cc by nc 4 0", "licensed under cc by nc 4 0"),
)
RARE_WORDS = 6  # indexed for each notice
MIN_SCORE = 0.5  # share of a notice's indexed weight that must agree on one place

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BREAK = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def normalised(text: Column) -> Column:
    """Lower-case words, with one space before, between and after them."""
    words = F.trim(F.regexp_replace(F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER), _BREAK, " "))
    return F.regexp_replace(F.concat(F.lit(" "), words, F.lit(" ")), "^  $", " ")


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def _places(text: Column, phrase: str) -> Column:
    """Number, first and last place of a phrase, in words from 0."""
    size = phrase.count(" ") + 1
    parts = F.split(text, f" {phrase}(?= )", -1)
    last = _spaces(text) - 1 - (_spaces(F.element_at(parts, -1)) - 1) - size
    return F.when(F.contains(text, F.lit(f" {phrase} ")), F.struct(
        (F.size(parts) - 1).cast("long").alias("n"), _spaces(F.get(parts, F.lit(0))).cast("long").alias("first"),
        last.cast("long").alias("last")))


def _word_weights(texts: DataFrame) -> dict[str, float]:
    """Inverse document frequency of the notices' words over all texts; the
    result has one row for each of these few words."""
    vocabulary = sorted({w for n in NOTICES for w in n.words.split()})
    used = F.filter(F.array_distinct(F.split("text", " ")), lambda w: w.isin(vocabulary))
    counted = texts.select(F.explode(F.concat(used, F.array(F.lit("")))).alias("word")).groupBy("word").count()
    found = {r["word"]: r["count"] for r in counted.collect()}
    total = found.pop("", 0)
    from math import log

    return {w: log((1 + total) / (1 + found.get(w, 0))) + 1e-6 for w in vocabulary}


def _index(weights: dict[str, float]) -> list[tuple[str, int, int, float]]:
    """Postings ``(word, notice, position, weight)`` of each notice's rarest
    words; the weights of one notice sum to 1."""
    out = []
    for i, notice in enumerate(NOTICES):
        words = notice.words.split()
        rare = sorted(range(len(words)), key=lambda p: (-weights[words[p]], p))[:RARE_WORDS]
        total = sum(weights[words[p]] for p in rare)
        out += [(words[p], i, p, weights[words[p]] / total) for p in sorted(rare)]
    return out


def licence_marks(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: its number of words, the places where a
    licence is named (their number, the first and the last), the labels of
    those names, all labels including those of notices, and ``score``, the
    largest agreement with a notice.

    Null and empty texts have no words and no labels; rows that repeat a key
    stay apart. ``docs`` should be read from files: rows are told apart by
    their place. Texts stay where they are; only counts and the indexed words
    of texts with a key phrase move."""
    texts = docs.select(docs[key].alias("key"), normalised(docs[text].cast("string")).alias("text"))
    weights = _word_weights(texts)
    postings = docs.sparkSession.createDataFrame(_index(weights), "word string, notice int, place int, weight double")
    indexed = sorted({posting[0] for posting in _index(weights)})

    names = [F.struct(F.lit(label).alias("label"), _places(F.col("text"), phrase).alias("at")) for phrase, label in NAMES]
    phrases = [F.contains("text", F.lit(f" {notice.phrase} ")) for notice in NOTICES]
    placed = F.transform(F.split("text", " "), lambda w, i: F.struct(w.alias("word"), (i - 1).alias("nth")))
    rows = texts.select(
        "key", F.monotonically_increasing_id().alias("row"), (_spaces(F.col("text")) - 1).cast("long").alias("n_words"),
        F.filter(F.array(*names), lambda x: x["at"].isNotNull()).alias("names"), F.array(*phrases).alias("phrases"),
        F.when(F.array_contains(F.array(*phrases), True), F.filter(placed, lambda x: x["word"].isin(indexed))).alias("rare"))

    whole = ["key", "n_words", "names"]
    words = rows.select("row", *whole, "phrases", F.explode_outer("rare").alias("x"))
    hits = words.join(F.broadcast(postings), F.col("x.word") == F.col("word"), "left").withColumn(
        "weight", F.when(F.get("phrases", F.col("notice")), F.col("weight")))
    agreed = hits.groupBy("row", "notice", (F.col("x.nth") - F.col("place")).alias("begins")).agg(
        F.sum("weight").alias("agreement"), *(F.first(c).alias(c) for c in whole))
    labels = F.array(*(F.lit(notice.label) for notice in NOTICES))
    matched = F.when(F.col("agreement") >= MIN_SCORE, F.get(labels, F.col("notice")))
    best = agreed.groupBy("row").agg(
        F.least(F.coalesce(F.max("agreement"), F.lit(0.0)), F.lit(1.0)).alias("score"),
        F.collect_set(matched).alias("notices"), *(F.first(c).alias(c) for c in whole))
    named = F.transform("names", lambda x: x["label"])
    return best.select(
        F.col("key").alias(key), "n_words", F.aggregate("names", F.lit(0).cast("long"), lambda a, x: a + x["at"]["n"]).alias("n_base"),
        F.array_min(F.transform("names", lambda x: x["at"]["first"])).alias("first_word"),
        F.array_max(F.transform("names", lambda x: x["at"]["last"])).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(named)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(named, F.col("notices"))), ",").alias("labels"), "score")
