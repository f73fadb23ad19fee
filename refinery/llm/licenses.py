"""License scan: find text blocks that contain a known license notice.

A document is cut into overlapping word blocks.  A block matches a notice when
it contains at least ``threshold`` of the notice's distinct words.  This is an
exact set-similarity join with the usual filters, over one global word order,
rarest first:

* prefix: a matching block must contain one of the notice's rarest
  ``size - needed + 1`` words, so texts without any such word are never cut up;
* length: a block with fewer vocabulary words than needed cannot match;
* position: the words that come after the first common one bound the overlap.

The notices are a short list given as a parameter, so they travel inside the
plan; documents are never shuffled.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refinery.llm.expressions import let

# Phrases that name a license wherever their words stand next to each other.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Sentences by which licenses are granted or reserved, with the label each one gives.
NOTICES = (
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("mit", "released under the mit license"),
    ("apache", "licensed under the apache license version 2 0"),
    ("gpl", "licensed under the gnu general public license version"),
    ("gpl", "redistribute it and or modify it under the terms of the gnu general public license"),
    ("lgpl", "under the terms of the gnu lesser general public license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("mpl", "subject to the terms of the mozilla public license"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose"),
    ("cc-by", "licensed under a creative commons attribution international license"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("cc-by-sa", "licensed under cc by sa 4 0"),
    ("cc0", "dedicated to the public domain under cc0"),
    ("all-rights-reserved", "all rights reserved"),
)

# Everything in ASCII but digits and letters separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def spaced_words(text: Column) -> Column:
    """The text's words, one space between them; '' for NULL."""
    return F.btrim(F.regexp_replace(F.coalesce(text, F.lit("")), SEPARATORS, " "))


def _any_of(words) -> str:
    """Pattern for spaced words holding one of ``words``, in any ASCII case."""
    return "(?i)(?<![^ ])(?:" + "|".join(sorted(words)) + ")(?![^ ])"


def word_order(docs: DataFrame, notices=NOTICES) -> dict[str, int]:
    """Rank of every notice word by the number of documents holding it, rarest first.

    Only words of the notices are counted, so what reaches the driver is as
    small as the list of notices.
    """
    vocabulary = sorted({w for _, text in notices for w in text.split()})
    held = F.array_intersect(F.split(F.lower(spaced_words(F.col("text"))), " "), F.lit(vocabulary))
    counts = dict(docs.select(F.explode(held).alias("word")).groupBy("word").count().collect())
    return {w: i for i, w in enumerate(sorted(vocabulary, key=lambda w: (counts.get(w, 0), w)))}


def _notice_table(notices, order: dict[str, int], threshold: float) -> list[tuple[str, list[str], int]]:
    """(label, words rarest first, number of words a block must share) of each notice."""
    rows = []
    for label, text in notices:
        words = sorted(set(text.split()), key=order.__getitem__)
        rows.append((label, words, math.ceil(threshold * len(words) - 1e-9)))
    return rows


def _containment(block: Column, words: list[str], needed: int) -> Column:
    """Share of a notice's words found in a block, or NULL below the threshold.

    ``block`` holds the block's notice words in the global order.
    """
    prefix = F.lit(words[: len(words) - needed + 1])
    first = F.get(F.array_intersect(prefix, block), F.lit(0))
    after = F.least(F.size(block) - F.array_position(block, first),
                    len(words) - F.array_position(F.lit(words), first))
    shared = F.size(F.array_intersect(block, F.lit(words)))
    return F.when((F.size(block) >= needed) & F.arrays_overlap(block, prefix),
                  F.when(1 + after >= needed, F.when(shared >= needed, shared / len(words))))


def scan_licenses(docs: DataFrame, notices=NOTICES, threshold: float = 0.9,
                  order: dict[str, int] | None = None) -> DataFrame:
    """License labels of every document.

    One row per row of ``docs``, of which only doc_id and text are read:
    ``n_words``; ``n_base``, ``first_word``, ``last_word`` and ``base_labels``
    for the places where a phrase of ``PHRASES`` stands word by word;
    ``notices``, the (label, containment, first word of the block) of every
    block matching a notice; ``labels`` from both; and ``score``, 1 for a
    phrase, else the best containment.  NULL and empty texts have no words and
    no labels.
    """
    order = order or word_order(docs, notices)
    table = _notice_table(notices, order, threshold)
    block_words = 2 * max(len(text.split()) for _, text in notices)
    rare = {w for _, words, needed in table for w in words[: len(words) - needed + 1]}
    by_rank = F.lit(sorted(order, key=order.__getitem__))

    spaced = spaced_words(F.col("text"))
    lowered = F.split(F.translate(F.col("spaced"), UPPER, LOWER), " ")

    def stands_at(words: Column, i: Column, phrase: str) -> Column:
        return reduce(and_, [F.get(words, i + k) == w for k, w in enumerate(phrase.split())])

    def phrases_in(words: Column) -> Column:
        def label(i: Column) -> Column:
            return F.coalesce(*[F.when(stands_at(words, i, p), F.lit(x)) for p, x in PHRASES.items()])
        every = F.transform(words, lambda _, i: F.struct(i.cast("long").alias("at"), label(i).alias("label")))
        return F.filter(every, lambda x: x["label"].isNotNull())

    def notices_in(words: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(words) - 1, F.lit(block_words // 2))

        def matches(at: Column) -> Column:
            block = F.array_intersect(by_rank, F.slice(words, at + 1, block_words))
            return let(block, lambda b: F.filter(F.array(*[
                F.struct(F.lit(label).alias("label"), _containment(b, words_, needed).alias("containment"),
                         at.cast("long").alias("at")) for label, words_, needed in table
            ]), lambda m: m["containment"].isNotNull()))
        return F.flatten(F.transform(starts, matches))

    nothing = "array<struct<at:bigint,label:string>>", "array<struct<label:string,containment:double,at:bigint>>"
    found = (
        docs.select("doc_id", spaced.alias("spaced"))
        .select(
            "doc_id",
            F.when(F.col("spaced") == "", 0).otherwise(
                F.length("spaced") - F.length(F.replace("spaced", F.lit(" "))) + 1).cast("long").alias("n_words"),
            F.when(F.col("spaced").rlike(_any_of(PHRASES)), let(lowered, phrases_in))
            .otherwise(F.array().cast(nothing[0])).alias("places"),
            F.when(F.col("spaced").rlike(_any_of(rare)), let(lowered, notices_in))
            .otherwise(F.array().cast(nothing[1])).alias("notices"),
        )
    )
    base = F.array_distinct(F.transform("places", lambda p: p["label"]))
    added = F.transform("notices", lambda m: m["label"])
    return found.select(
        "doc_id", "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min(F.transform("places", lambda p: p["at"])).alias("first_word"),
        F.array_max(F.transform("places", lambda p: p["at"])).alias("last_word"),
        F.array_join(F.array_sort(base), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, added)), ",").alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(
            F.coalesce(F.array_max(F.transform("notices", lambda m: m["containment"])), F.lit(0.0))).alias("score"),
        "notices",
    )
