"""Language identification with spans for mixed-language texts.

A word's score in a language is the naive Bayes log-likelihood of the short
byte sequences in it, learned from labelled documents.  The word's script first
narrows the languages that can be meant.  Viterbi decoding then labels every
word, with a penalty for switching, so that a text falls into few spans; the
document's language is the one that covers most of it.

Sequences are counted in hashed buckets, so a model has a fixed size.  Scoring
works on whole Arrow buffers, and on all texts of a batch at once; only the
sequences, which take far more room than their text, are made for some words at
a time.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refinery.llm import chunks
from refinery.llm.expressions import about

log = logging.getLogger(__name__)

UNKNOWN = "und"
GRAMS = (3, 4, 5)  # lengths of the byte sequences
BITS = 16  # log2 of the buckets for each length
BATCH_BYTES = 4 << 20  # of text at a time
BLOCK = 1 << 18  # sequences of each length at a time
PAD = 8  # spaces between texts, more than the longest sequence

# First byte of the first letter in UTF-8 -> script group.
_SCRIPTS = (
    ("latin", range(0x41, 0x7B)), ("latin", range(0xC3, 0xCA)), ("greek", range(0xCD, 0xD0)),
    ("cyrillic", range(0xD0, 0xD5)), ("hebrew", range(0xD6, 0xD8)), ("arabic", range(0xD8, 0xDE)),
    ("indic", range(0xE0, 0xE1)), ("other", range(0xE1, 0xE3)), ("cjk", range(0xE3, 0xEA)),
    ("hangul", range(0xEA, 0xEE)), ("other", range(0xEE, 0xF5)),
)
_NAMES = ["none", *dict.fromkeys(name for name, _ in _SCRIPTS)]
SCRIPT = np.zeros(256, np.uint8)
for _name, _leads in _SCRIPTS:
    SCRIPT[list(_leads)] = _NAMES.index(_name)
BUCKETS = (len(GRAMS) << BITS) + len(_NAMES)

# Lower-case ASCII letters; digits, marks and white space become spaces.
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[:128] = 32
_FOLD[65:91] = _FOLD[97:123] = np.arange(97, 123)


class Words(NamedTuple):
    """The words of some texts, in order."""

    data: np.ndarray  # bytes of the texts, with spaces for all that is no letter and between texts
    first: np.ndarray  # where in ``data`` the space before each word is
    size: np.ndarray  # bytes
    script: np.ndarray
    bounds: np.ndarray  # text i has words bounds[i]:bounds[i + 1]


def split_words(texts: pa.Array) -> Words:
    """Cut texts into runs of letters."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    base, size = offsets[0], int(offsets[-1] - offsets[0])
    # Spaces around every text keep its sequences apart from its neighbours'.
    gaps = offsets - base + np.arange(len(texts) + 1) * PAD
    data = np.full(size + PAD * (len(texts) + 1), 32, np.uint8)
    if size:
        inside = np.ones(len(data), bool)
        inside[gaps[:, None] + np.arange(PAD)] = False
        data[inside] = _FOLD[np.frombuffer(texts.buffers()[2], np.uint8)[base : base + size]]
    space = data == 32
    first = np.flatnonzero(space[:-1] & ~space[1:])
    last = np.flatnonzero(~space[:-1] & space[1:])
    bounds = np.searchsorted(first, np.append(gaps[:-1], len(data)))
    return Words(data, first, last - first, SCRIPT[data[first + 1]], bounds)


class Sequences(NamedTuple):
    """The byte sequences that start in some words or at the space before each."""

    words: slice
    first: np.ndarray  # offset of each of these words in ``buckets``
    buckets: list[np.ndarray]  # by length: the bucket of each sequence


def hashed_sequences(words: Words) -> Iterator[Sequences]:
    """The sequences of all words, about ``BLOCK`` of each length at a time."""
    sizes = words.size + 1
    ends = np.cumsum(sizes)
    edges = np.unique([0, *np.searchsorted(ends, np.arange(BLOCK, sizes.sum(), BLOCK)), len(sizes)])
    for a, b in zip(edges[:-1], edges[1:]):
        first = ends[a:b] - sizes[a:b]
        first -= first[0]
        at = np.repeat(words.first[a:b] - first, sizes[a:b])
        at += np.arange(len(at))
        buckets = []
        rolling = np.zeros(len(at), np.uint32)
        for k in range(max(GRAMS)):
            rolling = (rolling + words.data[at + k]) * np.uint32(0x9E3779B1)
            rolling ^= rolling >> np.uint32(15)
            if k + 1 in GRAMS:
                buckets.append((rolling >> np.uint32(32 - BITS)).astype(np.uint16))
        yield Sequences(slice(a, b), first, buckets)


class Model(NamedTuple):
    """Scores of every bucket (rows) in every language (columns)."""

    languages: list[str]
    scores: np.ndarray
    scripts: np.ndarray  # whether a language is written in a script


def train(docs: DataFrame, sample_docs: int = 40_000) -> Model:
    """Learn from text and lang; rows where either is NULL are left out.

    About ``sample_docs`` documents are used, chosen by a hash of their text; if
    there are no more than that, all of them.
    """
    labelled = docs.select("text", "lang").where("text is not null and lang is not null")
    labelled = labelled.where(about(F.xxhash64("text"), sample_docs, labelled.count()))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in chunks.small_batches(batches, most=BATCH_BYTES):
            words = split_words(batch.column("text"))
            langs = batch.column("lang").to_pylist()
            names = sorted(set(langs))
            owner = np.repeat(np.array([names.index(x) for x in langs], np.int16), np.diff(words.bounds))
            for part in hashed_sequences(words):
                owners, scripts = owner[part.words], words.script[part.words]
                grams = np.repeat(owners, words.size[part.words] + 1)
                for i in np.unique(owners):
                    seen = np.concatenate([np.bincount(b[grams == i], minlength=1 << BITS) for b in part.buckets]
                                          + [np.bincount(scripts[owners == i], minlength=len(_NAMES))])
                    totals[names[i]] = totals.get(names[i], 0) + seen
        for name, seen in totals.items():
            used = np.flatnonzero(seen)
            yield pa.RecordBatch.from_pydict({
                "lang": pa.array([name] * len(used), pa.string()), "bucket": pa.array(used, pa.int32()),
                "n": pa.array(seen[used], pa.int64())})

    counts = labelled.mapInArrow(count, "lang string, bucket int, n bigint").groupBy("lang", "bucket").agg(
        F.sum("n").alias("n")).toPandas()
    languages = sorted(counts["lang"].unique())
    seen = np.zeros((BUCKETS, len(languages)))
    seen[counts["bucket"], counts["lang"].map(languages.index)] = counts["n"]
    grams, scripts = seen[: len(GRAMS) << BITS] + 0.5, seen[len(GRAMS) << BITS :]
    for i in range(len(GRAMS)):
        part = grams[i << BITS : (i + 1) << BITS]
        part /= part.sum(axis=0)
    # Relative to the best language: a word's scores are then 0 or less.
    scores = np.log(grams)
    scores = (scores - scores.max(axis=1, keepdims=True, initial=-np.inf)).astype(np.float32)
    return Model(languages, scores, scripts >= 0.01 * scripts.sum(axis=0))


def label_words(scores: np.ndarray, bounds: np.ndarray, penalty: float) -> np.ndarray:
    """The best language number of every word, each text by itself.

    Viterbi decoding where changing the language costs ``penalty``.  The texts
    advance together, longest first, one word each at a time.
    """
    sizes = np.diff(bounds)
    order = np.argsort(-sizes, kind="stable")
    starts, sizes = bounds[:-1][order], sizes[order]
    labels = np.zeros(len(scores), np.int16)
    if not len(scores):
        return labels
    came_from = np.empty(scores.shape, np.int16)
    same = np.arange(scores.shape[1], dtype=np.int16)
    active = np.searchsorted(-sizes, -np.arange(sizes[0]), "left")  # texts longer than t
    total = np.zeros((len(sizes), scores.shape[1]), np.float32)
    for t in range(sizes[0]):
        n = active[t]
        now, rows = total[:n], starts[:n] + t
        best = now.argmax(axis=1)
        switched = now[np.arange(n), best][:, None] - penalty
        came_from[rows] = np.where(now >= switched, same, best[:, None])
        total[:n] = np.maximum(now, switched) + scores[rows]
    current = total.argmax(axis=1)
    for t in range(sizes[0] - 1, -1, -1):
        n = active[t]
        rows = starts[:n] + t
        labels[rows] = current[:n]
        current[:n] = came_from[rows, current[:n]]
    return labels


def word_scores(words: Words, model: Model) -> np.ndarray:
    """Log-likelihood of each word in each language, relative to the best; other scripts' languages are out."""
    scores = np.empty((len(words.first), len(model.languages)), np.float32)
    for part in hashed_sequences(words):
        scores[part.words] = sum(np.add.reduceat(model.scores[i << BITS : (i + 1) << BITS][b], part.first, axis=0)
                                 for i, b in enumerate(part.buckets))
    possible = model.scripts[words.script]
    scores[~possible & possible.any(axis=1, keepdims=True)] = -1e4
    return scores


SPAN = pa.struct([("language", pa.string()), ("first_word", pa.int64()), ("n_words", pa.int64())])
FOUND = "struct<language:string,share:double,spans:array<struct<language:string,first_word:bigint,n_words:bigint>>>"


def describe(texts: pa.Array, has_letter: pa.Array, model: Model, penalty: float) -> pa.StructArray:
    """Language, share and spans of each text of a batch."""
    names = np.array([*model.languages, UNKNOWN])
    words = split_words(texts)
    n, langs = len(texts), len(model.languages)
    labels = label_words(word_scores(words, model), words.bounds, penalty) if langs else np.zeros(
        len(words.first), np.int16)
    text = np.repeat(np.arange(n), np.diff(words.bounds))
    covered = np.bincount(text * (langs + 1) + labels, words.size, n * (langs + 1)).reshape(n, langs + 1)
    best, total = covered.argmax(axis=1), covered.sum(axis=1)
    known = (total > 0) & has_letter.to_numpy(zero_copy_only=False).astype(bool) & (langs > 0)
    # A span starts at a text's first word and wherever the label changes.
    starts = np.ones(len(labels), bool)
    starts[1:] = (labels[1:] != labels[:-1]) | (text[1:] != text[:-1])
    at = np.flatnonzero(starts & known[text])
    stops = np.flatnonzero(np.append(starts[1:], len(starts) > 0) & known[text]) + 1
    spans = pa.StructArray.from_arrays(
        [pa.array(names[labels[at]], pa.string()), pa.array(at - words.bounds[text[at]], pa.int64()),
         pa.array(stops - at, pa.int64())], fields=list(SPAN))
    bounds = pa.array(np.searchsorted(text[at], np.arange(n + 1)), pa.int32())
    return pa.StructArray.from_arrays(
        [pa.array(names[np.where(known, best, langs)], pa.string()),
         pa.array(np.where(known, covered.max(axis=1) / np.maximum(total, 1), 0.0)),
         pa.ListArray.from_arrays(bounds, spans)], ["language", "share", "spans"])


def language_of(text: Column, model: Model, penalty: float = 12.0) -> Column:
    """``language``, ``share`` (of the letters, in bytes, that lie in its spans) and ``spans`` of a text.

    A text that is NULL or has no letter is 'und' with share 0 and no spans, and
    so is any text if nothing was learned.
    """
    @F.arrow_udf(FOUND)
    def find(texts: pa.Array, has_letter: pa.Array) -> pa.Array:
        rows = pa.RecordBatch.from_arrays([texts, has_letter], ["text", "has_letter"])
        return pa.concat_arrays([describe(*part.columns, model, penalty) for part in chunks.small_batches([rows], most=BATCH_BYTES)])

    # Marked so that a filter on the result does not evaluate it a second time.
    return find.asNondeterministic()(text, F.coalesce(text.rlike(r"\p{L}"), F.lit(False)))


def identify(docs: DataFrame, model: Model, penalty: float = 12.0) -> DataFrame:
    """doc_id, ``language``, ``share`` and ``spans`` for every row of ``docs``, of which only doc_id and text are read."""
    return docs.select("doc_id", language_of(F.col("text"), model, penalty).alias("found")).select("doc_id", "found.*")


def keep_identified(docs: DataFrame, model: Model, min_share: float = 0.5) -> DataFrame:
    """The documents with a known language in at least ``min_share`` of the text.

    The columns of ``docs``, with the language found in ``lang``.  If the model
    learned no language, because no document had a label, nothing can be judged:
    all documents are then kept as they are, with a warning.
    """
    if not model.languages:
        log.warning("no language was learned, so documents are kept without identifying theirs")
        return docs
    found = docs.select(F.struct("*").alias("doc"), language_of(F.col("text"), model).alias("found"))
    return found.where((F.col("found.language") != UNKNOWN) & (F.col("found.share") >= min_share)).select(
        *[(F.col("found.language") if c == "lang" else F.col("doc").getField(c)).alias(c) for c in docs.columns])
