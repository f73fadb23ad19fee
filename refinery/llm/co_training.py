"""Document quality by co-training two classifiers on separate views.

One view is what the text is made of, the other is what is known about the page:
source, language and layout.  Each is a logistic regression.  Round by
round, either one labels the unlabelled documents it is surest about for the
other, so few labels go a long way.  Held-out labels then calibrate the
two views together, and the result scores every document.

The models are fitted on samples of bounded size; scoring reads everything
once, and features never leave the task that computes them.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refinery.llm import chunks
from refinery.llm.expressions import about

TEXT_FEATURES = 512  # hashed pairs of neighbouring bytes
DAMPING = 100  # byte pairs
PAGE_FEATURES = 64  # hashed source and language, then layout
LAYOUT = 5


def text_view(texts: pa.Array) -> np.ndarray:
    """Square roots of the shares of hashed byte pairs in each text, damped for short ones.

    A few words say little about quality; ``completed`` fills up what is missing.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    out = np.zeros(len(texts) * TEXT_FEATURES)
    if offsets[-1] - offsets[0] > 1:
        data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]].astype(np.uint32)
        pairs = (data[:-1] * 257 + data[1:]) * np.uint32(0x9E3779B1) >> np.uint32(23)
        owner = np.repeat(np.arange(len(texts)), np.diff(offsets))
        inside = owner[1:] == owner[:-1]
        out = np.bincount(owner[:-1][inside] * TEXT_FEATURES + pairs[inside], minlength=len(out)).astype(float)
    out = out.reshape(len(texts), TEXT_FEATURES)
    return np.sqrt(out / (out.sum(axis=1, keepdims=True) + DAMPING))


def completed(text: np.ndarray, average: np.ndarray) -> np.ndarray:
    """Damped text features moved towards the average text by as much as they are damped."""
    return text + (1 - np.sqrt((text**2).sum(axis=1, keepdims=True))) * average


def page_view(texts: pa.Array, sources: pa.Array, langs: pa.Array) -> np.ndarray:
    """Hashed source and language, and the size and line layout of each text."""
    out = np.zeros((len(texts), PAGE_FEATURES))
    hashed = PAGE_FEATURES - LAYOUT
    for name, values in (("source", sources), ("lang", langs)):
        places = [xxhash.xxh3_64_intdigest(f"{name}={v}") % hashed for v in values.to_pylist()]
        out[np.arange(len(texts)), places] += 1
    chars = pc.fill_null(pc.utf8_length(texts), 0).to_numpy(zero_copy_only=False).astype(float)
    lines = pc.fill_null(pc.count_substring(texts, "\n"), 0).to_numpy(zero_copy_only=False) + 1.0
    blanks = pc.fill_null(pc.count_substring(texts, " "), 0).to_numpy(zero_copy_only=False) + lines
    out[:, hashed:] = np.stack([
        np.log1p(chars) / 10, np.log(lines) / 5, np.log1p(chars / lines) / 5, chars / blanks / 10, blanks > 20], axis=1)
    return out


def fit(x: np.ndarray, y: np.ndarray, decay: float = 1e-3, steps: int = 300) -> np.ndarray:
    """Weights (the last one for a constant) of a logistic regression, by accelerated gradient descent."""
    x = np.column_stack([x, np.ones(len(x))])
    rate = 4 / (np.mean((x**2).sum(axis=1)) + 4 * decay)
    w = ahead = np.zeros(x.shape[1])
    for i in range(steps):
        error = 1 / (1 + np.exp(-x @ ahead)) - y
        new = ahead - rate * (x.T @ error / len(x) + decay * ahead)
        w, ahead = new, new + i / (i + 3) * (new - w)
    return w


def decision(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return x @ w[:-1] + w[-1]


def probability(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -50, 50)))


class Model(NamedTuple):
    text: np.ndarray
    page: np.ndarray
    both: np.ndarray  # calibration over the two decisions
    average: np.ndarray  # text features of the average document


def co_train(text: np.ndarray, page: np.ndarray, label: np.ndarray, rounds: int = 5, share: float = 0.05) -> Model:
    """Fit both views; ``label`` is 1, 0, or NaN for unlabelled rows.

    In each round each view hands the other the ``share`` of the unlabelled rows
    it is surest of, good and bad ones in the proportion of the labels.  A fifth
    of the labelled rows is held out for the calibration.
    """
    average = text.mean(axis=0) if len(text) else np.zeros(text.shape[1])
    views = {"text": completed(text, average), "page": page}
    labelled = np.flatnonzero(~np.isnan(label))
    if len(np.unique(label[labelled])) < 2:  # nothing to tell apart
        constant = np.zeros(3)
        constant[-1] = 5.0 if not len(labelled) or label[labelled[0]] else -5.0
        return Model(np.zeros(text.shape[1] + 1), np.zeros(page.shape[1] + 1), constant, average)
    held_out = labelled[::5]
    taught = {v: np.where(np.isin(np.arange(len(label)), held_out), np.nan, label) for v in views}
    pool = np.flatnonzero(np.isnan(label))
    good = label[labelled].mean()

    def fitted(view: str) -> np.ndarray:
        rows = np.flatnonzero(~np.isnan(taught[view]))
        return fit(views[view][rows], taught[view][rows])

    for _ in range(rounds):
        weights = {v: fitted(v) for v in views}
        for view, other in (("text", "page"), ("page", "text")):
            free = pool[np.isnan(taught[other][pool])]
            order = free[np.argsort(decision(views[view][free], weights[view]))]
            n = int(share * len(pool))
            bad = min(len(order), round((1 - good) * n))
            sure = [(order[:bad], 0.0), (order[max(bad, len(order) - (n - bad)):], 1.0)]
            for rows, value in sure:
                p = probability(decision(views[view][rows], weights[view]))
                taught[other][rows[np.abs(p - value) < 0.2]] = value
    w = {v: fitted(v) for v in views}
    both = np.column_stack([decision(views[v][held_out], w[v]) for v in views])
    return Model(w["text"], w["page"], fit(both, label[held_out], decay=1e-4), average)


def _views(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return text_view(batch.column("text")), page_view(*(batch.column(c) for c in ("text", "source", "lang")))


def train(docs: DataFrame, labels: DataFrame, sample: int = 6_000) -> Model:
    """Co-train on about ``sample`` labelled and as many other documents, chosen by a hash of doc_id.

    ``labels`` has doc_id and quality (1 good, 0 bad); rows where one is NULL are left out.
    """
    labels = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(
        F.max("quality").cast("double").alias("label"))

    def some(df: DataFrame) -> DataFrame:
        return df.where(about(F.xxhash64("doc_id"), sample, df.count()))

    known = F.broadcast(some(labels))  # about ``sample`` rows of two numbers
    columns = ["doc_id", "text", "source", "lang"]
    rows = docs.select(columns).join(known, "doc_id").unionByName(
        some(docs.select(columns)).join(known, "doc_id", "left_anti").withColumn("label", F.lit(None).cast("double")))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks.small_batches(batches):
            text, page = (pa.array([x.astype("<f4").tobytes() for x in v], pa.binary()) for v in _views(batch))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.string()), text, page, batch.column("label")],
                                             ["doc_id", "text", "page", "label"])

    found = rows.mapInArrow(features, "doc_id string, text binary, page binary, label double").toPandas()
    found = found.sort_values(["doc_id", "text"])  # the same order in every run
    text, page = (np.frombuffer(b"".join(found[c]), "<f4").reshape(len(found), n).astype(float)
                  for c, n in (("text", TEXT_FEATURES), ("page", PAGE_FEATURES)))
    return co_train(text, page, found["label"].to_numpy(float))


def score_documents(docs: DataFrame, model: Model, threshold: float = 0.3) -> DataFrame:
    """Quality of every document: text_score, page_score, score and ``kept``.

    One row per row of ``docs``, of which only doc_id, text, source and lang are
    read.  A NULL text counts as empty; a NULL source or language is a value of its own.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks.small_batches(batches):
            text, page = _views(batch)
            z = np.column_stack([decision(completed(text, model.average), model.text), decision(page, model.page)])
            score = probability(decision(z, model.both))
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "text_score": pa.array(probability(z[:, 0])),
                "page_score": pa.array(probability(z[:, 1])), "score": pa.array(score),
                "kept": pa.array(score >= threshold)})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", "source", "lang").mapInArrow(
        run, f"doc_id {kind}, text_score double, page_score double, score double, kept boolean")
