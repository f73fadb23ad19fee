"""Pack tokenized documents into windows of fixed length with little padding.

Documents are cut into full windows and one rest each.  How the rests go
together is decided on the histogram of their lengths alone, whose size is
bounded by the window, however many documents there are: combinations of two or
three lengths that fill a window are enumerated, non-negative least squares
finds how often to repeat each so that together they use up the histogram, the
repeats are rounded down, and the lengths left over are packed greedily.

The n-th piece of a length takes the n-th place that the plan has for that
length.  Pieces are numbered with counts per partition, so token ids are never
shuffled and no group of equal lengths meets in one task.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from refinery.llm import chunks
from refinery.session import new_work_dir

END_OF_DOCUMENT = 0

# Pieces of text that are encoded together.
JOINED_PIECES = 256

BATCH_BYTES = 4 << 20  # of text at a time


class Encoder:
    """Encodes texts with a tokenizers file; made once in each Python worker."""

    made: dict[str, "Encoder"] = {}

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        # Byte-level entries have a character for each byte; added tokens stand as they are.
        sizes = {i: len(token) for token, i in self.tokenizer.get_vocab().items()}
        sizes |= {i: len(token.content.encode()) for i, token in self.tokenizer.get_added_tokens_decoder().items()}
        self.sizes = np.zeros(max(sizes) + 1, np.int64)
        self.sizes[list(sizes)] = list(sizes.values())
        self.pieces = chunks.Remembered(self._encode)

    @classmethod
    def of(cls, path: str) -> "Encoder":
        if path not in cls.made:
            cls.made[path] = cls(path)
        return cls.made[path]

    def _ids(self, texts: list[str]) -> Iterator[np.ndarray]:
        return (np.array(x.ids, "<u4") for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False))

    def _encode(self, pieces: list[bytes]) -> list[bytes]:
        """The ids of each piece.

        A call for every short piece costs more than its encoding.  Tokens never reach
        from other characters into white space after them, so pieces are encoded many
        at once, and the tokens' lengths tell where each piece ends.
        """
        out: list[bytes] = [b""] * len(pieces)
        texts = [p.decode() for p in pieces]
        joint, alone = [], []
        for i, text in enumerate(texts):
            (joint if text[0] in " \t\n\x0b\x0c\r" and not text[-1].isspace() else alone).append(i)
        runs = [joint[a : a + JOINED_PIECES] for a in range(0, len(joint), JOINED_PIECES)]
        for run, ids in zip(runs, self._ids(["".join([texts[i] for i in run]) for run in runs])):
            token_ends, ends = np.cumsum(self.sizes[ids]), np.cumsum([len(pieces[i]) for i in run])
            last = np.searchsorted(token_ends, ends)
            if len(ids) != last[-1] + 1 or (token_ends[last] != ends).any():  # an added token took in white space
                alone += run
                continue
            data, cuts = ids.tobytes(), [0, *(4 * (last + 1)).tolist()]
            for i, a, b in zip(run, cuts, cuts[1:]):
                out[i] = data[a:b]
        for i, ids in zip(alone, self._ids([texts[i] for i in alone])):
            out[i] = ids.tobytes()
        return out

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text and the end-of-document id, as little-endian unsigned 32-bit integers."""
        distinct, numbers, bounds = chunks.cut(texts)
        ids, end = self.pieces(distinct), np.array([END_OF_DOCUMENT], "<u4").tobytes()
        return [b"".join([ids[i] for i in numbers[a:b].tolist()]) + end for a, b in zip(bounds, bounds[1:])]


def token_pieces(docs: DataFrame, tokenizer_file: str, window: int = 1024) -> DataFrame:
    """Every document's tokens, cut into full windows and a rest.

    Reads doc_id and text; NULL and empty texts are a single end-of-document id.
    ``part`` and ``nth`` number the pieces of one length within a partition, so
    the result must be stored before it is used twice.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, start bigint, length bigint, doc_tokens bigint, part bigint, nth bigint, token_ids binary"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = Encoder.of(tokenizer_file), TaskContext.get().partitionId()
        seen = [0] * (window + 1)
        for batch in chunks.small_batches(batches, most=BATCH_BYTES):
            rows: dict[str, list] = {c: [] for c in ("start", "length", "doc_tokens", "part", "nth", "token_ids")}
            owner = []
            for i, ids in enumerate(encoder.encode(batch.column("text"))):
                for at in range(0, len(ids), 4 * window):
                    piece = ids[at : at + 4 * window]
                    size = len(piece) // 4
                    owner.append(i)
                    for column, value in zip(rows.values(), (at // 4, size, len(ids) // 4, part, seen[size], piece)):
                        column.append(value)
                    seen[size] += 1
            kinds = {"token_ids": pa.binary()}
            yield pa.RecordBatch.from_pydict(
                {"doc_id": batch.column("doc_id").take(pa.array(owner, pa.int64()))}
                | {c: pa.array(v, kinds.get(c, pa.int64())) for c, v in rows.items()})

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def combinations(window: int, rungs: int = 12) -> np.ndarray:
    """Pairs of lengths that fill a window, and triples whose shortest length is on a ladder; 0 fills up."""
    pairs = [(a, window - a, 0) for a in range(1, window // 2 + 1)]
    ladder = range(max(1, window // (3 * rungs)), window // 3 + 1, max(1, window // (3 * rungs)))
    triples = [(a, b, window - a - b) for a in ladder for b in range(a, (window - a) // 2 + 1)]
    return np.array(pairs + triples)


def solve_repeats(parts: np.ndarray, histogram: np.ndarray, steps: int = 400) -> np.ndarray:
    """Non-negative repeats of each combination that best use up the histogram, by least squares.

    Accelerated projected gradient descent; a combination has three lengths at
    most, so a step is one gather and one count.
    """
    size = len(histogram)
    uses = np.bincount(parts.ravel(), minlength=size)
    uses[0] = 0
    rate = 1 / (3 * max(1, uses.max()))
    x = ahead = np.zeros(len(parts))
    momentum = 1.0
    for _ in range(steps):
        left = histogram - np.bincount(parts.ravel(), np.repeat(ahead, parts.shape[1]), minlength=size)
        left[0] = 0
        new = np.maximum(0, ahead + rate * left[parts].sum(axis=1))
        grown = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        x, ahead, momentum = new, new + (momentum - 1) / grown * (new - x), grown
    return x


def plan_windows(counts: dict[int, int], window: int) -> list[tuple[tuple[int, ...], int]]:
    """(lengths put together, number of such windows), using every piece exactly once."""
    left = np.zeros(window + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    plan = [((window,), int(left[window]))] if left[window] else []
    left[window] = 0
    if left.any():
        parts = combinations(window)
        repeats = solve_repeats(parts, left.astype(float))
        for i in np.argsort(-repeats):
            together = tuple(int(n) for n in parts[i] if n)
            n = min(int(repeats[i]), *(int(left[k]) // together.count(k) for k in together))
            if n > 0:
                plan.append((together, n))
                for k in together:
                    left[k] -= n
    while left.any():  # longest first, each time as often as the lengths last
        room, together = window, []
        rest = left.copy()
        while (fits := np.flatnonzero(rest[: room + 1])).size:
            k = int(fits[-1])
            take = min(int(rest[k]), room // k)
            together += [k] * take
            rest[k] -= take
            room -= take * k
        n = min(int(left[k]) // together.count(k) for k in set(together))
        plan.append((tuple(together), n))
        for k in together:
            left[k] -= n
    return plan


class Places(NamedTuple):
    """Runs of equal places, by length and first rank; rank r of a run is in window ``sequence + r - rank``."""

    length: np.ndarray
    rank: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray


def places(plan: list[tuple[tuple[int, ...], int]]) -> Places:
    taken: dict[int, int] = {}
    rows, sequence = [], 0
    for together, n in plan:
        offset = 0
        for k in together:
            rows.append((k, taken.get(k, 0), sequence, offset))
            taken[k] = taken.get(k, 0) + n
            offset += k
        sequence += n
    return Places(*np.array(sorted(rows), np.int64).reshape(-1, 4).T)


def pack(docs: DataFrame, tokenizer_file: str, window: int = 1024) -> tuple[DataFrame, DataFrame]:
    """Tokenize and pack all documents: (where each piece goes, the stored pieces with their ids).

    The first has doc_id, start, length, ids_crc32, doc_tokens, sequence_id and
    offset; each id of a document lies in exactly one piece and each window is
    filled from 0 without gaps.  Rows that repeat a document are packed each on
    their own.  The pieces are stored in the shared work folder; ``part``,
    ``length`` and ``nth`` connect the two.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "token-pieces")
    (token_pieces(docs, tokenizer_file, window).withColumn("ids_crc32", F.crc32("token_ids"))
     .write.option("compression", "zstd").parquet(folder))
    pieces = spark.read.parquet(folder)

    counts = pieces.groupBy("part", "length").agg(F.count("*").alias("n"))
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    table = places(plan_windows(histogram, window))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("part", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        most = 1 + max(histogram.values(), default=0)
        firsts = table.length * most + table.rank
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            run = np.searchsorted(firsts, length * most + rank, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(table.sequence[run] + rank - table.rank[run]), pa.array(table.offset[run])],
                [*batch.schema.names, "sequence_id", "offset"])

    ranked = pieces.join(before, ["part", "length"]).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "part", "nth", (F.col("before") + F.col("nth")).alias("rank"))
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ranked.schema) + ", sequence_id bigint, offset bigint"
    return ranked.mapInArrow(place, schema).drop("rank"), pieces


def sequences(placed: DataFrame, pieces: DataFrame) -> DataFrame:
    """The packed windows themselves: sequence_id, and its token ids in order (``binary``, 4 bytes each)."""
    ids = placed.join(pieces.select("part", "length", "nth", "token_ids"), ["part", "length", "nth"])
    inside = F.array_sort(F.collect_list(F.struct("offset", "token_ids")))
    return ids.groupBy("sequence_id").agg(inside.alias("p")).select(
        "sequence_id", F.aggregate("p", F.lit(b""), lambda a, x: F.concat(a, x["token_ids"])).alias("token_ids"))
