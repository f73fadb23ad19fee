"""Align the tokens of two tokenizers over the same text.

Both cut the same bytes, so the sorted end offsets of the tokens are all that
is needed.  Merging two sorted lists is a path through a grid; a binary search
on every n-th diagonal says where the path crosses it, which divides the merge
into pieces of equal work that need nothing from each other.  So one very long
text is divided as evenly as many short ones, and all pieces advance together
as array operations.  Each piece emits the token pairs that overlap; where both
lists have the same end a group closes, and a running count over the pieces in
their order stitches groups that cross from one piece into the next.

How often two ids are linked in the whole corpus is counted per batch of texts
first.  Batches exchange only their distinct id pairs, so a pair that occurs
everywhere is one row per batch.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refinery.llm import chunks
from refinery.llm.prefix_counts import byte_letters
from refinery.session import new_work_dir

SPACE_MARK = "▁"
# Text per batch: the arrays of a batch take about fifty times as much.
BATCH_BYTES = 2 << 20


def merge_path(a: np.ndarray, b: np.ndarray, work: int = 256) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge two rising lists of token ends that finish at the same offset.

    Returns the indices (i, j) of every overlapping pair of tokens, in text
    order, and for each pair whether both tokens end there, which closes a group.
    """
    n, m = len(a), len(b)
    diagonal = np.arange(0, n + m, work)
    low, high = np.maximum(0, diagonal - m), np.minimum(diagonal, n)
    while (open_ := low < high).any():
        middle = (low + high) // 2
        first = a[np.minimum(middle, n - 1)] <= b[np.clip(diagonal - 1 - middle, 0, m - 1)]
        low, high = np.where(open_ & first, middle + 1, low), np.where(open_ & ~first, middle, high)
    i, j = low, diagonal - low
    a, b = np.append(a, np.iinfo(a.dtype).max), np.append(b, np.iinfo(b.dtype).max)
    done = np.maximum(np.where(i > 0, a[i - 1], 0), np.where(j > 0, b[j - 1], 0))
    steps = min(work, n + m)
    i, j = i.astype(np.int32), j.astype(np.int32)
    left, right = np.empty((2, steps, len(diagonal)), np.int32)
    emits, closes = np.zeros((2, steps, len(diagonal)), bool)
    for s in range(steps):
        end_a, end_b = a[i], b[j]
        from_a = end_a <= end_b
        end = np.where(from_a, end_a, end_b)
        left[s], right[s] = i, j
        # The second of two equal ends leaves nothing between them.
        emits[s] = (end > done) & (diagonal + s < n + m)
        closes[s] = end_a == end_b
        i, j, done = np.minimum(i + from_a, n), np.minimum(j + ~from_a, m), end
    emits = emits.T.ravel()
    return left.T.ravel()[emits], right.T.ravel()[emits], closes.T.ravel()[emits]


def _runs(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each run, one after the other."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)


class TokenPair:
    """The two tokenizers; made once in each Python worker.

    The first is a byte-level tokenizers file, the second a sentencepiece model
    that adds a space before the text.
    """

    made: dict[tuple[str, str], "TokenPair"] = {}

    def __init__(self, first: str, second: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.first, self.second = Tokenizer.from_file(first), SentencePieceProcessor(model_file=second)
        self.first.encode_special_tokens = True  # their strings in a text are plain text
        byte_of = {c: bytes([b]) for b, c in enumerate(byte_letters())}
        first_bytes = [b""] * self.first.get_vocab_size()
        for token, i in self.first.get_vocab().items():
            first_bytes[i] = b"".join([byte_of.get(c, c.encode()) for c in token])
        names = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        second_bytes = [bytes([int(p[3:5], 16)]) if self.second.is_byte(i) else p.replace(SPACE_MARK, " ").encode()
                        for i, p in enumerate(names)]
        # Pieces are encoded one by one, so no entry may reach over the place of a cut.
        inner = {c for p in names for c in p.lstrip(SPACE_MARK)}
        if inner & {SPACE_MARK, "\n"}:
            raise ValueError(f"{second}: entries reach over white space")
        self.bytes_a, self.bytes_b = pa.array(first_bytes, pa.large_binary()), pa.array(second_bytes, pa.large_binary())
        self.sizes_a, self.sizes_b = (np.array([len(x) for x in t], np.int64) for t in (first_bytes, second_bytes))
        most = max(len(self.bytes_a), len(self.bytes_b))
        self.names = pa.array([f"{i}{end}" for end in ",|;" for i in range(most)], pa.large_string())
        self.n_names = most
        self.lone_space = self.second.piece_to_id(SPACE_MARK)
        self.pieces = chunks.Remembered(self._encode, limit=120_000)

    @classmethod
    def of(cls, first: str, second: str) -> "TokenPair":
        if (first, second) not in cls.made:
            cls.made[first, second] = cls(first, second)
        return cls.made[first, second]

    def _encode(self, pieces: list[bytes]) -> list[tuple[bytes, bytes]]:
        texts = [p.decode() for p in pieces]
        # The model adds a space: a leading one is left to it, and before a line feed it is taken off again.
        spaced = [t.startswith(" ") for t in texts]
        second = self.second.encode([t[1:] if s else t for t, s in zip(texts, spaced)], num_threads=1)
        second = [(ids or [self.lone_space]) if s else ids[1:] for ids, s in zip(second, spaced)]
        first = self.first.encode_batch_fast(texts, add_special_tokens=False)
        return [(array("i", a.ids).tobytes(), array("i", b).tobytes()) for a, b in zip(first, second)]

    def encode(self, texts: pa.Array) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """For each tokenizer, the ids of all texts in one array, and where each text's ids begin and end.

        Texts that are NULL or empty, or that a tokenizer does not give back, have no ids.
        """
        used = pc.fill_null(pc.greater(pc.binary_length(texts), 0), False).to_numpy(zero_copy_only=False)
        space, nothing = (pa.scalar(x, pa.large_string()) for x in (" ", ""))
        spaced = pc.binary_join_element_wise(space, pc.fill_null(texts, "").cast(pa.large_string()), nothing)
        distinct, numbers, bounds = chunks.cut(spaced, before=b" \n")
        encoded = self.pieces(distinct)
        ids, edges = [], []
        for side, entries in enumerate((self.bytes_a, self.bytes_b)):
            flat = np.frombuffer(b"".join([x[side] for x in encoded]), np.int32)
            sizes = np.array([len(x[side]) // 4 for x in encoded], np.int64)
            starts, lengths = np.cumsum(sizes) - sizes, sizes[numbers]
            ids.append(flat[_runs(starts[numbers], lengths)])
            edges.append(np.append(0, np.cumsum(lengths))[bounds])
            back = entries.take(pa.array(ids[side]))
            if back.buffers()[2] != spaced.buffers()[2]:
                at = np.frombuffer(back.buffers()[1], np.int64)[edges[side]]
                data = back.buffers()[2] or pa.py_buffer(b"")
                used &= [data[x:y].to_pybytes() == t.as_buffer() for x, y, t in zip(at, at[1:], spaced.cast(pa.large_binary()))]
        if not used.all():
            for side in (0, 1):
                lengths = np.diff(edges[side])
                ids[side] = ids[side][np.repeat(used, lengths)]
                edges[side] = np.append(0, np.cumsum(np.where(used, lengths, 0)))
        return ids, edges

    def groups(self, a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray) -> pa.Array:
        """Each token's id and the sign after it, in the order in which groups are written.

        ``last_a`` and ``last_b`` are the indices of each group's last tokens.
        """
        until_a, until_b = last_a + 1, last_b + 1
        of_a = np.repeat(np.arange(len(until_a)), np.diff(until_a, prepend=0))
        of_b = np.repeat(np.arange(len(until_b)), np.diff(until_b, prepend=0))
        code = np.empty(len(a) + len(b), np.int64)
        place_a = np.arange(len(a)) + np.append(0, until_b)[of_a]
        place_b = np.arange(len(b)) + until_a[of_b]
        code[place_a], code[place_b] = a, b
        code[place_a[last_a]] += self.n_names
        code[place_b[last_b]] += 2 * self.n_names
        return self.names.take(pa.array(code))


def align(docs: DataFrame, first: str, second: str) -> DataFrame:
    """The tokens of both tokenizers for every whole text, and how they go together.

    One row per row of ``docs``, of which only doc_id and text are read:

    * ``n_a``, ``n_b``, ``n_groups``, ``n_links``: tokens, groups between common
      ends, and overlapping token pairs;
    * ``groups``: ``a1,a2|b1;a3|b2,b3``, the ids of each group;
    * ``batch``, ``links``, ``pairs``, ``times``: what ``count_links`` reads, the links as
      little-endian 32-bit places in the batch's list of distinct id pairs, which its first row has.

    A space goes before every text.  NULL and empty texts, and texts that a
    tokenizer does not give back byte for byte, have no tokens.  Both files must
    exist on every machine.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = (f"doc_id {kind}, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, "
              "batch bigint, links binary, pairs array<bigint>, times array<bigint>")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, batch_id = TokenPair.of(first, second), TaskContext.get().partitionId() << 32
        for batch in chunks.small_batches(batches, most=BATCH_BYTES):
            batch_id += 1
            (a, b), (in_a, in_b) = tokens.encode(batch.column("text"))
            if len(a):
                i, j, closes = merge_path(np.cumsum(tokens.sizes_a[a]), np.cumsum(tokens.sizes_b[b]))
            else:
                i, j, closes = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)
            last_a, last_b = i[closes], j[closes]
            written = tokens.groups(a, b, last_a, last_b)
            offsets, text = np.frombuffer(written.buffers()[1], np.int64), written.buffers()[2]
            groups = [text[offsets[x] : offsets[y] - 1].to_pybytes() if y > x else b""
                      for x, y in zip((in_a + in_b)[:-1].tolist(), (in_a + in_b)[1:].tolist())]
            coded = pa.array(a[i].astype(np.int64) << 32 | b[j]).dictionary_encode()
            pairs, links, in_links = coded.dictionary.to_numpy(), coded.indices.to_numpy().astype("<u4"), np.searchsorted(i, in_a)
            times = np.bincount(links, minlength=len(pairs))
            nothing = [None] * (batch.num_rows - 1)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "n_a": pa.array(np.diff(in_a)), "n_b": pa.array(np.diff(in_b)),
                "n_groups": pa.array(np.diff(np.searchsorted(last_a, in_a))), "n_links": pa.array(np.diff(in_links)),
                "groups": pa.array(groups, pa.binary()).cast(pa.string()), "batch": pa.array([batch_id] * batch.num_rows, pa.int64()),
                "links": pa.array([links[x:y].tobytes() for x, y in zip(in_links, in_links[1:])], pa.binary()),
                "pairs": pa.array([pairs, *nothing], pa.list_(pa.int64())),
                "times": pa.array([times, *nothing], pa.list_(pa.int64()))})

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def count_links(aligned: DataFrame) -> tuple[DataFrame, DataFrame]:
    """How usual each document's links are in the whole corpus, and the table of linked id pairs.

    ``aligned`` is the result of ``align``, other columns included or left out.  It is
    stored first.  The first result has its remaining columns with ``n_best``, the links
    whose id pair is the most frequent one of its second id, and ``count_sum``, the sum of
    the links' pair counts.  The second has (a, b, links, best).
    """
    spark, folder = aligned.sparkSession, new_work_dir(aligned.sparkSession, "aligned")
    aligned.write.option("compression", "zstd").parquet(folder)
    stored = spark.read.parquet(folder)
    rows = stored.where("pairs is not null").select(F.col("batch").alias("of_batch"), F.posexplode(F.arrays_zip("pairs", "times")).alias("place", "x")).select(
        "of_batch", "place", F.col("x.pairs").alias("pair"), F.col("x.times").alias("times"))
    counts = rows.groupBy("pair").agg(F.sum("times").alias("links")).withColumn("b", F.col("pair").bitwiseAND(0xFFFFFFFF))
    highest = counts.groupBy("b").agg(F.max("links").alias("highest"))
    folder = new_work_dir(spark, "pair-counts")
    counts.join(highest, "b").select("pair", "links", (F.col("links") == F.col("highest")).alias("best")).write.parquet(folder)
    counts = spark.read.parquet(folder)
    known = rows.select("of_batch", "place", "pair").join(counts, "pair").select("of_batch", "place", "links", "best")

    plain = [f for f in stored.schema if f.name not in ("batch", "links", "pairs", "times")]
    names = [f.name for f in plain]
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in plain] + ["n_best bigint", "count_sum bigint"])

    def look_up(documents: pa.Table, pairs: pa.Table) -> pa.Table:
        links, best = np.zeros(pairs.num_rows, np.int64), np.zeros(pairs.num_rows, np.int64)
        places = pairs.column("place").to_numpy()
        links[places], best[places] = pairs.column("links").to_numpy(), pairs.column("best").to_numpy()
        own = [np.frombuffer(x, "<u4") for x in documents.column("links").to_pylist()]
        return documents.select(names).append_column("n_best", pa.array([int(best[x].sum()) for x in own], pa.int64())).append_column(
            "count_sum", pa.array([int(links[x].sum()) for x in own], pa.int64()))

    judged = stored.select(*names, "batch", "links").groupBy("batch").cogroup(known.groupBy("of_batch")).applyInArrow(look_up, schema)
    table = counts.select(F.shiftright("pair", 32).alias("a"), F.col("pair").bitwiseAND(0xFFFFFFFF).alias("b"), "links", "best")
    return judged, table
