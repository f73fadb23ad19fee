"""Byte-level BPE encoding by a lazily determinised transducer, and streaming decoding.

Two neighbouring tokens can stand in an encoding exactly if the two alone,
joined and encoded, give the same two tokens again.  So an encoding can be read
off from left to right: the machine follows every division of the bytes read
so far into tokens that agree pairwise, plus one token still open.  Divisions
that no token can continue die out, and whatever all living ones share is
emitted; the lookahead is bounded by the longest token.  Sets of living
divisions are the states; they and their transitions are built when first met.
"""

from __future__ import annotations

import base64
import codecs
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refinery.llm import chunks

# Contractions, words, numbers and other marks with the space before them, and white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Ids that are decoded at once.
BLOCK = 65_536


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ranks from a file with a base64 token and a rank in each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Transducer:
    """Turns the bytes of one word into token ids."""

    def __init__(self, ranks: dict[bytes, int], max_states: int = 250_000):
        self.ranks, self.max_states = ranks, max_states
        self.openings = {token[:n] for token in ranks for n in range(1, len(token))}
        # States share one copy of each byte string and of each division.
        self.shared: dict = {token: token for token in self.openings | ranks.keys()}
        self.agreed: dict[tuple[bytes, bytes], bool] = {}
        self._restart()

    def _restart(self) -> None:
        # A state is a tuple of (last whole token, open bytes, ids not emitted yet).
        start = ((b"", b"", ()),)
        self.states, self.numbers, self.steps = [start], {start: 0}, {}

    def merged(self, word: bytes) -> list[bytes]:
        """The encoding by its definition: join the neighbours of lowest rank until none are left."""
        parts = [word[i : i + 1] for i in range(len(word))]
        while len(parts) > 1:
            ranks = [self.ranks.get(a + b, 1 << 40) for a, b in zip(parts, parts[1:])]
            if (low := min(ranks)) == 1 << 40:
                break
            i = ranks.index(low)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def agree(self, a: bytes, b: bytes) -> bool:
        """Whether ``b`` can follow ``a`` (b'': the start of the word) in an encoding."""
        known = self.agreed.get((a, b))
        if known is None:
            if len(self.agreed) > 2 * self.max_states:
                self.agreed.clear()
            # A pair that is a token itself is joined; no need to try.
            known = self.agreed[a, b] = not (a and a + b in self.ranks) and (
                self.merged(a + b) == ([a, b] if a else [b]))
        return known

    def _step(self, state: int, byte: int) -> tuple[int, tuple[int, ...]]:
        """Follow every living division by one byte; emit what they all share."""
        living = []
        for last, open_bytes, ids in self.states[state]:
            longer = open_bytes + bytes((byte,))
            longer = self.shared.get(longer, longer)
            if longer in self.ranks and self.agree(last, longer):
                living.append((longer, b"", (*ids, self.ranks[longer])))
            if longer in self.openings:
                living.append((last, longer, ids))
        # Tuples between the smallest and the largest share what those two share.
        every = [ids for *_, ids in living]
        first, other = min(every), max(every)
        shared = 0
        while shared < len(first) and first[shared] == other[shared]:
            shared += 1
        after = tuple([(last, rest, ids[shared:]) for last, rest, ids in living])
        number = self.numbers.setdefault(after, len(self.states))
        if number == len(self.states):
            self.states.append(after)
        result = self.steps[state << 8 | byte] = number, first[:shared]
        return result

    def encode(self, word: bytes) -> list[int]:
        """Token ids of one match of the split pattern."""
        if (whole := self.ranks.get(word)) is not None:
            return [whole]
        if len(self.states) > self.max_states:
            self._restart()
        out: list[int] = []
        state, steps = 0, self.steps
        for byte in word:
            step = steps.get(state << 8 | byte)
            state, emitted = step or self._step(state, byte)
            out += emitted
        return out + next((list(ids) for _, rest, ids in self.states[state] if not rest), [])


class Encoder:
    """Encodes texts piece by piece; made once in each Python worker."""

    made: dict[str, "Encoder"] = {}

    def __init__(self, path: str):
        ranks = read_ranks(path)
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.words, self.split = Transducer(ranks), regex.compile(SPLIT_PATTERN)
        self.pieces = chunks.Remembered(self._encode)

    @classmethod
    def of(cls, path: str) -> "Encoder":
        if path not in cls.made:
            cls.made[path] = cls(path)
        return cls.made[path]

    def _encode(self, pieces: list[bytes]) -> list[bytes]:
        encode, split = self.words.encode, self.split.findall
        return [np.array([i for word in split(p.decode()) for i in encode(word.encode())], "<u4").tobytes()
                for p in pieces]

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        distinct, numbers, bounds = chunks.cut(texts)
        ids = self.pieces(distinct)
        return [b"".join([ids[i] for i in numbers[a:b].tolist()]) for a, b in zip(bounds, bounds[1:])]

    def decode(self, ids: bytes) -> str:
        """The text of ids stored as ``encode`` returns them."""
        blocks = (np.frombuffer(ids[i : i + 4 * BLOCK], "<u4").tolist() for i in range(0, len(ids), 4 * BLOCK))
        return "".join(stream_text(blocks, self.tokens))


def stream_text(blocks: Iterable[list[int]], tokens: list[bytes]) -> Iterator[str]:
    """Decode blocks of ids as they come, yielding the characters complete so far.

    A character may be spread over several tokens, and these over two blocks: an
    incremental UTF-8 decoder keeps the bytes of an unfinished one.  Invalid
    bytes become U+FFFD.
    """
    machine = codecs.getincrementaldecoder("utf-8")("replace")
    for block in blocks:
        if text := machine.decode(b"".join([tokens[i] for i in block])):
            yield text
    if text := machine.decode(b"", final=True):
        yield text


def encode_documents(docs: DataFrame, rank_file: str, decode: bool = False) -> DataFrame:
    """Token ids of every whole text.

    One row (doc_id, n_tokens, token_ids) per row of ``docs``, of which only
    doc_id and text are read.  ``token_ids`` holds little-endian unsigned 32-bit
    integers, as training data loaders read them.  With ``decode`` there is also
    ``decoded``, the text that the ids stand for.  NULL and empty texts have no
    ids.  ``rank_file`` must exist on every machine.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, token_ids binary" + ", decoded string" * decode

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder.of(rank_file)
        for batch in chunks.small_batches(batches):
            ids = encoder.encode(batch.column("text"))
            columns = {"doc_id": batch.column("doc_id"), "token_ids": pa.array(ids, pa.binary())}
            if decode:
                columns["decoded"] = pa.array(map(encoder.decode, ids), pa.string())
            yield pa.RecordBatch.from_pydict(columns)

    return docs.select("doc_id", "text").mapInArrow(run, schema).withColumn(
        "n_tokens", F.expr("cast(length(token_ids) div 4 as bigint)"))
