"""Cut texts into short pieces at white space and work on each distinct piece once.

Natural text repeats its words, so work that depends only on a word and the
white space before it (tokenizing, hashing) is done once for each distinct
piece of a batch and remembered for later batches.  Cutting and looking up
distinct pieces run on whole Arrow buffers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BYTES = np.arange(256)
_SPACE = (_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13))
_GRAPHIC = (_BYTES > 32) & (_BYTES < 127)
_CONTINUED = (_BYTES >= 0x80) & (_BYTES < 0xC0)
# First bytes of two- and three-byte characters none of which is white space.
_LETTERS_2 = (_BYTES >= 0xC3) & (_BYTES < 0xE0)
_LETTERS_3 = (_BYTES == 0xE0) | ((_BYTES >= 0xE4) & (_BYTES < 0xF0))

BATCH_BYTES = 8 << 20


class Chunks(NamedTuple):
    """The distinct pieces of some texts, and each text as a run of piece numbers."""

    distinct: list[bytes]
    numbers: np.ndarray
    bounds: np.ndarray  # text i is numbers[bounds[i]:bounds[i + 1]]


def cut(texts: pa.Array, exact: bool = False, before: bytes = b" \t\n\x0b\x0c\r") -> Chunks:
    """Cut before white space that follows a character; NULL counts as empty text.

    Each piece is white space, if any, and what follows it up to the next white
    space.  By default a cut is left out where the character before could be
    Unicode white space, so that a run of white space never falls apart; with
    ``exact`` only ASCII white space counts as such and no cut is left out.
    ``before`` has the white space that may begin a piece.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if not len(texts):
        return Chunks([], np.zeros(0, np.int64), np.zeros(1, np.int64))
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    first, size = int(offsets[0]), int(offsets[-1] - offsets[0])
    if not size:
        return Chunks([], np.zeros(0, np.int64), np.zeros(len(texts) + 1, np.int64))
    data = np.frombuffer(texts.buffers()[2], np.uint8)[first : first + size]
    offsets = offsets - first
    if exact:
        solid = ~_SPACE[data]
    else:
        solid = _GRAPHIC[data]
        more = _CONTINUED[data]
        solid[1:] |= more[1:] & _LETTERS_2[data[:-1]]
        solid[2:] |= more[2:] & _LETTERS_3[data[:-2]]
    starts = np.zeros(size, bool)
    starts[1:] = np.isin(_BYTES, list(before))[data[1:]] & solid[:-1]
    starts[offsets[offsets < size]] = True
    cuts = np.append(np.flatnonzero(starts), size)
    pieces = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(cuts) - 1, [None, pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(data)])
    coded = pieces.dictionary_encode()
    return Chunks(coded.dictionary.to_pylist(), coded.indices.to_numpy(), np.searchsorted(cuts[:-1], offsets))


class Remembered:
    """Results of a function of single pieces, the latest ``limit`` to twice as many.

    When the newer half is full it becomes the older half, whose pieces return
    to the newer one as they are met again: frequent pieces stay.
    """

    def __init__(self, compute: Callable[[list[bytes]], list], limit: int = 150_000):
        self.compute, self.limit = compute, limit
        self.newer: dict[bytes, object] = {}
        self.older: dict[bytes, object] = {}

    def __call__(self, pieces: list[bytes]) -> list:
        found = list(map(self.newer.get, pieces))
        missing = [i for i, x in enumerate(found) if x is None]
        new = []
        for i in missing:
            found[i] = self.older.get(pieces[i])
            if found[i] is None:
                new.append(i)
        for i, x in zip(new, self.compute([pieces[i] for i in new])):
            found[i] = x
        for i in missing:
            if len(self.newer) >= self.limit:
                self.newer, self.older = {}, self.newer
            self.newer[pieces[i]] = found[i]
        return found


def small_batches(batches: Iterator[pa.RecordBatch], column: str = "text",
                  most: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``most`` bytes of text; a longer text stands alone.

    Python workers outlive their tasks, so memory that Arrow has no more use for is given back.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(lengths, dtype=np.int64) // most
        edges = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
        for a, b in zip(edges[:-1], edges[1:]):
            yield batch.slice(a, b - a)
        pa.default_memory_pool().release_unused()
