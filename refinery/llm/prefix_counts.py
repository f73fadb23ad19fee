"""Exact token counts at every prefix of a text.

Dynamic programming over a word's prefixes: the encoding of a prefix is the
encoding of a shorter one plus one token that agrees with that one's last
token, so each count follows from an earlier one and no prefix is encoded by
itself.  The counts of a text are kept as steps, one signed byte per character.
From them, how many tokens any prefix has, and how much text fits a budget, is
answered without encoding again.

This is for BPE vocabularies with an end-of-word suffix that ignore case and
white space.
"""

from __future__ import annotations

import json
import unicodedata
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from refinery.llm import chunks

# Length up to which the states of words' prefixes are shared between words.
REMEMBERED_LETTERS = 24


def byte_letters() -> list[str]:
    """The printable character by which byte-level vocabularies write each byte.

    Printable Latin-1 characters stand for themselves, the other bytes in turn
    for the characters from U+0100 on.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in plain else next(others)) for b in range(256)]


class PrefixCounter:
    """Counts tokens at every prefix; made once in each Python worker."""

    made: dict[str, "PrefixCounter"] = {}

    def __init__(self, path: str, max_known: int = 400_000):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        self.end = model["end_of_word_suffix"]
        self.tokens = model["vocab"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.ranks = {(a, b): i for i, (a, b) in enumerate(merges)}
        self.kinds: dict[str, int] = {}  # 1: can go on, 2: can end a word
        for token in self.tokens:
            body = token.removesuffix(self.end)
            self.kinds[body] = self.kinds.get(body, 0) | (1 if body == token else 2)
        # Lengths of the tokens that end with the same three letters, or are as short themselves.
        self.short = (1, 2, 3)
        lengths: dict[str, set[int]] = {}
        for body in self.kinds:
            if len(body) > 3:
                lengths.setdefault(body[-3:], {1, 2, 3}).add(len(body))
        self.lengths = {end: tuple(sorted(found)) for end, found in lengths.items()}
        self.specials = [t["content"] for t in spec["added_tokens"]]
        self.split = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.split_specials = regex.compile("(" + "|".join(map(regex.escape, self.specials)) + ")")
        self.letters = byte_letters()
        self.max_known = max_known
        self.agreed: dict[tuple[str, str], bool] = {}
        self.known: dict[str, list[tuple[str, int, int]]] = {}  # states of words that begin so
        self.words: dict[str, list[int]] = {}  # tokens of every prefix of short words
        self.pieces = chunks.Remembered(self._steps, limit=250_000)

    @classmethod
    def of(cls, path: str) -> "PrefixCounter":
        if path not in cls.made:
            cls.made[path] = cls(path)
        return cls.made[path]

    def _merged(self, symbols: list[str]) -> list[str]:
        """The encoding by its definition: join the neighbours of lowest rank until none are left."""
        while len(symbols) > 1:
            ranks = [self.ranks.get(pair, 1 << 40) for pair in zip(symbols, symbols[1:])]
            if (low := min(ranks)) == 1 << 40:
                break
            i = ranks.index(low)
            symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
        return symbols

    def _symbols(self, token: str) -> list[str]:
        if token.endswith(self.end):
            body = token.removesuffix(self.end)
            return [*body[:-1], body[-1] + self.end]
        return [*token]

    def _agree(self, a: str, b: str) -> bool:
        """Whether ``b`` can follow ``a`` ('': the start of the word) in an encoding."""
        known = self.agreed.get((a, b))
        if known is None:
            if len(self.agreed) > self.max_known:
                self.agreed.clear()
            known = self.agreed[a, b] = (a, b) not in self.ranks and (
                self._merged(self._symbols(a) + self._symbols(b)) == ([a, b] if a else [b]))
        return known

    def _extend(self, letters: str, states: list[tuple[str, int, int]]) -> tuple[str, int, int]:
        """Last token and count of the prefix that ends after ``states``, and its count where the word ends there.

        ``states`` has the same for all shorter prefixes.
        """
        size = len(states)
        last, inner, ended = "", 0, 0
        for length in self.lengths.get(letters[max(0, size - 3) : size], self.short):
            if length > size:
                continue
            start = size - length
            part = letters[start:size]
            kind = self.kinds.get(part)
            if kind is None:
                continue
            before, count, _ = states[start]
            if kind & 1 and not inner and self._agree(before, part):
                last, inner = part, count + 1
            if kind & 2 and not ended and self._agree(before, part + self.end):
                ended = count + 1
            if inner and ended:
                break
        return last, inner, ended

    def word(self, word: str) -> list[int]:
        """Tokens of every prefix of one pre-split lower-case word, by its characters.

        Words often begin alike, so short prefixes are remembered; longer ones have their place only.
        """
        if counts := self.words.get(word):
            return counts
        if len(self.known) > self.max_known:
            self.known, self.words = {}, {}
        letters = word if word.isascii() and word.isprintable() else "".join([self.letters[b] for b in word.encode()])
        known, same = self.known, min(len(letters), REMEMBERED_LETTERS)
        while same and (states := known.get(letters[:same])) is None:
            same -= 1
        states = states[: same + 1] if same else [("", 0, 0)]
        for stop in range(same + 1, len(letters) + 1):
            states.append(self._extend(letters, states))
            if stop <= REMEMBERED_LETTERS:
                known[letters[:stop]] = states
        counts = [s[2] for s in states]
        if len(letters) != len(word):  # keep the counts at whole characters
            counts = [counts[i] for i in accumulate((len(c.encode()) for c in word), initial=0)]
        if len(word) <= REMEMBERED_LETTERS:
            self.words[word] = counts
        return counts

    def count(self, text: str) -> int:
        """Tokens of a whole text."""
        total = 0
        for part in self.split_specials.split(text):
            if part in self.specials:
                total += 1
            else:
                total += sum(self.word(w)[-1] for w in self.split.findall(self._folded(part)))
        return total

    @staticmethod
    def _folded(text: str) -> str:
        # Character by character: lower() of a whole text treats a final sigma specially.
        return "".join([c.lower() for c in unicodedata.normalize("NFC", text)])

    def _plain(self, folded: str) -> tuple[list[int], list[int]]:
        """Tokens of every prefix of a folded text without special tokens, and the words' starts."""
        counts, words = [0], []
        done = 0
        for match in self.split.finditer(folded):
            word, start = match[0], match.start()
            counts += [done] * (start + 1 - len(counts))
            words.append(start)
            ended = self.word(word)
            if word[0] == "'" and word[1:].isalpha():  # a contraction, which is not one until it is complete
                ended = [0, *(self.count(word[:i]) for i in range(1, len(word))), ended[-1]]
            counts += [done + n for n in ended[1:]] if done else ended[1:]
            done += ended[-1]
        counts += [done] * (len(folded) + 1 - len(counts))
        return counts, words

    def _counts(self, text: str) -> list[int]:
        """Tokens of every prefix of a text.

        Only prefixes that end inside a special token or a composed character are
        encoded from their last word on; they differ from the text there.
        """
        if "<|" not in text:
            folded = text.lower() if text.isascii() else self._folded(text)
            if text.isascii() or len(folded) == len(text) and unicodedata.is_normalized("NFC", text):
                word = folded.lstrip(" \t\n\v\f\r")  # U+001C to U+001F are tokens, not white space
                if word.isalpha():  # most pieces are one word
                    return [0] * (len(folded) - len(word)) + self.word(word)
                return self._plain(folded)[0]
        counts, last = [0], 0
        for part in self.split_specials.split(text):
            at, before = len(counts) - 1, counts[-1]
            if part in self.specials:
                counts += [counts[last] + self.count(text[last:i]) for i in range(at + 1, at + len(part))] + [before + 1]
                last = at + len(part)
                continue
            units = part if unicodedata.is_normalized("NFC", part) else regex.findall(r"\X", part)
            folded = [self._folded(u) for u in units]
            whole = "".join(folded)
            inner, words = self._plain(whole)

            def start_of_last(place: int) -> int:
                return words[i - 1] if (i := bisect_left(words, place)) else 0

            raw_at = {0: at}  # places in the text by places in the folded text
            place = 0
            for unit, f in zip(units, folded):
                if len(unit) > 1:  # from the last word on, with an apostrophe that the letters could belong to
                    word = start_of_last(place)
                    word = start_of_last(word) if whole[word - 1 : word] == "'" else word
                    while word not in raw_at:  # within a character that is several when folded
                        word = start_of_last(word)
                    first = raw_at[word]
                for i in range(len(counts), len(counts) + len(unit) - 1):
                    counts.append(counts[first] + self.count(text[first:i]))
                place += len(f)
                counts.append(before + inner[place])
                raw_at[place] = len(counts) - 1
            last = raw_at.get(start_of_last(len(whole)), at)
        return counts

    def _steps(self, pieces: list[bytes]) -> list[bytes]:
        out = []
        for piece in pieces:
            counts = self._counts(piece.decode())
            out.append(bytes([b - a & 255 for a, b in zip(counts, counts[1:])]))
        return out

    def steps(self, texts: pa.Array) -> list[bytes]:
        """For each text, the change of the token count at every character."""
        distinct, numbers, bounds = chunks.cut(texts)
        steps = self.pieces(distinct)
        return [b"".join([steps[i] for i in numbers[a:b].tolist()]) for a, b in zip(bounds, bounds[1:])]


def tokens_at(steps: bytes) -> np.ndarray:
    """Token counts at every prefix, from the empty one to the whole text."""
    return np.concatenate([[0], np.cumsum(np.frombuffer(steps, np.int8), dtype=np.int64)])


def fitting(counts: np.ndarray, budget: int) -> int:
    """Length in characters of the longest prefix with at most ``budget`` tokens, from ``tokens_at``."""
    return len(counts) - 1 - int(np.argmax(counts[::-1] <= budget))


def count_prefixes(docs: DataFrame, vocabulary_file: str, budget: int) -> DataFrame:
    """Token counts at every prefix of every whole text.

    One row (doc_id, n_bytes, n_tokens, fitting_chars, token_steps) per row of
    ``docs``, of which only doc_id and text are read.  ``token_steps`` has one
    signed byte per character: how the token count changes when it is added.
    ``fitting_chars`` is the length of the longest prefix with at most
    ``budget`` tokens.  NULL and empty texts have no steps and no tokens.
    ``vocabulary_file`` must exist on every machine.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_bytes bigint, n_tokens bigint, fitting_chars bigint, token_steps binary"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PrefixCounter.of(vocabulary_file)
        for batch in chunks.small_batches(batches):
            texts = batch.column("text")
            steps = counter.steps(texts)
            counts = [tokens_at(s) for s in steps]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"),
                "n_bytes": pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64()),
                "n_tokens": pa.array([int(c[-1]) for c in counts], pa.int64()),
                "fitting_chars": pa.array([fitting(c, budget) for c in counts], pa.int64()),
                "token_steps": pa.array(steps, pa.binary()),
            })

    return docs.select("doc_id", "text").mapInArrow(run, schema)
