"""Byte-level BPE, prefix token counts and packing, against the tokenizer libraries."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

from refinery.llm import byte_bpe, packing, prefix_counts
from refinery.llm.reports import tokenizer_file
from tests.llm.conftest import TEXTS

PARTS = [" ", "  ", "\n", "\t", " ", "　", "\x1c", "\x85", "a", "the", "é", "ß", "日本語", "한국", "привет", "'s", "'re",
         "12", "½", "!!", "…", "😀👍", "é", "हिन्दी", "<|endoftext|>", "\x00", "İ", "ﬁ", "​", "ing", "tion", "ΣΑΣ"]


@pytest.fixture(scope="module")
def mixed_texts():
    random.seed(7)
    return ["".join(random.choices(PARTS, k=random.randrange(14))) for _ in range(1500)] + [t or "" for t in TEXTS.values()]


def test_transducer_encodes_like_tiktoken(mixed_texts):
    path = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.read_ranks(path), special_tokens={})
    encoder = byte_bpe.Encoder(path)
    encoder.words.max_states = 500  # starts anew many times
    for text, ids in zip(mixed_texts, encoder.encode(pa.array(mixed_texts))):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text)
        assert encoder.decode(ids) == text


def test_decoding_is_incremental():
    tokens = [b"a", b"\xe6\x97", b"\xa5", b"\xff"]
    assert list(byte_bpe.stream_text([[0], [1], [2, 0], [3]], tokens)) == ["a", "日a", "�"]


def test_token_counts_of_every_prefix(mixed_texts):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    path = tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    texts = mixed_texts[:500]
    for text, steps in zip(texts, prefix_counts.PrefixCounter(path).steps(pa.array(texts))):
        prefixes = library.encode_batch([text[:i] for i in range(len(text) + 1)], add_special_tokens=False)
        assert prefix_counts.tokens_at(steps).tolist() == [len(p.ids) for p in prefixes]


def test_token_counts_inside_contractions_specials_and_composed_characters():
    random.seed(2)
    parts = ["a", "don", "'", "s", "t", "re", "ve", "ll", "<|", "endoftext", "|>", "<|endoftext|>", "<|startoftext|>", "!", " ", "\n",
             "e\u0301", "\xe9", "\u0130", "\u03a3\u0391\u03a3", "\u65e5\u672c", "\u1112\u1161\u11ab", "\ud55c", "1", "<", ">", "The", "'RE",
             "\u0301", "\U0001f600", "\ufb01", "A\u030a"]
    path = tokenizer_file("word_bpe_49k.json")
    library, counter = Tokenizer.from_file(path), prefix_counts.PrefixCounter(path)
    for _ in range(1500):
        text = "".join(random.choices(parts, k=random.randrange(1, 9)))
        found = prefix_counts.tokens_at(counter.steps(pa.array([text]))[0]).tolist()
        assert found == [len(library.encode(text[:i], add_special_tokens=False).ids) for i in range(len(text) + 1)], text


def test_separator_characters_before_a_word_are_counted():
    path = tokenizer_file("word_bpe_49k.json")
    library, counter = Tokenizer.from_file(path), prefix_counts.PrefixCounter(path)
    for text in ("\x1cthe", "\n\x1dthe", "\x1e", " \x1f the", "\x85the", "\u3000the"):
        found = prefix_counts.tokens_at(counter.steps(pa.array([text]))[0]).tolist()
        assert found == [len(library.encode(text[:i], add_special_tokens=False).ids) for i in range(len(text) + 1)], text


def test_a_word_of_a_hundred_thousand_letters_is_counted():
    path = tokenizer_file("word_bpe_49k.json")
    random.seed(3)
    word = "".join(random.choices("abcdefghij", k=100_000))
    counter = prefix_counts.PrefixCounter(path)
    steps = counter.steps(pa.array([word]))[0]
    assert prefix_counts.tokens_at(steps)[-1] == len(Tokenizer.from_file(path).encode(word, add_special_tokens=False).ids)
    assert max(map(len, counter.known)) <= prefix_counts.REMEMBERED_LETTERS


def test_longest_prefix_in_a_budget():
    counts = np.array([0, 1, 2, 1, 2, 3, 2, 3])
    assert [prefix_counts.fitting(counts, b) for b in (0, 1, 2, 3)] == [0, 3, 6, 7]


def test_documents_keep_their_rows(odd_documents, no_documents):
    n = len(TEXTS) + 2
    ranks, words = tokenizer_file("byte_bpe_multi_50k.tiktoken"), tokenizer_file("word_bpe_49k.json")
    assert byte_bpe.encode_documents(odd_documents, ranks).count() == n
    assert prefix_counts.count_prefixes(odd_documents, words, 10).where("fitting_chars > 0").count() > 0
    assert byte_bpe.encode_documents(no_documents, ranks).count() == prefix_counts.count_prefixes(no_documents, words, 10).count() == 0


def test_packing_places_every_token_once(odd_documents, no_documents):
    path = tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    placed, pieces = packing.pack(odd_documents, path, window=256)
    rows = placed.collect()
    windows, documents = defaultdict(list), defaultdict(list)
    for r in rows:
        windows[r.sequence_id].append((r.offset, r.length))
        documents[r.doc_id].append((r.start, r.length, r.ids_crc32, r.doc_tokens))
    for pieces_in in windows.values():
        at = 0
        for offset, length in sorted(pieces_in):
            assert offset == at
            at += length
        assert at <= 256
    for doc_id, text in TEXTS.items():
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        expected = [(i, len(ids[i : i + 256]), zlib.crc32(ids[i : i + 256].tobytes()), len(ids)) for i in range(0, len(ids), 256)]
        assert sorted(documents[doc_id]) == sorted(expected * (2 if doc_id == 1 else 1))  # row 1 is there twice
    whole = {r.sequence_id: len(r.token_ids) // 4 for r in packing.sequences(placed, pieces).collect()}
    assert whole == {s: sum(n for _, n in p) for s, p in windows.items()}
    assert packing.pack(no_documents, path)[0].count() == 0


def test_plan_uses_every_length_and_wastes_little():
    random.seed(1)
    counts = {n: random.randrange(50, 200) for n in range(1, 1025)}
    plan = packing.plan_windows(counts, 1024)
    used = defaultdict(int)
    for together, n in plan:
        assert sum(together) <= 1024 and n > 0
        for k in together:
            used[k] += n
    assert used == counts
    assert sum(k * n for k, n in counts.items()) > 0.99 * 1024 * sum(n for _, n in plan)


def test_many_new_words_are_encoded_in_few_calls():
    # Made-up words; the last texts hold a special token's string, odd white space and control characters.
    texts = [" ".join(f"w{i * 7919 % 10_007}x{j}" for j in range(100)) for i in range(50)]
    texts += ["a<|endoftext|> b <|endoftext|>\n c", "x \u2003 y\x1c z\x85 w", " \n", "日本 語\u3000 x é\t's"]
    encoder = packing.Encoder(tokenizer_file("byte_bpe_50k.json"))
    library, given = encoder.tokenizer, []

    class Counting:
        def encode_batch_fast(self, batch, **options):
            given.extend(batch)
            return library.encode_batch_fast(batch, **options)

    encoder.tokenizer = Counting()
    expected = [np.array([*library.encode(t, add_special_tokens=False).ids, 0], "<u4").tobytes() for t in texts]
    assert encoder.encode(pa.array(texts)) == expected
    assert len(given) < 200
