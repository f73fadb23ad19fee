"""Token alignment, the signature tree join and hard negatives against plain versions of each."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from refinery.llm import alignment, hard_negatives, near_duplicates, signature_trees
from refinery.llm.prefix_counts import byte_letters
from refinery.llm.reports import tokenizer_file
from tests.llm.conftest import PROSE, TEXTS

FIRST, SECOND = "byte_bpe_50k.json", "piece_bpe_32k.model"


def plain_alignment(text: str | None) -> tuple[list[tuple[list[int], list[int]]], list[tuple[int, int]]]:
    """Groups and links of one text, token by token."""
    a_file, b_file = Tokenizer.from_file(tokenizer_file(FIRST)), SentencePieceProcessor(model_file=tokenizer_file(SECOND))
    a_file.encode_special_tokens = True
    letters = {c: bytes([b]) for b, c in enumerate(byte_letters())}
    sides = []
    for ids, spell in ((a_file.encode(" " + (text or ""), add_special_tokens=False).ids,
                        lambda i: b"".join(letters[c] for c in a_file.id_to_token(i))),
                       (b_file.encode(text or ""),
                        lambda i: bytes([int(b_file.id_to_piece(i)[3:5], 16)]) if b_file.is_byte(i) else b_file.id_to_piece(i).replace("▁", " ").encode())):
        spelled = [spell(i) for i in ids]
        if not text or b"".join(spelled) != (" " + text).encode():
            return [], []
        ends = np.cumsum([len(x) for x in spelled]).tolist()
        sides.append(list(zip(ids, [0, *ends], ends)))
    links = [(a, b) for a, a_from, a_to in sides[0] for b, b_from, b_to in sides[1] if a_from < b_to and b_from < a_to]
    groups, at = [], 0
    for end in sorted({x[2] for x in sides[0]} & {x[2] for x in sides[1]}):
        groups.append(tuple([i for i, start, to in side if at <= start and to <= end] for side in sides))
        at = end
    return groups, links


def test_alignment_equals_plain_version(spark, odd_documents, no_documents):
    texts = TEXTS | {20: "a ▁b", 21: " <|endoftext|> </s>\r\n;\r x", 22: "tail ", 23: "\n\n  two\n", 24: " "}
    added = spark.createDataFrame([(i, texts[i]) for i in texts if i >= 20], "doc_id long, text string")
    docs = odd_documents.unionByName(added, allowMissingColumns=True)
    judged, pairs = alignment.count_links(alignment.align(docs, tokenizer_file(FIRST), tokenizer_file(SECOND)))
    rows = judged.collect()
    expected = {i: plain_alignment(t) for i, t in texts.items()} | {None: plain_alignment(TEXTS[3])}
    counts = Counter(link for r in rows for link in expected[r.doc_id][1])
    highest: dict[int, int] = {}
    for (_, b), n in counts.items():
        highest[b] = max(highest.get(b, 0), n)
    assert len(rows) == len(texts) + 2
    for r in rows:
        groups, links = expected[r.doc_id]
        assert r.groups == ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups), r.doc_id
        assert (r.n_a, r.n_b) == tuple(sum(len(g[side]) for g in groups) for side in (0, 1))
        assert (r.n_groups, r.n_links, r.count_sum) == (len(groups), len(links), sum(counts[x] for x in links))
        assert r.n_best == sum(counts[x] == highest[x[1]] for x in links)
    assert not expected[20][0] and expected[21][0] and expected[24][0]
    assert {(r.a, r.b): r.links for r in pairs.collect()} == counts
    assert alignment.count_links(alignment.align(no_documents, tokenizer_file(FIRST), tokenizer_file(SECOND)))[0].count() == 0


@pytest.mark.parametrize("work", [1, 3, 64, 10_000])
def test_merge_does_not_depend_on_its_pieces(work):
    random.seed(work)
    a, b = (np.array(sorted({*random.sample(range(1, 900), n), 900})) for n in (300, 200))
    i, j, closes = alignment.merge_path(a, b, work)
    expected = [(x, y) for x in range(len(a)) for y in range(len(b))
                if max(a[x - 1] if x else 0, b[y - 1] if y else 0) < min(a[x], b[y])]
    assert list(zip(i.tolist(), j.tolist())) == expected
    assert closes.tolist() == [a[x] == b[y] for x, y in expected]


def test_a_very_long_text_is_aligned(spark):
    text = " ".join(f"{PROSE} {i}" for i in range(15_000)) + "x" * 50_000  # about 2.8 MB
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    row = alignment.align(docs, tokenizer_file(FIRST), tokenizer_file(SECOND)).first()
    assert row.n_links == row.n_a + row.n_b - row.n_groups > 500_000


def plain_groups(texts: dict[int, str | None], words: int, percent: int) -> dict[int, int]:
    sets = {}
    for i, text in texts.items():
        found = (text or "").encode().lower().split()
        sets[i] = {tuple(found[k : k + words]) for k in range(max(1, len(found) - words + 1))} if found else set()
    group = {i: i for i in texts}
    for a in sorted(texts):
        for b in texts:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return group


@pytest.mark.parametrize("crowded", [3, 1000])
def test_tree_join_equals_brute_force(spark, crowded):
    random.seed(crowded)
    words = [f"w{i}" for i in range(5000)]
    template = random.sample(words, 80)
    texts: dict[int, str] = {i: " ".join(template + random.sample(words, random.randrange(4, 30))) for i in range(80)}
    for i in range(80, 240):  # copies of copies, a few words changed each time
        changed = texts[random.randrange(i - 20, i)].split()
        for _ in range(random.randrange(3)):
            changed[random.randrange(len(changed))] = random.choice(words)
        texts[i] = " ".join(changed)
    for i in range(240, 330):  # short texts, where one word decides
        texts[i] = " ".join(template[: random.randrange(1, 14)])
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(4)
    got = {r.doc_id: r.component_id for r in signature_trees.similar_documents(docs, crowded=crowded).collect()}
    assert got == plain_groups(texts, 4, 85)


def test_tree_join_of_odd_documents(odd_documents, no_documents):
    rows = signature_trees.similar_documents(odd_documents).collect()
    assert len(rows) == len(TEXTS) + 2
    assert {r.doc_id: r.component_id for r in rows} == plain_groups(TEXTS, 4, 85) | {None: None}
    assert signature_trees.similar_documents(no_documents).count() == 0


def test_trees_find_every_close_pair():
    random.seed(8)
    sets = [np.unique(np.array([random.getrandbits(64) for _ in range(60)], np.uint64)) for _ in range(12)]
    for _ in range(60):
        changed = random.choice(sets).copy()
        changed[: random.randrange(8)] += np.uint64(random.getrandbits(20))
        sets.append(np.unique(changed))
    tree = np.repeat([0, 1, 2], [1, 30, len(sets) - 31])
    bits = signature_trees.folded([signature_trees.bitmap(s, random.choice([64, 128])) for s in sets], 64)
    x, y = signature_trees.close_pairs(tree, bits, np.array([len(s) for s in sets]), np.full(len(sets), -1), 85)
    found = set(zip(x.tolist(), y.tolist()))
    for a in range(len(sets)):
        for b in range(a + 1, len(sets)):
            shared = len(np.intersect1d(sets[a], sets[b]))
            if tree[a] == tree[b] and 100 * shared >= 85 * (len(sets[a]) + len(sets[b]) - shared):
                assert (a, b) in found
    assert all(tree[a] == tree[b] for a, b in found) and len(found) < len(sets) ** 2 / 8


def test_pages_of_one_template_do_not_meet(spark):
    """Two thirds in common: too little for a link, so pages never meet under a key."""
    template = " ".join(f"t{i}" for i in range(100))
    pages = spark.range(400).select(F.col("id").alias("doc_id"), F.concat(F.lit(template), F.lit(" "), F.array_join(
        F.transform(F.sequence(F.lit(0), F.lit(27)), lambda i: F.concat(F.lit("p"), F.col("id"), F.lit("x"), i)), " ")).alias("text"))
    nodes = pages.select(F.col("doc_id").alias("node"), F.col("doc_id").alias("component"))
    keys = near_duplicates.rare_keys(nodes, pages, near_duplicates.NearDuplicateSettings())
    together = keys.groupBy("key").agg(*[F.count_if(F.col("side") == i).alias(f"n{i}") for i in (0, 1, 2)])
    assert keys.count() > 0 and together.where("n0 * n1 > 0 or n2 > 1").count() == 0


def test_hard_negatives_equal_brute_force(spark):
    random.seed(5)
    rows = [(i, random.randrange(3), [random.randrange(-20, 60) for _ in range(11)]) for i in range(400)]
    rows += [(400, 0, None), (401, None, [1] * 11), (None, 1, [1] * 11), rows[7]]
    table = spark.createDataFrame(rows, "id long, label long, vector array<long>")
    got = hard_negatives.hard_negatives(table, table.where("id % 20 = 0"), positives=3, negatives=4, shard_rows=90, block_anchors=7)
    ids, labels, vectors = (np.array(x) for x in zip(*rows[:400]))
    expected = []
    for a in range(0, 400, 20):
        score = vectors @ vectors[a]
        order = sorted(range(400), key=lambda i: (-score[i], i))
        for p in [i for i in order if labels[i] == labels[a] and i != a][:3]:
            inside = [i for i in order if labels[i] != labels[a] and 30 * score[p] <= 100 * score[i] <= 90 * score[p]]
            expected += [(a, p, rank + 1, n, int(score[p]), int(score[n])) for rank, n in enumerate(inside[:4])]
    assert sorted(map(tuple, got.collect())) == sorted(expected)
    assert hard_negatives.hard_negatives(table.where("false"), table).count() == 0
    mixed = spark.createDataFrame([(1, 1, [2]), (2, 1, [3, 4]), (3, 2, [1])], "id long, label long, vector array<long>")
    assert [tuple(r) for r in hard_negatives.hard_negatives(mixed, mixed.where("id = 1")).collect()] == [(1, 2, 1, 3, 6, 2)]
