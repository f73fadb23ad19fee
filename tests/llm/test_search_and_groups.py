"""Near-duplicates, top-k search, URL verdicts, co-training and the pipeline."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from refinery.llm import co_training, near_duplicates, reports, top_k, url_filter
from tests.conftest import data_root
from tests.llm.conftest import TEXTS


def brute_force_groups(texts: dict[int, str]) -> dict[int, int]:
    sets = {}
    for i, text in texts.items():
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in texts}
    for a in sorted(texts):
        for b in texts:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return group


@pytest.mark.parametrize("crowded", [3, 1000])
def test_groups_equal_brute_force(spark, crowded):
    random.seed(crowded)
    words = [f"w{i}" for i in range(5000)]
    passage = random.sample(words, 60)  # many documents share it
    texts: dict[int, str] = {}
    for i in range(60):
        texts[i] = " ".join(passage + random.sample(words, random.randrange(5, 40)))
    for i in range(60, 160):  # copies of copies, a few words changed each time
        changed = texts[random.randrange(i - 20, i)].split()
        for _ in range(random.randrange(3)):
            changed[random.randrange(len(changed))] = random.choice(words)
        texts[i] = " ".join(changed)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(4)
    settings = near_duplicates.NearDuplicateSettings(crowded=crowded)
    got = {r.doc_id: (r.component_id, r.kept) for r in near_duplicates.near_duplicates(docs, settings).collect()}
    assert got == {i: (g, g == i) for i, g in brute_force_groups(texts).items()}


def test_near_duplicates_of_odd_documents(odd_documents, no_documents):
    rows = near_duplicates.near_duplicates(odd_documents).collect()
    assert len(rows) == len(TEXTS) + 2
    expected = brute_force_groups(TEXTS) | {None: None}
    assert {r.doc_id: r.component_id for r in rows} == expected
    kept = near_duplicates.keep_one_each(odd_documents)
    assert kept.columns == odd_documents.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == sorted(str(i) for i, g in expected.items() if g == i)
    assert near_duplicates.near_duplicates(no_documents).count() == 0


def test_top_k_equals_brute_force(spark):
    random.seed(4)
    vectors = {i: [random.randrange(-3, 4) for _ in range(12)] for i in range(300)}
    items = spark.createDataFrame(list(vectors.items()) + [(0, vectors[0])], "id long, vector array<long>")
    got = top_k.top_k(items, items.where("id % 7 = 0"), k=4, shard_items=90, block_queries=20).collect()
    expected = []
    for q in range(0, 300, 7):
        scores = sorted((-int(np.dot(vectors[q], v)), i) for i, v in vectors.items() if i != q)[:4]
        expected += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scores)]
    assert sorted(map(tuple, got)) == sorted(expected)
    few = items.where("id < 3")
    assert top_k.top_k(few, few, k=5).count() == 6
    assert top_k.top_k(items.where("false"), few).count() == 0


def test_vectors_with_holes_are_left_out(spark):
    rows = [([0.5, -0.001],), ([1.0, None],), ([float("nan"), 1.0],), ([float("-inf"), 1.0],), (None,)]
    got = spark.createDataFrame(rows, "v array<float>").select(top_k.whole_vectors(F.col("v"), 256)).collect()
    assert [r[0] for r in got] == [[128, -1], None, None, None, None]


def test_url_rules_and_words(spark):
    urls = ["http://A.Example.NET/en/1?x=/", "https://x.net/en/", "http://example.com/de/2", "ftp://b.org/fr/3#a", "http://notexample.net",
            None, "no address", "http://freecasino.example.com/a", "http://quietriver.example.com/a"]
    html = "<html><title>Free river trips: a quiet casino on the river</title></html>"
    pages = spark.createDataFrame([(i, u, html) for i, u in enumerate(urls)], "page_id long, url string, html string")
    got = {r.page_id: r for r in url_filter.judge_urls(pages).collect()}
    assert [got[i].rule for i in range(len(urls))] == ["example.net/en/", "net/", "example.com/de/", "org/fr/"] + [None] * 5
    assert [got[i].verdict for i in range(5)] == ["allow", "block", "block", "allow", "allow"]
    assert (got[0].host, got[0].path, got[5].host, got[6].path) == ("a.example.net", "/en/1", "", "")
    assert got[7].block_score > got[8].block_score
    assert url_filter.judge_urls(pages.where("false")).count() == 0


def test_run_together_words_are_split(spark):
    words = spark.createDataFrame([("free", 10), ("bets", 5), ("river", 4), ("the", 100)], "word string, n long")
    runs = spark.createDataFrame([("freebets",), ("theriver",), ("zq",)], "run string")
    assert dict(url_filter.segment(runs, words).collect()) == {"freebets": ["free", "bets"], "theriver": ["the", "river"], "zq": ["zq"]}


def test_co_training_on_documents_it_has_not_seen(spark, odd_documents, no_documents):
    docs = spark.read.parquet(f"{data_root()}/sf0.1/documents.parquet").where("doc_id < 4000")
    labels = spark.read.parquet(f"{data_root()}/sf0.1/labels.parquet")
    unseen = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    model = co_training.train(docs.where(~unseen), labels)
    got = co_training.score_documents(docs.where(unseen), model).join(labels, "doc_id").groupBy("quality").agg(
        F.avg(F.col("kept").cast("int")).alias("kept"))
    kept = {r.quality: r.kept for r in got.collect()}
    assert kept[1] > 0.97 and kept[0] < 0.35
    assert co_training.score_documents(odd_documents, model).count() == len(TEXTS) + 2
    nothing = co_training.train(no_documents, labels)
    assert co_training.score_documents(odd_documents, nothing).where("kept").count() == len(TEXTS) + 2


def test_pipeline_stages_pass_documents_on(spark, odd_documents):
    docs = odd_documents
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "")
        assert docs.columns == odd_documents.columns, name
    kept = sorted(str(r.doc_id) for r in docs.collect())
    assert kept == ["1", "10", "None"]


def test_pipeline_packs_what_it_kept(spark):
    placed = corpus_pipeline.run(spark, f"{data_root()}/sf0.001")
    assert 0 < placed.select("doc_id").distinct().count() < reports.read(spark, f"{data_root()}/sf0.001", "documents").count()
