"""Quality rules, license scan and language identification."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from refinery.llm import languages, licenses, quality_rules
from refinery.llm.expressions import about
from tests.conftest import data_root
from tests.llm.conftest import PROSE, TEXTS


def brute_force_quality(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    seen = Counter(windows)
    repeated = {j for i, w in enumerate(windows) if seen[w] > 1 for j in range(i, i + 8)}
    lines = [x for x in text.split("\n") if x.strip(" \t\n\v\f\r")]
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(repeated), failed)


def test_quality_measures_equal_brute_force(spark, odd_documents):
    random.seed(5)
    made = [(100 + i, " ".join(random.choice(["a", "b", "c\n", "#d", " ", "e  "]) for _ in range(random.randrange(60))))
            for i in range(80)]
    docs = odd_documents.select("doc_id", "text").union(spark.createDataFrame(made, "doc_id long, text string"))
    texts = docs.collect()
    got = quality_rules.quality_report(docs).collect()
    assert len(got) == len(texts)
    expected = Counter((r.doc_id, *brute_force_quality(r.text)) for r in texts)
    assert Counter(tuple(r)[:7] for r in got) == expected


def test_failing_lines_go_and_lost_documents_with_them(spark):
    menu = "home | news | about | contact | help"
    rows = [(1, PROSE), (2, f"{menu}\n{PROSE}\nWe use cookies to improve this site."), (3, f"{PROSE[:40]}\n" + f"{menu}\n" * 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n_chars", F.length("text"))
    kept = {r.doc_id: r for r in quality_rules.keep_clean(docs).collect()}
    assert set(kept) == {1, 2}
    assert kept[1].text == kept[2].text == PROSE and kept[2].n_chars == len(PROSE)


def test_long_lines_may_mention_a_notice(spark):
    article = ("The ferry company runs two boats a day and sells its tickets on the quay. Last month it changed its "
               "privacy policy, and a few passengers asked the harbour master what had become of their names.")
    footer = "Privacy Policy - Terms of Use - Cookie Policy - Back to top - Skip to content - Share this article - Contact"
    filler = "Lorem ipsum dolor sit amet, consectetur adipiscing elit, sed do eiusmod tempor incididunt ut labore et dolore magna aliqua."
    rows = [(1, article), (2, f"{PROSE}\n{article}\n{footer}\n{filler}\nRead our privacy policy."), (3, footer), (4, filler * 3)]
    kept = quality_rules.keep_clean(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in kept} == {1: article, 2: f"{PROSE}\n{article}"}


def test_quality_filter_keeps_the_columns(odd_documents, no_documents):
    kept = quality_rules.keep_clean(odd_documents)
    assert kept.columns == odd_documents.columns
    assert {r.doc_id for r in kept.collect()} == {1, 2, 3, 10, None}
    assert quality_rules.keep_clean(no_documents).count() == 0


def test_license_phrases_and_notices(spark, odd_documents, no_documents):
    texts = {
        1: "Released under the MIT\n License. The (mit) license!", 2: "work by a smith licensed",
        3: "Permission is hereby granted,\nfree of charge, to any person obtaining\na copy of this software",
        4: "GNU General Public License / Apache-License and CC-BY-NC", 5: "mitt license mit licenses", 6: "Kmit license",
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: r for r in licenses.scan_licenses(docs).collect()}
    assert (got[1].n_words, got[1].n_base, got[1].first_word, got[1].last_word, got[1].base_labels) == (8, 2, 3, 6, "mit")
    assert (got[2].labels, got[2].score, got[2].first_word) == ("", 0.0, None)
    assert (got[3].base_labels, got[3].labels) == ("", "mit")
    assert got[4].base_labels == "apache,cc-by,gpl"
    assert got[5].n_base == got[6].n_base == 0
    assert licenses.scan_licenses(odd_documents).count() == len(TEXTS) + 2
    assert licenses.scan_licenses(no_documents).count() == 0


def test_notices_equal_a_comparison_of_all_blocks(spark):
    random.seed(2)
    words = sorted({w for _, t in licenses.NOTICES for w in t.split()})
    rows = [(i, " ".join(random.choices(random.choice(licenses.NOTICES)[1].split(), k=14) + random.sample(words, 6)))
            for i in range(150)]
    got = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string"), threshold=0.6).collect()
    size = 2 * max(len(t.split()) for _, t in licenses.NOTICES)
    for r in got:
        text = rows[r.doc_id][1].split()
        expected = set()
        for at in range(0, len(text), size // 2):
            block = set(text[at : at + size])
            for label, notice in licenses.NOTICES:
                n = set(notice.split())
                if len(block & n) >= 0.6 * len(n) - 1e-9:
                    expected.add((label, round(len(block & n) / len(n), 9), at))
        assert {(m.label, round(m.containment, 9), m.at) for m in r.notices} == expected


def test_held_out_accuracy_of_languages(spark):
    docs = spark.read.parquet(f"{data_root()}/sf0.01/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    found = languages.identify(docs.where(held_out), languages.train(docs.where(~held_out)))
    right = found.join(docs.select("doc_id", "lang"), "doc_id").agg(F.avg((F.col("lang") == F.col("language")).cast("int"))).first()[0]
    assert right > 0.97


def test_mixed_text_falls_into_spans(spark):
    english = "the people of this town were there when the river was high and they went with him to the house"
    german = "der Mann und die Frau gingen nicht durch das Haus sondern warteten auf den Zug nach Hause mit ihm"
    docs = spark.createDataFrame([(1, english, "en"), (2, german, "de")] * 5, "doc_id long, text string, lang string")
    model = languages.train(docs)
    n = len(english.split())
    mixed = spark.createDataFrame([(1, f"{english} {german}"), (2, "42 !?"), (3, None), (4, "")], "doc_id long, text string")
    got = {r.doc_id: r for r in languages.identify(mixed, model).collect()}
    assert [(s.language, s.first_word) for s in got[1].spans] == [("en", 0), ("de", n)]
    assert all((got[i].language, got[i].share, got[i].spans) == ("und", 0.0, []) for i in (2, 3, 4))


def test_language_scoring_takes_little_more_memory_than_its_text():
    texts = pa.array([PROSE * 50] * 250)
    grams, scripts = languages.BUCKETS - len(languages._NAMES), len(languages._NAMES)
    model = languages.Model(["de", "en"], np.zeros((grams, 2), np.float32), np.ones((scripts, 2), bool))
    tracemalloc.start()
    try:
        languages.describe(texts, pa.array([True] * len(texts)), model, 12.0)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 20 * texts.nbytes


def test_language_filter_on_odd_documents(odd_documents, no_documents):
    model = languages.train(odd_documents)
    kept = languages.keep_identified(odd_documents, model)
    assert kept.columns == odd_documents.columns and {4, 5, 6, 8}.isdisjoint(r.doc_id for r in kept.collect())
    nothing = languages.train(no_documents)
    assert {r.language for r in languages.identify(odd_documents, nothing).collect()} == {"und"}


def test_unlabelled_documents_pass_the_language_filter(odd_documents, no_documents):
    unlabelled = odd_documents.withColumn("lang", F.lit(None).cast("string"))
    kept = languages.keep_identified(unlabelled, languages.train(unlabelled))
    assert kept.columns == unlabelled.columns
    assert Counter(map(str, kept.collect())) == Counter(map(str, unlabelled.collect()))
    assert languages.keep_identified(no_documents, languages.train(no_documents)).count() == 0


def test_the_sampling_share_holds_for_any_number_of_rows(spark):
    hashes = spark.range(1_000_000).select(F.xxhash64("id").alias("h"))
    for wanted, total in ((6_000, 100_000_000_000), (500_000_000, 1_000_000_000), (10, 10), (10, 0)):
        share = hashes.where(about(F.col("h"), wanted, total)).count() / 1_000_000
        assert abs(share - min(1, wanted / max(1, total))) < 0.01
    # The bound itself, which a million rows cannot show: 6,000 of 100 billion hashes lie below it.
    low = hashes.select((F.lit(-(1 << 63) + (6_000 << 64) // 100_000_000_000 - 1)).alias("h")).limit(1)
    assert low.where(about(F.col("h"), 6_000, 100_000_000_000)).count() == 1
    assert low.select((F.col("h") + 1).alias("h")).where(about(F.col("h"), 6_000, 100_000_000_000)).count() == 0
