"""Small documents that the tests build, odd ones included."""

from __future__ import annotations

import pytest

PROSE = ("The river rose after a week of rain and the old bridge was closed to carts. "
         "Farmers on the far bank sent word that they could wait until the water fell again.")
SCHEMA = ("doc_id long, text string, lang string, source string, n_chars int, "
          # names that the operators use themselves
          "kept boolean, n_words int, language string, digest string, node int, label int, part int, words string")

TEXTS = {
    1: PROSE,
    2: PROSE,  # an exact copy
    3: PROSE.replace("again.", "away."),  # a near copy
    4: "",
    5: None,
    6: " \n\t ",
    7: "Hi.",
    8: "12 34 !!",
    9: "don't we're ΣΑΣ naïve İstanbul 日本語   　x 😀👍 \x1c\x00 é",
    10: "\n".join(f"Here line {i} goes on for the length of page {i} and then it stops." for i in range(400)),
    11: "home | news | about | contact | help | login\n" * 12,
}


@pytest.fixture(scope="session")
def odd_documents(spark):
    rows = [(i, t, "en" if t and i < 8 else None, None if i == 7 else "web", len(t or ""),
             True, 1, "x", "y", 2, 3, 4, "z") for i, t in TEXTS.items()]
    repeated, nameless = rows[0], (None, *rows[2][1:])
    return spark.createDataFrame([*rows, repeated, nameless], SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    return odd_documents.where("false")
