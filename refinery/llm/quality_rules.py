"""Line-first quality cleaning.

Rules judge single lines: navigation menus, lines that are mostly symbols,
shouted lines and boilerplate notices.  Failing lines are removed, and a
document that loses too much of its text that way is rejected.  Whole-document
measures (word count, repeated lines, repeated word windows) back this up.

Everything is built from Spark's own functions, so it runs inside the scan
stage, without a shuffle: a document's result depends on its text alone.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refinery.llm.expressions import let, words_of

SYMBOLS = "#*$%&|<>"

# Phrases of the notices that sites repeat on every page; matched anywhere in a line, in any case.
BOILERPLATE = (
    "accept all cookies",
    "we use cookies",
    "cookie policy",
    "privacy policy",
    "terms of use",
    "terms of service",
    "enable javascript",
    "skip to content",
    "back to top",
    "click here to",
    "subscribe to our newsletter",
    "sign up for our newsletter",
    "share this article",
    "page not found",
    "lorem ipsum",
)

# How the two usual filler texts go on after "lorem ipsum".
FILLER = (
    "dolor sit amet",
    "consectetur adipiscing elit",
    "sed do eiusmod tempor incididunt ut labore et dolore magna aliqua",
    "ut enim ad minim veniam",
    "quis nostrud exercitation ullamco laboris nisi ut aliquip ex ea commodo consequat",
    "duis aute irure dolor in reprehenderit in voluptate velit esse cillum dolore eu fugiat nulla pariatur",
    "excepteur sint occaecat cupidatat non proident",
    "sunt in culpa qui officia deserunt mollit anim id est laborum",
    "consectetuer adipiscing elit",
    "sed diam nonummy nibh euismod tincidunt ut laoreet dolore magna aliquam erat volutpat",
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds of the line and document rules."""

    min_words: int = 20  # shorter documents are rejected
    window: int = 8  # words in a repeated window
    max_repeated_pct: int = 30  # of the words, inside repeated windows
    max_symbol_share: float = 0.1  # of a line's characters
    min_menu_bars: int = 3  # '|' separators that make a line a menu ...
    menu_words_per_bar: int = 4  # ... if there are no more words than this for each
    max_notice_chars: int = 80  # word characters of a line that one boilerplate phrase makes a notice ...
    min_notice_share: float = 0.3  # ... and of a longer line, the share that such phrases must make up
    max_lost_share: float = 0.5  # of the text's word characters, removed with failing lines


def repeated_words(words: Column, window: int) -> Column:
    """Number of words inside ``window``-word windows that occur at least twice.

    Windows are compared by a 64-bit hash.  Sorting (hash, position) pairs puts
    equal windows side by side, so the work grows as n log n with the text.
    """
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    windows = let(hashes, lambda h: F.transform(
        F.sequence(F.lit(1), F.size(h) - (window - 1)), lambda i: F.xxhash64(F.slice(h, i, window))))

    def covered(w: Column) -> Column:
        pairs = F.sort_array(F.transform(w, lambda x, i: F.struct(x.alias("h"), i.alias("at"))))
        twins = let(pairs, lambda s: F.filter(
            s, lambda p, i: (p["h"] == F.get(s, i - 1)["h"]) | (p["h"] == F.get(s, i + 1)["h"])))
        places = F.sort_array(F.transform(twins, lambda p: p["at"]))
        start = F.struct(F.lit(-window).alias("last"), F.lit(0).alias("n"))
        return F.aggregate(places, start, lambda a, p: F.struct(
            p.alias("last"), (a["n"] + F.least(F.lit(window), p - a["last"])).alias("n")), lambda a: a["n"])

    return F.when(F.size(words) > window, let(windows, lambda w: F.when(
        F.size(F.array_distinct(w)) < F.size(w), covered(w)).otherwise(0))).otherwise(0)


def n_symbols(text: Column) -> Column:
    """Number of symbol characters (``SYMBOLS``) in a text."""
    return F.length(text) - F.length(F.regexp_replace(text, f"[{SYMBOLS}]+", ""))


def is_notice(line: Column, rules: QualityRules) -> Column:
    """Whether a line is a boilerplate notice, and not a longer text that mentions one.

    An article may be a single line, so a phrase in passing must not fail it.
    """
    def mostly_phrases(low: Column) -> Column:
        rest = _word_chars(F.regexp_replace(low, "|".join(BOILERPLATE + FILLER), ""))
        return let(_word_chars(low), lambda n: (n <= rules.max_notice_chars) | (n - rest >= rules.min_notice_share * n))

    return let(F.lower(line), lambda low: F.when(
        reduce(or_, [low.contains(x) for x in BOILERPLATE]), mostly_phrases(low)).otherwise(False))


def line_fails(line: Column, rules: QualityRules) -> Column:
    """Whether a line is a menu, mostly symbols, shouted, or a boilerplate notice."""
    bars = F.length(line) - F.length(F.replace(line, F.lit("|")))
    menu = (bars >= rules.min_menu_bars) & (F.size(words_of(line)) - bars <= rules.menu_words_per_bar * bars)
    noisy = n_symbols(line) > rules.max_symbol_share * F.length(line)
    shouted = (line == F.upper(line)) & (line != F.lower(line)) & line.contains("!")
    return noisy | shouted | is_notice(line, rules) | menu


def _word_chars(text: Column) -> Column:
    return F.length(F.regexp_replace(text, r"[\x20\x09-\x0D]+", ""))


def assess(text: Column, rules: QualityRules = QualityRules()) -> Column:
    """All measures of a text, the cleaned text and the verdict, as one struct.

    NULL text counts as a text without words: every count is 0 and it is rejected.
    """
    text = F.coalesce(text, F.lit(""))

    def measured(lines: Column, words: Column) -> Column:
        filled = F.filter(lines, lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
        clean = F.array_join(F.filter(lines, lambda x: ~line_fails(x, rules)), "\n")
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            _word_chars(text).cast("long").alias("word_chars"),
            n_symbols(text).cast("long").alias("n_symbols"),
            let(filled, lambda f: F.size(f) - F.size(F.array_distinct(f))).cast("long").alias("n_dup_lines"),
            repeated_words(words, rules.window).cast("long").alias("n_repeat_words"),
            clean.alias("clean_text"),
        )

    def judged(m: Column) -> Column:
        failed = (m["n_words"] < rules.min_words) | (
            100 * m["n_repeat_words"] > rules.max_repeated_pct * m["n_words"])
        left = _word_chars(m["clean_text"])
        return F.struct(
            *[m[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
            failed.alias("base_failed"),
            (~failed & (left >= (1 - rules.max_lost_share) * m["word_chars"])).alias("kept"),
            m["clean_text"].alias("clean_text"),
        )

    measures = let(F.split(text, "\n"), lambda lines: let(words_of(text), lambda words: measured(lines, words)))
    return let(measures, judged)


def quality_report(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """One row per row of ``docs``: doc_id, the measures, ``base_failed``, ``kept`` and ``clean_text``.

    Reads only doc_id and text, so other columns, whatever their names, do no
    harm.  Repeated rows are judged each on its own.
    """
    return docs.select("doc_id", assess(F.col("text"), rules).alias("quality")).select("doc_id", "quality.*")


def keep_clean(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """The documents that pass, with the columns of ``docs`` and the failing lines cut from the text.

    ``n_chars``, where present, is set to the new length.
    """
    # As a generated row, the verdict is there before the filter, which would otherwise work it out again.
    judged = docs.select(F.struct("*").alias("doc"), F.explode(F.array(assess(F.col("text"), rules))).alias("quality"))
    new = {"text": F.col("quality.clean_text"), "n_chars": F.length("quality.clean_text").cast(
        docs.schema["n_chars"].dataType) if "n_chars" in docs.columns else None}
    return judged.where("quality.kept").select(
        *[new[c].alias(c) if c in new else F.col("doc").getField(c).alias(c) for c in docs.columns])
