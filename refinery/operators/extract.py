"""Release entries from page HTML.

An entry is a heading with an ``id``, a bold date paragraph and a description
paragraph.  Matches do not overlap and run left to right; one regex scan per
page feeds ``posexplode`` directly, and the four groups are then read from
each (small) match text, so the page itself is scanned once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from refinery.functions.rules import Rule, category, matching_rule, release_tier
from refinery.functions.text import WS, clean_description, clean_title, strip_ws

ENTRY_PATTERN = (rf"(?s)<h2[^>]*id=([^>]+)>(.+?)</h2>{WS}*<p><strong>(.+?)</strong></p>"
                 rf"{WS}*<p>(.+?)</p>")

# The marks in an entry after its heading has begun: the heading's end with the
# date's beginning, the date's end with the description's beginning, and the end.
DATE_MARK = rf"</h2>{WS}*<p><strong>"
TEXT_MARK = rf"</strong></p>{WS}*<p>"

ENTRY_COLUMNS = ("page_id", "feed", "page_year", "page_month", "position", "anchor", "title",
                 "date", "description", "url", "category", "tier")


DESCRIPTION_CHARS = 250
WHOLE_TEXT = 2**31 - 1


def _bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def until_last_entry(html: Column) -> Column:
    """The page up to the end of its last complete entry; empty without one.

    A heading after it has no date to end at and would be searched to the end of
    the page, so many such headings would take quadratic time.  The last marks
    are found from the end, one before the other; the entry that begins with
    the last date mark is then completed.
    """
    def with_last_text(ended: Column) -> Column:
        # ``ended`` stops behind its last '</p>': five characters are room for a description.
        dated = F.regexp_extract(ended, rf"(?s)\A(.*{TEXT_MARK})(?=.{{5}})", 1)
        start = F.regexp_extract(dated, rf"(?s)\A.*{DATE_MARK}(?=.+?{TEXT_MARK})", 0)
        return _bound(start, lambda s: F.when(s == "", s).otherwise(F.concat(
            s, F.regexp_extract(F.substring(ended, F.length(s) + 1, F.length(ended)), rf"(?s)\A.+?{TEXT_MARK}.+?</p>", 0))))

    return _bound(F.regexp_extract(html, r"(?s)\A.*</p>", 0), with_last_text)


def entry_matches(html: Column | str, pattern: str = ENTRY_PATTERN) -> Column:
    """All non-overlapping entry matches of a page, left to right."""
    page = F.col(html) if isinstance(html, str) else html
    if pattern == ENTRY_PATTERN:
        page = until_last_entry(page)
    return F.regexp_extract_all(page, F.lit(pattern), 0)


def extract_entries(pages: DataFrame, rules: list[Rule], pattern: str = ENTRY_PATTERN,
                    keep: tuple[str, ...] = ("page_id", "feed", "page_year", "page_month", "url"),
                    description_chars: int = DESCRIPTION_CHARS) -> DataFrame:
    """One row per entry of every page row, with cleaned fields, category and tier.

    Rows of ``pages`` that are copies give copies of their entries; callers
    deduplicate on (page_id, position).
    """
    found = pages.select(*keep, F.posexplode(entry_matches("html", pattern)).alias("pos", "m"))

    def group(i: int) -> Column:
        return F.regexp_extract("m", pattern, i)

    parsed = found.select(
        *keep, (F.col("pos") + 1).cast("int").alias("position"),
        strip_ws(group(1)).alias("anchor"),
        clean_title(group(2)).alias("title"),
        strip_ws(group(3)).alias("date"),
        clean_description(group(4), description_chars).alias("description"))
    lowered = parsed.withColumn("_t", F.lower("title"))
    return lowered.withColumns({
        "url": F.concat(F.col("url"), F.lit("#"), F.col("anchor")),
        "category": category("_t", rules, lowered=True),
        "tier": release_tier("_t", lowered=True),
    }).drop("_t")


def unique_entries(entries: DataFrame) -> DataFrame:
    """One row per (page_id, position).

    Page rows that share a page_id are identical copies, so their entries are
    identical too and a whole-row ``distinct`` (a hash aggregation) removes them.
    """
    return entries.distinct()


def classify_titles(titles: DataFrame, rules: list[Rule]) -> DataFrame:
    """Per title: category, deciding priority and keyword (NULL when no rule matches)."""
    hit = matching_rule("_t", rules, lowered=True)
    return titles.withColumn("_t", F.lower("title")).select(
        "title",
        F.coalesce(hit["label"], F.lit("Other")).alias("category"),
        hit["priority"].alias("priority"),
        hit["keyword"].alias("keyword"))


def heading_count(html: Column | str) -> Column:
    """Occurrences of the text '<h2' (case-sensitive)."""
    h = F.col(html) if isinstance(html, str) else html
    return ((F.length(h) - F.length(F.replace(h, F.lit("<h2"), F.lit("")))) / F.lit(3)).cast("long")


def deprecation_entries(entries: DataFrame, terms: tuple[str, ...]) -> DataFrame:
    """Entries whose lower-cased title or description contains one of ``terms``.

    ``matched_term`` is the first term found (in the given order); ``rank``
    orders each feed's hits by page month, newest first, then position.
    """
    text = F.lower(F.concat_ws(" ", "title", "description"))
    kind = None
    for term in terms:
        cond = F.contains(F.col("_text"), F.lit(term))
        kind = F.when(cond, F.lit(term)) if kind is None else kind.when(cond, F.lit(term))
    hits = (entries.withColumn("_text", text).withColumn("matched_term", kind)
            .where(F.col("matched_term").isNotNull()).drop("_text"))
    w = Window.partitionBy("feed").orderBy(F.col("page_year").desc(), F.col("page_month").desc(),
                                           "position")
    return hits.select("feed", F.row_number().over(w).cast("int").alias("rank"), "page_year",
                       "page_month", "title", "date", "category", "tier", "matched_term", "url")
