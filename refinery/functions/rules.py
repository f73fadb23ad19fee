"""Keyword rules for entry categories and release tiers.

Category rules are data: rows of (rule_id, priority, label, keyword).  A rule
set is compiled into one ordered ``CASE`` expression, so classification stays
inside whole-stage code generation with no join and no Python.  Rules are
tested by priority, then rule_id; the first keyword contained in the
lower-cased title decides, as a plain substring (no word boundaries, '_' is
literal).
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_LABEL = "Other"

# Release stages tested on the lower-cased title, in order: a title is tier 0
# when it contains 'generally available' and none of the exclusions, else 1
# for 'public preview', else 2 for 'beta', else 3.
TIER_GA_PHRASE = "generally available"
TIER_GA_EXCLUSIONS = ("ga",)
TIER_PREVIEW_PHRASE = "public preview"
TIER_BETA_PHRASE = "beta"

# Number of rules from which keywords are looked up in an index.
INDEXED_RULES = 200


@dataclass(frozen=True)
class Rule:
    rule_id: int
    priority: int
    label: str
    keyword: str


def load_rules(rules: DataFrame) -> list[Rule]:
    """Read a whole rule table, which is configuration, in the order its rules are tested."""
    rows = rules.select("rule_id", "priority", "label", "keyword").collect()
    out = [Rule(int(r.rule_id), int(r.priority), r.label, r.keyword) for r in rows]
    return sorted(out, key=lambda r: (r.priority, r.rule_id))


def _lower(c: Column | str) -> Column:
    return F.lower(F.col(c) if isinstance(c, str) else c)


def _hit_by_case(title: Column, rules: list[Rule]) -> Column:
    expr = None
    for i, r in enumerate(rules):
        cond = F.contains(title, F.lit(r.keyword))
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr


def _hit_by_index(title: Column, rules: list[Rule]) -> Column:
    """Looks up the title's substrings of each keyword length in the set of such keywords."""
    first: dict[str, int] = {}
    for i, r in enumerate(rules):
        first.setdefault(r.keyword, i)
    by_length: dict[int, list[str]] = {}
    for keyword in first:
        by_length.setdefault(len(keyword), []).append(keyword)
    keywords = F.split(F.lit("\n".join(first)), "\n")
    places = F.split(F.lit(" ".join(map(str, first.values()))), " ")

    def found(size: int) -> Column:
        starts = F.when(F.length(title) >= size, F.sequence(F.lit(1), F.length(title) - size + 1)).otherwise(F.array().cast("array<int>"))
        parts = F.transform(starts, lambda i: F.substring(title, i, F.lit(size)))
        return F.filter(parts, lambda part: part.isin(by_length[size]))

    hits = F.array_distinct(F.concat(*[found(size) for size in sorted(by_length)]))
    return F.array_min(F.transform(hits, lambda k: F.element_at(places, F.array_position(keywords, k).cast("int")).cast("int")))


def matching_rule(title: Column | str, rules: list[Rule], lowered: bool = False) -> Column:
    """Struct (priority, label, keyword, rule_id) of the first matching rule, or NULL.

    A few rules become one ``CASE``; from ``INDEXED_RULES`` on, the title's substrings are
    looked up in a keyword index, so the work per title does not grow with the rules.
    Pass an already lower-cased column with ``lowered=True`` (computed in its own
    projection) so the text is lower-cased once rather than once per rule.
    """
    t = (F.col(title) if isinstance(title, str) else title) if lowered else _lower(title)
    rules = [r for r in rules if r.keyword is not None]
    kind = "struct<priority:int,label:string,keyword:string,rule_id:int>"
    if not rules:
        return F.lit(None).cast(kind)
    plain = all("\n" not in r.keyword for r in rules)
    hit = _hit_by_index(t, rules) if len(rules) >= INDEXED_RULES and plain else _hit_by_case(t, rules)
    table = F.from_json(F.lit(json.dumps([asdict(r) for r in rules])), f"array<{kind}>")
    return F.get(table, hit)


def category(title: Column | str, rules: list[Rule], default: str = DEFAULT_LABEL,
             lowered: bool = False) -> Column:
    """Label of the first rule whose keyword the lower-cased title contains, else ``default``."""
    return F.coalesce(matching_rule(title, rules, lowered)["label"], F.lit(default))


def release_tier(title: Column | str, lowered: bool = False) -> Column:
    """0 generally available, 1 public preview, 2 beta, 3 other, from the lower-cased title."""
    t = (F.col(title) if isinstance(title, str) else title) if lowered else _lower(title)
    ga = F.contains(t, F.lit(TIER_GA_PHRASE))
    for word in TIER_GA_EXCLUSIONS:
        ga = ga & ~F.contains(t, F.lit(word))
    return (F.when(ga, F.lit(0))
            .when(F.contains(t, F.lit(TIER_PREVIEW_PHRASE)), F.lit(1))
            .when(F.contains(t, F.lit(TIER_BETA_PHRASE)), F.lit(2))
            .otherwise(F.lit(3)))
