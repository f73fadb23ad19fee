"""Judge page addresses: explicit rules first, then the words in host and path.

Host names run words together.  A unigram model splits every run of letters
into its most likely words (Viterbi), with word frequencies from page titles.
Addresses with a word of a short list of unwanted ones then teach a multinomial
naive Bayes model which other words keep their company, and it scores every
address that no rule decides.

Runs of letters and addresses repeat a lot, so each distinct one is handled
once; dictionary, segments and counts are all joined, never gathered.
"""

from __future__ import annotations

from math import log

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# (host, start of the path, verdict); a rule holds for the host and all its subdomains.
RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)

UNWANTED = ("adult", "bets", "betting", "casino", "escort", "gambling", "jackpot", "malware", "phishing", "pills",
            "poker", "porn", "slots", "spam", "warez", "xxx")

LONGEST_WORD = 20


def host_of(url: Column) -> Column:
    """What stands between the first '://' and the next '/', '?' or '#', A-Z lower-cased; '' if there is none."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to '?' or '#'; '' without '://'."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules=RULES) -> Column:
    """The longest fitting rule as struct(rule, verdict), or NULL."""
    fits = [F.when(((host == h) | host.endswith("." + h)) & path.startswith(p),
                   F.struct(F.lit(h + p).alias("rule"), F.lit(verdict).alias("verdict")))
            for h, p, verdict in sorted(rules, key=lambda r: -len(r[0] + r[1]))]
    return F.coalesce(*fits)


def best_split(run: str, words: dict[tuple[int, int], float], unknown: float) -> list[str]:
    """The most likely words of a run of letters.

    ``words`` has the log-probability of each known (start, end); any other
    piece costs ``unknown``, and more for every letter.
    """
    best = [(0.0, 0)]
    for end in range(1, len(run) + 1):
        best.append(max(
            (best[start][0] + words.get((start, end), unknown - log(10) * (end - start)), start)
            for start in range(max(0, end - LONGEST_WORD), end)))
    out, end = [], len(run)
    while end:
        start = best[end][1]
        out.append(run[start:end])
        end = start
    return out[::-1]


def segment(runs: DataFrame, dictionary: DataFrame) -> DataFrame:
    """(run, words) for every row of ``runs(run)``, by the word counts in ``dictionary(word, n)``."""
    total = dictionary.agg(F.sum("n")).first()[0] or 1
    starts = F.sequence(F.lit(1), F.length("run"))
    lengths = F.sequence(F.lit(1), F.least(F.lit(LONGEST_WORD), F.length("run") - F.col("start") + 1))
    pieces = runs.select("run", F.explode(starts).alias("start")).select("run", "start", F.explode(lengths).alias("size"))
    known = pieces.withColumn("word", F.substring("run", F.col("start"), F.col("size"))).join(dictionary, "word")
    found = known.groupBy("run").agg(F.collect_list(F.struct(
        (F.col("start") - 1).alias("a"), (F.col("start") - 1 + F.col("size")).alias("b"),
        F.log(F.col("n") / total).alias("p"))).alias("known"))

    @F.arrow_udf("array<string>")
    def split(run: pa.Array, known: pa.Array) -> pa.Array:
        return pa.array([best_split(r, {(k["a"], k["b"]): k["p"] for k in ks or ()}, -log(total))
                         for r, ks in zip(run.to_pylist(), known.to_pylist())], pa.list_(pa.string()))

    return runs.join(found, "run", "left").select("run", split("run", "known").alias("words"))


def judge_urls(pages: DataFrame, rules=RULES, unwanted=UNWANTED) -> DataFrame:
    """Verdict on the url of every page.

    One row per row of ``pages``, of which only page_id, url and html are read:
    host, path, ``rule`` (or NULL), ``verdict`` and, from the words, ``block_score``
    (0 to 1).  A url that is NULL or has no '://' has an empty host and path; it
    is allowed, and so is any address without words.
    """
    urls = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    letters = F.regexp_extract_all(F.lower(F.concat_ws(" ", "host", "path")), F.lit(r"(\p{L}+)"))
    sites = urls.select("host", "path").distinct().select("host", "path", F.explode(letters).alias("run"))

    titles = F.lower(F.regexp_extract("html", r"(?is)<title[^>]*>(.*?)</title>", 1))
    listed = pages.sparkSession.createDataFrame([(w, 1) for w in unwanted], "word string, n long")
    dictionary = pages.select(F.explode(F.regexp_extract_all(titles, F.lit(r"(\p{L}+)"))).alias("word")).where(
        F.length("word") <= LONGEST_WORD).groupBy("word").agg(F.count("*").alias("n")).union(listed).groupBy(
        "word").agg(F.sum("n").alias("n"))

    words = sites.join(segment(sites.select("run").distinct(), dictionary), "run").select(
        "host", "path", F.explode("words").alias("word"))
    bad = words.groupBy("host", "path").agg(
        F.max(F.col("word").isin(*unwanted)).alias("bad"), F.collect_list("word").alias("words"))
    counts = bad.select("bad", F.explode("words").alias("word")).groupBy("word").agg(
        F.count_if("bad").alias("bad"), F.count_if(~F.col("bad")).alias("good"))
    sums = counts.agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"), F.count("*").alias("words")).first()
    shares = bad.agg(F.count_if("bad").alias("bad"), F.count_if(~F.col("bad")).alias("good")).first()

    def smoothed(kind: str) -> Column:
        return F.log((F.col(kind) + 1) / ((sums[kind] or 0) + sums["words"] + 1))

    prior = log((shares["bad"] + 1) / (shares["good"] + 1))
    odds = counts.select("word", (smoothed("bad") - smoothed("good")).alias("odds"))
    scores = words.join(odds, "word").groupBy("host", "path").agg(
        (1 / (1 + F.exp(-(F.sum("odds") + prior)))).alias("block_score"))
    return urls.join(scores, ["host", "path"], "left").withColumn("fit", matching_rule(F.col("host"), F.col("path"), rules)).select(
        "page_id", "host", "path", F.col("fit.rule").alias("rule"),
        F.coalesce("fit.verdict", F.when(F.col("block_score") > 0.5, "block").otherwise("allow")).alias("verdict"),
        F.coalesce("block_score", F.lit(0.0)).alias("block_score"))
