"""Allow or block web addresses by rules and by the words in them.

Host names run words together.  A unigram model of the words on the pages splits
them again: of all splits the most probable is found by dynamic programming
(Viterbi).  A multinomial naive Bayes model scores the host's words and the words of
the path.  It is trained on all addresses; those whose host holds a word from a
short list of unwanted trades are its examples of what to block, so words that keep
such company count too.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sales_star.session import fresh_dir

#: Words that mark a host as unwanted: advertising, adult content, gambling, pills, spam.
UNWANTED = (
    "ad", "ads", "adult", "banner", "bet", "bets", "betting", "casino", "cheap", "escort", "gambling", "jackpot",
    "loan", "loans", "payday", "pharmacy", "pills", "poker", "porn", "sex", "slots", "spam", "tracker", "viagra", "xxx",
)
#: Words with at least this share of all occurrences are held in memory; the others are looked up by joins.
_COMMON = 1 << 18
#: Letters that a counted word has at least and at most.
_LETTERS = (2, 30)


@dataclass(frozen=True)
class Rule:
    """Verdict for a host with its subdomains and all paths that start with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path; both empty for a null or without ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)
    folded = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return folded, F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)


def matching_rule(rules: list[Rule], value: str) -> Column:
    """``value`` (name or verdict) of the longest rule that fits the columns host and path, else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.name)):
        fits = ((F.col("host") == rule.host) | F.col("host").endswith("." + rule.host)) & F.col("path").startswith(rule.path)
        found = F.when(fits, F.lit(getattr(rule, value))).otherwise(found)
    return found


class Splitter:
    """Most probable split of a run of letters into words.

    ``total`` and ``longest`` describe the whole word list where ``counts`` is a part
    of it; the words that a run may need besides are then passed with the run.
    """

    def __init__(self, counts: dict[str, int], total: int | None = None, longest: int | None = None):
        self.whole = (sum(counts.values()) if total is None else total) + 1
        self.cost = {word: math.log(self.whole / n) for word, n in counts.items()}
        self.longest = longest or max(map(len, counts), default=1)
        self.total = math.log(self.whole)
        self.split = lru_cache(maxsize=100_000)(self._split)

    def _split(self, letters: str, others: tuple[tuple[str, int], ...] = ()) -> tuple[str, ...]:
        rare = {word: math.log(self.whole / n) for word, n in others}
        best, cut = [0.0], [0]
        for end in range(1, len(letters) + 1):
            options = []
            for start in range(max(0, end - self.longest), end):
                word = letters[start:end]
                cost = self.cost.get(word, rare.get(word))
                # An unknown word costs more with each letter.
                options.append((best[start] + (self.total + 2.3 * len(word) if cost is None else cost), start))
            cost, start = min(options)
            best.append(cost)
            cut.append(start)
        words, end = [], len(letters)
        while end:
            words.append(letters[cut[end] : end])
            end = cut[end]
        return tuple(reversed(words))


def page_words(pages: DataFrame) -> DataFrame:
    """How often each word of Latin letters occurs in the pages, without their tags."""
    words = F.split(F.lower(F.col("html")), r"(?s)<[^>]*>|[^a-z]+")
    return pages.select(F.explode(words).alias("word")).where(F.length("word").between(*_LETTERS)).groupBy("word").count()


def _split_hosts(hosts: DataFrame, counts: DataFrame, unwanted: tuple[str, ...]) -> DataFrame:
    """``host_words`` of each distinct host, by the counts of all words."""
    total, longest = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.coalesce(F.max(F.length("word")), F.lit(1))).first()
    is_held = (F.col("count") * _COMMON >= total) | F.col("word").isin(*unwanted)
    held = counts.where(is_held).toPandas()
    known = dict(zip(held["word"], held["count"].astype(int)))
    usual = max(1, total // 10_000)
    raised = {word: max(known.get(word, 0), usual) for word in unwanted}
    total += sum(n - known.get(word, 0) for word, n in raised.items())
    shared = hosts.sparkSession.sparkContext.broadcast(({**known, **raised}, total, max(longest, *map(len, unwanted))))
    made: list[Splitter] = []

    @F.pandas_udf("array<string>")
    def split_host(names: pd.Series, others: pd.Series) -> pd.Series:
        if not made:
            made.append(Splitter(*shared.value))

        def words(runs: list[str], rare: list[dict] | None) -> list[str]:
            found = [(r["word"], r["count"]) for r in rare] if rare is not None else []
            return [word for run in runs if run for word in made[0].split(run, tuple(sorted(x for x in found if x[0] in run)))]

        return pd.Series([words(*row) for row in zip(names, others)], dtype=object)

    # The last label names a registry, not a site.
    runs = F.split(F.regexp_replace("host", r"(^www\.)|(\.[^.]*$)", ""), "[^a-z]+")
    hosts = hosts.select("host", runs.alias("runs"))
    shortest, most = _LETTERS
    pieces = hosts.select("host", F.explode("runs").alias("run")).where(F.length("run") >= shortest)
    pieces = pieces.select("host", "run", F.explode(F.sequence(F.lit(1), F.length("run") - (shortest - 1))).alias("at"))
    sizes = F.sequence(F.lit(shortest), F.least(F.lit(most), F.length("run") - F.col("at") + 1))
    pieces = pieces.select("host", F.explode(F.transform(sizes, lambda size: F.substring("run", F.col("at"), size))).alias("word"))
    rare = pieces.join(counts.where(~is_held), "word").groupBy("host").agg(F.collect_set(F.struct("word", "count")).alias("others"))
    return hosts.join(rare, "host", "left").select("host", split_host("runs", "others").alias("host_words"))


def judge_urls(pages: DataFrame, rules: list[Rule], unwanted: tuple[str, ...] = UNWANTED) -> DataFrame:
    """Verdict on each page's address.

    Returns page_id, host, path, rule (the longest that fits, else null), verdict
    (``allow`` or ``block``: the rule's, else the model's), block_score (log-odds of
    ``block``) and host_words.  A null address, or one without ``://``, has an empty host and path and
    is allowed unless the model's other words say otherwise.  Each row is judged by
    itself, so repeated rows and null ids come back as they are.  Other columns are
    ignored.

    Every word counts, however rare: frequent ones are held in memory, which bounds
    its use, and the rest are joined with the full counts.
    """
    spark = pages.sparkSession

    def stored(table: DataFrame, name: str) -> DataFrame:
        path = fresh_dir(spark, name)
        table.write.parquet(path)
        return spark.read.parquet(path)

    host, path = host_and_path(F.col("url"))
    addresses = pages.select("page_id", host.alias("host"), path.alias("path"))
    split = _split_hosts(addresses.select("host").distinct(), stored(page_words(pages), "page-words"), unwanted)
    judged = stored(addresses.join(split, "host").withColumn("row", F.monotonically_increasing_id()), "split-addresses")
    path_words = F.filter(F.split(F.lower("path"), "[^a-z]+"), lambda w: w != "")
    judged = judged.withColumn("words", F.concat("host_words", path_words))

    marked = F.arrays_overlap("host_words", F.array(*map(F.lit, unwanted)))
    blocked = marked.cast("long")
    counted = judged.select(F.explode("words").alias("word"), blocked.alias("blocked")).groupBy("word").agg(F.count("*").alias("n"), F.sum("blocked").alias("blocked"))
    seen = stored(counted, "address-words")
    pages_seen, pages_blocked = judged.agg(F.count("*"), F.coalesce(F.sum(blocked), F.lit(0))).first()
    bad, all_words, size = seen.agg(F.coalesce(F.sum("blocked"), F.lit(0)), F.coalesce(F.sum("n"), F.lit(0)), F.count("*") + 1).first()
    weight = F.log((F.col("blocked") + 1) / (bad + size)) - F.log((F.col("n") - F.col("blocked") + 1) / (all_words - bad + size))
    weighted = seen.select("word", weight.alias("weight"), (F.col("n") * _COMMON >= all_words).alias("held"))
    held = weighted.where("held").toPandas()
    prior = math.log((pages_blocked + 1) / (pages_seen - pages_blocked + 1))
    weights = spark.sparkContext.broadcast(dict(zip(held["word"], held["weight"])))

    @F.pandas_udf("double")
    def held_score(words: pd.Series) -> pd.Series:
        return words.map(lambda row: prior + sum(weights.value.get(word, 0.0) for word in row)).astype(float)

    @F.pandas_udf("array<string>")
    def not_held(words: pd.Series) -> pd.Series:
        return words.map(lambda row: [word for word in row if word not in weights.value])

    rare = judged.select("row", F.explode(not_held("words")).alias("word")).join(weighted.where("not held"), "word")
    rare = rare.groupBy("row").agg(F.sum("weight").alias("rare_score"))
    score = held_score("words") + F.coalesce("rare_score", F.lit(0.0))
    judged = judged.join(rare, "row", "left").withColumn("block_score", score).withColumn("rule", matching_rule(rules, "name"))
    by_model = F.when(F.col("block_score") > 0, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", "rule", F.coalesce(matching_rule(rules, "verdict"), by_model).alias("verdict"), "block_score", "host_words")
