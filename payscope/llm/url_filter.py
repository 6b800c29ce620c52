"""Block and allow lists for URLs, held in Bloom filter cascades.

The first filter of a cascade holds the listed keys. The keys of the corpus
that it takes for listed by mistake go into a second filter, the listed keys
that the second one takes for mistakes into a third, and so on until a filter
makes none. For every key of the corpus the answer is then exact, and looking
it up takes a few bit tests: no join, and no copy of the list.

A rule is a host and the beginning of a path, such as ``example.net/en/``. It
fits the host and its subdomains.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payscope.llm.frames import read, stored

BLOCKED = ("net/", "example.com/de/")
ALLOWED = ("example.net/en/", "org/fr/")

_HASHES = 4


class BloomFilter:
    """A bit array that holds keys; `tests` tells whether a key may be among them."""

    def __init__(self, keys: DataFrame, bits: int, seed: int):
        self._bits, self._seed = bits, seed
        place = F.explode(F.array(*self._places(F.col("key")))).alias("place")
        bit = F.expr("shiftleft(1L, cast(place % 64 as int))")
        words = keys.select(place).groupBy(F.expr("place div 64").alias("word")).agg(F.bit_or(bit).alias("bits")).collect()
        held = {row.word: row.bits for row in words}
        self._words = ",".join(str(held.get(word, 0)) for word in range(bits // 64 + 1))

    def _places(self, key: Column) -> list[Column]:
        return [F.pmod(F.xxhash64(key, F.lit(self._seed * _HASHES + i)), F.lit(self._bits)) for i in range(_HASHES)]

    def tests(self, key: Column) -> Column:
        words = F.split(F.lit(self._words), ",").cast("array<bigint>")  # folded into a constant before the job runs
        found = F.lit(True)
        for place in self._places(key):
            found = found & (F.getbit(F.get(words, F.floor(place / 64).cast("int")), (place % 64).cast("int")) == 1)
        return found


class FilterCascade:
    """Exact membership of the corpus's keys in a list."""

    def __init__(self, listed: DataFrame, corpus_keys: DataFrame):
        """Both tables have a column `key`; `corpus_keys` holds every key that will be looked up."""
        flagged = corpus_keys.select("key", F.lit(False).alias("listed")).union(listed.select("key", F.lit(True)))
        known = stored(flagged.groupBy("key").agg(F.max("listed").alias("listed")), "keys")
        counts = {row.listed: row["count"] for row in known.groupBy("listed").count().collect()}
        inside, outside = known.where("listed").select("key"), known.where("not listed").select("key")
        held, others = counts.get(True, 0), counts.get(False, 0)
        self._filters: list[BloomFilter] = []
        while held:
            # Enough bits that mistakes are no more than the keys held: the size follows the list, not the corpus.
            per_key = max(8, math.ceil(2.1 * math.log(max(others / held, 1))))
            bloom = BloomFilter(inside, max(64, per_key * held), len(self._filters))
            self._filters.append(bloom)
            mistaken = stored(outside.where(bloom.tests(F.col("key"))), "mistaken")
            inside, outside = mistaken, inside
            held, others = mistaken.count(), held

    def holds(self, key: Column) -> Column:
        """Whether the key is listed: the first filter that rejects it tells, by its number."""
        answer = F.lit(len(self._filters) % 2 == 1)
        for number in range(len(self._filters) - 1, -1, -1):
            answer = F.when(self._filters[number].tests(key), answer).otherwise(F.lit(number % 2 == 1))
        return answer


def url_parts(url: str) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL column; both empty where it is null or has no ``://``."""
    pattern = r"://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, group), F.lit("")) for group in (1, 2))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def rule_keys(host: Column, path: Column, lengths: list[int]) -> Column:
    """Every rule that could fit a URL: each parent domain with each beginning of the path that a rule could have."""
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.filter(F.array(*(F.when(F.length(path) >= n, F.substring(path, 1, n)) for n in lengths)), lambda s: s.isNotNull())
    return F.flatten(F.transform(domains, lambda domain: F.transform(starts, lambda start: F.concat(domain, start))))


def judge_urls(pages: DataFrame, blocked: DataFrame, allowed: DataFrame, url: str = "url") -> DataFrame:
    """Add `host`, `path`, `rule` and `verdict` to every row.

    `blocked` and `allowed` have a string column `rule`. Of the rules that fit
    a URL the longest decides; a rule in both lists blocks. URLs that no rule
    fits, null ones among them, are allowed and have a null `rule`. Columns of
    `pages` named like the added ones are replaced.
    """
    host, path = url_parts(url)
    pages = pages.withColumns({"host": host, "path": path})
    rules = blocked.select("rule").union(allowed.select("rule")).where("rule is not null")
    start = F.length("rule") - F.length(F.substring_index("rule", "/", 1))
    lengths = sorted(row[0] for row in rules.select(start).distinct().collect())
    if not lengths:
        return pages.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit("allow")})
    keys = rule_keys(F.col("host"), F.col("path"), lengths)
    corpus = stored(pages.select("host", "path").select(F.explode(keys).alias("key")).distinct(), "universe")
    block, allow = (FilterCascade(part.where("rule is not null").select(F.col("rule").alias("key")), corpus) for part in (blocked, allowed))

    def longest(cascade: FilterCascade) -> Column:
        fitting = F.filter(keys, cascade.holds)
        return F.array_max(F.transform(fitting, lambda key: F.struct(F.length(key).alias("length"), key.alias("rule"))))

    found = pages.withColumn("rule", F.struct(longest(block).alias("blocking"), longest(allow).alias("allowing")))
    blocks = F.coalesce(F.col("rule.blocking.length"), F.lit(-1)) >= F.coalesce(F.col("rule.allowing.length"), F.lit(0))
    rule = F.when(blocks, F.col("rule.blocking.rule")).otherwise(F.col("rule.allowing.rule"))
    return found.withColumns({"rule": rule, "verdict": F.when(blocks, "block").otherwise("allow")})


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on the URL of every page."""
    lists = (spark.createDataFrame([(rule,) for rule in rules], "rule string") for rules in (BLOCKED, ALLOWED))
    pages = read(spark, data_dir, "pages").select("page_id", "url")
    return judge_urls(pages, *lists).select("page_id", "host", "path", "rule", "verdict")
