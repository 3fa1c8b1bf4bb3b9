"""URL rules applied through Bloom filter cascades.

A rule is a host and the beginning of a path, such as ``example.net/en/``.  It fits its host
and all subdomains of it; of several rules that fit, the longest decides.  A URL's possible
rules are its *keys*: each ending of its host with each beginning of its path, as far as the
rules have such lengths.

The first filter of a cascade encodes the listed keys, the second the keys of the corpus that
pass the first one by mistake, the third the listed keys that pass the second, and so on until
no mistake is left.  As the filters were checked against every key of the corpus, the answer is
exact for each of them, and the URLs are judged in one pass, without a join.
"""

from __future__ import annotations

import math
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.storage import stored

#: Filters travel inside the plan.  Longer rule lists than this are joined instead.
MAX_CASCADE_RULES = 500_000
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class BloomFilter(NamedTuple):
    """``size`` bits, in words of 64; a key has ``probes`` of them, which depend on ``seed``."""

    words: list[int]
    size: int
    probes: int
    seed: int

    def holds(self, key: Column) -> Column:
        words = F.split(F.lit(",".join(map(str, self.words))), ",").cast("array<bigint>")
        tests = (F.getbit(F.get(words, (bit / 64).cast("int")), (bit % 64).cast("int")) == 1 for bit in probes(key, self.size, self.probes, self.seed))
        return reduce(Column.__and__, tests)


def probes(key: Column, size: int, count: int, seed: int) -> list[Column]:
    """The bits of ``key`` in a filter, from two hashes."""
    first, step = (F.pmod(F.xxhash64(key, F.lit(2 * seed + n)), F.lit(size)) for n in (0, 1))
    return [(first + n * step) % size for n in range(count)]


def build_filter(keys: DataFrame, count: int, mistakes: float, seed: int) -> BloomFilter:
    """A filter of the ``count`` rows of ``keys`` that lets other keys pass at the rate ``mistakes``."""
    per_key = max(1.0, -math.log2(mistakes))
    size, number = 64 * math.ceil(max(4096, count * per_key / math.log(2)) / 64), round(per_key)
    bit = keys.select(F.explode(F.array(*probes(F.col("key"), size, number, seed))).alias("bit"))
    value = F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("bit") % 64).cast("int"))
    words = [0] * (size // 64)
    for word, bits in bit.groupBy((F.col("bit") / 64).cast("int").alias("word")).agg(F.bit_or(value)).collect():
        words[word] = bits
    return BloomFilter(words, size, number, seed)


def build_cascade(listed: DataFrame, universe: DataFrame, universe_size: int) -> list[BloomFilter]:
    """Filters that tell exactly which ``key`` of ``universe`` is ``listed``; ``listed`` has no key twice.

    ``universe`` may repeat keys, and ``universe_size`` may be an estimate of its different ones.
    It is read once: only keys that pass the first filter are stored.
    """
    count = listed.count()
    if count == 0:
        return []
    # This rate makes the whole cascade smallest: about as many mistakes pass as keys are listed.
    rate = min(0.5, count / (math.sqrt(2) * max(1, universe_size)))
    filters = [build_filter(listed, count, rate, 0)]
    passed = universe.filter(filters[0].holds(F.col("key"))).distinct().withColumn("listed", F.lit(False))
    known = passed.union(listed.select("key", F.lit(True))).groupBy("key").agg(F.max("listed").alias("listed"))
    others = stored(known.filter(~F.col("listed")).select("key"), "unlisted-keys")
    inside, outside = others, listed
    while count := inside.count():
        filters.append(build_filter(inside, count, 0.5, len(filters)))
        inside, outside = outside.filter(filters[-1].holds(F.col("key"))), inside
    return filters


def is_listed(key: Column, cascade: list[BloomFilter]) -> Column:
    """Whether ``key`` is listed: the first filter without it decides, by turns against and for."""
    return reduce(lambda later, one: one.holds(key) & ~later, reversed(cascade), F.lit(False))


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both are empty for null and for text without ``://``."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substr(url, start + 3)).otherwise("")
    host = reduce(lambda text, mark: F.substring_index(text, mark, 1), "/?#", rest)
    path = reduce(lambda text, mark: F.substring_index(text, mark, 1), "?#", F.substr(rest, F.length(host) + 1))
    return F.translate(F.coalesce(host, F.lit("")), _UPPER, _LOWER), F.coalesce(path, F.lit(""))


def url_keys(host: Column, path: Column, labels: int, lengths: list[int]) -> Column:
    """The rules that would fit a URL, as an array of (``length``, ``host_length``, ``key``).

    Hosts are cut to their last 1 to ``labels`` labels, paths to the given ``lengths``.
    """
    ends = F.sequence(F.lit(1), F.least(F.lit(labels), F.length(host) - F.length(F.replace(host, F.lit("."), F.lit(""))) + 1))
    starts = F.filter(F.array(*map(F.lit, lengths)), lambda n: n <= F.length(path))

    def keys(n: Column) -> Column:
        end = F.call_function("substring_index", host, F.lit("."), -n)
        return F.transform(starts, lambda m: F.struct((F.length(end) + m).alias("length"), F.length(end).alias("host_length"), F.concat(end, F.left(path, m)).alias("key")))

    return F.flatten(F.transform(ends, keys))


def judge_urls(pages: DataFrame, rules: DataFrame, max_cascade_rules: int = MAX_CASCADE_RULES) -> DataFrame:
    """``pages`` with the struct ``judged`` for their ``url``: ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has ``rule`` (host and path written together) and ``verdict``, ``block`` or ``allow``;
    null and empty rules are ignored, and a rule with both verdicts allows.  The longest rule that fits
    decides, of equally long ones that with the longer host.  URLs that no rule fits are allowed and
    have a null ``rule``.  A column of ``pages`` named ``judged`` is replaced.
    """
    host_end = F.instr("key", "/")
    cut = F.when(host_end > 0, host_end - 1).otherwise(F.length("key"))
    usable = rules.select(F.col("rule").alias("key"), (F.col("verdict") == "allow").alias("allowed")).filter(cut > 0)
    listed = stored(usable.groupBy("key").agg(F.coalesce(F.max("allowed"), F.lit(False)).alias("allowed")), "url-rules")
    hosts = F.left("key", cut)
    labels, lengths, count = listed.agg(F.max(F.size(F.split(hosts, r"\."))), F.collect_set(F.length("key") - cut), F.count("*")).first()
    host, path = url_parts(F.col("url"))
    keys = url_keys(host, path, labels or 1, sorted(lengths))

    if count > max_cascade_rules:
        return _judge_by_join(pages, listed, host, path, keys)

    universe = pages.select(F.explode(keys).alias("found")).select("found.key")
    size = universe.agg(F.approx_count_distinct("key")).first()[0]
    allow, block = (build_cascade(listed.filter(F.col("allowed") == allowed).select("key"), universe, size) for allowed in (True, False))
    found = F.filter(keys, lambda k: is_listed(k["key"], allow) | is_listed(k["key"], block))
    # In two steps, so that the keys are looked up once.
    judged = pages.withColumn("judged", F.struct(host.alias("host"), path.alias("path"), F.array_max(found)["key"].alias("rule")))
    rule = F.col("judged.rule")
    verdict = F.when(rule.isNull() | is_listed(rule, allow), "allow").otherwise("block")
    return judged.withColumn("judged", F.struct("judged.*", verdict.alias("verdict")))


def _judge_by_join(pages: DataFrame, listed: DataFrame, host: Column, path: Column, keys: Column) -> DataFrame:
    """The same, for rule lists too long for filters: each different URL's keys are joined with the rules."""
    urls = pages.select("url").distinct()
    found = urls.select("url", F.explode(keys).alias("found")).join(listed, F.col("found.key") == F.col("key"))
    best = found.groupBy(F.col("url").alias("judged_url")).agg(F.max(F.struct("found", "allowed")).alias("best"))
    judged = F.struct(
        host.alias("host"),
        path.alias("path"),
        F.col("best.found.key").alias("rule"),
        F.when(F.coalesce("best.allowed", F.lit(True)), "allow").otherwise("block").alias("verdict"),
    )
    rows = pages.join(best, F.col("url") == F.col("judged_url"), "left")
    return rows.select(*(pages[c] for c in pages.columns if c != "judged"), judged.alias("judged"))
