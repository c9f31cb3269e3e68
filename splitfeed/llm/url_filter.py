"""Judge web pages by their URL: rules for hosts and paths first, then a list of blocked URLs.

The list is held twice. A blocked Bloom filter, small enough for every executor, lets nearly all
unlisted URLs through at once; each URL sets all its bits in one 64-bit word. Possible hits are
then joined with the list itself, which removes the false ones.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .components import stored

#: (host, path prefix, verdict): fits the host and its subdomains. The longest fitting rule wins.
RULES = (("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
         ("com", "/fr/", "allow"), ("com", "/de/", "block"))
#: The filter never has more 64-bit words than this. A longer list only means more exact lookups.
MAX_WORDS = 1 << 20
BITS = 5


def host_and_path(url: str | Column) -> tuple[Column, Column]:
    """The host in lower case and the path of a URL; both empty without ``://``."""
    url = F.col(url) if isinstance(url, str) else url
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.translate(host, upper, lower), path


def canonical_url(url: str | Column) -> Column:
    """Host and path without scheme, ``www.``, query, fragment and last slash: what the list holds."""
    host, path = host_and_path(url)
    return F.concat(F.regexp_replace(host, r"^www\.", ""), F.regexp_replace(path, "/+$", ""))


def _fitting_rule(host: Column, path: Column, rules: tuple) -> tuple[Column, Column]:
    ordered = sorted(rules, key=lambda r: -len(r[0] + r[1]))

    def first(value) -> Column:
        cases = [(((host == h) | host.endswith(f".{h}")) & path.startswith(p), F.lit(value(h, p, v)))
                 for h, p, v in ordered]
        return reduce(lambda column, case: column.when(*case), cases[1:], F.when(*cases[0]))

    return first(lambda h, p, v: h + p), first(lambda h, p, v: v)


def _bits(url: Column) -> tuple[Column, Column]:
    """The hash that picks a URL's word, and its bits there."""
    second = F.xxhash64(url, F.lit("bits"))
    bits = []
    for i in range(BITS):
        place = F.shiftrightunsigned(second, 6 * i).bitwiseAND(F.lit(63)).cast("int")
        bits.append(F.call_function("shiftleft", F.lit(1).cast("long"), place))
    return F.xxhash64(url), reduce(lambda a, b: a.bitwiseOR(b), bits)


def filter_urls(pages: DataFrame, blocked: DataFrame, rules: tuple = RULES) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row of ``pages`` (``page_id, url``).

    ``blocked`` has a column ``url``; it may repeat, and null counts for nothing. A page that no rule
    fits is blocked if its canonical URL is listed, else allowed. Null URLs and those without ``://``
    have an empty host and path and are allowed; repeated rows are judged each; empty tables give
    no rows or block nothing; other columns are not read.
    """
    listed = stored(blocked.filter("url is not null").select(canonical_url("url").alias("listed"))
                    .filter("listed != ''").distinct())
    words = min(MAX_WORDS, max(64, listed.count() // 4))
    where, bits = _bits(F.col("listed"))
    bloom = (listed.select(F.pmod(where, F.lit(words)).alias("word"), bits.alias("bits"))
             .groupBy("word").agg(F.bit_or("bits").alias("filter")))  # at most MAX_WORDS rows
    host, path = host_and_path("url")
    judged = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    rule, verdict = _fitting_rule(F.col("host"), F.col("path"), rules)
    judged = judged.select("page_id", "host", "path", rule.alias("rule"), verdict.alias("by_rule"),
                           F.when(rule.isNull(), canonical_url("url")).alias("canonical"))
    where, bits = _bits(F.col("canonical"))
    judged = (judged.withColumn("word", F.pmod(where, F.lit(words))).withColumn("bits", bits)
              .join(F.broadcast(bloom), "word", "left")
              .withColumn("possible", F.coalesce(F.col("canonical").isNotNull()
                          & (F.col("filter").bitwiseAND(F.col("bits")) == F.col("bits")), F.lit(False))))
    clear = judged.filter("not possible").select(
        "page_id", "host", "path", "rule", F.coalesce("by_rule", F.lit("allow")).alias("verdict"))
    hits = judged.filter("possible").join(listed, F.col("canonical") == F.col("listed"), "left").select(
        "page_id", "host", "path", "rule", F.when(F.col("listed").isNull(), "allow").otherwise("block").alias("verdict"))
    return clear.union(hits)
