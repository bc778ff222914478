"""Allow or block pages by host and path rules and a list of known URLs.

Rules decide first.  A URL that no rule fits is blocked when its canonical form is
on the list: a blocked Bloom filter passes possible hits, and an exact hash join
removes the false positives.  The filter goes to the pages, so only possible hits are shuffled;
one of over ``BROADCAST_BLOCKS`` blocks is too large for that and is joined by a shuffle.
Everything runs in Spark's own functions.

Defined cases: a null URL, or one without ``://``, has an empty host and path,
fits no rule and is allowed; null list entries are ignored; repeated rows are each
judged; other columns of the pages are not returned.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
BITS_PER_URL = 16
WORDS = 4  # 64-bit words of a filter block; every URL sets one bit in each
BROADCAST_BLOCKS = 1_000_000  # 40 MB, for 16 million listed addresses


@dataclass(frozen=True)
class Rule:
    """Judges a host with all its subdomains, for paths that start with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path


DEFAULT_RULES = (
    Rule("allow", "org", "/"), Rule("block", "example.org", "/es/"), Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"), Rule("block", "com", "/de/"),
)


def host_of(url: Column) -> Column:
    return F.translate(F.coalesce(F.regexp_extract(url, PARTS, 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, PARTS, 2), F.lit(""))


def canonical(url: Column) -> Column:
    """One spelling per address: no scheme, ``www.``, fragment, trailing slash or
    campaign parameters; the other parameters in order."""
    kept = F.array_join(F.array_sort(F.filter(
        F.split(F.coalesce(F.regexp_extract(url, PARTS, 3), F.lit("")), "&"),
        lambda p: ~p.rlike("^(utm_[a-z]+|ref)=") & (p != ""))), "&")
    base = F.concat(F.regexp_replace(host_of(url), r"^www\.", ""), F.regexp_replace(path_of(url), "/+$", ""))
    return F.concat(base, F.when(kept == "", "").otherwise(F.concat(F.lit("?"), kept)))


def _block(url: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(url), F.lit(blocks)).cast("long")


def _masks(url: Column) -> list[Column]:
    spread = F.xxhash64(url, F.lit(1))
    bit = [F.shiftrightunsigned(spread, 6 * i).bitwiseAND(F.lit(63)).cast("int") for i in range(WORDS)]
    return [F.call_function("shiftleft", F.lit(1).cast("long"), b) for b in bit]


def bloom_filter(listed: DataFrame, blocks: int) -> DataFrame:
    """The filter as rows ``block, w0 .. w3``; ``listed`` holds a column ``canonical``."""
    bits = listed.select(_block(F.col("canonical"), blocks).alias("block"),
                         *[m.alias(f"m{i}") for i, m in enumerate(_masks(F.col("canonical")))])
    return bits.groupBy("block").agg(*[F.bit_or(f"m{i}").alias(f"w{i}") for i in range(WORDS)])


def judge_urls(pages: DataFrame, listed_urls: DataFrame, rules: tuple[Rule, ...] = DEFAULT_RULES) -> DataFrame:
    """Judge the ``url`` of every row of ``pages`` (``page_id, url``).

    ``listed_urls`` has a column ``url`` with the addresses to block.  Returns
    ``page_id, host, path, rule, verdict``; the longest fitting rule wins.
    """
    listed = (listed_urls.filter(F.col("url").isNotNull()).select(canonical(F.col("url")).alias("canonical"))
              .filter("canonical != ''").distinct())
    blocks = max(1, listed.count() * BITS_PER_URL // (64 * WORDS))
    parts = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"),
                         F.coalesce(canonical(F.col("url")), F.lit("")).alias("canonical"))
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: len(r.text)):  # a longer rule overrides
        fits = (((F.col("host") == r.host) | F.col("host").endswith(f".{r.host}")) & F.col("path").startswith(r.path))
        rule, verdict = F.when(fits, r.text).otherwise(rule), F.when(fits, r.verdict).otherwise(verdict)
    ruled = parts.select("*", rule.alias("rule"), verdict.alias("ruled"), _block(F.col("canonical"), blocks).alias("block"))
    possible = F.lit(True)
    for i, m in enumerate(_masks(F.col("canonical"))):
        possible = possible & (F.coalesce(F.col(f"w{i}"), F.lit(0)).bitwiseAND(m) == m)
    filter_ = bloom_filter(listed, blocks)
    screened = (ruled.join(filter_.hint("broadcast") if blocks <= BROADCAST_BLOCKS else filter_, "block", "left")
                .select("page_id", "host", "path", "rule", "ruled", "canonical",
                        (possible & F.col("ruled").isNull()).alias("possible")))
    exact = listed.select("canonical", F.lit("block").alias("listed")).hint("shuffle_hash")
    hits = screened.filter("possible").join(exact, "canonical", "left").withColumn("verdict", F.coalesce("listed", F.lit("allow")))
    others = screened.filter("NOT possible").withColumn("verdict", F.coalesce("ruled", F.lit("allow")))
    columns = ["page_id", "host", "path", "rule", "verdict"]
    return hits.select(columns).unionByName(others.select(columns))
