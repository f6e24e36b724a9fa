"""Filtering pages by address with rules that are looked up, not tried one by one.

Every rule is a pattern plus the words that any address it matches must contain.
The rule is filed under the one of them that is rarest among the addresses at
hand. The words of an address then fetch the few rules that might match, and only
those run their pattern. Rules without words are filed under the empty word, which
every address has, and run on all.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repopulse.llm.storage import saved


@dataclass(frozen=True)
class Rule:
    """``pattern`` is searched in host and path; the matching rule of highest ``rank`` decides."""

    name: str
    action: str  # allow or block
    pattern: str
    words: tuple[str, ...]
    rank: int


def site_rule(action: str, site: str) -> Rule:
    """A rule for a host with its subdomains, and the paths that start as given: ``example.com/en/``."""
    host, slash, path = site.partition("/")
    words = re.findall("[a-z0-9]+", host.lower()) + re.findall("[a-z0-9]+(?=[^a-z0-9])", path.lower())
    return Rule(site, action, rf"^(?:[^/]*\.)?{re.escape(host.lower())}{re.escape(slash + path)}", tuple(words), 1000 + len(site))


def word_rule(*words: str) -> Rule:
    """Blocks hosts that have the given words in a row as parts of a name, such as ``cheap-pills``."""
    return Rule("-".join(words), "block", rf"^[^/]*\b{'-'.join(map(re.escape, words))}\b", words, len(words))


#: Host names that advertise spam, pills, gambling, adult or pirated content.
SPAM_RULES = [
    word_rule("spam", "farm"), word_rule("link", "farm"), word_rule("cheap", "pills"), word_rule("free", "pills"),
    word_rule("casino"), word_rule("free", "bets"), word_rule("ads", "track"), word_rule("adult"), word_rule("porn"), word_rule("xxx"),
    word_rule("viagra"), word_rule("warez"), word_rule("torrent"), word_rule("malware"), word_rule("phishing"),
]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The lower-cased host, and the path up to query and fragment; both empty without ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.regexp_extract(rest, r"(?s)^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def judged(pages: DataFrame, rules: list[Rule], id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """One row per page: id, ``host``, ``path``, ``rule`` (null if none matches) and ``verdict``.

    Pages that no rule matches are allowed, those with a null or broken address
    among them. Of matching rules the highest rank wins, then block before allow.
    Repeated rows are judged alike; other columns are left out.
    """
    host, path = host_and_path(F.col(url_column))
    pages = pages.select(F.col(id_column).alias("id"), host.alias("host"), path.alias("path"))
    places = pages.where("host != ''").select("host", "path").distinct()
    words = F.array_union(F.split(F.lower(F.concat("host", "path")), "[^a-z0-9]+"), F.array(F.lit("")))
    placed = saved(places.select("host", "path", words.alias("words")), "page-places")

    spark = pages.sparkSession
    book = spark.createDataFrame(
        [(r.name, r.action, r.pattern, list(r.words) or [""], r.rank) for r in rules],
        "rule string, action string, pattern string, words array<string>, rank int",
    )
    filed = book.select("*", F.explode("words").alias("word")).drop("words")
    # The rules came as a list, so a broadcast holds no more than the caller did; words that most addresses have aren't shuffled.
    seen = placed.select(F.explode("words").alias("word")).join(F.broadcast(filed.select("word").distinct()), "word", "left_semi").groupBy("word").count()
    index = saved(
        filed.join(seen, "word", "left")
        .groupBy("rule", "action", "pattern", "rank")
        .agg(F.min_by("word", F.struct(F.coalesce("count", F.lit(0)), "word")).alias("word")),
        "url-rules",
    )
    matches = (
        placed.select("host", "path", F.explode("words").alias("word"))
        .join(F.broadcast(index), "word")
        .where(F.expr("concat(host, path) RLIKE pattern"))
        .groupBy("host", "path")
        .agg(F.max(F.struct("rank", "action", "rule")).alias("best"))
        .select("host", "path", "best.rule", "best.action")
    )
    return pages.join(matches, ["host", "path"], "left").select(
        F.col("id").alias(id_column), "host", "path", "rule", F.coalesce("action", F.lit("allow")).alias("verdict")
    )
