"""Quality rules for documents as a cascade of built-in expressions.

Two base rules always apply. The further rules are tried on a sample first: how
long each takes and how many documents it rejects there decide the order, most
rejections per second first. A document leaves the cascade at the first rule that
rejects it, so costly rules only see what cheap ones let through. The order
affects time and ``rejected_by``, never which documents are kept.
"""

import time
from statistics import median

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repopulse.llm.storage import saved

MIN_WORDS = 20
#: Share of words, in percent, that may lie in repeated windows of ``WINDOW`` words.
MAX_REPEATED_PERCENT = 30
WINDOW = 8
#: Documents that the rules are tried on to find their order.
SAMPLE_ROWS = 1000
#: Times that a rule goes over the sample in one run, and runs of which the median counts: a single pass is too short to time.
REPEATS, RUNS = 20, 3


def rules() -> dict[str, Column]:
    """Name and condition of each further rule; a document that meets the condition is rejected."""
    n, lines = F.col("n_words"), F.size(F.split("text", "\n"))
    return {
        "symbols": F.col("n_symbols") > 0.1 * n,
        "repeated lines": F.col("n_dup_lines") > 0.5 * lines,
        "word length": ~F.col("word_chars").between(2 * n, 15 * n),
        "exclamations": F.regexp_count("text", F.lit("!")) > 0.3 * n,
        "capitals": F.regexp_count("text", F.lit(r"\p{Lu}")) > 0.3 * F.col("word_chars"),
    }


def measured(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """id, text and the base measures: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``.

    Words are separated by white space. A repeated line is one with a word that
    equals an earlier line; repeated words are those within a window of ``WINDOW``
    words that occurs at least twice, its first occurrence included.
    """
    words = F.filter(F.split("text", r"[\x20\x09-\x0D]+"), lambda w: w != "")
    lines = F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(" \t\n\x0b\x0c\r")) != "")
    windows = F.when(
        F.col("n_words") >= WINDOW,
        F.transform(F.sequence(F.lit(1), F.col("n_words") - WINDOW + 1), lambda i: F.xxhash64(F.slice("words", i, WINDOW))),
    )
    # Equal windows become neighbours when sorted; only texts that have some are sorted.
    grouped = F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
    )
    again = F.filter("grouped", lambda x, j: F.coalesce(F.get("grouped", j + 1)["h"] == x["h"], F.lit(False)) | ((j > 0) & (F.get("grouped", j - 1)["h"] == x["h"])))
    starts = F.array_sort(F.transform(again, lambda x: x["i"]))
    # Each start adds the words up to the next start, a whole window at most.
    covered = F.aggregate(
        F.transform("starts", lambda s, j: F.least(F.lit(WINDOW), F.coalesce(F.get("starts", j + 1) - s, F.lit(WINDOW)))),
        F.lit(0).cast("long"), lambda total, n: total + n,
    )
    return (
        docs.select(F.col(id_column), F.coalesce(text_column, F.lit("")).alias("text"))
        .withColumn("words", words)
        .withColumn("lines", lines)
        .withColumn("n_words", F.size("words"))
        .withColumn("windows", windows)
        .withColumn("grouped", grouped)
        .withColumn("starts", starts)
        .select(
            id_column, "text",
            F.col("n_words").cast("long").alias("n_words"),
            F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
            F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            F.coalesce(covered, F.lit(0).cast("long")).alias("n_repeat_words"),
        )
    )


def cascade_order(measures: DataFrame, conditions: dict[str, Column]) -> list[str]:
    """The rules' names, most rejections per second on the given sample first."""

    repeated = measures.withColumn("again", F.explode(F.array_repeat(F.lit(0), REPEATS)))

    def tried(condition: Column) -> tuple[int, float]:
        """Documents rejected, and the usual time of a run."""
        times = []
        for _ in range(RUNS):
            began = time.perf_counter()
            rejected = repeated.agg(F.count_if(condition)).first()[0]
            times.append(time.perf_counter() - began)
        return rejected, median(times)

    idle = tried(F.length("text") < 0)[1]
    worth = {}
    for name, condition in conditions.items():
        rejected, seconds = tried(condition)
        worth[name] = rejected / max(seconds - idle, 1e-3)
    return sorted(worth, key=lambda name: -worth[name])


def judged(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: id, the base measures, ``base_failed``, ``kept`` and ``rejected_by``.

    A null text counts as empty and fails for want of words. Repeated rows are
    judged alike; other columns are left out.
    """
    conditions = rules()
    sample = saved(measured(docs.sample(0.05, seed=1).limit(SAMPLE_ROWS), id_column, text_column), "rule-sample")
    base = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    first = F.when(F.col("base_failed"), "base")
    for name in cascade_order(sample, conditions):
        first = first.when(conditions[name], name)
    out = measured(docs, id_column, text_column).withColumn("base_failed", base).withColumn("rejected_by", first)
    return out.drop("text").withColumn("kept", F.col("rejected_by").isNull())
