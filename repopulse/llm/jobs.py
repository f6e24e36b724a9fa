"""One job per operator over a folder of tables, as ``(spark, table_folder) -> DataFrame``.

The folder holds ``documents``, ``benchmark``, ``labels``, ``pages`` and
``conversations`` as Parquet. Texts come back as digests, so that results stay
small and can be compared; the operators themselves return texts, spans and tokens.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.llm import (
    bpe, chat, decontamination, infilling, line_dedup, near_dedup, quality_rules, repetition, simhash, site_quality, toxicity, url_filter,
)
from repopulse.llm import token_counts as counts
from repopulse.sources.workspace import new_work_dir

#: Documents with more tokens than this don't fit a training sequence.
MAX_TOKENS = 1024

SITE_RULES = [
    url_filter.site_rule("allow", "com/"),
    url_filter.site_rule("block", "example.com/en/"),
    url_filter.site_rule("allow", "www.example.com/en/"),
    url_filter.site_rule("block", "net/es/"),
    url_filter.site_rule("block", "net/fr/"),
]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document from its text, source and the source's language section."""
    docs = _table(spark, folder, "documents")
    return site_quality.site_quality(docs, site_quality.train(docs, _table(spark, folder, "labels")))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of tokens and decoded text per document."""
    out = bpe.encode_documents(_table(spark, folder, "documents"), vocabulary("word_bpe_49k.json"))
    ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return out.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"), _sha256(ids).alias("ids_sha256"), _sha256(F.col("decoded")).alias("decoded_sha256")
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many words lie in benchmark passages, and of which items."""
    out = decontamination.contaminated_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    items = F.array_sort(F.col("item_ids").cast("array<string>"))
    return out.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        _sha256(F.array_join(items, ",")).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the lines dropped because an earlier document has them, and a digest of the rest."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    out = line_dedup.LineIndex.empty(docs).insert_in_batches(docs).deduplicate(docs)
    return out.select("doc_id", "n_lines", "n_dropped", _sha256(F.col("text")).alias("kept_sha256"))


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Base measures of every document, and whether the rule cascade keeps it."""
    return quality_rules.judged(_table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The class of copies and near copies that each document belongs to."""
    return near_dedup.near_duplicate_classes(_table(spark, folder, "documents"))


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Conversations formatted as a prefix tree and read back from it: digests of turns and of learned texts."""
    path = vocabulary("byte_bpe_50k.json")
    out = chat.read_conversations(*chat.chat_forest(conversations, path), path)
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join("learned", "")
    return out.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), _sha256(turns).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"), _sha256(learned).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages to keep by their address: by the site ``rule`` that fits, else (``rule`` is null) by names that advertise spam."""
    out = url_filter.judged(_table(spark, folder, "pages"), SITE_RULES + url_filter.SPAM_RULES)
    return out.withColumn("rule", F.when(F.col("rule").isin([r.name for r in SITE_RULES]), F.col("rule")))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Expected severity of toxic language per document."""
    docs = _table(spark, folder, "documents")
    model = toxicity.train(docs, _table(spark, folder, "labels"))
    out = toxicity.with_severity(docs.select("doc_id", "text"), model)
    return out.select("doc_id", "severity", (F.col("severity") >= toxicity.TOXIC).alias("toxic"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens per document, through a cache of counts made for this run."""
    cache = new_work_dir(spark, "token-counts")
    out = counts.count_tokens(_table(spark, folder, "documents"), vocabulary("byte_bpe_50k.json"), cache)
    return out.withColumn("over_limit", F.col("n_tokens") > MAX_TOKENS)


def similar_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document, and the group of documents with fingerprints close to it."""
    out = simhash.fingerprint_components(_table(spark, folder, "documents"))
    return out.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def infilling_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents rearranged for fill-in-the-middle training: cuts, and digests of the result and of the text rebuilt from it."""
    out = infilling.fill_in_middle(_table(spark, folder, "documents"))
    return out.select(
        "doc_id", F.col("lines").alias("n"), "form", "prefix_chars", "middle_chars",
        _sha256(F.col("output")).alias("output_sha256"), _sha256(infilling.restored(F.col("form"), F.col("output"))).alias("restored_sha256"),
    )


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Periodic runs of words per document, the longest one, and a digest of the text without the repetition."""
    out = repetition.periodic_runs(docs)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("first"), (-r["period"]).alias("finest"), r["start"].alias("start"), r["period"].alias("period"))))
    out = out.withColumn("longest", longest)
    length, start, period = (F.col("longest")[c] for c in ("length", "start", "period"))
    listed = F.transform("runs", lambda r: F.concat(r["start"].cast("string"), F.lit(","), r["length"].cast("string"), F.lit(","), r["period"].cast("string"), F.lit("\n")))
    return out.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), start.alias("start"), length.alias("length"), period.alias("period"),
        F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
        _sha256(F.array_join(listed, "")).alias("runs_sha256"), _sha256(F.col("collapsed")).alias("collapsed_sha256"),
    )
