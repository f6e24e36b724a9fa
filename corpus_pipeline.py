"""From raw documents to encoded training text, in five stages.

Each stage takes the documents that the one before kept. All but the last return
the columns of the documents table.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.llm import bpe, decontamination, line_dedup, near_dedup, toxicity
from repopulse.llm.jobs import vocabulary
from repopulse.llm.storage import saved


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Without documents of toxic language; the model learns from the labels of the folder's documents."""
    model = toxicity.train(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
    return toxicity.with_severity(docs, model).where(F.col("severity") < toxicity.TOXIC).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Without the lines that an earlier document holds; every document stays, if only with an empty text."""
    out = line_dedup.LineIndex.empty(docs).insert_in_batches(docs).deduplicate(docs)
    return out.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def keep_one_of_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of near copies: the one with the smallest id. Rows without an id stay.

    Each row is a document of its own, also where several share an id.
    """
    # The numbers are written down, as another read of the documents could number them differently.
    rows = saved(docs.withColumn("__row", F.monotonically_increasing_id()), "numbered-documents")
    named = rows.where("doc_id IS NOT NULL")
    classes = near_dedup.near_duplicate_classes(named, "__row").join(named.select("__row", "doc_id"), "__row")
    first = classes.groupBy("class_id").agg(F.min(F.struct("doc_id", "__row")).alias("first")).select("first.__row")
    kept = first.unionByName(rows.where("doc_id IS NULL").select("__row"))
    return rows.join(kept, "__row", "left_semi").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Without documents that hold a benchmark passage.

    Each row is judged by its own text, also where it has no id or shares one.
    """
    # Ids keep copies of one text apart, so that many copies don't meet in one task.
    key = F.unhex(F.sha2(F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit(":"), "text"), 256))
    keyed = docs.withColumn("__key", key)
    found = decontamination.contaminated_documents(keyed, spark.read.parquet(f"{folder}/benchmark.parquet"), "__key")
    return keyed.join(found.where("n_hit > 0").select("__key"), "__key", "left_anti").select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokens of each document, and the text they decode to."""
    return bpe.encode_documents(docs, vocabulary("word_bpe_49k.json"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near dedup", keep_one_of_copies),
    ("decontamination", drop_contaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; each stage's result is written before the next one reads it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
