"""Repair of rejected messages, and the keyed table with the repaired ones in it.

Many rejected messages lack only what is known from elsewhere: the id is also the
message key, and the catalog knows the repository's language. A repaired message counts
at its original place in the topic, so it never replaces a record that arrived later.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repopulse.operators.records import decode_messages, is_accepted, outcome
from repopulse.plans.ingest import OUTCOME_SQL, DECODED_MESSAGES_CTE
from repopulse.schema import ARRIVAL_ORDER, RECORD_FIELDS, REJECTED_LANGUAGES


def _known(language):
    return F.col(language).isNotNull() & ~F.col(language).isin(*REJECTED_LANGUAGES)


def _with_ids(topic: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """Decoded messages with their ``outcome``, and a missing id taken from the message key."""
    decoded = decode_messages(topic, ("key", *keep)).withColumn("outcome", outcome())
    text = F.col("key").cast("string")
    from_key = F.when(text.rlike(r"\A[0-9]+\z"), text.try_cast("bigint"))
    return decoded.withColumn("id", F.when(F.col("outcome") == "no_id", from_key).otherwise(F.col("id")))


def _catalog_languages(catalog: DataFrame) -> DataFrame:
    """A known language per catalog id (the greatest, should an id have several rows)."""
    return catalog.where(_known("language")).groupBy("id").agg(F.max("language").alias("catalog_language"))


def replayed_state(topic: DataFrame, catalog: DataFrame) -> DataFrame:
    """The keyed table from accepted and repaired messages: the last one per id, and whether it was repaired.

    Whether the catalog can supply a language is the same for all messages of an id. So
    each id's messages are first reduced to the last complete one and the last one
    without a language, and only these two meet the catalog.
    """
    record = F.struct(*ARRIVAL_ORDER, *RECORD_FIELDS[1:], (F.col("outcome") != "accepted").alias("repaired"))
    order = F.struct(*ARRIVAL_ORDER)
    lasts = (
        _with_ids(topic, ("partition", "offset"))
        .where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.max_by(F.when(is_accepted(), record), F.when(is_accepted(), order)).alias("complete"),
             F.max_by(F.when(~is_accepted(), record), F.when(~is_accepted(), order)).alias("lacking"))
    )
    lasts = lasts.join(_catalog_languages(catalog), "id", "left")
    mended = F.when(F.col("catalog_language").isNotNull(), F.col("lacking").withField("language", F.col("catalog_language")))
    # Structs compare field by field, so the greater one arrived later; NULL loses.
    return lasts.withColumn("last", F.greatest("complete", mended)).where("last IS NOT NULL").select("id", *[f"last.{c}" for c in [*RECORD_FIELDS[1:], "repaired"]])


def still_rejected(topic: DataFrame, catalog: DataFrame) -> DataFrame:
    """The messages that can't be repaired, with the first reason that still stands."""
    tried = _with_ids(topic, ("partition", "offset", "value")).where(~is_accepted()).withColumn("reason", outcome())
    unreadable = F.col("outcome") == "unreadable"
    tried = tried.withColumn("reason", F.when(unreadable, "unreadable").otherwise(F.col("reason")))
    return tried.join(_catalog_languages(catalog), "id", "left_anti").select("partition", "offset", "key", "value", "reason")


# --- Reference SQL (DuckDB, over views named after the tables) ---------------

_REPAIRED_CTE = f"""{DECODED_MESSAGES_CTE},
judged AS (SELECT *, {OUTCOME_SQL} AS outcome FROM decoded),
named AS (
  SELECT * REPLACE (CASE WHEN outcome = 'no_id' AND regexp_full_match(TRY(decode("key")), '[0-9]+')
                         THEN TRY_CAST(decode("key") AS BIGINT) ELSE id END AS id) FROM judged),
repaired AS (
  SELECT n.* REPLACE (CASE WHEN outcome NOT IN ('accepted', 'unreadable') AND (n.language IS NULL OR n.language IN ('Unknown', 'null'))
                           THEN c.language ELSE n.language END AS language)
  FROM named n LEFT JOIN repo_catalog c ON n.id = c.id)"""

REPLAYED_STATE_SQL = f"""WITH {_REPAIRED_CTE}
SELECT id, name, stars, forks, language, created_at, updated_at, url, outcome <> 'accepted' AS repaired FROM repaired
WHERE id IS NOT NULL AND language IS NOT NULL AND language NOT IN ('Unknown', 'null')
QUALIFY row_number() OVER (PARTITION BY id ORDER BY "offset" DESC, "partition" DESC) = 1"""

STILL_REJECTED_COUNT_SQL = f"""WITH {_REPAIRED_CTE}
SELECT count(*) FROM repaired WHERE NOT coalesce(id IS NOT NULL AND language NOT IN ('Unknown', 'null'), false)"""
