"""Similarity matching and theme extraction for the narratives of uncoded events."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    lit,
    lower,
    regexp_extract_all,
    struct,
    when,
)

from groundtime.functions.identifiers import ata_key
from groundtime.functions.numbers import null_if_negative, total
from groundtime.functions.text import plain_text, words
from groundtime.operators.joins import flag_members
from groundtime.operators.ordered import keep_first
from groundtime.operators.similarity import find_similar_matches
from groundtime.runtime.scratch import materialize
from groundtime.schemas import SCHEMAS

_PHRASE_LENGTHS = (1, 2, 3, 4)


def _flag_coded_events(events: DataFrame, fail_links: DataFrame) -> DataFrame:
    return flag_members(
        events, fail_links.filter(isnotnull("fail_code_id")), ["event_id"], "coded"
    )


def find_similar_coded_events(
    events: DataFrame, fail_links: DataFrame, threshold: float = 0.7
) -> DataFrame:
    """Match each uncoded event to a coded event whose description has a word overlap of at least ``threshold``."""
    tokenized = _flag_coded_events(events, fail_links).select(
        "event_id", words(plain_text("event_description")), "coded"
    )
    matches = find_similar_matches(
        tokenized.toDF("id", "tokens", "is_target"), threshold
    )
    return matches.toDF("event_id", "similar_event_id", "similarity")


def extract_ngrams(text: Column | str, length: int) -> Column:
    """Extract all n-grams of ``length`` space-separated words. N-grams never span punctuation or numbers."""
    return regexp_extract_all(
        text, lit(rf"(?<!\p{{L}})(?=(\p{{L}}++(?: \p{{L}}++){{{length - 1}}}))"), 1
    )


def _if_uncoded(column: str) -> Column:
    return when(~col("coded"), col(column))


def _explode_phrases() -> Column:
    return explode(
        array_distinct(concat(*(extract_ngrams("text", n) for n in _PHRASE_LENGTHS)))
    ).alias("theme")


def _find_chapter_specific_phrases(
    narratives: DataFrame, min_events: int, min_focus: float
) -> DataFrame:
    """Return recurring phrases with their most frequent ATA chapter and its share of their events (``focus``)."""
    mentions = narratives.filter(isnotnull("ata_key")).select(
        "ata_key", _explode_phrases()
    )
    chapter_counts = mentions.groupBy("theme", "ata_key").count()
    support = col("main.count")
    return (
        chapter_counts.groupBy("theme")
        .agg(
            F.sum("count").alias("seen"),
            F.max(struct("count", "ata_key")).alias("main"),
        )
        .select(
            "theme",
            "main.ata_key",
            support.alias("support"),
            (support / col("seen")).alias("focus"),
        )
        .filter((col("support") >= min_events) & (col("focus") >= min_focus))
    )


def find_uncoded_themes(
    events: DataFrame,
    fail_links: DataFrame,
    min_events: int = 3,
    min_focus: float = 0.8,
) -> DataFrame:
    """Find recurring failure-related phrases in uncoded events, as candidates for new fail codes.

    Boilerplate such as "crew reported" occurs in every ATA chapter, while component names are specific to
    one. A phrase therefore qualifies as a theme if at least ``min_focus`` of its events share a chapter, so no
    stop word list is needed. Each event is assigned to one theme: the phrase with the highest support times
    length. ``coded_events`` counts the events with that theme that analysts have already coded.
    """
    narratives = materialize(
        _flag_coded_events(events, fail_links).select(
            "event_id",
            "coded",
            "aircraft_id",
            "reference_month",
            null_if_negative(col("downtime_hours")).alias("hours"),
            ata_key("ata_chapter").alias("ata_key"),
            lower(plain_text("event_description")).alias("text"),
        )
    )
    themes = materialize(
        _find_chapter_specific_phrases(narratives, min_events, min_focus)
    )
    candidates = narratives.select("event_id", _explode_phrases()).join(themes, "theme")
    event_themes = keep_first(
        candidates, ["event_id"], [-col("support") * F.length("theme"), "theme"]
    )
    return (
        event_themes.join(narratives.drop("ata_key"), "event_id")
        .groupBy("theme", "ata_key", "focus")
        .agg(
            count(_if_uncoded("event_id")).alias("uncoded_events"),
            count_if("coded").alias("coded_events"),
            count_distinct(_if_uncoded("aircraft_id")).alias("aircraft"),
            total(_if_uncoded("hours")).alias("downtime_hours"),
            F.min(_if_uncoded("reference_month")).alias("first_month"),
            F.max(_if_uncoded("reference_month")).alias("last_month"),
            F.min(_if_uncoded("event_id")).alias("example_event_id"),
        )
        .filter(col("uncoded_events") >= min_events)
    )


def similar_coded_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load events and match each uncoded event to a coded event with a near-duplicate description, if any."""
    events = spark.read.schema(SCHEMAS["downtime_events"]).parquet(
        f"{data_dir}/downtime_events.parquet"
    )
    fail_links = spark.read.schema(SCHEMAS["event_fail_codes"]).parquet(
        f"{data_dir}/event_fail_codes.parquet"
    )
    return find_similar_coded_events(events, fail_links)


def narrative_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report recurring failure themes in uncoded events, with ATA chapter, event and aircraft counts, and downtime."""
    events = spark.read.schema(SCHEMAS["downtime_events"]).parquet(
        f"{data_dir}/downtime_events.parquet"
    )
    fail_links = spark.read.schema(SCHEMAS["event_fail_codes"]).parquet(
        f"{data_dir}/event_fail_codes.parquet"
    )
    return find_uncoded_themes(events, fail_links)
