"""Match events to flight interruptions and pilot reports.

Every rule is an equi-join, and null keys never match. The ``match_*`` functions return all matching pairs
for the match tables and distribute skewed keys across tasks. The other functions first reduce the lookup
side to one row per key, which avoids the row explosion of a many-to-many join.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, isnotnull, lit, struct, when

from groundtime.feeds.airlines import BUILT_IN
from groundtime.feeds.binding import PILOT_REPORTS_LAYOUT
from groundtime.feeds.spec import BY_KEY, BY_WORK_ORDER, Feeds
from groundtime.operators.joins import all_not_null, lookup_join, pair_up
from groundtime.operators.ordered import keep_first
from groundtime.schemas import ROW_ID

DEFECT_KEY = ["event_date", "registration", "ata_key"]
# The event columns required for matching.
MATCH_COLUMNS = [*ROW_ID, "feed", "reference_month", *DEFECT_KEY, "log_number"]
_RULE_KEY = ["feed", "reference_month", "rule", "match_key"]
_REPORT_KEY = ["source_file", "report_date", "registration", "ata_key"]


class MatchTables(NamedTuple):
    """Interruption and pilot report matches in a shared schema, with the matched record's id as ``match_id``."""

    interruptions: DataFrame
    pilot_reports: DataFrame

    def stacked(self) -> DataFrame:
        """Union the two tables, adding a ``kind`` discriminator column."""
        interruptions = self.interruptions.withColumn("kind", lit("interruption"))
        combined = interruptions.unionByName(
            self.pilot_reports.withColumn("kind", lit("pilot_report"))
        )
        return combined.select(
            *ROW_ID,
            "kind",
            *(name for name in self.interruptions.columns if name not in ROW_ID),
        )


def _uses_rule(feeds: Feeds, rule: str) -> Column:
    return feeds.having(lambda feed: rule in feed.match_rules).includes_row()


def _explode_by_rule(df: DataFrame, feeds: Feeds, work_order_column: str) -> DataFrame:
    """Explode each row into one row per applicable match rule, so that all rules share one equi-join."""

    def build_rule_key(rule: str, columns: list[str]) -> Column:
        key = array(*(col(name).cast("string") for name in columns))
        is_applicable = _uses_rule(feeds, rule) & all_not_null(columns)
        return when(
            is_applicable, struct(lit(rule).alias("rule"), key.alias("match_key"))
        )

    exploded_keys = inline(
        array(
            build_rule_key(BY_WORK_ORDER, [work_order_column]),
            build_rule_key(BY_KEY, DEFECT_KEY),
        )
    )
    return df.select("*", exploded_keys).filter(isnotnull("rule"))


def match_interruptions(
    events: DataFrame, interruptions: DataFrame, feeds: Feeds = BUILT_IN
) -> DataFrame:
    """Join events to interruptions of the same feed and month using the feed's match rules, one row per pair.

    A pair that satisfies both rules is returned once, under the work-order rule.
    """
    exploded = _explode_by_rule(interruptions, feeds, "work_order")
    keyed_interruptions = exploded.select(
        *_RULE_KEY, "problem_id", "work_order", "problem_text", "action_text"
    ).distinct()
    is_work_order_match = _uses_rule(feeds, BY_WORK_ORDER) & (
        col("log_number") == col("work_order")
    )
    is_duplicate = ((col("rule") == BY_KEY) & is_work_order_match).eqNullSafe(True)
    keyed_events = _explode_by_rule(
        events.select(*MATCH_COLUMNS, "event_text"), feeds, "log_number"
    )
    return pair_up(
        keyed_events, keyed_interruptions, _RULE_KEY, right_keys=exploded
    ).filter(~is_duplicate)


def problem_id_range(
    events: DataFrame, interruptions: DataFrame, feeds: Feeds = BUILT_IN
) -> DataFrame:
    """Return each matched event's minimum and maximum problem id as ``problem_id`` and ``highest_problem_id``."""
    id_range_by_key = (
        _explode_by_rule(interruptions, feeds, "work_order")
        .groupBy(_RULE_KEY)
        .agg(F.min("problem_id").alias("lowest"), F.max("problem_id").alias("highest"))
    )
    return (
        lookup_join(
            _explode_by_rule(events, feeds, "log_number"),
            id_range_by_key,
            _RULE_KEY,
            "inner",
        )
        .groupBy(ROW_ID)
        .agg(
            F.min("lowest").alias("problem_id"),
            F.max("highest").alias("highest_problem_id"),
        )
    )


def find_unmatched_interruptions(
    interruptions: DataFrame, events: DataFrame, feeds: Feeds = BUILT_IN
) -> DataFrame:
    """Return the distinct interruptions that have no matching event."""
    event_keys = (
        _explode_by_rule(events, feeds, "log_number").select(_RULE_KEY).distinct()
    )
    distinct_interruptions = interruptions.distinct()
    matched = lookup_join(
        _explode_by_rule(distinct_interruptions, feeds, "work_order"),
        event_keys,
        _RULE_KEY,
        "left_semi",
    )
    return distinct_interruptions.join(matched, "problem_id", "left_anti")


def _with_report_join_keys(events: DataFrame, feeds: Feeds) -> DataFrame:
    """Filter events to feeds with pilot reports and add join keys in the reports' format."""
    report_feeds = feeds.having(PILOT_REPORTS_LAYOUT)
    registration = report_feeds.choose(
        lambda feed: feed.report_registration,
        lambda convert: convert(col("registration")),
    )
    join_keys = {"registration": registration, "report_date": col("event_date")}
    return events.filter(report_feeds.includes_row()).withColumns(join_keys)


def match_reports(
    events: DataFrame, reports: DataFrame, feeds: Feeds = BUILT_IN
) -> DataFrame:
    """Join events to pilot reports on workbook, date, registration and ATA chapter, one row per pair."""
    return pair_up(
        _with_report_join_keys(events, feeds), reports.drop("feed"), _REPORT_KEY
    )


def first_report(
    events: DataFrame, reports: DataFrame, feeds: Feeds = BUILT_IN
) -> DataFrame:
    """Inner-join each event to its matching pilot report with the lowest row number."""
    first_reports = keep_first(reports.drop("feed"), _REPORT_KEY, ["report_row_no"])
    return lookup_join(
        _with_report_join_keys(events, feeds), first_reports, _REPORT_KEY, "inner"
    )


def to_match_table(
    matches: DataFrame,
    match_id_column: str,
    description_column: str,
    action_column: str,
) -> DataFrame:
    """Project matches to the match table schema, which puts both records' text side by side for analyst review."""
    return matches.select(
        *ROW_ID,
        col(match_id_column).alias("match_id"),
        "feed",
        "reference_month",
        "rule" if "rule" in matches.columns else lit(BY_KEY).alias("rule"),
        "event_text",
        col(description_column).alias("matched_description"),
        col(action_column).alias("matched_action"),
    )
