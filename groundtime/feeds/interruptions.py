"""Filter flight interruptions to those that events can be matched to."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from groundtime.feeds.airlines import BUILT_IN
from groundtime.feeds.spec import Feeds
from groundtime.functions.identifiers import ata_key
from groundtime.functions.text import split_problem_action, trimmed


@dataclass(frozen=True)
class Scope:
    """Filter criteria that select this fleet's records from the interruption view."""

    record_type: str = "INTER"
    market: str = "C"
    projects: tuple[str, ...] = ("1902", "1952")


def filter_in_scope(
    interruptions: DataFrame,
    feeds: Feeds = BUILT_IN,
    month: date | None = None,
    scope: Scope = Scope(),
) -> DataFrame:
    """Return the in-scope interruptions of feeds that have match rules, with join keys and a split narrative.

    Select one feed or pass ``month`` to scan less data: all predicates are pushed down to the source.
    Duplicate rows in the view are retained, since most consumers aggregate them anyway.
    """
    feeds = feeds.having(lambda feed: feed.match_rules)
    airline = col("airline_name")
    filtered = interruptions.filter(
        (col("record_type") == scope.record_type)
        & (col("market") == scope.market)
        & col("project").isin(*scope.projects)
        & airline.isin([feed.airline for feed in feeds])
    )
    if month:
        filtered = filtered.filter(col("reference_month") == month.replace(day=1))
    problem, action = split_problem_action(col("narrative"))
    return filtered.select(
        "problem_id",
        feeds.of_airline(airline).alias("feed"),
        "reference_month",
        "event_date",
        trimmed("registration").alias("registration"),
        ata_key("ata_chapter").alias("ata_key"),
        "ata_subchapter",
        trimmed("work_order").alias("work_order"),
        problem.alias("problem_text"),
        action.alias("action_text"),
    )
