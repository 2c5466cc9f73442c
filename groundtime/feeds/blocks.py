"""Parse sheets where each event is a block: a head row with the event fields, then one row per downtime cause."""

from collections.abc import Sequence
from operator import attrgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    isnotnull,
    lit,
    lower,
    sort_array,
    struct,
    when,
)

from groundtime.feeds.airlines import BUILT_IN
from groundtime.feeds.binding import bind_rows
from groundtime.feeds.spec import Cause, Feeds
from groundtime.functions.numbers import mean_percent, plain_number
from groundtime.functions.text import non_blank
from groundtime.operators.joins import lookup_join
from groundtime.operators.ordered import forward_fill
from groundtime.runtime.scratch import materialize
from groundtime.schemas import SHARE_FIELDS

HAS_BLOCKS = attrgetter("causes")


def share_field(category: Column, causes: Sequence[Cause]) -> Column:
    """Map a lowercase category label to its share field name, or null if no cause matches."""
    conditions = (
        category == cause.label if cause.exact else category.contains(cause.label)
        for cause in causes
    )
    return coalesce(
        *(
            when(condition, cause.share_field)
            for condition, cause in zip(conditions, causes)
        )
    )


def extract_cause_rows(
    sheet_rows: DataFrame, feeds: Feeds = BUILT_IN, files: DataFrame | None = None
) -> DataFrame:
    """Return all data rows of the block sheets with their category, share and comment. Invalid shares default to 0."""
    feeds = feeds.having(HAS_BLOCKS)
    category = lower("category")
    return bind_rows(
        sheet_rows, feeds, trim=("registration", "category", "share"), files=files
    ).select(
        "source_file",
        "row_no",
        "registration",
        category.alias("category"),
        feeds.choose(HAS_BLOCKS, lambda causes: share_field(category, causes)).alias(
            "share_field"
        ),
        coalesce(plain_number(col("share")), lit(0.0)).alias("share"),
        "comment",
    )


def assign_blocks(cause_rows: DataFrame) -> DataFrame:
    """Forward-fill each block's ``head_row_no`` and ``registration``, dropping rows before the first block."""
    block_head = when(isnotnull("registration"), struct("row_no", "registration"))
    return (
        forward_fill(
            cause_rows.withColumn("head", block_head), ["source_file"], "row_no", "head"
        )
        .filter(isnotnull("head"))
        .withColumns(
            {
                "head_row_no": col("head.row_no"),
                "registration": col("head.registration"),
            }
        )
        .drop("head")
    )


def _mean_shares(decimals: int | None = None) -> list[Column]:
    shares = {
        name: when(col("share_field") == name, col("share")) for name in SHARE_FIELDS
    }
    return [mean_percent(share, decimals).alias(name) for name, share in shares.items()]


def aggregate_blocks(cause_rows: DataFrame) -> DataFrame:
    """Aggregate each block's five cause shares (in percent) and comments (in row order), keyed by head row number."""
    comments = sort_array(
        collect_list(when(isnotnull("comment"), struct("row_no", "comment")))
    )
    return (
        assign_blocks(cause_rows)
        .groupBy("source_file", "head_row_no")
        .agg(
            *_mean_shares(),
            non_blank(array_join(comments["comment"], "")).alias("comments")
        )
        .withColumnRenamed("head_row_no", "row_no")
    )


def shares_by_aircraft(cause_rows: DataFrame) -> DataFrame:
    """Compute mean cause shares per file and aircraft, across all of that aircraft's blocks."""
    block_count = count_if(col("row_no") == col("head_row_no")).alias("blocks")
    return (
        assign_blocks(cause_rows)
        .groupBy("source_file", "registration")
        .agg(block_count, *_mean_shares(decimals=9))
    )


def count_categories(cause_rows: DataFrame) -> DataFrame:
    """Count the distinct categories in each file, which gives the expected number of rows per block."""
    return cause_rows.groupBy("source_file").agg(
        count_distinct("category").alias("expected_rows")
    )


def check_block_shapes(cause_rows: DataFrame) -> DataFrame:
    """Compare each block's row and category counts to the expected count. A mismatch means missing or extra rows."""
    cause_rows = materialize(
        cause_rows.select("source_file", "row_no", "registration", "category")
    )
    blocks = (
        assign_blocks(cause_rows)
        .groupBy("source_file", "head_row_no", "registration")
        .agg(
            F.max("row_no").alias("last_row_no"),
            count("*").alias("block_rows"),
            count_distinct("category").alias("block_categories"),
        )
        .withColumnRenamed("head_row_no", "row_no")
    )
    expected_rows = col("expected_rows")
    is_regular = (col("block_rows") == expected_rows) & (
        col("block_categories") == expected_rows
    )
    return lookup_join(
        blocks, count_categories(cause_rows), ["source_file"]
    ).withColumn("regular", is_regular)
