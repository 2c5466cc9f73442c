"""Compute the net effect of applying multiple uploads sequentially.

Looping over uploads would scan the store once per upload. Instead, their edits are compacted into a single set
using a fixed number of aggregations, regardless of the number of uploads.
"""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, max_by, struct, when

from groundtime.functions.records import labels_where
from groundtime.functions.text import plain_text
from groundtime.operators.joins import lookup_join, disable_broadcast
from groundtime.operators.ordered import chunk_by_range, add_row_index
from groundtime.operators.shaping import union_tables
from groundtime.review.edits import Edits
from groundtime.runtime.scratch import materialize
from groundtime.schemas import RICH_TEXT_FIELDS, WRITABLE_FIELDS

UPLOAD_ORDER = ["uploaded_at", "source_file"]

REMOVAL_FIELDS = ["pn_on", "sn_off", "sn_on", "pool", "rspl"]
ROOT_CODE_FIELDS = ["ata_chapter", "supplier_name"]
# Composite key of the link or removal that a sheet row refers to.
CHILD_KEY = ["entity", "event_id", "name"]


def _latest_value(name: str, condition: Column) -> Column:
    return max_by(name, when(condition, struct(*UPLOAD_ORDER)))


def latest_value_aggs(fields: Sequence[str]) -> list[Column]:
    """Build aggregate expressions for each field's latest non-null value, in upload order."""
    return [_latest_value(name, isnotnull(name)).alias(name) for name in fields]


def compact_patches(
    patches: DataFrame, fields: Sequence[str] = WRITABLE_FIELDS
) -> DataFrame:
    """Return one patch per event with its ``uploads`` count, latest values and ``rewritten`` rich-text fields.

    An upload that only repeats the previous value as plain text preserves that value's markup. Plain text
    has no markup to lose, so only the previous distinct value needs to be checked.
    """
    latest = patches.groupBy("event_id").agg(
        count("*").alias("uploads"), *latest_value_aggs(fields)
    )
    if not (rich_text_fields := [name for name in fields if name in RICH_TEXT_FIELDS]):
        return latest
    with_latest = lookup_join(
        patches,
        disable_broadcast(latest).select(
            "event_id", struct(*rich_text_fields).alias("last")
        ),
        ["event_id"],
    )
    previous_aggs = (
        _latest_value(name, col(name) != col(f"last.{name}")).alias(name)
        for name in rich_text_fields
    )
    previous = disable_broadcast(
        with_latest.groupBy("event_id").agg(struct(*previous_aggs).alias("earlier"))
    )
    previous_values = {name: col(f"earlier.{name}") for name in rich_text_fields}
    final_values = {
        name: coalesce(when(plain_text(text) == col(name), text), name)
        for name, text in previous_values.items()
    }
    rewritten_fields = labels_where(
        {name: text.isNotNull() for name, text in previous_values.items()}
    )
    return (
        latest.join(previous, "event_id")
        .withColumns({**final_values, "rewritten": rewritten_fields})
        .drop("earlier")
    )


class NetEdits:
    """The net edits from applying each ``source_file`` sequentially, ordered by its earliest ``uploaded_at``.

    Exposes the same properties as ``Edits``. The per-upload edits are available in ``each``.
    """

    def __init__(self, review_rows: DataFrame, fields: Sequence[str] = WRITABLE_FIELDS):
        upload_times = review_rows.groupBy("source_file").agg(
            F.min("uploaded_at").alias("uploaded_at")
        )
        timestamped_rows = lookup_join(
            review_rows.drop("uploaded_at"),
            materialize(upload_times),
            ["source_file"],
            "inner",
        )
        self.fields = tuple(fields)
        self.each = Edits(timestamped_rows, UPLOAD_ORDER, fields)

    @cached_property
    def turns(self) -> DataFrame:
        """The uploads that include each event, with a zero-based sequence number in ``turn``."""
        chunks = chunk_by_range(self.each.event_ids, ["event_id"], UPLOAD_ORDER)
        return materialize(add_row_index(chunks, ["event_id"], UPLOAD_ORDER, "turn"))

    @cached_property
    def event_ids(self) -> DataFrame:
        """The uploaded event IDs, each with its ``uploads`` count and ``last_upload``."""
        last_upload = F.max(struct(*UPLOAD_ORDER))["source_file"]
        return self.turns.groupBy("event_id").agg(
            count("*").alias("uploads"), last_upload.alias("last_upload")
        )

    @cached_property
    def single_patches(self) -> DataFrame:
        """One patch per upload and event."""
        return materialize(self.each.patches)

    @cached_property
    def patches(self) -> DataFrame:
        """One compacted patch per event, equivalent to applying its per-upload patches in order."""
        return compact_patches(self.single_patches, self.fields)

    @cached_property
    def fail_codes(self) -> DataFrame:
        """Distinct fail-code names across all uploads."""
        return self.each.fail_codes.select("name").distinct()

    @cached_property
    def suppliers(self) -> DataFrame:
        """Distinct supplier names across all uploads."""
        return self.each.suppliers.select("name").distinct()

    @cached_property
    def root_codes(self) -> DataFrame:
        """Root codes across all uploads, each with its latest non-null ATA chapter and supplier."""
        return self.each.root_codes.groupBy("name").agg(
            *latest_value_aggs(ROOT_CODE_FIELDS)
        )

    @cached_property
    def mentions(self) -> DataFrame:
        """Each upload's links and removals, with the event's ``turn`` and a count of prior omissions in ``absences``.

        An upload that omits a child record deletes it. Occurrences of a child with the same ``absences`` therefore
        form a run of consecutive uploads (gaps and islands), which is one lifecycle of the record.
        """
        children = {
            "fail_link": self.each.fail_links,
            "root_link": self.each.root_links,
            "removal": self.each.removals,
        }
        chunks = chunk_by_range(
            union_tables(children, "entity"), CHILD_KEY, UPLOAD_ORDER
        )
        indexed = add_row_index(chunks, CHILD_KEY, UPLOAD_ORDER, "mention")
        upload_sequence = disable_broadcast(self.turns.drop("uploaded_at"))
        joined = lookup_join(
            indexed, upload_sequence, ["event_id", "source_file"], "inner"
        )
        return materialize(
            joined.withColumn("absences", col("turn") - col("mention")).drop("mention")
        )

    @cached_property
    def _children(self) -> DataFrame:
        """The child records in each event's latest upload, aggregated over their final run of consecutive uploads.

        A child omitted by an earlier upload of its event is flagged ``renewed``: values before the gap are discarded.
        """
        aggs = (F.max("turn").alias("last_turn"), *latest_value_aggs(REMOVAL_FIELDS))
        lifecycles = self.mentions.groupBy(*CHILD_KEY, "absences").agg(*aggs)
        with_upload_counts = lookup_join(
            lifecycles, disable_broadcast(self.event_ids), ["event_id"], "inner"
        )
        current = with_upload_counts.filter(col("last_turn") == col("uploads") - 1)
        return materialize(
            current.select(
                *CHILD_KEY, *REMOVAL_FIELDS, (col("absences") > 0).alias("renewed")
            )
        )

    def _of_entity(self, entity: str, fields: Sequence[str] = ()) -> DataFrame:
        return self._children.filter(col("entity") == entity).select(
            "event_id", "name", *fields, "renewed"
        )

    @cached_property
    def fail_links(self) -> DataFrame:
        """Each event's fail-code names after all uploads are applied."""
        return self._of_entity("fail_link")

    @cached_property
    def root_links(self) -> DataFrame:
        """Each event's root-code names after all uploads are applied."""
        return self._of_entity("root_link")

    @cached_property
    def removals(self) -> DataFrame:
        """Each event's removals after all uploads are applied."""
        return self._of_entity("removal", REMOVAL_FIELDS)
