"""Three-way merge of uploads based on the same export.

Every sheet row contains all of its event's fields and codes, edited or not. If applied sequentially, one analyst's
sheet would therefore revert another's edits. The merge diffs each upload against the exported snapshot and applies
only the differences.

All three sides (the export, the uploads and the current store) are unpivoted into *cells*: one value of one field of
one record. The ``listed`` field marks that a link or removal is present on the sheet. A single aggregation then finds
which sides contain each value, so an event with many uploads is partially aggregated per task, never joined to them.
"""

from collections.abc import Mapping, Sequence
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    collect_list,
    count_if,
    inline,
    isnotnull,
    lit,
    map_from_entries,
    struct,
    when,
)

from groundtime.functions.identifiers import (
    ata_two_digit,
    clean_code_name,
    scrub_part_number,
)
from groundtime.functions.text import non_blank, plain_text
from groundtime.operators.changes import filter_by_parents
from groundtime.operators.joins import lookup_join
from groundtime.operators.shaping import union_tables
from groundtime.review.replay import (
    CHILD_KEY,
    REMOVAL_FIELDS,
    ROOT_CODE_FIELDS,
    UPLOAD_ORDER,
    NetEdits,
)
from groundtime.review.sheet import join_links_to_codes
from groundtime.review.sync import ENTITIES
from groundtime.runtime.scratch import materialize, run_concurrently
from groundtime.schemas import EVENT_FIELDS, RICH_TEXT_FIELDS, SCHEMAS, WRITABLE_FIELDS
from groundtime.sources.tables import Tables

APPLIED = "applied"
CONTESTED = "contested"
HELD = "held"
ALREADY_STORED = "already_stored"

LISTED = "listed"
_CELL_KEY = [*CHILD_KEY, "field"]


def _cells(
    records: Mapping[str, DataFrame],
    fields: Sequence[str],
    carry: Sequence[str],
    shown: bool,
) -> DataFrame:
    """Unpivot each entity's records into non-null cells. If ``shown`` is true, also emit rich text as plain text.

    Key columns that do not apply to an entity are set to an empty string, so joins need not be null-safe.
    """
    fields_by_entity = {
        "event": fields,
        "removal": REMOVAL_FIELDS,
        "root_code": ROOT_CODE_FIELDS,
    }

    def unpivot_entity(entity: str, df: DataFrame) -> DataFrame:
        field_values = [
            (name, col(name).cast("string"))
            for name in fields_by_entity.get(entity, ())
        ]
        if entity != "root_code":
            field_values.append((LISTED, lit("true")))
        if entity == "event" and shown:
            field_values += [
                (name, plain_text(name)) for name in fields if name in RICH_TEXT_FIELDS
            ]
        names, values = zip(*field_values)
        key_columns = (
            name if name in ENTITIES[entity].natural_key else lit("").alias(name)
            for name in CHILD_KEY[1:]
        )
        pairs = arrays_zip(
            lit(list(names)).alias("field"), array(*values).alias("value")
        )
        return df.select(*key_columns, *carry, inline(pairs))

    cells = union_tables(
        {entity: unpivot_entity(entity, df) for entity, df in records.items()}, "entity"
    )
    return cells.filter(isnotnull("event_id") & isnotnull("value"))


def _get_stored_cells(
    tables: Tables, named: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Return the cells of all root codes and the events in ``named``, normalized to match an unedited upload.

    ``name`` is null when normalization leaves nothing of the record's ``stored_name``.
    """

    def read_for_events(table: str) -> DataFrame:
        return filter_by_parents(tables(table), named, "event_id")

    def read_links(code_type: str) -> DataFrame:
        joined = join_links_to_codes(
            read_for_events(f"event_{code_type}s"),
            tables(f"{code_type}s").select(f"{code_type}_id", "name"),
            code_type,
        )
        return joined.withColumnRenamed(f"{code_type}__name", "name")

    def normalize(df: DataFrame, **columns: Column) -> DataFrame:
        return df.withColumns({"stored_name": col("name"), **columns})

    code_name = clean_code_name(col("name"))
    part_identifiers = {
        name: scrub_part_number(non_blank(col(name)))
        for name in ("name", "pn_on", "sn_off", "sn_on")
    }
    records = {
        "event": normalize(read_for_events("downtime_events")),
        "fail_link": normalize(read_links("fail_code"), name=non_blank(col("name"))),
        "root_link": normalize(read_links("root_code"), name=code_name),
        "removal": normalize(read_for_events("part_removals"), **part_identifiers),
        "root_code": normalize(
            tables("root_codes"),
            name=code_name,
            ata_chapter=ata_two_digit(col("ata_chapter")),
            supplier_name=clean_code_name(col("supplier.name")),
        ),
    }
    return materialize(_cells(records, fields, ["stored_name"], shown=True))


def _diff_against_export(
    uploaded: DataFrame, exported: DataFrame, stored: DataFrame
) -> DataFrame:
    """Return each value not in the export, with its ``uploads`` count, ``last`` upload and ``is_stored`` flag."""
    side = col("side")
    cell_values = materialize(
        union_tables({"sent": uploaded, "exported": exported, "stored": stored}, "side")
        .filter(isnotnull("name"))
        .groupBy(*_CELL_KEY, "value")
        .agg(
            bool_or(side == "exported").alias("is_exported"),
            bool_or(side == "stored").alias("is_stored"),
            count_if(side == "sent").alias("uploads"),
            F.max(struct(*UPLOAD_ORDER)).alias("last"),
        )
    )
    is_presence_marker = col("field") == LISTED
    is_event_marker = is_presence_marker & (col("entity") == "event")
    event_upload_counts = cell_values.filter(is_event_marker & col("is_stored")).select(
        "event_id", col("uploads").alias("event_uploads")
    )
    valid_cells = lookup_join(
        cell_values.filter(~is_event_marker), event_upload_counts, ["event_id"]
    )
    valid_cells = valid_cells.filter(
        isnotnull("event_uploads") | (col("entity") == "root_code")
    )

    # Each upload that includes an event but omits one of its exported child records counts as a delete.
    delete_columns = {
        "value": lit("false"),
        "is_stored": ~col("is_stored"),
        "uploads": col("event_uploads") - col("uploads"),
        "last": lit(None),
    }
    deletes = valid_cells.filter(is_presence_marker & col("is_exported")).withColumns(
        delete_columns
    )
    return (
        valid_cells.filter(~col("is_exported"))
        .union(deletes)
        .filter((col("uploads") > 0) | col("is_stored"))
    )


def _resolve_conflicts(diffs: DataFrame) -> DataFrame:
    """Return one row per edited cell with its latest uploaded ``value`` and its merge ``status``."""
    is_uploaded = col("uploads") > 0
    is_delete = (col("field") == LISTED) & (col("value") == "false")
    cells = diffs.groupBy(_CELL_KEY).agg(
        F.max(
            when(
                is_uploaded,
                struct("last", "value", "is_stored", is_delete.alias("is_drop")),
            )
        ).alias("edit"),
        F.sum("uploads").alias("uploads"),
        count_if(is_uploaded).alias("rival_values"),
        bool_or("is_stored").alias("changed_since"),
        bool_or(is_delete & col("is_stored")).alias("deleted_since"),
    )
    # Each window partition has at most one row per field.
    record_window = Window.partitionBy(CHILD_KEY)
    deletes_edited_record = col("edit.is_drop") & bool_or(col("field") != LISTED).over(
        record_window
    )
    status = (
        when(col("edit.is_stored"), ALREADY_STORED)
        .when(
            col("changed_since")
            | bool_or("deleted_since").over(record_window)
            | deletes_edited_record,
            HELD,
        )
        .when(col("rival_values") > 1, CONTESTED)
        .otherwise(APPLIED)
    )
    resolved = cells.select(
        *_CELL_KEY,
        "edit.value",
        "edit.last.source_file",
        "uploads",
        status.alias("status"),
    )
    return resolved.filter(col("uploads") > 0)


class MergedEdits(NetEdits):
    """The differences between ``review_rows`` and the ``exported`` tables, as edits to the ``stored`` tables.

    Each file is a separate upload, parsed as in ``Edits``. Rows for unknown events can only edit root codes.
    """

    def __init__(
        self,
        review_rows: DataFrame,
        exported: Tables,
        stored: Tables,
        fields: Sequence[str] = WRITABLE_FIELDS,
    ):
        super().__init__(review_rows, fields)
        event_ids = materialize(review_rows.select("event_id").distinct())
        upload_edits = self.each
        uploaded_records = {
            "event": upload_edits.patches,
            "fail_link": upload_edits.fail_links,
            "root_link": upload_edits.root_links,
            "removal": upload_edits.removals,
            "root_code": upload_edits.root_codes,
        }
        # If the store has not changed since the export, it is read once for both sides.
        uploaded_cells, *snapshots = run_concurrently(
            review_rows.sparkSession,
            lambda: materialize(
                _cells(uploaded_records, fields, UPLOAD_ORDER, shown=False)
            ),
            *(
                partial(_get_stored_cells, tables, event_ids, fields)
                for tables in dict.fromkeys([exported, stored])
            ),
        )
        self._stored = snapshots[-1]
        self._decided = materialize(
            _resolve_conflicts(
                _diff_against_export(uploaded_cells, snapshots[0], self._stored)
            )
        )

    @cached_property
    def outcomes(self) -> DataFrame:
        """Each edited cell with its latest ``value`` and ``source_file``, its ``uploads`` count and its ``status``.

        ``applied`` edits are written, as are ``contested`` ones, where uploads conflict and the last write wins.
        ``held`` edits are not: the stored cell changed or the record was deleted after the export, or an upload
        deletes a removal that someone else edited. A delete has no ``source_file``, as it is implied by a missing row.
        """
        return self._decided.replace("", None, ["event_id", "name"])

    @cached_property
    def _accepted(self) -> DataFrame:
        """The ``values`` to write to each record, as a map keyed by field name."""
        values = map_from_entries(collect_list(struct("field", "value"))).alias(
            "values"
        )
        return materialize(
            self._decided.filter(col("status").isin(APPLIED, CONTESTED))
            .groupBy(CHILD_KEY)
            .agg(values)
        )

    def _edited(self, entity: str) -> DataFrame:
        return self._accepted.filter(col("entity") == entity)

    def _added(self, entity: str) -> DataFrame:
        return (
            self._edited(entity)
            .filter(col("values")[LISTED] == "true")
            .select("name")
            .distinct()
        )

    @cached_property
    def event_ids(self) -> DataFrame:
        """IDs of the events with at least one accepted edit."""
        return (
            self._accepted.filter(col("entity") != "root_code")
            .select("event_id")
            .distinct()
        )

    @cached_property
    def patches(self) -> DataFrame:
        """One patch per event, with unedited fields set to null."""
        typed_columns = (
            col("values")[name].cast(EVENT_FIELDS[name]).alias(name)
            for name in self.fields
        )
        return self._edited("event").select("event_id", *typed_columns)

    @cached_property
    def fail_codes(self) -> DataFrame:
        """The fail-code names referenced by added links."""
        return self._added("fail_link")

    @cached_property
    def suppliers(self) -> DataFrame:
        """Distinct supplier names from accepted root-code edits."""
        return (
            self._edited("root_code")
            .select(col("values")["supplier_name"].alias("name"))
            .dropna()
            .distinct()
        )

    @cached_property
    def root_codes(self) -> DataFrame:
        """The edited root codes under their stored names, plus those referenced by added links."""
        name_mapping = (
            self._stored.filter(col("entity") == "root_code")
            .select("name", "stored_name")
            .distinct()
        )
        values = (col("values")[name].alias(name) for name in ROOT_CODE_FIELDS)
        edited = self._edited("root_code").join(name_mapping, "name", "left")
        edited = edited.select(coalesce("stored_name", "name").alias("name"), *values)
        return edited.join(self._added("root_link"), "name", "full")

    @cached_property
    def _children(self) -> DataFrame:
        """The links and removals after applying inserts and deletes, with only their edited fields populated."""
        stored_keys = (
            self._stored.filter(col("field") == LISTED)
            .select(*CHILD_KEY, "stored_name")
            .distinct()
        )
        removal_schema = SCHEMAS["part_removals"]
        values = (
            col("values")[name].cast(removal_schema[name].dataType).alias(name)
            for name in REMOVAL_FIELDS
        )
        return materialize(
            stored_keys.join(self._accepted, CHILD_KEY, "full")
            .filter(
                (col("entity") != "event") & ~col("values")[LISTED].eqNullSafe("false")
            )
            .withColumns(
                {"name": coalesce("stored_name", "name"), "renewed": lit(False)}
            )
            .filter(isnotnull("name"))
            .select(*CHILD_KEY, *values, "renewed")
        )
