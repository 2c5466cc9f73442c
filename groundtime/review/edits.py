"""Extract the edits from a review sheet, deduplicated to one edit per record."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from groundtime.functions.identifiers import (
    ata_two_digit,
    clean_code_name,
    scrub_part_number,
)
from groundtime.functions.text import has_text
from groundtime.operators.joins import all_not_null
from groundtime.operators.ordered import keep_first
from groundtime.operators.shaping import extract_child
from groundtime.review.sheet import cast_sheet_columns
from groundtime.schemas import ROW_ID, WRITABLE_FIELDS


class Edits:
    """The edits in ``review_rows``. When rows conflict, the first by file and row number takes precedence.

    If ``group_by`` columns are given, each group of rows is treated as a separate sheet. Only the event fields
    listed in ``fields`` are edited.
    """

    def __init__(
        self,
        review_rows: DataFrame,
        group_by: Sequence[str] = (),
        fields: Sequence[str] = WRITABLE_FIELDS,
    ):
        self.fields = tuple(fields)
        self._rows = review_rows
        self._per = list(group_by)
        self._line = list(dict.fromkeys([*group_by, *ROW_ID, "event_id"]))

    def _child(self, child: str) -> DataFrame:
        child_columns = (
            name for name in self._rows.columns if name.startswith(f"{child}__")
        )
        return extract_child(
            cast_sheet_columns(self._rows.select(*self._line, *child_columns)),
            child,
            keep=self._line,
        )

    def _distinct(self, df: DataFrame, *keys: str) -> DataFrame:
        return df.filter(all_not_null(keys)).select(*self._per, *keys).distinct()

    def _first(
        self, df: DataFrame, keys: Sequence[str], fields: Sequence[str]
    ) -> DataFrame:
        output_columns = list(dict.fromkeys([*self._per, *keys, *fields]))
        valid_rows = df.filter(all_not_null(keys)).select(
            *dict.fromkeys([*output_columns, *ROW_ID])
        )
        return keep_first(valid_rows, [*self._per, *keys], ROW_ID).select(
            output_columns
        )

    @cached_property
    def _root_cells(self) -> DataFrame:
        return self._child("root_code").withColumns(
            {
                "name": clean_code_name(col("name")),
                "ata_chapter": ata_two_digit(col("ata_chapter")),
                "supplier_name": clean_code_name(col("supplier__name")),
            }
        )

    @cached_property
    def event_ids(self) -> DataFrame:
        """Distinct event IDs in the sheet, including those that only appear in rows without a code."""
        return self._distinct(
            cast_sheet_columns(self._rows.select(self._line)), "event_id"
        )

    @cached_property
    def patches(self) -> DataFrame:
        """Each event's writable fields, with the ``source_file`` and ``row_no`` that they come from."""
        rows_with_id = self._rows.filter(has_text("event_id"))
        return cast_sheet_columns(
            self._first(rows_with_id, ["event_id"], [*ROW_ID, *self.fields]),
            self.fields,
        )

    @cached_property
    def fail_codes(self) -> DataFrame:
        """Distinct fail-code names, exactly as entered."""
        return self._distinct(self._child("fail_code"), "name")

    @cached_property
    def fail_links(self) -> DataFrame:
        """The fail-code names that each event should have."""
        return self._distinct(self._child("fail_code"), "event_id", "name")

    @cached_property
    def suppliers(self) -> DataFrame:
        """Normalized supplier names."""
        return self._distinct(
            self._root_cells.withColumn("name", col("supplier_name")), "name"
        )

    @cached_property
    def root_codes(self) -> DataFrame:
        """Normalized root-code names with their ATA chapter and supplier."""
        return self._first(self._root_cells, ["name"], ["ata_chapter", "supplier_name"])

    @cached_property
    def root_links(self) -> DataFrame:
        """The root-code names that each event should have."""
        return self._distinct(self._root_cells, "event_id", "name")

    @cached_property
    def removals(self) -> DataFrame:
        """The removals that each event should have, one per part number."""
        normalized_columns = {
            name: scrub_part_number(col(name))
            for name in ("name", "pn_on", "sn_off", "sn_on")
        }
        removal_rows = self._child("removal").withColumns(normalized_columns)
        return self._first(
            removal_rows,
            ["event_id", "name"],
            ["pn_on", "sn_off", "sn_on", "pool", "rspl"],
        )
