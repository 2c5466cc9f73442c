"""Sequential, in-memory reference implementation of applying uploads, used to verify the Spark jobs."""

import re
from collections import Counter, defaultdict
from typing import NamedTuple

from groundtime.review.sql import STEPS
from groundtime.schemas import RICH_TEXT_FIELDS, SHEET_COLUMNS, WRITABLE_FIELDS
from groundtime.sqltext import non_blank, with_ctes
from tests.compare import connect

_CHILD_NAMES = {"fail_link": "fail_name", "root_link": "root_name", "removal": "part"}
_LINES_SQL = f"""
    SELECT t.*, c.* EXCLUDE (source_file, row_no, uploaded_at, event_id, chargeable, issue_status), filled
    FROM typed_lines t JOIN child_lines c USING (source_file, row_no)
    JOIN (SELECT source_file, row_no, {non_blank(f"concat({', '.join(SHEET_COLUMNS)})")} IS NOT NULL AS filled
        FROM review_rows) USING (source_file, row_no)
    ORDER BY min(t.uploaded_at) OVER (PARTITION BY source_file), source_file, row_no"""


class AppliedUpload(NamedTuple):
    """Row counts for one upload, and its change counts keyed by (entity, event ID, name, action)."""

    data_rows: int
    failed_rows: int
    changes: Counter


def _strip_html(text):
    return re.sub("<[^>\n]*>", "", re.sub("(?i)<br */?>", " // ", text or ""))


def _patch(record, updates):
    original = dict(record)
    record.update({name: value for name, value in updates.items() if value is not None})
    return record != original


def _first_line_by(lines, key_col):
    return {
        line[key_col]: line for line in reversed(lines) if line[key_col] is not None
    }


def _group_by(rows, key_col):
    groups = defaultdict(list)
    for row in rows:
        groups[row[key_col]].append(row)
    return groups


def _upsert(records, name, values):
    """Upsert into ``records`` by name, in place, and return one action per inserted or changed record."""
    if not (matches := [record for record in records if record["name"] == name]):
        records.append({"name": name, **values})
        return ["inserted"]
    return ["updated" for record in matches if _patch(record, values)]


def _apply_upload(lines, events, codes, children):
    for entity, column in {
        "fail_code": "fail_name",
        "supplier": "supplier_name",
        "root_code": "root_name",
    }.items():
        for name, line in _first_line_by(lines, column).items():
            values = {
                field: line[field]
                for field in ("chapter", "supplier_name")
                if entity == "root_code"
            }
            yield from (
                (entity, None, name, action)
                for action in _upsert(codes[entity], name, values)
            )

    for event_id, event_lines in _group_by(lines, "event_id").items():
        if (event := events.get(event_id)) is None:
            continue
        unedited_fields = [
            name
            for name in RICH_TEXT_FIELDS
            if event_lines[0][name] == _strip_html(event[name])
        ]
        if _patch(
            event,
            {
                name: event_lines[0][name]
                for name in WRITABLE_FIELDS
                if name not in unedited_fields
            },
        ):
            yield "event", event_id, None, "updated"
        for entity, column in _CHILD_NAMES.items():
            records, incoming = children[entity][event_id], _first_line_by(
                event_lines, column
            )
            yield from (
                (entity, event_id, child["name"], "deleted")
                for child in records
                if child["name"] not in incoming
            )
            records[:] = [child for child in records if child["name"] in incoming]
            for name, line in incoming.items():
                values = {
                    f: line[f]
                    for f in ("pn_on", "sn_off", "sn_on", "pool", "rspl")
                    if entity == "removal"
                }
                yield from (
                    (entity, event_id, name, action)
                    for action in _upsert(records, name, values)
                )


def apply_uploads_sequentially(data_dir):
    """Apply the uploads in ``review_rows`` in order, each on top of the last, and return the results by source file."""
    with connect(data_dir) as connection:

        def fetch_rows(query):
            cursor = connection.execute(with_ctes(STEPS, query))
            return [
                dict(zip((column[0] for column in cursor.description), row))
                for row in cursor.fetchall()
            ]

        events = {row["event_id"]: row for row in fetch_rows("FROM downtime_events")}
        codes = {
            "fail_code": fetch_rows("FROM fail_codes"),
            "supplier": fetch_rows("SELECT supplier.name AS name FROM root_codes"),
            "root_code": fetch_rows(
                "SELECT name, ata_chapter AS chapter, supplier.name AS supplier_name FROM root_codes"
            ),
        }
        children = {
            "fail_link": _group_by(
                fetch_rows(
                    "FROM event_fail_codes LEFT JOIN fail_codes USING (fail_code_id)"
                ),
                "event_id",
            ),
            "root_link": _group_by(
                fetch_rows(
                    "FROM event_root_codes LEFT JOIN root_codes USING (root_code_id)"
                ),
                "event_id",
            ),
            "removal": _group_by(fetch_rows("FROM part_removals"), "event_id"),
        }
        uploads = _group_by(fetch_rows(_LINES_SQL), "source_file")
    return {
        source_file: AppliedUpload(
            sum(line["filled"] for line in lines),
            sum(line["filled"] and line["event_id"] not in events for line in lines),
            Counter(_apply_upload(lines, events, codes, children)),
        )
        for source_file, lines in uploads.items()
    }
