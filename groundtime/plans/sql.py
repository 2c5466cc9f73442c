"""DuckDB SQL queries that reproduce the results of the batch jobs."""

from groundtime.feeds import sql as feeds
from groundtime.plans.amend import AMENDABLE_FIELDS, LINKED_FIELDS
from groundtime.review import sql as review
from groundtime.schemas import (
    EVENT_FIELDS,
    BOOLEAN,
    DOUBLE,
    REVIEW_FIELDS,
    RICH_TEXT_FIELDS,
    SHEET_COLUMNS,
    WRITABLE_FIELDS,
)
from groundtime.sources import sql as sources
from groundtime.sqltext import feed_from_path, non_blank, plain_text, with_ctes


def _final_names_sql(column: str) -> str:
    return f"list_sort(list_distinct(list({column}) FILTER (is_last)))"


def _exported_column_sql(name: str) -> str:
    return (
        f"{plain_text(f'e.{name}')} AS {name}"
        if name in RICH_TEXT_FIELDS
        else f"e.{name}"
    )


def _cell_value_sql(name: str) -> str:
    return (
        f"CASE WHEN {name} THEN 'True' WHEN NOT {name} THEN 'False' END"
        if SHEET_COLUMNS[name] == BOOLEAN
        else name
    )


def _count_remaining_sql(table: str, condition: str = "true") -> str:
    return f"(SELECT count(*) FROM {table} c WHERE c.event_id = e.event_id AND action <> 'deleted' AND {condition})"


def _differs_from_both_sql(
    alias: str, first_alias: str, second_alias: str, name: str
) -> str:
    """Build a predicate that is true when a field in one version of an event differs from both other versions."""
    template = (
        f"round({{}}.{name}, 6)" if EVENT_FIELDS[name] == DOUBLE else f"{{}}.{name}"
    )
    return " AND ".join(
        f"{template.format(alias)} IS DISTINCT FROM {template.format(other)}"
        for other in (first_alias, second_alias)
    )


def _is_correction_sql(name: str, held: bool) -> str:
    """Build a predicate for whether latest version ``l`` corrects a field of stored event ``s`` (source row ``r``)."""
    linked_fields = next((group for group in LINKED_FIELDS if name in group), [name])
    is_edited = " OR ".join(
        _differs_from_both_sql("s", "r", "l", field) for field in linked_fields
    )
    return f"l.{name} IS NOT NULL AND {_differs_from_both_sql('l', 'r', 's', name)} AND ({is_edited}) = {held}"


def _corrected_fields_sql(held: bool) -> str:
    name_exprs = ", ".join(
        f"if({_is_correction_sql(name, held)}, '{name}', NULL)"
        for name in AMENDABLE_FIELDS
    )
    return f"list_filter([{name_exprs}], lambda n: n IS NOT NULL)"


def _amended_column_sql(name: str) -> str:
    return f"if({_is_correction_sql(name, held=False)}, l.{name}, s.{name}) AS {name}"


_EVENT_JOIN_CONDITION = """s.aircraft_id = r.aircraft_id AND s.start_date IS NOT DISTINCT FROM r.start_date
    AND s.start_time IS NOT DISTINCT FROM r.start_time"""

STEPS = {
    **sources.STEPS,
    **feeds.STEPS,
    "ingested_rows": f"""
        SELECT * EXCLUDE (fleet_type), CASE WHEN aircraft_id IS NULL THEN 'unknown_aircraft'
            WHEN fleet_type IS DISTINCT FROM 'E-JET E2' THEN 'out_of_scope'
            WHEN EXISTS (FROM downtime_events s WHERE {_EVENT_JOIN_CONDITION} AND s.source_file = r.source_file)
                AND row_no = min(row_no) OVER (PARTITION BY aircraft_id, start_date, start_time, source_file)
                THEN 'already_loaded'
            WHEN EXISTS (FROM downtime_events s WHERE {_EVENT_JOIN_CONDITION})
                OR row_number() OVER (PARTITION BY aircraft_id, start_date, start_time ORDER BY source_file, row_no) > 1
                THEN 'duplicate'
            ELSE 'inserted' END AS outcome
        FROM (SELECT * FROM canonical_events SEMI JOIN listed_files USING (source_file)
            LEFT JOIN (SELECT DISTINCT ON (registration) *
            FROM aircraft ORDER BY aircraft_id) USING (registration)) r""",
    "ledger_rows": """
        SELECT source_file, reason || if(reason = 'missing_column', ': ' || array_to_string(lacking, '; '), '')
            AS "error"
        FROM checked_files SEMI JOIN listed_files USING (source_file) WHERE reason IS NOT NULL
        UNION SELECT source_file, 'file_missing' FROM listed_files ANTI JOIN sheet_rows USING (source_file)
        WHERE NOT present
        UNION SELECT source_file, 'AC REGISTER DOES NOT EXIST' FROM ingested_rows WHERE outcome = 'unknown_aircraft'
        UNION SELECT source_file, concat('FAIL - DUPLICATED - AIRCRAFT THAT STARTED EVENT AT ', start_date,
            ' ALREADY EXISTS')
        FROM ingested_rows WHERE outcome = 'duplicate'""",
    "exported_lines": f"""
        SELECT {", ".join(map(_exported_column_sql, REVIEW_FIELDS))},
            f.name AS fail_code__name, r.name AS root_code__name, r.ata_chapter AS root_code__ata_chapter,
            r.supplier.name AS root_code__supplier__name, p.name AS removal__name, pn_on AS removal__pn_on,
            sn_off AS removal__sn_off, sn_on AS removal__sn_on, pool AS removal__pool, rspl AS removal__rspl,
            removal_id, rl.link_id AS root_link_id
        FROM downtime_events e
        LEFT JOIN event_fail_codes USING (event_id) LEFT JOIN fail_codes f USING (fail_code_id)
        LEFT JOIN event_root_codes rl USING (event_id) LEFT JOIN root_codes r USING (root_code_id)
        LEFT JOIN part_removals p USING (event_id)
        WHERE reference_month BETWEEN DATE '2000-01-01' AND DATE '9999-12-31'""",
    **review.STEPS,
}

CORRELATE_EVENTS = with_ctes(STEPS, "SELECT * FROM all_matches")

EXPORT_MATCH_WORKBOOKS = with_ctes(
    STEPS,
    f"""SELECT source_file, row_no, if(kind = 'interruption', 'INTER', 'PIREP') AS sheet, match_id, m.feed,
        m.reference_month, rule, event_date, registration, ata_key, log_number,
        {non_blank("m.event_text")} AS event_text, {non_blank("e.action_text")} AS event_action,
        {non_blank("matched_description")} AS matched_description, {non_blank("matched_action")} AS matched_action
    FROM all_matches m JOIN timed_rows e USING (source_file, row_no)""",
)

EVENT_HISTORY = with_ctes(
    STEPS,
    f"""SELECT event_id, row_number() OVER in_turn - 1 AS version, uploaded_at AS valid_from,
        lead(uploaded_at) OVER in_turn AS valid_to, source_file AS upload, changed_fields, {", ".join(WRITABLE_FIELDS)}
    FROM event_steps WHERE source_file IS NULL OR len(changed_fields) > 0
    WINDOW in_turn AS (PARTITION BY event_id ORDER BY uploaded_at NULLS FIRST, source_file NULLS FIRST)""",
)

CHARGEABLE_RESTATEMENTS = with_ctes(
    STEPS,
    """SELECT airline, reference_month, date_trunc('month', uploaded_at)::DATE AS edited_in,
        count(*) FILTER (s.chargeable) AS charged, count(*) FILTER (NOT s.chargeable) AS released,
        coalesce(sum(if(s.chargeable, 1, -1) * downtime_hours) FILTER (downtime_hours >= 0), 0) AS hours_moved
    FROM event_steps s JOIN downtime_events USING (event_id) WHERE 'chargeable' IN changed_fields GROUP BY ALL""",
)

INGEST_EVENTS = with_ctes(STEPS, "SELECT * FROM ingested_rows")

REJECT_LEDGER = with_ctes(STEPS, "SELECT * FROM ledger_rows")

RUN_SUMMARY = with_ctes(
    STEPS,
    f"""SELECT f.feed, count(outcome) AS event_rows, count(*) FILTER (outcome = 'inserted') AS inserted,
        count(*) FILTER (outcome = 'already_loaded') AS already_loaded,
        count(*) FILTER (outcome = 'duplicate') AS duplicate,
        count(*) FILTER (outcome = 'unknown_aircraft') AS unknown_aircraft,
        count(*) FILTER (outcome = 'out_of_scope') AS out_of_scope,
        (SELECT count(DISTINCT l.source_file) FROM ledger_rows l WHERE f.feed IN ('all', {feed_from_path("l.source_file")}))
            AS rejected_files,
        CASE WHEN EXISTS (FROM ledger_rows l WHERE f.feed IN ('all', {feed_from_path("l.source_file")})) THEN 'failed'
            WHEN count(outcome) = 0 THEN 'up_to_date' ELSE 'sent' END AS status
    FROM (SELECT feed FROM layouts UNION ALL SELECT 'all') f LEFT JOIN ingested_rows r ON f.feed IN ('all', r.feed)
    GROUP BY f.feed""",
)

EXPORT_REVIEW = with_ctes(
    STEPS, f"SELECT {', '.join(SHEET_COLUMNS)} FROM exported_lines"
)

EXPORT_REVIEW_WORKBOOKS = with_ctes(
    STEPS,
    """SELECT l.airline, reference_month, ceil(count(*) / 1048575)::BIGINT AS workbooks, count(*) AS data_rows,
        count(DISTINCT event_id) AS events, min(l.start_date) AS first_start, max(l.start_date) AS last_start
    FROM exported_lines l JOIN downtime_events USING (event_id) GROUP BY ALL""",
)

SYNC_EVENTS = with_ctes(STEPS, "SELECT * FROM next_events")

SYNC_FAIL_CODES = with_ctes(STEPS, "SELECT * FROM next_fail_links")

SYNC_ROOT_CODES = with_ctes(
    STEPS,
    """SELECT link_id, event_id, l.name, root_code_id, ata_chapter, supplier_name, l.action
    FROM next_root_links l LEFT JOIN next_codes c ON entity = 'root_code' AND l.name = c.name""",
)

SYNC_PART_REMOVALS = with_ctes(STEPS, "SELECT * FROM next_removals")

UPSERT_CODE_TABLES = with_ctes(STEPS, "SELECT * FROM next_codes")

APPLY_REVIEW = with_ctes(STEPS, "SELECT * FROM change_rows")

_UNEDITED_UPLOAD_STEPS = {
    **STEPS,
    "uploaded_cells": f"""
        SELECT 'export' AS source_file, row_number() OVER (ORDER BY event_id, removal_id, root_link_id) AS row_no,
            NULL AS uploaded_at, {", ".join(f"{_cell_value_sql(name)}::VARCHAR AS {name}" for name in SHEET_COLUMNS)}
        FROM exported_lines""",
}

REVIEW_ROUND_TRIP = with_ctes(_UNEDITED_UPLOAD_STEPS, "SELECT * FROM change_rows")

WORKBOOK_UPLOAD_SCAN = with_ctes(
    _UNEDITED_UPLOAD_STEPS, f"SELECT {', '.join(SHEET_COLUMNS)} FROM typed_lines"
)

_INVALID_DATE_ERRORS = ", ".join(
    f"if({non_blank(name)} IS NOT NULL AND {review.cast_cell(name)} IS NULL, 'INVALID_DATE:{name}', NULL)"
    for name in ("start_date", "release_date", "solution_release_date")
)

OUTCOME_AUDIT = f"""
    SELECT source_file, row_no, event_id, id_error IS NULL AS success, errors, errors[1] AS first_error
    FROM (
        SELECT *, list_filter([id_error, {_INVALID_DATE_ERRORS}], lambda e: e IS NOT NULL) AS errors
        FROM (SELECT *, CASE WHEN {non_blank("event_id")} IS NULL THEN 'MISSING_ID'
            WHEN event_id NOT IN (SELECT event_id FROM downtime_events) THEN 'UNKNOWN_ID' END AS id_error
            FROM review_rows))
    WHERE len(errors) > 0"""

REPLAY_REVIEW_UPLOADS = with_ctes(
    {
        **STEPS,
        "ordered_lines": """
            SELECT *, turn = max(turn) OVER (PARTITION BY event_id) AS is_last,
                row_no = min(row_no) OVER (PARTITION BY event_id, source_file) AS is_patch
            FROM reviewed_lines JOIN (SELECT source_file,
                row_number() OVER (ORDER BY min(uploaded_at), source_file) AS turn
                FROM review_rows GROUP BY 1) USING (source_file)""",
    },
    f"""SELECT event_id, count(DISTINCT turn) AS uploads, arg_max(l.source_file, turn) AS last_upload,
        arg_max(l.chargeable, turn) FILTER (is_patch) AS chargeable,
        coalesce(arg_max(l.issue_status, turn) FILTER (is_patch AND l.issue_status IS NOT NULL), e.issue_status)
            AS issue_status,
        {_final_names_sql("fail_name")} AS fail_codes, {_final_names_sql("root_name")} AS root_codes,
        {_final_names_sql("part")} AS removals
    FROM ordered_lines l JOIN downtime_events e USING (event_id) GROUP BY event_id, e.issue_status""",
)

MONTHLY_CLOSE = with_ctes(
    STEPS,
    f"""SELECT reference_month, count(*) AS events, count(*) FILTER (is_new) AS new_events,
        count(*) FILTER (chargeable) AS chargeable_events, count(*) FILTER (codes > 0) AS coded_events,
        sum(lines)::BIGINT AS sheet_lines, coalesce(sum(downtime_hours), 0) AS downtime_hours
    FROM (
        SELECT reference_month, false AS is_new, chargeable, downtime_hours,
            {_count_remaining_sql("next_fail_links", "c.name IS NOT NULL")} AS codes,
            greatest({_count_remaining_sql("next_fail_links")}, 1) * greatest({_count_remaining_sql("next_root_links")}, 1)
                * greatest({_count_remaining_sql("next_removals")}, 1) AS lines
        FROM next_events e
        UNION ALL SELECT reference_month, true, false, downtime_hours, 0, 1 FROM ingested_rows
        WHERE outcome = 'inserted')
    WHERE reference_month BETWEEN DATE '2000-01-01' AND DATE '9999-12-31' GROUP BY 1""",
)

MERGE_REVIEW_UPLOADS = with_ctes(
    STEPS,
    """SELECT entity, event_id, name, field, last(value ORDER BY uploaded_at, source_file) AS value,
        last(source_file ORDER BY uploaded_at, source_file) FILTER (field <> 'listed' OR value = 'true') AS source_file,
        count(*) AS uploads,
        CASE WHEN field = 'listed' AND min(value) = 'false' AND count(*) OVER (PARTITION BY entity, event_id, name) > 1
            THEN 'held' WHEN count(DISTINCT value) > 1 THEN 'contested' ELSE 'applied' END AS status
    FROM edited_cells
    JOIN (SELECT source_file, min(uploaded_at) AS uploaded_at FROM review_rows GROUP BY ALL) USING (source_file)
    GROUP BY entity, event_id, name, field""",
)

AMEND_RESENT_EVENTS = with_ctes(
    STEPS
    | {
        "dated_versions": """
            SELECT DISTINCT ON (aircraft_id, start_date, start_time, source_file) *
            FROM ingested_rows JOIN (SELECT source_file, delivered_at FROM drop_files) USING (source_file)
            WHERE outcome NOT IN ('unknown_aircraft', 'out_of_scope') AND start_date IS NOT NULL ORDER BY row_no"""
    },
    f"""SELECT s.aircraft_id, s.start_date, s.start_time, s.source_file AS loaded_from, l.source_file, l.row_no,
        {_corrected_fields_sql(held=False)} AS amended_fields, {_corrected_fields_sql(held=True)} AS held_fields,
        {", ".join(map(_amended_column_sql, ("release_date", "release_time", "downtime_hours", "station")))}
    FROM (FROM downtime_events UNION ALL BY NAME FROM ingested_rows WHERE outcome = 'inserted') s
    JOIN dated_versions r ON {_EVENT_JOIN_CONDITION} AND s.source_file = r.source_file
    JOIN (SELECT DISTINCT ON (aircraft_id, start_date, start_time) *
        FROM dated_versions ORDER BY delivered_at DESC, source_file DESC) l
        ON l.aircraft_id = r.aircraft_id AND l.start_date = r.start_date
            AND l.start_time IS NOT DISTINCT FROM r.start_time
    WHERE len(amended_fields) + len(held_fields) > 0""",
)
