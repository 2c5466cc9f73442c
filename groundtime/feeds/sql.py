"""DuckDB reference SQL for the feed and matching queries. Layouts are duplicated here to verify the declared ones."""

from groundtime.schemas import CANONICAL_FIELDS, SHARE_FIELDS
from groundtime.sqltext import (
    ata_key,
    parse_date,
    feed_from_path,
    parse_hours,
    parse_timestamp,
    month_from_path,
    non_blank,
    plain_number,
    rich_text,
    trimmed,
    with_ctes,
)

_FIELDS = (
    "registration|start_date|start_time|release_date|release_time|duration|station|ata_chapter|log_number|"
    "record_identifier|header|flight_number|event_text|action_text|extra1|extra2|extra3"
).split("|")

# Each feed's event sheet and its headers, in _FIELDS order.
_LAYOUTS = """
    SELECT feed, sheet, sheet_index, list_transform(string_split(headers, '|'), lambda h: nullif(h, '')) AS wanted
    FROM (VALUES
        ('ambra', 'OOS', NULL,
            'ac|inicio||termino||time_duration|station|chapter|defect|status|||defect_description|'
            || 'resolution_description'),
        ('vindskar', NULL, 0,
            'aircraft|oos_start_date_and_time||oos_end_date_and_time||oos_total_hrs_downtime|station|workorder_ata|'
            || 'workordernumber|ops_code|event_header|flightnumber|workorder_desc_text|workorder_action_text'),
        ('steppara', NULL, 0,
            'a/c|start date|start time(utc)|finish date|finish time(utc)|aog time|station||||||defect|'
            || 'rectification action|category|contrib (%)|comments'),
        ('firnhorn', NULL, 0,
            'event a/c|occurrence date|occurrence time|ready date|ready time||repair station|ata chapter|'
            || 'workorder number||header|event flight number|workorder text|workorder action|description'),
        ('zubrava', 'OUT-OF-SERVICE', NULL,
            'aircraft registration number|aircraft removed from service date|out of service time|'
            || 'maintenance released date|maintenance released time||aircraft out of service station|'
            || 'airline ata system code (discrepancy/symptom)|||||oos event text|oos event corrective action text|'
            || 'out of service type'),
        ('polderik', 'OOS', NULL,
            'a/c|start date|start time|end date|end time|delta|out station|ata|||||remarks||ac type|type')
    ) AS declared(feed, sheet, sheet_index, headers)"""

_REPORT_HEADERS = """if(feed = 'ambra', ['reported date', 'ac', 'ata', 'defect_description', 'resolution_description'],
    ['report date', 'aircraft registration', 'ata', 'cause text', 'fix text', 'report type'])"""

_IS_NON_BLANK_ROW = (
    f"len(list_filter(cells, lambda c: {non_blank('c')} IS NOT NULL)) > 0"
)


def _headers_sql(rows_table: str) -> str:
    named_cells = f"list_filter(cells, lambda c: {non_blank('c')} IS NOT NULL AND NOT contains(c, 'Unnamed'))"
    return f"""
        SELECT source_file, sheet_index, sheet, min(row_no) FILTER (wide) AS header_row_no,
            list_transform(arg_min(cells, row_no) FILTER (wide), lambda c: lower({trimmed("c")})) AS column_names
        FROM (SELECT *, len({named_cells}) >= 5 AS wide FROM {rows_table}) GROUP BY 1, 2, 3"""


def _data_rows_sql(rows_table: str, headers_table: str) -> str:
    return f"""SELECT * FROM {rows_table} JOIN {headers_table} USING (source_file, sheet_index, sheet)
        WHERE row_no > header_row_no AND {_IS_NON_BLANK_ROW}"""


def _cell_by_header(header: str) -> str:
    return f"cells[list_position(column_names, '{header}')]"


def _cell_by_slot(slot: int) -> str:
    return f"CASE WHEN wanted[{slot}] IS NOT NULL THEN cells[list_position(f.column_names, wanted[{slot}])] END"


def _normalise_id(text: str) -> str:
    return rf"nullif(regexp_replace({trimmed(text)}, '\.0+$', ''), '')"


def _time_text(prefix: str) -> str:
    after_space = (
        f"nullif(regexp_extract({trimmed(f'{prefix}_date')}, '(?s) (.*)', 1), '')"
    )
    return f"CASE WHEN feed IN ('ambra', 'vindskar') THEN {after_space} ELSE {trimmed(f'{prefix}_time')} END"


def _mean_shares_sql(comparison_template: str) -> str:
    means = {
        name: f"avg(share) FILTER ('pct_' || cause = '{name}')" for name in SHARE_FIELDS
    }
    return ", ".join(
        f"{mean} * if({comparison_template.format(mean)} <= 1, 100, 1) AS {name}"
        for name, mean in means.items()
    )


def _descriptions(
    event: str = non_blank("e.event_text"), action: str = non_blank("e.action_text")
) -> str:
    return f"{rich_text(event)} AS event_description, {rich_text(action)} AS action_description"


_SPLIT_TIMESTAMPS = """started::DATE AS start_date, strftime(started, '%H:%M:%S') AS start_time,
    released::DATE AS release_date, strftime(released, '%H:%M:%S') AS release_time"""
_ELAPSED_HOURS = "date_diff('second', started, released) / 3600"
_COMMON_COLUMNS = """e.source_file, e.row_no, e.reference_month, e.registration, start_date, start_time, release_date,
    release_time,
    downtime_hours, station"""
_PROBLEM_ID_COLUMN = "problem_id::VARCHAR AS problem_id"
_FROM_MATCHED_EVENTS = """FROM timed_rows e LEFT JOIN problem_pairs USING (source_file, row_no)
    LEFT JOIN report_pairs r USING (source_file, row_no)"""
_HAS_NARRATIVE_MARKERS = (
    "contains(narrative, 'PROB:') AND contains(narrative, 'ACTION:')"
)
_AMBRA_ACTION = "concat('**PIREP ACTION: ', r.action, ' **', chr(10), e.action_text)"
_POLDERIK_EVENT = f"""concat('(**TYPE**: ', extra2, ')', chr(10), chr(10), upper({trimmed("e.event_text")}), chr(10),
    chr(10),
    ' **PIREP CAUSE**: ', r.cause)"""
_FIRNHORN_EVENT = f"coalesce({non_blank('e.event_text')}, {non_blank('header_cell')})"
_FIRNHORN_ACTION = f"coalesce({non_blank('e.action_text')}, {non_blank('extra1')})"

STEPS = {
    "layouts": _LAYOUTS,
    "sheet_headers": _headers_sql("sheet_rows"),
    "rows_below": _data_rows_sql("sheet_rows", "sheet_headers"),
    "checked_files": f"""
        SELECT f.*, h.sheet_index, column_names, wanted,
            list_sort(list_filter(wanted, lambda w: w IS NOT NULL AND list_position(column_names, w) IS NULL))
                AS lacking,
            CASE WHEN f.feed IS NULL THEN 'no_feed' WHEN reference_month IS NULL THEN 'no_month'
                WHEN h.sheet IS NULL THEN 'no_sheet' WHEN header_row_no IS NULL THEN 'no_header'
                WHEN len(lacking) > 0 THEN 'missing_column' END AS reason
        FROM (SELECT source_file, {feed_from_path("source_file")} AS feed, {month_from_path("source_file")} AS reference_month
            FROM (SELECT DISTINCT source_file FROM sheet_rows)) f
        LEFT JOIN layouts l USING (feed)
        LEFT JOIN sheet_headers h ON h.source_file = f.source_file
            AND (h.sheet = l.sheet OR h.sheet_index = l.sheet_index)""",
    "bound_cells": f"""
        SELECT source_file, row_no, feed, reference_month,
            {", ".join(f"{_cell_by_slot(slot)} AS {name}" for slot, name in enumerate(_FIELDS, 1))}
        FROM rows_below JOIN checked_files f USING (source_file, sheet_index) WHERE reason IS NULL""",
    "cleaned_rows": f"""
        SELECT source_file, row_no, feed, reference_month,
            CASE WHEN NOT starts_with(tail, letters) THEN letters || '-' || tail ELSE tail END AS registration,
            nullif(regexp_replace({trimmed("station")}, if(feed = 'ambra', '-H$', '^'), ''), '') AS station,
            {trimmed("ata_chapter")} AS ata_chapter, {ata_key("ata_chapter")} AS ata_key,
            {_normalise_id("log_number")} AS log_number, {trimmed("record_identifier")} AS record_identifier,
            {trimmed("header")} AS header, {_normalise_id("flight_number")} AS flight_number,
            {parse_date("start_cell")} AS event_date, {parse_date("release_cell")} AS release_day,
            {_time_text("start")} AS start_clock, {_time_text("release")} AS release_clock,
            {trimmed("duration")} AS duration,
            event_text, action_text, header AS header_cell, start_cell, release_cell, extra1, extra2
        FROM (SELECT *, {trimmed("registration")} AS tail, {trimmed("start_date")} AS start_cell,
            {trimmed("release_date")} AS release_cell,
            MAP {{'vindskar': 'LN', 'firnhorn': 'HB', 'polderik': 'PH', 'zubrava': 'EW'}}[feed] AS letters
            FROM bound_cells)""",
    "timed_rows": f"""
        SELECT *, {_SPLIT_TIMESTAMPS}, if(duration IS NULL, {_ELAPSED_HOURS}, {parse_hours("duration")}) AS downtime_hours
        FROM (SELECT *, {parse_timestamp("event_date", "start_clock")} AS started,
            {parse_timestamp("release_day", "release_clock")} AS released FROM cleaned_rows)
        WHERE CASE feed WHEN 'ambra' THEN true WHEN 'vindskar' THEN length(registration) >= 4
            WHEN 'polderik' THEN extra1 = 'E195E2'
            WHEN 'zubrava' THEN extra1 = 'U' AND registration IN ('EW-901QZ', 'EW-902QZ', 'EW-903QZ')
            ELSE registration IS NOT NULL END""",
    "report_grid": f"""
        SELECT * REPLACE (CASE
            WHEN feed = 'polderik' AND row_no = 7 THEN
                ['Report Date', cells[2], cells[3], 'Aircraft Registration', 'Aircraft type',
                'Tech Log Entry'] || cells[7:]
            WHEN feed = 'polderik' AND row_no = 8 THEN [NULL, cells[2], cells[3], NULL, NULL, NULL] || cells[7:]
            ELSE cells END AS cells)
        FROM (SELECT *, {feed_from_path("source_file")} AS feed FROM sheet_rows)
        WHERE feed = 'ambra' AND sheet = 'LOGBOOKS' OR feed = 'polderik' AND sheet_index = 5""",
    "report_headers": _headers_sql("report_grid"),
    "checked_report_files": """
        SELECT * FROM (SELECT source_file, feed FROM checked_files WHERE feed IN ('ambra', 'polderik'))
        LEFT JOIN report_headers USING (source_file)""",
    "report_cells": f"""
        SELECT source_file, row_no, feed, list_transform(wanted, lambda w: cells[list_position(column_names, w)]) AS c
        FROM (SELECT *, {_REPORT_HEADERS} AS wanted FROM ({_data_rows_sql("report_grid", "report_headers")}))
        WHERE list_has_all(column_names, wanted)""",
    "logbook": f"""
        SELECT source_file, row_no AS report_row_no, feed, {parse_date(trimmed("c[1]"))} AS report_date,
            {trimmed("c[2]")} AS registration, {ata_key("c[3]")} AS ata_key, c[4] AS cause, c[5] AS action
        FROM report_cells WHERE feed = 'ambra' OR c[6] = 'Pilot'""",
    "scoped_problems": f"""
        SELECT DISTINCT problem_id, {feed_from_path("airline_name")} AS feed, reference_month, event_date,
            {trimmed("registration")} AS registration, {ata_key("ata_chapter")} AS ata_key, ata_subchapter,
            {trimmed("work_order")} AS work_order,
            if({_HAS_NARRATIVE_MARKERS}, left(narrative, strpos(narrative, 'ACTION:') - 1), narrative) AS problem_text,
            if({_HAS_NARRATIVE_MARKERS}, substr(narrative, strpos(narrative, 'ACTION:')), narrative) AS action_text
        FROM interruptions
        WHERE record_type = 'INTER' AND market = 'C' AND project IN ('1902', '1952')
            AND airline_name IN ('AMBRA LINHAS', 'VINDSKAR', 'FIRNHORN AIRWAYS', 'POLDERIK REGIONAL')""",
    "problem_pairs": """
        SELECT * FROM (
            SELECT e.source_file, e.row_no, e.event_text, i.*,
                CASE WHEN e.feed IN ('vindskar', 'firnhorn') AND e.log_number = i.work_order THEN 'work_order'
                    WHEN e.feed <> 'vindskar' AND e.event_date = i.event_date AND e.registration = i.registration
                        AND e.ata_key = i.ata_key THEN 'key' END AS rule
            FROM timed_rows e JOIN scoped_problems i ON e.feed = i.feed AND e.reference_month = i.reference_month)
        WHERE rule IS NOT NULL""",
    "report_pairs": """
        SELECT e.source_file, e.row_no, report_row_no, e.feed, report_date, cause, action, reference_month, event_text
        FROM timed_rows e JOIN logbook r ON e.source_file = r.source_file AND event_date = report_date
            AND e.ata_key = r.ata_key AND r.registration = CASE WHEN e.feed = 'ambra' THEN e.registration
                WHEN contains(e.registration, '-') THEN regexp_replace(e.registration, '-', '') END""",
    "all_matches": """
        SELECT source_file, row_no, 'interruption' AS kind, problem_id AS match_id, feed, reference_month, rule,
            event_text,
            problem_text AS matched_description, action_text AS matched_action
        FROM problem_pairs
        UNION ALL
        SELECT source_file, row_no, 'pilot_report', report_row_no, feed, reference_month, 'key', event_text, cause,
            action
        FROM report_pairs""",
    "block_lines": f"""
        SELECT source_file, row_no, lower({trimmed("extra1")}) AS category, extra3 AS remark,
            coalesce({plain_number(trimmed("extra2"))}, 0) AS share,
            max(if({trimmed("registration")} IS NULL, NULL, row_no)) OVER above AS head,
            last_value({trimmed("registration")} IGNORE NULLS) OVER above AS tail,
            CASE WHEN category = 'other' THEN 'other' WHEN category = 'parts unavailability' THEN 'parts'
                WHEN contains(category, 'receive manufacturer disposition') THEN 'manufacturer'
                WHEN contains(category, 'customer operations') THEN 'customer'
                WHEN contains(category, 'time for troubleshooting') THEN 'supplier' END AS cause
        FROM bound_cells WHERE feed = 'steppara' WINDOW above AS (PARTITION BY source_file ORDER BY row_no)""",
    "block_sums": f"""
        SELECT source_file, head AS row_no, {_mean_shares_sql("{}")},
            {non_blank("string_agg(remark, '' ORDER BY b.row_no)")} AS comments
        FROM block_lines b GROUP BY source_file, head""",
    "ambra_events": f"""
        SELECT {_COMMON_COLUMNS}, ata_chapter, log_number, record_identifier, {_descriptions(action=_AMBRA_ACTION)}, {_PROBLEM_ID_COLUMN},
            report_row_no
        {_FROM_MATCHED_EVENTS} WHERE e.feed = 'ambra'""",
    "vindskar_events": f"""
        SELECT {_COMMON_COLUMNS}, ata_chapter, log_number, record_identifier, header, flight_number, {_descriptions()},
            {_PROBLEM_ID_COLUMN}
        {_FROM_MATCHED_EVENTS} WHERE e.feed = 'vindskar'""",
    "firnhorn_events": rf"""
        SELECT {_COMMON_COLUMNS}, e.ata_key AS ata_chapter,
            if(regexp_full_match(log_number, '\d+') AND try_cast(log_number AS DOUBLE) > 0, log_number, NULL)
                AS log_number,
            header, flight_number, {_descriptions(_FIRNHORN_EVENT, _FIRNHORN_ACTION)}, {_PROBLEM_ID_COLUMN}
        {_FROM_MATCHED_EVENTS} WHERE e.feed = 'firnhorn'""",
    "steppara_events": f"""
        SELECT {_COMMON_COLUMNS}, {_descriptions()}, b.* EXCLUDE (source_file, row_no)
        FROM timed_rows e JOIN block_sums b USING (source_file, row_no)""",
    "polderik_events": f"""
        SELECT {_COMMON_COLUMNS}, e.ata_key AS ata_chapter, {_descriptions(_POLDERIK_EVENT, non_blank("r.action"))}, {_PROBLEM_ID_COLUMN},
            report_row_no
        {_FROM_MATCHED_EVENTS} WHERE e.feed = 'polderik'""",
    "zubrava_events": f"SELECT {_COMMON_COLUMNS}, ata_chapter, {_descriptions()} FROM timed_rows e WHERE feed = 'zubrava'",
    "stacked_events": " UNION ALL BY NAME ".join(
        f"SELECT *, '{feed}' AS feed FROM {feed}_events"
        for feed in ("ambra", "vindskar", "firnhorn", "steppara", "polderik", "zubrava")
    ),
    "canonical_events": """
        SELECT source_file, min(row_no) AS row_no, feed, reference_month, registration, start_date, start_time,
            release_date,
            release_time, downtime_hours, station, ata_chapter, log_number, record_identifier, header, flight_number,
            event_description, action_description, problem_id, pct_other, pct_parts, pct_manufacturer, pct_customer,
            pct_supplier, comments
        FROM (SELECT * FROM stacked_events
            QUALIFY row_number() OVER (PARTITION BY source_file, row_no ORDER BY problem_id::BIGINT, report_row_no) = 1)
        GROUP BY ALL""",
}

HEADER_DETECT = with_ctes(
    STEPS,
    """SELECT h.*, coalesce(n, 0) AS data_rows FROM sheet_headers h
    LEFT JOIN (SELECT source_file, sheet_index, count(*) AS n FROM rows_below GROUP BY ALL) USING (source_file,
        sheet_index)""",
)

QUARANTINE_BAD_FILES = with_ctes(
    STEPS,
    """SELECT source_file, feed, reference_month, reason, if(reason = 'missing_column', lacking, []) AS missing_columns
    FROM checked_files WHERE reason IS NOT NULL""",
)

FEED_EVENT_ROWS = with_ctes(
    STEPS,
    """SELECT source_file, row_no, feed, reference_month, registration, station, ata_chapter, ata_key, log_number,
        record_identifier, header, flight_number FROM timed_rows""",
)

EVENT_TIMING = with_ctes(
    STEPS,
    """SELECT source_file, row_no, feed, event_date, start_date, start_time, release_date, release_time, downtime_hours
    FROM timed_rows""",
)

PILOT_REPORT_SCAN = with_ctes(STEPS, "SELECT * FROM logbook")

UNREADABLE_CELLS = with_ctes(
    STEPS,
    " UNION ALL ".join(
        f"""SELECT source_file, row_no, feed, '{field}' AS field, {cell} AS cell FROM timed_rows
        WHERE {cell} IS NOT NULL AND {parsed_value} IS NULL"""
        for field, cell, parsed_value in (
            ("start_date", "start_cell", "event_date"),
            (
                "start_time",
                "start_clock",
                parse_timestamp("'2020-01-01'", "start_clock"),
            ),
            ("release_date", "release_cell", "release_day"),
            (
                "release_time",
                "release_clock",
                parse_timestamp("'2020-01-01'", "release_clock"),
            ),
            ("duration", "duration", "downtime_hours"),
        )
    ),
)

UNUSABLE_REPORT_SHEETS = with_ctes(
    STEPS,
    f"""SELECT source_file, feed, {month_from_path("source_file")} AS reference_month,
        CASE WHEN sheet IS NULL THEN 'no_sheet' WHEN header_row_no IS NULL THEN 'no_header' ELSE 'missing_column' END
            AS reason,
        list_sort(list_filter({_REPORT_HEADERS}, lambda w: NOT list_has_all(column_names, [w]))) AS missing_columns
    FROM checked_report_files WHERE column_names IS NULL OR len(missing_columns) > 0""",
)

INTERRUPTION_SCAN = with_ctes(STEPS, "SELECT * FROM scoped_problems")

MATCH_INTERRUPTIONS_BY_KEY = with_ctes(
    STEPS,
    """SELECT source_file, row_no, problem_id, feed, reference_month, event_date, registration, ata_key
    FROM problem_pairs WHERE feed IN ('ambra', 'polderik')""",
)

MATCH_INTERRUPTIONS_BY_WORK_ORDER = with_ctes(
    STEPS,
    """SELECT source_file, row_no, problem_id, reference_month, work_order, problem_text, action_text
    FROM problem_pairs WHERE feed = 'vindskar'""",
)

MATCH_INTERRUPTIONS_MULTI_RULE = with_ctes(
    STEPS,
    """SELECT source_file, row_no, problem_id, reference_month, rule, problem_text, action_text
    FROM problem_pairs WHERE feed = 'firnhorn'""",
)

MATCH_PILOT_REPORTS = with_ctes(
    STEPS, "SELECT * EXCLUDE (reference_month, event_text) FROM report_pairs"
)

FEED_AMBRA = with_ctes(STEPS, "SELECT * FROM ambra_events")
FEED_VINDSKAR = with_ctes(STEPS, "SELECT * FROM vindskar_events")
FEED_FIRNHORN = with_ctes(STEPS, "SELECT * FROM firnhorn_events")
FEED_STEPPARA = with_ctes(STEPS, "SELECT * FROM steppara_events")
FEED_POLDERIK = with_ctes(STEPS, "SELECT * FROM polderik_events")
FEED_ZUBRAVA = with_ctes(STEPS, "SELECT * FROM zubrava_events")
ENRICH_EVENTS = with_ctes(
    STEPS, f"SELECT {', '.join(CANONICAL_FIELDS)}, report_row_no FROM stacked_events"
)
UNION_FEEDS = with_ctes(STEPS, "SELECT * FROM canonical_events")


def _parse_month_first_timestamp(cell: str) -> str:
    return parse_timestamp(
        parse_date(cell, "%m-%d-%Y"),
        f"nullif(regexp_extract({cell}, '(?s) (.*)', 1), '')",
    )


CUSTOM_FEED = with_ctes(
    {
        **STEPS,
        "groundings": f"""
            SELECT source_file, row_no, {trimmed(_cell_by_header("tail"))} AS tail, {trimmed(_cell_by_header("grounded at"))} AS began,
                {trimmed(_cell_by_header("released at"))} AS ended, {trimmed(_cell_by_header("minutes down"))} AS down,
                upper({trimmed(_cell_by_header("airport"))}) AS station, {trimmed(_cell_by_header("system"))} AS ata_chapter,
                {_cell_by_header("finding")} AS event_text, {_cell_by_header("work done")} AS action_text
            FROM rows_below
            WHERE contains(source_file, 'CORALUX') AND sheet = 'Groundings' AND {_cell_by_header("planned")} = 'False'
                AND list_has_all(column_names,
                ['tail', 'grounded at', 'released at', 'minutes down', 'airport', 'system',
                    'finding', 'work done'])""",
    },
    f"""SELECT source_file, row_no, {month_from_path("source_file")} AS reference_month,
        if(starts_with(tail, 'XQ'), tail, 'XQ-' || tail) AS registration, {_SPLIT_TIMESTAMPS},
        if(down IS NULL, {_ELAPSED_HOURS}, {plain_number("down")} / 60) AS downtime_hours, station, ata_chapter,
        {_descriptions()}
    FROM (SELECT *, {_parse_month_first_timestamp("began")} AS started, {_parse_month_first_timestamp("ended")} AS released
    FROM groundings) e
    WHERE tail IS NOT NULL""",
)

PIVOT_CONTRIBUTIONS = with_ctes(
    STEPS,
    f"""SELECT source_file, tail AS registration, count(DISTINCT head) AS blocks, {_mean_shares_sql("round({}, 9)")}
    FROM block_lines WHERE head IS NOT NULL GROUP BY source_file, tail""",
)

BLOCK_SHAPE_CHECK = with_ctes(
    STEPS,
    """SELECT source_file, head AS row_no, tail AS registration, max(b.row_no) AS last_row_no, count(*) AS block_rows,
        count(DISTINCT category) AS block_categories, expected_rows,
        block_rows = expected_rows AND block_categories = expected_rows AS regular
    FROM (SELECT *, count(DISTINCT category) OVER (PARTITION BY source_file) AS expected_rows FROM block_lines) b
    WHERE head IS NOT NULL GROUP BY source_file, head, tail, expected_rows""",
)
