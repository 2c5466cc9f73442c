"""DuckDB SQL reference implementations of the review queries."""

from groundtime.schemas import (
    DATE,
    BOOLEAN,
    RICH_TEXT_FIELDS,
    SHEET_COLUMNS,
    WRITABLE_FIELDS,
)
from groundtime.sqltext import parse_date, non_blank, plain_text, trimmed, with_ctes


def cast_cell(name: str) -> str:
    """Return SQL that casts a sheet cell to its declared type."""
    if SHEET_COLUMNS[name] == BOOLEAN:
        return f"coalesce({name} IN ('True', 'Verdadeiro', '1'), false)"
    return parse_date(trimmed(name)) if SHEET_COLUMNS[name] == DATE else non_blank(name)


def value_to_write(name: str) -> str:
    """Return SQL for the value that patch ``p`` writes to a field of event ``e``."""
    return (
        f"nullif(p.{name}, {plain_text(f'e.{name}')})"
        if name in RICH_TEXT_FIELDS
        else f"p.{name}"
    )


def _clean_code_name(expr: str) -> str:
    name = f"upper({trimmed(expr)})"
    return (
        f"CASE WHEN {name} NOT IN ('NOT CLASSIFIED', 'N/A', '0', 'NI') THEN {name} END"
    )


def _clean_part_number(expr: str) -> str:
    return f"CASE WHEN NOT regexp_full_match({expr}, '[A-z/ -]+') THEN {expr} END"


def _links(code_type: str) -> str:
    desired = f"(SELECT DISTINCT event_id, {code_type}_name AS name FROM reviewed_lines WHERE {code_type}_name IS NOT NULL)"
    stored = f"(SELECT l.*, c.name FROM event_{code_type}_codes l LEFT JOIN {code_type}_codes c USING ({code_type}_code_id))"
    return f"""
        SELECT link_id, s.event_id, s.name, {code_type}_code_id,
            if(s.event_id IN (SELECT event_id FROM reviewed_lines) AND w.name IS NULL, 'deleted', 'kept') AS action
        FROM {stored} s LEFT JOIN {desired} w ON s.event_id = w.event_id AND s.name = w.name
        UNION ALL
        SELECT NULL, event_id, name, {code_type}_code_id, 'inserted'
        FROM {desired} ANTI JOIN {stored} USING (event_id, name) LEFT JOIN {code_type}_codes USING (name)"""


def _previous_non_null(name: str) -> str:
    return f"last_value({name} IGNORE NULLS) OVER (in_turn ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"


def _null_if_round_tripped(name: str) -> str:
    return f"if(source_file IS NULL, {name}, nullif({name}, {plain_text(_previous_non_null(name))})) AS {name}"


def _name_if_changed(name: str) -> str:
    is_changed = (
        f"{name} IS NOT NULL AND {name} IS DISTINCT FROM {_previous_non_null(name)}"
    )
    return f"CASE WHEN source_file IS NOT NULL AND {is_changed} THEN '{name}' END"


def _zero_pad_chapter(chapter: str) -> str:
    return rf"printf('%02d', try_cast(regexp_extract({trimmed(chapter)}, '^(\d+)(\.\d+)?$', 1) AS BIGINT))"


def _cells(entity: str, key: str, from_clause: str, **values: str) -> str:
    """Return SQL that unpivots ``values`` into rows of entity, ``key`` columns, field name and string value."""
    string_values = ", ".join(f"({value})::VARCHAR" for value in values.values())
    return f"SELECT '{entity}', {key}, unnest({list(values)}), unnest([{string_values}]) FROM {from_clause}"


def _select_uploaded_cells(entity: str, event_id: str, name: str, **values: str) -> str:
    deduplicated = f"(SELECT DISTINCT ON (source_file, {event_id} || '', {name}) * FROM child_lines ORDER BY row_no)"
    return _cells(entity, f"source_file, {event_id}, {name}", deduplicated, **values)


_FIELDS = ", ".join(WRITABLE_FIELDS)
_EVENT_CELLS = {name: name for name in WRITABLE_FIELDS}
_REMOVAL_CELLS = {
    name: _clean_part_number(non_blank(name)) for name in ("pn_on", "sn_off", "sn_on")
}
_REMOVAL_CELLS |= {"pool": "pool", "rspl": "rspl", "listed": "true"}
_UPLOAD_ORDER_WINDOW = "in_turn AS (PARTITION BY event_id ORDER BY uploaded_at NULLS FIRST, source_file NULLS FIRST)"
_UPLOADED_CELLS = (
    _cells("event", "source_file, event_id, NULL", "upload_patches", **_EVENT_CELLS),
    _select_uploaded_cells("fail_link", "event_id", "fail_name", listed="true"),
    _select_uploaded_cells("root_link", "event_id", "root_name", listed="true"),
    _select_uploaded_cells("removal", "event_id", "part", **_REMOVAL_CELLS),
    _select_uploaded_cells(
        "root_code",
        "NULL",
        "root_name",
        ata_chapter="chapter",
        supplier_name="supplier_name",
    ),
)
_EXPORTED_CELLS = (
    _cells("event", "event_id, NULL", "downtime_events", **_EVENT_CELLS),
    _cells(
        "event",
        "event_id, NULL",
        "downtime_events",
        **{name: plain_text(name) for name in RICH_TEXT_FIELDS},
    ),
    _cells(
        "fail_link",
        f"event_id, {non_blank('name')}",
        "event_fail_codes NATURAL JOIN fail_codes",
        listed="true",
    ),
    _cells(
        "root_link",
        f"event_id, {_clean_code_name('name')}",
        "event_root_codes NATURAL JOIN root_codes",
        listed="true",
    ),
    _cells(
        "removal",
        f"event_id, {_clean_part_number(non_blank('name'))}",
        "part_removals",
        **_REMOVAL_CELLS,
    ),
    _cells(
        "root_code",
        f"NULL, {_clean_code_name('name')}",
        "root_codes",
        ata_chapter=_zero_pad_chapter("ata_chapter"),
    ),
    _cells(
        "root_code",
        f"NULL, {_clean_code_name('name')}",
        "root_codes",
        supplier_name=_clean_code_name("supplier.name"),
    ),
)

STEPS = {
    "uploaded_cells": "SELECT * FROM review_rows",
    "typed_lines": f"""
        SELECT source_file, row_no, uploaded_at, {", ".join(f"{cast_cell(name)} AS {name}" for name in SHEET_COLUMNS)}
        FROM uploaded_cells""",
    "first_lines": """
        SELECT * FROM typed_lines WHERE event_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY source_file, row_no) = 1""",
    "upload_patches": """
        SELECT * FROM typed_lines QUALIFY row_no = min(row_no) OVER (PARTITION BY source_file, event_id)""",
    "effective_patches": f"""
        SELECT * REPLACE ({", ".join(map(_null_if_round_tripped, RICH_TEXT_FIELDS))})
        FROM (SELECT event_id, uploaded_at, source_file, {_FIELDS}
            FROM upload_patches SEMI JOIN downtime_events USING (event_id)
            UNION ALL SELECT event_id, NULL, NULL, {_FIELDS} FROM downtime_events)
        WINDOW {_UPLOAD_ORDER_WINDOW}""",
    "event_steps": f"""
        SELECT event_id, uploaded_at, source_file,
            list_filter([{", ".join(map(_name_if_changed, sorted(WRITABLE_FIELDS)))}], lambda n: n IS NOT NULL)
                AS changed_fields,
            {", ".join(f"coalesce({name}, {_previous_non_null(name)}) AS {name}" for name in WRITABLE_FIELDS)}
        FROM effective_patches WINDOW {_UPLOAD_ORDER_WINDOW}""",
    "next_events": f"""
        SELECT e.* REPLACE ({", ".join(f"coalesce({value_to_write(n)}, e.{n}) AS {n}" for n in WRITABLE_FIELDS)})
        FROM downtime_events e LEFT JOIN first_lines p ON e.event_id = p.event_id""",
    "child_lines": f"""
        SELECT source_file, row_no, uploaded_at, event_id, chargeable, issue_status, fail_code__name AS fail_name,
            {_clean_code_name("root_code__name")} AS root_name, {_clean_code_name("root_code__supplier__name")} AS supplier_name,
            {_zero_pad_chapter("root_code__ata_chapter")} AS chapter, {_clean_part_number("removal__name")} AS part,
            {_clean_part_number("removal__pn_on")} AS pn_on, {_clean_part_number("removal__sn_off")} AS sn_off,
            {_clean_part_number("removal__sn_on")} AS sn_on, removal__pool AS pool, removal__rspl AS rspl
        FROM typed_lines""",
    "reviewed_lines": "SELECT * FROM child_lines SEMI JOIN downtime_events USING (event_id)",
    "sent_cells": f"""
        SELECT DISTINCT * FROM ({" UNION ALL ".join(_UPLOADED_CELLS)}) c(entity, source_file, event_id, name, field, value)
        WHERE value IS NOT NULL AND (entity = 'event' OR name IS NOT NULL)
            AND (entity = 'root_code' OR event_id IN (SELECT event_id FROM downtime_events))""",
    "exported_cells": f"""
        SELECT DISTINCT * FROM ({" UNION ALL ".join(_EXPORTED_CELLS)}) c(entity, event_id, name, field, value)
        WHERE entity = 'event' OR name IS NOT NULL""",
    "edited_cells": """
        SELECT s.* FROM sent_cells s ANTI JOIN exported_cells e
            ON [s.entity, s.event_id, s.name, s.field, s.value] = [e.entity, e.event_id, e.name, e.field, e.value]
        UNION ALL
        SELECT *, 'false' FROM (
            SELECT entity, source_file, event_id, name, field
            FROM exported_cells JOIN (SELECT DISTINCT event_id, source_file FROM reviewed_lines) USING (event_id)
            WHERE field = 'listed'
            EXCEPT SELECT * EXCLUDE (value) FROM sent_cells)""",
    "next_codes": """
        SELECT 'fail_code' AS entity, name, fail_code_id AS stored_id, NULL::VARCHAR AS ata_chapter,
            NULL::VARCHAR AS supplier_name, if(fail_code_id IS NULL, 'inserted', 'kept') AS action
        FROM fail_codes FULL JOIN (SELECT DISTINCT fail_name AS name FROM child_lines) USING (name)
        WHERE name IS NOT NULL
        UNION ALL
        SELECT 'supplier', name, id, NULL, NULL, if(s.name IS NULL, 'inserted', 'kept')
        FROM (SELECT supplier.name AS name, min(supplier.supplier_id) AS id FROM root_codes GROUP BY supplier.name) s
        FULL JOIN (SELECT DISTINCT supplier_name AS name FROM child_lines) USING (name) WHERE name IS NOT NULL
        UNION ALL
        SELECT 'root_code', coalesce(c.name, root_name), root_code_id, coalesce(chapter, ata_chapter) AS next_chapter,
            coalesce(supplier_name, supplier.name) AS next_supplier,
            CASE WHEN root_code_id IS NULL THEN 'inserted'
                WHEN next_chapter IS DISTINCT FROM ata_chapter OR next_supplier IS DISTINCT FROM supplier.name
                    THEN 'updated'
                ELSE 'kept' END
        FROM root_codes c FULL JOIN (SELECT * FROM child_lines WHERE root_name IS NOT NULL
            QUALIFY row_number() OVER (PARTITION BY root_name ORDER BY source_file, row_no) = 1)
                ON c.name = root_name""",
    "next_fail_links": _links("fail"),
    "next_root_links": _links("root"),
    "next_removals": """
        SELECT removal_id, coalesce(s.event_id, e.event_id) AS event_id, coalesce(s.name, part) AS name,
            coalesce(e.pn_on, s.pn_on) AS pn_on, coalesce(e.sn_off, s.sn_off) AS sn_off,
            coalesce(e.sn_on, s.sn_on) AS sn_on,
            coalesce(e.pool, s.pool) AS pool, coalesce(e.rspl, s.rspl) AS rspl,
            CASE WHEN removal_id IS NULL THEN 'inserted'
                WHEN part IS NULL THEN if(s.event_id IN (SELECT event_id FROM reviewed_lines), 'deleted', 'kept')
                WHEN [coalesce(e.pn_on, s.pn_on), coalesce(e.sn_off, s.sn_off), coalesce(e.sn_on, s.sn_on)]
                    IS DISTINCT FROM [s.pn_on, s.sn_off, s.sn_on] OR e.pool <> s.pool OR e.rspl <> s.rspl THEN 'updated'
                ELSE 'kept' END AS action
        FROM part_removals s FULL JOIN (SELECT * FROM reviewed_lines WHERE part IS NOT NULL
            QUALIFY row_number() OVER (PARTITION BY event_id, part ORDER BY source_file, row_no) = 1) e
            ON s.event_id = e.event_id AND s.name = part""",
    "change_rows": """
        SELECT * FROM (
            SELECT 'event' AS entity, event_id AS record_id, event_id, NULL::VARCHAR AS name, 'updated' AS action
            FROM (FROM next_events EXCEPT FROM downtime_events)
            UNION ALL SELECT entity, stored_id, NULL, name, action FROM next_codes
            UNION ALL SELECT 'fail_link', link_id, event_id, name, action FROM next_fail_links
            UNION ALL SELECT 'root_link', link_id, event_id, name, action FROM next_root_links
            UNION ALL SELECT 'removal', removal_id, event_id, name, action FROM next_removals)
        WHERE action <> 'kept'""",
}

TYPED_REVIEW_SCAN = with_ctes(STEPS, "SELECT * FROM typed_lines")

FLATTEN_RELATIONS = """
    SELECT link_id, event_id, c.root_code_id AS root_code__root_code_id, c.name AS root_code__name,
        c.ata_chapter AS root_code__ata_chapter, c.supplier.supplier_id AS root_code__supplier__supplier_id,
        c.supplier.name AS root_code__supplier__name
    FROM event_root_codes l LEFT JOIN root_codes c ON l.root_code_id = c.root_code_id"""

_JSON_MEMBERS = ", ".join(
    f"""'"{name}":' || to_json({name})""" for name in ("event_id", *WRITABLE_FIELDS)
)

SPARSE_RECORDS = with_ctes(
    STEPS,
    f"""SELECT event_id, '{{' || concat_ws(',', {_JSON_MEMBERS}) || '}}' AS record,
        (list_count([{_JSON_MEMBERS}]) - 1)::INTEGER AS field_count FROM first_lines""",
)

REVIEW_FIELD_CHANGES = with_ctes(
    STEPS,
    " UNION ALL ".join(
        f"""SELECT event_id, '{name}' AS field, e.{name}::VARCHAR AS old_value,
            {value_to_write(name)}::VARCHAR AS new_value,
            p.source_file, p.row_no
        FROM downtime_events e JOIN first_lines p USING (event_id)
        WHERE new_value IS NOT NULL AND new_value IS DISTINCT FROM old_value"""
        for name in WRITABLE_FIELDS
    ),
)

REVIEW_CONFLICTS = with_ctes(
    STEPS,
    " UNION ALL ".join(
        f"""SELECT event_id, '{name}' AS field, k.{name}::VARCHAR AS kept_value,
            first(l.{name} ORDER BY l.source_file, l.row_no)::VARCHAR AS first_lost_value, count(*) AS lost_rows,
            count(DISTINCT l.{name}) AS lost_values
        FROM first_lines k JOIN typed_lines l USING (event_id)
        WHERE l.{name} IS NOT NULL AND l.{name} IS DISTINCT FROM k.{name} GROUP BY event_id, k.{name}"""
        for name in WRITABLE_FIELDS
    ),
)

_UPLOADED_VALUES = " UNION ALL ".join(
    f"""SELECT event_id, uploaded_at, p.source_file, '{name}' AS field, p.{name}::VARCHAR AS sent,
        {plain_text(f"e.{name}") if name in RICH_TEXT_FIELDS else f"e.{name}"}::VARCHAR AS shown,
        e.{name}::VARCHAR AS kept
    FROM upload_patches p JOIN downtime_events e USING (event_id)"""
    for name in WRITABLE_FIELDS
)

REVERTED_EDITS = with_ctes(
    {
        **STEPS,
        "sent_values": f"""
            SELECT *, row_number() OVER (PARTITION BY event_id, field ORDER BY uploaded_at DESC, source_file DESC) AS n
            FROM ({_UPLOADED_VALUES}) WHERE sent IS NOT NULL""",
    },
    """SELECT event_id, field, u.sent AS stored_value, arg_min(c.sent, c.n) AS edited_value,
        arg_min(c.source_file, c.n) AS edited_in, u.source_file AS undone_by
    FROM sent_values u JOIN sent_values c USING (event_id, field)
    WHERE u.n = 1 AND u.sent IN (u.shown, u.kept) AND c.sent <> c.shown AND c.sent IS DISTINCT FROM c.kept
    GROUP BY ALL""",
)

_LINK_CHANGES = "FROM change_rows WHERE entity IN ('fail_link', 'root_link')"

NEW_LINKS = with_ctes(
    STEPS, f"SELECT entity, event_id, name {_LINK_CHANGES} AND action = 'inserted'"
)

STALE_LINKS = with_ctes(
    STEPS,
    f"SELECT entity, record_id AS link_id, event_id, name {_LINK_CHANGES} AND action = 'deleted'",
)


def _select_distinct_names(name: str, from_clause: str) -> str:
    return f"(SELECT coalesce(list_sort(list_distinct(list({name}))), []) FROM {from_clause} WHERE event_id = e.event_id)"


EVENT_DOSSIERS = f"""
    SELECT event_id, airline, registration, reference_month, start_date,
        {_select_distinct_names("c.name", "event_fail_codes JOIN fail_codes c USING (fail_code_id)")} AS fail_codes,
        {_select_distinct_names("c.name", "event_root_codes JOIN root_codes c USING (root_code_id)")} AS root_codes,
        {_select_distinct_names("c.supplier.name", "event_root_codes JOIN root_codes c USING (root_code_id)")} AS suppliers,
        {_select_distinct_names("r.name", "part_removals r")} AS removed_numbers,
        (SELECT count(*) FROM part_removals WHERE event_id = e.event_id) AS removals
    FROM downtime_events e WHERE reference_month BETWEEN DATE '2023-01-01' AND DATE '2023-12-31'"""
