"""Explicit schemas for the tables that jobs read and write. Schemas are never inferred."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
DATE = DateType()
BOOLEAN = BooleanType()
LONG = LongType()
DOUBLE = DoubleType()
TIMESTAMP_NTZ = TimestampNTZType()


def record(**fields: DataType) -> StructType:
    """Build a schema of nullable fields, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


# The event fields that analysts see in the review sheet, in sheet order.
REVIEW_FIELDS: dict[str, DataType] = {
    "event_id": STRING,
    "name": STRING,
    "problem_id": STRING,
    "flight_number": STRING,
    "log_number": STRING,
    "registration": STRING,
    "airline": STRING,
    "start_date": DATE,
    "start_time": STRING,
    "release_date": DATE,
    "release_time": STRING,
    "header": STRING,
    "event_description": STRING,
    "action_description": STRING,
    "chargeable": BOOLEAN,
    "exclusion_code": STRING,
    "solution_description": STRING,
    "solution_release_date": DATE,
    "issue_status": STRING,
    "dispatched_on_mel": STRING,
    "pcr": STRING,
    "epr": STRING,
    "jira": STRING,
    "efleet": STRING,
    "cmc_message": STRING,
    "component_serial_number": STRING,
    "component_part_number": STRING,
    "eftc_comments": STRING,
    "troubleshooting_analysis_status": STRING,
    "troubleshooting_category": STRING,
    "emit_comments": STRING,
    "rts_comments": STRING,
    "meeting_comments": STRING,
    "component_analysis_status": STRING,
    "component_category": STRING,
    "materials_comments": STRING,
    "quality_investigation_status": STRING,
    "quality_item_classification": STRING,
    "quality_comments": STRING,
    "corrective_action_document": STRING,
}

# Stored with HTML markup and exported without it.
RICH_TEXT_FIELDS = (
    "header",
    "event_description",
    "action_description",
    "solution_description",
    "eftc_comments",
    "troubleshooting_analysis_status",
    "emit_comments",
    "rts_comments",
    "meeting_comments",
    "materials_comments",
    "quality_comments",
)

# The percentage of an event's downtime that each cause accounts for.
SHARE_FIELDS = (
    "pct_other",
    "pct_parts",
    "pct_manufacturer",
    "pct_customer",
    "pct_supplier",
)

# The canonical event fields that every airline feed is normalized to.
CANONICAL_FIELDS: dict[str, DataType] = {
    "source_file": STRING,
    "row_no": LONG,
    "feed": STRING,
    "reference_month": DATE,
    "registration": STRING,
    "start_date": DATE,
    "start_time": STRING,
    "release_date": DATE,
    "release_time": STRING,
    "downtime_hours": DOUBLE,
    "station": STRING,
    "ata_chapter": STRING,
    "log_number": STRING,
    "record_identifier": STRING,
    "header": STRING,
    "flight_number": STRING,
    "event_description": STRING,
    "action_description": STRING,
    "problem_id": STRING,
    **dict.fromkeys(SHARE_FIELDS, DOUBLE),
    "comments": STRING,
}

# The composite key and sort order of sheet rows.
ROW_ID = ["source_file", "row_no"]

# The child columns of the review sheet, keyed by the event field that each group follows.
CHILD_COLUMNS: dict[str, dict[str, DataType]] = {
    "action_description": {"fail_code__name": STRING},
    "exclusion_code": {
        "root_code__name": STRING,
        "root_code__ata_chapter": STRING,
        "root_code__supplier__name": STRING,
    },
    "meeting_comments": {
        "removal__name": STRING,
        "removal__pn_on": STRING,
        "removal__sn_off": STRING,
        "removal__sn_on": STRING,
        "removal__pool": BOOLEAN,
        "removal__rspl": BOOLEAN,
    },
}

# The 50 columns of the review sheet.
SHEET_COLUMNS: dict[str, DataType] = {
    name: data_type
    for field, field_type in REVIEW_FIELDS.items()
    for name, data_type in {field: field_type, **CHILD_COLUMNS.get(field, {})}.items()
}

ATTRIBUTES = record(type=STRING, url=STRING)
SUPPLIER = record(attributes=ATTRIBUTES, supplier_id=STRING, name=STRING)

# An event row matched to an interruption or a pilot report.
MATCHES = record(
    source_file=STRING,
    row_no=LONG,
    match_id=LONG,
    feed=STRING,
    reference_month=DATE,
    rule=STRING,
    event_text=STRING,
    matched_description=STRING,
    matched_action=STRING,
)

EVENT_FIELDS: dict[str, DataType] = {
    **REVIEW_FIELDS,
    "aircraft_id": STRING,
    "downtime_hours": DOUBLE,
    "station": STRING,
    "ata_chapter": STRING,
    "record_identifier": STRING,
    **dict.fromkeys(SHARE_FIELDS, DOUBLE),
    "comments": STRING,
    "reference_month": DATE,
    "source_file": STRING,
}

# Read-only fields that identify the event a sheet row refers to.
IDENTITY_FIELDS = ("event_id", "name")
# Fields marked ``calculated`` are managed by the store. These are the defaults; a table's metadata can override them.
_CALCULATED_FIELDS = (
    "registration",
    "airline",
    "aircraft_id",
    "reference_month",
    "source_file",
)

EVENTS = StructType(
    [
        StructField(
            name, data_type, metadata={"calculated": name in _CALCULATED_FIELDS}
        )
        for name, data_type in EVENT_FIELDS.items()
    ]
)

# The fields that the standard review sheet can update with the default metadata.
WRITABLE_FIELDS = tuple(
    name
    for name in REVIEW_FIELDS
    if name not in (*IDENTITY_FIELDS, *_CALCULATED_FIELDS)
)
_WRITABLE_FIELD_TYPES = {name: REVIEW_FIELDS[name] for name in WRITABLE_FIELDS}
_PATCHES = record(
    event_id=STRING,
    source_file=STRING,
    row_no=LONG,
    uploaded_at=TIMESTAMP_NTZ,
    **_WRITABLE_FIELD_TYPES,
)
_LISTED_FILES = record(source_file=STRING, size_bytes=LONG, delivered_at=TIMESTAMP_NTZ)

# The tables of a new store that can be seeded from an existing folder of Parquet tables.
SEED_TABLES = (
    "aircraft",
    "downtime_events",
    "fail_codes",
    "suppliers",
    "root_codes",
    "event_fail_codes",
    "event_root_codes",
    "part_removals",
    "run_ledger",
)

SCHEMAS: dict[str, StructType] = {
    # Inputs.
    "drop_files": record(
        source_file=STRING, delivered_at=TIMESTAMP_NTZ, content=BinaryType()
    ),
    "sheet_rows": record(
        source_file=STRING,
        sheet=STRING,
        sheet_index=IntegerType(),
        row_no=LONG,
        cells=ArrayType(STRING),
    ),
    "interruptions": record(
        problem_id=LONG,
        registration=STRING,
        airline_id=LONG,
        airline_name=STRING,
        ata_chapter=STRING,
        ata_subchapter=STRING,
        work_order=STRING,
        narrative=STRING,
        event_date=DATE,
        reference_month=DATE,
        record_type=STRING,
        market=STRING,
        project=STRING,
    ),
    "review_rows": record(
        source_file=STRING,
        row_no=LONG,
        uploaded_at=TIMESTAMP_NTZ,
        **dict.fromkeys(SHEET_COLUMNS, STRING),
    ),
    # Entity tables.
    "aircraft": record(aircraft_id=STRING, registration=STRING, fleet_type=STRING),
    "downtime_events": EVENTS,
    # An empty table that allows changing the events' field metadata without rewriting the events.
    "event_fields": EVENTS,
    "fail_codes": record(fail_code_id=STRING, name=STRING),
    "suppliers": SUPPLIER,
    "root_codes": record(
        root_code_id=STRING,
        name=STRING,
        ata_chapter=STRING,
        supplier=SUPPLIER,
        attributes=ATTRIBUTES,
    ),
    "event_fail_codes": record(link_id=STRING, event_id=STRING, fail_code_id=STRING),
    "event_root_codes": record(link_id=STRING, event_id=STRING, root_code_id=STRING),
    "part_removals": record(
        removal_id=STRING,
        event_id=STRING,
        name=STRING,
        pn_on=STRING,
        sn_off=STRING,
        sn_on=STRING,
        pool=BOOLEAN,
        rspl=BOOLEAN,
    ),
    # Batch job outputs.
    "run_ledger": record(source_file=STRING, kind=STRING, error=STRING),
    "reject_ledger": record(source_file=STRING, error=STRING),
    "file_history": record(file_key=STRING),
    "quarantined_files": record(
        source_file=STRING,
        feed=STRING,
        reference_month=DATE,
        reason=STRING,
        missing_columns=ArrayType(STRING),
    ),
    "ingest_outcomes": record(
        source_file=STRING,
        row_no=LONG,
        feed=STRING,
        reference_month=DATE,
        registration=STRING,
        aircraft_id=STRING,
        start_date=DATE,
        start_time=STRING,
        outcome=STRING,
        version=LONG,
    ),
    "file_receipts": record(
        source_file=STRING,
        feed=STRING,
        folder_month=DATE,
        reference_month=DATE,
        taken_on=DATE,
        event_rows=LONG,
        inserted=LONG,
        rejected=BOOLEAN,
        version=LONG,
    ),
    "undo_outcomes": record(
        entity=STRING,
        record_id=STRING,
        event_id=STRING,
        action=STRING,
        status=STRING,
        restored_fields=ArrayType(STRING),
        held_fields=ArrayType(STRING),
        undone_version=LONG,
    ),
    "merge_outcomes": record(
        **dict.fromkeys(
            ["entity", "event_id", "name", "field", "value", "source_file"], STRING
        ),
        uploads=LONG,
        status=STRING,
        version=LONG,
    ),
    "event_amendments": record(
        event_id=STRING,
        aircraft_id=STRING,
        start_date=DATE,
        start_time=STRING,
        loaded_from=STRING,
        source_file=STRING,
        row_no=LONG,
        amended_fields=ArrayType(STRING),
        held_fields=ArrayType(STRING),
        release_date=DATE,
        release_time=STRING,
        downtime_hours=DOUBLE,
        station=STRING,
        version=LONG,
    ),
    "run_log": record(
        run_at=TIMESTAMP_NTZ,
        feed=STRING,
        event_rows=LONG,
        inserted=LONG,
        already_loaded=LONG,
        duplicate=LONG,
        unknown_aircraft=LONG,
        out_of_scope=LONG,
        rejected_files=LONG,
        status=STRING,
    ),
    "interruption_matches": StructType([*MATCHES, StructField("version", LONG)]),
    "pilot_report_matches": StructType([*MATCHES, StructField("version", LONG)]),
    "match_corrections": StructType(
        [*MATCHES, *record(match_table=STRING, action=STRING, version=LONG)]
    ),
    "correlated_months": record(feed=STRING, reference_month=DATE, version=LONG),
    "review_outcomes": record(
        source_file=STRING,
        row_no=LONG,
        event_id=STRING,
        success=BOOLEAN,
        errors=ArrayType(STRING),
    ),
    "review_changes": record(
        entity=STRING, record_id=STRING, event_id=STRING, name=STRING, action=STRING
    ),
    "upload_changes": record(
        source_file=STRING,
        uploaded_at=TIMESTAMP_NTZ,
        entity=STRING,
        event_id=STRING,
        name=STRING,
        action=STRING,
        records=LONG,
    ),
    "upload_receipts": record(
        source_file=STRING,
        size_bytes=LONG,
        uploaded_at=TIMESTAMP_NTZ,
        status=STRING,
        error=STRING,
        **dict.fromkeys(
            ["data_rows", "failed_rows", "inserted", "updated", "deleted", "version"],
            LONG,
        ),
    ),
    "history_patches": _PATCHES,
    "event_history": record(
        event_id=STRING,
        version=LONG,
        valid_from=TIMESTAMP_NTZ,
        valid_to=TIMESTAMP_NTZ,
        upload=STRING,
        changed_fields=ArrayType(STRING),
        **_WRITABLE_FIELD_TYPES,
        reference_month=DATE,
    ),
    "change_batches": record(record=STRING, entity=STRING, action=STRING, batch=LONG),
    # Tables maintained by streaming jobs.
    "watched_files": _LISTED_FILES,
    "pending_files": _LISTED_FILES,
    "review_patches": _PATCHES,
    "patched_events": record(
        event_id=STRING, uploads=LONG, **_WRITABLE_FIELD_TYPES, reference_month=DATE
    ),
    "backfilled_problems": record(
        event_id=STRING, problem_id=LONG, matches=LONG, reference_month=DATE
    ),
    "downtime_totals": record(
        airline=STRING,
        start_month=DATE,
        events=LONG,
        late_events=LONG,
        downtime_hours=DOUBLE,
        longest_hours=DOUBLE,
    ),
}
