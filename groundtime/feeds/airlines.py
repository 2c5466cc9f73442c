"""Feed definitions for the supported airlines."""

from functools import partial

from pyspark.sql import Column
from pyspark.sql.functions import col, isnotnull, length, upper

from groundtime.feeds.spec import BY_KEY, BY_WORK_ORDER, Cause, Feed, Feeds, Layout
from groundtime.functions.identifiers import (
    clean_station,
    compact_registration,
    positive_or_null,
    prefix_registration,
)
from groundtime.functions.numbers import plain_number
from groundtime.functions.text import compose, first_non_blank, non_blank, trimmed
from groundtime.functions.timing import parse_date


def _has_registration() -> Column:
    return isnotnull("registration")


def _unpadded_chapter() -> Column:
    return col("ata_key")


AMBRA = Feed(
    name="ambra",
    airline="AMBRA LINHAS",
    events=Layout(
        sheet="OOS",
        columns={
            "registration": "ac",
            "start_date": "inicio",
            "release_date": "termino",
            "duration": "time_duration",
            "station": "station",
            "ata_chapter": "chapter",
            "log_number": "defect",
            "record_identifier": "status",
            "event_text": "defect_description",
            "action_text": "resolution_description",
        },
        convert={"station": clean_station},
    ),
    match_rules=(BY_KEY,),
    pilot_reports=Layout(
        sheet="LOGBOOKS",
        columns={
            "report_date": "reported date",
            "registration": "ac",
            "ata_chapter": "ata",
            "cause": "defect_description",
            "action": "resolution_description",
        },
        needs_month=False,
    ),
    compose={
        "action_description": lambda: compose(
            "**PIREP ACTION: ", col("report_action"), " **\n", col("action_text")
        )
    },
)

VINDSKAR = Feed(
    name="vindskar",
    airline="VINDSKAR",
    events=Layout(
        sheet=0,
        columns={
            "registration": "aircraft",
            "start_date": "oos_start_date_and_time",
            "release_date": "oos_end_date_and_time",
            "duration": "oos_total_hrs_downtime",
            "station": "station",
            "ata_chapter": "workorder_ata",
            "log_number": "workordernumber",
            "record_identifier": "ops_code",
            "header": "event_header",
            "flight_number": "flightnumber",
            "event_text": "workorder_desc_text",
            "action_text": "workorder_action_text",
        },
        convert={"registration": partial(prefix_registration, country="LN")},
        keep=lambda: length("registration") >= 4,
    ),
    match_rules=(BY_WORK_ORDER,),
)

STEPPARA = Feed(
    name="steppara",
    airline="AIR STEPPARA",
    events=Layout(
        sheet=0,
        columns={
            "registration": "a/c",
            "start_date": "start date",
            "start_time": "start time(utc)",
            "release_date": "finish date",
            "release_time": "finish time(utc)",
            "duration": "aog time",
            "station": "station",
            "event_text": "defect",
            "action_text": "rectification action",
            "category": "category",
            "share": "contrib (%)",
            "comment": "comments",
        },
        keep=_has_registration,
    ),
    causes=(
        Cause("pct_other", "other", exact=True),
        Cause("pct_parts", "parts unavailability", exact=True),
        Cause("pct_manufacturer", "receive manufacturer disposition"),
        Cause("pct_customer", "customer operations"),
        Cause("pct_supplier", "time for troubleshooting"),
    ),
)

FIRNHORN = Feed(
    name="firnhorn",
    airline="FIRNHORN AIRWAYS",
    events=Layout(
        sheet=0,
        columns={
            "registration": "event a/c",
            "start_date": "occurrence date",
            "start_time": "occurrence time",
            "release_date": "ready date",
            "release_time": "ready time",
            "station": "repair station",
            "ata_chapter": "ata chapter",
            "log_number": "workorder number",
            "header": "header",
            "flight_number": "event flight number",
            "event_text": "workorder text",
            "action_text": "workorder action",
            "event_fallback": "header",
            "action_fallback": "description",
        },
        convert={"registration": partial(prefix_registration, country="HB")},
        keep=_has_registration,
    ),
    match_rules=(BY_WORK_ORDER, BY_KEY),
    compose={
        "ata_chapter": _unpadded_chapter,
        "log_number": lambda: positive_or_null(col("log_number")),
        "event_description": lambda: first_non_blank(
            col("event_text"), col("event_fallback")
        ),
        "action_description": lambda: first_non_blank(
            col("action_text"), col("action_fallback")
        ),
    },
)

ZUBRAVA_AIRCRAFT = ("EW-901QZ", "EW-902QZ", "EW-903QZ")

ZUBRAVA = Feed(
    name="zubrava",
    airline="ZUBRAVA",
    events=Layout(
        sheet="OUT-OF-SERVICE",
        columns={
            "registration": "aircraft registration number",
            "start_date": "aircraft removed from service date",
            "start_time": "out of service time",
            "release_date": "maintenance released date",
            "release_time": "maintenance released time",
            "station": "aircraft out of service station",
            "ata_chapter": "airline ata system code (discrepancy/symptom)",
            "event_text": "oos event text",
            "action_text": "oos event corrective action text",
            "event_type": "out of service type",
        },
        convert={"registration": partial(prefix_registration, country="EW")},
        # Type U is an unscheduled event.
        keep=lambda: (col("event_type") == "U")
        & col("registration").isin(*ZUBRAVA_AIRCRAFT),
    ),
)

POLDERIK = Feed(
    name="polderik",
    airline="POLDERIK REGIONAL",
    events=Layout(
        sheet="OOS",
        columns={
            "registration": "a/c",
            "start_date": "start date",
            "start_time": "start time",
            "release_date": "end date",
            "release_time": "end time",
            "duration": "delta",
            "station": "out station",
            "ata_chapter": "ata",
            "event_text": "remarks",
            "aircraft_type": "ac type",
            "event_type": "type",
        },
        convert={"registration": partial(prefix_registration, country="PH")},
        keep=lambda: col("aircraft_type") == "E195E2",
    ),
    match_rules=(BY_KEY,),
    pilot_reports=Layout(
        sheet=5,
        columns={
            "report_date": "report date",
            "registration": "aircraft registration",
            "ata_chapter": "ata",
            "cause": "cause text",
            "action": "fix text",
            "report_type": "report type",
        },
        keep=lambda: col("report_type") == "Pilot",
        # Four of the headers are split across two rows.
        repairs={
            7: {
                "A": "Report Date",
                "D": "Aircraft Registration",
                "E": "Aircraft type",
                "F": "Tech Log Entry",
            },
            8: {"A": None, "D": None, "E": None, "F": None},
        },
        needs_month=False,
    ),
    report_registration=compact_registration,
    compose={
        "ata_chapter": _unpadded_chapter,
        "event_description": lambda: compose(
            "(**TYPE**: ",
            col("event_type"),
            ")\n\n",
            upper(trimmed("event_text")),
            "\n\n **PIREP CAUSE**: ",
            col("report_cause"),
        ),
        "action_description": lambda: non_blank(col("report_action")),
    },
)

BUILT_IN = Feeds([AMBRA, VINDSKAR, STEPPARA, FIRNHORN, ZUBRAVA, POLDERIK])

# Not ingested by default: enable it with ``BUILT_IN.plus(CORALUX)``. Use it as a template for new feeds.
CORALUX = Feed(
    name="coralux",
    airline="CORALUX",
    events=Layout(
        sheet="Groundings",
        columns={
            "registration": "tail",
            "start_date": "grounded at",
            "release_date": "released at",
            "duration": "minutes down",
            "station": "airport",
            "ata_chapter": "system",
            "event_text": "finding",
            "action_text": "work done",
            "planned": "planned",
        },
        convert={
            "registration": partial(prefix_registration, country="XQ"),
            "station": upper,
        },
        keep=lambda: (col("planned") == "False") & _has_registration(),
        needs_month=False,
    ),
    read_date=partial(parse_date, month_first=True),
    read_duration=lambda minutes: plain_number(minutes) / 60,
)
