"""Generate a small, seeded version of every input table from synthetic edge-case values.

Values are sampled from short lists, so every join sees key collisions, duplicate rows and null keys.
"""

import random
from datetime import date, datetime

from groundtime.feeds.airlines import BUILT_IN, CORALUX, POLDERIK
from groundtime.schemas import DATE, BOOLEAN, REVIEW_FIELDS, SHARE_FIELDS, SHEET_COLUMNS
from tests.builders import make_grid, write_tables

BLANKS = [None, "", " ", "\t\xa0", "\r\n\u3000"]
DATES = [
    "2023-03-26",
    "26/3/2023",
    "27-03-2023",
    "2023/3/26 2:30",
    "2023-03-26 02:30:00",
    "3/4/2023 7:05 LT",
]
BAD_DATES = [
    "31/02/2023",
    "26/03/23",
    "2023-03-26 24:00",
    "2023-03-26 soon",
    "2023-03-26T02:30",
    "tbd",
    "2023-13-01",
]
TIMES = ["2:30", "02:30:00", "7:5:9", "at 23:59 LT"]
BAD_TIMES = ["24:00", "7:60", "7:05:60", "noon", "0730"]
DURATIONS = [
    "26.5",
    "-2",
    "26:30",
    "126:5:59",
    "1900-02-01 02:30:00",
    "nan",
    "1e3",
    "5.",
    "2:30 h",
]
NUMBERS = ["1200", "1200.0", "1200.00", "12", "01200", "0", "-1", "nan", ".0", "12.50"]
CHAPTERS = ["5", "05", "005", "32", "00", "0A"]
PARTS = ["P-1", "P-2", "p-1", " P-1", "N/A", "not_sent", "N/A\n", "é"]
TEXTS = [
    "Pump leaking",
    'He said "stop"; then \\ left, twice',
    "one\r\ntwo\rthree\n",
    "<p>Pump<BR />leaking</p>",
    "Pump // leaking",
    "a < b\nc > d <br  > &amp; None",
    " Проверка 🔧 _x000D_ ",
    "#1\x07",
]
CATEGORIES = [
    "Other",
    "parts unavailability",
    "Time to receive manufacturer disposition",
    "Other cause",
    "Weather",
]
CATEGORIES += [
    "Customer operations",
    "Time for troubleshooting / customer operations",
    "TIME FOR TROUBLESHOOTING",
]
ROOT_NAMES = ["SEAL WEAR", " Seal wear ", "CHAFING", "N/A", "Vedação"]
SUPPLIERS = ["ACME", "acme ", "BOLTS", "ni"]
MONTHS = [date(2023, 3, 1), date(2023, 4, 1)]
DAYS = [date(2023, 3, 26), date(2023, 3, 27), date(2023, 4, 3)]
COUNTRIES = {
    "vindskar": "LN",
    "firnhorn": "HB",
    "polderik": "PH",
    "zubrava": "EW",
    "ambra": "XA",
    "steppara": "P4",
}


class EdgeCaseTables:
    def __init__(self, seed):
        self.random = random.Random(seed)
        self.event_ids = [f"E{n:02}" for n in range(60)]
        self.feeds = list(BUILT_IN.plus(CORALUX))

    def pick(self, values, edge_cases=(None,), odds=0.15):
        return self.random.choice(edge_cases if self.random.random() < odds else values)

    def cell(self, values, invalid_values=()):
        text = self.pick(values, [*BLANKS, *invalid_values])
        return text and self.pick([text], [f" {text}\xa0", f"{text}\n"], 0.1)

    def registration(self, feed):
        prefix = COUNTRIES.get(feed.name, "XQ")
        return self.cell(
            [f"{prefix}-901QZ"] * 3 + ["901QZ", f"{prefix}901QZ"],
            [prefix, f"{prefix.lower()}-901qz"],
        )

    def field(self, feed, name):
        if name == "registration":
            return (
                None
                if feed.causes and self.random.random() < 0.6
                else self.registration(feed)
            )
        if name.endswith("_date"):
            return self.cell(DATES, BAD_DATES)
        if name.endswith("_time"):
            return self.cell(TIMES, BAD_TIMES)
        values_by_field = {
            "duration": DURATIONS,
            "ata_chapter": CHAPTERS,
            "log_number": NUMBERS,
            "flight_number": NUMBERS,
            "station": ["QAU-H", "qah", "-H", "X-H-H"],
            "category": CATEGORIES,
            "share": ["0.25", "1", "40", "-0.5", "25%"],
            "event_type": ["U", "U", "U", "u"],
            "aircraft_type": ["E195E2"],
            "report_type": ["Pilot", "Pilot", "Cabin"],
            "planned": ["False", "False", "True"],
        }
        return self.cell(values_by_field.get(name, TEXTS))

    def cells(self, feed, layout):
        records = [
            {name: self.field(feed, name) for name in layout.columns}
            for _ in range(self.pick([12], [0], 0.05))
        ]
        rows = make_grid(layout, *records, *records[:3])
        column_indices = list(range(len(rows[0])))
        if layout.repairs:
            column_indices = [0, 5, 2, 1, 5, 5, 3, 4]
        else:
            self.random.shuffle(column_indices)
        column_indices = self.pick(
            [column_indices], [column_indices[:-1], column_indices[:4]], 0.12
        )
        header, *data_rows = (
            [row[n] for n in column_indices] + [self.cell(TEXTS)] for row in rows
        )
        header[-1] = self.pick([header[0], None, "Notes"])
        preamble = [
            ["Monthly return"],
            [],
            [f"Unnamed: {n}" for n in range(6)],
            BLANKS,
            ["a", "b", "c", "d", " "],
            [None],
        ]
        return (
            preamble if layout.repairs else preamble[: self.random.randrange(6)]
        ) + [header, BLANKS, *data_rows, ["Total"]]

    def sheet_rows(self):
        for file_no in range(70):
            feed = self.feeds[file_no % len(self.feeds)]
            folder = self.pick(
                ["2023/03", "2023/03/Skjørvåg @ base", "2023/04"],
                ["2023/03/004", "2023", "2021/1"],
                0.2,
            )
            airline = self.pick(
                [feed.airline],
                [feed.airline.title(), f"{feed.airline} via ZUBRAVA"],
                0.08,
            )
            path = f"drop/{airline}/{folder}/{self.pick(['OOS_DATA', 'oos_data'], ['~$OOS_DATA'], 0.05)}-{file_no}.xlsx"
            for position, layout in enumerate(
                filter(None, [feed.events, feed.pilot_reports])
            ):
                is_named = isinstance(layout.sheet, str)
                name, index = (
                    (layout.sheet, position)
                    if is_named
                    else (f"Tab {layout.sheet}", layout.sheet)
                )
                name, index = self.pick(
                    [(name, index)], [(f"{name} ", index + 7)], 0.06
                )
                row_no = 0
                for cells in self.cells(feed, layout):
                    row_no += 1 if row_no < 8 else self.pick([1], [5_000, 10**10])
                    yield {
                        "source_file": path,
                        "sheet": name,
                        "sheet_index": index,
                        "row_no": row_no,
                        "cells": cells,
                    }

    def interruptions(self):
        for i in range(200):
            feed = self.random.choice(self.feeds)
            row = {
                "problem_id": 8 * i,
                "registration": self.registration(feed),
                "airline_name": self.pick([feed.airline], odds=0.05),
                "ata_chapter": self.cell(CHAPTERS),
                "work_order": self.cell(NUMBERS),
                "narrative": self.pick(
                    [
                        "PROB: a ACTION: b ACTION: c",
                        "ACTION: 🔧 PROB: x",
                        "prob: a ACTION: b",
                        "",
                    ]
                ),
                "event_date": self.pick(DAYS),
                "reference_month": self.pick(MONTHS),
                "record_type": self.pick(["INTER"], ["inter", None], 0.05),
                "market": self.pick(["C"], odds=0.05),
                "project": self.pick(["1902", "1952"], odds=0.05),
            }
            yield from [row] * self.pick([1], [3])

    def events(self, paths):
        for event_id in self.event_ids:
            feed = self.pick([POLDERIK], self.feeds, 0.5)
            yield {
                **{
                    name: self.pick(DAYS) if dtype == DATE else self.cell(TEXTS)
                    for name, dtype in REVIEW_FIELDS.items()
                },
                **{
                    name: self.pick([0.0, 25.0, 120.0], odds=0.5)
                    for name in SHARE_FIELDS
                },
                "event_id": event_id,
                "name": event_id,
                "chargeable": self.random.random() < 0.5,
                "problem_id": self.pick(
                    [self.cell(NUMBERS), str(8 * self.random.randrange(30))], odds=0.4
                ),
                "log_number": self.pick([self.cell(NUMBERS), "9" * 30], odds=0.5),
                "registration": self.registration(feed),
                "airline": self.pick([feed.airline], [None, "", "A/B: é"]),
                "start_time": self.pick(
                    ["02:30:00", "00:00:00", "23:59:00"], [None, "2:30:00", "24:00:00"]
                ),
                "release_date": self.pick([*DAYS, date(2023, 4, 1), date(2024, 3, 1)]),
                "release_time": self.pick(
                    ["02:30:00", "00:00:00", "03:00:01"], [None, "02:30"]
                ),
                "aircraft_id": self.pick(["A-PH", "A-XA"], [None, "gone"]),
                "downtime_hours": self.pick([0.0, 0.5, 24.0, 26.25, -3.0]),
                "ata_chapter": self.cell(CHAPTERS),
                "reference_month": self.pick(
                    MONTHS, [None, date(2023, 6, 15), date(1999, 1, 1)]
                ),
                "source_file": self.pick(paths),
            }

    def links(self, code_id_col):
        for i in range(90):
            event_id = self.pick(self.event_ids[:40], [None, "gone", "E00"])
            yield {
                "link_id": f"L{i}",
                "event_id": event_id,
                code_id_col: self.pick(list("01234"), [None, "gone"]),
            }

    def removals(self):
        for i in range(150):
            yield {
                "removal_id": f"R{i}",
                "event_id": self.pick(self.event_ids, [None, "gone", "E00"]),
                **{
                    name: self.pick(PARTS[:2], PARTS + BLANKS, 0.3)
                    for name in ("name", "pn_on", "sn_off", "sn_on")
                },
                **{name: self.random.random() < 0.2 for name in ("pool", "rspl")},
            }

    def review_rows(self):
        values_by_type = {
            DATE: DATES + BAD_DATES[:2],
            BOOLEAN: ["True", "Verdadeiro", "1", "yes", "true", "False"],
        }
        for row_no in range(200):
            yield {
                **{
                    name: self.cell(values_by_type.get(dtype, TEXTS))
                    for name, dtype in SHEET_COLUMNS.items()
                },
                **{
                    f"removal__{n}": self.cell(PARTS[:2], PARTS)
                    for n in ("name", "pn_on", "sn_off", "sn_on")
                },
                "source_file": f"review/{row_no % 4}.xlsx",
                "row_no": row_no,
                "uploaded_at": datetime(
                    2023, 5, self.pick([9 - row_no % 4 // 2], [20])
                ),
                "event_id": self.cell(self.event_ids[:25], ["e01", "gone"]),
                "fail_code__name": self.cell(["Leak", "leak", "Leak ", "New code"]),
                "root_code__name": self.cell([*ROOT_NAMES, "new cause", "0"]),
                "root_code__ata_chapter": self.cell(
                    [*CHAPTERS, "5.9", "321", "-5", "0.5"]
                ),
                "root_code__supplier__name": self.cell([*SUPPLIERS, "New Ltd"]),
            }

    def write(self, output_dir):
        sheet_rows = list(self.sheet_rows())
        self.random.shuffle(sheet_rows)
        paths = sorted({row["source_file"] for row in sheet_rows}) + [
            'drop/VINDSKAR/2023/03/OOS_DATA; "x"\\ø.xlsx'
        ]
        fleet = [
            (f"A-{prefix}", f"{prefix}-901QZ", "E-JET E2")
            for prefix in COUNTRIES.values()
        ]
        fleet += [
            ("A-0", "HB-901QZ", None),
            ("A-1", None, "E-JET E2"),
            ("Z", "PH-901QZ", "ERJ"),
            ("Y", "--", "ERJ"),
        ]
        suppliers = [
            {"supplier_id": f"S{n}", "name": name}
            for n, name in enumerate([*SUPPLIERS, "ACME", None])
        ]
        return write_tables(
            output_dir,
            sheet_rows=sheet_rows,
            drop_files=[
                {
                    "source_file": path,
                    "delivered_at": datetime(2023, 4, self.pick([2], [1, 9], 0.5)),
                }
                for path in paths[2:-1]
            ],
            run_ledger=[
                {
                    "source_file": path,
                    "kind": self.pick(["reject", "history"], ["Reject"]),
                    "error": self.pick(TEXTS),
                }
                for path in self.random.choices(paths, k=40) + paths[-1:] * 4
            ],
            aircraft=[
                dict(zip(("aircraft_id", "registration", "fleet_type"), row))
                for row in fleet
            ],
            interruptions=self.interruptions(),
            downtime_events=self.events(paths),
            fail_codes=[
                {"fail_code_id": str(n), "name": name}
                for n, name in enumerate(["Leak", "leak", "Leak ", " "])
            ],
            root_codes=[
                {
                    "root_code_id": str(n),
                    "name": name,
                    "ata_chapter": self.pick(CHAPTERS),
                    "supplier": self.pick(suppliers),
                }
                for n, name in enumerate(ROOT_NAMES)
            ],
            event_fail_codes=self.links("fail_code_id"),
            event_root_codes=self.links("root_code_id"),
            part_removals=self.removals(),
            review_rows=self.review_rows(),
        )
