"""End-to-end CLI tests that chain commands the way an operator would."""

from groundtime.cli import EXIT_CODE_REJECTS, main
from groundtime.sources.ledgers import file_history, open_rejects
from groundtime.sources.store import Store
from tests import scenario
from tests.builders import put_file
from tests.compare import collect_sorted_rows


def test_workbook_ingest_and_review_round_trip(spark, tmp_path, capsys):
    tables_dir = scenario.write_scenario(tmp_path / "tables")
    drop_zone = scenario.write_drop_zone(tmp_path / "zone")
    store_args = ["--store", str(tmp_path / "store")]
    interruption_args = ["--interruptions", f"{tables_dir}/interruptions.parquet"]

    assert (
        main(
            [
                "correlate",
                *store_args,
                "--seed",
                tables_dir,
                "--workbooks",
                drop_zone,
                *interruption_args,
                "--month",
                "2023-03",
            ]
        )
        == 0
    )
    main(["matches", *store_args, "--write", str(tmp_path / "matches")])
    for csv_path in (tmp_path / "matches").rglob("*.csv"):
        csv_path.write_bytes(csv_path.read_bytes().replace(b'"9"', b'"8"'))
    main(["matches", *store_args, "--read", str(tmp_path / "matches")])
    main(
        [
            "export-matches",
            *store_args,
            "--workbooks",
            drop_zone,
            "--month",
            "2023-03",
            "--output",
            str(tmp_path / "books"),
        ]
    )
    assert main(["import-matches", *store_args, str(tmp_path / "books")]) == 0
    assert (
        main(["ingest", *store_args, "--workbooks", drop_zone, "--since", "2023-01-01"])
        == EXIT_CODE_REJECTS
    )
    assert "failed" in capsys.readouterr().out

    main(
        [
            "export",
            *store_args,
            "--output",
            str(tmp_path / "out"),
            "--from",
            "2023-01-01",
        ]
    )
    assert (
        main(["apply", *store_args, "--sheets", capsys.readouterr().out.strip()]) == 0
    )
    assert Store(spark, store_args[1]).read("review_changes").isEmpty()

    query_args = [
        "--columns",
        "problem_id",
        "--where",
        "problem_id IS NOT NULL",
        "--output",
        str(tmp_path / "ids"),
    ]
    main(["table", "downtime_events", *store_args, *query_args])
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "ids"))) == [("8",)]

    main(["snapshot", *store_args, "--output", str(tmp_path / "today")])
    original = Store(spark, store_args[1])
    restored = Store(spark, str(tmp_path / "fresh"), seed=str(tmp_path / "today"))
    for read in (
        open_rejects,
        file_history,
        lambda store: store.read("downtime_events"),
    ):
        assert (
            collect_sorted_rows(read(restored))
            == collect_sorted_rows(read(original))
            != []
        )


def test_store_maintenance_commands(spark, tmp_path, capsys):
    tables_dir = scenario.write_scenario(tmp_path / "tables")
    store_args = ["--store", str(tmp_path / "store"), "--seed", tables_dir]

    def run_cli(*args, exit_code=0):
        assert main([*args, *store_args]) == exit_code
        return capsys.readouterr().out

    assert "calculated  pcr" in run_cli("fields", "--calculated", "pcr")
    run_cli("register", f"{tables_dir}/aircraft.parquet")
    run_cli(
        "record",
        "--sheets",
        f"{tables_dir}/review_rows.parquet",
        "--sheet-format",
        "parquet",
    )
    run_cli("compact")
    assert "2023-03-01|  07:05:00" in run_cli("as-of", "2023-01-01")
    assert "2023-03-09|  07:05:00" in run_cli("as-of", "2024-01-01")
    assert "taken_on" in run_cli("files")
    # Simulate an unreadable file with a truncated workbook.
    put_file(tmp_path / "inbox", "cut.xlsx", b"PK")
    assert "unreadable" in run_cli(
        "inbox", str(tmp_path / "inbox"), exit_code=EXIT_CODE_REJECTS
    )


def test_query_command_prints_named_query_results(spark, tiny_dir, capsys):
    assert main(["query", "downtime_rollup", "--tables", tiny_dir]) == 0
    assert "chargeable_hours" in capsys.readouterr().out
