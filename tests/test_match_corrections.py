"""Tests that rerunning correlation preserves analysts' manual corrections."""

from pyspark.sql.functions import lit

from groundtime.plans.correlate import correlate, save_matches, load_matches
from groundtime.sources.store import Store
from groundtime.sources.tables import make_table_reader
from tests.compare import collect_sorted_rows
from tests.scenario import write_scenario


def test_rerun_matches_late_arriving_interruptions_and_keeps_latest_corrections(
    spark, tmp_path
):
    read_table = make_table_reader(spark, write_scenario(tmp_path))
    store = Store(spark, str(tmp_path / "store"))
    correlate(store, read_table("sheet_rows"), read_table("interruptions"))
    matches = load_matches(store)
    assert collect_sorted_rows(matches.interruptions, "row_no", "match_id") == [
        (3, 10),
        (3, 9),
        (4, 10),
        (4, 9),
    ]

    # The first edit deletes both rows with match_id 9. The second restores one of them and adds match_id 77.
    added_match = matches.interruptions.filter(
        "row_no = 3 AND match_id = 9"
    ).withColumn("match_id", lit(77).cast("long"))
    edits = matches.interruptions.filter("match_id != 9"), matches.interruptions.filter(
        "match_id != 9 OR row_no = 4"
    )
    for edited_df in (edits[0], edits[1].union(added_match)):
        save_matches(store, matches._replace(interruptions=edited_df), by_hand=True)

    late_interruptions = (
        read_table("interruptions")
        .filter("problem_id = 9")
        .withColumn("problem_id", lit(11).cast("long"))
    )
    correlate(
        store,
        read_table("sheet_rows"),
        read_table("interruptions").union(late_interruptions),
        keep_corrections=True,
    )
    pairs = collect_sorted_rows(load_matches(store).stacked(), "row_no", "match_id")
    assert pairs == [(3, 10), (3, 11), (3, 77), (4, 10), (4, 11), (4, 9)]
