"""Evaluate the ML models on held-out events and check approximate reports against exact values."""

import math
import random
import re
from datetime import date

import pytest
from pyspark.ml.regression import LinearRegression
from pyspark.sql.functions import array, col, lit, xxhash64

from groundtime import sqltext
from groundtime.models import narratives, predictions
from groundtime.operators.similarity import find_prefix_candidates
from groundtime.reports.downtime import affected_aircraft_estimate, downtime_percentiles
from tests.builders import MARCH, event, table
from tests.compare import connect, collect_sorted_rows

CUTOFF, LATER = date(2023, 7, 1), date(2023, 8, 1)
ATA_KEY = sqltext.ata_key("ata_chapter")


@pytest.fixture(scope="module")
def ask(small_dir):
    with connect(small_dir) as connection:
        yield lambda query: connection.execute(query).fetchall()


def get_ids_since_cutoff(run_query):
    return sorted(
        event_id
        for (event_id,) in run_query(
            f"SELECT event_id FROM downtime_events WHERE reference_month >= '{CUTOFF}'"
        )
    )


def test_fail_code_suggestions_meet_accuracy_threshold(spark, small_dir, ask):
    rows = predictions.suggest_fail_code(spark, small_dir).collect()
    labels = dict(
        ask(
            "SELECT event_id, list(name) FROM event_fail_codes JOIN fail_codes USING (fail_code_id) GROUP BY 1"
        )
    )
    is_correct = [
        row.suggested_name in labels[row.event_id]
        for row in rows
        if row.event_id in labels
    ]
    assert sorted(row.event_id for row in rows) == get_ids_since_cutoff(ask)
    assert sum(is_correct) / len(is_correct) >= 0.7 and all(
        0 <= row.confidence <= 1 for row in rows
    )


def test_inferred_ata_chapters_meet_accuracy_threshold(spark, small_dir):
    is_correct = [
        row.predicted_key == row.ata_key
        for row in predictions.infer_ata_chapter(spark, small_dir).collect()
        if row.ata_key
    ]
    assert sum(is_correct) / len(is_correct) >= 0.85


def test_chargeable_predictions_meet_auc_threshold(spark, small_dir, ask):
    probabilities = {
        row.event_id: row.probability
        for row in predictions.predict_chargeable(spark, small_dir).collect()
    }
    labels = ask(
        f"SELECT event_id, chargeable FROM downtime_events WHERE {sqltext.non_blank('issue_status')} IS NOT NULL"
    )
    pos_scores, neg_scores = (
        [
            probabilities[event_id]
            for event_id, label in labels
            if event_id in probabilities and label == target
        ]
        for target in (True, False)
    )
    assert sorted(probabilities) == get_ids_since_cutoff(ask)
    assert (
        sum(pos > neg for pos in pos_scores for neg in neg_scores)
        / (len(pos_scores) * len(neg_scores))
        >= 0.72
    )


def test_predicted_hours_outperform_median_baseline(spark, small_dir, ask):
    predicted = dict(predictions.predict_downtime_hours(spark, small_dir).collect())
    query_fragment = "FROM downtime_events WHERE downtime_hours > 0 AND reference_month"
    ((median,),) = ask(f"SELECT median(downtime_hours) {query_fragment} < '{CUTOFF}'")
    actual = ask(f"SELECT event_id, downtime_hours {query_fragment} >= '{CUTOFF}'")
    total_log_error = sum(
        abs(math.log(predicted[event_id] / hours)) for event_id, hours in actual
    )
    assert total_log_error <= 0.88 * sum(
        abs(math.log(median / hours)) for _, hours in actual
    )


@pytest.mark.parametrize(
    "predict",
    [
        predictions.chapter_guesses,
        predictions.chargeable_odds,
        predictions.downtime_estimates,
    ],
)
def test_trains_on_single_event_and_returns_no_rows_without_training_data(
    spark, tmp_path, predict
):
    train_fields = {
        "header": "Pump",
        "ata_chapter": "05",
        "issue_status": "Open",
        "downtime_hours": 2.0,
    }
    holdout_fields = {
        "ata_chapter": "99",
        "issue_status": "Open",
        "downtime_hours": 500.0,
        "chargeable": True,
    }
    events = table(
        spark,
        "downtime_events",
        [
            event("old", **train_fields),
            event("new", reference_month=LATER, **holdout_fields),
        ],
    )
    scored_df = predict(events, CUTOFF, str(tmp_path / "model"))
    expected = {
        "predicted_key": "5",
        "predicted": False,
        "predicted_hours": pytest.approx(2),
    }
    (row,) = scored_df.collect()
    assert [row[name] == value for name, value in expected.items() if name in row] == [
        True
    ]
    assert (tmp_path / "model").is_dir()

    untrained_result = predict(events, MARCH, str(tmp_path / "none"))
    assert untrained_result.isEmpty() and untrained_result.dtypes == scored_df.dtypes


def test_fail_code_suggestions_have_no_label_leakage(spark, tmp_path):
    events = [
        event("old 1", header="Pump"),
        event("old 2", header="Valve"),
        event("uncoded", header="Pump"),
    ]
    events += [
        event("new", header="pump", reference_month=LATER),
        event("blank", reference_month=LATER),
    ]
    pairs = [
        ("old 1", "P"),
        ("old 1", "P"),
        ("old 2", "V"),
        ("old 2", "gone"),
        ("new", "X"),
        (None, "X"),
    ]
    links = table(
        spark,
        "event_fail_codes",
        [{"event_id": event_id, "fail_code_id": code} for event_id, code in pairs],
    )
    codes = table(
        spark, "fail_codes", [{"fail_code_id": code, "name": code} for code in "PVX"]
    )
    suggestions = predictions.predict_fail_codes(
        table(spark, "downtime_events", events),
        links,
        codes,
        CUTOFF,
        str(tmp_path / "model"),
    )
    blank_row, new_row = collect_sorted_rows(suggestions)
    assert blank_row[1] in ("P", "V") and blank_row[2] == 0
    assert new_row[1] == "P" and new_row[2] > 0.5


def test_similar_events_match_brute_force_search(spark, small_dir, ask):
    texts = ask(
        f"SELECT event_id, {sqltext.plain_text('event_description')} FROM downtime_events"
    )
    token_sets = {
        event_id: tokens
        for event_id, text in texts
        if (tokens := set(map(str.lower, re.findall("[A-Za-z]+", text))))
    }
    coded_ids = token_sets.keys() & {
        row[0]
        for row in ask(
            "SELECT event_id FROM event_fail_codes WHERE fail_code_id IS NOT NULL"
        )
    }

    def jaccard(left_id, right_id):
        return len(token_sets[left_id] & token_sets[right_id]) / len(
            token_sets[left_id] | token_sets[right_id]
        )

    expected_ids = {
        event_id
        for event_id in token_sets.keys() - coded_ids
        if any(jaccard(event_id, coded_id) >= 0.7 for coded_id in coded_ids)
    }
    matches = narratives.similar_coded_events(spark, small_dir).collect()
    assert all(
        event_id in expected_ids
        and coded_id in coded_ids
        and 0.7 <= score == jaccard(event_id, coded_id)
        for event_id, coded_id, score in matches
    )
    assert len(matches) == len({row.event_id for row in matches}) == len(expected_ids)


def test_themes_are_component_names_not_boilerplate(spark):
    parts = {"32": "brake control module", "36": "bleed valve", "52": "door seal"}
    templates = [
        "Crew reported {} leaking",
        "Crew reported left {} stuck",
        "<b>Check found</b> {} leaking",
        "Check found aft {}",
    ]
    events = [
        event(
            f"{chapter}-{n}",
            ata_chapter=chapter,
            event_description=template.format(part),
            downtime_hours=1.5,
        )
        for chapter, part in parts.items()
        for n, template in enumerate(templates)
    ]
    events += [
        event("no chapter", event_description="Bleed valve again"),
        event("no text", ata_chapter="32"),
    ]
    links = table(
        spark,
        "event_fail_codes",
        [{"event_id": e, "fail_code_id": "F"} for e in ("32-0", "52-0", "52-1")],
    )
    themes = narratives.find_uncoded_themes(
        table(spark, "downtime_events", events), links
    )
    assert collect_sorted_rows(
        themes, "theme", "ata_key", "uncoded_events", "coded_events", "downtime_hours"
    ) == [
        ("bleed valve", "36", 5, 0, 6.0),
        ("brake control module", "32", 3, 1, 4.5),
    ]


def test_percentile_rank_error_is_within_one_percent(spark, small_dir, ask):
    query = f"SELECT airline, {ATA_KEY}, list_sort(list(downtime_hours)) FROM downtime_events"
    query += " WHERE downtime_hours >= 0 GROUP BY 1, 2"
    hours_by_group = {
        (airline, chapter): hours for airline, chapter, hours in ask(query)
    }
    rows = downtime_percentiles(spark, small_dir).collect()
    assert {(row.airline, row.ata_key): row.events for row in rows} == {
        key: len(hours) for key, hours in hours_by_group.items()
    }
    for airline, chapter, size, *values in rows:
        for quantile, value in zip((0.5, 0.9, 0.99), values):
            min_rank = math.floor((quantile - 0.01) * size)
            max_rank = math.ceil((quantile + 0.01) * size)
            assert (
                value
                in hours_by_group[airline, chapter][max(min_rank - 1, 0) : max_rank]
            )


def test_approx_distinct_counts_are_within_five_percent(spark, small_dir, ask):
    exact = ask(
        f"""SELECT chapter, period, count(DISTINCT tail), count(DISTINCT problem_id)
        FROM (SELECT {ATA_KEY} AS chapter, unnest([year(event_date)::VARCHAR, 'all']) AS period, problem_id,
            {sqltext.trimmed("registration")} AS tail
            FROM interruptions WHERE record_type = 'INTER' AND event_date NOTNULL)
        WHERE chapter NOTNULL AND tail NOTNULL GROUP BY 1, 2 ORDER BY 1, 2"""
    )
    estimates = (
        affected_aircraft_estimate(spark, small_dir)
        .orderBy(col("ata_key"), "period")
        .collect()
    )
    assert [row[:2] for row in estimates] == [row[:2] for row in exact]
    assert all(
        row[2:] == pytest.approx(exact_row[2:], rel=0.05, abs=2)
        for row, exact_row in zip(estimates, exact)
    )


def test_classifier_learns_rare_labels(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(predictions, "HASH_SLOTS", 64)
    label = (col("id") % 2_500).cast("string")
    common_df = spark.range(5_000).select(
        lit(["pump"]).alias("tokens"), label.alias("answer")
    )
    rare_df = spark.createDataFrame([(["valve"], "rarest")], common_df.schema)
    assert predictions.train_classifier(
        common_df.union(rare_df), str(tmp_path / "model")
    )
    assert (
        predictions.score(rare_df, str(tmp_path / "model")).first().predicted_answer
        == "rarest"
    )


def test_regression_converges(spark, tmp_path):
    rng = random.Random(0)
    rows = [
        ([str(token) for token in range(size)], rng.gauss(size % 7 * 40, 1))
        for size in range(1, 40)
    ]
    train_df = spark.createDataFrame(
        rows, "tokens array<string>, answer double"
    ).coalesce(1)
    predictions.train_regression(train_df, str(tmp_path / "model"))
    scored_df = predictions.score(train_df, str(tmp_path / "model"))
    reference_model = LinearRegression(
        labelCol="answer", predictionCol="exact", regParam=0.3, maxIter=10_000
    ).fit(scored_df)
    assert all(
        row.prediction == pytest.approx(row.exact, abs=0.5)
        for row in reference_model.transform(scored_df).collect()
    )


@pytest.mark.parametrize("hours", [0.001, 1e6])
def test_predicted_hours_are_not_clamped(spark, tmp_path, hours):
    events = table(
        spark,
        "downtime_events",
        [event("old", downtime_hours=hours), event("new", reference_month=LATER)],
    )
    estimate = predictions.downtime_estimates(
        events, CUTOFF, str(tmp_path / "model")
    ).first()
    assert estimate.predicted_hours == pytest.approx(hours)


def test_candidate_count_does_not_grow_quadratically_for_unmatched_sets(spark):
    def count_candidates(num_sets):
        # Each set has 16 shared tokens and 4 unique ones, so every pair is just below the similarity threshold.
        tokens = array(*(xxhash64(lit(n), col("id") * (n // 16)) for n in range(20)))
        token_sets = spark.range(num_sets).withColumn("tokens", tokens)
        return find_prefix_candidates(
            token_sets.filter(col("id") % 2 == 0), token_sets.filter(col("id") % 2 == 1)
        ).count()

    assert count_candidates(4_000) == count_candidates(400) == 0
