"""Tests for the toxicity grammar and model training. All abusive sentences here are synthetic test data."""

import random
from itertools import product
from statistics import fmean

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from groundtime.llm import toxicity
from groundtime.llm.toxicity import (
    GRAMMAR,
    PRIOR_WEIGHTS,
    UNTRAINED_MODEL,
    score_toxicity,
    train_toxicity_model,
)
from groundtime.llm.transducers import find_best_path
from tests.llm.corpus import to_multiset, documents, generate_text

TOXICITY_CASES = {
    "What an idiot.": (True, "insult"),
    "You’re an IDIOT!": (True, "insult, aimed insult"),
    "I hate every idiot like you": (True, "insult, aimed insult"),
    "I am such an idiot.": (False, "insult, at oneself"),
    "You are not an idiot.": (False, "insult, aimed insult, negated"),
    "I do not think that you are stupid.": (False, "insult, aimed insult, negated"),
    "You are never not stupid.": (True, "insult, aimed insult"),
    "No, you are stupid.": (True, "insult, aimed insult"),
    "It is not far to the old mill over there you 'idiot'": (
        True,
        "insult, aimed insult",
    ),
    "Du bist kein Trottel.": (False, "insult, aimed insult, negated"),
    "Somebody called him an idiot.": (False, "insult, aimed insult, attributed"),
    "I said you are an idiot.": (True, "insult, aimed insult"),
    "The note read “Go away. You are an idiot.” in red.": (
        False,
        "insult, aimed insult, quoted",
    ),
    'A lone " mark. You idiot.\nAnother " one.': (True, "insult, aimed insult"),
    "I will find and kill you.": (True, "threat, aimed threat"),
    "Kill yourself": (True, "threat, aimed threat"),
    "Je vais te tuer.": (True, "threat, aimed threat"),
    "I will never hurt you.": (False, "threat, negated, aimed threat"),
    "We will kill the process.": (False, "threat"),
    'He wrote: "I will kill you."': (False, "threat, quoted, attributed, aimed threat"),
}


@pytest.mark.parametrize("text", TOXICITY_CASES)
def test_toxicity_depends_on_clause_context(text):
    _, (clause,), _ = UNTRAINED_MODEL.clauses(
        pa.array(['Not "you', text, "you"])
    ).to_pylist()
    assert (clause["score"] > 0.5, ", ".join(clause["features"])) == TOXICITY_CASES[
        text
    ]


def test_reports_highest_scoring_clause_per_sentence():
    text = (
        "Frost can kill plants. You are not stupid, but he is a moron. Fine.\n"
        + "so " * 50_000
        + "stupid"
    )
    (clauses,) = UNTRAINED_MODEL.clauses(pa.array([text])).to_pylist()
    assert [(clause["sentence"], clause["word"]) for clause in clauses] == [
        (1, "moron"),
        (4, "stupid"),
    ]


def test_viterbi_matches_brute_force_max_weight():
    def enumerate_path_weights(state, symbols, gains):
        if not symbols:
            return [0.0] if GRAMMAR.accepts(state) else []
        return [
            sum(map(PRIOR_WEIGHTS.get, arc.features))
            + gains[0] * (arc.output == toxicity.INSULT_HEAD)
            + tail_weight
            for arc in GRAMMAR.arcs(state, symbols[0])
            for tail_weight in enumerate_path_weights(arc.state, symbols[1:], gains[1:])
        ]

    for letters in product('wivmosnr",', repeat=4):
        symbols, gains = "".join(letters) + ",", [3, 1, 4, 1, 0]
        path = find_best_path(
            GRAMMAR, symbols, PRIOR_WEIGHTS, toxicity.INSULT_HEAD, gains
        )
        assert (path and path.weight) == max(
            enumerate_path_weights(GRAMMAR.start, symbols, gains), default=None
        )


def test_learns_new_insults_and_inflections_despite_near_duplicates(spark, odd_rows):
    rng = random.Random(3)
    insults = (
        f"You zorbak{rng.choice(['', 's', 'en'])}. " * (n % 5 == 0) for n in range(300)
    )
    rows = [
        (n, f"{generate_text(rng, 30)} {insult}{generate_text(rng, 30)}")
        for n, insult in enumerate(insults)
    ]
    rows += [(1000 + 5 * n, f"{rows[0][1]} Quince jam {n}") for n in range(100)]
    labels = [(n, int(n % 5 == 0)) for n, _ in rows] + [
        (0, 1),
        (1, None),
        (None, 1),
        (9001, 0),
        (9006, 0),
        (5555, 1),
    ]
    model = train_toxicity_model(
        documents(spark, rows + odd_rows),
        spark.createDataFrame(labels, ["doc_id", "toxic"]),
    )

    texts = [
        "You zorbakish thing.",
        "You are no zorbak.",
        "Quince jam",
        "You idiot.",
        generate_text(rng, 5000),
    ]
    scores = dict(
        score_toxicity(documents(spark, list(enumerate(texts))), model)
        .select("doc_id", "score")
        .collect()
    )
    assert [scores[n] > 0.5 for n in range(len(texts))] == [
        True,
        False,
        False,
        True,
        False,
    ]


def test_scores_edge_case_rows_once_and_handles_empty_input(
    spark, odd_rows, no_documents
):
    model = train_toxicity_model(
        no_documents, spark.createDataFrame([], "doc_id long, toxic int")
    )
    scored_rows = score_toxicity(documents(spark, odd_rows), model).collect()
    assert to_multiset(row[:1] for row in scored_rows) == to_multiset(
        row[:1] for row in odd_rows
    )
    assert all(
        row.score == pytest.approx(0.018, abs=1e-3) and row.clauses == []
        for row in scored_rows
    )
    assert model == UNTRAINED_MODEL and score_toxicity(no_documents).collect() == []

    null_text_model = train_toxicity_model(
        documents(spark, [(1, None)]),
        spark.createDataFrame([(1, 0)], ["doc_id", "toxic"]),
    )
    assert null_text_model.lexicon.keys() == UNTRAINED_MODEL.lexicon.keys()


def test_held_out_recall_meets_per_class_thresholds(spark, tables_root):
    scored_df = toxicity.toxic_clause_scores(spark, f"{tables_root}/sf0.1").filter(
        col("held_out")
    )
    held_out_rows = scored_df.join(
        spark.read.parquet(f"{tables_root}/sf0.1/labels.parquet"), "doc_id"
    ).collect()
    for label, min_recall in {0: 0.97, 1: 0.85}.items():
        assert (
            fmean(row.predicted == label for row in held_out_rows if row.toxic == label)
            >= min_recall
        )


def test_scores_are_independent_of_held_out_labels_language_and_source(
    spark, small_dir, tmp_path
):
    scored_df = toxicity.toxic_clause_scores(spark, small_dir)
    labelled_df = scored_df.join(
        spark.read.parquet(f"{small_dir}/labels.parquet"), "doc_id"
    )
    flipped_label = (
        when(col("held_out"), 1 - col("toxic")).otherwise(col("toxic")).alias("toxic")
    )
    labelled_df.select("doc_id", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs_df = spark.read.parquet(f"{small_dir}/documents.parquet").drop(
        "lang", "source"
    )
    docs_df.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    assert to_multiset(
        toxicity.toxic_clause_scores(spark, str(tmp_path)).collect()
    ) == to_multiset(scored_df.collect())


def test_removes_only_toxic_sentences_at_any_position():
    rng = random.Random(4)
    clean_parts = [
        "İß 😀 fine.",
        " You are no idiot!",
        "\n",
        "…",
        " Wait...",
        "No stop\n",
        "数据。",
    ]
    replacements = {" You idiot.": "", "I will kill you\n": "\n"}
    samples = [
        rng.choices([*clean_parts, *replacements], k=rng.randrange(9))
        for _ in range(500)
    ]
    texts = list(map("".join, samples))
    for parts, text, result in zip(
        samples,
        texts,
        toxicity.cut_sentences(pa.array(texts), UNTRAINED_MODEL, 0.5).to_pylist(),
    ):
        toxic_parts = [part.rstrip("\n") for part in parts if part in replacements]
        assert [
            text[span["start"] : span["end"]] for span in result["spans"]
        ] == toxic_parts
        assert result["text"] == (
            "".join(replacements.get(part, part) for part in parts)
            if toxic_parts
            else None
        )


def test_sentence_removal_preserves_rows_and_schema(spark, odd_rows, no_documents):
    cleaned_df = toxicity.remove_toxic_sentences(
        documents(spark, [*odd_rows, (1, "Hi. You idiot!"), (2, "Moron")])
    )
    assert cleaned_df.select("row.*").dtypes == no_documents.dtypes
    assert to_multiset(
        cleaned_df.select("row.doc_id", "row.text").collect()
    ) == to_multiset([*odd_rows, (1, "Hi."), (2, "")])
    assert toxicity.remove_toxic_sentences(no_documents).collect() == []
