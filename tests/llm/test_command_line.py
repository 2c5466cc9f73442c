import pytest

from groundtime.llm.__main__ import main

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        ("count", ["doc_id", "lang", "source", "n_tokens"]),
        ("score", ["doc_id", "score"]),
        ("sanitise", DOCUMENT_COLUMNS),
        ("pack", ["sequence_id", "n_tokens", "token_ids", "pieces"]),
        (
            "chat",
            [
                "conv_id",
                "part",
                "n_parts",
                "token_offset",
                "text",
                "token_ids",
                "loss_mask",
                "turn_tokens",
            ],
        ),
        ("toxicity", ["doc_id", "score", "clauses"]),
    ],
)
def test_job_writes_output_with_expected_columns(
    spark, tiny_dir, tmp_path, job, columns
):
    main([job, "--tables", tiny_dir, "--output", str(tmp_path / "out")])
    output_df = spark.read.parquet(str(tmp_path / "out"))
    assert output_df.columns == columns and not output_df.isEmpty()
