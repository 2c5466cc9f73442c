"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. Its result is checkpointed as Parquet in the shared
checkpoint folder and read back, so losing an executor never triggers recomputation of an earlier stage.

The first four stages preserve their input columns, including any extra ones. All five stages accept an empty
DataFrame.
"""

import os

from pyspark.sql import DataFrame, SparkSession

from groundtime.llm.decontamination import drop_contaminated
from groundtime.llm.duplicates import drop_near_duplicates
from groundtime.llm.privacy import mask_personal_data
from groundtime.llm.quality import drop_outliers
from groundtime.llm.tokens import pack_documents, build_piece_index
from groundtime.runtime.scratch import create_scratch_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, too short, too repetitive, or outliers for their language and source.

    A null language or source is treated as a regular grouping value. Duplicate rows are either all kept or all
    dropped, and long texts are not truncated.
    """
    return drop_outliers(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (Jaccard similarity threshold of 0.8 on 5-word shingles).

    Null ids sort last, duplicate rows are reduced to one, and texts without words never match. Long texts are not
    truncated.
    """
    return drop_near_duplicates(docs, shingle_words=5, similarity=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a 10-word n-gram with a benchmark item, or contain a shorter item in full.

    Null and empty texts are kept, and long texts are not truncated. Rows with the same id are evaluated independently.
    """
    benchmark_df = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return drop_contaminated(docs, benchmark_df, window_words=10)


def sanitise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII: identifiers and the words that disclose them.

    No rows are dropped, null texts remain null, and long texts are not truncated. Duplicate texts are counted once.
    """
    return mask_personal_data(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of 1,024 tokens, and return each piece with its position and ids.

    Every row is packed exactly once; a null or empty text yields only its EOS token. Long texts are split into full
    sequences plus a remainder. Extra columns are dropped regardless of their names.
    """
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return build_piece_index(pack_documents(docs, tokenizer_path, capacity=1024))


STAGES = [
    ("quality_rules", filter_quality),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("pii", sanitise),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``, and return the packed pieces."""
    checkpoint_dir = create_scratch_folder(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{checkpoint_dir}/{name}")
        docs = spark.read.parquet(f"{checkpoint_dir}/{name}")
    return docs
