"""Train models on events with a reference month before ``cutoff`` and score newer events.

Each prediction function saves its model to ``model_path`` and scores with the saved model. Labels of the scored
events are never used for training. If there are no training events, the result is empty.

Input tokens are hashed into a fixed number of features, so a model has one weight per label and feature regardless
of data volume.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexerModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat,
    concat_ws,
    exp,
    floor,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    ln,
    log2,
    sort_array,
)

from groundtime.functions.identifiers import ata_key
from groundtime.functions.text import has_text, plain_text, trimmed, words
from groundtime.operators.joins import disable_broadcast
from groundtime.runtime.scratch import materialize, create_scratch_folder, scratch_scope
from groundtime.schemas import SCHEMAS

_NARRATIVES = ("header", "event_description", "action_description")
# Beyond this magnitude, exp() of a double overflows or underflows.
_LARGEST_EXPONENT = 709.0

HASH_SLOTS = 1 << 13

# MLlib requires an iteration limit. This one is never reached, so every fit stops on its convergence tolerance.
_UNTIL_CONVERGED = 2**31 - 1

# Events with an earlier reference month are used for training; the rest are scored.
DEFAULT_CUTOFF = date(2023, 7, 1)


def tokenize_narratives(*fields: str) -> Column:
    """Tokenize rich-text fields into distinct words. Deduplication keeps very long texts from dominating."""
    return array_distinct(words(concat_ws(" ", *map(plain_text, fields))))


def tokenize_categories(*fields: str) -> Column:
    """Build a ``field=value`` token for each non-empty field, normalizing ATA chapters."""
    values = (
        ata_key(name) if name == "ata_chapter" else trimmed(name) for name in fields
    )
    return array_compact(
        array(*(concat(lit(f"{name}="), value) for name, value in zip(fields, values)))
    )


def _fit_and_save(
    train_df: DataFrame, stages: Sequence[Estimator | Transformer], path: str
) -> None:
    hashing_tf = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=HASH_SLOTS, binary=True
    )
    Pipeline(stages=[hashing_tf, *stages]).fit(train_df).save(path)


def train_classifier(train_df: DataFrame, path: str) -> bool:
    """Train and save a classifier for the string label ``answer``. Return False if there are no labeled rows.

    Complement naive Bayes (Rennie et al., 2003) needs one pass over the data and, unlike standard naive Bayes,
    handles the many classes that have only a few examples.
    """
    with scratch_scope(train_df.sparkSession):
        train_df = materialize(
            train_df.select("tokens", "answer").filter(isnotnull("answer"))
        )
        labels = sorted(
            row["answer"] for row in train_df.select("answer").distinct().collect()
        )
        if labels:
            indexer = StringIndexerModel.from_labels(labels, "answer", "label")
            label_decoder = IndexToString(
                inputCol="prediction", outputCol="predicted_answer", labels=labels
            )
            classifier = NaiveBayes(modelType="complement", smoothing=0.1)
            _fit_and_save(
                indexer.transform(train_df), [classifier, label_decoder], path
            )
    return bool(labels)


def _train_linear(train_df: DataFrame, estimator: Estimator, path: str) -> bool:
    with scratch_scope(train_df.sparkSession):
        train_df = materialize(
            train_df.select("tokens", col("answer").cast("double").alias("label"))
        )
        if train_df.isEmpty():
            return False
        _fit_and_save(train_df, [estimator], path)
    return True


def train_binary_classifier(train_df: DataFrame, path: str) -> bool:
    """Train and save a logistic regression for the boolean label ``answer``. Return False if the input is empty."""
    return _train_linear(
        train_df, LogisticRegression(regParam=0.1, maxIter=_UNTIL_CONVERGED), path
    )


def train_regression(train_df: DataFrame, path: str) -> bool:
    """Train and save a ridge regression for the numeric label ``answer``. Return False if the input is empty."""
    return _train_linear(
        train_df,
        LinearRegression(regParam=0.3, maxIter=_UNTIL_CONVERGED, solver="l-bfgs"),
        path,
    )


def score(df: DataFrame, path: str) -> DataFrame:
    """Apply the pipeline saved at ``path`` to the ``tokens`` column of ``df``."""
    return PipelineModel.load(path).transform(df)


def _before(cutoff: date) -> Column:
    return col("reference_month") < cutoff


def _confidence() -> Column:
    """Compute the relative margin between the top two class probabilities: 0 for a tie, 1 for a single class."""
    sorted_probs = sort_array(vector_to_array(col("probability")), asc=False)
    return (1 - coalesce(get(sorted_probs, 1) / sorted_probs[0], lit(0))).alias(
        "confidence"
    )


def _create_empty_predictions(events: DataFrame, schema: str) -> DataFrame:
    return events.sparkSession.createDataFrame([], f"event_id string, {schema}")


def predict_fail_codes(
    events: DataFrame,
    fail_links: DataFrame,
    fail_codes: DataFrame,
    cutoff: date,
    model_path: str,
) -> DataFrame:
    """Predict the most likely fail code for each newer event from its narratives and ATA chapter."""
    inputs = events.withColumn(
        "tokens",
        concat(tokenize_narratives(*_NARRATIVES), tokenize_categories("ata_chapter")),
    )
    labels = (
        fail_links.join(fail_codes, "fail_code_id")
        .select("event_id", col("name").alias("answer"))
        .distinct()
    )
    if not train_classifier(
        disable_broadcast(inputs.filter(_before(cutoff))).join(labels, "event_id"),
        model_path,
    ):
        return _create_empty_predictions(
            events, "suggested_name string, confidence double"
        )
    scored = score(inputs.filter(~_before(cutoff)), model_path)
    return scored.select(
        "event_id", col("predicted_answer").alias("suggested_name"), _confidence()
    )


def chapter_guesses(events: DataFrame, cutoff: date, model_path: str) -> DataFrame:
    """Predict the ATA chapter from narratives alone, for newer events and events without a chapter."""
    inputs = events.withColumns(
        {"tokens": tokenize_narratives(*_NARRATIVES), "answer": ata_key("ata_chapter")}
    )
    is_training = (_before(cutoff) & isnotnull("answer")).eqNullSafe(True)
    if not train_classifier(inputs.filter(is_training), model_path):
        return _create_empty_predictions(
            events, "ata_key string, predicted_key string, confidence double"
        )
    return score(inputs.filter(~is_training), model_path).select(
        "event_id",
        col("answer").alias("ata_key"),
        col("predicted_answer").alias("predicted_key"),
        _confidence(),
    )


def chargeable_odds(events: DataFrame, cutoff: date, model_path: str) -> DataFrame:
    """Predict the probability that each newer event is chargeable, training on reviewed events' source fields."""
    tokens = concat(
        tokenize_narratives(*_NARRATIVES),
        tokenize_categories("ata_chapter", "airline", "hours_band"),
    )
    hours_band = floor(log2("downtime_hours")).cast("string")
    inputs = events.withColumn("hours_band", hours_band).withColumn("tokens", tokens)
    train_df = inputs.filter(_before(cutoff) & has_text("issue_status")).withColumn(
        "answer", col("chargeable")
    )
    if not train_binary_classifier(train_df, model_path):
        return _create_empty_predictions(
            events, "probability double, predicted boolean"
        )
    probability = 1 - vector_to_array(col("probability"))[0]
    scored = score(inputs.filter(~_before(cutoff)), model_path).select(
        "event_id", probability.alias("probability")
    )
    return scored.withColumn("predicted", col("probability") >= 0.5)


def downtime_estimates(events: DataFrame, cutoff: date, model_path: str) -> DataFrame:
    """Predict downtime hours for each newer event from features known at its start. The target is log-transformed."""
    category_tokens = tokenize_categories("ata_chapter", "airline", "station")
    tokens = concat(tokenize_narratives("header", "event_description"), category_tokens)
    inputs = events.withColumn("tokens", tokens)
    train_df = inputs.filter(_before(cutoff) & (col("downtime_hours") > 0)).withColumn(
        "answer", ln("downtime_hours")
    )
    if not train_regression(train_df, model_path):
        return _create_empty_predictions(events, "predicted_hours double")
    hours = exp(
        greatest(lit(-_LARGEST_EXPONENT), least(lit(_LARGEST_EXPONENT), "prediction"))
    )
    return score(inputs.filter(~_before(cutoff)), model_path).select(
        "event_id", hours.alias("predicted_hours")
    )


def _make_temp_model_path(spark: SparkSession) -> str:
    return f"{create_scratch_folder(spark, 'model')}/pipeline"


def suggest_fail_code(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Suggest a fail code for each newer event, training on older events coded by analysts."""
    events = spark.read.schema(SCHEMAS["downtime_events"]).parquet(
        f"{data_dir}/downtime_events.parquet"
    )
    fail_links = spark.read.schema(SCHEMAS["event_fail_codes"]).parquet(
        f"{data_dir}/event_fail_codes.parquet"
    )
    fail_codes = spark.read.schema(SCHEMAS["fail_codes"]).parquet(
        f"{data_dir}/fail_codes.parquet"
    )
    return predict_fail_codes(
        events, fail_links, fail_codes, cutoff, _make_temp_model_path(spark)
    )


def infer_ata_chapter(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Infer the ATA chapter (aircraft system) from narratives, for newer events and events without a chapter."""
    events = spark.read.schema(SCHEMAS["downtime_events"]).parquet(
        f"{data_dir}/downtime_events.parquet"
    )
    return chapter_guesses(events, cutoff, _make_temp_model_path(spark))


def predict_chargeable(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict the probability that each newer event is chargeable."""
    events = spark.read.schema(SCHEMAS["downtime_events"]).parquet(
        f"{data_dir}/downtime_events.parquet"
    )
    return chargeable_odds(events, cutoff, _make_temp_model_path(spark))


def predict_downtime_hours(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict how many hours each newer event will keep its aircraft out of service."""
    events = spark.read.schema(SCHEMAS["downtime_events"]).parquet(
        f"{data_dir}/downtime_events.parquet"
    )
    return downtime_estimates(events, cutoff, _make_temp_model_path(spark))
