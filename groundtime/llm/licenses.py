"""Detect licences in a corpus with a trained paragraph classifier, using only built-in Spark functions.

A multinomial logistic regression over word n-grams learns the licence families from standard notices and the
paragraphs of full licence texts, and an ``unknown`` class from denials, mentions and hard negatives. Entire texts
are held out to calibrate the odds of known versus unknown. A prediction is *confirmed* if the paragraph also
contains most of the bigrams in one of the predicted family's templates.

Licences share clauses, so paragraph predictions are then aggregated per document: the document's licence is the
family that matches the most confirmed text.
"""

import json
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from zlib import crc32

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_min,
    array_position,
    array_remove,
    array_union,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    element_at,
    exp,
    explode,
    explode_outer,
    flatten,
    from_json,
    greatest,
    inline_outer,
    isnotnull,
    lit,
    log,
    lower,
    pmod,
    posexplode,
    replace,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from groundtime.llm.license_catalogue import (
    CATALOGUE,
    PROPRIETARY,
    RIGHTS_RESERVED_NOTICES,
    UNKNOWN,
    read_full_texts,
)
from groundtime.runtime.folders import Folder
from groundtime.runtime.scratch import materialize, new_scratch_path, run_concurrently

# N-grams consisting only of these common words and single characters are excluded from the features.
_STOP_WORDS = [
    *"0123456789abcdefghijklmnopqrstuvwxyz",
    *"all an and any are as at be been but by for from had has have if in is it its may no not of on or".split(),
    *"so that the their they this to was we were which will with you".split(),
]
# Split at a line without words or a line break after a sentence, so that line-wrapped notices stay intact.
_PARAGRAPH_BREAK = r"(?<=[.!?])\r?\n\s*+|\n[ \t\r#*/]*+\n\s*+"
# Notices get more augmented copies than full-text paragraphs, which are long enough to tolerate word dropout.
_NOTICE_COPIES = 8
_PARAGRAPH_COPIES = 2
_WORD_DROPOUT_PERCENT = 10
# Sample one in this many full-text bigrams to keep the model small; the texts are redundant enough to allow it.
_BIGRAM_STRIDE = 4
# Full-text paragraphs with fewer in-vocabulary bigrams are treated as headings or addresses and dropped.
_MIN_BIGRAMS = 6
# Minimum Jaccard similarity for two full-text paragraphs to count as the same clause.
_CLAUSE_SIMILARITY_THRESHOLD = 0.5
_TEMPLATES_TYPE = "array<struct<features: array<int>, fits: array<string>>>"


def _words(text: Column) -> Column:
    normalized = replace(lower(text), lit("licenc"), lit("licens"))
    return array_remove(split(normalized, r"[^\p{L}\p{N}]++"), "")


def _extract_ngrams(words: Column) -> Column:
    """Return the distinct unigrams and bigrams, excluding those that contain only stop words."""
    unigrams = F.filter(words, lambda word: ~word.isin(_STOP_WORDS))
    bigrams = zip_with(
        words,
        F.slice(words, 2, F.size(words)),
        lambda left, right: when(
            ~(left.isin(_STOP_WORDS) & right.isin(_STOP_WORDS)),
            concat(left, lit(" "), right),
        ),
    )
    return array_union(unigrams, array_compact(bigrams))


def _log_sum_exp(logits: Column) -> Column:
    max_logit = array_max(logits)
    return max_logit + log(
        aggregate(logits, lit(0.0), lambda acc, logit: acc + exp(logit - max_logit))
    )


def _build_lookup_table(
    spark: SparkSession, entries: Mapping, value_type: str, *column_names: str
) -> DataFrame:
    """Load a small mapping as a two-column DataFrame via a shared file, since the driver retains plan literals."""
    folder = Folder(spark, new_scratch_path(spark))
    folder.create_file("entries.json", json.dumps(entries).encode())
    mapping = from_json("value", f"map<string, {value_type}>")
    return spark.read.text(folder.location, wholetext=True).select(
        explode(mapping).alias(*column_names)
    )


@dataclass(frozen=True)
class LicenseModel:
    """A fitted classifier. Intercepts and weights have one entry per family, followed by one for ``unknown``.

    Each template lists its bigrams in ``features``, as indices into ``weights``, and compatible families in ``fits``.
    """

    families: list[str]
    intercepts: list[float]
    weights: dict[str, list[float]]
    slope: float
    shift: float
    templates: dict[str, list[dict[str, list]]]


def _build_labelled_paragraphs(
    spark: SparkSession,
    catalogue: Mapping[str, Sequence[str]],
    full_texts: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Return one tokenized row per notice and full-text paragraph, labelled with its family.

    ``held_out`` flags about 20% of the notices and the first full text of each family that has more than one.
    """
    notices = (
        _build_lookup_table(spark, catalogue, "array<string>", "family", "texts")
        .select("family", explode("texts").alias("text"), lit(True).alias("is_notice"))
        .withColumn("held_out", pmod(xxhash64("text"), lit(5)) == 0)
    )
    paragraphs = (
        _build_lookup_table(spark, full_texts, "array<string>", "family", "texts")
        .select(
            "family",
            F.size("texts").alias("versions"),
            posexplode("texts").alias("version", "text"),
        )
        .select(
            "family",
            explode(split("text", _PARAGRAPH_BREAK)).alias("text"),
            lit(False).alias("is_notice"),
            ((col("version") == 0) & (col("versions") > 1)).alias("held_out"),
        )
    )
    return (
        notices.unionByName(paragraphs)
        .withColumn("words", _words(col("text")))
        .withColumn("grams", _extract_ngrams(col("words")))
    )


def _build_vocabulary(paragraphs: Iterable[Row]) -> list[str]:
    """Return all notice n-grams plus a deterministic, hash-based sample of the full-text bigrams."""

    def is_sampled_bigram(gram: str) -> bool:
        return " " in gram and crc32(gram.encode()) % _BIGRAM_STRIDE == 0

    return sorted(
        {
            gram
            for row in paragraphs
            for gram in row.grams
            if row.is_notice or is_sampled_bigram(gram)
        }
    )


def _build_training_examples(labelled: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Replicate each paragraph, apply word dropout to half the copies, and add each notice word as ``unknown``."""
    skip_dropout = col("copy") % 2 == 0
    retained_words = F.filter(
        "words",
        lambda _, i: skip_dropout
        | (pmod(xxhash64("text", "copy", i), lit(100)) >= _WORD_DROPOUT_PERCENT),
    )
    # Notices of any family often follow a copyright line, which must not cause them to be classified as proprietary.
    add_copyright = (col("copy") >= _NOTICE_COPIES - 2) & (col("family") != UNKNOWN)
    copyright_line = when(
        add_copyright, lit(["copyright", "all", "rights", "reserved"])
    ).otherwise(array())
    n_copies = when(col("is_notice"), _NOTICE_COPIES).otherwise(_PARAGRAPH_COPIES)
    augmented = labelled.withColumn(
        "copy", explode(sequence(lit(0), n_copies - 1))
    ).select(
        "family",
        concat(copyright_line, retained_words).alias("words"),
        "held_out",
        (col("copy") == 0).alias("original"),
    )
    single_words = (
        labelled.filter("is_notice")
        .select(explode("words").alias("word"))
        .distinct()
        .select(lit(UNKNOWN), array("word"), lit(False), lit(False))
    )
    label = (array_position(lit(labels), col("family")) - 1).cast("double")
    grams = _extract_ngrams(col("words"))
    return augmented.union(single_words).select(
        label.alias("label"), grams.alias("grams"), "held_out", "original"
    )


def _fit(vectors: DataFrame) -> LogisticRegressionModel:
    return LogisticRegression(
        family="multinomial", regParam=2e-4, standardization=False, tol=1e-4
    ).fit(vectors)


def _calibrate(vectors: DataFrame, n_families: int) -> tuple[float, float]:
    """Fit the slope and shift that map the known-versus-unknown margin to log odds on held-out data (Platt scaling)."""
    logits = col("logits")
    margins = (
        _fit(vectors.filter(~col("held_out")))
        .transform(vectors.filter(col("held_out") & col("original")))
        .select("label", vector_to_array("rawPrediction").alias("logits"))
        .select(
            (col("label") < n_families).cast("double").alias("label"),
            (_log_sum_exp(F.slice(logits, 1, n_families)) - logits[n_families]).alias(
                "margin"
            ),
        )
    )
    # With a small catalogue, the held-out set may contain only one class. Skip calibration in that case.
    class_counts = dict(margins.groupBy("label").count().collect())
    if len(class_counts) < 2:
        return 1.0, 0.0
    # Weight both classes equally, since their example counts do not reflect the distribution in a real corpus.
    weight = when(col("label") == 0, class_counts[1.0] / class_counts[0.0]).otherwise(
        1.0
    )
    calibration = LogisticRegression(regParam=1e-3, tol=1e-4, weightCol="weight").fit(
        VectorAssembler(inputCols=["margin"], outputCol="features").transform(
            margins.withColumn("weight", weight)
        )
    )
    slope = float(calibration.coefficients[0])
    return (slope, calibration.intercept) if slope > 0 else (1.0, 0.0)


def _build_templates(
    paragraphs: Iterable[Row], vocabulary: Sequence[str], families: list[str]
) -> dict[str, list[dict]]:
    """Build the bigram templates for each family.

    A clause is compatible with every family that has a similar clause, and a rights-reserved notice with all families.
    """
    bigram_ids = {gram: i for i, gram in enumerate(vocabulary) if " " in gram}
    unique_rows = {
        (row.family, frozenset(map(bigram_ids.get, row.grams)) - {None}): row
        for row in paragraphs
        if row.family != UNKNOWN
    }
    clauses = [key for key, row in unique_rows.items() if not row.is_notice]
    templates = defaultdict(list)
    for (family, features), row in unique_rows.items():
        if row.is_notice:
            compatible_families = (
                families
                if family == PROPRIETARY and row.text in RIGHTS_RESERVED_NOTICES
                else [family]
            )
        else:
            min_ratio = _CLAUSE_SIMILARITY_THRESHOLD / (
                1 + _CLAUSE_SIMILARITY_THRESHOLD
            )
            compatible_families = {
                other
                for other, clause in clauses
                if len(features & clause) >= min_ratio * (len(features) + len(clause))
            }
        if features:
            templates[family].append(
                {"features": sorted(features), "fits": sorted(compatible_families)}
            )
    return dict(templates)


def train_license_model(
    spark: SparkSession,
    catalogue: Mapping[str, Sequence[str]] = CATALOGUE,
    full_texts: Mapping[str, Sequence[str]] | None = None,
) -> LicenseModel:
    """Train the classifier on notices and full texts keyed by family, with negative examples under ``UNKNOWN``.

    ``full_texts`` defaults to ``read_full_texts()``. One fit holds out entire texts for calibration; the final model
    is fitted on all data. Training set and model size depend only on ``catalogue`` and ``full_texts``, not the corpus.
    """
    full_texts = read_full_texts() if full_texts is None else full_texts
    families = sorted({*catalogue, *full_texts} - {UNKNOWN})
    labelled = materialize(_build_labelled_paragraphs(spark, catalogue, full_texts))
    vocabulary = _build_vocabulary(labelled.select("is_notice", "grams").collect())
    bigrams = split(lit(",".join(gram for gram in vocabulary if " " in gram)), ",")
    labelled = materialize(
        labelled.filter(
            col("is_notice")
            | (F.size(array_intersect("grams", bigrams)) >= _MIN_BIGRAMS)
        )
    )
    paragraphs = sorted(
        labelled.select("family", "is_notice", "text", "grams").collect()
    )

    examples = materialize(
        _build_training_examples(labelled, [*families, UNKNOWN])
        .coalesce(1)
        .sortWithinPartitions("label", "grams")
    )
    vectors = CountVectorizerModel.from_vocabulary(
        vocabulary, "grams", "features", binary=True
    ).transform(examples)
    classifier, calibration = run_concurrently(
        spark, partial(_fit, vectors), partial(_calibrate, vectors, len(families))
    )
    weights = dict(
        zip(vocabulary, classifier.coefficientMatrix.toArray().T.round(3).tolist())
    )
    intercepts = classifier.interceptVector.toArray().tolist()
    return LicenseModel(
        families,
        intercepts,
        weights,
        *calibration,
        _build_templates(paragraphs, vocabulary, families),
    )


def _score_paragraphs(docs: DataFrame, model: LicenseModel) -> DataFrame:
    """Compute ``features`` and ``logits`` for each document's distinct paragraphs, skipping those without features."""
    entries = {
        gram: {"feature": i, "weights": coefs}
        for i, (gram, coefs) in enumerate(model.weights.items())
    }
    weights = _build_lookup_table(
        docs.sparkSession,
        entries,
        "struct<feature: int, weights: array<double>>",
        "gram",
        "entry",
    )
    weights = materialize(weights.select("gram", "entry.*"))

    # The join drops out-of-vocabulary n-grams, so no word filter is needed and the scan stays in whole-stage codegen.
    paragraph_keys = ["doc_id", "paragraph", "digest"]
    bigrams = arrays_zip("words", F.slice("words", 2, F.size("words")))
    paragraph_features = (
        docs.select(
            "doc_id",
            posexplode(split("text", _PARAGRAPH_BREAK)).alias("paragraph", "text"),
        )
        .select(
            "doc_id",
            "paragraph",
            xxhash64("text").alias("digest"),
            _words(col("text")).alias("words"),
        )
        .select(*paragraph_keys, inline_outer(bigrams).alias("word", "next"))
        .select(
            *paragraph_keys,
            explode_outer(array("word", concat("word", lit(" "), "next"))).alias(
                "gram"
            ),
        )
        .join(broadcast(weights), "gram")
        .groupBy(paragraph_keys)
        .agg(collect_set("feature").alias("features"))
    )
    logits = (
        F.round(F.sum(col("weights")[label]), 4) + bias
        for label, bias in enumerate(model.intercepts)
    )
    return (
        paragraph_features.select(*paragraph_keys, explode("features").alias("feature"))
        .join(broadcast(weights), "feature")
        .groupBy(paragraph_keys)
        .agg(collect_list("feature").alias("features"), array(*logits).alias("logits"))
    )


def classify_paragraphs(
    docs: DataFrame, model: LicenseModel, min_similarity: float = 0.8
) -> DataFrame:
    """Predict the licence ``family`` and calibrated ``probability`` of each paragraph that has a model feature.

    The family is ``unknown`` unless a known family is more probable. ``similarity`` is the largest fraction of any of
    the family's templates found in the paragraph, and ``confirmed`` is true if it reaches ``min_similarity``. Among
    templates meeting that threshold, the one with the most ``matched`` features supplies the compatible families
    (``fits``). Paragraphs without features are implicitly unknown and omitted. ``paragraph`` is a zero-based index.
    """
    templates = materialize(
        _build_lookup_table(
            docs.sparkSession, model.templates, _TEMPLATES_TYPE, "family", "templates"
        )
    )

    def match_template(template: Column) -> Column:
        n_matched = F.size(array_intersect(template["features"], "features"))
        size = F.size(template["features"])
        return struct(
            n_matched.alias("matched"),
            size.alias("size"),
            template["fits"].alias("fits"),
        )

    def get_coverage(match: Column) -> Column:
        return match["matched"] / match["size"]

    family_logits = F.slice("logits", 1, len(model.families))
    margin = col("evidence") - col("logits")[len(model.families)]
    best_family = element_at(
        lit(model.families),
        array_position(family_logits, array_max(family_logits)).cast("int"),
    )
    return (
        _score_paragraphs(docs, model)
        .withColumn("evidence", _log_sum_exp(family_logits))
        .withColumn("p_unknown", 1 / (1 + exp(model.slope * margin + model.shift)))
        .withColumn(
            "p_best",
            (1 - col("p_unknown")) * exp(array_max(family_logits) - col("evidence")),
        )
        .withColumn(
            "family",
            when(col("p_best") > col("p_unknown"), best_family).otherwise(UNKNOWN),
        )
        .join(broadcast(templates), "family", "left")
        .withColumn("matches", transform("templates", match_template))
        .withColumn(
            "fullest",
            array_max(
                F.filter("matches", lambda match: get_coverage(match) >= min_similarity)
            ),
        )
        .select(
            "doc_id",
            "paragraph",
            "family",
            greatest("p_best", "p_unknown").alias("probability"),
            coalesce(array_max(transform("matches", get_coverage)), lit(0.0)).alias(
                "similarity"
            ),
            isnotnull("fullest").alias("confirmed"),
            "fullest.matched",
            "fullest.fits",
        )
    )


def _best_matching_family(confirmed: Column) -> Column:
    """Return the family with the most matched features across compatible ``confirmed`` paragraphs.

    Ties are broken by highest probability, then by earliest paragraph.
    """

    def build_sort_key(candidate: Column) -> Column:
        compatible = F.filter(
            confirmed, lambda match: array_contains(match["fits"], candidate["family"])
        )
        support = aggregate(
            compatible, lit(0).cast("long"), lambda acc, match: acc + match["matched"]
        )
        return struct(
            -support, candidate["likeliest"], candidate["family"].alias("family")
        )

    return array_min(transform(confirmed, build_sort_key))["family"]


def scan_licenses(
    docs: DataFrame, model: LicenseModel, min_similarity: float = 0.8
) -> DataFrame:
    """Return each document's ``license`` (or ``unknown``), ``families`` and paragraph predictions (``notices``).

    The licence is the confirmed family that matches the most confirmed text. ``families`` adds the families of
    confirmed paragraphs incompatible with it, so shared clauses and rights-reserved notices are not a second licence.
    Ties are broken by highest probability, then by earliest paragraph. Null or empty texts have no notices, and long
    texts are not truncated. Rows with the same id, including null, form one document, and duplicate rows have no
    effect. Empty input returns no rows, and other columns are ignored.
    """
    predictions = classify_paragraphs(docs, model, min_similarity).filter(
        col("family") != UNKNOWN
    )
    notice = struct("paragraph", "family", "probability", "similarity", "confirmed")
    # The model bounds the number of (family, fits) groups, so the cost of ranking is independent of document length.
    paragraph_groups = predictions.groupBy("doc_id", "family", "fits").agg(
        F.sum("matched").alias("matched"),
        F.min(struct(-col("probability"), "paragraph")).alias("likeliest"),
        collect_set(notice).alias("notices"),
    )
    confirmed = when(
        isnotnull("fits"), struct("family", "fits", "matched", "likeliest")
    )
    best_family = col("license")
    reported_matches = F.filter(
        "confirmed",
        lambda match: (match["family"] == best_family)
        | ~array_contains(match["fits"], best_family),
    )
    return (
        paragraph_groups.unionByName(docs.select("doc_id"), allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(
            collect_list(confirmed).alias("confirmed"),
            flatten(collect_list("notices")).alias("notices"),
        )
        .withColumn(
            "license", coalesce(_best_matching_family(col("confirmed")), lit(UNKNOWN))
        )
        .select(
            "doc_id",
            "license",
            sort_array(array_distinct(reported_matches["family"])).alias("families"),
            sort_array("notices").alias("notices"),
        )
    )


def license_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence, confirmed families, and counts of predicted and confirmed notices."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return scan_licenses(docs, train_license_model(spark)).select(
        "doc_id",
        "license",
        array_join("families", ",").alias("families"),
        F.size("notices").cast("long").alias("n_notices"),
        F.size(array_remove("notices.confirmed", False))
        .cast("long")
        .alias("n_confirmed"),
        array_max("notices.probability").alias("probability"),
    )


def write_license_report(spark: SparkSession, data_dir: str, output: str) -> None:
    """Write each document's licence notices, with their paragraph indices and probabilities, to Parquet."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    scan_licenses(docs, train_license_model(spark)).write.parquet(output)
