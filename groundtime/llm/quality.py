"""Unsupervised and supervised document quality scoring based on full-text statistics.

The *rules* are unsupervised. They fit a robust mean and covariance per language and source using the reweighted
minimum covariance determinant (MCD) estimator (Rousseeuw and Van Driessen, 1999), then reject outliers.

The *classifier* is supervised. It is an additive model with pairwise interactions (Lou, Caruana, Gehrke
and Hooker, 2013), so each score decomposes into interpretable lookup table entries.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations, combinations_with_replacement
from math import ceil, exp, factorial, inf

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    asin,
    avg,
    broadcast,
    collect_list,
    crc32,
    floor,
    isnotnull,
    lit,
    log,
    log1p,
    median,
    posexplode,
    sort_array,
    sqrt,
    struct,
    to_json,
    try_divide,
    var_pop,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from groundtime.llm.texts import TokenizedTexts, text_udf
from groundtime.operators.joins import lookup_join
from groundtime.operators.ordered import keep_first
from groundtime.runtime.scratch import materialize

# Text statistics

_BASE_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
_COUNT_COLUMNS = (
    *_BASE_COUNT_COLUMNS,
    "n_lines",
    "n_upper_words",
    "n_plain_words",
    "n_distinct_words",
    "n_sentences",
)
_COUNTS_SCHEMA = ", ".join(f"{name} long" for name in _COUNT_COLUMNS)

_SYMBOLS = "[#*$%&|<>]"
# Punctuation that can surround a word in ordinary prose.
_PROSE_PUNCTUATION = ".,;:?'\"()“”‘’«»¿¡"
_REPEAT_WINDOW = 3


def count_text(texts: pa.Array) -> pa.StructArray:
    """Compute ``_COUNT_COLUMNS`` for each text, splitting words on ASCII whitespace and lines on line feeds.

    A duplicate line is a non-blank line that equals an earlier one. A repeated word belongs to a trigram that
    occurs at least twice in the same text.
    """
    tokens = TokenizedTexts(texts)
    vocabulary = tokens.vocabulary

    def sum_per_text(vocab_values: pa.Array) -> np.ndarray:
        return tokens.totals(vocab_values.to_numpy(zero_copy_only=False)[tokens.ids])

    # Assign ids to each text's distinct unigrams, bigrams and trigrams, in order of first appearance.
    ngram_ids = [tokens.owner]
    for offset in range(_REPEAT_WINDOW):
        ngram_keys = ngram_ids[-1].astype(np.int64) * len(vocabulary) + np.roll(
            tokens.ids, -offset
        )
        ngram_ids.append(pa.array(ngram_keys).dictionary_encode().indices.to_numpy())
    is_complete = tokens.remaining >= _REPEAT_WINDOW
    is_repeated = is_complete & (
        np.bincount(ngram_ids[-1][is_complete], minlength=len(is_complete))[
            ngram_ids[-1]
        ]
        > 1
    )

    lines = [
        list(filter(bytes.strip, text.split(b"\n")))
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    counts = {
        "n_words": tokens.counts,
        "word_chars": sum_per_text(pc.utf8_length(vocabulary)),
        "n_symbols": pc.count_substring_regex(texts, _SYMBOLS).to_numpy(),
        "n_dup_lines": [len(text_lines) - len(set(text_lines)) for text_lines in lines],
        "n_repeat_words": tokens.totals(tokens.covered(is_repeated, _REPEAT_WINDOW)),
        "n_lines": [len(text_lines) for text_lines in lines],
        "n_upper_words": sum_per_text(pc.utf8_is_upper(vocabulary)),
        "n_plain_words": sum_per_text(
            pc.utf8_is_alpha(pc.utf8_trim(vocabulary, _PROSE_PUNCTUATION))
        ),
        "n_distinct_words": tokens.totals(
            np.diff(np.maximum.accumulate(ngram_ids[1]), prepend=-1)
        ),
        "n_sentences": sum_per_text(pc.ends_with(vocabulary, ".")),
    }
    return pa.StructArray.from_arrays(
        [pa.array(counts[name], pa.int64()) for name in _COUNT_COLUMNS], _COUNT_COLUMNS
    )


# Quality rules

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# The count column used as the denominator of each ``_profile`` feature.
_PROFILE_DENOMINATORS = (
    "n_words",
    "word_chars",
    "n_lines",
    "n_words",
    "n_words",
    "n_words",
)
_DIMENSIONS = len(_PROFILE_DENOMINATORS)
# Distance buckets (shells) per unit of log(1 + squared distance). Documents are aggregated by shell before selection.
_NUM_SHELLS = 64
# A fit has converged once a step reduces its log determinant by less than this.
_MIN_GAIN = 0.01

_ESTIMATES_SCHEMA = pa.schema(
    {
        "cohort": pa.string(),
        "start": pa.int32(),
        "centre": pa.list_(pa.float64()),
        "whitening": pa.list_(pa.float64()),
        "log_det": pa.float64(),
        "noise": pa.list_(pa.float64()),
        "inliers": pa.list_(pa.float64()),
        "finished": pa.bool_(),
    }
)


def _fails_base_rules(counts: Column) -> Column:
    too_repetitive = (
        100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"]
    )
    return (counts["n_words"] < MIN_WORDS) | too_repetitive


def _profile(counts: Column) -> Column:
    """Build the feature vector: log mean word length and five proportions, variance-stabilized by arcsine-sqrt."""

    def arcsine_ratio(numerator: Column, denominator_col: str) -> Column:
        return asin(sqrt(try_divide(numerator, counts[denominator_col])))

    return array(
        log(try_divide(counts["word_chars"], counts["n_words"])),
        arcsine_ratio(counts["n_symbols"], "word_chars"),
        arcsine_ratio(counts["n_dup_lines"], "n_lines"),
        arcsine_ratio(counts["n_repeat_words"], "n_words"),
        arcsine_ratio(counts["n_upper_words"], "n_words"),
        arcsine_ratio(counts["n_words"] - counts["n_plain_words"], "n_words"),
    )


def _sampling_variance(counts: Column) -> Column:
    """Return the sampling variance of each ``_profile`` feature: 1 / (4n) for any arcsine-sqrt proportion.

    Most clean texts have no symbols or duplicate lines, so without this term the covariance would be singular and
    a single "&" would be an outlier. The same formula applies to log mean word length, because the standard
    deviation of word length is about half its mean.
    """
    return array(
        *(try_divide(lit(0.25), counts[name]) for name in _PROFILE_DENOMINATORS)
    )


def _cohorts() -> Column:
    """Return a document's cohort keys at three levels: language and source, language only, and the whole corpus."""
    lang = F.col("lang").cast("string")
    source = F.col("source").cast("string")
    return array(to_json(array(lang, source)), to_json(array(lang)), lit("[]"))


def _squared_distance() -> Column:
    """Compute the squared Mahalanobis distance from ``profile`` to ``centre``. ``whitening`` is lower triangular."""
    deltas = [
        F.col("profile")[axis] - F.col("centre")[axis] for axis in range(_DIMENSIONS)
    ]
    return sum(
        sum(
            F.col("whitening")[row * _DIMENSIONS + axis] * deltas[axis]
            for axis in range(row + 1)
        )
        ** 2
        for row in range(_DIMENSIONS)
    )


def _chi_squared_cdf(value: float, dof: int) -> float:
    """Evaluate the chi-squared CDF in closed form. The degrees of freedom ``dof`` must be even."""
    return 1 - exp(-value / 2) * sum(
        (value / 2) ** k / factorial(k) for k in range(dof // 2)
    )


def _chi_squared_quantile(probability: float, dof: int) -> float:
    low, high = 0.0, 1024.0
    while high - low > 1e-9:
        mid = (low + high) / 2
        low, high = (
            (mid, high) if _chi_squared_cdf(mid, dof) < probability else (low, mid)
        )
    return high


def _products(moments: np.ndarray) -> np.ndarray:
    """Build the second-moment matrix of ``(1, *profile)`` from its packed upper-triangular sums."""
    moment_matrix = np.zeros((_DIMENSIONS + 1, _DIMENSIONS + 1))
    moment_matrix[np.triu_indices_from(moment_matrix)] = moments / moments[0]
    return moment_matrix + np.triu(moment_matrix, 1).T


def _fit_ellipsoid(
    moment_matrix: np.ndarray, noise: np.ndarray, consistency_factor: float = 1.0
) -> dict:
    mean = moment_matrix[0, 1:]
    covariance = consistency_factor * (
        moment_matrix[1:, 1:] - np.outer(mean, mean)
    ) + np.diag(noise)
    whitening = np.linalg.inv(np.linalg.cholesky(covariance)).ravel()
    return {
        "centre": mean,
        "whitening": whitening,
        "log_det": np.linalg.slogdet(covariance).logabsdet,
    }


def _run_concentration_step(shells: pa.Table, support: float, limit: float) -> pa.Table:
    """Run one MCD concentration step: refit the mean and covariance on a cohort's nearest ``support`` fraction.

    Each row holds the cross-product sums of ``(1, *profile)`` for one shell. The shell at the cutoff gets a
    fractional weight. ``inliers`` holds the sums over that subset plus all other documents within distance ``limit``.
    """
    shells = shells.sort_by("shell")
    moments = np.stack(shells["moments"].to_numpy())
    sizes = moments[:, 0]
    weights = np.clip(
        (ceil(support * sizes.sum()) - (np.cumsum(sizes) - sizes)) / sizes, 0, 1
    )
    noise = np.stack(shells["noise"].to_numpy()).sum(0) / sizes.sum()
    # Using only the nearest documents underestimates the covariance, by a known factor for normal data.
    consistency_factor = support / _chi_squared_cdf(
        _chi_squared_quantile(support, _DIMENSIONS), _DIMENSIONS + 2
    )
    estimate = _fit_ellipsoid(_products(weights @ moments), noise, consistency_factor)

    previous = shells.select(["cohort", "start", "log_det"]).slice(0, 1).to_pylist()[0]
    is_inlier = shells["shell"].to_numpy() <= np.log1p(limit**2) * _NUM_SHELLS
    converged = bool(previous["log_det"] - estimate["log_det"] < _MIN_GAIN)
    estimate |= {
        "noise": noise,
        "inliers": np.maximum(weights, is_inlier) @ moments,
        "finished": converged,
    }
    return pa.Table.from_pylist([previous | estimate], _ESTIMATES_SCHEMA)


def _pool_cohort_estimates(fits: pa.Array, prior_weight: float) -> pa.Array:
    """Fit the ellipsoid of each row's last cohort, shrinking every cohort toward the parent that precedes it."""
    pooled = []
    for root_fit, *child_fits in fits.to_pylist():
        moment_matrix = _products(np.array(root_fit["inliers"]))
        noise = np.array(root_fit["noise"])
        for fit in child_fits:
            cohort_weight = fit["inliers"][0] / (fit["inliers"][0] + prior_weight)
            moment_matrix += cohort_weight * (
                _products(np.array(fit["inliers"])) - moment_matrix
            )
            noise += cohort_weight * (fit["noise"] - noise)
        pooled.append(_fit_ellipsoid(moment_matrix, noise))
    return pa.array(
        pooled,
        pa.struct(
            [_ESTIMATES_SCHEMA.field("centre"), _ESTIMATES_SCHEMA.field("whitening")]
        ),
    )


def fit_cohorts(
    profiles: DataFrame, support: float, prior_weight: float, limit: float
) -> DataFrame:
    """Fit a robust ``centre`` and ``whitening`` matrix for each language and source, using all of its ``profiles``.

    Each cohort is initialized twice, from its medians and its means. Concentration steps run until convergence,
    and the fit with the smaller determinant is selected. Each step is one aggregation over the unconverged cohorts,
    so no task has to hold a cohort's documents. Documents within ``limit`` of the selected fit are its inliers.

    A source with ``n`` inliers is then shrunk toward its language's estimate with weights ``n`` and
    ``prior_weight``, and each language likewise toward the corpus. This avoids a hard threshold on cohort size.
    """
    points = profiles.select(
        posexplode("cohorts").alias("width", "cohort"), "profile", "noise"
    )
    feature_cols, noise_cols = (
        [F.col(name)[axis] for axis in range(_DIMENSIONS)]
        for name in ("profile", "noise")
    )
    # Estimates are small, but spread over many files they look too large to broadcast, adding a shuffle per step.
    num_partitions = profiles.sparkSession.sparkContext.defaultParallelism

    def init_estimate(
        location: Sequence[Column], variances: Sequence[Column]
    ) -> Column:
        scales = [
            (variance + avg(noise)) ** -0.5
            for variance, noise in zip(variances, noise_cols)
        ]
        diagonal = [
            scale * int(row == axis)
            for row, scale in enumerate(scales)
            for axis in range(_DIMENSIONS)
        ]
        return struct(
            array(*location).alias("centre"), array(*diagonal).alias("whitening")
        )

    # Round first so the exact median only has to count a few hundred distinct values.
    median_init = init_estimate(
        [median(F.round(col, 2)) for col in feature_cols], [lit(0.0)] * _DIMENSIONS
    )
    mean_init = init_estimate(
        [avg(col) for col in feature_cols], [var_pop(col) for col in feature_cols]
    )
    active_fits = materialize(
        points.groupBy("cohort")
        .agg(array(median_init, mean_init).alias("guesses"))
        .select("cohort", posexplode("guesses").alias("start", "guess"))
        .select("cohort", "start", "guess.*", lit(inf).alias("log_det"))
        .coalesce(num_partitions)
    )

    def refit_cohort(shells: pa.Table) -> pa.Table:
        # Parent cohorts mix heterogeneous sources, so they only require a support fraction of 0.5.
        return _run_concentration_step(
            shells, 0.5 if shells["width"][0].as_py() else support, limit
        )

    moments = array(
        *(
            F.sum(a * b)
            for a, b in combinations_with_replacement([lit(1.0), *feature_cols], 2)
        )
    )
    shell = floor(log1p(_squared_distance()) * _NUM_SHELLS).alias("shell")
    converged_fits = []
    while not converged_fits or not active_fits.isEmpty():
        estimates = materialize(
            lookup_join(
                points, active_fits.drop("noise", "inliers"), ["cohort"], "inner"
            )
            .groupBy("cohort", "width", "start", "log_det", shell)
            .agg(
                moments.alias("moments"), array(*map(F.sum, noise_cols)).alias("noise")
            )
            .groupBy("cohort", "start")
            .applyInArrow(refit_cohort, from_arrow_schema(_ESTIMATES_SCHEMA))
            .coalesce(num_partitions)
        )
        converged_fits.append(estimates.where(F.col("finished")))
        active_fits = estimates.where(~F.col("finished"))

    def pool_estimates(fits: pa.Array) -> pa.Array:
        return _pool_cohort_estimates(fits, prior_weight)

    pool_udf = arrow_udf(
        pool_estimates, "centre array<double>, whitening array<double>"
    )
    best_fits = keep_first(
        reduce(DataFrame.unionByName, converged_fits), ["cohort"], ["log_det", "start"]
    )
    levels = (
        profiles.select("cohorts")
        .distinct()
        .select("cohorts", posexplode("cohorts").alias("width", "cohort"))
    )
    return materialize(
        lookup_join(levels, best_fits, ["cohort"], "inner")
        .groupBy("cohorts")
        .agg(
            sort_array(
                collect_list(struct("width", "inliers", "noise")), asc=False
            ).alias("fits")
        )
        .select("cohorts", pool_udf("fits").alias("pooled"))
        .select("cohorts", "pooled.*")
        .coalesce(num_partitions)
    )


def _add_quality_flags(
    counts_df: DataFrame,
    reference_df: DataFrame,
    support: float,
    prior_weight: float,
    confidence: float,
) -> DataFrame:
    """Add ``base_failed``, ``distance`` and ``kept`` to ``counts_df``, using estimates fitted on ``reference_df``.

    Both inputs must have ``cohorts`` and ``counts`` columns.
    """
    counts = F.col("counts")
    max_distance = (_DIMENSIONS / (1 - confidence)) ** 0.5
    profile_cols = _profile(counts).alias("profile"), _sampling_variance(counts).alias(
        "noise"
    )
    profiles = reference_df.where(~_fails_base_rules(counts)).select(
        "cohorts", *profile_cols
    )
    return (
        counts_df.join(
            fit_cohorts(profiles, support, prior_weight, max_distance),
            "cohorts",
            "left",
        )
        .withColumns(
            {"profile": _profile(counts), "base_failed": _fails_base_rules(counts)}
        )
        .withColumn("distance", when(~F.col("base_failed"), sqrt(_squared_distance())))
        .withColumn("kept", ~F.col("base_failed") & (F.col("distance") <= max_distance))
    )


def evaluate_quality(
    docs: DataFrame,
    support: float = 0.6,
    prior_weight: float = 500,
    confidence: float = 0.95,
) -> DataFrame:
    """Return each document's counts, robust ``distance`` from its language and source cohort, and ``kept`` flag.

    Texts that are too short or repetitive are flagged ``base_failed``, get a null distance and are excluded from
    fitting. The fit starts from the most concentrated ``support`` fraction of a cohort, so it is robust to outliers
    in the rest. Zero-inflated proportions are far from normal, so the distance threshold uses Chebyshev's
    inequality, which retains at least a ``confidence`` fraction of a cohort's inliers under any distribution.

    Null and empty texts have no words and fail; long texts are not truncated. A null language or source is
    treated as its own value. Each input row contributes and yields one output row, even with a null or duplicate
    id, and identical rows get identical results. Empty input returns no rows, and extra columns are ignored.
    """
    count_udf = text_udf(docs.sparkSession, count_text, _COUNTS_SCHEMA)
    counts_df = materialize(
        docs.select(
            "doc_id", _cohorts().alias("cohorts"), count_udf("text").alias("counts")
        )
    )
    return _add_quality_flags(
        counts_df, counts_df, support, prior_weight, confidence
    ).select(
        "doc_id",
        *(F.col("counts")[name].alias(name) for name in _BASE_COUNT_COLUMNS),
        "base_failed",
        "kept",
        "distance",
    )


def drop_outliers(
    docs: DataFrame,
    support: float = 0.6,
    prior_weight: float = 500,
    confidence: float = 0.95,
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, preserving all columns.

    Text statistics are computed twice to avoid shuffling the full texts in a join with the quality flags.
    """
    count_udf = text_udf(docs.sparkSession, count_text, _COUNTS_SCHEMA)
    counts_df = docs.select(
        struct("*").alias("row"),
        _cohorts().alias("cohorts"),
        count_udf("text").alias("counts"),
    )
    flagged_df = _add_quality_flags(
        counts_df, materialize(counts_df.drop("row")), support, prior_weight, confidence
    )
    return flagged_df.where(F.col("kept")).select("row.*")


def robust_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the quality rules for each document in ``data_dir``."""
    return evaluate_quality(spark.read.parquet(f"{data_dir}/documents.parquet"))


def write_typical(spark: SparkSession, data_dir: str, output: str) -> None:
    """Write the documents that pass the quality rules."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    drop_outliers(docs).write.parquet(output)


# Quality classifier

# Each feature is log(1 + numerator / denominator), or log(1 + numerator) if the denominator is None.
FEATURES = {
    "words": ("n_words", None),
    "word_length": ("word_chars", "n_words"),
    "line_length": ("n_words", "n_lines"),
    "symbols": ("n_symbols", "word_chars"),
    "duplicate_lines": ("n_dup_lines", "n_lines"),
    "repeats": ("n_repeat_words", "n_words"),
    "upper_case": ("n_upper_words", "n_words"),
    "plain_words": ("n_plain_words", "n_words"),
    "variety": ("n_distinct_words", "n_words"),
    "sentences": ("n_sentences", "n_words"),
}

_NUM_CUT_POINTS = 24
_LEARNING_RATE = 0.1
# Added to each leaf's Hessian sum to shrink updates for leaves with few examples.
_L2_PENALTY = 2.0
# Stop early once a boosting round reduces the mean validation loss by less than this.
_MIN_IMPROVEMENT = 1e-4
_VALIDATE_EVERY = 8


def _extract_features(texts: pa.Array) -> np.ndarray:
    """Return the ``FEATURES`` matrix, with one row per text."""
    counts = {None: 1} | {
        name: column.to_numpy()
        for name, column in zip(_COUNT_COLUMNS, count_text(texts).flatten())
    }
    ratios = [
        counts[numerator] / np.maximum(counts[denominator], 1)
        for numerator, denominator in FEATURES.values()
    ]
    return np.log1p(np.column_stack(ratios))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


@dataclass
class AdditiveModel:
    """Models log odds as ``intercept`` plus one entry per lookup table. Each table covers one or two features."""

    edges: list[np.ndarray]
    intercept: float
    tables: dict[tuple[int, ...], np.ndarray]

    def bins(self, features: np.ndarray) -> list[np.ndarray]:
        """Return each row's bin index, as one array per feature."""
        return [
            np.searchsorted(edges, column)
            for edges, column in zip(self.edges, features.T)
        ]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row."""
        bins = self.bins(features)
        logits = np.full(len(features), self.intercept)
        for term, table in self.tables.items():
            logits += table[tuple(bins[feature] for feature in term)]
        return _sigmoid(logits)


def _find_best_split(gradients: np.ndarray, hessians: np.ndarray) -> int:
    """Return the number of bins left of the highest-gain split, or the bin count if no split reduces the loss."""
    left_grad = np.cumsum(gradients)
    left_hess = np.cumsum(hessians)
    gains = left_grad**2 / (left_hess + _L2_PENALTY) + (
        left_grad[-1] - left_grad
    ) ** 2 / (left_hess[-1] - left_hess + _L2_PENALTY)
    # Tied gains indicate consecutive empty bins; split in the middle to maximize the margin.
    best_indices = np.flatnonzero(gains == gains.max())
    return int(best_indices[len(best_indices) // 2]) + 1


def _fit_tree(
    gradients: np.ndarray, hessians: np.ndarray, axes: Sequence[int]
) -> np.ndarray:
    """Fit a tree that splits a histogram along each of ``axes`` in order, and return the Newton step per bin."""
    if not axes or not gradients.size:
        return np.full(
            gradients.shape, gradients.sum() / (hessians.sum() + _L2_PENALTY)
        )
    axis = axes[0]
    other_axes = tuple(dim for dim in range(gradients.ndim) if dim != axis)
    split_indices = [
        _find_best_split(gradients.sum(other_axes), hessians.sum(other_axes))
    ]
    children = zip(
        np.split(gradients, split_indices, axis),
        np.split(hessians, split_indices, axis),
    )
    return np.concatenate([_fit_tree(*child, axes[1:]) for child in children], axis)


def fit_boosted_model(
    features: np.ndarray, labels: np.ndarray, interactions: int = 6
) -> AdditiveModel:
    """Fit an additive model by cyclic gradient boosting, adding one depth-2 tree per term in each round.

    Main effects are fitted first, followed by the feature pairs whose single tree best explains the residuals.
    Every eighth example is held out for early stopping. With no examples, the model always predicts 0.5.
    """
    prior = (labels.sum() + 1) / (len(labels) + 2)
    model = AdditiveModel([], float(np.log(prior / (1 - prior))), {})
    if not len(labels):
        return model
    # Combine quantile bin edges for dense regions with equal-width edges for the gaps between them.
    fractions = np.linspace(0, 1, _NUM_CUT_POINTS, endpoint=False)
    model.edges = [
        np.union1d(np.quantile(x, fractions), x.min() + fractions * np.ptp(x))
        for x in features.T
    ]
    bins = model.bins(features)
    is_train = np.arange(len(labels)) % _VALIDATE_EVERY > 0
    logits = np.full(len(labels), model.intercept)

    def grow_tree(term: tuple[int, ...]) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the gain and per-bin updates of the best tree for ``term``, and each example's flat bin index."""
        shape = [len(model.edges[feature]) + 1 for feature in term]
        bin_indices = np.ravel_multi_index([bins[feature] for feature in term], shape)
        predictions = _sigmoid(logits)
        gradients, hessians = (
            np.bincount(bin_indices, values * is_train, np.prod(shape)).reshape(shape)
            for values in (labels - predictions, predictions * (1 - predictions))
        )
        trees = [
            _fit_tree(gradients, hessians, axes)
            for axes in ([(0, 0)] if len(term) == 1 else [(0, 1), (1, 0)])
        ]
        gains = [(tree * gradients).sum() for tree in trees]
        return max(gains), trees[np.argmax(gains)], bin_indices

    def boost_terms(terms: Sequence[tuple[int, ...]]) -> None:
        prev_loss = inf
        while (
            prev_loss
            - (loss := np.mean((np.logaddexp(0, logits) - labels * logits)[~is_train]))
            > _MIN_IMPROVEMENT
        ):
            prev_loss = loss
            for term in terms:
                _, tree, bin_indices = grow_tree(term)
                model.tables[term] = model.tables.get(term, 0) + _LEARNING_RATE * tree
                logits[:] += _LEARNING_RATE * tree.ravel()[bin_indices]

    feature_indices = range(features.shape[1])
    boost_terms([(feature,) for feature in feature_indices])
    boost_terms(
        sorted(combinations(feature_indices, 2), key=lambda pair: -grow_tree(pair)[0])[
            :interactions
        ]
    )
    return model


def train_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 50_000
) -> AdditiveModel:
    """Train a model to predict ``labels.quality`` from text, on up to ``max_examples`` documents sampled by id hash.

    Null labels, null ids and labels with no matching document are dropped. Multiple labels for a document are
    averaged and documents are deduplicated by id, which bounds the number of examples collected to the driver.
    """
    sampled_labels = (
        labels.where(isnotnull("quality"))
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    features_udf = text_udf(
        docs.sparkSession,
        lambda texts: pa.array(list(_extract_features(texts))),
        "array<double>",
    )
    examples = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .withColumn("features", features_udf("text"))
        .groupBy("doc_id", "label")
        .agg(F.min("features").alias("features"))
        .withColumn("turn", F.hash("doc_id"))
        .toArrow()
        .sort_by([("turn", "ascending"), ("doc_id", "ascending")])
    )
    features = (
        pc.list_flatten(examples["features"]).to_numpy().reshape(-1, len(FEATURES))
    )
    return fit_boosted_model(features, examples["label"].to_numpy())


def _score(texts: pa.Array, model: AdditiveModel) -> pa.Array:
    return pa.array(model.probabilities(_extract_features(texts)))


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Return ``doc_id`` and ``score``, the probability of good quality, computed per text without a shuffle.

    Null texts are scored as empty, long texts are not truncated, and identical texts get identical scores.
    Each input row yields one output row, even with a null or duplicate id. Empty input returns no rows, and
    extra columns are ignored.
    """
    score_udf = text_udf(docs.sparkSession, partial(_score, model=model), "double")
    return docs.select("doc_id", score_udf("text").alias("score"))


def additive_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality. A quarter of the ids are ``held_out`` from training for evaluation."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    is_held_out = (crc32(F.col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(
        2
    )
    model = train_quality_model(docs, labels.where(~is_held_out))
    return score_quality(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"),
    )


def write_scores(spark: SparkSession, data_dir: str, output: str) -> None:
    """Train without a held-out test set and write each document's quality score."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    score_quality(docs, train_quality_model(docs, labels)).write.parquet(output)
