"""Score toxicity from words in their clause context rather than from keywords alone.

A lexicon maps each sentence to a string of word classes, which is passed through a cascade of transducers:

    (insult ∪ threat) ∘ target ∘ negation ∘ reported speech

The first two mark one word as the head of an insult or a threat. The others weight that head by the clause's
target, negation and reported speech. The highest-weight path gives the sentence's log odds, and a document is
toxic if any of its sentences is.

Labels are document-level, so the arc weights and lexicon weights are fitted jointly by maximizing the noisy-OR
likelihood. The lexicon entries are also learned, in any language the labels cover.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    avg,
    broadcast,
    coalesce,
    col,
    crc32,
    desc,
    explode,
    inline,
    isnotnull,
    lit,
    make_valid_utf8,
    size,
    struct,
    when,
    xxhash64,
)

from groundtime.llm.texts import TokenizedTexts, iter_text_slices, text_udf
from groundtime.llm.transducers import Arc, Transducer, find_best_path, compose, union
from groundtime.runtime.scratch import materialize

# Input symbols for word and punctuation classes, and the two head symbols that the grammar emits.
(
    PLAIN,
    INSULT,
    VIOLENCE,
    INTENT,
    OTHER,
    SELF,
    NEGATOR,
    REPORT,
    QUOTE,
    PAUSE,
    STOP,
    LINE,
    GAP,
) = 'wivmosnr",.¶_'
INSULT_HEAD, THREAT_HEAD = "IT"
_HEAD_CATEGORIES = {INSULT_HEAD: "insult", THREAT_HEAD: "threat"}

# Closed word classes for English, German, French and Spanish, in that order.
_WORDS_BY_SYMBOL = {
    VIOLENCE: "kill murder stab shoot strangle hurt töten umbringen erschießen tuer égorger frapper matar apuñalar",
    INTENT: "will shall gonna going should i'll we'll werde werden vais allons voy vamos",
    OTHER: "you you're your yourself he he's him she she's her they they're them du dich dir tu toi vous te eres usted",
    SELF: "i i'm me myself we we're ich mich wir je moi nous yo soy",
    NEGATOR: "not no never nobody isn't aren't wasn't don't doesn't didn't won't nicht kein nie pas jamais nunca",
    REPORT: "said says wrote called calls shouted claimed told sagte schrieb nannte dit écrit traité dijo llamó",
    PAUSE: "but however aber sondern mais pero sino",
}
_PUNCTUATION_BY_SYMBOL = {QUOTE: '"“”„«»', PAUSE: ",;:()—", STOP: ".!?…。", LINE: "\n"}
_SYMBOL_BY_WORD = {
    word: symbol for symbol, words in _WORDS_BY_SYMBOL.items() for word in words.split()
}
_SYMBOL_BY_WORD |= {
    char: symbol for symbol, chars in _PUNCTUATION_BY_SYMBOL.items() for char in chars
}
# Matches one sentence, using the same boundaries as the grammar. Group 1 excludes any trailing newline.
_SENTENCE_PATTERN = re.compile(
    f"([^{_PUNCTUATION_BY_SYMBOL[STOP]}\n]*+([{_PUNCTUATION_BY_SYMBOL[STOP]}])?)(?(2)|\n?)"
)

# Common insults in the same languages, used to seed the lexicon before training.
SEED_INSULTS = "idiot moron imbecile cretin stupid asshole bastard trottel arschloch connard imbécile idiota imbécil"
_SEED_WEIGHT = 6.0
# Prior log-odds contribution of each path feature. ``background`` is the log odds of a text with no clauses.
PRIOR_WEIGHTS = {
    "background": -4.0,
    "insult": -5.0,
    "threat": -3.0,
    "aimed insult": 2.0,
    "aimed threat": 6.0,
    "at oneself": -5.0,
    "negated": -8.0,
    "quoted": -7.0,
    "attributed": -7.0,
}

# Number of words in a negator's scope, as in "I do not think that you are stupid".
_NEGATION_SCOPE = 5
# The lexicon holds whole words and prefixes of these lengths, which cover inflected forms unseen in training.
_STEM_LENGTHS = (7, 6, 5, 4)
# Minimum likelihood-ratio statistic for a word to become a candidate insult (p = 0.001).
_MIN_EVIDENCE = 10.83
# A learned word's prior weight is this factor times the log of that statistic.
_EVIDENCE_WEIGHT = 1.5
# Prior variances of the arc and word weights, which control how far training can move them.
_ARC_VARIANCE, _WORD_VARIANCE = 1.0, 4.0
_SKETCH_HASHES = 8
_ROUNDS, _STEPS, _STEP_SIZE = 2, 400, 0.1

_CLAUSES_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "sentence": pa.int64(),
            "word": pa.string(),
            "features": pa.list_(pa.string()),
            "score": pa.float64(),
        }
    )
)
_CLAUSES_SPARK_TYPE = (
    "array<struct<sentence long, word string, features array<string>, score double>>"
)


def _insult_arcs(marked: bool, symbol: str) -> Iterator[Arc]:
    """Yield arcs that mark any single insult word as the head."""
    yield Arc(marked, symbol)
    if symbol == INSULT and not marked:
        yield Arc(True, INSULT_HEAD, ("insult",))


def _threat_arcs(state: str, symbol: str) -> Iterator[Arc]:
    """Yield arcs that mark a violent verb as the head if it is clause-initial (imperative) or follows an intent word."""
    if state == "marked":
        yield Arc(state, symbol)
        return
    if symbol == VIOLENCE and state != "inside":
        yield Arc("marked", THREAT_HEAD, ("threat",))
    yield Arc(
        {PAUSE: "opening", INTENT: "intent"}.get(
            symbol, "intent" if state == "intent" else "inside"
        ),
        symbol,
    )


def _target_arcs(state: tuple[str | None, str | None], symbol: str) -> Iterator[Arc]:
    """Yield arcs that weight a head by its target: the last preceding pronoun in its clause, or a later ``OTHER``."""
    target = state[0]
    category = _HEAD_CATEGORIES.get(symbol, state[1])
    if symbol == OTHER or (symbol == SELF and not category):
        target = symbol
    if category and target == OTHER:
        yield Arc((None, None), symbol, (f"aimed {category}",))
    elif symbol == PAUSE:
        yield Arc(
            (None, None),
            symbol,
            ("at oneself",) * (category == "insult" and target == SELF),
        )
    else:
        yield Arc((target, category), symbol)


def _negation_arcs(reach: int, symbol: str) -> Iterator[Arc]:
    """Yield arcs that weight a head in the scope of a negator in its clause. A second negator cancels the first."""
    next_reach = (
        0
        if symbol == PAUSE
        else _NEGATION_SCOPE * (not reach) if symbol == NEGATOR else max(reach - 1, 0)
    )
    yield Arc(
        next_reach, symbol, ("negated",) * (reach > 0 and symbol in _HEAD_CATEGORIES)
    )


def _reported_speech_arcs(state: tuple[bool, bool, bool], symbol: str) -> Iterator[Arc]:
    """Yield arcs that weight a head inside quotes, or after a reporting verb whose subject is not the author."""
    quoted, attributed, after_self = state
    features = (
        ("quoted",) * quoted + ("attributed",) * attributed
        if symbol in _HEAD_CATEGORIES
        else ()
    )
    attributed |= symbol == REPORT and not after_self
    yield Arc(
        (quoted ^ (symbol == QUOTE), attributed, symbol == SELF), symbol, features
    )


GRAMMAR = compose(
    union(
        Transducer(False, _insult_arcs, bool),
        Transducer("opening", _threat_arcs, "marked".__eq__),
    ),
    Transducer((None, None), _target_arcs),
    Transducer(0, _negation_arcs),
    Transducer((False, False, False), _reported_speech_arcs),
)


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    """Split texts into lowercase words, treating any other non-space character as its own token."""
    lowercased = pc.replace_substring(pc.utf8_lower(texts), "’", "'")
    return TokenizedTexts(
        pc.replace_substring_regex(lowercased, r"[^\pL\pN\pM' ]", r" \0 "), b" "
    )


def _normalize_vocabulary(tokens: TokenizedTexts) -> pa.Array:
    return pc.utf8_trim(tokens.vocabulary, "'").cast(pa.string())


def _get_lexicon_keys(words: pa.Array) -> list[pa.Array]:
    """Return each word's lookup keys: the word and its stems, such as ``idio…`` (null if the word is too short)."""
    stems = (
        pc.binary_join_element_wise(pc.utf8_slice_codeunits(words, 0, n), "…", "")
        for n in _STEM_LENGTHS
    )
    lengths = pc.utf8_length(words)
    return [
        words,
        *(
            pc.if_else(pc.greater_equal(lengths, n), stem, None)
            for n, stem in zip(_STEM_LENGTHS, stems)
        ),
    ]


def _lookup_indices(keys: pa.Array, mapping: dict) -> np.ndarray:
    """Return the index of each key in ``mapping``, or ``len(mapping)`` if it is missing."""
    return (
        pc.index_in(keys, pa.array(list(mapping), pa.string()))
        .fill_null(len(mapping))
        .to_numpy()
    )


def _match_lexicon_entries(words: pa.Array, lexicon: dict[str, float]) -> np.ndarray:
    """Return each word's lexicon index, falling back to its longest matching stem and then to ``len(lexicon)``."""
    indices = _lookup_indices(
        pa.concat_arrays(_get_lexicon_keys(words)), lexicon
    ).reshape(len(_STEM_LENGTHS) + 1, len(words))
    return indices[(indices < len(lexicon)).argmax(0), np.arange(len(words))]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


@dataclass(frozen=True)
class ToxicityModel:
    """Grammar feature ``weights`` and a ``lexicon`` mapping insult words and stems to their weights."""

    weights: dict[str, float]
    lexicon: dict[str, float]

    def classify(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's class symbol and insult weight."""
        word_weights = np.array([*self.lexicon.values(), 0.0])[
            _match_lexicon_entries(words, self.lexicon)
        ]
        is_word = pc.match_substring_regex(words, r"^[\pL\pN]").to_numpy(
            zero_copy_only=False
        )
        symbols = np.array([*_SYMBOL_BY_WORD.values(), ""])[
            _lookup_indices(words, _SYMBOL_BY_WORD)
        ]
        return (
            np.select(
                [symbols != "", ~is_word, word_weights > 0],
                [symbols, GAP, INSULT],
                PLAIN,
            ),
            word_weights,
        )

    def clauses(self, texts: pa.Array) -> pa.Array:
        """For each text, return the best parse of every matching sentence: index, head word, features and score."""
        tokens = _tokenize(texts)
        results = [[] for _ in range(len(texts))]
        if not len(tokens.ids):
            return pa.array(results, _CLAUSES_ARROW_TYPE)
        vocab = _normalize_vocabulary(tokens)
        classes, word_weights = self.classify(vocab)
        for row, sentence_idx, positions, symbols in _find_candidate_sentences(
            tokens, classes[tokens.ids]
        ):
            if path := find_best_path(
                GRAMMAR,
                symbols,
                self.weights,
                INSULT_HEAD,
                word_weights[tokens.ids[positions]].tolist(),
            ):
                head_id = tokens.ids[
                    positions[max(map(path.output.find, _HEAD_CATEGORIES))]
                ]
                results[row].append(
                    (
                        sentence_idx,
                        vocab[head_id].as_py(),
                        path.features,
                        float(_sigmoid(path.weight)),
                    )
                )
        return pa.array(results, _CLAUSES_ARROW_TYPE)


UNTRAINED_MODEL = ToxicityModel(
    PRIOR_WEIGHTS, dict.fromkeys(SEED_INSULTS.split(), _SEED_WEIGHT)
)


def _find_candidate_sentences(
    tokens: TokenizedTexts, symbols: np.ndarray
) -> Iterator[tuple[int, int, np.ndarray, str]]:
    """Yield the row, sentence index, token positions and symbols of each sentence with a candidate head.

    A sentence that starts inside a quotation is prefixed with ``QUOTE``, and every sentence ends with ``PAUSE``.
    Runs of plain words are truncated to the maximum length the grammar can distinguish.
    """

    def get_segment_ids(*delimiters: str) -> np.ndarray:
        is_last = np.isin(symbols, delimiters) | (tokens.remaining == 1)
        return np.cumsum(is_last) - is_last

    # Ignore a quotation mark that is not closed on the same line, so the text after it is not treated as quoted.
    quote_positions = np.flatnonzero(symbols == QUOTE)
    _, first_indices, counts = np.unique(
        get_segment_ids(LINE)[quote_positions], return_index=True, return_counts=True
    )
    symbols[quote_positions[(first_indices + counts - 1)[counts % 2 == 1]]] = GAP
    in_quotes = (np.cumsum(symbols == QUOTE) - (symbols == QUOTE)) % 2

    sentence_ids = get_segment_ids(LINE, STOP)
    is_candidate = np.isin(
        sentence_ids, sentence_ids[np.isin(symbols, [INSULT, VIOLENCE])]
    )
    positions = np.flatnonzero(is_candidate & ~np.isin(symbols, [GAP, LINE, STOP]))
    indices = np.arange(len(positions))
    is_run_start = (symbols[positions] != PLAIN) | (
        np.diff(sentence_ids[positions], prepend=-1) > 0
    )
    positions = positions[
        indices - np.maximum.accumulate(indices * is_run_start) <= _NEGATION_SCOPE
    ]
    for segment in np.split(
        positions, np.flatnonzero(np.diff(sentence_ids[positions], prepend=-1))
    )[1:]:
        row = tokens.owner[segment[0]]
        quoted = int(in_quotes[segment[0]])
        symbol_string = QUOTE * quoted + "".join(symbols[segment].tolist()) + PAUSE
        sentence_idx = int(sentence_ids[segment[0]] - sentence_ids[tokens.bounds[row]])
        yield row, sentence_idx, np.concatenate(
            [segment[:quoted], segment, segment[-1:]]
        ), symbol_string


def count_lexicon_entries(texts: pa.Array, labels: np.ndarray) -> pa.RecordBatch:
    """Return the document frequency ``n`` and label sum ``toxic`` of each possible lexicon entry."""
    tokens = _tokenize(texts)
    words = _normalize_vocabulary(tokens)
    is_open_class = (
        np.isin(UNTRAINED_MODEL.classify(words)[0], [PLAIN, INSULT])
        if len(words)
        else np.zeros(0, bool)
    )
    entries = pa.concat_arrays(_get_lexicon_keys(words)).dictionary_encode()
    n_entries = len(entries.dictionary)
    matches = (
        entries.indices.fill_null(-1)
        .to_numpy()
        .reshape(len(_STEM_LENGTHS) + 1, len(words))[:, tokens.ids]
    )
    pair_keys = pc.unique(
        (tokens.owner * n_entries + matches)[(matches >= 0) & is_open_class[tokens.ids]]
    ).to_numpy()
    rows, entry_ids = np.divmod(pair_keys, max(n_entries, 1))
    counts = {
        "n": np.bincount(entry_ids, minlength=n_entries),
        "toxic": np.bincount(entry_ids, labels[rows], n_entries).astype(float),
    }
    return pa.record_batch({"entry": entries.dictionary, **counts})


def fit_weights(
    clauses: pa.Table, labels: np.ndarray, candidates: dict[str, float]
) -> ToxicityModel:
    """Maximize the noisy-OR likelihood of the labels, given each ``example``'s clauses and their ``count``.

    Every weight has a Gaussian prior. A candidate's weight increases when it alone explains a toxic text, and
    decreases when it heads clauses in non-toxic texts. Entries with near-zero weight are pruned from the lexicon.
    """
    lexicon = candidates | UNTRAINED_MODEL.lexicon
    prior = np.array([*PRIOR_WEIGHTS.values(), *lexicon.values()])
    is_word = np.arange(len(prior)) >= len(PRIOR_WEIGHTS)
    variance = np.where(is_word, _WORD_VARIANCE, _ARC_VARIANCE)
    # Freeze the insult arc weight, since it would only shift all word weights by the same amount.
    is_trainable = np.arange(len(prior)) != list(PRIOR_WEIGHTS).index("insult")

    # The sparse design matrix has ones at (rows, columns). One extra clause per example represents the background.
    features, words = (clauses[name].combine_chunks() for name in ("features", "word"))
    matches = _match_lexicon_entries(words, lexicon)
    insult_rows = np.flatnonzero(
        pc.equal(pc.list_element(features, 0), "insult").to_numpy(zero_copy_only=False)
    )
    example_ids = np.arange(len(labels))
    rows = np.concatenate(
        [pc.list_parent_indices(features), insult_rows, len(words) + example_ids]
    )
    background_cols = np.full(len(labels), list(PRIOR_WEIGHTS).index("background"))
    arc_cols = _lookup_indices(features.flatten(), PRIOR_WEIGHTS)
    word_cols = len(PRIOR_WEIGHTS) + matches[insult_rows]
    columns = np.concatenate([arc_cols, word_cols, background_cols])
    row_to_example = np.concatenate([clauses["example"].to_numpy(), example_ids])
    counts = np.concatenate([clauses["count"].to_numpy(), np.ones(len(labels))])

    weights, moment1, moment2 = prior.copy(), 0.0, 0.0
    for step in range(1, _STEPS + 1):
        logits = np.bincount(rows, weights[columns], len(row_to_example))
        hazard = np.bincount(
            row_to_example, counts * np.logaddexp(0, logits), len(labels)
        )
        hazard_grad = 1 + labels / np.expm1(-hazard)
        gradient = np.bincount(
            columns,
            (hazard_grad[row_to_example] * counts * _sigmoid(logits))[rows],
            len(prior),
        )
        gradient = is_trainable * (gradient + (weights - prior) / variance)
        # Adam update (Kingma and Ba, 2015), with word weights clipped to stay non-negative.
        moment1 = 0.9 * moment1 + 0.1 * gradient
        moment2 = 0.99 * moment2 + 0.01 * gradient**2
        weights -= (
            _STEP_SIZE
            * moment1
            / (1 - 0.9**step)
            / (np.sqrt(moment2 / (1 - 0.99**step)) + 1e-8)
        )
        weights[is_word] = np.maximum(weights[is_word], 0)
    pruned_lexicon = {
        entry: weight
        for entry, weight in zip(lexicon, weights[is_word].tolist())
        if weight > _STEP_SIZE
    }
    return ToxicityModel(dict(zip(PRIOR_WEIGHTS, weights.tolist())), pruned_lexicon)


def _compute_minhash_sketches(texts: pa.Array) -> pa.Array:
    """Return a bottom-k MinHash sketch of each text's 5-word shingles. Near-duplicates almost always share a hash."""
    words = TokenizedTexts(texts)
    hashes_per_text = np.split(
        words.shingle_hashes(5).view(np.int64), words.bounds[1:-1]
    )
    sketches = (
        np.unique(hashes[: max(len(hashes) - 4, 1)])[:_SKETCH_HASHES]
        for hashes in hashes_per_text
    )
    return pa.array(list(sketches), pa.list_(pa.int64()))


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample labeled texts, dropping near-duplicates per label so their rare words are not learned as insults."""
    sampled_labels_df = (
        labels.filter(isnotnull("toxic"))
        .groupBy("doc_id")
        .agg(avg("toxic").alias("label"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    sketch_udf = text_udf(docs.sparkSession, _compute_minhash_sketches, "array<long>")
    sample_df = materialize(
        docs.select("doc_id", make_valid_utf8(coalesce("text", lit(""))).alias("text"))
        .join(broadcast(sampled_labels_df), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
        .withColumn("sketch", sketch_udf("text"))
    )
    hashes_df = sample_df.select("doc_id", "label", explode("sketch").alias("hash"))
    min_ids_df = hashes_df.groupBy("hash", "label").agg(F.min("doc_id").alias("first"))
    duplicates_df = materialize(
        hashes_df.join(min_ids_df, ["hash", "label"]).filter(
            col("doc_id") > col("first")
        )
    )
    return sample_df.drop("sketch").join(duplicates_df, "doc_id", "left_anti")


def _select_candidate_entries(
    examples_df: DataFrame, base_rate: float, max_entries: int
) -> dict[str, float]:
    """Return the entries most associated with toxic texts, with prior weights derived from their G-test statistic."""

    def count_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"]):
                yield count_lexicon_entries(
                    batch["text"][row_slice], batch["label"][row_slice].to_numpy()
                )

    def g_test_term(observed: Column, expected_rate: float) -> Column:
        return when(
            observed > 0, 2 * observed * F.log(observed / (col("n") * expected_rate))
        ).otherwise(0)

    toxic = col("toxic")
    candidates_df = (
        examples_df.select("text", "label")
        .mapInArrow(count_entries, "entry string, n long, toxic double")
        .groupBy("entry")
        .agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic"))
        .filter(toxic >= col("n") * (1 + base_rate) / 2)
        .select(
            "entry",
            "n",
            (
                g_test_term(toxic, base_rate)
                + g_test_term(col("n") - toxic, 1 - base_rate)
            ).alias("evidence"),
        )
        .filter(col("evidence") >= _MIN_EVIDENCE)
    )
    return _drop_redundant_stems(
        candidates_df.orderBy(desc("evidence"), "entry").take(max_entries)
    )


def _drop_redundant_stems(candidates: list[tuple[str, int, float]]) -> dict[str, float]:
    """Drop stems that match no more texts than a longer entry, so "pathetic" does not cause "path" to be flagged."""
    stems = (
        (entry, entry.removesuffix("…")[:length] + "…", n)
        for entry, n, _ in candidates
        for length in _STEM_LENGTHS
    )
    redundant = {(stem, n) for entry, stem, n in stems if stem != entry}
    return {
        entry: _EVIDENCE_WEIGHT * log(evidence)
        for entry, n, evidence in candidates
        if (entry, n) not in redundant
    }


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 30_000,
    max_entries: int = 20_000,
) -> ToxicityModel:
    """Train a model of ``labels.toxic`` on the full text of at most ``max_examples`` documents, sampled by id hash.

    Word counting and clause decoding run on the executors. The driver collects the top ``max_entries`` words and
    stems, and each example's clause counts per parse. Decoding and fitting alternate because the best parse
    depends on the weights.

    Null labels, null ids and labels with no matching document are dropped. Multiple labels for a document are
    averaged, and documents are deduplicated by id. Returns ``UNTRAINED_MODEL`` if there are no examples.
    """
    examples_df = _sample_training_examples(docs, labels, max_examples)
    label_table = examples_df.select("doc_id", "label").toArrow().sort_by("doc_id")
    targets = label_table["label"].to_numpy()
    if not len(targets):
        return UNTRAINED_MODEL
    candidates = _select_candidate_entries(
        examples_df, float(targets.sum() + 1) / (len(targets) + 2), max_entries
    )
    model = ToxicityModel(PRIOR_WEIGHTS, candidates | UNTRAINED_MODEL.lexicon)
    for _ in range(_ROUNDS):
        parsed_df = examples_df.select(
            "doc_id",
            text_udf(docs.sparkSession, model.clauses, _CLAUSES_SPARK_TYPE)(
                "text"
            ).alias("all"),
        )
        clauses = (
            parsed_df.select("doc_id", inline("all"))
            .groupBy("doc_id", "word", "features")
            .count()
        )
        # Sort so that the floating-point sums, and therefore the model, are deterministic across runs.
        clauses = clauses.withColumn("reading", array_join("features", ",")).toArrow()
        clauses = clauses.sort_by(
            [(name, "ascending") for name in ("doc_id", "word", "reading")]
        )
        indexed_clauses = clauses.append_column(
            "example", pc.index_in(clauses["doc_id"], label_table["doc_id"])
        )
        model = fit_weights(indexed_clauses, targets, candidates)
    return model


def score_toxicity(
    docs: DataFrame, model: ToxicityModel = UNTRAINED_MODEL
) -> DataFrame:
    """Return ``doc_id``, the toxicity probability ``score`` and the contributing ``clauses``, without a shuffle.

    Null or empty text has no clauses and gets the model's background score. Long text is not truncated. Identical
    texts get identical scores, and ties between parses are broken deterministically. Each input row produces one
    output row, even with a null or duplicate id. Empty input produces no rows, and other columns are ignored.
    """
    clauses_udf = text_udf(docs.sparkSession, model.clauses, _CLAUSES_SPARK_TYPE)
    base_nontoxic_prob = lit(float(_sigmoid(-model.weights["background"])))
    nontoxic_prob = aggregate(
        "clauses", base_nontoxic_prob, lambda acc, clause: acc * (1 - clause["score"])
    )
    parsed_df = docs.select("doc_id", clauses_udf("text").alias("clauses"))
    return parsed_df.select("doc_id", (1 - nontoxic_prob).alias("score"), "clauses")


def cut_sentences(texts: pa.Array, model: ToxicityModel, threshold: float) -> pa.Array:
    """Return the ``spans`` of sentences scoring at least ``threshold``, and the remaining ``text`` (null if unchanged)."""
    results = []
    for text, clauses in zip(texts.to_pylist(), model.clauses(texts).to_pylist()):
        toxic_scores = {
            clause["sentence"]: clause["score"]
            for clause in clauses
            if clause["score"] >= threshold
        }
        sentences = enumerate(_SENTENCE_PATTERN.finditer(text)) if toxic_scores else ()
        spans = [
            (*sentence.span(1), toxic_scores[idx])
            for idx, sentence in sentences
            if idx in toxic_scores
        ]
        offsets = [
            0,
            *(offset for start, end, _ in spans for offset in (start, end)),
            len(text),
        ]
        cleaned_text = "".join(
            text[start:end] for start, end in zip(offsets[::2], offsets[1::2])
        )
        results.append((cleaned_text if spans else None, spans))
    span_type = pa.struct(
        {"start": pa.int64(), "end": pa.int64(), "score": pa.float64()}
    )
    return pa.array(
        results, pa.struct({"text": pa.string(), "spans": pa.list_(span_type)})
    )


def remove_toxic_sentences(
    docs: DataFrame, model: ToxicityModel = UNTRAINED_MODEL, threshold: float = 0.5
) -> DataFrame:
    """Return each input ``row`` as a struct with its toxic sentences removed, along with the removed ``spans``.

    Spans are code point offsets into the original text. Filtering by sentence avoids dropping a long document over
    one abusive remark. A sentence is removed if its own clause scores at least ``threshold``; newlines are preserved.
    Null, empty or non-toxic text is unchanged, and long text is not truncated. Each input row produces one output
    row, without a shuffle. Empty input produces no rows, and other columns pass through regardless of their names.
    """
    remove_fn = partial(cut_sentences, model=model, threshold=threshold)
    remove_udf = text_udf(
        docs.sparkSession,
        remove_fn,
        "text string, spans array<struct<start long, end long, score double>>",
    )
    result_df = docs.select(struct("*").alias("row"), remove_udf("text").alias("cut"))
    return result_df.select(
        col("row").withField("text", coalesce("cut.text", "row.text")).alias("row"),
        "cut.spans",
    )


def toxic_clause_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score. 20% of the ids are ``held_out`` from training for evaluation."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    held_out = (crc32(col("doc_id").cast("string").cast("binary")) % 5).eqNullSafe(0)
    return score_toxicity(
        docs, train_toxicity_model(docs, labels.filter(~held_out))
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        size("clauses").alias("n_clauses"),
    )


def write_toxicity(spark: SparkSession, data_dir: str, output: str) -> None:
    """Train on all labels and write each document's toxicity score with its contributing clauses."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    score_toxicity(docs, train_toxicity_model(docs, labels)).write.parquet(output)


def write_detoxified(spark: SparkSession, data_dir: str, output: str) -> None:
    """Train on all labels and write all documents with their toxic sentences removed."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    cleaned_df = remove_toxic_sentences(
        docs, train_toxicity_model(docs, labels)
    ).select("row.*")
    if "n_chars" in docs.columns:
        cleaned_df = cleaned_df.withColumn(
            "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
        )
    cleaned_df.write.parquet(output)
