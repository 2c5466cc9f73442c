"""Mask personal data (PII), along with any words that could re-identify the person.

Regular expressions detect the protected *entities*: e-mail addresses, IP addresses, card numbers and phone numbers.
Masking an address is not enough if the surname next to it is unique. Following Sánchez and Batet (2016), a
term *discloses* an entity when their pointwise mutual information (PMI) approaches the entity's information content.
Both are estimated from document frequencies over the distinct texts in the corpus:

    log p(entity, term) / (p(entity) p(term))  >=  disclosure * -log p(entity)

A disclosing word is generalised to its prefix, or redacted if the prefix also discloses the entity.

Every rare word in a text co-occurs once with that text's entities, usually by chance, so co-occurrence counts are
discounted. Instead of counting as 1, the first co-occurrence backs off to an estimate based on how often the term's
other texts contain an entity of that kind, and how much the term resembles a name:

    co-occurrences - 1 + (other texts with the term and an entity of that kind + name likeness) / texts with the term
"""

import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_or,
    bit_xor,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    inline,
    least,
    lit,
    log,
    make_valid_utf8,
    md5,
    monotonically_increasing_id,
    octet_length,
    pmod,
    rint,
    sha2,
    size,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from groundtime.functions.numbers import total
from groundtime.llm.texts import iter_text_slices, text_udf
from groundtime.operators.joins import flag_members, lookup_join, pair_up
from groundtime.runtime.scratch import materialize

# Group 1 captures the identifier. The second alternative, where present, consumes a run that failed to match, so
# that a long run is not rescanned from each of its characters.
_IDENTIFIERS = {
    "email": re.compile(
        r"([A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)|[A-Za-z0-9._%+-]++"
    ),
    "ip": re.compile(r"([0-9]++(?:\.[0-9]++){3})|[0-9]++"),
    "card": re.compile(r"([0-9](?:[ -]?[0-9])++)"),
    "phone": re.compile(r"(\+[0-9][ ().0-9-]+[0-9])"),
}
# Prefilters: the full pattern for a kind only runs on texts that match its hint.
_HINTS = {
    "email": "@[A-Za-z0-9-]",
    "ip": r"[0-9]\.[0-9]+\.[0-9]",
    "card": "([0-9][ -]?){16}",
    "phone": r"\+[0-9]",
}
TERM = "term"

_WORD = re.compile(r"\w+")
# A full stop after an initial or a title, as in "Dr. Lee", is not a sentence boundary.
_SENTENCE_BREAK = re.compile(
    r"[!?|\n]|(?<!\b[A-Z])(?<!\b(?:Mr|Ms|Mx|Dr))(?<!\bMrs)(?<!\bProf)\."
)
_STEM_LETTERS = 3
_MOST_PENDING_TERMS = 300_000
# Maximum number of rows (64 bits each) in the broadcast Bloom filter of terms.
_FILTER_BLOCKS = 1 << 20

_SPANS = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)
_SPANS_TYPE = "array<struct<kind string, start long, end long>>"


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _is_valid(kind: str, value: str) -> bool:
    if kind == "ip":
        return all(
            len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
            for octet in value.split(".")
        )
    if kind == "phone":
        return 8 <= len(_extract_digits(value)) <= 15
    if kind == "card":
        digits = _extract_digits(value)[::-1]
        luhn_digits = (
            sum(divmod(int(digit) * (1 + pos % 2), 10))
            for pos, digit in enumerate(digits)
        )
        return 16 <= len(digits) <= 19 and sum(luhn_digits) % 10 == 0
    return True


def find_identifiers(texts: pa.Array) -> pa.Array:
    """Return each text's identifiers as ``(kind, start, end)`` code point spans, ordered by kind and then start."""
    spans = [[] for _ in range(len(texts))]
    for kind, pattern in _IDENTIFIERS.items():
        for row_idx in pc.indices_nonzero(
            pc.match_substring_regex(texts, _HINTS[kind])
        ).to_pylist():
            matches = pattern.finditer(texts[row_idx].as_py())
            spans[row_idx] += [
                (kind, *match.span())
                for match in matches
                if match[1] and _is_valid(kind, match[1])
            ]
    return pa.array(spans, _SPANS)


def _generalise_word(word: str) -> str:
    """Truncate a word to its prefix followed by an ellipsis. Short words are returned unchanged."""
    return word[:_STEM_LETTERS] + "…" if len(word) > _STEM_LETTERS else word


def _extract_terms(words: Iterable[str]) -> set[str]:
    lowercased = set(map(str.lower, words))
    return lowercased | set(map(_generalise_word, lowercased))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial document frequencies per term. Duplicate texts are weighted by ``1 / copies`` to count once."""
    counts = Counter()

    def flush() -> pa.RecordBatch:
        columns = {
            "term": pa.array(list(counts), pa.string()),
            "n": pa.array(list(counts.values()), pa.float64()),
        }
        counts.clear()
        return pa.record_batch(columns)

    for batch in batches:
        for row_slice in iter_text_slices(batch["text"]):
            for text, copies in zip(
                batch["text"][row_slice].to_pylist(),
                batch["copies"][row_slice].to_pylist(),
            ):
                terms = _extract_terms(_WORD.findall(text))
                counts.update(dict.fromkeys(terms, 1 / copies) if copies else terms)
            if len(counts) > _MOST_PENDING_TERMS:
                yield flush()
    yield flush()


def _extract_entities(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Return the distinct entities in each text as (kind, normalised value) pairs."""
    entities = []
    for text, identifiers in zip(texts.to_pylist(), spans.to_pylist()):
        mentions = (
            (span["kind"], text[span["start"] : span["end"]].lower())
            for span in identifiers
        )
        entities.append(
            list(
                {
                    (kind, _extract_digits(raw) if kind in ("card", "phone") else raw)
                    for kind, raw in mentions
                }
            )
        )
    return pa.array(
        entities, pa.list_(pa.struct({"kind": pa.string(), "value": pa.string()}))
    )


def _distances_to_identifiers(
    words: list[re.Match], identifiers: list[dict]
) -> list[float]:
    """Return each word's distance, in words, to the nearest identifier: 0 if it overlaps one, 1 if adjacent."""
    positions = np.arange(len(words))
    in_identifier = np.zeros(len(words), bool)
    for span in identifiers:
        start_idx = bisect_right(words, span["start"], key=re.Match.end)
        in_identifier[
            start_idx : bisect_left(words, span["end"], key=re.Match.start)
        ] = True
    prev_pos = np.maximum.accumulate(np.where(in_identifier, positions, -np.inf))
    next_pos = np.minimum.accumulate(np.where(in_identifier, positions, np.inf)[::-1])[
        ::-1
    ]
    return np.minimum(positions - prev_pos, next_pos - positions).tolist()


def _document_terms(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Return the distinct terms in each full text, with their maximum name ``likeness`` (0 to 1) in that text.

    The score is 1 for part of an identifier or a word capitalised mid-sentence. Where case is uninformative (at the
    start of a sentence or in a caseless script), it decays with the distance to the nearest identifier.
    """
    terms_per_text = []
    for text, identifiers in zip(texts.to_pylist(), spans.to_pylist()):
        words = list(_WORD.finditer(text))
        term_scores = dict.fromkeys(_extract_terms(word[0] for word in words), 0.0)
        for prev, word, distance in zip(
            [None, *words], words, _distances_to_identifiers(words, identifiers)
        ):
            initial = word[0][0]
            if distance and (initial.islower() or not initial.isalpha()):
                continue
            is_proper_noun = (
                initial.isupper()
                and prev
                and not _SENTENCE_BREAK.search(text, prev.end(), word.start())
            )
            likeness = 1.0 if is_proper_noun or not distance else 1 / distance
            for term in _extract_terms([word[0]]):
                term_scores[term] = max(term_scores[term], likeness)
        terms_per_text.append(list(term_scores.items()))
    return pa.array(
        terms_per_text,
        pa.list_(pa.struct({"term": pa.string(), "likeness": pa.float64()})),
    )


def _redact_texts(texts: pa.Array, spans: pa.Array, disclosing: pa.Array) -> pa.Array:
    """Replace identifiers and disclosing words, returning each redacted text with its replaced spans."""
    redacted = []
    for text, identifiers, terms in zip(
        texts.to_pylist(), spans.to_pylist(), disclosing.to_pylist()
    ):
        disclosing_terms = set(terms or ())
        edits = [
            (span["start"], span["end"], span["kind"], f"[{span['kind'].upper()}]")
            for span in identifiers
        ]
        labels = {start: label for start, _, _, label in edits}
        for word in _WORD.finditer(text) if disclosing_terms else ():
            if (term := word[0].lower()) in disclosing_terms:
                placeholder = (
                    "[REDACTED]"
                    if _generalise_word(term) in disclosing_terms
                    else _generalise_word(term)
                )
                # A word that overlaps an identifier uses its label, since the prefix could leak part of the identifier.
                placeholder = next(
                    (labels[pos] for pos in range(*word.span()) if pos in labels),
                    placeholder,
                )
                edits.append((*word.span(), TERM, placeholder))

        replaced_spans = [tuple(span.values()) for span in identifiers]
        parts = []
        cursor = 0
        for start, end, kind, replacement in sorted(
            edits, key=lambda edit: (edit[0], -edit[1])
        ):
            if end > cursor:
                parts += [text[cursor:start], replacement if start >= cursor else ""]
                replaced_spans += [(kind, start, end)] if kind == TERM else []
                cursor = end
        redacted.append(("".join([*parts, text[cursor:]]), replaced_spans))
    return pa.array(redacted, pa.struct({"text": pa.string(), "spans": _SPANS}))


def _digest(text: Column | str) -> Column:
    return unhex(md5(coalesce(text, lit("")))).alias("digest")


def _count_document_frequencies(docs: DataFrame) -> tuple[int, DataFrame]:
    """Return the number of distinct texts and the partial document frequencies ``n`` of each ``term``."""
    duplicates = materialize(
        docs.groupBy(_digest("text"))
        .agg(count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    frequencies = (
        docs.select(
            _digest("text"), make_valid_utf8(coalesce("text", lit(""))).alias("text")
        )
        .join(duplicates, "digest", "left")
        .mapInArrow(_count_terms, "term string, n double")
    )
    return (
        docs.count() - duplicates.agg(total(col("copies") - 1)).first()[0],
        frequencies,
    )


def _find_entity_mentions(texts: DataFrame) -> DataFrame:
    """Return one row per numbered text and ``entity``, with its ``kind`` and document frequency ``n_entity``."""
    entities_udf = text_udf(
        texts.sparkSession,
        _extract_entities,
        "array<struct<kind string, value string>>",
    )
    text_entities = texts.select(
        "number", "size", entities_udf("text", "spans").alias("found")
    )
    mentions = materialize(text_entities.select("number", "size", inline("found")))
    # Entities of the same kind that occur in the same set of texts have identical scores, so they share one key.
    entities = mentions.groupBy("kind", "value").agg(
        count("*").alias("n_entity"),
        xxhash64("kind", bit_xor(xxhash64("number"))).alias("entity"),
        F.max(struct("size", "number"))["number"].alias("longest"),
    )
    return materialize(
        lookup_join(mentions, entities, ["kind", "value"], "inner")
        .drop("value", "size")
        .distinct()
    )


def _bloom_prefilter_terms(df: DataFrame, terms: DataFrame) -> DataFrame:
    """Prefilter ``df`` to ``terms`` before a shuffle, using a bounded-size Bloom filter. False positives may remain."""
    block = pmod(xxhash64("term"), lit(_FILTER_BLOCKS))
    bit = call_function("shiftleft", lit(1).cast("long"), pmod(F.hash("term"), lit(64)))
    bloom = terms.groupBy(block.alias("block")).agg(bit_or(bit).alias("bits"))
    return df.join(
        broadcast(bloom),
        (block == col("block")) & (col("bits").bitwiseAND(bit) != 0),
        "left_semi",
    )


def _find_disclosing_terms(
    docs: DataFrame, texts: DataFrame, disclosure: float
) -> DataFrame:
    """Return the disclosing ``terms`` per text ``digest``. ``texts`` holds the distinct texts with identifiers."""
    n_texts, partial_counts = _count_document_frequencies(docs)
    mentions = _find_entity_mentions(texts)

    def is_disclosing(cooccurrences: Column | int, entity_count_col: str) -> Column:
        information_content = log(n_texts / col(entity_count_col))
        discounted_count = cooccurrences - 1 + col("back_off") / col("n_term")
        mutual_information = information_content + log(discounted_count / col("n_term"))
        return (mutual_information > 0) & (
            mutual_information >= disclosure * information_content
        )

    # Keep only terms that could disclose their text's most frequent entity, assuming maximum co-occurrence.
    terms_udf = text_udf(
        docs.sparkSession,
        _document_terms,
        "array<struct<term string, likeness double>>",
    )
    kinds = mentions.groupBy("number", "kind").agg(
        F.min("n_entity").alias("fewest"), F.max("n_entity").alias("most")
    )
    text_kinds = kinds.groupBy("number").agg(
        collect_list(struct("kind", "fewest", "most")).alias("kinds")
    )
    text_terms = texts.join(text_kinds, "number").select(
        "number", "kinds", terms_udf("text", "spans").alias("terms")
    )
    occurrences = (
        materialize(text_terms)
        .select("*", inline("kinds"))
        .select(*kinds.columns, inline("terms"))
    )
    term_stats = occurrences.groupBy("term", "kind").agg(
        count("*").alias("n_kind"),
        (count("*") - 1 + F.max("likeness")).alias("back_off"),
        *(F.max(name).alias(name) for name in ("number", "fewest", "most")),
    )
    # ``n_kind`` is a lower bound on document frequency, which prunes most terms before counting the full corpus.
    could_disclose = is_disclosing(least("most", "n_kind"), "most")
    prefiltered = materialize(
        term_stats.withColumn("n_term", col("n_kind"))
        .filter(could_disclose)
        .drop("n_term")
    )
    counts_by_term = _bloom_prefilter_terms(partial_counts, prefiltered).groupBy("term")
    rare_terms = materialize(
        prefiltered.join(
            counts_by_term.agg(rint(F.sum("n")).alias("n_term")), "term"
        ).filter(could_disclose)
    )

    # Terms that occur only once already carry their text's ``number``, so they skip the join.
    repeated_terms = materialize(
        rare_terms.filter(col("n_kind") > 1).select(
            "term", "kind", "n_term", "back_off"
        )
    )
    repeated_occurrences = _bloom_prefilter_terms(
        occurrences.select("term", "kind", "number", "fewest"), repeated_terms
    )
    joined = lookup_join(
        repeated_occurrences, repeated_terms, ["term", "kind"], "inner"
    )
    candidates = materialize(joined).unionByName(
        rare_terms.filter(col("n_kind") == 1).select(joined.columns)
    )

    # If one co-occurrence discloses any entity, it discloses the text's rarest, so no term-entity pairs are needed.
    single_cooccurrence_discloses = is_disclosing(1, "fewest").eqNullSafe(True)
    # Of any two co-occurrences, one is outside the entity's longest text, so a text such as a contact directory
    # only needs a lookup and is never expanded into pairs.
    mentions_outside_longest = mentions.filter(col("number") != col("longest"))
    pairs = pair_up(
        candidates.drop("fewest"), mentions_outside_longest, ["number", "kind"]
    )
    pairs = materialize(pairs.filter(is_disclosing(col("n_entity"), "n_entity")))
    pair_counts = pairs.groupBy(
        "entity", "n_entity", "longest", "kind", "term", "n_term", "back_off"
    ).count()
    pair_counts = flag_members(
        pair_counts,
        candidates.withColumnRenamed("number", "longest"),
        ["longest", "kind", "term"],
        "again",
    )
    disclosing = materialize(
        pair_counts.filter(
            is_disclosing(col("count") + col("again").cast("long"), "n_entity")
        )
    )
    disclosing_occurrences = (
        candidates.filter(single_cooccurrence_discloses).select("number", "term"),
        lookup_join(
            pairs, disclosing.select("entity", "term"), ["entity", "term"], "left_semi"
        ).select("number", "term"),
        disclosing.filter(col("again")).select("longest", "term"),
    )
    terms = (
        reduce(DataFrame.union, disclosing_occurrences)
        .groupBy("number")
        .agg(collect_set("term").alias("terms"))
    )
    return terms.join(texts, "number").select("digest", "terms")


def sanitise(docs: DataFrame, disclosure: float = 0.9) -> DataFrame:
    """Return each input ``row`` as a struct with its text sanitised, plus the replaced ``spans`` of the original text.

    A term and an entity co-occur in every text that contains both, at any distance. Every entity is scored, even if
    only one text mentions it. A term at or above the threshold is disclosing, and is replaced throughout all
    documents that mention the entity. Documents without an identifier are never changed. Spans are ordered by kind,
    with ``term`` last, and then by start offset. Overlapping spans are masked with a single replacement.

    Null texts stay null and have no spans, and long texts are not truncated. Duplicate texts count once, so they do
    not affect the scores. Each input row produces one output row, even with a null or duplicate id, and empty input
    gives empty output. Other columns pass through regardless of their names.
    """
    spark = docs.sparkSession
    identifiers_udf = text_udf(spark, find_identifiers, _SPANS_TYPE)
    with_spans = docs.select(
        struct("*").alias("row"), identifiers_udf("text").alias("spans")
    )
    pii_docs = materialize(
        with_spans.filter(size("spans") > 0).withColumn("digest", _digest("row.text"))
    )
    metadata_cols = {
        "number": monotonically_increasing_id(),
        "size": octet_length("text"),
    }
    texts = materialize(
        pii_docs.select("digest", "row.text", "spans")
        .distinct()
        .withColumns(metadata_cols)
    )
    disclosing_terms = materialize(_find_disclosing_terms(docs, texts, disclosure))

    redact_udf = text_udf(spark, _redact_texts, f"text string, spans {_SPANS_TYPE}")
    redacted = (
        pii_docs.join(disclosing_terms, "digest", "left")
        .withColumn("clean", redact_udf("row.text", "spans", "terms"))
        .select(
            col("row").withField("text", col("clean.text")).alias("row"), "clean.spans"
        )
    )
    return with_spans.filter(size("spans") == 0).unionByName(redacted)


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """Mask texts with ``sanitise``, keeping all rows and columns. Update ``n_chars``, if present, for changed texts."""
    row = col("row")
    if "n_chars" in docs.columns:
        length = F.length("row.text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", when(size("spans") > 0, length).otherwise(row["n_chars"])
        )
    return sanitise(docs).select(row.alias("row")).select("row.*")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the personal data in each document: counts by kind, a hash of the identifier spans, and all spans."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return sanitise(docs).select(
        "row.doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in _IDENTIFIERS
        ),
        sha2(format_spans(filter_spans(*_IDENTIFIERS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def write_sanitised(spark: SparkSession, data_dir: str, output: str) -> None:
    """Write all documents with their personal data masked."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    mask_personal_data(docs).write.parquet(output)
