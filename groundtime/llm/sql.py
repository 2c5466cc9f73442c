"""DuckDB reference SQL that tests use to validate the corpus queries with exact results."""

_LOWERCASE_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_ALPHANUMERIC_WORDS = (
    rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_OVERLAP = f"""
    WITH docs AS (SELECT doc_id, {_ALPHANUMERIC_WORDS} AS words FROM documents),
    items AS (SELECT item_id, {_ALPHANUMERIC_WORDS} AS words FROM benchmark),
    windows AS (
        SELECT item_id, unnest([words[i:i + 9] FOR i IN range(1, greatest(len(words) - 8, 2))]) AS passage
        FROM items WHERE len(words) > 0),
    places AS (
        SELECT doc_id, unnest(range(1, len(words) - n + 2)) AS first_word,
            unnest([words[i:i + n - 1] FOR i IN range(1, len(words) - n + 2)]) AS passage
        FROM docs, (SELECT DISTINCT len(passage) AS n FROM windows)),
    hits AS (
        SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS ids
        FROM (SELECT doc_id, item_id, unnest(range(first_word, first_word + len(passage))) AS word
            FROM places JOIN windows USING (passage))
        GROUP BY doc_id)
    SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
        sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
    FROM docs LEFT JOIN hits USING (doc_id)"""

JACCARD_COMPONENTS = rf"""
    WITH RECURSIVE docs AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT}, '[^\x20\x09-\x0D]+') AS words FROM documents),
    shingles AS (
        SELECT DISTINCT doc_id, unnest([words[i:i + 3] FOR i IN range(1, greatest(len(words) - 2, 2))]) AS shingle
        FROM docs WHERE len(words) > 0),
    sizes AS (SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id),
    sized AS (SELECT * FROM shingles JOIN sizes USING (doc_id)),
    links AS (
        SELECT a.doc_id, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
        GROUP BY a.doc_id, b.doc_id, a.n, b.n HAVING 100 * count(*) >= 85 * (a.n + b.n - count(*))),
    reached AS (
        SELECT doc_id, doc_id AS other FROM docs
        UNION SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other)
    SELECT doc_id, coalesce(n, 0) AS n_shingles, min(other) AS component_id, count(*) AS component_size
    FROM reached LEFT JOIN sizes USING (doc_id) GROUP BY doc_id, n"""
