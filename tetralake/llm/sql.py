"""Brute-force DuckDB reference queries for results that can be fully expressed in SQL."""

_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_LOWERCASE_SQL = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

WORD_PAIR_COMPONENTS = f"""WITH RECURSIVE
sets AS (
    SELECT doc_id, if(len(words) < 2, words, list_distinct(
        [words[n] || ' ' || words[n + 1] FOR n IN range(1, len(words))])) AS shingles
    FROM (SELECT doc_id, {_WORDS_SQL} AS words
          FROM (SELECT doc_id, {_LOWERCASE_SQL} AS text FROM documents))),
postings AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT a.doc_id AS src, b.doc_id AS dst
    FROM postings a JOIN postings b USING (shingle)
    WHERE 100 * least(a.size, b.size) >= 80 * greatest(a.size, b.size)
    GROUP BY src, dst, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sets
    UNION SELECT doc_id, dst FROM reached JOIN links ON other = src)
SELECT doc_id, len(shingles) AS n_shingles, min(other) AS component_id,
       doc_id = component_id AS kept
FROM sets JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles"""

WORDS_OUTSIDE_REPEATS = f"""WITH
texts AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 33)) AS start, unnest(
        [array_to_string(words[n:n + 34], ' ') FOR n IN range(1, len(words) - 33)]) AS content
    FROM texts),
covered AS (
    SELECT DISTINCT doc_id, unnest(range(start, start + 35)) AS place
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY content) > 1)),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(1, len(words) + 1)) AS place
          FROM texts)
    ANTI JOIN covered USING (doc_id, place) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, n_words - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)"""
