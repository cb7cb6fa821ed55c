"""Brute-force DuckDB reference queries for some corpus jobs. Tests compare each job's output against its query."""

_LOWER_CASE = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

CONTAMINATION_SQL = rf"""
WITH items AS (
  SELECT item_id, regexp_extract_all({_LOWER_CASE}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM benchmark),
texts AS (
  SELECT doc_id, regexp_extract_all({_LOWER_CASE}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM documents),
item_windows AS (
  SELECT item_id, width, words[start:start + width - 1] AS content
  FROM (SELECT *, least(len(words), 13) AS width, unnest(range(1, greatest(len(words) - 11, 2))) AS start FROM items)
  WHERE width > 0),
text_windows AS (
  SELECT doc_id, start, words[start:start + width - 1] AS content
  FROM (SELECT *, unnest(range(1, len(words) + 1)) AS start FROM texts), (SELECT DISTINCT width FROM item_windows)),
hits AS (
  SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS item_ids
  FROM (
    SELECT doc_id, item_id, unnest(range(start, start + width)) AS word
    FROM text_windows JOIN item_windows USING (content))
  GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
  sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
  coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
"""

NEAR_DUPLICATE_GROUPS_SQL = rf"""
WITH RECURSIVE texts AS (
  SELECT doc_id, regexp_extract_all({_LOWER_CASE}, '[^\x20\x09-\x0D]+') AS words FROM documents),
shingles AS (
  SELECT DISTINCT doc_id, array_to_string(words[start:start + 1], ' ') AS shingle
  FROM (SELECT *, unnest(range(1, greatest(len(words), 2))) AS start FROM texts WHERE len(words) > 0)),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
links AS (
  SELECT one, other
  FROM (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
    FROM shingles AS a JOIN shingles AS b USING (shingle) GROUP BY ALL)
  JOIN sizes AS a ON a.doc_id = one JOIN sizes AS b ON b.doc_id = other
  WHERE 100 * shared >= 80 * (a.n_shingles + b.n_shingles - shared)),
reached AS (
  SELECT doc_id, doc_id AS target FROM texts
  UNION
  SELECT doc_id, other FROM reached JOIN links ON target = one)
SELECT doc_id, n_shingles, min(target) AS component_id, doc_id = min(target) AS kept
FROM reached JOIN sizes USING (doc_id)
GROUP BY doc_id, n_shingles
"""
