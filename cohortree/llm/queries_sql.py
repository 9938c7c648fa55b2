"""Brute-force DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _lower(expr: str) -> str:
    return f"translate({expr}, '{_UPPER}', '{_UPPER.lower()}')"


NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE sets AS (
    SELECT doc_id, list_distinct([array_to_string(words[i + 1:i + 5], ' ')
                                  FOR i IN range(greatest(len(words) - 4, sign(len(words))))]) AS shingles
    FROM (SELECT doc_id, {_WORDS} AS words FROM (SELECT doc_id, {_lower("text")} AS text FROM documents))
), postings AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other FROM postings a JOIN postings b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS origin FROM documents UNION SELECT other, origin FROM reached JOIN links USING (doc_id)
)
SELECT doc_id, len(shingles) AS n_shingles, min(origin) AS component_id
FROM sets JOIN reached USING (doc_id) GROUP BY ALL
"""

URL_VERDICTS = f"""
WITH rules (verdict, site, prefix) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'), ('allow', 'www.example.com', '/en/'),
           ('block', 'net', '/es/'), ('block', 'net', '/fr/')
), unwanted (pattern) AS (
    SELECT unnest(['*casino*', '*-bets.*', '*pills*', 'adult-*', '*porn*', 'spam*', 'ads.*', 'ads-*'])
), parts AS (
    SELECT page_id, {_lower("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), fitted AS (
    SELECT *,
           (SELECT arg_max({{'name': site || prefix, 'verdict': verdict}}, length(site || prefix)) FROM rules
            WHERE ends_with('.' || host, '.' || site) AND starts_with(path, prefix)) AS best,
           (SELECT arg_max(pattern, length(pattern)) FROM unwanted
            WHERE ('.' || host) LIKE replace('*.' || pattern, '*', '%')) AS fallback
    FROM parts
)
SELECT page_id, host, path, best.name AS rule,
       coalesce(best.verdict, if(fallback IS NULL, 'allow', 'block')) AS verdict,
       if(best IS NULL, fallback, NULL) AS fallback_rule
FROM fitted
"""

KEPT_WORD_DIGESTS = f"""
WITH words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM (SELECT doc_id, {_WORDS} AS words FROM documents)
), passages AS (
    SELECT *, if(count(*) OVER ahead = 50, string_agg(word, ' ') OVER ahead, NULL) AS passage FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
), judged AS (
    SELECT doc_id, place, word, passage IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS repeats
    FROM passages
), covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS removed FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""

ARCHIVE_RECORDS = f"""
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string(['{_UPPER}234567'[('0b' || bits[i:i + 4])::INT + 1] FOR i IN range(1, 160, 5)], '')
           AS payload_digest,
       if(page_id = original, 'response', 'revisit') AS record_type, nullif(original, page_id) AS refers_to
FROM (SELECT page_id, coalesce(html, '') AS payload, unhex(sha1(payload))::BIT::VARCHAR AS bits,
             min(page_id) OVER (PARTITION BY payload) AS original
      FROM pages)
"""
