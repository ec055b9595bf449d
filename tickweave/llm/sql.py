"""DuckDB statements of the queries that SQL can express. The tests compare the two."""

# Without the checksum, for which DuckDB has no function.
SHARD_LAYOUT = """
WITH sized AS (SELECT doc_id, (coalesce(strlen(text), 0) + 16)::BIGINT AS size FROM documents),
laid AS (SELECT *, sum(size) OVER (ORDER BY doc_id) - size AS start, sum(size) OVER () AS total FROM sized),
cut AS (SELECT *, ((2 * start + size) * 40 // (2 * total))::INTEGER AS shard FROM laid)
SELECT doc_id, size, shard, row_number() OVER shards - 1 AS slot,
       (start - min(start) OVER shards)::BIGINT AS byte_offset
FROM cut WINDOW shards AS (PARTITION BY shard ORDER BY doc_id)
"""

URL_VERDICTS = """
WITH rules(rule_host, rule_path, verdict) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'), ('example.com', '/de/', 'block'),
           ('org', '/fr/', 'allow')
),
parts AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict
FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule_host || rule_path) DESC) = 1
"""
