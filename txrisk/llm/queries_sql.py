"""DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

# Assumes pages have no canonical link or redirect, so each verdict depends only on the page's URL.
URL_VERDICTS = """
WITH rules(domain, prefix, verdict) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
           ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
), urls AS (
    SELECT page_id,
           translate(part.host, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           part.path,
           [p FOR p IN string_split(part.query, '&')
            IF p <> '' AND NOT regexp_matches(p, '^(utm_\\w+|fbclid|gclid|msclkid)=')] AS parameters
    FROM (
        SELECT page_id, regexp_extract(
            coalesce(url, ''), '://([^/?#]*)([^?#]*)\\??([^#]*)', ['host', 'path', 'query']
        ) AS part
        FROM pages
    )
)
SELECT page_id, host, path, domain || prefix AS rule, coalesce(verdict, 'allow') AS verdict,
       CASE WHEN host <> ''
            THEN concat_ws('?', host || path, nullif(array_to_string(parameters, '&'), ''))
       END AS alias_group
FROM urls LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(domain || prefix) DESC) = 1
"""
