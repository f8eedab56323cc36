-- Posts and CSV lines with the texts of their 21 fields, and the names of those that fail the type check.
-- uses: post_fields, csv_fields
WITH fields AS (
    SELECT 'post' AS source, post_id AS id, position, name, declared, text FROM post_fields
    UNION ALL
    SELECT 'csv', line_id, position, name, declared, text FROM csv_fields
), checked AS (
    SELECT
        *,
        TRY_CAST(text AS DECIMAL(38, 18)) AS exact,
        CASE
            WHEN declared = 'text' THEN text IS NOT NULL
            WHEN NOT regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN false
            WHEN declared = 'double' THEN isfinite(TRY_CAST(text AS DOUBLE))
            WHEN declared = 'int' THEN exact = TRY_CAST(exact AS INT)
            ELSE exact = TRY_CAST(exact AS BIGINT)
        END AS passes
    FROM fields
)
SELECT
    source,
    id,
    list(text ORDER BY position) AS texts,
    coalesce(string_agg(name, ',' ORDER BY position) FILTER (passes IS NOT TRUE), '') AS errors
FROM checked
GROUP BY source, id
