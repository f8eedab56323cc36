-- For each CSV line of 21 fields: the text of every field, null if it is empty and not the city.
-- uses: wire_fields
WITH split AS (
    SELECT line_id, regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS fields FROM csv_lines
), cells AS (
    SELECT line_id, generate_subscripts(fields, 1) AS position, unnest(fields) AS cell FROM split WHERE len(fields) = 21
), unquoted AS (
    SELECT line_id, position, IF(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell) AS text FROM cells
)
SELECT line_id, position, name, declared, IF(name = 'city', text, nullif(text, '')) AS text
FROM unquoted JOIN wire_fields USING (position)
