-- The messages whose value is a strict JSON object. DuckDB alone would let bare NaN and trailing commas pass.
SELECT msg_offset, body
FROM (SELECT msg_offset, try(decode(msg_value)) AS body FROM topic_messages)
WHERE try(json_type(body)) = 'OBJECT'
  AND NOT regexp_matches(regexp_replace(body, '"([^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}]')
