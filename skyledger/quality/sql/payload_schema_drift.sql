-- uses: message_fields, wire_fields
WITH seen AS (
    SELECT
        msg_offset,
        name,
        CASE
            WHEN kind = 'VARCHAR' THEN 'string'
            WHEN regexp_full_match(text, '-?\d+') THEN 'integer'
            WHEN kind = 'DOUBLE' THEN 'decimal'
            ELSE lower(kind)
        END AS json_type
    FROM message_fields
    UNION ALL
    SELECT msg_offset, name, 'absent'
    FROM (SELECT msg_offset, unnest((SELECT list(name) FROM wire_fields)) AS name FROM message_objects)
    ANTI JOIN message_fields USING (msg_offset, name)
    UNION ALL
    SELECT msg_offset, '', 'unreadable' FROM topic_messages ANTI JOIN message_objects USING (msg_offset)
)
SELECT
    name AS field_name,
    json_type,
    count(*) AS messages,
    min(msg_offset) AS first_offset,
    max(msg_offset) AS last_offset,
    CASE json_type
        WHEN 'string' THEN declared = 'text'
        WHEN 'integer' THEN declared <> 'text'
        WHEN 'decimal' THEN declared = 'double'
    END IS TRUE AS conforms
FROM seen LEFT JOIN wire_fields USING (name)
GROUP BY name, json_type, declared
