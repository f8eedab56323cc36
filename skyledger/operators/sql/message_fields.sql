-- The last value of each top-level field of each message, as text and with its JSON type.
-- uses: message_objects
SELECT msg_offset, field.key AS name, field.type AS kind, field.value ->> '$' AS text
FROM message_objects, json_each(try(body::JSON)) AS field
QUALIFY row_number() OVER (PARTITION BY msg_offset, field.key ORDER BY field.id DESC) = 1
