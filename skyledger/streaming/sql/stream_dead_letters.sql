-- uses: decoded_messages, wire_fields
WITH nulls AS (
    SELECT
        msg_offset,
        msg_key IS DISTINCT FROM strftime(date_local, '%Y%m%d%H%M%S') || printf('%03d', location_id) AS wrong_key,
        list_value(UNPACK(COLUMNS(* EXCLUDE (msg_offset, appended_at, msg_key))::VARCHAR)) AS texts,
        [text IS NULL FOR text IN texts] AS is_null
    FROM decoded_messages
), judged AS (
    SELECT
        msg_offset,
        array_to_string(list_where((SELECT list(name ORDER BY position) FROM wire_fields), is_null), ',') AS names,
        CASE
            WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'empty'
            WHEN msg_offset NOT IN (SELECT msg_offset FROM message_objects) THEN 'unreadable'
            WHEN list_bool_or(is_null) THEN 'bad_field'
            WHEN wrong_key THEN 'bad_key'
        END AS reason
    FROM nulls JOIN topic_messages USING (msg_offset)
)
SELECT msg_offset, reason, IF(reason = 'bad_field', names, NULL) AS bad_fields FROM judged WHERE reason IS NOT NULL
