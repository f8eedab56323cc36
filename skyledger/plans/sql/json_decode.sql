-- uses: unpacked_messages
SELECT
    msg_offset,
    msg_offset IN (SELECT msg_offset FROM message_objects) AS readable,
    * EXCLUDE (msg_offset, appended_at, msg_key)
FROM unpacked_messages
