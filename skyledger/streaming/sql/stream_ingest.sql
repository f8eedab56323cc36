-- uses: decoded_messages
SELECT * EXCLUDE (msg_offset, appended_at) FROM decoded_messages
