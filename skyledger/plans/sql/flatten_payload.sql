-- uses: unpacked_messages
SELECT * EXCLUDE (msg_offset, appended_at) FROM unpacked_messages
