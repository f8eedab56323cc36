-- uses: decoded_messages
SELECT msg_offset, date_utc, date_local FROM decoded_messages
