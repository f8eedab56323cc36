SELECT msg_offset, try(decode(msg_key)) AS msg_key, try(decode(msg_value)) AS msg_value FROM topic_messages
