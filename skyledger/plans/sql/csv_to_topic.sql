-- uses: accepted_messages
SELECT * EXCLUDE (source) FROM accepted_messages WHERE source = 'csv'
