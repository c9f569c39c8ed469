-- The result topic replayed as is, key as text.
SELECT "partition", "offset", key::VARCHAR AS key, timestamp AS ts, value FROM result_messages
