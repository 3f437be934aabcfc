-- One row per broker message (topic, partition, offset).
SELECT DISTINCT ON (topic, "partition", "offset") * FROM event_messages
