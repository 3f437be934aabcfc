-- Each landed message passed on once: one row per (topic, partition, offset).
SELECT DISTINCT ON (topic, "partition", "offset") * FROM event_messages
