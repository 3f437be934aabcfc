"""Structured Streaming jobs.

Every job reads landed tables as file streams (or a broker topic), keeps a
checkpoint, and writes through an exactly-once path: the file sink, or
``foreachBatch`` writing into partitions named by the micro-batch id with
dynamic partition overwrite, so a replayed micro-batch replaces its own
output instead of adding to it.
"""
