"""adstream: Spark jobs for a car-classifieds site.

The package turns raw ad traffic (click and view events), landed broker
messages and landed search-result pages into typed tables and reports:
click-through rates, new-listing detection, listing state, user activity
and co-viewing.  Every job is a DataFrame or Structured Streaming plan;
nothing is collected to the driver.

Layout
------
functions/  Column expressions (JSON decoding, text normalisation, time).
sources/    Table readers and sinks (Parquet folders, JDBC, Kafka envelopes).
operators/  DataFrame -> DataFrame transformations, batch and streaming.
streaming/  Long-running jobs: ingestion, windowed counts, stateful feeds.
plans/      One job per report, taking (spark, tables_dir, **parameters).
"""

__version__ = "0.1.0"
