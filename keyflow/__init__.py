"""keyflow: analytics on keyed record streams and changelog tables, on Spark.

The package turns topic landings (key, value, topic, partition, offset,
timestamp) into tokens, counts, windowed counts, latest-value tables,
per-key histories, as-of enrichments and per-entity movement, as plain
DataFrame functions that run the same way in batch and, where it matters,
as Structured Streaming jobs.

Layout:
  functions/  column expressions (tokenizer, codecs, distances, line rendering)
  sources/    topic readers, consumer positions and sinks
  operators/  DataFrame -> DataFrame building blocks
  plans/      complete jobs over a folder of landed tables
  streaming/  incremental and streaming jobs with checkpoints
"""

__version__ = "0.1.0"
