"""carelake: Spark jobs that turn clinical encounters and observations into analysis-ready tables.

Packages:

* ``carelake.functions``: Column expressions over packed observation strings, and SQL functions;
* ``carelake.operators``: DataFrame operators (extract joins, report decoding, ordered scans,
  co-occurrence counts, group resolution, current-state merges);
* ``carelake.sources``: declared table schemas, Parquet and JDBC sources, sinks;
* ``carelake.plans``: the jobs, each ``job(spark, base_dir) -> DataFrame``;
* ``carelake.streaming``: Structured Streaming jobs with checkpoints;
* ``carelake.catalog``: every job by name (``python -m carelake`` runs one).
"""
