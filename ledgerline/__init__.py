"""ledgerline: sign-up and account analytics for a consumer lending app, on Spark.

The package turns message-topic records, database snapshots, change-capture
messages, text extracts, logs and model inputs into tables with the DataFrame
API, Spark SQL, Structured Streaming and MLlib.

Layout:

- ``sources``: readers for topics, text folders, JSON/delimited lines, JDBC
  tables, IDX digit files and meter files.
- ``functions``: column expressions (UTF-8 handling, local-time text, JSON
  decoding, delimited formatting).
- ``operators``: DataFrame -> DataFrame building blocks (counts, top-k,
  smoothing, sampling).
- ``streaming``: event-time window counts, running counts and runners that
  drive a stream to completion with a checkpoint.
- ``cdc``: change-capture envelopes, typed row images, routing and merged
  current state.
- ``ml``: text classification, digit image preparation and dense/convolution
  network jobs.
- ``sinks``: topic, database and text-folder writers.
- ``plans``: the named jobs, each a function of ``(spark, tables_dir)``.
"""

__all__ = ["session"]
