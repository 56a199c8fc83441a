"""vidlake: a Spark-native ELT and analytics library for video-platform data.

Landed API responses (channel, playlist, video and comment-thread pages) are
flattened into typed daily snapshot rows, published as JSON messages on a topic,
loaded incrementally into a date-partitioned Parquet lake with Structured
Streaming, and published per day to catalog tables.  On top of the lake sit
history, ranking, profiling, data-quality and sketching operators.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions; I/O lives in :mod:`vidlake.sources` and the end-to-end jobs in
:mod:`vidlake.plans`.
"""

__version__ = "0.1.0"
