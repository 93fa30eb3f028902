"""streamtally: message-stream analytics on Spark.

Decodes Kafka-style topic dumps (CSV and JSON messages), checks attempt events
against a rules table, keeps running counts, detects stalls in sensor readings
over sliding windows and builds success-rate leaderboards. Every operator is a
lazy ``DataFrame -> DataFrame`` function built from Spark SQL expressions, so the
same logic serves stored tables and Structured Streaming queries.
"""

__version__ = "0.1.0"
