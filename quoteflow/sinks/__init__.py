"""Sinks: partitioned files, keyed merge targets, JDBC, Kafka and the console."""
