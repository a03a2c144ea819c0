"""Predefined queries that take a SparkSession and an input directory and return a DataFrame.

Queries that write files create a new directory under ``spark.checkpoint.dir``. To set the output
directory, call the underlying job in ``rimcast.jobs`` or ``rimcast.streaming`` directly.
"""
