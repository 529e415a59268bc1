"""Grain-silo telemetry analytics on Apache Spark.

Layers, lowest first: ``functions`` provides column expressions; ``operators``, ``registry`` and ``models``
transform DataFrames; ``sources`` reads and writes them; ``jobs`` and ``streaming`` contain the schedulable
batch jobs and streaming services; and ``plans`` contains predefined queries over a folder of tables.
"""

__version__ = "0.1.0"
