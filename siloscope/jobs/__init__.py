"""Batch jobs that read from ``InputTables`` and commit their outputs to a ``TableStore``."""
