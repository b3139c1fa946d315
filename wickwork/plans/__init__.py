"""Batch jobs and reports.

Each takes ``(spark, source, warehouse=None)`` and returns a DataFrame. ``source`` is the read-only
directory of input tables, and ``warehouse`` is the output directory.
"""
