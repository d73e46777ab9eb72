"""Warehouse batch jobs, with one package per subject area.

Each job takes a SparkSession and a source directory and returns a DataFrame. Jobs that write tables also
accept ``warehouse_dir``; if it is omitted, they write to a new directory in the shared scratch space.
Most jobs have an accompanying ``.sql`` file with an equivalent reference query, which the tests use
to verify the job's output.
"""
