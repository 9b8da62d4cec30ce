"""Business analyses, one subpackage per domain.

Each subpackage has ``analyses.py`` (DataFrame in, DataFrame out; no I/O) and
``jobs.py`` (``job(spark, data_dir)`` functions that read the raw tables, run an
analysis and, where the job publishes a table, write it).
"""
