"""Incremental jobs built on Structured Streaming.

The jobs read files as they land, keep their state in the checkpoint folder
(RocksDB state store), and write a table through ``foreachBatch``. A restart
with the same checkpoint resumes from the last committed batch; a batch that
was cut short is replayed, and the sinks are written so that a replay gives the
same table.
"""
