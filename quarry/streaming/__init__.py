"""Incremental jobs on Structured Streaming.

Each job reads a table folder as a stream of files, keeps its aggregates in
Spark's checkpointed state store (no watermark, so late rows still update
the state they belong to), and hands every micro-batch's changed keys to a
:class:`~quarry.streaming.keyed_table.KeyedTable`.  Restarting a job with the
same checkpoint and table folders resumes from the saved progress: committed
batches are not read again, and a batch that was cut short is replayed into
the same batch folder, so nothing is lost or counted twice.
"""
