"""Structured Streaming jobs over arriving image records.

Every job reads the record table folder as a file stream with the fixed
record schema. Re-delivered records are dropped by the streaming state store
(``dropDuplicates`` on record_id, kept in the checkpoint), and ``foreachBatch``
writes each micro-batch into its own partition with dynamic overwrite, so a
batch replayed after a failure or a restart replaces itself and adds nothing.
"""
