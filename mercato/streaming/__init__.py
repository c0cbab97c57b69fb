"""Structured Streaming jobs that reuse the batch operators.

Every job reads its log as a file stream, keeps a checkpoint, and writes
through ``foreachBatch`` with output keyed by the micro-batch id, so a batch
replayed after a restart overwrites its own output instead of adding to it.
"""
