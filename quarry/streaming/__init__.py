"""Structured Streaming runners for listing files: bronze ingestion, history dedupe, per-file loads,
validation logs and the bronze-to-silver stream.

Every runner reads a landing folder (or a bronze table) as a checkpointed file stream and handles each
micro-batch with ``foreachBatch``. A batch writes only into its own ``batch_id=N`` folders, in overwrite mode,
and compares itself only with folders of earlier batches, so a replayed or restarted batch reproduces its own
output and never duplicates rows.
"""
