"""Structured Streaming jobs over arriving files of photo or text lines.

Every job reads new files from a folder with ``readStream`` and writes each
micro-batch through ``foreachBatch`` into a folder named after the batch's
epoch id, overwriting it. Spark records which files belong to which epoch in
the checkpoint before running it, so after a stop the same epoch is replayed
with the same files and simply rewrites its own folder: no row is lost or
written twice, however often the job is stopped and restarted.
"""
