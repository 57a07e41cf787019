"""Structured Streaming jobs: reports as run manifests land, feed pages as
they are fetched, and chat requests as messages arrive.

Each job reads its source folder with ``readStream`` and processes
micro-batches with ``foreachBatch``. Every write a batch makes is idempotent
(partition overwrite or keyed append), so a batch replayed after a failure,
or a restart from the checkpoint, neither skips nor repeats work.
"""
