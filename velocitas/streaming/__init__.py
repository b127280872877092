"""Structured Streaming versions of the scoring and monitoring jobs.

Every job reads its table as a file stream, keeps its progress and state in a
checkpoint below a work folder, and writes through ``foreachBatch`` into
batch-numbered partitions, so a replayed micro-batch overwrites its own output
instead of adding to it.  Calling a job again with the same work folder
resumes from the checkpoint: new input is processed once, old input is not
processed again.
"""
