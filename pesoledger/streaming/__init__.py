"""Streaming jobs that incrementally update stored tables as extract files arrive.

Each job processes all new files, stops, and returns its table. Rerunning it on the same warehouse
resumes from the checkpoint. Late rows are always included, so no watermark is set. Unbounded state
is kept in stored tables rather than in the executors' state store.
"""
