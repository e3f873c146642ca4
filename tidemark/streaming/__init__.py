"""Structured Streaming jobs over arriving feed files.

Every job keeps its progress in a streaming checkpoint, so a restart resumes
at the first unprocessed file.  Stateful table updates go through
``foreachBatch`` into the same idempotent layer jobs the batch schedule uses:
re-running a micro-batch after a stop changes nothing.
"""
