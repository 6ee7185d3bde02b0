"""Structured Streaming jobs that update their results incrementally.

Late data is never dropped, so no job sets a watermark. Each job stores its checkpoint and tables in one output
directory. Tables track their last merged batch ID, so reprocessing a micro-batch after a restart is idempotent.
"""
