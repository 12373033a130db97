"""Structured Streaming jobs: live daily sales, stock alerts, promotion expiry,
till cart state and continuous checkout posting.

Every job keeps its progress in a checkpoint folder and writes through
``foreachBatch`` into folders keyed by batch id (overwritten on a retry) or a
file sink with its own commit log, so a stop and restart neither loses nor
repeats anything.  Each job also has a ``run_*`` form that drives the stream
to the end of the available input (``availableNow``) and returns the result
as a DataFrame read back from the sink.
"""
