"""Structured Streaming jobs over landed snapshot entries.

Each job reads entries as a file stream with a declared schema and processes
micro-batches in ``foreachBatch``. Every micro-batch writes its results to one
folder named after the batch id and computes them against state written by
earlier batches only, so a batch replayed after a failure rewrites identical
output: together with the stream checkpoint this gives exactly-once results
across restarts.
"""
