"""Structured Streaming jobs over the review feed and the request log.

Every job reads its source with ``readStream``, keeps progress (and running
counts, where it counts) in a checkpoint folder, and upserts each
micro-batch's changed keys into a store table by key.  Replaying a
micro-batch after a restart writes the same values again, so nothing is
lost or counted twice.  No job drops late rows: the results compare arrival
times or keep counts in Spark's state store instead of waiting on a
watermark.
"""
