"""Streaming jobs that update tables incrementally as files arrive.

Each job reads only unprocessed files and produces the same table as its batch counterpart,
regardless of row order, batch boundaries or restarts. Late data is never dropped, so there are no
watermarks.
"""
