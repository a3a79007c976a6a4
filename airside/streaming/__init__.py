"""Structured Streaming jobs.

Each ``*_stream`` function returns a ``DataStreamWriter``: choose a trigger and start it. Each
``run_stream_*`` function replays a recorded feed through that stream and returns the final table.
No stream has a watermark, because rows may arrive days late and must not be dropped.
"""
