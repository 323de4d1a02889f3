"""Structured Streaming jobs that update results incrementally as statements arrive.

Each module has a `start_...` function that takes streaming DataFrames from any source and an output
folder, which also holds the checkpoint. Restarting with the same folder resumes from that checkpoint.
A corresponding `stream_...` job replays archived tables through it.

Jobs keep their state in their own stored tables rather than in Spark's state store. As a result there is
no watermark, late data is never dropped, and a job can resume with any number of partitions.
"""
