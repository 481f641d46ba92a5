"""Structured Streaming jobs that incrementally update tables as Parquet files arrive in a directory.

No job uses a watermark, so late data is never dropped. Each job commits a micro-batch's changes together with its
batch ID, so a restart neither loses nor duplicates rows. Each ``stream_*`` job has a ``current_*`` function that
reads its table and can be called from another application while the stream is running.
"""
