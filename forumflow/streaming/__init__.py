"""Streaming jobs that process the input tables incrementally as new files arrive.

Each call processes the files that have arrived since the last call with the same ``output_dir``,
and returns the output table. With ``every_seconds``, it keeps polling for new files at that interval
until its query, which is named after its output folder, is stopped.

Captures can be logged days late, so no stream uses a watermark or drops late rows. Streams that only
need to deduplicate check against their own output and are stateless. For the others, state grows
with the number of IDs seen.
"""
