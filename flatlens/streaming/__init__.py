"""Structured Streaming jobs.

Each job processes the data added to ``data_dir`` since its last run with the same ``output_dir``
and returns the current state of its table. Input may be duplicated or arrive arbitrarily late, so
no job uses a watermark.
"""
