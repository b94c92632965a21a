"""Streaming jobs that process the input tables incrementally as files arrive.

Each job stores its checkpoints and tables in ``output_dir`` and resumes from there. It processes the available
files in micro-batches of ``files_per_batch`` and returns its table; if ``every`` is set to a trigger interval such
as ``"1 minute"``, it keeps polling instead. No job uses a watermark, because results and redeliveries can
arrive arbitrarily late and must not be dropped.
"""
