"""Streaming jobs that incrementally update a stored table as input files arrive.

Each job takes a session, the input directory, an ``output_dir`` and a ``TriggerConfig``. By default
it processes all available input, returns the table and stops; rerun it with the same ``output_dir``
to resume from the checkpoint. No job sets a watermark, because late data must never be dropped.
"""
