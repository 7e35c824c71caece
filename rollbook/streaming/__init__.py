"""Structured Streaming jobs that incrementally update output tables as files arrive.

Each job processes the new files in an input table's folder, stops, and returns its output table. Run it
again with the same ``output_dir`` to resume from the checkpoint. Results do not depend on how the rows
are split into micro-batches.
"""
