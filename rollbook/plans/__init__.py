"""Reporting jobs, composed from operators, sources and sinks.

Each job takes a Spark session and a source. The source is either the input tables directory, or a ``Tables``
or ``Records`` instance to override the inputs or rules or to select a single course. Jobs that write output
also accept an ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
