"""Structured Streaming jobs that update lake tables as data arrives.

Each ``start_`` function takes a stream and a lake, and checkpoints to the lake, so a restart
resumes where it stopped. By default it processes the available data and terminates; pass a
``trigger`` such as ``{"processingTime": "1 minute"}`` to keep it running.

No job sets a watermark: imports are corrected years later, and late data must never be dropped.

The jobs called as ``job(spark, data_dir, lake_dir=...)`` run these streams on the input files that
are new since their last run, ``files_per_batch`` at a time. They read the table in ``data_dir``, or
the table of the same name in ``arrivals_dir``.
"""
