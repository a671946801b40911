"""End-to-end jobs that read a store, apply operators and write any persistent output.

A report takes ``(spark, data_dir)`` and optional settings, returns a DataFrame and never writes to
``data_dir``. Reports that write output take an ``out_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Reports that can be expressed in SQL have an equivalent ``<name>.sql`` alongside.

``routine`` contains the store maintenance jobs, and ``monitors`` contains the streaming monitoring jobs.
"""
