"""Ready-to-run jobs that read from a data directory containing one ``<table>.parquet`` per table.

Each job is a function that takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write
tables also accept an output ``folder``. Pass the same folder again to resume; by default, a new one is created under
``spark.checkpoint.dir``.
"""
