"""End-to-end jobs.  Each takes ``(spark, data_dir)`` where ``data_dir`` holds
the input tables as Parquet (``topic_messages``, ``archive_lines``, ``menu``,
``store_master``) and returns the job's result as a DataFrame."""
