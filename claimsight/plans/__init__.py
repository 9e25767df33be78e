"""End-to-end jobs.  Each ``*_job(spark, data_dir)`` reads the input tables of
``data_dir`` and returns the job's result as a DataFrame."""
