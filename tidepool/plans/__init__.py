"""End-to-end jobs. Each job has a DataFrame-level function (inputs in, result
out) and a ``*_job(spark, tables_dir, ...)`` entry that reads the tables under
``tables_dir``, performs the job's writes and returns its result."""
