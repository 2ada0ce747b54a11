"""Ready-to-run jobs. Each takes ``(spark, data_dir)``: a session and the folder
holding the input tables as ``{name}.parquet``, and returns the job's result
as a DataFrame. Jobs that store tables write them under the session's
checkpoint folder (see ``loglens.storage``) and return what they stored."""
