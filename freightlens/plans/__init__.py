"""Named jobs over a folder of booking tables.

Each function takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` and returns the job's result as a DataFrame. Jobs that must
store tables write them under the session's shared folder
(``spark.checkpoint.dir``).
"""
