"""End-to-end jobs over a folder of tables.

Every job is a function ``(spark, tables_dir) -> DataFrame`` that reads the
tables it needs from ``tables_dir`` (one ``<table>.parquet`` dataset per
table) and returns its result lazily.  Jobs that write data (landed tables,
checkpoints, models) put it in a new folder under the session's shared
checkpoint folder.  SQL constants next to a job state the same result in
portable SQL over the tables, for testing the job against another engine.
"""
