"""Jobs over the project tables.  Each job is a function ``(spark, data_dir) -> DataFrame``."""
