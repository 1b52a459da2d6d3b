"""Jobs over a folder of stage tables, each ``(spark, tables_dir) -> DataFrame``."""
