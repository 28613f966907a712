"""End-to-end jobs over a folder of stored tables: ``job(spark, tables_dir) -> DataFrame``."""
