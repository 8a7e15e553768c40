"""Jobs: each reads the stored tables from a folder, runs one operator chain and
returns a DataFrame. Signatures are ``job(spark, tables_dir, **parameters)``."""
