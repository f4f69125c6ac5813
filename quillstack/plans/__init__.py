"""Jobs over the delivered tables. Each public job takes ``(spark, data_dir)``
where ``data_dir`` holds one ``<table>.parquet`` per input table."""
