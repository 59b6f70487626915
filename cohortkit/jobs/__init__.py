"""Ready-to-run jobs. Each takes ``(spark, data_dir)``, reads the landed
extract tables under ``data_dir`` (``<table>.parquet``) and returns a
DataFrame."""
