"""Jobs over a data folder: each query function takes ``(spark, data_dir)``."""
