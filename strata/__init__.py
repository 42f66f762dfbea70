"""strata: Spark jobs for web-log traffic reports, movie-rating recommendation,
collision-event classification and insurance-claim modelling.

Every job is a function over DataFrames (``strata.operators`` and
``strata.plans``) with a thin ``(spark, data_dir)`` wrapper that reads the
Parquet tables of one data folder.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming", "session"]
