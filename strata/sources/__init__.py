"""Readers with explicit schemas for the workloads' raw tables."""

from strata.sources.tables import (
    ACCESS_LOG_SCHEMA,
    CLAIMS_CATEGORICAL,
    CLAIMS_COLUMNS,
    CLAIMS_NUMERIC,
    CLAIMS_SCHEMA,
    COLLISION_FEATURES,
    COLLISIONS_SCHEMA,
    RATINGS_SCHEMA,
    TAG_SCORES_SCHEMA,
    TAGS_SCHEMA,
    balance_partitions,
    read_log_lines,
    read_table,
    read_with_schema,
    stream_source_path,
    table_path,
)

__all__ = [
    "ACCESS_LOG_SCHEMA", "CLAIMS_CATEGORICAL", "CLAIMS_COLUMNS", "CLAIMS_NUMERIC",
    "CLAIMS_SCHEMA", "COLLISION_FEATURES", "COLLISIONS_SCHEMA", "RATINGS_SCHEMA",
    "TAG_SCORES_SCHEMA", "TAGS_SCHEMA", "balance_partitions", "read_log_lines", "read_table", "read_with_schema",
    "stream_source_path", "table_path",
]
