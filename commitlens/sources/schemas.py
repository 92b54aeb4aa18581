"""Declared schemas of the raw mirror tables and their landed extracts.

Every field is nullable: key constraints are checked by the quality
operators after a load, never enforced on read.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

REPOSITORY_SCHEMA = StructType(
    [
        StructField("id", LongType()),
        StructField("name", StringType()),
        StructField("full_name", StringType()),
        StructField("description", StringType()),
        StructField("fork", BooleanType()),
        StructField("archived", BooleanType()),
        StructField("homepage", StringType()),
        StructField("language", StringType()),
        StructField("default_branch", StringType()),
        StructField("created_at", TimestampNTZType()),
        StructField("watchers_count", LongType()),
        StructField("forks_count", LongType()),
        StructField("owner_id", LongType()),
        StructField("private", BooleanType()),
        StructField("_fivetran_synced", TimestampNTZType()),
    ]
)

COMMIT_SCHEMA = StructType(
    [
        StructField("sha", StringType()),
        StructField("repository_id", LongType()),
        StructField("author_name", StringType()),
        StructField("author_email", StringType()),
        StructField("author_date", TimestampNTZType()),
        StructField("committer_name", StringType()),
        StructField("committer_email", StringType()),
        StructField("committer_date", TimestampNTZType()),
        StructField("message", StringType()),
        StructField("_fivetran_synced", TimestampNTZType()),
    ]
)

EXTRACT_ID = StructField("extract_id", LongType())

REPOSITORY_LANDING_SCHEMA = StructType(REPOSITORY_SCHEMA.fields + [EXTRACT_ID])
COMMIT_LANDING_SCHEMA = StructType(COMMIT_SCHEMA.fields + [EXTRACT_ID])

LOAD_MARKS_SCHEMA = StructType(
    [
        StructField("table_name", StringType()),
        StructField("previous_mark", TimestampNTZType()),
    ]
)

# Load marker column written by the loader on every row; it is the row version.
VERSION_COLUMN = "_fivetran_synced"
REPOSITORY_KEY = "id"
COMMIT_KEY = "sha"
