"""Session settings sized to the data the jobs read.

Shuffle partitions follow the input size so each task handles about one
advisory partition's worth of rows; adaptive execution then coalesces small
partitions, splits skewed join partitions (a repository holding a large
share of commits) and switches a join to broadcast only when a side's
measured size is under the threshold.
"""

from __future__ import annotations

import math

MIB = 1024 * 1024


def scale_settings(
    input_bytes: int,
    total_cores: int,
    partition_bytes: int = 128 * MIB,
    broadcast_bytes: int = 32 * MIB,
) -> dict[str, str]:
    """Spark settings for jobs reading about ``input_bytes`` on ``total_cores``."""
    partitions = max(2 * total_cores, math.ceil(input_bytes / partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(2 * partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.autoBroadcastJoinThreshold": str(broadcast_bytes),
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(broadcast_bytes),
    }
