"""Session settings the feeds are planned for.

The plans leave join strategy and partition sizing to adaptive execution; these settings
make that explicit. They are SQL settings that can be changed on a running session.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED = {
    # Re-plan at stage boundaries from measured sizes: pick broadcast joins for sides
    # that turn out small, coalesce small shuffle partitions, split skewed ones.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A partition is skewed above 5x the median and 256 MB; it is split into ~128 MB
    # pieces, so one workbook holding a third of all cells still spreads over many tasks.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256MB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128MB",
    # Runtime Bloom filters prune the cell scan before the joins to changed entities.
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    # Scan splits of 128 MB keep each task's input within executor memory.
    "spark.sql.files.maxPartitionBytes": "128MB",
}


#: Input for one shuffle partition before adaptive execution merges small ones
PARTITION_BYTES = 64 << 20
INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def apply_recommended(spark: SparkSession, input_bytes: int | None = None) -> None:
    """Set the recommended settings that the session has not set already.

    With the size of the largest input, shuffles also start with enough partitions for it;
    adaptive execution merges those that turn out small.
    """
    settings = dict(RECOMMENDED)
    if input_bytes is not None:
        settings[INITIAL_PARTITIONS] = str(max(200, -(-input_bytes // PARTITION_BYTES)))
    for key, value in settings.items():
        if spark.conf.get(key, None) in (None, ""):
            spark.conf.set(key, value)
