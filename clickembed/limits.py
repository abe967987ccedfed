"""Size thresholds that select a physical execution strategy. They never drop or modify rows.

Each is a Spark config property, so it can be tuned per cluster with ``--conf``.
"""

from dataclasses import dataclass

from pyspark.sql import SparkSession

MIB = 1 << 20


@dataclass(frozen=True)
class ConfigLimit:
    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum lookup table size for a broadcast join; larger tables use a shuffle join with hot keys salted.
BROADCAST_BYTES = ConfigLimit("spark.clickembed.broadcastBytes", 64 * MIB)

# Maximum size of a model or vector table loaded into every Python worker; larger ones stay distributed.
MODEL_BYTES = ConfigLimit("spark.clickembed.modelBytes", 512 * MIB)

# Maximum size of the per-slot weights sent to tasks on each training step; larger ones stay on executors, in blocks.
STEP_BYTES = ConfigLimit("spark.clickembed.stepBytes", 4 * MIB)

# Threads for a task that runs consecutive training steps. These tasks run sequentially, one per job.
STRETCH_THREADS = ConfigLimit("spark.clickembed.stretchThreads", 4)

# Bytes of each operand that one task holds in a tiled multiplication of two large tables.
TILE_BYTES = ConfigLimit("spark.clickembed.tileBytes", 32 * MIB)

# A join key with more rows than this is treated as skewed and spread across several tasks.
HOT_KEY_ROWS = ConfigLimit("spark.clickembed.hotKeyRows", 1_000_000)

# Rows per task for high-cardinality aggregations, where nearly every row has a distinct key.
DISTINCT_ROWS = ConfigLimit("spark.clickembed.distinctRows", 500_000)

# A session with more events than this is split into consecutive segments.
SEGMENT_EVENTS = ConfigLimit("spark.clickembed.segmentEvents", 50_000)
