"""SparkSession setup with the recommended configuration. The jobs also run in any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Parsing 1 MB of shuffled invoice text takes seconds, so spread even small inputs across all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Approximate compression ratio of invoice tables, which the planner needs to decide on broadcast joins.
    "spark.sql.sources.fileCompressionFactor": "10",
    # The JVM does not JIT-compile methods above this size, and stages processing 30 string columns exceed it.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # A single conversion generates about as many classes as this cache holds by default.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The streaming queries never evict keys, so store their state on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Recording the call site of every column makes building the parsers' plans several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def start_session(
    app_name: str = "billwright", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the recommended settings, overridden by ``settings``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**RECOMMENDED_SETTINGS, **(settings or {})})
        .getOrCreate()
    )
