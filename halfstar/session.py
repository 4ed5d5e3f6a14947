"""SparkSession configuration tuned for these jobs. Results do not depend on these settings."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    # Use a shuffled hash join to avoid a sort when joining ratings to a user or item table with small partitions.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Late data is never dropped, so streaming state never expires and must be able to grow beyond the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# In local mode, planning and compiling many small stages dominates the runtime. These settings reduce that overhead.
_LOCAL_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m",
}


def get_session() -> SparkSession:
    """Get or create a session. Configuration passed to spark-submit takes precedence over `DEFAULT_CONF`."""
    spark = SparkSession.builder.getOrCreate()
    sc, defaults = spark.sparkContext, DEFAULT_CONF
    if is_local(spark):
        # Streaming queries keep a state store per partition, and the default of 200 is far too many for one machine.
        defaults = DEFAULT_CONF | {
            "spark.sql.shuffle.partitions": str(sc.defaultParallelism)
        }
    for key, value in defaults.items():
        if not sc.getConf().contains(key):
            spark.conf.set(key, value)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def create_local_session(
    cores: int | str = "*", shuffle_partitions: int = 8, memory: str = "4g"
) -> SparkSession:
    """Create a local-mode session for notebooks and tests."""
    resource_conf = {
        "spark.sql.shuffle.partitions": shuffle_partitions,
        "spark.driver.memory": memory,
    }
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .config(map=_LOCAL_CONF | resource_conf)
        .getOrCreate()
    )


@contextmanager
def settings(spark: SparkSession, changed: dict[str, str]) -> Iterator[None]:
    """Temporarily override session configuration. Keys already at the requested value are neither set nor restored."""
    previous = {
        key: old
        for key, new in changed.items()
        if (old := spark.conf.get(key, None)) != new
    }
    for key in previous:
        spark.conf.set(key, changed[key])
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
