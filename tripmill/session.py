"""Spark session setup for the CLI. The library itself works with any session."""

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

# Applied only when not already set by the cluster or `spark-submit`.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Keep streaming state, which can hold days of trips, off the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}
# Defaults that must be set at session startup. Jobs run the same plans for every month or batch.
STARTUP_SETTINGS = {
    # One load nearly fills the default 100-entry codegen cache, so the next would recompile many classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Streaming queries run in cloned sessions, which share generated code only if they share a class loader.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of each column costs several calls into the JVM.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_or_create_session(app_name: str) -> SparkSession:
    """Return the active session, or create one with `DEFAULT_SETTINGS` and `STARTUP_SETTINGS`."""
    active_session = SparkSession.getActiveSession()
    if active_session:
        return active_session
    conf = SparkContext.getOrCreate(SparkConf().setAppName(app_name)).getConf()
    defaults = {
        key: value
        for key, value in (DEFAULT_SETTINGS | STARTUP_SETTINGS).items()
        if not conf.contains(key)
    }
    return SparkSession.builder.config(map=defaults).getOrCreate()
