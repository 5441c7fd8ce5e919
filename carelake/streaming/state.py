"""RocksDB state store configuration for streams whose state does not fit in the JVM heap."""

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"

ROCKSDB_STATE_CONFIG = {
    f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Upload only each micro-batch's state changes.
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    # An executor may host many state stores, so share one memory limit and disable disk preallocation.
    f"{_STATE_STORE_PREFIX}.rocksdb.boundedMemoryUsage": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.allowFAllocate": "false",
    # Use one state store per partition instead of four for stream-stream joins.
    "spark.sql.streaming.join.stateFormatVersion": "3",
}
