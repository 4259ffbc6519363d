"""Session settings and the shared folder used for checkpoints and intermediate topics."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

#: Settings every rillet job expects: UTC wall clock (timestamps are UTC instants),
#: adaptive execution for runtime re-planning of joins, partition counts and skewed
#: partitions, JSON objects that repeat a field (the last one counts), and RocksDB for streaming
#: state that can grow past executor memory, with its changes kept so that they can be read.
#: Set ``spark.sql.shuffle.partitions`` for the largest stage before the first run of a
#: stateful streaming application: its state is split into that many partitions for
#: the life of the checkpoint.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "rillet",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings.

    ``master`` is left to the cluster manager when None.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Streaming checkpoints, upsert sinks and intermediate topics of the jobs live below it,
    so they survive the loss of any executor. Raises when the setting is absent.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors")
    return root.rstrip("/")


def app_dir(spark: SparkSession, app_id: str) -> str:
    """Folder for one streaming application: its checkpoints and stores."""
    return f"{checkpoint_root(spark)}/rillet-apps/{app_id}"


def fresh_app_id(name: str) -> str:
    """An application id that no earlier run has used, for one-off runs."""
    return f"{name}-{uuid.uuid4().hex[:12]}"
