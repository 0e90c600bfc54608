"""Session helpers: recommended settings and the shared scratch folder."""

from __future__ import annotations

import re
import tempfile
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tidemark.storage import make_run_folder

# Streaming state (windows, de-duplication keys, per-key buffers) lives in
# RocksDB on local disk rather than on the JVM heap, with changelog commits.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Settings every job assumes: UTC for any display of timestamps, adaptive
# execution for runtime partition coalescing, skew splitting and broadcast of
# sides that turn out small at runtime (the size check is done by AQE).
# Sliding windows fan a small shuffle of pane counts out to many windows, so
# coalescing keeps partitions small enough (64 KB) to give that stage every core.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64KB",
    # Broadcast a join side only when its measured size at runtime is small,
    # never on a planner estimate.
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32MB",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.noDataMicroBatches.enabled": "true",
    **STATE_STORE_CONF,
}


def build_session(master: str | None = None, app_name: str = "tidemark", **conf: str) -> SparkSession:
    """Return a session with the recommended settings; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def keep_state_on_disk(spark: SparkSession) -> None:
    """Have streams started from now on keep their state in RocksDB, whatever the session was built with."""
    for key, value in STATE_STORE_CONF.items():
        spark.conf.set(key, value)


def scratch_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    On a cluster this is ``spark.checkpoint.dir``, which names storage every
    executor can reach; a cluster session without it is refused. Only a local
    session, whose executors share the driver's disk, gets a fresh folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return str(current.get()).rstrip("/")
    if not re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master):
        raise ValueError("set spark.checkpoint.dir to storage that the driver and all executors share")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tidemark-"))
    return str(spark.sparkContext._jsc.sc().getCheckpointDir().get()).rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the scratch folder, deleted when the application ends."""
    path = f"{scratch_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    make_run_folder(spark, path)
    return path


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in executors' Python workers (once per session).

    The zip is written to the driver's own disk; Spark serves it to the
    executors from there, so this works whatever store the scratch folder is in.
    """
    sc = spark.sparkContext
    if getattr(sc, "_tidemark_shipped", False):
        return
    package = Path(__file__).resolve().parent
    archive = Path(tempfile.mkdtemp(prefix="tidemark-package-")) / "tidemark.zip"
    with zipfile.ZipFile(archive, "w") as bundle:
        for source in sorted(package.rglob("*.py")):
            bundle.write(source, source.relative_to(package.parent))
    sc.addPyFile(str(archive))
    sc._tidemark_shipped = True


def write_intermediate(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared scratch folder and return it read back.

    Used where one expensive intermediate (parsed records) feeds several plan
    branches that Spark cannot share: each branch then scans the written
    columns it needs instead of computing the input again. The table lives in
    the cluster's checkpoint storage, so it survives the loss of executors, and
    it cuts the lineage of what follows. It is deleted when the application ends.
    """
    spark = df.sparkSession
    path = f"{new_run_dir(spark, name)}/table"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
