"""Small table helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import new_run_dir
from tidemark.storage import remove_run_folder

# A list of ids up to this many rows (16 bytes each) is sent to every executor; a longer one is shuffled.
BROADCAST_IDS = 250_000
# Rows of an Arrow batch, at most. Batches lie outside the memory that Spark manages, and documents are long rows.
BATCH_ROWS = 1_000
_BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"
# Whether a query's shuffle files go when it ends, rather than when the driver's garbage is collected.
_CLEAN_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_worker_caches: dict[str, dict] = {}


def worker_cache(module: str) -> dict:
    """What tasks of ``module`` leave for the next ones in the same Python worker.

    Spark uses a worker again for later jobs. So the caches of other modules are
    dropped here, or each operator of a long job would add to its memory.
    """
    for other in [name for name in _worker_caches if name != module]:
        del _worker_caches[other]
    return _worker_caches.setdefault(module, {})


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` under ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


class Scratch:
    """Intermediate tables of one operator run, in the shared scratch folder.

    Each table is written once, so a lost executor costs a reread and not the
    work before it. Leaving the ``with`` block deletes those not kept; kept
    ones, which a lazy result still reads, go when the application ends.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.name = spark, name
        self.temporary: list[str] = []

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *exc) -> None:
        for path in self.temporary:
            remove_run_folder(self.spark, path)

    def write(self, df: DataFrame, keep: bool = False) -> DataFrame:
        """``df`` written as Parquet and read back. The shuffle files behind it are deleted, as nothing reads them again."""
        folder = new_run_dir(self.spark, self.name)
        if not keep:
            self.temporary.append(folder)
        conf = self.spark.conf
        before = conf.get(_CLEAN_SHUFFLES, "false")
        conf.set(_CLEAN_SHUFFLES, "true")
        try:
            df.write.parquet(f"{folder}/table")
        finally:
            conf.set(_CLEAN_SHUFFLES, before)
        return self.spark.read.schema(df.schema).parquet(f"{folder}/table")


def join_ids(df: DataFrame, ids: DataFrame, key: str, how: str = "left_semi", most: int = BROADCAST_IDS) -> DataFrame:
    """``df`` joined with the written table ``ids``, which is broadcast only while it has at most ``most`` rows.

    Large texts then stay where they are read. A longer table is joined by a shuffle of both sides.
    """
    return df.join(F.broadcast(ids) if ids.count() <= most else ids, key, how)


def map_arrow(df: DataFrame, work: Callable[[pa.RecordBatch], Iterator[dict]], schema: str) -> DataFrame:
    """``df`` through ``work``, which yields dictionaries of equally long columns for each Arrow batch.

    Holds the session's Arrow batches to ``BATCH_ROWS`` rows from then on; a smaller setting stays.
    """
    conf = df.sparkSession.conf
    if not 0 < int(conf.get(_BATCH_SETTING)) <= BATCH_ROWS:
        conf.set(_BATCH_SETTING, BATCH_ROWS)
    spark_schema = df.sparkSession.createDataFrame([], schema).schema
    from pyspark.sql.pandas.types import to_arrow_schema

    arrow = to_arrow_schema(spark_schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        worker_cache(work.__module__)
        for batch in batches:
            for columns in work(batch):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(columns[f.name], type=f.type) if not isinstance(columns[f.name], pa.Array) else columns[f.name].cast(f.type) for f in arrow],
                    schema=arrow,
                )
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(run, spark_schema)
