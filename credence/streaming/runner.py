"""Running Structured Streaming jobs over table folders, with restartable progress.

Sources are the tables' folders read as file streams: every new Parquet file of a table that
lands in the folder is picked up once (the source remembers the files it has taken in the
checkpoint). Sinks are ``foreachBatch`` writers that write each micro-batch as one committed
batch of an append-only output (``credence.sources.batches``): a micro-batch replayed after a
failure is skipped if it committed and otherwise written again as a new attempt, so output is
never duplicated or lost. Progress, offsets and operator state live in the checkpoint folder,
which must be on shared storage.

State is kept in RocksDB, which holds large deduplication state on local disk with changelog
checkpoints instead of in the executor heap.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from credence.sources import batches

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
BYTES_PER_BATCH = 64 * 2 ** 30
_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB for queries started from now on in this session."""
    spark.conf.set(_PROVIDER_CONF, ROCKSDB_PROVIDER)
    spark.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled",
                   "true")


def table_stream(spark: SparkSession, folder: str, name: str, schema: T.StructType,
                 files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files of table ``name`` in ``folder``.

    A micro-batch takes ``files_per_batch`` files, or about ``BYTES_PER_BATCH`` when not given, so
    a stopped run over a large backlog loses one part of it at most.

    A table is ``<name>.parquet`` (one file) or a folder of that name holding part files.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", BYTES_PER_BATCH)
    table_dir = f"{folder.rstrip('/')}/{name}.parquet"
    if _is_dir(spark, table_dir):
        return reader.parquet(table_dir)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory())


def batch_name(batch_id: int) -> str:
    """Micro-batch ids as fixed-width text, so names sort in batch order."""
    return f"{batch_id:012d}"


def batch_writer(output: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each micro-batch once to ``output``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batches.write_batch(batch, output, batch_name(batch_id))
    return write


def start(stream: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str,
          output_mode: str = "append", every: str | None = None) -> StreamingQuery:
    """Start the query: with ``every`` (such as ``"1 minute"``) it keeps running and processes
    new input at that interval; without it, it processes what is available now and stops."""
    writer = (stream.writeStream.outputMode(output_mode).foreachBatch(sink)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)
    return writer.start()


def run_available(stream: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str,
                  output_mode: str = "append") -> None:
    """Process everything available now, then stop. Rerunning with the same checkpoint resumes
    after the last committed micro-batch."""
    start(stream, sink, checkpoint, output_mode).awaitTermination()


def read_batches(spark: SparkSession, output: str, schema: T.StructType) -> DataFrame:
    """Every committed micro-batch (an empty frame before the first)."""
    return batches.read_committed(spark, output, schema)
