"""Spark session configuration and shared storage for intermediate results."""

import tempfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillstream.tables.filesystem import FileSystem, unique_name

SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Unlike the default INT96, this type has column statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Capturing the Python call site of every column expression takes longer than most small jobs.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs add no JARs at runtime, and disabling isolation lets all streams share one codegen cache.
    "spark.sql.artifact.isolation.enabled": "false",
    # A run compiles several hundred classes, which every micro-batch reuses.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Spark renders the plan for listeners on every plan change, and the verbose format is slow.
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
}

LOCAL_SPARK_CONF = {
    # On a local disk, the default manager spawns several shell commands for each checkpoint file it renames.
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    # Parallel file listing launches one task per path, which is only worthwhile on a cluster.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
}

_scratch_folders: ContextVar[list[str]] = ContextVar("scratch_folders")


def build_session(
    master: str | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the library's configuration. `master` defaults to the value passed to spark-submit."""
    local_conf = LOCAL_SPARK_CONF if master and _is_local(master) else {}
    builder = SparkSession.builder.appName("tillstream").config(
        map={**SPARK_CONF, **local_conf, **(extra_conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def configure_session(spark: SparkSession) -> None:
    """Configure an existing session, such as a notebook session, to run the jobs.

    Sets the time zone to UTC, since feed timestamps have no time zone and reports aggregate by UTC date. In local
    mode, also applies any `LOCAL_SPARK_CONF` entries that are not already set.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    if _is_local(spark.sparkContext.master):
        for key, value in LOCAL_SPARK_CONF.items():
            spark.conf.set(key, spark.conf.get(key, value))


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a session on a single machine may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not _is_local(sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillstream-"))
    return sc.getCheckpointDir()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_compression_codec(spark: SparkSession) -> str:
    """Return the session's Parquet codec, defaulting to zstd because it compresses better than snappy."""
    return spark.conf.get("spark.sql.parquet.compression.codec", "zstd")


def side_by_side(
    spark: SparkSession, func: Callable, args_list: Sequence[tuple]
) -> list:
    """Return the result of `func` for each argument tuple. Calls run concurrently, so their jobs share the cluster."""
    with ThreadPoolExecutor(len(args_list)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), *args)
            for args in args_list
        ]
    return [future.result() for future in futures]


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path inside the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{unique_name()}"


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to the shared folder and read it back, so it is computed once and survives executor loss."""
    folder = new_scratch_path(df.sparkSession, "step")
    _scratch_folders.get([]).append(folder)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


@contextmanager
def scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the data that `materialize` wrote within the block. Write out results before exiting."""
    folders = []
    token = _scratch_folders.set(folders)
    try:
        yield
    finally:
        _scratch_folders.reset(token)
        for folder in folders:
            FileSystem(spark, folder).remove(folder)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame, such as run metrics. Uses Arrow to avoid starting a Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_empty_df(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty. The schema may have no columns."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(1).limit(0).select(null_columns)


def _is_local(master: str) -> bool:
    return master.startswith("local")
