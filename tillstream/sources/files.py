"""Read a feed's landing zone files in batch or streaming mode, or list them without opening them."""

import posixpath
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import islice

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, DataFrameReader, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, regexp_replace
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tillstream.functions.paths import (
    WAVE_PREFIX,
    build_glob_pattern,
    get_source_file_name,
    get_parent_path,
    literal,
    percent_decode,
    wave_number,
)
from tillstream.session import create_empty_df
from tillstream.sources.declared import read_csv_records, parse_json_records
from tillstream.sources.rescue import CORRUPT_RECORD
from tillstream.tables.filesystem import FileSystem
from tillstream.tables.schemas import resolve_column_name_collisions

# Longer file listings are paginated to limit the number of paths held in memory.
FILES_PER_PAGE = 50_000

# Quotes inside a quoted field are escaped by doubling them.
_CSV_DIALECT = {"header": "true", "escape": '"'}

_FORMAT_OPTIONS = {
    "json": {},
    # Quoted fields may contain line breaks, which makes a file unsplittable. Feeds with `rescue` detect this per
    # file. Other feeds with very large files and no embedded line breaks should disable `multiLine`.
    "csv": {**_CSV_DIALECT, "multiLine": "true"},
    "parquet": {"mergeSchema": "true"},
    "text": {"lineSep": "\n"},
}

# By default, a stream silently skips files more than a week older than the newest file it has seen.
_MAX_FILE_AGE = "36500d"

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


@dataclass(frozen=True, kw_only=True)
class Feed:
    """Configuration for the source files in the `name` folder of the landing zone.

    Without a `schema`, types are inferred from the files. `pattern` filters files by name, `aliases`
    maps alternative field names to schema field names, and `options` are passed to the Spark reader.
    With `rescue`, JSON or CSV data outside the schema is preserved, and CSV columns are resolved by
    header name rather than by position; see `sources.declared`.
    """

    name: str
    format: str
    schema: str | None = None
    pattern: str | None = None
    aliases: Mapping[str, str] = field(default_factory=dict)
    options: Mapping[str, str] = field(default_factory=dict)
    rescue: bool = False

    def __post_init__(self):
        if self.rescue and not (self.schema and self.format.lower() in ("json", "csv")):
            raise ValueError(
                f"The feed {self.name} must be JSON or CSV with a schema to rescue fields."
            )

    @property
    def goes_by_header(self) -> bool:
        """Whether columns are resolved by header name, which requires inspecting each file before reading it."""
        return self.rescue and self.format.lower() == "csv"


def read_files(
    spark: SparkSession,
    feed: Feed,
    paths: Sequence[str],
    extra_columns: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Read the given files or folders. Folders are not supported if the feed resolves columns by header name.

    With a declared schema, malformed JSON or CSV records are kept in `CORRUPT_RECORD`. `extra_columns` adds columns
    such as `source_file()`. Source fields with conflicting names get an extra underscore. If there is no schema
    and no file, the result has no rows or columns.
    """
    extra_columns = dict(extra_columns or {})
    if feed.goes_by_header:
        schema = StructType.fromDDL(feed.schema)
        return read_csv_records(
            spark,
            paths,
            schema,
            feed.aliases,
            {**_CSV_DIALECT, **feed.options},
            extra_columns,
        )
    try:
        df = _load(spark.read, feed, list(map(literal, paths)))
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return create_empty_df(spark, StructType())
    return (
        df.withColumnsRenamed(
            resolve_column_name_collisions(df.columns, extra_columns)
        ).withColumns(extra_columns)
        if extra_columns
        else df
    )


def stream_files(
    spark: SparkSession, feed: Feed, source: str, batch_bytes: int | None = None
) -> DataFrame:
    """Stream files from a folder or glob pattern, in micro-batches of about `batch_bytes` if specified."""
    if not feed.schema or feed.goes_by_header:
        raise ValueError(
            f"The files of {feed.name} have no one layout, so only their names can be streamed."
        )
    return _load(_stream_reader(spark, batch_bytes), feed, source)


def stream_paths(
    spark: SparkSession, feed: Feed, source: str, batch_bytes: int | None = None
) -> DataFrame:
    """Stream only the `path` of each file from a folder or glob pattern, without opening the files."""
    reader = _stream_reader(spark, batch_bytes).options(**_file_lookup_options(feed))
    return reader.load(source, "binaryFile", _BINARY_FILE_SCHEMA).select("path")


def paths_to_glob(paths: Sequence[str]) -> str:
    """Build a glob pattern that matches only the given files, for use as a streaming source."""
    folder = posixpath.dirname(posixpath.commonprefix(paths))
    return build_glob_pattern(folder, (path[len(folder) + 1 :] for path in paths))


def source_file() -> Column:
    """Return the file name of the delivery that a row was read from."""
    return percent_decode(
        get_source_file_name(col("_metadata.file_path"), col("_metadata.file_name"))
    )


def source_wave() -> Column:
    """Return the wave number of a row's source file."""
    return wave_number(
        get_parent_path(col("_metadata.file_path"), col("_metadata.file_name"))
    )


def source_landed_at() -> Column:
    """Return the modification time of a row's source file."""
    return col("_metadata.file_modification_time")


def list_files(spark: SparkSession, feed: Feed, folder: str) -> DataFrame:
    """List the `path` and `size_bytes` of the feed's files under `folder`, excluding marker and empty files."""
    files_df = (
        spark.read.format("binaryFile")
        .options(**_file_lookup_options(feed))
        .load(literal(folder))
    )
    return files_df.select("path", col("length").alias("size_bytes"))


def paginate(
    files_df: DataFrame, page_size: int = FILES_PER_PAGE
) -> Iterator[list[Row]]:
    """Yield a listing in pages of up to `page_size` rows. It is computed once and fetched one partition at a time."""
    rows = files_df.hint("rebalance").toLocalIterator()
    while page := list(islice(rows, page_size)):
        yield page


def url_to_path(url: Column) -> Column:
    """Convert a file URL recorded by a stream to the path format used by `list_files`."""
    return regexp_replace(percent_decode(url), "^([^:/]+):///", "$1:/")


def deliveries(files_df: DataFrame) -> DataFrame:
    """Aggregate a file listing to one row per `wave` and `file_name`, summing the sizes of its part files."""
    path = col("path")
    grouped = files_df.groupBy(
        wave_number(path).alias("wave"), get_source_file_name(path).alias("file_name")
    )
    return grouped.agg(F.sum("size_bytes").alias("size_bytes"))


def list_wave_folders(spark: SparkSession, folder: str) -> dict[int, str]:
    """Map each wave number under `folder` to its path, in ascending order."""
    names = [
        name
        for name in FileSystem(spark, folder).names_in(folder)
        if name.startswith(WAVE_PREFIX)
    ]
    return dict(
        sorted(
            (int(name.removeprefix(WAVE_PREFIX)), f"{folder}/{name}") for name in names
        )
    )


def _file_lookup_options(feed: Feed) -> dict[str, str]:
    return {
        "recursiveFileLookup": "true",
        **({"pathGlobFilter": feed.pattern} if feed.pattern else {}),
    }


def _stream_reader(spark: SparkSession, batch_bytes: int | None) -> DataStreamReader:
    reader = spark.readStream.option("maxFileAge", _MAX_FILE_AGE)
    return reader.option("maxBytesPerTrigger", batch_bytes) if batch_bytes else reader


def _load(
    reader: DataFrameReader | DataStreamReader, feed: Feed, path: str | list[str]
) -> DataFrame:
    reader = reader.options(
        **{
            **_file_lookup_options(feed),
            **_FORMAT_OPTIONS[feed.format.lower()],
            **feed.options,
        }
    )
    if not feed.schema:
        return _resolve_aliases(reader.load(path, feed.format, inferSchema=True), feed)
    schema = StructType.fromDDL(feed.schema)
    for alias, name in feed.aliases.items():
        schema.add(alias, schema[name].dataType)
    if feed.rescue:
        return _resolve_aliases(
            parse_json_records(reader.load(path, "text"), schema, feed.options), feed
        )
    if feed.format.lower() in ("json", "csv"):
        schema.add(CORRUPT_RECORD, "string")
    return _resolve_aliases(reader.load(path, feed.format, schema), feed)


def _resolve_aliases(df: DataFrame, feed: Feed) -> DataFrame:
    for alias, name in feed.aliases.items():
        df = df.withColumn(name, coalesce(name, alias)).drop(alias)
    return df
