"""Read and write folders of named text files, such as one CSV file per ticker."""

import os
import sys
import uuid
from collections.abc import Callable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapemill import files
from tapemill.operators.csv_files import SplitFiles
from tapemill.operators.layouts import add_missing_columns
from tapemill.schemas import RAW_FILES
from tapemill.sources.inputs import create_empty_df
from tapemill.workspace import materialize

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SCAN_SCHEMA = {
    "value": "string",
    "file_name": "string",
    "file_size": "bigint",
    "file_block_start": "bigint",
}


def read_text_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Return one ``(file_name, modified_at, csv_text, size)`` row per non-empty file.

    A missing folder returns no rows. A file is opened only if its text is used and no filter on ``modified_at``
    excludes it. For arbitrarily large files, use :func:`scan_text_folder`.
    """
    if not files.exists(spark, folder):
        return create_empty_df(spark, {**RAW_FILES, "size": "bigint"})
    files_df = spark.read.format("binaryFile").load(folder)
    return files_df.select(
        _decode_file_name(F.substring_index("path", "/", -1)).alias("file_name"),
        F.expr("modificationTime AS modified_at"),
        F.expr("string(content) AS csv_text"),
        F.expr("length AS size"),
    )


def scan_text_folder(
    spark: SparkSession, folder: str, name_filter: Callable[[Column], Column]
) -> SplitFiles:
    """Read the lines of files matching ``name_filter`` in splits, so large files are read in parallel.

    Lines end in LF or CRLF. A task can count only its own lines, so a split's line offset is the sum of the preceding
    splits' counts. The lines are materialized first because a second scan could use different split boundaries.
    """
    if files.exists(spark, folder):
        text_df = spark.read.text(folder, lineSep="\n").select("value", "_metadata.*")
    else:
        text_df = create_empty_df(spark, _SCAN_SCHEMA)
    # Decode twice: Spark URL-encodes the stored file name, which is already percent-encoded.
    file_name = _decode_file_name(_decode_file_name(F.col("file")))
    raw_lines_df = text_df.selectExpr(
        "file_name AS file", "file_block_start AS split", "file_size", "value AS line"
    )
    lines_df = materialize(
        raw_lines_df.filter(name_filter(file_name)).withColumn(
            "row", F.monotonically_increasing_id()
        ),
        "text-lines",
    )

    running_window = Window.partitionBy("file").orderBy("split")
    file_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    split_stats_df = lines_df.groupBy("file", "split", "file_size").agg(
        F.count("*").alias("lines"),
        F.sum(F.octet_length("line") + 1).alias("bytes"),
        F.max("row").alias("last_row"),
        F.min_by("line", "row").alias("first_line"),
    )
    # Counting an LF per line exceeds the file size by 1 if the last line has none, or by -2 with a 3-byte BOM.
    lacks_trailing_newline = (
        F.sum("bytes").over(file_window) - F.col("file_size")
    ).isin(1, -2)
    splits_df = split_stats_df.select(
        file_name.alias("file_name"),
        "file",
        "split",
        F.regexp_replace(F.first("first_line").over(file_window), r"\r\z", "").alias(
            "header"
        ),
        (F.sum("lines").over(running_window) - F.col("last_row")).alias(
            "row_to_line_no"
        ),
        F.when(lacks_trailing_newline, F.last("last_row").over(file_window)).alias(
            "open_row"
        ),
    )
    return SplitFiles(splits_df, lines_df.drop("file_size"))


def find_files(file_names_df: DataFrame, folder: str) -> DataFrame:
    """Return ``(file_name, modified_at)`` for each named file that exists, including empty files, which Spark skips."""
    folder_uri = files.to_arrow_uri(file_names_df.sparkSession, folder)

    def add_modification_times(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        fs, path = FileSystem.from_uri(folder_uri)
        for batch in batches:
            file_infos = fs.get_file_info(
                [
                    _resolve_file_path(fs, path, name)
                    for name in batch["file_name"].to_pylist()
                ]
            )
            mtime_micros = [
                info.mtime_ns // 1000 if info.is_file else None for info in file_infos
            ]
            yield batch.append_column("micros", pa.array(mtime_micros, pa.int64()))

    mtimes_df = file_names_df.select("file_name").mapInArrow(
        add_modification_times, "file_name string, micros bigint"
    )
    return mtimes_df.filter(F.isnotnull("micros")).select(
        "file_name", F.timestamp_micros("micros").alias("modified_at")
    )


def write_text_folder(named_texts: DataFrame, folder: str) -> int:
    """Create ``folder``, which must not already exist, and write to it with :func:`write_text_files`."""
    files.create_folder(named_texts.sparkSession, folder)
    return write_text_files(named_texts, folder)


def write_text_files(named_texts: DataFrame, folder: str) -> int:
    """Create or overwrite one file per ``(file_name, csv_text)`` row on the executors and return the file count.

    Spark's built-in writers cannot set file names. Each file is replaced atomically, and a retried task
    rewrites it. An optional ``modified_at`` column sets the modification time on a mounted file system.
    """
    folder_uri = files.to_arrow_uri(named_texts.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = FileSystem.from_uri(folder_uri)
        fs.create_dir(path)
        for batch in batches:
            for row in batch.to_pylist():
                temp_path = f"{path}/.{uuid.uuid4().hex}"
                with fs.open_output_stream(temp_path) as stream:
                    stream.write(row["csv_text"].encode())
                if row["micros"] is not None and isinstance(fs, LocalFileSystem):
                    os.utime(temp_path, ns=(1000 * row["micros"],) * 2)
                fs.move(temp_path, _resolve_file_path(fs, path, row["file_name"]))
            yield pa.record_batch({"files": [batch.num_rows]})

    files_df = add_missing_columns(named_texts, {"modified_at": "timestamp"})
    contents_df = files_df.select(
        "file_name", "csv_text", F.unix_micros("modified_at").alias("micros")
    )
    return (
        contents_df.mapInArrow(write_partition, "files bigint")
        .agg(F.sum("files"))
        .first()[0]
        or 0
    )


def _decode_file_name(name: Column) -> Column:
    return F.coalesce(F.try_url_decode(F.replace(name, F.lit("+"), F.lit("%2B"))), name)


def _resolve_file_path(fs: FileSystem, folder: str, name: str) -> str:
    """Return the percent-encoded path, unless an external writer has stored the file under its unencoded name."""
    encoded_name = _encode_file_name(name)
    may_be_unencoded = (
        encoded_name != name
        and name.isprintable()
        and "/" not in name
        and not name.startswith((".", "_"))
    )
    return f"{folder}/{name if may_be_unencoded and fs.get_file_info(f'{folder}/{name}').is_file else encoded_name}"


def _encode_file_name(name: str) -> str:
    """Percent-encode unsafe file name characters, and a leading ``.`` or ``_`` that would hide the file from Spark."""
    encoded_name = quote(name, safe="&^=")
    return (
        f"%{ord(name[0]):02X}{encoded_name[1:]}"
        if name.startswith((".", "_"))
        else encoded_name
    )
