"""Read raw files as DataFrames and unpack an archive table of files into directories."""

import re
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from ledgerloom.model import SOURCES
from ledgerloom.scale.tasks import register_pickle_by_value
from ledgerloom.sources.filesystem import Folder

register_pickle_by_value(__name__)

# File extensions that Spark's text source treats as compressed.
COMPRESSED_FILE_PATTERN = r"\.(?:gz|gzip|bz2|deflate|lz4|snappy|zst|zstd)$"

# Spark skips, misreads or cannot open files with unsafe names, so unpacking hex-encodes them and adds a suffix.
_ESCAPE_SUFFIX = ".hexname"
_UNSAFE_NAME_PATTERN = re.compile(
    rf"\A(?:[._]|\Z)|[:/\\\x00]|\.(?:_COPYING_|hexname)\Z|{COMPRESSED_FILE_PATTERN}"
)

RECEIVED_AT_EXPR = "timestampadd(MICROSECOND, unix_micros(_metadata.file_modification_time), TIMESTAMP_NTZ'1970-01-01')"


def file_name(uri: str = "_metadata.file_path") -> str:
    """Build a SQL expression that extracts the decoded file name from a URI."""
    name_expr = f"url_decode(replace(substring_index({uri}, '/', -1), '+', '%2B'))"
    return f"IF(endswith({uri}, '{_ESCAPE_SUFFIX}'), string(unhex(substring_index({name_expr}, '.', 1))), {name_expr})"


def decode_binary_files(binary_files: DataFrame) -> DataFrame:
    """Convert a batch or streaming ``binaryFile`` DataFrame to ``source_file``, ``received_at`` and ``file_text``."""
    return binary_files.selectExpr(
        f"{file_name()} AS source_file",
        f"{RECEIVED_AT_EXPR} AS received_at",
        "string(content) AS file_text",
    )


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``source_file`` of every file at ``path``. Unlike a scan, Spark's listing includes empty files."""
    uris = spark.read.format("binaryFile").load(path).inputFiles()
    uris_df = spark.createDataFrame(pa.table({"uri": pa.array(uris, pa.string())}))
    return uris_df.selectExpr(f"{file_name('uri')} AS source_file")


def unpack_archive(archive_df: DataFrame, target_dir: str) -> tuple[str, str]:
    """Write each ``file_text`` byte for byte to ``target_dir/source_type/source_file``, in parallel.

    Returns the payment and settlement directories, which must not already exist.
    """
    folder = Folder(archive_df.sparkSession, target_dir)
    payments_dir, settlements_dir = (
        folder.new_subfolder(source_type) for source_type in SOURCES
    )
    uri = quote(re.sub(r"\As3[an]:", "s3:", folder.location), safe="/:@")
    files_df = archive_df.filter(archive_df.source_type.isin(*SOURCES)).selectExpr(
        "source_type", "source_file", "binary(file_text) AS content"
    )
    written_df = files_df.mapInArrow(
        lambda batches: _write_files(batches, uri), "source_file string"
    )
    written_df.write.format("noop").mode("append").save()
    return payments_dir, settlements_dir


def _write_files(
    batches: Iterator[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    filesystem, root = FileSystem.from_uri(uri)
    for batch in batches:
        for file in batch.to_pylist():
            name = file["source_file"]
            if _UNSAFE_NAME_PATTERN.search(name):
                name = f"{name.encode().hex()}{_ESCAPE_SUFFIX}"
            # Task attempts may run concurrently, so write to a temporary file and rename it once complete.
            folder = f"{root}/{file['source_type']}"
            with filesystem.open_output_stream(
                temp_path := f"{folder}/.{uuid.uuid4().hex}", compression=None
            ) as stream:
                stream.write(file["content"])
            filesystem.move(temp_path, f"{folder}/{name}")
        yield batch.select(["source_file"])
