"""Publish CSV datasets for users and downstream tools at the stable path ``<folder>/<name>``.

A new version is written to a staging folder and replaces the previous one only when all its datasets are complete.
The previous version is archived under ``<folder>/_earlier/<replacement timestamp>``.
"""

import json
import logging
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerloom.sources.filesystem import Folder

logger = logging.getLogger(__name__)

ARCHIVE_DIR = "_earlier"

_SCHEMA_FILE = "_schema.json"
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
_CSV_READ_OPTIONS = {
    **_CSV_OPTIONS,
    "multiLine": "true",
    # Null is written as an empty field and '' as "". Spark distinguishes them only if nullValue is not ''.
    "nullValue": uuid.uuid4().hex,
    # The default is NUL, which makes the parser drop NUL characters from cells that contain a quote.
    "charToEscapeQuoteEscaping": '"',
}


class DatasetPublisher:
    """Publishes and reads the datasets under one folder, which is created on the first write."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = Folder(spark, folder)

    def __contains__(self, name: str) -> bool:
        return self._folder.exists(name)

    def path(self, name: str) -> str:
        """Return the folder that contains a dataset's CSV files."""
        return f"{self._folder.location}/{name}"

    def read(self, name: str) -> DataFrame:
        """Read a dataset with exactly the rows and schema that were published."""
        schema = StructType.fromJson(
            json.loads(self._folder.read_text(f"{name}/{_SCHEMA_FILE}"))
        )
        return self._spark.read.options(**_CSV_READ_OPTIONS).csv(
            self.path(name), schema
        )

    @contextmanager
    def new_edition(self) -> Iterator[Callable[..., None]]:
        """Yield ``write(name, df, **options)``, then publish all written datasets if the block exits without error."""
        staged_names = []
        with self._folder.working_subfolder("_draft") as staging_dir:

            def write(name: str, df: DataFrame, **options: str) -> None:
                df.write.options(**_CSV_OPTIONS, **options).csv(f"{staging_dir}/{name}")
                Folder(self._spark, f"{staging_dir}/{name}").create_text(
                    _SCHEMA_FILE, df.schema.json()
                )
                staged_names.append(name)

            yield write
            archive_dir = f"{ARCHIVE_DIR}/{datetime.now(UTC):%Y%m%dT%H%M%S.%fZ}"
            for name in sorted(staged_names):
                if name in self:
                    self._folder.move(name, f"{archive_dir}/{name}")
                self._folder.move(f"{staging_dir}/{name}", name)
                logger.info("published %s to %s", name, self.path(name))
