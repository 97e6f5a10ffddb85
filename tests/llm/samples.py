"""Small test corpora. All words, pages and archives are synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Column names that could collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "key",
    "size",
    "spans",
    "tokens",
    "label",
    "count",
    "row",
    "score",
    "source_",
    "weight",
    "a.b",
)


def words(
    rng: random.Random, count: int, syllables: str = "ba ke li mo nu ra se ti vo zu é ß"
) -> list[str]:
    """Generate random words of two to four syllables."""
    return [
        "".join(rng.choices(syllables.split(), k=rng.randint(2, 4)))
        for _ in range(count)
    ]


def prose(rng: random.Random, count: int, **options: str) -> str:
    """Generate a text of ``count`` random words."""
    return " ".join(words(rng, count, **options))


def table(
    spark: SparkSession, rows: list[tuple], **column_types: pa.DataType
) -> DataFrame:
    """Create a DataFrame with the given column types, plus a string column for each of ``CONFLICTING_COLUMNS``."""
    columns = {
        name: pa.array([row[i] for row in rows], dtype)
        for i, (name, dtype) in enumerate(column_types.items())
    }
    extra_columns = {
        name: pa.array([f"own {name}"] * len(rows), pa.string())
        for name in CONFLICTING_COLUMNS
    }
    return spark.createDataFrame(pa.table(columns | extra_columns)).coalesce(2)


def documents(
    spark: SparkSession, rows: list[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` tuples."""
    return table(spark, rows, doc_id=pa.int64(), text=pa.string())


def preserves_extra_columns(rows: list) -> bool:
    """Return whether the ``CONFLICTING_COLUMNS`` values are unchanged in every row."""
    return all(
        row[name] == f"own {name}" for row in rows for name in CONFLICTING_COLUMNS
    )
