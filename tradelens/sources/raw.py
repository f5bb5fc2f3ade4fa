"""Reading the raw marketplace tables.

Each table is read from ``{root}/{name}.parquet`` (or a per-table override,
Parquet or header CSV) and projected onto its declared schema.  A missing
table or a missing declared column is an error: a silently NULL column would
poison every report downstream.  Columns whose stored type differs from the
declaration are converted with ``try_cast`` so a bad value becomes NULL
instead of failing the job under ANSI mode.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType, TimestampType

from tradelens.schemas import RAW_SCHEMAS
from tradelens.sources.model_store import exists


class MissingInputError(ValueError):
    """A raw table or one of its declared columns is absent."""


def table_path(root: str, name: str, overrides: Mapping[str, str] | None = None) -> str:
    if overrides and name in overrides:
        return overrides[name]
    return f"{root.rstrip('/')}/{name}.parquet"


def _conform(df: DataFrame, schema: StructType, source: str) -> DataFrame:
    present = {f.name.strip().lower(): f for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name.lower() not in present]
    if missing:
        raise MissingInputError(f"{source}: missing declared columns {missing}")
    cols: list[Column] = []
    for field in schema.fields:
        stored = present[field.name.lower()]
        col = F.col(f"`{stored.name}`")
        if stored.dataType != field.dataType:
            if isinstance(field.dataType, TimestampType) and isinstance(stored.dataType, StringType):
                col = F.try_to_timestamp(col)
            else:
                col = col.try_cast(field.dataType)
        cols.append(col.alias(field.name))
    return df.select(cols)


def read_raw_table(
    spark: SparkSession,
    root: str,
    name: str,
    overrides: Mapping[str, str] | None = None,
) -> DataFrame:
    """One raw table with its declared column names and types."""
    schema = RAW_SCHEMAS[name]
    path = table_path(root, name, overrides)
    try:
        if path.endswith(".csv") or "/csv/" in path:
            df = spark.read.csv(path, header=True, multiLine=True, escape='"')
        else:
            df = spark.read.parquet(path)
    except Exception as exc:  # AnalysisException: path does not exist
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            raise MissingInputError(f"raw table {name!r} not found at {path}") from exc
        raise
    return _conform(df, schema, name)


def read_csv_typed(spark: SparkSession, path: str, name: str) -> DataFrame:
    """A header CSV read as text, then cast to the declared schema (unparseable -> NULL).

    Multi-line quoted fields are kept whole so review comments with line
    breaks stay one row.
    """
    df = spark.read.csv(path, header=True, multiLine=True, escape='"')
    return _conform(df, RAW_SCHEMAS[name], path)


def scan_dataset(spark: SparkSession, root: str, name: str, required: bool = True) -> DataFrame | None:
    """A written dataset, or the union of its train/val/test parts when only those exist."""
    base = f"{root.rstrip('/')}/{name}"
    try:
        return spark.read.parquet(base)
    except Exception:
        pass
    parts = [f"{base}/{split}" for split in ("train", "val", "test")]
    try:
        return spark.read.parquet(*parts)
    except Exception:
        if required:
            raise MissingInputError(f"dataset {name!r} not found under {root}")
        return None


def scan_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """A header CSV with inferred column types (exploration only; jobs use declared schemas)."""
    return spark.read.csv(path, header=True, inferSchema=True, multiLine=True, escape='"')


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """A header CSV with every column as text, exactly as written: line breaks, quotes and outer spaces stay.

    An empty field is NULL.  A file whose fields hold line breaks is read by one
    task, so large tables should come as a folder of several files.
    """
    header = spark.read.text(path, lineSep="\n").first()
    # With a known row end, the reader leaves other line breaks inside values alone.
    row_end = "\r\n" if header and header[0].endswith("\r") else "\n"
    return spark.read.csv(path, header=True, multiLine=True, escape='"', inferSchema=False, lineSep=row_end)


def ingest_csv(spark: SparkSession, folder: str, bronze: Callable[[str], str],
               files: Mapping[str, str] | None = None) -> dict[str, DataFrame]:
    """Land header CSVs as bronze Parquet, every column as text (casting happens in cleaning).

    A table comes from the path that ``files`` gives for it, else from
    ``{table}.csv`` in ``folder``; a missing file or declared column is an error,
    raised before anything is written.  ``bronze`` names the target of each table.
    """
    tables = {}
    for name, schema in RAW_SCHEMAS.items():
        path = (files or {}).get(name, f"{folder.rstrip('/')}/{name}.csv")
        if not exists(spark, path):
            raise MissingInputError(f"raw table {name!r} not found at {path}")
        tables[name] = read_csv_text(spark, path)
        missing = sorted(set(schema.names) - set(tables[name].columns))
        if missing:
            raise MissingInputError(f"{path}: missing declared columns {missing}")
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(bronze(name))
    return {name: spark.read.parquet(bronze(name)) for name in tables}
