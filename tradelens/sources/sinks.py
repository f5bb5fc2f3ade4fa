"""Writing datasets and exports.

Writes always overwrite, so rerunning a job replaces its output instead of
appending to it.  Row counts are read back from the written Parquet files,
whose footers carry them, so counting costs no second pass over the data.
(``Observation`` would do the same during the write, but in Spark 4.1 it
leaves the session unserialisable for MLlib training summaries.)
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_dataset(df: DataFrame, path: str, partition_by: list[str] | None = None) -> int:
    """Overwrite a Parquet dataset and return the number of rows written."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path).count()


def write_layer(tables: dict[str, DataFrame], root: str) -> dict[str, int]:
    """Overwrite each named dataset under ``root``; returns name -> rows written."""
    return {name: write_dataset(df, f"{root.rstrip('/')}/{name}") for name, df in tables.items()}


def export_table(df: DataFrame, path: str, fmt: str = "csv") -> None:
    """Export a result as header CSV or JSON lines, overwriting.

    Array columns are joined with ',' for CSV, which cannot hold them.
    """
    if fmt == "csv":
        cols = [
            F.array_join(F.col(f.name), ",").alias(f.name)
            if f.dataType.typeName() == "array"
            else F.col(f.name)
            for f in df.schema.fields
        ]
        # Keep surrounding white space (the CSV writer trims it by default).
        df.select(cols).write.mode("overwrite").options(
            header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
        ).csv(path)
    elif fmt == "json":
        df.write.mode("overwrite").json(path)
    else:
        raise ValueError(f"unsupported export format {fmt!r}")
