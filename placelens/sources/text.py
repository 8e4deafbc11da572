"""Headerless tab-separated text at the import and export edges.

The export writes plain text lines (not CSV), so JSON inside a field is
neither quoted nor escaped; nulls are written as ``\\N``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

NULL_MARKER = r"\N"


def tsv_line(cols: Sequence[str | Column], null_marker: str = NULL_MARKER) -> Column:
    """One tab-joined line of the given columns, nulls written as ``null_marker``."""
    fields = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit(null_marker))
              for c in cols]
    return F.concat_ws("\t", *fields).alias("line")


def export_tsv(df: DataFrame, path: str, cols: Sequence[str] | None = None,
               null_marker: str = NULL_MARKER) -> None:
    """Write ``df`` as headerless tab-separated text lines, replacing ``path``."""
    df.select(tsv_line(cols or df.columns, null_marker)).write.mode("overwrite").text(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text lines written by :func:`export_tsv`, one string column ``line``."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def read_points(spark: SparkSession, path: str,
                schema: str = "latitude double, longitude double, request_id string, uid string"
                ) -> DataFrame:
    """Headerless tab-separated point files with a declared schema (no inference).

    Fields are latitude, longitude, then payload.  Empty or unparsable
    values become null; the permissive reader keeps every line.
    """
    return (spark.read.schema(schema)
            .option("sep", "\t").option("header", False).option("mode", "PERMISSIVE")
            .option("quote", "\u0000").option("nullValue", "")
            .csv(path))
