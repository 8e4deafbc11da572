"""The raw location feed: Avro records under country/product/date/hour folders.

The record schema is declared, never inferred.  Directory values arrive as
strings and are typed here: ``dt`` from year, month and day, ``hour`` from
the zero-padded hour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placelens.sources.sliced_table import SlicedTable

RAW_RECORD_SCHEMA = ("r_timestamp bigint, pub_id int, tsrc_id bigint, uid string, uid_type string, "
                     "country string, zip string, latitude double, longitude double, "
                     "sl_adjusted_confidence int, is_repeated_user boolean, "
                     "geo_block_id array<struct<geo_block_id_0:int>>")
DIRECTORY_KEYS = ["cntry", "prodtype", "year", "month", "day", "hour"]
BARE_FOLDERS = r"/([^/]+)/([^/]+)/(\d{4})/(\d{2})/(\d{2})/(\d{2})/[^/]+$"
SLICE_KEYS = ["cntry", "prodtype", "dt", "hour"]
RAW_SCHEMA = RAW_RECORD_SCHEMA + ", " + ", ".join(f"{k} string" for k in DIRECTORY_KEYS)


def read_raw_locations(spark: SparkSession, root: str, fmt: str = "avro") -> DataFrame:
    """Read a ``cntry=/prodtype=/year=/month=/day=/hour=`` folder tree with the declared schema.

    Directory values are taken from the paths as strings (the declared
    schema stops ``'08'`` from becoming the number 8).  ``fmt`` is the file
    format: ``avro`` where the connector is installed, or ``parquet``.
    """
    return spark.read.format(fmt).schema(RAW_SCHEMA).option("basePath", root).load(root)


def read_bare_locations(spark: SparkSession, root: str | list[str], fmt: str = "avro") -> DataFrame:
    """Read a tree of bare folders, such as ``us/display/2016/05/09/00/``.

    The same columns as :func:`read_raw_locations`; the folder names above each
    file give the directory values, as strings.  Files elsewhere have nulls there.
    """
    records = spark.read.format(fmt).schema(RAW_RECORD_SCHEMA).option("recursiveFileLookup", "true").load(root)
    return records.select("*", *_folder_values("_metadata.file_path"))


def _folder_values(path: str) -> list[Column]:
    """The directory values in the path of a file, or null where its folders have other names."""
    return [F.nullif(F.regexp_extract(path, BARE_FOLDERS, i), F.lit("")).alias(k) for i, k in enumerate(DIRECTORY_KEYS, 1)]


def type_raw_locations(raw: DataFrame) -> DataFrame:
    """Typed rows: directory strings become ``dt`` and ``hour``; block ids are flattened.

    ``geo_block_id`` becomes ``geo_block_ids``, the non-null inner values in
    order; a null array stays null and an empty array stays empty.
    """
    ids = F.transform(F.filter("geo_block_id", lambda s: s["geo_block_id_0"].isNotNull()),
                      lambda s: s["geo_block_id_0"])
    return raw.select("r_timestamp", "pub_id", "tsrc_id", "uid", "uid_type", "country", "zip",
                      "latitude", "longitude", "sl_adjusted_confidence", "is_repeated_user",
                      ids.alias("geo_block_ids"), *_slice_values())


def _slice_values() -> list[Column]:
    """The directory strings as typed slice keys."""
    dt = F.try_to_timestamp(F.concat_ws("-", "year", "month", "day"), F.lit("yyyy-MM-dd")).cast("date")
    return [F.col("cntry"), F.col("prodtype"), dt.alias("dt"), F.col("hour").try_cast("int").alias("hour")]


def load_new_folders(spark: SparkSession, root: str, out: str, fmt: str = "avro") -> DataFrame:
    """Append the hourly folders under ``root`` that the table at ``out`` lacks, and return the table.

    ``root`` has bare folders, such as ``us/display/2016/05/09/00/``.  Each is one slice of the
    table, typed as by :func:`type_raw_locations`.  Loaded slices aren't touched, and a load
    that stopped has added nothing, so the next one takes its folders again.  Files elsewhere
    in the tree are left alone.  ``SlicedTable(spark, out, SLICE_KEYS).slices()`` tells which run loaded what.
    """
    table = SlicedTable(spark, out, SLICE_KEYS)
    # Only paths are asked for, so the files are listed and not read.
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root).select("path")
    folders = (files.select(F.regexp_replace("path", "/[^/]+$", "").alias("folder"), *_folder_values("path"))
               .where("hour is not null").select("folder", *_slice_values()).distinct())
    fresh = table.without(folders)
    paths = [r["folder"] for r in fresh.select("folder").collect()]
    if not paths and table.exists():
        return table.read()
    rows = read_bare_locations(spark, paths, fmt) if paths else spark.createDataFrame([], RAW_SCHEMA)
    return table.replace(type_raw_locations(rows), fresh.select(*SLICE_KEYS), as_read=True)
