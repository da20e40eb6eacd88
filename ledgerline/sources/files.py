"""Raw and clean tables as text files: headered CSV and a JSON array of quotes.

CSV inputs bind columns by header name against the declared schema
(``enforceSchema=False``), so a reordered or renamed header fails instead of
shifting values into the wrong columns, and a malformed value fails the read
(``FAILFAST``). Quoted fields may hold line breaks, commas and doubled quotes.
In raw files an empty field is null. Exported CSV writes null as ``\\N``, so that
it differs from an empty text, and uses ISO dates and space-separated
timestamps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from ledgerline import schemas

TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss"
DATE_TEXT = "yyyy-MM-dd"
NULL_TEXT = "\\N"
"""How an exported null is written."""

TEXT_FORMAT = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": DATE_TEXT,
    "timestampNTZFormat": TIMESTAMP_TEXT,
}

# Header names of the original order export that differ from the declared
# column names: the order time is headed "order date".
ORDER_HEADERS = {"order_time": "order date"}


def _renamed(schema: StructType, headers: dict[str, str]) -> StructType:
    return StructType([f.__class__(headers.get(f.name, f.name), f.dataType, f.nullable) for f in schema.fields])


def read_csv_table(
    spark: SparkSession, path: str, schema: StructType, headers: dict[str, str] | None = None, null_text: str = NULL_TEXT
) -> DataFrame:
    """Read headered CSV at ``path`` with ``schema``; ``headers`` maps column names
    to the header text used in the files, ``null_text`` is how they write null."""
    headers = headers or {}
    file_schema = _renamed(schema, headers)
    df = (
        spark.read.schema(file_schema)
        .options(**TEXT_FORMAT, enforceSchema=False, mode="FAILFAST", multiLine=True, nullValue=null_text)
        .csv(path)
    )
    return df.withColumnsRenamed({v: k for k, v in headers.items()}).select(*schema.fieldNames())


def read_csv_input(spark: SparkSession, path: str, name: str) -> DataFrame:
    """A raw input from headered CSV, with its declared schema."""
    headers = ORDER_HEADERS if name in ("order_feed", "order_deliveries") else None
    return read_csv_table(spark, path, schemas.RAW_INPUTS[name], headers, null_text="")


QUOTE_RECORD = ArrayType(
    StructType([f for f in schemas.CURRENCY_QUOTES.fields if f.name != "pos"])
)


def read_quote_array(spark: SparkSession, path: str) -> DataFrame:
    """Currency quotes from files that each hold one JSON array of objects.

    Each object becomes one row, and ``pos`` is its position in the feed:
    files in path order, objects in array order. A file is one JSON value, so
    each file is parsed by one task; the quote feed is a small reference
    feed. Reading it as line-delimited JSON would silently yield null rows. A
    file that doesn't parse, such as one cut off, stops the job.
    """
    files = spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("file"),
        F.posexplode(F.from_json("value", QUOTE_RECORD, {"mode": "FAILFAST"})).alias("item_pos", "quote"),
    )
    # One row per file, numbered in path order, gives each file its offset.
    order = files.select("file").distinct().withColumn(
        "file_no", F.row_number().over(Window.orderBy("file")).cast("long") - 1
    )
    numbered = files.join(order, "file")
    return numbered.select(
        (F.shiftleft("file_no", 32) + F.col("item_pos")).alias("pos"),
        "quote.date",
        "quote.currency",
        "quote.conversion",
    )


def write_csv_table(df: DataFrame, path: str, null_text: str = NULL_TEXT, compression: str = "none") -> None:
    """Write ``df`` as headered CSV, replacing any earlier version.

    Padding is written as it is: raw text keeps its stray white space. With
    ``compression``, such as gzip, the files are named for it, and Spark reads them as it reads plain ones.
    """
    df.write.mode("overwrite").options(**TEXT_FORMAT, nullValue=null_text, compression=compression).csv(path)
