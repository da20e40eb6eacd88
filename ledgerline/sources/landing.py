"""Intake of text files as the source systems send them.

A table lists the files, each with its whole text. CSV feeds have a header line;
quoted fields may hold commas, doubled quotes and line breaks. The quote feed is
one JSON array a file. A file is accepted or refused as a whole: one wrong
record means that the file can't be trusted. Accepted records are stored typed,
one table a feed; the list of files says why others were refused.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from ledgerline import schemas
from ledgerline.sources.files import ORDER_HEADERS, TEXT_FORMAT
from ledgerline.sources.storage import replace_table

CSV_FEEDS = {
    "customer": schemas.CUSTOMER_SNAPSHOTS,
    "orders": schemas.ORDER_FEED,
    "product": schemas.PRODUCT_CATALOG,
    "prod_cat_tree": schemas.CATEGORY_TREE,
}
QUOTE_FEED = "currency_conversion"
QUOTE = StructType([StructField("date", StringType()), StructField("currency", StringType()), StructField("conversion", DoubleType())])
FEEDS = {**CSV_FEEDS, QUOTE_FEED: QUOTE}

RECORD = r'([^"\n]*+(?:"[^"]*+"[^"\n]*+)*+)\n'
"""A line, which ends at the first line break outside quotes."""

BAD = "_bad_record"


def _records(text: Column) -> Column:
    """The lines of a CSV text; a missing last line break is added."""
    return F.regexp_extract_all(text, F.lit(RECORD), F.lit(1))


def _csv_records(files: DataFrame, feed: str) -> tuple[DataFrame, Column]:
    """Typed records of one CSV feed, and what is wrong with a file before its records are looked at."""
    schema = CSV_FEEDS[feed]
    header = ",".join(ORDER_HEADERS.get(name, name) for name in schema.fieldNames())
    whole = F.when(F.col("content").endswith("\n"), F.col("content")).otherwise(F.concat("content", F.lit("\n")))
    lines = _records(whole)
    read = F.aggregate(lines, F.lit(0), lambda total, line: total + F.length(line) + 1)
    problem = F.when(F.replace(lines[0], F.lit('"'), F.lit("")) != header, "the header differs from the declared columns").when(
        read != F.length(whole), "a quoted field has no end"
    )
    numbered = files.select("file_id", F.posexplode(lines).alias("pos", "line")).where("pos > 0")
    options = {**TEXT_FORMAT, "header": "false", "multiLine": "true", "nullValue": "", "columnNameOfCorruptRecord": BAD}
    parsed = F.from_csv("line", f"{schema.toDDL()}, {BAD} string", options)
    return numbered.select("file_id", "pos", parsed.alias("record")).select("file_id", "pos", "record.*"), problem


def _quote_records(files: DataFrame) -> tuple[DataFrame, Column]:
    """Typed quotes in the order of their file, and what is wrong with a file."""
    root = f"quotes array<struct<{', '.join(f'{f.name}: {f.dataType.simpleString()}' for f in QUOTE)}>>, {BAD} string"
    parsed = F.from_json(F.concat(F.lit('{"quotes":'), "content", F.lit("}")), root, {"columnNameOfCorruptRecord": BAD})
    broken = parsed[BAD].isNotNull() | parsed["quotes"].isNull()
    problem = F.when(broken, "the array is incomplete or holds a value of another type")
    numbered = files.select("file_id", F.posexplode(parsed["quotes"]).alias("pos", "quote"))
    return numbered.select("file_id", "pos", "quote.*", F.lit(None).cast("string").alias(BAD)), problem


def ingest_files(files: DataFrame, path: str) -> DataFrame:
    """Read all ``files`` (``file_id``, ``landed_at``, ``feed``, ``content``) into tables below ``path``.

    ``path/<feed>`` gets the typed records of each feed's accepted files, with
    ``file_id`` and ``pos``, their place in the file. ``path/files`` gets, and the
    result is, one row a file: ``file_id``, ``landed_at``, ``feed``,
    ``accepted``, ``reason`` (null if accepted), ``rows``, ``nulls`` (in all
    declared columns) and ``characters`` (of all text columns); a refused file
    counts 0. An empty CSV field is null, any other text stays as it is. Files
    without text or with an unknown feed are refused. All tables are replaced.
    """
    spark = files.sparkSession
    verdicts = []
    for feed, schema in FEEDS.items():
        mine = files.where((F.col("feed") == feed) & F.col("content").isNotNull())
        records, problem = _quote_records(mine) if feed == QUOTE_FEED else _csv_records(mine, feed)
        staged = replace_table(records, f"{path}/staged/{feed}")
        texts = [field.name for field in schema if isinstance(field.dataType, StringType)]
        nulls = sum((F.col(name).isNull().cast("long") for name in schema.fieldNames()), F.lit(0))
        characters = sum((F.coalesce(F.length(name), F.lit(0)).cast("long") for name in texts), F.lit(0))
        sizes = staged.groupBy("file_id").agg(
            F.count("*").alias("rows"), F.sum(nulls).alias("nulls"), F.sum(characters).alias("characters"), F.count(BAD).alias("bad")
        )
        wrong = F.when(F.col("bad") > 0, "a record has a wrong number of fields or a value of another type")
        found = mine.select("file_id", problem.alias("problem")).join(sizes, "file_id", "left")
        verdicts.append(found.select("file_id", F.coalesce("problem", wrong).alias("problem"), "rows", "nulls", "characters"))
    checked = verdicts[0]
    for verdict in verdicts[1:]:
        checked = checked.unionByName(verdict)
    unread = F.when(F.col("content").isNull(), "the file has no text").when(
        ~F.coalesce(F.col("feed").isin(*FEEDS), F.lit(False)), "the feed is unknown"
    )
    listed = files.select("file_id", "landed_at", "feed", unread.alias("unread")).join(checked, "file_id", "left")
    reason = F.coalesce("unread", "problem")
    count = lambda name: F.when(reason.isNull(), F.coalesce(name, F.lit(0))).otherwise(0).cast("long").alias(name)
    listed = listed.select(
        "file_id", "landed_at", "feed", reason.isNull().alias("accepted"), reason.alias("reason"), *map(count, ("rows", "nulls", "characters"))
    )
    listed = replace_table(listed, f"{path}/files")
    for feed in FEEDS:
        staged = spark.read.parquet(f"{path}/staged/{feed}").drop(BAD)
        replace_table(staged.join(listed.where("accepted").select("file_id"), "file_id", "left_semi"), f"{path}/{feed}")
    return listed


def accepted_records(spark: SparkSession, path: str, feed: str) -> DataFrame:
    """The stored records of a feed, with ``file_id`` and ``pos``."""
    fields = [StructField("file_id", LongType()), StructField("pos", LongType()), *FEEDS[feed].fields]
    return spark.read.parquet(f"{path}/{feed}").select(*(F.col(f.name).cast(f.dataType).alias(f.name) for f in fields))
