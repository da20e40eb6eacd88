"""The scheduled daily run as three restartable stages.

1. ``clean_layer_build``: raw inputs to five clean tables plus findings.
2. ``star_schema_load``: the stored clean layer to four dimensions and the fact.
3. ``metrics_run``: the stored warehouse to seven metric results.

Each stage reads only what the stage before stored and replaces its own
outputs table by table, so any stage can be rerun alone after a failure and
a rerun on unchanged inputs writes identical tables. Paths are arguments;
any scheduler can call the stages.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.operators import file_starts
from ledgerline.plans import metrics, model, reports
from ledgerline.plans.cleaning import CleanLayer, single_lines
from ledgerline.sources.files import read_csv_table, write_csv_table
from ledgerline.sources.raw import RawInputs, read_input
from ledgerline.sources.storage import replace_table, table_exists

CLEAN_TABLES = ("customers", "categories", "products", "currency_rates", "order_lines")
LINE_STARTS = "_order_line_starts"
WAREHOUSE_TABLES = ("dim_customer", "dim_product", "dim_currency_rate", "dim_date", "fact_order_line")
METRICS = (
    "daily_active_users",
    "category_revenue",
    "top_products",
    "top_products_by_region",
    "customer_lifetime_value",
    "duplicate_orders",
    "faulty_transactions",
)


def count_rows(spark: SparkSession, counts: list[tuple]) -> DataFrame:
    return spark.createDataFrame(counts, "stage string, name string, rows bigint")


# Raw ingest -----------------------------------------------------------------

def raw_ingest(spark: SparkSession, raw_dir: str, landing_dir: str, names=tuple(schemas.RAW_INPUTS)) -> DataFrame:
    """Land typed, unchanged copies of the raw inputs and count their rows.

    Every input is checked against its declared schema before anything is
    written, so one bad input lands nothing.
    """
    frames = {name: read_input(spark, raw_dir, name) for name in names}
    counts = []
    for name, df in frames.items():
        landed = replace_table(df, f"{landing_dir}/{name}")
        counts.append((name, landed.count()))
    return spark.createDataFrame(counts, "table string, rows bigint")


# Stage one ------------------------------------------------------------------

def store_ordered_lines(layer: CleanLayer, path: str) -> DataFrame:
    """Store the clean order lines in the fact's order, and beside them where each file begins in it.

    Numbering the fact then needs no sort.
    """
    lines = replace_table(layer.ordered_lines(path), f"{path}/order_lines")
    replace_table(file_starts(lines), f"{path}/{LINE_STARTS}")
    return lines


def line_starts(spark: SparkSession, path: str) -> DataFrame | None:
    """Where the files of the order lines under ``path`` begin, if this is stored."""
    return spark.read.parquet(f"{path}/{LINE_STARTS}") if table_exists(spark, f"{path}/{LINE_STARTS}") else None


def clean_layer_build(spark: SparkSession, raw_dir: str, clean_dir: str) -> DataFrame:
    """Write the five clean tables and the findings; return the stored clean order lines."""
    raw = RawInputs.load(spark, raw_dir)
    layer = CleanLayer.build(raw)
    customers = replace_table(layer.customers, f"{clean_dir}/customers")
    replace_table(layer.categories, f"{clean_dir}/categories")
    products = replace_table(layer.products, f"{clean_dir}/products")
    replace_table(layer.rates, f"{clean_dir}/currency_rates")
    layer = replace(layer, customers=customers, products=products)
    lines = store_ordered_lines(layer, clean_dir)
    # The findings count each line once, as it was before it met the catalog.
    checked = layer.with_orders(single_lines(lines, products, layer.sizes.products))
    findings = reports.dq_findings(raw.customer_snapshots, raw.order_feed, checked, lines)
    replace_table(findings.coalesce(1), f"{clean_dir}/dq_findings")
    return lines


def clean_layer_csv_export(spark: SparkSession, raw_dir: str, csv_dir: str) -> DataFrame:
    """Write the five clean tables as headered CSV files, compressed with gzip, and
    return the clean order lines read back from them with their declared types."""
    layer = CleanLayer.build(RawInputs.load(spark, raw_dir))
    tables = {
        "customers": layer.customers,
        "categories": layer.categories,
        "products": layer.products,
        "currency_rates": layer.rates,
        "order_lines": layer.order_lines(),
    }
    for name, df in tables.items():
        write_csv_table(df, f"{csv_dir}/{name}", compression="gzip")
    return read_csv_table(spark, f"{csv_dir}/order_lines", schemas.CLEAN_ORDER_LINES)


@dataclass(frozen=True)
class StoredClean:
    customers: DataFrame
    categories: DataFrame
    products: DataFrame
    rates: DataFrame
    order_lines: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, clean_dir: str) -> "StoredClean":
        want = {
            "customers": schemas.CLEAN_CUSTOMERS,
            "categories": schemas.CLEAN_CATEGORIES,
            "products": schemas.CLEAN_PRODUCTS,
            "currency_rates": schemas.CLEAN_RATES,
            "order_lines": schemas.CLEAN_ORDER_LINES,
        }
        frames = [
            spark.read.schema(schema).parquet(f"{clean_dir}/{name}").select(*schema.fieldNames())
            for name, schema in want.items()
        ]
        return cls(*frames)


# Stage two ------------------------------------------------------------------

def star_schema_load(spark: SparkSession, clean_dir: str, warehouse_dir: str) -> DataFrame:
    """Build the star schema from the stored clean layer as a full refresh.

    Writes the four dimensions and the fact (each replaced whole) and a
    ``_row_counts`` table; returns the stored fact.
    """
    clean = StoredClean.read(spark, clean_dir)
    tables = {
        "dim_customer": model.dim_customer(clean.customers),
        "dim_product": model.dim_product(clean.products),
        "dim_currency_rate": model.dim_currency_rate(clean.rates),
        "dim_date": model.dim_date(clean.order_lines),
    }
    stored = {name: replace_table(df, f"{warehouse_dir}/{name}") for name, df in tables.items()}
    fact = model.fact_order_line(clean.order_lines, f"{warehouse_dir}/_fact_numbering", line_starts(spark, clean_dir))
    stored["fact_order_line"] = replace_table(fact, f"{warehouse_dir}/fact_order_line")
    counts = [("warehouse", name, stored[name].count()) for name in WAREHOUSE_TABLES]
    replace_table(count_rows(spark, counts).coalesce(1), f"{warehouse_dir}/_row_counts")
    return stored["fact_order_line"]


# Stage three ----------------------------------------------------------------

def read_warehouse(spark: SparkSession, warehouse_dir: str) -> dict[str, DataFrame]:
    return {name: spark.read.parquet(f"{warehouse_dir}/{name}") for name in WAREHOUSE_TABLES}


def metric_frames(wh: dict[str, DataFrame], raw_feed: DataFrame, group: str, k: int) -> dict[str, DataFrame]:
    fact, products, customers = wh["fact_order_line"], wh["dim_product"], wh["dim_customer"]
    # Stored tables count from file metadata; the count sizes the product join.
    product_rows = products.count()
    return {
        "daily_active_users": metrics.daily_active_users(fact, customers),
        "category_revenue": metrics.category_revenue(fact, products, group, product_rows),
        "top_products": metrics.top_products(fact, products, k),
        "top_products_by_region": metrics.top_products_by_region(fact, products, customers, k),
        "customer_lifetime_value": metrics.customer_lifetime_value(customers, fact),
        "duplicate_orders": metrics.duplicate_orders(raw_feed),
        "faulty_transactions": metrics.faulty_transactions(fact),
    }


def metrics_run(
    spark: SparkSession,
    warehouse_dir: str,
    raw_dir: str,
    metrics_dir: str,
    group: str = metrics.DEFAULT_GROUP,
    k: int = metrics.DEFAULT_K,
) -> DataFrame:
    """Evaluate the seven metrics on the stored warehouse, write each (sorted as
    its query states, replacing earlier results) and return their row counts."""
    wh = read_warehouse(spark, warehouse_dir)
    feed = read_input(spark, raw_dir, "order_feed")
    counts = []
    for name, df in metric_frames(wh, feed, group, k).items():
        # A sorted result is written in sorted order: range partitions in sequence.
        written = replace_table(df, f"{metrics_dir}/{name}")
        counts.append((name, written.count()))
    return spark.createDataFrame(counts, "metric string, rows bigint")


# The whole run --------------------------------------------------------------

def _signature(spark: SparkSession, raw_dir: str) -> str:
    """The inputs' row counts, and the path, size and time of each of their files."""
    inputs = {n: read_input(spark, raw_dir, n) for n in schemas.DAILY_INPUTS}
    paths = sorted(file for df in inputs.values() for file in df.inputFiles())
    files = []
    for path in paths:
        file = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(spark.sparkContext._jvm.java.net.URI(path))
        status = file.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(file)
        files.append([path, status.getLen(), status.getModificationTime()])
    counts = {n: df.count() for n, df in inputs.items()}
    return json.dumps({"raw_dir": raw_dir, "rows": counts, "files": files}, sort_keys=True)


def _stage_done(spark: SparkSession, marker: str, signature: str) -> bool:
    if not table_exists(spark, marker):
        return False
    row = spark.read.parquet(marker).first()
    return row is not None and row["signature"] == signature


def _mark(spark: SparkSession, marker: str, signature: str) -> None:
    spark.createDataFrame([(signature,)], "signature string").coalesce(1).write.mode("overwrite").parquet(marker)


def daily_full_refresh(spark: SparkSession, raw_dir: str, work_dir: str, resume: bool = False) -> DataFrame:
    """Run the three stages in order and return row counts of the inputs, the
    warehouse tables and the metrics (seventeen rows).

    With ``resume``, leading stages whose completion markers match the current
    input files are skipped, so a failed run restarts from its last completed
    stage. Without it every stage runs and replaces its outputs.
    """
    clean_dir, wh_dir, metrics_dir = f"{work_dir}/clean", f"{work_dir}/warehouse", f"{work_dir}/metrics"
    signature = _signature(spark, raw_dir)
    stages = [
        ("clean", lambda: clean_layer_build(spark, raw_dir, clean_dir)),
        ("warehouse", lambda: star_schema_load(spark, clean_dir, wh_dir)),
        ("metrics", lambda: metrics_run(spark, wh_dir, raw_dir, metrics_dir).write.mode("overwrite").parquet(
            f"{metrics_dir}/_row_counts")),
    ]
    markers = [f"{work_dir}/_done/{stage}" for stage, _ in stages]
    done = 0
    while resume and done < len(stages) and _stage_done(spark, markers[done], signature):
        done += 1
    # From here on nothing counts as done until it is done again, should this run stop.
    for marker in markers[done:]:
        _mark(spark, marker, "")
    for marker, (_, run) in list(zip(markers, stages))[done:]:
        run()
        _mark(spark, marker, signature)
    inputs = [("input", n, c) for n, c in json.loads(signature)["rows"].items()]
    warehouse = spark.read.parquet(f"{wh_dir}/_row_counts").select("stage", "name", "rows")
    metric_rows = spark.read.parquet(f"{metrics_dir}/_row_counts").select(
        F.lit("metric").alias("stage"), F.col("metric").alias("name"), "rows"
    )
    return count_rows(spark, inputs).unionByName(warehouse).unionByName(metric_rows)

