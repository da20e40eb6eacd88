"""Stage one: raw inputs to clean tables.

Cleaning order is fixed: categories before products; customers and products
before order validation; de-duplication before flags and counts.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions import (
    lower_strip,
    pad_shop_order_id,
    parse_iso_date,
    parse_us_date,
    parse_us_timestamp,
    round_line,
    strip,
    to_day,
    upper_strip,
    yes_no,
)
from ledgerline.operators import (
    DEFAULT_BROADCAST_ROWS,
    asof_lookup,
    broadcast_if_small,
    dimension_join,
    carry_forward_calendar,
    flag_membership,
    frequent_keys,
    keep_first,
    latest_non_null,
    spread_hot_rows,
)
from ledgerline.sources.raw import RawInputs
from ledgerline.sources.storage import replace_table

# Fault reasons, listed from the highest priority down: a line breaking
# several rules carries the first reason that applies.
REASON_UNKNOWN_PRODUCT = "prod_id not in product table"
REASON_UNKNOWN_CUSTOMER = "cust_id not in customer table"
REASON_BAD_QUANTITY = "non-integer or zero quantity"
REASON_MISSING_CUSTOMER = "missing cust_id"

# Statuses that make a sound line a sale.
SALE_STATUSES = ("paid", "shipped")

# Tasks that hold order lines in memory get no more than about this many each.
LINES_PER_TASK = 500_000
# Below this many lines, another task costs more time than it saves.
LEAST_LINES_PER_TASK = 20_000

ORDER_COLUMNS = ["order_id", "cust_id", "order_ts", "order_date", "prod_id", "quantity", "status"]
# Where customers are too many to broadcast, normalised lines carry this column: it splits hot customers.
CUSTOMER_PART = "_customer_part"
# Lines that are stored in order are dealt over tasks by ranges of these columns, then sorted by all of ``LINE_ORDER``.
LINE_RANGE = ["order_ts", "order_id", "prod_id", "cust_id"]
# Rows tied on order time, order and product are ordered by the rest, so that their order is repeatable.
LINE_ORDER = [*LINE_RANGE, "quantity", "status", "price", "currency", "rate_to_usd"]
# Lines that are partitioned by order day carry this column where some days are split.
DAY_PART = "_day_part"
LINE_COLUMNS = [
    "order_id", "cust_id", "prod_id", "order_ts", "order_date", "status", "quantity",
    "currency", "price", "rate_to_usd", "unit_price_usd", "revenue_usd",
    "is_faulty", "fault_reason", "is_valid_sale",
]


def clean_customers(snapshots: DataFrame) -> DataFrame:
    """One current record per customer: each field from the newest snapshot where
    it is not null, then standardised."""
    parsed = snapshots.withColumn("created_at", parse_us_date("created_at"))
    latest = latest_non_null(
        parsed, "cust_id", "created_at", ["country", "region", "type", "zip", "active"]
    )
    return latest.select(
        "cust_id",
        "created_at",
        upper_strip("country").alias("country"),
        lower_strip("region").alias("region"),
        lower_strip("type").alias("customer_type"),
        "zip",
        yes_no("active").alias("is_active"),
    )


def category_group(name, parent):
    """The category itself when its parent is 'all' (any case), else the parent: one hop."""
    return F.when(F.lower(parent) == "all", name).otherwise(parent)


def clean_categories(tree: DataFrame) -> DataFrame:
    """Trimmed category tree with each category's one-hop group; rows are kept as they are."""
    name, parent = strip("child"), strip("parent")
    return tree.select(
        "cat_id",
        name.alias("category_name"),
        parent.alias("parent_category"),
        category_group(name, parent).alias("category_group"),
    )


def clean_products(catalog: DataFrame, categories: DataFrame) -> DataFrame:
    """Catalog rows with trimmed names, upper-cased currency and their category.

    A left join: a product matching several category rows repeats, one with
    no match stays once with null category fields. The category tree is a
    small reference table of names; Spark broadcasts it when its size allows.
    """
    prods = catalog.select(
        "prod_id",
        "cat_id",
        strip("prod_name").alias("prod_name"),
        "price",
        upper_strip("currency").alias("currency"),
    )
    cats = categories.select(
        F.col("cat_id").alias("_cat_id"), "category_name", "category_group"
    )
    return prods.join(cats, prods["cat_id"] == cats["_cat_id"], "left").drop("_cat_id")


def clean_rates(quotes: DataFrame) -> DataFrame:
    """One rate per (day, currency): the quote earliest in the feed wins, even if null."""
    parsed = quotes.select(
        "pos",
        parse_iso_date("date").alias("rate_date"),
        upper_strip("currency").alias("currency"),
        F.col("conversion").alias("rate_to_usd"),
    )
    return keep_first(parsed, ["rate_date", "currency"], "pos", ["rate_to_usd"])


def standardize_orders(feed: DataFrame, keep: tuple = ()) -> DataFrame:
    """Per-row standardisation of raw order lines, without de-duplication.

    Columns named in ``keep`` are passed through unchanged after the seven.
    """
    # Two projections: the stripped id is computed once and then re-padded;
    # Catalyst keeps them apart rather than repeat the strip in each branch.
    stripped = feed.select(
        strip("order_id").alias("_order_id"),
        "cust_id",
        parse_us_timestamp("order_time").alias("order_ts"),
        "prod_id",
        "quantity",
        lower_strip("status").alias("status"),
        *keep,
    )
    return stripped.select(
        pad_shop_order_id("_order_id").alias("order_id"),
        "cust_id",
        "order_ts",
        to_day("order_ts").alias("order_date"),
        "prod_id",
        "quantity",
        "status",
        *keep,
    )


def tasks_for_lines(spark: SparkSession, lines: int | None) -> int:
    """Over how many tasks to shuffle ``lines`` order lines: the session's number, or more if a task would hold too many."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-(lines or 0) // LINES_PER_TASK))


def normalize_orders(feed: DataFrame, hot_customers: list[tuple] | None = None, rows: int | None = None) -> DataFrame:
    """Standardised order lines, one per distinct line (nulls equal to nulls).

    The de-duplication is an aggregate on all seven columns: it is partial
    on each map task, and no single value of any column decides the shuffle
    partition, so a hot customer or product does not skew it.

    With ``hot_customers``, the most frequent ones, lines are partitioned by
    customer instead, and those of hot customers or of none by order as well. The
    join to a customer table too large to broadcast then needs no further
    shuffle of the lines, and the lines of an order stay together, which
    compresses better. ``rows``, the feed's row count, keeps each task's share small.
    """
    lines = standardize_orders(feed)
    if hot_customers is None:
        return lines.dropDuplicates(ORDER_COLUMNS)
    placed = spread_hot_rows(lines, ["cust_id"], hot_customers, CUSTOMER_PART, ["order_id", "order_ts"])
    # The number is given so that small partitions aren't merged: a task de-duplicates and joins its lines in memory.
    tasks = tasks_for_lines(feed.sparkSession, rows)
    placed = placed.select(*ORDER_COLUMNS, CUSTOMER_PART).repartition(tasks, "cust_id", CUSTOMER_PART)
    return placed.dropDuplicates([*ORDER_COLUMNS, CUSTOMER_PART])


def place_by_day(lines: DataFrame, by: list[str], counted: DataFrame | None = None) -> DataFrame:
    """``lines`` partitioned by order day, so that they can be stored by day without another shuffle.

    A day with more lines than a task should hold is split by a hash of the
    columns ``by``; the column ``DAY_PART`` then tells its parts apart. Days are
    counted in ``counted`` where that is given, which may be quicker to read.
    """
    spark = lines.sparkSession
    days = (lines if counted is None else counted).groupBy("order_date").count().collect()
    tasks = tasks_for_lines(spark, sum(row["count"] for row in days))
    crowded = [(row["order_date"], -(-row["count"] // LINES_PER_TASK)) for row in days if row["count"] > LINES_PER_TASK]
    if not crowded:
        return lines.repartition(tasks, "order_date")
    parts = F.broadcast(spark.createDataFrame(crowded, "_crowded_day date, _parts long"))
    marked = lines.join(parts, F.col("order_date").eqNullSafe(F.col("_crowded_day")), "left")
    part = F.pmod(F.xxhash64(*by), F.coalesce("_parts", F.lit(1)))
    return marked.withColumn(DAY_PART, part).drop("_crowded_day", "_parts").repartition(tasks, "order_date", DAY_PART)


def place_in_order(lines: DataFrame, rows: int | None) -> DataFrame:
    """``lines`` partitioned by ranges of ``LINE_RANGE``, nulls last. ``rows``, about how many there are, sizes the tasks."""
    spark = lines.sparkSession
    useful = min(int(spark.conf.get("spark.sql.shuffle.partitions")), (rows or 0) // LEAST_LINES_PER_TASK + 1)
    tasks = max(useful, -(-(rows or 0) // LINES_PER_TASK))
    return lines.repartitionByRange(tasks, *(F.col(c).asc_nulls_last() for c in LINE_RANGE))


def single_lines(lines: DataFrame, products: DataFrame, product_rows: int | None = None) -> DataFrame:
    """The normalised order lines behind clean ``lines``, in which a line is repeated for each catalog row of its product.

    Only lines of products with several rows are compared with each other; all others are single already.
    """
    repeated = products.groupBy("prod_id").count().where("count > 1 and prod_id is not null").select("prod_id")
    if product_rows is not None:
        repeated = broadcast_if_small(repeated, product_rows)
    lines = lines.select(*ORDER_COLUMNS)
    single = lines.join(repeated, "prod_id", "left_anti").select(*ORDER_COLUMNS)
    return single.unionByName(lines.join(repeated, "prod_id", "left_semi").select(*ORDER_COLUMNS).distinct())


def bad_quantity(q) -> F.Column:
    """Null, zero, negative or fractional quantity (never null itself)."""
    q = F.col(q) if isinstance(q, str) else q
    return F.coalesce(q.isNull() | (q <= 0) | (q % 1 != 0), F.lit(True))


def fault_columns(known_customer: str, known_product: str) -> dict:
    """is_faulty, fault_reason and is_valid_sale from the two membership flags."""
    missing_cust = F.col("cust_id").isNull()
    unknown_cust = F.col("cust_id").isNotNull() & ~F.col(known_customer)
    unknown_prod = ~F.col(known_product)
    reason = (
        F.when(unknown_prod, F.lit(REASON_UNKNOWN_PRODUCT))
        .when(unknown_cust, F.lit(REASON_UNKNOWN_CUSTOMER))
        .when(bad_quantity("quantity"), F.lit(REASON_BAD_QUANTITY))
        .when(missing_cust, F.lit(REASON_MISSING_CUSTOMER))
    )
    return {"fault_reason": reason}


def with_fault_flags(lines: DataFrame, known_customer: str, known_product: str) -> DataFrame:
    flagged = lines.withColumns(fault_columns(known_customer, known_product))
    is_faulty = F.col("fault_reason").isNotNull()
    is_sale = F.coalesce(F.col("status").isin(*SALE_STATUSES), F.lit(False))
    return flagged.withColumns({"is_faulty": is_faulty, "is_valid_sale": ~is_faulty & is_sale})


def flag_customers(orders: DataFrame, customers: DataFrame, sizes: "DimensionSizes") -> DataFrame:
    """Add ``_known_customer``: whether the line's customer is in the customer table."""
    if sizes.unknown_customers is None:
        return flag_membership(
            orders, "cust_id", customers, "cust_id", "_known_customer", sizes.customers, sizes.hot_customers, CUSTOMER_PART
        )
    unknown = flag_membership(orders, "cust_id", sizes.unknown_customers, "cust_id", "_unknown_customer", 0)
    return unknown.withColumn("_known_customer", F.col("cust_id").isNotNull() & ~F.col("_unknown_customer")).drop("_unknown_customer")


def validate_orders(
    orders: DataFrame, customers: DataFrame, catalog: DataFrame, sizes: "DimensionSizes | None" = None
) -> DataFrame:
    """Every normalised line with is_faulty, fault_reason and is_valid_sale."""
    sizes = sizes or DimensionSizes()
    flagged = flag_customers(orders, customers, sizes)
    flagged = flag_membership(flagged, "prod_id", catalog, "prod_id", "_known_product", sizes.catalog, sizes.hot_products)
    out = with_fault_flags(flagged, "_known_customer", "_known_product")
    return out.select(*ORDER_COLUMNS, "is_faulty", "fault_reason", "is_valid_sale")


@dataclass(frozen=True)
class RateBook:
    """The carried-forward rate calendar and its row count (for the broadcast check)."""

    calendar: DataFrame
    rows: int

    @staticmethod
    def calendar_rows(rates: DataFrame) -> DataFrame:
        """One-row frame: the calendar's row count (each currency's quoted span in days)."""
        spans = rates.where(F.col("currency").isNotNull() & F.col("rate_date").isNotNull())
        per_currency = spans.groupBy("currency").agg(
            (F.datediff(F.max("rate_date"), F.min("rate_date")) + 1).alias("days")
        )
        return per_currency.agg(F.coalesce(F.sum("days"), F.lit(0)).cast("long").alias("n"))

    @classmethod
    def from_rates(cls, rates: DataFrame, rows: int | None = None) -> "RateBook":
        """The calendar of ``rates``; ``rows`` is its row count when already known,
        else it is computed by one small action on the quote feed (never on the lines)."""
        calendar = carry_forward_calendar(rates, "currency", "rate_date", ["rate_to_usd"])
        if rows is None:
            rows = cls.calendar_rows(rates).first()[0]
        return cls(calendar, int(rows))

    def attach(self, lines: DataFrame, currency: str = "currency", day: str = "order_date") -> DataFrame:
        """Add rate_date and rate_to_usd: the latest quote on or before ``day``."""
        out = asof_lookup(
            lines, F.col(currency), F.col(day), self.calendar, "currency", ["rate_to_usd"], self.rows
        )
        return out.withColumnsRenamed(
            {"asof_quote_date": "rate_date", "asof_rate_to_usd": "rate_to_usd"}
        )


@dataclass(frozen=True)
class DimensionSizes:
    """What decides how order lines meet customers and products.

    Upper bounds on the rows of each side (None: unknown, the join is left to
    Spark), and the lines' most frequent keys where a side is too large to
    broadcast (None: each join counts them for itself). ``lines`` counts the raw order lines.
    ``unknown_customers`` holds the lines' customers that are not in the customer
    table, where these are known and few: they are then broadcast instead of the table.
    """

    customers: int | None = None
    catalog: int | None = None
    products: int | None = None
    hot_customers: list[tuple] | None = None
    hot_products: list[tuple] | None = None
    lines: int | None = None
    unknown_customers: DataFrame | None = None

    def with_hot_keys(self, feed: DataFrame, broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> "DimensionSizes":
        """With the frequent keys of the sides that exceed ``broadcast_rows``, counted once on the raw feed."""
        large = lambda *rows: any(n is not None and n > broadcast_rows for n in rows)
        return replace(
            self,
            hot_customers=frequent_keys(feed, ["cust_id"]) if large(self.customers) else None,
            hot_products=frequent_keys(feed, ["prod_id"]) if large(self.catalog, self.products) else None,
        )

    @classmethod
    def measure(cls, snapshots: DataFrame, catalog: DataFrame, products: DataFrame) -> "DimensionSizes":
        """Row counts: snapshots and catalog from file metadata, clean products
        (catalog rows times their category matches) by one count."""
        counts = count_rows({"customers": snapshots, "catalog": catalog, "products": products})
        return cls(counts["customers"], counts["catalog"], counts["products"])


def count_rows(frames: dict[str, DataFrame], extra: dict[str, DataFrame] | None = None) -> dict[str, int]:
    """Row counts of several frames in one job (a union of one-row counts).

    ``extra`` adds frames that already hold one row with a count column ``n``.
    A bare count of a Parquet input reads only file metadata.
    """
    parts = [df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(k).alias("name"), "n") for k, df in frames.items()]
    parts += [df.select(F.lit(k).alias("name"), F.col("n").cast("long")) for k, df in (extra or {}).items()]
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    return {r["name"]: int(r["n"]) for r in union.collect()}


def price_lines(
    lines: DataFrame, products: DataFrame, rates: RateBook, known_product: str | None = None, product_rows: int | None = None,
    hot_products: list[tuple] | None = None,
) -> DataFrame:
    """Attach price and currency from every matching product row, then the as-of
    rate, then round. With ``known_product`` set, a marker column says whether
    any product row matched, so the same join also answers membership."""
    prods = products.select(F.col("prod_id").alias("_prod_id"), "price", "currency")
    if known_product:
        prods = prods.withColumn(known_product, F.lit(True))
    probe = lines.withColumn("_prod_id", F.col("prod_id"))
    joined = dimension_join(probe, prods, ["_prod_id"], "left", product_rows, hot=hot_products).drop("_prod_id")
    if known_product:
        joined = joined.withColumn(known_product, F.coalesce(F.col(known_product), F.lit(False)))
    priced = rates.attach(joined)
    unit = round_line(F.col("price") * F.col("rate_to_usd"))
    return priced.withColumn("unit_price_usd", unit).withColumn(
        "revenue_usd", round_line(F.col("unit_price_usd") * F.col("quantity"))
    )


def convert_currency(
    orders: DataFrame, products: DataFrame, rates: RateBook, sizes: DimensionSizes | None = None
) -> DataFrame:
    sizes = sizes or DimensionSizes()
    priced = price_lines(orders, products, rates, product_rows=sizes.products, hot_products=sizes.hot_products)
    return priced.select(
        "order_id", "prod_id", "order_date", "quantity", "currency", "price",
        "rate_to_usd", "unit_price_usd", "revenue_usd",
    )


def clean_order_lines(
    orders: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    rates: RateBook,
    keep_rate_date: bool = False,
    sizes: DimensionSizes | None = None,
) -> DataFrame:
    """The fifteen-column clean order lines.

    One join to the product rows both prices each line and tells whether its
    product is known (every product row carries a marker), so the catalog is
    joined once instead of twice. With known ``sizes``, small customer and
    product sides are broadcast and the lines are not shuffled for them.
    """
    sizes = sizes or DimensionSizes()
    flagged = flag_customers(orders, customers, sizes)
    priced = price_lines(flagged, products, rates, "_known_product", sizes.products, sizes.hot_products)
    out = with_fault_flags(priced, "_known_customer", "_known_product")
    extra = ["rate_date"] if keep_rate_date else []
    return out.select(*LINE_COLUMNS, *extra)


@dataclass(frozen=True)
class CleanLayer:
    """The five clean tables of one run, as lazy DataFrames."""

    customers: DataFrame
    categories: DataFrame
    products: DataFrame
    rates: DataFrame
    orders: DataFrame  # normalised, de-duplicated lines (before flags)
    rate_book: RateBook
    catalog: DataFrame
    sizes: DimensionSizes = DimensionSizes()
    feed: DataFrame | None = None  # the raw lines behind ``orders``
    placed: bool = False  # whether lines are partitioned by order day

    @classmethod
    def build(cls, raw: RawInputs) -> "CleanLayer":
        customers = clean_customers(raw.customer_snapshots)
        categories = clean_categories(raw.category_tree)
        products = clean_products(raw.product_catalog, categories)
        rates = clean_rates(raw.currency_quotes)
        # Every size check of the run in one small job over the reference inputs.
        counts = count_rows(
            {"customers": raw.customer_snapshots, "catalog": raw.product_catalog, "products": products, "lines": raw.order_feed},
            {"calendar": RateBook.calendar_rows(rates)},
        )
        sizes = DimensionSizes(counts["customers"], counts["catalog"], counts["products"], lines=counts["lines"])
        sizes = sizes.with_hot_keys(raw.order_feed)
        orders = normalize_orders(raw.order_feed, sizes.hot_customers, sizes.lines)
        book = RateBook.from_rates(rates, counts["calendar"])
        return cls(customers, categories, products, rates, orders, book, raw.product_catalog, sizes, raw.order_feed)

    def order_lines(self, keep_rate_date: bool = False) -> DataFrame:
        return clean_order_lines(
            self.orders, self.customers, self.products, self.rate_book, keep_rate_date, self.sizes
        )

    def stored(self, path: str) -> "CleanLayer":
        """The same layer with its reference tables stored under ``path``, for jobs that use them again and again."""
        names = ("customers", "categories", "products", "rates", "catalog")
        tables = {name: replace_table(getattr(self, name), f"{path}/{name}") for name in names}
        calendar = replace_table(self.rate_book.calendar, f"{path}/calendar")
        return replace(self, **tables, rate_book=replace(self.rate_book, calendar=calendar))

    def with_orders(self, orders: DataFrame) -> "CleanLayer":
        """The same reference data with other normalised lines (e.g. deliveries)."""
        return replace(self, orders=orders, sizes=replace(self.sizes, unknown_customers=None), feed=None, placed=False)

    def by_day(self, path: str, broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> "CleanLayer":
        """The same layer for jobs that store its lines by order day.

        The shuffle that removes repeated lines then also brings those of a day
        together. A customer table too large to broadcast needs no shuffle of the
        lines either: the customers it lacks are found from the ids alone, stored
        under ``path`` and broadcast. Where these or the products are too many as well,
        the layer stays as it is, and lines are shuffled by day when they are stored.
        """
        sizes = self._broadcast_sizes(path, broadcast_rows)
        if sizes is None:
            return self
        lines = place_by_day(standardize_orders(self.feed), ["order_id", "order_ts"])
        return replace(self, orders=lines.distinct(), sizes=sizes, placed=True)

    def _broadcast_sizes(self, path: str, broadcast_rows: int) -> DimensionSizes | None:
        """Sizes with which every table that lines are joined to is broadcast, or None if one is too large."""
        large = lambda *rows: any(n is not None and n > broadcast_rows for n in rows)
        sizes = self.sizes
        if self.feed is None or large(sizes.catalog, sizes.products):
            return None
        if large(sizes.customers):
            ids = self.feed.select("cust_id").dropna().distinct()
            unknown = replace_table(ids.join(self.customers.select("cust_id"), "cust_id", "left_anti"), f"{path}/unknown_customers")
            if large(unknown.count()):
                return None
            sizes = replace(sizes, unknown_customers=unknown)
        return sizes

    def ordered_lines(self, path: str, broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
        """The clean order lines sorted by ``LINE_ORDER``, nulls last, for tables that are stored in this order.

        The shuffle that removes repeated lines also puts them in order, where all other
        tables can be broadcast as in :meth:`by_day`. Else lines are shuffled once more.
        """
        sizes = self._broadcast_sizes(path, broadcast_rows)
        if sizes is None:
            lines = place_in_order(self.order_lines(), self.sizes.lines)
        else:
            orders = place_in_order(standardize_orders(self.feed), sizes.lines).dropDuplicates(ORDER_COLUMNS)
            lines = replace(self, orders=orders, sizes=sizes).order_lines()
        # Spark sorts within the ranges, since they follow the leading columns of this order.
        return lines.orderBy(*(F.col(c).asc_nulls_last() for c in LINE_ORDER))

    def validated(self) -> DataFrame:
        return validate_orders(self.orders, self.customers, self.catalog, self.sizes)
