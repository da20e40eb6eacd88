"""Text files: whole files are accepted or refused, and their text arrives unchanged."""

from __future__ import annotations

import csv
import datetime as dt
import io
import json

from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.plans import arrivals
from ledgerline.sources import landing
from ledgerline.sources.files import read_csv_table, write_csv_table

HEADERS = {
    "customer": "cust_id,created_at,country,region,type,zip,active",
    "orders": "order_id,cust_id,order date,prod_id,quantity,status",
    "product": "prod_id,cat_id,prod_name,price,currency",
    "prod_cat_tree": "cat_id,child,parent",
}
NUMBERS = {"customer": {0: int}, "orders": {1: int, 3: int, 4: float}, "product": {0: int, 1: int, 3: float}, "prod_cat_tree": {0: int}}


def plain_verdict(feed, content):
    """Accepted, rows, nulls and characters of a file, by Python's own parsers."""
    try:
        if feed == "currency_conversion":
            records = [[q["date"], q["currency"], q["conversion"]] for q in json.loads(content)]
            texts = {0, 1}
        else:
            header, *records = csv.reader(io.StringIO(content, newline=""), strict=True)
            records = [[value or None for value in record] for record in records]
            assert ",".join(header) == HEADERS[feed] and all(len(record) == len(header) for record in records)
            for record in records:
                for k, kind in NUMBERS[feed].items():
                    kind(record[k] or 0)
            texts = set(range(len(header))) - set(NUMBERS[feed])
    except (ValueError, AssertionError, csv.Error):
        return False, 0, 0, 0
    values = [value for record in records for value in record]
    return True, len(records), values.count(None), sum(len(r[k] or "") for r in records for k in texts)


def files(spark, contents):
    day = dt.datetime(2025, 2, 3, 6)
    rows = [(k, day + dt.timedelta(days=k), feed, text) for k, (feed, text) in enumerate(contents)]
    return spark.createDataFrame(rows, schemas.LANDED_FILES)


def test_given_files_match_a_plain_parser(spark, small_dir, scratch_dir):
    given = spark.read.parquet(f"{small_dir}/landed_files.parquet")
    found = {r.file_id: (r.accepted, r.rows, r.nulls, r.characters) for r in landing.ingest_files(given, scratch_dir).collect()}
    assert found == {r.file_id: plain_verdict(r.feed, r.content) for r in given.collect()}


def test_one_wrong_record_refuses_the_whole_file(spark, scratch_dir):
    tree = HEADERS["prod_cat_tree"]
    contents = [
        ("prod_cat_tree", f'{tree}\n1," a, b",NA\n2,"line\nbreak ""q""",\n'),  # invented records
        ("prod_cat_tree", f"{tree}\n1,a,all"),
        ("prod_cat_tree", f"{tree}\n"),
        ("prod_cat_tree", "cat_id,parent,child\n1,a,all\n"),
        ("prod_cat_tree", f"{tree}\n1,a\n"),
        ("prod_cat_tree", f"{tree}\n1,a,all,more\n"),
        ("prod_cat_tree", f"{tree}\none,a,all\n"),
        ("prod_cat_tree", f'{tree}\n1,a,all\n2,b,"cut of'),
        ("currency_conversion", '[{"date": "2025-02-03",\n"currency": " eur", "conversion": null}, {"date": null, "currency": "YEN", "conversion": 1}]'),
        ("currency_conversion", '[{"date": "2025-02-03", "currency": "EUR", "conversion": 1.1},'),
        ("currency_conversion", '[{"date": "2025-02-03", "currency": "EUR", "conversion": "much"}]'),
        ("other", "x"),
        (None, "x"),
        ("orders", None),
    ]
    found = landing.ingest_files(files(spark, contents), scratch_dir).orderBy("file_id").collect()
    assert [row.accepted for row in found] == [True] * 3 + [False] * 5 + [True] + [False] * 5
    assert all(row.accepted == (row.reason is None) for row in found)
    assert [(row.rows, row.nulls, row.characters) for row in found[:4]] == [(2, 1, 21), (1, 0, 4), (0, 0, 0), (0, 0, 0)]
    stored = landing.accepted_records(spark, scratch_dir, "prod_cat_tree").orderBy("file_id", "pos").drop("pos").collect()
    assert [tuple(row) for row in stored] == [(0, 1, " a, b", "NA"), (0, 2, 'line\nbreak "q"', None), (1, 1, "a", "all")]
    quotes = landing.accepted_records(spark, scratch_dir, "currency_conversion").orderBy("pos").collect()
    assert [tuple(row) for row in quotes] == [(8, 0, "2025-02-03", " eur", None), (8, 1, None, "YEN", 1.0)]


def test_exported_text_comes_back_unchanged(spark, scratch_dir):
    rows = [(1, "line\nbreak", 'a "quote", and comma'), (2, "", None), (3, None, " padded\t"), (None, "NA", "back\\slash")]
    table = spark.createDataFrame(rows, schemas.CATEGORY_TREE)
    write_csv_table(table, f"{scratch_dir}/tree")
    back = read_csv_table(spark, f"{scratch_dir}/tree", schemas.CATEGORY_TREE)
    assert sorted(map(repr, map(tuple, back.collect()))) == sorted(map(repr, rows))


def test_a_line_arrives_with_the_first_file_that_holds_it(spark, scratch_dir):
    head = HEADERS["orders"]
    first = f"{head}\nA-1,5,2/2/2025 9:00,7,1,paid\nA-2,5,2/4/2025 9:00,7,1,paid\n"
    later = f"{head}\n A-001 ,5,2/2/2025 9:00,7,1,PAID\nA-3,5,2/2/2025 9:00,7,1,paid\nA-4,5,,7,1,paid\n"
    landing.ingest_files(files(spark, [("orders", first), ("orders", later), ("orders", first), ("orders", "cut")]), scratch_dir)
    profile = arrivals.late_arrival_profile(arrivals.landed_orders(spark, scratch_dir)).collect()
    assert sorted(profile, key=str) == sorted([(-1, 1, 1 / 3), (1, 1, 2 / 3), (2, 1, 1.0), (None, 1, None)], key=str)
    nothing = arrivals.landed_orders(spark, scratch_dir).where(F.lit(False))
    assert arrivals.late_arrival_profile(nothing).count() == 0
