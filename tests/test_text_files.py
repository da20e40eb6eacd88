"""Headered CSV and JSON-array inputs, and the clean layer as CSV."""

from __future__ import annotations

import json

import pytest

from ledgerline.plans import cleaning, jobs
from ledgerline.sources.files import read_csv_input, read_quote_array, write_csv_table
from ledgerline.sources.raw import RawInputs, read_input

from helpers import bag


def test_order_csv_with_its_original_header(spark, scratch_dir):
    # Made-up order lines in the shop system's export layout.
    text = (
        "order_id,cust_id,order date,prod_id,quantity,status\n"
        "A-5,42491,1/20/2020 2:52,2,2.0,Paid\n"
        " A-21,,1/21/2020 14:05,3,0.1,shipped\n"
    )
    path = f"{scratch_dir}/orders.csv"
    with open(path, "w") as f:
        f.write(text)
    rows = read_csv_input(spark, path, "order_feed").collect()
    assert [tuple(r) for r in rows] == [
        ("A-5", 42491, "1/20/2020 2:52", 2, 2.0, "Paid"),
        (" A-21", None, "1/21/2020 14:05", 3, 0.1, "shipped"),
    ]
    normalized = cleaning.normalize_orders(read_csv_input(spark, path, "order_feed"))
    assert sorted(r["order_id"] for r in normalized.collect()) == ["A-005", "A-021"]


def test_reordered_csv_header_fails(spark, scratch_dir):
    path = f"{scratch_dir}/tree.csv"
    with open(path, "w") as f:
        f.write("child,cat_id,parent\nfudge,3,Sweet\n")
    with pytest.raises(Exception):
        read_csv_input(spark, path, "category_tree").collect()


def test_quote_array_keeps_feed_order(spark, scratch_dir):
    # Made-up quotes: 2020-01-28 is quoted twice and the first quote must win.
    quotes = [
        {"date": "2020-01-28", "currency": "YEN", "conversion": 0.14534},
        {"date": "2020-01-27", "currency": "USD", "conversion": 1.002},
        {"date": "2020-01-28", "currency": "yen ", "conversion": 0.2},
    ]
    path = f"{scratch_dir}/currency_conversion.json"
    with open(path, "w") as f:
        json.dump(quotes, f, indent=4)
    read = read_quote_array(spark, path)
    assert [tuple(r) for r in read.orderBy("pos").collect()] == [
        (0, "2020-01-28", "YEN", 0.14534), (1, "2020-01-27", "USD", 1.002), (2, "2020-01-28", "yen ", 0.2),
    ]
    rates = {(str(r[0]), r[1]): r[2] for r in cleaning.clean_rates(read).collect()}
    assert rates[("2020-01-28", "YEN")] == 0.14534


def fold_empty(rows):
    return bag(tuple(None if v == "" else v for v in r) for r in rows)


def test_raw_tables_round_trip_through_csv(spark, odd_dir, scratch_dir):
    for name in ("customer_snapshots", "product_catalog", "category_tree"):
        original = read_input(spark, odd_dir, name)
        write_csv_table(original, f"{scratch_dir}/{name}", null_text="")
        back = read_csv_input(spark, f"{scratch_dir}/{name}", name)
        # CSV cannot tell an empty string from a null; compare with that folded.
        assert fold_empty(back.collect()) == fold_empty(original.collect())


def test_clean_tables_are_exported_in_gzip_files(spark, small_dir, scratch_dir):
    lines = jobs.clean_layer_csv_export(spark, small_dir, scratch_dir)
    files = lines.inputFiles()
    assert files and all(name.endswith(".csv.gz") for name in files)
    layer = cleaning.CleanLayer.build(RawInputs.load(spark, small_dir))
    assert bag(lines.collect()) == bag(layer.order_lines().collect())
