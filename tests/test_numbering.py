"""Gap-free numbers of stored rows, and how much is stored for them."""

import datetime as dt
import random

import pytest
from ledgerline.sources.storage import replace_table


def test_stored_tables_are_compressed_with_zstandard(spark, tmp_path):
    replace_table(spark.range(10), f"{tmp_path}/numbers")
    assert list((tmp_path / "numbers").glob("*.zstd.parquet"))
