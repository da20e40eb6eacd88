"""Finds near duplicates by circulant MinHash.

A signature has many coordinates, each the smallest place that a document's
word n-grams take in some order of all n-grams. Two permutations give all those
orders: the first scatters the n-grams, the second is shifted by one more step,
around a circle, for every coordinate. Coordinates are banded; documents that
agree in a whole band are compared exactly, on their full sets of n-grams.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.similarity_join import groups_by_keys
from ledgerline.llm.text_arrays import id_and_text

BANDS, BAND_ROWS = 32, 4
"""At a similarity of 0.85 all bands miss a pair once in 10 billion times, at 0.8 once in 20 million."""

CIRCLE_STEP = 0x9E3779B1


def scattered(shingles: np.ndarray) -> np.ndarray:
    """The first permutation: where each hashed n-gram lies on a circle of 2^32 places."""
    mixed = (shingles ^ (shingles >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return (mixed >> np.uint64(32)).astype(np.uint32)


def signatures(shingles: np.ndarray, sizes: np.ndarray, coordinates: int) -> np.ndarray:
    """One row of minima for each coordinate, with a column for every set. All sets have n-grams."""
    places = scattered(shingles)
    starts = np.cumsum(sizes) - sizes
    out = np.empty((coordinates, len(sizes)), dtype=np.uint32)
    for k in range(coordinates):
        order = places + np.uint32(CIRCLE_STEP * k & 0xFFFFFFFF)  # shifted; an odd step passes every place of the circle
        order ^= order >> np.uint32(16)
        order *= np.uint32(0x7FEB352D)
        order ^= order >> np.uint32(15)
        order *= np.uint32(0x846CA68B)
        out[k] = np.minimum.reduceat(order, starts)
    return out


def band_keys(shingles: np.ndarray, sizes: np.ndarray, bands: int = BANDS, rows: int = BAND_ROWS) -> tuple[np.ndarray, np.ndarray]:
    """A key for each band of every set in a row, and how many each set has: none if it is empty."""
    full = sizes > 0
    if not full.any():
        return np.zeros(0, dtype=np.uint64), np.zeros(len(sizes), dtype=np.int64)
    signature = signatures(shingles, sizes[full], bands * rows).reshape(bands, rows, -1).astype(np.uint64)
    keys = np.repeat(np.arange(1, bands + 1, dtype=np.uint64)[:, None], signature.shape[2], axis=1)
    for row in range(rows):
        keys = (keys ^ signature[:, row]) * np.uint64(0x9E3779B97F4A7C15)
        keys ^= keys >> np.uint64(32)
    return keys.T.ravel(), np.where(full, bands, 0)


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    width: int = 5,
    percent: int = 85,
    bands: int = BANDS,
    band_rows: int = BAND_ROWS,
) -> DataFrame:
    """One row per document with its group of near duplicates, and whether it is the one to keep.

    Two documents are linked if at least ``percent`` percent of the distinct
    ``width``-word n-grams in either are in both. Words are runs of characters
    other than ASCII white space, in ASCII lower case. The result has
    ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id that links
    lead to, its own included) and ``kept``, true for that smallest id.

    A text of fewer words is one n-gram. Null, empty and wordless texts have
    none, are linked with nothing and are kept. Repeated rows give repeated
    rows, and a document without an id counts as kept if its group has no id at
    all. Other columns are ignored.
    """
    keys = lambda shingles, sizes: band_keys(shingles, sizes, bands, band_rows)
    found = groups_by_keys(id_and_text(docs, id_col, text_col), keys, width, percent)
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 percent of their 5-word n-grams."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
