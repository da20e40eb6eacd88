"""Finds passages of test questions and answers in training documents.

All windows of consecutive benchmark words go into one Aho-Corasick automaton,
and every document is scanned once, whole, in a normalised form. Hits are
mapped back to character offsets of the original text.
"""

from __future__ import annotations

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.text_arrays import WordText, as_pattern, id_and_text, keep_texts, map_texts, one_model, word_places, words_of

WINDOW_WORDS = 10
MAX_BENCHMARK_BYTES = 64 << 20

HITS = "doc_id {id}, n_words long, n_hit long, items array<string>, spans array<struct<start: long, end: long>>"


def _automaton(items: tuple[tuple[str, str], ...], window: int) -> tuple[ahocorasick.Automaton, list]:
    """The automaton over all windows; for each window, its number of words and the items that hold it."""
    holders: dict[str, tuple[int, set[str]]] = {}
    for item, text in items:
        words = words_of(text)
        for start in range(max(1, len(words) - window + 1) if words else 0):
            part = words[start : start + window]
            holders.setdefault(as_pattern(part), (len(part), set()))[1].add(item)
    automaton = ahocorasick.Automaton()
    for number, pattern in enumerate(holders):
        automaton.add_word(pattern, number)
    if holders:
        automaton.make_automaton()
    return automaton, list(holders.values())


def find_passages(texts: pa.Array, items: tuple[tuple[str, str], ...], window: int) -> tuple[list, ...]:
    """For each text: its words, the words inside hits, the items that occur, and the hit spans."""
    automaton, windows = one_model(_automaton, items, window)
    form = WordText(texts)
    found = np.array(list(automaton.iter(form.string)) if windows else [], dtype=np.int64).reshape(-1, 2)
    last, number = np.searchsorted(form.spaces, found[:, 0]), found[:, 1]
    lengths = np.array([n for n, _ in windows], dtype=np.int64)[number] if windows else number
    size = len(form.spaces) + 1
    covered = np.cumsum(np.bincount(last - lengths, minlength=size) - np.bincount(last, minlength=size)) > 0
    until = np.concatenate([[0], np.cumsum(covered)])
    n_hit = until[form.first[1:]] - until[form.first[:-1]]
    items_of: list[set[str]] = [set() for _ in range(len(texts))]
    for at, k in zip(form.text_of(found[:, 0]).tolist(), number.tolist()):
        items_of[at] |= windows[k][1]
    spans: list[list[dict]] = [[] for _ in range(len(texts))]
    for at in np.flatnonzero(n_hit).tolist():
        flags = covered[form.first[at] : form.first[at] + form.n_words[at]].astype(np.int8)
        edges = np.flatnonzero(np.diff(flags, prepend=0, append=0))
        places = word_places(texts[at].as_py())
        spans[at] = [{"start": places[a][0], "end": places[b - 1][1]} for a, b in edges.reshape(-1, 2).tolist()]
    return form.n_words.tolist(), n_hit.tolist(), [sorted(x) for x in items_of], spans


def _shared_items(benchmark: DataFrame, item_col: str, text_col: str, limit: int) -> Broadcast:
    """The benchmark's items on every executor, after a check of their size."""
    items = id_and_text(benchmark, item_col, text_col).where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if size > limit:
        raise ValueError(f"the benchmark has {size} bytes of text; split it into parts of {limit}")
    rows = items.select(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), "text").collect()
    return benchmark.sparkSession.sparkContext.broadcast(tuple(sorted(map(tuple, rows))))


def benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = WINDOW_WORDS,
    max_benchmark_bytes: int = MAX_BENCHMARK_BYTES,
) -> DataFrame:
    """One row per document with the benchmark passages in it.

    A passage is ``window`` consecutive words of an item, or the whole item if
    it has fewer words. Words are runs of ASCII letters and digits and of any
    character beyond ASCII, in ASCII lower case. The result has ``doc_id``,
    ``n_words``, ``n_hit`` (words inside any passage), ``items`` (ids of items
    with a passage here, as sorted strings) and ``spans`` (character offsets
    of the hit stretches, end exclusive).

    Null and empty documents have no words and no hits. Null, empty and
    wordless items match nothing; an item without an id counts under the empty
    string. Repeated documents give repeated rows; other columns are ignored.

    Every executor holds the automaton, so the benchmark's size is checked
    first: beyond ``max_benchmark_bytes`` the call raises a ``ValueError``, and
    the caller splits the benchmark and joins the results.
    """
    shared = _shared_items(benchmark, item_col, item_text_col, max_benchmark_bytes)
    source = id_and_text(docs, id_col, text_col)
    schema = HITS.format(id=source.schema["doc_id"].dataType.simpleString())

    def work(chunk: pa.RecordBatch) -> pa.RecordBatch:
        n_words, n_hit, found, spans = find_passages(chunk.column("text"), shared.value, window)
        place = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        return pa.record_batch(
            [
                chunk.column("doc_id"),
                pa.array(n_words, pa.int64()),
                pa.array(n_hit, pa.int64()),
                pa.array(found, pa.list_(pa.string())),
                pa.array(spans, place),
            ],
            names=["doc_id", "n_words", "n_hit", "items", "spans"],
        )

    return map_texts(source, work, schema)


def without_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """The documents, all columns kept, that hold no benchmark passage."""
    shared = _shared_items(benchmark, "item_id", "text", MAX_BENCHMARK_BYTES)
    return keep_texts(docs, lambda texts: np.array(find_passages(texts, shared.value, window)[1]) == 0)


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contamination of every document by the benchmark, with a digest of the items found in it."""
    found = benchmark_passages(
        spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet")
    )
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "spans",
    )
