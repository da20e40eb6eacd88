"""Quality rules on repetition within a document.

A suffix array over the words of each text, and the longest common prefixes of
its neighbours, give for every word the longest passage that starts there and
occurs again in the same text. The union of these spans is what repeated
substrings cover. Documents with too much of it, or with one very long repeat,
are turned down.

The suffix arrays of many texts are built together: words are ranked by the
word, then by the next 2, 4, 8, ... words, and only words whose passage still
occurs elsewhere are ranked again.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.text_arrays import SPACED_WORDS, WordText, id_and_text, map_texts

MIN_REPEAT_WORDS = 8
MAX_COVERED = 0.3
MAX_REPEAT_WORDS = 100
MIN_WORDS = 50
MAX_REPEATED_WINDOWS = 50
"""In percent of words: how much may lie in 3-word windows that occur twice or more."""

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
CHARACTERS = np.array([b not in (10, 32) and b & 0xC0 != 0x80 for b in range(256)])

MEASURES = (
    "doc_id {id}, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "covered_words long, longest_repeat long"
)


def longest_repeats(words: np.ndarray, text: np.ndarray) -> np.ndarray:
    """For each word, how many words from there on also stand elsewhere in its text, if 2 or more.

    ``words`` has the number of each word and ``text`` that of its text, both
    from 0 and texts in order. Needs about 4 bytes a word for each doubling of
    the longest repeat.
    """
    size = len(words)
    repeats = np.zeros(size, dtype=np.int64)
    if not size:
        return repeats

    def start_of(new: np.ndarray) -> np.ndarray:
        return np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))

    key = text.astype(np.int64) * (int(words.max()) + 1) + words
    order = np.argsort(key, kind="stable")
    rank = np.empty(size + 1, dtype=np.int32)
    rank[order] = start_of(np.diff(key[order], prepend=-1) != 0)
    rank[size] = size
    last = np.append(text, -1)
    levels, step, active, paired = [], 1, order, None
    while True:
        ranks = rank[active]
        again = np.zeros(len(active), dtype=bool)  # the same rank as a neighbour in suffix order
        same = ranks[1:] == ranks[:-1]
        again[1:] |= same
        again[:-1] |= same
        active = active[again]
        if not len(active):
            break
        levels.append(rank.copy())
        if step == 2:
            paired = active
        after = np.minimum(active + step, size)
        first, then = rank[active].astype(np.int64), np.where(last[after] == text[active], rank[after].astype(np.int64) + 1, 0)
        key = first * (size + 2) + then
        by = np.argsort(key, kind="stable")
        active, key, first = active[by], key[by], first[by]
        rank[active] = first + start_of(np.diff(key, prepend=-1) != 0) - start_of(np.diff(first, prepend=-1) != 0)
        step *= 2
    if paired is None:
        return repeats
    suffixes = paired[np.argsort(rank[paired], kind="stable")]
    a, b = suffixes[:-1], suffixes[1:]
    common = np.zeros(len(a), dtype=np.int64)
    for k in range(len(levels) - 1, -1, -1):
        equal = levels[k][np.minimum(a + common, size)] == levels[k][np.minimum(b + common, size)]
        common += equal.astype(np.int64) << k
    np.maximum.at(repeats, a, common)
    np.maximum.at(repeats, b, common)
    return repeats


def _covered(repeats: np.ndarray, at_least: int, length: int | None = None) -> np.ndarray:
    """Flags the words inside repeats of ``at_least`` words, or inside their first ``length`` words."""
    starts = np.flatnonzero(repeats >= at_least)
    size = len(repeats) + 1
    ends = starts + (repeats[starts] if length is None else length)
    return np.cumsum(np.bincount(starts, minlength=size) - np.bincount(ends, minlength=size))[:-1] > 0


def repeated_lines(texts: pa.Array) -> np.ndarray:
    """For each text, its lines that hold a word and equal an earlier one."""
    lines = pc.split_pattern(pc.fill_null(texts, ""), "\n")
    counts = pc.list_value_length(lines).to_numpy(zero_copy_only=False)
    coded = lines.flatten().dictionary_encode()
    text = np.repeat(np.arange(len(texts)), counts)
    wordy = pc.match_substring_regex(coded.dictionary, "[^\\x20\\x09-\\x0D]").to_numpy(zero_copy_only=False)
    line = coded.indices.to_numpy()
    keep = wordy[line]
    distinct = np.unique(text[keep] * max(1, len(wordy)) + line[keep]) // max(1, len(wordy))
    return np.bincount(text[keep], minlength=len(texts)) - np.bincount(distinct, minlength=len(texts))


def measure(texts: pa.Array, min_repeat: int = MIN_REPEAT_WORDS) -> list[np.ndarray]:
    """The measures of every text, in the order of ``MEASURES``."""
    form = WordText(texts, SPACED_WORDS)
    text = np.repeat(np.arange(len(texts)), form.n_words)
    repeats = longest_repeats(form.words().indices.to_numpy(), text)
    per_text = lambda flags: np.bincount(text[flags], minlength=len(texts))
    longest = np.zeros(len(texts), dtype=np.int64)
    np.maximum.at(longest, text, repeats)
    return [
        form.n_words,
        form.count(CHARACTERS),
        form.count(SYMBOLS),
        repeated_lines(texts),
        per_text(_covered(repeats, 3, 3)),
        per_text(_covered(repeats, min_repeat)),
        longest,
    ]


def repetition_measures(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_repeat_words: int = MIN_REPEAT_WORDS
) -> DataFrame:
    """One row per document with what its repeated passages come to.

    Words are runs of characters other than ASCII white space. ``word_chars``
    counts their characters, ``n_symbols`` those of ``#*$%&|<>``,
    ``n_dup_lines`` lines equal to an earlier one, and ``n_repeat_words`` words
    in 3-word windows that occur twice or more. ``covered_words`` are the words
    inside repeated passages of at least ``min_repeat_words`` words, which may
    overlap, and ``longest_repeat`` is the longest repeated passage (0 if not
    even two words repeat).

    Null, empty and wordless texts have zeros throughout. Repeated documents
    give repeated rows; other columns are ignored.
    """
    source = id_and_text(docs, id_col, text_col)
    schema = MEASURES.format(id=source.schema["doc_id"].dataType.simpleString())
    names = [part.split()[0] for part in schema.split(", ")]

    def work(chunk: pa.RecordBatch) -> pa.RecordBatch:
        found = measure(chunk.column("text"), min_repeat_words)
        return pa.record_batch([chunk.column("doc_id"), *(pa.array(x, pa.int64()) for x in found)], names=names)

    return map_texts(source, work, schema)


def repetition_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents pass the quality rules, with the measures that decide it."""
    found = repetition_measures(spark.read.parquet(f"{data_dir}/documents.parquet"))
    too_short = F.col("n_words") < MIN_WORDS
    repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_WINDOWS * F.col("n_words")
    covered = F.col("covered_words") > MAX_COVERED * F.col("n_words")
    return found.withColumn("base_failed", too_short | repetitive).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        (~F.col("base_failed") & ~covered & (F.col("longest_repeat") <= MAX_REPEAT_WORDS)).alias("kept"),
        "covered_words",
        "longest_repeat",
    )
