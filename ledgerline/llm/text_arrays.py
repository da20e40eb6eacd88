"""Arrow and numpy helpers that the text operators share.

Texts reach Python as Arrow batches. The helpers here cut batches to a bounded
number of text bytes, whatever a batch or a single text holds, and give whole
batches of texts one common form, so that an operator works on a few large
arrays instead of on one document at a time.
"""

from __future__ import annotations

import ctypes
import re
from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK_BYTES = 4 << 20
"""Text bytes that an operator holds at a time; a longer single text is a chunk of its own."""

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
"""A word of lower-cased text: digits, a to z, and every character beyond ASCII."""

SPACE, NEWLINE = 32, 10
LOWER_WORDS = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else SPACE for b in range(256)
)
"""Byte table: A to Z in lower case, word characters as they are, anything else a space."""


def id_and_text(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Only the two columns an operator reads, under fixed names, whatever else ``df`` holds."""
    return df.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))


def chunks(batch: pa.RecordBatch, text: str = "text", limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive slices of a batch with at most ``limit`` text bytes, or one row, each."""
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    total = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(sizes):
        base = total[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(total, base + limit, side="right")))
        yield batch.slice(start, end - start)
        start = end


def release_memory() -> None:
    """Give memory that a task no longer needs back to the system: its process waits for the next task."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # only some C libraries have it
        trim(0)


_held: dict[tuple, object] = {}


def one_model(build: Callable, *of: object) -> object:
    """What ``build`` makes of its arguments, kept for the next call.

    A process serves the tasks of one operator after another, so it keeps one
    model at a time, whichever operator that belongs to.
    """
    if (build, of) not in _held:
        _held.clear()
        _held[build, of] = build(*of)
    return _held[build, of]


def map_texts(df: DataFrame, work: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str) -> DataFrame:
    """Apply ``work`` to every chunk of a DataFrame with a ``text`` column."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch):
                yield work(chunk)
        release_memory()

    return df.mapInArrow(run, schema)


def keep_texts(df: DataFrame, test: Callable[[pa.Array], np.ndarray], text_col: str = "text") -> DataFrame:
    """The rows, all columns kept, whose text passes ``test``, which gets the texts of a chunk at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch, text_col):
                yield chunk.filter(pa.array(test(chunk.column(text_col)), pa.bool_()))
        release_memory()

    return df.mapInArrow(run, df.schema)


def utf8(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each starts and the last ends; null is empty."""
    texts = pc.fill_null(texts, "")
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(texts.buffers()[1], dtype=width)[texts.offset : texts.offset + len(texts) + 1]
    offsets = offsets.astype(np.int64)
    data = texts.buffers()[2]
    raw = data[int(offsets[0]) : int(offsets[-1])].to_pybytes() if data is not None else b""
    return raw, offsets - offsets[0]


SPACED_WORDS = bytes(SPACE if 9 <= b <= 13 else b for b in range(256))
"""Byte table: ASCII white space becomes a space, anything else stays."""


class WordText:
    """Texts as one byte string of words between single spaces.

    ``table`` maps each byte to one of a word, or to a space; by default words
    are runs of letters and digits, in lower case.

    Every text lies between two newlines, with a space before and after each
    of its words: ``"\\n a cat \\n another \\n"``. A phrase of whole words is
    therefore a plain substring with a space at either end, and never runs
    from one text into the next. A table may map characters to a newline as
    well; every piece between two of them then counts as a text.
    """

    def __init__(self, texts: pa.Array, table: bytes = LOWER_WORDS) -> None:
        raw, offsets = utf8(texts)
        raw = raw.translate(table)
        joined = b" \n ".join([b"", *(raw[a:b] for a, b in zip(offsets[:-1], offsets[1:])), b""])
        if NEWLINE in table:
            joined = joined.replace(b"\n", b" \n ")
        while b"  " in joined:
            joined = joined.replace(b"  ", b" ")
        self.codes = codes = np.frombuffer(joined, dtype=np.uint8)
        self.spaces = np.flatnonzero(codes == SPACE)
        self.newlines = np.flatnonzero(codes == NEWLINE)
        self.first = np.searchsorted(self.spaces, self.newlines)
        self.n_words = np.diff(self.first) - 1

    @cached_property
    def string(self) -> str:
        """The texts as a string with a character for each byte."""
        return self.codes.tobytes().decode("latin-1")

    def words(self) -> pa.DictionaryArray:
        """All words of all texts in a row, as numbers of distinct words and those words' bytes."""
        inside = (self.codes != SPACE) & (self.codes != NEWLINE)
        sizes = (np.diff(self.spaces) - 1)[inside[self.spaces[:-1] + 1]]
        offsets = np.concatenate([[0], np.cumsum(sizes)])
        parts = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(self.codes[inside])]
        return pa.Array.from_buffers(pa.large_binary(), len(sizes), parts).dictionary_encode()

    def count(self, marked: np.ndarray) -> np.ndarray:
        """For each text, how many of its bytes ``marked`` (a flag for each of 256) holds."""
        total = np.cumsum(marked[self.codes], dtype=np.int64)[self.newlines]
        return np.diff(total)

    def text_of(self, places: np.ndarray) -> np.ndarray:
        """Which text each place of ``string`` belongs to."""
        return np.searchsorted(self.newlines, places, side="right") - 1

    def word_at(self, places: np.ndarray, of: np.ndarray) -> np.ndarray:
        """The word, counted from 0 within its text, that holds a place or starts after the space there."""
        return np.searchsorted(self.spaces, places, side="right") - 1 - self.first[of]


def as_pattern(words: list[str]) -> str:
    """How consecutive words look in ``WordText.string``."""
    return f" {' '.join(words)} ".encode().decode("latin-1")


def lower_ascii(text: str) -> str:
    return text.translate({code: code + 32 for code in range(65, 91)})


def words_of(text: str | None) -> list[str]:
    return WORD.findall(lower_ascii(text or ""))


def word_places(text: str) -> list[tuple[int, int]]:
    """Start and end, in characters of the original text, of each of its words."""
    return [match.span() for match in WORD.finditer(lower_ascii(text))]
