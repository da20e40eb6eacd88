"""Identifies the language of documents by cross-parsing.

For each language a suffix automaton holds all substrings of a small labelled
sample. A text is cut greedily into the longest phrases that occur in the
sample: the closer the language, the longer the phrases and the fewer of them.
Phrases, times the bits it takes to point at one in the sample, estimate the
cross-entropy, and the language with the lowest wins.

The automata become plain tables, and thousands of text segments are parsed in
step, one table lookup for a character of each.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.samples import fold, sampled_texts
from ledgerline.llm.text_arrays import id_and_text, keep_texts, map_texts, one_model, utf8

SAMPLE_TEXTS = 12
"""A language is learned from so many texts at most."""

SEGMENT = 512
"""Bytes parsed in one go; a phrase ends at the end of its segment."""

UNDETERMINED = "und"

MAX_BITS, SPARE_BITS = 4.5, 400
"""A text that costs more than SPARE_BITS, and MAX_BITS for each byte, in every language is in none of them."""

LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))

LANGUAGES = "doc_id {id}, lang_pred string, score double, bits double, n_bytes long"


def _normal(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Lower-case letters with a space for any run of other characters."""
    plain = pc.replace_substring_regex(pc.utf8_lower(pc.fill_null(texts, "")), pattern="[\\x00-\\x60\\x7B-\\x7F]+", replacement=" ")
    return utf8(plain)


def suffix_automaton(codes: list[int]) -> list[dict[int, int]]:
    """Transitions, by state from 0, of the automaton of all substrings of ``codes``."""
    moves, link, length, last = [{}], [-1], [0], 0
    for code in codes:
        new = len(moves)
        moves.append({})
        link.append(0)
        length.append(length[last] + 1)
        at = last
        while at >= 0 and code not in moves[at]:
            moves[at][code] = new
            at = link[at]
        if at >= 0:
            to = moves[at][code]
            if length[to] > length[at] + 1:  # some of its substrings now end in more places than others
                copy = len(moves)
                moves.append(dict(moves[to]))
                link.append(link[to])
                length.append(length[at] + 1)
                link[to] = copy
                while at >= 0 and moves[at].get(code) == to:
                    moves[at][code] = copy
                    at = link[at]
                to = copy
            link[new] = to
        last = new
    return moves


class Parser:
    """Counts the phrases that texts take in each language.

    ``samples`` has pairs of a language and its texts. A table entry holds
    twice the start of the next state's row, plus 1 if a phrase ended there.
    """

    def __init__(self, samples: tuple[tuple[str, tuple[str, ...]], ...]) -> None:
        self.languages = [language for language, _ in samples]
        joined = [_normal(pa.array(texts, pa.string())) for _, texts in samples]
        known = sorted(set().union(*(set(raw) for raw, _ in joined)))
        self.width = len(known) + 2  # 0: the end of a segment; 1: bytes in no sample
        self.classes = np.ones(256, dtype=np.uint8)
        self.classes[known] = np.arange(2, self.width)
        self.tables, self.bits = [], []
        for raw, offsets in joined:
            codes = self.classes[np.frombuffer(raw, dtype=np.uint8)].tolist()
            parted = [c for a, b in zip(offsets[:-1], offsets[1:]) for c in (*codes[a:b], 0)]
            self.tables.append(self._table(suffix_automaton(parted)))
            self.bits.append(math.log2(max(2, len(codes))))

    def _table(self, moves: list[dict[int, int]]) -> np.ndarray:
        row = 2 * self.width
        begin = np.ones(self.width, dtype=np.int32)  # a byte that starts no phrase is one by itself
        for code, to in moves[0].items():
            begin[code] = to * row + 1
        table = np.tile(begin, (len(moves), 1))
        states = np.repeat(np.arange(len(moves)), [len(m) for m in moves])
        codes = np.fromiter((c for m in moves for c in m), dtype=np.int64, count=len(states))
        table[states, codes] = np.fromiter((t for m in moves for t in m.values()), dtype=np.int64, count=len(states)) * row
        table[:, 0] = 1
        table[0, 0] = 0
        return table.ravel()

    def bits_by_language(self, raw: bytes, offsets: np.ndarray) -> np.ndarray:
        """Estimated bits a byte of every text (rows) in every language (columns)."""
        sizes = np.diff(offsets)
        lanes = -(-sizes // SEGMENT)
        first = np.cumsum(lanes) - lanes
        lengths = np.full(int(lanes.sum()), SEGMENT)
        full = sizes > 0
        lengths[(first + lanes - 1)[full]] = (sizes - (lanes - 1) * SEGMENT)[full]
        codes = np.zeros((len(lengths), SEGMENT), dtype=np.uint8)
        codes[np.arange(SEGMENT) < lengths[:, None]] = self.classes[np.frombuffer(raw, dtype=np.uint8)]
        steps = np.ascontiguousarray(codes.T)
        end = np.zeros(len(lengths), dtype=np.uint8)
        out = np.empty((len(sizes), len(self.tables)))
        for k, table in enumerate(self.tables):
            state = np.zeros(len(lengths), dtype=np.int32)
            phrases = np.zeros(len(lengths), dtype=np.int32)
            for step in (*steps, end):
                state >>= 1
                state += step
                state = table.take(state)
                phrases += state & 1
            total = np.concatenate([[0], np.cumsum(phrases)])
            out[:, k] = (total[first + lanes] - total[first]) * self.bits[k] / np.maximum(sizes, 1)
        return out


def predict(texts: pa.Array, samples: tuple[tuple[str, tuple[str, ...]], ...]) -> tuple[list, ...]:
    """Language, score, bits a byte and size in bytes of every text."""
    letters = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
    raw, offsets = _normal(texts)
    sizes = np.diff(offsets)
    if not samples:
        return [UNDETERMINED] * len(sizes), [0.0] * len(sizes), [0.0] * len(sizes), sizes.tolist()
    parser = one_model(Parser, samples)
    bits = parser.bits_by_language(raw, offsets)
    best = bits.argmin(axis=1)
    ranked = np.sort(bits, axis=1)
    second = ranked[:, 1] if ranked.shape[1] > 1 else np.full(len(sizes), 8.0)
    score = np.where(letters, 1 - ranked[:, 0] / np.maximum(second, 1e-9), 0.0).clip(0, 1)
    names = [parser.languages[k] if known else UNDETERMINED for k, known in zip(best.tolist(), letters.tolist())]
    return names, score.tolist(), ranked[:, 0].tolist(), sizes.tolist()


def language_samples(
    learn_from: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    sample_texts: int = SAMPLE_TEXTS,
) -> tuple[tuple[str, tuple[str, ...]], ...]:
    """The texts that each language is learned from: a bounded sample of those labelled with it."""
    labels = learn_from.select(F.col(id_col).alias("doc_id"), F.col(lang_col).cast("string").alias("label"))
    sampled = sampled_texts(labels, id_and_text(learn_from, id_col, text_col), sample_texts)
    return tuple((language, tuple(texts)) for language, texts in sampled.items() if texts)


def identify_languages(
    docs: DataFrame,
    learn_from: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    sample_texts: int = SAMPLE_TEXTS,
) -> DataFrame:
    """One row per document with its language.

    The languages are those in ``lang_col`` of ``learn_from``; each is learned
    from at most ``sample_texts`` of its texts. The result has ``doc_id``, ``lang_pred``, ``score`` (0 to 1:
    how much cheaper the text is in its language than in the next best),
    ``bits`` (estimated bits a byte in that language) and ``n_bytes``.

    A null text, or one without a letter, is ``und`` with score 0, and so is
    every text if nothing can be learned. Of languages that cost the same the
    first by name wins. Repeated documents give repeated rows; other columns
    are ignored.
    """
    samples = language_samples(learn_from, id_col, text_col, lang_col, sample_texts)
    shared = docs.sparkSession.sparkContext.broadcast(samples)
    source = id_and_text(docs, id_col, text_col)

    def work(chunk: pa.RecordBatch) -> pa.RecordBatch:
        names, scores, bits, sizes = predict(chunk.column("text"), shared.value)
        return pa.record_batch(
            [
                chunk.column("doc_id"),
                pa.array(names, pa.string()),
                pa.array(scores, pa.float64()),
                pa.array(bits, pa.float64()),
                pa.array(sizes, pa.int64()),
            ],
            names=["doc_id", "lang_pred", "score", "bits", "n_bytes"],
        )

    return map_texts(source, work, LANGUAGES.format(id=source.schema["doc_id"].dataType.simpleString()))


def in_known_language(docs: DataFrame) -> DataFrame:
    """The documents, all columns kept, that are in one of the languages that ``lang`` names.

    Texts without a letter go, and so do texts that no language explains.
    """
    shared = docs.sparkSession.sparkContext.broadcast(language_samples(docs))

    def test(texts: pa.Array) -> np.ndarray:
        names, _, bits, sizes = predict(texts, shared.value)
        sizes = np.array(sizes)
        return (np.array(names) != UNDETERMINED) & (np.array(bits) * sizes <= MAX_BITS * sizes + SPARE_BITS)

    return keep_texts(docs, test)


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them; the rest are held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = identify_languages(docs, docs.where(fold("doc_id", 4) != 2))
    return found.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score", "bits")
