"""Scores documents for toxicity with a weighted lexicon.

The lexicon and its weights are learned from labelled documents. Before
matching, look-alike letters of other alphabets, accents and digits written
for letters are folded to plain letters, so that spellings meant to get past a
word list still match. Languages that form compounds have toxic words in more
forms than a list can name, so the lexicon also holds word beginnings, which
count where a document has them often. All words, beginnings and phrases are
found in one pass of an Aho-Corasick automaton; the summed weights, set against
the document's length, become a probability.
"""

from __future__ import annotations

import unicodedata
from collections import Counter
from dataclasses import dataclass, replace
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.samples import fold, sampled_texts
from ledgerline.llm.text_arrays import NEWLINE, SPACE, id_and_text, map_texts, one_model

SAMPLE_TEXTS = 1000
"""The lexicon is learned from so many texts of each label at most."""

MIN_ODDS, MIN_SURENESS = 3.0, 3.0
"""A word or beginning enters the lexicon if its log-odds ratio is so high, and so many standard errors above 0."""

BEGINNINGS = range(5, 9)
"""Letters that a word beginning of the lexicon may have."""

OFTEN, OFTEN_WORDS = 2, 100
"""A document has a beginning often if it has it so many times, and once in so many words on average."""

HARMLESS = ("trash can", "trash bin", "pond scum", "clown fish", "sore loser")
"""Phrases in which a word of the lexicon means no harm."""

DIGITS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g"}
"""Digits written for letters."""

LOOK_ALIKES = {
    "а": "a", "в": "b", "с": "c", "ԁ": "d", "е": "e", "ё": "e", "һ": "h", "н": "h", "і": "i", "ї": "i",
    "ј": "j", "к": "k", "м": "m", "о": "o", "р": "p", "ѕ": "s", "т": "t", "у": "y", "х": "x",
    "α": "a", "β": "b", "ε": "e", "η": "n", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t",
    "υ": "u", "χ": "x", "ı": "i", "ɡ": "g", "ł": "l", "ø": "o",
}
"""Letters of other alphabets that look like plain ones."""

INVISIBLE = "­​‌‍⁠﻿"
"""Characters that show nothing and can part a word."""

DROPPED = 0


@lru_cache(maxsize=1)
def folding() -> np.ndarray:
    """For every code point the byte it is folded to: a letter, a space, or ``DROPPED``."""
    table = np.full(0x110000, SPACE, dtype=np.uint8)
    for code in [*range(0x2500), *range(0xFF00, 0xFF60), *range(0x1D400, 0x1D800)]:
        char = chr(code)
        plain = "".join(c for c in unicodedata.normalize("NFKD", char) if not unicodedata.combining(c)).lower()
        letter = DIGITS.get(plain) or LOOK_ALIKES.get(plain, plain)
        if unicodedata.combining(char) or char in INVISIBLE:
            table[code] = DROPPED
        elif len(letter) == 1 and "a" <= letter <= "z":
            table[code] = ord(letter)
    table[[ord(char) for char in INVISIBLE]] = DROPPED
    return table


class FoldedText:
    """Texts as one string of folded words between single spaces, each text between two newlines."""

    def __init__(self, texts: pa.Array) -> None:
        plain = pc.fill_null(texts, "")
        parts = np.cumsum(pc.utf8_length(plain).to_numpy(zero_copy_only=False).astype(np.int64) + 3)
        joined = "   ".join(["", *plain.to_pylist(), ""])
        codes = folding()[np.frombuffer(joined.encode("utf-32-le", "replace"), dtype=np.uint32)]
        codes[np.concatenate([[1], parts + 1])] = NEWLINE
        codes = codes[codes != DROPPED]
        spaces = codes == SPACE
        spaces[1:] &= spaces[:-1]
        spaces[0] = False
        codes = codes[~spaces]
        self.string = codes.tobytes().decode("latin-1")
        self.newlines = np.flatnonzero(codes == NEWLINE)
        self.n_words = np.diff(np.cumsum(codes == SPACE)[self.newlines]) - 1


@dataclass(frozen=True)
class Lexicon:
    """Weights of words and word beginnings, harmless phrases, and how weights and length make a probability."""

    weights: tuple[tuple[str, float], ...]
    beginnings: tuple[tuple[str, float], ...]
    harmless: tuple[str, ...]
    curve: tuple[float, float, float] = (0.0, 0.0, 0.0)


WHOLE, PHRASE = -1, -2


def _automaton(lexicon: Lexicon) -> ahocorasick.Automaton:
    """Gives each entry's length to its first letter, its kind (or the number of a beginning), and its weight."""
    automaton = ahocorasick.Automaton()
    for number, (beginning, weight) in enumerate(lexicon.beginnings):
        automaton.add_word(f" {beginning}", (len(beginning) - 1, number, weight))
    for word, weight in lexicon.weights:
        automaton.add_word(f" {word} ", (len(word), WHOLE, weight))
    for phrase in lexicon.harmless:
        automaton.add_word(f" {phrase} ", (len(phrase), PHRASE, 0.0))
    if len(automaton):
        automaton.make_automaton()
    return automaton


def _is_often(times: np.ndarray | int, n_words: np.ndarray | int) -> np.ndarray | bool:
    return (times >= OFTEN) & (times * OFTEN_WORDS >= n_words)


def total_weights(form: FoldedText, lexicon: Lexicon) -> np.ndarray:
    """For each text the summed weight of its lexicon words outside harmless phrases.

    A word counts once, with the largest weight of the entries it matches.
    """
    automaton = one_model(_automaton, lexicon)
    found = automaton.iter(form.string) if len(automaton) else []
    table = np.array([(end - length, end, kind, weight) for end, (length, kind, weight) in found]).reshape(-1, 4)
    table = table[np.argsort(table[:, 0], kind="stable")]
    (starts, ends, kinds), weights = table[:, :3].astype(np.int64).T, table[:, 3]
    excused_until = np.maximum.accumulate(np.where(kinds == PHRASE, ends, -1))
    hits = (kinds != PHRASE) & (excused_until[np.searchsorted(starts, starts, side="right") - 1] < ends)
    starts, kinds, weights = starts[hits], kinds[hits], weights[hits]
    texts = np.searchsorted(form.newlines, starts) - 1
    _, same, times = np.unique(np.stack([texts, kinds]), axis=1, return_inverse=True, return_counts=True)
    counted = (kinds == WHOLE) | _is_often(times[same.ravel()], form.n_words[texts])
    words, word = np.unique(starts[counted], return_inverse=True)
    largest = np.zeros(len(words))
    np.maximum.at(largest, word, weights[counted])
    total = np.zeros(len(form.newlines) - 1)
    np.add.at(total, np.searchsorted(form.newlines, words) - 1, largest)
    return total


def _features(total: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    rate = total / np.sqrt(np.maximum(n_words, 1))
    return np.stack([np.log1p(total), np.log1p(rate), np.ones(len(total))], axis=1)


def _often_begun(words: list[str]) -> list[str]:
    """The beginnings that a text of ``words`` has often."""
    times = Counter()
    for word, count in Counter(words).items():
        for length in BEGINNINGS:
            if length <= len(word):
                times[word[:length]] += count
    return [beginning for beginning, count in times.items() if _is_often(count, len(words))]


def _telling(toxic: Counter, clean: Counter, n_toxic: int, n_clean: int) -> tuple[tuple[str, float], ...]:
    """Entries that far more toxic texts than clean ones hold, with their log-odds ratios."""
    weights = []
    for entry in sorted(toxic):
        a, b = toxic[entry] + 0.5, clean[entry] + 0.5
        c, d = n_toxic - a + 1, n_clean - b + 1
        odds = float(np.log(a / c) - np.log(b / d))
        if odds >= max(MIN_ODDS, MIN_SURENESS * (1 / a + 1 / b + 1 / c + 1 / d) ** 0.5):
            weights.append((entry, round(odds, 3)))
    return tuple(weights)


def learn(toxic: list[str], clean: list[str], harmless: tuple[str, ...] = HARMLESS) -> Lexicon:
    """The lexicon that tells ``toxic`` texts from ``clean`` ones, and its logistic curve."""
    forms = [FoldedText(pa.array(texts, pa.string())) for texts in (toxic, clean)]
    texts = [[part.split() for part in form.string.split("\n")] for form in forms]
    holders = [Counter(word for words in part for word in set(words)) for part in texts]
    weights = _telling(*holders, len(toxic), len(clean))
    begun = [Counter(beginning for words in part for beginning in _often_begun(words)) for part in texts]
    listed = {word for word, _ in weights}
    open_ended = {word[:length] for word in holders[0] if word not in listed for length in BEGINNINGS}
    beginnings = tuple(entry for entry in _telling(*begun, len(toxic), len(clean)) if entry[0] in open_ended)
    lexicon = Lexicon(weights, beginnings, harmless)
    x = np.concatenate([_features(total_weights(form, lexicon), form.n_words) for form in forms])
    y = np.repeat([1.0, 0.0], [len(toxic), len(clean)])
    curve, ridge = np.zeros(3), np.diag([0.05, 0.05, 0.05])
    for _ in range(50):  # Newton's method for logistic regression
        p = 1 / (1 + np.exp(-x @ curve))
        curve += np.linalg.solve((x.T * (p * (1 - p))) @ x + ridge, x.T @ (y - p) - ridge @ curve)
    return replace(lexicon, curve=tuple(curve.tolist()))


def toxicity_scores(
    docs: DataFrame, lexicon: Lexicon, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: ``doc_id``, ``score`` (probability of being toxic), ``weight`` and ``n_words``.

    ``weight`` sums the weights of all lexicon words in the folded text, except
    those inside harmless phrases. Null, empty and wordless texts have weight 0
    and the score that goes with it. Repeated documents give repeated rows;
    other columns are ignored.
    """
    source = id_and_text(docs, id_col, text_col)
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    def work(chunk: pa.RecordBatch) -> pa.RecordBatch:
        lexicon = shared.value
        form = FoldedText(chunk.column("text"))
        total = total_weights(form, lexicon)
        score = 1 / (1 + np.exp(-_features(total, form.n_words) @ np.array(lexicon.curve)))
        return pa.record_batch(
            [chunk.column("doc_id"), pa.array(score), pa.array(total), pa.array(form.n_words, pa.int64())],
            names=["doc_id", "score", "weight", "n_words"],
        )

    id_type = source.schema["doc_id"].dataType.simpleString()
    return map_texts(source, work, f"doc_id {id_type}, score double, weight double, n_words long")


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four fifths of them; the rest are held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(fold("doc_id", 5) != 0)
    sample = sampled_texts(
        labels.select("doc_id", F.col("toxic").cast("int").alias("label")),
        docs.select("doc_id", "text"),
        SAMPLE_TEXTS,
    )
    found = toxicity_scores(docs, learn(sample.get(1, []), sample.get(0, [])))
    return found.select(
        "doc_id",
        (fold("doc_id", 5) == 0).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "weight",
    )
