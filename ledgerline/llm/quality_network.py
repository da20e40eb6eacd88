"""Rates document quality with a small convolutional network over bytes.

Each byte becomes a short learned vector; learned filters look at every
stretch of eight bytes. The document is covered by overlapping chunks, each of
which keeps the strongest response of every filter and turns them into a score;
the mean score of all chunks gives the document's probability. Training and
scoring are plain numpy.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.samples import fold, sampled_texts
from ledgerline.llm.text_arrays import id_and_text, map_texts, utf8

SAMPLE_TEXTS = 2500
"""The network is trained on so many texts of each label at most."""

WIDTH, DEPTH, FILTERS = 8, 4, 16
CHUNK = 256
"""Bytes in a chunk; neighbours share ``WIDTH`` - 1, so that no stretch is lost between them."""

STRIDE = CHUNK - WIDTH + 1
BLOCK = 1 << 16


class Network(NamedTuple):
    vectors: np.ndarray  # 256 x DEPTH: a vector for each byte; 0 stands for the end of a text
    filters: np.ndarray  # WIDTH * DEPTH x FILTERS
    bias: np.ndarray  # FILTERS
    weights: np.ndarray  # FILTERS + 1: of the strongest responses, and a constant
    slope: float  # probability = logistic(slope * mean chunk score + shift)
    shift: float


def _windows(network: Network, codes: np.ndarray) -> np.ndarray:
    """The vectors of every stretch of WIDTH bytes, side by side."""
    vectors = network.vectors[codes]
    rows, step = len(codes) - WIDTH + 1, vectors.strides[0]
    view = np.lib.stride_tricks.as_strided(vectors, (rows, WIDTH * DEPTH), (step, vectors.itemsize), writeable=False)
    return np.ascontiguousarray(view)


def chunk_scores(network: Network, raw: bytes, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The score of every chunk of every text, and how many chunks each text has (1 at least)."""
    sizes = np.diff(offsets)
    n_chunks = np.maximum(1, -(-sizes // STRIDE))
    first = np.cumsum(n_chunks) - n_chunks
    codes = np.zeros(int(n_chunks.sum()) * STRIDE + WIDTH - 1, dtype=np.uint8)  # each text from the start of a chunk
    text = np.frombuffer(raw, dtype=np.uint8)
    for start, a, b in zip((first * STRIDE).tolist(), offsets[:-1].tolist(), offsets[1:].tolist()):
        codes[start : start + b - a] = text[a:b]
    scores = np.empty(int(n_chunks.sum()), dtype=np.float32)
    at_once = BLOCK // STRIDE
    for chunk in range(0, len(scores), at_once):
        count = min(at_once, len(scores) - chunk)
        part = codes[chunk * STRIDE : (chunk + count) * STRIDE + WIDTH - 1]
        strongest = (_windows(network, part) @ network.filters).reshape(count, STRIDE, FILTERS).max(axis=1)
        scores[chunk : chunk + count] = np.maximum(strongest + network.bias, 0) @ network.weights[:-1] + network.weights[-1]
    return scores, n_chunks


def _mean_scores(network: Network, texts: pa.Array) -> np.ndarray:
    scores, n_chunks = chunk_scores(network, *utf8(texts))
    return np.add.reduceat(scores.astype(np.float64), np.cumsum(n_chunks) - n_chunks) / n_chunks if len(n_chunks) else scores


def probabilities(network: Network, texts: pa.Array) -> np.ndarray:
    return 1 / (1 + np.exp(-(network.slope * _mean_scores(network, texts) + network.shift)))


def train(good: list[str], poor: list[str], epochs: int = 12, batch: int = 64, seed: int = 5) -> Network:
    """A network that tells ``good`` texts from ``poor`` ones.

    Chunks take the label of their text; a fifth of them are cut short, so that
    the network also knows short texts. Only the strongest stretch of each
    filter carries a gradient back. At the end the mean scores of whole texts
    are fitted to probabilities.
    """
    rng = np.random.default_rng(seed)
    chunks, labels = [], []
    for texts, label in ((good, 1.0), (poor, 0.0)):
        for text in texts:
            raw = np.frombuffer(text.encode(), dtype=np.uint8)
            for start in rng.permutation(max(1, -(-len(raw) // STRIDE)))[:3] * STRIDE:
                part = np.zeros(CHUNK, dtype=np.uint8)
                cut = raw[start : start + (CHUNK if rng.random() < 0.8 else rng.integers(3, CHUNK))]
                part[: len(cut)] = cut
                chunks.append(part)
                labels.append(label)
    vectors = rng.normal(0, 0.5, (256, DEPTH)).astype(np.float32)
    vectors[0] = 0
    network = Network(
        vectors,
        rng.normal(0, 0.25, (WIDTH * DEPTH, FILTERS)).astype(np.float32),
        np.zeros(FILTERS, dtype=np.float32),
        rng.normal(0, 0.25, FILTERS + 1).astype(np.float32),
        1.0,
        0.0,
    )
    if not good or not poor:
        return network._replace(slope=0.0, shift=3.0 if good else -3.0 if poor else 0.0)
    x, y = np.array(chunks), np.array(labels, dtype=np.float32)
    balance = np.where(y > 0, 0.5 / y.mean(), 0.5 / (1 - y.mean())).astype(np.float32)
    learned = [network.vectors, network.filters, network.bias, network.weights]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in learned]
    step = 0
    for epoch in range(epochs):
        order = rng.permutation(len(x))
        for start in range(0, len(x) - batch + 1, batch):
            rows = order[start : start + batch]
            codes = x[rows]
            windows = np.lib.stride_tricks.sliding_window_view(codes, WIDTH, axis=1)
            stretches = network.vectors[windows].reshape(batch, STRIDE, WIDTH * DEPTH)
            responses = stretches.reshape(-1, WIDTH * DEPTH) @ network.filters
            responses = responses.reshape(batch, STRIDE, FILTERS)
            where = responses.argmax(axis=1)
            strongest = np.take_along_axis(responses, where[:, None], axis=1)[:, 0] + network.bias
            active = np.maximum(strongest, 0)
            p = 1 / (1 + np.exp(-(active @ network.weights[:-1] + network.weights[-1])))
            slope = (p - y[rows]) * balance[rows] / batch
            back = slope[:, None] * network.weights[:-1] * (strongest > 0)
            chosen = stretches[np.arange(batch)[:, None], where]  # batch x FILTERS x WIDTH * DEPTH
            to_vectors = (back[:, :, None] * network.filters.T[None]).reshape(-1, DEPTH)
            vector_slopes = np.zeros_like(network.vectors)
            np.add.at(vector_slopes, windows[np.arange(batch)[:, None], where].ravel(), to_vectors)
            vector_slopes[0] = 0
            slopes = [
                vector_slopes,
                np.einsum("bf,bfw->wf", back, chosen),
                back.sum(axis=0),
                np.append(slope @ active, slope.sum()),
            ]
            step += 1
            rate = 0.01 * (1 - epoch / epochs)
            for value, slope_of, (mean, square) in zip(learned, slopes, moments):  # Adam
                mean += 0.1 * (slope_of - mean)
                square += 0.001 * (slope_of**2 - square)
                value -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-7)
    scores = np.concatenate([_mean_scores(network, pa.array(texts, pa.string())) for texts in (good, poor)])
    z = np.stack([scores, np.ones(len(scores))], axis=1)
    y = np.repeat([1.0, 0.0], [len(good), len(poor)])
    fit, ridge = np.zeros(2), np.diag([0.5, 0.5])
    for _ in range(30):  # Newton's method for logistic regression
        p = 1 / (1 + np.exp(-z @ fit))
        fit += np.linalg.solve((z.T * (p * (1 - p))) @ z + ridge, z.T @ (y - p) - ridge @ fit)
    return network._replace(slope=float(fit[0]), shift=float(fit[1]))


def quality_scores(docs: DataFrame, network: Network, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id`` and ``score``, the probability that its quality is good.

    The network sees every byte of every text. A null or empty text is scored
    as one chunk without bytes. Repeated documents give repeated rows; other
    columns are ignored.
    """
    source = id_and_text(docs, id_col, text_col)
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def work(chunk: pa.RecordBatch) -> pa.RecordBatch:
        scores = probabilities(shared.value, chunk.column("text")).astype(np.float64)
        return pa.record_batch([chunk.column("doc_id"), pa.array(scores)], names=["doc_id", "score"])

    return map_texts(source, work, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, score double")


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from the labels of four fifths of them; the rest are held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(fold("doc_id", 5) != 0)
    sample = sampled_texts(
        labels.select("doc_id", F.col("quality").cast("int").alias("label")),
        docs.select("doc_id", "text"),
        SAMPLE_TEXTS,
    )
    found = quality_scores(docs, train(sample.get(1, []), sample.get(0, [])))
    return found.select(
        "doc_id",
        (fold("doc_id", 5) == 0).alias("held_out"),
        "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
    )
