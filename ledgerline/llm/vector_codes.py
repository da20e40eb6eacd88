"""Compresses vectors to short codes, one entry of a learned codebook for each part.

Vectors become integers and are cut into equal parts. Each part position has a
codebook that is fitted by k-means, in exact arithmetic. Most parts keep their
entry from one round to the next, which bounds can prove: a part keeps an upper
bound of the distance to its entry and a lower one of that to all others, each
with the round in which it was measured. All codebooks since the first are
kept, so a bound changes by how far entries have moved between that round and
this one, as the crow flies. That is never more than the sum of their moves in
between. Only parts whose bounds overlap are compared with the whole codebook.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.text_arrays import release_memory
from ledgerline.operators.sizing import broadcast_if_small
from ledgerline.sources.storage import shared_root

SCALE = 256
LARGEST = 1 << 20
"""Integers up to this size have exact squared distances in double precision."""

SLICE_VALUES = 1 << 20
"""A task works on so many components at a time."""

SAFE = 1e-6
"""Bounds are widened by this share, more than rounding can take off them."""

STATE = {"vec_id": None, "label": None, "vector": "binary", "codes": "binary", "bounds": "binary", "rounds": "binary", "sums": "binary"}


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = f"{shared_root(df.sparkSession)}/vector_codes/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def as_integers(values: np.ndarray) -> np.ndarray:
    """Every component times SCALE, rounded down."""
    scaled = np.floor(values.astype(np.float64) * SCALE)
    if np.abs(scaled).max(initial=0) > LARGEST:
        raise ValueError(f"vector components beyond {LARGEST // SCALE} can't be compressed exactly")
    return scaled.astype(np.int32)


def moves(history: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """How far each entry is from where it was in every earlier round, and the farthest of all others.

    ``history`` has the codebooks of one part position, by round. Both results
    have a row for each of them, up to the present one.
    """
    own = np.sqrt(((np.stack(history) - history[-1]) ** 2).sum(axis=2, dtype=np.float64))
    others = np.repeat(own.max(axis=1, keepdims=True), own.shape[1], axis=1)
    farthest = own.argmax(axis=1)
    rows = np.arange(len(own))
    if own.shape[1] > 1:
        others[rows, farthest] = np.sort(own, axis=1)[:, -2]
    return own, others


def assign(
    part: np.ndarray, history: list[np.ndarray], codes: np.ndarray, bounds: np.ndarray, rounds: np.ndarray
) -> tuple[np.ndarray, int]:
    """Squared distances of parts to their nearest entries, and how many had to be compared with all of them.

    ``codes`` (entries), ``bounds`` (upper and lower) and ``rounds`` (in which
    each bound was measured) are brought up to date in place. Of entries at the
    same distance the first is taken. Without an earlier round, all are compared.
    """
    book, now = history[-1].astype(np.float64), len(history) - 1
    part = part.astype(np.float64)
    error = ((part - book[codes]) ** 2).sum(axis=1)
    if now:
        own, others = moves(history)
        lower = bounds[:, 1] - others[rounds[:, 1], codes] * (1 + SAFE)
        kept = bounds[:, 0] + own[rounds[:, 0], codes] * (1 + SAFE) < lower
        measured = ~kept
        bounds[measured, 0] = np.sqrt(error[measured]) * (1 + SAFE)
        rounds[measured, 0] = now
        scan = np.flatnonzero(measured & (bounds[:, 0] >= lower))
    else:
        scan = np.arange(len(part))
    if not len(scan):
        return error, 0
    rows = part[scan]
    distance = (rows**2).sum(axis=1)[:, None] - 2 * (rows @ book.T) + (book**2).sum(axis=1)
    nearest = distance.argmin(axis=1)
    each = np.arange(len(scan))
    error[scan] = distance[each, nearest]
    distance[each, nearest] = np.inf
    codes[scan] = nearest
    bounds[scan, 0] = np.sqrt(error[scan]) * (1 + SAFE)
    bounds[scan, 1] = np.sqrt(distance.min(axis=1)) * (1 - SAFE)
    rounds[scan] = now
    return error, len(scan)


def first_entries(vectors: DataFrame, entries: int, parts: int) -> np.ndarray:
    """The parts of the vectors with the smallest ids: position, entry, component."""
    named = vectors.where("vec_id is not null")
    first = named.orderBy("vec_id", "vector").select(F.size("vector")).first()
    size = first[0] if first else parts
    if size % parts:
        raise ValueError(f"vectors of {size} components can't be cut into {parts} equal parts")
    rows = named.where(F.size("vector") == size).groupBy("vec_id").agg(F.min("vector").alias("vector")).orderBy("vec_id").limit(entries)
    found = np.array([row["vector"] for row in rows.collect()], dtype=np.float64).reshape(-1, parts, size // parts)
    return as_integers(found).transpose(1, 0, 2).astype(np.int64)


def compress_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    parts: int = 16,
    entries: int = 64,
    fitting_rounds: int = 2,
) -> tuple[DataFrame, np.ndarray]:
    """The code of every vector, and the codebooks.

    The DataFrame has ``vec_id``, ``label``, ``codes`` (one byte for each part)
    and ``error``, the squared distance between the integer vector and its
    code's entries. The codebooks are an array by part, entry and component.

    Codebooks start as the parts of the ``entries`` vectors with the smallest
    distinct ids; fewer vectors give fewer entries. In each round an entry
    moves to the mean of its parts, rounded down; one without parts stays.

    Left out are vectors that are null, hold a null, NaN or infinite component,
    or have another length than the vector with the smallest id. Null ids and
    labels are kept, repeated rows give repeated rows, and other columns are
    ignored. If no vector has an id, the result is empty.
    """
    if entries > 256:
        raise ValueError("a code has one byte for each part")
    spark = vectors.sparkSession
    source = vectors.select(F.col(id_col).alias("vec_id"), F.col(label_col).alias("label"), F.col(vector_col).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    source = source.where(F.col("vector").isNotNull() & finite)
    books = first_entries(source, entries, parts)
    _, count, width = books.shape
    source = source.where((F.size("vector") == parts * width) & F.lit(count > 0))
    kinds = [source.schema[name].dataType.simpleString() for name in ("vec_id", "label")]
    schema = ", ".join(f"{name} {kind or kinds[k]}" for k, (name, kind) in enumerate(STATE.items()))
    history = [books]

    def packed(rows: np.ndarray) -> pa.Array:
        """One binary value for each row of an array."""
        size = rows[0].nbytes if len(rows) else 0
        ends = np.arange(len(rows) + 1, dtype=np.int32) * size
        return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(rows))])

    def unpacked(column: pa.Array, kind: type, *shape: int) -> np.ndarray:
        return np.frombuffer(b"".join(column.to_pylist()), dtype=kind).reshape(len(column), *shape).copy()

    def step(known: list[np.ndarray], last: bool):
        """One round's work: nearest entries, and then the sums of each entry's parts or the errors."""

        def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((parts, count, width + 1), dtype=np.int64)
            names, kept = list(STATE), None
            for batch in batches:
                for start in range(0, len(batch), max(1, SLICE_VALUES // (parts * width))):
                    rows = batch.slice(start, max(1, SLICE_VALUES // (parts * width)))
                    if len(known) == 1:
                        values = as_integers(rows.column("vector").flatten().to_numpy()).reshape(len(rows), parts, width)
                        codes = np.zeros((len(rows), parts), dtype=np.uint8)
                        bounds, rounds = np.zeros((len(rows), parts, 2), dtype=np.float32), np.zeros((len(rows), parts, 2), dtype=np.uint8)
                    else:
                        values = unpacked(rows.column("vector"), np.int32, parts, width)
                        codes = unpacked(rows.column("codes"), np.uint8, parts)
                        bounds = unpacked(rows.column("bounds"), np.float32, parts, 2)
                        rounds = unpacked(rows.column("rounds"), np.uint8, parts, 2)
                    error = np.zeros(len(rows), dtype=np.int64)
                    for p in range(parts):
                        found, _ = assign(values[:, p], [book[p] for book in known], codes[:, p], bounds[:, p], rounds[:, p])
                        error += found.astype(np.int64)
                        if not last:
                            sums[p, :, width] += np.bincount(codes[:, p], minlength=count)
                            for d in range(width):
                                sums[p, :, d] += np.bincount(codes[:, p], values[:, p, d], count).astype(np.int64)
                    kept = rows.slice(0, 1)
                    if last:
                        yield pa.record_batch([*rows.columns[:2], packed(codes), pa.array(error)], names=["vec_id", "label", "codes", "error"])
                    else:
                        state = [packed(values), packed(codes), packed(bounds), packed(rounds), pa.nulls(len(rows), pa.binary())]
                        yield pa.record_batch([*rows.columns[:2], *state], names=names)
            if kept is not None and not last:  # the task's sums, in a row of their own
                empty = [pa.nulls(1, column.type) for column in kept.columns[:2]] + [pa.nulls(1, pa.binary())] * 4
                yield pa.record_batch([*empty, packed(sums[None])], names=names)
            release_memory()

        return work

    def entry_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for raw in batch.column("sums"):
                values = np.frombuffer(raw.as_py(), dtype=np.int64)
                yield pa.record_batch([pa.array(np.arange(len(values))), pa.array(values)], names=["place", "n"])

    state = source
    for _ in range(fitting_rounds):
        state = _stored(state.mapInArrow(step(list(history), False), schema), "round")
        sums = state.where("sums is not null").select("sums").mapInArrow(entry_sums, "place long, n long")
        total = np.zeros(parts * count * (width + 1), dtype=object)  # a row for each component of a codebook
        for place, n in sums.groupBy("place").agg(F.sum("n")).collect():
            total[place] = n
        total = total.reshape(parts, count, width + 1)
        used = total[:, :, width:] > 0
        means = total[:, :, :width] // np.where(used, total[:, :, width:], 1)
        history.append(np.where(used, means, history[-1]).astype(np.int64))
        state = state.where("sums is null")
    coded = state.mapInArrow(step(list(history), True), f"vec_id {kinds[0]}, label {kinds[1]}, codes binary, error long")
    return _stored(coded, "codes"), history[-1]


def vector_code_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The code and error of every vector, with the error of all vectors of its label and a digest of the codebooks."""
    coded, books = compress_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    sums = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    sums = _stored(sums, "errors")
    joined = coded.join(broadcast_if_small(sums, sums.count()), F.col("label").eqNullSafe(F.col("of")))
    code = F.lower(F.hex("codes")).alias("code")
    return joined.select("vec_id", code, "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
