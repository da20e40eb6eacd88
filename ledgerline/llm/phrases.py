"""Mines phrases whose words stand together more often than their parts suggest.

Texts form a weighted de Bruijn graph for each language. Its edges are the
longest phrases, of ``max_words`` words; an edge leads from the node of its
first words to that of its last ones. Only edges are counted over the corpus,
one for every place of a word: where a piece of text ends before the edge is
full, a shorter edge marks the end. A shorter phrase occurs as often as
edges leave its node, those piece ends included.

Where a node has one edge in and one out, and no piece starts or ends, the
edges are joined into a path: the whole passage that always stands around.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.text_arrays import NEWLINE, SPACE, WordText, chunks, release_memory
from ledgerline.sources.storage import shared_root

EDGE_CHUNK_BYTES = 8 << 20
"""Text bytes whose edges a task adds up before it passes them on."""

BUCKET_BYTES = 8 << 20
"""A bucket has the edges of about so many text bytes."""

PACKED = {"bucket": "long", "lang": "string", "phrases": "binary", "counts": "binary"}
DONE = -1
"""The bucket of phrases that are counted to the end."""

UNKNOWN_LANGUAGE = "und"
RANKING_PARTS = 64
SCORE_SCALE = 1_000_000

PIECES = bytes(
    NEWLINE if b in b".,;:!?\n\v\f\r" else SPACE if b in b" \t" else b + 32 if 65 <= b <= 90 else b for b in range(256)
)
"""Byte table: A to Z in lower case, a newline where a piece of text ends, a space between words."""


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = f"{shared_root(df.sparkSession)}/phrases/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def as_array(codes: np.ndarray) -> pa.Array:
    """Phrases in a row, each ended by a newline, as an array of them."""
    ends = np.concatenate([[0], np.flatnonzero(codes == NEWLINE) + 1])
    return pa.Array.from_buffers(pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(codes)])


def in_a_row(phrases: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all phrases of an array, and where each starts and the last ends."""
    offsets = np.frombuffer(phrases.buffers()[1] or bytes(8), dtype=np.int64)[phrases.offset : phrases.offset + len(phrases) + 1]
    data = phrases.buffers()[2]
    codes = np.frombuffer(data if data is not None else b"", dtype=np.uint8)
    return codes[int(offsets[0]) : int(offsets[-1])], offsets - offsets[0]


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def hashes_of(codes: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two hashes of every phrase, read eight bytes at a time."""
    padded = np.append(codes, np.zeros(8, dtype=np.uint8))
    from_byte = np.ndarray(len(codes) + 1, dtype="<u8", buffer=padded, strides=(1,))
    place, rest = ends[:-1], np.arange(len(ends) - 1)
    one = np.diff(ends).astype(np.uint64)
    two = one.copy()
    while len(rest):
        left = ends[rest + 1] - place
        word = from_byte[place] & (np.uint64(0xFFFFFFFFFFFFFFFF) >> (64 - 8 * np.minimum(left, 8)).astype(np.uint64))
        one[rest] = _mix(one[rest] * np.uint64(0x9E3779B97F4A7C15) + word)
        two[rest] = _mix((two[rest] ^ word) * np.uint64(0xC2B2AE3D27D4EB4F))
        more = left > 8
        rest, place = rest[more], place[more] + 8
    return one, two


def total(phrases: pa.Array, counts: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Each phrase once, with the sum of its counts."""
    one, two = hashes_of(*in_a_row(phrases))
    order = np.argsort(one)
    one, two = one[order], two[order]
    new = np.ones(len(one), dtype=bool)
    new[1:] = one[1:] != one[:-1]
    if np.any(~new[1:] & (two[1:] != two[:-1])):  # different phrases share a hash
        found = pa.table({"phrase": phrases, "n": counts}).group_by("phrase").aggregate([("n", "sum")])
        return found.column("phrase").combine_chunks(), found.column("n_sum").to_numpy()
    first = np.flatnonzero(new)
    return phrases.take(pa.array(order[first])), np.add.reduceat(counts[order], first) if len(first) else counts


def starts_of(codes: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``words`` words of phrases in a row (all, if it has fewer), and how many words each has then."""
    breaks = np.flatnonzero((codes == SPACE) | (codes == NEWLINE))
    last = np.flatnonzero(codes[breaks] == NEWLINE)
    first = np.concatenate([[0], last[:-1] + 1]) if len(last) else last
    cut = np.minimum(first + words - 1, last)
    edge = np.zeros(len(codes) + 1, dtype=np.int8)
    edge[np.concatenate([[0], breaks[last[:-1]] + 1]) if len(last) else last] += 1
    edge[breaks[cut] + 1] -= 1
    codes = codes.copy()
    codes[breaks[cut]] = NEWLINE
    return codes[np.cumsum(edge[:-1], dtype=np.int8) > 0], cut - first + 1


def edges_of(texts: pa.Array, max_words: int) -> tuple[pa.Array, np.ndarray]:
    """The distinct edges in some texts and how often each occurs."""
    form = WordText(texts, PIECES)
    words = form.words()
    ends = np.repeat(np.cumsum(form.n_words), form.n_words)
    left = ends - np.arange(len(ends))  # words from here to the end of the piece
    number = np.append(words.indices.to_numpy().astype(np.int64) + 1, np.zeros(max_words, dtype=np.int64))
    key, size = number[: len(left)], len(words.dictionary) + 1
    for k in range(1, max_words):
        if len(key) and int(key.max()) >= (1 << 62) // size:
            key = np.unique(key, return_inverse=True)[1]
        key = key * size + np.where(left > k, number[k : k + len(left)], 0)
    _, first, counts = np.unique(key, return_index=True, return_counts=True)
    columns = []
    for k in range(max_words):
        inside = left[first] > k
        columns.append(words.dictionary.take(pa.array(np.where(inside, number[first + k] - 1, 0), mask=~inside)))
    space, end = pa.scalar(b" ", pa.large_binary()), pa.scalar(b"\n", pa.large_binary())
    joined = pc.binary_join_element_wise(*columns, space, null_handling="skip")
    return pc.binary_join_element_wise(joined, pa.scalar(b"", pa.large_binary()), end), counts


def dealt(lang: str, phrases: pa.Array, counts: np.ndarray, buckets: int) -> pa.RecordBatch:
    """Phrases and their counts as one row for each bucket, which a hash of the phrase names."""
    bucket = (hashes_of(*in_a_row(phrases))[1] % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket.astype(np.uint16) if buckets <= 1 << 16 else bucket, kind="stable")
    phrases, counts = phrases.take(pa.array(order)), counts[order].astype(np.int64)
    numbers, first = np.unique(bucket[order], return_index=True)
    edges = np.append(first, len(order))
    codes, ends = in_a_row(phrases)
    packed = lambda at, data: pa.Array.from_buffers(
        pa.large_binary(), len(first), [None, pa.py_buffer(np.ascontiguousarray(at)), pa.py_buffer(data)]
    ).cast(pa.binary())
    columns = [pa.array(numbers), pa.repeat(pa.scalar(lang, pa.string()), len(first)), packed(ends[edges], codes), packed(8 * edges, counts)]
    return pa.record_batch(columns, names=list(PACKED))


def _unpacked(table: pa.Table | pa.RecordBatch) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
    """For each language of some packed rows, its phrases in a row and their counts."""
    langs = table.column("lang")
    for lang in langs.unique().to_pylist():
        rows = table.filter(pc.equal(langs, lang))
        phrases, counts = (b"".join(rows.column(name).to_pylist()) for name in ("phrases", "counts"))
        yield lang, np.frombuffer(phrases, dtype=np.uint8), np.frombuffer(counts, dtype=np.int64)


def count_phrases(
    docs: DataFrame, max_words: int = 3, min_count: int = 10, text_col: str = "text", lang_col: str = "lang"
) -> DataFrame:
    """``lang``, ``phrase`` and ``n`` of all phrases of up to ``max_words`` words that occur ``min_count`` times.

    A row with the empty phrase has the number of all words of a language.

    Most edges are rare, so they don't travel as rows of their own: a task
    packs those of a bucket into one row. Edges are added up by bucket, then
    the nodes they leave, of which a bucket of edges names each but once.
    """
    lang = F.coalesce(F.col(lang_col).cast("string"), F.lit(UNKNOWN_LANGUAGE)).alias("lang")
    source = docs.select(lang, F.col(text_col).cast("string").alias("text"))
    buckets = (source.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BUCKET_BYTES + 1

    def edges(chunk: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        langs = chunk.column("lang")
        for lang in langs.unique().to_pylist():
            yield dealt(lang, *edges_of(chunk.column("text").filter(pc.equal(langs, lang)), max_words), buckets)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch, limit=EDGE_CHUNK_BYTES):
                yield from edges(chunk)
        release_memory()

    def frequent(lang: str, phrases: pa.Array, counts: np.ndarray) -> pa.RecordBatch:
        often = (counts >= min_count) | pc.equal(phrases, b"\n").to_numpy(zero_copy_only=False)
        found = dealt(lang, phrases.filter(pa.array(often)), counts[often], 1)
        return found.set_column(0, "bucket", pa.array([DONE] * len(found), pa.int64()))

    def leave(table: pa.Table) -> pa.Table:
        out = []
        for lang, phrases, counts in _unpacked(table):
            phrases, counts = total(as_array(phrases), counts)
            codes, _ = in_a_row(phrases)
            full = starts_of(codes, max_words)[1] == max_words
            out.append(frequent(lang, phrases.filter(pa.array(full)), counts[full]))
            for words in range(max_words - 1, 0, -1):
                phrases, counts = total(as_array(starts_of(codes, words)[0]), counts)
                codes, _ = in_a_row(phrases)
                node = starts_of(codes, words)[1] == words
                out.append(dealt(lang, phrases.filter(pa.array(node)), counts[node], buckets))
            out.append(dealt(lang, pa.array([b"\n"], pa.large_binary()), np.array([counts.sum()]), buckets))
        return pa.Table.from_batches(out)

    def meet(table: pa.Table) -> pa.Table:
        return pa.Table.from_batches([frequent(lang, *total(as_array(phrases), counts)) for lang, phrases, counts in _unpacked(table)])

    schema = ", ".join(f"{name} {kind}" for name, kind in PACKED.items())
    left = _stored(source.mapInArrow(read, schema).groupBy("bucket").applyInArrow(leave, schema), "edges")
    nodes = left.where(F.col("bucket") != DONE).groupBy("bucket").applyInArrow(meet, schema)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, phrases, counts in _unpacked(batch):
                found = as_array(phrases)
                names = pc.binary_slice(found, 0, -1).cast(pa.binary()).cast(pa.string())
                yield pa.record_batch([pa.repeat(lang, len(found)), names, pa.array(counts)], names=["lang", "phrase", "n"])

    return _stored(left.where(F.col("bucket") == DONE).union(nodes).mapInArrow(rows, "lang string, phrase string, n long"), "counts")


def _words(phrase: str = "phrase") -> Column:
    return F.split(F.col(phrase), " ")


def _joined(words: Column, start: Column | int, count: Column | int) -> Column:
    return F.array_join(F.slice(words, start, count), " ")


def unary_paths(counts: DataFrame, max_words: int = 3) -> DataFrame:
    """The edges of ``counts`` with all that follow each other without a branch joined: ``lang``, ``words``, ``n``.

    Edges are joined at a node that occurs as often as each of them. Every edge
    finds the first of its path in steps that double in length, so a path of
    100,000 words takes 17.
    """
    words = _words()
    edges = counts.where(F.size(words) == max_words)
    nodes = counts.where(F.size(words) == max_words - 1).select("lang", F.col("phrase").alias("node"), "n")
    into = edges.select("lang", "n", F.col("phrase").alias("up"), _joined(words, 2, max_words - 1).alias("node"))
    out = edges.select("lang", "n", "phrase", _joined(words, 1, max_words - 1).alias("node"))
    same = ["lang", "node", "n"]
    before = out.join(nodes, same, "left_semi").join(into, same, "left")
    one = F.col("up").isNotNull().cast("long")
    rest = out.join(nodes, same, "left_anti").select("lang", "phrase", F.col("phrase").alias("up"), F.lit(0).cast("long").alias("at"))
    steps = _stored(before.select("lang", "phrase", F.coalesce("up", "phrase").alias("up"), one.alias("at")).union(rest), "steps")
    reached = None
    while (now := steps.agg(F.sum("at")).first()[0]) != reached:
        reached = now
        further = steps.select("lang", F.col("phrase").alias("up"), F.col("up").alias("first"), F.col("at").alias("more"))
        joined = steps.join(further, ["lang", "up"])
        steps = _stored(joined.select("lang", "phrase", F.col("first").alias("up"), (F.col("at") + F.col("more")).alias("at")), "steps")
    step = F.struct("at", F.element_at(words, -1).alias("word"))
    paths = steps.join(edges, ["lang", "phrase"]).groupBy("lang", "up", "n").agg(F.array_sort(F.collect_list(step)).alias("steps"))
    following = F.transform(F.filter("steps", lambda s: s["at"] > 0), lambda s: s["word"])
    return paths.select("lang", F.concat(_words("up"), following).alias("words"), "n")


def collocations(
    docs: DataFrame,
    max_words: int = 3,
    min_count: int = 10,
    percent: int = 50,
    top: int = 2000,
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """For each language the ``top`` phrases of 2 to ``max_words`` words whose words belong together most.

    Words are runs of characters other than spaces and tabs, in ASCII lower
    case; punctuation and line breaks part a text into pieces that no phrase
    crosses. A phrase of ``a`` places that a cut parts in two of ``l`` and
    ``r`` places scores a² / (l r) in millionths, rounded down; its lowest cut
    counts, the first of equals. Phrases of fewer than ``min_count`` places are
    left out, and so are those that stand inside a longer one in ``percent``
    percent of their places or more.

    The result has ``lang`` (``und`` where it is null), ``rank``, ``phrase``,
    ``a``, ``l``, ``r``, ``n`` (all words of the language) and ``score``. Equal
    scores are ranked by ``a``, then by phrase. Null and wordless texts add
    nothing, repeated documents count each time, an empty table gives an empty
    result, and other columns are ignored.
    """
    counts = count_phrases(docs, max_words, min_count, text_col, lang_col)
    words = _words()
    phrases = counts.where(F.size(words) > 1)
    paths = unary_paths(counts, max_words)
    longer = paths.unionByName(phrases.where(F.size(words).between(3, max_words - 1)).select("lang", words.alias("words"), "n"))
    largest = F.least(F.lit(max_words), F.size("words"))
    shorter = F.sequence(F.lit(2), largest - 1)
    parts = longer.where(largest > 2).select("lang", "words", "n", F.explode(shorter).alias("size"))
    places = F.sequence(F.lit(1), F.size("words") - F.col("size") + 1)
    parts = parts.select("lang", "n", F.explode(F.transform(places, lambda at: _joined(F.col("words"), at, F.col("size")))).alias("phrase"))
    around = parts.groupBy("lang", "phrase").agg(F.max("n").alias("around"))
    free = phrases.join(around, ["lang", "phrase"], "left").where(F.coalesce(F.col("around"), F.lit(0)) * 100 < F.col("n") * percent)

    cuts = free.select("lang", "phrase", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.size(words) - 1)).alias("k"))
    cuts = cuts.withColumn("left", _joined(words, 1, F.col("k"))).withColumn("right", _joined(words, F.col("k") + 1, F.size(words)))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    exact = {name: f"CAST({name} AS DECIMAL(38, 0))" for name in "alr"}
    score = F.expr(f"({SCORE_SCALE} * {exact['a']} * {exact['a']}) DIV ({exact['l']} * {exact['r']})")
    lowest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    # A language may have any number of phrases: its best are among the best of each part of them.
    part = F.pmod(F.xxhash64("phrase"), F.lit(RANKING_PARTS))
    best = lambda rows, *by: rows.withColumn(
        "rank", F.row_number().over(Window.partitionBy(*by).orderBy(F.desc("cut.score"), F.desc("a"), "phrase"))
    ).where(F.col("rank") <= top)
    ranked = best(best(lowest.withColumn("part", part), "lang", "part").drop("rank"), "lang")
    sizes = counts.where("phrase = ''").select("lang", "n")  # a row for each language
    return ranked.join(sizes, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def phrase_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of two and three words of each language."""
    return collocations(spark.read.parquet(f"{data_dir}/documents.parquet"))
