"""Token ids on disk, as Huffman-coded blocks.

Texts are tokenized and written as one long sequence of token ids, in order of
document id. Ids are coded with a canonical Huffman code of limited length
that is built from the counts of the whole corpus. A table is a folder:

``codes``
    one row for each id that occurs: ``token`` and ``bits``, the length of its
    code word. Code words follow from the lengths, shorter first, then by id.
``blocks``
    one row for each block: ``part`` and ``block`` (their order is that of the
    documents), ``doc_ids``, ``doc_tokens`` (ids of each document, end id
    included), ``payload`` (the code words, highest bit first) and
    ``checkpoints``, the bit at which every ``CHECKPOINT``-th id starts.

Every block is decoded on its own. Within a block, decoding starts at all
checkpoints at once and moves on by one table lookup for each id.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerline.llm.text_arrays import chunks, id_and_text, one_model, release_memory
from ledgerline.sources.storage import shared_root

MAX_BITS = 16
CHECKPOINT = 256
BLOCK_TOKENS = 1 << 20
"""A block ends with the document that brings it to so many ids, or with the texts that were tokenized together."""

VOCABULARY_FILE = "byte_bpe_50k.json"
END_ID = 0

CACHED_PIECES = 300_000
"""A task's process remembers the first so many pieces of text that it meets, in some 200 bytes each."""

TOKENIZED_BYTES = 1 << 20
"""Text bytes that a task tokenizes at a time: their pieces, ids and places take some thirty times as much."""

PIECES_AT_ONCE = 1 << 13
"""So many pieces are tokenized in one call, whose result takes far more memory than the ids that are kept of it."""

MARK = "\x01"
UNUSUAL_SPACE = r"SPACE | SPACE|[\s\x01]$|SPACE$|^ |\x01".replace("SPACE", r"[\s\x0B\x1C-\x1F\x{85}\p{Z}]")
"""White space beside a space or at the end, which belongs to other pieces, and the mark itself."""



def code_lengths(counts: dict[int, int], limit: int = MAX_BITS) -> dict[int, int]:
    """Lengths of the best prefix code with words of at most ``limit`` bits.

    Package-merge: of all coins worth 2^-1 to 2^-limit for every id, the
    cheapest that add up to n - 1 are taken, where coins of one size pair up to
    compete with those of the next.
    """
    if len(counts) < 2:
        return dict.fromkeys(counts, 1)
    if len(counts) > 1 << limit:
        raise ValueError(f"{len(counts)} ids don't fit in codes of {limit} bits")
    ids = np.array(sorted(counts, key=lambda token: (counts[token], token)))
    weights = np.array([counts[token] for token in ids.tolist()], dtype=np.float64)
    levels, packages = [], np.empty(0)
    for _ in range(limit):
        merged = np.concatenate([weights, packages])
        order = np.argsort(merged, kind="stable")
        levels.append(order < len(weights))
        merged = merged[order]
        packages = merged[0 : len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
    lengths, take = np.zeros(len(ids), dtype=np.int64), 2 * len(ids) - 2
    for single in reversed(levels):
        coins = int(single[:take].sum())
        lengths[:coins] += 1
        take = 2 * (take - coins)
    return dict(zip(ids.tolist(), lengths.tolist()))


class Codebook:
    """Canonical code words, and the table that decodes them."""

    def __init__(self, lengths: tuple[tuple[int, int], ...]) -> None:
        ordered = sorted((bits, token) for token, bits in lengths)
        tokens = np.array([token for _, token in ordered], dtype=np.int64)
        bits = np.array([length for length, _ in ordered], dtype=np.int64)
        self.width = int(bits.max(initial=1))
        spans = np.left_shift(1, self.width - bits)
        starts = np.cumsum(spans) - spans
        size = int(tokens.max(initial=0)) + 1
        self.word, self.length = np.zeros(size, dtype=np.uint64), np.zeros(size, dtype=np.uint8)
        self.word[tokens], self.length[tokens] = starts << (64 - self.width), bits  # from the highest bit on
        table = np.repeat((tokens << 5) | bits, spans)
        self.table = np.concatenate([table, np.ones((1 << self.width) - len(table), dtype=np.int64)])

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """Code words in a row, and the bit at which every CHECKPOINT-th id starts."""
        if not len(ids):
            return b"", np.zeros(0, dtype=np.int64)
        lengths, words = self.length[ids], self.word[ids]
        ends = np.cumsum(lengths, dtype=np.int64)
        starts = ends - lengths
        cell, inside = starts >> 6, (starts & 63).astype(np.uint64)
        first = np.flatnonzero(np.diff(cell, prepend=-1))
        cells = np.zeros(int(cell[-1]) + 2, dtype=np.uint64)
        cells[cell[first]] = np.bitwise_or.reduceat(words >> inside, first)
        across = np.append(first[1:], len(ids)) - 1  # only the last word of a cell can reach into the next
        across = across[inside[across] > 0]
        cells[cell[across] + 1] |= words[across] << (np.uint64(64) - inside[across])
        return cells.astype(">u8").tobytes()[: (int(ends[-1]) + 7) // 8], starts[::CHECKPOINT]

    def decode(self, payload: bytes, checkpoints: np.ndarray, count: int) -> np.ndarray:
        """The ``count`` ids of a block."""
        raw = np.frombuffer(payload + bytes(8), dtype=np.uint8).astype(np.uint32)
        at_byte = (raw[:-3] << 24) | (raw[1:-2] << 16) | (raw[2:-1] << 8) | raw[3:]  # 32 bits from each byte on
        place = checkpoints.astype(np.int64)
        out = np.empty((CHECKPOINT, len(place)), dtype=np.uint32)
        last, shift = 8 * len(payload), 32 - self.width
        mask = (1 << self.width) - 1
        for row in out:
            found = self.table[(at_byte[place >> 3] >> (shift - (place & 7))) & mask]
            row[:] = found >> 5
            place = np.minimum(place + (found & 31), last)
        return out.T.ravel()[:count]


def byte_characters() -> dict[int, str]:
    """The character that a byte-level vocabulary writes for each byte: its own if that is visible."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(b) if b in visible else chr(256 + hidden.index(b)) for b in range(256)}


BYTE_CHARACTERS = byte_characters()


def _is_word(piece: str) -> bool:
    """Whether a piece is all Latin letters, which no vocabulary splits before merging."""
    return piece.isalpha() and max(piece) < "\u0250"


class PieceTokenizer:
    """Tokenizes texts piece by piece, and remembers the pieces.

    A byte-level BPE vocabulary splits a text before any single space between
    two other characters, and between an ASCII letter and the punctuation
    after it, and never merges across. So the ids of such pieces, in a row, are
    those of the text, and a piece is tokenized once for all its places. Texts
    with other white space around a space, or with the name of a special token,
    are tokenized whole.
    """

    def __init__(self, vocabulary: str) -> None:
        self.tokenizer = Tokenizer.from_str(vocabulary)
        special = [re.escape(token.content) for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.whole = "|".join([UNUSUAL_SPACE, *special])  # what a text may hold that is only tokenized as a whole
        self.letters = Tokenizer(self.tokenizer.model)  # for pieces that need no further splitting
        self.known: dict[str, int] = {}
        self.ids, self.ends = np.zeros(0, dtype=np.uint32), np.zeros(1, dtype=np.int64)

    def _tokenize(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces in a row, and how many each has. A marked piece has no space before it."""
        simple = np.fromiter(map(_is_word, pieces), dtype=bool, count=len(pieces))
        counts = np.zeros(len(pieces), dtype=np.int64)
        words = [f" {piece}" for piece, alone in zip(pieces, simple.tolist()) if alone]
        words = "\n".join(words).encode().decode("latin-1").translate(BYTE_CHARACTERS).split(BYTE_CHARACTERS[10]) if words else []
        others = [
            piece[1:] if piece.startswith(MARK) else f" {piece}" for piece, alone in zip(pieces, simple.tolist()) if not alone
        ]
        parts = []
        for tokenizer, group, which in ((self.letters, words, simple), (self.tokenizer, others, ~simple)):
            ids, sizes = [np.zeros(0, dtype=np.uint32)], [np.zeros(0, dtype=np.int64)]
            for start in range(0, len(group), PIECES_AT_ONCE):
                some = group[start : start + PIECES_AT_ONCE]
                found = tokenizer.encode(some, is_pretokenized=True, add_special_tokens=False)
                ids.append(np.array(found.ids, dtype=np.uint32))
                sizes.append(np.bincount(np.array(found.word_ids, dtype=np.int64), minlength=len(some)))
            counts[which] = np.concatenate(sizes)
            parts.append(np.concatenate(ids))
        flat = np.empty(int(counts.sum()), dtype=np.uint32)
        of_word = np.repeat(simple, counts)
        flat[of_word], flat[~of_word] = parts
        return flat, counts

    def _places(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each piece its place among the returned ends, which part the returned ids."""
        place = np.fromiter((self.known.get(piece, -1) for piece in pieces), dtype=np.int64, count=len(pieces))
        missing = np.flatnonzero(place < 0)
        new = [pieces[k] for k in missing.tolist()]
        flat, counts = self._tokenize(new)
        start = len(self.known)
        place[missing] = np.arange(start, start + len(new))
        ids = np.concatenate([self.ids, flat])
        ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(counts)])
        self.known.update(zip(new[: max(0, CACHED_PIECES - start)], range(start, CACHED_PIECES)))
        self.ends = ends[: len(self.known) + 1]
        self.ids = ids[: int(self.ends[-1])]
        return place, ids, ends

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each has."""
        texts = pc.fill_null(texts, "")
        odd = pc.match_substring_regex(texts, self.whole)
        marked = pc.binary_join_element_wise(MARK, pc.if_else(odd, "", texts), "")
        parted = pc.replace_substring_regex(marked, pattern="([A-Za-z])([.,!|#$%&*])", replacement=f"\\1 {MARK}\\2")
        parted = pc.replace_substring_regex(parted, pattern="(\\S\n)([A-Za-z])", replacement=f"\\1 {MARK}\\2")
        split = pc.split_pattern(parted, " ")
        sizes = pc.list_value_length(split).to_numpy(zero_copy_only=False).astype(np.int64)
        coded = split.flatten().dictionary_encode()
        number = coded.indices.to_numpy()
        place, known, ends = self._places(coded.dictionary.to_pylist())
        begin, length = ends[place][number], np.diff(ends)[place][number]
        until = np.cumsum(length)
        ids = known[np.repeat(begin - until + length, length) + np.arange(int(until[-1]) if len(until) else 0)]
        counts = np.diff(np.concatenate([[0], until])[np.concatenate([[0], np.cumsum(sizes)])])
        wholes = texts.filter(odd).to_pylist()
        if not wholes:
            return ids, counts
        encoded = iter(self.tokenizer.encode_batch_fast(wholes, add_special_tokens=False))
        parts, at = [], 0
        for k, (whole, count) in enumerate(zip(odd.to_pylist(), counts.tolist())):
            parts.append(np.array(next(encoded).ids, dtype=np.uint32) if whole else ids[at : at + count])
            counts[k] = len(parts[-1])
            at += count
        return np.concatenate(parts), counts


def _new_folder(spark: SparkSession, name: str) -> str:
    return f"{shared_root(spark)}/token_files/{name}-{uuid.uuid4().hex}"


def _tokenized(docs: DataFrame, vocabulary: str, end_id: int) -> DataFrame:
    """Blocks of token ids in order of document id, and each task's token counts in a row of its own."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    ordered = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    names = ["part", "block", "first", "doc_ids", "doc_tokens", "ids", "tokens", "counts"]
    kinds = [pa.int64(), pa.int64(), pa.int64(), None, pa.list_(pa.int64()), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int64())]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, block, first, total = TaskContext.get().partitionId(), 0, 0, np.zeros(0, dtype=np.int64)
        tokenizer = one_model(PieceTokenizer, shared.value)
        kind = None
        for batch in batches:
            for chunk in chunks(batch, limit=TOKENIZED_BYTES):
                kind = pa.list_(chunk.column("doc_id").type)
                ids, counts = tokenizer.encode(chunk.column("text"))
                ids = np.insert(ids, np.cumsum(counts), end_id)
                counts = counts + 1
                seen = np.bincount(ids)
                total = np.pad(total, (0, max(0, len(seen) - len(total))))
                total[: len(seen)] += seen
                ends = np.cumsum(counts)
                low = 0
                while low < len(counts):
                    begin = int(ends[low - 1]) if low else 0
                    high = min(len(counts), int(np.searchsorted(ends, begin + BLOCK_TOKENS)) + 1)
                    end = int(ends[high - 1])
                    row = [part, block, first, chunk.column("doc_id")[low:high].to_pylist(), counts[low:high].tolist()]
                    row += [ids[begin:end].astype(np.uint32 if len(total) > 1 << 16 else np.uint16).tobytes(), None, None]
                    yield pa.record_batch([pa.array([x], k or kind) for x, k in zip(row, kinds)], names=names)
                    low, block, first = high, block + 1, first + end - begin
        if kind is not None:
            tokens = np.flatnonzero(total)
            row = [part, -1, 0, None, None, None, tokens.tolist(), total[tokens].tolist()]
            yield pa.record_batch([pa.array([x], k or kind) for x, k in zip(row, kinds)], names=names)
        release_memory()

    return ordered.mapInArrow(
        work,
        f"part long, block long, first long, doc_ids array<{id_type}>, doc_tokens array<long>, ids binary, "
        "tokens array<long>, counts array<long>",
    )


def write_token_files(
    docs: DataFrame, path: str, vocabulary: str, id_col: str = "doc_id", text_col: str = "text", end_id: int = END_ID
) -> None:
    """Tokenize all documents and write their ids as the table at ``path``, which must not exist.

    ``vocabulary`` is the content of a ``tokenizers`` file with byte-level BPE.
    ``end_id`` follows each document. Null texts count as empty ones, which
    have the end id alone; repeated documents are written as often as they
    occur, documents without an id come first, and other columns are ignored.
    An empty table gives an empty table.
    """
    spark = docs.sparkSession
    staged = _new_folder(spark, "staged")
    _tokenized(id_and_text(docs, id_col, text_col), vocabulary, end_id).write.option("compression", "zstd").parquet(staged)
    rows = spark.read.parquet(staged)
    counted = rows.where("block = -1").select(F.explode(F.arrays_zip("tokens", "counts")).alias("n"))
    counts = counted.groupBy("n.tokens").agg(F.sum("n.counts")).collect()  # a row for each id of the vocabulary at most
    lengths = tuple(sorted(code_lengths({row[0]: row[1] for row in counts}).items()))
    spark.createDataFrame(list(lengths), "token long, bits long").coalesce(1).write.parquet(f"{path}/codes")
    shared = spark.sparkContext.broadcast(lengths)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        book = one_model(Codebook, shared.value)
        for batch in batches:
            for k, (raw, sizes) in enumerate(zip(batch.column("ids"), batch.column("doc_tokens"))):
                count = int(sizes.values.to_numpy().sum())
                data = raw.as_buffer()
                payload, checkpoints = book.encode(np.frombuffer(data, dtype=np.uint16 if data.size == 2 * count else np.uint32))
                coded = [pa.array([payload], pa.binary()), pa.array([checkpoints.tolist()], pa.list_(pa.int64()))]
                yield pa.record_batch([*batch.slice(k, 1).columns[:5], *coded], names=[*batch.schema.names[:5], "payload", "checkpoints"])
        release_memory()

    blocks = rows.where("block >= 0").drop("tokens", "counts")
    kind = rows.schema["doc_ids"].dataType.simpleString()
    schema = f"part long, block long, first long, doc_ids {kind}, doc_tokens array<long>, payload binary, checkpoints array<long>"
    blocks.mapInArrow(work, schema).write.option("compression", "none").parquet(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str, digest: bool = False) -> DataFrame:
    """The documents of a table: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``.

    With ``digest``, ``ids_crc32`` stands in place of ``ids``: the CRC-32 of the
    ids as little-endian 32-bit integers.
    """
    codes = spark.read.parquet(f"{path}/codes").collect()
    shared = spark.sparkContext.broadcast(tuple(sorted(map(tuple, codes))))
    blocks = spark.read.parquet(f"{path}/blocks")

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        book = one_model(Codebook, shared.value)
        for batch in batches:
            for part, first, docs, sizes, payload, checkpoints in zip(
                *(batch.column(name) for name in ("part", "first", "doc_ids", "doc_tokens", "payload", "checkpoints"))
            ):
                sizes = sizes.values.to_numpy()
                ends = np.cumsum(sizes)
                ids = book.decode(payload.as_py(), checkpoints.values.to_numpy(), int(ends[-1])).astype("<u4")
                if digest:
                    raw = memoryview(ids).cast("B")
                    last = pa.array([zlib.crc32(raw[4 * (b - n) : 4 * b]) for n, b in zip(sizes.tolist(), ends.tolist())], pa.int64())
                else:
                    last = pa.ListArray.from_arrays(np.concatenate([[0], ends]).astype(np.int32), pa.array(ids.astype(np.int32)))
                columns = [pa.array([part.as_py()] * len(sizes), pa.int64()), docs.values, pa.array(first.as_py() + ends - sizes)]
                names = ["part", "doc_id", "start", "n_tokens", "ids_crc32" if digest else "ids"]
                yield pa.record_batch([*columns, pa.array(sizes), last], names=names)
        release_memory()

    kind = blocks.schema["doc_ids"].dataType.elementType.simpleString()
    last = "ids_crc32 long" if digest else "ids array<int>"
    found = blocks.mapInArrow(work, f"part long, doc_id {kind}, start long, n_tokens long, {last}")
    sizes = blocks.select("part", F.aggregate("doc_tokens", F.lit(0).cast("long"), lambda a, x: a + x).alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row for each writing task
    parts = sizes.groupBy("part").agg(F.sum("n").alias("n")).select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    joined = found.join(F.broadcast(parts), "part")
    return joined.select("doc_id", (F.col("start") + F.col("base")).alias("start"), "n_tokens", last.split()[0])


def default_vocabulary() -> str:
    """The content of the vocabulary file in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), encoding="utf-8") as file:
        return file.read()


def tokenized_and_read_back(docs: DataFrame) -> DataFrame:
    """Write documents as token files in the shared folder, and list them as read back."""
    path = _new_folder(docs.sparkSession, "corpus")
    write_token_files(docs, path, default_vocabulary())
    return read_token_files(docs.sparkSession, path, digest=True)


def token_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document lies in the token files of the whole corpus, with a checksum of its ids."""
    return tokenized_and_read_back(spark.read.parquet(f"{data_dir}/documents.parquet"))
