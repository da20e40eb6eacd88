"""Joins documents whose sets of word n-grams have a high Jaccard similarity.

The join is exact. Similar sets differ in few n-grams, so if every set is dealt
by hash into more parts than there may be differences, some part is equal in
both. Documents meet where a part is equal; part counts depend on the band of
sizes that a document is in, and large neighbours of a band take part in it.

Documents that meet are compared in tiles of bounded size. Each has a bitmap of
its hashed n-grams: bits that only one of two bitmaps has bound their overlap
from above. Bitmaps alone part most documents that met by chance; only the rest
have their sorted n-grams intersected. Pairs that are already connected are not
compared again. The links found are joined into groups over the whole corpus.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.text_arrays import SPACED_WORDS, WordText, id_and_text, map_texts
from ledgerline.operators.sizing import broadcast_if_small
from ledgerline.sources.storage import shared_root

LOWER_SPACED = SPACED_WORDS.translate(bytes(b + 32 if 65 <= b <= 90 else b for b in range(256)))
BAND = 1.4
TILE_SHINGLES = 1 << 20
"""A tile holds documents with about so many n-grams in all."""

TILE_BYTES = 4 << 20
"""A tile holds about so many bytes of bitmaps. Larger groups go to the exact comparison at once, which splits them."""

Keys = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]
"""From the n-grams of all sets in a row, and how many each has: the keys of all sets in a row, and how many each has."""

PROBED, HOT_IN_PROBE = 64, 500
"""A key is hot if so many of one text in PROBED have it: some 32,000 texts in all. There can be few such keys."""

MULTIPLIERS = [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9]


def _mix(x: np.ndarray, by: int = 0xFF51AFD7ED558CCD) -> np.ndarray:
    x = (x ^ (x >> np.uint64(33))) * np.uint64(by)
    return x ^ (x >> np.uint64(29))


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted hashes of every text's distinct n-grams in a row, and how many each has."""
    form = WordText(texts, LOWER_SPACED)
    words = form.words()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words.dictionary.to_pylist()), dtype=np.uint64)
    hashes = np.append(hashes[words.indices.to_numpy()], np.zeros(width, dtype=np.uint64))
    ends = np.cumsum(form.n_words)
    text = np.repeat(np.arange(len(texts)), form.n_words)
    left = ends[text] - np.arange(len(text))  # words from here to the end of the text
    total = np.zeros(len(text), dtype=np.uint64)
    for k in range(width):
        word = np.where(left > k, hashes[k : k + len(text)], 0)
        total = _mix(total * np.uint64(MULTIPLIERS[0]) + word * np.uint64(MULTIPLIERS[1]))
    keep = (left >= width) | (left == form.n_words[text])  # a text of fewer words is one n-gram
    total, text = total[keep], text[keep]
    sizes = np.bincount(text, minlength=len(texts))
    edges = np.concatenate([[0], np.cumsum(sizes)]).tolist()
    for start, end in zip(edges[:-1], edges[1:]):
        total[start:end].sort()
    new = np.ones(len(total), dtype=bool)
    new[1:] = (total[1:] != total[:-1]) | (text[1:] != text[:-1])
    return total[new], np.bincount(text[new], minlength=len(texts))


@lru_cache(maxsize=8)
def bands(percent: int, largest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lower ends of the size bands up to ``largest``, with the parts of each and the empty parts it allows.

    Of two linked sets, the smaller one's size times (100 - percent) / percent
    bounds the n-grams that only one of them has. With as many parts more as
    may be empty, an equal part is left that isn't.
    """
    starts, parts, empty = [1], [], []
    while starts[-1] <= largest:
        end = max(starts[-1] + 1, int(starts[-1] * BAND))
        differences = (end - 1) * (100 - percent) // percent
        spare = 0
        while spare < 2 + differences // 4:  # as many as nearly all sets leave empty
            mean = (differences + 1 + spare) * math.exp(-starts[-1] / (differences + 1 + spare))
            if not differences or mean + 3 * math.sqrt(mean) <= spare:
                break
            spare += 1
        count = differences + 1 + spare
        parts.append(count)
        empty.append(spare)
        starts.append(end)
    return np.array(starts), np.array(parts), np.array(empty)


def part_keys(shingles: np.ndarray, sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all parts of every set in a row, and how many each has. Linked sets share a key.

    Sets with more empty parts than their band allows also name the first of
    their sorted n-grams: of those, two linked sets have one in common.
    """
    starts, parts, spare = bands(percent, 1 << max(10, int(sizes.max(initial=1)).bit_length()))
    band = np.searchsorted(starts, sizes, side="right") - 1
    owner = np.flatnonzero(sizes > 0)
    lower = owner[(band[owner] > 0) & (sizes[owner] * percent <= (starts[band[owner]] - 1) * 100)]
    below = band[lower] - 1
    keys, owners = [], []
    first = np.cumsum(sizes) - sizes
    mixed = _mix(shingles, 0xC4CEB9FE1A85EC53)
    high, low = (mixed >> np.uint64(38)).astype(np.float64), (mixed & np.uint64((1 << 26) - 1)).astype(np.float64)
    spread = (mixed >> np.uint64(16)) & np.uint64(0xFFFFFFFF)
    for who, where in ((owner, band[owner]), (lower, below)):
        if not len(who):
            continue
        count, size = parts[where], sizes[who]
        base = np.cumsum(count) - count
        entry = np.repeat(np.arange(len(who)), size)
        at = slice(None) if len(who) == len(owner) else np.arange(size.sum()) + np.repeat(first[who] - np.cumsum(size) + size, size)
        cell = base[entry] + ((spread[at] * count[entry].astype(np.uint64)) >> np.uint64(32)).astype(np.int64)
        cells = int(count.sum())
        content = np.bincount(cell, high[at], cells).astype(np.uint64) << np.uint64(32)
        content += np.bincount(cell, low[at], cells).astype(np.uint64)
        filled = np.bincount(cell, minlength=cells) > 0
        entry = np.repeat(np.arange(len(who)), count)
        number = np.arange(cells) - base[entry]
        name = (where[entry].astype(np.uint64) << np.uint64(40)) + number.astype(np.uint64)
        key = _mix(_mix(content) + name * np.uint64(MULTIPLIERS[2]))
        sparse = np.flatnonzero(count - np.bincount(entry[filled], minlength=len(who)) > spare[where])
        leading = size[sparse] - (size[sparse] * percent + 99) // 100 + 1
        place = np.arange(leading.sum()) + np.repeat(first[who[sparse]] - np.cumsum(leading) + leading, leading)
        keys += [key[filled], _mix(shingles[place] + np.repeat(where[sparse], leading).astype(np.uint64))]
        owners += [who[entry[filled]], np.repeat(who[sparse], leading)]
    if not keys:
        return np.zeros(0, dtype=np.uint64), np.zeros(len(sizes), dtype=np.int64)
    owners = np.concatenate(owners)
    return np.concatenate(keys)[np.argsort(owners, kind="stable")], np.bincount(owners, minlength=len(sizes))


def bitmaps(shingles: np.ndarray, sizes: np.ndarray) -> list[bytes]:
    """A bitmap for every set: the lowest bits of each n-gram's hash name its place.

    It has the power of two of bits that is 2 to 4 times the size, and 64 at least.
    """
    lengths = np.left_shift(1, np.maximum(6, np.ceil(np.log2(np.maximum(sizes, 1))).astype(np.int64) + 1))
    ends = np.cumsum(lengths)
    bits = np.zeros(int(ends[-1]) if len(ends) else 0, dtype=bool)
    place = shingles & np.repeat(lengths - 1, sizes).astype(np.uint64)
    bits[np.repeat(ends - lengths, sizes) + place.astype(np.int64)] = True
    packed = np.packbits(bits, bitorder="little").tobytes()
    return [packed[(end - length) // 8 : end // 8] for length, end in zip(lengths.tolist(), ends.tolist())]


def link(sizes: np.ndarray, maps: list[bytes], percent: int, sets: list[np.ndarray] | None = None) -> np.ndarray:
    """For each set the number of the group that links join it to.

    Without ``sets``, all pairs that the bitmaps allow count as linked.
    """
    order = np.argsort(sizes, kind="stable")
    sizes = sizes[order]
    label = np.arange(len(sizes))
    until = np.searchsorted(sizes, sizes * 100 // percent, side="right")
    lengths = np.array([len(maps[k]) for k in order])
    for length in np.unique(lengths).tolist():
        low, high = np.searchsorted(lengths, [length, length + 1]).tolist()
        rows = [np.frombuffer(maps[k], dtype=np.uint64) for k in order[low : until[high - 1]]]
        # Neighbours in size have bitmaps of this length or twice that, whose halves are laid over each other.
        level = np.array([np.bitwise_or.reduce(row.reshape(-1, length // 8), axis=0) for row in rows])
        for k in range(low, high):
            rivals = np.arange(k + 1, until[k])
            rivals = rivals[label[k + 1 : until[k]] != label[k]]
            if not len(rivals):
                continue
            mine, others = level[k - low], level[rivals - low]
            only_mine = np.bitwise_count(mine & ~others).sum(axis=1, dtype=np.int64)
            only_theirs = np.bitwise_count(others & ~mine).sum(axis=1, dtype=np.int64)
            enough = -(-percent * (sizes[k] + sizes[rivals]) // (100 + percent))
            passed = np.minimum(sizes[k] - only_mine, sizes[rivals] - only_theirs) >= enough
            for other, least in zip(rivals[passed].tolist(), enough[passed].tolist()):
                if label[other] == label[k]:
                    continue
                if sets is None or len(np.intersect1d(sets[order[k]], sets[order[other]], assume_unique=True)) >= least:
                    label[label == label[other]] = label[k]
    out = np.empty(len(sizes), dtype=np.int64)
    out[order] = label
    return out


def _stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a table of its own in the shared folder, so that nothing before it runs again."""
    path = f"{shared_root(df.sparkSession)}/similarity_join/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def connected(links: DataFrame) -> DataFrame:
    """Groups that the links ``a``, ``b`` join: ``node`` and ``head``, the smallest node of its group.

    Every node's neighbours are tied to the smallest of them, from above and
    from below in turn, until every group is a star. Heads are left out.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    before = None
    while True:
        both = edges.select("a", "b").union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(lowest, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = _stored(small.union(lowest.select("a", "least")).distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("head"))
        before = now


def _sets_of(docs: DataFrame, width: int) -> DataFrame:
    """``node`` and ``shingles`` (sorted 64-bit hashes as bytes) of every document."""

    def work(chunk: pa.RecordBatch) -> pa.RecordBatch:
        shingles, sizes = shingle_sets(chunk.column("text"), width)
        ends = np.cumsum(sizes)
        parts = [shingles[end - size : end].tobytes() for size, end in zip(sizes.tolist(), ends.tolist())]
        return pa.record_batch([chunk.column("node"), pa.array(parts, pa.binary())], names=["node", "shingles"])

    return map_texts(docs, work, "node long, shingles binary")


def _heads(table: pa.Table, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Roots and nodes of a tile's rows, and the smallest node that links join each to within its root."""
    roots, nodes = table.column("root").to_numpy(), table.column("node").to_numpy()
    exact = "shingles" in table.column_names
    if exact:
        sets = [np.frombuffer(raw, dtype=np.uint64) for raw in table.column("shingles").to_pylist()]
        sizes = np.array([len(members) for members in sets])
        maps = bitmaps(np.concatenate(sets), sizes)
    else:
        sets, sizes, maps = [], table.column("n_shingles").to_numpy(), table.column("bitmap").to_pylist()
    order = np.argsort(roots, kind="stable")
    edges = np.flatnonzero(np.concatenate([[True], np.diff(roots[order]) != 0, [True]]))
    heads = np.empty(len(nodes), dtype=np.int64)
    for start, end in zip(edges[:-1], edges[1:]):
        rows = order[start:end]
        groups = link(sizes[rows], [maps[k] for k in rows], percent, [sets[k] for k in rows] if exact else None)
        smallest = np.full(len(rows), np.iinfo(np.int64).max)
        np.minimum.at(smallest, groups, nodes[rows])
        heads[rows] = smallest[groups]
    return roots, nodes, heads


def _links_in_tiles(members: DataFrame, percent: int) -> DataFrame:
    """Links between the members (``root``, ``node``, ``shingles``) of each tile, as ``root``, ``a``, ``b``."""

    def work(table: pa.Table) -> pa.Table:
        return pa.table(dict(zip(("root", "a", "b"), _heads(table, percent))))

    return members.groupBy("tile", "piece").applyInArrow(work, "root long, a long, b long")


def _possible(members: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """``members`` without those that no bitmap of their group leaves a link to, in groups of their own."""
    mapped = _stored(members.join(nodes.select("node", "n_shingles", "bitmap"), "node"), "bitmaps")
    sizes = _stored(mapped.groupBy("root").agg(F.sum(F.octet_length("bitmap")).alias("size")), "sizes")
    tiles = F.lit((sizes.agg(F.sum("size")).first()[0] or 0) // TILE_BYTES + 1)
    sized = mapped.join(sizes, "root")
    small = sized.where(F.col("size") <= TILE_BYTES)

    def work(table: pa.Table) -> pa.Table:
        roots, nodes, heads = _heads(table, percent)
        _, group, count = np.unique(np.stack([roots, heads]), axis=1, return_inverse=True, return_counts=True)
        linked = count[group.ravel()] > 1
        return pa.table({"root": heads[linked], "node": nodes[linked]})

    tile = F.pmod(F.xxhash64("root"), tiles).alias("tile")
    columns = small.select("root", "node", "n_shingles", "bitmap", tile)
    found = columns.groupBy("tile").applyInArrow(work, "root long, node long")
    large = sized.where(F.col("size") > TILE_BYTES).select("root", "node")
    return _stored(found.union(large).distinct(), "possible")


def _across_pieces(apart: DataFrame, members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links of documents that their own piece of a large group left apart, to those in all its pieces."""
    probes = apart.join(sets, "node")
    load = probes.groupBy("root", "pieces").agg(F.ceil(F.sum(F.octet_length("shingles") / 8) / TILE_SHINGLES).alias("batches"))
    load = _stored(load, "apart")
    place = lambda count: F.pmod(F.xxhash64("node"), F.col(count))
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))
    probes = probes.drop("pieces").join(load, "root").withColumn("batch", place("batches")).withColumn("at", every("pieces"))
    hosts = members.join(load, "root").join(sets, "node").withColumn("at", place("pieces")).withColumn("batch", every("batches"))
    piece = (F.col("at") * F.col("batches") + F.col("batch")).alias("piece")
    both = [side.select("root", "node", "shingles", F.col("root").alias("tile"), piece) for side in (probes, hosts)]
    return _links_in_tiles(both[0].union(both[1]), percent).where("a != b").select("a", "b")


def _meetings(keyed: DataFrame, probe: DataFrame) -> DataFrame:
    """``root`` and ``node`` for each node that shares a key with others: the root is the smallest of them.

    Keys are dealt to tasks, where a window finds the root. A key that very
    many documents share would fill one task. ``probe``, the keys of one text in
    ``PROBED``, tells such keys; their roots are found by partial minima and sent
    to where the documents are. Every key is treated in one of these two ways.
    """
    hot = _stored(probe.groupBy("key").count().where(F.col("count") >= HOT_IN_PROBE).select("key"), "hot")
    by_key = Window.partitionBy("key")
    common = keyed if hot.isEmpty() else keyed.join(F.broadcast(hot), "key", "left_anti")
    met = common.select("node", F.min("node").over(by_key).alias("root"), F.max("node").over(by_key).alias("last"))
    met = met.where("root != last").select("root", "node")
    if hot.isEmpty():
        return met
    crowded = keyed.join(F.broadcast(hot), "key")
    roots = _stored(crowded.groupBy("key").agg(F.min("node").alias("root")), "roots")
    return met.union(crowded.join(F.broadcast(roots), "key").select("root", "node"))


def similar_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 80
) -> DataFrame:
    """One row per document with its group of similar documents.

    Two documents are linked if at least ``percent`` percent of the distinct
    ``width``-word n-grams in either are in both. Words are runs of characters
    other than ASCII white space, in ASCII lower case. The result has
    ``doc_id``, ``n_shingles`` and ``component_id``: the smallest id that links
    lead to, also over several documents, its own included.

    A text of fewer words is one n-gram. Null, empty and wordless texts have
    none, and are linked with nothing. Repeated rows give repeated rows.
    Documents with the same n-grams are one node in all comparisons, named by a
    64-bit hash of its n-grams. Other columns are ignored.
    """
    return groups_by_keys(id_and_text(docs, id_col, text_col), lambda *sets: part_keys(*sets, percent), width, percent)


def groups_by_keys(source: DataFrame, keys_of: Keys, width: int, percent: int) -> DataFrame:
    """Groups as ``similar_groups`` gives them, where only documents with a key in common are compared.

    ``source`` has ``doc_id`` and ``text``.
    """
    id_type = source.schema["doc_id"].dataType.simpleString()

    def described(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        shingles, sizes = shingle_sets(texts, width)
        edges = np.concatenate([[0], np.cumsum(sizes)])
        total = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(_mix(shingles), dtype=np.uint64)])
        return shingles, sizes, _mix(total[edges[1:]] - total[edges[:-1]] + sizes.astype(np.uint64)).view(np.int64)

    def describe(chunk: pa.RecordBatch) -> pa.RecordBatch:
        shingles, sizes, node = described(chunk.column("text"))
        columns = [pa.array(sizes, pa.int64()), pa.array(node), pa.array(bitmaps(shingles, sizes), pa.binary())]
        names = ["doc_id", "row", "n_shingles", "node", "bitmap"]
        return pa.record_batch([chunk.column("doc_id"), chunk.column("row"), *columns], names=names)

    def name_keys(chunk: pa.RecordBatch) -> pa.RecordBatch:
        shingles, sizes, node = described(chunk.column("text"))
        once = np.zeros(len(sizes), dtype=bool)  # copies in a chunk name their keys once
        once[np.unique(node, return_index=True)[1]] = True
        keys, counts = keys_of(shingles[np.repeat(once, sizes)], np.where(once, sizes, 0))
        return pa.record_batch([pa.array(np.repeat(node, counts)), pa.array(keys.view(np.int64))], names=["node", "key"])

    # Ids may be null or repeated, so a row is found again by a hash of its id and text.
    marked = source.withColumn("row", F.xxhash64("doc_id", "text"))
    described_as = f"doc_id {id_type}, row long, n_shingles long, node long, bitmap binary"
    rows = _stored(map_texts(marked, describe, described_as), "documents")
    named = lambda texts: map_texts(texts, name_keys, "node long, key long")
    met = _meetings(named(source), named(source.where(F.pmod(F.xxhash64("text"), F.lit(PROBED)) == 0)))
    members = _stored(met.distinct(), "members")
    nodes = rows.groupBy("node").agg(*(F.min(name).alias(name) for name in ("row", "n_shingles", "bitmap")))
    members = _possible(members, nodes, percent)

    holders = _stored(nodes.select("node", "row").join(members.select("node").distinct(), "node", "left_semi"), "holders")
    n_holders = holders.count()
    texts = marked.join(broadcast_if_small(holders, n_holders), "row").select("node", "text")
    sets = _stored(_sets_of(texts, width), "sets")
    if sets.count() > n_holders:  # some rows repeat both id and text
        sets = _stored(sets.dropDuplicates(["node"]), "sets")
    shingles = F.octet_length("shingles") / 8
    load = members.join(sets.select("node", shingles.alias("n")), "node").groupBy("root").agg(F.sum("n").alias("load"))
    load = _stored(load.select("root", F.ceil(F.col("load") / TILE_SHINGLES).alias("pieces"), "load"), "loads")
    tiles = math.ceil((load.agg(F.sum("load")).first()[0] or 0) / TILE_SHINGLES) + 1
    full = members.join(load, "root").join(sets, "node")
    own = F.when(F.col("pieces") > 1, F.col("root")).otherwise(F.pmod(F.xxhash64("root"), F.lit(tiles)))
    # The root is in all pieces of a large group, so that most of the group is connected through it.
    piece = F.when(F.col("node") == F.col("root"), F.sequence(F.lit(0), F.col("pieces") - 1)).otherwise(
        F.array(F.pmod(F.xxhash64("node"), F.col("pieces")))
    )
    placed = full.select("root", "node", "shingles", own.alias("tile"), F.explode(piece).alias("piece"))
    links = _stored(_links_in_tiles(placed, percent), "found")
    large = load.where("pieces > 1").select("root", "pieces")
    apart = links.where("b != root").join(large, "root").select("root", F.col("a").alias("node"), "pieces")
    links = links.where("a != b").select("a", "b")
    if not apart.isEmpty():
        links = links.union(_across_pieces(apart, members, sets, percent))
    groups = connected(links)

    nodes = rows.where("n_shingles > 0").groupBy("node").agg(F.min("doc_id").alias("first"))
    named = nodes.join(groups, "node", "left").withColumn("head", F.coalesce("head", "node"))
    lowest = named.groupBy("head").agg(F.min("first").alias("component_id"))
    of_node = named.join(lowest, "head").select("node", "component_id")
    joined = rows.select("doc_id", "n_shingles", "node").join(of_node, "node", "left")
    alone = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
    return joined.select("doc_id", "n_shingles", alone.alias("component_id"))


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """The documents, all columns kept, without near duplicates: of each group the smallest id stays.

    Of rows that repeat an id, one stays. Documents without an id are kept.
    """
    groups = _stored(similar_groups(docs), "groups")
    copies = groups.groupBy("doc_id").agg(F.count("*").alias("n"), F.min("component_id").alias("first"))
    copies = _stored(copies.where("doc_id is not null and (n > 1 or doc_id != first)"), "copies")
    listed = broadcast_if_small(copies, copies.count())
    again = docs.join(broadcast_if_small(copies.where("doc_id = first").select("doc_id"), copies.count()), "doc_id", "left_semi")
    return docs.join(listed, "doc_id", "left_anti").unionByName(again.dropDuplicates(["doc_id"]).select(*docs.columns))


def similarity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 90 percent of their 3-word n-grams."""
    return similar_groups(spark.read.parquet(f"{data_dir}/documents.parquet"), width=3, percent=90)
