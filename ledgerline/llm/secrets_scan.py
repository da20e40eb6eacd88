"""Finds secrets in documents: by patterns, and by how random a string looks.

Patterns find assignments to names like ``password``, access keys and long
hexadecimal strings. Other long strings are judged by two Markov models of
characters: one of the secrets that the patterns find, one of the ordinary
words and identifiers around them. A string whose log-likelihood ratio favours
the secrets is reported too. Everything runs as DataFrame operations.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ASSIGNMENT = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
PATTERNS = {"assign": ASSIGNMENT, "access": "AKIA[A-Z0-9]{14,}", "hex": "[0-9a-f]{16,}"}
"""Kinds of secrets, in the order in which spans with the same start are listed."""

MIN_VALUE = 12
LONG_STRING = "[A-Za-z0-9+/_-]{16,}"
WORDLIKE = "[A-Za-z0-9+/_-]{5,}"
MIN_RATIO, MIN_RATIO_A_CHARACTER = 12.0, 0.6
SAMPLE_DOCUMENTS = 2000
"""The models are trained on about so many documents."""

EDGE, OTHER_EDGE = "\uE000", "\uE001"
"""Private characters: one marks both ends of each match, the other stands for it where a text has it."""

CLASSES = 64
BLOCK = 64


def _plain(text: Column) -> Column:
    return F.translate(F.coalesce(text, F.lit("")), EDGE, OTHER_EDGE)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` names it."""
    return F.transform(F.array(value), body)[0]


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0), lambda total, value: total + value)


def _matches(text: Column, pattern: str) -> Column:
    """All leftmost matches that don't overlap, as ``start``, ``end`` (exclusive) and ``found``.

    Both ends of each match are marked, and the text is split there. What lies
    before a match is added up by blocks of pieces, so that the time grows with
    the number of matches and not with its square.
    """
    pieces = F.split(F.regexp_replace(text, pattern, f"{EDGE}$0{EDGE}"), EDGE)
    none = F.from_json(F.lit("[]"), "array<struct<start:int,end:int,found:string>>")

    def located(pieces: Column) -> Column:
        lengths = F.transform(pieces, F.length)
        return _let(lengths, lambda lengths: _let(block_starts(lengths), lambda starts: listed(pieces, lengths, starts)))

    def block_starts(lengths: Column) -> Column:
        blocks = F.sequence(F.lit(0), F.size(lengths) - 1, F.lit(BLOCK))
        append = lambda out, first: F.concat(out, F.array(out[F.size(out) - 1] + _sum(F.slice(lengths, first + 1, BLOCK))))
        return F.aggregate(blocks, F.array(F.lit(0)), append)

    def listed(pieces: Column, lengths: Column, starts: Column) -> Column:
        def match(at: Column) -> Column:
            inside = at % BLOCK
            start = starts[F.floor(at / BLOCK).cast("int")] + _sum(F.slice(lengths, at - inside + 1, inside))
            return F.struct(start.alias("start"), (start + lengths[at]).alias("end"), pieces[at].alias("found"))

        return F.transform(F.sequence(F.lit(1), F.size(pieces) - 2, F.lit(2)), match)

    return _let(pieces, lambda pieces: F.when(F.size(pieces) < 3, none).otherwise(located(pieces)))


def _overlaps(match: Column, starts: Column, ends: Column) -> Column:
    """Whether a match shares a character with any of some sorted spans that don't overlap each other.

    Steps of halving length count the spans that start before its end; of
    those, only the last can reach into it.
    """
    steps = F.array(*(F.lit(1 << bit) for bit in range(24, -1, -1)))
    further = lambda at, step: F.when(F.get(starts, at + step - 1) < match["end"], at + step).otherwise(at)
    before = F.aggregate(steps, F.lit(0), further)
    return F.coalesce(F.get(ends, before - 1) > match["start"], F.lit(False))


def _apart_from(matches: Column, spans: Column) -> Column:
    """The matches that overlap none of ``spans``."""
    outside = lambda starts, ends: F.filter(matches, lambda match: ~_overlaps(match, starts, ends))
    return _let(spans["start"], lambda starts: _let(spans["end"], lambda ends: outside(starts, ends)))


def pattern_secrets(text: Column) -> dict[str, Column]:
    """For each kind of pattern, all its matches in a text without null or ``EDGE``."""
    found = {kind: _matches(text, pattern) for kind, pattern in PATTERNS.items()}
    value = lambda match: F.length(F.regexp_extract(match["found"], ASSIGNMENT, 2)) >= MIN_VALUE
    return found | {"assign": F.filter(found["assign"], value)}


def _class(string: Column, at: Column) -> Column:
    """A number below CLASSES for the character at a place: digits, small and capital letters, and the rest."""
    code = F.ascii(F.substring(string, at, 1)) if isinstance(at, int) else F.ascii(string.substr(at, F.lit(1)))
    return (
        F.when(code.between(48, 57), code - 48)
        .when(code.between(97, 122), code - 87)
        .when(code.between(65, 90), code - 29)
        .otherwise(F.when(code == 95, 62).otherwise(63))
    )


def _pairs(string: Column) -> Column:
    """The number of each pair of neighbouring characters in a string of two or more."""
    places = F.sequence(F.lit(1), F.length(string) - 1)
    return F.transform(places, lambda at: _class(string, at) * CLASSES + _class(string, at + 1))


def train_models(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", sample: int = SAMPLE_DOCUMENTS) -> list[float]:
    """For every pair of characters, how much likelier the second follows the first in a secret than in a word.

    Documents are labelled by the patterns: what they match is secret, other
    strings of five characters or more are ordinary. About ``sample`` documents
    are used, chosen by a hash of their id.
    """
    rate = min(1.0, sample / max(1, docs.count()))
    chosen = docs.where(F.pmod(F.xxhash64(F.lit(3), id_col), F.lit(1 << 30)) < int(rate * (1 << 30)))
    rows = chosen.select(_plain(F.col(text_col)).alias("text"))
    found = pattern_secrets(F.col("text"))
    values = F.concat(
        F.transform(found["assign"], lambda match: F.regexp_extract(match["found"], ASSIGNMENT, 2)),
        F.transform(found["access"], lambda match: match["found"]),
        F.transform(found["hex"], lambda match: match["found"]),
    )
    rest = F.col("text")
    for pattern in PATTERNS.values():
        rest = F.regexp_replace(rest, pattern, " ")
    words = F.regexp_extract_all(rest, F.lit(f"({WORDLIKE})"), F.lit(1))
    secret = rows.select(F.lit(1).alias("secret"), F.explode(values).alias("string"))
    ordinary = rows.select(F.lit(0).alias("secret"), F.explode(words).alias("string"))
    pairs = secret.union(ordinary).where("length(string) > 1").select("secret", F.explode(_pairs(F.col("string"))).alias("pair"))
    counts = {(row[0], row[1]): row[2] for row in pairs.groupBy("secret", "pair").count().collect()}
    ratios = []
    for first in range(CLASSES):
        of = [[counts.get((kind, first * CLASSES + then), 0) + 0.5 for then in range(CLASSES)] for kind in (0, 1)]
        totals = [sum(row) for row in of]
        ratios += [round(math.log(of[1][k] / totals[1]) - math.log(of[0][k] / totals[0]), 4) for k in range(CLASSES)]
    return ratios


def find_secrets(docs: DataFrame, ratios: list[float], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with ``doc_id`` and ``secrets``: ``start``, ``kind``, ``end`` and ``rank`` of each.

    Offsets are in characters, the end is exclusive, and spans are listed by
    start, then by kind. Kinds are those of ``PATTERNS``, and ``random`` for
    strings of 16 characters or more that overlap none of them and look random
    by ``ratios`` (from ``train_models``).

    Null, empty and harmless texts have no secrets. Repeated documents give
    repeated rows; other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), _plain(F.col(text_col).cast("string")).alias("text"))
    found = pattern_secrets(F.col("text"))
    listed = lambda rank, kind, matches: F.transform(
        matches, lambda m: F.struct(m["start"].alias("start"), F.lit(rank).alias("rank"), m["end"].alias("end"), F.lit(kind).alias("kind"))
    )
    base = F.concat(*(listed(rank, kind, found[kind]) for rank, kind in enumerate(PATTERNS)))
    spans = [found[kind].alias(f"_{kind}") for kind in PATTERNS]
    rows = rows.select("doc_id", base.alias("base"), *spans, _matches(F.col("text"), LONG_STRING).alias("long"))
    weights = F.from_json(F.lit(json.dumps(ratios)), "array<double>")
    ratio = lambda string: F.aggregate(_pairs(string), F.lit(0.0), lambda total, pair: total + F.element_at(weights, pair + 1))
    least = lambda string: F.greatest(F.lit(MIN_RATIO), F.length(string) * MIN_RATIO_A_CHARACTER)
    random = F.filter("long", lambda m: ratio(m["found"]) >= least(m["found"]))
    for kind in PATTERNS:
        random = _apart_from(random, F.col(f"_{kind}"))
    return rows.select("doc_id", F.array_sort(F.concat("base", listed(len(PATTERNS), "random", random))).alias("secrets"))


def secrets_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: how many of each pattern, a digest of those, and all spans."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = find_secrets(docs, train_models(docs))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *(count(kind) for kind in PATTERNS),
        F.sha2(written(F.filter("secrets", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
        written(F.col("secrets")).alias("spans"),
    )
