"""Samples documents so that sources, languages and topics get target shares of the tokens.

Tokens are summed by source, language and topic. Iterative proportional
fitting then rakes these sums to all targets in turn: it scales the categories
of one kind to their targets, which upsets the others a little less every time.
The scales of a document's categories multiply to the probability with which
it is sampled, at most 1. Everything runs as DataFrame operations; only one
number for each category reaches the driver.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.sources.storage import shared_root

SHARE = 0.6
TOPICS = {"prose": 0.9, "notice": 0.04, "table": 0.03, "shouting": 0.015, "markup": 0.015}
"""The share of the sampled tokens that each topic should get."""

TEMPER = 0.7
ROUNDS, TOLERANCE = 25, 0.002
BYTES_OF_TOKEN = 4
"""UTF-8 bytes for each token, in any script: byte-level vocabularies come close to it."""

FULLEST = 0.9
"""The largest part of a category that is sampled."""


def content_topic(text: Column) -> Column:
    """What a text mainly is, by its marks: notice, table, markup, shouting or prose."""
    return (
        F.when(text.contains(" | "), "table")
        .when(text.rlike("[#*$%&]{3}"), "markup")
        .when(text.contains("!! "), "shouting")
        .when(text.rlike("(?i)licen[sc]e|all rights reserved"), "notice")
        .otherwise("prose")
    )


def tempered(sizes: dict[str, float], power: float) -> dict[str, float]:
    """Shares in proportion to ``sizes`` to a power: below 1, small categories gain."""
    total = sum(size**power for size in sizes.values())
    return {name: size**power / total for name, size in sizes.items()} if total else {}


def goals(available: dict[str, float], shares: dict[str, float], total: float) -> dict[str, float]:
    """Tokens to sample from each category: its share of ``total``, but at most ``FULLEST`` of what it has.

    What small categories can't give, the others make up in proportion.
    """
    out = {name: 0.0 for name in available}
    open_to = {name for name in available if shares.get(name, 0) > 0 and available[name] > 0}
    while open_to:
        left = (total - sum(out.values())) / sum(shares[name] for name in open_to)
        full = {name for name in open_to if shares[name] * left > FULLEST * available[name]}
        for name in full or open_to:
            out[name] = FULLEST * available[name] if full else shares[name] * left
        open_to -= full or open_to
    return out


def _scale(name: str, scales: dict[str, float]) -> Column:
    return F.coalesce(F.element_at(F.from_json(F.lit(json.dumps(scales)), "map<string,double>"), F.col(name)), F.lit(0.0))


def sampling_probabilities(
    docs: DataFrame,
    kinds: dict[str, Column],
    tokens: Column,
    share: float = SHARE,
    targets: dict[str, dict[str, float]] | None = None,
    temper: float = TEMPER,
) -> DataFrame:
    """``docs`` with the columns ``mix`` (a struct of the categories), ``tokens``, ``probability`` and ``gap``.

    ``kinds`` names the categories to balance, such as source and language.
    ``targets`` gives the share of the sampled tokens that each category of a
    kind should get; kinds without targets get those of ``tempered``. The
    sample is expected to have ``share`` of all tokens. A category too small for
    its target gives ``FULLEST`` of its tokens, and the others make up for it.

    Targets can contradict each other. Fitting ends when all are met within
    ``TOLERANCE``, or after ``ROUNDS`` rounds; ``gap``, the same in every row, is
    the largest relative distance from a target in the last round.

    A null category is one of its own, under the empty string. Categories
    without a target, or with one of 0, are never sampled. Null token counts
    are 0. An empty table gives an empty table. Existing columns named
    ``mix``, ``tokens``, ``probability`` or ``gap`` are replaced.
    """
    spark = docs.sparkSession
    names = list(kinds)
    mix = F.struct(*(F.coalesce(column.cast("string"), F.lit("")).alias(name) for name, column in kinds.items()))
    sized = docs.withColumns({"mix": mix, "tokens": F.coalesce(tokens.cast("long"), F.lit(0).cast("long"))})
    path = f"{shared_root(spark)}/mixing/{uuid.uuid4().hex}"
    sized.groupBy("mix").agg(F.sum("tokens").alias("tokens")).coalesce(1).write.parquet(path)
    cells = spark.read.parquet(path)

    def sums(name: str, weight: Column) -> dict[str, float]:
        return {row[0]: row[1] for row in cells.groupBy(f"mix.{name}").agg(F.sum(weight).cast("double")).collect()}

    available = {name: sums(name, F.col("tokens")) for name in names}
    total = sum(available[names[0]].values())
    wanted = {}
    for name in names:
        shares = (targets or {}).get(name) or tempered(available[name], temper)
        wanted[name] = goals(available[name], shares, min(share, FULLEST) * total)
    scales = {name: {value: float(goal > 0) for value, goal in wanted[name].items()} for name in names}

    def probability() -> Column:
        product = F.lit(1.0)
        for name in names:
            product = product * _scale(f"mix.{name}", scales[name])
        return F.least(F.lit(1.0), product)

    for _ in range(ROUNDS):
        off = 0.0
        for name in names:
            reached = sums(name, F.col("tokens") * probability())
            for value, goal in wanted[name].items():
                if goal > 0:
                    off = max(off, abs(reached.get(value, 0.0) / goal - 1))
                if goal > 0 and reached.get(value):
                    scales[name][value] = scales[name][value] * goal / reached[value]
        if off < TOLERANCE:
            break
    return sized.withColumns({"probability": probability(), "gap": F.lit(off)})


def drawn(id_col: str, seed: int = 11) -> Column:
    """A number from 0 to 1 that depends on the id alone, so that every run samples the same documents."""
    scale = 1 << 40
    return F.pmod(F.xxhash64(F.lit(seed), id_col), F.lit(scale)) / scale


def balanced(docs: DataFrame, topic: Column | None = None, topics: dict[str, float] | None = None) -> DataFrame:
    """Documents with their sampling probabilities by source, language and topic, and whether they are sampled.

    ``topic`` gives the topic of a document and ``topics`` their target shares;
    by default topics are those of ``content_topic``. Documents without an id
    all get the same draw, so of those with equal probabilities all or none are
    sampled.
    """
    text = F.coalesce("text", F.lit(""))
    if topic is None:
        topic, topics = content_topic(text), topics or TOPICS
    kinds = {"source": F.col("source"), "lang": F.col("lang"), "topic": topic}
    tokens = F.ceil(F.octet_length(text) / BYTES_OF_TOKEN)
    found = sampling_probabilities(docs, kinds, tokens, targets={"topic": topics} if topics else None)
    return found.withColumn("sampled", drawn("doc_id") < F.col("probability"))


def balanced_sample(docs: DataFrame) -> DataFrame:
    """The sampled documents, with the columns they had."""
    return balanced(docs).where("sampled").select(*docs.columns)


def mixing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category, size and sampling probability of every document, and whether it is in the sample."""
    found = balanced(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select("doc_id", "mix.*", "tokens", "probability", "sampled", "gap")
