"""Bounded samples of labelled texts, for fitting small models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(id_col: str, of: int) -> Column:
    """A document's fold, from 0 to ``of`` - 1, by the CRC-32 of its id written as text."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % of


def sampled_texts(
    labels: DataFrame, texts: DataFrame, per_label: int, seed: int = 17
) -> dict[object, list[str]]:
    """Up to ``per_label`` whole texts of each label.

    ``labels`` has the columns ``doc_id`` and ``label``, ``texts`` has
    ``doc_id`` and ``text``. Documents are chosen by a hash of their id, so a
    rerun gives the same sample; repeated texts count once, and documents
    without a label or text are left out. Only the chosen texts reach the
    driver: about 1.5 times ``per_label`` for each label, whatever the size of
    the tables.
    """
    rows = labels.where("doc_id is not null and label is not null")
    sizes = {row[0]: row[1] for row in rows.groupBy("label").count().collect()}
    if not sizes:
        return {}
    scale = 1 << 30
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(scale))
    limit = F.lit(0)
    for label, count in sizes.items():
        limit = F.when(F.col("label") == label, int(min(1.0, 1.5 * per_label / count) * scale)).otherwise(limit)
    chosen = rows.where(draw < limit).select("doc_id", "label", draw.alias("draw"))
    found = texts.where("text is not null").join(F.broadcast(chosen), "doc_id")
    drawn = found.select("label", "draw", "text").collect()
    out: dict[object, dict[str, None]] = {label: {} for label in sorted(sizes)}
    for label, _, text in sorted(map(tuple, drawn)):
        if len(out[label]) < per_label:
            out[label].setdefault(text)
    return {label: list(found) for label, found in out.items()}
