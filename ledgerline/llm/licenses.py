"""Finds licence notices in documents, also when they are slightly altered.

Exact phrases and short pieces of longer notices are searched together in one
pass. A notice of which at most ``k`` characters were changed keeps at least
two of ``k + 2`` pieces whole, so places near two pieces are all the candidates;
the ``regex`` library's bounded-error matching then confirms each and counts its
edits.
"""

from __future__ import annotations

from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.text_arrays import WordText, as_pattern, id_and_text, map_texts, one_model, word_places

PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
"""Phrases that name a licence by themselves, and its label."""

NOTICES = {
    "licensed under the gnu general public license version": "gpl",
    "this program is free software you can redistribute it": "gpl",
    "under the terms of the gnu lesser general public license": "lgpl",
    "licensed under the apache license version 2 0": "apache",
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "licensed under a creative commons attribution license": "cc-by",
    "subject to the terms of the mozilla public license": "mpl",
    "free and unencumbered software released into the public domain": "unlicense",
}
"""Short notices, as lower-case words, and the label each gives."""

MAX_ERROR_SHARE = 0.12

FOUND = (
    "doc_id {id}, n_words long, phrases array<struct<label: string, word: long>>, "
    "notices array<struct<label: string, start: long, end: long, errors: long, score: double>>"
)


@lru_cache(maxsize=None)
def _pieces(notice: str, errors: int) -> list[tuple[int, str]]:
    """``errors`` + 2 pieces that make up a notice, each with its offset."""
    edges = np.linspace(0, len(notice), errors + 3).astype(int).tolist()
    return [(start, notice[start:end]) for start, end in zip(edges[:-1], edges[1:])]


def _searcher(share: float) -> ahocorasick.Automaton:
    """An automaton whose values list what a find means.

    ``("phrase", label, None, None)`` for a whole phrase, and for pieces
    ``("piece", notice, offset of the piece, errors allowed)``.
    """
    meanings: dict[str, list[tuple]] = {}
    for phrase, label in PHRASES.items():
        meanings.setdefault(as_pattern(phrase.split()), []).append(("phrase", label, 0, 0))
    for notice in NOTICES:
        errors = int(len(notice) * share)
        for start, piece in _pieces(notice, errors):
            meanings.setdefault(piece, []).append(("piece", notice, start, errors))
    automaton = ahocorasick.Automaton()
    for pattern, means in meanings.items():
        automaton.add_word(pattern, (len(pattern), means))
    automaton.make_automaton()
    return automaton


@lru_cache(maxsize=None)
def _fuzzy(notice: str, errors: int) -> regex.Pattern:
    return regex.compile(rf"(?b)(?:{regex.escape(notice, special_only=True)}){{e<={errors}}}")


def find_notices(texts: pa.Array, share: float = MAX_ERROR_SHARE) -> tuple[list, ...]:
    """For each text: its words, the places of whole phrases, and the confirmed notices."""
    form = WordText(texts)
    phrases: list[tuple[int, str]] = []
    notices: dict[tuple[int, int, str], int] = {}
    tried: dict[str, set[int]] = {notice: set() for notice in NOTICES}
    for end, (length, means) in one_model(_searcher, share).iter(form.string):
        for kind, what, offset, errors in means:
            begin = end - length + 1
            if kind == "phrase":
                phrases.append((begin, what))
            elif (start := begin - offset) not in tried[what]:
                tried[what].add(start)  # the pieces of one unaltered notice all lead to the same start
                low = max(0, start - errors)
                window = form.string[low : start + len(what) + errors]
                near = lambda at, piece: form.string.find(piece, max(0, start + at - errors), start + at + errors + len(piece)) >= 0
                if sum(near(at, piece) for at, piece in _pieces(what, errors)) < 2:
                    continue
                if match := _fuzzy(what, errors).search(window):
                    notices[low + match.start(), low + match.end(), what] = sum(match.fuzzy_counts)

    of_phrase: list[list[dict]] = [[] for _ in range(len(texts))]
    if phrases:
        places = np.array([at for at, _ in phrases])
        docs = form.text_of(places)
        for doc, word, (_, label) in zip(docs.tolist(), form.word_at(places, docs).tolist(), phrases):
            of_phrase[doc].append({"label": label, "word": word})

    of_notice: list[list[dict]] = [[] for _ in range(len(texts))]
    last: dict[tuple[int, str], list[tuple[int, int]]] = {}
    for (start, end, notice), errors in sorted(notices.items(), key=lambda x: (x[1], x[0])):
        doc = int(form.text_of(np.array(start)))
        inner = form.string[start:end]
        if "\n" in inner or any(a < end and start < b for a, b in last.get((doc, notice), ())):
            continue  # across two texts, or a worse reading of a notice that is reported already
        last.setdefault((doc, notice), []).append((start, end))
        ends = np.array([start + len(inner) - len(inner.lstrip()), end - 1 - (len(inner) - len(inner.rstrip()))])
        first, final = form.word_at(ends, np.array([doc, doc])).tolist()
        places = word_places(texts[doc].as_py())
        of_notice[doc].append(
            {
                "label": NOTICES[notice],
                "start": places[first][0],
                "end": places[final][1],
                "errors": errors,
                "score": 1 - errors / len(notice),
            }
        )
    return form.n_words.tolist(), of_phrase, [sorted(x, key=lambda n: (n["start"], n["label"])) for x in of_notice]


def license_notices(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_error_share: float = MAX_ERROR_SHARE
) -> DataFrame:
    """One row per document with the licence phrases and notices in it.

    ``phrases`` holds every place (word number from 0) where the words of a
    phrase stand; ``notices`` holds each notice found with at most
    ``max_error_share`` of its characters changed, with character offsets in
    the original text, the number of edits and the unchanged share. Case,
    punctuation and line breaks don't matter.

    Null, empty and wordless texts have no words and no findings. Repeated
    documents give repeated rows; other columns are ignored.
    """
    source = id_and_text(docs, id_col, text_col)
    schema = FOUND.format(id=source.schema["doc_id"].dataType.simpleString())
    phrase = pa.list_(pa.struct([("label", pa.string()), ("word", pa.int64())]))
    notice = pa.list_(
        pa.struct(
            [("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("errors", pa.int64()), ("score", pa.float64())]
        )
    )

    def work(chunk: pa.RecordBatch) -> pa.RecordBatch:
        n_words, phrases, notices = find_notices(chunk.column("text"), max_error_share)
        return pa.record_batch(
            [chunk.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(phrases, phrase), pa.array(notices, notice)],
            names=["doc_id", "n_words", "phrases", "notices"],
        )

    return map_texts(source, work, schema)


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence labels of every document, from whole phrases and from notices with a few edits."""
    found = license_notices(spark.read.parquet(f"{data_dir}/documents.parquet"))
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.word").alias("first_word"),
        F.array_max("phrases.word").alias("last_word"),
        joined(F.col("phrases.label")).alias("base_labels"),
        joined(F.concat("phrases.label", "notices.label")).alias("labels"),
        F.when(F.size("phrases") > 0, 1.0)
        .otherwise(F.coalesce(F.array_max("notices.score"), F.lit(0.0)))
        .alias("score"),
        "notices",
    )
