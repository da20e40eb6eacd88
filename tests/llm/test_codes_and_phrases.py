"""Near duplicates, vector codes and phrases, against plain versions and on odd rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import near_duplicates, phrases, vector_codes


def plain_phrases(rows, max_words, min_count, top):
    lower = {code: code + 32 for code in range(65, 91)}
    counts, sizes = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(lower)):
            words = re.findall("[^ \t]+", piece)
            sizes[lang or "und"] += len(words)
            for size in range(1, max_words + 1):
                counts[lang or "und"].update(tuple(words[k : k + size]) for k in range(len(words) - size + 1))
    out = []
    for lang, found in counts.items():
        long = {phrase: n for phrase, n in found.items() if n >= min_count and len(phrase) > 1}
        inside = {
            phrase[a:b]
            for phrase, n in long.items()
            for a in range(len(phrase))
            for b in range(a + 2, len(phrase) + 1)
            if b - a < len(phrase) and 100 * n >= 50 * found[phrase[a:b]]
        }
        ranked = []
        for phrase, a in long.items():
            if phrase not in inside:
                cuts = [(1_000_000 * a * a // (found[phrase[:k]] * found[phrase[k:]]), k) for k in range(1, len(phrase))]
                score, k = min(cuts)
                ranked.append((-score, -a, " ".join(phrase).encode(), found[phrase[:k]], found[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], start=1):
            out.append((lang, rank, phrase.decode(), -a, left, right, sizes[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("max_words", [2, 3, 4])
def test_phrases_match_a_plain_count(spark, monkeypatch, max_words):
    monkeypatch.setattr(phrases, "BUCKET_BYTES", 2000)
    rng = random.Random(max_words)
    words = ["the", "a", "Of", "é", "日本", "x", "long-one", "#"]
    passage = "this passage stands\tin many texts without any change at all. again and again"
    rows = []
    for k in range(200):
        text = " ".join(rng.choices(words, k=rng.randint(0, 40))) + rng.choice([". ", ",", "\n", " "]) + rng.choice([passage, ""])
        rows.append((rng.choice(["en", "fr", None]), text))
    rows += [("en", None), ("en", ""), ("xx", "?!"), (None, "same " * 300)]
    docs = spark.createDataFrame([(lang, text, "clash") for lang, text in rows], "lang string, text string, phrase string")
    found = phrases.collocations(docs, max_words, min_count=3, top=25)
    assert sorted(map(tuple, found.collect())) == plain_phrases(rows, max_words, 3, 25)


def test_unbranched_edges_become_one_path(spark):
    text = "one two three four five six seven"
    docs = spark.createDataFrame([("en", text)] * 4 + [("en", "four five six eight")] * 3, "lang string, text string")
    paths = phrases.unary_paths(phrases.count_phrases(docs, min_count=2))
    found = sorted((" ".join(row.words), row.n) for row in paths.collect())
    assert found == [("five six eight", 3), ("five six seven", 4), ("four five six", 7), ("one two three four five", 4)]
    assert phrases.collocations(docs.limit(0)).count() == 0


def plain_codes(rows, parts, entries, rounds):
    rows = sorted((i, [math.floor(256 * x) for x in vector], label) for i, vector, label in rows)
    values = np.array([vector for _, vector, _ in rows], dtype=np.int64).reshape(len(rows), parts, -1)
    books = values[:entries].transpose(1, 0, 2).copy()
    for left in range(rounds, -1, -1):
        distance = ((values[:, :, None] - books[None]) ** 2).sum(axis=3)
        codes = distance.argmin(axis=2)
        for p in range(parts if left else 0):
            for e in range(len(books[p])):
                if (mine := values[codes[:, p] == e, p]).size:
                    books[p, e] = mine.sum(axis=0) // len(mine)
    return [(row[0], row[2], bytes(c.tolist()), int(d)) for row, c, d in zip(rows, codes, distance.min(axis=2).sum(axis=1))], books


@pytest.mark.parametrize("rounds", [0, 2, 7])
def test_vector_codes_match_exact_clustering(spark, rounds):
    rng = np.random.default_rng(rounds)
    centres = rng.normal(0, 1, (6, 8))
    rows = [(k * 3, (centres[k % 6] + rng.normal(0, 0.2, 8)).round(2).tolist(), [None, 1, 2][k % 3]) for k in range(400)]
    rows += [(5000 + k, rows[0][1], 1) for k in range(50)]  # copies and ties
    odd = [(1, None, 1), (2, [None] + [0.0] * 7, 1), (4, [math.nan] + [0.0] * 7, 1), (5, [math.inf] + [0.0] * 7, 1), (7, [0.0] * 4, 1)]
    data = [(*row, b"clash") for row in rows + odd]
    vectors = spark.createDataFrame(data, "vec_id long, embedding array<float>, label int, codes binary").repartition(3)
    single = [(k, np.array(vector, dtype=np.float32).tolist(), label) for k, vector, label in rows]
    found, books = vector_codes.compress_vectors(vectors, parts=4, entries=9, fitting_rounds=rounds)
    expected, plain_books = plain_codes(single, 4, 9, rounds)
    assert sorted((r.vec_id, r.label, bytes(r.codes), r.error) for r in found.collect()) == expected
    assert (books == plain_books).all()
    assert vector_codes.compress_vectors(vectors.limit(0))[0].count() == 0


def test_net_moves_spare_more_comparisons_than_summed_ones():
    rng = np.random.default_rng(1)
    part = rng.normal(0, 300, (3000, 4)).round()
    there = rng.normal(0, 300, (12, 4)).round()
    away = there + 60
    codes, bounds, rounds = np.zeros(3000, dtype=np.uint8), np.zeros((3000, 2), dtype=np.float32), np.zeros((3000, 2), dtype=np.uint8)
    vector_codes.assign(part, [there], codes, bounds, rounds)
    compared = vector_codes.assign(part, [there, away, there], codes, bounds, rounds)[1]
    assert compared == 0  # all entries are back where the bounds were measured


def test_signatures_estimate_similarity():
    rng = np.random.default_rng(2)
    common, one, two = (rng.integers(0, 1 << 63, n).astype(np.uint64) for n in (800, 100, 100))
    sets = [np.concatenate([common, one]), np.concatenate([common, two])]
    found = near_duplicates.signatures(np.concatenate(sets), np.array([900, 900]), 2000)
    assert abs((found[:, 0] == found[:, 1]).mean() - 0.8) < 0.04


def test_near_duplicates_match_all_pairs(spark):
    rng = random.Random(7)
    texts = [None, "", " \t ", "one", "ONE", "one two", "one two"]
    for size in (5, 12, 40, 90, 200):
        words = [f"w{rng.randrange(900)}" for _ in range(size)]
        for _ in range(25):
            words = list(words)
            words[rng.randrange(size)] = f"w{rng.randrange(900)}"
            texts.append(" ".join(words))
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    head = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 85 * len(sets[a] | sets[b]) and head[a] != head[b]:
                low, high = sorted((head[a], head[b]))
                head = [low if h == high else h for h in head]
    docs = spark.createDataFrame([(k, text, "clash") for k, text in enumerate(texts)], "doc_id long, text string, node string")
    found = near_duplicates.near_duplicates(docs).orderBy("doc_id").collect()
    assert [tuple(row) for row in found] == [(k, len(s), h, h == k) for k, (s, h) in enumerate(zip(sets, head))]
    nameless = docs.withColumn("doc_id", F.lit(None).cast("long"))
    assert near_duplicates.near_duplicates(nameless).where("kept").count() == len(texts)
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0
