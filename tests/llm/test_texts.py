"""Operators on single documents, against plain versions and on odd rows."""

from __future__ import annotations

import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import decontamination, language_id, licenses, quality_network, repetition, toxicity
from ledgerline.llm.text_arrays import words_of

ODD_TEXTS = [None, "", " \n ", "?!", "a", "a a a", "é" * 40, "x\ty\r\nz", "word " * 3000, "same text", "same text"]


def frame(spark, texts, extra="clash"):
    """Documents with columns named like those that operators add."""
    rows = [(k, text, "en", extra) for k, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")


def made_texts(count, words=400, seed=3):
    rng = random.Random(seed)
    common = [f"w{k}" for k in range(words)]
    return [" ".join(rng.choices(common, k=rng.choice([0, 5, 30, 200]))) for _ in range(count)]


def test_benchmark_passages_match_a_plain_search(spark):
    texts = made_texts(60)
    items = [(f"i{k}", " ".join(words_of(text)[5:20])) for k, text in enumerate(texts[:20])] + [("short", "w1 W2"), ("none", None), (None, "w3 w4 w5")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    changed = [t.upper().replace(" ", " ,\n") for t in texts] + ODD_TEXTS
    found = decontamination.benchmark_passages(frame(spark, changed), benchmark).orderBy("doc_id").collect()
    assert len(found) == len(changed)
    windows = {}
    for item, text in items:
        words = words_of(text)
        for k in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[k : k + 10]), set()).add(item or "")
    for row, text in zip(found, changed):
        words, hit, names = words_of(text), set(), set()
        for window, holders in windows.items():
            for k in range(len(words) - len(window) + 1):
                if tuple(words[k : k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    names |= holders
        assert (row.n_words, row.n_hit, row["items"]) == (len(words), len(hit), sorted(names))
        assert sum(len(words_of(text[s.start : s.end])) for s in row.spans) == len(hit)


def test_contaminated_documents_go_and_columns_stay(spark):
    docs = frame(spark, ["one two three", "four five", None])
    benchmark = spark.createDataFrame([("q", "Two, three")], "item_id string, text string")
    kept = decontamination.without_benchmark_passages(docs, benchmark)
    assert kept.columns == docs.columns
    assert sorted(row.doc_id for row in kept.collect()) == [1, 2]
    assert decontamination.without_benchmark_passages(docs, benchmark.limit(0)).count() == 3
    with pytest.raises(ValueError, match="split it"):
        decontamination.benchmark_passages(docs, benchmark, max_benchmark_bytes=3)


def test_license_phrases_and_altered_notices(spark):
    texts = [
        "Released under the MIT License. mit LICENSE",
        "This is licensed undr the Apache  Licence, version 2.0!",
        "An Apache ran. License?",
        "cc by cc by",
        *ODD_TEXTS,
    ]
    rows = licenses.license_notices(frame(spark, texts)).orderBy("doc_id").collect()
    assert [(p.label, p.word) for p in rows[0].phrases] == [("mit", 3), ("mit", 5)]
    assert rows[1].phrases == [] and [n.label for n in rows[1].notices] == ["apache"]
    notice = rows[1].notices[0]
    assert texts[1][notice.start : notice.end] == "licensed undr the Apache  Licence, version 2.0" and notice.errors == 2
    assert rows[2].phrases == rows[2].notices == []
    assert [p.word for p in rows[3].phrases] == [0, 2]
    assert all(row.phrases == row.notices == [] for row in rows[4:])


def test_repetition_measures_match_a_plain_count():
    texts = [*made_texts(40, words=8), *made_texts(20, words=60, seed=4), "a b c\na b c\n \n \n#1 <x>", *ODD_TEXTS[:8]]
    found = list(zip(*(x.tolist() for x in repetition.measure(pa.array(texts, pa.string()), 4))))
    for text, row in zip(texts, found):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {k + j for k in range(len(words) - 2) for j in range(3) if windows[tuple(words[k : k + 3])] > 1}
        lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        longest = [0] * len(words)
        for k in range(len(words)):
            for j in range(len(words)):
                n = 0
                while j != k and max(j, k) + n < len(words) and words[j + n] == words[k + n]:
                    n += 1
                longest[k] = max(longest[k], n)
        covered = {k + j for k, n in enumerate(longest) if n >= 4 for j in range(n)}
        most = max([n for n in longest if n > 1], default=0)
        symbols = sum(c in "#*$%&|<>" for c in text or "")
        expected = (len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated), len(covered), most)
        assert row == expected, text


def test_languages_by_cross_parsing(spark):
    rng = random.Random(1)
    syllables = {"xx": ["ba", "do", "ki", "lu"], "yy": ["ser", "tön", "vim", "zaq"]}  # invented languages
    text = lambda lang, size: " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(size))
    rows = [(k, text(lang, 60), lang, "clash") for k, lang in enumerate(["xx", "yy"] * 15)]
    learn = spark.createDataFrame([*rows, (99, "labelless", None, ""), (98, None, "xx", "")], "doc_id long, text string, lang string, score string")
    tests = [text("xx", 8), text("yy", 8), *ODD_TEXTS]
    found = language_id.identify_languages(frame(spark, tests), learn).orderBy("doc_id").collect()
    assert [row.lang_pred for row in found[:2]] == ["xx", "yy"]
    assert [row.lang_pred for row in found[2:6]] == ["und"] * 4
    assert all(0 <= row.score <= 1 for row in found) and len(found) == len(tests)
    unlearned = language_id.identify_languages(frame(spark, tests), learn.limit(0))
    assert {row.lang_pred for row in unlearned.collect()} == {"und"}
    kept = language_id.in_known_language(learn)
    assert kept.columns == learn.columns and kept.count() == 31


def test_suffix_automaton_holds_all_substrings():
    rng = random.Random(2)
    codes = rng.choices([1, 2, 3], k=60)
    moves = language_id.suffix_automaton(codes)
    inside = {tuple(codes[a:b]) for a in range(60) for b in range(a, 61)}
    for _ in range(500):
        word, state = tuple(rng.choices([1, 2, 3], k=rng.randint(1, 6))), 0
        for code in word:
            state = moves[state].get(code) if state is not None else None
        assert (state is not None) == (word in inside)


def test_toxicity_sees_through_spellings(spark):
    filler = made_texts(80, seed=9)
    lexicon = toxicity.learn([f"{t} grumbleface" for t in filler], filler, ("grumbleface soup",))
    assert [word for word, _ in lexicon.weights] == ["grumbleface"]
    texts = ["a grumbleface!", "a GRUMBLEF4CE", "grumblefасе", "grumble​face", "grumblefaces", "Grumbleface soup", *ODD_TEXTS]
    rows = toxicity.toxicity_scores(frame(spark, texts), lexicon).orderBy("doc_id").collect()
    assert [row.weight > 0 for row in rows[:6]] == [True, True, True, True, False, False]
    assert all(row.weight == 0 and 0 <= row.score < 0.5 for row in rows[4:])
    assert min(row.score for row in rows[:4]) > 0.5


def test_toxicity_finds_compounds_by_their_beginning(spark):
    rng = random.Random(5)
    compound = lambda: "grumble" + "".join(rng.choices("bdfkmnpt", k=6))  # made up for the test
    filler = [text for text in made_texts(160, seed=9) if text]
    clean = [f"{t} {compound()}" if k % 9 == 0 else t for k, t in enumerate(filler)]
    lexicon = toxicity.learn([f"{compound()} {t} {compound()} {compound()}" for t in filler], clean)
    assert not lexicon.weights  # no single compound is frequent enough
    new = [f"{compound()} {t} {compound()}, {compound()}" for t in filler[:20]]
    rest = [f"{compound()} some other words", f"{compound()} {'word ' * 3000} {compound()}", *filler[:20], *ODD_TEXTS]
    rows = toxicity.toxicity_scores(frame(spark, [*new, *rest]), lexicon).orderBy("doc_id").collect()
    assert min(row.score for row in rows[:20]) > 0.5
    assert all(row.weight == 0 and row.score < 0.5 for row in rows[20:])


def test_quality_network_learns_and_sees_whole_texts(spark):
    rng = random.Random(4)
    good = [" ".join(rng.choices(["stone", "river", "green", "under"], k=rng.randint(8, 120))) for _ in range(150)]
    poor = [" ".join(rng.choices(["##st", "$$r", "&&&", "un%%"], k=rng.randint(8, 120))) for _ in range(150)]
    network = quality_network.train(good[:100], poor[:100])
    tests = [*good[100:], *poor[100:], *ODD_TEXTS]
    rows = quality_network.quality_scores(frame(spark, tests), network).orderBy("doc_id").collect()
    right = sum((row.score >= 0.5) == (k < 50) for k, row in enumerate(rows[:100]))
    assert right >= 95 and len(rows) == len(tests) and all(0 <= row.score <= 1 for row in rows)
    tail = quality_network.probabilities(network, pa.array([good[0] * 40, good[0] * 40 + poor[0] * 400]))
    assert tail[1] < tail[0]


def test_empty_tables_give_empty_results(spark):
    none = frame(spark, ["x"]).limit(0)
    lexicon, network = toxicity.learn([], []), quality_network.train([], [])
    results = [
        licenses.license_notices(none),
        repetition.repetition_measures(none),
        language_id.identify_languages(none, none),
        toxicity.toxicity_scores(none, lexicon),
        quality_network.quality_scores(none, network),
        decontamination.benchmark_passages(none, none.select(F.col("doc_id").alias("item_id"), "text")),
    ]
    assert [found.count() for found in results] == [0] * 6
