"""Phrase mining against a brute-force count."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from filingflow.llm import phrases


def by_hand(rows, least, top, longest=3, covered=50):
    """The ranked phrases of (lang, text) rows, counted one by one."""
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\n-\r]", (text or "").encode().lower().decode()):
            words = re.findall(r"[^ \t]+", piece)
            total[lang] += len(words)
            for k in range(1, longest + 1):
                counts[lang].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    found = []
    for lang, own in counts.items():
        often = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        inside = lambda p, q: len(p) < len(q) and any(q[i : i + len(p)] == p for i in range(len(q)))
        ranked = []
        for p, a in often.items():
            if not any(inside(p, q) and 100 * b >= covered * a for q, b in often.items()):
                score, k = min((10**6 * a * a // (own[p[:k]] * own[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), own[p[:k]], own[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return Counter(found)


@pytest.mark.parametrize("budget", [1 << 19, 40])
def test_phrases_equal_a_plain_count(spark, monkeypatch, budget):
    monkeypatch.setattr(phrases, "BUDGET", budget)
    draw = random.Random(5)
    words = ["The", "the", "é", "É", "of", "new", "York", "a b", "x\0y", "ß", "cat", "dog", "-", "fin"]
    breaks = [" "] * 12 + ["  ", "\t", ". ", ",", "\n", "\r\n", "!? ", " ; "]
    text = lambda n: "".join(draw.choice(words[: draw.randint(2, len(words))]) + draw.choice(breaks) for _ in range(n))
    rows = [(draw.choice(["en", "de", None, "und", ""]), text(draw.randint(1, 60))) for _ in range(120)]
    rows += [("en", "hot hot passage here " * 400), ("en", None), (None, ""), ("de", " \t\n"), ("fr", "once")] + [("en", "new York cat")] * 30
    table = spark.createDataFrame([(*r, 0, "x") for r in rows], "lang string, text string, n int, phrase string").repartition(4)
    found = phrases.collocations(table, least=3, top=40)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert Counter(map(tuple, found.collect())) == by_hand(rows, least=3, top=40)
    assert phrases.collocations(table.limit(0)).count() == 0


def test_scores_are_exact_beyond_64_bits(spark):
    rows = [(10**13 - 1, 10**13, 10**13 + 7), (10**12, 10**12, 10**12), (3, 10**14, 3), (999_999_999_999, 10**12, 999_999_999_999)]
    found = spark.createDataFrame(rows, "a long, l long, r long").select("a", "l", "r", phrases.score("a", "l", "r").alias("s")).collect()
    assert all(r["s"] == 10**6 * r["a"] ** 2 // (r["l"] * r["r"]) for r in found)
