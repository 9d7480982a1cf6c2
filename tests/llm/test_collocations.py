"""Phrase collocations against plain counts of all runs of words."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from airlake.llm import collocations as module
from airlake.llm.collocations import collocations

SCHEMA = "doc_id long, text string, lang string, phrase string, n string"


def expected(rows: list[tuple], least: int, top: int) -> list[tuple]:
    counts, sizes, out = defaultdict(Counter), Counter(), []
    for _, text, lang in rows:
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            sizes[lang or "und"] += len(words)
            for n in range(1, 5):
                counts[lang or "und"].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    for lang, found in counts.items():
        frequent = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        inside = {q[i : i + n] for q, b in frequent.items() for n in range(2, len(q)) for i in range(len(q) - n + 1) if 100 * b >= 80 * found[q[i : i + n]]}
        scored = []
        for p in frequent.keys() - inside:
            score, k = min((2_000_000 * found[p] // (found[p[:k]] + found[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -found[p], " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        out += [(lang, i, p.decode(), -a, x, y, sizes[lang], -s) for i, (s, a, p, x, y) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    draw = random.Random(7)
    words = ["New", "york", "city", "hall", "Ärger", "ß", "of", "the", "\x01x", "naïve", "a'b"]
    texts = ["".join(draw.choice(words) + draw.choice(" \t ,.\n  ") for _ in range(draw.randrange(60))) for _ in range(300)]
    texts += ["the new york city hall"] * 40 + ["", None, " . ", "ha ha ha ha ha ha " * 5_000]
    return [(i, t, draw.choice(["en", "de", None])) for i, t in enumerate(texts)]


def test_phrases_equal_plain_counts(spark, rows, monkeypatch):
    docs = spark.createDataFrame([(*r, "other", "other") for r in [*rows, rows[0]]], SCHEMA).repartition(4)
    for least, top in ((5, 2000), (3, 7)):
        got = sorted(tuple(r) for r in collocations(docs, least, top=top).collect())
        assert got == expected([*rows, rows[0]], least, top) and got


def test_shared_checksums_change_nothing(spark, rows, monkeypatch):
    docs = spark.createDataFrame([(*r, "other", "other") for r in rows], SCHEMA)
    monkeypatch.setattr(module, "PAIR_BITS", 32)
    assert sorted(tuple(r) for r in collocations(docs, 5).collect()) == expected(rows, 5, 2000)


def test_no_documents_give_no_phrases(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).count() == 0
