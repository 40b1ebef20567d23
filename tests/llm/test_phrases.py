"""Phrase mining against a count of every phrase in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from txwait.llm import phrases
from txwait.llm.phrases import document_phrases, mine_phrases


def brute_force(rows, least, longest, percent, top):
    counts, sizes = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = tuple(re.findall(r"[^\x20\x09]+", piece))
            sizes[lang] += len(words)
            for size in range(1, longest + 1):
                counts[lang].update(words[i:i + size] for i in range(len(words) - size + 1))
    out = []
    for lang, seen in counts.items():
        candidates = {p: a for p, a in seen.items() if len(p) > 1 and a >= least}
        scored = []
        for phrase, a in candidates.items():
            inside = any(len(p) > len(phrase) and 100 * n >= percent * a and any(p[i:i + len(phrase)] == phrase for i in range(len(p)))
                         for p, n in candidates.items())
            if not inside:
                cuts = [(2_000_000 * a // (seen[phrase[:k]] + seen[phrase[k:]]), k) for k in range(1, len(phrase))]
                score, k = min(cuts)
                scored.append((-score, -a, " ".join(phrase).encode(), seen[phrase[:k]], seen[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, sizes[lang], -score))
    return sorted(out)


def invented_rows():
    rng = random.Random(8)
    rows = [(None, "en"), ("", None), (" .\n", "en"), ("one", "fr"), ("New York is big", None)]
    for i in range(300):
        words = [rng.choice("abcdefgéh")[0] * rng.choice([1, 1, 2]) for _ in range(rng.randint(0, 60))]
        for _ in range(rng.randint(0, 4)):
            words[len(words) // 2:len(words) // 2] = rng.choice(["New York City", "as well as the", "zum Beispiel"]).split()
        text = "".join(w + rng.choice([" "] * 12 + [", ", ".\n", "\t", " ! "]) for w in words)
        rows.append((text, rng.choice(["en", "en", "de", None])))
    return rows + rows[10:60]


@pytest.mark.parametrize(("ranks", "least", "top"), [(1 << 18, 30, 2000), (8, 5, 40), (0, 3, 2000)])
def test_finds_what_a_full_count_finds(spark, monkeypatch, ranks, least, top):
    monkeypatch.setattr(phrases, "RANKS", ranks)  # items beyond the ranks are numbered by their hash
    rows = invented_rows()
    docs = spark.createDataFrame([(t, lang, 0) for t, lang in rows], "text string, lang string, n int")
    got = sorted(tuple(r) for r in mine_phrases(docs, least, top=top).collect())
    assert got == brute_force(rows, least, 4, 80, top)


def test_pairs_are_counted_alike_in_dense_and_sorted_tiles(monkeypatch):
    monkeypatch.setattr(phrases, "RANKS", 64)
    monkeypatch.setattr(phrases, "_TILE", 4)
    rng = np.random.default_rng(2)
    left, right = np.minimum(rng.geometric(0.2, (2, 5000)) - 1, 63)
    left[rng.random(5000) < 0.1] -= 100
    got = Counter()
    for batch in phrases._tile_counts(left, right):
        for row in batch.to_pylist():
            assert (row["left"], row["right"]) not in got
            got[row["left"], row["right"]] = row["n"]
    assert got == Counter(zip(left.tolist(), right.tolist(), strict=True))


def test_empty_table_and_no_frequent_phrase(spark):
    assert mine_phrases(spark.createDataFrame([], "text string, lang string")).count() == 0
    assert mine_phrases(spark.createDataFrame([("a b c", "en")], "text string, lang string")).count() == 0


def test_whole_table(spark, small_dir):
    found = document_phrases(spark, small_dir)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert found.filter("a < 30 or rank > 2000 or score > 1000000").count() == 0
