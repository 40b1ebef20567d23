"""Periodic runs against a search of every period in plain Python."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from txwait.llm.periodic_runs import PRIME, collapse_runs, inverse_transform, run_report, transform


def brute_force(words, least_length=6):
    found = set()
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            run = words[start:end + period]
            shorter = any(run[p:] == run[:-p] for p in range(1, period))
            if len(run) >= max(least_length, 4 * period) and not shorter:
                found.add((start, len(run), period))
            start = max(end, start + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def invented_texts():
    rng = random.Random(3)
    texts = [None, "", " \n\t ", "one", "a a a a a", "a a a a a a", "ab ab\tab\nab ab ab ab", "x y " * 300, "é " * 40 + "ü"]
    for _ in range(150):
        kinds = rng.choice([1, 2, 3, 40])
        words = [f"w{rng.randint(1, kinds)}" for _ in range(rng.choice([5, 30, 200]))]
        if rng.random() < 0.7:
            at = rng.randrange(len(words))
            period = rng.randint(1, max(1, (len(words) - at) // 3))
            words = words[:at] + [words[at + i % period] for i in range(len(words) - at)]
        texts.append(" ".join(words))
    return texts


def test_finds_what_a_search_of_all_periods_finds(spark):
    texts = invented_texts()
    docs = spark.createDataFrame([(i if i else None, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, runs int").coalesce(2)
    rows = collapse_runs(docs).collect()
    assert len(rows) == len(texts)
    for row in rows:
        words = (texts[row.doc_id or 0] or "").split()
        expected = brute_force(words)
        assert [tuple(r) for r in row.runs] == expected
        gone = {i for start, length, period in expected for i in range(start + period, start + length)}
        assert row.collapsed_text == " ".join(w for i, w in enumerate(words) if i not in gone)
        assert row.n_words == len(words)


def test_report_names_the_run_with_most_periods(spark):
    text = "a b a b a b a b c d d d d d d d e f e f e f e f"  # 4 periods of 2 words, 7 of one, 4 of two
    docs = spark.createDataFrame([(1, text), (2, "a b c"), (3, "a b a b a b a b - e f e f e f e f")], "doc_id long, text string")
    one, two, three = run_report(docs).orderBy("doc_id").collect()
    assert (one.n_runs, one.start, one.length, one.period, one.exponent_milli) == (3, 9, 7, 1, 7000)
    assert one.runs_sha256 == hashlib.sha256(b"0,8,2\n9,7,1\n16,8,2\n").hexdigest()
    assert one.collapsed_sha256 == hashlib.sha256(b"a b c d e f").hexdigest()
    assert tuple(two)[1:6] == (0, None, None, None, None) and two.runs_sha256 == hashlib.sha256(b"").hexdigest()
    assert (three.start, three.period) == (0, 2)


def test_a_very_long_text_takes_little_time(spark):
    docs = spark.createDataFrame([(1, "same " * 200_000), (2, "same other " * 100_000)], "doc_id long, text string")
    assert [(r.runs[0].length, r.runs[0].period, len(r.runs)) for r in collapse_runs(docs).orderBy("doc_id").collect()] == [
        (200_000, 1, 1), (200_000, 2, 1)]


def test_empty_table(spark):
    assert run_report(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_transform_has_the_circular_convolution():
    rng = np.random.default_rng(1)
    a, b = rng.integers(0, PRIME, (2, 16, 1)).astype(np.uint64)
    product = inverse_transform(transform(a) * transform(b) % np.uint64(PRIME)).ravel()
    expected = [sum(int(a[i, 0]) * int(b[(k - i) % 16, 0]) for i in range(16)) * 16 % PRIME for k in range(16)]
    assert product.tolist() == expected
