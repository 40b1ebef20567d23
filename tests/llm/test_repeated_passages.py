"""Removal of repeated passages against a count of every window in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from txwait.llm.repeated_passages import documents_without_repeats, remove_repeated_passages


def brute_force(rows, window):
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for _, t in rows]
    seen = Counter(tuple(w[i:i + window]) for w in words for i in range(len(w) - window + 1))
    out = []
    for (doc_id, _), w in zip(rows, words, strict=True):
        gone = {j for i in range(len(w) - window + 1) if seen[tuple(w[i:i + window])] > 1 for j in range(i, i + window)}
        out.append((doc_id, len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone)))
    return sorted(out, key=str)


def invented_rows():
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdé") for _ in range(rng.randint(1, 3)))
    passage = " ".join(word() for _ in range(50))
    rows = [(i, " ".join(word() for _ in range(rng.randint(0, 120)))) for i in range(40)]
    rows += [(100 + i, f"{word()} {word()}\n{passage}\t {word()}") for i in range(12)]
    rows += [(200, passage), (200, passage), (201, "same " * 90), (202, None), (203, ""), (204, " \n "),
             (None, "x " + passage), (205, "one"), (206, " ".join(word() for _ in range(3000)) + " " + passage)]
    return rows


@pytest.mark.parametrize(("window", "max_bucket"), [(7, 200_000), (35, 200_000), (35, 3), (7, 1)])
def test_removes_what_a_full_count_removes(spark, window, max_bucket):
    rows = invented_rows()
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, minimiser string")
    got = remove_repeated_passages(docs, window, max_bucket=max_bucket).collect()
    assert sorted((tuple(r) for r in got), key=str) == brute_force(rows, window)


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_whole_table(spark, small_dir):
    got = documents_without_repeats(spark, small_dir)
    assert got.count() == spark.read.parquet(f"{small_dir}/documents.parquet").count()
    assert got.filter("n_removed > 0").count() > 0
