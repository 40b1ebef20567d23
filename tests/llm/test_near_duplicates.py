"""Near-duplicate components against a comparison of all pairs in plain Python."""

from __future__ import annotations

import random
import re

import pytest

from txwait.llm.components import connected_components
from txwait.llm.near_duplicates import document_components, near_duplicate_components

LOWER = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})


def shingles(text, n=4):
    w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    return {tuple(w[i:i + n]) for i in range(max(1, len(w) - n + 1))} if w else set()


def brute_force(rows, percent=85):
    sets = {i: shingles(t) for i, t in rows}
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    ids = sorted(sets)
    for a in ids:
        for b in ids:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                parent[max(root(a), root(b))] = min(root(a), root(b))
    return sorted((i, len(sets[i]), root(i)) for i in ids)


def invented_rows():
    rng = random.Random(11)
    vocabulary = ["".join(rng.choice("abcdeé") for _ in range(4)) for _ in range(3000)]
    passage = rng.choices(vocabulary, k=60)
    rows = []
    for _ in range(12):  # families with edits around the threshold
        base = rng.choices(vocabulary, k=rng.choice([9, 60, 200]))
        for _ in range(rng.randint(1, 14)):
            copy = list(base)
            for _ in range(rng.randint(0, len(base) // 25 + 1)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            rows.append(" ".join(copy))
    rows += [" ".join(rng.choices(vocabulary, k=10) + passage) for _ in range(20)]  # a passage that many quote
    rows += [rows[0].upper(), rows[0], "two words", "Two  words\n", "two", None, "", " \t", "four words in all", "é"]
    return [(i * 3 + 1, t) for i, t in enumerate(rows)]


@pytest.mark.parametrize(("block_shingles", "common_rows"), [(2_000_000, 1000), (2_000_000, 0), (700, 0)])
def test_finds_the_components_of_all_pairs(spark, block_shingles, common_rows):
    rows = invented_rows()
    docs = spark.createDataFrame([(*r, 7) for r in rows], "doc_id long, text string, token int")
    got = near_duplicate_components(docs, block_shingles=block_shingles, common_rows=common_rows).collect()
    assert sorted(tuple(r) for r in got) == brute_force(rows)


def test_null_and_repeated_ids(spark):
    rows = [(None, "a b c d e f"), (4, "a b c d e f"), (4, "a b c d e f"), (9, "A b c d e f"), (None, None)]
    got = near_duplicate_components(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((tuple(r) for r in got), key=str) == sorted([(4, 3, 4), (4, 3, 4), (9, 3, 4), (None, 3, None), (None, 0, None)], key=str)


def test_empty_table(spark):
    assert near_duplicate_components(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_long_chains(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, 103), (103, 101), (200, 200)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(61)}, 100: 100, 101: 100, 103: 100}


def test_whole_table(spark, small_dir):
    rows = [tuple(r) for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()]
    assert sorted(tuple(r) for r in document_components(spark, small_dir).collect()) == brute_force(rows)
