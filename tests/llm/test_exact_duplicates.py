"""Exact duplicates against a dictionary of the lower-cased texts."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from txwait.llm.exact_duplicates import document_copies, exact_duplicates

LOWER = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})


def brute_force(rows):
    groups = defaultdict(list)
    for i, text in rows:
        groups[(text or "").translate(LOWER)].append(i)
    out = []
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        out += [(i, keep, len(ids), i == keep, hashlib.sha256(text.encode()).hexdigest()) for i in ids]
    return sorted(out, key=str)


ROWS = [(1, "Same text"), (2, "sAME TEXT"), (3, "same text "), (4, None), (5, ""), (6, "É"), (7, "é"), (8, "abcd"), (9, "abcdabcd"),
        (10, "ABCDabcd"), (11, "abcdabcdabcd"), (12, "abcdabcdabc"), (13, "efgh" * 50), (14, "efgh" * 50), (15, "efgh" * 49 + "efgi"),
        (16, "\U0001f600" * 9), (17, "\U0001f600" * 9), (None, "abcd"), (None, "null only"), (18, "twice twice"), (18, "twice twice"),
        (19, "abcdefgh"), (20, "efghabcd")]


@pytest.mark.parametrize("fingerprint", [F.xxhash64, lambda block: F.length(block).cast("long")], ids=["hash", "clashing"])
@pytest.mark.parametrize("block_chars", [4, 8192])
def test_groups_equal_texts(spark, block_chars, fingerprint):
    docs = spark.createDataFrame([(*r, "x") for r in ROWS], "doc_id long, text string, name string")
    got = exact_duplicates(docs, block_chars=block_chars, fingerprint=fingerprint).collect()
    assert sorted((tuple(r) for r in got), key=str) == brute_force(ROWS)


def test_empty_table(spark):
    assert exact_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_whole_table(spark, small_dir):
    rows = [tuple(r) for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()]
    assert sorted((tuple(r) for r in document_copies(spark, small_dir).collect()), key=str) == brute_force(rows)
