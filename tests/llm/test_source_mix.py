"""Mixing of sources: targets against step-by-step sharing, rates against their optimality conditions, whole mixes."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from txwait.llm.source_mix import mix_documents, mixed_sources, plan_copies, source_targets, tilt_rates, with_sizes


def shared_out(sizes, weights=(1, 2, 3), most=3):
    """Targets by sharing the excess again and again."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, left, free = dict.fromkeys(names, 0.0), float(sum(sizes.values())), set(names)
    while left > 1e-9 and free:
        total = sum(weight[s] for s in free)
        for s in free:
            target[s] += left * weight[s] / total
        left = sum(max(0.0, target[s] - most * sizes[s]) for s in free)
        full = {s for s in free if target[s] >= most * sizes[s]}
        target.update({s: most * sizes[s] for s in full})
        free -= full
    return target


@pytest.mark.parametrize("sizes", [
    {"a": 10, "b": 2000, "c": 1, "Z": 50, "é": 400, None: 30}, {"a": 5}, {"a": 0, "b": 0}, {"a": 0, "b": 9}, {"a": 1, "b": 1, "c": 1, "d": 100}])
def test_targets(spark, sizes):
    got = source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()
    assert {r.source: r.target for r in got} == pytest.approx(shared_out(sizes))


@pytest.mark.parametrize("share", [0.001, 0.3, 1.0, 1.7, 2.99])
def test_rates_meet_the_target_and_are_one_tilt(share):
    words, tilts = np.random.default_rng(4).integers(1, 10_000, (2, 60)).astype(float)
    rates = tilt_rates(words, tilts, share * words.sum(), 3)
    assert (words * rates).sum() == pytest.approx(share * words.sum(), rel=1e-6)
    free = rates < 3
    multipliers = np.log(rates[free]) / tilts[free]
    assert np.allclose(multipliers, multipliers[0], rtol=1e-5, atol=1e-12)
    assert not free.all() or share < 3
    assert (multipliers[0] * tilts[~free] >= np.log(3) - 1e-9).all()


def invented_documents():
    rng = random.Random(6)
    rows = [(i, rng.choice(["a", "a", "a", "b", "c", None]), " ".join(["w"] * int(rng.paretovariate(0.8) * 5) )[:40_000]) for i in range(3000)]
    return rows + [(1, "a", "x y z")] * 5 + [(None, "b", "one two"), (7, "d", None), (8, "e", ""), (9, "f", " \n"), (10, "g", "only")]


def test_words_taken_meet_the_targets(spark):
    rows = invented_documents()
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, source string, text string, copies int")
    plan = plan_copies(with_sizes(docs)).collect()
    assert Counter((r.doc_id, r.source, r.size) for r in plan) == Counter((i, s, len((t or "").split())) for i, s, t in rows)
    taken, target, size = Counter(), {}, Counter()
    for r in plan:
        assert 0 <= r.copies <= 3
        taken[r.source] += r.copies * r.size
        size[r.source] += r.size
        target[r.source] = r.target
    assert target == pytest.approx(shared_out(size))
    assert all(abs(taken[s] - target[s]) <= 3 for s in "abc") and abs(taken[None] - target[None]) <= 3
    again = plan_copies(with_sizes(docs.repartition(7))).collect()
    assert sorted(map(str, again)) == sorted(map(str, plan))
    copies = defaultdict(int)
    for r in plan:
        copies[r.doc_id, r.source, r.size] += r.copies
    mixed = Counter((r.doc_id, r.source, len((r.text or "").split())) for r in mix_documents(docs).collect())
    assert mixed == Counter({k: n for k, n in copies.items() if n})


def test_empty_table(spark):
    assert plan_copies(with_sizes(spark.createDataFrame([], "doc_id long, source string, text string"))).count() == 0


def test_whole_table(spark, small_dir):
    rows = mixed_sources(spark, small_dir).collect()
    assert len(rows) == spark.read.parquet(f"{small_dir}/documents.parquet").count()
    total = sum(r.size for r in rows)
    assert abs(sum(r.taken for r in rows) - total) <= 0.02 * total
