"""Near-duplicate documents by the Jaccard similarity of their word shingles, found exactly.

Two documents are linked when their sets of ``shingle``-word runs (A-Z lower
case) have a Jaccard similarity of at least ``percent`` / 100. The join goes
through groups of similar documents:

1. *Frequency sketch.* A table of fixed size counts shingles by hash over the
   whole corpus, so shingles can be ordered from roughly rare to common.
2. *Buckets.* Similar sets share one of their first few shingles in that order,
   whichever order it is. Documents of like size that share such a shingle meet
   in the bucket of one of them. Passages that many documents quote come
   last in the order, so they rarely bring unrelated documents together. One
   shuffle finds who shares a shingle; only the common ones, by the sketch, are
   aggregated first and joined, so that none gathers its documents in one task.
   In a large corpus unrelated documents share shingles too. So the members of a
   bucket first compare the parity of their shingles in a row of bits, about one
   for each. Shared shingles cancel out, so the bits that differ are at most the
   shingles that do, and only texts that may be linked travel to the bucket.
3. *Token-group matrix.* A bucket is cut into small groups of like size, each
   with the union of its members' shingles. What a query document shares with
   the union bounds what it shares with any member, so only groups that reach
   the threshold are opened. Groups wholly in the query's own class are passed.
4. Buckets beyond ``block_shingles`` are split into blocks. Documents that the
   bucket's central document doesn't already hold together are then compared with
   the other blocks, two blocks at a time, so no link between blocks is missed
   and no task holds more than two.

Links form a spanning forest of each bucket, never all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txwait.llm.components import connected_components
from txwait.llm.tables import written
from txwait.llm.wordarrays import WordArrays, mix, text_parts
from txwait.sources.tables import read_table

SKETCH_BITS = 20
_SLICE = 1024
_GROUP = 32
_U = np.uint64


def near_duplicate_components(docs: DataFrame, shingle: int = 4, percent: int = 85, id_col: str = "doc_id",
                              text_col: str = "text", block_shingles: int = 1_000_000, common_rows: int = 1000) -> DataFrame:
    """One row per input row: doc_id, n_shingles and component_id, the least doc_id reachable over links.

    A text with fewer words than a shingle is one shingle as a whole. A null
    text, or one without words, has no shingles and links with nothing. Rows
    with one id are one document, linked by what any of them links with. A row
    without an id keeps its number of shingles and has no component. Other
    columns are ignored. A shingle counts as common from ``common_rows``
    occurrences on; this changes the way to the links, not the links.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"),
                        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    def signed(sketch: np.ndarray | None) -> DataFrame:
        return texts.mapInArrow(lambda batches: _signatures(batches, shingle, percent, sketch, common_rows),
                                "doc_id long, n_shingles long, digest1 long, digest2 long, prefix array<long>, n_rare int, parity binary")

    signatures = written(signed(None).drop("prefix", "n_rare"), "signatures")
    same_set = ["digest1", "digest2", "n_shingles"]
    sets = signed(_frequencies(texts, shingle)).filter("n_shingles > 0 and doc_id is not null").groupBy(*same_set).agg(
        F.min("doc_id").alias("node"), F.first("prefix").alias("prefix"), F.first("n_rare").alias("n_rare"))
    # of two linked sets, the smaller one has a common shingle among its very first
    first_ones = F.col("n_shingles") - F.ceil(F.lit(2 * percent) * F.col("n_shingles") / (100 + percent)) + 1
    postings = sets.select("node", "n_shingles", "n_rare", F.posexplode("prefix").alias("place", "token")).select(
        "node", "n_shingles", "token", (F.col("place") < first_ones).alias("early"), (F.col("place") < F.col("n_rare")).alias("rare"))
    # a bucket is named for the least document that has its shingle among the very first
    holders = Window.partitionBy("token").orderBy(F.col("early").desc(), "node")
    rare = postings.filter("rare").select(
        "node", "n_shingles", F.first(F.when(F.col("early"), F.col("node"))).over(holders).alias("hub"),
        (F.lag("node").over(holders).isNotNull() | F.lead("node").over(holders).isNotNull()).alias("shared")).filter(
        "shared and hub is not null").select("hub", "node", "n_shingles")
    common = postings.filter("not rare")
    hubs = common.groupBy("token").agg(F.min(F.when(F.col("early"), F.col("node"))).alias("hub"), F.count("*").alias("n")).filter(
        "n > 1 and hub is not null").select("token", "hub")
    met = rare.unionByName(common.join(hubs, "token").select("hub", "node", "n_shingles"))
    # linked sets differ in size by less than one class, so they share one of their two classes
    size_class = F.floor(F.log("n_shingles") / (np.log(100 / percent) * (1 + 1e-9))).cast("int") if percent < 100 else F.col("n_shingles").cast("int")
    members = written(met.groupBy("hub", "node").agg(F.max("n_shingles").alias("n_shingles")).withColumn(
        "size_class", F.explode(F.array(size_class, size_class + 1))), "members")
    # without a set of the class itself, a bucket's pairs have all met in the class below
    centres = members.groupBy("hub", "size_class").agg(
        F.min("node").alias("centre"), F.count("*").alias("n"), F.max(F.col("size_class") == size_class).alias("own")).filter(
        "n > 1 and own").drop("n", "own")
    members = members.join(centres, ["hub", "size_class"]).select(F.col("centre").alias("hub"), "size_class", "node", "n_shingles").distinct()
    blocks = members.groupBy("hub", "size_class").agg(F.ceil(F.sum("n_shingles") / block_shingles).cast("int").alias("blocks"))
    members = written(members.join(blocks, ["hub", "size_class"]).select(
        "hub", "size_class", "node", "blocks", F.pmod(F.xxhash64("node"), "blocks").cast("int").alias("block")), "buckets")

    split = members.filter("blocks > 1")
    centres = split.filter("hub = node").select("hub", "size_class", "node", "blocks", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    single = written(_with_partners(members.filter("blocks = 1"), signatures, percent), "candidates")
    first = single.unionByName(members.filter("blocks > 1 and hub <> node")).unionByName(centres).withColumns({"role": F.lit("both"), "side": F.lit(0)})
    found = written(_compare(texts, first, shingle, percent), "near-links")
    links = found.filter("b is not null").select("a", "b")
    if split.limit(1).count():
        loose = found.filter("b is null").select("hub", "size_class", F.col("a").alias("node"), F.lit("both").alias("role")).distinct()
        sides = written(split.join(loose, ["hub", "size_class", "node"], "left").withColumn("role", F.coalesce("role", F.lit("member"))), "sides")
        asking = sides.filter("role = 'both'").groupBy("hub", "size_class").agg(F.collect_set("block").alias("asking"))
        # a document that only answers is needed where another block asks
        others = F.when(F.col("role") == "both", F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.col("asking"))
        pairs = sides.join(asking, ["hub", "size_class"]).select(
            "hub", "size_class", "node", "blocks", "role", F.col("block").alias("side"), F.explode(others).alias("other")).filter("other <> side").withColumn(
            "block", F.least("side", "other") * F.col("blocks") + F.greatest("side", "other")).drop("other")
        links = links.unionAll(_compare(texts, pairs, shingle, percent).filter("b is not null").select("a", "b"))
    # texts under one id form one document
    # written first, so that Spark can split the join where very many documents have one set
    nodes = written(signatures.filter("n_shingles > 0 and doc_id is not null").groupBy(*same_set).agg(F.min("doc_id").alias("node")), "sets")
    links = links.unionAll(signatures.join(nodes, same_set).filter("doc_id <> node").select("doc_id", "node"))
    components = connected_components(links)
    return signatures.select("doc_id", "n_shingles").join(
        components, F.col("doc_id") == F.col("node"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def _shingle_sets(data: np.ndarray, offsets: np.ndarray, shingle: int) -> Iterator[np.ndarray]:
    """The distinct shingle hashes of each text, ascending."""
    words = WordArrays(data, offsets, lower=True)
    hashes = words.gram_hashes(shingle)
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
        if b - a >= shingle:
            yield np.unique(hashes[a:b - shingle + 1])
        elif b > a:
            whole = _U(b - a)
            for h in words.hashes[a:b]:
                whole = mix(np.array([whole * _U(31) + h], _U))[0]
            yield np.array([whole], _U)
        else:
            yield np.empty(0, _U)


def _frequencies(texts: DataFrame, shingle: int) -> np.ndarray:
    """Occurrences of shingles by the leading ``SKETCH_BITS`` bits of their hash: a table of fixed size."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << SKETCH_BITS, np.uint32)
        for batch in batches:
            for _, _, data, offsets in text_parts(batch.column("text")):
                words = WordArrays(data, offsets, lower=True)
                cells = (words.gram_hashes(shingle)[words.gram_starts(shingle)] >> _U(64 - SKETCH_BITS)).astype(np.int64)
                total += np.bincount(cells, minlength=len(total)).astype(np.uint32)
        if total.any():
            yield _sketch_rows(range(len(total) // _SLICE), total.reshape(-1, _SLICE))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, cells in zip(batch.column("slice").to_pylist(), batch.column("cells").to_pylist(), strict=True):
                total[i] = total.get(i, 0) + np.frombuffer(cells, np.uint32)
        if total:
            yield _sketch_rows(total, total.values())

    schema = "slice int, cells binary"
    sketch = np.zeros((1 << SKETCH_BITS) // _SLICE * _SLICE, np.uint32).reshape(-1, _SLICE)
    for row in texts.select("text").mapInArrow(count, schema).repartition("slice").mapInArrow(add, schema).collect():
        sketch[row["slice"]] = np.frombuffer(row["cells"], np.uint32)
    return sketch.ravel()


def _sketch_rows(slices, cells) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(list(slices), pa.int32()), pa.array([c.tobytes() for c in cells], pa.binary())],
                                      ["slice", "cells"])


def _least_overlap(size: int, percent: int) -> int:
    """Shingles that a set of ``size`` shares at least with any set it links with."""
    return -(-percent * size // 100)


def _signatures(batches: Iterator[pa.RecordBatch], shingle: int, percent: int, sketch: np.ndarray | None,
                common: int) -> Iterator[pa.RecordBatch]:
    """Size and digest of each text's shingle set, and with a sketch as many of its rarest shingles as a linked set can't all miss.

    ``n_rare`` of these, the first ones, occur at most ``common`` times. Without
    a sketch, the parity of its shingles comes instead.
    """
    for batch in batches:
        for low, high, data, offsets in text_parts(batch.column("text")):
            sizes, digests, prefixes, rare, parities = [], [], [], [], []
            for tokens in _shingle_sets(data, offsets, shingle):
                sizes.append(len(tokens))
                digests.append((tokens.sum(dtype=_U), mix(tokens).sum(dtype=_U)))
                if sketch is None:
                    prefixes.append(tokens[:0])
                    rare.append(0)
                    parities.append(_parity(tokens))
                    continue
                parities.append(b"")
                count = sketch[(tokens >> _U(64 - SKETCH_BITS)).astype(np.int64)]
                order = np.lexsort((tokens, count))[:len(tokens) - _least_overlap(len(tokens), percent) + 1 if len(tokens) else 0]
                prefixes.append(tokens[order])
                rare.append(int((count[order] <= common).sum()))
            digest = np.array(digests, _U).view(np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").slice(low, high - low), pa.array(sizes, pa.int64()), pa.array(digest[:, 0]), pa.array(digest[:, 1]),
                pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum([len(p) for p in prefixes])).astype(np.int32)),
                                         pa.array(np.concatenate(prefixes).view(np.int64))),
                pa.array(rare, pa.int32()), pa.array(parities, pa.binary()),
            ], ["doc_id", "n_shingles", "digest1", "digest2", "prefix", "n_rare", "parity"])


def _parity(tokens: np.ndarray) -> bytes:
    """Bit i says whether an odd number of shingles have hash i modulo the number of bits, a power of two from 64 and the set's size on."""
    bits = 1 << max(6, (len(tokens) - 1).bit_length())
    return np.packbits((np.bincount((tokens & _U(bits - 1)).astype(np.int64), minlength=bits) & 1).astype(bool)).tobytes()


def _with_partners(members: DataFrame, signatures: DataFrame, percent: int) -> DataFrame:
    """The rows of ``members``, buckets of one block, whose parity allows a link with another member."""
    known = signatures.select("doc_id", F.col("n_shingles").alias("size"), "parity")
    rows = members.hint("merge").join(known, F.col("node") == F.col("doc_id")).select("hub", "size_class", "node", "size", "parity")
    return rows.repartition("hub", "size_class").sortWithinPartitions("hub", "size_class").mapInArrow(
        lambda batches: _find_partners(batches, percent), "hub long, size_class int, node long").distinct().select(
        "*", F.lit(1).alias("blocks"), F.lit(0).alias("block"))


def _find_partners(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    current, nodes, sizes, parities = None, [], [], []

    def found() -> pa.RecordBatch:
        kept = [n for n, x in zip(nodes, _may_link(sizes, parities, percent), strict=True) if x]
        return pa.RecordBatch.from_arrays([pa.array([current[0]] * len(kept), pa.int64()), pa.array([current[1]] * len(kept), pa.int32()),
                                           pa.array(kept, pa.int64())], ["hub", "size_class", "node"])

    for batch in batches:
        for hub, size_class, node, size, parity in zip(*(batch.column(c).to_pylist() for c in ("hub", "size_class", "node", "size", "parity")), strict=True):
            if (hub, size_class) != current:
                if len(nodes) > 1:
                    yield found()
                current, nodes, sizes, parities = (hub, size_class), [], [], []
            nodes.append(node), sizes.append(size), parities.append(parity)
    if len(nodes) > 1:
        yield found()


def _may_link(sizes: list[int], parities: list[bytes], percent: int, most: int = 4096) -> np.ndarray:
    """Whether each set may link with another one; of more than ``most`` sets all may, as comparing them here would take too long."""
    if len(sizes) > most:
        return np.ones(len(sizes), bool)
    width = min(map(len, parities))
    rows = []
    for parity in parities:
        row = np.frombuffer(parity, _U)
        while len(row) * 8 > width:  # halving the number of bits adds up the halves' parities
            row = row[:len(row) // 2] ^ row[len(row) // 2:]
        rows.append(row)
    bits, size, linked = np.array(rows), np.array(sizes), np.zeros(len(sizes), bool)
    for first in range(0, len(sizes), 16):
        part = slice(first, first + 16)
        differ = np.bitwise_count(bits[part, None] ^ bits[None, first:]).sum(2, dtype=np.int64)
        near = (100 + percent) * differ <= (100 - percent) * (size[part, None] + size[None, first:])
        near[np.arange(len(near)), np.arange(len(near))] = False
        linked[part] |= near.any(1)
        linked[first:] |= near.any(0)
    return linked


def _compare(texts: DataFrame, members: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Links (a, b) within each block of each bucket, and (a, null) for what its central document doesn't hold."""
    # most texts are in no bucket: a table of at most 2**20 cells keeps nearly all of them out of the join
    cell = lambda key: F.pmod(F.xxhash64(key), F.lit(1 << 20)).cast("int")
    cells = F.broadcast(members.select(cell("node").alias("cell")).distinct())
    needed = texts.join(cells, cell("doc_id") == F.col("cell"), "left_semi")
    # the members grow with the corpus, so they are never broadcast, also where a small corpus would allow it
    rows = members.hint("merge").join(needed, F.col("node") == F.col("doc_id")).select("hub", "size_class", "block", "blocks", "role", "side", "node", "text")
    return rows.repartition("hub", "size_class", "block").sortWithinPartitions("hub", "size_class", "block").mapInArrow(
        lambda batches: _link_blocks(batches, shingle, percent), "hub long, size_class int, a long, b long")


def _link_blocks(batches: Iterator[pa.RecordBatch], shingle: int, percent: int) -> Iterator[pa.RecordBatch]:
    current, nodes, roles, sides, sets, blocks = None, [], [], [], [], 1
    out: list[tuple] = []
    for batch in batches:
        keys = list(zip(*(batch.column(c).to_pylist() for c in ("hub", "size_class", "block", "blocks", "role", "side", "node")), strict=True))
        for low, high, data, offsets in text_parts(batch.column("text")):
            for (hub, size_class, block, n, role, side, node), tokens in zip(keys[low:high], _shingle_sets(data, offsets, shingle), strict=True):
                if (hub, size_class, block) != current:
                    out += _links(current, nodes, roles, sides, sets, blocks, percent)
                    current, nodes, roles, sides, sets = (hub, size_class, block), [], [], [], []
                nodes.append(node), roles.append(role), sides.append(side), sets.append(tokens)
                blocks = n
        if len(out) > 10_000:
            yield _link_rows(out)
            out = []
    yield _link_rows(out + _links(current, nodes, roles, sides, sets, blocks, percent))


def _link_rows(rows: list[tuple]) -> pa.RecordBatch:
    types = {"hub": pa.int64(), "size_class": pa.int32(), "a": pa.int64(), "b": pa.int64()}
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types.values())], list(types))


def _links(key: tuple | None, nodes: list[int], roles: list[str], sides: list[int], sets: list[np.ndarray], blocks: int,
           percent: int) -> list[tuple]:
    """A spanning forest of the links of one block, or of those between its two sides, found through its token-group matrix."""
    across = len(set(sides)) > 1
    if len(nodes) < 2:
        return [(*key[:2], n, None) for n in nodes if blocks > 1 and n != key[0]] if key else []
    order = sorted(range(len(nodes)), key=lambda i: len(sets[i]))
    nodes, roles, sets, side = [nodes[i] for i in order], [roles[i] for i in order], [sets[i] for i in order], np.array(sides)[order]
    size = np.array([len(s) for s in sets])
    tokens, inverse, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), size)
    shared = counts[inverse] > 1  # a shingle of one document counts for its size alone
    number = np.cumsum(counts > 1) - 1
    row, column = row[shared], number[inverse[shared]]
    bound = np.searchsorted(row, np.arange(len(sets) + 1))
    need = -(-percent * size // 100)
    asks = np.array([r != "member" for r in roles])
    label = np.arange(len(sets))
    links = []
    width = int((counts > 1).sum())
    for first in range(0, len(sets), _GROUP):
        last = min(first + _GROUP, len(sets))
        group = np.zeros((last - first, width), bool)
        group[row[bound[first]:bound[last]] - first, column[bound[first]:bound[last]]] = True
        union = np.append(0, np.cumsum(group.any(0)[column]))
        overlap = union[bound[1:]] - union[bound[:-1]]
        fits = asks & (overlap >= need) & (100 * size[first] <= 10_000 * size // percent) & (100 * size[last - 1] >= percent * size)
        if asks.all():
            fits[:first] = False  # each pair once
        for q in np.flatnonzero(fits).tolist():
            other = label[first:last] != label[q]
            if across:
                other &= side[first:last] != side[q]
            if not other.any():
                continue
            common = group[:, column[bound[q]:bound[q + 1]]].sum(1)
            for m in np.flatnonzero(other & (100 * common >= percent * (size[q] + size[first:last] - common)) & (common > 0)).tolist():
                if label[first + m] != label[q]:
                    links.append((*key[:2], nodes[q], nodes[first + m]))
                    label[label == label[first + m]] = label[q]
    if blocks > 1 and not across and asks.all():
        centre = label[nodes.index(key[0])]
        links += [(*key[:2], n, None) for n, x in zip(nodes, label.tolist(), strict=True) if x != centre]
    return links


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The input rows, with all their columns, of one document per component: the one with the least id.

    Rows without an id stay. ``options`` are those of ``near_duplicate_components``.
    """
    found = near_duplicate_components(docs, id_col=id_col, text_col=text_col, **options)
    dropped = written(found.filter("doc_id <> component_id").select(F.col("doc_id").alias("_dropped_id")).distinct(), "near-duplicates")
    return docs.join(dropped, F.col(id_col).cast("long") == F.col("_dropped_id"), "left_anti")


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's number of distinct four-word shingles and its near-duplicate component at 85 % similarity."""
    return near_duplicate_components(read_table(spark, data_dir, "documents"))
