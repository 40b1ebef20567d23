"""Packing of tokenised documents into training sequences of equal length.

Harmonic packing sorts pieces into classes by the reciprocal of the share of a
sequence they take: class k holds pieces of at most 1/k of a sequence, and each
of its sequences takes exactly k of them. No search for a fitting gap is needed,
so workers fill the sequences of their share of a class independently.

Documents may be cut, which makes most classes exact: a document gives as many
whole sequences as it can, then pieces of a half, a quarter, an eighth and a
sixteenth. Only its last few tokens go to classes that leave a little padding.
"""

from __future__ import annotations

import base64
import json
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txwait.llm.chunktokens import ChunkTokens
from txwait.llm.tables import written
from txwait.llm.wordarrays import text_parts
from txwait.sources.tables import read_table

#: How the vocabulary's text is cut into words before byte pairs are merged.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_BEFORE_WORD = re.compile(r"(?= \S)")
#: Where a chunk after a space would not begin with a word.
_ODD_SPACE = re.compile(r" (?:[\s\0]|$)|^ ")
#: Shares of a sequence for the last tokens of a document, as pieces a sequence takes.
_TAIL_COUNTS = (16, 21, 32, 42, 64, 128)
_PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, per_sequence int"


class ByteTokenizer:
    """Byte-level BPE from a file of ranks (a token in base64 and its id on each line).

    ``added`` has the ids of tokens that aren't made of merged bytes, such as an
    end mark. Where a text holds one literally, it is that token, and the text
    on either side is encoded by itself.
    """

    def __init__(self, ranks: bytes, added: dict[str, int]):
        import tiktoken

        self._ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=self._ranks, special_tokens={})
        self._encode = encoding.encode_ordinary
        self._added = sorted(added, key=len, reverse=True)
        self._at_added = re.compile("(" + "|".join(map(re.escape, self._added)) + ")")
        # words begin at their space: a chunk marked with NUL starts a text, one marked with a space is an added token,
        # and any other follows a space
        self._chunks = ChunkTokens(lambda chunks: self._encode_chunks(chunks, added))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        chunks: list[str] = []
        counts = []
        for text in texts:
            before = len(chunks)
            for i, section in enumerate(self._at_added.split(text) if any(t in text for t in self._added) else [text]):
                chunks += [" " + section] if i % 2 else self._split(section)
            counts.append(len(chunks) - before)
        ids, sizes = self._chunks.gather(chunks)
        ends = np.append(0, np.cumsum(sizes))[np.cumsum(counts)]
        return np.split(ids, ends[:-1])

    def _encode_chunks(self, chunks: list[str], added: dict[str, int]) -> list[list[int]]:
        """The ids of each chunk. Those without white space are encoded as the lines of one text, which is much faster."""
        texts = [None if c[0] == " " else c[1:] if c[0] == "\0" else " " + c for c in chunks]
        line = self._ranks[b"\n"]
        lines = [i for i, t in enumerate(texts) if t and t.isprintable() and " " not in t[1:]]
        ids = self._encode("\n".join([texts[i] for i in lines]))
        ends = [*np.flatnonzero(np.array(ids, np.int64) == line).tolist(), len(ids)]
        found = {i: ids[a:b] for i, a, b in zip(lines, [0, *(e + 1 for e in ends[:-1])], ends, strict=True)} if lines else {}
        return [found[i] if i in found else [added[c[1:]]] if t is None else self._encode(t)
                for i, (c, t) in enumerate(zip(chunks, texts, strict=True))]

    @staticmethod
    def _split(text: str) -> list[str]:
        """The chunks of a text without added tokens."""
        parts = text.split(" ")
        if _ODD_SPACE.search(text):
            first, *rest = [c for c in _BEFORE_WORD.split(text) if c] or [""]
            parts = [first, *(c[1:] for c in rest)] if not any(c[1] == "\0" for c in rest) else [text]
        parts[0] = "\0" + parts[0]
        return parts


def tokenizer_files(ranks_path: str) -> tuple[bytes, dict[str, int]]:
    """The ranks, and the added tokens with their ids from the ``.json`` file of the same name beside them."""
    with open(ranks_path, "rb") as file:
        ranks = file.read()
    with open(os.path.splitext(ranks_path)[0] + ".json", encoding="utf-8") as file:
        return ranks, {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}


@lru_cache(maxsize=1)
def _tokenizer(ranks: bytes, added: tuple[tuple[str, int], ...]) -> ByteTokenizer:
    return ByteTokenizer(ranks, dict(added))


def cut_lengths(tokens: int, capacity: int) -> list[tuple[int, int]]:
    """(length, pieces a sequence takes) of the pieces of a document of ``tokens`` tokens, in order."""
    pieces = [(capacity, 1)] * (tokens // capacity)
    left = tokens % capacity
    for count in (2, 4, 8, 16):
        if left >= capacity // count:
            pieces.append((capacity // count, count))
            left -= capacity // count
    if left:
        pieces.append((left, max(c for c in (*_TAIL_COUNTS, 1) if left * c <= capacity)))
    return pieces


def _cut(batches: Iterator[pa.RecordBatch], ranks: bytes, added: dict[str, int], end_id: int, capacity: int) -> Iterator[pa.RecordBatch]:
    tokenizer = _tokenizer(ranks, tuple(added.items()))
    for batch in batches:
        ids = batch.column("doc_id").to_pylist()
        texts = batch.column("text")
        for low, high, _, _ in text_parts(texts):
            rows: list[tuple] = []
            for doc_id, tokens in zip(ids[low:high], tokenizer.encode(texts.slice(low, high - low).to_pylist()), strict=True):
                data = np.append(tokens, end_id).astype("<u4")
                start = 0
                for length, count in cut_lengths(len(data), capacity):
                    rows.append((doc_id, start, length, zlib.crc32(data[start:start + length]), len(data), count))
                    start += length
            columns = list(zip(*rows, strict=True))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64()) for c in columns[:5]] + [pa.array(columns[5], pa.int32())],
                ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "per_sequence"])


def pack_documents(docs: DataFrame, ranks_path: str, capacity: int = 1024, end_id: int = 0, id_col: str = "doc_id",
                   text_col: str = "text", pieces_per_worker: int = 50_000) -> DataFrame:
    """Where every token of every document goes: one row per piece of a document.

    Returns doc_id, start (tokens of the document before the piece), length,
    ids_crc32 (of the ids as little-endian 32-bit numbers), doc_tokens,
    sequence_id and offset (its place there, without gaps from 0). A document is
    its text's ids and ``end_id``; null and empty texts are ``end_id`` alone.
    Each row is packed, also one that repeats another or has no id. Other
    columns are ignored. ``capacity`` is a multiple of 16. The tokenizer's
    ``.json`` file, with its added tokens, lies beside ``ranks_path``.

    About ``pieces_per_worker`` pieces of a class are filled together; each
    such share leaves one sequence of the class partly full.
    """
    if capacity % 16:
        raise ValueError("capacity must be a multiple of 16")
    ranks, added = tokenizer_files(ranks_path)
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    pieces = written(texts.mapInArrow(lambda batches: _cut(batches, ranks, added, end_id, capacity), _PIECES), "pieces")
    shares = pieces.count() // pieces_per_worker + 1
    share = Window.partitionBy("per_sequence", "share")
    number = F.row_number().over(share.orderBy("doc_id", "start", "ids_crc32")) - 1
    placed = (pieces.withColumn("share", F.pmod(F.xxhash64("doc_id", "start"), F.lit(shares)))
              .withColumn("number", number).withColumn("bin", F.floor(F.col("number") / F.col("per_sequence"))))
    before = F.sum("length").over(Window.partitionBy("per_sequence", "share", "bin").orderBy("number")) - F.col("length")
    # a sequence's id holds its number in the share, the share and the class
    sequence = (F.col("bin") * shares + F.col("share")) * 1024 + F.col("per_sequence")
    return placed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", sequence.alias("sequence_id"), before.alias("offset"))


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of 1,024 tokens; the tokenizer folder defaults to TOKENIZER_DIR."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_documents(read_table(spark, data_dir, "documents"), os.path.join(folder, "byte_bpe_50k.tiktoken"))
