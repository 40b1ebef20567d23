"""SentencePiece encoding that keeps track of where each piece came from, and decoding.

A text is first normalised: the model's compiled character map replaces the
longest source prefix it knows at each place, spaces become a visible mark, and
a mark is put before the text. While that happens, the source byte of every
normalised byte is recorded. The pieces tile the normalised text, so their
lengths and this record give each piece's byte span in the original.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txwait.llm.chunktokens import ChunkTokens
from txwait.llm.wordarrays import text_parts
from txwait.sources.tables import read_table

MARK = "▁"
_CHUNK = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")


class CharacterMap:
    """Replacement rules of a compiled character map.

    The map is a double-array trie over the bytes of the sources, preceded by
    its size, and the replacements as one block of strings that end in NUL.
    """

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self._units = np.frombuffer(compiled[4:4 + size], "<u4").astype(np.int64)
        self._targets = compiled[4 + size:]
        self._rules: dict[str, list[tuple[str, str]]] = {}

    def rules(self, first: str) -> list[tuple[str, str]]:
        """All (source, replacement) whose source begins with the character ``first``, longest source first."""
        if first not in self._rules:
            found: list[tuple[str, str]] = []
            node = self._child_of_root()
            for byte in first.encode("utf-8", "surrogatepass"):
                node = self._step(node, byte) if node is not None else None
            if node is not None:
                self._collect(node, first.encode("utf-8", "surrogatepass"), found)
            self._rules[first] = sorted(found, key=lambda rule: -len(rule[0]))
        return self._rules[first]

    def _child_of_root(self) -> int | None:
        return self._children(0) if len(self._units) else None

    def _children(self, node: int) -> int:
        unit = int(self._units[node])
        return node ^ ((unit >> 10) << ((unit & 512) >> 6))

    def _step(self, base: int, byte: int) -> int | None:
        """From the place of a node's children to that of the child for ``byte``."""
        child = base ^ byte
        if child >= len(self._units) or int(self._units[child]) & 0x800000FF != byte:
            return None
        self._leaf = bool(self._units[child] >> 8 & 1)
        return self._children(child)

    def _collect(self, base: int, source: bytes, found: list[tuple[str, str]]) -> None:
        value = int(self._units[base]) if base < len(self._units) else 0
        if self._leaf and value & 0x80000000:
            start = value & 0x7FFFFFFF
            found.append((source.decode("utf-8", "replace"), self._targets[start:self._targets.index(b"\0", start)].decode()))
        for byte in range(1, 256):
            below = self._step(base, byte)
            if below is not None:
                self._collect(below, source + bytes([byte]), found)
        self._leaf = False


class PieceCodec:
    """Encodes texts with a serialised SentencePiece BPE model, and decodes ids."""

    def __init__(self, model: bytes):
        import sentencepiece
        from sentencepiece import sentencepiece_model_pb2

        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(model)
        rules, pieces = proto.normalizer_spec, proto.pieces
        if proto.trainer_spec.model_type != 2 or not proto.trainer_spec.byte_fallback or not rules.escape_whitespaces \
                or proto.trainer_spec.treat_whitespace_as_suffix or any(p.type == 4 for p in pieces):
            raise ValueError("only BPE models with byte fallback, marked spaces and no user-defined pieces are supported")
        if any(re.search(f"[^{MARK}]{MARK}", p.piece) for p in pieces if p.type == 1):
            raise ValueError("the model has pieces that reach over a space")
        self.map = CharacterMap(rules.precompiled_charsmap) if rules.precompiled_charsmap else None
        self.mark_start, self.squeeze = rules.add_dummy_prefix, rules.remove_extra_whitespaces
        self.end_id = self.library.eos_id()
        self._bytes = np.array([1 if p.type == 6 else len(p.piece.encode()) for p in pieces], np.int64)
        rules.name, rules.precompiled_charsmap = "identity", b""
        rules.add_dummy_prefix = rules.remove_extra_whitespaces = False
        merges = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())
        self._chunks = ChunkTokens(lambda chunks: merges.encode([MARK + c if c[:1] != "\0" else c[1:] for c in chunks], num_threads=1))

    def normalise(self, text: str) -> tuple[str, np.ndarray]:
        """The normalised text, and for each of its bytes and its end the source byte it came from."""
        source = np.frombuffer(text.encode(), np.uint8)
        if not len(source):
            return "", np.zeros(1, np.int64)
        ruled = {c for c in set(text) if self.map.rules(c)} if self.map else set()
        if ruled or self.squeeze:
            return self._normalise_by_rules(text, ruled)
        widths = np.where(source == 0x20, 3, 1)
        origin = np.append(np.repeat(np.arange(len(source)), widths), len(source))
        if self.mark_start:
            return MARK + text.replace(" ", MARK), np.append(np.zeros(3, np.int64), origin)
        return text.replace(" ", MARK), origin

    def _normalise_by_rules(self, text: str, ruled: set[str]) -> tuple[str, np.ndarray]:
        steps: list[tuple[str, int, int]] = []  # replacement, first source byte, bytes
        at = byte = 0
        while at < len(text):
            source, target = text[at], text[at]
            for known, replacement in self.map.rules(source) if source in ruled else ():
                if text.startswith(known, at):
                    source, target = known, replacement
                    break
            size = len(source.encode())
            steps.append((target, byte, size))
            at, byte = at + len(source), byte + size
        out, origin = [], []
        after_space = self.squeeze
        for target, start, size in steps:
            if after_space:
                target = target.lstrip(" ")
            if target:
                if not out and self.mark_start:
                    out.append(MARK)
                    origin += [start] * 3
                shown = target.replace(" ", MARK)
                out.append(shown)
                width = len(shown.encode())
                origin += range(start, start + size) if width == size else [start] * width
                after_space = self.squeeze and target.endswith(" ")
        shown, end = "".join(out), byte
        if self.squeeze and shown.endswith(MARK):
            kept = shown.rstrip(MARK)
            end = origin[len(kept.encode())] if kept else byte
            origin, shown = origin[:len(kept.encode())], kept
        return shown, np.array([*origin, end], np.int64)

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(ids, first bytes, end bytes) of each text's pieces, without an end id."""
        chunks: list[str] = []
        counts, origins = [], []
        for text in texts:
            shown, origin = self.normalise(text)
            origins.append(origin)
            parts = shown.split(MARK)
            if parts[0] or "" in parts[1:] or "\0" in shown:
                parts = ["\0" + c for c in _CHUNK.findall(shown)]
            else:
                del parts[0]
            chunks += parts
            counts.append(len(parts))
        ids, sizes = self._chunks.gather(chunks)
        bounds = np.append(0, np.cumsum(sizes))[np.append(0, np.cumsum(counts))].tolist()
        lengths = self._bytes[ids]
        out = []
        for a, b, origin in zip(bounds[:-1], bounds[1:], origins, strict=True):
            places = origin[np.append(0, np.cumsum(lengths[a:b]))]
            out.append((ids[a:b], places[:-1], places[1:]))
        return out

    def decode(self, ids: list[list[int]]) -> list[str]:
        """The text of each list of ids."""
        return self.library.decode(ids, num_threads=1) if ids else []


@lru_cache(maxsize=1)
def _codec(model: bytes) -> PieceCodec:
    return PieceCodec(model)


def _encode(batches: Iterator[pa.RecordBatch], model: bytes) -> Iterator[pa.RecordBatch]:
    codec = _codec(model)
    for batch in batches:
        texts = batch.column("text")
        for low, high, data, offsets in text_parts(texts):
            found = codec.encode(texts.slice(low, high - low).to_pylist())
            sizes = np.diff(offsets)
            ids = [np.append(i, codec.end_id) for i, _, _ in found]
            bounds = pa.array(np.append(0, np.cumsum([len(i) for i in ids])).astype(np.int32))
            lists = [ids, [np.append(a, n) for (_, a, _), n in zip(found, sizes, strict=True)],
                     [np.append(b, n) for (_, _, b), n in zip(found, sizes, strict=True)]]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").slice(low, high - low),
                *(pa.ListArray.from_arrays(bounds, pa.array(np.concatenate(x).astype(np.int32))) for x in lists),
                pa.array(codec.decode([i.tolist() for i in ids]), pa.string()),
            ], ["doc_id", "ids", "starts", "ends", "decoded"])


def encode_documents(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: doc_id, ids, starts, ends and decoded.

    ``ids`` are the pieces and an end id, ``starts`` and ``ends`` their byte
    spans in the text (the end id's span is empty, at the end), and ``decoded``
    is the text the ids stand for. A null text is an empty one: the end id
    alone. Ids may repeat or be null; other columns are ignored.
    """
    with open(model_path, "rb") as file:
        model = file.read()
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    return texts.mapInArrow(lambda batches: _encode(batches, model),
                            "doc_id long, ids array<int>, starts array<int>, ends array<int>, decoded string")


def encoded_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's number of tokens and digests of its ids and of the text decoded from them.

    ``source_bytes`` is where the last span ends. The tokenizer folder defaults to TOKENIZER_DIR.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    encoded = encode_documents(read_table(spark, data_dir, "documents"), os.path.join(folder, "piece_bpe_32k.model"))
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"), F.element_at("ends", -1).alias("source_bytes"))
