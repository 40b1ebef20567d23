"""Encoding, decoding and packing against the tokenizer libraries themselves."""

from __future__ import annotations

import hashlib
import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import sentencepiece_model_pb2

from txwait.llm.packing import ByteTokenizer, cut_lengths, pack_documents, packed_documents, tokenizer_files
from txwait.llm.piece_codec import PieceCodec, encode_documents, encoded_documents

FOLDER = os.environ["TOKENIZER_DIR"]
ODD = ["", " ", "  a  b ", "a▁b ▁", "x\n y\n\n  z", "\0a \0b", "café \U0001f600 ﬁne", "tab\t\ttab \r\n", "　wide ½",
       "it's  we'll ", "a \x1cb", "a \u0085b", " <|endoftext|> </s> <unk>", "é Å Ａ", "word " * 3000, "x" * 5000]
TEXTS = st.text(st.sampled_from(list("ab \n\t'▁é½　ﬁ́.1\0\U0001f600")), max_size=30)


def model(charsmap: bool = False) -> bytes:
    with open(f"{FOLDER}/piece_bpe_32k.model", "rb") as file:
        data = file.read()
    if not charsmap:
        return data
    rules = sentencepiece_model_pb2.ModelProto()
    rules.ParseFromString(sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_model_proto())
    proto = sentencepiece_model_pb2.ModelProto()
    proto.ParseFromString(data)
    proto.normalizer_spec.precompiled_charsmap = rules.normalizer_spec.precompiled_charsmap
    proto.normalizer_spec.remove_extra_whitespaces = True
    return proto.SerializeToString()


@pytest.fixture(scope="module", params=[False, True], ids=["identity", "character map"])
def codec(request) -> PieceCodec:
    return PieceCodec(model(request.param))


def check_codec(codec: PieceCodec, text: str) -> None:
    (ids, starts, ends), = codec.encode([text])
    assert ids.tolist() == codec.library.encode(text)
    assert (starts[1:] >= starts[:-1]).all() and (ends >= starts).all() and (ends <= len(text.encode())).all()
    if codec.map is None:  # the spans tile the text and spell it out
        data = text.encode()
        assert b"".join(data[a:b] for a, b in zip(starts, ends, strict=True)) == data
        assert starts[1:].tolist() == ends[:-1].tolist()


@pytest.mark.parametrize("text", ODD)
def test_pieces_equal_the_library(codec, text):
    check_codec(codec, text)


@settings(max_examples=300, deadline=None)
@given(text=TEXTS)
def test_pieces_equal_the_library_on_any_text(codec, text):
    check_codec(codec, text)


def test_spans_reach_back_over_replaced_characters():
    codec = PieceCodec(model(charsmap=True))
    text = "ﬁne  Ａ"
    (ids, starts, ends), = codec.encode([text])
    spelled = [text.encode()[a:b].decode() for a, b in zip(starts, ends, strict=True)]
    assert codec.decode([ids.tolist()]) == ["fine A"]
    assert spelled[-1].strip() == "Ａ" and spelled[0].startswith("ﬁ")


def test_encoded_table(spark, small_dir):
    library = sentencepiece.SentencePieceProcessor(model_proto=model())
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    rows = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    for r in encoded_documents(spark, small_dir).collect():
        ids = library.encode(rows.get(r.doc_id), add_eos=True)
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (len(ids), digest(" ".join(map(str, ids))), digest(library.decode(ids)))
        assert r.source_bytes == len(rows.pop(r.doc_id).encode())
    assert not rows


def test_null_texts_and_empty_tables(spark):
    schema = "doc_id long, text string, ids int"
    docs = spark.createDataFrame([(None, None, 1), (1, "", 2), (1, "", 2)], schema)
    path = f"{FOLDER}/piece_bpe_32k.model"
    assert sorted(map(str, ((r.doc_id, r.ids, r.starts, r.ends, r.decoded) for r in encode_documents(docs, path).collect()))) == sorted(
        map(str, [(None, [2], [0], [0], ""), (1, [2], [0], [0], ""), (1, [2], [0], [0], "")]))
    assert encode_documents(spark.createDataFrame([], schema), path).count() == 0
    ranks = f"{FOLDER}/byte_bpe_50k.tiktoken"
    packed = pack_documents(docs, ranks).collect()
    assert [(r.length, r.doc_tokens) for r in packed] == [(1, 1)] * 3 and sorted(r.offset for r in packed) == [0, 1, 2]
    assert pack_documents(spark.createDataFrame([], schema), ranks).count() == 0


@pytest.fixture(scope="module")
def byte_tokenizers():
    from tokenizers import Tokenizer

    return ByteTokenizer(*tokenizer_files(f"{FOLDER}/byte_bpe_50k.tiktoken")), Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")


def test_byte_tokens_equal_the_library(byte_tokenizers):
    ours, library = byte_tokenizers
    assert [i.tolist() for i in ours.encode(ODD)] == [library.encode(t, add_special_tokens=False).ids for t in ODD]


def test_added_tokens_in_texts_keep_their_id(byte_tokenizers):
    ours, library = byte_tokenizers
    end = "<|endoftext|>"
    texts = [f"a {end} b", end, end * 2, f" {end}  {end}\n", f"x{end}y z", f"\0{end}\0 {end[:-1]} {end[1:]}", f"a <{end}> b"]
    assert ours.encode(texts)[0].tolist() == [64, 220, 50256, 275]
    assert [i.tolist() for i in ours.encode(texts)] == [library.encode(t, add_special_tokens=False).ids for t in texts]


@settings(max_examples=300, deadline=None)
@given(texts=st.lists(TEXTS, min_size=1, max_size=4))
def test_byte_tokens_equal_the_library_on_any_text(byte_tokenizers, texts):
    ours, library = byte_tokenizers
    assert [i.tolist() for i in ours.encode(texts)] == [library.encode(t, add_special_tokens=False).ids for t in texts]


@pytest.mark.parametrize("tokens", [1, 7, 8, 63, 64, 65, 1023, 1024, 1025, 5000])
def test_cuts_fit_their_class(tokens):
    pieces = cut_lengths(tokens, 1024)
    assert sum(n for n, _ in pieces) == tokens
    assert all(0 < n and n * count <= 1024 for n, count in pieces)


def test_packed_table(spark, small_dir, byte_tokenizers):
    library = byte_tokenizers[1]
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    by_document, by_sequence = defaultdict(list), defaultdict(list)
    for r in packed_documents(spark, small_dir).collect():
        by_document[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
    assert by_document.keys() == texts.keys()
    for doc_id, rows in by_document.items():
        ids = np.array([*library.encode(texts[doc_id], add_special_tokens=False).ids, 0], "<u4")
        at = 0
        for r in sorted(rows, key=lambda r: r.start):
            assert (r.start, r.doc_tokens, r.ids_crc32) == (at, len(ids), zlib.crc32(ids[at:at + r.length]))
            at += r.length
        assert at == len(ids)
    used = 0
    for rows in by_sequence.values():
        at = 0
        for r in sorted(rows, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 1024
        used += at
    assert used > 0.94 * 1024 * len(by_sequence)
