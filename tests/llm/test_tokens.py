"""Token operators against the tokenizers' own libraries."""

from __future__ import annotations

import hashlib
import zlib

import numpy as np
import pyarrow as pa
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

import corpus_pipeline
from kestrel.llm.merges import MergeVocabulary, vocabulary_words
from kestrel.llm.packing import WordIds, binary_pieces, pack_documents
from kestrel.llm.piece_codec import decode_ids, encode_texts, round_trip_digests
from kestrel.llm.texts import gather
from kestrel.llm.token_counts import count_tokens, prefix_token_counts


def test_counts_and_prefixes(spark, odd_documents, piece_model):
    library = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
    for row in count_tokens(odd_documents, piece_model, limit=7).collect():
        text = row.text or ""
        assert (row.n_bytes, row.n_tokens) == (len(text.encode()), len(library.encode(text)))
        assert row.over_limit == (row.n_tokens > 7)
        if len(text) < 100:
            fits = [k for k in range(len(text) + 1) if len(library.encode(text[:k])) <= 7]
            assert row.chars_within_limit == fits[-1]
    for row in prefix_token_counts(odd_documents.where("length(text) < 100"), piece_model).collect():
        assert row.prefix_tokens == [len(library.encode(row.text[: k + 1])) for k in range(len(row.text))]


def test_codec_round_trip(spark, odd_documents, piece_model):
    library = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
    for row in decode_ids(encode_texts(odd_documents, piece_model), piece_model).collect():
        assert row.ids == library.encode(row.text or "")
        assert row.decoded == library.decode(row.ids)
    for row in round_trip_digests(odd_documents, piece_model).collect():
        ids = library.encode(row.text or "")
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(library.decode(ids).encode()).hexdigest()


_shared: dict = {}


@settings(max_examples=60, deadline=None)
@given(text=st.text(st.sampled_from("  \n▁abcdeinth.0é語\x00"), max_size=70))
def test_agenda_equals_the_library(piece_model, text):
    if not _shared:
        _shared.update(library=sentencepiece.SentencePieceProcessor(model_proto=piece_model), own=MergeVocabulary(piece_model))
    _, codes, words = vocabulary_words(pa.array([text]))
    ids, bounds = _shared["own"].encode_words(words)
    assert ids[gather(bounds, codes)[0]].tolist() == _shared["library"].encode(text)


def test_packing_holds_each_id_once(spark, odd_documents, word_tokenizer):
    library = Tokenizer.from_str(word_tokenizer)
    packed = pack_documents(odd_documents, word_tokenizer, end_id=1, longest=2048, keep=["text"], with_ids=True).collect()
    assert len({r.sequence_id for r in packed}) == len(packed)
    whole: dict = {}
    for row in sorted(packed, key=lambda r: r.sequence_id):
        assert row.length == len(row.ids) and row.length & (row.length - 1) == 0 and row.length <= 2048 and row.offset == 0
        assert row.ids_crc32 == zlib.crc32(np.array(row.ids, "<u4").tobytes())
        assert row.start == sum(map(len, whole.get(row.text, []))) % row.doc_tokens
        whole.setdefault(row.text, []).append(row.ids)
    for text, pieces in whole.items():
        wanted = library.encode(text or "", add_special_tokens=False).ids + [1]
        ids = [i for piece in pieces for i in piece]
        assert ids == wanted * (len(ids) // len(wanted))


@settings(max_examples=60, deadline=None)
@given(texts=st.lists(st.none() | st.text(st.sampled_from("  \n\t.,'’<|>-abSTstßÀÉéÿŸİΣς日12½\x00\x01\u0301\u0338"), max_size=40), max_size=5))
def test_word_ids_equal_the_library(word_tokenizer, texts):
    if "words" not in _shared:
        _shared.update(words=WordIds(word_tokenizer, 1), tokenizer=Tokenizer.from_str(word_tokenizer))
    ids, bounds = _shared["words"].encode(pa.array(texts, pa.string()))
    found = [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])]
    assert found == [_shared["tokenizer"].encode(text or "", add_special_tokens=False).ids + [1] for text in texts]


def test_words_of_letters_are_encoded_without_normalising(word_tokenizer, monkeypatch):
    """Normalising and splitting each new word takes most of the time."""
    wanted = Tokenizer.from_str(word_tokenizer).encode("The Élan of thé brown fox", add_special_tokens=False).ids + [1]
    encoder, seen = WordIds(word_tokenizer, 1), []
    encode = encoder._ids
    monkeypatch.setattr(encoder, "_ids", lambda text: seen.append(text) or encode(text))
    assert encoder.encode(pa.array(["The Élan of thé brown fox"]))[0].tolist() == wanted
    assert "".join(seen).strip() == ""


def test_packed_corpus_can_be_read_back(spark, word_tokenizer):
    documents = spark.createDataFrame([(1, "the quick brown fox"), (2, "it jumps")], "doc_id long, text string")
    packed = corpus_pipeline.pack(spark, documents, "").orderBy("doc_id", "start").collect()
    library = Tokenizer.from_str(word_tokenizer)
    for doc in documents.collect():
        assert [i for r in packed if r.doc_id == doc.doc_id for i in r.ids] == library.encode(doc.text, add_special_tokens=False).ids + [1]


def test_binary_pieces():
    assert binary_pieces(11, 8) == [8, 2, 1] and binary_pieces(16, 8) == [8, 8] and binary_pieces(1, 8) == [1]
