import zlib

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from custodian.llm import packing, pieces, token_counts, token_files
from custodian.llm.encoding import tokenizer_path


@pytest.fixture(scope="module")
def plain():
    tokenizer = Tokenizer.from_file(tokenizer_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_counts_equal_the_library(odd_docs, no_docs, plain):
    rows = token_counts.token_counts(odd_docs, tokenizer_path()).collect()
    want = sorted((d.doc_id or 0, len((d.text or "").encode()), len(plain(d.text))) for d in odd_docs.collect())
    assert sorted((r.doc_id or 0, r.n_bytes, r.n_tokens) for r in rows) == want
    assert token_counts.token_counts(no_docs, tokenizer_path()).count() == 0


def test_files_hold_all_ids_in_document_order(spark, odd_docs, no_docs, plain, tmp_path):
    files = token_files.write_token_files(odd_docs, str(tmp_path / "ids"), tokenizer_path(), end_id=2)
    rows = sorted(token_files.read_token_files(files).collect(), key=lambda r: r.start)
    docs = sorted(odd_docs.collect(), key=lambda d: (d.doc_id is not None, d.doc_id or 0, d.text or ""))
    at = 0
    for row, doc in zip(rows, docs, strict=True):
        ids = plain(doc.text) + [2]
        assert (row.doc_id, row.start, row.n_tokens, row.ids_crc32) == (doc.doc_id, at, len(ids), crc(ids))
        at += len(ids)
    none = token_files.write_token_files(no_docs, str(tmp_path / "none"), tokenizer_path(), end_id=2)
    assert token_files.read_token_files(none).count() == 0


def test_sequences_are_read_at_random(tmp_path):
    ids = np.random.default_rng(1).integers(0, 50_000, 1_300_001)
    writer = token_files.SequenceWriter(str(tmp_path / "a.arrow"), np.dtype("uint16"), length=1024)
    for part in np.array_split(ids, 7):
        writer.add(part)
    writer.close()
    file = token_files.SequenceFile(str(tmp_path / "a.arrow"))
    assert len(file) == -(-len(ids) // 1024)
    for i in (0, 255, 256, 700, len(file) - 1):
        found, mask = file[i]
        want = ids[1024 * i:1024 * (i + 1)]
        assert (found[:len(want)] == want).all() and mask.true_count == len(want)
    with pytest.raises(IndexError):
        file[len(file)]


def test_packing_keeps_every_token_in_few_sequences(odd_docs, no_docs, plain):
    rows = packing.pack_documents(odd_docs, tokenizer_path(), end_id=1, capacity=512, spare=2).collect()
    by_sequence, total = {}, 0
    for r in rows:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
        total += r.length
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 512
    assert len(by_sequence) <= -(-total // 512) + 1
    texts = {d.doc_id: plain(d.text) + [1] for d in odd_docs.collect()}
    assert total == sum(len(texts[d.doc_id]) for d in odd_docs.collect())
    for r in rows:
        assert r.start == 512 * r.piece and r.ids_crc32 == crc(texts[r.doc_id][r.start:r.start + r.length])
    assert packing.pack_documents(no_docs, tokenizer_path(), end_id=1).count() == 0


def test_pieces_equal_the_library_and_decode_to_the_text(spark, odd_docs, no_docs):
    path = tokenizer_path("piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=path)
    encoded = pieces.encode_pieces(odd_docs, path)
    for r in encoded.collect():
        assert np.frombuffer(r.piece_ids, "<u4").tolist() == model.encode(r.text or "")
    texts = sorted(r.text for r in pieces.decode_pieces(encoded.drop("text"), path).collect())
    assert texts == sorted(d.text or "" for d in odd_docs.collect())
    assert pieces.encode_pieces(no_docs, path).count() == 0
    odd = ["a  b", "   ", " x ", "\0a", "a" * 900 + "  " + "b" * 300]
    assert [np.frombuffer(i, "<u4").tolist() for i in pieces.PieceEncoder(path).encode(odd)] == model.encode(odd)


def test_words_seen_before_are_encoded_after_the_table_was_cleared(monkeypatch):
    monkeypatch.setattr(pieces, "KNOWN_WORDS", 3)
    path = tokenizer_path("piece_bpe_32k.model")
    encoder, model = pieces.PieceEncoder(path), SentencePieceProcessor(model_file=path)
    for text in ("one two three four", "three four five", "five one", "one six"):
        assert np.frombuffer(encoder.encode([text])[0], "<u4").tolist() == model.encode(text)
