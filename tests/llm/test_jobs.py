"""The digests that the corpus jobs report, worked out again from the documents with the libraries themselves."""

import hashlib
import os
import zlib

import numpy as np
import pytest

from edumetry.llm import queries

DIR = os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def texts(spark, source):
    return {r.doc_id: r.text or "" for r in queries.documents(spark, source).orderBy("doc_id").collect()}


@pytest.fixture(scope="module")
def source():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def encoded(name, texts):
    from tokenizers import Tokenizer

    found = Tokenizer.from_file(f"{DIR}/{name}").encode_batch(list(texts.values()), add_special_tokens=False)
    return {k: np.array(e.ids, "<u4") for k, e in zip(texts, found, strict=True)}


def test_token_files(spark, source, texts):
    start = 0
    rows = {r.doc_id: r for r in queries.token_files(spark, source).collect()}
    for k, ids in encoded("word_bpe_49k.json", texts).items():
        ids = np.append(ids, np.uint32(2)).astype("<u4")
        assert (rows[k].start, rows[k].n_tokens, rows[k].ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_byte_pair_round_trip(spark, source, texts):
    ids = encoded("byte_bpe_50k.json", texts)
    for r in queries.byte_pair_round_trip(spark, source).collect():
        digests = [hashlib.sha256(x).hexdigest() for x in (ids[r.doc_id].tobytes(), texts[r.doc_id].encode())]
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (len(ids[r.doc_id]), *digests)


def test_packed_sequences(spark, source, texts):
    pieces, sequences = {}, {}
    for r in queries.packed_sequences(spark, source).collect():
        pieces.setdefault(r.doc_id, []).append(r)
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for k, ids in encoded("byte_bpe_50k.json", texts).items():
        ids, at = np.append(ids, np.uint32(0)).astype("<u4"), 0
        found = sorted(pieces[k], key=lambda r: r.piece)
        assert len(found) == -(-len(ids) // 2048) and all(r.length == 2048 for r in found[1:])
        for r in found:
            assert (r.start, r.ids_crc32) == (at, zlib.crc32(ids[at : at + r.length].tobytes()))
            at += r.length
        assert at == len(ids)
    for row in sequences.values():
        assert [offset for offset, _ in sorted(row)] == [0, *np.cumsum([length for _, length in sorted(row)])[:-1]]
        assert sum(length for _, length in row) <= 2048


def test_digests_of_texts(spark, source, texts):
    for r in queries.exact_duplicate_documents(spark, source).collect():
        assert r.text_sha256 == hashlib.sha256("".join(c for c in texts[r.doc_id] if c not in " \t\n\x0b\x0c\r").encode()).hexdigest()
    for r in queries.without_repeated_passages(spark, source).where("n_removed = 0").collect():
        words = texts[r.doc_id].encode().split()
        assert (r.n_words, r.kept_sha256) == (len(words), hashlib.sha256(b" ".join(words)).hexdigest())


def test_held_out_documents(spark, source, texts):
    """Whole results, stable splits, and languages that are right where they were not learned from."""
    languages = queries.document_languages(spark, source).join(queries.documents(spark, source).select("doc_id", "lang"), "doc_id").collect()
    assert len(languages) == len(texts) and all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in languages)
    judged = [r.lang == r.lang_pred for r in languages if r.held_out and r.lang and r.lang_pred != "und"]
    assert sum(judged) >= 0.95 * len(judged) > 0
    scores = queries.text_scores(spark, source)
    assert scores.columns == ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 7 == 2) for r in scores.collect())
