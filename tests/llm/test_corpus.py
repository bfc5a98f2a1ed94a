"""Each operator against a brute-force version on small invented documents, odd rows included."""

import math
import os
import random
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from edumetry.llm import quality
from edumetry.llm.byte_pairs import byte_pairs
from edumetry.llm.exact_duplicates import exact_duplicates
from edumetry.llm.language import identify_languages, language_profiles
from edumetry.llm.language_model import _add_up, score_texts
from edumetry.llm.near_duplicates import near_duplicates, shingles
from edumetry.llm.nearest import top_inner_products
from edumetry.llm.packing import best_fit, dominant_sets, pack_pieces
from edumetry.llm.quality import BAD, FEATURES, GOOD, distinct_share, score_quality, votes
from edumetry.llm.repeated_passages import remove_repeated_passages
from edumetry.llm.slices import pack, pack_sorted, slice_runs, unpack
from edumetry.llm.storage import saved
from edumetry.llm.token_files import pack_ids, read_token_files, unpack_ids, write_token_files
from edumetry.llm.tokens import byte_level_encoder, word_encoder

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id long, size long"
DIR = os.environ["TOKENIZER_DIR"]
ODD_TEXTS = ["", "  ", " a  b\n\n c ", "x<|endoftext|>y <|endoftext|> z", "a\u0301 \u0301b", "a\x1cb!!\x1c \xa0 b\x85 c",
             "don't we're 12345 \xbd \u03a9\u03c3\u03c2", "\tdef f(x):\n    return  x\n", "\u65e5\u672c \U0001f600", "a" * 3000, "a\n b \n\n  c\t d"]


def invented_texts():
    """Made-up prose with copies, near copies and shared passages."""
    random.seed(7)
    words = ["".join(random.choices("abcdefgh", k=random.randint(1, 6))) for _ in range(400)]
    texts = [" ".join(random.choices(words, k=random.randint(1, 150))) for _ in range(120)]
    passage = " ".join(random.choices(words, k=40))
    for k in range(40):
        copy = random.choice(texts[:20]).split()
        copy[random.randrange(len(copy))] = "changed"
        texts += [" ".join(copy), texts[k] + " ", f"{texts[k]} {passage}"]
    return texts + ["", None, "one", "One", " \n"] + [texts[3]] * 30 + ["long " * 20_000]


@pytest.fixture(scope="module")
def docs(spark):
    texts = invented_texts()
    return saved(spark.createDataFrame([(k, t, "en" if k % 3 else None, None, None, -k, None) for k, t in enumerate(texts)], SCHEMA), "test-documents")


@pytest.fixture(scope="module")
def texts():
    return [t or "" for t in invented_texts()]


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_duplicates(docs, texts):
    groups = {}
    for k, text in enumerate(texts):
        groups.setdefault("".join(text.split()), []).append((-len(text), k))
    keep = {k: (min(g)[1], len(g)) for g in groups.values() for _, k in g}
    rows = exact_duplicates(docs).collect()
    assert {r.doc_id: (r.keep_id, r.group_size) for r in rows} == keep
    assert all(r.kept == (r.doc_id == r.keep_id) for r in rows)


def test_near_duplicates(docs, texts):
    sets = [set(shingles(t.encode(), 3).tolist()) for t in texts]
    least = list(range(len(sets)))
    changed = True
    pairs = [(a, b) for b in range(len(sets)) for a in range(b) if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in pairs:
            if least[a] != least[b]:
                least[a] = least[b] = min(least[a], least[b])
                changed = True
    rows = near_duplicates(docs, words=3, percent=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {k: (len(s), least[k]) for k, s in enumerate(sets)}


def test_repeated_passages(docs, texts):
    seen, expected = set(), {}
    for k, text in enumerate(texts):
        words, again = text.split(), set()
        for at in range(len(words) - 19):
            window = tuple(words[at : at + 20])
            if window in seen:
                again.update(range(at, at + 20))
            seen.add(window)
        expected[k] = (len(words), len(again), " ".join(w for at, w in enumerate(words) if at not in again))
    rows = remove_repeated_passages(docs, spacing=False).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in rows} == expected


def test_language_model(docs, texts):
    words = [[*t.lower().split(), None] for t in texts]
    counts = Counter(w for k, row in enumerate(words) if k % 7 for w in row)
    total, known = sum(counts.values()), len(counts)
    for r in score_texts(docs, F.col("doc_id") % 7 != 0).collect():
        row = words[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(row), sum(counts[w] > 0 for w in row), total)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / (total + known + 1)) for w in row), rel_tol=1e-9)
        assert r.score < 0


def test_counts_beyond_32_bits():
    """Made-up counts of three blocks: sums stay exact where one number exceeds four thousand million."""
    keys, most = np.array([5, 9 << 40], np.uint64), np.array([0xFFFFFFFF, 1], np.uint32)
    asked = pa.table({"block": [0, 1, 2], "order": pa.array([0] * 3, pa.int32()), "slice": pa.array([0] * 3, pa.int32()), "keys": [pack_sorted(keys)] * 3, "counts": [pack(most)] * 3})
    assert [unpack(x, np.int64).tolist() for x in _add_up(asked)["counts"].to_pylist()] == [[3 * 0xFFFFFFFF, 3]] * 3


def test_slices_cover_all_keys():
    keys = np.sort(np.random.default_rng(3).integers(0, 1 << 64, 500, np.uint64))
    for slices in (1, 7, 100_000):
        runs = slice_runs(keys, slices)
        assert [a for _, a, _ in runs] + [500] == [0] + [b for _, _, b in runs] and len({k for k, _, _ in runs}) == len(runs) and runs[-1][0] < slices
    assert slice_runs(keys[:0], 5) == []


def test_encoders_agree_with_the_library():
    from tokenizers import Tokenizer

    texts = [*ODD_TEXTS, " " * 1_000_000 + "x", "Œuvre\x85DON'T\xa0½ 12", "ΟΔΟΣ İ \0 <|endoftext|>x", "e\u0301 \x1c字"]
    encode, pairs = byte_pairs(f"{DIR}/byte_bpe_50k.json")
    for name, encoder in (("byte_bpe_50k.json", byte_level_encoder), ("word_bpe_49k.json", word_encoder)):
        whole = [e.ids for e in Tokenizer.from_file(f"{DIR}/{name}").encode_batch(texts, add_special_tokens=False)]
        assert [np.frombuffer(ids, np.uint32).tolist() for ids in encoder(f"{DIR}/{name}")(texts)] == whole
        if encoder is byte_level_encoder:
            assert [np.frombuffer(ids, np.uint32).tolist() for ids in encode(texts)] == whole
            assert [pairs.decode(ids) for ids in encode(texts)] == texts


def test_token_files(docs, texts):
    ids = np.random.default_rng(0).integers(0, 1 << 13, 999).astype(np.uint32)
    assert (unpack_ids(pack_ids(ids, 13), 13, 999) == ids).all()
    path = f"{DIR}/word_bpe_49k.json"
    files = write_token_files(docs, lambda: word_encoder(path), 49_408, 2)
    rows = sorted(read_token_files(files, lambda ids: ids.tolist(), "array<long>").collect())
    expected = [[*np.frombuffer(row, np.uint32).tolist(), 2] for row in word_encoder(path)(texts)]
    assert [r.value for r in rows] == expected
    assert [r.start for r in rows] == [0, *np.cumsum([len(r) for r in expected])[:-1].tolist()]


def test_packing(spark):
    random.seed(3)
    counts = Counter(random.choices(range(1, 65), k=500))
    left = Counter(counts)
    plan = dominant_sets(left, 64)
    plan += best_fit(left, 64)
    assert all(sum(length * n for length, n in pattern) <= 64 for pattern, _ in plan)
    pieces = saved(spark.createDataFrame([(k, length) for k, length in enumerate(counts.elements())], "doc_id long, length long"), "test-pieces")
    sequences = {}
    for r in pack_pieces(pieces, 64, ["doc_id"]).collect():
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert sum(map(len, sequences.values())) == 500 and len(sequences) == sum(n for _, n in plan)
    for row in sequences.values():
        at = 0
        for offset, length in sorted(row):
            assert offset == at
            at += length
        assert at <= 64


def test_packing_fixes_sets_of_three():
    """Fixed sets leave a rest that still allows a best packing."""
    assert dominant_sets(Counter((5, 3, 2)), 10) == [(((5, 1), (3, 1), (2, 1)), 1)]

    @cache
    def fewest(pieces, rooms=()):
        if not pieces:
            return len(rooms)
        first, rest = pieces[0], pieces[1:]
        fits = {k for k in rooms if k >= first}
        return min(fewest(rest, tuple(sorted([*rooms, 20 - first]))), *(fewest(rest, tuple(sorted([*rooms[: rooms.index(k)], *rooms[rooms.index(k) + 1 :], k - first]))) for k in fits), 99)

    random.seed(4)
    for _ in range(300):
        counts = Counter(random.choices(range(3, 15), k=8))
        left = Counter(counts)
        fixed = sum(times for _, times in dominant_sets(left, 20))
        assert fixed + fewest(tuple(sorted(left.elements(), reverse=True))) == fewest(tuple(sorted(counts.elements(), reverse=True)))


def test_nearest_vectors(spark):
    random.seed(5)
    vectors = [[random.gauss(0, 1) for _ in range(8)] for _ in range(300)] + [[0.5] * 8] * 40 + [None, [float("nan")] * 8, [None] * 8]
    rows = top_inner_products(spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>"), F.col("vec_id") % 20 == 0, top=5).collect()
    whole = np.floor(np.array(vectors[:340], np.float32).astype(float) * 64)
    for query in range(0, 340, 20):
        scores = whole @ whole[query]
        expected = sorted((-s, k) for k, s in enumerate(scores) if k != query)[:5]
        assert sorted((r["rank"], -r.score, r.vec_id) for r in rows if r.query_id == query) == [(n + 1, *e) for n, e in enumerate(expected)]


def test_languages_and_quality(spark):
    """Held-out accuracy on two invented languages, and junk against prose."""
    random.seed(1)
    prose = {lang: [" ".join("".join(random.choices(letters, k=5)) for _ in range(60)) + "." for _ in range(60)] for lang, letters in (("aa", "abcdefg"), ("bb", "efghijklm"))}
    rows = [(k, text, lang) for k, (lang, text) in enumerate((lang, text) for lang, texts in prose.items() for text in texts)]
    docs = spark.createDataFrame([*rows, (999, "12 !", "aa"), (1000, None, None)], "doc_id long, text string, lang string")
    found = {r.doc_id: r.lang_pred for r in identify_languages(docs, language_profiles(docs.where("doc_id % 2 = 0"))).collect()}
    assert [found[k] for k, _, _ in rows] == [lang for _, _, lang in rows] and found[999] == found[1000] == "und"
    junk = spark.createDataFrame([(2000 + k, " ".join(["%%## $$"] * 50), None) for k in range(10)], docs.schema)
    kept = {r.doc_id: r.kept for r in score_quality(docs.where("doc_id < 999").union(junk)).collect()}
    assert all(kept[k] == (k < 999) for k in kept)


def test_other_scripts_are_judged_by_characters():
    """Made-up sentences in four scripts get no objection, and a closing danda ends a sentence like a full stop."""
    hindi = "सुबह की धूप में गाँव का बाजार धीरे धीरे जाग रहा था। किसान अपनी सब्जियाँ लेकर आए और बच्चों ने पेड़ के नीचे खेलना शुरू किया।"
    russian = "Утром над рекой поднялся густой туман, и рыбаки долго не могли найти свои лодки. Потом выглянуло солнце, и дети побежали на берег."
    greek = "Το πρωί ο ήλιος φώτισε τα σπίτια του χωριού και οι ψαράδες γύρισαν στο λιμάνι. Τα παιδιά έτρεξαν στην παραλία."
    arabic = "في الصباح أشرقت الشمس على القرية وخرج الفلاحون إلى الحقول. لعب الأطفال قرب النهر وجلس الشيخ تحت الشجرة. هل يعود المسافر قبل المساء؟"
    for text in (hindi, russian, greek, arabic):
        assert BAD not in votes(text.encode())
    assert FEATURES["था।".encode()] & 0xFFFFFFFF == FEATURES["была.".encode()] & 0xFFFFFFFF


def test_repetition_is_judged_over_the_whole_text():
    """Made-up words: prose before repeated lines, and repeated lines before prose."""
    random.seed(2)
    prose = ["".join(random.choices("abcdefgh", k=5)) for _ in range(1500)]
    lines = prose[:10] * 150
    assert votes(" ".join(prose[:100] + lines).encode())[3] == BAD
    assert votes(" ".join(lines[:100] + prose).encode())[3] == GOOD
    for words in (prose[:7], lines[:130], random.choices(prose[:60], k=450)):
        runs = [words[k : k + 100] for k in range(max(1, len(words) - 99))]
        assert math.isclose(distinct_share(words), np.mean([len(set(r)) / len(r) for r in runs]))


def test_quality_learns_from_a_bounded_sample(spark, monkeypatch):
    """Rows without an id, and copies of one row, stay within the limit."""
    sizes = []
    monkeypatch.setattr(quality, "fit_scorer", lambda rows, labels: sizes.append(len(rows)) or np.zeros(quality.BUCKETS + 1))
    for texts in ([f"text {k}" for k in range(400)], ["text"] * 400):
        docs = spark.createDataFrame([(None, text) for text in texts], "doc_id long, text string")
        assert score_quality(docs, sample_rows=100).count() == 400
    assert 50 < sizes[0] <= 100 and sizes[1] <= 100


def test_empty_tables(spark, nothing):
    for result in (exact_duplicates(nothing), near_duplicates(nothing), remove_repeated_passages(nothing), score_texts(nothing, F.lit(True)),
                   identify_languages(nothing, language_profiles(nothing)), score_quality(nothing)):
        assert result.count() == 0


def test_pipeline_stages_keep_the_columns(spark, docs):
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = saved(stage(spark, docs, ""), "test-stage")
        assert kept.columns == docs.columns and 0 < kept.count() <= docs.count(), name
        docs = kept
    assert corpus_pipeline.packed(spark, docs, "").count() >= docs.count()


def test_pipeline_ignores_clashing_columns(spark, docs):
    """Extra columns under the names that stages use inside come through unchanged."""
    clashing = ["left", "lang_pred", "_document_row", "kept", "n_words", "score", "keep_id"]
    docs = saved(docs.withColumns({name: F.concat(F.lit(name), F.col("doc_id")) for name in clashing}), "test-clashing")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns, docs = docs.columns, saved(stage(spark, docs, ""), "test-stage")
        assert docs.columns == columns and docs.count() > 0, name
        assert docs.where(" OR ".join(f"`{c}` <> concat('{c}', doc_id)" for c in clashing)).count() == 0, name
    assert corpus_pipeline.packed(spark, docs, "").count() >= docs.count()


def test_pipeline_keeps_documents_with_shared_or_missing_ids(spark):
    """Made-up prose: every text differs, so every row stays."""
    random.seed(8)
    texts = [" ".join("".join(random.choices("abcdefgh", k=4)) for _ in range(60)) for _ in range(12)]
    docs = saved(spark.createDataFrame([((None, 5, k)[k % 3], text, "en", None, None, k, None) for k, text in enumerate(texts)], SCHEMA), "test-ids")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = saved(stage(spark, docs, ""), "test-stage")
        assert sorted(r.text for r in docs.collect()) == sorted(texts), name


def test_pipeline_keeps_texts_if_no_language_is_known(spark):
    docs = spark.createDataFrame([(k, text, None, None, None, k, None) for k, text in enumerate(["One text.", "\u65e5\u672c", "12 !", "", None])], SCHEMA)
    assert sorted(r.doc_id for r in corpus_pipeline.in_a_known_language(spark, docs, "").collect()) == [0, 1]
