"""Token links against a plain merge of both libraries' tokens, byte by byte."""

import os
import random
from collections import Counter
from functools import partial

import numpy as np
import pytest

from edumetry.llm.alignment import Rows, align, align_vocabularies, byte_level_vocabulary, piece_vocabulary, product

DIR = os.environ["TOKENIZER_DIR"]
PATHS = f"{DIR}/byte_bpe_50k.json", f"{DIR}/piece_bpe_32k.model"
ODD_TEXTS = [
    None, "", " ", "a ", " a  b \n  c\n d ", "x\u2581y", "<|endoftext|> <s> <unk> <0x0A>", "tokenisation of internationalised words", "\u65e5\u672c\u8a9e \U0001f600\U0001f600",
    "a" * 3000, "\r\n\r\n x;\r\n", "e\u0301 \u00bd\xa0\u3000z", "1234567 12:34", "\0", "a\u2581 b", "\t\tif x:\n\t\t\treturn  y",
]


def invented_texts():
    """Made-up words, odd texts and repeated ones."""
    random.seed(6)
    words = ["".join(random.choices("aeinorst", k=random.randint(1, 9))) for _ in range(200)]
    return [" ".join(random.choices(words, k=40)) for _ in range(30)] + ODD_TEXTS + ["the same text"] * 5


@pytest.fixture(scope="module")
def expected():
    from tokenizers import Tokenizer

    library, (a, b) = Tokenizer.from_file(PATHS[0]), (byte_level_vocabulary(PATHS[0]), piece_vocabulary(PATHS[1]))
    library.encode_special_tokens = True
    found = []
    for text in invented_texts():
        ids = library.encode(f" {text}", add_special_tokens=False).ids if text else [], b.encode(text) if text else []
        spelled = [b"".join(v.tokens[i] for i in side) for v, side in zip((a, b), ids, strict=True)]
        if not text or spelled != [f" {text}".encode()] * 2:
            found.append(([], [], [], []))
            continue
        covers = [[k for k, i in enumerate(side) for _ in v.tokens[i]] for v, side in zip((a, b), ids, strict=True)]
        links = sorted(set(zip(*covers, strict=True)))
        groups, first = [], (0, 0)
        for at in range(1, len(covers[0]) + 1):
            if at == len(covers[0]) or (covers[0][at - 1] != covers[0][at] and covers[1][at - 1] != covers[1][at]):
                last = covers[0][at - 1] + 1, covers[1][at - 1] + 1
                groups.append((ids[0][first[0] : last[0]], ids[1][first[1] : last[1]]))
                first = last
        found.append((*ids, groups, [(ids[0][x], ids[1][y]) for x, y in links]))
    return found


@pytest.mark.parametrize("block_characters", [300, 1_000_000])
def test_links_of_all_texts(spark, expected, block_characters):
    docs = spark.createDataFrame([(k, text, -1) for k, text in enumerate(invented_texts())], "doc_id long, text string, id long")
    rows = align_vocabularies(docs, partial(byte_level_vocabulary, PATHS[0]), partial(piece_vocabulary, PATHS[1]), block_characters=block_characters).collect()
    counts, most = Counter(link for *_, links in expected for link in links), Counter()
    for (_, second), n in counts.items():
        most[second] = max(most[second], n)
    assert len(rows) == len(expected)
    for row in rows:
        a, b, groups, links = expected[row.id]
        assert (row.n_a, row.n_b, row.n_groups, row.n_links) == (len(a), len(b), len(groups), len(links))
        assert row.value == ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        assert row.n_group_links == sum(len(x) * len(y) for x, y in groups)
        assert row.n_best == sum(counts[link] == most[link[1]] for link in links)
        assert row.count_sum == sum(counts[link] for link in links)


def test_sparse_product():
    rng = np.random.default_rng(1)
    left, right = rng.random((6, 9)) < 0.4, rng.random((9, 5)) < 0.4
    a, b = (Rows(np.concatenate(([0], np.cumsum(m.sum(1)))), np.nonzero(m)[1]) for m in (left, right))
    whole = left.astype(int) @ right.astype(int)
    rows, columns, values = product(a, b, 5)
    assert (np.array([rows, columns]) == np.nonzero(whole)).all() and (values == whole[rows, columns]).all()
    assert (b.sums(np.arange(5)) == right @ np.arange(5)).all()


def test_links_within_groups():
    a, b = byte_level_vocabulary(PATHS[0]), piece_vocabulary(PATHS[1])
    words = ["tokenisation", "internationalised", "x"]
    found = align([a.encode(f" {w}") for w in words], [b.encode(w) for w in words], a, b)
    left, right, _ = found.group_links()
    pairs = {(x, y) for x, g in enumerate(found.a_groups) for y, h in enumerate(found.b_groups) if g == h}
    assert set(zip(left.tolist(), right.tolist(), strict=True)) == pairs and found.group_link_counts().sum() == len(pairs)
    assert {(x, y) for x, y, _ in zip(*found.overlaps(), strict=True)} <= pairs


def test_no_rows(spark):
    nothing = spark.createDataFrame([], "doc_id long, text string")
    assert align_vocabularies(nothing, partial(byte_level_vocabulary, PATHS[0]), partial(piece_vocabulary, PATHS[1])).count() == 0
