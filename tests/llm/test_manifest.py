"""Proofs of every row against a tree that is built here in plain Python."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from edumetry.llm.manifest import dataset_manifest, leaf_digest, missing_nodes, proofs

SCHEMA = "doc_id long, lang string, text string, id long, tree string"


def joined(*texts):
    return sha256("".join(texts).encode()).hexdigest()


def levels(nodes):
    found = [nodes]
    while len(found[-1]) > 1:
        found.append([joined(*found[-1][k : k + 2]) for k in range(0, len(found[-1]), 2)])
    return found


def beside(tree, position):
    for nodes in tree[:-1]:
        yield from nodes[position ^ 1 : (position ^ 1) + 1]
        position >>= 1


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def invented_rows():
    """Made-up rows: groups of several sizes, one without a name, missing and shared ids, repeated rows."""
    rows = [(k, lang, f"text {k} ü") for lang, n in (("en", 37), ("de", 8), ("é", 1), (None, 5)) for k in range(n)]
    return [*rows, (None, "en", "no id"), (3, "en", None), (3, "en", "text 3 ü"), (99, "de", "")]


@pytest.fixture(scope="module")
def manifest(spark):
    docs = spark.createDataFrame([(*row, -1, "other") for row in invented_rows()], SCHEMA)
    changed = F.when(F.col("doc_id") % 5 == 0, leaf_digest(F.col("doc_id"), F.col("lang"), F.concat("text", F.lit("!"))))
    return dataset_manifest(docs, leaf_digest(F.col("doc_id"), F.col("lang"), F.col("text")), changed, block_levels=2)


@pytest.fixture(scope="module")
def expected():
    groups = {}
    for id_, lang, text in invented_rows():
        groups.setdefault(lang, []).append((id_ is not None, id_ or 0, joined(field(id_), field(lang), field(text)), id_))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [levels([leaf for *_, leaf, _ in sorted(groups[g])]) for g in names]
    top = levels([tree[-1][0] for tree in trees])
    rows = []
    for k, (name, tree) in enumerate(zip(names, trees, strict=True)):
        for position, (*_, leaf, id_) in enumerate(sorted(groups[name], key=lambda r: r[:3])):
            proof = joined(*beside(tree, position), *beside(top, k))
            rows.append((id_, leaf, tree[-1][0], top[-1][0], proof, id_ is None or id_ % 5 != 0))
    return rows


def test_proofs_of_all_rows(manifest, expected):
    rows = proofs(*manifest, block_levels=2).collect()
    def key(row):
        return tuple(str(x) for x in row)

    assert sorted([(r.id, r.leaf, r.subroot, r.root, r.proof_sha256, r.verified) for r in rows], key=key) == sorted(expected, key=key)
    assert all((r.folded_root == r.root) == r.verified for r in rows)


def test_proofs_of_a_few_rows(manifest, expected):
    leaves, nodes = manifest
    rows = proofs(leaves.where("id % 7 = 4"), nodes, block_levels=2).collect()
    assert sorted((r.id, r.leaf, r.proof_sha256) for r in rows) == sorted((r[0], r[1], r[4]) for r in expected if r[0] is not None and r[0] % 7 == 4)


def test_fewest_nodes():
    assert missing_nodes([2, 3], 8) == [(1, 0), (2, 1), (3, 0)]
    assert missing_nodes(range(5), 5) == [(3, 0)]
    assert missing_nodes([4], 5) == [(2, 0), (3, 0)]
    assert missing_nodes([0], 1) == [(0, 0)]


def test_one_row_and_none(spark):
    docs = spark.createDataFrame([(1, "en", "a", 0, "")], SCHEMA)
    leaf = leaf_digest(F.col("text"))
    (row,) = proofs(*dataset_manifest(docs, leaf)).collect()
    assert row.leaf == row.subroot == row.root == row.folded_root == joined("1:a") and row.proof_sha256 == joined()
    assert proofs(*dataset_manifest(docs.limit(0), leaf)).count() == 0
