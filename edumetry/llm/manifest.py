"""Merkle manifest of a dataset: one root digest that vouches for every document.

Documents are leaves. Those of each group, such as a language, form a binary tree
in the order of their ids, and the roots of the groups form one more tree. A proof
lists the digests beside the way from a leaf to the root. Proofs are made for whole
blocks of leaves at once: a block works out the fewest nodes that it lacks, fetches
these with one join, derives what lies between and spells out each proof by itself.
"""

from __future__ import annotations

from collections.abc import Iterable
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edumetry.llm.storage import saved

#: A block holds two to the power of this many leaves.
BLOCK_LEVELS = 12
#: Number of the tree over the groups; the groups' own trees count from 0.
TOP = -1
NODES = "tree long, size long, level int, position long, digest string"
PROOFS = "id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"


def leaf_digest(*fields: Column) -> Column:
    """Lower-case hex SHA-256 of a row: every field with its length in bytes, null as a dash."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*[F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts]), 256)


def joined(*digests: str) -> str:
    return sha256("".join(digests).encode()).hexdigest()


def height(size: int) -> int:
    """Levels above the leaves of a tree; one leaf alone is its own root."""
    return (size - 1).bit_length()


def in_order(rows: DataFrame, groups: list[str], order: list[str]) -> DataFrame:
    """``rows`` with their ``position`` in their group, from 0, and the group's ``size``.

    Rows are sorted over all tasks, and each task's rows of a group are counted, so a
    group may hold most of the table.
    """
    ordered = rows.repartitionByRange(*groups, *order).sortWithinPartitions(*groups, *order)
    ordered = saved(ordered.withColumn("_place", F.monotonically_increasing_id()), "in-order").withColumn("_part", F.shiftrightunsigned("_place", 33))
    group = Window.partitionBy(*groups)
    earlier = F.sum("_rows").over(group.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    runs = ordered.groupBy(*groups, "_part").agg(F.min("_place").alias("_first"), F.count("*").alias("_rows"))
    runs = runs.select(*[F.col(g).alias(f"_{g}") for g in groups], F.col("_part").alias("_run"), (F.coalesce(earlier, F.lit(0)) - F.col("_first")).alias("_shift"), F.sum("_rows").over(group).alias("size"))
    same = [F.col("_part") == F.col("_run"), *[F.col(g).eqNullSafe(F.col(f"_{g}")) for g in groups]]
    return ordered.join(runs, same).select(*rows.columns, (F.col("_place") + F.col("_shift")).alias("position"), "size")


def _block(block_levels: int) -> Column:
    return F.shiftright("position", block_levels).alias("block")


def _climb(level: int, highest: int):
    """From a block of nodes of one ``level`` to the nodes above it, up to the ``highest``."""

    def of(block: pa.Table) -> pa.Table:
        block = block.sort_by("position")
        tree, size, first, nodes = block["tree"][0].as_py(), block["size"][0].as_py(), block["position"][0].as_py(), block["digest"].to_pylist()
        rows = []
        for up in range(level + 1, min(highest, height(size)) + 1):
            nodes, first = [joined(*nodes[k : k + 2]) for k in range(0, len(nodes), 2)], first // 2
            rows += [(tree, size, up, first + k, node) for k, node in enumerate(nodes)]
        kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.string())
        names = ["tree", "size", "level", "position", "digest"]
        return pa.table([pa.array([row[k] for row in rows], kind) for k, kind in enumerate(kinds)], names=names)

    return of


def tree_nodes(leaves: DataFrame, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """All nodes of the trees whose ``leaves`` have ``tree``, ``size``, ``position`` and ``digest``.

    Two neighbours make a node of the next ``level``; the last makes one alone where their
    number is odd. Several levels are built at once, block by block.
    """
    rows = nodes = leaves.select("tree", "size", F.lit(0).alias("level"), "position", "digest")
    largest = leaves.agg(F.max("size")).first()[0] or 1
    for level in range(0, height(largest), block_levels):
        above = saved(rows.groupBy("tree", _block(block_levels)).applyInArrow(_climb(level, level + block_levels), NODES), "tree-nodes")
        nodes, rows = nodes.unionByName(above), above.where(F.col("level") == level + block_levels)
    return nodes


def missing_nodes(known: Iterable[int], size: int) -> list[tuple[int, int]]:
    """The fewest nodes (level, position) that lead from the ``known`` leaves to the root of a tree, and the root."""
    missing, level, known = [], 0, set(known)
    while size > 1:
        missing += [(level, k ^ 1) for k in sorted(known) if k ^ 1 not in known and k ^ 1 < size]
        known, size, level = {k >> 1 for k in known}, (size + 1) // 2, level + 1
    return [*missing, (level, 0)]


def derived(leaves: dict[int, str], fetched: dict[tuple[int, int], str], size: int) -> list[dict[int, str]]:
    """Every node between ``leaves`` and the root, by level and position, including the fetched ones."""
    levels, known = [], dict(leaves)
    for level in range(height(size) + 1):
        levels.append(known | {k: node for (at, k), node in fetched.items() if at == level})
        known = {k: joined(*[levels[-1][c] for c in (2 * k, 2 * k + 1) if c in levels[-1]]) for k in {k >> 1 for k in known}}
    return levels


def siblings(levels: list[dict[int, str]], position: int) -> list[tuple[bool, str | None]]:
    """For each level below the root: whether the node beside the way is on its left, and its digest if there is one."""
    return [(bool(position >> k & 1), nodes.get(position >> k ^ 1)) for k, nodes in enumerate(levels[:-1])]


def fold(leaf: str, proof: list[tuple[bool, str | None]]) -> str:
    """The root that a leaf and its proof lead to."""
    for left, node in proof:
        leaf = joined(leaf) if node is None else joined(node, leaf) if left else joined(leaf, node)
    return leaf


def _lacking(key: tuple, block: pa.Table) -> pa.Table:
    """The nodes that a block of leaves has to fetch: of its own tree, then of the one above."""
    tree, number = (part.as_py() for part in key)
    size, groups = (block[c][0].as_py() for c in ("size", "groups"))
    rows = [(tree, *node) for node in missing_nodes(block["position"].to_pylist(), size)] + [(TOP, *node) for node in missing_nodes([tree], groups)]
    of, level, position = zip(*rows, strict=True)
    return pa.table({"for_tree": [tree] * len(rows), "for_block": [number] * len(rows), "tree": of, "level": pa.array(level, pa.int32()), "position": position})


def _prove(block: pa.Table, fetched: pa.Table) -> pa.Table:
    tree, size, groups = (block[c][0].as_py() for c in ("tree", "size", "groups"))
    own, top = {}, {}
    for of, level, position, digest in zip(*[fetched[c].to_pylist() for c in ("tree", "level", "position", "digest")], strict=True):
        (top if of == TOP else own)[level, position] = digest
    subroot, root = own.pop((height(size), 0)), top.pop((height(groups), 0))
    levels = derived(dict(zip(block["position"].to_pylist(), block["digest"].to_pylist(), strict=True)), own, size)
    above = siblings(derived({tree: subroot}, top, groups), tree)
    rows = []
    for id_, position, leaf, claimed in zip(*[block[c].to_pylist() for c in ("id", "position", "digest", "claimed")], strict=True):
        proof = siblings(levels, position) + above
        found = fold(claimed or leaf, proof)
        rows.append((id_, leaf, subroot, root, joined(*[node for _, node in proof if node]), found, found == root))
    kinds = (pa.int64(), *[pa.string()] * 5, pa.bool_())
    names = ["id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    return pa.table([pa.array([row[k] for row in rows], kind) for k, kind in enumerate(kinds)], names=names)


def dataset_manifest(
    docs: DataFrame, leaf: Column, claimed: Column | None = None, group_col: str = "lang", id_col: str = "doc_id", block_levels: int = BLOCK_LEVELS
) -> tuple[DataFrame, DataFrame]:
    """Places all documents in their trees: the leaves, and the nodes of every level.

    ``leaf`` is the digest of a row. ``claimed``, if given, is the digest of a copy of the
    row that is to be checked, or null where there is none; it does not enter the trees.

    Leaves have ``id``, ``digest``, ``claimed``, their ``tree``, ``position`` and ``size`` of
    the tree, and the number of ``groups``. Nodes have ``tree``, ``size``, ``level``,
    ``position`` and ``digest``. Null groups and ids come first. Rows that share an id are
    ordered by digest, so repeated rows may change places without a change of the root. An
    empty table has neither leaves nor nodes. Columns that are not named are ignored.
    """
    rows = docs.select(
        F.col(group_col).alias("group"), F.col(id_col).cast("long").alias("id"), leaf.alias("digest"),
        (F.lit(None) if claimed is None else claimed).cast("string").alias("claimed"),
        F.monotonically_increasing_id().alias("row"),  # divides repeated rows over the tasks that sort
    )
    rows = saved(rows, "leaf-digests")
    trees = saved(in_order(rows.select("group").distinct(), [], ["group"]), "trees").select(
        F.col("group").alias("_group"), F.col("position").alias("tree"), F.col("size").alias("groups")
    )
    leaves = in_order(rows, ["group"], ["id", "digest", "row"]).join(trees, F.col("group").eqNullSafe(F.col("_group")))
    leaves = saved(leaves.select("id", "digest", "claimed", "tree", "position", "size", "groups"), "leaves")
    nodes = tree_nodes(leaves, block_levels)
    highest = F.when(F.col("size") == 1, 0).otherwise(F.length(F.bin(F.col("size") - 1)))
    roots = nodes.where((F.col("position") == 0) & (F.col("level") == highest))
    top = saved(roots.drop("size").join(trees, "tree"), "group-roots")
    top = top.select(F.lit(TOP).cast("long").alias("tree"), F.col("tree").alias("position"), F.col("groups").alias("size"), "digest")
    return leaves, nodes.unionByName(tree_nodes(top, block_levels))


def proofs(leaves: DataFrame, nodes: DataFrame, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Proves each of ``leaves``, which may be any part of those of a manifest with these ``nodes``.

    A block of leaves asks once for the fewest nodes that it cannot derive itself. Returns
    ``id``, ``leaf``, ``subroot`` (root of the group's tree), ``root``, ``proof_sha256`` (digest
    of the nodes beside the way, from the leaf up), ``folded_root`` (what the claimed digest,
    else the leaf, leads to) and ``verified`` (whether that is the root).
    """
    lacking = leaves.groupBy("tree", _block(block_levels)).applyInArrow(_lacking, "for_tree long, for_block long, tree long, level int, position long")
    fetched = saved(lacking.join(nodes.drop("size"), ["tree", "level", "position"]), "fetched-nodes")
    return leaves.groupBy("tree", _block(block_levels)).cogroup(fetched.groupBy("for_tree", "for_block")).applyInArrow(_prove, PROOFS)
