"""Merkle manifest of a dataset, with an inclusion proof for every row.

Rows are leaves, hashed per group (a source), and the groups' roots are hashed into
one root. Proofs are gathered by pointer jumping: every node starts with its
siblings and a pointer to its parent, and each self-join doubles how far the
pointers reach and joins the siblings met on the way.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.storage import stored

#: A node's place is its level times this number plus its index in the level.
LEVEL = 1 << 56
#: The tree over the roots of all groups; the groups' own trees are numbered from 0.
TOP = -1


def field_digest(*columns: str) -> Column:
    """SHA-256 of the columns in turn: ``-`` for null, else the UTF-8 length, a colon and the value."""
    texts = [F.col(column).cast("string") for column in columns]
    return F.sha2(F.concat(*[F.when(text.isNull(), "-").otherwise(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text))
                             for text in texts]), 256)


def numbered(rows: DataFrame, order: list[Column], index: str, name: str) -> DataFrame:
    """Add a gapless ``index`` from 0 in the given order. Each task numbers its own range of the sorted rows."""
    placed = stored(rows.orderBy(*order).withColumn("_at", F.monotonically_increasing_id()), name)
    task = F.shiftright("_at", 33)
    # One row per task of the sort.
    counts = placed.groupBy(task.alias("_task")).agg(F.count("*").alias("_rows"))
    before = counts.select("_task", (F.sum("_rows").over(Window.orderBy("_task")) - F.col("_rows")).alias("_before"))
    return (placed.join(F.broadcast(before), task == F.col("_task"))
            .withColumn(index, F.col("_before") + F.col("_at").bitwiseAND((1 << 33) - 1)).drop("_at", "_task", "_before"))


def _hash_level(nodes: DataFrame, arity: int, name: str) -> DataFrame:
    """The parents of nodes (tree, i, n, digest), with their members; n is the number of nodes in the tree's level."""
    members = F.array_sort(F.collect_list(F.struct(F.col("i").alias("at"), *[c for c in nodes.columns if c not in ("tree", "i", "n")])))
    parents = nodes.groupBy("tree", F.expr(f"i div {arity}").alias("i"), F.expr(f"(n + {arity - 1}) div {arity}").alias("n")).agg(
        members.alias("members"))
    return stored(parents.withColumn("digest", F.sha2(F.array_join("members.digest", ""), 256)), name)


def _links(parents: DataFrame, level: int) -> DataFrame:
    """Each member's place, its parent's place, and its siblings as a first segment of its proof."""
    digests = F.col("members.digest")
    up_is_root = F.col("n") == 1
    return parents.select(
        "tree", F.posexplode("members").alias("_k", "member"), "i", "n", digests.alias("_all")).select(
        "tree", (F.lit(level * LEVEL) + F.col("member.at")).alias("place"), "member",
        # The root of a group's tree is a leaf of the top tree.
        F.when(up_is_root & (F.col("tree") != TOP), F.lit(TOP)).otherwise(F.col("tree")).cast("long").alias("up_tree"),
        F.when(up_is_root & (F.col("tree") != TOP), F.col("tree")).otherwise(F.lit((level + 1) * LEVEL) + F.col("i")).alias("up_place"),
        F.array(F.struct(F.array_join(F.slice("_all", F.lit(1), F.col("_k")), "").alias("left"),
                         F.array_join(F.slice("_all", F.col("_k") + 2, F.size("_all")), "").alias("right"))).alias("proof"))


def _jump(nodes: DataFrame, ahead: DataFrame) -> DataFrame:
    """Move pointers on to where the nodes that they point at point, and join the siblings met."""
    ahead = ahead.select(F.col("tree").alias("_tree"), F.col("place").alias("_place"), F.col("up_tree").alias("_up_tree"),
                         F.col("up_place").alias("_up_place"), F.col("proof").alias("_proof"))
    joined = nodes.join(ahead, (F.col("up_tree") == F.col("_tree")) & (F.col("up_place") == F.col("_place")), "left")
    return joined.withColumns({
        "proof": F.when(F.col("_proof").isNull(), F.col("proof")).otherwise(F.concat("proof", "_proof")),
        "up_tree": F.coalesce("_up_tree", "up_tree"), "up_place": F.coalesce("_up_place", "up_place"),
    }).select(*nodes.columns)


def prove_leaves(leaves: DataFrame, arity: int = 3) -> DataFrame:
    """Add subroot, root and proof to leaves (doc_id, source, leaf, other columns).

    Within a source, leaves ascend by doc_id, and every ``arity`` neighbours become
    their parent until one is left, the subroot. Subroots, ordered by source with
    null first, become the root in the same way. ``proof`` lists, from the leaf
    to the root, the joined digests of the siblings on its ``left`` and ``right``.

    Rows with equal doc_id are ordered by their digest. Other columns stay; those named
    subroot, root and proof are replaced. An empty table stays empty.
    """
    leaves = leaves.drop("subroot", "root", "proof")
    rows = numbered(leaves.select("source", "doc_id", "leaf", F.struct(*leaves.columns).alias("row")),
                    [F.col("source").asc_nulls_first(), F.col("doc_id").asc_nulls_first(), F.col("leaf")], "at", "manifest-leaves")
    sources = stored(numbered(rows.groupBy("source").agg(F.min("at").alias("first"), F.count("*").alias("n")),
                              [F.col("source").asc_nulls_first()], "tree", "manifest-order"), "manifest-sources")
    most, trees = sources.agg(F.max("n"), F.count("*")).first()
    sources = sources.withColumnRenamed("source", "_source")
    nodes = rows.join(sources, F.col("source").eqNullSafe(F.col("_source"))).select(
        "tree", (F.col("at") - F.col("first")).alias("i"), "n", F.col("leaf").alias("digest"), "row")

    alone = stored(nodes.filter("n = 1"), "manifest-single")
    roots, links, level = [alone.select("tree", "digest")], [], 0
    nodes, most = nodes.filter("n > 1"), most or 0
    while most > 1:
        parents = _hash_level(nodes, arity, "manifest-level")
        links.append(_links(parents, level))
        roots.append(parents.filter("n = 1").select("tree", "digest"))
        nodes = parents.filter("n > 1").select("tree", "i", "n", "digest")
        most, level = -(-most // arity), level + 1
    subroots = stored(reduce(DataFrame.unionAll, roots), "manifest-subroots")
    nodes = subroots.select(F.lit(TOP).cast("long").alias("tree"), F.col("tree").alias("i"), F.lit(trees).alias("n"), "digest")
    top, height = [], 0
    while trees > 1:
        nodes = _hash_level(nodes, arity, "manifest-top")
        top.append(_links(nodes, height))
        nodes = nodes.select("tree", "i", "n", "digest")
        trees, height = -(-trees // arity), height + 1
    root = nodes.first()

    kept = ["tree", "row", "up_tree", "up_place", "proof"]
    proven = alone.select("tree", "row", F.lit(TOP).cast("long").alias("up_tree"), F.col("tree").alias("up_place"),
                          F.array().cast("array<struct<left: string, right: string>>").alias("proof"))
    if links:
        proven = proven.unionAll(links[0].withColumn("row", F.col("member.row")).select(*kept))
    if links[1:] + top:
        ahead = reduce(DataFrame.unionAll, [table.drop("member") for table in links[1:] + top])
        reach, longest = 1, level + height
        while reach <= longest:
            ahead = stored(ahead, "manifest-pointers")
            proven = _jump(proven, ahead)
            reach *= 2
            # Only nodes at a multiple of the new reach are still pointed at, and those of the top tree.
            ahead = _jump(ahead, ahead).filter((F.col("tree") == TOP) | (F.shiftright("place", 56) % reach == 0))
    subroots = subroots.select(F.col("tree").alias("_tree"), F.col("digest").alias("subroot"))
    return proven.join(subroots, F.col("tree") == F.col("_tree")).select(
        "row.*", "subroot", F.lit(root.digest if root else None).cast("string").alias("root"), "proof")


def folded_root(leaf: str = "leaf", proof: str = "proof") -> Column:
    """The root that follows from a leaf's digest and its proof; it differs from the true one if the leaf does."""
    return F.aggregate(proof, F.col(leaf), lambda digest, step: F.sha2(F.concat(step["left"], digest, step["right"]), 256))


def proof_digest(proof: str = "proof") -> Column:
    """SHA-256 of all sibling digests of a proof."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), ""), 256)
