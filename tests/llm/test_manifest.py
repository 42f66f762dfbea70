"""Merkle proofs against a tree built by recursion; all rows are made up here."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from strata.llm.manifest import field_digest, folded_root, proof_digest, prove_leaves


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def grow(leaves, arity):
    """The root over (digest, ids below), with the siblings of every leaf added to ``proofs``."""
    proofs = {key: [] for _, keys in leaves for key in keys}
    while len(leaves) > 1:
        runs = [leaves[i:i + arity] for i in range(0, len(leaves), arity)]
        for run in runs:
            for k, (_, keys) in enumerate(run):
                for key in keys:
                    proofs[key].append(("".join(d for d, _ in run[:k]), "".join(d for d, _ in run[k + 1:])))
        leaves = [(digest(*[d for d, _ in run]), [key for _, keys in run for key in keys]) for run in runs]
    return leaves[0], proofs


@pytest.mark.parametrize("arity, sizes", [(3, {None: 1, "a": 40, "b": 3, "é": 10, "z": 2}), (2, {"x": 9}), (3, {None: 1})])
def test_proofs_match_a_tree_grown_level_by_level(spark, arity, sizes):
    rows = [(i * 7 % 101, source, f"{source}{i}", "mine") for source, n in sizes.items() for i in range(n)]
    leaves = (spark.createDataFrame(rows, "doc_id long, source string, text string, root string").repartition(4)
              .withColumn("leaf", field_digest("doc_id", "text")))
    found = prove_leaves(leaves, arity).withColumns({"folded": folded_root(), "digest": proof_digest()}).collect()
    subroots, lower = [], {}
    for source in sorted(sizes, key=lambda s: (s is not None, (s or "").encode())):
        mine = sorted(row for row in rows if row[1] == source)
        top, proofs = grow([(digest(f"{len(str(i))}:{i}{len(t.encode())}:{t}"), [(source, i)]) for i, _, t, _ in mine], arity)
        subroots.append(top)
        lower |= {key: (top[0], proof) for key, proof in proofs.items()}
    (root, _), upper = grow(subroots, arity)
    assert len(found) == len(rows)
    for row in found:
        subroot, proof = lower[row.source, row.doc_id]
        proof = proof + upper[row.source, row.doc_id]
        assert (row.subroot, row.root, row.folded) == (subroot, root, root)
        assert [tuple(step) for step in row.proof] == proof
        assert row.digest == digest(*[left + right for left, right in proof])


def test_a_changed_leaf_fails_and_equal_rows_agree(spark):
    rows = [(1, None, None), (1, None, None), (2, "", "x"), (3, "s", ""), (4, "s", None)]
    leaves = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumns(
        {"leaf": field_digest("doc_id", "source", "text"), "changed": F.sha2(F.lit("changed"), 256)})
    found = prove_leaves(leaves).withColumns({"folded": folded_root(), "wrong": folded_root("changed")}).collect()
    assert len(found) == 5 and len({row.leaf for row in found}) == 4
    assert all(row.folded == row.root != row.wrong for row in found)


def test_an_empty_table_stays_empty(spark):
    assert prove_leaves(spark.createDataFrame([], "doc_id long, source string, leaf string")).collect() == []
