"""The corpus manifest against a plain recursive construction."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from astrolabe.llm import dataset_manifest as manifest


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def leaf(row, fields) -> str:
    return digest("".join("-" if row[f] is None else f"{len(str(row[f]).encode())}:{row[f]}" for f in fields))


def tree(leaves):
    """Root of a list of digests, and for each the sibling digests on its way there."""
    nodes, place, proofs = list(leaves), list(range(len(leaves))), [[] for _ in leaves]
    while len(nodes) > 1:
        for i, at in enumerate(place):
            run = range(at - at % 3, min(at - at % 3 + 3, len(nodes)))
            proofs[i] += [nodes[j] for j in run if j != at]
            place[i] = at // 3
        nodes = [digest("".join(nodes[j : j + 3])) for j in range(0, len(nodes), 3)]
    return nodes[0], proofs


def expected(rows, fields):
    first = lambda value: (value is not None, value if value is not None else 0)
    groups = {}
    for row in rows:
        groups.setdefault(row["source"], []).append((first(row["doc_id"]), leaf(row, fields), row))
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = [tree([x[1] for x in sorted(groups[s], key=lambda x: x[:2])]) for s in order]
    root, upper = tree([top for top, _ in trees])
    out = []
    for s, (top, proofs), above in zip(order, trees, upper):
        for (_, own, row), proof in zip(sorted(groups[s], key=lambda x: x[:2]), proofs):
            out.append((row["doc_id"], s, own, top, root, "".join(proof + above)))
    return sorted(out, key=str)


def found(frame):
    return sorted(((r.doc_id, r.source, r.leaf, r.subroot, r.root, "".join(a + b for a, b in zip(r.before, r.after))) for r in frame), key=str)


@pytest.mark.parametrize("levels", [1, 6])
def test_manifest_is_that_of_a_plain_tree(odd_docs, levels):
    fields = ["doc_id", "source", "lang", "text"]
    rows = manifest.dataset_manifest(odd_docs, fields, block_levels=levels).collect()
    assert found(rows) == expected([r.asDict() for r in odd_docs.collect()], fields)
    assert all(r.verified for r in rows)


def test_a_source_of_several_superblocks_and_one_altered_document(spark):
    docs = spark.range(1700).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 17 > 0, "big").otherwise(F.concat(F.lit("s"), F.col("id"))).alias("source"))
    shown = manifest.record_digest([F.when(F.col("doc_id") == 77, -1).otherwise(F.col("doc_id")), F.col("source")])
    rows = manifest.dataset_manifest(docs, ["doc_id", "source"], presented=shown).collect()
    assert found(rows) == expected([r.asDict() for r in docs.collect()], ["doc_id", "source"])
    assert [r.doc_id for r in rows if not r.verified] == [77]


def test_an_empty_table_has_an_empty_manifest(no_docs):
    assert manifest.dataset_manifest(no_docs, ["doc_id", "text"]).count() == 0
