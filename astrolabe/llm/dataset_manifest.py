"""A Merkle manifest of a corpus: one root digest, and for every document the proof that it belongs.

Each source has a tree over its documents, and one more tree stands over the sources' roots. In a
tree every three consecutive nodes become one, level by level, until one is left. A tree is cut into
superblocks of ``3 ** LEVELS`` consecutive nodes. A superblock's top is a node of a smaller tree,
so a few passes reach the root, whatever the size of a source.

On the way down, a superblock's nodes are cogrouped with what its top needs from outside. One function
then reduces the superblock, joins the proofs inside it to the outer part, and folds the digests that
are to be verified. No task holds more than one superblock at a time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from astrolabe.llm.frames import prepare, stored
from astrolabe.sources.tables import read_table

ARITY, LEVELS = 3, 6
RECORD = ("doc_id", "source", "lang", "n_chars", "text")


def record_digest(fields: Sequence[Column]) -> Column:
    """SHA-256 of a record: each field as its UTF-8 length, a colon and its text; null is a hyphen."""
    texts = [field.cast("string") for field in fields]
    parts = [F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def _joined(digests: Sequence[str]) -> str:
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def _reduced(nodes: pd.DataFrame, most: int) -> list[list[str]]:
    """The nodes of a superblock, level by level: ``most`` levels, or as many as its tree has."""
    rows, left = [nodes["digest"].tolist()], int(nodes["size"].iloc[0])
    while left > 1 and len(rows) <= most:
        below, left = rows[-1], -(-left // ARITY)
        rows.append([_joined(below[at : at + ARITY]) for at in range(0, len(below), ARITY)])
    return rows


def _siblings(row: list[str]) -> list[tuple[str, str]]:
    """For each node of a level, the other digests of its run: those before it, and those after it."""
    runs = [row[at - at % ARITY : at - at % ARITY + ARITY] for at in range(len(row))]
    return [("".join(run[: at % ARITY]), "".join(run[at % ARITY + 1 :])) for at, run in enumerate(runs)]


def _top(nodes: pd.DataFrame, most: int) -> pd.DataFrame:
    """A superblock as one node of the tree above."""
    nodes = nodes.sort_values("position")
    first, width = nodes.iloc[0], ARITY**most
    return pd.DataFrame({"tree": [first["tree"]], "position": [first["position"] // width], "size": [-(-first["size"] // width)], "digest": _reduced(nodes, most)[-1]})


def _finish(nodes: pd.DataFrame, outer: pd.DataFrame, most: int) -> pd.DataFrame:
    """Proof of every node of a superblock, and the root that its presented digest leads to."""
    nodes, outside = nodes.sort_values("position"), outer.iloc[0]
    near = [_siblings(row) for row in _reduced(nodes, most)[:-1]]
    beyond = list(zip(outside["before"], outside["after"]))
    before, after, folded = [], [], []
    for at, digest in enumerate(nodes["presented"]):
        path = [row[at // ARITY**level] for level, row in enumerate(near)] + beyond
        for left, right in path:
            digest = _joined((left, digest, right))
        before.append([left for left, _ in path])
        after.append([right for _, right in path])
        folded.append(digest)
    nodes = nodes.assign(before=before, after=after, folded_root=folded)
    return nodes[["tree", "position", "name", "digest", "before", "after", "folded_root"]]


_NODE = "tree long, position long, size long, digest string"
_PROOF = "tree long, position long, name string, digest string, before array<string>, after array<string>, folded_root string"


def _numbered(rows: DataFrame, tree: str, order: Sequence[str]) -> DataFrame:
    """Adds ``position`` within each tree, from 0, and ``size`` of the tree.

    Rows are sorted in ranges that also cut through a single tree. Only the count of each tree in
    each range is summed up, so a tree may hold any share of all rows.
    """
    ranged = rows.withColumn("_row", F.monotonically_increasing_id()).repartitionByRange(tree, *order, "_row").sortWithinPartitions(tree, *order, "_row")
    ranged = stored(ranged.drop("_row").withColumns({"_range": F.spark_partition_id(), "_at": F.monotonically_increasing_id()}), "ranged")
    runs = ranged.groupBy(tree, "_range").agg(F.count("*").alias("_n"), F.min("_at").alias("_first"))
    whole = Window.partitionBy(tree)
    before = F.sum("_n").over(whole.orderBy("_range")) - F.col("_n")
    runs = runs.select(F.col(tree).alias("_tree"), F.col("_range").alias("_part"), (before - F.col("_first")).alias("_shift"), F.sum("_n").over(whole).alias("size"))
    placed = ranged.join(runs, F.col(tree).eqNullSafe(F.col("_tree")) & (F.col("_range") == F.col("_part")))
    return placed.withColumn("position", F.col("_at") + F.col("_shift")).drop("_tree", "_part", "_range", "_at", "_shift")


def _block(most: int) -> Column:
    return F.floor(F.col("position") / ARITY**most).alias("block")


def _raised(nodes: DataFrame, most: int) -> list[DataFrame]:
    """The nodes of every pass upwards; in the last, each tree has one node."""
    passes = [nodes]
    while (passes[-1].agg(F.max("size")).first()[0] or 0) > 1:
        tops = passes[-1].select("tree", "position", "size", "digest").groupBy("tree", _block(most)).applyInPandas(lambda block: _top(block, most), _NODE)
        passes.append(stored(tops, "tops"))
    return passes


def _lowered(nodes: DataFrame, outer: DataFrame, most: int) -> DataFrame:
    """Proofs of the nodes of one pass, given those of the tops above them."""
    above = outer.select("tree", "position", "before", "after").groupBy("tree", "position")
    return nodes.groupBy("tree", _block(most)).cogroup(above).applyInPandas(lambda inside, outside: _finish(inside, outside, most), _PROOF)


def _proofs(passes: list[DataFrame], outer: DataFrame, most: int) -> DataFrame:
    """Proofs of the nodes of the first pass, given those of the last."""
    for nodes in reversed(passes[:-1]):
        own = nodes.select("tree", "position", "size", "digest", F.col("digest").alias("presented"), F.lit(None).cast("string").alias("name"))
        outer = stored(_lowered(own, outer, most), "proofs")
    return outer


def dataset_manifest(
    docs: DataFrame,
    columns: Sequence[str] = RECORD,
    presented: Column | None = None,
    doc_id: str = "doc_id",
    source: str = "source",
    block_levels: int = LEVELS,
) -> DataFrame:
    """The manifest of a corpus: one row per document, with its digest and its proof.

    ``columns`` are the fields that a document's digest covers. ``presented`` is the digest that
    somebody shows for the document, by default its own; ``verified`` says whether it leads to the root.
    ``block_levels`` are the levels that one superblock spans.

    Columns: the document's id and source, ``leaf``, ``subroot`` (of its source), ``root``, ``before`` and
    ``after`` (the sibling digests of each level, from the leaf up), ``folded_root`` and ``verified``.
    Other columns of the input stay out.

    Within a source documents stand by id, null first; equal ids by digest. Null is a source of its
    own and stands first, then sources by their UTF-8 bytes. Repeated rows are leaves of their own.
    An empty table has an empty manifest.
    """
    spark = docs.sparkSession
    prepare(spark)
    leaf = record_digest([F.col(name) for name in columns])
    leaves = docs.select(F.col(source).alias("source"), F.col(doc_id).alias("doc"), leaf.alias("digest"), (leaf if presented is None else presented).alias("presented"))
    leaves = stored(_numbered(leaves, "source", ["doc", "digest", "presented"]), "leaves")
    sources = _numbered(leaves.select("source", F.lit(0).alias("all")).distinct(), "all", ["source"])
    sources = stored(sources.select("source", F.col("position").alias("tree"), F.col("size").alias("sources")), "sources")
    named = sources.select(F.col("source").alias("_source"), "tree")
    leaves = stored(leaves.join(named, F.col("source").eqNullSafe(F.col("_source"))).drop("_source"), "leaves")

    passes = _raised(leaves, block_levels)
    subroots = passes[-1].select("tree", F.col("digest").alias("subroot"))
    over = sources.join(subroots, "tree").select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("position"), F.col("sources").alias("size"), F.col("subroot").alias("digest"))
    upper = _raised(stored(over, "subroots"), block_levels)
    nothing = F.array().cast("array<string>")
    of_source = _proofs(upper, upper[-1].withColumns({"before": nothing, "after": nothing}), block_levels)
    outer = of_source.select(F.col("position").alias("tree"), F.lit(0).cast("long").alias("position"), "before", "after")
    proofs = _lowered(leaves.withColumn("name", F.col("doc").cast("string")), _proofs(passes[1:], outer, block_levels), block_levels)

    root = upper[-1].select(F.col("digest").alias("root"))
    return proofs.join(sources.join(subroots, "tree"), "tree").crossJoin(F.broadcast(root)).select(
        F.col("name").cast(docs.schema[doc_id].dataType).alias(doc_id), F.col("source").alias(source), F.col("digest").alias("leaf"),
        "subroot", "root", "before", "after", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def document_proofs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manifest of the documents, checked against copies of which half have lost their line feeds.

    Documents whose id has an even CRC-32 are presented without the line feeds of their text.
    """
    docs = read_table(spark, tables_dir, "documents").select(*RECORD)
    altered = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0, F.translate("text", "\n", "")).otherwise(F.col("text"))
    shown = record_digest([*(F.col(name) for name in RECORD[:-1]), altered])
    levels = F.transform(F.arrays_zip("before", "after"), lambda level: F.concat(level["before"], level["after"]))
    return dataset_manifest(docs, presented=shown).select(
        "doc_id", "leaf", "subroot", "root", F.sha2(F.array_join(levels, "").cast("binary"), 256).alias("proof_sha256"), "folded_root", "verified"
    )
