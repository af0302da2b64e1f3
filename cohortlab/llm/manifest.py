"""A Merkle manifest of a dataset: one root digest, and a proof for every row.

Rows are leaves.  Each group of rows has its own tree, and the trees' roots are
the leaves of one more tree.  Blocks of leaves hash their own part of a tree.
Blocks then meet in a butterfly exchange: in each round up to ``FANOUT`` of them,
whose subtrees are siblings, swap the roots of those subtrees, and all of them
hash the parent.  After the last round every block holds the whole upper part of
its proofs, so nothing has to be sent back down the tree.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.operators.ordering import running_totals
from cohortlab.session import checkpointed

FANOUT = 8
BLOCK_LEVELS = 4
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(*parts: Column) -> Column:
    """Lower-case hex sha256 of the parts, one after the other."""
    return F.sha2(F.concat(*parts), 256)


def row_digest(*values: Column) -> Column:
    """Digest of a row: each value as its length in bytes, a colon and its text; ``-`` for null."""
    texts = [v.cast("string") for v in values]
    return digest(*[F.when(t.isNull(), F.lit("-")).otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts])


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf's digest and its proof, an array of ``left, right`` sibling digests."""
    return F.aggregate(proof, leaf, lambda h, s: digest(s["left"], h, s["right"]))


def _siblings(level: Column, at: Column) -> Column:
    """Digests left and right of place ``at`` within its run of ``FANOUT`` nodes."""
    within = at % FANOUT
    return F.struct(F.array_join(F.slice(level, at - within + 1, within), "").alias("left"),
                    F.array_join(F.slice(level, at + 2, FANOUT - 1 - within), "").alias("right"))


def _parents(level: Column) -> Column:
    runs = F.sequence(F.lit(0), F.floor((F.size(level) - 1) / FANOUT).cast("int"))
    return F.transform(runs, lambda i: digest(F.array_join(F.slice(level, i * FANOUT + 1, F.lit(FANOUT)), "")))


def exchange_roots(nodes: DataFrame) -> DataFrame:
    """Join the nodes of each tree to its root by a butterfly exchange.

    ``nodes`` holds ``tree, node, nodes, digest``: node numbers run from 0 to
    ``nodes - 1`` within a tree.  Returns ``tree, node, root, proof``.  There is
    one shuffle for each level of the largest tree, in groups of ``FANOUT`` rows.
    """
    most = nodes.agg(F.max("nodes")).first()[0] or 0
    state = nodes.withColumn("proof", F.array().cast("array<struct<left:string,right:string>>"))
    width = 1
    while width < most:
        # A node stands for the subtree of ``width`` nodes around it and meets the
        # nodes at its own place in the sibling subtrees.  The last subtree may lack
        # that place; its nodes then take turns to stand in.
        subtree, place = F.floor(F.col("node") / width), F.col("node") % width
        present = F.least(F.lit(width), F.col("nodes") - subtree * width)
        growing = F.col("nodes") > width
        sent = state.select(
            "tree", "nodes", F.when(growing, F.floor(subtree / FANOUT)).otherwise(F.col("node")).alias("parent"),
            F.explode(F.when(growing, F.sequence(place, F.lit(width - 1).cast("long"), present)).otherwise(F.array(place))).alias("place"),
            F.struct((subtree % FANOUT).alias("child"), "node", place.alias("own"), "digest", "proof").alias("member"))
        met = sent.groupBy("tree", "nodes", "parent", "place").agg(F.sort_array(F.collect_list("member")).alias("members"))
        # Stand-ins have done their part; the others go on with the parent's digest.
        met = met.withColumn("level", F.transform("members", lambda m: m["digest"]))
        met = met.withColumn("up", F.when(growing, digest(F.array_join("level", ""))).otherwise(F.col("level")[0]))
        state = (met.select("tree", "nodes", "place", "level", "up", F.explode("members").alias("m")).where("m.own = place")
                 .select("tree", F.col("m.node").alias("node"), "nodes", F.col("up").alias("digest"),
                         F.when(growing, F.concat("m.proof", F.array(_siblings(F.col("level"), F.col("m.child").cast("int")))))
                         .otherwise(F.col("m.proof")).alias("proof")))
        width *= FANOUT
    return state.select("tree", "node", F.col("digest").alias("root"), "proof")


def build_manifest(leaves: DataFrame, keep_proofs: bool = False, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Digests and proofs of all rows of ``leaves``, which holds ``group, key, leaf, claimed``.

    A group's leaves ascend by ``key``, null first; equal keys by their digests.
    Groups ascend too, with the null group first.  ``claimed`` is the digest to be
    verified against the manifest.  Returns ``key, leaf, subroot, root,
    proof_sha256, folded_root, verified`` and, if asked for, ``proof``.  Every row
    gives one row, repeated rows too; an empty table gives an empty one.
    """
    # Null groups need a key that joins: the empty string sorts before "=".
    tree = F.coalesce(F.concat(F.lit("="), F.col("group").cast("string")), F.lit(""))
    placed = running_totals(leaves.select(tree.alias("tree"), "key", "leaf", "claimed"), ["key", "leaf", "claimed"],
                            partition_by=["tree"], index_col="at", rows_per_bucket=500_000)
    size = FANOUT**block_levels
    blocks = (placed.groupBy("tree", F.floor(F.col("at") / size).alias("node"))
              .agg(F.sort_array(F.collect_list(F.struct((F.col("at") % size).cast("int").alias("at"), "key", "leaf", "claimed"))).alias("rows"))
              .withColumn("level0", F.transform("rows", lambda r: r["leaf"])))
    for n in range(block_levels):
        blocks = blocks.withColumn(f"level{n + 1}", _parents(F.col(f"level{n}")))
    blocks = checkpointed(blocks, "manifest-blocks")

    levels = [F.col(f"level{n}") for n in range(block_levels + 1)]
    # A tree of one block ends at the first level with a single node.
    height = reduce(lambda a, b: a + b, [(F.size(v) > 1).cast("int") for v in levels])
    trees = blocks.groupBy("tree").agg(F.count("*").alias("nodes"))
    heads = (blocks.select("tree", "node", height.alias("height"), F.array(*[v[0] for v in levels]).alias("firsts")).join(trees, "tree")
             .withColumn("height", F.when(F.col("nodes") > 1, block_levels).otherwise(F.col("height"))))
    heads = checkpointed(heads.select("tree", "node", "nodes", "height", F.get("firsts", F.col("height")).alias("digest")), "manifest-heads")
    upper = checkpointed(exchange_roots(heads.drop("height")).withColumnRenamed("root", "subroot"), "manifest-paths")

    # The trees' roots are the leaves of the last tree.
    tops = checkpointed(running_totals(upper.where("node = 0").select("tree", "subroot"), ["tree"], index_col="node"), "manifest-trees")
    last = exchange_roots(tops.select(F.lit("").alias("tree"), "node", F.lit(tops.count()).alias("nodes"), F.col("subroot").alias("digest")))
    tops = tops.select("tree", "node").join(last.select("node", "root", F.col("proof").alias("top")), "node").drop("node")
    paths = (heads.select("tree", "node", "height").join(upper, ["tree", "node"]).join(tops, "tree")
             .select("tree", "node", "height", "subroot", "root", F.concat("proof", "top").alias("above")))

    def verify(row):
        own = F.array(*[_siblings(v, F.floor(row["at"] / FANOUT**n).cast("int")) for n, v in enumerate(levels[:-1])])
        proof = F.concat(F.slice(own, F.lit(1), F.col("height")), F.col("above"))
        return F.struct(row["key"].alias("key"), row["leaf"].alias("leaf"), row["claimed"].alias("claimed"), proof.alias("proof"))

    proven = F.transform(F.transform("rows", verify), lambda r: F.struct(
        r["key"].alias("key"), r["leaf"].alias("leaf"),
        F.sha2(F.array_join(F.transform(r["proof"], lambda s: F.concat(s["left"], s["right"])), ""), 256).alias("proof_sha256"),
        fold_proof(r["claimed"], r["proof"]).alias("folded_root"), *([r["proof"].alias("proof")] if keep_proofs else [])))
    out = blocks.join(paths, ["tree", "node"]).select("subroot", "root", F.explode(proven).alias("r"))
    return out.select("r.key", "r.leaf", "subroot", "root", "r.proof_sha256", "r.folded_root",
                      (F.col("r.folded_root") == F.col("root")).alias("verified"), *(["r.proof"] if keep_proofs else []))


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifest of all documents by language, verified against a copy in which a
    third of the texts has lost its capital letters."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    changed = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, F.lit(False))
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    docs = docs.select(*FIELDS, changed.alias("_changed"), F.when(changed, lowered).alias("_lowered"))
    leaf = row_digest(*[F.col(c) for c in FIELDS])
    claimed = F.when(F.col("_changed"), row_digest(*[F.col(c) for c in FIELDS[:-1]], F.col("_lowered")))
    leaves = docs.select(F.col("lang").alias("group"), F.col("doc_id").alias("key"), leaf.alias("leaf"), claimed.alias("claimed"))
    return build_manifest(leaves.withColumn("claimed", F.coalesce("claimed", "leaf"))).withColumnRenamed("key", "doc_id")
