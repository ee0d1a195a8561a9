"""A Merkle tree over the rows of a dataset, with each row's proof.

Whoever knows the root can check a single row against it with the few digests beside its way up,
without the other rows.  Rows are numbered within their group, and blocks of consecutive rows are
rolled up on their own: the binary digits of the number are grouped away one after another, each
step nesting the structs of two children in their parent.  A block then holds its whole subtree,
from which every row's proof is read without a join; only the way from a block to the root, one row
per block, is looked up.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlane.llm.ordering import with_running_totals
from cohortlane.session import bounded_broadcast, materialize

# Levels rolled up within a block, which therefore holds at most 2**10 rows.
BLOCK_LEVELS = 10
# Blocks or groups whose ways to the root may be broadcast: some 30 MB.
BROADCAST_WAYS = 20_000
STEPS = "array<struct<sibling: string, before: boolean>>"


def digest(*columns: Column) -> Column:
    """SHA-256 of values, each written as its length in bytes, ':' and itself; a null is '-'."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that follows from a row's digest and its proof."""
    return F.aggregate(proof, leaf, lambda below, step: F.sha2(
        F.when(step["before"], F.concat(step["sibling"], below)).otherwise(
            F.concat(below, F.coalesce(step["sibling"], F.lit("")))), 256))


def _joined_above(level: int) -> Column:
    """Whether nodes of a level are still joined: a tree ends where a single node remains."""
    return F.col("_size") > (1 << level)


def _block_levels(largest: int) -> int:
    """Levels to roll up within a block where no tree has more than ``largest`` nodes."""
    return min(BLOCK_LEVELS, (largest - 1).bit_length())


def _roll_up(nodes: DataFrame, levels: int) -> DataFrame:
    """One row per block of ``nodes`` (``_tree``, ``_rank``, ``_size``, ``_digest``, ``_data``) with its subtree ``_node``."""
    digits = [f"_digit{i}" for i in range(levels)]
    block = nodes.select(
        "_tree", "_size", F.shiftright("_rank", levels).alias("_block"),
        *[F.shiftright("_rank", i).bitwiseAND(F.lit(1)).cast("int").alias(d) for i, d in enumerate(digits)],
        F.struct(F.col("_digest").alias("digest"), F.col("_data").alias("data")).alias("_node"),
    ).repartition("_tree", "_block")
    for level, digit in enumerate(digits):
        children = F.array_agg(F.struct(F.col(digit).alias("digit"), F.col("_node").alias("node")))
        block = block.groupBy("_tree", "_size", "_block", *digits[level + 1:]).agg(children.alias("_children"))
        first = F.when(F.get("_children", F.lit(0))["digit"] == 0, 0).otherwise(F.size("_children") - 1)
        left, right = (F.get("_children", i)["node"] for i in (first, F.size("_children") - 1 - first))
        lone = F.size("_children") == 1
        joined = F.sha2(F.when(lone, left["digest"]).otherwise(F.concat(left["digest"], right["digest"])), 256)
        block = block.withColumn("_node", F.struct(
            F.when(_joined_above(level), joined).otherwise(left["digest"]).alias("digest"),
            F.when(lone, F.array(left)).otherwise(F.array(left, right)).alias("children"))).drop("_children")
    return block


def _with_steps(node: Column, level: int, steps: Sequence[Column]) -> Column:
    """All rows below a node, each with its steps up to the block's top."""
    if level == 0:
        proof = F.filter(F.array(*steps), lambda step: step.isNotNull())
        return F.array(F.struct(node["digest"].alias("digest"), node["data"].alias("data"), proof.alias("proof")))
    children = node["children"]

    def below(child: Column, place: Column) -> Column:
        step = F.when(_joined_above(level - 1), F.struct(F.get(children, 1 - place)["digest"].alias("sibling"),
                                                         (place == 1).alias("before")))
        return _with_steps(child, level - 1, [step, *steps])

    return F.flatten(F.transform(children, below))


def _unfold(blocks: DataFrame, above: DataFrame, levels: int) -> DataFrame:
    """The rows of all blocks, each with its proof within the block followed by that of the block in ``above``."""
    return (blocks.join(bounded_broadcast(above, BROADCAST_WAYS), ["_tree", "_block"])
            .withColumn("_row", F.explode(_with_steps(F.col("_node"), levels, [])))
            .withColumn("_proof", F.concat("_row.proof", "_proof")))


def _above(blocks: DataFrame) -> DataFrame:
    """The way of each block to the top of its tree: ``_proof`` and ``_top``."""
    last = blocks.agg(F.max("_block")).first()[0]
    if not last:
        return blocks.select("_tree", "_block", F.array().cast(STEPS).alias("_proof"), F.col("_node.digest").alias("_top"))
    nodes = blocks.select("_tree", F.col("_block").alias("_rank"), F.ceil(F.col("_size") / (1 << BLOCK_LEVELS)).alias("_size"),
                          F.col("_node.digest").alias("_digest"), F.struct("_block").alias("_data"))
    levels = _block_levels(last + 1)
    higher = materialize(_roll_up(nodes, levels))
    return _unfold(higher, _above(higher), levels).select("_tree", "_row.data._block", "_proof", "_top")


def merkle_proofs(rows: DataFrame, leaf: str, group: str, order: str, carry: Sequence[str] = ()) -> DataFrame:
    """Every row's digest ``leaf`` with ``proof``, ``subroot`` and ``root``.

    Each value of ``group`` has a tree of its own over its rows in ascending ``order``, and the trees'
    tops, in ascending order of the group, are the leaves of a last tree whose top is the root.  Two
    consecutive nodes are joined by hashing their digests together; a last single one is hashed alone.
    A proof has one step per level with the sibling's digest (null: none) and whether it stands before.

    Returns ``order``, ``carry``, ``leaf``, ``subroot``, ``root`` and ``proof``.  Nulls of ``group`` form the
    first group, nulls of ``order`` come first in theirs; rows equal in both stand in order of ``leaf``.
    A repeated row is a leaf of its own, and an empty table gives no rows.
    """
    kept = F.struct(F.col(order).alias("order"), F.struct(F.lit(0).alias("_"), *carry).alias("carry"))
    leaves = materialize(rows.select(F.col(group).alias("_group"), F.col(order).alias("_order"),
                                     F.col(leaf).alias("_digest"), kept.alias("_data")))
    ordered = with_running_totals(leaves, [F.col("_group"), F.col("_order"), F.col("_digest")]).drop("_before", "_order")
    groups = ordered.groupBy("_group").agg(F.min("_row").alias("_tree"), F.count("*").alias("_size"))
    same = F.col("rows._group").eqNullSafe(F.col("groups._group"))
    nodes = (ordered.alias("rows").join(bounded_broadcast(groups, BROADCAST_WAYS).alias("groups"), same)
             .select("_tree", "_size", (F.col("_row") - F.col("_tree")).alias("_rank"), "_digest", "_data"))
    levels = _block_levels(groups.agg(F.max("_size")).first()[0] or 1)
    blocks = materialize(_roll_up(nodes, levels))
    above = materialize(_above(blocks))

    tops = with_running_totals(above.where("_block = 0").select("_tree", "_top"), [F.col("_tree")])
    count = tops.count()
    group_levels = _block_levels(count or 1)
    trees = materialize(_roll_up(tops.select(
        F.lit(0).cast("long").alias("_tree"), F.lit(count).cast("long").alias("_size"), F.col("_row").alias("_rank"),
        F.col("_top").alias("_digest"), F.struct(F.col("_tree").alias("tree")).alias("_data")), group_levels))
    to_root = _unfold(trees, _above(trees), group_levels).select(
        F.col("_row.data.tree").alias("_tree"), F.col("_proof").alias("_last"), F.col("_top").alias("_root"))
    above = (above.join(bounded_broadcast(to_root, BROADCAST_WAYS), "_tree")
             .select("_tree", "_block", F.concat("_proof", "_last").alias("_proof"), "_top", "_root"))
    return _unfold(blocks, above, levels).select(
        F.col("_row.data.order").alias(order), *[F.col(f"_row.data.carry.{c}") for c in carry],
        F.col("_row.digest").alias(leaf), F.col("_top").alias("subroot"), F.col("_root").alias("root"),
        F.col("_proof").alias("proof"))
