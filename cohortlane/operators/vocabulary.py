"""Concept sets and hierarchy lookups over the vocabulary tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _expand(items: DataFrame, concept: DataFrame, ancestor: DataFrame) -> DataFrame:
    """Listed concepts that exist, plus valid descendants of items flagged for them."""
    existing = concept.select("concept_id")
    listed = items.join(existing, "concept_id", "left_semi").select("codeset_id", "concept_id")
    valid = concept.filter(F.col("invalid_reason").isNull()).select("concept_id")
    roots = items.filter("include_descendants").select(
        "codeset_id", F.col("concept_id").alias("ancestor_concept_id"))
    below = (ancestor.select("ancestor_concept_id", "descendant_concept_id")
             .join(F.broadcast(roots), "ancestor_concept_id")
             .select("codeset_id", F.col("descendant_concept_id").alias("concept_id"))
             .join(valid, "concept_id", "left_semi"))
    return listed.unionByName(below)


def resolve_concept_sets(concept_set_item: DataFrame, concept: DataFrame,
                         concept_ancestor: DataFrame) -> DataFrame:
    """Every concept set expression as its ``(codeset_id, concept_id)`` members.

    The included part is each listed, existing concept (valid or not) plus the
    valid descendants of items that ask for them; the excluded part is built
    the same way from excluded items and removed.  All sets resolve in one plan.
    The item list is a small expression table and is broadcast.
    """
    items = concept_set_item.select("codeset_id", "concept_id", "is_excluded",
                                    "include_descendants").distinct()
    inc = _expand(items.filter(~F.col("is_excluded")), concept, concept_ancestor)
    exc = _expand(items.filter(F.col("is_excluded")), concept, concept_ancestor)
    return inc.join(exc, ["codeset_id", "concept_id"], "left_anti").distinct()


def descendants(concept_ancestor: DataFrame, roots: DataFrame, min_depth: int = 0) -> DataFrame:
    """Descendants of ``roots`` (a one-column ``concept_id`` frame) at depth >= ``min_depth``.

    A raw closure lookup: no validity check.  Depth-0 rows make every root its
    own descendant when ``min_depth`` is 0.
    """
    r = roots.select(F.col("concept_id").alias("ancestor_concept_id")).distinct()
    return (concept_ancestor
            .filter(F.col("min_levels_of_separation") >= min_depth)
            .join(F.broadcast(r), "ancestor_concept_id")
            .select(F.col("ancestor_concept_id").alias("root_concept_id"),
                    "descendant_concept_id",
                    F.col("min_levels_of_separation").cast("int").alias("depth")))

