"""Concept-set resolution and descendant lookups on a hand-made vocabulary."""

from __future__ import annotations

from cohortlane.operators.vocabulary import descendants, resolve_concept_sets

CONCEPT = "concept_id long, concept_name string, invalid_reason string"
ANCESTOR = "ancestor_concept_id long, descendant_concept_id long, min_levels_of_separation int"
ITEMS = "codeset_id long, concept_id long, is_excluded boolean, include_descendants boolean"


def test_listed_invalid_stays_and_invalid_or_excluded_descendants_go(spark):
    concept = spark.createDataFrame([(1, "a", "D"), (2, "b", None), (3, "c", "U"), (4, "d", None)], CONCEPT)
    anc = spark.createDataFrame([(1, 1, 0), (1, 2, 1), (1, 3, 1), (1, 4, 2), (2, 2, 0), (4, 4, 0)], ANCESTOR)
    items = spark.createDataFrame([(9, 1, False, True), (9, 4, True, False), (9, 4, True, False)], ITEMS)
    got = sorted((r.codeset_id, r.concept_id) for r in resolve_concept_sets(items, concept, anc).collect())
    assert got == [(9, 1), (9, 2)]


def test_listed_concept_missing_from_vocabulary_is_dropped(spark):
    concept = spark.createDataFrame([(2, "b", None)], CONCEPT)
    anc = spark.createDataFrame([(2, 2, 0)], ANCESTOR)
    items = spark.createDataFrame([(1, 7, False, False), (1, 2, False, False)], ITEMS)
    assert [r.concept_id for r in resolve_concept_sets(items, concept, anc).collect()] == [2]


def test_minimum_depth(spark):
    anc = spark.createDataFrame([(1, 1, 0), (1, 2, 1), (1, 3, 2), (1, 4, 3)], ANCESTOR)
    roots = spark.createDataFrame([(1,)], "concept_id long")
    assert [r.descendant_concept_id for r in descendants(anc, roots, 3).collect()] == [4]
    assert len(descendants(anc, roots, 0).collect()) == 4
