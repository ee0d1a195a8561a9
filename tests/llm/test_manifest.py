"""Merkle proofs against a tree built directly in Python, on made-up rows."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from cohortlane.llm import manifest


def written(*values: object) -> str:
    return sha256(b"".join(b"-" if v is None else b"%d:%s" % (len(str(v).encode()), str(v).encode())
                           for v in values)).hexdigest()


def direct_tree(leaves: list[str]) -> tuple[str, list[list[tuple[str | None, bool]]]]:
    nodes, proofs = [(leaf, [i]) for i, leaf in enumerate(leaves)], [[] for _ in leaves]
    while len(nodes) > 1:
        above = []
        for pair in (nodes[i:i + 2] for i in range(0, len(nodes), 2)):
            for place, (_, below) in enumerate(pair):
                for leaf in below:
                    proofs[leaf].append((pair[1 - place][0] if len(pair) == 2 else None, place == 1))
            above.append((sha256("".join(d for d, _ in pair).encode()).hexdigest(), [i for _, b in pair for i in b]))
        nodes = above
    return nodes[0][0], proofs


def direct_proofs(rows: list[tuple]) -> dict[int, tuple]:
    groups = sorted({g for _, g, _ in rows}, key=lambda g: (g is not None, (g or "").encode()))
    trees = {}
    for group in groups:
        own = sorted((key, written(key, text)) for key, g, text in rows if g == group)
        trees[group] = own, *direct_tree([leaf for _, leaf in own])
    root, last = direct_tree([trees[g][1] for g in groups])
    return {key: (leaf, subroot, root, proof + last[i]) for i, g in enumerate(groups)
            for own, subroot, proofs in [trees[g]] for (key, leaf), proof in zip(own, proofs)}


@pytest.mark.parametrize("levels", [2, 10])
def test_proofs_are_those_of_a_direct_tree(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "BLOCK_LEVELS", levels)
    groups = [None, "", "de", "en", "en", "en", "é", "zz"]
    rows = [(i * 5 % 307, groups[i * i % 8] if i else "one", None if i % 9 == 0 else f"täxt {i % 7}") for i in range(150)]
    table = spark.createDataFrame(rows, "doc_id long, lang string, text string").repartition(4)
    table = table.withColumns({"leaf": manifest.digest(F.col("doc_id"), F.col("text")), "_rank": F.lit(1)})
    found = manifest.merkle_proofs(table, "leaf", "lang", "doc_id", carry=["text"])
    found = found.withColumn("folded", manifest.folded(F.col("leaf"), F.col("proof"))).collect()
    expected = direct_proofs(rows)
    assert len(found) == len(rows)
    for row in found:
        assert (row["leaf"], row["subroot"], row["root"], [tuple(s) for s in row["proof"]]) == expected[row["doc_id"]]
        assert row["folded"] == row["root"]
    wrong = manifest.folded(manifest.digest(F.lit("x")), F.lit(None).cast(manifest.STEPS))
    assert spark.range(1).select(wrong).first()[0] is None


def test_odd_tables(spark):
    schema = "doc_id long, lang string, leaf string"
    single = manifest.merkle_proofs(spark.createDataFrame([(1, None, "ab")], schema), "leaf", "lang", "doc_id").collect()
    assert [(r["subroot"], r["root"], r["proof"]) for r in single] == [("ab", "ab", [])]
    repeated = spark.createDataFrame([(None, "en", "aa")] * 2 + [(1, "en", "bb")] * 3, schema)
    found = manifest.merkle_proofs(repeated, "leaf", "lang", "doc_id")
    assert found.where(manifest.folded(F.col("leaf"), F.col("proof")) == F.col("root")).count() == 5
    assert manifest.merkle_proofs(spark.createDataFrame([], schema), "leaf", "lang", "doc_id").collect() == []
