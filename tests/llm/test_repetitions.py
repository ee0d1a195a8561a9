"""Runs of repeated words against a direct search over all periods, on made-up word sequences."""

from __future__ import annotations

import random
import re

from cohortlane.llm.repetitions import collapsed_repetitions


def runs_by_search(words: list[str], least_words: int, least_powers: int) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - at
            if length >= max(least_words, least_powers * period):
                found.setdefault((at, length), period)
            at = end + 1
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def made_up_loops() -> list[str | None]:
    rng = random.Random(3)

    def loops() -> str:
        words = rng.choices("abcdefghijklmnop"[:rng.choice([1, 2, 3, 16])], k=rng.randint(0, 50))
        phrase = rng.choices("abc", k=rng.randint(1, 13))
        return " ".join(words + (phrase * 7)[:rng.randint(0, 91)] + words[:rng.randint(0, 9)])

    return [loops() for _ in range(150)] + [None, "", " \n\t", "one", "é é\té\né é  é", "tie " * 3000, "ab " * 5 + "ab",
                                            " nbsp nbsp nbsp nbsp nbsp nbsp", *["same same same same same same"] * 3]


def test_runs_are_those_of_a_search_over_all_periods(spark):
    texts = made_up_loops()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    docs = docs.selectExpr("doc_id", "text", "1 as runs", "'x' as start").repartition(3)
    for limits in ((6, 4), (2, 2)):
        rows = collapsed_repetitions(docs, *limits).collect()
        assert len(rows) == len(texts)
        for row in rows:
            words = [w for w in re.split(r"[\x20\x09-\x0D]+", texts[row["doc_id"]] or "") if w]
            expected = runs_by_search(words, *limits) if len(words) < 1000 else [(0, len(words), 1)]
            assert [tuple(r) for r in row["runs"]] == expected
            dropped = {i for s, n, q in expected for i in range(s + q, s + n)}
            assert row["text"] == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_an_empty_table_has_no_runs(spark):
    assert collapsed_repetitions(spark.createDataFrame([], "doc_id long, text string")).collect() == []
