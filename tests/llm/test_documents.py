"""Operators on document tables, against brute-force versions on small made-up rows."""

from __future__ import annotations

import os
import random
import re
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from cohortlane.llm import mixing, packing, sharding, simhash, substrings, token_counts, winnowing

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def made_up_texts() -> list[str | None]:
    """Invented word salad with copies, near copies, shared passages and odd texts."""
    rng = random.Random(5)
    words = [a + b for a in ("ka", "lo", "mi", "tür", "ne", "Zo", "é") for b in ("ra", "t", "sen", "", "vu,", "x.")]
    salad = lambda n: " ".join(rng.choices(words, k=n))
    passage = salad(40)
    base = salad(120)
    texts = [salad(rng.randint(1, 200)) for _ in range(40)]
    texts += [f"{salad(30)}\n{passage}\t {salad(20)}" for _ in range(15)]
    texts += [base] * 6 + [base.replace("karat", "mirat", 1), base + " more", base.upper()]
    texts += [None, None, "", " \n\t ", "one", "two words", " nbsp joined words", "a" * 5000,
              salad(6000), "tie " * 40, "tie " * 40]
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(6)
    rows = [(i * 3, t, rng.choice(["en", "de", None]), rng.choice(["a", "a", "b", "c", None]),
             None if i % 17 == 0 else len(t or "")) for i, t in enumerate(made_up_texts())]
    rng.shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_hilbert_curve_visits_neighbours():
    grid = np.array(np.meshgrid(*[np.arange(8)] * 3)).reshape(3, -1)
    index = sharding.hilbert_index(grid, 3)
    assert sorted(index) == list(range(512))
    assert np.abs(np.diff(grid[:, np.argsort(index)], axis=1)).sum(axis=0).max() == 1


def test_shards_are_equal_in_bytes_and_gapless(docs, empty):
    rows = sharding.hilbert_shards(docs, 4).collect()
    assert len(rows) == docs.count()
    size, slots = defaultdict(int), defaultdict(list)
    for r in rows:
        size[r.shard] += len((r.text or "").encode()) + 1
        slots[r.shard].append(r.slot)
    largest = max(len((r.text or "").encode()) + 1 for r in rows)
    assert all(abs(s - sum(size.values()) / 4) <= largest for s in size.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.hilbert_shards(empty, 4).count() == 0


def test_last_document_stays_in_the_last_shard_however_small(spark, monkeypatch):
    # Two made-up documents, the first counted as 30 GB.
    rows = spark.createDataFrame([(1, "a", 0, 0, 30 * 10 ** 9), (2, "b", 1, 30 * 10 ** 9, 2)],
                                 "doc_id long, text string, _row long, _before long, _size long")
    monkeypatch.setattr(sharding, "with_running_totals", lambda *_: rows.select(
        F.struct("doc_id", "text").alias("_doc"), "_row", "_before", "_size"))
    docs = spark.createDataFrame([(1, "a"), (2, "b")], "doc_id long, text string")
    placed = sharding.hilbert_shards(docs, 16, dimensions=["doc_id"]).collect()
    assert {r.doc_id: r.shard for r in placed} == {1: 7, 2: 15}


def test_repeated_passages_match_brute_force(docs, empty):
    texts = {r.doc_id: WORD.findall(r.text or "") for r in docs.collect()}
    first, want = {}, {}
    for key in sorted(texts):
        words, gone = texts[key], set()
        for i in range(len(words) - 12):
            if first.setdefault(tuple(words[i:i + 13]), key) != key:
                gone.update(range(i, i + 13))
        want[key] = (len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))
    got = substrings.without_repeats(docs, 13, keep_layout=False)
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in got.collect()} == want
    assert sum(w[1] for w in want.values()) > 500
    kept = {r.doc_id: r for r in substrings.without_repeats(docs, 13).collect()}
    assert all(kept[r.doc_id].text == r.text for r in docs.collect() if not want[r.doc_id][1])
    assert substrings.without_repeats(empty, 13).count() == 0


def test_repeats_without_common_windows(docs, monkeypatch):
    """With nothing settled beforehand all windows travel packed, and the result is the same."""
    want = {tuple(r) for r in substrings.without_repeats(docs, 13).select("doc_id", "n_removed", "text").collect()}
    monkeypatch.setattr(substrings, "COMMON_IN", 10 ** 6)
    got = substrings.without_repeats(docs, 13).select("doc_id", "n_removed", "text")
    assert {tuple(r) for r in got.collect()} == want


def simhash_of(text: str | None) -> int:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_of(prints: dict[int, int], radius: int) -> dict[int, int]:
    root = {k: k for k in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= radius and root[a] > root[b]:
                    root[a], changed = root[b], True
    return root


def test_simhash_groups_match_brute_force(docs, empty):
    prints = {r.doc_id: simhash_of(r.text) for r in docs.collect()}
    root = groups_of(prints, 4)
    got = {r.doc_id: (r.fingerprint % (1 << 64), r.component_id) for r in simhash.simhash_groups(docs).collect()}
    assert got == {k: (prints[k], root[k]) for k in prints}
    assert len(set(root.values())) < len(root)
    kept = simhash.without_near_duplicates(docs)
    assert {r.doc_id for r in kept.collect()} == set(root.values())
    assert simhash.simhash_groups(empty).count() == 0


def test_crowded_cells_are_split_without_losing_links(spark, monkeypatch):
    """Chains of fingerprints one to four bits apart, in cells far above the allowed size."""
    monkeypatch.setattr(simhash, "CELL_ROWS", 8)
    rng, prints = random.Random(9), {0: 0x1234_5678_9ABC_DEF0}
    for i in range(1, 150):
        value = prints[rng.randrange(i)]
        for bit in rng.sample(range(64), rng.randint(1, 6)):
            value ^= 1 << bit
        prints[i] = value
    signed = lambda v: v - (1 << 64) if v >= 1 << 63 else v
    nodes = spark.createDataFrame([(signed(v),) for v in set(prints.values())], "fingerprint long")
    linked = {r.a % (1 << 64): r.b % (1 << 64) for r in simhash.connected(simhash.near_links(nodes, 4)).collect()}
    root, members = groups_of(prints, 4), defaultdict(set)
    for key, value in prints.items():
        members[root[key]].add(linked.get(value, value))
    assert all(len(m) == 1 for m in members.values())
    assert len({next(iter(m)) for m in members.values()}) == len(members)


def test_winnowing_keeps_rightmost_minima(spark, docs):
    texts = [" ".join(WORD.findall(r.text or "")) for r in docs.collect()]
    rows = [(t, [t[i:i + 8] for i in range(max(1, len(t) - 7))] if t else []) for t in texts + ["\U0001F600é漢" * 9]]
    shown = spark.createDataFrame(rows, "text string, grams array<string>").select(
        winnowing.winnow(F.col("text"), 8, 4).alias("f"),
        F.transform("grams", lambda g: F.xxhash64(F.encode(g, "UTF-32"))).alias("hashes"))
    for row in shown.collect():
        hashes, want = row.hashes, []
        for start in range(max(1, len(hashes) - 3) if hashes else 0):
            at = -min((hashes[i] >> 31, -i) for i in range(start, min(start + 4, len(hashes))))[1]
            if not want or at != want[-1]:
                want.append(at)
        assert [(x.position, x.hash) for x in row.f] == [(i, hashes[i]) for i in want]


def test_short_and_unspaced_texts_are_recognised_after_an_edit(spark):
    # Sentences made up for this test.
    pairs = [("the small boat left the harbour early", "the small boat left the harbour never", True),
             ("小船清晨离开了港口然后慢慢驶向远方的岛屿", "小船清晨离开了港口然后慢慢驶向一座城市里面", True),
             ("two  words\nand\tmore of them", "two words and more of them", True),
             ("the small boat left the harbour early", "quick foxes jump over my lazy dog", False)]
    hashes = lambda c: winnowing.winnow(F.col(c))["hash"]
    rows = spark.createDataFrame(pairs, "a string, b string, alike boolean").select(
        "alike", winnowing.likeness(hashes("a"), hashes("b")).alias("likeness")).collect()
    assert all((r.likeness > 0.3) == r.alike for r in rows)
    assert rows[2].likeness == 1


def test_edited_fingerprint_is_that_of_the_edited_text(docs):
    rows = winnowing.edited_fingerprints(docs).withColumn("want", winnowing.winnow(F.col("edited"))).collect()
    assert len(rows) == docs.count() and all(r.edited_fingerprint == r.want for r in rows)


def test_edited_text_takes_its_end_from_the_next_document(docs):
    rows = {r.doc_id: r for r in winnowing.edited_fingerprints(docs).collect()}
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    order = sorted(texts, reverse=True)
    for key, following in zip(order, order[1:] + order[:1]):
        n = len(texts[key])
        assert rows[key].edited == texts[key][:n - n // 3] + texts[following][:n // 3]
        assert rows[key].next_hashes == [x.hash for x in rows[following].fingerprint]


def test_next_document_is_found_across_groups_and_texts_move_once(docs, monkeypatch):
    monkeypatch.setattr(winnowing, "NEIGHBOURS", 3)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("_text"))
    paired = winnowing.with_next_text(texts, "doc_id")
    own = {r.doc_id: r["_text"] for r in texts.collect()}
    order = sorted(own, reverse=True)
    assert sorted(map(tuple, paired.collect())) == sorted(
        (key, own[key], own[following]) for key, following in zip(order, order[1:] + order[:1]))
    plan = winnowing.edited_fingerprints(docs)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_mix_comes_near_its_targets_and_is_repeatable(docs, empty):
    taken = mixing.words_taken(docs, block=16).collect()
    sizes = {r.doc_id: len(WORD.findall(r.text or "")) for r in docs.collect()}
    assert {r.doc_id: r["size"] for r in taken} == sizes
    by_source = defaultdict(lambda: [0, 0.0, 0])
    for r in taken:
        assert r.taken <= 2 * r["size"]
        entry = by_source[r.source]
        entry[0], entry[1], entry[2] = entry[0] + r.taken, r.target, r.source_size
    assert all(abs(got - target) <= 32 for got, target, _ in by_source.values())
    assert sum(t for _, t, _ in by_source.values()) == pytest.approx(1.5 * sum(sizes.values()))
    again = mixing.words_taken(docs.repartition(5), block=16).collect()
    assert {(r.doc_id, r.taken) for r in again} == {(r.doc_id, r.taken) for r in taken}
    passages = defaultdict(int)
    for r in mixing.mixed_documents(docs, block=16).collect():
        passages[r.doc_id] += len(WORD.findall(r.text))
        assert r.n_chars == len(r.text)
    assert {k: v for k, v in passages.items()} == {r.doc_id: r.taken for r in taken if r.taken}
    assert mixing.words_taken(empty).count() == 0 and mixing.mixed_documents(empty).count() == 0


def test_targets_share_what_full_sources_cannot_take():
    target = mixing.target_sizes([100, 10, 50], [3, 1, 2], 1.5, 2.0)
    assert target.tolist() == pytest.approx([132, 20, 88])
    assert mixing.target_sizes([0, 0], [3, 1], 1.5, 2.0).tolist() == [0, 0]


def test_permutations_hit_every_index_once():
    for n in (1, 2, 3, 7, 64, 65, 1000):
        images = mixing.permuted(np.arange(n), np.full(n, n), np.full(n, 77))
        assert sorted(images.tolist()) == list(range(n))


def test_packing_keeps_every_token_in_few_sequences(docs, empty):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(vocabulary())
    rows = packing.pack_documents(docs, vocabulary(), capacity=128).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append((r.piece, r.start, r.length, bytes(r.ids)))
        sequences[r.sequence_id].append((r.offset, r.length))
    for r in docs.collect():
        ids = library.encode(r.text or "", add_special_tokens=False).ids + [2]
        own = sorted(pieces[r.doc_id])
        assert b"".join(p[3] for p in own) == np.array(ids, dtype="<u4").tobytes()
        assert [p[1] for p in own] == np.cumsum([0] + [p[2] for p in own[:-1]]).tolist()
        assert all(p[2] == 128 for p in own[1:]) and len(own) == -(-len(ids) // 128)
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 128
    assert len(sequences) <= 1.03 * sum(r.length for r in rows) / 128 + 1
    assert packing.pack_documents(empty, vocabulary()).count() == 0


def test_token_counts_equal_the_library(spark, empty):
    from tokenizers import Tokenizer
    rng = random.Random(1)
    signs = [*"aeisrtdmvlnSTREVL'''    \n\n\t.,!?-_09éüñ文字🙂\u0085\u001c½", "'re", "'ll", "'ve", " the", "ing",
             "<|endoftext|>", "==", "   ", "1234"]
    texts = ["".join(rng.choices(signs, k=rng.randint(0, 80))) for _ in range(3000)]
    texts += ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(1, 60))) for _ in range(1000)]
    texts += [None, "", " ", "a" * 3000, "'" * 100, "x" + " " * 700]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(table, vocabulary()).collect()}
    library = Tokenizer.from_file(vocabulary())
    encoded = library.encode_batch([t or "" for t in texts], add_special_tokens=False)
    assert got == {i: (len((t or "").encode()), len(e.ids)) for i, (t, e) in enumerate(zip(texts, encoded))}
    assert token_counts.count_tokens(empty, vocabulary()).count() == 0


def test_extra_columns_may_have_any_name(docs):
    names = ["_before", "_row", "_part", "_size", "_key", "_tie", "_text", "_doc", "_name", "_named", "a b.c", "other"]
    replaced = ["shard", "slot", "n_words", "n_removed", "size", "source_size", "target", "taken"]
    extra = docs.withColumns({c: F.lit(c) for c in names + replaced})
    for operator, added in ((lambda d: sharding.hilbert_shards(d, 4), replaced[:2]),
                            (substrings.without_repeats, replaced[2:4]), (mixing.words_taken, replaced[4:])):
        want = {(r.doc_id, *[r[c] for c in added]) for r in operator(docs).collect()}
        rows = operator(extra).collect()
        assert {(r.doc_id, *[r[c] for c in added]) for r in rows} == want
        assert all(r[c] == c for r in rows for c in names)
