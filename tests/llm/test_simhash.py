"""Fingerprints and their groups against plain versions."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from portolan.llm import simhash


def plain_fingerprint(text: str | None) -> int:
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), word) for word in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
    shingles = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(x >> bit & 1 for x in hashes) > len(hashes))


@pytest.mark.parametrize("text", [None, "", " \t\n", "One", "one two", "ÉA b c d", "a b c " * 5, " ".join(map(str, range(3000)))])
def test_fingerprint_equals_plain_count(text, monkeypatch):
    monkeypatch.setattr(simhash, "CHUNK", 50)  # so that texts are cut
    assert simhash.fingerprint(None if text is None else text.encode(), 3) == plain_fingerprint(text)


def plain_groups(prints: list[int]) -> list[int]:
    group = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= 3 and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    return group


def clustered(rng: random.Random) -> list[int]:
    """Clusters in which neighbours differ in a few bits, and values near none."""
    prints = {rng.getrandbits(64) for _ in range(60)} | {0, 2**64 - 1, 7, 15}
    for _ in range(4):
        value = rng.getrandbits(64)
        for _ in range(60):
            for bit in rng.sample(range(64), rng.randrange(1, 6)):
                value ^= 1 << bit
            prints.add(value)
    return sorted(prints)


@pytest.mark.parametrize("node", [simhash.NODE, 10])
def test_links_connect_exactly_what_near_fingerprints_connect(spark, monkeypatch, node):
    monkeypatch.setattr(simhash, "NODE", node)  # at 10, upper nodes are split again
    prints = clustered(random.Random(node))
    df = spark.createDataFrame([(simhash.signed(p),) for p in prints], "fingerprint long")
    group = {p: p for p in prints}
    for a, b in simhash.near_links(df).collect():
        a, b = a % 2**64, b % 2**64
        assert a in group and b in group
        old, new = group[a], group[b]
        group = {p: new if g == old else g for p, g in group.items()}
    plain = plain_groups(prints)
    assert len(set(zip(plain, group.values()))) == len(set(plain)) == len(set(group.values()))


def test_groups_are_left_out_without_looking_at_their_members():
    rng = random.Random(1)
    prints = np.sort(np.array([(side << 40) + rng.getrandbits(20) for side in (0, 0xFFFFFF) for _ in range(64)], dtype=np.uint64))
    levels = simhash.index_levels(prints, np.zeros(128, dtype=np.int64))
    top = levels[-2]
    differing = np.bitwise_count((prints[0] ^ top["bits"]) & top["own"])
    assert (differing[len(differing) // 2 :] > simhash.DISTANCE).all()


def test_odd_rows_have_defined_groups(spark):
    rows = [(5, None), (3, ""), (None, " "), (4, "one"), (4, "one"), (9, "ONE"), (None, "nameless"), (8, "word " * 300_000)]
    df = spark.createDataFrame([(*row, "x", 1) for row in rows], "doc_id long, text string, fingerprint string, component int")
    got = sorted((str(r["doc_id"]), str(r["component_id"])) for r in simhash.near_duplicates(df).collect())
    assert got == sorted([("5", "3"), ("3", "3"), ("None", "3"), ("4", "4"), ("4", "4"), ("9", "4"), ("None", "None"), ("8", "8")])
    assert simhash.near_duplicates(df.where("false")).isEmpty()
