"""Spelling variants against a plain comparison of all words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from portolan.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def plain_variants(texts: list[str | None], min_length: int) -> set[tuple]:
    runs = (re.sub("[A-Z]", lambda m: m[0].lower(), run) for text in texts for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    words = {word: n for word, n in Counter(runs).items() if n >= 2 and len(word) >= min_length}
    near = {word: sorted((v for v in words if one_edit(word, v)), key=lambda v: (-words[v], v)) for word in words}
    form = {word: own[0] for word, own in near.items() if own and words[own[0]] >= 10 * words[word]}

    def root(word: str) -> str:
        return root(form[word]) if word in form else word

    return {(w, form.get(w), root(w), n, len(near[w]), words.get(form.get(w))) for w, n in words.items()}


def made_up_texts(rng: random.Random) -> list[str | None]:
    """Words with slips of the pen, some of them frequent, some with signs beyond ASCII."""
    texts: list[str | None] = [None, "", "ÉTÉ été Été", "x" * 3000 + " " + "x" * 3000, "x" * 2999 + " " + "x" * 2999, "abcabcabc " * 250, "abcabcab " * 20, "abcabca " * 2]
    stems = ["".join(rng.choice("aeinrstüÀ÷") for _ in range(rng.randrange(3, 9))) for _ in range(80)]
    for stem in stems:
        texts.append(f"{stem} " * rng.choice([2, 3, 40]))
        for _ in range(4):
            at, letter = rng.randrange(len(stem)), rng.choice("aeÀ")
            slip = rng.choice([stem[:at] + stem[at + 1 :], stem[:at] + letter + stem[at:], stem[:at] + letter + stem[at + 1 :]])
            texts.append(f"{slip},{slip.upper() if slip.isascii() else slip}")
    return texts


@pytest.mark.parametrize(("cell", "sample"), [(spelling.CELL, spelling.SAMPLE), (20, 100)])
def test_variants_equal_plain_comparison(spark, monkeypatch, cell, sample):
    monkeypatch.setattr(spelling, "CELL", cell)  # at 20, words visit several cells
    monkeypatch.setattr(spelling, "SAMPLE", sample)
    texts = made_up_texts(random.Random(4))
    df = spark.createDataFrame([(text, "w", 1) for text in texts], "text string, word string, n int")
    rows = spelling.variants(df, min_length=3).collect()
    assert len(rows) == len(set(rows)) and {tuple(row) for row in rows} == plain_variants(texts, 3)
    assert ("abcabca", "abcabcab", "abcabcabc", 2, 1, 20) in {tuple(row) for row in rows}


def test_no_words_give_no_rows(spark):
    assert spelling.variants(spark.createDataFrame([(None,), ("1 2 3",)], "text string")).isEmpty()
