"""Spelling variants: words that are one letter apart, and the form that each is a variant of.

A word is a point whose coordinates say how often it has each letter. One edit moves the point
by one step (a letter more or fewer) or two (another letter), so near words are close together,
and K-d trees over the points find them:

1. Each word length has its own trees, and a word is looked for among words of its own length
   and among those with one letter more.
2. A first tree per length, shaped by a sample of words, cuts the space into cells of bounded
   size, which tasks share out. A word goes to its own cell and to those that one edit can reach.
3. Inside a cell, a second tree narrows the search to a few words. Only for those the order of
   the letters is compared.

The sample decides how evenly the work is spread. Every word is searched in either case.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portolan.llm.text import stored

#: Latin letters up to U+00FF, with the two signs among them.
LETTERS = "([A-Za-zÀ-ÿ]+)"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Coordinates: a to z, then U+00C0 to U+00FF.
DIMENSIONS = 26 + 64
#: Words in a cell, and in a leaf of the tree within it.
CELL, LEAF = 20_000, 12
#: Words that shape the first trees, about.
SAMPLE = 50_000
#: Words that go down a tree together, and letters compared at a time.
SLICE, LETTER_BLOCK = 4096, 1 << 24
PLACE_SCHEMA = "length int, cell int, visits boolean, word string, n long"
PLACE_ROWS = pa.schema([("length", pa.int32()), ("cell", pa.int32()), ("visits", pa.bool_()), ("word", pa.string()), ("n", pa.int64())])
NEAR_ROWS = pa.schema([("word", pa.string()), ("n", pa.int64()), ("near", pa.string()), ("near_n", pa.int64())])


def count_words(docs: DataFrame, min_length: int = 7, min_count: int = 2) -> DataFrame:
    """word and n for every run of letters in the texts; capitals A-Z count as small letters."""
    runs = docs.select(F.explode(F.regexp_extract_all(F.col("text").cast("string"), F.lit(LETTERS), F.lit(1))).alias("run"))
    counts = runs.where(F.char_length("run") >= min_length).groupBy("run").agg(F.count("*").alias("n"))
    words = counts.groupBy(F.translate("run", CAPITALS, CAPITALS.lower()).alias("word")).agg(F.sum("n").alias("n"))
    return words.where(F.col("n") >= min_count)


def codes_of(words: list[str]) -> np.ndarray:
    """The letters of words of the same length, one row each, as numbers from 0."""
    points = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32).reshape(len(words), -1)
    return np.where(points < 0xC0, points - 97, points - 0xC0 + 26).astype(np.uint8)


def letter_counts(codes: np.ndarray) -> np.ndarray:
    """How often each word has each letter."""
    flat = codes.astype(np.int64) + np.arange(len(codes))[:, None] * DIMENSIONS
    return np.bincount(flat.ravel(), minlength=len(codes) * DIMENSIONS).reshape(-1, DIMENSIONS).astype(np.int32)


@dataclass
class Tree:
    """A K-d tree: words with at most ``bound`` times ``letter`` are left below a node, others right.

    A leaf has letter -1 and its number in ``left``.
    """

    letter: np.ndarray
    bound: np.ndarray
    left: np.ndarray
    right: np.ndarray

    @property
    def leaves(self) -> int:
        return int((self.letter < 0).sum())


def grow(counts: np.ndarray, leaf: int) -> Tree:
    """A tree over the points, split as evenly as single letters allow, down to ``leaf`` points."""
    nodes: list[list[int]] = [[-1, 0, 0, 0]]
    todo, leaves = [(0, np.arange(len(counts)))], 0
    while todo:
        node, rows = todo.pop()
        own = counts[rows]
        if len(rows) > leaf:
            above = np.stack([(own > bound).sum(axis=0) for bound in range(3)])
            bound, letter = np.unravel_index(np.abs(2 * above - len(rows)).argmin(), above.shape)
            if 0 < above[bound, letter] < len(rows):
                right = own[:, letter] > bound
                nodes[node] = [int(letter), int(bound), len(nodes), len(nodes) + 1]
                todo += [(len(nodes), rows[~right]), (len(nodes) + 1, rows[right])]
                nodes += [[-1, 0, 0, 0], [-1, 0, 0, 0]]
                continue
        nodes[node][2] = leaves
        leaves += 1
    return Tree(*np.array(nodes, dtype=np.int32).T)


def within_reach(tree: Tree, counts: np.ndarray, more: int, fewer: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (point, leaf) where so many letters more and fewer can lead into the leaf's box."""
    point, node = np.arange(len(counts)), np.zeros(len(counts), dtype=np.int32)
    up, down = np.full(len(counts), more, dtype=np.int8), np.full(len(counts), fewer, dtype=np.int8)
    points, leaves = [], []
    while len(point):
        letter = tree.letter[node]
        ended = letter < 0
        points.append(point[ended])
        leaves.append(tree.left[node[ended]])
        point, node, up, down, letter = (x[~ended] for x in (point, node, up, down, letter))
        over = counts[point, letter] - tree.bound[node]  # above 0: the point lies on the right
        left = np.maximum(over, 0) <= down
        right = np.maximum(1 - over, 0) <= up
        point = np.concatenate([point[left], point[right]])
        down, up = (
            np.concatenate([down[left] - np.maximum(over[left], 0), down[right]]).astype(np.int8),
            np.concatenate([up[left], up[right] - np.maximum(1 - over[right], 0)]).astype(np.int8),
        )
        node = np.concatenate([tree.left[node[left]], tree.right[node[right]]])
    return np.concatenate([*points, np.zeros(0, np.int64)]), np.concatenate([*leaves, np.zeros(0, np.int32)])


def one_edit_apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether rows of ``a`` become those of ``b`` with one letter replaced, or added if ``b`` is longer."""
    if a.shape[1] == b.shape[1]:
        return (a != b).sum(axis=1) == 1
    before, after = a == b[:, :-1], a == b[:, 1:]
    prefix = np.logical_and.accumulate(before, axis=1).sum(axis=1)
    suffix = np.logical_and.accumulate(after[:, ::-1], axis=1).sum(axis=1)
    return prefix + suffix >= a.shape[1]


def parity(counts: np.ndarray) -> np.ndarray:
    """One bit per letter, set if the count is odd; letters share bits. One edit changes two at most."""
    bits = np.zeros((len(counts), 64), dtype=np.int32)
    bits[:] = counts[:, :64]
    bits[:, 38:] += counts[:, 64:]
    return np.packbits((bits & 1).astype(bool), axis=1).view(np.uint64).ravel()


class Cell:
    """The words of one cell, ready to be searched."""

    def __init__(self, words: list[str]):
        self.codes = codes_of(words)
        counts = letter_counts(self.codes)
        self.tree = grow(counts, LEAF)
        point, leaf = within_reach(self.tree, counts, 0, 0)
        self.members = point[np.argsort(leaf, kind="stable")]
        self.starts = np.searchsorted(np.sort(leaf), np.arange(self.tree.leaves + 1))
        self.parity = parity(counts)

    def search(self, words: list[str], inside: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs (word, member) one edit apart. ``inside``: the words are the members, and each pair comes once."""
        codes = codes_of(words)
        counts = letter_counts(codes)
        marks, length = parity(counts), codes.shape[1]
        fewer = 1 if length == self.codes.shape[1] else 0
        for start in range(0, len(words), SLICE):
            query, leaf = within_reach(self.tree, counts[start : start + SLICE], 1, fewer)
            sizes = self.starts[leaf + 1] - self.starts[leaf]
            query = np.repeat(query + start, sizes)
            first = np.repeat(self.starts[leaf] - (np.cumsum(sizes) - sizes), sizes)
            member = self.members[first + np.arange(len(query))]
            close = np.bitwise_count(marks[query] ^ self.parity[member]) <= 1 + fewer
            if inside:
                close &= query < member
            query, member = query[close], member[close]
            step = max(1, LETTER_BLOCK // max(length, 1))
            for at in range(0, len(query), step):
                q, m = query[at : at + step], member[at : at + step]
                near = one_edit_apart(codes[q], self.codes[m])
                yield q[near], m[near]


def first_trees(words: DataFrame) -> dict[int, Tree]:
    """A tree for each length of the sampled words, with a leaf for every CELL words or so."""
    total = words.count()
    if total <= CELL:
        return {}
    part = min(1.0, SAMPLE / total)
    drawn = words.where(F.pmod(F.xxhash64("word"), F.lit(1 << 32)) < int(part * (1 << 32))).select("word").collect()
    by_length: dict[int, list[str]] = {}
    for (word,) in sorted(drawn):
        by_length.setdefault(len(word), []).append(word)
    return {length: grow(letter_counts(codes_of(own)), max(1, int(CELL * part))) for length, own in by_length.items()}


def placed(words: DataFrame) -> DataFrame:
    """Every word in its own cell, and as a visitor in the further cells where it can have near words."""
    trees, alone = first_trees(words), Tree(*np.array([[-1], [0], [0], [0]], dtype=np.int32))

    def rows(length: int, cells: np.ndarray, visits: bool, words: pa.Array, counts: pa.Array, who: np.ndarray) -> pa.RecordBatch:
        same = [pa.array(np.full(len(who), length, np.int32)), pa.array(cells, pa.int32()), pa.array(np.full(len(who), visits))]
        return pa.RecordBatch.from_arrays([*same, words.take(pa.array(who)), counts.take(pa.array(who))], schema=PLACE_ROWS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pa.compute.utf8_length(batch.column("word")).to_numpy()
            for length in np.unique(lengths).tolist():
                own = batch.filter(pa.array(lengths == length))
                words, counts = own.column("word"), own.column("n")
                points = letter_counts(codes_of(words.to_pylist()))
                who, cell = within_reach(trees.get(length, alone), points, 0, 0)
                yield rows(length, cell, False, words, counts, who)
                home = np.zeros(len(points), dtype=np.int32)
                home[who] = cell
                who, cell = within_reach(trees.get(length, alone), points, 1, 1)
                later = cell > home[who]  # the other way round, the other word visits
                yield rows(length, cell[later], True, words, counts, who[later])
                who, cell = within_reach(trees.get(length + 1, alone), points, 1, 0)
                yield rows(length + 1, cell, True, words, counts, who)

    return words.select("word", "n").mapInArrow(run, PLACE_SCHEMA)


def near_words(words: DataFrame) -> DataFrame:
    """word, n, near and near_n for every ordered pair of words that are one edit apart."""

    def pairs(cell: Cell, members: tuple[list[str], list[int]], visitors: tuple[list[str], list[int]], inside: bool) -> Iterator[pa.RecordBatch]:
        if not visitors[0]:
            return
        sides = [(pa.array(words, pa.string()), pa.array(counts, pa.int64())) for words, counts in (visitors, members)]
        for found in cell.search(visitors[0], inside):
            a, b = ([column.take(pa.array(rows)) for column in side] for side, rows in zip(sides, found))
            if len(found[0]):
                yield pa.RecordBatch.from_arrays([*a, *b], schema=NEAR_ROWS)
                yield pa.RecordBatch.from_arrays([*b, *a], schema=NEAR_ROWS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, cell = None, None
        members: tuple[list[str], list[int]] = ([], [])
        waiting: dict[int, tuple[list[str], list[int]]] = {}

        def visit() -> Iterator[pa.RecordBatch]:
            nonlocal cell, waiting
            if members[0] and (cell is None or waiting):
                if cell is None:
                    cell = Cell(members[0])
                    yield from pairs(cell, members, members, True)
                for visitors in waiting.values():
                    yield from pairs(cell, members, visitors, False)
            waiting = {}

        for batch in batches:
            for length, number, visits, word, n in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if key != (length, number):
                    yield from visit()
                    key, cell, members = (length, number), None, ([], [])
                side = waiting.setdefault(len(word), ([], [])) if visits else members
                side[0].append(word)
                side[1].append(n)
            if waiting:
                yield from visit()
        yield from visit()

    ordered = placed(words).repartition("length", "cell").sortWithinPartitions("length", "cell", "visits")
    return ordered.mapInArrow(run, "word string, n long, near string, near_n long")


def roots(forms: DataFrame) -> DataFrame:
    """word and root for rows (word, form): where following the forms ends."""
    found = stored(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        # Each round doubles the steps taken.
        further = found.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(found.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling-roots")
        if moved.where("moved").isEmpty():
            return found
        found = moved.drop("moved")


def variants(docs: DataFrame, min_length: int = 7, min_count: int = 2, times: int = 10) -> DataFrame:
    """word, form, root, n, n_near and form_n for every word of the texts.

    Words have at least ``min_length`` letters and occur ``min_count`` times. Near words differ
    in one letter added, left out or replaced. ``form`` is the most frequent near word (the
    first in code-point order among equals), if it is ``times`` as frequent as the word or
    more, else null. ``root`` is where following the forms ends, the word itself if it has none.
    Null texts have no words, and repeated rows count like others.
    """
    words = stored(count_words(docs, min_length, min_count), "spelling-words")
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near"))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    known = words.join(near, "word", "left")
    takes = -F.col("best.rank") >= times * F.col("n")
    known = stored(
        known.select(
            "word", F.when(takes, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(takes, -F.col("best.rank")).alias("form_n"),
        ),
        "spelling-forms",
    )
    ends = roots(known.where("form is not null"))
    return known.join(ends, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
