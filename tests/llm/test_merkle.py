"""The manifest against a plain tree over small tables that hold every odd kind of row."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from portolan.llm import merkle

#: Made up: one source large enough for several stored subtrees, and rows of every odd kind.
ROWS = [(i, f"text {i}\n", "a", "en", i) for i in range(1700)] + [
    (None, None, None, None, None), (None, "no id", None, None, 1), (7, "same id", "b", "", 3), (7, "same id", "b", "", 3), (8, "é" * 200_000, "b", None, 4), (9, "", "é", "en", 0),
]


def h(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row) -> str:
    doc_id, text, source, lang, n_chars = row
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))


def root(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [h(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0]


@pytest.mark.parametrize("levels", range(1, 8))
def test_addresses_fill_the_array_and_keep_split_halves_together(levels):
    places = [place for depth in merkle.addresses(levels) for place in depth.tolist()]
    assert sorted(places) == list(range(merkle.size(levels)))
    top = levels // 2
    upper = [place for depth in merkle.addresses(levels)[:top] for place in depth.tolist()]
    assert sorted(upper) == list(range(merkle.size(top) if top else 0))


def test_every_document_folds_to_the_root_of_a_plain_tree(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, source string, lang string, n_chars long").withColumns({"tree": F.lit("x"), "digest": F.lit("x"), "item": F.lit(1)})
    changed = merkle.leaf_digest(docs, text=F.replace("text", F.lit("\n"))).alias("changed")
    proofs = merkle.write_manifest(docs, keep=[changed]).proofs()
    rows = proofs.select("item.doc_id", "leaf", "subroot", "root", merkle.fold(F.col("leaf")).alias("kept"), merkle.fold(F.col("item.changed")).alias("changed")).collect()
    subroots = {}
    for source in {row[2] for row in ROWS}:
        own = sorted(((row[0] is not None, row[0] or 0, leaf(row)) for row in ROWS if row[2] == source))
        subroots[source] = root([digest for *_, digest in own])
    top = root([subroots[s] for s in sorted(subroots, key=lambda s: (s is not None, (s or "").encode()))])
    assert sorted((str(r["doc_id"]), r["leaf"], r["subroot"]) for r in rows) == sorted((str(row[0]), leaf(row), subroots[row[2]]) for row in ROWS)
    assert {r["root"] for r in rows} == {r["kept"] for r in rows} == {top}
    assert sum(r["changed"] == top for r in rows) == sum("\n" not in (row[1] or "") for row in ROWS)


def test_no_documents_have_no_root(spark):
    manifest = merkle.write_manifest(spark.createDataFrame([], "doc_id long, text string, source string, lang string, n_chars long"))
    assert manifest.root is None and manifest.proofs().isEmpty()
