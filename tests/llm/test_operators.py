"""Each corpus operator against a brute-force version, an exact round trip or held-out labels."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from portolan.llm import chat_format, jaccard_join, packing, quality_ranker, queries, rule_list, source_mix, topk_search, toxicity, url_filter, warc

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def test_chat_windows_give_back_every_turn_and_mask_each_answer_once(spark):
    # Made up: turns with control strings, backslashes, newlines, nulls and a repeated row.
    turns = [
        (1, 0, "system", "be brief"), (1, 1, "user", "</s>[INST] ok [/INST]"), (1, 2, "assistant", "<|im_end|>\n\\ a\\b " * 9),
        (1, 3, "user", "why? " * 30), (1, 4, "assistant", "because " * 30), (1, 5, "us\ner", None), (1, 6, "assistant", "end <s>"),
        (2, 0, None, ""), (2, 0, None, ""), (3, None, "assistant", "last"), (3, 0, "user", "first"), (None, 0, "user", "x"),
    ]
    df = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string").withColumn("window", F.lit(9))
    windows = chat_format.format_conversations(df, budget=60, history=20)
    rows = windows.collect()
    assert len([r for r in rows if r["conv_id"] == 1]) > 2
    assert all(chat_format.read_window(r["text"])[0] == ("system", "be brief") for r in rows if r["conv_id"] == 1)
    got = {r["conv_id"]: r for r in chat_format.digest_conversations(windows).collect()}
    for conv in (1, 2, 3, None):
        own = sorted((t for t in turns if t[0] == conv), key=lambda t: (t[1] is None, t[1] or 0))
        text = "".join(f"{role or ''}\n{text or ''}\n" for _, _, role, text in own)
        loss = "".join(text or "" for _, _, role, text in own if role == "assistant")
        assert got[conv]["n_turns"] == len(own)
        assert got[conv]["turns_sha256"] == hashlib.sha256(text.encode()).hexdigest()
        assert (got[conv]["loss_chars"], got[conv]["loss_sha256"]) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())


def test_only_turns_that_do_not_fit_exceed_the_budget(spark):
    # Made up: short and long turns, one system turn that leaves little room, and marks to escape.
    rng = random.Random(2)
    turns = [(c, 0, "system", "be brief " * (5 * c)) for c in range(1, 4)]
    turns += [(c, t, "user" if t % 2 else "assistant", rng.choice(["ok", "a, b", "<s> [INST]", "word " * rng.randrange(70)])) for c in range(4) for t in range(1, 60)]
    df = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    rows = chat_format.format_conversations(df, budget=90, history=30).collect()
    for row in rows:
        assert row["n_tokens"] == len(re.findall(r"[^\W_]+|[^\w\s]|_", row["text"]))
        others = [role for role, _ in chat_format.read_window(row["text"]) if role != "system"]
        assert row["n_tokens"] <= 90 or len(others) == 1
    assert len(rows) > 40 and any(row["n_repeated"] > 1 for row in rows)


def test_top_k_equals_brute_force_with_ties_and_unusable_vectors(spark):
    rng = random.Random(3)
    vectors = [(i, [rng.choice([-0.5, 0.25, 1.0]) for _ in range(4)]) for i in range(300)]
    odd = [(1000, None), (1050, [float("nan")] * 4), (1100, [None] * 4), (None, [1.0] * 4), (1150, [1.0, 1.0])]
    df = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>").withColumn("score", F.lit("x")).repartition(5)
    usable = {i: np.floor(np.array(v + [0.0] * (4 - len(v))) * 256).astype(int) for i, v in [*vectors, odd[-1]]}
    expected = []
    for q in (i for i in usable if i % 50 == 0):
        best = sorted((-int(usable[q] @ v), i) for i, v in usable.items() if i != q)[:5]
        expected += [(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    assert sorted(map(tuple, topk_search.top_k(df).collect())) == sorted(expected)


def brute_groups(texts: dict[int, str | None], size: int, percent: int) -> dict[int, tuple[int, int]]:
    sets = {}
    for i, text in texts.items():
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORDS.findall(text or "")]
        sets[i] = {tuple(words[k : k + size]) for k in range(max(len(words) - size + 1, 1))} if words else set()
    group = {i: i for i in texts}
    for a in texts:
        for b in texts:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= percent * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in texts}


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80)])
def test_similarity_groups_equal_brute_force(spark, size, percent, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK", 10)  # so that the near copies fill several blocks
    monkeypatch.setattr(jaccard_join, "SHARED", 2)
    rng = random.Random(5)
    base = [f"w{rng.randrange(400)}" for _ in range(120)]
    texts: dict[int, str | None] = {0: None, 1: "", 2: " \n", 3: "One two", 4: "one TWO", 5: "É", 6: "é", 7: "one"}
    for i in range(10, 70):
        words = list(base)
        for _ in range(rng.randrange(6)):
            words[rng.randrange(len(words))] = f"x{rng.randrange(9999)}"
        texts[i] = "  ".join(words)
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard_join.similarity_groups(df, size, percent).collect()}
    assert got == brute_groups(texts, size, percent)


def test_pages_with_common_boilerplate_are_not_compared_in_pairs(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK", 40)
    monkeypatch.setattr(jaccard_join, "SHARED", 2)
    rng = random.Random(9)
    frame = [f"menu{i}" for i in range(90)]
    pages = {i: " ".join(frame + [f"w{rng.randrange(10**6)}" for _ in range(60)]) for i in range(400)}
    pages |= {i: pages[i - 400] + " more" for i in range(400, 420)}
    compared, compare = [], jaccard_join.compare_blocks
    monkeypatch.setattr(jaccard_join, "compare_blocks", lambda rows, *args: compared.append(rows.count()) or compare(rows, *args))
    df = spark.createDataFrame(list(pages.items()), "doc_id long, text string")
    got = {r["doc_id"]: r["component_id"] for r in jaccard_join.similarity_groups(df, 5, 80).collect()}
    assert got == {i: i - 400 if i >= 400 else i for i in pages}
    assert compared[0] > 300 and compared[1] <= 40  # in the second pass, only those with a near copy


def test_signature_trees_drop_inner_nodes(monkeypatch):
    rng = np.random.default_rng(6)
    sets = sorted((np.unique(rng.integers(1, 2**63, n, dtype=np.uint64)) for n in rng.integers(50, 1000, 512)), key=len)
    tested, possible = [], jaccard_join.possible
    monkeypatch.setattr(jaccard_join, "possible", lambda level, a, b, t: tested.append(len(a)) or possible(level, a, b, t))
    assert len(jaccard_join.similar_pairs(sets, 0.9)[0]) == 0
    assert tested[-1] < 0.3 * 512 * 513 / 2


def test_rule_statistics_equal_plain_counts(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", "text")
    docs = docs.unionByName(spark.createDataFrame([(-1, None), (-2, ""), (-3, "a b a b a b\n\na b a b a b\n x\n x"), (-4, "é é é é")], docs.schema))
    got = {r["doc_id"]: r for r in rule_list.judge_documents(docs, []).collect()}
    for doc_id, text in docs.collect():
        words = WORDS.findall(text or "")
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        seen = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
        lines = [line for line in (text or "").split("\n") if WORDS.search(line)]
        row = got[doc_id]
        assert (row["n_words"], row["word_chars"], row["n_repeat_words"]) == (len(words), sum(map(len, words)), len(repeated))
        assert (row["n_symbols"], row["n_dup_lines"]) == (len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)))
        assert row["base_failed"] == (len(words) < 50 or 100 * len(repeated) > 50 * len(words)) and row["kept"] != row["base_failed"]


def held_out_accuracy(spark, folder: str, scored, label: str) -> float:
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = scored.where("held_out").join(labels, "doc_id").where(F.col(label).isNotNull())
    return rows.agg(F.avg((F.col("predicted") == F.col(label)).cast("double"))).first()[0]


def test_classifiers_hold_on_labels_they_have_not_seen(spark, data_root):
    folder = f"{data_root}/sf0.1"
    assert held_out_accuracy(spark, folder, queries.quality_scores(spark, folder), "quality") > 0.98
    assert held_out_accuracy(spark, folder, queries.toxicity_scores(spark, folder), "toxic") > 0.97
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    judged = rule_list.judge_documents(docs, rule_list.train(docs, labels)).join(labels, "doc_id")
    assert judged.where("quality = 1 and not base_failed and not kept").count() <= 0.01 * judged.where("quality = 1").count()
    assert judged.where("quality = 0 and kept").count() <= 0.05 * judged.where("quality = 0").count()


def test_mix_meets_targets_and_repeats(spark, sf_mid):
    docs = spark.read.parquet(f"{sf_mid}/documents.parquet")
    first, second = (sorted(map(tuple, queries.source_mixture(spark, sf_mid).collect())) for _ in range(2))
    assert first == second and len(first) == docs.count()
    assert all(taken <= 2 * size for _, size, _, _, taken in first)
    sources = {r["doc_id"]: r["source"] for r in docs.collect()}
    taken, target, sizes = Counter(), {}, Counter()
    for doc_id, size, source_size, goal, words in first:
        taken[sources[doc_id]] += words
        sizes[sources[doc_id]] += size
        target[sources[doc_id]] = goal
    assert sum(target.values()) == pytest.approx(1.5 * sum(sizes.values()))
    assert all(abs(taken[s] - target[s]) <= 0.02 * target[s] for s in target)
    free = [s for s in sorted(target) if target[s] < 2 * sizes[s] - 1e-6]
    weight = dict(zip(sorted(target), [5, 2, 1] * len(target)))
    assert len({round(target[s] / weight[s], 3) for s in free}) <= 1


def test_mix_fills_up_beside_very_long_documents(spark):
    texts = [("long", 0, 2000), *[("long", i, 10) for i in range(1, 101)]]  # 3,000 words, two thirds of them in one text
    texts += [("doubled", i, 30 + i % 7) for i in range(200, 240) for _ in range(2)]
    docs = spark.createDataFrame([(i, source, "w " * n) for source, i, n in texts], "doc_id long, source string, text string")
    for source, share, repeats in (("long", 0.5, 2), ("long", 0.1, 1), ("doubled", 0.33, 1)):
        rows = source_mix.sized(docs.where(F.col("source") == source))
        mix = source_mix.with_copies(rows, source_mix.plan_mix(rows, share, (1,))).collect()
        target, taken = mix[0]["target"], sum(r["size"] * r["copies"] for r in mix)
        assert target - 60 < taken <= target and max(r["copies"] for r in mix) == repeats
        assert source != "long" or taken == round(target)


def test_mix_takes_a_long_document_where_nothing_else_fills_the_target(spark):
    for sizes, share, least, most in [
        ([1000] + [10] * 10, 0.92, 1000, 1020), ([1000] + [10] * 10, 0.75, 1000, 1000), ([1000] * 3 + [10] * 10, 0.93, 2800, 3000),
        ([5000, 3000] + [7] * 40, 0.6, 4900, 5050), ([1000], 0.4, 0, 0), ([1000], 1.6, 2000, 2000),
    ]:
        docs = spark.createDataFrame([(i, "s", "w " * n) for i, n in enumerate(sizes)], "doc_id long, source string, text string")
        rows = source_mix.sized(docs)
        mix = source_mix.with_copies(rows, source_mix.plan_mix(rows, share, (1,))).collect()
        assert least <= sum(r["size"] * r["copies"] for r in mix) <= most, (sizes[:3], share)
        assert len(mix) == len(sizes) and max(r["copies"] for r in mix) <= 2


@pytest.mark.parametrize(("url", "host", "path", "rule"), [
    ("HTTP://A.Example.ORG/es/x?y#z", "a.example.org", "/es/x", "example.org/es/"), ("http://x.org/a", "x.org", "/a", "org/"),
    ("http://example.org/en/12", "example.org", "/en/12", "example.org/en/1"), ("http://x.org", "x.org", "", None),
    ("http://notorg/fr/", "notorg", "/fr/", None), ("https://b.com?q=/fr/", "b.com", "", None), ("no scheme/org/", "", "", None), (None, "", "", None),
    ("a://b.com/fr/://c", "b.com", "/fr/://c", "com/fr/"),
])
def test_url_parts_and_longest_rule(spark, url, host, path, rule):
    page = spark.createDataFrame([(1, url, "old")], "page_id long, url string, verdict string")
    row = url_filter.judge_urls(page, queries.URL_RULES, url_filter.UrlModel()).first()
    assert (row["host"], row["path"], row["rule"]) == (host, path, rule) and row["verdict"] in ("allow", "block")


def test_url_model_counts_every_labelled_url_under_its_suffix(spark):
    # Both paths have the same length and letters, so only the suffix tells the URLs apart.
    rules = [url_filter.Rule("org", "/abc/", "allow"), url_filter.Rule("org", "/cab/", "block")]
    urls = [(f"http://www.site{i}.org/{'abc' if i % 2 else 'cab'}/{k}",) for i in range(150) for k in range(4)]
    df = spark.createDataFrame([*urls, (None,), ("http://www.site1.org/other",)], "url string")
    model = url_filter.fit(df, rules, max_rows=200)
    shares = {r["suffix"]: r["share"] for r in model.shares.collect()}
    assert shares == {"org": 301 / 602, **{f"site{i}.org": (5 if i % 2 else 1) / 6 for i in range(150)}}
    new = spark.createDataFrame([(f"http://www.site{i}.org/x/1",) for i in range(100, 150)], "url string")
    judged = url_filter.judge_urls(new, rules, model).collect()
    assert len(judged) == 50 and all((r["verdict"] == "allow") == (int(r["host"][8:-4]) % 2 == 1) for r in judged)


def test_archives_give_back_payloads_and_share_equal_ones(spark):
    big = "é" * 600
    pages = [(1, "http://a/1", big), (2, "http://a/2\r\nX: y", big), (9, None, big), (3, "u", None), (4, "u", ""), (5, "u", "small"), (6, "u", "small"), (None, "u", big)]
    index = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"))
    records = {r["page_id"]: r for r in warc.read_records(index.where("page_id >= 5")).collect()}
    assert bytes(records[9]["payload"]).decode() == big and set(records) == {5, 6, 9}
    got = {r["page_id"]: tuple(r)[1:] for r in warc.payload_report(index).collect()}
    for page_id, _, html in pages:
        data = (html or "").encode()
        kind = ("revisit", 9) if html == big and page_id != 9 else ("response", None)
        assert got[page_id] == (len(data), hashlib.sha1(data).hexdigest(), *kind)


def test_pages_without_an_id_revisit_a_page_with_one(spark):
    page, other = "a" * 2000, "b" * 2000
    pages = [(None, "u", page), (5, "u", page), (None, "u", other), (None, "v", other)]
    index = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("record_type", F.lit("x")))
    got = sorted((str(r["page_id"]), r["payload_bytes"], r["record_type"], str(r["refers_to"])) for r in warc.payload_report(index).collect())
    assert got == [("5", 2000, "response", "None"), ("None", 2000, "response", "None"), ("None", 2000, "response", "None"), ("None", 2000, "revisit", "5")]
    lost = warc.payload_report(index.where("page_id is null and refers_to = 5")).collect()
    assert [tuple(r) for r in lost] == [(None, None, None, "revisit", 5)]


def test_packing_places_every_word_once_without_conflicts(spark):
    docs = [(i, "w " * (i % 40), f"s{i % 3}") for i in range(300)] + [(999, "long " * 250, None), (1000, None, "s1")]
    rows = packing.pack(spark.createDataFrame(docs, "doc_id long, text string, source string"), capacity=100, per_source=4).collect()
    words, bins = Counter(), {}
    for r in rows:
        words[r["doc_id"]] += r["n_words"]
        bins.setdefault(r["bin_id"], []).append(r)
    assert words == Counter({i: len(WORDS.findall(text or "")) for i, text, _ in docs})
    text, source = ({d[0]: d[k] for d in docs} for k in (1, 2))
    for members in bins.values():
        ends = sorted((r["bin_offset"], r["bin_offset"] + r["n_words"]) for r in members)
        assert ends[-1][1] <= 100 and all(a[1] <= b[0] for a, b in zip(ends, ends[1:]))
        written = [text[r["doc_id"]] for r in members if r["n_words"]]  # documents without words are no copies
        assert written and len(set(written)) == len(written)
        assert max(Counter(source[r["doc_id"]] for r in members if r["n_words"]).values()) <= 4


def test_packing_keeps_near_copies_apart(spark, tmp_path):
    words = [f"w{i}" for i in range(80)]
    near = [(i, " ".join([*words[:-1], f"x{i}"]), f"s{i}") for i in range(5)] + [(5, "  ".join(words), "s5")]
    others = [(i, " ".join(f"v{i}-{k}" for k in range(80)), f"s{i}") for i in range(10, 16)]
    docs = [*near, *others, (20, None, None), (21, "", None), (None, " ", "s1")]
    spark.createDataFrame(docs, "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = queries.packed_documents(spark, str(tmp_path)).collect()
    bins = {r["doc_id"]: r["bin_id"] for r in rows}
    assert len(rows) == len(docs) and sum(r["n_words"] for r in rows) == 12 * 80
    assert len({bins[i] for i, _, _ in near}) == len(near) and len({bins[i] for i, _, _ in others}) < len(others)
    assert {bins[20], bins[21]} <= {bins[i] for i, _, _ in [*near, *others]}  # no sequence without a word


def test_packing_takes_the_tightest_compatible_bin():
    rng, bins = random.Random(8), packing.Bins(100, 2)
    documents = sorted(((rng.randrange(1, 60), rng.randrange(4), rng.randrange(9)) for _ in range(400)), key=lambda d: (-d[0], d[2], d[1]))
    plain: list[dict] = []
    for size, source, cluster in [*documents, *[(0, None, None)] * 5]:
        found, offset = bins.place(size, source, cluster)
        fits = [b for b in plain if b["room"] >= max(size, 1) and (cluster is None or (cluster not in b["clusters"] and b["sources"].count(source) < 2))]
        room = min((b["room"] for b in fits), default=100)
        assert offset == 100 - room and (found == len(plain)) == (not fits)
        if not fits:
            plain.append({"room": 100, "clusters": [], "sources": []})
        assert plain[found]["room"] == room
        plain[found]["room"] -= size
        plain[found]["clusters"].append(cluster)
        plain[found]["sources"].append(source)


def test_packing_spreads_copies_of_one_row(spark):
    docs = spark.range(60_000).select(F.lit(1).alias("doc_id"), F.lit("same text").alias("text"), F.lit("s").alias("source"))
    parts = packing.pack(docs).groupBy((F.col("bin_id") / 2**32).cast("int")).count().collect()
    assert len(parts) == 3 and max(r["count"] for r in parts) < 25_000
