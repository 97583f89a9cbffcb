"""Quality rules: a decision list learned from labelled text statistics.

Sequential covering: grow a conjunction of thresholds that singles out poor documents,
prune it on rows it has not seen, set aside what it covers, and go on. The result is a short
ordered list of readable conditions, which is applied as one native conditional expression.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portolan.llm.examples import MAX_EXAMPLES, labelled_texts
from portolan.llm.text import SYMBOLS, let, lines_with_words, matches, stored, whole, word_list

#: Rates that rules may test, from the statistics of a text.
RATES = {
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "exclamations_per_word": "n_exclamations / greatest(n_words, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "repeated_word_share": "n_repeat_words / greatest(n_words, 1)",
    "distinct_word_share": "n_distinct_words / greatest(n_words, 1)",
    "repeated_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "chars_per_word": "word_chars / greatest(n_words, 1)",
}
MAX_RULES, MAX_CONDITIONS = 12, 3
#: Precision that a rule must reach on rows it was not grown on, and poor rows it must cover.
PRECISION, MIN_COVER = 0.9, 3


def repeated_words(words: Column) -> Column:
    """Words that lie in a window of three words found twice or more, the first one included.

    Windows are compared by a 64-bit hash. Sorting a text's hashes brings equal ones together.
    """
    windows = F.when(F.size(words) < 4, F.array().cast("array<bigint>")).otherwise(
        F.transform(F.slice(words, 1, F.size(words) - 2), lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))
    )

    def places(ordered: Column) -> Column:
        again = F.filter(
            ordered,
            lambda x, i: F.get(ordered, i - 1)["hash"].eqNullSafe(x["hash"]) | F.get(ordered, i + 1)["hash"].eqNullSafe(x["hash"]),
        )
        return F.sort_array(F.transform(again, lambda x: x["place"]))

    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda s, i: F.least(F.lit(3), F.coalesce(F.get(starts, i + 1) - s, F.lit(3))))
        return F.aggregate(steps, F.lit(0), lambda a, s: a + s)

    def count(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("place"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(let(let(ordered, places), covered))

    return let(windows, count)


def text_statistics(text: Column) -> Column:
    """Counts over the whole text, as a struct of longs."""

    def of_words(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.size(F.array_distinct(words)).cast("long").alias("n_distinct_words"),
            repeated_words(words).cast("long").alias("n_repeat_words"),
            F.char_length(F.array_join(words, "")).cast("long").alias("word_chars"),
        )

    def of_lines(lines: Column) -> Column:
        return F.struct(
            F.size(lines).cast("long").alias("n_lines"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        )

    return F.struct(
        let(word_list(text), of_words).alias("words"),
        let(lines_with_words(text), of_lines).alias("lines"),
        matches(text, SYMBOLS).alias("n_symbols"),
        matches(text, "!").alias("n_exclamations"),
        matches(text, r"\p{Lu}").alias("n_capitals"),
    )


def with_statistics(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep`` with one column for each statistic of ``text``."""
    found = docs.select(*keep, text_statistics(whole("text")).alias("found"))
    return found.select(*keep, "found.words.*", "found.lines.*", "found.n_symbols", "found.n_exclamations", "found.n_capitals")


@dataclass(frozen=True)
class Condition:
    """``rate > threshold`` if ``above``, else ``rate <= threshold``."""

    rate: str
    above: bool
    threshold: float

    def holds(self) -> Column:
        value = F.expr(RATES[self.rate])
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.rate} {'>' if self.above else '<='} {self.threshold:.4g}"


def all_hold(rule: tuple[Condition, ...]) -> Column:
    return reduce(lambda a, b: a & b, (condition.holds() for condition in rule), F.lit(True))


def best_condition(rows: DataFrame, edges: dict[str, list[float]]) -> Condition | None:
    """The threshold with the highest information gain for poor rows, from one histogram.

    The threshold is moved to the middle between the rows on its two sides.
    """
    binned = F.explode(F.array(*[
        F.struct(F.lit(name).alias("rate"), F.expr(sql).cast("double").alias("value"),
                 F.size(F.filter(F.lit(edges[name]), lambda e: e < F.expr(sql))).alias("bin")) for name, sql in RATES.items()
    ]))
    cells = rows.select("label", binned.alias("x")).groupBy("x.rate", "x.bin").agg(
        F.count_if(F.col("label") == 0).alias("poor"), F.count("*").alias("all"), F.min("x.value").alias("low"), F.max("x.value").alias("high")
    ).collect()
    best, gain = None, 1e-9
    for name in RATES:
        own = sorted((c for c in cells if c["rate"] == name), key=lambda c: c["bin"])
        poor, total = sum(c["poor"] for c in own), sum(c["all"] for c in own)
        for cut in range(1, len(own)):
            for above, side in ((True, own[cut:]), (False, own[:cut])):
                p, n = sum(c["poor"] for c in side), sum(c["all"] for c in side)
                value = p * (math.log2(p / n) - math.log2(poor / total)) if p else 0.0
                if value > gain:
                    best, gain = Condition(name, above, (own[cut - 1]["high"] + own[cut]["low"]) / 2), value
    return best


def pruned(rule: tuple[Condition, ...], rows: DataFrame) -> tuple[Condition, ...]:
    """The start of the rule that is most precise on these rows; empty if none is precise enough."""
    counts = rows.agg(*[
        F.count_if(all_hold(rule[:k]) & (F.col("label") == y)).alias(f"n{k}_{y}") for k in range(1, len(rule) + 1) for y in (0, 1)
    ]).first()
    judged = [((counts[f"n{k}_0"] + 1) / (counts[f"n{k}_0"] + counts[f"n{k}_1"] + 1), counts[f"n{k}_0"], k) for k in range(1, len(rule) + 1)]
    precision, _, length = max(judged, key=lambda j: (round(j[0], 3), j[1], -j[2]))
    return rule[:length] if precision >= PRECISION else ()


def learn_rules(examples: DataFrame) -> list[tuple[Condition, ...]]:
    """An ordered list of conjunctions, each of which rejects the documents it covers.

    ``examples`` has doc_id, text and label (1: good), and is bounded by the caller. Without
    poor or without good rows the list is empty.
    """
    part = F.pmod(F.xxhash64("doc_id", F.lit("prune")), F.lit(3)) == 0
    rows = stored(with_statistics(examples.withColumn("seen_late", part), ["label", "seen_late"]), "rule-examples")
    places = F.lit([0.0, 0.01, 0.05, 0.1, 0.25, 0.5, 0.75, 0.9, 0.95, 0.99, 1.0])
    grid = rows.groupBy("label").agg(*[F.percentile(F.expr(sql), places).alias(name) for name, sql in RATES.items()]).collect()
    if len(grid) < 2:
        return []
    edges = {name: sorted({value for row in grid for value in row[name]}) for name in RATES}
    rules: list[tuple[Condition, ...]] = []
    left = rows
    while len(rules) < MAX_RULES:
        rule: tuple[Condition, ...] = ()
        grow = left.where(~F.col("seen_late"))
        while len(rule) < MAX_CONDITIONS and (condition := best_condition(grow.where(all_hold(rule)), edges)):
            looser = (condition.rate, condition.above)
            rule = (*(c for c in rule if (c.rate, c.above) != looser), condition)
        rule = pruned(rule, left.where("seen_late")) if rule else ()
        if not rule or left.where(all_hold(rule) & (F.col("label") == 0)).count() < MIN_COVER:
            return rules
        rules.append(rule)
        left = left.where(~all_hold(rule))
    return rules


def accepted(rules: list[tuple[Condition, ...]]) -> Column:
    """False for a row that any rule covers, tested in order; needs the statistics columns."""
    return F.coalesce(*[F.when(all_hold(rule), False) for rule in rules], F.lit(True))


def train(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_EXAMPLES) -> list[tuple[Condition, ...]]:
    return learn_rules(labelled_texts(docs, labels, "quality", max_rows))


def judge_documents(docs: DataFrame, rules: list[tuple[Condition, ...]], min_words: int = 50, max_repeat_percent: int = 50) -> DataFrame:
    """One row per document with its statistics, ``base_failed`` and ``kept``.

    A document fails the base check if it has too few words or too many repeated ones; the
    learned rules decide on the others. A null text has no words.
    """
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    return with_statistics(docs, ["doc_id"]).withColumn("base_failed", failed).withColumn("kept", ~failed & accepted(rules))
