"""Toxicity classifier: boosted trees over a few dense features, calibrated to probabilities.

The lexicon is learned, not listed: word beginnings that turn up almost only in toxic
examples. The features are lexicon densities, lexicon words near a second-person pronoun,
and rates of capitals, punctuation and obfuscated words. Gradient-boosted trees turn them
into a margin, and isotonic regression on examples that the trees have not seen turns the
margin into a probability. Everything that touches the corpus is a native expression.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portolan.llm.examples import MAX_EXAMPLES, held_out, labelled_texts
from portolan.llm.text import WORD, fresh, let, matches, stored, whole

#: Probability from which a document counts as toxic.
TOXIC = 0.5
#: Lengths of the word beginnings that may enter the lexicon, and how many may.
BEGINNINGS = (4, 5, 6)
LEXICON_SIZE = 200
#: Second-person pronouns of English, French, German and Spanish.
SECOND_PERSON = ("you", "your", "yours", "tu", "toi", "vous", "votre", "du", "dich", "dein", "ihr", "euch", "usted", "ustedes", "vosotros")


@dataclass(frozen=True)
class Lexicon:
    """Word beginnings that mark toxic texts: ``sure`` ones alone, ``doubtful`` ones in numbers."""

    sure: list[str]
    doubtful: list[str]


def shortest(stems: list[str]) -> list[str]:
    """Without those that only extend another one."""
    kept: list[str] = []
    for stem in sorted(stems, key=lambda s: (len(s), s)):
        if not any(stem.startswith(k) for k in kept):
            kept.append(stem)
    return kept


def learn_lexicon(examples: DataFrame, size: int = LEXICON_SIZE) -> Lexicon:
    """Word beginnings of rows (text, label) that turn up in toxic texts far more than elsewhere.

    Sure ones have nine tenths of their texts among the toxic, and occur in 1% of the toxic
    texts and in 4 at least. Doubtful ones have three tenths, and occur in 3% and in 5 at least.
    """
    toxic_texts = examples.where("label = 1").count()
    words = F.array_distinct(F.split(F.lower(whole("text")), r"[^\p{L}]+"))
    stems = F.array_distinct(F.flatten(F.array(*[
        F.transform(F.filter(words, lambda w: F.char_length(w) >= n), lambda w: F.substring(w, 1, n)) for n in BEGINNINGS
    ])))
    toxic, share = F.col("toxic"), F.col("toxic") / F.col("all")
    sure = (share >= 0.9) & (toxic >= max(4, toxic_texts // 100))
    doubtful = (share >= 0.3) & (share < 0.9) & (toxic >= max(5, toxic_texts * 3 // 100))
    found = (
        examples.select("label", F.explode(stems).alias("stem"))
        .groupBy("stem").agg(F.sum("label").alias("toxic"), F.count("*").alias("all"))
        .select("stem", "toxic", sure.alias("sure")).where(F.col("sure") | doubtful)
        .orderBy(F.desc("toxic"), F.length("stem"), "stem").limit(size).collect()
    )
    return Lexicon(*[shortest([row["stem"] for row in found if row["sure"] == kind]) for kind in (True, False)])


def one_of(stems: list[str]) -> str:
    """A pattern for the stems that tries only those with the right first two letters."""
    by_letter: dict[str, dict[str, list[str]]] = {}
    for stem in stems:
        by_letter.setdefault(stem[0], {}).setdefault(stem[1], []).append(stem[2:])
    letters = [
        f"{a}(?:{'|'.join(f'{b}(?:{chr(124).join(rests)})' for b, rests in seconds.items())})" for a, seconds in by_letter.items()
    ]
    return f"(?=[{''.join(by_letter)}])(?:{'|'.join(letters)})" if stems else "(?!)"


def listed(text: Column, stems: list[str]) -> Column:
    """How many words begin with one of the stems."""
    return matches(F.lower(text), rf"(?<!\p{{L}}){one_of(stems)}") if stems else F.lit(0).cast("long")


def features(text: Column, lexicon: Lexicon) -> Column:
    """Dense features of one whole text: an array of doubles."""
    person = rf"(?<!\p{{L}})(?:{'|'.join(SECOND_PERSON)})(?!\p{{L}})"
    near = rf"{person}(?:[^\p{{L}}]+\p{{L}}+){{0,3}}?[^\p{{L}}]+{one_of(lexicon.sure)}"

    def rates(hits: Column) -> Column:
        sure, doubtful = hits["sure"], hits["doubtful"]
        n = F.greatest(matches(text, WORD), F.lit(1))
        chars = F.greatest(F.char_length(text), F.lit(1))
        return F.array(
            sure.cast("double"),
            sure / n,
            doubtful.cast("double"),
            doubtful / n,
            F.when(sure > 0, matches(F.lower(text), near)).otherwise(0) / n,
            matches(text, r"\p{Lu}") / chars,
            matches(text, r"[!?]") / n,
            matches(text, r"\p{L}[0-9@$*]+\p{L}") / n,
        )

    return let(F.struct(listed(text, lexicon.sure).alias("sure"), listed(text, lexicon.doubtful).alias("doubtful")), rates)


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, the trees over its features, and the calibration of their margin."""

    lexicon: Lexicon
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    share: float

    def score(self, docs: DataFrame, into: str) -> DataFrame:
        """``docs`` with the probability of toxicity in the new column ``into``."""
        if self.trees is None:
            return docs.withColumn(into, F.lit(self.share))
        work = fresh(docs, "toxicity_row")
        inner = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias(work), whole("text").alias("text"))
        inner = inner.select(work, array_to_vector(features(F.col("text"), self.lexicon)).alias("features"))
        inner = self.trees.transform(inner).select(work, margin(F.col("rawPrediction")).alias("margin"))
        inner = self.calibration.transform(inner)
        return inner.select(f"{work}.*", F.greatest(F.lit(0.0), F.least(F.lit(1.0), "prediction")).alias(into))


def margin(raw: Column) -> Column:
    return F.element_at(vector_to_array(raw), 2)


def fit(examples: DataFrame, trees: int = 20, depth: int = 3) -> ToxicityModel:
    """Learn from rows (doc_id, text, label), which the caller has bounded; 1 is toxic.

    Three quarters of the rows, by a hash of the id, teach the lexicon and the trees; the
    rest calibrate. If either part lacks one of the labels, every text gets the share of
    toxic examples as its score.
    """
    examples = stored(examples, "toxicity-examples")
    part = F.pmod(F.xxhash64("doc_id", F.lit("calibration")), F.lit(4)) == 0
    lexicon = learn_lexicon(examples.where(~part))
    rows = stored(
        examples.select(array_to_vector(features(whole("text"), lexicon)).alias("features"), F.col("label").cast("double"), part.alias("held")),
        "toxicity-features",
    )
    seen = {(row["held"], row["label"]): row["count"] for row in rows.groupBy("held", "label").count().collect()}
    if len(seen) < 4:
        total = sum(seen.values())
        return ToxicityModel(lexicon, None, None, sum(n for (_, y), n in seen.items() if y) / total if total else 0.0)
    model = GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.3, seed=7).fit(rows.where("not held"))
    judged = model.transform(rows.where("held")).select("label", margin(F.col("rawPrediction")).alias("margin"))
    return ToxicityModel(lexicon, model, IsotonicRegression(featuresCol="margin").fit(judged), 0.0)


def train(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_EXAMPLES) -> ToxicityModel:
    return fit(labelled_texts(docs, labels, "toxic", max_rows))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """One row per document: doc_id, held_out, score, predicted.

    Null and empty texts are scored like any other; repeated rows each keep their own.
    """
    return model.score(docs.select("doc_id", "text"), "score").select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted")
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The documents that the model does not find toxic, with all their columns."""
    mark = fresh(docs, "toxicity")
    return model.score(docs, mark).where(F.col(mark) < TOXIC).drop(mark)
