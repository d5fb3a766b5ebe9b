"""Score texts for toxicity with boosted trees over a few dense features.

The lexicon is learned: words that labelled toxic texts hold far more often
than others, in any language, and stems whose longer forms they hold, so that
a form not seen in training counts too. The features are how densely a text
uses such words and how strong they are, how near they stand to a second person,
and the rates of capitals, punctuation and obfuscated words. Isotonic regression on
labelled texts that the trees haven't seen turns the trees' margin into a
probability.

For a text in training, the words' weights come from the other folds, so its
own label doesn't leak into its features.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.llm.samples import smallest_hashes
from eventlake.llm.words import slices
from eventlake.session import written

# Labelled texts to learn from. They bound the lexicon, since each of its words is in several.
TRAINING_ROWS = 10_000
FOLDS = 4
# Letters of a stem. In the lexicon, a stem ends with STEM_MARK and stands for longer words only.
STEM_LETTERS = range(4, 8)
STEM_MARK = "-"
# Words whose weights a task remembers, about 100 bytes each.
REMEMBERED_WORDS = 500_000
# A lexicon word is at least e**1.5 times as likely in a toxic text, and in three of them.
LEAST_WEIGHT = 1.5
LEAST_TEXTS = 3

SECOND_PERSON = frozenset(
    "you your yours yourself u ur du dich dir dein deine ihr euch tu toi te ton ta tes vous votre vos ti tú usted "
    "ustedes vosotros su sus".split())
NEAR_WORDS = 5

_WORD = re.compile(r"[^\W\d_]+")
_OBFUSCATED = re.compile(r"[^\W\d_]+[\d@$*!|]+[^\W\d_]+|[^\W\d_]\*{2,}|(?:\b[^\W\d_][.\-_ ]){3,}[^\W\d_]\b")
_CAPITALS = np.arange(ord("A"), ord("Z") + 1)
_PUNCTUATION = np.array([b for b in range(33, 127) if not chr(b).isalnum()])


class WordWeights:
    """Words' weights by a lexicon: the largest of a word's own and its stems'. Each word is looked up once."""

    def __init__(self, lexicon: dict[str, float]):
        self.lexicon = lexicon
        self.seen: set[str] = set()
        self.toxic: dict[str, float] = {}

    def among(self, spoken: list[str]) -> dict[str, float]:
        """Weights of at least these words; one without a weight is left out."""
        if len(self.seen) >= REMEMBERED_WORDS:
            self.seen.clear()
            self.toxic.clear()
        new = set(spoken) - self.seen
        self.seen |= new
        for word in new:
            forms = [word, *(word[:n] + STEM_MARK for n in STEM_LETTERS if n < len(word))]
            if weight := max(self.lexicon.get(form, 0.0) for form in forms):
                self.toxic[word] = weight
        return self.toxic


def features(text: str, word_weights: WordWeights) -> list[float]:
    """A text's features; an empty text has zeros."""
    spoken = _WORD.findall(text.lower())
    count, size = max(len(spoken), 1), max(len(text), 1)
    toxic = word_weights.among(spoken)
    hits = []
    if not toxic.keys().isdisjoint(spoken):
        hits = [(at, toxic[word]) for at, word in enumerate(spoken) if word in toxic]
    weights = [weight for _, weight in hits]
    near = sum(not SECOND_PERSON.isdisjoint(spoken[max(at - NEAR_WORDS, 0):at + NEAR_WORDS + 1]) for at, _ in hits)
    signs = np.bincount(np.frombuffer(text.encode(), np.uint8), minlength=256)
    obfuscated = len(_OBFUSCATED.findall(text)) if signs[_PUNCTUATION].any() else 0
    return [
        len(hits) / count, sum(weights) / count, max(weights, default=0.0), float(len(hits)),
        float(len({spoken[at] for at, _ in hits})), sum(weights), near / count,
        signs[_CAPITALS].sum() / size, signs[_PUNCTUATION].sum() / size, signs[ord("!")] / size,
        obfuscated / count, math.log1p(count),
    ]


@dataclass(frozen=True)
class ToxicityModel:
    """What training learned; without trees, every text gets the labels' mean."""

    lexicon: dict[str, float]
    mean: float
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None


def _with_features(documents: DataFrame, lexicons: list[dict[str, float]]) -> DataFrame:
    """Add `_features`, by the lexicon that the column `_fold` names, or the only one."""
    shared = documents.sparkSession.sparkContext.broadcast(lexicons)  # words of TRAINING_ROWS texts
    names = documents.columns

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = [WordWeights(lexicon) for lexicon in shared.value]
        for batch in slices(batches):
            folds = batch.column("_fold").to_pylist() if "_fold" in names else [0] * batch.num_rows
            found = [features(text or "", weights[fold])
                     for text, fold in zip(batch.column("text").to_pylist(), folds)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.list_(pa.float64()))],
                                             [*names, "_features"])

    schema = documents.select("*", F.array(F.lit(0.0)).alias("_features")).schema
    return documents.mapInArrow(extract, schema).withColumn("_features", array_to_vector("_features"))


def _stems(spoken: Column, letters: int) -> Column:
    """The first letters of all longer words, marked as stems."""
    return F.transform(F.filter(spoken, lambda word: F.length(word) > letters),
                       lambda word: F.concat(F.substring(word, 1, letters), F.lit(STEM_MARK)))


def learn_lexicons(labelled: DataFrame) -> list[dict[str, float]]:
    """Weights of toxic words by all rows, then by the rows outside each fold.

    `labelled` has `text`, `toxic` and `_fold` from 1 to FOLDS.
    """
    groups = [(fold, toxic) for fold in range(1, FOLDS + 1) for toxic in (1, 0)]
    counts = [F.count_if((F.col("_fold") == fold) & (F.col("toxic") == toxic)) for fold, toxic in groups]
    texts = np.array(labelled.agg(*counts).first(), float)
    spoken = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))
    forms = F.array_distinct(F.concat(spoken, *(_stems(spoken, letters) for letters in STEM_LETTERS)))
    by_word = labelled.select("_fold", "toxic", F.explode(forms).alias("word")).where("word != ''").groupBy("word")
    toxic, clean = F.count_if(F.col("toxic") == 1), F.count_if(F.col("toxic") == 0)
    rate = (toxic / max(texts[::2].sum(), 1)) / ((clean + 1) / max(texts[1::2].sum(), 1))
    rows = (by_word.agg(toxic.alias("texts"), rate.alias("rate"), F.array(*counts).alias("counts"))
            .where((F.col("texts") >= LEAST_TEXTS) & (F.col("rate") > 1)).collect())
    lexicons = []
    for fold in range(FOLDS + 1):
        kept = np.array([other != fold for other, _ in groups])
        total_toxic, total_clean = (texts * kept)[::2].sum(), (texts * kept)[1::2].sum()
        weights = {}
        for row in rows:
            with_word = np.array(row["counts"]) * kept
            in_toxic, in_clean = with_word[::2].sum(), with_word[1::2].sum()
            weight = math.log((in_toxic + 0.5) / (total_toxic + 1)) - math.log((in_clean + 0.5) / (total_clean + 1))
            if weight >= LEAST_WEIGHT and in_toxic >= LEAST_TEXTS - 1:
                weights[row["word"]] = weight
        lexicons.append(weights)
    return lexicons


def train(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Learn from at most `rows` labelled documents, chosen by a hash of their doc_id.

    `labels` has `doc_id` and `toxic` (0 or 1; other rows are left out).
    """
    usable = labels.where("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    chosen = smallest_hashes(usable, ["doc_id"], rows)
    fold = (F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(FOLDS)) + 1).cast("int")
    labelled = written(documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
                       .join(F.broadcast(chosen), "doc_id").withColumn("_fold", fold), "toxicity-texts")
    count, toxic = labelled.agg(F.count("*"), F.sum("toxic")).first()
    if not toxic or toxic == count:
        return ToxicityModel({}, (toxic or 0) / max(count, 1))
    lexicons = learn_lexicons(labelled)
    table = written(_with_features(labelled, lexicons).select("_fold", F.col("toxic").cast("double").alias("toxic"),
                                                              vector_to_array("_features").alias("_features")),
                    "toxicity-features").withColumn("_features", array_to_vector("_features")).coalesce(2)
    # The last fold calibrates, unless it or the others lack a label.
    last = F.col("_fold") == FOLDS
    both = table.groupBy(last).agg(F.count_distinct("toxic").alias("labels")).collect()
    split = len(both) == 2 and all(row["labels"] == 2 for row in both)
    trees = GBTClassifier(featuresCol="_features", labelCol="toxic", maxIter=20, maxDepth=3, stepSize=0.2,
                          minInstancesPerNode=5, seed=0).fit(table.where(~last) if split else table)
    margin = _margin(trees, table.where(last) if split else table)
    calibration = IsotonicRegression(featuresCol="_margin", labelCol="toxic").fit(margin)
    return ToxicityModel(lexicons[0], toxic / count, trees, calibration)


def _margin(trees: GBTClassificationModel, table: DataFrame) -> DataFrame:
    raw = trees.setRawPredictionCol("_raw").setProbabilityCol("").setPredictionCol("").transform(table)
    return raw.withColumn("_margin", vector_to_array("_raw")[1])


def score_documents(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score`, the likelihood from 0 to 1 that a text is toxic, in place of a column so named.

    Whole texts count; NULL counts as empty. All other columns stay.
    """
    documents = documents.drop("score", "_features", "_fold", "_raw", "_margin")
    if model.trees is None:
        return documents.withColumn("score", F.lit(model.mean))
    scored = model.calibration.setPredictionCol("_score").transform(
        _margin(model.trees, _with_features(documents, [model.lexicon])))
    return scored.select(*documents.columns, F.least(F.greatest("_score", F.lit(0.0)), F.lit(1.0)).alias("score"))
