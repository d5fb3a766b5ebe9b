"""Find secrets in texts: a wide pattern proposes, a random forest disposes.

Any long run of token characters that mixes in digits or inner capitals is a
candidate, and so is a shorter one assigned to a credential's name. Most are
harmless: numbers, addresses, identifiers, long words. A forest trained on
labelled findings removes these by the candidate's length, its character
transitions, how much of it common words cover, whether it looks like a path or
an address, and the words beside it.

Where no findings have been reviewed by hand, `label_by_rule` labels those that
are clear: a random-looking value assigned to a credential's name is a secret;
plain numbers, addresses, paths and values made of words are not.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.llm.samples import smallest_hashes
from eventlake.llm.words import slices
from eventlake.session import written

# Findings to learn from.
TRAINING_ROWS = 20_000
# Words of this length or more count as a dictionary if at least one document in so many holds them.
# That bounds their number to what so many documents can hold.
DICTIONARY_LETTERS = 4
DICTIONARY_SHARE = 2_000
CONTEXT_CHARS = 48
REDACTED = "[SECRET]"

CREDENTIAL_NAMES = ("token", "secret", "password", "passwd", "pwd", "apikey", "api_key", "access_key", "private_key",
                    "auth", "credential", "bearer", "signature")
FEATURES = ("length", "transitions", "digits", "capitals", "letters", "entropy", "hexadecimal", "dictionary",
            "separators", "address", "assigned", "quoted", "credential", "words_before")

# "=" ends a value as padding; elsewhere it stands between a name and its value.
_PADDING = r"(?:={1,2}(?![A-Za-z0-9_+/=.@\-]))?"
_CANDIDATE = re.compile(r"[A-Za-z0-9_+/.@\-]{16,}" + _PADDING)
# Passwords have more signs; "&" ends a value where another name follows.
_VALUE = re.compile(r"[=:]\s*[\"']?((?:[A-Za-z0-9_+/.@\-!#$%^*~?]|&(?![\w.\-]*=)){6,}" + _PADDING + ")")
_MIXED = re.compile(r"\d|[a-z][A-Z]")
_ADDRESS = re.compile(r"@|://|^www\.|^(?:\d{1,3}\.){3}\d{1,3}$|\.(?:com|org|net|html?|py|json)\b")
_ASSIGNED = re.compile(r"[=:]\s*[\"']?$")
_NAME = re.compile("|".join(CREDENTIAL_NAMES), re.IGNORECASE)
_NAMED = re.compile(rf"(?:{'|'.join(CREDENTIAL_NAMES)})[\w.\-]*[\"'\])]*\s*$", re.IGNORECASE)
_KINDS = str.maketrans({c: k for k, chars in (("0", "0123456789"), ("a", "abcdefghijklmnopqrstuvwxyz"),
                                              ("A", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")) for c in chars})


def spans(text: str) -> list[tuple[int, int]]:
    """First character and end of each candidate in a text."""
    named = [found.span(1) for found in _VALUE.finditer(text)
             if _NAMED.search(text[max(found.start() - CONTEXT_CHARS, 0):found.start()])]
    found, last = [], 0
    for start, end in sorted([*named, *(run.span() for run in _CANDIDATE.finditer(text))],
                             key=lambda span: (span[0], -span[1])):
        if start >= last:  # a run of token characters in a named value is part of it
            last = end
            if _MIXED.search(text, start, end):
                found.append((start, end))
    return found


def features(found: str, before: str, after: str, dictionary: frozenset[str]) -> list[float]:
    """FEATURES of a candidate and the text around it."""
    size, kinds = len(found), found.translate(_KINDS)
    counts = Counter(found)
    parts = re.findall(r"[a-z]{%d,}" % DICTIONARY_LETTERS, found.lower())
    return [
        float(size), sum(a != b for a, b in zip(kinds, kinds[1:])) / size,
        kinds.count("0") / size, kinds.count("A") / size, kinds.count("a") / size,
        -sum(n / size * math.log2(n / size) for n in counts.values()),
        float(re.fullmatch(r"[0-9a-fA-F]+", found) is not None),
        sum(len(part) for part in parts if part in dictionary) / size,
        sum(found.count(c) for c in "/._-") / size, float(_ADDRESS.search(found) is not None),
        float(_ASSIGNED.search(before) is not None), float(before[-1:] in ("'", '"') and after[:1] == before[-1:]),
        float(_NAME.search(before) is not None), float(len(before.split())),
    ]


def common_words(documents: DataFrame) -> frozenset[str]:
    """The words that enough documents hold, and more than one, as the dictionary for `features`."""
    spoken = F.array_distinct(F.split(F.lower("text"), r"[^a-z]+"))
    least = max(2, documents.count() // DICTIONARY_SHARE)
    rows = (documents.select(F.explode(spoken).alias("word")).where(F.length("word") >= DICTIONARY_LETTERS)
            .groupBy("word").count().where(F.col("count") >= least).select("word").collect())
    return frozenset(row["word"] for row in rows)


def candidates(documents: DataFrame, dictionary: frozenset[str]) -> DataFrame:
    """Every candidate of the whole texts: doc_id, its first character and end, and `features`."""
    shared = documents.sparkSession.sparkContext.broadcast(dictionary)  # bounded by DICTIONARY_SHARE

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = [
                (key, start, end, features(text[start:end], text[max(start - CONTEXT_CHARS, 0):start],
                                           text[end:end + CONTEXT_CHARS], shared.value))
                for key, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist())
                for start, end in spans(text or "")]
            kinds = (batch.schema.field("doc_id").type, pa.int64(), pa.int64(), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([pa.array([row[k] for row in rows], kind) for k, kind in enumerate(kinds)],
                                             ["doc_id", "start", "end", "features"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {kind}, start long, end long, features array<double>")


def _clear_label() -> Column:
    """1 for a clear secret, 0 for clearly none, otherwise NULL."""
    def value(name: str) -> Column:
        return F.col("features")[FEATURES.index(name)]

    most = F.log2(value("length"))  # entropy that a value of this length can have
    random = (value("entropy") > F.least(F.lit(3.0), 0.8 * most)) & (value("dictionary") < 0.3)
    random = random & (value("transitions") > 0.2) & (value("address") == 0)
    secret = random & (value("credential") == 1) & (value("assigned") == 1)
    harmless = (value("address") == 1) | (value("digits") == 1) | (value("dictionary") >= 0.5)
    harmless = harmless | (value("entropy") < F.least(F.lit(2.5), 0.7 * most))
    return F.when(secret, 1.0).when(harmless, 0.0)


def label_by_rule(findings: DataFrame) -> DataFrame:
    """Add `label` to the findings that are clear: 1 for a secret, 0 for none; leave out the others."""
    return findings.withColumn("label", _clear_label()).where("label is not null")


def train(findings: DataFrame, rows: int = TRAINING_ROWS) -> RandomForestClassificationModel | None:
    """Fit the forest to at most `rows` labelled findings of each label; None if one is missing."""
    parts = [smallest_hashes(findings.where(F.col("label") == label), ["doc_id", "start"], rows).select("features", "label")
             for label in (0.0, 1.0)]
    table = written(parts[0].union(parts[1]), "labelled-findings").coalesce(2)
    if table.select("label").distinct().count() < 2:
        return None
    forest = RandomForestClassifier(featuresCol="vector", labelCol="label", numTrees=30, maxDepth=6, seed=0)
    return forest.fit(table.withColumn("vector", array_to_vector("features")))


def find_secrets(documents: DataFrame, labelled: DataFrame | None = None, least: float = 0.5) -> DataFrame:
    """Secrets in whole texts, as (doc_id, start, end, score), in characters from 0.

    `labelled` has findings with `features` and `label`; without it, the clear
    ones among the candidates teach the forest, and clear secrets count even if the
    forest saw too few of their form. A NULL text has none; where there
    is nothing to learn from, every candidate that the rules call a secret counts.
    """
    found = written(candidates(documents, common_words(documents)), "secret-candidates")
    clear = F.when(_clear_label() == 1, 1.0) if labelled is None else F.lit(None).cast("double")
    forest = train(label_by_rule(found) if labelled is None else labelled)
    if forest is None:
        return label_by_rule(found).where("label = 1").select("doc_id", "start", "end", F.col("label").alias("score"))
    scored = forest.transform(found.withColumn("vector", array_to_vector("features")))
    return (scored.withColumn("score", F.greatest(vector_to_array("probability")[1], clear))
            .where(F.col("score") >= least).select("doc_id", "start", "end", "score"))


def redact(documents: DataFrame, secrets: DataFrame) -> DataFrame:
    """The documents with each found span replaced by REDACTED; other texts stay as they are."""
    spans = secrets.groupBy("doc_id").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("_spans"))
    text, done = F.col("text"), F.struct(F.lit("").alias("text"), F.lit(0).cast("long").alias("at"))
    cut = F.aggregate(
        "_spans", done,
        lambda so_far, span: F.struct(
            F.concat(so_far["text"], F.substring(text, (so_far["at"] + 1).cast("int"),
                                                 (span["start"] - so_far["at"]).cast("int")),
                     F.lit(REDACTED)).alias("text"), span["end"].alias("at")))
    joined = documents.join(spans, "doc_id", "left").withColumn("_cut", F.when(F.col("_spans").isNotNull(), cut))
    clean = F.concat("_cut.text", F.substring(text, (F.col("_cut.at") + 1).cast("int"), F.length("text")))
    return joined.withColumn("text", F.coalesce(clean, "text")).select(*documents.columns)
