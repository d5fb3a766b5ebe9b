"""Group spelling variants of words, found in an index of variable-length grams.

Two words are near if one edit turns one into the other: a character inserted,
deleted or replaced. A word's rare spelling goes with its near word that occurs
far more often.

1. The dictionary holds grams of LEAST to MOST characters that few words have:
   a gram is only as long as it takes to be rare. Words are read as rings, with a
   mark between end and beginning, so that every character begins a gram.
2. A word is decomposed into the gram at each of its characters. An edit spoils
   only the grams that contain the edited character. The most that any edit
   can spoil is the word's bound: among that many of its grams and one more, a
   near word has at least one too.
3. So that many of a word's grams, its rarest, are listed in the index. Lists of
   the same gram are merged where it has the same place in both words, counted
   from the beginning or from the end, which an edit elsewhere doesn't change.
4. The pairs found are verified by their edit distance.

No near pair is lost.

All tables here grow with the vocabulary, and their grams far more than the size of
the files with the words suggests. So every join sorts and merges both sides; none is
sent whole to every executor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.session import written

# A gram is shorter than the shortest word's ring, so that an edit leaves one whole.
LEAST, MOST = 3, 6
SHORTEST_WORD = 6
# Words that may share a gram before it grows by a character.
RARE = 40
MARK = "^"

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def count_words(documents: DataFrame, letters: str = r"A-Za-zÀ-ÿ") -> DataFrame:
    """How often each word of SHORTEST_WORD letters or more occurs in all texts, as (word, n).

    A word is a whole run of `letters`; A to Z count as a to z, other letters as they are.
    """
    runs = F.regexp_extract_all("text", F.lit(f"[{letters}]{{{SHORTEST_WORD},}}"), F.lit(0))
    return (documents.select(F.explode(runs).alias("word")).groupBy("word").count()
            .groupBy(F.translate("word", _CAPITALS, _CAPITALS.lower()).alias("word")).agg(F.sum("count").alias("n")))


def _ring_grams(words: DataFrame) -> DataFrame:
    """Each word's grams of all lengths at each of its places: (word, size, place, length, gram)."""
    ring = F.concat(F.lit(MARK), "word", F.lit(MARK), F.substring("word", 1, MOST))
    places = F.posexplode(F.transform(F.sequence(F.lit(1), F.col("size") + 1), lambda at: F.substring(ring, at, F.lit(MOST))))
    return (words.select("word", F.length("word").alias("size"))
            .select("word", "size", places.alias("place", "_longest"))
            .select("word", "size", "place", F.explode(F.sequence(F.lit(LEAST), F.lit(MOST))).alias("length"), "_longest")
            .withColumn("gram", F.substring("_longest", F.lit(1), F.col("length"))).drop("_longest"))


def _most_spoilt(grams: Column, size: Column) -> Column:
    """The most grams of a ring that contain one of the word's characters."""
    def containing(at: Column) -> Column:
        return F.size(F.filter(grams, lambda gram: F.pmod(at - gram["place"], size + 1) < gram["length"]))

    return F.array_max(F.transform(F.sequence(F.lit(1), size), containing))


def gram_index(words: DataFrame, rare: int = RARE) -> DataFrame:
    """The grams by which each word is found: (word, size, place, gram)."""
    grams = _ring_grams(words)
    dictionary = written(grams.groupBy("gram").agg(F.count("*").alias("holders"))
                         .where((F.col("holders") <= rare) | (F.length("gram") == MOST)), "gram-dictionary")
    found = grams.join(dictionary.hint("merge"), "gram").groupBy("word", "size").agg(  # one word's
        F.collect_list(F.struct("place", "length", "holders", "gram")).alias("found"))

    def shortest(place: Column) -> Column:
        gram = F.array_min(F.filter("found", lambda gram: gram["place"] == place))
        return F.struct(*(gram[name].alias(name) for name in ("holders", "gram", "place", "length")))

    decomposed = found.select("word", "size", F.sort_array(F.transform(
        F.sequence(F.lit(0), F.col("size")), shortest)).alias("grams"))
    listed = F.slice("grams", F.lit(1), _most_spoilt(F.col("grams"), F.col("size")) + 1)
    return (decomposed.select("word", "size", F.explode(listed).alias("g")).where("g.holders > 1")
            .select("word", "size", "g.place", "g.gram"))


def near_words(words: DataFrame, rare: int = RARE) -> DataFrame:
    """All pairs (a, b) of different words that one edit turns into each other, each both ways round."""
    index = written(gram_index(words, rare), "gram-index")
    # The longer word of a pair has the gram at the same place from its beginning or from its end.
    shifts = F.array(*(F.struct(F.lit(longer).alias("longer"), F.lit(later).alias("later"))
                       for longer, later in ((0, 0), (1, 0), (1, 1))))
    probes = index.select(F.col("word").alias("a"), "gram", "size", "place", F.inline(shifts)).select(
        "a", "gram", (F.col("size") + F.col("longer")).alias("size"), (F.col("place") + F.col("later")).alias("place"))
    met = (probes.join(index.withColumnRenamed("word", "b").hint("merge"), ["gram", "size", "place"])
           .where((F.length("a") < F.length("b")) | (F.col("a") < F.col("b"))))
    pairs = written(met.where(F.levenshtein("a", "b", 1) == 1).select("a", "b").distinct(), "near-words")
    return pairs.union(pairs.select("b", "a"))


def _roots(forms: DataFrame) -> DataFrame:
    """The last form that each word's forms lead to, as (word, root).

    A form occurs several times as often as its word, so there are few steps, and
    every round doubles those that are taken.
    """
    steps = forms.select("word", F.col("form").alias("root"))
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = written(steps.join(further.hint("merge"), "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word-roots")
        if not steps.where("moved").limit(1).count():
            return steps.select("word", "root")
        steps = steps.select("word", "root")


def variant_groups(documents: DataFrame, least_count: int = 5, ratio: int = 5, rare: int = RARE) -> DataFrame:
    """Words of a corpus with the common spelling of each: (word, n, n_near, form, form_n, root).

    Takes the words of SHORTEST_WORD letters or more that occur at least `least_count`
    times in all texts, `n` times each. `n_near` counts a word's near words. `form`
    is the most frequent of them (ties: the first by code point) if it occurs at
    least `ratio` times as often as the word, else NULL, and `form_n` its count.
    `root` is where following the forms ends, the word itself if it has none.
    NULL and empty texts have no words; repeated rows count each time. Only the
    column `text` is read. An empty table gives no rows.
    """
    words = written(count_words(documents).where(F.col("n") >= least_count), "words")
    counts = words.select(F.col("word").alias("b"), F.col("n").alias("near_n"))
    near = (near_words(words.select("word"), rare).join(counts.hint("merge"), "b").groupBy(F.col("a").alias("word"))
            .agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "b")).alias("best")))
    often = -F.col("best.rank") >= ratio * F.col("n")
    formed = written(
        words.join(near.hint("merge"), "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(often, F.col("best.b")).alias("form"), F.when(often, -F.col("best.rank")).alias("form_n")), "word-forms")
    roots = _roots(formed.where("form is not null"))
    return formed.join(roots.hint("merge"), "word", "left").withColumn("root", F.coalesce("root", "word"))
