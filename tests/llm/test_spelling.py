"""Spelling variants against a comparison of all words. All words are made up for the tests."""

import itertools
import random
from collections import Counter

import pytest

from eventlake.llm.spelling import count_words, gram_index, near_words, variant_groups


def _edited(word, rng):
    at = rng.randrange(len(word))
    return rng.choice([word[:at] + word[at + 1:], word[:at] + rng.choice("abcé") + word[at:],
                       word[:at] + rng.choice("abcé") + word[at + 1:]])


def _vocabulary(seed, letters):
    rng = random.Random(seed)
    words = {"".join(rng.choices(letters, k=rng.randint(6, 11))) for _ in range(150)}
    for _ in range(2):
        words |= {_edited(word, rng) for word in sorted(words)}
    return {word for word in words if len(word) >= 6}


def _one_edit_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


@pytest.mark.parametrize("letters, rare", [("abcdefghé", 40), ("ab", 1), ("ab", 10), ("abc", 2)])
def test_no_near_pair_is_lost(spark, letters, rare):
    words = _vocabulary(5, letters) | {"aaaaaa", "aaaaaaa", "aaaaaaaa", "ananana", "nananan"}
    wanted = {(a, b) for a, b in itertools.permutations(words, 2) if _one_edit_apart(a, b)}
    got = near_words(spark.createDataFrame([(word,) for word in words], "word string"), rare).collect()
    assert len(got) == len(wanted) and {tuple(row) for row in got} == wanted


def test_variants_follow_their_most_frequent_form(spark):
    rng, words = random.Random(8), sorted(_vocabulary(6, "abcdeé"))
    running = [word for word in words for _ in range(rng.choice([1, 5, 6, 30, 200]))]
    rng.shuffle(running)
    texts = [" ".join(running[i:i + 50]).replace("ab", "AB") for i in range(0, len(running), 50)]
    texts += [None, "", "short ones", "É", texts[0], texts[0]]
    rows = spark.createDataFrame([(text, "clash") for text in texts], "text string, word string")

    counts = Counter(word for text in texts for word in (text or "").replace("AB", "ab").split() if len(word) >= 6)
    assert {row["word"]: row["n"] for row in count_words(rows).collect()} == counts
    counts = {word: n for word, n in counts.items() if n >= 5}
    near = {word: [other for other in counts if _one_edit_apart(word, other)] for word in counts}
    best = {word: min(others, key=lambda other: (-counts[other], other)) for word, others in near.items() if others}
    forms = {word: form for word, form in best.items() if counts[form] >= 5 * counts[word]}

    def root(word):
        return root(forms[word]) if word in forms else word

    got = {row["word"]: (row["n"], row["n_near"], row["form"], row["form_n"], row["root"])
           for row in variant_groups(rows).collect()}
    assert got == {word: (n, len(near[word]), forms.get(word), counts.get(forms.get(word)), root(word))
                   for word, n in counts.items()}
    assert any(root(word) != forms[word] for word in forms)


def test_no_words_give_no_rows(spark):
    assert variant_groups(spark.createDataFrame([(None,), ("a b",)], "text string")).count() == 0


def test_no_table_is_sent_whole_to_every_executor(spark):
    """Words take little room in a file, but their grams many times as much in memory."""
    words = spark.createDataFrame([(word,) for word in _vocabulary(5, "abcdefghé")], "text string")
    for rows in (gram_index(words.withColumnRenamed("text", "word")), variant_groups(words, least_count=1)):
        plan = rows._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Broadcast" not in plan
