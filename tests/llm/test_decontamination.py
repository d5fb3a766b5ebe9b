"""Shared passages against a search for every window. All texts are made up for the tests."""

import random
import re

from eventlake.llm import queries
from eventlake.llm.decontamination import contaminated_documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _prose(seed, count):
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdé7", k=rng.randint(1, 4))) for _ in range(count)]


def _plainly(text, items, window):
    """A text's words, those in windows of items, and the items."""
    words, found = WORD.findall((text or "").lower()), set()
    hit = [False] * len(words)
    for item_id, item in items:
        own = WORD.findall((item or "").lower())
        size = min(window, len(own))
        held = {tuple(own[i:i + size]) for i in range(len(own) - size + 1)} if size else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i:i + size]) in held:
                hit[i:i + size] = [True] * size
                found.add(item_id)
    return len(words), sum(hit), sorted(str(i) for i in found if i is not None)


def _tables(spark):
    phrase = _prose(0, 12)  # stands in many items and documents
    items = [(i, " ".join(_prose(i, 25) + (phrase if i % 3 == 0 else []))) for i in range(12)]
    items += [(50, "Two words"), (51, "solo"), (52, ""), (53, None), (None, " ".join(_prose(77, 15))), (3, "a third one")]
    rng, texts = random.Random(9), [None, "", " .,-", "solo", "x, Two--WORDS!", "two", " ".join(_prose(77, 15))]
    for seed in range(80):
        parts = _prose(seed + 100, rng.randint(0, 40))
        for _ in range(seed % 4):
            words = WORD.findall((rng.choice(items)[1] or "").lower()) or ["solo"]
            start = rng.randrange(len(words))
            parts += words[start:start + rng.randint(5, 30)] + _prose(seed, 2)
        texts.append(", ".join(parts + (phrase if seed % 5 == 0 else [])).upper().replace("É", "é"))
    rows = [(i, text, 0) for i, text in enumerate(texts)]
    rows += [(None, texts[10], 0), (11, texts[11], 0), (11, texts[12], 0), (90, " ".join(phrase * 400), 0)]
    return (spark.createDataFrame(rows, "doc_id long, text string, digest int"),
            spark.createDataFrame(items, "item_id long, text string"), rows, items)


def test_every_shared_window_is_found(spark):
    documents, benchmark, rows, items = _tables(spark)
    got = contaminated_documents(documents.repartition(4), benchmark, window=10).collect()
    wanted = [(doc_id, *_plainly(text, items, 10)) for doc_id, text, _ in rows]
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, wanted))


def test_empty_tables(spark):
    documents, benchmark, rows, _ = _tables(spark)
    assert contaminated_documents(documents.limit(0), benchmark).count() == 0
    clean = contaminated_documents(documents, benchmark.limit(0)).collect()
    assert len(clean) == len(rows) and all(row["n_hit"] == 0 and row["item_ids"] == [] for row in clean)


def test_the_job_reports_digests_of_item_ids(spark, tmp_path):
    rows = [(1, "one two three four five six seven eight nine ten eleven"), (2, "nothing in common")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(10, rows[0][1]), (9, rows[0][1])], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet")
    got = {row["doc_id"]: row for row in queries.contaminated_documents(spark, str(tmp_path)).collect()}
    assert tuple(got[1])[1:4] == (11, 11, 2) and got[1]["contaminated"] and not got[2]["contaminated"]
    # SHA-256 of "10,9" and of nothing
    assert got[1]["items_sha256"] == "1334b4fa3828ef570ef767eb4daa011956b770c9cd296ad6c870a1d635d7bd25"
    assert got[2]["items_sha256"] == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
