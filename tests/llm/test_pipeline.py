"""Pipeline stages on rows that share or lack an id. All texts and secrets are made up for the tests."""

import zlib

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _documents(spark, rows):
    return spark.createDataFrame([(key, text, "en", None, len(text or "")) for key, text in rows], SCHEMA)


def _prose(name):
    return " ".join(f"{name}{zlib.crc32(b'%d' % i) % 900}" for i in range(40))


@pytest.mark.parametrize("key", [5, None])
def test_rows_with_one_id_are_compared_by_text(spark, key):
    one, two = _prose("a"), _prose("b")
    rows = [(1, one), (key, one), (key, two), (key, two), (7, None), (8, ""), (9, "short")]
    kept = corpus_pipeline.drop_near_duplicates(spark, _documents(spark, rows), "").collect()
    assert tuple(kept[0].__fields__) == corpus_pipeline.COLUMNS
    assert sorted(str(row["text"]) for row in kept) == sorted(map(str, [one, two, None, "", "short"]))
    assert {row["doc_id"] for row in kept if row["text"] == two} == {key}


def test_secrets_leave_only_their_own_text(spark):
    secrets = [f"{zlib.crc32(b'%d' % i):08x}{zlib.crc32(b'k%d' % i):08x}" * 2 for i in range(30)]
    rows = [(i, f'{_prose("c")} token = "{secret}" end') for i, secret in enumerate(secrets)]
    rows += [(i, f"{_prose('d')} see {i}234567890123456789 end") for i in range(30)] + [(0, None)]
    clean = corpus_pipeline.redact_secrets(spark, _documents(spark, rows), "").collect()
    wanted = [text.replace(secrets[i], "[SECRET]") if text else text for i, text in rows]
    assert sorted(str(row["text"]) for row in clean) == sorted(map(str, wanted))
