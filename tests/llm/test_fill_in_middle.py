"""Texts with their middle moved against plain slicing. All texts are made up for the tests."""

import hashlib
import random
import re

import pytest

from eventlake.llm.fill_in_middle import FAN_OUT, NODE_BYTES, UnitSkipList, fill_in_middle, restore, transform

UNIT = re.compile(r"[A-Za-z]+|[^A-Za-z]", re.DOTALL)


def _text(seed, size):
    return "".join(random.Random(seed).choices(["ab", "Z", " ", "\n", "é", "語", "🙂", "<", "7", "x" * 300], k=size))


@pytest.mark.parametrize("text", ["", "a", "é", "x" * (NODE_BYTES * 40), "語" * 5000, _text(1, 30),
                                  _text(2, 4000), " " * (NODE_BYTES * FAN_OUT * FAN_OUT + 5)])
def test_cuts_are_where_the_units_end(text):
    index, units = UnitSkipList(text.encode()), UNIT.findall(text)
    assert (index.units, index.characters) == (len(units), len(text))
    for rank in {0, len(units), *random.Random(3).choices(range(len(units) + 1), k=40)}:
        before = "".join(units[:rank])
        assert index.cut(rank) == (len(before.encode()), len(before))


def test_widths_are_counted_across_parts(monkeypatch):
    monkeypatch.setattr("eventlake.llm.fill_in_middle.SCANNED_BYTES", NODE_BYTES)
    text = _text(4, 3000)
    assert UnitSkipList(text.encode()).units == len(UNIT.findall(text))


def test_every_form_restores_its_text(spark):
    texts = [None, "", "a <P> b", "<S>", *(_text(seed, 1 + seed * 3) for seed in range(150))]
    rows = [(i, text, "clash") for i, text in enumerate(texts)] + [(None, "no id", "clash"), (7, texts[7], "clash")]
    got = fill_in_middle(spark.createDataFrame(rows, "doc_id long, text string, form string")).collect()
    assert len(got) == len(rows)
    for row, (_, text, _) in zip(sorted(got, key=lambda r: (r["doc_id"] is None, r["doc_id"])),
                                 sorted(rows, key=lambda r: (r[0] is None, r[0]))):
        assert restore(row["output"].encode(), row["form"]).decode() == (text or "")
        assert row["restored_sha256"] == hashlib.sha256((text or "").encode()).hexdigest()
        assert row["output_sha256"] == hashlib.sha256(row["output"].encode()).hexdigest()
        if row["form"] != "plain":
            parts = re.split("<[PSM]>", row["output"])[1:]
            prefix = parts[0] if row["form"] == "psm" else parts[1]
            assert (row["prefix_chars"], row["middle_chars"]) == (len(prefix), len(parts[2]))
    assert {row["form"] for row in got} == {"plain", "psm", "spm"}
    assert {row["form"] for row in got if row["doc_id"] in (0, 1, 2, 3)} == {"plain"}


def test_forms_follow_their_percentages():
    forms = [transform(b"one two", str(i), plain_percent=30, spm_percent=50)[2] for i in range(2000)]
    assert forms.count("plain") == pytest.approx(600, abs=80)
    assert forms.count("spm") == pytest.approx(700, abs=80)


def test_an_empty_table_gives_no_rows(spark):
    assert fill_in_middle(spark.createDataFrame([], "doc_id string, text string")).count() == 0
