"""Erased users leave the archive and its tables, and nothing else changes. All events are made up for the tests."""

import datetime as dt
import glob
import json
import os

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from eventlake import schemas
from eventlake.operators.silver import silver_events
from eventlake.plans import erasure, lake


def _event(user, hour, **more):
    return json.dumps({"event_id": f"e-{user}-{hour}", "event_type": "USER_LOGIN", "user_id": user,
                       "event_time": f"2026-03-0{1 + hour // 24}T{hour % 24:02}:00:00Z", **more})


LINES = [
    (0, _event("U-1", 0)), (0, _event("U-2", 0)), (0, _event("U-2", 0)),
    (1, _event("U-1", 1)),                                   # nothing else in this hour
    (2, _event("U-2", 2, notes="asked about u-1.")),          # named in free text, in lower case
    (3, _event("U-11", 3)), (3, _event("XU-1", 3)), (3, "not json U-12"),  # other users
    (30, _event("U-3", 30)), (30, 'cut {"user_id": "U-1'),
]


def _state(root):
    """Bytes and write time of every data file below a folder."""
    files = {}
    for path in glob.glob(f"{root}/**/part-*", recursive=True):
        if "/_" not in path.removeprefix(root):
            with open(path, "rb") as file:
                files[path] = (os.stat(path).st_mtime_ns, file.read())
    return files


def test_an_event_time_is_parsed_as_often_for_many_dates_as_for_one(spark):
    lines = spark.createDataFrame([(schemas.USERS, text) for _, text in LINES], "topic string, value string")
    march = dt.date(2026, 3, 1)

    def parses(days):
        within = erasure._in_partitions([Row(date=march + dt.timedelta(day), hour=0) for day in range(days)])
        plan = silver_events(lines).where(within)._jdf.queryExecution().optimizedPlan().toString()
        return plan.count("gettimestamp")

    assert 0 < parses(1) == parses(40)


def test_partitions_with_and_without_a_date(spark):
    rows = [(dt.date(2026, 3, 1), 4), (dt.date(2026, 3, 1), 5), (dt.date(1969, 12, 31), 23), (None, None)]
    silver = spark.createDataFrame(rows, "date date, hour int")
    for chosen in (rows[:1], rows[3:], rows[1:], rows):
        within = erasure._in_partitions([Row(date=date, hour=hour) for date, hour in chosen])
        assert set(map(tuple, silver.where(within).collect())) == set(chosen)


@pytest.mark.parametrize("user", ["U-1", "u1", "abc", "7", "é-1"])
def test_users_are_named_in_any_case_but_never_within_a_word(spark, user):
    named = [user, user.upper().replace("É", "é"), f'"{user}"', f"_{user}."]
    texts = [(text, True) for text in named] + [(f"x{user}", False), (f"{user}0", False), ("", False), (None, None)]
    got = spark.createDataFrame(texts, "text string, named boolean").select(
        "named", erasure.names_user(F.col("text"), [user, "other-99"]))
    assert all(wanted == found for wanted, found in got.collect())
