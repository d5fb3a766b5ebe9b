"""Seeded random cases for the two per-row rules, against plain Python.

Event times: strict ISO-8601 instants, fraction truncated to microseconds.
Typed fields: string / integer / decimal(18,2) columns from JSON values.
"""

import datetime as dt
import decimal
import json
import random
import re

from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType

from eventlake.functions import field, iso_instant, parse
from eventlake.schemas import AMOUNT

SHAPE = re.compile(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})")
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def _python_micros(text):
    m = SHAPE.fullmatch(text)
    if not m:
        return None
    try:
        local = dt.datetime.strptime(text[:19], "%Y-%m-%dT%H:%M:%S")
    except ValueError:
        return None
    zone = m.group(2)
    if zone == "Z":
        offset = 0
    else:
        hh, mm = int(zone[1:3]), int(zone[4:6])
        if mm > 59 or hh * 60 + mm > 18 * 60:
            return None
        offset = (1 if zone[0] == "+" else -1) * (hh * 60 + mm)
    frac = (m.group(1) or ".")[1:]
    micros = int(frac[:6].ljust(6, "0")) if frac else 0
    instant = local.replace(tzinfo=dt.timezone.utc) - dt.timedelta(minutes=offset)
    return (instant - EPOCH) // dt.timedelta(microseconds=1) + micros


def _random_time(rng):
    y = rng.choice([1999, 2024, 2026, 2028])
    mo, d = rng.randint(1, 13), rng.randint(1, 32)
    h, mi, s = rng.randint(0, 24), rng.randint(0, 59), rng.randint(0, 60)
    text = f"{y:04d}-{mo:02d}-{d:02d}{rng.choice('TTTT ')}{h:02d}:{mi:02d}:{s:02d}"
    if rng.random() < 0.6:
        text += "." + "".join(rng.choice("0123456789") for _ in range(rng.randint(1, 10)))
    text += rng.choice(["Z", "Z", "", "z", f"+{rng.randint(0, 19):02d}:{rng.choice([0, 30, 45, 60]):02d}",
                        f"-{rng.randint(0, 12):02d}:00"])
    return text


def test_event_times_match_python(spark):
    rng = random.Random(20260310)
    texts = [_random_time(rng) for _ in range(600)]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select("t", F.unix_micros(iso_instant(F.col("t"))).alias("us")).collect()
    for r in got:
        assert r.us == _python_micros(r.t), r.t


def _random_value(rng):
    kind = rng.randrange(9)
    if kind == 0:
        return rng.randint(-10**6, 10**6)
    if kind == 1:
        return rng.randint(-10**12, 10**12) * 10**rng.randint(0, 8)
    if kind == 2:
        return round(rng.uniform(-10**5, 10**5), rng.randint(0, 4))
    if kind == 3:
        return str(rng.randint(0, 99))
    if kind == 4:
        return rng.choice([True, False, None])
    if kind == 5:
        return [1, "x"]
    if kind == 6:
        return {"k": 1}
    if kind == 7:
        return "café " + str(rng.random())
    return float(f"{rng.randint(1, 999)}e{rng.randint(-3, 3)}")


def _expect(value, kind):
    if isinstance(value, bool) or value is None:
        return None
    if kind == "string":
        return value if isinstance(value, str) else None
    if kind == "integer":
        return value if isinstance(value, int) and -2**31 <= value < 2**31 else None
    if isinstance(value, (int, float)):
        d = decimal.Decimal(repr(value)).quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP)
        return d if abs(d) < decimal.Decimal(10) ** 16 else None
    return None


def test_typed_fields_match_python(spark):
    rng = random.Random(7)
    values = [_random_value(rng) for _ in range(600)]
    rows = [(json.dumps({"v": v}),) for v in values]
    df = spark.createDataFrame(rows, "value string").select("value", parse(F.col("value")).alias("ev"))
    got = df.select(
        field(F.col("ev"), "v", StringType()).alias("s"),
        field(F.col("ev"), "v", IntegerType()).alias("i"),
        field(F.col("ev"), "v", AMOUNT).alias("d"),
    ).collect()
    for v, r in zip(values, got):
        assert (r.s, r.i, r.d) == (_expect(v, "string"), _expect(v, "integer"), _expect(v, "decimal")), v


def test_duckdb_instant_expression_matches_python():
    import duckdb
    from eventlake.operators.routing import instant_sql
    rng = random.Random(20260310)
    texts = [_random_time(rng) for _ in range(600)]
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute("CREATE TABLE t (value VARCHAR)")
    con.executemany("INSERT INTO t VALUES (?)", [(json.dumps({"event_time": x}),) for x in texts])
    got = con.sql(f"SELECT epoch_us({instant_sql('value')}) FROM t").fetchall()
    for text, (us,) in zip(texts, got):
        assert us == _python_micros(text), text
