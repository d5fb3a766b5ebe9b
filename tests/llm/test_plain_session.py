"""Operators run in a session that names no checkpoint folder."""

import subprocess
import sys

SCRIPT = """
from pyspark.sql import SparkSession, functions as F
from eventlake.llm import mixing
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
documents = spark.createDataFrame([(i, "one two", "ab"[i % 2], 0) for i in range(9)], "doc_id int, text string, source string, whole int")
mixed = mixing.mix_sources(documents, mixing.cycled_weights(documents, (5, 2)), mixing.word_count(F.col("text")))
print(mixed.where("copies >= 0").count())
"""


def test_mixing_needs_no_setting():
    done = subprocess.run([sys.executable, "-c", SCRIPT], capture_output=True, text=True)
    assert done.stdout.strip() == "9", done.stderr[-2000:]
