"""Active users over several days, from one small stored summary per day.

Distinct users can't be added up over days. Sketches can be merged: each date has a
HyperLogLog sketch of its users, and any range of days is answered by merging
the sketches of its dates, without reading silver again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DateType, StructField, StructType

from eventlake import schemas
from eventlake.operators.silver import of_topic

# 2**14 registers, 16 KB a day: a standard error of 0.8 %.
LOG_REGISTERS = 14
SKETCH = StructType([StructField("users", BinaryType()), StructField("date", DateType())])


def daily_user_sketches(silver: DataFrame) -> DataFrame:
    """The users of each date's user events as a sketch: (users, date). Events without a date are left out."""
    return (of_topic(silver, schemas.USERS).where(F.col("date").isNotNull()).groupBy("date")
            .agg(F.hll_sketch_agg("user_id", LOG_REGISTERS).alias("users")).select("users", "date"))


def trailing_active_users(sketches: DataFrame) -> DataFrame:
    """Estimated users of the 7 and 30 days up to each date that has a sketch."""
    ago = F.posexplode(F.transform(F.sequence(F.lit(0), F.lit(29)), lambda days: F.date_add("date", days)))
    reached = sketches.select("users", ago.alias("ago", "date"))
    week = F.hll_union_agg(F.when(F.col("ago") < 7, F.col("users")))
    return (reached.join(sketches.select("date"), "date", "left_semi").groupBy("date")
            .agg(F.hll_sketch_estimate(week).alias("users_7d"),
                 F.hll_sketch_estimate(F.hll_union_agg("users")).alias("users_30d")))
