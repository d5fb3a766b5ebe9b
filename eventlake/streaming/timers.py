"""The state store that queries with timers need."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def timers_allowed(session: SparkSession) -> Iterator[None]:
    """Keep state in RocksDB for queries started here; they keep the settings they start with."""
    before = session.conf.get(STATE_STORE, None)
    session.conf.set(STATE_STORE, ROCKS_DB)
    try:
        yield
    finally:
        if before is None:
            session.conf.unset(STATE_STORE)
        else:
            session.conf.set(STATE_STORE, before)
