"""The command line drives the same library jobs."""

import datetime as dt
import os
import tempfile

from eventlake.__main__ import main
from eventlake.plans import lake
from eventlake.sources import tables


def test_build_then_refresh(spark, small_dir):
    root = tempfile.mkdtemp(prefix="cli-lake-")
    assert main(["build", "--lines", small_dir, "--lake", root]) == 0
    before = lake.layer_rows(spark, root).count()
    assert before > 0
    since = dt.datetime(2026, 3, 20, tzinfo=dt.timezone.utc).isoformat()
    assert main(["refresh", "--lines", small_dir, "--lake", root, "--since", since]) == 0
    assert lake.layer_rows(spark, root).count() == before
