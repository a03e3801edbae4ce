"""Runnable jobs: each reads the lake's tables from a folder and returns or writes results.

The functions here take ``(spark, data_dir)`` and use the default run parameters below, so a
scheduler (or a notebook) can run any job by name against a folder of raw tables.
"""

import datetime as dt

# Default run parameters: the clock of a nightly run after the last business day, used as
# ``now`` and ``as_of`` by every job that would otherwise read the wall clock.
DEFAULT_NOW = dt.datetime(2026, 1, 1, 2, 0, 0)
DEFAULT_AS_OF = dt.date(2026, 1, 1)
