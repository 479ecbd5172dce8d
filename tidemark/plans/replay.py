"""Several runs of a feed in sequence, each reading the state that the one before committed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.relational import union_all
from tidemark.plans import change_feed as CF
from tidemark.sources.state import FeedState, new_state_root
from tidemark.sources.tables import Tables


def history(run: Callable[..., dict[str, DataFrame]], state: FeedState, run_times, output: str) -> DataFrame:
    """Call ``run`` for each of ``run_times`` (ascending) and return one of its outputs for
    all runs together, led by the logged ``run_id`` and ``runtime`` of each."""
    outs = []
    for ts in run_times:
        out = run(ts)[output]
        outs.append(out.select(F.lit(state.last_committed()).cast("long").alias("run_id"),
                               F.lit(ts).cast("timestamp_ntz").alias("runtime"), "*"))
    return union_all(*outs)


def change_feed_history(spark: SparkSession, t: Tables, run_times, output: str,
                        state: FeedState | None = None) -> DataFrame:
    """One output of a series of change-feed runs that carry ledger, season flags and run log."""
    state = state or FeedState(spark, new_state_root(spark, "change_feed_replay"), CF.seed_state(t))
    return history(lambda ts: CF.run(spark, t, state, ts), state, run_times, output)


def replay(spark: SparkSession, t: Tables, run_times, state: FeedState | None = None) -> DataFrame:
    """Every run's staged records with its ``run_ts``."""
    staged = change_feed_history(spark, t, run_times, "staged", state)
    return staged.select(*[c for c in staged.columns if c not in ("run_id", "runtime")], F.col("runtime").alias("run_ts"))
