"""Jobs over the live log channel, rebuilt from the stored tables under ``root``."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from buildscope.operators import outcomes as O
from buildscope.plans.logs import log_envelopes
from buildscope.session import new_work_dir
from buildscope.sources.tables import read_table
from buildscope.streaming import feeds as S


def tail_runs(spark: SparkSession, root: str, run_ids: Iterable[int] = (1,),
              out: str | None = None) -> DataFrame:
    """Export stored lines to the channel, then follow the chosen runs on it."""
    out = out or new_work_dir(spark, "tail_runs")
    envelopes = log_envelopes(spark, root, out=f"{out}/channel")
    del envelopes
    return S.tail_runs(spark, f"{out}/channel/envelopes", run_ids, out=f"{out}/tail")


def replay_run_channel(spark: SparkSession, root: str, out: str) -> str:
    """Write the channel replayed from storage (lines plus end markers) to ``out``.

    The end markers come from the current runs (snapshot folded with the
    run event feed).
    """
    current, _ = O.fold_run_events(read_table(spark, root, "runs"),
                                   read_table(spark, root, "run_events"))
    channel = S.replay_channel(read_table(spark, root, "logs"), current)
    channel.write.mode("overwrite").parquet(out)
    return out


def run_stream_state(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Per-run live state from the replayed channel read as a stream."""
    out = out or new_work_dir(spark, "run_stream_state")
    channel = replay_run_channel(spark, root, f"{out}/channel")
    return S.run_stream_state(spark, channel, out=f"{out}/state")
