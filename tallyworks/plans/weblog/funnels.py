"""Conversion funnel analysis of browsing sessions."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.times import floor_time
from tallyworks.operators.sessions import (
    SESSION_GAP_SECONDS,
    to_spans,
    with_session_start,
)
from tallyworks.operators.skew import join_lookup
from tallyworks.workspace import materialize

_SESSION_KEY = ("client", "session_start")


def build_funnel(
    requests: DataFrame,
    step_urls: Sequence[str],
    gap_seconds: int = SESSION_GAP_SECONDS,
) -> DataFrame:
    """Count, per `session_date` and `step`, the sessions that requested `step_urls` in order up to that step.

    `conversion` is relative to the previous step, or to all of that date's sessions for the first step. A session
    reaches a step at its earliest request for the step's URL after reaching the previous step. This is a min
    aggregation, so no task has to sort or buffer all requests of a high-volume client.
    """
    if not step_urls:
        raise ValueError("a funnel needs at least one URL")
    time_bucket = floor_time(F.col("requested_at"), gap_seconds).alias("stretch")
    funnel_url = F.when(F.col("url").isin(*step_urls), F.col("url")).alias("url")
    clicks = materialize(
        requests.select("client", "requested_at", time_bucket, "line_no", funnel_url),
        "clicks",
    )
    spans = with_session_start(
        to_spans(clicks, "client", "requested_at", gap_seconds), "client", gap_seconds
    )
    spans = materialize(
        spans.withColumn("stretch", floor_time(F.col("started_at"), gap_seconds)),
        "spans",
    )
    hits = join_lookup(
        clicks.dropna(subset="url"), spans, ["client", "stretch"], spread="line_no"
    )
    hits = materialize(
        hits.select(
            *_SESSION_KEY, "url", F.struct("requested_at", "line_no").alias("at")
        ),
        "hits",
    )

    sessions_by_step = [spans.where(F.col("started_at") == F.col("session_start"))]
    for step, url in enumerate(step_urls):
        step_hits = hits.where(F.col("url") == url)
        if step:
            step_hits = join_lookup(
                step_hits, sessions_by_step[-1], _SESSION_KEY, spread="at"
            ).where(F.col("at") > F.col("reached_at"))
        sessions_by_step.append(
            materialize(
                step_hits.groupBy(*_SESSION_KEY).agg(F.min("at").alias("reached_at")),
                "reached",
            )
        )
    return _compute_conversions(sessions_by_step, step_urls)


def _compute_conversions(
    sessions_by_step: list[DataFrame], step_urls: Sequence[str]
) -> DataFrame:
    """Compute daily session counts and conversion rates per step. `sessions_by_step[0]` contains all sessions."""
    session_date = F.col("session_start").cast("date").alias("session_date")
    step = F.col("step")
    step_dfs = [
        sessions.select(session_date, F.lit(index).alias("step"))
        for index, sessions in enumerate(sessions_by_step)
    ]
    counts = F.array(
        *(F.count_if(step == index) for index in range(len(sessions_by_step)))
    ).alias("counts")
    daily_counts = reduce(DataFrame.union, step_dfs).groupBy("session_date").agg(counts)
    step_count = F.get("counts", step)
    previous_step_count = F.get("counts", step - 1)
    return daily_counts.withColumn(
        "step", F.explode(F.sequence(F.lit(1), F.lit(len(step_urls))))
    ).select(
        "session_date",
        "step",
        F.get(F.lit(list(step_urls)), step - 1).alias("url"),
        step_count.alias("sessions"),
        F.try_divide(step_count, previous_step_count).alias("conversion"),
    )
