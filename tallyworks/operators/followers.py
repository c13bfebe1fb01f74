"""A time-range join that counts matching events without producing the matched pairs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.times import MINUTE, add_seconds, epoch_seconds
from tallyworks.operators.skew import SaltedRows


def count_following_events(
    anchors: DataFrame,
    events: DataFrame,
    key: str,
    time_col: str,
    minutes: int,
    spread: str,
) -> DataFrame:
    """Count the events with the same key that occur 0 to `minutes` minutes after each anchor.

    Adds the count as `followers` and the earliest matching time as `first_at`. Timestamps must be whole minutes.
    `spread` is the column used for salting and should distinguish anchors that share a key.

    Time is split into buckets, and events are pre-aggregated into one row of per-minute counts for each key and
    anchor bucket they can match. Each anchor therefore joins to at most one row, even for a hot key.
    """
    bucket_size = minutes + 1
    minute = F.floor(epoch_seconds(F.col(time_col)) / MINUTE)
    bucket = F.floor(minute / bucket_size)
    counts = (
        events.select(
            key,
            minute.alias("_minute"),
            F.explode(F.array(bucket, bucket - 1)).alias("_stretch"),
        )
        .withColumn("_place", F.col("_minute") - F.col("_stretch") * bucket_size)
        .groupBy(key, "_stretch")
        .agg(
            F.array(
                *(
                    F.count_if(F.col("_place") == i)
                    for i in range(bucket_size + minutes)
                )
            ).alias("_counts")
        )
    )
    # Force a sort-merge join: the count rows are far wider than the events, so the size estimate is too low.
    salted = SaltedRows(
        anchors.withColumn("_stretch", bucket), [key, "_stretch"], spread
    )
    joined = salted.join(counts.hint("merge"), "left").withColumn(
        "_place", F.pmod(minute, F.lit(bucket_size)).cast("int")
    )

    counts_by_delay = [
        F.zeroifnull(F.get("_counts", F.col("_place") + delay))
        for delay in range(bucket_size)
    ]
    first_delay = F.coalesce(
        *(
            F.when(count > 0, delay * MINUTE)
            for delay, count in enumerate(counts_by_delay)
        )
    )
    return joined.select(
        *anchors.columns,
        sum(counts_by_delay).alias("followers"),
        add_seconds(F.col(time_col), first_delay).alias("first_at")
    )
