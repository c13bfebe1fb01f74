"""Sessionization and site navigation analysis. Each client's requests are ordered by time, then `line_no`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.times import seconds_between
from tallyworks.operators.graphs import shortest_path_lengths, page_rank
from tallyworks.operators.ordered import prepare_ordered_scan, previous_non_null
from tallyworks.operators.sessions import SESSION_GAP_SECONDS, merge_spans, to_spans
from tallyworks.operators.skew import with_group_totals
from tallyworks.workspace import materialize

HOME_PAGE = "/index.html"


def build_sessions(
    requests: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Sessionize requests per client, returning each session's hits, entry page, exit page and total latency."""
    request = F.struct("requested_at", "line_no", "url")
    spans = to_spans(
        requests,
        "client",
        "requested_at",
        gap_seconds,
        F.count("*").alias("hits"),
        F.min(request).alias("entry"),
        F.max(request).alias("exit"),
        F.sum("latency_ms").alias("total_ms"),
    )
    return merge_spans(
        spans,
        "client",
        gap_seconds,
        F.sum("hits").alias("hits"),
        F.min("entry")["url"].alias("entry_url"),
        F.max("exit")["url"].alias("exit_url"),
        F.sum("total_ms").alias("total_ms"),
    )


class SiteGraph:
    """Directed graph of requested URLs, with edges between consecutive requests in a session."""

    def __init__(self, requests: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS):
        clicks = materialize(
            requests.select("client", "requested_at", "line_no", "url"), "clicks"
        )
        self._nodes = clicks.select(F.col("url").alias("node")).distinct()
        self._edges = (
            prepare_ordered_scan(clicks, ["client"], ["requested_at", "line_no"])
            .add(
                source=previous_non_null("url"),
                left_at=previous_non_null("requested_at", rising=True),
            )
            .rows()
            .where(
                seconds_between(F.col("left_at"), F.col("requested_at")) <= gap_seconds
            )
            .groupBy("source", F.col("url").alias("target"))
            .agg(F.count("*").alias("transitions"))
        )

    def _shares(self) -> DataFrame:
        edges = materialize(self._edges, "links")
        edges_with_totals = with_group_totals(
            edges, ["source"], "target", leaving=(F.sum, "transitions")
        )
        return edges_with_totals.select(
            *edges.columns, (F.col("transitions") / F.col("leaving")).alias("share")
        )

    def transitions(self) -> DataFrame:
        """Return each edge's transition count and its share of the source URL's outgoing transitions."""
        return self._shares().withColumnsRenamed(
            {"source": "from_url", "target": "to_url"}
        )

    def importance(self, iterations: int = 20) -> DataFrame:
        """Compute each URL's PageRank `score`, weighting edges by transition probability. Scores sum to 1."""
        scores = page_rank(
            self._nodes, materialize(self._shares(), "link-shares"), iterations
        )
        return scores.withColumnRenamed("node", "url")

    def click_depth(self, start_url: str = HOME_PAGE) -> DataFrame:
        """Return the shortest path length from `start_url` to each URL, or null if unreachable."""
        depths = shortest_path_lengths(
            self._nodes.where(F.col("node") == start_url), self._edges
        )
        return self._nodes.join(depths, "node", "left").withColumnRenamed("node", "url")
