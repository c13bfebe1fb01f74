"""Run multiple streaming jobs concurrently with console output."""

import signal
import threading
from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyworks.streaming.job import StreamJob


@contextmanager
def live_console(
    sources: Mapping[StreamJob, DataFrame], interval_seconds: int | None = None
) -> Iterator[list[StreamingQuery]]:
    """Run each job on its source with a processing-time trigger, previewing batch results until the context exits."""
    with ExitStack() as stack:
        queries = []
        for job, source in sources.items():
            queries.append(job.start(source, interval_seconds, console=True))
            stack.callback(queries[-1].stop)
        yield queries


def run_until_stopped(
    sources: Mapping[StreamJob, DataFrame],
    interval_seconds: int | None = None,
    upstream_queries: Sequence[StreamingQuery] = (),
) -> None:
    """Run the live console until the process receives SIGINT or SIGTERM, or a job or upstream query fails."""
    stop_event = threading.Event()
    with ExitStack() as stack:
        for signum in (signal.SIGINT, signal.SIGTERM):
            stack.callback(
                signal.signal,
                signum,
                signal.signal(signum, lambda *_: stop_event.set()),
            )
        queries = [
            *upstream_queries,
            *stack.enter_context(live_console(sources, interval_seconds)),
        ]
        while not stop_event.is_set() and not any(
            query.awaitTermination(1) for query in queries
        ):
            pass
