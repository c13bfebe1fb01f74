"""Main-text extraction over a DataFrame of pages.

Each host's pages are hash-partitioned into cohorts of bounded size, and each cohort induces its own template from all
of its pages. Every page is therefore shuffled and parsed once, and large hosts are spread across tasks to avoid skew.
"""

from collections.abc import Iterator
from itertools import groupby, islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.extraction.content import extract_articles
from tallyworks.llm.extraction.dom import parse_page
from tallyworks.llm.support.rows import text_or_empty
from tallyworks.llm.support.tasks import map_rows
from tallyworks.operators.skew import join_lookup
from tallyworks.session import get_shuffle_partitions
from tallyworks.workspace import materialize

# Target number of pages per cohort. Cohorts get fewer pages if they would exceed the approximate byte limit.
COHORT_PAGES = 48
COHORT_BYTES = 2**24
# Parsing costs far more per byte than the workloads that shuffle partitions are sized for.
TASKS_PER_PARTITION = 4

_HOST_PATTERN = r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]+)"


def extract_main_text(pages: DataFrame, cohort_pages: int = COHORT_PAGES) -> DataFrame:
    """Return `page_id`, `url`, the article `text` and `n_chars` for each input row of `page_id`, `url` and `html`.

    The text is empty if the HTML is null or has no article. A page whose URL is null or has no host, or that is its
    host's only page, has no other pages to align with and is extracted from its markup alone. Duplicate pages count
    once toward the template, but each produces an output row.
    """
    host = F.lower(F.regexp_extract(text_or_empty("url"), _HOST_PATTERN, 1))
    row_hash = F.xxhash64("page_id", "url", "html")
    keyed_pages = pages.select(
        host.alias("host"), row_hash.alias("lot"), "page_id", "url", "html"
    )
    effective_bytes = F.greatest(
        F.octet_length("html"), F.lit(COHORT_BYTES // cohort_pages)
    )
    cohort_counts = keyed_pages.groupBy("host").agg(
        F.ceil(F.sum(effective_bytes) / COHORT_BYTES).alias("cohorts")
    )
    large_hosts = materialize(cohort_counts.where("cohorts > 1"), "crowded-hosts")
    salted = join_lookup(keyed_pages, large_hosts, ["host"], spread="lot", how="left")
    salted = salted.withColumn("cohort", F.zeroifnull(F.pmod("lot", "cohorts")))
    ordered = salted.repartition(
        TASKS_PER_PARTITION * get_shuffle_partitions(pages.sparkSession),
        "host",
        "cohort",
    )
    ordered = ordered.sortWithinPartitions("host", "cohort", "lot").select(
        "host", "cohort", "page_id", "url", "html"
    )

    def extract_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (hostname, _), cohort in groupby(rows, key=lambda row: row[:2]):
            # Duplicate rows hash to the same cohort, so its size is unbounded. Process it in batches.
            while batch := list(islice(cohort, 2 * cohort_pages if hostname else 1)):
                _, _, page_ids, urls, html_docs = zip(*batch)
                texts = extract_articles([parse_page(html) for html in html_docs])
                yield from zip(page_ids, urls, texts, map(len, texts))

    return map_rows(
        ordered,
        extract_partition,
        "page_id bigint, url string, text string, n_chars bigint",
    )
