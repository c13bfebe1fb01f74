"""Quality filtering by distance from per-language reference distributions. No Python runs on the executors.

Two histograms are compared with the language's reference by Jensen-Shannon distance: character classes, and the
language's most common words versus all other words. The first catches symbol-heavy text, all-caps text and tables; the
second catches keyword lists and text in another language. Base rules reject short and repetitive texts beforehand.

Words are sequences of characters other than ASCII whitespace, matching `\\S` in Spark's regular expressions.
"""

import math
from dataclasses import dataclass
from functools import reduce
from string import ascii_lowercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.support.rows import text_or_empty, unpack, row_struct
from tallyworks.operators.ranking import get_top_n_per_group
from tallyworks.operators.skew import join_lookup
from tallyworks.operators.validation import with_columns_no_pushdown
from tallyworks.workspace import materialize

# The character classes are: spaces, periods and commas, plain letters, the classes below (uppercase letters, other
# whitespace, digits, other prose punctuation), and all remaining symbols.
MARKED_CLASSES = (
    r"\p{Lu}\p{Lt}",
    r"\s",
    r"\p{N}",
    r";:?'\"()\p{Pd}\p{Pi}\p{Pf}¿、。，",
)
PLAIN_LETTERS = r"\p{Ll}\p{Lo}\p{Lm}\p{M}"
CHARACTER_CLASSES = len(MARKED_CLASSES) + 4
NON_SPACE_WHITESPACE = "\t\n\v\f\r"
SYMBOLS = r"#*$%&|<>"
REPEAT_WINDOW = 3
# Longer words are first aggregated into hash bins: few enough to sum in cache, but enough that rare words alone
# cannot make a bin look frequent.
SHORT_WORD_CHARS = 5
WORD_BINS = 4096

_BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityRules:
    """Quality filter thresholds. Distances range from 0 for identical histograms to 1 for disjoint ones."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_char_distance: float = 0.25
    max_word_distance: float = 0.3


def language_references(
    documents: DataFrame,
    common_words: int = 16,
    min_documents: int = 10,
    min_word_share: float = 0.001,
) -> DataFrame:
    """Compute the reference distributions for each `lang`.

    Returns `char_shares`, the lowercased `common_words`, and `word_shares` for those words plus a bin for all others.

    No quality filter is applied, so the input may be the corpus itself or a trusted corpus. To stay robust to heavy
    spam, each character class's share is the median across documents, and words are weighted by their document's
    distinct-word ratio. A common word needs a share of at least `min_word_share`, so languages written without spaces
    may have none. Rows with a null language or no words are excluded, as are languages with fewer than
    `min_documents` remaining rows.
    """
    texts = documents.select("lang", "text").where(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\S")
    )
    # Rounding leaves about a thousand distinct values, which bounds the aggregation state of the exact median.
    shares = [
        F.round(F.col("char_counts")[i] / F.col("chars"), 3)
        for i in range(CHARACTER_CLASSES)
    ]
    char_stats = (
        _with_char_counts(texts)
        .groupBy("lang")
        .agg(
            F.array(*map(F.median, shares)).alias("char_shares"),
            F.count("*").alias("documents"),
        )
        .where(F.col("documents") >= min_documents)
    )
    frequent_words = _find_frequent_words(texts, common_words, min_word_share)
    top_words = frequent_words.groupBy("lang").agg(
        F.sort_array(F.collect_list(F.struct("place", "word", "share"))).alias("top")
    )
    return char_stats.join(top_words, "lang", "left").select(
        "lang",
        "char_shares",
        F.coalesce("top.word", F.array()).alias("common_words"),
        _append_remainder_bin(F.coalesce("top.share", F.array()), F.lit(1.0)).alias(
            "word_shares"
        ),
    )


def evaluate_quality(
    documents: DataFrame, references: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add quality metrics and a `kept` flag to every row, based on its `text` and `lang`.

    `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` (non-blank lines that duplicate an earlier line) and
    `n_repeat_words` (words covered by a repeated trigram) are counted over the whole text.
    `base_failed` flags texts that are too short or too repetitive, including null and empty ones. Other texts are
    kept unless `char_distance` or `word_distance` exceeds its threshold by more than the sampling noise expected for
    the text's length. If a text has no words or its language has no reference, the distances are null and only the
    base rules apply.
    """
    escaped_words = F.transform(
        "common_words", lambda word: F.regexp_replace(word, r"(\p{Punct})", r"\\$1")
    )
    pattern = F.concat(
        F.lit(r"(?iu)\s("), F.array_join(escaped_words, "|"), F.lit(r")(?!\S)")
    )
    references = materialize(
        references.withColumn("common_pattern", pattern), "language-references"
    )
    rows = documents.select(row_struct(), "lang", text_or_empty().alias("text"))
    rows = join_lookup(rows, references, ["lang"], spread="text", how="left")
    rows = _with_word_counts(_with_char_counts(_with_base_counts(rows)))

    too_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    has_words = F.col("n_words") > 0
    rows = rows.withColumns(
        {
            "base_failed": (F.col("n_words") < rules.min_words) | too_repetitive,
            "char_distance": F.when(
                has_words,
                jensen_shannon_distance(F.col("char_counts"), F.col("char_shares")),
            ),
            "word_distance": F.when(
                has_words,
                jensen_shannon_distance(F.col("word_counts"), F.col("word_shares")),
            ),
        }
    )
    passes_char_check = _is_within_tolerance(
        "char_distance", "char_counts", rules.max_char_distance
    )
    passes_word_check = _is_within_tolerance(
        "word_distance", "word_counts", rules.max_word_distance
    )
    metrics = {
        name: F.col(name)
        for name in (*_BASE_COUNTS, "base_failed", "char_distance", "word_distance")
    }
    return unpack(
        rows,
        **metrics,
        kept=~F.col("base_failed") & passes_char_check & passes_word_check,
    )


def jensen_shannon_distance(first: Column, second: Column) -> Column:
    """Return the base-2 Jensen-Shannon distance between two histograms of any scale, or null if either is empty."""

    def sum_kl_terms(p: Column, q: Column) -> Column:
        return sum(
            F.when(share == 0, 0.0).otherwise(share * F.log2(2 * share / (p + q)))
            for share in (p, q)
        )

    return F.sqrt(
        F.abs(_array_sum(F.zip_with(_shares(first), _shares(second), sum_kl_terms)) / 2)
    )


def _find_frequent_words(texts: DataFrame, count: int, min_share: float) -> DataFrame:
    """Return the rank (`place`) and exact `share` of the top `count` words per `lang` that reach `min_share`.

    The full vocabulary is never shuffled. Short words have low cardinality and are aggregated individually; longer
    words are aggregated into hash bins. A bin's weight is an upper bound for each word in it, so a second pass is
    needed only for bins heavy enough to contain a top word.
    """
    distinct_percent = F.ceil(
        100 * (F.size(F.array_distinct("words")) / F.size("words"))
    )
    weighted = with_columns_no_pushdown(
        with_columns_no_pushdown(texts, words=_split_words(F.lower("text"))),
        weight=distinct_percent,
    )
    words = weighted.select(
        "lang", "weight", F.posexplode("words").alias("position", "word")
    )
    is_short = F.length("word") <= SHORT_WORD_CHARS
    is_binned = F.col("bin") >= 0
    words = words.withColumn(
        "bin", F.when(is_short, -1).otherwise(F.pmod(F.hash("word"), F.lit(WORD_BINS)))
    )
    weight_sum = F.sum("weight").alias("weight")
    aggregated = words.groupBy(
        "lang", "bin", F.when(is_binned, "").otherwise(F.col("word")).alias("word")
    ).agg(weight_sum)
    aggregated = materialize(aggregated, "word-tallies")
    totals = materialize(
        aggregated.groupBy("lang").agg(F.sum("weight").alias("total")), "word-totals"
    )

    def filter_by_min_share(weights: DataFrame) -> DataFrame:
        with_totals = join_lookup(weights, totals, ["lang"], spread="word")
        return with_totals.withColumn("share", F.col("weight") / F.col("total")).where(
            F.col("share") >= min_share
        )

    def get_top_words(weights: DataFrame) -> DataFrame:
        return get_top_n_per_group(
            filter_by_min_share(weights), ["lang"], [F.desc("weight"), "word"], count
        )

    short_words = aggregated.where(~is_binned).drop("bin")
    cutoffs = (
        get_top_words(short_words)
        .where(F.col("place") == count)
        .select("lang", F.col("weight").alias("floor"))
    )
    candidate_bins = (
        filter_by_min_share(aggregated.where(is_binned))
        .join(cutoffs, "lang", "left")
        .where(F.col("weight") >= F.zeroifnull("floor"))
    )
    candidate_bins = materialize(candidate_bins.select("lang", "bin"), "heavy-bins")
    if candidate_bins.isEmpty():
        return get_top_words(short_words)
    long_words = (
        join_lookup(words, candidate_bins, ["lang", "bin"], spread="position")
        .groupBy("lang", "word")
        .agg(weight_sum)
    )
    return get_top_words(short_words.unionByName(materialize(long_words, "long-words")))


def _is_within_tolerance(
    distance_col: str, counts_col: str, threshold: float
) -> Column:
    """Check that a distance is null or within `threshold`, allowing for sampling noise.

    For n samples over k bins, noise alone gives a squared distance of about (k - 1) / (8 n ln 2).
    """
    sampling_noise = F.try_divide(
        F.array_size(counts_col) - 1, 8 * math.log(2) * _array_sum(F.col(counts_col))
    )
    return F.coalesce(
        F.col(distance_col) ** 2 <= threshold**2 + sampling_noise, F.lit(True)
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _shares(counts: Column) -> Column:
    """Normalize counts to sum to 1. The total is computed outside the lambda to avoid recomputing it per element."""
    return F.zip_with(
        counts, F.array_repeat(_array_sum(counts), F.array_size(counts)), F.try_divide
    )


def _append_remainder_bin(counts: Column, total: Column) -> Column:
    """Append a bin to `counts` that brings their sum up to `total`."""
    return F.concat(
        counts.cast("array<double>"),
        F.array(F.greatest(total - _array_sum(counts), F.lit(0.0))),
    )


def _split_words(text: Column) -> Column:
    """Split text into words. Whitespace is first replaced with spaces, as a single-character split needs no regex."""
    normalized = reduce(
        lambda acc, char: F.replace(acc, F.lit(char), F.lit(" ")),
        NON_SPACE_WHITESPACE,
        text,
    )
    return F.array_remove(F.split(normalized, " "), "")


def _with_char_counts(rows: DataFrame) -> DataFrame:
    """Add `char_counts`. Classes are stripped in turn, most frequent first, so expensive regexes scan less text."""
    rows = with_columns_no_pushdown(
        rows,
        chars=F.length("text"),
        marks=F.regexp_replace("text", f"[{ascii_lowercase} ]+", ""),
    )
    rows = rows.withColumn(
        "left", F.replace(F.replace("marks", F.lit(".")), F.lit(","))
    )
    n_spaces = F.octet_length("text") - F.octet_length(F.replace("text", F.lit(" ")))
    rows = rows.withColumn(
        "char_counts",
        F.array(n_spaces, F.octet_length("marks") - F.octet_length("left")),
    )
    rows = rows.withColumn("left", F.regexp_replace("left", f"[{PLAIN_LETTERS}]+", ""))
    for char_class in MARKED_CLASSES:
        rows = rows.withColumns(
            {
                "marks": F.col("left"),
                "left": F.regexp_replace("left", f"[{char_class}]+", ""),
            }
        )
        rows = rows.withColumn(
            "char_counts",
            F.array_append("char_counts", F.length("marks") - F.length("left")),
        )
    rows = with_columns_no_pushdown(
        rows, char_counts=F.array_append("char_counts", F.length("left"))
    )
    return rows.withColumn(
        "char_counts", _append_remainder_bin(F.col("char_counts"), F.col("chars"))
    )


def _with_word_counts(rows: DataFrame) -> DataFrame:
    """Add `word_counts`: the count of each common word, followed by the count of all other words."""
    matched_words = F.array_join(
        F.regexp_extract_all(F.concat(F.lit(" "), "text"), "common_pattern", 1), " "
    )
    rows = with_columns_no_pushdown(rows, found=F.split(F.lower(matched_words), " "))
    counts = F.transform(
        "common_words",
        lambda word: F.size("found") - F.size(F.array_remove("found", word)),
    )
    rows = with_columns_no_pushdown(rows, word_counts=counts)
    return rows.withColumn(
        "word_counts", _append_remainder_bin(F.col("word_counts"), F.col("n_words"))
    )


def _with_base_counts(rows: DataFrame) -> DataFrame:
    """Add the `_BASE_COUNTS` columns. Sorting each text's n-grams finds duplicates in O(n log n) without a shuffle."""
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"\S"))
    rows = with_columns_no_pushdown(
        rows, words=_split_words(F.col("text")), lines=lines
    )

    ngram_count = F.size("words") - (REPEAT_WINDOW - 1)
    field_names = [f"word_{offset}" for offset in range(REPEAT_WINDOW)]
    shifted_words = [
        F.slice("words", offset + 1, ngram_count).alias(name)
        for offset, name in enumerate(field_names)
    ]
    ngrams = F.arrays_zip(
        *shifted_words, F.sequence(F.lit(1), ngram_count).alias("start")
    )
    rows = with_columns_no_pushdown(
        rows, windows=F.when(ngram_count > 1, F.sort_array(ngrams))
    )

    def equals_previous(index: Column) -> Column:
        current = F.get("windows", index)
        previous = F.get("windows", index - 1)
        is_equal = F.lit(True)
        for name in reversed(field_names):
            is_equal &= current[name] == previous[name]
        return is_equal

    def get_pair_word_positions(index: Column) -> Column:
        starts = [F.get("windows", index - lag)["start"] for lag in (0, 1)]
        return F.array(
            *(start + offset for start in starts for offset in range(REPEAT_WINDOW))
        )

    duplicate_indices = F.filter(
        F.sequence(F.lit(1), F.array_size("windows") - 1), equals_previous
    )
    repeated_positions = F.array_distinct(
        F.flatten(F.transform(duplicate_indices, get_pair_word_positions))
    )
    counts = (
        F.size("words"),
        F.length(F.array_join("words", "")),
        F.length(F.regexp_replace("text", f"[^{SYMBOLS}]+", "")),
        F.size("lines") - F.size(F.array_distinct("lines")),
        F.zeroifnull(F.array_size(repeated_positions)),
    )
    return with_columns_no_pushdown(
        rows,
        **{
            name: count.cast("bigint")
            for name, count in zip(_BASE_COUNTS, counts, strict=True)
        },
    )
