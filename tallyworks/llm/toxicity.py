"""A toxicity classifier on character n-grams, scaled by naive Bayes log-count ratios (Wang and Manning, 2012).

Spark computes each n-gram's document frequency in the toxic and clean classes. The log-count ratio scales the n-gram's
feature, and a sparse logistic regression learns its coefficient. Term frequencies are log-scaled but not normalized by
text length, so a toxic paragraph is still detected in a long document. Scores depend only on the text.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.llm.support import arrays
from tallyworks.llm.support.folding import normalize_texts
from tallyworks.llm.support.tasks import create_local_df, map_batches, ship_package
from tallyworks.workspace import materialize, scratch_scope

GRAM_SIZES = range(3, 8)
THRESHOLD = 0.5
# Pseudocount added to each n-gram's document frequency, split between the classes by their share of all n-grams.
SMOOTHING = 2.0
# Minimum document frequency and log-count ratio for an n-gram to be a feature. No feature has a negative weight,
# so benign text cannot offset toxic content.
MIN_DOCUMENTS = 2
MIN_RATIO = 1.0
L1_PENALTY = L2_PENALTY = 1.0
DESCENT_STEPS = 300

BLOCK_BYTES = 2**18
# A task flushes its partial n-gram counts once it has buffered this many occurrences.
GRAMS_PER_FLUSH = 2**21
# The regression processes this many examples at a time to keep its temporary arrays small.
EXAMPLES_PER_SLICE = 1024

# The low bits of an n-gram hash are cleared so they can hold a row index within a block.
_ROW_BITS = np.uint64(BLOCK_BYTES // arrays.ROW_BYTES - 1)


@dataclass(frozen=True)
class ToxicityModel:
    """Selected n-gram hashes in ascending order, their weights (coefficient times log-count ratio), and a bias."""

    grams: np.ndarray
    weights: np.ndarray
    bias: float

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a new Parquet table. The row with a null `gram` holds the bias."""
        rows = [
            (None, self.bias),
            *zip(self.grams.view(np.int64).tolist(), self.weights.tolist()),
        ]
        create_local_df(spark, rows, "gram bigint, weight double").coalesce(
            1
        ).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        """Load a model written by `save`."""
        weights = dict(spark.read.parquet(path).collect())
        bias = weights.pop(None)
        ngrams = np.sort(np.array(list(weights), np.int64).view(np.uint64))
        return cls(
            ngrams,
            np.array([weights[ngram] for ngram in ngrams.view(np.int64).tolist()]),
            bias,
        )


class _TrainingBatch(NamedTuple):
    """Labels and scaled features for a batch of examples, with the features as a sparse COO matrix."""

    toxic: np.ndarray
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the feature matrix by `weights`, whose last element is the bias."""
        return (
            np.bincount(self.rows, self.values * weights[self.columns], len(self.toxic))
            + weights[-1]
        )

    def transposed_times(self, row_values: np.ndarray, num_features: int) -> np.ndarray:
        """Multiply the transposed feature matrix, including the bias column, by a vector of per-example values."""
        return np.append(
            np.bincount(
                self.columns, self.values * row_values[self.rows], num_features
            ),
            row_values.sum(),
        )


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    max_features: int = 4096,
) -> ToxicityModel:
    """Fit a model on the documents whose `doc_id` has a `toxic` label of 0 or 1 in `labels`.

    Training uses at most `max_examples` ids, sampled by hash, and the `max_features` most informative n-grams. These
    limits bound the broadcast size and the regression's memory use. Null ids and null labels are skipped. Duplicate ids
    collapse to one example with the maximum text, labelled toxic if any of their labels is. If either class is missing,
    the model gives every text the same score.
    """
    valid_labels = labels.where(
        F.col("doc_id").isNotNull() & F.col("toxic").cast("int").isin(0, 1)
    )
    deduped_labels = valid_labels.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("boolean")).alias("toxic")
    )
    sample = deduped_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    labelled = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    with scratch_scope():
        examples = materialize(
            labelled.groupBy("doc_id", "toxic").agg(F.max("text").alias("text")),
            "examples",
        )
        ngrams, ratios = _select_informative_ngrams(examples, max_features)
        coefficients, bias = _fit_logistic(
            _build_feature_matrix(examples, ngrams, ratios), len(ngrams)
        )
    return ToxicityModel(
        ngrams[coefficients > 0], (coefficients * ratios)[coefficients > 0], bias
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a `score` from 0 to 1 for each row's full text, and `predicted`, which is 1 when `score >= THRESHOLD`.

    A null or empty text has no n-grams, so its score depends only on the bias. No shuffle is required.
    """
    scored = documents.withColumn("score", _score_column(documents.sparkSession, model))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def drop_toxic(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter out the rows that `score_toxicity` predicts to be toxic, preserving the input schema."""
    return documents.where(_score_column(documents.sparkSession, model) < THRESHOLD)


def _score_column(spark: SparkSession, model: ToxicityModel) -> Column:
    ship_package(spark)

    @F.arrow_udf("double")
    def predict_toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        ngram_index = arrays.HashIndex(model.grams)
        for texts in batches:
            logits = np.full(len(texts), model.bias)
            for block in arrays.blocks(texts, BLOCK_BYTES):
                rows, features, values = _extract_features(texts[block], ngram_index)
                logits[block] += np.bincount(
                    rows, values * model.weights[features], block.stop - block.start
                )
            yield pa.array(_sigmoid(logits))

    return predict_toxicity("text")


def _hash_ngrams(characters: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    hashes_by_size = arrays.ngram_hashes(characters, GRAM_SIZES[-1])
    return (
        (size, hashes & ~_ROW_BITS)
        for size, hashes in hashes_by_size
        if size in GRAM_SIZES
    )


def _extract_features(
    texts: pa.Array, ngram_index: arrays.HashIndex
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return log-scaled n-gram counts as a sparse COO matrix: sorted row indices, feature indices and values."""
    characters, offsets = normalize_texts(texts.to_pylist())
    num_features = max(1, len(ngram_index.keys))
    flat_indices = []
    for size, hashes in _hash_ngrams(characters):
        positions, features = ngram_index.find(hashes)
        rows = np.searchsorted(offsets, positions, side="right") - 1
        flat_indices.append(
            (rows * num_features + features)[positions + size <= offsets[rows + 1]]
        )
    flat_indices, counts = arrays.tally(np.concatenate(flat_indices))
    return (
        flat_indices // num_features,
        flat_indices % num_features,
        np.log2(1 + counts),
    )


def _distinct_ngrams_per_text(texts: pa.Array) -> np.ndarray:
    """Return the n-gram hashes of a block, deduplicated within each text."""
    characters, offsets = normalize_texts(texts.to_pylist())
    row_indices = np.repeat(np.arange(len(texts), dtype=np.uint64), np.diff(offsets))
    tagged_hashes = []
    for size, hashes in _hash_ngrams(characters):
        start_rows = row_indices[: len(hashes)]
        end_rows = row_indices[size - 1 :]
        tagged_hashes.append((hashes | start_rows)[start_rows == end_rows])
    return arrays.sorted_distinct(np.concatenate(tagged_hashes)) & ~_ROW_BITS


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    """Yield partial toxic and clean document counts per n-gram. A buffered hash's lowest bit is its toxic label."""

    def aggregate_counts(tagged_hashes: list[np.ndarray]) -> list:
        ngrams, doc_counts = arrays.tally(np.concatenate(tagged_hashes))
        toxic_counts = (ngrams & np.uint64(1)).astype(np.int64) * doc_counts
        return [
            (ngrams & ~_ROW_BITS).view(np.int64),
            toxic_counts,
            doc_counts - toxic_counts,
        ]

    buffer = []
    for block in arrays.iter_text_blocks(batches, BLOCK_BYTES):
        labels = block["toxic"].to_numpy(zero_copy_only=False)
        buffer += [
            _distinct_ngrams_per_text(block["text"].filter(labels == label))
            | np.uint64(label)
            for label in (False, True)
        ]
        if sum(map(len, buffer)) >= GRAMS_PER_FLUSH:
            yield aggregate_counts(buffer)
            buffer = []
    if buffer:
        yield aggregate_counts(buffer)


def _select_informative_ngrams(
    examples: DataFrame, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Select the top n-grams by log-likelihood ratio (G-test) and return their sorted hashes and log-count ratios."""
    partial_counts = map_batches(
        examples, _count_ngrams, "gram bigint, toxic bigint, clean bigint"
    )
    counts = partial_counts.groupBy("gram").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    toxic, clean = F.col("toxic"), F.col("clean")
    counts = materialize(counts.where(toxic + clean >= MIN_DOCUMENTS), "gram-counts")
    total_toxic, total_clean = counts.agg(F.sum(toxic), F.sum(clean)).first()
    if not total_toxic or not total_clean:
        return np.empty(0, np.uint64), np.empty(0)

    prior = total_toxic / (total_toxic + total_clean)
    ratio = F.log((toxic + SMOOTHING * prior) / total_toxic) - F.log(
        (clean + SMOOTHING * (1 - prior)) / total_clean
    )
    classes = [(toxic, prior), (clean, 1 - prior)]
    llr = sum(
        F.zeroifnull(count * F.log(count / ((toxic + clean) * class_prior)))
        for count, class_prior in classes
    )
    ranked = counts.where(ratio >= MIN_RATIO).orderBy(llr.desc(), "gram")
    selected = ranked.limit(max_features).select("gram", ratio.alias("ratio")).collect()
    ngrams = np.array([row.gram for row in selected], np.int64).view(np.uint64)
    order = np.argsort(ngrams)
    return ngrams[order], np.array([row.ratio for row in selected])[order]


def _build_feature_matrix(
    examples: DataFrame, ngrams: np.ndarray, ratios: np.ndarray
) -> list[_TrainingBatch]:
    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        ngram_index = arrays.HashIndex(ngrams)
        for block in arrays.iter_text_blocks(batches, BLOCK_BYTES):
            rows, columns, values = _extract_features(block["text"], ngram_index)
            offsets = pa.array(
                np.searchsorted(rows, np.arange(len(block) + 1)), pa.int32()
            )
            flat_arrays = (
                columns.astype(np.int32),
                (values * ratios[columns]).astype(np.float32),
            )
            yield [
                block["doc_id"],
                block["toxic"],
                *(pa.ListArray.from_arrays(offsets, items) for items in flat_arrays),
            ]

    schema = "doc_id bigint, toxic boolean, columns array<int>, values array<float>"
    features = materialize(
        map_batches(examples, featurize, schema), "features"
    ).orderBy("doc_id")
    training_batches = []
    for batch in features.toArrow().to_batches(EXAMPLES_PER_SLICE):
        rows = batch["columns"].value_parent_indices().to_numpy().astype(np.int16)
        entries = (batch[name].flatten().to_numpy() for name in ("columns", "values"))
        training_batches.append(
            _TrainingBatch(
                batch["toxic"].to_numpy(zero_copy_only=False), rows, *entries
            )
        )
    return training_batches


def _fit_logistic(
    batches: list[_TrainingBatch], num_features: int
) -> tuple[np.ndarray, float]:
    """Fit elastic-net logistic regression by accelerated proximal descent. Return non-negative weights and a bias."""
    num_examples = sum(len(batch.toxic) for batch in batches)
    num_positives = sum(batch.toxic.sum() for batch in batches)
    weights = np.append(
        np.zeros(num_features),
        np.log((num_positives + 0.5) / (num_examples - num_positives + 1)),
    )
    # A diagonal upper bound on the Hessian gives each weight its own safe step size.
    curvature = (
        sum(
            batch.transposed_times(batch.times(np.ones(num_features + 1)), num_features)
            for batch in batches
        )
        / 4
        + L2_PENALTY
    )
    lookahead = weights
    for step in range(DESCENT_STEPS if num_features else 0):
        gradient = sum(
            batch.transposed_times(
                _sigmoid(batch.times(lookahead)) - batch.toxic, num_features
            )
            for batch in batches
        )
        gradient[:-1] += L1_PENALTY + L2_PENALTY * lookahead[:-1]
        next_weights = lookahead - gradient / curvature
        next_weights[:-1] = np.maximum(next_weights[:-1], 0)
        weights, lookahead = next_weights, next_weights + step / (step + 3) * (
            next_weights - weights
        )
    return weights[:-1], float(weights[-1])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
