"""Near-duplicate grouping: connected components of documents whose shingle sets meet a Jaccard threshold.

1. Documents with identical shingle sets are deduplicated into one node.
2. Nodes that match on a MinHash band share an LSH bucket and become candidates.
3. Each candidate is assigned an anchor: the most central node of its buckets that has a similar odd sketch. An
   anchor's nodes are partitioned into cells of bounded size, where full shingle sets are compared. This resolves most
   groups in linear time, regardless of their size.
4. Buckets that still span several groups are scanned tile by tile for similar sketches, skipping pairs within the
   bucket's largest group. For each hit, one node probes the other's cell to compare full shingle sets.

Every candidate pair is therefore verified, rejected or already connected, without capping buckets or materializing
pairs. Sets are compared using 64-bit hashes of their shingles.
"""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.near_dedup.comparison import (
    CellAssignment,
    TileEntry,
    verify_candidate_pairs,
    plan_comparisons,
)
from tallyworks.llm.near_dedup.sketches import (
    SimilarityConfig,
    compute_bands_and_sketches,
    compute_shingle_sets,
)
from tallyworks.llm.support import arrays
from tallyworks.llm.support.rows import document_key, unpack, row_struct
from tallyworks.llm.support.tasks import map_batches, map_rows
from tallyworks.operators.components import connected_components
from tallyworks.operators.skew import join_lookup, with_group_totals
from tallyworks.session import get_shuffle_partitions
from tallyworks.sinks.bucketed import read_bucketed, write_bucketed
from tallyworks.workspace import materialize, materialize_result, new_scratch_path

BLOCK_BYTES = 2**19
# Approximate number of nodes on each side (build and probe) of a cell. Cells with long documents hold fewer nodes.
GROUP_NODES = 96
CELL_SHINGLES = 2**19
# Sketches are cheap to compare, so a tile holds this many times as many nodes per side as a cell.
TILE_FACTOR = 4


def find_near_duplicate_groups(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    group_nodes: int = GROUP_NODES,
) -> DataFrame:
    """Assign every row to a near-duplicate group.

    Returns `doc_id`, `n_shingles`, `component_id` (the group's smallest id) and `kept` (whether the row has that id).

    A text that is null or has no words matches nothing. A row with a null id is grouped like any other but never
    supplies the group's id, and is kept only if all ids in its group are null. Rows with duplicate ids are grouped
    by their texts.
    """
    grouped = _assign_row_groups(documents, similarity, group_nodes)
    doc_id = F.col("key.doc_id")
    component_id = F.col("first.doc_id")
    is_canonical = doc_id.eqNullSafe(component_id)
    return grouped.select(
        doc_id,
        "n_shingles",
        component_id.alias("component_id"),
        is_canonical.alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, the one with the smallest id, preserving the input columns.

    Rows without words form their own groups. Among rows with the same id and text, an arbitrary one is kept.
    """
    duplicates = _assign_row_groups(documents, similarity, GROUP_NODES).where(
        F.col("key") != F.col("first")
    )
    distinct_rows = documents.select(
        row_struct(), _document_key_struct()
    ).dropDuplicates(["key"])
    return unpack(
        distinct_rows.join(duplicates.select("key").distinct(), "key", "left_anti")
    )


def _document_key_struct() -> Column:
    return F.struct(*document_key()).alias("key")


def _assign_row_groups(
    documents: DataFrame, similarity: SimilarityConfig, group_nodes: int
) -> DataFrame:
    """Return each row's `key` and `n_shingles`, plus the key of its group's canonical row as `first`."""
    texts = documents.select(_document_key_struct(), "text")
    fingerprints = materialize(_compute_fingerprints(texts, similarity), "fingerprints")
    non_empty = fingerprints.where("n_shingles > 0")
    sort_key = F.struct(F.col("key.doc_id").isNull().alias("no_id"), "key")
    distinct_sets = non_empty.groupBy("digest").agg(
        F.min("node").alias("node"), F.min(sort_key).alias("own")
    )
    distinct_sets = materialize(distinct_sets, "sets")
    nodes = fingerprints.drop("digest").join(distinct_sets, "node", "left_semi")
    find_groups = partial(_cluster_nodes, nodes, texts, similarity, group_nodes)
    groups = materialize_result(documents.sparkSession, find_groups, "groups")

    grouped = distinct_sets.join(groups, "node", "left").withColumn(
        "group", F.coalesce("group", "node")
    )
    canonical_keys = with_group_totals(grouped, ["group"], "node", best=(F.min, "own"))
    canonical_keys = canonical_keys.select("digest", F.col("best.key").alias("first"))
    empty = fingerprints.where("n_shingles = 0").select(
        "key", "n_shingles", F.col("key").alias("first")
    )
    return (
        join_lookup(non_empty, canonical_keys, ["digest"], spread="node")
        .select(*empty.columns)
        .union(empty)
    )


def _compute_fingerprints(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def fingerprint_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for block in arrays.iter_text_blocks(batches, BLOCK_BYTES):
            shingle_sets = compute_shingle_sets(block["text"], similarity.shingle_words)
            bands, sketches = compute_bands_and_sketches(shingle_sets, similarity)
            yield [
                block["key"],
                list(map(len, shingle_sets)),
                list(map(xxhash.xxh3_128_digest, shingle_sets)),
                [*bands],
                [*sketches],
            ]

    schema = (
        "key struct<doc_id: bigint, text_hash: bigint>, n_shingles bigint, digest binary, "
        "bands array<bigint>, sketch array<bigint>"
    )
    return map_batches(texts, fingerprint_batches, schema).withColumn(
        "node", F.monotonically_increasing_id()
    )


def _cluster_nodes(
    nodes: DataFrame, texts: DataFrame, similarity: SimilarityConfig, group_nodes: int
) -> DataFrame:
    """Return the `group` of every `node` that shares an LSH bucket with another node."""
    nodes = materialize(nodes, "nodes")
    node_buckets = nodes.select("node", F.explode("bands").alias("bucket"))
    shared_buckets = (
        node_buckets.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    )
    members = materialize(
        join_lookup(node_buckets, shared_buckets, ["bucket"], spread="node"), "members"
    )
    candidates = materialize(
        _assign_cells(members, nodes, similarity, group_nodes), "candidates"
    )
    node_texts = _fetch_texts(candidates, texts)

    build_side = candidates.select(
        "cell", "node", "anchor", F.lit(False).alias("is_visitor")
    )
    probe_side = candidates.select(
        "cell", F.col("anchor").alias("node"), "anchor", F.lit(True).alias("is_visitor")
    )
    intra_cell_edges = _verify_links(
        build_side.union(probe_side).withColumn("label", F.col("node")),
        node_texts,
        similarity,
    )
    labelled = candidates.join(
        intra_cell_edges.withColumnRenamed("label", "node"), "node", "left"
    )
    label = F.coalesce("root", "node").alias("label")
    labelled = materialize(labelled.select("node", "cell", "sketch", label), "labels")
    assignments = materialize(
        _plan_remaining_comparisons(
            members, labelled, similarity, TILE_FACTOR * group_nodes
        ),
        "visits",
    )
    cross_cell_edges = _verify_links(
        _split_skewed_cells(assignments, group_nodes), node_texts, similarity
    )

    # An anchor's id labels the nodes connected to it, but the anchor may have joined another group in its own cell.
    anchor_edges = intra_cell_edges.join(
        intra_cell_edges.select(F.col("root").alias("label")).distinct(),
        "label",
        "left_semi",
    )
    edges = (
        cross_cell_edges.union(anchor_edges)
        .select(F.explode(F.array("label", "root")), "root")
        .toDF("member", "link")
    )
    components = connected_components(edges).select(
        F.col("member").alias("label"), "group_id"
    )
    grouped = join_lookup(labelled, components, ["label"], spread="node", how="left")
    return grouped.select("node", F.coalesce("group_id", "label").alias("group"))


def _assign_cells(
    members: DataFrame, nodes: DataFrame, similarity: SimilarityConfig, group_nodes: int
) -> DataFrame:
    """Assign an `anchor` and a `cell` to each candidate node.

    A node's centrality is the sum of its bucket sizes, because a document with many variants appears in all of their
    largest buckets.
    """
    ranks = members.groupBy("node").agg(
        F.struct(F.sum("size").alias("centrality"), "node").alias("rank")
    )
    leaders = (
        members.join(ranks, "node").groupBy("bucket").agg(F.max("rank").alias("rank"))
    )
    node_leaders = join_lookup(members, leaders, ["bucket"], spread="node")
    node_leaders = materialize(
        node_leaders.select(
            "node", "rank", F.col("rank.node").alias("leader")
        ).distinct(),
        "offers",
    )
    sketches = nodes.select(
        F.col("node").alias("leader"), F.col("sketch").alias("leader_sketch")
    )
    node_leaders = join_lookup(node_leaders, sketches, ["leader"], spread="node").join(
        nodes, "node"
    )

    node_sketch = F.col("sketch")
    leader_sketch = F.col("leader_sketch")
    xor_words = (
        node_sketch[i].bitwiseXOR(leader_sketch[i])
        for i in range(similarity.sketch_words)
    )
    is_similar = sum(map(F.bit_count, xor_words)) <= similarity.max_odd_bits
    anchor = F.coalesce(F.max(F.when(is_similar, F.col("rank")))["node"], "node")
    anchored = node_leaders.groupBy("node", "key", "sketch", "n_shingles").agg(
        anchor.alias("anchor")
    )

    load = F.greatest("n_shingles", F.lit(CELL_SHINGLES // group_nodes))
    node_loads = materialize(anchored.withColumn("load", load), "anchors")
    node_loads = with_group_totals(
        node_loads, ["anchor"], "node", total=(F.sum, "load")
    )
    cell = F.xxhash64("anchor", _node_salt(F.ceil(F.col("total") / CELL_SHINGLES)))
    return node_loads.select("node", "key", "sketch", "anchor", cell.alias("cell"))


def _fetch_texts(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    """Return one text per candidate, bucketed by node so that joins with cell assignments do not shuffle the texts."""
    spark = texts.sparkSession
    path = new_scratch_path(spark, "candidate-texts")
    num_buckets = get_shuffle_partitions(spark)
    candidate_texts = texts.join(candidates.select("key", "node"), "key").select(
        "node", "text"
    )
    write_bucketed(candidate_texts.dropDuplicates(["node"]), path, "node", num_buckets)
    return read_bucketed(spark, path, "node bigint, text string", "node", num_buckets)


def _verify_links(
    assignments: DataFrame, node_texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compare full shingle sets within each cell and return the verified edges from `label` to `root`."""
    assignments = assignments.groupBy("cell", "node", "label", "anchor").agg(
        F.min("is_visitor").alias("is_visitor")
    )
    cell_rows = assignments.join(node_texts, "node").select(*CellAssignment._fields)
    sorted_rows = cell_rows.repartition(
        get_shuffle_partitions(assignments.sparkSession), "cell"
    ).sortWithinPartitions("cell", "is_visitor")
    edges = map_rows(
        sorted_rows,
        lambda rows: verify_candidate_pairs(rows, similarity),
        "label bigint, root bigint",
    )
    return materialize(edges, "links")


def _plan_remaining_comparisons(
    members: DataFrame,
    labelled: DataFrame,
    similarity: SimilarityConfig,
    tile_nodes: int,
) -> DataFrame:
    """Return the cell assignments needed to resolve all candidate pairs whose labels and cells both differ."""
    label_stats = members.join(labelled, "node").groupBy("bucket", "label")
    label_stats = label_stats.agg(
        F.count("*").alias("nodes"),
        F.min("cell").alias("low"),
        F.max("cell").alias("high"),
    )
    largest_group = F.max(F.struct("nodes", "label"))
    bucket_stats = label_stats.groupBy("bucket").agg(
        largest_group["label"].alias("largest"),
        F.ceil((F.sum("nodes") - largest_group["nodes"]) / tile_nodes).alias(
            "left_parts"
        ),
        F.ceil(F.sum("nodes") / tile_nodes).alias("right_parts"),
        (F.min("low") != F.max("high")).alias("spans_cells"),
    )
    unresolved_buckets = materialize(
        bucket_stats.where("left_parts > 0 AND spans_cells"), "unsettled"
    )
    unresolved_members = join_lookup(
        members, unresolved_buckets, ["bucket"], spread="node"
    ).join(labelled, "node")

    def assign_tiles(
        rows: DataFrame, is_left: bool, own_parts_col: str, other_parts_col: str
    ) -> DataFrame:
        replicated = rows.withColumn(
            "other", F.explode(_all_salts(F.col(other_parts_col)))
        )
        tile_coords = [_node_salt(F.col(own_parts_col)), F.col("other")]
        tile = F.xxhash64(
            "bucket", *(tile_coords if is_left else reversed(tile_coords))
        )
        return replicated.withColumns({"tile": tile, "is_left": F.lit(is_left)}).select(
            *TileEntry._fields
        )

    left = assign_tiles(
        unresolved_members.where("label <> largest"), True, "left_parts", "right_parts"
    )
    right = assign_tiles(unresolved_members, False, "right_parts", "left_parts")
    tiles = (
        left.union(right)
        .repartition(get_shuffle_partitions(members.sparkSession), "tile")
        .sortWithinPartitions("tile")
    )
    schema = "node bigint, label bigint, is_visitor boolean, cells array<bigint>"
    assignments = map_rows(
        tiles, lambda rows: plan_comparisons(rows, similarity), schema
    )
    cells = F.array_distinct(F.flatten(F.collect_set("cells"))).alias("cells")
    return (
        assignments.groupBy("node", "label", "is_visitor")
        .agg(cells)
        .withColumn("cell", F.explode("cells"))
        .drop("cells")
    )


def _split_skewed_cells(assignments: DataFrame, group_nodes: int) -> DataFrame:
    """Split cells with many probe-side nodes by salting the probe side and replicating the build side."""
    probe_counts = materialize(
        assignments.groupBy("cell").agg(F.count_if("is_visitor").alias("visitors")),
        "visitors",
    )
    with_counts = join_lookup(assignments, probe_counts, ["cell"], spread="node")
    num_salts = F.ceil(F.col("visitors") / group_nodes)
    salts = F.when(F.col("is_visitor"), F.array(_node_salt(num_salts))).otherwise(
        _all_salts(num_salts)
    )
    salted = with_counts.withColumn("sitting", F.explode(salts))
    return salted.withColumns(
        {"cell": F.xxhash64("cell", "sitting"), "anchor": F.lit(None).cast("bigint")}
    )


def _all_salts(num_salts: Column) -> Column:
    return F.sequence(F.lit(0).cast("bigint"), num_salts - 1)


def _node_salt(num_salts: Column) -> Column:
    return F.pmod(F.xxhash64("node"), num_salts)
