"""Test jump consistent hashing against the published algorithm, and the shard manifest built on it."""

import zlib
from collections import Counter, defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F

from tallyworks.llm import __main__ as command
from tallyworks.llm import sharding
from tests.llm.corpus import (
    documents,
    sort_rows,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import frame, to_sorted_rows


def published_jump_hash(key: int, num_shards: int) -> int:
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


@pytest.mark.parametrize("shards", [1, 2, 40, 1000, 2**31 - 1])
def test_jump_hash_matches_published_algorithm(spark, shards):
    rng = Random(shards)
    keys = [
        0,
        1,
        -1,
        2**63 - 1,
        -(2**63),
        *(rng.randrange(-(2**63), 2**63) for _ in range(500)),
    ]
    hashed_df = frame(spark, zip(keys), "key bigint").select(
        "key", sharding.jump_hash(F.col("key"), shards)
    )
    assert dict(to_sorted_rows(hashed_df)) == {
        key: published_jump_hash(key, shards) for key in keys
    }


def test_adding_shards_rebalances_evenly_with_minimal_movement(spark):
    ids_df = spark.range(20_000).toDF("doc_id")
    before, after = (
        dict(to_sorted_rows(sharding.assign_shards(ids_df, num_shards)))
        for num_shards in (8, 10)
    )
    moved = {
        doc_id: shard for doc_id, shard in after.items() if shard != before[doc_id]
    }
    assert moved == dict(to_sorted_rows(sharding.find_moved_documents(ids_df, 8, 10)))
    assert all(1800 < size < 2200 for size in Counter(after.values()).values())


def test_manifest_has_contiguous_slots_for_edge_case_and_duplicate_rows(either_session):
    rows = [
        *make_edge_case_rows(),
        *[(7, "again")] * 100,
        *((doc_id, "x") for doc_id in range(200)),
    ]
    manifest = sharding.build_shard_manifest(
        with_conflicting_columns(documents(either_session, rows)), 3
    ).collect()
    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    expected = [
        (doc_id, len(content) + 16, zlib.crc32(content))
        for doc_id, content in encoded_rows
    ]
    assert sort_rows(row[:3] for row in manifest) == sort_rows(expected)
    slots_by_shard = defaultdict(list)
    for row in manifest:
        slots_by_shard[row.shard].append(row.slot)
        assert row.grown_shard in (row.shard, 3)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_shards_are_written_as_partition_directories(spark, tmp_path):
    docs_df = documents(spark, [(doc_id, "x") for doc_id in range(50)])
    sharding.write_shards(docs_df, f"{tmp_path}/shards", 4)
    assert to_sorted_rows(spark.read.parquet(f"{tmp_path}/shards")) == to_sorted_rows(
        sharding.assign_shards(docs_df, 4)
    )


def test_empty_input_returns_empty_manifest(spark):
    assert sharding.build_shard_manifest(documents(spark, []), 3).count() == 0


def test_shard_placements_cli_populates_all_shards(
    spark, medium_tables, tmp_path, monkeypatch
):
    monkeypatch.setattr(command, "build_session", lambda name: spark)
    command.main(["shard_placements", medium_tables, f"{tmp_path}/placed"])
    placements_df = spark.read.parquet(f"{tmp_path}/placed")
    assert to_sorted_rows(placements_df.where("slot = 0").select("law", "shard")) == [
        ("key", shard) for shard in range(40)
    ]
