import random
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from depotlake.llm.sharding import fisher_yates, write_shards
from depotlake.sources.tables import create_small_dataframe
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    make_documents,
    make_edge_case_rows,
    prose,
)


def collect_sorted(shards_df) -> list:
    return sorted(shards_df.collect(), key=lambda row: (row.shard, row.slot))


def test_fisher_yates_permutations_are_uniform():
    rng = np.random.default_rng(0)
    permutation_counts = Counter(tuple(fisher_yates(3, rng)) for _ in range(6000))
    assert len(permutation_counts) == 6 and all(
        900 < count < 1100 for count in permutation_counts.values()
    )
    assert fisher_yates(0, rng) == []


def test_shards_contain_each_row_once_in_contiguous_slots(spark, tmp_path):
    rng = random.Random(1)
    docs_df = make_documents(
        spark, [(n, prose(rng, 20)) for n in range(200)] + make_edge_case_rows()
    )
    shards_df = write_shards(
        docs_df, str(tmp_path / "shards"), shards=4, bucket_bytes=20_000
    )

    assert_same_rows(shards_df.drop("shard", "slot"), docs_df)
    positions = [(row.shard, row.slot) for row in collect_sorted(shards_df)]
    assert positions == [
        (shard, slot)
        for shard, size in enumerate([53, 53, 53, 52])
        for slot in range(size)
    ]
    for file in tmp_path.glob("shards/shard=*/*.parquet"):
        slots = pq.read_table(file)["slot"].to_pylist()
        assert slots == sorted(slots)


def test_order_is_random_and_depends_on_seed_but_not_partitioning(spark, tmp_path):
    docs_df = create_small_dataframe(
        spark, [(n, "same text") for n in range(600)], DOCUMENTS_SCHEMA
    )
    baseline_order, repartitioned_order, reseeded_order = (
        [
            row.doc_id
            for row in collect_sorted(
                write_shards(df, str(tmp_path / name), 3, seed, bucket_bytes=5000)
            )
        ]
        for name, df, seed in (
            ("a", docs_df, 7),
            ("b", docs_df.repartition(5), 7),
            ("c", docs_df, -8),
        )
    )
    assert baseline_order == repartitioned_order != reseeded_order
    assert abs(np.corrcoef(baseline_order, range(600))[0, 1]) < 0.15


def test_duplicate_rows_are_distributed_across_shards(spark, tmp_path):
    docs_df = create_small_dataframe(
        spark,
        [(0, "copy")] * 300 + [(n, "text") for n in range(1, 601)],
        DOCUMENTS_SCHEMA,
    )
    shards_df = write_shards(
        docs_df, str(tmp_path / "shards"), shards=3, bucket_bytes=2000
    )
    duplicate_counts = Counter(
        row.shard for row in shards_df.collect() if row.doc_id == 0
    )
    assert sum(duplicate_counts.values()) == 300 and all(
        70 < duplicate_counts[shard] < 130 for shard in range(3)
    )


def test_small_input_empty_input_and_conflicting_column_names(spark, tmp_path):
    docs_df = create_small_dataframe(
        spark,
        [(1, "old", "old"), (2, None, None)],
        "doc_id long, shard string, slot string",
    )
    assert [
        (row.shard, row.slot)
        for row in collect_sorted(write_shards(docs_df, str(tmp_path / "a"), 4))
    ] == [(0, 0), (2, 0)]
    empty_df = write_shards(docs_df.limit(0), str(tmp_path / "b"), 4)
    assert empty_df.columns == ["doc_id", "slot", "shard"] and empty_df.isEmpty()
    with pytest.raises(ValueError):
        write_shards(docs_df, str(tmp_path / "c"), 0)
