from __future__ import annotations

import random
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate, pairwise

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from curbflow.llm.sharding import assign_shards, minimax_cuts, write_shards
from tests.llm.texts import documents


def min_shard_capacity(end_offsets: list[int], n_shards: int) -> int:
    @cache
    def solve(last: int, n_parts: int) -> int:
        capacities = (
            max(solve(cut, n_parts - 1), end_offsets[last] - end_offsets[cut])
            for cut in range(last)
            if n_parts > 1
        )
        return min([end_offsets[last], *capacities])

    return solve(len(end_offsets) - 1, n_shards)


@pytest.mark.parametrize(("groups", "shards"), [(1, 3), (150, 1), (150, 4), (200, 7)])
def test_cuts_minimize_largest_shard_with_coarse_offset_map(spark, groups, shards):
    rng = random.Random(groups)
    end_offsets = list(
        accumulate(int(rng.paretovariate(1.2) * 10) for _ in range(groups))
    )
    cuts = minimax_cuts(
        spark.createDataFrame(pa.table({"end": end_offsets})),
        0,
        end_offsets[-1],
        shards,
        map_cells=40,
    )
    assert (
        set(cuts) <= set(end_offsets)
        and cuts[-1] == end_offsets[-1]
        and len(cuts) == shards
    )
    assert max(
        end - start for start, end in pairwise([0, *cuts])
    ) == min_shard_capacity(end_offsets, shards)


def test_skewed_group_gets_dedicated_shard_and_remaining_shards_are_balanced(
    spark, tmp_path
):
    texts = ["same"] * 3000 + [f"{n:05d}" for n in range(4000)] + [None, ""]
    sharded_df = assign_shards(
        documents(spark, [*enumerate(texts), (0, "same"), (None, "same")]), 8
    )
    rows = sharded_df.orderBy("shard", "slot").collect()
    shard_sizes = Counter()
    slots_by_shard = defaultdict(list)
    for row in rows:
        shard_sizes[row.shard] += len(row.text or "") + 1
        slots_by_shard[row.shard].append(row.slot)
    assert [row.doc_id for row in rows if row.shard == 0] == [None, 0, *range(3000)]
    assert all(abs(shard_sizes[shard] - 24_002 / 7) < 30 for shard in range(1, 8))
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())

    write_shards(sharded_df, str(tmp_path / "shards"))
    files = sorted(tmp_path.glob("shards/shard=1/*.parquet"))
    assert [
        slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
    ] == slots_by_shard[1]
