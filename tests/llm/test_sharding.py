import zlib
from collections import Counter, defaultdict
from math import inf, nan
from random import Random

from tallygraph.llm.sharding import assign_shards, write_shards
from tallygraph.workspace import materialize
from tests.llm.corpus import collect_row_counts, documents, edge_case_rows
from tests.support import create_dataframe


def bytes_per_shard(manifest) -> Counter:
    """Return the total bytes in each shard, asserting that its slots are contiguous from zero."""
    sizes, slots = Counter(), defaultdict(list)
    for row in manifest.collect():
        sizes[row.shard] += row["size"]
        slots[row.shard].append(row.slot)
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )
    return sizes


def reference_kd_tree_leaves(
    points: list[tuple], num_leaves: int, spans: list[float]
) -> list[list[tuple]]:
    """Partition (id, size, x, y) points with a sort-based k-d tree and return its leaves."""
    if num_leaves == 1:
        return [points]
    widths = [
        (max(p[axis] for p in points) - min(p[axis] for p in points)) / spans[axis - 2]
        for axis in (2, 3)
    ]
    points = sorted(points, key=lambda point: point[2 + widths.index(max(widths))])
    target_size = sum(point[1] for point in points) * (num_leaves // 2) // num_leaves
    split_index = min(
        range(len(points), -1, -1),
        key=lambda n: abs(sum(point[1] for point in points[:n]) - target_size),
    )
    return reference_kd_tree_leaves(
        points[:split_index], num_leaves // 2, spans
    ) + reference_kd_tree_leaves(points[split_index:], -(-num_leaves // 2), spans)


def test_shard_assignment_matches_reference_kd_tree(spark):
    rng = Random(3)
    xs, ys = ([0, 999, *rng.sample(range(1, 999), 198)] for _ in range(2))
    points = [(n, rng.randint(1, 50), xs[n], 7.0 * ys[n]) for n in range(200)]
    rows = [(n, "x" * (size - 1), x, y) for n, size, x, y in points]
    docs_df = create_dataframe(
        spark, "doc_id bigint, text string, size int, shard double", rows
    )

    manifest = assign_shards(
        docs_df,
        ["size", "shard"],
        target_bytes=sum(point[1] for point in points) // 5 + 1,
    )

    leaves = reference_kd_tree_leaves(points, 5, [999, 7 * 999])
    expected = {point[0]: shard for shard, leaf in enumerate(leaves) for point in leaf}
    assert dict(manifest.select("doc_id", "shard").collect()) == expected


def test_shards_are_balanced_with_skewed_keys_and_duplicates(spark):
    rng = Random(5)
    rows = [(n, "x" * rng.randrange(40), "hot", 1.0) for n in range(300)]
    rows += [(n, "the same text again", "hot", 1.0) for n in range(300, 600)] + [
        (7, "one row " * 3, "hot", 1.0)
    ] * 300
    rows += [(None, None, None, value) for value in (None, nan, inf, -1e308, 1e308)]
    docs_df = create_dataframe(
        spark, "doc_id bigint, text string, source string, weight double", rows
    )
    sizes = bytes_per_shard(assign_shards(docs_df, ["source", "weight"], shards=4))
    assert sorted(sizes) == [0, 1, 2, 3]
    assert max(sizes.values()) - min(sizes.values()) <= 80


def test_edge_case_documents_are_written_once_to_assigned_slots(spark, out_dir):
    rows = edge_case_rows()
    docs_df = documents(spark, rows)
    manifest = materialize(assign_shards(docs_df, ["lang", "n_chars"], shards=2))
    write_shards(docs_df, manifest, out_dir)

    written_rows = spark.read.parquet(out_dir).collect()
    assert Counter((row.doc_id, row.text) for row in written_rows) == Counter(rows)
    encoded_rows = (
        (row.doc_id, (row.text or "").encode(), row.shard, row.slot)
        for row in written_rows
    )
    assert collect_row_counts(manifest) == Counter(
        (doc_id, len(raw) + 1, zlib.crc32(raw), *location)
        for doc_id, raw, *location in encoded_rows
    )
    assert len(bytes_per_shard(manifest)) == 2


def test_allows_more_shards_than_documents(spark):
    sizes = bytes_per_shard(
        assign_shards(documents(spark, [(1, "only one")]), ["lang"], shards=3)
    )
    assert list(sizes.values()) == [9] and set(sizes) <= {0, 1, 2}
