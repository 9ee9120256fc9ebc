"""Exact Jaccard self-join on word shingles, using a token-group matrix.

Based on Li, Yu and Koudas, "LES3: Learning-based Exact Set Similarity Search" (VLDB 2021).

1. Identical sets are deduplicated into one node. Singleton shingles, which occur in only one node,
   cannot add to any overlap, so they are dropped from the matrix and count only towards the node's
   size. Nodes with too many singletons to match anything are pruned.
2. Similar nodes are partitioned into groups of bounded size.
3. Each group's union of shingles is stored as one row of the matrix.
4. A query's overlap with a union gives an upper bound on its similarity to every member. The bound
   is computed only for groups containing one of the query's rarest shingles (prefix filtering), as
   no other group can meet the threshold.
5. Only groups whose upper bound meets the threshold are verified member by member.

Group assignment affects performance only, never the result.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct
from xxhash import xxh3_128_digest

from tillmark.functions.columns import (
    with_columns,
    project,
    union_by_name,
    aggregate_by,
)
from tillmark.llm.links import classes, compare_tiles
from tillmark.llm.runtime import (
    flatten_lists,
    to_list_array,
    materialize,
    to_utf8_bytes,
)
from tillmark.llm.shingles import (
    ODD_MULTIPLIER,
    SHINGLE_WIDTH,
    distinct,
    run_start_mask,
    shingle_set,
)
from tillmark.plans.joins import skew_aware_join
from tillmark.session import shuffle_width

THRESHOLD = 0.75
GROUP_SIZE = 512

# A member uses one group slot per this many shingles, which also bounds a group's size in bytes.
_SHINGLES_PER_SLOT = 1024
# Target number of shingles a task sorts at a time when detecting duplicates.
_SHINGLES_PER_BUCKET = 2_000_000
# Number of shingles used to choose a node's leader, so that the choice is robust to a single edit.
_NUM_ANCHORS = 4
# Number of membership matrix columns multiplied at a time.
_COLUMNS_PER_STEP = 4096

# Shingles are packed into binary columns, since one row per shingle would inflate the shuffle.
_BUCKET_MESSAGE_SCHEMA = "bucket int, owners binary, counts binary"


def find_jaccard_components(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    width: int = SHINGLE_WIDTH,
    group_size: int = GROUP_SIZE,
    count_links: bool = False,
) -> DataFrame:
    """Find connected components of documents whose shingle sets meet a Jaccard ``threshold``.

    Text is tokenised on ASCII whitespace, with A to Z lower-cased. Returns one row per ``doc_id``
    with ``n_shingles``, ``component_id`` (the lowest id in the component) and ``kept``.

    ``count_links`` adds ``n_links``, the number of direct matches. This makes the cost quadratic in
    the size of a near-duplicate cluster, since matches within a known component must also be found.

    - Null, empty or blank text has no shingles and matches nothing. Text shorter than ``width``
      words produces one shingle. Long text is not truncated.
    - The threshold is inclusive and is checked with integer arithmetic.
    - Duplicate rows count once. An id with conflicting shingle sets is ambiguous: it reports its
      largest set size and matches nothing. Rows with a null id are dropped.
    - Only ``doc_id`` and ``text`` are read, so other column names cannot collide.
    """
    if not 0 < threshold <= 1 or min(width, group_size) < 1:
        raise ValueError(
            "The threshold must lie in (0, 1]; width and group size must be positive"
        )
    min_similarity = Fraction(threshold).limit_denominator(10**6)
    texts = project(
        docs.filter("doc_id IS NOT NULL"), doc_id="bigint(doc_id)", text="string(text)"
    )

    doc_stats = materialize(_compute_shingle_stats(texts, width))
    nodes = materialize(
        aggregate_by(
            doc_stats.filter("fingerprint IS NOT NULL"),
            ["fingerprint"],
            node="min(doc_id)",
            size="max(size)",
            copies="count(*)",
        )
    )
    total_shingles = doc_stats.selectExpr("coalesce(sum(volume), 0)").first()[0]
    candidate_ids = materialize(
        _find_candidate_nodes(texts, nodes, total_shingles, width, min_similarity)
    )
    ranked = materialize(
        _rank_shingles_by_frequency(
            materialize(_full_shingle_sets(texts, candidate_ids, width)), min_similarity
        )
    )
    members = materialize(
        _assign_groups(
            ranked, nodes, min_similarity, group_size, tie_crowds=not count_links
        )
    )
    matrix = materialize(_token_group_matrix(members))
    queries = materialize(_candidate_queries(members, matrix, min_similarity))
    tile_links = compare_tiles(
        _build_tiles(members, matrix, queries),
        ["group", "asking"],
        partial(_match_by_jaccard, bar=min_similarity),
    )
    leader_links = project(
        members.filter("group.tied"), "node", parent="group.leader", n_links="0L"
    )
    components = classes(nodes, materialize(union_by_name([tile_links, leader_links])))

    return project(
        skew_aware_join(doc_stats, components, ["fingerprint"], "left"),
        "doc_id",
        n_shingles="size",
        component_id="coalesce(component_id, doc_id)",
        kept="coalesce(component_id, doc_id) = doc_id",
        **({"n_links": "coalesce(n_links, 0)"} if count_links else {}),
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = THRESHOLD, width: int = SHINGLE_WIDTH
) -> DataFrame:
    """Keep the document with the lowest id in each component, with all its columns.

    Rows sharing an id are deduplicated by keeping the first, ordered by text and then by the other
    columns cast to string. Rows with a null id or no words match nothing, so they are retained.
    """
    retained_ids = (
        find_jaccard_components(docs, threshold, width).filter("kept").select("doc_id")
    )
    rows = docs.select("doc_id", struct("*").alias("row"))
    tiebreaker = col("row").dropFields("text").cast("string")
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy("row.text", tiebreaker)
    )
    deduplicated = (
        rows.filter("doc_id IS NOT NULL")
        .withColumn("place", row_number)
        .filter("place = 1")
    )
    retained_docs = deduplicated.join(retained_ids, "doc_id", "left_semi").select(
        "row.*"
    )
    return retained_docs.union(docs.filter("doc_id IS NULL"))


def _meets_threshold(part: str, share: Fraction, whole: str) -> str:
    return (
        f"bigint({part}) * {share.denominator} >= bigint({whole}) * {share.numerator}"
    )


def _ceil_fraction_of(share: Fraction, whole: str) -> str:
    return f"({whole} * {share.numerator} + {share.denominator - 1}) div {share.denominator}"


def _build_shingle_sets(batch: pa.RecordBatch, width: int) -> list[np.ndarray]:
    return [
        shingle_set(text.lower().split(), width)
        for text in to_utf8_bytes(batch["text"])
    ]


def _compute_shingle_stats(texts: DataFrame, width: int) -> DataFrame:
    """Compute each id's set size, 128-bit fingerprint and total shingle count across its rows.

    The fingerprint is null if the set is empty or the id has conflicting sets.
    """

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = _build_shingle_sets(batch, width)
            digest_halves = np.frombuffer(
                b"".join(xxh3_128_digest(s.tobytes()) for s in sets), np.int64
            )
            sizes = np.array([len(s) for s in sets], np.int64)
            columns = [batch["doc_id"], sizes, digest_halves[0::2], digest_halves[1::2]]
            yield pa.record_batch(columns, ["doc_id", "size", "high", "low"])

    has_valid_set = "min(size) > 0 AND min(high) = max(high) AND min(low) = max(low)"
    return aggregate_by(
        texts.mapInArrow(
            fingerprint_batches, "doc_id long, size long, high long, low long"
        ),
        ["doc_id"],
        size="max(size)",
        volume="sum(size)",
        fingerprint=f"IF({has_valid_set}, named_struct('high', max(high), 'low', max(low)), NULL)",
    )


def _find_candidate_nodes(
    texts: DataFrame, nodes: DataFrame, volume: int, width: int, bar: Fraction
) -> DataFrame:
    """Return the ids of nodes that may share enough shingles to meet the threshold ``bar``.

    Each hash bucket counts every document's singleton shingles, which no other document contains.
    Within a bucket, a shingle is identified by a 32-bit hash (``marks``). Collisions can only lower
    a singleton count, so they cause no false negatives.
    """
    num_partitions = shuffle_width(texts.sparkSession)
    num_buckets = num_partitions * max(
        ceil(volume / num_partitions / _SHINGLES_PER_BUCKET), 1
    )

    def apply_per_bucket(parcels: DataFrame, func: Callable, schema: str) -> DataFrame:
        partitioned = parcels.repartitionById(num_partitions, "bucket")
        return partitioned.groupBy("bucket").applyInArrow(func, schema)

    bucketed_shingles = texts.mapInArrow(
        lambda batches: (_partition_shingles(b, width, num_buckets) for b in batches),
        f"{_BUCKET_MESSAGE_SCHEMA}, marks binary",
    )
    partial_counts = apply_per_bucket(
        bucketed_shingles,
        lambda parcels: _count_singleton_shingles(parcels, num_buckets),
        _BUCKET_MESSAGE_SCHEMA,
    )
    singleton_counts = apply_per_bucket(
        partial_counts, _sum_counts_by_owner, "node long, lone long"
    )
    is_candidate = _meets_threshold("size - coalesce(lone, 0)", bar, "size")
    return project(
        nodes.join(singleton_counts, "node", "left").filter(is_candidate), doc_id="node"
    )


def _partition_shingles(
    batch: pa.RecordBatch, width: int, num_buckets: int
) -> pa.RecordBatch:
    """Hash-partition a batch's shingles into buckets for duplicate detection.

    Two occurrences are enough to detect a duplicate, so a batch emits at most two per shingle. This
    prevents common passages from skewing a bucket.
    """
    sets = _build_shingle_sets(batch, width)
    shingles = np.concatenate([np.empty(0, np.int64), *sets])
    owners = np.repeat(batch["doc_id"].to_numpy(), [len(s) for s in sets])
    order = np.argsort(shingles)
    sorted_shingles = shingles[order]
    excess_indices = order[2:][sorted_shingles[2:] == sorted_shingles[:-2]]
    owners = np.delete(owners, excess_indices)
    shingles = np.delete(shingles, excess_indices)
    return _pack_by_bucket(shingles % num_buckets, owners, marks=_marks(shingles))


def _marks(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> 32).astype(np.int32)


def _count_singleton_shingles(parcels: pa.Table, num_buckets: int) -> pa.Table:
    """Count each document's singleton hashes in this bucket and re-bucket the counts by its id."""
    hashes = _from_binary_array(parcels["marks"], np.int32)
    order = np.argsort(hashes)
    is_run_start = run_start_mask(hashes[order])
    singleton_indices = order[is_run_start & np.append(is_run_start[1:], True)]
    owners = np.sort(np.repeat(*_unpack_owner_runs(parcels))[singleton_indices])
    return pa.Table.from_batches(
        [_pack_by_bucket(_hash_to_bucket(owners, num_buckets), owners)]
    )


def _sum_counts_by_owner(parcels: pa.Table) -> pa.Table:
    runs = pa.table(list(_unpack_owner_runs(parcels)), ["node", "count"])
    sums = runs.group_by("node", use_threads=False).aggregate([("count", "sum")])
    return sums.rename_columns({"count_sum": "lone"})


def _hash_to_bucket(owners: np.ndarray, num_buckets: int) -> np.ndarray:
    return (owners.view(np.uint64) * ODD_MULTIPLIER >> 32).view(np.int64) % num_buckets


def _pack_by_bucket(
    bucket_ids: np.ndarray, owners: np.ndarray, **values: np.ndarray
) -> pa.RecordBatch:
    """Pack each bucket into one row with its run-length encoded ``owners`` and its ``values``."""
    order = np.argsort(
        bucket_ids.astype(np.min_scalar_type(bucket_ids.max(initial=0))), kind="stable"
    )
    bucket_ids = bucket_ids[order]
    owners = owners[order]
    is_bucket_start = run_start_mask(bucket_ids)
    run_starts = np.flatnonzero(is_bucket_start | run_start_mask(owners))
    return pa.record_batch(
        {
            "bucket": bucket_ids[is_bucket_start].astype(np.int32),
            "owners": _to_binary_array(owners[run_starts], is_bucket_start[run_starts]),
            "counts": _to_binary_array(
                np.diff(run_starts, append=len(owners)).astype(np.int32),
                is_bucket_start[run_starts],
            ),
            **{
                name: _to_binary_array(column[order], is_bucket_start)
                for name, column in values.items()
            },
        }
    )


def _to_binary_array(values: np.ndarray, opens: np.ndarray) -> pa.Array:
    """Pack ``values`` into a binary array, starting a new element wherever ``opens`` is true."""
    offsets = np.flatnonzero(np.append(opens, True)).astype(np.int32) * values.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _from_binary_array(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


def _unpack_owner_runs(parcels: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return _from_binary_array(parcels["owners"], np.int64), _from_binary_array(
        parcels["counts"], np.int32
    )


def _full_shingle_sets(texts: DataFrame, ids: DataFrame, width: int) -> DataFrame:
    """Return the full shingle set of each node in ``ids``.

    All rows with a node's id have the same set, so it is safe to keep an arbitrary one.
    """

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = to_list_array(_build_shingle_sets(batch, width))
            yield pa.record_batch({"node": batch["doc_id"], "shingles": sets})

    node_texts = texts.join(ids, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    sets = node_texts.mapInArrow(shingle_batches, "node long, shingles array<long>")
    return with_columns(sets, size="bigint(size(shingles))")


def _rank_shingles_by_frequency(sets: DataFrame, bar: Fraction) -> DataFrame:
    """Sort each node's shared shingles by document frequency and select its anchors.

    Any match must contain a shingle from the prefix ending at the *pivot*. Shingles about as
    frequent as the pivot represent the text that the node's near-duplicates share, excluding
    individual edits and boilerplate. The lowest of these hashes are the node's ``anchors``.
    """
    postings = sets.selectExpr("node", "explode(shingles) AS shingle")
    frequencies = aggregate_by(postings, ["shingle"], holders="count(*)").filter(
        "holders > 1"
    )
    shared_postings = skew_aware_join(
        postings, frequencies.hint("merge"), ["shingle"]
    ).repartition("node")
    sorted_sets = aggregate_by(
        shared_postings,
        ["node"],
        cells="sort_array(collect_list(struct(holders, shingle)))",
    )
    with_size = sorted_sets.join(sets.select("node", "size"), "node")
    with_pivot = with_columns(
        with_size.filter(_meets_threshold("size(cells)", bar, "size")),
        pivot=f"try_element_at(cells, -int({_ceil_fraction_of(bar, 'size')})).holders",
    )
    core_shingles = (
        "filter(cells, cell -> cell.holders * 2 > pivot AND cell.holders < pivot * 2)"
    )
    return project(
        with_pivot,
        "node",
        "size",
        shingles="cells.shingle",
        n_shared="size(cells)",
        anchors=f"slice(sort_array({core_shingles}.shingle), 1, {_NUM_ANCHORS})",
        edited="1 - size(filter(cells, cell -> cell.holders * 2 > pivot)) / size",
    )


def _assign_groups(
    ranked: DataFrame,
    nodes: DataFrame,
    bar: Fraction,
    group_size: int,
    tie_crowds: bool,
) -> DataFrame:
    """Assign each node to a ``group`` of bounded size and to a ``family``.

    A node's leader is the least edited node that shares an anchor with it, and each leader's
    cluster is hash-partitioned into as many groups as needed. If ``tie_crowds`` is set and a
    cluster spans several groups, nodes that match the leader are flagged ``tied``. They form one
    family that is already connected, so its groups need not be compared with each other. Every
    other group is its own family.
    """
    leader_candidates = project(
        ranked,
        "node",
        places=f"ceil(n_shared / {_SHINGLES_PER_SLOT})",
        bid="struct(edited, node)",
        anchor="explode(anchors)",
    )
    anchor_leaders = aggregate_by(leader_candidates, ["anchor"], best="min(bid)")
    assignments = materialize(
        aggregate_by(
            skew_aware_join(leader_candidates, anchor_leaders, ["anchor"]),
            ["node", "places"],
            leader="min(best).node",
        )
    )
    num_groups_expr = f"least(ceil(sum(places) / {group_size}), count(*))"
    leaders = aggregate_by(assignments, ["leader"], parts=num_groups_expr)
    leader_sets = project(ranked, leader="node", model="struct(size, shingles)")
    leaders = with_columns(
        leaders.join(leader_sets, "leader"),
        model=f"IF(parts > 1 AND {tie_crowds}, model, NULL)",
    )
    sets = ranked.join(assignments, "node").join(nodes.select("node", "copies"), "node")
    members = with_columns(
        skew_aware_join(sets, leaders.hint("merge"), ["leader"]),
        overlap="array_size(array_intersect(shingles, model.shingles))",
        part="pmod(xxhash64(node), parts)",
    )
    matches_leader = _meets_threshold("overlap", bar, "size + model.size - overlap")
    return project(
        with_columns(members, tied=f"coalesce({matches_leader}, false)"),
        "node",
        "size",
        "copies",
        "shingles",
        group="struct(tied, leader, part)",
        family="struct(tied, leader, IF(tied, 0, part) AS part)",
    )


def _token_group_matrix(members: DataFrame) -> DataFrame:
    """Compute each group's shingle union, member count and minimum set size."""
    return aggregate_by(
        members,
        ["group", "family"],
        held="array_distinct(flatten(collect_list(shingles)))",
        n_members="count(*)",
        smallest="min(size)",
    )


def _candidate_family_pairs(members: DataFrame, bar: Fraction) -> DataFrame:
    """Return the family pairs that may contain a match, with the query side first.

    Uses prefix and positional filtering: two matching sets share a shingle that is among the rarest
    of both, and from that position the larger set has enough shingles left for the required overlap
    (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", WWW 2008). A ``tied``
    family sorts last, so the smaller family becomes the query side.
    """

    def explode_prefixes(share: Fraction) -> DataFrame:
        prefix_length = (
            f"int(greatest(size(shingles) - {_ceil_fraction_of(share, 'size')} + 1, 0))"
        )
        explode_expr = (
            f"posexplode(slice(shingles, 1, {prefix_length})) AS (place, shingle)"
        )
        return members.selectExpr(
            "family", "size", "size(shingles) AS n_shared", explode_expr
        )

    overlap_ratio = bar / (1 + bar)
    max_match_size = f"max(bigint(n_shared - place) * {overlap_ratio.denominator} div {overlap_ratio.numerator} - size)"
    probe_prefixes = aggregate_by(
        explode_prefixes(bar), ["shingle", "family"], largest_partner=max_match_size
    )
    index_prefixes = aggregate_by(
        explode_prefixes(2 * overlap_ratio), ["shingle", "family"], smallest="min(size)"
    )
    pairs = skew_aware_join(
        probe_prefixes,
        index_prefixes.withColumnRenamed("family", "other").hint("merge"),
        ["shingle"],
        where="family != other AND smallest <= largest_partner",
    )
    return project(
        pairs, family="least(family, other)", asked="greatest(family, other)"
    ).distinct()


def _candidate_queries(
    members: DataFrame, matrix: DataFrame, bar: Fraction
) -> DataFrame:
    """Return one row per (query, group) pair whose overlap upper bound allows a match."""
    unions = project(matrix, "held", "smallest", asked="family", target="group")
    targets = skew_aware_join(
        _candidate_family_pairs(members, bar), unions.hint("merge"), ["asked"]
    )
    with_bound = with_columns(
        skew_aware_join(members, targets.hint("merge"), ["family"]),
        bound="size(array_intersect(shingles, held))",
    )
    min_query_overlap = _ceil_fraction_of(bar, "size")
    min_group_overlap = _ceil_fraction_of(bar / (1 + bar), "(size + smallest)")
    return project(
        with_bound.filter(
            f"bound >= greatest({min_query_overlap}, {min_group_overlap})"
        ),
        "node",
        "size",
        "copies",
        "shingles",
        group="target",
        asking="group",
    )


def _build_tiles(
    members: DataFrame, matrix: DataFrame, queries: DataFrame
) -> DataFrame:
    """Replicate each target group's members per querying group and union them with the queries."""
    self_pairs = project(
        matrix.filter("n_members > 1 AND NOT group.tied"), "group", asking="group"
    )
    tile_keys = self_pairs.unionByName(queries.select("group", "asking").distinct())
    target_members = skew_aware_join(
        members.drop("family").hint("merge"), tile_keys, ["group"]
    )
    rows = union_by_name(
        [
            with_columns(target_members, is_query="false"),
            with_columns(queries, is_query="true"),
        ]
    )
    return with_columns(rows, within="group = asking")


def _match_by_jaccard(
    queries: pa.Table, members: pa.Table, bar: Fraction
) -> np.ndarray:
    """Return a query-by-member match mask, computed by multiplying membership matrices."""
    sides = [
        (*flatten_lists(side["shingles"]), len(side)) for side in (queries, members)
    ]
    vocabulary = distinct(sides[1][0])
    overlap = np.zeros((len(queries), len(members)), np.int64)
    for start in range(0, len(vocabulary), _COLUMNS_PER_STEP):
        columns = vocabulary[start : start + _COLUMNS_PER_STEP]
        left, right = (_membership_matrix(columns, *side) for side in sides)
        overlap += (left @ right.T).astype(np.int64)
    size_sums = queries["size"].to_numpy()[:, None] + members["size"].to_numpy()
    return overlap * bar.denominator >= (size_sums - overlap) * bar.numerator


def _membership_matrix(
    columns: np.ndarray, shingles: np.ndarray, rows: np.ndarray, num_rows: int
) -> np.ndarray:
    in_range = (shingles >= columns[0]) & (shingles <= columns[-1])
    shingles = shingles[in_range]
    rows = rows[in_range]
    column_indices = np.searchsorted(columns, shingles)
    is_present = columns[column_indices] == shingles
    matrix = np.zeros((num_rows, len(columns)), np.float32)
    matrix[rows[is_present], column_indices[is_present]] = 1
    return matrix
