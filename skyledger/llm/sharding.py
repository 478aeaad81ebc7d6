"""Sharding by balanced label propagation (Ugander and Backstrom, WSDM 2013), with built-in DataFrame operations only.

Linked documents start evenly distributed. Each pass proposes moving them to the shard with most of their neighbours,
and quotas limit the moves to keep shards within capacity. Unlinked documents then fill the remaining capacity.
Only aggregates per shard pair are collected to the driver.
"""

from collections import Counter
from collections.abc import Mapping, Sequence
from itertools import accumulate
from typing import Literal

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    expr,
    lit,
    map_from_entries,
    monotonically_increasing_id,
    octet_length,
    row_number,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from skyledger.llm.frames import (
    MaterialiseFn,
    left_join_lookup,
    with_cumulative_weight,
    persist_result,
    generate_temp_name,
    workspace,
)
from skyledger.operators.ranking import with_global_row_number
from skyledger.operators.skew import HotKeys, lookup_join, salted_join
from skyledger.session import create_small_dataframe

# Limits the aggregates per shard pair, which are collected and broadcast, to about a million rows.
MAX_SHARDS = 1024
MAX_PASSES = 12

# A pass that removes less than this fraction of the cut edges counts as stalled.
MIN_PROGRESS = 0.01

# Maximum number of rows with the same id, such as upsampled copies, that are bundled into one node.
BUNDLE_ROWS = 4

_PLACEMENT_COLUMNS = ("node", "weight", "repeats", "degree", "shard")
_IS_LINKABLE = "doc_id IS NOT NULL AND text IS NOT NULL"


def document_size() -> Column:
    """Return a document's size in a shard: the UTF-8 bytes of its text plus an eight-byte length field."""
    return coalesce(octet_length("text"), lit(0)).cast("long") + 8


def _build_star_links(doc_digests: DataFrame) -> DataFrame:
    """Link each id ``a`` to ``b``, the smallest id with the same ``digest``."""
    with workspace() as materialise:
        digests = materialise(doc_digests.distinct())
        groups = digests.groupBy("digest").agg(
            F.min("a").alias("b"), count("*").alias("count")
        )
        duplicate_groups = materialise(groups.where("count > 1"))
        return persist_result(
            salted_join(digests, duplicate_groups, ["digest"], ["a"])
            .where("a != b")
            .select("a", "b")
        )


def link_equal_texts(docs: DataFrame) -> DataFrame:
    """Link each document ``a`` to the smallest id ``b`` with the same text: a star graph per group, not all pairs."""
    return _build_star_links(
        docs.where(_IS_LINKABLE).selectExpr(
            "doc_id AS a", "unhex(sha2(text, 256)) AS digest"
        )
    )


def link_similar_texts(docs: DataFrame, shingle_words: int = 5) -> DataFrame:
    """Link documents as ``link_equal_texts`` does, but group them by the MinHash of their shingles.

    Identical texts always share a group; other pairs do so with probability equal to their Jaccard similarity.
    This therefore also finds links in a deduplicated corpus.
    """
    tokenised = docs.where(_IS_LINKABLE).selectExpr(
        "doc_id AS a", r"split(text, r'\s+') AS words"
    )
    starts_sql = f"sequence(1, greatest(size(words) - {shingle_words - 1}, 1))"
    hashes_sql = f"transform({starts_sql}, start -> xxhash64(slice(words, start, {shingle_words})))"
    return _build_star_links(
        tokenised.selectExpr("a", f"array_min({hashes_sql}) AS digest")
    )


def _assign_nodes(
    docs: DataFrame,
    links: DataFrame,
    node_col: str,
    max_rows: int,
    materialise: MaterialiseFn,
) -> tuple[DataFrame, DataFrame]:
    """Add ``node_col``, with at most ``max_rows`` rows per node, and link each id's nodes to its first node.

    The first node is the id itself. Only ids that exceed the limit have their rows numbered, using a distributed sort.
    """
    doc_key = coalesce("doc_id", xxhash64("text"))
    rows = docs.select(
        doc_key.alias("id"),
        xxhash64("text").alias("text_key"),
        struct("*").alias("row"),
    )
    hot_ids = persist_result(
        rows.groupBy("id").count().where(col("count") > max_rows).select("id")
    )
    if hot_ids.isEmpty():
        return docs.withColumn(node_col, doc_key), links

    regular_rows, hot_rows = (
        lookup_join(rows, hot_ids, ["id"], ["text_key"], how)
        for how in ("left_anti", "left_semi")
    )
    rows_with_serial = materialise(
        hot_rows.withColumn("serial", monotonically_increasing_id())
    )
    numbered = with_global_row_number(rows_with_serial, ["id", "text_key", "serial"])
    first_positions = numbered.groupBy("id").agg(F.min("position").alias("first"))
    bundle_index = expr(f"(position - first) DIV {max_rows}")
    bundle_id = when(bundle_index == 0, col("id")).otherwise(
        xxhash64("id", bundle_index)
    )
    bundles = persist_result(
        salted_join(numbered, first_positions, ["id"], ["position"]).select(
            "id", "row", bundle_id.alias(node_col)
        )
    )
    return (
        regular_rows.select("row.*", col("id").alias(node_col)).union(
            bundles.select("row.*", node_col)
        ),
        links.select("a", "b").union(bundles.select(node_col, "id")),
    )


def _split_evenly(total: int, shards: int) -> list[int]:
    return [(total + shards - 1 - shard) // shards for shard in range(shards)]


def _fill_shards(nodes: DataFrame, capacity: Sequence[int]) -> DataFrame:
    """Assign nodes by cumulative weight, each to the shard whose capacity range contains the node's midpoint."""
    boundaries = lit(list(accumulate(capacity))[:-1]).cast("array<long>")
    shard = size(
        F.filter(boundaries, lambda boundary: boundary <= expr("ahead + weight DIV 2"))
    )
    return (
        with_cumulative_weight(nodes, "weight", [], ["node"])
        .withColumn("shard", shard)
        .select(*_PLACEMENT_COLUMNS)
    )


def _propose_moves(
    placement: DataFrame, edges: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Add each node's ``cut`` edge count and, if ``gain`` is positive, the ``target`` shard with most neighbours.

    Nodes are ranked by degree, then by hash. Ties between shards go to the one with the highest-ranked neighbour.
    ``leads`` marks leaders: nodes that outrank all their neighbours.
    """
    rank = expr("shiftleft(degree, 24) + pmod(xxhash64(node), shiftleft(1, 24))")
    labels = placement.select(col("node").alias("other"), "shard", rank.alias("rank"))
    neighbour_stats = (
        hot_keys.join(edges, labels, ["node"])
        .groupBy("node", "shard")
        .agg(count("*").alias("votes"), F.max("rank").alias("rank"))
        .groupBy("node")
        .agg(
            F.max(struct("votes", "rank", "shard")).alias("best"),
            map_from_entries(collect_list(struct("shard", "votes"))).alias("tally"),
            F.sum("votes").alias("neighbours"),
            F.max("rank").alias("top_rank"),
        )
    )
    same_shard_count = zeroifnull(try_element_at("tally", "shard"))
    gain = col("best.votes") - same_shard_count
    return placement.join(neighbour_stats, "node", "left").select(
        *_PLACEMENT_COLUMNS,
        zeroifnull(col("neighbours") - same_shard_count).alias("cut"),
        when(gain > 0, col("best.shard")).alias("target"),
        gain.alias("gain"),
        (rank > col("top_rank")).alias("leads"),
        "top_rank",
    )


def _compute_move_quotas(
    flows: Sequence[Row], free_capacity: Mapping[int, int]
) -> list[tuple[int, int, int]]:
    """Return a weight quota per shard pair: the matching reverse flow plus a proportional share of free capacity."""
    requested = {(flow.shard, flow.target): flow.weight for flow in flows}
    swap_weights = {
        (shard, target): min(weight, requested.get((target, shard), 0))
        for (shard, target), weight in requested.items()
    }
    unmet_demand = Counter()
    for (shard, target), weight in requested.items():
        unmet_demand[target] += weight - swap_weights[shard, target]

    quotas = []
    for flow in flows:
        swap_weight = swap_weights[flow.shard, flow.target]
        capacity_share = (
            (flow.weight - swap_weight)
            * min(free_capacity[flow.target], unmet_demand[flow.target])
            // max(unmet_demand[flow.target], 1)
        )
        if swap_weight + capacity_share >= flow.lightest:
            quotas.append((flow.shard, flow.target, swap_weight + capacity_share))
    return quotas


def _apply_moves(
    proposals: DataFrame, quotas: Sequence[tuple[int, int, int]], move_leaders: bool
) -> DataFrame:
    """Apply moves up to the quotas: large gains first, then small groups, so that a huge group cannot starve them."""
    quotas_df = broadcast(
        create_small_dataframe(
            proposals.sparkSession, quotas, "shard int, target int, quota long"
        )
    )
    candidates = proposals.where(col("leads") == move_leaders).join(
        quotas_df, ["shard", "target"]
    )
    priority = {
        "loss": expr("-floor(2 * log2(gain))"),
        "crowd": expr("floor(log2(top_rank))"),
    }
    ranked = with_cumulative_weight(
        candidates.withColumns(priority),
        "weight",
        ["shard", "target"],
        ["node"],
        list(priority),
    )
    accepted = ranked.where("ahead + weight <= quota").selectExpr(
        "node", "target AS granted"
    )
    return (
        proposals.join(accepted, "node", "left")
        .withColumn("shard", coalesce("granted", "shard"))
        .select(*_PLACEMENT_COLUMNS)
    )


def _propagate_labels(
    placement: DataFrame,
    edges: DataFrame,
    capacity: Sequence[int],
    max_passes: int,
    materialise: MaterialiseFn,
) -> DataFrame:
    """Run label propagation and return the placement with the fewest cut edges across all passes.

    Leaders and non-leaders move in alternate passes, because neighbours that move together may just swap shards.
    """
    hot_keys = HotKeys(edges, ["other"])
    best_placement = placement
    best_cut_size = float("inf")
    stalled_passes = 0
    move_leaders = True
    for pass_index in range(max_passes + 1):
        proposals = materialise(_propose_moves(placement, edges, hot_keys))
        aggregates = (
            F.sum("weight").alias("weight"),
            F.min("weight").alias("lightest"),
            F.sum("cut").alias("cut"),
        )
        flows = proposals.groupBy("shard", "target", "leads").agg(*aggregates).collect()
        cut_size = sum(flow.cut for flow in flows)
        stalled_passes = (
            0 if cut_size < (1 - MIN_PROGRESS) * best_cut_size else stalled_passes + 1
        )
        if cut_size < best_cut_size:
            best_placement = placement
            best_cut_size = cut_size

        free_capacity = Counter(dict(enumerate(capacity)))
        for flow in flows:
            free_capacity[flow.shard] -= flow.weight
        quotas = {
            is_leader: _compute_move_quotas(
                [
                    flow
                    for flow in flows
                    if flow.target is not None and flow.leads == is_leader
                ],
                +free_capacity,
            )
            for is_leader in (False, True)
        }
        move_leaders = not move_leaders if quotas[not move_leaders] else move_leaders
        if not quotas[move_leaders] or stalled_passes == 2 or pass_index == max_passes:
            break
        placement = materialise(
            _apply_moves(proposals, quotas[move_leaders], move_leaders)
        )
    return best_placement


def _get_remaining_capacity(placement: DataFrame, capacity: Sequence[int]) -> list[int]:
    loads = dict(placement.groupBy("shard").sum("weight").collect())
    return [limit - loads.get(shard, 0) for shard, limit in enumerate(capacity)]


def _complete_placement(
    placement: DataFrame,
    nodes: DataFrame,
    capacity: Sequence[int],
    materialise: MaterialiseFn,
) -> DataFrame:
    """Evict nodes from shards that swaps of unequal weight left over capacity, then place all unassigned nodes."""
    free_capacity = _get_remaining_capacity(placement, capacity)
    if min(free_capacity) < 0:
        limit = lit(list(capacity))[col("shard")]
        within_capacity = with_cumulative_weight(
            placement, "weight", ["shard"], ["node"]
        ).where(col("ahead") + col("weight") <= limit)
        placement = materialise(within_capacity.select(*_PLACEMENT_COLUMNS))
        free_capacity = _get_remaining_capacity(placement, capacity)
    return materialise(
        placement.unionByName(
            _fill_shards(nodes.join(placement, "node", "left_anti"), free_capacity)
        )
    )


def _assign_slots(placement: DataFrame) -> DataFrame:
    """Return each node's ``shard`` and a ``slot`` array of its rows' positions in that shard's shuffled order."""
    rows = placement.selectExpr(
        "node", "shard", "explode(sequence(1, repeats)) AS repeat", "1L AS one"
    )
    numbered = with_cumulative_weight(rows, "one", ["shard"], ["node", "repeat"])
    return numbered.groupBy("node", "shard").agg(
        sort_array(collect_list("ahead")).alias("slot")
    )


def assign_shards(
    docs: DataFrame,
    links: DataFrame,
    shards: int,
    balance: Literal["bytes", "rows"] = "bytes",
    max_passes: int = MAX_PASSES,
) -> DataFrame:
    """Add a ``shard`` that co-locates linked documents where possible and a contiguous ``slot`` in it, both zero-based.

    ``links`` has two bigint ids, ``a`` and ``b``; duplicate links, self-loops and unknown or null ids are ignored.
    Balance takes priority, so a group too large for any shard is split. When balancing by ``bytes`` of
    ``document_size``, each shard is within one document or bundle of the mean; by ``rows``, counts differ by at most 1.

    Rows with the same ``doc_id``, or with a null id and the same text, are linked and each get their own slot. There
    may be any number of them: they move in bundles of ``BUNDLE_ROWS``, or individually when balancing by ``rows``.
    All ties are broken by hashes of the ids.
    """
    if not 1 <= shards <= MAX_SHARDS:
        raise ValueError(f"shards must be from 1 to {MAX_SHARDS}, not {shards}")
    weight, bundle_rows = {
        "bytes": (document_size(), BUNDLE_ROWS),
        "rows": (lit(1), 1),
    }[balance]
    node_col = generate_temp_name()
    row_number_col = generate_temp_name()

    with workspace() as materialise:
        docs, links = _assign_nodes(docs, links, node_col, bundle_rows, materialise)
        edges = materialise(
            links.where("a != b")
            .selectExpr("stack(2, a, b, b, a) AS (node, other)")
            .distinct()
        )
        node_metrics = docs.select(
            col(node_col).alias("node"), weight.alias("weight"), lit(1).alias("repeats")
        )
        node_metrics = node_metrics.unionByName(
            edges.selectExpr("node", "1 AS degree"), allowMissingColumns=True
        )
        aggregates = [
            zeroifnull(F.sum(name)).alias(name)
            for name in ("weight", "repeats", "degree")
        ]
        nodes = materialise(
            node_metrics.groupBy("node").agg(*aggregates).where("repeats > 0")
        )
        total_weight, linked_weight = nodes.selectExpr(
            "sum(weight)", "sum(weight) FILTER (WHERE degree > 0)"
        ).first()

        capacity = _split_evenly(total_weight or 0, shards)
        placement = materialise(
            _fill_shards(
                nodes.where("degree > 0"), _split_evenly(linked_weight or 0, shards)
            )
        )
        placement = _propagate_labels(
            placement, edges, capacity, max_passes, materialise
        )
        slots = persist_result(
            _assign_slots(_complete_placement(placement, nodes, capacity, materialise))
        )

    node_window = Window.partitionBy(node_col).orderBy(xxhash64("text"))
    assigned = left_join_lookup(
        docs.withColumn(row_number_col, row_number().over(node_window)),
        slots,
        {"node": col(node_col)},
    )
    return assigned.withColumn("slot", element_at("slot", col(row_number_col))).drop(
        node_col, row_number_col
    )


def write_shards(assigned: DataFrame, path: str, rows_per_part: int = 100_000) -> None:
    """Write Parquet in slot order, partitioned as ``shard=<n>/part=<n>`` so that tasks can write a shard in parallel."""
    partitioned = assigned.withColumn(
        "part", expr(f"slot DIV {rows_per_part}")
    ).repartition("shard", "part")
    partitioned.sortWithinPartitions("shard", "part", "slot").write.partitionBy(
        "shard", "part"
    ).parquet(path)
