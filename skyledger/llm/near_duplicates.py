"""Near-duplicate detection using LSH banding of circulant MinHash signatures and exact Jaccard verification.

Documents with identical shingle sets collapse into one node, and nodes in the same LSH bucket are candidates. A bucket
may hold a third of the corpus, so its pairs are never enumerated. They are resolved in two steps, with no size cap:

1. Verify each member against the bucket's most central member (the pivot). This links near copies in linear time.
2. If the bucket's other members still span several components, an exact prefix filter finds every remaining edge
   between them. It generates no pairs for documents that share only boilerplate.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    coalesce,
    count,
    desc,
    explode,
    expr,
    isnull,
    max_by,
    monotonically_increasing_id,
    row_number,
    struct,
)

from skyledger.llm.frames import (
    ROW_KEY,
    MaterialiseFn,
    left_join_lookup,
    select_with_row_key,
    map_texts,
    row_key_columns,
    persist_result,
    generate_temp_name,
    workspace,
)
from skyledger.llm.minhash import Similarity
from skyledger.operators.components import connected_components
from skyledger.operators.skew import HotKeys, salted_join


def _dedup_priority() -> Column:
    """Return a sort key that identifies a row. Each duplicate group keeps the row with the smallest key."""
    return struct(isnull("doc_id").alias("without_id"), "doc_id", *ROW_KEY)


def _deduplicate_shingle_sets(signatures: DataFrame) -> DataFrame:
    """Return a ``node`` id for each distinct non-empty shingle set, with its top-priority row as ``first``."""
    return (
        signatures.where("n_shingles > 0")
        .groupBy("digest")
        .agg(
            F.min(_dedup_priority()).alias("first"),
            any_value("buckets").alias("buckets"),
        )
        .withColumn("node", monotonically_increasing_id())
    )


def _find_non_pivot_members(nodes: DataFrame, keep: MaterialiseFn) -> DataFrame:
    """Return each ``node`` per ``bucket`` except the ``pivot``, the member with the largest total bucket size."""
    members = nodes.select("node", explode("buckets").alias("bucket"))
    hot_keys = HotKeys(members, ["bucket"])
    with_counts = hot_keys.join(
        members, members.groupBy("bucket").count().where("count > 1"), ["node"]
    )
    candidates = keep(
        with_counts.select(
            "bucket",
            "node",
            F.sum("count").over(Window.partitionBy("node")).alias("centrality"),
        )
    )
    pivots = candidates.groupBy("bucket").agg(
        max_by("node", struct("centrality", "node")).alias("pivot")
    )
    return keep(
        hot_keys.join(candidates, pivots, ["node"])
        .where("node != pivot")
        .select("bucket", "node", "pivot")
    )


def _get_candidate_texts(
    docs: DataFrame, nodes: DataFrame, non_pivots: DataFrame
) -> DataFrame:
    """Return one ``text`` for each ``node`` that shares a bucket with another node."""
    candidates = nodes.join(
        non_pivots.selectExpr("explode(array(node, pivot)) AS node").distinct(), "node"
    )
    candidate_docs = select_with_row_key(docs, "text").join(
        candidates.select("node", "first.*"), ROW_KEY
    )
    return (
        candidate_docs.select(*ROW_KEY, "node", "text")
        .dropDuplicates(ROW_KEY)
        .drop(*ROW_KEY)
    )


def _verified(pairs: DataFrame, texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the distinct (``node``, ``pivot``) pairs that are near duplicates. ``pivot`` may be heavily skewed."""
    with_node_text = pairs.distinct().join(texts, "node")
    text_pairs = HotKeys(pairs, ["pivot"]).join(
        with_node_text, texts.toDF("pivot", "pivot_text"), ["node"]
    )
    return map_texts(
        text_pairs, similarity.holds, "similar boolean", ["text", "pivot_text"]
    ).where("similar")


def _find_unresolved_nodes(non_pivots: DataFrame, components: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for non-pivots that share a bucket with a non-pivot of another component."""
    members = non_pivots.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
    unresolved_buckets = (
        members.groupBy("bucket")
        .agg(expr("min(component) < max(component) AS divided"))
        .where("divided")
    )
    unresolved_members = HotKeys(non_pivots, ["bucket"]).join(
        members, unresolved_buckets, ["node"], "left_semi"
    )
    return unresolved_members.select("node", "component").distinct()


def _find_prefix_filter_pairs(
    texts: DataFrame, similarity: Similarity, keep: MaterialiseFn
) -> DataFrame:
    """Return candidate (``node``, ``pivot``) pairs across components ``a`` and ``b``, with no false negatives.

    Only shingles that occur in multiple components matter. With these ordered by ascending frequency, a pair's overlap
    is bounded by the shingles each side has ``remaining`` from the first shared one onwards (Xiao et al., WWW 2008).
    """
    percent = similarity.percent
    shingle_sets = keep(map_texts(texts, similarity.shingles, "shingles array<long>"))
    shingles = shingle_sets.selectExpr(
        "node",
        "component",
        "bigint(size(shingles)) AS size",
        "explode(shingles) AS shingle",
    )
    shingle_counts = shingles.groupBy("shingle").agg(
        count("*").alias("count"), expr("min(component) < max(component) AS divided")
    )
    remaining = (
        row_number()
        .over(Window.partitionBy("node").orderBy(desc("count"), "shingle"))
        .cast("long")
    )
    prefixes = keep(
        salted_join(shingles, shingle_counts.where("divided"), ["shingle"], ["node"])
        .select("shingle", "node", "component", "size", remaining.alias("remaining"))
        .where(f"100 * remaining >= {percent} * size")
        .withColumn(
            "early", expr(f"{100 + percent} * remaining >= {2 * percent} * size")
        )
    )

    # A similar pair has a member outside the shingle's largest component, and matches ``early`` in its smaller set.
    # The join can therefore skip pairs within that component and pairs of documents that are mostly boilerplate.
    component_counts = prefixes.groupBy("shingle", "component").count()
    largest_components = component_counts.groupBy("shingle").agg(
        max_by("component", struct("count", "component")).alias("largest")
    )
    early_join_key = expr(
        "explode(if(early, array(true, false), array(true))) AS early"
    )
    minority_prefixes = (
        salted_join(prefixes, keep(largest_components), ["shingle"], ["node"])
        .where("component != largest")
        .select(
            "shingle",
            early_join_key,
            "largest",
            struct("node", "component", "size", "remaining").alias("other"),
        )
    )
    return keep(
        salted_join(prefixes, minority_prefixes, ["shingle", "early"], ["node"])
        .where("component = largest OR component < other.component")
        .where(
            f"{100 + percent} * least(remaining, other.remaining) >= {percent} * (size + other.size)"
        )
        .selectExpr(
            "node", "other.node AS pivot", "component AS a", "other.component AS b"
        )
        .distinct()
    )


def _find_duplicate_components(
    docs: DataFrame, nodes: DataFrame, similarity: Similarity, keep: MaterialiseFn
) -> DataFrame:
    """Return ``node`` and ``component`` for every shingle set that has a near duplicate."""
    non_pivots = _find_non_pivot_members(nodes, keep)
    texts = keep(_get_candidate_texts(docs, nodes, non_pivots))
    pivot_edges = _verified(non_pivots.select("node", "pivot"), texts, similarity)
    components = connected_components(pivot_edges.selectExpr("node AS a", "pivot AS b"))

    pairs = _find_prefix_filter_pairs(
        texts.join(_find_unresolved_nodes(non_pivots, components), "node"),
        similarity,
        keep,
    )
    component_merges = connected_components(_verified(pairs, texts, similarity))
    members = components.unionByName(
        component_merges.join(components, "node", "left_anti").selectExpr(
            "node", "node AS component"
        )
    )
    merged = HotKeys(components, ["component"]).join(
        members, component_merges.toDF("component", "merged_into"), ["node"], "left"
    )
    return merged.selectExpr("node", "coalesce(merged_into, component) AS component")


def _compute_dedup_results(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Compute ``n_shingles``, ``component_id`` and ``kept`` for each distinct ``ROW_KEY``."""
    with workspace() as keep:
        signature_schema = "n_shingles long, digest binary, buckets array<long>"
        signatures = keep(
            map_texts(
                select_with_row_key(docs, "doc_id", "text"),
                similarity.sign,
                signature_schema,
            )
        )
        nodes = keep(_deduplicate_shingle_sets(signatures))
        duplicate_nodes = keep(
            nodes.select("node", "digest", "first").join(
                _find_duplicate_components(docs, nodes, similarity, keep), "node"
            )
        )
        canonical_by_component = duplicate_nodes.groupBy("component").agg(
            F.min("first").alias("head")
        )
        duplicate_to_canonical = salted_join(
            duplicate_nodes, canonical_by_component, ["component"], ["node"]
        ).select("digest", "head")
        canonical_by_digest = nodes.join(
            duplicate_to_canonical, "digest", "left"
        ).select("digest", coalesce("head", "first").alias("first"))

        canonical_row = coalesce("first", _dedup_priority())
        results = salted_join(
            signatures, canonical_by_digest, ["digest"], ROW_KEY, "left"
        ).select(
            *ROW_KEY,
            "n_shingles",
            canonical_row["doc_id"].alias("component_id"),
            (canonical_row == _dedup_priority()).alias("kept"),
        )
        return persist_result(results.distinct())


def find_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` and ``kept`` to each document.

    Words are split on ASCII whitespace, with A-Z lowercased. Two documents are linked if the Jaccard similarity of
    their shingle sets is at least ``similarity.percent``. ``component_id`` is the smallest ``doc_id`` in the
    document's connected component, and the document with that id is marked ``kept``.

    Text that is null or has no words has no shingles or links, so it is kept. A null ``doc_id`` sorts last, and a
    hash of the text breaks ties. All rows with the same id and text as a kept row are also marked as kept.
    """
    return left_join_lookup(docs, _compute_dedup_results(docs, similarity))


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return exactly one unchanged row per duplicate group: the kept row, or any row with the same id and text."""
    join_key = {generate_temp_name(): value for value in row_key_columns().values()}
    kept_keys = (
        _compute_dedup_results(docs, similarity)
        .where("kept")
        .select(*ROW_KEY)
        .toDF(*join_key)
    )
    return (
        docs.withColumns(join_key)
        .join(kept_keys, list(join_key))
        .dropDuplicates(list(join_key))
        .drop(*join_key)
    )
