"""Exact Jaccard similarity self-join on word shingles, using T-occurrence search in a partitioned inverted index.

1. ``build_shingle_profiles`` prunes shingles and texts that cannot produce a match, and merges identical sets.
2. The remaining sets are sorted to co-locate similar ones, then split into cells of bounded size.
   Each cell is one partition of the inverted index.
3. Prefix filtering: two similar sets must share a token among the few rarest of each. A token-to-cell directory
   determines which other cells each set must probe. Heavily probed cells are replicated across tasks.
4. DivideSkip finds a set's matches within a cell. Each task emits only per-set match counts and a
   spanning forest of the links, so the pairs within a near-duplicate cluster are never materialized.
5. The forests are merged into connected components.

Counting links takes time proportional to the number of links. When only the clusters are needed, a large
cluster is first connected through neighbouring cells, which avoids comparing all its members pairwise.

Words are runs of characters other than ASCII whitespace, with A-Z lower-cased. A text shorter than the shingle
width forms a single shingle. Null or wordless texts have no shingles and no links. Duplicate rows are treated
as separate documents and link to each other. The similarity threshold is inclusive.
"""

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat_ws,
    expr,
    floor,
    greatest,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftleft,
    size,
    spark_partition_id,
    xxhash64,
)

from starsift.errors import InputError
from starsift.functions.expressions import named_exprs
from starsift.llm.divide_skip import InvertedIndex
from starsift.llm.shingle_profiles import build_shingle_profiles
from starsift.llm.tasks import get_shuffle_partitions, temp_column_name, stored, text
from starsift.llm.words import lengths_to_offsets
from starsift.operators.graphs import connected_components
from starsift.operators.relational import skew_safe_join

# Approximate number of indexed tokens per cell, and of probe tokens per search task.
CELL_TOKENS = 2**18
_MAX_SETS_PER_CELL = 256
# Connecting a cluster through neighbouring cells first pays off once a prefix token appears in this many cells.
CROWDED_CELLS = 16


def cluster_similar_documents(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links``.

    ``n_links`` counts the other documents whose sets of ``width``-word shingles have a Jaccard similarity
    of at least ``threshold`` with this document's. ``component_id`` is the smallest id in the document's
    connected component, including its own; null ids are ignored.
    """
    return _assign_components(docs, width, threshold, count_links=True).drop(
        "row", "first_row"
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the smallest id (nulls last) from each near-duplicate cluster, unchanged.

    Rows with the same id and text are also deduplicated, even if they contain no words.
    """
    key_col = temp_column_name()
    row_num_col = temp_column_name()
    duplicates_df = _assign_components(
        docs, width, threshold, count_links=False
    ).filter("row != first_row")
    duplicates_df = stored(
        duplicates_df.select(col("row").alias(key_col)).distinct(), "dropped"
    )
    row_num = row_number().over(Window.partitionBy(key_col).orderBy(key_col))
    distinct_df = (
        docs.withColumn(key_col, _row_key())
        .withColumn(row_num_col, row_num)
        .filter(col(row_num_col) == 1)
    )
    return distinct_df.join(duplicates_df, key_col, "left_anti").drop(
        key_col, row_num_col
    )


def _row_key() -> Column:
    """Build a key from the id and text hash, to distinguish rows with null or duplicate ids."""
    return concat_ws(":", col("doc_id").cast("long"), xxhash64(text()))


def _assign_components(
    docs: DataFrame, width: int, threshold: float, count_links: bool
) -> DataFrame:
    """Return the ``cluster_similar_documents`` columns plus the keys of each ``row`` and its cluster's ``first_row``.

    Without ``count_links`` the clusters are the same, but ``n_links`` only indicates whether any link exists.
    """
    ratio = Fraction(threshold).limit_denominator(10**6)
    if width < 1 or not 0 < ratio <= 1:
        raise InputError(
            "Shingles need at least one word, and the threshold must be above 0 and at most 1"
        )
    keyed_df = docs.select(col("doc_id").cast("long"), _row_key().alias("row"), text())
    profiles_df = stored(build_shingle_profiles(keyed_df, width, ratio), "profiles")
    sets = stored(_partition_into_cells(_deduplicate_sets(profiles_df)), "sets")
    links_df = _link_similar_sets(sets, ratio, count_links)

    # Texts with the same profile share only that profile's tokens, so they link only if that overlap meets the threshold.
    meets_threshold = (
        f"shared * {ratio.denominator} >= (2 * size - shared) * {ratio.numerator}"
    )
    linked_df = sets.join(links_df, "node", "left").selectExpr(
        "profile",
        "first",
        "coalesce(component, node) AS component",
        f"coalesce(partners, 0) + IF({meets_threshold}, copies - 1, 0) AS n_links",
    )
    linked_df = stored(linked_df.filter("n_links > 0"), "linked")
    representatives_df = linked_df.groupBy("component").agg(
        F.min("first").alias("first")
    )
    labelled_df = skew_safe_join(
        linked_df.drop("first"), representatives_df, "component", spread_by="profile"
    )
    return skew_safe_join(
        profiles_df.drop("tokens"), labelled_df, "profile", spread_by="row", how="left"
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(first.doc_id, doc_id) AS component_id",
        "coalesce(n_links, 0) AS n_links",
        "row",
        "coalesce(first.row, row) AS first_row",
    )


def _deduplicate_sets(profiles_df: DataFrame) -> DataFrame:
    agg_exprs = named_exprs(
        copies="count(*)",
        first="min(struct(isnull(doc_id) AS last, doc_id, row))",
        tokens="first(tokens)",
    )
    sets = (
        profiles_df.filter("profile IS NOT NULL")
        .groupBy("profile", col("n_shingles").alias("size"))
        .agg(*agg_exprs)
    )
    return sets.withColumn("shared", size("tokens").cast("long"))


def _partition_into_cells(sets: DataFrame) -> DataFrame:
    """Sort the sets by MinHash signature, assign each a ``node`` id, and split them into contiguous cells."""

    @arrow_udf("long")
    def running_total(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        offset = 0
        for weights in batches:
            totals = offset + lengths_to_offsets(weights.to_numpy())
            offset = totals[-1]
            yield pa.array(totals[:-1])

    signature = expr(
        "transform(array(1, 2, 3), seed -> array_min(transform(tokens, token -> xxhash64(token, seed))))"
    )
    weight = greatest("shared", lit(CELL_TOKENS // _MAX_SETS_PER_CELL))
    sorted_df = sets.withColumns({"signature": signature, "weight": weight}).orderBy(
        "signature", "profile"
    )
    local_cell_id = floor(running_total.asNondeterministic()("weight") / CELL_TOKENS)
    cell_id = shiftleft(spark_partition_id().cast("long"), 32) + local_cell_id
    return (
        sorted_df.withColumn("cell", cell_id)
        .withColumn("node", monotonically_increasing_id())
        .drop("signature")
    )


def _link_similar_sets(
    sets: DataFrame, ratio: Fraction, count_links: bool
) -> DataFrame:
    """Return each ``node`` linked to another set, its count of matching documents (``partners``) and its ``component``."""
    # Prefix filter: a match must contain one of a set's first size - ceil(threshold * size) + 1 shingles,
    # counting the unshared ones.
    prefix_expr = f"slice(tokens, 1, int(shared - (size * {ratio.numerator} - 1) DIV {ratio.denominator}))"
    postings_df = sets.selectExpr(
        "cell", "node", "size", "weight", f"explode({prefix_expr}) AS token"
    )
    agg_exprs = named_exprs(
        holders="collect_list(struct(node, weight))",
        least="min(size)",
        most="max(size)",
    )
    directory_df = stored(
        postings_df.groupBy("token", "cell").agg(*agg_exprs), "directory"
    )
    hot_tokens_df = (
        directory_df.groupBy("token")
        .count()
        .filter(col("count") >= CROWDED_CELLS)
        .select("token")
    )
    if count_links or (hot_tokens_df := stored(hot_tokens_df, "crowded")).isEmpty():
        return _merge_forests(
            _forests(sets, _build_cell_probes(directory_df, directory_df, ratio), ratio)
        )

    sparse_df = directory_df.join(hot_tokens_df, "token", "left_anti")
    dense_df = stored(
        directory_df.join(hot_tokens_df, "token", "left_semi"), "directory"
    )
    neighbour_probes_df = dense_df.selectExpr(
        "cell", "lag(cell) OVER (PARTITION BY token ORDER BY cell) AS target", "holders"
    )
    initial_forests_df = stored(
        _forests(
            sets,
            _build_cell_probes(sparse_df, sparse_df, ratio).union(
                neighbour_probes_df.dropna()
            ),
            ratio,
        ),
        "forests",
    )
    pending_probes_df = _filter_pending_probes(
        dense_df,
        sets.select("cell", "node").join(_merge_forests(initial_forests_df), "node"),
        ratio,
    )
    return _merge_forests(
        initial_forests_df.union(
            _forests(sets, pending_probes_df, ratio, visitors_only=True)
        )
    )


def _filter_pending_probes(
    directory_df: DataFrame, assignments_df: DataFrame, ratio: Fraction
) -> DataFrame:
    """Return the probes that could still merge components, given each linked node's ``cell`` and ``component``.

    Sets already in a token's largest component do not need to be compared with each other. Directory entries
    are split in place using a small per-cell node-to-component map, so individual postings are never shuffled.
    """
    cell_components_df = assignments_df.groupBy("cell").agg(
        *named_exprs(
            components="map_from_entries(collect_list(struct(node, component)))"
        )
    )
    components = expr(
        "transform(holders.node, node -> try_element_at(components, node))"
    )
    entries_df = stored(
        directory_df.join(cell_components_df, "cell", "left").withColumn(
            "components", components
        ),
        "directory",
    )
    by_token_component = (
        entries_df.selectExpr("token", "explode(components) AS component")
        .dropna()
        .groupBy("token", "component")
    )
    largest_df = (
        by_token_component.count()
        .groupBy("token")
        .agg(*named_exprs(largest="max(struct(count, component)).component"))
    )
    annotated_df = skew_safe_join(
        entries_df, stored(largest_df, "largest"), "token", spread_by="cell", how="left"
    )

    def filter_postings(membership_test: str) -> DataFrame:
        postings = expr(
            f"filter(holders, (holder, place) -> (components[place] = largest) {membership_test})"
        )
        return annotated_df.withColumn("holders", postings).filter("size(holders) > 0")

    in_largest_df = filter_postings("IS TRUE")
    outside_largest_df = stored(filter_postings("IS NOT TRUE"), "directory")
    return _build_cell_probes(outside_largest_df, directory_df, ratio).union(
        _build_cell_probes(in_largest_df, outside_largest_df, ratio)
    )


def _build_cell_probes(
    source_df: DataFrame, target_df: DataFrame, ratio: Fraction
) -> DataFrame:
    """Pair each source entry with every earlier ``target`` cell that has its token in sets of a compatible size."""
    size_filter = " AND ".join(
        f"{larger}.least * {ratio.numerator} <= {smaller}.most * {ratio.denominator}"
        for larger, smaller in (("home", "away"), ("away", "home"))
    )
    join_condition = expr(
        f"home.token = away.token AND away.cell < home.cell AND {size_filter}"
    )
    joined_df = source_df.alias("home").join(target_df.alias("away"), join_condition)
    return joined_df.selectExpr("home.cell", "away.cell AS target", "home.holders")


def _forests(
    sets: DataFrame, visits: DataFrame, ratio: Fraction, visitors_only: bool = False
) -> DataFrame:
    """Run the probes in ``visits`` against their target cells and return spanning forests of the links.

    Each cell's probes are split into ``part``s of bounded load. Part 0 also compares the cell's own sets
    with each other, and is skipped when ``visitors_only`` is set.
    """
    first_part = int(visitors_only)
    probe_groups_df = visits.groupBy("target", "cell").agg(
        *named_exprs(party="array_distinct(flatten(collect_set(holders)))")
    )
    cumulative_load = "sum(aggregate(party.weight, 0L, (sum, weight) -> sum + weight)) OVER (PARTITION BY target ORDER BY cell)"
    probe_groups_df = probe_groups_df.selectExpr(
        "target", f"{first_part} + {cumulative_load} DIV {CELL_TOKENS}", "party.node"
    )
    probe_groups_df = stored(probe_groups_df.toDF("cell", "part", "nodes"), "visits")

    set_cols = ["node", "size", "copies", "tokens"]
    probe_sets_df = probe_groups_df.selectExpr(
        "cell", "part", "explode(nodes) AS node"
    ).join(sets.select(*set_cols), "node")
    last_part_df = probe_groups_df.groupBy("cell").agg(F.max("part").alias("last"))
    indexed_sets_df = sets.join(
        last_part_df, "cell", "inner" if visitors_only else "left"
    )
    indexed_sets_df = indexed_sets_df.selectExpr(
        "cell",
        f"explode(sequence({first_part}L, coalesce(last, 0L))) AS part",
        *set_cols,
    )
    combined_df = indexed_sets_df.withColumn("visitor", lit(False)).unionByName(
        probe_sets_df.withColumn("visitor", lit(True))
    )

    def search(group: pa.Table) -> pa.Table:
        return _search_cell(group, ratio)

    # The search is expensive relative to its input size, so fix the partition count to prevent AQE coalescing.
    partitioned_df = combined_df.repartition(
        get_shuffle_partitions(sets.sparkSession), "cell", "part"
    )
    return partitioned_df.groupBy("cell", "part").applyInArrow(
        search, "node long, root long, partners long"
    )


def _merge_forests(forests_df: DataFrame) -> DataFrame:
    """Merge spanning forests into connected components, returning one row per node.

    Each node takes the component of its smallest root, so the graph only needs edges between roots that share a node.
    """
    nodes_df = forests_df.groupBy("node").agg(
        *named_exprs(
            partners="sum(partners)", root="min(root)", roots="collect_set(root)"
        )
    )
    nodes_df = stored(nodes_df, "links")
    root_edges_df = nodes_df.selectExpr(
        "root AS a", "explode(array_remove(roots, root)) AS b"
    ).distinct()
    components_df = stored(connected_components(root_edges_df), "components").toDF(
        "root", "component"
    )
    merged_df = skew_safe_join(
        nodes_df.drop("roots"), components_df, "root", spread_by="node", how="left"
    )
    return merged_df.selectExpr(
        "node", "partners", "coalesce(component, root) AS component"
    )


def _search_cell(sets: pa.Table, ratio: Fraction) -> pa.Table:
    """Query a cell's index with its probe sets and, in part 0, with its own sets. Each pair is counted once."""
    sets = sets.sort_by([("visitor", "ascending"), ("node", "ascending")])
    nodes, sizes, doc_counts = (
        sets[name].to_numpy() for name in ("node", "size", "copies")
    )
    token_lists = sets["tokens"].combine_chunks()
    tokens = token_lists.flatten().to_numpy()
    lengths = token_lists.value_lengths().to_numpy()
    offsets = lengths_to_offsets(lengths)
    num_indexed = sets["visitor"].to_pylist().count(False)
    index = InvertedIndex(tokens[: offsets[num_indexed]], lengths[:num_indexed])
    roots = np.arange(len(sets))
    match_counts = np.zeros(len(sets), np.int64)
    for query_idx in range(num_indexed if sets["part"][0].as_py() else 0, len(sets)):
        matches, overlaps = index.search(
            tokens[offsets[query_idx] : offsets[query_idx + 1]],
            math.ceil(int(sizes[query_idx]) * ratio),
        )
        union_sizes = sizes[query_idx] + sizes[matches] - overlaps
        matches = matches[
            (matches < query_idx)
            & (overlaps * ratio.denominator >= union_sizes * ratio.numerator)
        ]
        if len(matches):
            match_counts[matches] += doc_counts[query_idx]
            match_counts[query_idx] += doc_counts[matches].sum()
            roots_to_merge = roots[[query_idx, *matches]]
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    return pa.table(
        {"node": nodes, "root": nodes[roots], "partners": match_counts}
    ).filter(match_counts > 0)
