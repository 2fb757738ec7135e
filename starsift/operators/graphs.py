"""Algorithms on undirected graphs stored as edge lists. Lineage is truncated by writing to the shared directory."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from starsift.functions.expressions import named_exprs
from starsift.operators.relational import skew_safe_join
from starsift.sources.scratch import materialize, with_size_stats
from starsift.sources.sizes import fits_broadcast

# At most 64, because each node tracks its non-empty salt buckets in a bigint bitmask.
_HUB_SALT_BUCKETS = 64
_CHECKPOINT_INTERVAL = 7


def page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute weighted PageRank from uniform initial ranks, for distinct edges ``a``, ``b``, ``weight``.

    Returns each ``node`` with its degree (``neighbours``), weighted degree (``strength``) and ``rank``.
    If the graph is too large to broadcast, a node's edges are salted by the other endpoint and its rank is
    replicated to each non-empty salt bucket, so a hub's edges do not all end up in one task.
    """
    both_directions_sql = "inline(array(struct(a AS node, b AS neighbour), struct(b AS node, a AS neighbour)))"
    links = materialize(edges.selectExpr(both_directions_sql, "weight"), "links")
    use_salting = not fits_broadcast(links)
    links = links.selectExpr("*", f"pmod(hash(node, 1), {_HUB_SALT_BUCKETS}) AS part")
    num_nodes = max(links.select("node").distinct().count(), 1)
    node_stats = named_exprs(
        neighbours="count(*)",
        strength="sum(weight)",
        parts=f"bit_or(shiftleft(1L, pmod(hash(neighbour, 1), {_HUB_SALT_BUCKETS})))",
    )
    new_rank = (
        (1 - damping) / num_nodes + damping * expr("sum(share * weight)")
    ).alias("rank")

    def update_ranks(ranks: DataFrame) -> DataFrame:
        messages = ranks.selectExpr(
            "node AS neighbour", "rank / strength AS share", "parts"
        )
        join_keys = ["neighbour"]
        if use_salting:
            messages = messages.selectExpr(
                "*", f"explode(sequence(0, {_HUB_SALT_BUCKETS - 1})) AS part"
            )
            messages = messages.filter("bit_get(parts, part) = 1")
            join_keys = ["neighbour", "part"]
        # Use a shuffle hash join to avoid sorting all links on every iteration.
        return (
            messages.hint("shuffle_hash")
            .join(links, join_keys)
            .groupBy("node")
            .agg(*node_stats, new_rank)
        )

    ranks = links.groupBy("node").agg(*node_stats, lit(1 / num_nodes).alias("rank"))
    for i in range(iterations):
        ranks = update_ranks(
            materialize(ranks, "ranks")
            if i and i % _CHECKPOINT_INTERVAL == 0
            else ranks
        )
    return ranks.drop("parts")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` of the edges ``a``, ``b`` with its ``component``, identified by one of its nodes.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): every node merges into the node with the
    lowest hash among itself and its neighbours. The graph shrinks by a constant factor per iteration on
    average, so even a long chain takes a logarithmic number of iterations.
    """
    mappings: list[DataFrame] = []
    edges = materialize(edges, "edges")
    while not edges.isEmpty():
        seed = len(mappings)
        min_hash_node_sql = (
            f"IF(xxhash64(a, {seed}) < xxhash64(b, {seed}), a, b) AS lower"
        )
        candidates = edges.selectExpr(
            "explode(array(a, b)) AS node", min_hash_node_sql
        ).groupBy("node")
        mapping = materialize(
            candidates.agg(
                *named_exprs(component=f"min_by(lower, xxhash64(lower, {seed}))")
            ),
            "merge",
        )
        mappings.append(mapping)
        for endpoint, other_endpoint in (("a", "b"), ("b", "a")):
            edges = skew_safe_join(
                edges,
                mapping.toDF(endpoint, f"new_{endpoint}"),
                endpoint,
                spread_by=other_endpoint,
            )
        remaining_edges = edges.filter("new_a != new_b")
        edges = materialize(
            remaining_edges.selectExpr(
                "least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b"
            ).distinct(),
            "edges",
        )

    components = mappings.pop() if mappings else edges.toDF("node", "component")
    for mapping in reversed(mappings):
        next_mapping = with_size_stats(components, "merge").toDF("component", "later")
        joined = skew_safe_join(
            mapping, next_mapping, "component", spread_by="node", how="left"
        )
        components = joined.selectExpr(
            "node", "coalesce(later, component) AS component"
        )
    return components
