"""Word co-occurrence graphs: centrality and connected components."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    count,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
)

from starsift.functions.expressions import count_up_to, named_exprs, run_length_sql
from starsift.operators.graphs import connected_components, page_rank
from starsift.operators.relational import skew_safe_join
from starsift.operators.word_lists import WordList
from starsift.operators.word_sets import build_word_baskets
from starsift.sources.scratch import materialize, with_size_stats

# Pair generation is split across several tasks for baskets with more words than this.
_WORDS_PER_STRIPE = 32
# If a word can have at most this many co-occurrences, including duplicates, they are counted in a single row.
GATHERED_PARTNERS = 2**18


def word_centrality(tokenized: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute TextRank: PageRank over words, with edges weighted by how often two words are adjacent."""
    edges = (
        tokenized.selectExpr(
            "tokens", "posexplode(slice(tokens, 2, size(tokens))) AS (i, word)"
        )
        .filter("word != tokens[i]")
        .groupBy(
            *named_exprs(a="least(word, tokens[i])", b="greatest(word, tokens[i])")
        )
        .agg(count("*").alias("weight"))
    )
    return page_rank(edges, iterations).withColumnsRenamed(
        {"node": "word", "rank": "centrality"}
    )


def find_word_components(
    tokenized: DataFrame, min_overlap: int = 3, inverse_jaccard: int = 5
) -> DataFrame:
    """Return the connected components of the word graph, each labeled with its alphabetically first word.

    Two words share an edge if they co-occur in at least ``min_overlap`` reviews and their review sets have
    a Jaccard similarity of at least ``1 / inverse_jaccard``. The result is exact for reviews of any length.
    """
    baskets = build_word_baskets(tokenized).withColumn("length", size("words"))
    profiles = materialize(
        _build_word_profiles(baskets, min_overlap, inverse_jaccard), "words"
    )
    # Words with identical review sets are always connected, so deduplicate them into a single node.
    representatives = profiles.groupBy("signature", "reviews", "reach", "beyond").agg(
        F.min("word").alias("word")
    )
    nodes = materialize(
        representatives.withColumn("node", monotonically_increasing_id()), "nodes"
    )
    components = connected_components(
        _find_edges(baskets, nodes, min_overlap, inverse_jaccard)
    )

    assignments = nodes.join(components, "node", "left").selectExpr(
        "signature", "coalesce(component, node) AS component"
    )
    members = skew_safe_join(
        profiles, with_size_stats(assignments, "groups"), "signature", spread_by="word"
    )
    groups = members.groupBy("component").agg(
        *named_exprs(group_word="min(word)", group_size="count(*)")
    )
    connected = skew_safe_join(
        members,
        with_size_stats(groups.filter("group_size > 1"), "groups"),
        "component",
        spread_by="word",
    )
    return connected.select("word", "group_word", "group_size", "reviews")


def _build_word_profiles(
    baskets: DataFrame, min_overlap: int, inverse_jaccard: int
) -> DataFrame:
    """Return the review count, 128-bit review set ``signature`` and length cutoff of each word that could have an edge.

    A word's longest reviews are too few to form an edge on their own. The cutoff, ``reach``, is the maximum
    possible length of the shortest review supporting an edge, and ``beyond`` counts the reviews above it.
    """
    by_length = (
        baskets.selectExpr("explode(words) AS word", "length", "reviews", "basket")
        .groupBy("word", "length")
        .agg(
            *named_exprs(
                n="sum(reviews)",
                low="bit_xor(xxhash64(basket, 1))",
                high="bit_xor(xxhash64(basket, 2))",
            )
        )
    )
    cumulative_count = "sum(n) OVER (PARTITION BY word ORDER BY length DESC)"
    required_overlap = f"greatest({min_overlap:d}, sum(n) OVER (PARTITION BY word) / {inverse_jaccard:d})"
    profiles = (
        by_length.selectExpr("*", f"{cumulative_count} >= {required_overlap} AS enough")
        .groupBy("word")
        .agg(
            *named_exprs(
                reviews="sum(n)",
                signature="concat_ws(':', hex(bit_xor(low)), hex(bit_xor(high)))",
                reach="max(IF(enough, length, NULL))",
                beyond="sum(IF(enough, 0, n))",
            )
        )
    )
    return profiles.filter("reach IS NOT NULL")


def _find_edges(
    baskets: DataFrame, nodes: DataFrame, min_overlap: int, inverse_jaccard: int
) -> DataFrame:
    """Find the edges ``a``, ``b`` using a set-similarity join with length and prefix filters.

    A basket generates candidate pairs only from words of similar frequency whose ``reach`` is at least its
    length. Candidates that could still meet the threshold are then verified against the longer reviews.
    """
    profiles = nodes.selectExpr("word", "struct(reviews, node, reach, beyond) AS y")
    with_profiles = WordList(profiles, "y").replace(
        baskets, "words", default=lambda _: lit(None)
    )
    rarest_first = sort_array(array_compact("words"))
    baskets = materialize(with_profiles.withColumn("words", rarest_first), "baskets")

    def edge_condition(overlap: str) -> str:
        # The Jaccard denominator (the union size) is the sum of both counts minus the overlap.
        return f"{overlap} >= {min_overlap:d} AND ({overlap}) * {inverse_jaccard + 1:d} >= sum_of_counts"

    pairs = (
        _count_candidate_pairs(baskets, inverse_jaccard)
        .join(profiles.select("y.node", "y"), "node")
        .selectExpr(
            "IF(x.reach <= y.reach, x.node, y.node) AS a",
            "IF(x.reach <= y.reach, y.node, x.node) AS b",
            "IF(x.reach <= y.reach, x.beyond, y.beyond) AS unseen",
            "x.reviews + y.reviews AS sum_of_counts",
            "seen",
        )
    )
    candidates = materialize(
        pairs.filter(edge_condition("seen + unseen")), "candidates"
    )

    above_cutoff = baskets.selectExpr("*", "words.node AS held").selectExpr(
        "basket",
        "reviews",
        "held",
        "explode(filter(words, word -> word.reach < length).node) AS a",
    )
    remaining_overlap = (
        skew_safe_join(
            above_cutoff, candidates.select("a", "b"), "a", spread_by="basket"
        )
        .filter("array_contains(held, b)")
        .groupBy("a", "b")
        .agg(F.sum("reviews").alias("found"))
    )
    pair_counts = candidates.join(remaining_overlap, ["a", "b"], "left")
    return pair_counts.filter(edge_condition("seen + coalesce(found, 0)")).select(
        "a", "b"
    )


def _count_candidate_pairs(baskets: DataFrame, max_frequency_ratio: int) -> DataFrame:
    """Count co-occurrences (``seen``) of word ``x`` with each ``node`` up to ``max_frequency_ratio`` times as frequent.

    Only baskets within both words' ``reach`` are counted. Words are sorted by ascending frequency, so a
    word's candidates in a basket are a contiguous slice of IDs. For words with few candidates, the slices
    are collected and sorted, which is much cheaper than aggregating one row per pair.
    """
    eligible = baskets.selectExpr(
        "basket",
        "reviews",
        "explode(array(filter(words, word -> word.reach >= length))) AS w",
    )
    stripes = eligible.selectExpr(
        "*", f"explode(sequence(0, size(w), {_WORDS_PER_STRIPE})) AS stripe"
    )
    num_partitions = int(baskets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    candidate_lists = (
        stripes.filter("stripe < size(w) - 1")
        .repartition(num_partitions, "basket", "stripe")
        .selectExpr(
            "*", "explode(array(struct(w.node AS nodes, w.reviews AS counts))) AS held"
        )
        .selectExpr(
            "reviews",
            "held",
            "stripe",
            f"posexplode(slice(w, stripe + 1, {_WORDS_PER_STRIPE})) AS (i, x)",
        )
        .withColumn(
            "bound", count_up_to("held.counts", col("x.reviews") * max_frequency_ratio)
        )
        .selectExpr(
            "x",
            "reviews",
            "slice(held.nodes, stripe + i + 2, bound - stripe - i - 1) AS partners",
        )
    )
    fits_in_row = col("x.reviews") * col("x.reach") <= GATHERED_PARTNERS
    in_row_counts = (
        candidate_lists.filter(fits_in_row)
        .groupBy("x")
        .agg(
            *named_exprs(
                partners="sort_array(flatten(collect_list(flatten(array_repeat(partners, int(reviews))))))"
            )
        )
        .selectExpr("*", "posexplode_outer(partners) AS (i, node)")
        .selectExpr(
            "x", "node", f"explode(array({run_length_sql('partners', 'node')})) AS seen"
        )
    )
    exploded_pairs = candidate_lists.filter(~fits_in_row).selectExpr(
        "x", "explode(concat(partners)) AS node", "reviews"
    )
    return in_row_counts.dropna().union(
        exploded_pairs.groupBy("x", "node").agg(F.sum("reviews"))
    )
