"""Theme tagging, theme distributions, and audits of the tagging rules."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_prepend,
    coalesce,
    concat,
    expr,
    flatten,
    inline,
    lit,
    lower,
    regexp_extract_all,
    regexp_like,
    size,
    struct,
    transform,
)

from starsift.functions.expressions import (
    evaluate_once,
    nested_literal,
    explode_once,
    named_exprs,
)
from starsift.functions.ratings import rounded_percentage
from starsift.functions.themes import ThemeRules, format_theme_label
from starsift.operators.ranking import add_row_numbers
from starsift.operators.relational import skew_safe_join, filter_without_pushdown
from starsift.operators.word_lists import WordList

_ANCHOR_LENGTH = 4


def tag(reviews: DataFrame, rules: ThemeRules, text: str = "review") -> DataFrame:
    """Add the ``themes`` array and its stored label, ``identified_theme``."""
    lowercased = reviews.withColumn("_lowered", lower(text))
    if rules.are_few:
        tagged = lowercased.withColumn("themes", rules.themes_in("_lowered"))
    else:
        tagged = _tag_by_anchor_index(lowercased, rules)
    return tagged.drop("_lowered").withColumn(
        "identified_theme", format_theme_label("themes")
    )


def _tag_by_anchor_index(lowercased: DataFrame, rules: ThemeRules) -> DataFrame:
    """Add ``themes`` using an inverted index, which scales to any number of keywords.

    Each keyword is indexed by its anchor: its character 4-gram that is least common among all keywords.
    Only keywords whose anchor appears in the text are checked.
    """
    keywords = rules.as_table(lowercased.sparkSession).selectExpr(
        "theme_id", "theme", "explode(keywords) AS keyword"
    )
    offsets = f"sequence(1, greatest(length(keyword) - {_ANCHOR_LENGTH - 1}, 1))"
    ngrams = keywords.filter("keyword IS NOT NULL").selectExpr(
        "*",
        f"explode(transform({offsets}, start -> substr(keyword, start, {_ANCHOR_LENGTH}))) AS word",
    )
    ngram_counts = skew_safe_join(
        ngrams, ngrams.groupBy("word").count(), "word", spread_by="keyword"
    )
    anchors = ngram_counts.groupBy("theme_id", "theme", "keyword").agg(
        *named_exprs(word="min(struct(count, word)).word")
    )
    index = anchors.groupBy("word").agg(
        *named_exprs(
            rules="collect_list(struct(struct(theme_id, theme) AS tag, keyword))"
        )
    )

    lengths = [
        length for (length,) in ngrams.select(F.length("word")).distinct().collect()
    ] or [_ANCHOR_LENGTH]
    text_ngrams = (
        regexp_extract_all("_lowered", lit(f"(?s)(?=(.{{{length}}}))"), 1)
        for length in lengths
    )
    with_ngrams = lowercased.withColumn(
        "themes", coalesce(array_distinct(concat(*text_ngrams)), array())
    )
    candidates = WordList(index, "rules").replace(
        with_ngrams, "themes", default=lambda _: array()
    )
    matched_rules = "filter(flatten(themes), rule -> contains(_lowered, rule.keyword))"
    return candidates.withColumn(
        "themes", expr(f"sort_array(array_distinct({matched_rules}.tag)).theme")
    )


def filter_untagged(
    reviews: DataFrame, rules: ThemeRules, text: str = "review"
) -> DataFrame:
    """Return the rows that match no rule."""
    return filter_without_pushdown(
        tag(reviews, rules, text), size("themes") == 0
    ).select(*reviews.columns)


def mentions(tagged: DataFrame) -> DataFrame:
    """Explode to one row per review and ``theme``, with the review's ``theme_count``. Untagged reviews are dropped."""
    return tagged.select(
        "*", size("themes").alias("theme_count"), explode_once("themes").alias("theme")
    ).drop("themes")


def theme_distribution(tagged: DataFrame) -> DataFrame:
    """Return the review count, first review ID and share of the bank (to one decimal) per bank and full label."""
    label_counts = tagged.groupBy("bank", "identified_theme").agg(
        *named_exprs(reviews="count(*)", first_review_id="min(review_id)")
    )
    bank_total = expr("sum(reviews) OVER (PARTITION BY bank)")
    return label_counts.withColumn(
        "share_pct", rounded_percentage("reviews", bank_total)
    )


def themes_summary(tagged: DataFrame, keywords: DataFrame) -> DataFrame:
    """Return each bank's labels by descending frequency and its ranked ``keywords``.

    Banks are numbered in order of first appearance.
    """
    shares = (
        theme_distribution(tagged)
        .groupBy("bank")
        .agg(
            *named_exprs(
                first_review_id="min(first_review_id)",
                theme_distribution="sort_array(collect_list("
                "struct(-reviews, struct(identified_theme, share_pct) AS share))).share",
            )
        )
    )
    keyword_lists = keywords.groupBy("bank").agg(
        *named_exprs(
            top_keywords="sort_array(collect_list(struct(keyword_rank, term))).term"
        )
    )
    banks = add_row_numbers(
        shares.join(keyword_lists, "bank", "left"),
        ["first_review_id"],
        "place",
        start=1,
    )
    return banks.selectExpr(
        "bank",
        "int(place) AS bank_order",
        "theme_distribution",
        "coalesce(top_keywords, array()) AS top_keywords",
    )


def explode_summary(summary: DataFrame) -> DataFrame:
    """Convert a summary to long format, with one row per bank and theme share or keyword."""
    return summary.selectExpr(
        "bank",
        """inline(concat(
               transform(theme_distribution, share -> struct(
                   'theme' AS kind, share.identified_theme AS item,
                   share.share_pct AS share_pct, int(NULL) AS keyword_rank)),
               transform(top_keywords, (term, i) -> struct(
                   'keyword' AS kind, term AS item, double(NULL) AS share_pct, i + 1 AS keyword_rank))))""",
    )


def theme_pair_totals(
    tagged: DataFrame, rules: ThemeRules, group_col: str, **measures: str
) -> DataFrame:
    """Sum each measure over the reviews with both themes, per group and pair of rule positions ``a <= b``.

    Position 0 matches every review, so (0, 0) is the group total and (0, b) is the total for one theme.
    Pairs are generated from pre-aggregated theme combinations rather than from individual reviews.
    """
    combinations = tagged.groupBy(group_col, "themes").agg(
        *named_exprs(**{name: f"sum({sql})" for name, sql in measures.items()})
    )
    positions = array_prepend(transform("themes", rules.position), 0).cast("array<int>")
    pairs = (
        combinations.withColumn("positions", positions)
        .selectExpr("*", "posexplode_outer(positions) AS (i, a)")
        .selectExpr("*", "explode(slice(positions, i + 1, size(positions))) AS b")
    )
    return pairs.groupBy(group_col, "a", "b").agg(
        *named_exprs(**{name: f"sum({name})" for name in measures})
    )


def cooccurrence(analyzed: DataFrame, rules: ThemeRules) -> DataFrame:
    """Return the co-occurrence count and ``lift`` per sentiment class and theme pair."""
    pair_counts = theme_pair_totals(
        analyzed, rules, "final_sentiment", reviews="1"
    ).repartition("final_sentiment")
    diagonal_count = "max(IF(a = b, reviews, NULL))"
    pairs = pair_counts.selectExpr(
        "*",
        "max(reviews) OVER (PARTITION BY final_sentiment) AS class_reviews",
        f"{diagonal_count} OVER (PARTITION BY final_sentiment, a) AS a_reviews",
        f"{diagonal_count} OVER (PARTITION BY final_sentiment, b) AS b_reviews",
    ).filter("0 < a AND a < b")
    return pairs.withColumn(
        "names", nested_literal(rules.names, "array<string>")
    ).selectExpr(
        "final_sentiment",
        "names[a - 1] AS theme_a",
        "names[b - 1] AS theme_b",
        "reviews AS both_reviews",
        "a_reviews",
        "b_reviews",
        "double(reviews) * class_reviews / (double(a_reviews) * b_reviews) AS lift",
    )


def audit_keywords(reviews: DataFrame, rules: ThemeRules) -> DataFrame:
    """Count the reviews each keyword matches: in total, as its theme's only match, and only mid-word."""
    patterns = nested_literal(
        [
            [
                {
                    "theme": theme,
                    "keyword": k,
                    "word_start": f"(?<![a-z]){re.escape(k)}",
                }
                for k in theme_keywords
                if k
            ]
            for theme, theme_keywords in rules.keywords.items()
        ],
        "array<array<struct<theme:string,keyword:string,word_start:string>>>",
    )

    def find_matches(text: Column) -> Column:
        def annotate_matches(theme_matches: Column) -> Column:
            return transform(
                theme_matches,
                lambda pattern: struct(
                    pattern["theme"].alias("theme"),
                    pattern["keyword"].alias("keyword"),
                    (size(theme_matches) == 1).alias("sole"),
                    regexp_like(text, pattern["word_start"]).alias("starts_word"),
                ),
            )

        matches = transform(
            patterns,
            lambda theme: F.filter(theme, lambda p: text.contains(p["keyword"])),
        )
        return flatten(transform(matches, annotate_matches))

    counts = (
        reviews.select(inline(evaluate_once(lower("review"), find_matches)))
        .groupBy("theme", "keyword")
        .agg(
            *named_exprs(
                hits="count(*)",
                sole_hits="count_if(sole)",
                mid_word_hits="count_if(NOT starts_word)",
            )
        )
    )
    keywords = reviews.sparkSession.tvf.inline(flatten(patterns)).select(
        "theme", "keyword"
    )
    return keywords.join(counts, ["theme", "keyword"], "left").fillna(0)
