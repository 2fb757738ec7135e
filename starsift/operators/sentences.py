"""Sentence-level review analysis: feature requests and per-theme sentiment."""

import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lower, regexp_extract, size

from starsift.functions.expressions import explode_once, named_exprs
from starsift.functions.sentiment import SENTIMENT_CLASSES
from starsift.functions.text import sentences
from starsift.functions.themes import ThemeRules
from starsift.operators import sentiment, themes
from starsift.operators.relational import filter_without_pushdown
from starsift.operators.tokens import Tokenizer

# Cue phrases that introduce a feature request.
REQUEST_CUES = (
    "please add",
    "we need",
    "would like",
    "still waiting for",
    "kindly consider",
    "how about",
)


def extract_feature_requests(
    reviews: DataFrame, tokenizer: Tokenizer, cues: Sequence[str] = REQUEST_CUES
) -> DataFrame:
    """Count reviews per bank and ``request``, with the lowest review id as an example and the total across banks.

    A request is the rest of a sentence after its first cue phrase, reduced to keyword tokens.
    """
    cue_alternation = (
        "|".join(map(re.escape, sorted(cues, key=len, reverse=True))) or "(?!)"
    )
    pattern = f"(?<![a-z])(?:{cue_alternation})(?![a-z])"
    matched = reviews.filter(lower("review").rlike(pattern))
    matched = matched.select(
        "bank", "review_id", explode_once(sentences(lower("review"))).alias("sentence")
    )
    tokenized = tokenizer.tokenize(
        matched.withColumn("wish", regexp_extract("sentence", f"(?s){pattern}(.*)", 1)),
        "wish",
    )
    requests = filter_without_pushdown(
        tokenized.selectExpr("bank", "review_id", "processed_review AS request"),
        col("request") != "",
    )
    counts = requests.groupBy("bank", "request").agg(
        *named_exprs(
            reviews="count(DISTINCT review_id)", example_review_id="min(review_id)"
        )
    )
    return counts.selectExpr(
        "*", "sum(reviews) OVER (PARTITION BY request) AS total_reviews"
    )


def theme_sentiment(
    reviews: DataFrame, rules: ThemeRules, score_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Count sentences by sentiment class per review and theme, and derive the overall ``theme_sentiment``.

    ``score_fn`` is a scorer's scoring method. It receives only the sentences that match a theme.
    """
    exploded = reviews.select(
        "review_id", "bank", explode_once(sentences("review")).alias("review")
    )
    tagged = filter_without_pushdown(themes.tag(exploded, rules), size("themes") > 0)
    count_exprs = {
        name.lower(): f"int(count_if(final_sentiment = '{name}'))"
        for name in SENTIMENT_CLASSES
    }
    grouped = themes.mentions(sentiment.classify(score_fn(tagged))).groupBy(
        "review_id", "theme", "bank"
    )
    polarity = "IF(positive > negative, 'Positive', IF(negative > positive, 'Negative', 'Neutral'))"
    return grouped.agg(*named_exprs(**count_exprs)).withColumn(
        "theme_sentiment", expr(polarity)
    )
