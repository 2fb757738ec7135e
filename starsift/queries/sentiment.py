"""Queries for sentiment scoring and for comparing sentiment with star ratings."""

from pyspark.sql import DataFrame, SparkSession

from starsift.errors import InputError
from starsift.functions.sentiment import sentiment_sort_order
from starsift.models.calibration import calibrate
from starsift.models.scorers import ModelScorer, estimate_negative_share
from starsift.models.transformer import TransformerModel
from starsift.operators import boxplot, sentences, sentiment, sketches
from starsift.plans.analyze import analyze
from starsift.plans.modelling import score_reviews
from starsift.queries import shared_sql as sql
from starsift.queries.tables import Tables
from starsift.sources.scratch import new_scratch_path

MODEL_FOLDER_SETTING = "spark.starsift.sentimentModel"

SHARES = """
    shares AS (
        SELECT bank, count(*) FILTER (final_sentiment = 'Negative') AS negative,
               count(*) FILTER (final_sentiment = 'Neutral') AS neutral,
               count(*) FILTER (final_sentiment = 'Positive') AS positive,
               negative / count(*) * 100 AS negative_pct, neutral / count(*) * 100 AS neutral_pct,
               positive / count(*) * 100 AS positive_pct
        FROM classified GROUP BY bank)"""

BOXES = """
    points AS (SELECT rating, normalized_sentiment AS v FROM classified WHERE rating NOTNULL AND v NOTNULL),
    whiskers AS (
        SELECT rating, q[1] AS q1, q[2] AS q2, q[3] AS q3,
               least(q1, min(v) FILTER (v >= q[1] - 1.5 * (q[3] - q[1]))) AS whisker_low,
               greatest(q3, max(v) FILTER (v <= q[3] + 1.5 * (q[3] - q[1]))) AS whisker_high
        FROM points JOIN (SELECT rating, quantile_cont(v, [0.25, 0.5, 0.75]) AS q FROM points GROUP BY rating)
             USING (rating)
        GROUP BY rating, q),
    boxes AS (
        SELECT rating, count(*) AS reviews, q1, q2, q3, whisker_low, whisker_high,
               count(*) FILTER (v < whisker_low OR v > whisker_high) AS outliers
        FROM points JOIN whiskers USING (rating) GROUP BY ALL)"""

_IMPLIED = "CASE WHEN rating <= 2 THEN 'Negative' WHEN rating = 3 THEN 'Neutral' ELSE 'Positive' END"


def analyze_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run stage two: score reviews with the lexicon, tag themes, and write them as CSV with the per-bank summary."""
    tables = Tables(spark, data_dir)
    output_dir = new_scratch_path(spark, "analyze")
    return analyze(
        spark,
        tables.path("scored_reviews"),
        output_dir,
        tables.scorer,
        tables.rules,
        tables.tokenizer,
    )


ANALYZE_REVIEWS_SQL = f"""
    WITH cleaned AS (SELECT * EXCLUDE (sentiment_label, sentiment_score) FROM scored_reviews),
         scored AS ({sql.lexicon_scored_sql("cleaned")}), classified AS ({sql.classified("scored")})
    SELECT * EXCLUDE (themes) FROM ({sql.tagged_sql("classified")})"""


def score_sentiment_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score reviews in batches with the lexicon model, saving the results so an interrupted run can resume."""
    tables = Tables(spark, data_dir)
    return score_reviews(
        tables.read("scored_reviews"),
        tables.scorer.in_batches(),
        new_scratch_path(spark, "scores"),
    )


SCORE_SENTIMENT_BATCHES_SQL = f"""
    WITH texts AS (SELECT review_id, review FROM scored_reviews WHERE review NOTNULL)
    SELECT review_id, s.sentiment_label, s.sentiment_score
    FROM scored_reviews LEFT JOIN ({sql.lexicon_scored_sql("texts")}) s USING (review_id)"""


def score_sentiment_pretrained(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score reviews with the ONNX transformer model configured in ``spark.starsift.sentimentModel``."""
    model_dir = spark.conf.get(MODEL_FOLDER_SETTING, None)
    if not model_dir:
        raise InputError(
            f"Set {MODEL_FOLDER_SETTING} to the folder of a model exported to ONNX"
        )
    scorer = ModelScorer(TransformerModel(model_dir))
    return score_reviews(
        Tables(spark, data_dir).texts(), scorer, new_scratch_path(spark, "scores")
    )


def classify_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's normalized sentiment, its sentiment class and the class's sort order for charts."""
    sort_order = sentiment_sort_order("final_sentiment").alias("sentiment_order")
    return (
        Tables(spark, data_dir)
        .classified()
        .select("review_id", "normalized_sentiment", "final_sentiment", sort_order)
    )


CLASSIFY_SENTIMENT_SQL = f"""
    WITH {sql.CLASSIFIED_CTE}
    SELECT review_id, normalized_sentiment, final_sentiment,
           list_position(['Negative', 'Neutral', 'Positive'], final_sentiment) AS sentiment_order
    FROM classified"""


def sentiment_share_by_bank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and percentage of Negative, Neutral and Positive reviews per bank."""
    return sentiment.sentiment_shares(Tables(spark, data_dir).classified())


SENTIMENT_SHARE_BY_BANK_SQL = (
    f"WITH {sql.CLASSIFIED_CTE}, {SHARES} SELECT * FROM shares"
)


def sentiment_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles and box plot whiskers of normalized sentiment per star rating."""
    return boxplot.box_stats(Tables(spark, data_dir).classified())


SENTIMENT_BOX_STATS_SQL = f"WITH {sql.CLASSIFIED_CTE}, {BOXES} SELECT * FROM boxes"


def sentiment_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reviews whose sentiment falls outside the box plot whiskers for their star rating."""
    return boxplot.outliers(Tables(spark, data_dir).classified())


SENTIMENT_OUTLIERS_SQL = f"""
    WITH {sql.CLASSIFIED_CTE}, {BOXES}
    SELECT review_id, bank, rating, normalized_sentiment,
           CASE WHEN normalized_sentiment < whisker_low THEN 'low'
                WHEN normalized_sentiment > whisker_high THEN 'high' END AS side
    FROM classified JOIN whiskers USING (rating) WHERE side NOTNULL"""


def sentiment_rating_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sentiment by bank and star rating, with all subtotals, for dashboards."""
    return sentiment.sentiment_cube(Tables(spark, data_dir).classified())


SENTIMENT_RATING_CUBE_SQL = f"""
    WITH {sql.CLASSIFIED_CTE}
    SELECT ['bank_rating', 'bank', 'rating', 'all'][grouping(bank, rating) + 1] AS grain, bank, rating,
           count(*) AS reviews, count(*) FILTER (final_sentiment = 'Negative') AS negative,
           count(*) FILTER (final_sentiment = 'Positive') AS positive, avg(normalized_sentiment) AS avg_sentiment
    FROM classified GROUP BY CUBE (bank, rating) HAVING count(*) > 0"""


def rating_sentiment_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement between predicted sentiment and star ratings per bank."""
    return sentiment.rating_agreement(Tables(spark, data_dir).classified())


RATING_SENTIMENT_AGREEMENT_SQL = f"""
    WITH {sql.CLASSIFIED_CTE}
    SELECT bank, count(*) AS reviews, count(*) FILTER (final_sentiment = {_IMPLIED}) AS agreeing,
           count(*) FILTER (final_sentiment = 'Negative' AND rating >= 4) AS harsh_text,
           count(*) FILTER (final_sentiment = 'Positive' AND rating <= 2) AS kind_text,
           if(count(DISTINCT rating) > 1 AND count(DISTINCT normalized_sentiment) > 1,
              corr(rating, normalized_sentiment), NULL) AS correlation
    FROM classified WHERE rating BETWEEN 1 AND 5 AND normalized_sentiment NOTNULL GROUP BY bank"""


def neutral_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute class counts and agreement with star ratings for neutral thresholds from 0.50 to 0.99."""
    return sentiment.threshold_sweep(Tables(spark, data_dir).classified())


NEUTRAL_THRESHOLD_SWEEP_SQL = f"""
    WITH {sql.CLASSIFIED_CTE},
    swept AS (
        SELECT threshold_pct::INT AS threshold_pct, review_id, {_IMPLIED} AS implied,
               CASE WHEN normalized_sentiment > threshold_pct / 100 THEN 'Positive'
                    WHEN normalized_sentiment < -threshold_pct / 100 THEN 'Negative' ELSE 'Neutral' END AS class
        FROM range(50, 100) t(threshold_pct) LEFT JOIN classified ON rating BETWEEN 1 AND 5)
    SELECT threshold_pct, count(review_id) FILTER (class = 'Negative') AS negative,
           count(review_id) FILTER (class = 'Neutral') AS neutral,
           count(review_id) FILTER (class = 'Positive') AS positive,
           count(review_id) FILTER (class = implied) AS agreeing
    FROM swept GROUP BY threshold_pct"""


def calibrate_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability of a 4- or 5-star rating per sentiment bucket using isotonic regression."""
    return calibrate(Tables(spark, data_dir).classified())


CALIBRATE_SENTIMENT_SQL = f"""
    WITH {sql.CLASSIFIED_CTE},
    buckets AS (
        SELECT floor(normalized_sentiment * 100)::INT AS bucket, count(*) AS reviews,
               count(*) FILTER (rating >= 4) AS satisfied
        FROM classified WHERE rating BETWEEN 1 AND 5 AND normalized_sentiment BETWEEN -1 AND 1 GROUP BY bucket),
    pooled AS (
        SELECT a.bucket AS first, b.bucket, sum(b.satisfied) OVER span / sum(b.reviews) OVER span AS share
        FROM buckets a JOIN buckets b ON a.bucket <= b.bucket
        WINDOW span AS (PARTITION BY a.bucket ORDER BY b.bucket))
    SELECT bucket, reviews, satisfied, max(lowest) AS probability
    FROM (SELECT bucket, min(share) OVER (PARTITION BY first ORDER BY bucket DESC) AS lowest FROM pooled)
         JOIN buckets USING (bucket)
    GROUP BY ALL"""


def approx_sentiment_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of normalized sentiment per bank and rating."""
    return sketches.approx_quartiles(Tables(spark, data_dir).classified())


def sampled_sentiment_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each bank's share of negative reviews by scoring a random sample of 400 per bank."""
    tables = Tables(spark, data_dir)
    return estimate_negative_share(tables.read("scored_reviews"), tables.scorer)


def theme_sentiment_by_sentence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify sentiment per review and theme, using only the sentences that mention the theme."""
    tables = Tables(spark, data_dir)
    return sentences.theme_sentiment(tables.texts(), tables.rules, tables.scorer.score)


THEME_SENTIMENT_BY_SENTENCE_SQL = f"""
    WITH {sql.SENTENCES_CTE}, scored AS ({sql.lexicon_scored_sql("sentences")}), classified AS ({sql.classified("scored")})
    SELECT review_id, theme, bank, count_if(final_sentiment = 'Negative')::INT AS negative,
           count_if(final_sentiment = 'Neutral')::INT AS neutral,
           count_if(final_sentiment = 'Positive')::INT AS positive,
           ['Negative', 'Neutral', 'Positive'][2 + sign(positive - negative)] AS theme_sentiment
    FROM (SELECT *, unnest(themes) AS theme FROM ({sql.tagged_sql("classified")})) GROUP BY review_id, theme, bank"""
