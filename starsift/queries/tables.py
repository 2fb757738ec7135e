"""Access to the input tables (one Parquet dataset each) and the derived views shared by queries."""

import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from starsift import schemas
from starsift.functions.themes import ThemeRules
from starsift.models.scorers import LexiconScorer
from starsift.operators.ranking import split_by_range
from starsift.operators.sentiment import classify
from starsift.operators.themes import tag
from starsift.operators.tokens import Tokenizer
from starsift.plans.warehouse import Warehouse
from starsift.sources.scratch import new_scratch_path
from starsift.sources.sizes import repartition_small_scan

# Schemas by table name. The first column of each review table defines its ingestion order.
SCHEMAS = {
    "fetch_responses": schemas.FETCH_RESPONSES,
    "review_feed": schemas.REVIEW_FEED,
    "raw_reviews": schemas.RAW_REVIEWS,
    "scored_reviews": schemas.SCORED_REVIEWS,
    "staged_reviews": schemas.STAGED_REVIEWS,
    "warehouse_reviews": schemas.BASE_FACTS,
    "app_registry": schemas.APP_REGISTRY,
    "banks": schemas.BANKS,
    "theme_rules": schemas.THEME_RULES,
    "stop_words": schemas.STOP_WORDS,
    "word_lemmas": schemas.WORD_LEMMAS,
    "sentiment_lexicon": schemas.SENTIMENT_LEXICON,
}

# By default, models and saved vocabularies are fitted on reviews dated before this cutoff.
TRAINING_CUTOFF = datetime.date(2025, 4, 1)


class Tables:
    """Reader for the tables stored at ``<data_dir>/<name>.parquet``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark, self.data_dir = spark, data_dir

    def path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def texts(self, name: str = "scored_reviews") -> DataFrame:
        """Read a table, repartitioning small inputs to parallelize expensive text processing."""
        return repartition_small_scan(self.read(name), SCHEMAS[name].names[0])

    def deliveries(self, name: str, num_batches: int = 3) -> list[DataFrame]:
        """Split a table into consecutive batches in ingestion order."""
        return split_by_range(self.read(name), SCHEMAS[name].names[0], num_batches)

    @cached_property
    def rules(self) -> ThemeRules:
        return ThemeRules.from_table(self.read("theme_rules"))

    @cached_property
    def tokenizer(self) -> Tokenizer:
        return Tokenizer(self.read("stop_words"), self.read("word_lemmas"))

    @cached_property
    def scorer(self) -> LexiconScorer:
        return LexiconScorer(self.read("sentiment_lexicon"))

    def classified(self) -> DataFrame:
        """Return the scored reviews with normalized sentiment and sentiment class."""
        return classify(self.read("scored_reviews"))

    def analyzed(self) -> DataFrame:
        """Return the scored reviews with normalized sentiment, sentiment class and themes."""
        return tag(classify(self.texts()), self.rules)

    def tokenized(self) -> DataFrame:
        """Return the scored reviews with their keyword tokens."""
        return self.tokenizer.tokenize(self.texts())

    def warehouse_copy(self) -> Warehouse:
        """Create a scratch warehouse seeded from the bank and fact tables, leaving the originals unchanged."""
        warehouse = Warehouse(self.spark, new_scratch_path(self.spark, "warehouse"))
        warehouse.replace(self.read("banks"), self.read("warehouse_reviews"))
        return warehouse
