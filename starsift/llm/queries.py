"""Queries that run the corpus operators on a directory of tables, each a function of ``(spark, data_dir)``.

The directory contains ``documents``, ``pages``, ``labels`` and ``benchmark`` as ``<name>.parquet``. Each ``*_SQL``
constant is a naive DuckDB reference implementation that the tests compare with the corresponding query.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, col, crc32, expr, lit

from starsift.llm import (
    decontamination,
    jaccard,
    katz,
    language,
    licenses,
    quality,
    sentence_pieces,
    sharding,
    warc,
)
from starsift.llm.license_templates import LICENSE_PHRASES, TEMPLATES
from starsift.llm.piece_model import PieceModel
from starsift.llm.tasks import stored, text
from starsift.sources.filesystem import Folder
from starsift.sources.scratch import new_scratch_path
from starsift.sources.sizes import estimated_bytes

_SMALL_TABLE_BYTES = range(2**20, 2**26)


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a Parquet table. A single small file is repartitioned across all cores, as text processing is expensive."""
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    if estimated_bytes(df) in _SMALL_TABLE_BYTES and len(df.inputFiles()) == 1:
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 40 shards of nearly equal byte size, and add a checksum of its text."""
    sharded_df = sharding.assign_shards(
        read_table(spark, data_dir).withColumn("text_crc32", _text_checksum()),
        shards=40,
    )
    return sharded_df.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding a third of the documents out of training to measure accuracy."""
    docs = read_table(spark, data_dir).select(
        "doc_id", "text", "lang", _in_fold(1, of=3).alias("held_out")
    )
    model = language.LanguageModel.fit(docs.filter("NOT held_out"))
    return language.identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back, and return each page's record metadata."""
    path = f"{_create_temp_dir(spark, 'crawl')}/archives"
    warc.write_archives(read_table(spark, data_dir, "pages"), path)
    return warc.build_page_index(warc.read_archives(spark, path))


WARC_ROUND_TRIP_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, min(page_id) OVER (PARTITION BY coalesce(html, '')) AS original,
           unhex(sha1(coalesce(html, '')))::BIT::VARCHAR AS bits
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string(
           ['ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || bits[i:i + 4])::INTEGER + 1] FOR i IN range(1, 160, 5)], ''
       ) AS payload_digest,
       IF(page_id = original, 'response', 'revisit') AS record_type, nullif(original, page_id) AS refers_to
FROM payloads
"""


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the base rules and the learned rules."""
    docs = read_table(spark, data_dir).select("doc_id", "text")
    statistics = stored(quality.add_text_statistics(docs).drop("text"), "statistics")
    rules = quality.learn_quality_rules(
        statistics, read_table(spark, data_dir, "labels")
    )
    return quality.apply_quality_rules(statistics, rules).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "rule",
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode back to the original text."""
    return encode_and_verify(read_table(spark, data_dir), PieceModel.load())


def encode_and_verify(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``ids`` and ``round_trip``. A null text has 0 tokens and decodes to null."""
    return sentence_pieces.encode(docs.select("doc_id", text()), model).select(
        "doc_id",
        coalesce(array_size("ids"), lit(0)).cast("long").alias("n_tokens"),
        "ids",
        sentence_pieces.decode("ids", model)
        .eqNullSafe(col("text"))
        .alias("round_trip"),
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component and degree, at Jaccard similarity >= 0.9 on three-word shingles."""
    return jaccard.cluster_similar_documents(
        read_table(spark, data_dir), width=3, threshold=0.9
    )


_LOWERED_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

JACCARD_COMPONENTS_SQL = f"""
WITH RECURSIVE words AS (SELECT doc_id, regexp_extract_all({_LOWERED_SQL}, '{quality.WORD}') AS w FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest([array_to_string(w[i:i + 2], ' ') FOR i IN range(1, greatest(len(w) - 1, 2))]) AS s
    FROM words WHERE len(w) > 0
),
sizes AS (SELECT doc_id, count(s) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
shared AS (SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n FROM shingles x JOIN shingles y USING (s) GROUP BY ALL),
links AS (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE a != b AND 100 * shared.n >= 90 * (x.n + y.n - shared.n)
),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, n AS n_shingles, (SELECT min(other) FROM reached WHERE reached.doc_id = sizes.doc_id) AS component_id,
       (SELECT count(*) FROM links WHERE a = doc_id) AS n_links
FROM sizes
"""


def katz_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a Katz bigram model trained with a 10% holdout."""
    docs = read_table(spark, data_dir).select("doc_id", "text")
    model = katz.fit(docs.filter(~_in_fold(0, of=10)), _create_temp_dir(spark, "katz"))
    return katz.score(docs, model).select(
        "doc_id",
        _in_fold(0, of=10).alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        expr("pow(10, -score / n_tokens) AS perplexity"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels, both for the plain phrases (with positions) and for all templates."""
    matches_df = licenses.find_licenses(
        read_table(spark, data_dir).select("doc_id", "text"),
        (*LICENSE_PHRASES, *TEMPLATES),
    )
    return matches_df.withColumn(
        "phrases",
        F.filter("licenses", lambda match: match.template < len(LICENSE_PHRASES)),
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(phrases)) AS n_base",
        "array_min(phrases.start) AS first_word",
        "array_max(phrases.start) AS last_word",
        "array_join(sort_array(array_distinct(phrases.label)), ',') AS base_labels",
        "array_join(sort_array(array_distinct(licenses.label)), ',') AS labels",
        "coalesce(array_max(licenses.score), 0D) AS score",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarize the matching benchmark items."""
    docs = read_table(spark, data_dir).select("doc_id", "text")
    return decontamination.find_contamination(
        docs, read_table(spark, data_dir, "benchmark")
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


BENCHMARK_OVERLAP_SQL = f"""
WITH docs AS (SELECT doc_id, regexp_extract_all({_LOWERED_SQL}, '{decontamination.WORD_PATTERN}') AS w FROM documents),
items AS (SELECT item_id, regexp_extract_all({_LOWERED_SQL}, '{decontamination.WORD_PATTERN}') AS w FROM benchmark),
windows AS (
    SELECT item_id, unnest([w[i:i + 9] FOR i IN range(1, greatest(len(w) - 8, 2))]) AS words FROM items WHERE len(w) > 0
),
places AS (
    SELECT doc_id, unnest(range(1, len(w) - n + 2)) AS i,
           unnest([w[i:i + n - 1] FOR i IN range(1, len(w) - n + 2)]) AS words
    FROM docs, (SELECT DISTINCT len(words) AS n FROM windows)
),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(i, i + len(words))) AS place
    FROM places JOIN windows USING (words)
)
SELECT doc_id, len(any_value(w)) AS n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       count(place) > 0 AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
GROUP BY doc_id
"""


def _in_fold(fold: int, of: int) -> Column:
    """Test fold membership using a deterministic hash of ``doc_id``. A null id belongs to no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _text_checksum() -> Column:
    return crc32(coalesce(text(), lit("")))


def _create_temp_dir(spark: SparkSession, label: str) -> str:
    """Create a directory in the shared scratch location that lasts until the application ends."""
    path = new_scratch_path(spark, label)
    Folder(spark, path).create_for_this_run()
    return path
