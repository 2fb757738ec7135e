import random
import re
from collections import Counter

from starsift.llm import quality, queries
from starsift.llm.decision_list import DecisionList, learn_decision_list
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_only_adds_columns,
    blank_words,
    documents,
    collect_by_doc_id,
    get_executed_plan,
    edge_case_documents,
)

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def reference_counts(text):
    words = blank_words(text)
    lines = [line for line in (text or "").split("\n") if blank_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_statistics_match_reference_without_python_udfs_or_shuffle(spark):
    fragments = ["a ", "A ", "b ", "a\n", "\n", "#😀\t", "<b>", " ", "\r"]
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            "".join(random.Random(seed).choices(fragments, k=seed))
            for seed in range(120)
        ),
    ]
    docs = documents(spark, texts)
    stats_df = quality.add_text_statistics(docs)
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(stats_df))
    assert get_executed_plan(stats_df).count("Exchange") == get_executed_plan(
        docs
    ).count("Exchange")
    assert collect_by_doc_id(stats_df, *COUNT_COLUMNS) == [
        reference_counts(text) for text in texts
    ]


def test_base_rules_reject_only_beyond_thresholds(spark):
    def make_text(num_distinct, num_repeated):
        return " ".join(
            [f"w{i}" for i in range(num_distinct)] + ["again"] * num_repeated
        )

    docs = documents(
        spark,
        [
            make_text(49, 0),
            make_text(50, 0),
            make_text(30, 30),
            make_text(29, 30),
            None,
        ],
    )
    result_df = quality.apply_quality_rules(
        quality.add_text_statistics(docs), DecisionList((), True)
    )
    assert collect_by_doc_id(result_df, "kept") == [False, True, True, False, False]


def test_recovers_ground_truth_rules_from_noisy_labels(spark):
    def generate_examples(seed, noise):
        rng = random.Random(seed)
        points = [
            (
                rng.random(),
                rng.uniform(-50, 50),
                rng.randrange(1000),
                rng.choice([None, 1.0]),
            )
            for _ in range(3000)
        ]
        rows = [
            (x, y, z, gap, (x > 0.6 and y <= -10 or z > 900) == (rng.random() < noise))
            for x, y, z, gap in points
        ]
        return spark.createDataFrame(
            rows, "x double, y double, z int, gap double, good boolean"
        )

    model = learn_decision_list(
        generate_examples(0, noise=0.04), ["gap", "x", "y", "z"], "good"
    )
    assert model.default and 2 <= len(model.rules) <= 5
    assert {"x", "y"} in [
        {condition.feature for condition in rule} for rule in model.rules
    ]
    assert (
        generate_examples(1, noise=0)
        .selectExpr(f"avg(int(good = {model.sql()}))")
        .first()[0]
        > 0.97
    )


def test_uninformative_labels_produce_no_rules(spark):
    def fit(rows):
        return learn_decision_list(
            spark.createDataFrame(rows, "x double, good boolean"), ["x"], "good"
        )

    assert (
        fit([(1.0, None)])
        == fit([(1.0, True), (1.0, False)] * 9)
        == DecisionList((), True)
    )
    assert fit([(float("nan"), False), (2.0, False)]) == DecisionList((), False)


def test_rules_generalize_to_held_out_documents(spark, medium_dir):
    stats_df = quality.add_text_statistics(queries.read_table(spark, medium_dir))
    labels_df = queries.read_table(spark, medium_dir, "labels")
    rules = quality.learn_quality_rules(stats_df, labels_df.where("doc_id % 2 = 0"))
    holdout_df = stats_df.join(labels_df.where("doc_id % 2 = 1"), "doc_id")
    assert (
        holdout_df.selectExpr(f"avg(int((quality = 1) = {rules.sql()}))").first()[0]
        > 0.95
    )


def test_preserves_edge_case_rows(spark):
    docs = edge_case_documents(spark)
    labels_df = spark.createDataFrame(
        [(1, 1), (1, 0), (None, 0), (2, None), (3, 1)], "doc_id long, quality int"
    )
    stats_df = quality.add_text_statistics(docs)
    result_df = quality.apply_quality_rules(
        stats_df, quality.learn_quality_rules(stats_df, labels_df)
    )
    extra_columns = [
        "n_distinct_words",
        "n_lines",
        "n_upper_case",
        "n_letters",
        *quality.RATIO_EXPRESSIONS,
        "base_failed",
        "kept",
        "rule",
    ]
    assert_only_adds_columns(result_df, docs, [*COUNT_COLUMNS, *extra_columns])
