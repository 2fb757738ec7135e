"""Small test corpora and helpers. All texts are synthetic."""

import random
import re
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

SYLLABLES = {
    "north": "th er in an ed st wh ing ly".split(),
    "south": "ña ó mi co ez rr que ja do".split(),
    "east": "ко ва ли ст ра мо не ту".split(),
}
# Extra column names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = (
    "score size shard slot n_words ids secrets licenses spans lang_pred kept rule "
    "key word tokens row node profile block number passage place Item_Ids a.b"
).split()


def generate_text(seed, num_words=80, language="north"):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "12 + 34 !!!",
    "ÉCOLE école İ ß 😀 中文 字 x \x00 \x85end",
    "same same same same same same",
    "line\nline\n \n \nline\r\nline",
    "x" * 70_000,
    generate_text("long", 30_000),
    generate_text("twin"),
    generate_text("twin"),
]


def ascii_lower(text):
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def blank_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def plain_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def documents(spark, texts, ids=None, lang="north"):
    """Create a documents DataFrame with three partitions. IDs start at 0 unless ``ids`` is given."""
    return spark.createDataFrame(document_table(texts, ids, lang)).repartition(3)


def document_table(texts, ids=None, lang="north"):
    return pa.table(
        {
            "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
            "text": pa.array(texts, pa.string()),
            "lang": pa.array(
                lang if isinstance(lang, list) else [lang] * len(texts), pa.string()
            ),
            "source": pa.array(
                ["web" if len(text or "") % 2 else None for text in texts], pa.string()
            ),
            "n_chars": pa.array(
                [text and len(text) or None for text in texts], pa.int64()
            ),
        }
    )


def edge_case_documents(spark):
    """Create documents with edge-case texts, null and negative IDs, a duplicate row and conflicting column names."""
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text("again"),
        generate_text("again"),
        generate_text("nameless"),
        None,
    ]
    ids = [*range(-3, len(EDGE_CASE_TEXTS) - 3), 100, 100, None, None]
    return documents(spark, texts, ids).selectExpr(
        "*", *(f"'theirs' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def assert_only_adds_columns(result_df, input_df, added_columns):
    """Assert that all input rows are preserved and all columns other than ``added_columns`` are unchanged."""
    passthrough_columns = [
        name for name in input_df.columns if name.lower() not in added_columns
    ]
    assert result_df.columns == [*passthrough_columns, *added_columns]
    actual, expected = (
        df.toArrow().select(passthrough_columns).to_pylist()
        for df in (result_df, input_df)
    )
    assert Counter(tuple(row.values()) for row in actual) == Counter(
        tuple(row.values()) for row in expected
    )


def collect_by_doc_id(df, *columns):
    """Collect ``columns`` ordered by ``doc_id``, as scalars for a single column and as tuples otherwise."""
    rows = df.select("doc_id", *columns).toArrow().sort_by("doc_id").to_pylist()
    return [
        row[columns[0]] if len(columns) == 1 else tuple(row[name] for name in columns)
        for row in rows
    ]


def save_tables(output_dir, **tables):
    for name, table in tables.items():
        pq.write_table(pa.table(table), output_dir / f"{name}.parquet")
    return str(output_dir)


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
