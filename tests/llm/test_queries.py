import pyarrow as pa
import pytest

from starsift.llm import queries
from tests.llm.corpus import EDGE_CASE_TEXTS, document_table, generate_text, save_tables
from tests.support import assert_matches_sql

QUERY_SQL_PAIRS = [
    (queries.warc_round_trip, queries.WARC_ROUND_TRIP_SQL),
    (queries.jaccard_components, queries.JACCARD_COMPONENTS_SQL),
    (queries.benchmark_overlap, queries.BENCHMARK_OVERLAP_SQL),
]


def edge_case_tables():
    """Build the edge-case input tables.

    The longest text is excluded because the naive reference SQL is quadratic on it; the operator tests cover it.
    """
    docs = document_table(
        [text for text in EDGE_CASE_TEXTS if len(text or "") < 100_000]
    )
    return {
        "documents": docs,
        "pages": pa.table(
            {"page_id": docs["doc_id"], "url": docs["source"], "html": docs["text"]}
        ),
        "benchmark": pa.table(
            {
                "item_id": [2, 10, None, 4],
                "text": [
                    generate_text("twin", 12),
                    generate_text("twin", 3),
                    "one",
                    None,
                ],
            }
        ),
        "labels": pa.table({"doc_id": [0, 1], "quality": [1, None]}),
    }


@pytest.mark.parametrize("odd", [False, True])
@pytest.mark.parametrize(
    "query, sql", QUERY_SQL_PAIRS, ids=[query.__name__ for query, _ in QUERY_SQL_PAIRS]
)
def test_query_matches_reference_sql(spark, medium_dir, tmp_path, query, sql, odd):
    data_dir = save_tables(tmp_path, **edge_case_tables()) if odd else medium_dir
    assert assert_matches_sql(query(spark, data_dir), sql, data_dir) > 0
