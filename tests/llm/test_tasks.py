import pytest

from starsift.llm.tasks import broadcast_table


@pytest.mark.parametrize("count", [0, 25_000])
def test_broadcast_table_preserves_rows_and_runs_prepare_on_executors(spark, count):
    driver_calls = []

    def prepare(table):
        driver_calls.append(True)
        return sorted(zip(*table.to_pydict().values()))

    broadcast = broadcast_table(
        spark.range(0, count, 1, 2).selectExpr("id", "array(int(id), 7) AS ids"),
        prepare,
    )
    (executor_rows,) = (
        spark.sparkContext.parallelize([0], 1).map(lambda _: broadcast.value).collect()
    )
    assert executor_rows == [(i, [i, 7]) for i in range(count)]
    assert driver_calls == []
