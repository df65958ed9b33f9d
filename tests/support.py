"""Test helpers for building expected rows and comparing them with actual results."""

import math
import re
import threading
from collections import Counter
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql.functions import raise_error, rand, when

from batchwell.registry import get_expected_sql
from batchwell.sources.catalog import SCHEMAS

# Physical operators that no query may use: Cartesian products, nested loop joins and row-at-a-time Python UDFs.
_UNSCALABLE_PLAN_PATTERN = re.compile("CartesianProduct|NestedLoopJoin|BatchEvalPython")

# Simulate cluster-scale data by disabling automatic broadcast joins and lowering the skew join thresholds.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


def at(hour, minute=0, second=0, microsecond=0, day=10):
    """Return a UTC timestamp in March 2024."""
    return datetime(2024, 3, day, hour, minute, second, microsecond, tzinfo=UTC)


def random_text(rng):
    """Return a random string of up to 12 Unicode characters, which may include control characters."""
    code_point_ranges = rng.choices(
        [range(0x80), range(0x80, 0xD800), range(0xE000, 0x110000)],
        k=rng.randint(0, 12),
    )
    return "".join(chr(rng.choice(code_points)) for code_points in code_point_ranges)


def collect_rows(frame):
    """Collect the rows of a DataFrame as tuples, with timestamps in UTC."""
    return _to_tuples(frame.toArrow())


def assert_rows(frame, expected):
    """Assert that the DataFrame contains exactly the expected rows, in any order."""
    assert Counter(map(_to_hashable, collect_rows(frame))) == Counter(
        map(_to_hashable, expected)
    )


def groups_of(edges):
    """Map each node in the edge list to the set of nodes in its connected component."""
    components = {}
    for a, b in edges:
        if b not in components.get(a, ()):
            merged = components.get(a, {a}) | components.get(b, {b})
            components.update(dict.fromkeys(merged, merged))
    return components


def failing(frame):
    """Return a DataFrame with the same schema that raises on its first row, to simulate an interrupted run."""
    return frame.filter(when(rand() < 2, raise_error("stopped on purpose")).isNull())


@contextmanager
def losing_shuffle_output(spark, every_seconds):
    """Simulate executor loss by periodically unregistering all shuffle output, which forces stage retries."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    stop_event = threading.Event()

    def unregister_shuffle_output():
        while not stop_event.wait(every_seconds):
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    thread = threading.Thread(target=unregister_shuffle_output)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()


def list_data_files(directory, suffix):
    """List the data files under a directory recursively, sorted by path."""
    return sorted(Path(directory).rglob(f"part-*{suffix}"))


def get_final_plan(frame):
    """Execute a DataFrame and return its final physical plan after adaptive query execution."""
    frame.collect()
    return _get_executed_plan(frame)


def measure_shuffle_bytes(frame):
    """Execute a DataFrame and return the total shuffle bytes written."""
    frame.collect()
    return _sum_shuffle_bytes(frame._jdf.queryExecution().executedPlan())


def assert_scalable_plan(frame):
    """Assert that the physical plan has no Cartesian product, nested loop join or row-at-a-time Python UDF."""
    assert not _UNSCALABLE_PLAN_PATTERN.findall(_get_executed_plan(frame))


def run_sql(sql, data_dir):
    """Run DuckDB SQL against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return pa.table(connection.sql(sql))


def assert_matches_sql(query, spark, data_dir):
    """Assert that a query has a scalable plan and matches its reference SQL in schema and rows (floats to 1e-10)."""
    result_df = query(spark, str(data_dir))
    actual = result_df.toArrow()
    expected = run_sql(get_expected_sql(query), data_dir)
    assert_scalable_plan(result_df)
    assert_tables_equal(actual, expected, f"in {data_dir}, ")


def assert_tables_equal(actual, expected, message_prefix=""):
    """Assert that two Arrow tables have the same columns, types and rows, with a float tolerance of 1e-10."""
    assert _columns(actual) == _columns(expected)
    actual_rows = Counter(map(_to_hashable, _to_tuples(actual)))
    expected_rows = Counter(map(_to_hashable, _to_tuples(expected)))
    extra, missing = (
        sorted(rows.elements(), key=_sort_key)
        for rows in (actual_rows - expected_rows, expected_rows - actual_rows)
    )
    assert len(extra) == len(
        missing
    ), f"{message_prefix}unexpected: {extra[:3]}, missing: {missing[:3]}"
    for row, other in zip(extra, missing):
        assert all(map(_is_close, row, other)), f"{message_prefix}{row} != {other}"


def _get_executed_plan(frame):
    return (
        frame._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _sum_shuffle_bytes(node):
    if node.nodeName() == "AdaptiveSparkPlan":
        return _sum_shuffle_bytes(node.executedPlan())
    if node.nodeName().endswith("QueryStage"):
        return _sum_shuffle_bytes(node.plan())
    metric = node.metrics().get("shuffleBytesWritten")
    children = node.children()
    node_bytes = metric.get().value() if metric.isDefined() else 0
    return node_bytes + sum(
        _sum_shuffle_bytes(children.apply(i)) for i in range(children.size())
    )


def _to_tuples(table):
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _columns(table):
    return [
        (field.name, "instant" if getattr(field.type, "tz", None) else str(field.type))
        for field in table.schema
    ]


def _to_hashable(value):
    if isinstance(value, (list, tuple)):
        return tuple(map(_to_hashable, value))
    if isinstance(value, dict):
        return _to_hashable(list(value.values()))
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC)
    return "<NaN>" if isinstance(value, float) and math.isnan(value) else value


def _sort_key(row):
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [value for value in row if isinstance(value, float)]


def _is_close(value, other):
    if isinstance(value, float) and isinstance(other, float):
        return math.isclose(value, other, rel_tol=1e-10, abs_tol=1e-10)
    return value == other
