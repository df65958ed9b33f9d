from pyspark.sql.functions import col

from batchwell.functions import nested
from tests.support import assert_rows


def test_exact_sum_avoids_intermediate_overflow(frame):
    df = frame("numbers array<long>", [([2**63 - 1, 5, None, -7],), ([],), (None,)])
    assert_rows(df.select(nested.exact_sum(col("numbers"))), [(2**63 - 3,), (0,), (0,)])


def test_slices_preserve_order_and_nulls(frame):
    df = frame("numbers array<int>", [([1, None, 3, 4, 5],), ([],)])
    assert_rows(
        df.select(nested.slices(col("numbers"), 2)),
        [([[1, None], [3, 4], [5]],), (None,)],
    )


def test_merge_maps_keeps_last_value_even_if_null(frame):
    schema = "a map<string,int>, b map<string,int>, c map<string,int>"
    df = frame(schema, [({"x": 1, "y": 2}, None, {"y": None, "Y": 3})])
    merged = df.select(nested.merge_maps(*map(col, "abc"))).first()[0]
    assert merged == {"x": 1, "y": None, "Y": 3}
