from functools import partial

import pandas as pd
import pytest
from pyspark.sql.functions import pandas_udf

from batchwell.operators import mapping
from tests.support import assert_rows


def add(number, amount):
    return number + amount


def test_sums_mapped_elements_and_skips_nulls(frame):
    arrays_df = frame("numbers array<long>", [([1, 2, 3, None, 4, 5],), (None,)])
    assert_rows(
        mapping.sum_mapped_elements(
            arrays_df, "numbers", [partial(add, amount=42)]
        ).drop("numbers"),
        [(5, 225), (0, 0)],
    )


def test_selects_only_in_bounds_indexes_for_each_reader(frame):
    arrays_df = frame("numbers array<int>", [([17, 2, None],), ([],), (None,)])
    selected_df = mapping.select_elements_by_index(
        arrays_df, "numbers", {"a": [1, 4, 1], "b": [1, 2], "c": []}
    )
    assert_rows(selected_df, [("a", 1, 2), ("b", 1, 2), ("b", 2, None)])
    with pytest.raises(ValueError, match="negative"):
        mapping.select_elements_by_index(arrays_df, "numbers", {"a": [-1]})


def test_supports_pandas_udfs(frame):
    @pandas_udf("string")
    def repeat(text: pd.Series, times: pd.Series) -> pd.Series:
        return text.str.repeat(times)

    @pandas_udf("array<string>")
    def split_words(text: pd.Series) -> pd.Series:
        return text.str.split()

    repeated_df = mapping.map_rows(
        frame("text string", [("go ",), (None,)]), "text", "text", repeat, times=2
    )
    assert_rows(
        mapping.explode_with_index(repeated_df, "text", split_words),
        [(2, 0, "go"), (2, 1, "go")],
    )


def test_map_batches_passes_complete_batches_and_preserves_integer_precision(frame):
    def get_column_max(batch, batch_id, column):
        return batch[column].max()

    def build_report(value, batch_id):
        return pd.DataFrame({"batch_id": [batch_id], "greatest": [value]})

    batched_df = frame(
        "batch_id long, n long", [(0, 2**53 + 1), (1, 5), (0, None), (1, 6)]
    )
    result_df = mapping.map_batches(
        batched_df,
        [partial(get_column_max, column="n"), build_report],
        "batch_id long, greatest long",
    )
    assert_rows(result_df, [(0, 2**53 + 1), (1, 6)])
