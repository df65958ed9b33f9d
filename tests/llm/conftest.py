"""Document fixtures for the corpus operator tests."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

# Column names that the operators use for their own intermediate and output columns.
CONFLICTING_COLUMNS = (
    "node digest length row_no segment term start end piece offset sequence_id secrets found keep_id kept host "
    "own key position rank row rows score fingerprint component_id contaminated size payload verdict"
).split()


@pytest.fixture(scope="session")
def cluttered(frame):
    """Like ``frame``, but with multiple partitions and extra columns that collide with the operators' column names."""

    def create_df(ddl, rows):
        df = frame(ddl, rows).repartition(3)
        return df.withColumns(
            {
                name: lit("clash")
                for name in CONFLICTING_COLUMNS
                if name not in df.columns
            }
        )

    return create_df


@pytest.fixture(scope="session")
def documents(cluttered):
    """Return a factory that creates a documents DataFrame from ``(doc_id, text)`` pairs."""
    return lambda rows: cluttered("doc_id long, text string", list(rows))


@pytest.fixture(scope="session")
def supplied(supplied_tables):
    """Return a function that reads selected columns of a supplied table as a list of tuples."""

    def read_columns(table_name, *columns):
        table = pq.read_table(f"{supplied_tables}/{table_name}.parquet")
        return list(zip(*(table[column].to_pylist() for column in columns)))

    return read_columns
