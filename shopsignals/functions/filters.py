"""Column expressions for handling null and empty values."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import col, when


def all_not_null(*column_names: str) -> Column:
    """Test that all columns are non-null. Unlike ``dropna``, this predicate is pushed down to the Parquet scan."""
    return reduce(operator.and_, (col(name).isNotNull() for name in column_names))


def null_if_empty(column_name: str) -> Column:
    return when(col(column_name) != "", col(column_name))
