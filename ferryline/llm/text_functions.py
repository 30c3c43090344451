"""Helpers for applying Python functions to text columns."""

from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

TextFunction = Callable[[str], Any]


class MemoCache(dict):
    """Memoization cache for a single-argument function, cleared when it reaches ``capacity`` entries."""

    def __init__(self, func: Callable, capacity: int = 400_000):
        self._function, self._capacity = func, capacity

    def __missing__(self, key: Any) -> Any:
        if len(self) >= self._capacity:
            self.clear()
        result = self[key] = self._function(key)
        return result


def map_text(
    text_col: Column | str, func: TextFunction, return_type: pa.DataType
) -> Column:
    """Apply ``func`` to each value of a text column, treating null as an empty string.

    Values arrive in Arrow batches and are converted to Python strings one at a time.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([func(text.as_py() or "") for text in texts], return_type)

    return arrow_udf(apply, from_arrow_type(return_type))(text_col)


def lazy_init_per_worker(
    spark: SparkSession, factory: Callable[..., TextFunction], *model_args: Any
) -> TextFunction:
    """Return a function that is built by ``factory(*model_args)`` on first use in each worker.

    ``model_args`` are broadcast, so their size must be bounded. Python workers cache broadcast values
    across tasks, so the function and its memoized results are reused too.
    """
    broadcast_state = spark.sparkContext.broadcast({"model": model_args})

    def wrapper(text: str) -> Any:
        worker_state = broadcast_state.value
        if "function" not in worker_state:
            worker_state["function"] = factory(*worker_state["model"])
        return worker_state["function"](text)

    return wrapper
