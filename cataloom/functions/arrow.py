"""Turns a small Python function of one value into an Arrow-batched column function."""

import sys
from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type


def make_arrow_udf(
    function: Callable[..., Any],
    result_type: pa.DataType,
    *fixed: Any,
    movable: bool = False
) -> Callable[[Column | str], Column]:
    """A UDF that calls ``function(value, *fixed)`` once per distinct non-null value of a batch.

    The function travels inside the plan, so executors need not have this package installed.
    The call is marked nondeterministic only to keep the optimizer from copying it into
    filters, which would parse every value twice. That also keeps filters from moving below the
    call; a ``movable`` one is not marked.
    """
    cloudpickle.register_pickle_by_value(sys.modules[function.__module__])

    def apply(values: pa.Array) -> pa.Array:
        coded = values.dictionary_encode()
        results = [function(value, *fixed) for value in coded.dictionary.to_pylist()]
        return pa.array(results, result_type).take(coded.indices)

    apply.__name__ = function.__name__.lstrip("_")
    udf = arrow_udf(apply, from_arrow_type(result_type))
    return udf if movable else udf.asNondeterministic()
