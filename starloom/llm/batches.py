"""Apply Python functions to whole texts via Arrow UDFs, in slices of a few megabytes."""

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from starloom import llm
from starloom.llm.columns import with_struct_fields

SLICE_LENGTH = 2**21

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(llm)


def with_batch_columns(
    df: DataFrame,
    input_col: Column,
    output_ddl: str,
    make_batch_fn: Callable[[], Callable[[pa.Array], pa.StructArray | list[tuple]]],
) -> DataFrame:
    """Add the columns in ``output_ddl``, computed from a non-null string, binary or array column.

    ``make_batch_fn`` is called once per task and returns a function that maps a slice of the column
    to one record per value.
    """
    schema = DataType.fromDDL(output_ddl)
    arrow_type = to_arrow_type(schema)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_fn = make_batch_fn()
        for batch in batches:
            for batch_slice in _iter_slices(batch):
                yield pa.array(batch_fn(batch_slice), arrow_type)

    return with_struct_fields(df, arrow_udf(process_batches, schema)(input_col))


def _iter_slices(values: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive slices, ending each once its value lengths total ``SLICE_LENGTH`` or more."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    start = total_length = 0
    for end, length in enumerate(length_fn(values).to_pylist(), 1):
        total_length += length
        if total_length >= SLICE_LENGTH or end == len(values):
            yield values[start:end]
            start, total_length = end, 0
