"""Run user-defined Python functions on executors. An exception in user code fails the job."""

import pickle
from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from itertools import groupby, islice
from operator import itemgetter
from typing import Any

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, StructField, StructType

Record = dict[str, Any]

_ROWS_PER_BATCH = 4096

# Without nullable dtypes, pandas converts these types to float or object, but only in batches that contain nulls.
_NULLABLE_TYPES = {
    pa.int8(): pd.Int8Dtype(),
    pa.int16(): pd.Int16Dtype(),
    pa.int32(): pd.Int32Dtype(),
    pa.int64(): pd.Int64Dtype(),
    pa.bool_(): pd.BooleanDtype(),
}


def apply_python(
    df: DataFrame,
    func: Callable[..., pd.DataFrame],
    schema: str,
    /,
    *args: Any,
    **kwargs: Any,
) -> DataFrame:
    """Call ``func(batch, *args, **kwargs)`` on each pandas batch of ``df``.

    ``func`` must return a pandas DataFrame matching ``schema``. Column dtypes are consistent across batches.
    """
    output_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(output_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            result = func(
                batch.to_pandas(types_mapper=_NULLABLE_TYPES.get), *args, **kwargs
            )
            yield from pa.Table.from_pandas(
                result, arrow_schema, preserve_index=False
            ).to_batches()

    return df.mapInArrow(process_partition, output_schema)


def evaluate_groups(
    df: DataFrame,
    by: Sequence[str],
    judge: Callable[[Iterator[Record]], Record],
    schema: str,
) -> DataFrame:
    """Apply ``judge`` to each group and return one row per group, with the keys and the fields of ``schema``.

    ``judge`` is called once per group with all its rows, as dicts of the columns not in ``by``. Rows are
    read lazily, so memory use depends on what the function retains rather than on group size. Each group
    runs in a single task. To distribute a very large group across tasks, use :func:`map_reduce_groups`.
    """
    return _map_groups(df, by, judge, StructType.fromDDL(schema).fields)


def map_reduce_groups(
    df: DataFrame,
    by: Sequence[str],
    summarize: Callable[[Iterator[Record]], Any],
    merge: Callable[[Any, Any], Any],
    finalize: Callable[[Any], Record],
    schema: str,
    shares: int = 256,
) -> DataFrame:
    """Like :func:`evaluate_groups`, for computations that support partial aggregation.

    Every group, regardless of size, is salted by row hash into up to ``shares`` buckets. Each bucket is summarized,
    the partial results are merged in arbitrary order, and ``finalize`` converts the result to the group's row.
    """

    def compute_partial(records: Iterator[Record]) -> Record:
        return {"summary": pickle.dumps(summarize(records))}

    def merge_partials(records: Iterator[Record]) -> Record:
        return finalize(
            reduce(merge, (pickle.loads(record["summary"]) for record in records))
        )

    salted = df.withColumn("_share", pmod(xxhash64(*df.columns), shares))
    partials = _map_groups(
        salted, [*by, "_share"], compute_partial, [StructField("summary", BinaryType())]
    )
    return evaluate_groups(partials.drop("_share"), by, merge_partials, schema)


def _map_groups(
    df: DataFrame,
    by: Sequence[str],
    func: Callable[[Iterator[Record]], Record],
    fields: list[StructField],
) -> DataFrame:
    """Run a grouped map over sorted partitions, avoiding one Arrow batch for each of millions of small groups."""
    schema = StructType([*(df.schema[name] for name in by), *fields])
    arrow_schema = to_arrow_schema(schema)
    value_cols = [name for name in df.columns if name not in by]

    def iter_keyed_records(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[tuple, Record]]:
        for batch in batches:
            keys, values = (
                zip(*(_to_list(batch[name]) for name in names))
                for names in (by, value_cols)
            )
            yield from zip(keys, (dict(zip(value_cols, row)) for row in values))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        groups = groupby(iter_keyed_records(batches), itemgetter(0))
        results = (
            func(map(itemgetter(1), group)) | dict(zip(by, key))
            for key, group in groups
        )
        while chunk := list(islice(results, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    return (
        df.repartition(*by)
        .sortWithinPartitions(xxhash64(*by), *by)
        .mapInArrow(process_partition, schema)
    )


def _to_list(column: pa.Array) -> list:
    # For strings and null-free integers, converting through NumPy gives the same values and is much faster.
    use_numpy = pa.types.is_string(column.type) or (
        pa.types.is_integer(column.type) and not column.null_count
    )
    return (
        column.to_numpy(zero_copy_only=False).tolist()
        if use_numpy
        else column.to_pylist()
    )
