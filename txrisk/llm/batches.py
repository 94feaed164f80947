"""Running NumPy and Arrow kernels inside Spark tasks, on batches of bounded size."""

import ctypes
import platform
from collections.abc import Callable, Iterator
from functools import wraps

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType
from pyspark.sql.pandas.types import to_arrow_type

from txrisk.functions.literals import quoted
from txrisk.storage.shipping import ship_package

_SLICE_BYTES = 2 * 1024 * 1024


def quoted_col(name: str) -> Column:
    """A column by its exact name, which may hold dots or spaces."""
    return F.col(quoted(name))


def text_or_empty(name: str) -> Column:
    """A text column in which null is the empty text."""
    return F.coalesce(quoted_col(name).cast("string"), F.lit(""))


def as_bytes(values: pa.Array) -> list[bytes]:
    """Texts as UTF-8, or binary values as they are. Null is empty."""
    return values.cast(pa.large_binary()).fill_null(b"").to_pylist()


def as_texts(values: pa.Array) -> list[str]:
    """Texts as Python strings. Null is empty, and bytes that are not UTF-8 become U+FFFD."""
    return [value.decode(errors="replace") for value in as_bytes(values)]


def apply_arrow_kernel(
    table: DataFrame,
    kernel: Callable[..., list | np.ndarray | pa.Array],
    result_type: str,
    *inputs: Column,
    slice_bytes: int = _SLICE_BYTES,
) -> Column:
    """A column of ``table`` that ``kernel`` computes from Arrow arrays of the ``inputs``.

    The kernel sees about ``slice_bytes`` of the first input, text or binary, at a time. Its working
    memory so follows from that and from the longest value, not from the size of Spark's batches.
    """
    ship_package(table.sparkSession)
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def run(*arrays: pa.Array) -> pa.Array:
        slice_of_row = (
            np.cumsum(pc.binary_length(arrays[0]).fill_null(0)) // slice_bytes
        )
        results = [
            pa.array(kernel(*(array[start:end] for array in arrays)), arrow_type)
            for start, end in runs(slice_of_row)
        ]
        return pa.concat_arrays(results) if results else pa.array([], arrow_type)

    run.__name__ = kernel.__name__
    return F.arrow_udf(run, spark_type)(*inputs)


def map_batches(
    table: DataFrame,
    kernel: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str | StructType,
) -> DataFrame:
    """``mapInArrow`` for a kernel of this package."""
    ship_package(table.sparkSession)
    return table.mapInArrow(kernel, schema)


def with_memory_release(
    kernel: Callable[[Iterator], Iterator],
) -> Callable[[Iterator], Iterator]:
    """Give the memory that a kernel has freed back to the system when its task ends.

    An executor has more Python workers than cores and uses them in turn. Allocators keep freed
    memory, so the idle workers would each hold on to much of what their largest task took.
    """

    @wraps(kernel)
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from kernel(batches)
        pa.default_memory_pool().release_unused()
        if platform.libc_ver()[0] == "glibc":
            ctypes.CDLL(None).malloc_trim(0)

    return run


def rebatch_by_key(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Recut batches that are sorted by a numeric ``key``, so that no group spans two tables."""
    held: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group = int(np.searchsorted(keys, keys[-1]))
        if last_group or (held and held[-1][key][-1].as_py() != keys[0]):
            yield pa.Table.from_batches([*held, batch[:last_group]])
            held = []
        held.append(batch[last_group:])
    if held:
        yield pa.Table.from_batches(held)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    return np.flatnonzero(np.r_[True, values[1:] != values[:-1]][: len(values)])


def runs(values: np.ndarray) -> list[tuple[int, int]]:
    """The start and end of each run of equal values."""
    starts = run_starts(values).tolist()
    return list(zip(starts, [*starts[1:], len(values)]))


def compute_offsets(values: list) -> np.ndarray:
    """Where each value starts when all are laid end to end, followed by their total length."""
    return np.cumsum([0, *map(len, values)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of all ranges ``[start, start + length)``, laid end to end."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(
        ends[-1] if len(ends) else 0
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers with the SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def random_uint64(seed: int, count: int) -> np.ndarray:
    """Pseudo-random 64-bit words that are the same on every machine and NumPy version."""
    steps = np.arange(1, count + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return splitmix64(steps + splitmix64(np.array([seed], np.uint64)))
