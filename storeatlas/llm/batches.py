"""Apply vectorised functions to a DataFrame column in Arrow chunks of a few megabytes."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

CHUNK_BYTES = 4 * 2**20


def sanitized_text() -> Column:
    """Return the `text` column as valid UTF-8, with nulls replaced by empty strings."""
    return F.expr("coalesce(make_valid_utf8(string(text)), '')")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix `name` with underscores until it does not collide with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def map_column(
    df: DataFrame,
    column: Column,
    func: Callable[[pa.Array], Sequence],
    result_ddl: str,
    keep: Sequence[str | Column] = ("doc_id",),
) -> DataFrame:
    """Apply `func` to `column` and return the `keep` columns followed by those in `result_ddl`.

    `func` receives chunks of about `CHUNK_BYTES` and returns one array or list per result column.
    """
    keep_schema = df.select(*keep).schema
    result_schema = StructType.fromDDL(result_ddl)
    arrow_types = [to_arrow_type(field.dataType) for field in result_schema]
    temp_names = [f"_{i}" for i in range(len(keep_schema) + len(result_schema))]
    schema = StructType()
    for name, field in zip(temp_names, [*keep_schema, *result_schema]):
        schema.add(name, field.dataType)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk_slice in chunks(batch.columns[-1]):
                *passthrough, values = batch[chunk_slice].columns
                results = [
                    pa.array(data, dtype)
                    for data, dtype in zip(func(values), arrow_types)
                ]
                yield pa.record_batch([*passthrough, *results], names=temp_names)
            # Python workers are reused across tasks and would otherwise retain their peak memory.
            pa.default_memory_pool().release_unused()

    input_df = df.select(*keep, column).toDF(*temp_names[: len(keep_schema) + 1])
    return input_df.mapInArrow(map_batches, schema).toDF(
        *keep_schema.names, *result_schema.names
    )


def chunks(values: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices of strings or lists up to `max_bytes`; an oversized value gets its own slice."""
    offsets = get_offsets(values)
    if pa.types.is_list(values.type):
        offsets = offsets * values.type.value_type.byte_width
    start = 0
    while start < len(values):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def get_offsets(values: pa.Array) -> np.ndarray:
    """Return the buffer start offset of each string or list, followed by the final end offset."""
    is_large_type = values.type in (pa.large_string(), pa.large_binary())
    offsets = np.frombuffer(
        values.buffers()[1], np.int64 if is_large_type else np.int32
    )
    return offsets[values.offset : values.offset + len(values) + 1].astype(np.int64)


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated text bytes and each text's offsets into it."""
    offsets = get_offsets(texts)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def from_byte_buffer(
    data: np.ndarray, offsets: np.ndarray, dtype: pa.DataType
) -> pa.Array:
    """Build a string or binary array from `data` and `offsets`. Inverse of `to_byte_buffer`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(dtype, len(offsets) - 1, buffers)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert sizes to cumulative offsets starting at 0."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + size)` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace and return the flattened words and each text's word offsets."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_nonempty = np.diff(get_offsets(words)) > 0
    return (
        words.filter(is_nonempty),
        sizes_to_offsets(is_nonempty)[get_offsets(word_lists)],
    )
