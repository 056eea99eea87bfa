"""Arrow text columns as NumPy bytes, and compact arrays in binary columns."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Byte values of space, tab, line feed, vertical tab, form feed and carriage return.
SPACE_BYTES = b" \t\n\x0b\x0c\r"
IS_SPACE = np.isin(np.arange(256), np.frombuffer(SPACE_BYTES, np.uint8))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column and the offset at which each text starts, with the end added."""
    texts = pc.fill_null(texts, "") if texts.null_count else texts
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, (offsets - offsets[0]).astype(np.int64)


def cut(data: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Binary values from each start to the next one; the last ends with ``data``."""
    ends = np.append(starts, len(data)).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(data)])


def lower_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Words between white space, A-Z in lower case, and the row each word is from."""
    data, offsets = text_bytes(pc.ascii_lower(pc.fill_null(texts, "")))
    space = IS_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[1:-1] = space[1:] != space[:-1]
    edge[offsets] = True
    starts = np.flatnonzero(edge[:-1])
    word = ~space[starts]
    rows = np.searchsorted(offsets, starts[word], side="right") - 1
    return cut(data, starts).filter(pa.array(word)), rows


def byte_slices(batch: pa.RecordBatch, column: str, most: int, rows: int = 1 << 16):
    """Cut a batch into runs of rows that hold about ``most`` bytes of text at the most (one row at least)."""
    ends = text_bytes(batch.column(column))[1][1:]
    at = 0
    while at < batch.num_rows:
        before = ends[at - 1] if at else 0
        stop = min(max(int(np.searchsorted(ends, before + most, side="right")), at + 1), at + rows)
        yield batch.slice(at, stop - at)
        at = stop


def pack(values: np.ndarray) -> bytes:
    """An array as bytes: a letter for its type, then its values; unsigned integers take the least width."""
    if values.dtype.kind in "iu" and len(values) and values.min() >= 0:
        values = values.astype(np.min_scalar_type(values.max()))
    return values.dtype.char.encode() + values.tobytes()


def unpack(data: bytes) -> np.ndarray:
    """The array that :func:`pack` wrote."""
    return np.frombuffer(data, chr(data[0]), offset=1)


def pack_table(table: pa.Table | pa.RecordBatch) -> bytes:
    """A table as compressed bytes."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write(table)
    return sink.getvalue().to_pybytes()


def unpack_table(data: bytes) -> pa.Table:
    return pa.ipc.open_stream(data).read_all()
