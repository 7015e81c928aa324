"""Decoder for the device message wire format.

A broker record's value is one Avro datum written without a container
header: 19 fields, each a union of null and string.  A field is the union
index as a zigzag varint (0 for null, 1 for string); a string then carries
its byte length as a zigzag varint and that many UTF-8 bytes.  Bytes after
the 19th field are ignored.

Spark has no built-in reader for bare Avro datums without the ``spark-avro``
package, so the decoder runs inside ``mapInArrow``: each Arrow batch is
decoded column-wise with numpy, one field position at a time across all
rows of the batch, so the Python cost is per batch and per field rather than
per record.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

# Field names of the wire message, in encoding order.
WIRE_FIELDS: tuple[str, ...] = (
    "deviceId", "deviceType", "apiKey", "productKey", "dateTime", "curMapType",
    "longitude", "latitude", "direction", "mnc", "lac", "cellid", "messageId",
    "dataType", "onLine", "alarm", "simNum", "version", "body",
)

_MAX_VARINT_BYTES = 10


def _read_varint(data: np.ndarray, pos: np.ndarray, end: np.ndarray, active: np.ndarray):
    """Read one zigzag varint at ``pos`` for the rows in ``active``.

    Returns (value, new position, ok).  ``ok`` is false where the varint runs
    past ``end`` or is longer than ten bytes.  One-byte varints (union
    branches, short lengths) take a single vectorized step.
    """
    n = pos.shape[0]
    raw = np.zeros(n, dtype=np.uint64)
    p = pos.copy()
    ok = active & (pos < end)
    idx = np.flatnonzero(ok)
    first = data[p[idx]]
    single = (first & 0x80) == 0
    one = idx[single]
    raw[one] = first[single]
    p[one] += 1
    multi = idx[~single]
    if multi.size:
        shift = np.zeros(multi.size, dtype=np.uint64)
        acc = np.zeros(multi.size, dtype=np.uint64)
        q = p[multi].copy()
        live = np.ones(multi.size, dtype=bool)
        good = np.zeros(multi.size, dtype=bool)
        for _ in range(_MAX_VARINT_BYTES):
            sel = np.flatnonzero(live)
            if sel.size == 0:
                break
            inside = q[sel] < end[multi[sel]]
            live[sel[~inside]] = False
            sel = sel[inside]
            b = data[q[sel]].astype(np.uint64)
            acc[sel] |= (b & np.uint64(0x7F)) << shift[sel]
            shift[sel] += np.uint64(7)
            q[sel] += 1
            done = sel[(b & np.uint64(0x80)) == 0]
            good[done] = True
            live[done] = False
        raw[multi] = acc
        p[multi] = q
        ok[multi[~good]] = False
    value = (raw >> np.uint64(1)).astype(np.int64) ^ -((raw & np.uint64(1)).astype(np.int64))
    return value, p, ok


def _binary_parts(values: pa.Array):
    """Offsets, data bytes and validity of a binary Arrow array."""
    if isinstance(values, pa.ChunkedArray):
        values = pa.concat_arrays(values.chunks) if values.num_chunks else pa.array([], pa.binary())
    n = len(values)
    bufs = values.buffers()
    off_type = np.int64 if pa.types.is_large_binary(values.type) else np.int32
    offsets = np.frombuffer(bufs[1], dtype=off_type)[values.offset: values.offset + n + 1] if n else np.zeros(1, off_type)
    offsets = offsets.astype(np.int64)
    data = np.frombuffer(bufs[2], dtype=np.uint8) if bufs[2] is not None else np.zeros(0, np.uint8)
    # rebase onto this array's own bytes, so a slice never touches its parent's
    data = data[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    valid = values.is_valid().to_numpy(zero_copy_only=False) if n else np.zeros(0, bool)
    return offsets, data, valid


def _gather(data: np.ndarray, starts: np.ndarray, lens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate ``data[starts[i]:starts[i]+lens[i]]`` for all rows."""
    offsets = np.zeros(lens.shape[0] + 1, dtype=np.int64)
    np.cumsum(lens, out=offsets[1:])
    total = int(offsets[-1])
    if total == 0:
        return offsets, np.zeros(0, np.uint8)
    idx = np.repeat(starts - offsets[:-1], lens) + np.arange(total, dtype=np.int64)
    return offsets, data[idx]


def _string_array(offsets: np.ndarray, buf: np.ndarray, present: np.ndarray) -> pa.Array:
    n = present.shape[0]
    validity = pa.py_buffer(np.packbits(present, bitorder="little"))
    return pa.Array.from_buffers(
        pa.string(), n,
        [validity, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(buf)],
        null_count=int(n - present.sum()),
    )


def _header_spans(fstart: np.ndarray, flen: np.ndarray, start: np.ndarray, ok: np.ndarray):
    """Start and length of the non-content bytes before each field of decoded rows.

    A field's header runs from the end of the previous field's content (or
    the start of the value) to the start of its own content: the branch
    byte, and for a string its length bytes.
    """
    prev_end = start[ok]
    starts, lens = [], []
    for f in range(fstart.shape[0]):
        content = fstart[f][ok]
        starts.append(prev_end)
        lens.append(content - prev_end)
        prev_end = content + np.maximum(flen[f][ok], 0)
    return np.concatenate(starts), np.concatenate(lens)


def _utf8_invalid_rows(offsets: np.ndarray, buf: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Rows among ``rows`` whose bytes are not valid UTF-8 (slow path)."""
    bad = []
    raw = buf.tobytes()
    for r in rows:
        try:
            raw[offsets[r]:offsets[r + 1]].decode("utf-8")
        except UnicodeDecodeError:
            bad.append(r)
    return np.asarray(bad, dtype=np.int64)


def decode_values(values: pa.Array, wanted: Sequence[str] = WIRE_FIELDS):
    """Decode a binary Arrow array of wire messages.

    Returns ``(decoded, columns)``: a boolean numpy array that is false for
    null, truncated or malformed values (bad union index, negative length,
    invalid UTF-8), and one Arrow string array per name in ``wanted``.  All
    fields of an undecodable value are null.
    """
    offsets, data, valid = _binary_parts(values)
    n = valid.shape[0]
    start = offsets[:-1]
    end = offsets[1:]
    ok = valid.copy()
    pos = start.copy()
    nf = len(WIRE_FIELDS)
    fstart = np.zeros((nf, n), dtype=np.int64)
    flen = np.full((nf, n), -1, dtype=np.int64)
    for f in range(nf):
        branch, after_branch, bok = _read_varint(data, pos, end, ok)
        ok &= bok
        is_null = ok & (branch == 0)
        is_str = ok & (branch == 1)
        ok &= is_null | is_str
        length, after_len, lok = _read_varint(data, after_branch, end, is_str)
        good = is_str & lok & (length >= 0) & (length <= end - after_len)  # no sum, which a huge length would overflow
        ok &= ~is_str | good
        fstart[f] = after_len
        flen[f] = np.where(good, length, -1)
        pos = np.where(is_null, after_branch, np.where(good, after_len + np.where(good, length, 0), pos))

    # Invalid UTF-8 in any field makes the record undecodable.  Validate each
    # whole value in one Arrow cast after zeroing every byte that is not
    # string content: the branch and length bytes before each field, the
    # bytes after the last field, and all bytes of undecodable values.  A
    # zero byte between two strings stops a multi-byte sequence from
    # spanning fields.
    masked = data.copy()
    head_start, head_len = _header_spans(fstart, flen, start, ok)
    for k in range(int(head_len.max()) if head_len.size else 0):
        masked[head_start[head_len > k] + k] = 0
    tail = np.where(ok, end - pos, 0)
    for r in np.flatnonzero(tail > 0):
        masked[pos[r]:end[r]] = 0
    for r in np.flatnonzero(~ok & valid):
        masked[start[r]:end[r]] = 0
    try:
        pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer(offsets.astype(np.int32)),
                                                pa.py_buffer(masked)]).cast(pa.string())
    except (pa.ArrowInvalid, UnicodeDecodeError):
        bad = _utf8_invalid_rows(offsets, masked, np.flatnonzero(ok))
        ok[bad] = False
    columns = []
    for name in wanted:
        f = WIRE_FIELDS.index(name)
        present = ok & (flen[f] >= 0)
        foff, fbuf = _gather(data, fstart[f], np.where(present, flen[f], 0))
        columns.append(_string_array(foff, fbuf, present))
    return ok, columns


# Largest slice of value bytes decoded at once, bounding the decoder's
# working memory whatever the message sizes.
MAX_SLICE_BYTES = 16 << 20


def _slices(batch: pa.RecordBatch, value_column: str, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """Consecutive row slices of ``batch`` holding at most ``max_bytes`` of values each."""
    values = batch.column(batch.schema.get_field_index(value_column))
    offsets, _, valid = _binary_parts(values)
    sizes = np.where(valid, np.diff(offsets), 0)
    if sizes.sum() <= max_bytes:
        yield batch
        return
    start, acc = 0, 0
    for i, size in enumerate(sizes.tolist()):
        if acc and acc + size > max_bytes:
            yield batch.slice(start, i - start)
            start, acc = i, 0
        acc += size
    yield batch.slice(start)


def decode_batches(batches: Iterable[pa.RecordBatch], keep: Sequence[str],
                   wanted: Sequence[str], value_column: str = "value",
                   max_slice_bytes: int = MAX_SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """``mapInArrow`` body: pass ``keep`` columns through and add the decoded fields.

    Output columns are ``keep``, then ``payload_bytes`` (byte length of the
    value, 0 when null), ``decoded`` and the ``wanted`` fields.  Each input
    batch is decoded in slices of at most ``max_slice_bytes`` of values.
    """
    for whole in batches:
        for batch in _slices(whole, value_column, max_slice_bytes):
            values = batch.column(batch.schema.get_field_index(value_column))
            decoded, cols = decode_values(values, wanted)
            offsets, _, valid = _binary_parts(values)
            sizes = np.where(valid, np.diff(offsets), 0).astype(np.int64)
            arrays = [batch.column(batch.schema.get_field_index(k)) for k in keep]
            arrays += [pa.array(sizes, pa.int64()), pa.array(decoded, pa.bool_())] + cols
            names = list(keep) + ["payload_bytes", "decoded"] + list(wanted)
            yield pa.RecordBatch.from_arrays(arrays, names=names)
