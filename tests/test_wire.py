"""The vectorized wire decoder against a per-record decoder."""

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

from devpulse.sources.wire import WIRE_FIELDS, decode_values
from tests import model
from tests.wire_fixtures import encode_message

GOLDEN = [
    ("02046431 0000 02047041 020832303030 0000000000000000 0206677073 0000000000", True),
    ("02046431 0000 02047041 020832303030 0000000000000000 0206677073 0000000000 ff", True),
    ("02046431 0000 02047041 0200 0000000000000000 0206677073 0000000000", True),
    ("00000000000000000000000000000000000000", True),
    ("020464", False),
    ("04", False),
]


def _check(values):
    ok, cols = decode_values(pa.array(values, pa.binary()))
    for i, v in enumerate(values):
        expected = model.decode(v)
        assert bool(ok[i]) == (expected is not None), (i, v)
        got = [c[i].as_py() for c in cols]
        assert got == (expected or [None] * len(WIRE_FIELDS)), (i, v)


def test_golden_vectors():
    values = [bytes.fromhex(h.replace(" ", "")) for h, _ in GOLDEN] + [None]
    ok, cols = decode_values(pa.array(values, pa.binary()))
    assert ok.tolist() == [g for _, g in GOLDEN] + [False]
    assert cols[0][0].as_py() == "d1" and cols[3][0].as_py() == "pA"
    assert cols[4][0].as_py() == "2000" and cols[13][0].as_py() == "gps"
    assert cols[4][2].as_py() == ""
    _check(values)


def test_invalid_utf8_and_multibyte_lengths():
    values = [
        bytes.fromhex("0202ff" + "00" * 18),                 # invalid byte
        bytes.fromhex("0204c3a9" + "00" * 18),               # valid two-byte character
        bytes.fromhex("0202c3" + "0202a9" + "00" * 17),      # halves split over two fields
        encode_message(deviceId="x" * 300, body="é" * 5000),  # multi-byte varint lengths
        bytes.fromhex("0201" + "00" * 18),                   # negative length
        bytes.fromhex("80" * 11),                            # varint longer than ten bytes
    ]
    _check(values)


def varint(value: int) -> bytes:
    out = bytearray()
    while value > 0x7F:
        out.append(value & 0x7F | 0x80)
        value >>= 7
    return bytes([*out, value])


@settings(max_examples=200, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 18), st.integers(2**56, 2**70 - 1), st.binary(max_size=20)), min_size=1, max_size=8))
def test_huge_lengths_spoil_their_own_record_only(lengths):
    good = encode_message(deviceId="d", body="after the bad one")
    _check([v for fields, length, tail in lengths for v in (b"\0" * fields + b"\2" + varint(length) + tail, good)])


def test_matches_per_record_decoder_on_stored_payloads(data_dir):
    for folder in ("sf0.01", "odd"):
        values = pq.read_table(f"{data_dir}/{folder}/payloads.parquet").column("value").to_pylist()
        _check(values)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.one_of(st.none(), st.binary(max_size=60)), max_size=30))
def test_random_bytes(values):
    _check(values)


@settings(max_examples=100, deadline=None)
@given(st.lists(st.dictionaries(st.sampled_from(WIRE_FIELDS), st.text(max_size=40)), max_size=20),
       st.binary(max_size=3))
def test_encoded_messages(messages, tail):
    _check([encode_message(**m) + tail for m in messages])


def test_sliced_decoding_equals_whole_batches(data_dir):
    from devpulse.sources.wire import decode_batches

    table = pq.read_table(f"{data_dir}/odd/payloads.parquet").slice(100, 3000)
    batch = table.combine_chunks().to_batches()[0]
    keep = ["topic", "part_no", "msg_offset"]
    whole = pa.Table.from_batches(list(decode_batches([batch], keep, WIRE_FIELDS)))
    sliced = pa.Table.from_batches(list(decode_batches([batch], keep, WIRE_FIELDS, max_slice_bytes=4096)))
    assert sliced.num_rows == whole.num_rows == batch.num_rows
    assert sliced.equals(whole)
    _check(batch.column(batch.schema.get_field_index("value")).slice(7, 500).to_pylist())
    ok, cols = decode_values(batch.column(batch.schema.get_field_index("value")).slice(7, 500))
    assert [c.as_py() for c in cols[0]] == [(model.decode(v) or [None])[0] for v in
                                            batch.column(batch.schema.get_field_index("value")).slice(7, 500).to_pylist()]
