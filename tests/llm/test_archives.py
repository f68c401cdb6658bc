"""Archives against a direct calculation from the rows, and an exact round trip of payloads."""

import base64
import hashlib
import uuid

import pytest

from panelcraft.llm import warc

PAYLOADS = [b"", None, b"same", b"same", b"WARC/1.1\r\n\r\nnot a record\r\n\r\n", "é\n".encode(), b"\xff\x00raw", b"same",
            b"long " * 100_000]


@pytest.fixture
def archive(spark, tmp_path):
    def make(payloads, **options):
        rows = [(i + 5, f"http://x/{i}\r\nWARC-Type: no" if i % 2 else None, p) for i, p in enumerate(payloads)]
        records = spark.createDataFrame(rows, "record_id long, target_uri string, payload binary").repartition(3)
        path = str(tmp_path / uuid.uuid4().hex)
        warc.write_archives(records, path, **options)
        return {int(r.record_id): r for r in warc.read_archives(spark, path, with_payload=True).collect()}
    return make


@pytest.mark.parametrize("min_bytes", [0, 1, 5])
def test_equal_payloads_are_kept_once(archive, min_bytes):
    found = archive(PAYLOADS, min_bytes=min_bytes)
    assert len(found) == len(PAYLOADS)
    first = {}
    for i, payload in enumerate(PAYLOADS):
        payload, row = payload or b"", found[i + 5]
        original = first.setdefault(payload, i + 5) if len(payload) >= min_bytes else i + 5
        assert row.payload_bytes == len(payload)
        assert row.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if original == i + 5:
            assert (row.record_type, row.refers_to, row.payload) == ("response", None, payload)
        else:
            assert (row.record_type, int(row.refers_to), row.payload) == ("revisit", original, b"")


def test_empty_input(archive):
    assert archive([]) == {}
