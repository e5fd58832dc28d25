"""Tests for reading individual landing zone files without Spark."""

import gzip
import re

from hypothesis import given
from hypothesis import strategies as st

from depotlake.sources.landing import FileSystemPool

BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"


@given(
    text=st.text(f"ab ä\t\r\n{BOM}", max_size=40),
    split_bytes=st.integers(1, 12),
    packed=st.booleans(),
)
def test_reads_each_line_once_regardless_of_split_boundaries(
    tmp_path_factory, text, split_bytes, packed
):
    path = tmp_path_factory.getbasetemp() / ("upload.gz" if packed else "upload")
    path.write_bytes(gzip.compress(text.encode()) if packed else text.encode())
    fs_pool = FileSystemPool()

    header, file_parts = fs_pool.header(str(path))
    splits = [
        (part, start)
        for part in file_parts
        for start in ([0] if packed else range(0, part.size, split_bytes))
    ]
    batches = [
        batch
        for part, start in splits
        for batch in fs_pool.records(part, start, start + split_bytes)
    ]
    actual_lines = [
        header or b"",
        *(line for batch in batches for line in batch.to_pylist()),
    ]

    expected = [
        line for line in re.split("[\r\n]", text.removeprefix(BOM)) if line.strip(" ")
    ]
    assert [line.decode() for line in actual_lines if line.strip(b" ")] == expected


def test_reads_long_header_after_many_blank_lines(tmp_path):
    header = b"name," * 100_000
    (tmp_path / "upload").write_bytes(b"  \n" * 100_000 + header + b"\nrecord")
    actual_header, [part] = FileSystemPool().header(str(tmp_path / "upload"))
    assert actual_header == header and part.size - part.skip == len(b"\nrecord")
