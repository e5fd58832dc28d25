"""Direct file access to the landing zone, mostly from within Spark tasks.

Spark's file sources are a poor fit for uploads: they skip names starting with ``_`` or ``.``, fail the whole
job on a single corrupt file, and cannot stop after a file's first line. Uploads are therefore opened with
Arrow, which supports local and mounted directories, HDFS, S3, GCS and Azure.
"""

import posixpath
import re
import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A directory with this suffix represents one multipart file. Its parts hold complete lines and are ordered by name.
PARTS_SUFFIX = ".in-pieces"

CODECS = {".gz": "gzip", ".deflate": "gzip", ".bz2": "bz2", ".zst": "zstd"}

READ_ERRORS = (OSError, pa.ArrowException)

_SMALL_READ_BYTES = 2**16
_LARGE_READ_BYTES = 2**21
_REMOTE_URI_PATTERN = re.compile(
    r"(?!file:)([a-z][a-z0-9+.-]*)://([^/]*)/?(.*)", re.DOTALL
)
_NON_BLANK_LINE_PATTERN = re.compile(rb"^ *[^ \n].*", re.MULTILINE)
_UTF8_BOM = "\N{ZERO WIDTH NO-BREAK SPACE}".encode()


class FilePart(NamedTuple):
    """A physical file whose records start after ``skip`` bytes. ``version`` changes if the file is overwritten."""

    path: str
    size: int
    version: str
    skip: int


def _get_file_version(info: fs.FileInfo) -> str:
    return f"{info.size} {info.mtime_ns}"


def _infer_codec(path: str) -> str | None:
    return CODECS.get(posixpath.splitext(path)[1])


def _iter_line_blocks(
    stream: pa.NativeFile, chunk_size: int, limit: float = float("inf")
) -> Iterator[bytes]:
    """Yield up to ``limit`` bytes in line-aligned blocks, replacing each carriage return with a line feed."""
    pending_chunks = []
    while block := stream.read(min(chunk_size, limit)):
        limit -= len(block)
        complete_lines, newline, remainder = block.replace(b"\r", b"\n").rpartition(
            b"\n"
        )
        if newline:
            yield b"".join([*pending_chunks, complete_lines, newline])
            pending_chunks = []
        pending_chunks.append(remainder)
    yield b"".join(pending_chunks)


def _split_lines(block: bytes) -> pa.BinaryArray:
    newline_indices = np.flatnonzero(np.frombuffer(block, np.uint8) == ord("\n"))
    data = block.replace(b"\n", b"")
    offsets = np.concatenate(
        [[0], newline_indices - np.arange(len(newline_indices)), [len(data)]]
    ).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


def _find_line_start(file: pa.NativeFile, offset: int, file_size: int) -> int:
    """Return the byte position of the first line that starts at or after ``offset``."""
    if not 0 < offset < file_size:
        return min(offset, file_size)
    file.seek(offset - 1)
    return min(
        offset
        + len(next(_iter_line_blocks(file, _SMALL_READ_BYTES)).partition(b"\n")[0]),
        file_size,
    )


class FileSystemPool:
    """Opens files by their full, literal paths, caching one connection per filesystem."""

    def __init__(self) -> None:
        self._connections: dict[str, tuple[fs.FileSystem, str]] = {}

    def locate(self, path: str) -> tuple[fs.FileSystem, str]:
        if not (uri_match := _REMOTE_URI_PATTERN.fullmatch(path)):
            return fs.LocalFileSystem(), re.sub("^file:(//)?", "", path)
        scheme, authority, relative_path = uri_match.groups()
        base_uri = f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
        if base_uri not in self._connections:
            self._connections[base_uri] = fs.FileSystem.from_uri(base_uri)
        filesystem, root = self._connections[base_uri]
        return filesystem, f"{root.rstrip('/')}/{relative_path}"

    def open(self, path: str) -> pa.NativeFile:
        """Open an input stream, decompressing it if the file extension maps to a codec."""
        filesystem, fs_path = self.locate(path)
        return filesystem.open_input_stream(fs_path, compression=_infer_codec(path))

    def create(self, path: str) -> pa.NativeFile:
        filesystem, fs_path = self.locate(path)
        filesystem.create_dir(posixpath.dirname(fs_path))
        return filesystem.open_output_stream(fs_path, compression=None)

    def files_below(self, path: str) -> Iterator[str]:
        """Yield the file at ``path``, or recursively list all files under it, regardless of name.

        The checksum sidecar files that Hadoop writes next to local files are excluded.
        """
        filesystem, fs_path = self.locate(path)
        if filesystem.get_file_info(fs_path).type != fs.FileType.Directory:
            self.pieces(path)
            yield path
            return
        entries = filesystem.get_file_info(fs.FileSelector(fs_path))
        checksum_names = {f".{entry.base_name}.crc" for entry in entries}
        for entry in (
            entry for entry in entries if entry.base_name not in checksum_names
        ):
            child_path = f"{path.rstrip('/')}/{entry.base_name}"
            if entry.type != fs.FileType.Directory:
                yield child_path
            elif child_path.endswith(PARTS_SUFFIX):
                yield child_path.removesuffix(PARTS_SUFFIX)
            else:
                yield from self.files_below(child_path)

    def pieces(self, path: str) -> list[FilePart]:
        """Return the physical parts of a file. Raises ``FileNotFoundError`` if it does not exist."""
        filesystem, fs_path = self.locate(path)
        if (info := filesystem.get_file_info(fs_path)).is_file:
            return [FilePart(path, info.size, _get_file_version(info), 0)]
        if (
            filesystem.get_file_info(fs_path + PARTS_SUFFIX).type
            != fs.FileType.Directory
        ):
            raise FileNotFoundError(f"There is no file at {path}")
        entries = filesystem.get_file_info(fs.FileSelector(fs_path + PARTS_SUFFIX))
        return sorted(
            FilePart(
                f"{path}{PARTS_SUFFIX}/{info.base_name}",
                info.size,
                _get_file_version(info),
                0,
            )
            for info in entries
        )

    def header(
        self, path: str, verify: bool = False
    ) -> tuple[bytes | None, list[FilePart]]:
        """Return the first non-blank line and the parts holding the records. Raises one of ``READ_ERRORS`` on failure.

        An uncompressed file is only read up to the header, unless ``verify`` is set. A compressed file is always
        read in full, since corruption may only be detectable at the end.
        """
        parts = self.pieces(path)
        for part in parts:
            if verify or _infer_codec(part.path):
                with self.open(part.path) as stream:
                    while stream.read(_LARGE_READ_BYTES):
                        pass
        for index, part in enumerate(parts):
            with self.open(part.path) as stream:
                bytes_read = 0
                for block in _iter_line_blocks(stream, _SMALL_READ_BYTES):
                    text = (
                        block if index or bytes_read else block.removeprefix(_UTF8_BOM)
                    )
                    bytes_read += len(block)
                    if match := _NON_BLANK_LINE_PATTERN.search(text):
                        return match[0], [
                            part._replace(skip=bytes_read - len(text) + match.end()),
                            *parts[index + 1 :],
                        ]
        return None, []

    def records(self, part: FilePart, start: int, end: int) -> Iterator[pa.BinaryArray]:
        """Yield batches of the data lines starting in byte range ``[start, end)``, or of all of them if compressed."""
        filesystem, fs_path = self.locate(part.path)
        with (
            self.open(part.path)
            if _infer_codec(part.path)
            else filesystem.open_input_file(fs_path)
        ) as file:
            if _infer_codec(part.path):
                file.read(part.skip)
                blocks = _iter_line_blocks(file, _LARGE_READ_BYTES)
            else:
                start, end = (
                    _find_line_start(file, max(offset, part.skip), part.size)
                    for offset in (start, end)
                )
                file.seek(start)
                blocks = _iter_line_blocks(file, _LARGE_READ_BYTES, end - start)
            yield from map(_split_lines, blocks)
        if _get_file_version(filesystem.get_file_info(fs_path)) != part.version:
            raise OSError(f"File {part.path} changed while it was being read")
