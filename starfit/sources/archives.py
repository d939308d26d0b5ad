"""Reading zipped exports stored as rows of (archive_name, content bytes).

A zip is not splittable, so the unit of parallelism is the archive: each task
opens the archives of its partition with Python's ``zipfile`` inside
``mapInPandas`` and streams member lines out in bounded Arrow batches. The
lines then go through the same JVM-side parsers as dropped text files, so
validation and typing never run in Python.

Every archive yields a status row, so unreadable archives can be set aside
(quarantined) without a second pass over the bytes:

* ``ok``              - the archive opens and the member passed its CRC check;
* ``not_a_zip``       - the bytes do not open as a zip archive;
* ``missing_member``  - no member with the requested file name;
* ``corrupt_member``  - the member fails its integrity check.
"""

from __future__ import annotations

import io
import sys
import zipfile
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The readers below run inside Python workers. Shipping this module's code by
# value lets executors run them without the library installed on every node.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LINE_BATCH = 65536
CHUNK = 1 << 20

MEMBER_LINES_SCHEMA = "archive_name string, status string, line_no bigint, line string"
INVENTORY_SCHEMA = "archive_name string, member string, bytes bigint, lines bigint, ok boolean"


def _open_zip(content: bytes) -> zipfile.ZipFile | None:
    try:
        return zipfile.ZipFile(io.BytesIO(content))
    except (zipfile.BadZipFile, ValueError, OSError, EOFError):
        return None


def _find_member(zf: zipfile.ZipFile, file_name: str) -> zipfile.ZipInfo | None:
    """The first member named ``file_name`` or ending in ``/file_name``."""
    for info in zf.infolist():
        name = info.filename
        if name == file_name or name.endswith("/" + file_name):
            return info
    return None


def _scan_member(zf: zipfile.ZipFile, info: zipfile.ZipInfo) -> tuple[int, int] | None:
    """Read a member through once: (bytes, lines), or None if it is corrupt."""
    size = 0
    newlines = 0
    last = b""
    try:
        with zf.open(info) as fh:
            while True:
                chunk = fh.read(CHUNK)
                if not chunk:
                    break
                size += len(chunk)
                newlines += chunk.count(b"\n")
                last = chunk[-1:]
    except (zipfile.BadZipFile, EOFError, OSError, ValueError, NotImplementedError,
            RuntimeError, zlib.error):
        return None
    lines = newlines + (1 if size > 0 and last != b"\n" else 0)
    return size, lines


def _member_line_batches(archive_name: str, content: bytes,
                         file_name: str) -> Iterator[pd.DataFrame]:
    zf = _open_zip(content)
    if zf is None:
        yield pd.DataFrame({"archive_name": [archive_name], "status": ["not_a_zip"],
                            "line_no": [None], "line": [None]})
        return
    with zf:
        info = _find_member(zf, file_name)
        if info is None:
            status = "missing_member"
        elif _scan_member(zf, info) is None:
            status = "corrupt_member"
        else:
            status = "ok"
        yield pd.DataFrame({"archive_name": [archive_name], "status": [status],
                            "line_no": [None], "line": [None]})
        if status != "ok":
            return
        names: list[str] = []
        numbers: list[int] = []
        texts: list[str] = []
        line_no = 0
        with zf.open(info) as fh:
            for raw in fh:
                line_no += 1
                if raw.endswith(b"\n"):
                    raw = raw[:-1]
                names.append(archive_name)
                numbers.append(line_no)
                texts.append(raw.decode("utf-8", errors="replace"))
                if len(texts) >= LINE_BATCH:
                    yield pd.DataFrame({"archive_name": names, "status": "ok",
                                        "line_no": numbers, "line": texts})
                    names, numbers, texts = [], [], []
        if texts:
            yield pd.DataFrame({"archive_name": names, "status": "ok",
                                "line_no": numbers, "line": texts})


def member_lines(archives: DataFrame, file_name: str) -> DataFrame:
    """Lines of the member ``file_name`` of every archive, plus one status row each.

    Output columns: ``archive_name``, ``status``, ``line_no`` (1-based; null on
    the status row), ``line`` (text without its line feed; null on the status
    row). Text is UTF-8 cut at line feeds; an empty piece after the last line
    feed is not a line.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, content in zip(batch["archive_name"], batch["content"]):
                for out in _member_line_batches(name, bytes(content), file_name):
                    yield out.astype({"line_no": "Int64"})

    return (archives.select("archive_name", "content")
            .mapInPandas(run, MEMBER_LINES_SCHEMA))


def lines_of(member: DataFrame) -> DataFrame:
    """The text lines of a :func:`member_lines` result."""
    return (member.where(F.col("line_no").isNotNull())
            .select("archive_name", "line_no", "line"))


def archive_status(member: DataFrame) -> DataFrame:
    """One status row per archive of a :func:`member_lines` result."""
    return member.where(F.col("line_no").isNull()).select("archive_name", "status")


def inventory(archives: DataFrame) -> DataFrame:
    """Every member of every archive with its size, line count and integrity.

    An archive that does not open gives one row with null member, bytes and
    lines and ``ok`` false; a member that fails its CRC check has null bytes
    and lines and ``ok`` false.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for name, content in zip(batch["archive_name"], batch["content"]):
                zf = _open_zip(bytes(content))
                if zf is None:
                    rows.append((name, None, None, None, False))
                    continue
                with zf:
                    for info in zf.infolist():
                        scanned = _scan_member(zf, info)
                        if scanned is None:
                            rows.append((name, info.filename, None, None, False))
                        else:
                            rows.append((name, info.filename, scanned[0], scanned[1], True))
            if rows:
                out = pd.DataFrame(rows, columns=["archive_name", "member", "bytes", "lines", "ok"])
                yield out.astype({"bytes": "Int64", "lines": "Int64", "ok": bool})

    return archives.select("archive_name", "content").mapInPandas(run, INVENTORY_SCHEMA)
