"""Reading zipped exports, checked against Python's zipfile on archives built here.

The archive contents below are made up for the test.
"""

import io
import zipfile

import pytest

from starfit.operators.ingest import parse_rating_lines, valid_lines
from starfit.sources import archives as zips


def make_zip(members: dict[str, bytes]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for name, data in members.items():
            zf.writestr(name, data)
    return buf.getvalue()


def corrupt_crc(content: bytes) -> bytes:
    """Flip one byte inside the first member's compressed data."""
    data = bytearray(content)
    header_len = 30 + int.from_bytes(data[26:28], "little") + int.from_bytes(data[28:30], "little")
    data[header_len + 2] ^= 0xFF
    return bytes(data)


GOOD_RATINGS = b"1::10::4::1000000000\n2::10::9::1000000000\r\n3::20::2.5::1000000001"
GOOD = make_zip({"export-1/README.txt": b"hello\n",
                 "export-1/ratings.dat": GOOD_RATINGS,
                 "export-1/movies.dat": "﻿10::Ten (1990)::Drama\n20::Twenty::\n".encode()})
NO_MOVIES = make_zip({"ratings.dat": b"5::30::5::1000000002\n\n"})
TRUNCATED = GOOD[: len(GOOD) // 2]
BAD_CRC = corrupt_crc(make_zip({"ratings.dat": b"7::70::3::1000000003\n" * 50}))

ARCHIVES = [("a-good.zip", GOOD), ("b-nomovies.zip", NO_MOVIES), ("c-cut.zip", TRUNCATED),
            ("d-crc.zip", BAD_CRC)]


@pytest.fixture(scope="module")
def archive_df(spark):
    return spark.createDataFrame(ARCHIVES, "archive_name string, content binary")


def brute_force_lines(content: bytes, file_name: str):
    try:
        zf = zipfile.ZipFile(io.BytesIO(content))
        member = next(i for i in zf.infolist()
                      if i.filename == file_name or i.filename.endswith("/" + file_name))
        data = zf.read(member)
    except (zipfile.BadZipFile, StopIteration, Exception):
        return None
    pieces = data.split(b"\n")
    if pieces and pieces[-1] == b"":
        pieces = pieces[:-1]
    return [p.decode("utf-8") for p in pieces]


def test_member_lines_match_zipfile(archive_df):
    out = zips.member_lines(archive_df, "ratings.dat")
    lines = {(r["archive_name"], r["line_no"]): r["line"] for r in zips.lines_of(out).collect()}
    status = {r["archive_name"]: r["status"] for r in zips.archive_status(out).collect()}
    assert status == {"a-good.zip": "ok", "b-nomovies.zip": "ok", "c-cut.zip": "not_a_zip",
                      "d-crc.zip": "corrupt_member"}
    expected = {}
    for name, content in ARCHIVES:
        got = brute_force_lines(content, "ratings.dat")
        if got is not None:
            expected.update({(name, i + 1): line for i, line in enumerate(got)})
    assert lines == expected


def test_missing_member_is_reported(archive_df):
    out = zips.member_lines(archive_df, "movies.dat")
    status = {r["archive_name"]: r["status"] for r in zips.archive_status(out).collect()}
    assert status["b-nomovies.zip"] == "missing_member"
    assert status["a-good.zip"] == "ok"


def test_typed_ratings_from_archives(archive_df):
    out = zips.member_lines(archive_df, "ratings.dat")
    typed = valid_lines(parse_rating_lines(zips.lines_of(out), ["archive_name", "line_no"]),
                        ["archive_name", "line_no"])
    got = sorted((r["archive_name"], r["line_no"], r["user_id"], r["rating"]) for r in typed.collect())
    assert got == [("a-good.zip", 1, 1, 4.0), ("a-good.zip", 3, 3, 2.5), ("b-nomovies.zip", 1, 5, 5.0)]


def test_inventory(archive_df):
    inv = {(r["archive_name"], r["member"]): (r["bytes"], r["lines"], r["ok"])
           for r in zips.inventory(archive_df).collect()}
    assert inv[("a-good.zip", "export-1/ratings.dat")] == (len(GOOD_RATINGS), 3, True)
    assert inv[("a-good.zip", "export-1/README.txt")] == (6, 1, True)
    assert inv[("b-nomovies.zip", "ratings.dat")] == (22, 2, True)
    assert inv[("c-cut.zip", None)] == (None, None, False)
    assert inv[("d-crc.zip", "ratings.dat")] == (None, None, False)
