"""Header scans of codestream bytes built in the test (all headers here are made up for the test)."""

from __future__ import annotations

import datetime as dt
import os
import struct

import pytest

from rasterlake.plans import reads
from rasterlake.sources import codestreams as cs


def seg(marker: int, body: bytes) -> bytes:
    return struct.pack(">HH", marker, len(body) + 2) + body


def siz(width, height, comps, xo=0, yo=0, tw=None, th=None):
    body = struct.pack(">H", 0) + struct.pack(">8I", width + xo, height + yo, xo, yo, tw or width, th or height, 0, 0)
    body += struct.pack(">H", len(comps))
    for depth, signed, dx, dy in comps:
        body += bytes([(depth - 1) | (0x80 if signed else 0), dx, dy])
    return seg(0xFF51, body)


def cod(levels, progression=1, layers=1, xcb=4, ycb=4, transform=1):
    return seg(0xFF52, bytes([0, progression]) + struct.pack(">H", layers) + bytes([0, levels, xcb, ycb, 0, transform]))


def tlm(lengths, index_width=1, length_width=4):
    st = {0: 0, 1: 1, 2: 2}[index_width] << 4 | (1 << 6 if length_width == 4 else 0)
    body = bytes([0, st])
    for i, n in enumerate(lengths):
        body += i.to_bytes(index_width, "big") if index_width else b""
        body += n.to_bytes(length_width, "big")
    return seg(0xFF55, body)


def comment(data: bytes) -> bytes:
    return seg(0xFF64, struct.pack(">H", 1) + data)


SOC, SOT = b"\xff\x4f", b"\xff\x90"


def codestream(*segments: bytes, tail: bytes = b"\x00" * 10) -> bytes:
    return SOC + b"".join(segments) + SOT + tail


SCHEMA = "path string, modification_time timestamp, length bigint, content binary"


def _files(spark, files: dict[str, bytes]):
    now = dt.datetime(2026, 3, 1)
    return spark.createDataFrame([(p, now, len(b), bytearray(b)) for p, b in files.items()], SCHEMA)


def test_scan_reads_header_fields_and_quarantines_junk(spark):
    good = codestream(
        siz(97, 33, [(12, False, 1, 1), (12, False, 2, 2)], xo=3, yo=4),
        cod(2, progression=2, layers=3, xcb=3, ycb=5, transform=0),
        comment(b"decoy \xff\x55 inside a comment"),
        tlm([100, 200, 300]),
        tail=b"\x00" * 50 + b"trailing garbage",
    )
    no_index = codestream(siz(8, 8, [(8, True, 1, 1)]), cod(5))
    truncated = codestream(siz(8, 8, [(8, False, 1, 1)]), cod(5))[:30]
    files = {"good.j2c": good, "noindex.jph": no_index, "short.j2c": truncated, "junk.txt": b"hello", "empty": b""}
    accepted, rejected = cs.scan_codestreams(_files(spark, files))
    rows = {r.path: r for r in accepted.collect()}
    assert set(rows) == {"good.j2c", "noindex.jph"}
    g = rows["good.j2c"]
    assert (g.width, g.height, g.num_components, g.bit_depth, g.is_signed) == (97, 33, 2, 12, False)
    assert (g.levels, g.progression, g.layers, g.block_w, g.block_h, g.transform) == (2, "RPCL", 3, 32, 128, 0)
    assert g.tile_parts == [100, 200, 300]
    assert g.header_size == len(good) - len(SOT) - 50 - len(b"trailing garbage")
    assert g.has_atk is False
    n = rows["noindex.jph"]
    assert n.tile_parts is None and n.is_signed is True and n.bit_depth == 8
    bad = {r.path: r.reason for r in rejected.collect()}
    assert set(bad) == {"short.j2c", "junk.txt", "empty"}
    assert all(bad.values())


def test_size_header_components_and_byte_search_index(spark):
    decoy_first = codestream(
        siz(16, 16, [(8, False, 1, 1)] * 3), cod(2), comment(b"\xff\x55 decoy"), tlm([10, 20, 30])
    )
    clean = codestream(siz(16, 16, [(8, False, 1, 1)]), cod(2), tlm([10, 20, 30], index_width=0, length_width=2))
    files = _files(spark, {"decoy.j2c": decoy_first, "clean.j2c": clean})
    sizes = {r.path: r for r in cs.size_header(files).collect()}
    assert len(sizes["decoy.j2c"].components) == 3
    assert sizes["clean.j2c"].tile_size.w == 16
    index = {r.path: r for r in cs.tile_part_index(files).collect()}
    # A byte-scanning reader stops at the decoy in the comment and cannot use the index.
    assert index["decoy.j2c"].found is True and index["decoy.j2c"].usable is False
    assert index["clean.j2c"].usable is True and index["clean.j2c"].lengths == [10, 20, 30]


def test_container_pages_slice_extents_and_quarantine_bad_ones(spark):
    a = codestream(siz(40, 30, [(8, False, 1, 1)]), cod(3), tlm([1, 2, 3, 4]))
    b = codestream(siz(9, 7, [(16, True, 1, 1)] * 3), cod(1))
    # A made-up container: junk, codestream a at 1234, codestream b at 4096, junk after.
    blob = bytearray(b"\x00" * 6000)
    blob[1234:1234 + len(a)] = a
    blob[4096:4096 + len(b)] = b
    files = _files(spark, {"c.tif": bytes(blob)})
    pages = spark.createDataFrame(
        [
            ("c.tif", 0, 34712, 1234, len(a)),
            ("c.tif", 1, 34712, 4096, len(b)),
            ("c.tif", 1, 34712, 4096, len(b)),  # the same page listed twice
            ("c.tif", 2, 1, 0, 100),  # not a codestream page: skipped
            ("c.tif", 3, 34712, 5990, 50),  # runs past the end of the file
            ("c.tif", 4, 34712, 10, None),  # no length
            ("other.tif", 0, 34712, 0, 10),  # unknown file
            ("c.tif", 5, 34712, 0, 200),  # zeros, not a codestream
        ],
        "path string, page int, compression int, byte_offset bigint, nbytes bigint",
    )
    good, bad = cs.scan_extents(files, pages)
    rows = {r.page: r for r in good.collect()}
    assert set(rows) == {0, 1}
    assert (rows[0].width, rows[0].height, rows[0].levels, rows[0].tile_parts) == (40, 30, 3, [1, 2, 3, 4])
    assert (rows[1].num_components, rows[1].bit_depth, rows[1].is_signed) == (3, 16, True)
    assert {(r.path, r.page) for r in bad.collect()} == {("c.tif", 3), ("c.tif", 4), ("other.tif", 0), ("c.tif", 5)}


def kernel(number, steps, form=0, reversible=True, first=0, symmetric=True):
    """Kernel segment; ``steps`` are (exponent, residue, coefficients)."""
    code = "bhfd"[form]
    flags = number | form << 8 | symmetric << 11 | reversible << 12 | first << 13
    body = struct.pack(">H", flags) + (b"" if reversible else struct.pack(f">{code}", 1)) + bytes([len(steps)])
    for exponent, residue, coefs in steps:
        body += b"" if symmetric else b"\x01"
        body += bytes([exponent]) + struct.pack(f">{code}", residue) if reversible else b""
        body += bytes([len(coefs)]) + b"".join(struct.pack(f">{code}", c) for c in coefs)
    return seg(0xFF79, body)


def test_headers_of_any_size_and_all_index_segments_are_read(spark):
    parts = [tlm([30, 40]), tlm([10, 20])]
    parts[0] = parts[0][:4] + b"\x01" + parts[0][5:]  # the second index segment comes first
    size, coding = siz(16, 16, [(8, False, 1, 1)]), cod(3)
    made = {
        "long.j2c": codestream(size, comment(b"\xff\x90" * 30_000), comment(b"x" * 60_000), coding, *parts),
        "many.j2c": codestream(size, *[comment(b"c")] * 300, coding, *parts),
        "endless.j2c": SOC + comment(b"") * 500,
    }
    good, bad = cs.scan_codestreams(_files(spark, made))
    rows = {r.path: r for r in good.collect()}
    assert set(rows) == {"long.j2c", "many.j2c"}
    for path, row in rows.items():
        assert row.tile_parts == [10, 20, 30, 40] and row.levels == 3
        assert row.header_size == len(made[path]) - len(SOT) - 10
    assert [r.reason for r in bad.collect()] == ["truncated"]


def test_lifting_kernels_are_decoded_from_headers(spark):
    size = siz(16, 16, [(8, False, 1, 1)])
    idle, live = [(0, 0, [0]), (1, 1, [-1, -1])], [(2, 2, [1, 1]), (1, 1, [-1, -1])]
    made = {
        "idle": codestream(size, kernel(7, live), kernel(5, idle), cod(2, transform=5)),
        "live": codestream(kernel(5, live, form=1, symmetric=False), size, cod(2, transform=5)),
        "one": codestream(size, kernel(2, [(0, 0, [-1])], first=1), cod(2, transform=2)),
        "float": codestream(size, kernel(3, [(None, None, [0.5, -0.25])], form=3, reversible=False), cod(1, transform=3)),
        "cut": codestream(size, seg(0xFF79, kernel(5, idle)[4:-1]), cod(2, transform=5)),
        "unnamed": codestream(size, kernel(4, idle), cod(2, transform=5)),
        "standard": codestream(size, cod(2, transform=1)),
        "broken": codestream(size, cod(2))[:20],
    }
    headers = spark.createDataFrame([(p, bytearray(b)) for p, b in made.items()], "path string, header binary")
    rows = {r.path: r for r in cs.file_kernels(headers).collect()}
    assert set(rows) == set(made) - {"broken"}
    assert {p: r.predict_only for p, r in rows.items()} == {
        "idle": True, "live": False, "one": True, "float": False, "cut": None, "unnamed": None, "standard": False
    }
    assert [tuple(s) for s in rows["idle"].steps] == [("update", 0, 0.0, [0.0]), ("predict", 1, 1.0, [-1.0, -1.0])]
    assert [tuple(s) for s in rows["one"].steps] == [("predict", 0, 0.0, [-1.0])]
    assert [tuple(s) for s in rows["float"].steps] == [("update", None, None, [0.5, -0.25])]
    coded = {r.path: r for r in cs.coding_header(_files(spark, made)).collect()}
    assert coded["idle"].kernel.predict_only is True and coded["standard"].kernel is None
    assert coded["idle"].cod.levels == 2 and coded["idle"].cod.precincts is None


def test_the_same_codestream_is_planned_alike_wherever_it_lies(spark):
    one = codestream(siz(40, 30, [(16, True, 1, 1)]), cod(3), tlm([100, 200, 300, 70_000]), tail=b"\x00" * 70_600)
    blob = bytearray(200_000)
    for at in (1234, 80_000):
        blob[at : at + len(one)] = one
    files = _files(spark, {"bare.j2c": one, "c.tif": bytes(blob), "junk": b"junk"})
    pages = spark.createDataFrame(
        [("c.tif", i, 34712, at, len(one)) for i, at in enumerate((1234, 80_000, 190_000, 5))]
        + [("c.tif", 9, 1, 0, 5), ("gone.tif", 0, 34712, 0, 5)],
        "path string, page int, compression int, byte_offset bigint, nbytes bigint",
    )
    entries = cs.archive_entries(files, pages)
    listed = {(r.path, r.page): r for r in cs.inventory(entries).collect()}
    assert {k: r.status for k, r in listed.items()} == {
        ("bare.j2c", None): "ok", ("junk", None): "not_codestream", ("c.tif", 0): "ok", ("c.tif", 1): "ok",
        ("c.tif", 2): "bad_extent", ("c.tif", 3): "not_codestream", ("gone.tif", 0): "bad_extent",
    }
    assert listed["c.tif", 1].dtype == "int16" and listed["junk", None].levels is None
    ok = cs.with_found_index(entries.filter("status = 'ok'"), "extent")
    plans = {}
    for r in reads.plan_from_headers(ok, "extent").collect():
        plans.setdefault((r.path, r.start), {})[r.level] = (r.nbytes_to_read, r.whole_read, r.reads)
    head = len(one) - 70_600 - 2
    wanted = {3: (head + 100, False, 1), 2: (head + 300, False, 1), 1: (head + 600, False, 1), 0: (head + 70_600, False, 2)}
    assert plans == {("bare.j2c", 0): wanted, ("c.tif", 1234): wanted, ("c.tif", 80_000): wanted}


def test_page_scan_moves_no_file_bodies(spark, small):
    files, pages = (spark.read.parquet(f"{small}/{t}.parquet") for t in ("codestreams", "container_pages"))
    plan = cs.scan_pages(files, pages)._jdf.queryExecution().executedPlan().toString()
    shuffled = [line for line in plan.splitlines() if "Exchange" in line]
    assert shuffled and not any("content" in plan.splitlines()[plan.splitlines().index(line) + 1] for line in shuffled)


def test_images_beyond_the_catalogue_and_endless_headers_stop_no_scan(spark):
    wide, gray = (1 << 32) - 1, [(8, False, 1, 1)]
    files = _files(spark, {
        "wide.j2c": codestream(siz(wide, 5, gray), cod(2)),
        "tall.j2c": codestream(siz(5, 1 << 31, gray), cod(2)),
        "largest.j2c": codestream(siz((1 << 31) - 1, 5, gray), cod(2)),
        "endless.j2c": codestream(siz(4, 5, gray), *[comment(b"")] * 2000, cod(3), tail=b"\0" * 5_000_000),
        "cut.j2c": SOC + siz(4, 5, gray) + comment(b"") * 2000,
    })
    good, bad = cs.scan_codestreams(files)
    assert {r.path: (r.width, r.levels) for r in good.collect()} == {
        "largest.j2c": ((1 << 31) - 1, 2), "endless.j2c": (4, 3)
    }
    assert {r.path: r.reason for r in bad.collect()} == {
        "wide.j2c": "too_large", "tall.j2c": "too_large", "cut.j2c": "truncated"
    }
    assert {r.path: r.width for r in cs.size_header(files).collect()}["wide.j2c"] == wide


def test_reduced_codestreams_are_cut_after_the_parts_they_need(spark):
    head = [siz(40, 30, [(8, False, 1, 1)]), cod(2)]
    indexed = codestream(*head, tlm([20, 30, 50]), tail=b"\1" * 98)
    plain = codestream(*head, tail=b"\1" * 98)
    files = _files(spark, {"a.j2c": indexed, "b.j2c": plain, "c.tif": b"II" + indexed})
    pages = spark.createDataFrame(
        [("c.tif", 0, 34712, 2, len(indexed))], "path string, page int, compression int, byte_offset bigint, nbytes bigint"
    )
    entries = cs.with_found_index(cs.archive_entries(files, pages), "extent")
    start = indexed.index(SOT)
    for level, parts in ((0, 100), (1, 50), (7, 20)):
        cut = {r.path: r for r in reads.cut_codestreams(entries, "extent", level).collect()}
        assert cut["a.j2c"].content == cut["c.tif"].content == indexed[: start + parts] + b"\xff\xd9"
        assert cut["b.j2c"].content == plain[:-2] + b"\xff\xd9" and cut["b.j2c"].whole_read
        assert cut["a.j2c"].level == min(level, 2)
