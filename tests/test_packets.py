"""Packet order against a walk over every position of small reference grids."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from rasterlake.operators.packets import PACKET_KEYS, packet_order

SCHEMA = """image_id bigint, height int, width int, num_components int, image_offset struct<x int, y int>,
    tile_size struct<w int, h int>, tile_offset struct<x int, y int>, downsampling array<struct<dx int, dy int>>,
    cod struct<levels int, progression string, layers int, precincts array<struct<w int, h int>>>"""


def _walk(image):
    """Packets of one image in order, found by visiting positions one by one."""
    _, height, width, n, (ox, oy), (tw, th), (tx, ty), sampling, (levels, progression, layers, precincts) = image
    out, tile = [], 0
    for top in range(ty, oy + height, th):
        for left in range(tx, ox + width, tw):
            x0, x1, y0, y1 = max(left, ox), min(left + tw, ox + width), max(top, oy), min(top + th, oy + height)
            found, following = [], defaultdict(int)

            def starts(at, begin, apart, side):
                low = -(-begin // apart)
                return at % (apart * side) == 0 or (at == begin and low % side != 0)

            for y in range(y0, y1):
                for x in range(x0, x1):
                    for c in range(n):
                        for r in range(levels + 1):
                            dx, dy = (d << (levels - r) for d in (sampling[c] if sampling else (1, 1)))
                            w, h = precincts[r] if precincts else (32768, 32768)
                            if -(-x0 // dx) == -(-x1 // dx) or -(-y0 // dy) == -(-y1 // dy):
                                continue
                            if starts(y, y0, dy, h) and starts(x, x0, dx, w):
                                found += [(y, x, c, r, following[c, r], layer) for layer in range(layers)]
                                following[c, r] += 1
            place = {"py": 0, "px": 1, "c": 2, "resolution": 3, "precinct": 4, "layer": 5}
            found.sort(key=lambda p: [p[place[k]] for k in PACKET_KEYS[progression.upper()]])
            out += [(tile, layer, r, c, k) for _, _, c, r, k, layer in found]
            tile += 1
    return out


@pytest.fixture(scope="module")
def images():
    rng = np.random.default_rng(4)
    found = []
    for i in range(40):
        ox, oy = (int(v) for v in rng.integers(0, 9, 2))
        n, levels = int(rng.integers(1, 4)), int(rng.integers(0, 4))
        sampling = [tuple(int(v) for v in rng.integers(1, 4, 2)) for _ in range(n)] if i % 3 else None
        precincts = [tuple(int(2 ** v) for v in rng.integers(1, 5, 2)) for _ in range(levels + 1)] if i % 4 else None
        progression = list(PACKET_KEYS)[i % 5]
        found.append((
            i, int(rng.integers(1, 40)), int(rng.integers(1, 40)), n, (ox, oy),
            tuple(int(v) for v in rng.integers(12, 50, 2)), (int(rng.integers(0, ox + 1)), int(rng.integers(0, oy + 1))),
            sampling, (levels, progression.lower() if i % 2 else progression, int(rng.integers(1, 4)), precincts),
        ))
    return found


def test_packets_come_in_the_order_of_a_walk_over_the_grid(spark, images):
    found = defaultdict(list)
    unknown = (99, *images[0][1:8], (1, "XYZ", 1, None))
    for r in packet_order(spark.createDataFrame([*images, unknown], SCHEMA)).collect():
        found[r.image_id].append((r.rank, r.tile, r.layer, r.resolution, r.c, r.precinct))
    expected = {i[0]: [(n + 1, *p) for n, p in enumerate(_walk(i))] for i in images}
    assert {k: sorted(v) for k, v in found.items()} == {k: v for k, v in expected.items() if v}


def test_the_progression_changes_only_the_order(spark, images):
    def packets(progression):
        changed = [(*i[:8], (i[8][0], progression, *i[8][2:])) for i in images[:8]]
        rows = packet_order(spark.createDataFrame(changed, SCHEMA)).drop("rank").collect()
        return sorted(map(tuple, rows))

    assert packets("LRCP") == packets("PCRL")
