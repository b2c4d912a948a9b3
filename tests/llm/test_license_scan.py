"""Licence scan: alignment laws, every notice in disguise, odd rows."""

import itertools

import numpy as np
import pytest

from rasterlake.llm import license_scan
from rasterlake.llm.license_notices import NOTICES


def test_longest_rising_run_equals_brute_force():
    rng = np.random.default_rng(0)
    for _ in range(60):
        values = rng.permutation(8).tolist()
        best = max(
            k for k in range(1, 9) for c in itertools.combinations(values, k) if list(c) == sorted(c)
        )
        chain = license_scan.rising(list(enumerate(values)))
        assert len(chain) == best and [v for _, v in chain] == sorted(v for _, v in chain)


def test_alignment_pairs_equal_words_in_order():
    rng = np.random.default_rng(1)
    for _ in range(60):
        a, b = (rng.choice(list("abcdefghijklmnop"), 25).tolist() for _ in range(2))
        pairs = license_scan.align(a, b)
        assert all(a[i] == b[j] for i, j in pairs)
        assert all(i < k and j < m for (i, j), (k, m) in zip(pairs, pairs[1:]))
        assert license_scan.align(a, a) == [(i, i) for i in range(25)]


@pytest.mark.parametrize("name, text", NOTICES)
def test_each_notice_is_found_rewrapped_twice_in_prose(name, text):
    notice = "\n * ".join(text.upper().split())
    prose = "On the other hand the work was part of it. " * 40
    found = license_scan.find_notices(f"{prose}\n{notice}\n{prose}{notice}")
    assert [f[0] for f in found] == [name] * 2
    assert all(f[3] == 1 for f in found)


@pytest.mark.parametrize("text, names", [
    ("This project is licensed under the MIT License - see LICENSE.md", ["MIT"]),
    ("It is made available under the terms of the MIT license.", ["MIT"]),
    ("Distributed under the Apache 2.0 license.", ["Apache-2.0"]),
    ("Licensed under either of Apache License, Version 2.0 or MIT license at your option.", ["Apache-2.0", "MIT"]),
    ("The code is under the BSD 3-Clause License", ["BSD-3-Clause"]),
    ("Released under GPLv3+.", ["GPL-3.0-or-later"]),
    ("You may share it under the GNU LGPL, version 2.1 or later", ["LGPL-2.1-or-later"]),
    ("Photos are available under a Creative Commons Attribution-ShareAlike 3.0 Unported License.", ["CC-BY-SA-3.0"]),
    ('license = "MIT"', ["MIT"]),
    ("Released under the MIT licence.", ["MIT"]),
    ("Distributed under the Apache licence, version 2.0.", ["Apache-2.0"]),
    ("It is offered under the GNU General Public Licence, version 3.", ["GPL-3.0-only"]),
    ("an MIT-licensed parser", ["MIT"]),
    ("# SPDX-License-Identifier: BSD-2-Clause\nimport os", ["BSD-2-Clause"]),
    ("/* SPDX-License-Identifier: (GPL-2.0-only WITH Linux-syscall-note) OR MIT */",
     ["(GPL-2.0-only WITH Linux-syscall-note) OR MIT"]),
    ("He studied under the MIT professor, under the bridge and under a licensed guide.", []),
])
def test_short_notices_count_in_any_wording(text, names):
    assert [f[0] for f in license_scan.find_notices(text)] == names


def test_long_notices_count_in_british_spelling():
    text = next(text for name, text in NOTICES if name == "GPL-3.0-or-later").replace("License", "Licence")
    assert [f[::3] for f in license_scan.find_notices(text)] == [("GPL-3.0-or-later", 1.0)]


def test_other_texts_are_left_alone():
    assert license_scan.find_notices("He lost his fishing license and asked for permission to work under the bridge.") == []


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, "x released under the MIT licence. Released under the MIT License."), (4, "licensed " * 30_000),
            (None, "Licensed under CC BY-NC 4.0.")]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id bigint, text string, license string")
    found = license_scan.scan(docs).collect()
    assert sorted((r.doc_id or 0, r.license) for r in found) == [(0, "CC-BY-NC-4.0"), (3, "MIT"), (3, "MIT")]
    assert license_scan.scan(docs.limit(0)).count() == 0
