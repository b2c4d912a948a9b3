"""Secret scan.  Every credential in these texts is made up for the test."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from rasterlake.llm import secret_scan

KEY = "q7Zp2LxV9kTb4RmW8sYc1NdJ"


def _entropy(text):
    return -sum(n / len(text) * math.log2(n / len(text)) for n in Counter(text).values())


@pytest.mark.parametrize("seed", range(20))
def test_sliding_entropy_equals_each_window_counted_anew(seed):
    rng = np.random.default_rng(seed)
    run = "".join(rng.choice(list("aabcdefgh0123XYZ"), int(rng.integers(20, 90))))
    covered = set()
    for i in range(len(run) - 19):
        if _entropy(run[i : i + 20]) >= 3.2 - 1e-9:
            covered |= set(range(i, i + 20))
    spans = secret_scan.entropy_spans(run, 20, 3.2)
    assert {i for a, b in spans for i in range(a, b)} == covered


def test_forms():
    text = f"é Password = 'abc12345' x AKIA{'Q' * 12} y {'0f' * 16} z token: short {KEY} api-key: 12345678"
    found = {k: text[a:b] for k, a, b in secret_scan.find_secrets(text)}
    assert found == {
        "assign": "Password = 'abc12345", "access": "AKIA" + "Q" * 12, "hex": "0f" * 16, "entropy": KEY
    }
    assert secret_scan.find_secrets("token: secret : abcdefghij") == []  # the first match takes the second name


@pytest.mark.parametrize("text", [
    "thequickbrownfoxjumpsoverthelazydog", "9f1b6c1e-2d3a-4b5c-8d7e-0a1b2c3d4e5f", "usr/local/share/python/site-packages",
    "EXAMPLEq7Zp2LxV9kTb4RmW8sYc1", "=" * 300, "KEY=wJalrXUtnFEMI/K7MDENG/bPxRfiCYEXAMPLEKEY",
    "sk_test_1234567890abcdefghijklmn",
])
def test_allowed_runs_are_left_alone(text):
    assert secret_scan.find_secrets(text) == []


LONG_KEY = "q7Zp2LxV9kTb4RmW8sYc1NdJ/hG5fQ0aUe3tKo6B"


@pytest.mark.parametrize("before, key", [
    ("SAMPLE_KEY=", LONG_KEY),
    ("sample/config/", KEY),
    ("EXAMPLEabc=", KEY),
    ("", LONG_KEY[:16] + "1234567" + LONG_KEY[16:]),
    ("", LONG_KEY[:30] + "00000000" + LONG_KEY[30:] + "=="),
])
def test_sample_marks_explain_only_their_own_value(before, key):
    (kind, start, end), = secret_scan.find_secrets(f"x {before}{key} y")
    assert kind == "entropy" and start <= 2 + len(before) and end == 2 + len(before + key)


def test_rows_and_redaction(spark):
    schema = "doc_id bigint, text string, spans string, kind int"
    texts = [(1, None), (2, ""), (3, "secret=abcdefgh9 end"), (3, "secret=abcdefgh9 end"), (None, "zz " * 70_000)]
    docs = spark.createDataFrame([(i, t, "clash", 7) for i, t in texts], schema)
    rows = secret_scan.scan(docs).collect()
    assert sorted((r.doc_id or 0, len(r.spans)) for r in rows) == [(0, 0), (1, 0), (2, 0), (3, 1), (3, 1)]
    clean = secret_scan.redact(docs)
    assert clean.schema.simpleString() == docs.schema.simpleString()
    assert [r.text for r in clean.filter("doc_id = 3").collect()] == ["[REDACTED] end"] * 2
    assert clean.filter("doc_id = 1").first().text is None
    assert secret_scan.scan(docs.limit(0)).count() == 0
    assert not any(re.search("abcdefgh9", r.text or "") for r in clean.collect())
