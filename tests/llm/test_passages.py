"""Removal of repeated passages against a brute-force count of all strings."""

import random
from collections import Counter

import pytest

from tallyframe.llm import passages


def brute_force(rows, length):
    texts = [(text or "").encode() for _, text in rows]
    times = Counter(t[k:k + length] for t in texts for k in range(len(t) - length + 1))
    out = []
    for (doc_id, _), t in zip(rows, texts):
        gone = bytearray(len(t))
        for k in range(len(t) - length + 1):
            if times[t[k:k + length]] > 1:
                gone[k:k + length] = b"\1" * length
        out.append((doc_id, len(t), sum(gone), bytes(b for b, g in zip(t, gone) if not g)))
    return sorted(out, key=str)


def _rows():
    pick = random.Random(7)

    def word():
        return "".join(pick.choices("abcdé ", k=6))

    shared = ["".join(word() for _ in range(pick.choice([8, 14, 30]))) for _ in range(6)]
    rows = [(900, None), (901, ""), (902, "x" * 500), (903, "short"), (904, "ab" * 150)]
    for k in range(120):
        text = "".join(pick.choice(shared) if pick.random() < 0.25 else word() for _ in range(pick.choice([3, 20, 60])))
        rows.append((k, text))
    return [*rows, rows[9], rows[9], (None, rows[12][1])]


@pytest.mark.parametrize("most", [4096, 3])
def test_every_repeated_byte_goes_and_no_other(spark, monkeypatch, most):
    monkeypatch.setattr(passages, "MOST_STRETCHES", most)
    rows = _rows()
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, first string").repartition(5)
    got = passages.remove_repeats(docs, length=50).collect()
    assert sorted(((r.doc_id, r.n_bytes, r.n_removed, bytes(r.kept)) for r in got), key=str) == brute_force(rows, 50)


def test_maximal_repeats_list_all_occurrences():
    found = passages.maximal_repeats([b"xabcdefy", b"zabcdefz", b"abcd!", b"qabcdw"], 4)
    assert sorted((n, sorted(p)) for n, p in found) == [(4, [(0, 1), (1, 1), (2, 0), (3, 1)]), (6, [(0, 1), (1, 1)])]


def test_empty_table(spark):
    assert passages.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
