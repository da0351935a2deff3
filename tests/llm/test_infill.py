"""Infilling examples against a step-by-step version, and their way back."""

import hashlib
import re

from pyspark.sql import functions as F

from tallyframe.llm import infill

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def plainly(doc_id, text):
    """Form, unit count, part lengths and output by one step after the other."""
    text = text or ""
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    draws = [int(digest[8 * k:8 * k + 8], 16) for k in range(4)]
    units = UNIT.findall(text)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or draws[2] % 100 >= 50:
        return "plain", len(units), None, None, text
    low, high = sorted(d % (len(units) + 1) for d in draws[:2])
    a, b, c = ("".join(units[x:y]) for x, y in ((0, low), (low, high), (high, None)))
    if draws[3] % 100 < 80:
        return "spm", len(units), len(a), len(b), f"<S>{c}<P>{a}<M>{b}"
    return "psm", len(units), len(a), len(b), f"<P>{a}<S>{c}<M>{b}"


TEXTS = ["one two  three\n four ", " \n\t", "", None, "a<P", "x <M> y", "Été 😀 ß wide \x1c end", "\nword", "word", "a b c d e f g h <S", "<>P S M>"]


def test_examples_equal_a_plain_version(spark):
    rows = [(k, TEXTS[k % len(TEXTS)], "old") for k in range(40 * len(TEXTS))] + [(None, "no id here", "old")]
    rows += [(7, "twice over", "old")] * 2 + [(8, "many words " * 30_000, "old")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string").withColumn("_text", F.lit(1))
    got = infill.fill_in_middle(docs).withColumn("back", infill.restored()).collect()
    assert len(got) == len(rows)
    for r in got:
        assert (r.form, r.n, r.prefix_chars, r.middle_chars, r.output) == plainly(r.doc_id, r.text)
        assert r.back == (r.text or "")
    assert {r.form for r in got} == {"plain", "psm", "spm"}
    assert infill.fill_in_middle(docs.limit(0)).count() == 0


def test_long_texts_are_cut_alike(monkeypatch):
    text = " a bb  c\n" * 500 + "x" * 300 + " end  "
    whole = infill.unit_ends(text)
    monkeypatch.setattr(infill, "STRETCH", 64)
    assert infill.unit_ends(text) == whole
    assert list(whole) == [m.end() for m in UNIT.finditer(text)]
