"""Phrases of the word graph against counts of every run of words."""

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyframe.llm import collocations
from tallyframe.llm.textarrays import chunks, stretches


def plainly(rows, longest, least, top):
    counts, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        text = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for m in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[k:k + m]) for k in range(len(words) - m + 1))
    out = []
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inner = defaultdict(int)
        for p, a in found.items():
            for m in range(2, len(p)):
                for k in range(len(p) - m + 1):
                    inner[p[k:k + m]] = max(inner[p[k:k + m]], a)
        ranked = []
        for p, a in found.items():
            if not inner[p] or 100 * inner[p] < 50 * a:
                score, _, l, r = min((1000000 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, k + 1, p.decode(), -a, l, r, total[lang], -s) for k, (s, a, p, l, r) in enumerate(sorted(ranked)[:top])]
    return sorted(out)


def found(spark, rows, **settings):
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "text string, lang string, n int, w0 string")
    got = collocations.collocations(docs, **settings)
    return sorted(tuple(r)[:-1] for r in got.collect()), {(r.lang, r.phrase): r.path_words for r in got.collect()}


@pytest.mark.parametrize("longest,bits", [(3, 27), (3, 8), (4, 27), (2, 27)])
def test_phrases_equal_a_plain_count(spark, monkeypatch, longest, bits):
    monkeypatch.setattr(collocations, "TABLE_BITS", bits)
    pick = random.Random(3)
    words = ["the", "The", "of", "new", "york", "Été", "city", "a\x1cb", "na", "x"]
    rows = [("".join(pick.choice(words) + pick.choice([" ", " ", " ", "\t ", ", ", ".", "\n", "\x0b"]) for _ in range(pick.choice([0, 3, 40, 300]))),
             pick.choice(["en", "de", None, "und"])) for _ in range(80)]
    rows += [(None, "en"), ("", None), ("na " * 30, "xx"), ("same again now. " * 12, "yy"), ("same again now. " * 12, "yy")]
    got, _ = found(spark, rows, max_words=longest, top=40)
    assert got == plainly(rows, longest, 10, 40)


def test_long_texts_are_cut_alike():
    languages = pa.array(["en"])
    text = "a bb, ccc\td. " * 40 + "x" * 90 + " end of all " * 9
    batch = pa.RecordBatch.from_arrays([pa.array([text]), languages], names=["text", "lang"])
    (_, whole), = chunks(iter([batch]))
    want = collocations.Words(whole, languages, len(text))
    seen = []
    for part, stop in stretches(whole, 30, collocations._BETWEEN, 2):
        words = collocations.Words(part, languages, stop)
        seen += zip(words.keys[:words.own], words.after(1)[:words.own], words.after(2)[:words.own])
    assert len(want.keys) > 100 and seen == list(zip(want.keys, want.after(1), want.after(2)))


def test_paths_tell_copied_sentences_from_phrases(spark):
    # A made-up sentence that is copied, and a phrase with other words around it each time.
    rows = [("all of these words always come in this order", "en")] * 12 + [(f"w{k} red tape v{k}", "en") for k in range(12)]
    _, path = found(spark, rows)
    assert path["en", "red tape"] == 2
    assert {n for (_, p), n in path.items() if p != "red tape"} == {9}


def test_no_documents(spark):
    assert found(spark, [])[0] == [] and found(spark, [("rare words", "en")])[0] == []


def test_scores_beyond_64_bits(spark):
    big = 4 * 10 ** 15
    got = spark.createDataFrame([(big,)], "a long").select(
        F.expr("1000000 * cast(a as decimal(18, 0)) * cast(a as decimal(18, 0)) div (cast(a as decimal(18, 0)) * cast(a + 1 as decimal(18, 0)))")).first()[0]
    assert got == 1000000 * big * big // (big * (big + 1))
