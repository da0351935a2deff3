"""Near-duplicate groups against a brute-force comparison of all pairs."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from tallyframe.llm import neardup
from tallyframe.llm.textarrays import Text

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _runs(text):
    words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows):
    sets = [_runs(text) for _, text in rows]
    root = list(range(len(rows)))

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                root[find(a)] = find(b)
    least = {}
    for k, (doc_id, _) in enumerate(rows):
        least[find(k)] = min(doc_id, least.get(find(k), doc_id))
    return sorted((d, len(s), c := least[find(k)] if s else d, d == c) for k, ((d, _), s) in enumerate(zip(rows, sets)))


@pytest.mark.parametrize("block", [1024, 8])
def test_groups_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(neardup, "BLOCK_SETS", block)
    pick = random.Random(4)
    vocabulary = [f"w{k}" for k in range(500)] + ["Été", "the"]
    rows = [(900, None), (901, ""), (902, " \n"), (903, "One two"), (904, "one TWO"), (905, "one two three four five")]
    for base in range(25):
        words = pick.choices(vocabulary, k=pick.choice([6, 30, 120, 400]))
        for copy in range(pick.choice([1, 2, 12])):
            edited = [pick.choice(vocabulary) if pick.random() < copy * 0.004 else w for w in words]
            rows.append((base * 20 + copy, " ".join(edited)))
    pick.shuffle(rows)
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, set_key string")
    assert sorted(map(tuple, neardup.near_duplicates(docs).collect())) == brute_force(rows)


def test_null_ids_repeated_rows_and_empty_table(spark):
    text = "a b c d e f g h"
    docs = spark.createDataFrame([(None, text), (3, text), (3, text), (3, "other words entirely here now"), (5, text)], "doc_id long, text string")
    got = sorted(map(tuple, neardup.near_duplicates(docs).collect()), key=str)
    assert got == sorted([(None, 4, None, True), (3, 4, 3, True), (3, 4, 3, True), (3, 1, 3, True), (5, 4, 3, False)], key=str)
    assert neardup.near_duplicates(docs.limit(0)).count() == 0


def test_removal_keeps_every_different_text_once(spark):
    one, other = "a b c d e f g h", "quite other words are here now"
    rows = [(None, one), (1, one), (3, one), (3, other), (7, "only this one is there twice"), (7, "only this one is there twice"), (8, None), (8, ""), (9, "x")]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, root string")
    left = neardup.remove_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(map(str, left.select("doc_id", "text").collect())) == sorted(
        f"Row(doc_id={d}, text={t!r})" for d, t in [(1, one), (3, other), (7, "only this one is there twice"), (8, None), (8, ""), (9, "x")])


def test_pages_of_one_template_are_no_candidates():
    pick, vocabulary = random.Random(6), [f"w{k}" for k in range(5000)]
    template = pick.choices(vocabulary, k=100)
    pages = [" ".join(template + pick.choices(vocabulary, k=100)) for _ in range(300)]
    pages += [pages[0] + " end", pages[0] + " end again"]
    rows, hashes = neardup.shingle_sets(Text(pa.array(pages)))
    firsts = np.searchsorted(rows, np.arange(len(pages)))
    links = neardup.likely_links(neardup.sketch(hashes, firsts), np.bincount(rows))
    assert {k for link in links for k in link} == {0, 300, 301} and len(links) == 2
