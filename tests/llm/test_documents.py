"""Language, quality, mixing, benchmark and license operators on small made-up rows."""

import os
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyframe.llm import decontaminate, langid, licenses, mixing, quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOC = "doc_id long, text string, lang string, source string, score string, size string, kept string"


def _docs(spark, rows):
    """Rows of (doc_id, text, lang, source) with extra columns whose names clash with results."""
    return spark.createDataFrame([(*r, "x", "y", "z") for r in rows], DOC)


@pytest.fixture(scope="module")
def corpus(spark):
    return spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.01/documents.parquet")


def test_languages_of_held_out_documents(corpus):
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    got = langid.identify(corpus.filter(held_out), langid.fit(corpus.filter(~held_out)))
    assert got.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98


def test_language_spans_and_odd_texts(spark):
    english, russian = "the cat and the dog sat on the mat ", "кошка и собака сидели на ковре "
    model = langid.fit(_docs(spark, [(1, english * 9, "en", None), (2, russian * 9, "ru", None), (3, "x", None, None), (4, None, "en", None)]))
    rows = [(1, english * 2 + russian, None, None), (2, None, None, None), (3, " 12 !", None, None), (4, "", None, None), (4, "the dog", None, None)]
    got = {(r.doc_id, r.text): r for r in langid.identify(_docs(spark, rows), model).collect()}
    assert [(s.lang, s.first) for s in got[1, rows[0][1]].lang_spans] == [("en", 0), ("ru", 2 * len(english))]
    assert all((got[k].lang_pred, got[k].score) == ("und", 0) for k in ((2, None), (3, " 12 !"), (4, "")))
    assert got[4, "the dog"].lang_pred == "en" and got[4, "the dog"].kept == "z"
    assert langid.identify(_docs(spark, []), model).count() == 0
    untaught = langid.identify(_docs(spark, rows), langid.fit(_docs(spark, [])))
    assert {(r.lang_pred, r.score, len(r.lang_spans)) for r in untaught.collect()} == {("und", 0, 0)}


def test_letters_of_an_unknown_script_count_for_no_language(spark):
    english, chinese = "the cat and the dog sat on the mat ", "猫和狗坐在垫子上，" * 9
    model = langid.fit(_docs(spark, [(1, english * 9, "en", None), (2, "die Katze und der Hund sitzen " * 9, "de", None)]))
    rows = [(1, chinese, None, None), (2, english + chinese, None, None), (3, english + "猫 " + english, None, None)]
    got = {r.doc_id: r for r in langid.identify(_docs(spark, rows), model).collect()}
    assert (got[1].lang_pred, got[1].score) == ("und", 0)
    assert got[2].lang_pred == "en" and got[2].score == pytest.approx(26 / (26 + 72))
    assert [(s.lang, s.first) for s in got[2].lang_spans] == [("en", 0), ("und", len(english))]
    assert [s.lang for s in got[3].lang_spans] == ["en"] and got[3].score == pytest.approx(52 / 53)


def _measures(text):
    words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
    runs = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
    times, inside = Counter(runs), set()
    for k, run in enumerate(runs):
        if times[run] > 1:
            inside |= {k, k + 1, k + 2}
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(inside))


def test_quality_measures_equal_a_plain_count(spark, corpus):
    odd = [(8, "f a b f"), (9, "\x0ca f\x0c"), (1, None), (2, ""), (3, " \n\x0b"), (4, "a b a b a b a"), (5, "x\nx\n\nx\n y"), (6, "é# 😀 é# 😀 é# \x1c \xa0"), (7, "one two")]
    docs = _docs(spark, [(*r, None, None) for r in odd]).select("doc_id", "text", "kept").unionByName(
        corpus.select("doc_id", "text"), allowMissingColumns=True).withColumn("_text", F.lit(3)).withColumn("_lines", F.lit(4))
    assert {"_text", "_lines"} < set(quality.clean_lines(docs).columns)
    for r in quality.clean_lines(docs).collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == _measures(r.text), r.text
        assert r.base_failed == (r.n_words < 50 or 2 * r.n_repeat_words > r.n_words)


def test_navigation_lines_go_and_prose_stays(spark):
    # Made-up prose in which no run of three words comes twice.
    prose = "\n".join(" ".join(f"word{k * 9 + n}" for n in range(9)) + "." for k in range(8))
    menu = "\n".join(f"Home{k} | News{k} | Sport{k} | About{k}" for k in range(30))
    got = {r.doc_id: r for r in quality.clean_lines(_docs(spark, [(1, f"{prose}\nHome | News | Sport", None, None), (2, menu, None, None)])).collect()}
    assert got[1].kept and got[1].clean_text == prose
    assert not got[2].kept


def test_site_furniture_goes_in_every_language(spark):
    # Made-up lines as they stand under web pages.
    furniture = ["© 2020 Example Ltd. All rights reserved.", "© 2020 Muster GmbH. Alle Rechte vorbehalten.",
                 "© 2020 Exemple SARL. Tous droits réservés.", "© 2020 Ejemplo SL. Todos los derechos reservados."]
    prose = "Der Vertrag regelt, welche Rechte dem Verlag bleiben."
    got = quality.clean_lines(_docs(spark, [(k, f"{line}\n{prose}", None, None) for k, line in enumerate(furniture)])).collect()
    assert [r.clean_text for r in got] == [prose] * 4


def test_mix_comes_near_its_targets(spark):
    rows = [(k, "w " * (k % 17), None, s) for k in range(600) for s in (["a", "b", "c", None][k % 4],)]
    rows += [(1000, None, None, "empty"), rows[5], rows[5]]
    clashing = _docs(spark, rows).withColumns({c: F.lit(9) for c in ("copies", "end", "place", "left", "bucket", "_source")})
    got = mixing.mix(clashing).collect()
    assert all(r.copies == r.end == 9 for r in got)
    assert len(got) == len(rows)
    taken, target = Counter(), {}
    for r in got:
        assert r.size == len(WORD.findall(r.text or "")) and 0 <= r.taken <= 3 * r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert sum(target.values()) == pytest.approx(sum(r.size for r in got))
    assert all(abs(taken[s] - target[s]) <= 3 * 17 for s in target)
    assert mixing.mix(_docs(spark, [])).count() == 0
    repeated = mixing.repeat_taken(mixing.mix(_docs(spark, rows).drop("size")))
    assert sum(len(WORD.findall(r.text)) for r in repeated.collect()) == sum(taken.values())


def test_excess_over_three_copies_goes_to_the_others(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 990)], "source string, source_size long")
    assert {r.source: round(r.target, 3) for r in mixing.source_targets(sizes).collect()} == {"a": 30, "b": 1313.333, "c": 656.667}


ITEM = "Which of the seven northern lighthouses was built from red granite in the year of the great storm?"


def test_edited_benchmark_items_are_found(spark):
    edited = ITEM.replace("seven", "eight").replace("built", "made").upper()
    rows = [(1, f"Intro text. {ITEM} More.", None, None), (2, f"é {edited}", None, None), (3, "Which of the years was it in the end?", None, None),
            (4, None, None, None), (5, "", None, None), (1, ITEM, None, None)]
    items = spark.createDataFrame([(7, ITEM), (7, ITEM), (8, None), (9, "too short"), (None, ITEM)], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r for r in decontaminate.find_leaks(_docs(spark, rows), items).collect()}
    assert set(got) == {(1, 7), (2, 7)}
    assert got[1, 7].score == 1 and 0.5 < got[2, 7].score < 1
    more = _docs(spark, [*rows, (1, "Unlike the other rows with this number.", None, None), (None, ITEM, None, None)])
    assert sorted(r.doc_id for r in decontaminate.remove_leaks(more, items).collect()) == [1, 3, 4, 5]
    assert decontaminate.find_leaks(_docs(spark, rows), items.limit(0)).count() == 0


def test_copies_are_found_wherever_their_edits_fall(spark):
    # Made-up items of different words, and copies with words replaced or added.
    def item(name, size):
        return [f"{name}{k}" for k in range(size)]

    fifth = [w if k % 5 != 2 else "new" for k, w in enumerate(item("a", 20))]
    pairs = [w if k % 3 != 2 else "new" for k, w in enumerate(item("b", 8))]
    added = [x for k, w in enumerate(item("c", 20)) for x in ([w, "new"] if k % 2 and k < 19 else [w])]
    rows = [(k, " ".join(["before", *words, "after"]), None, None) for k, words in enumerate([fifth, pairs, added])]
    items = [(k, " ".join(item(*of))) for k, of in enumerate([("a", 20), ("b", 8), ("c", 20)])]
    items = spark.createDataFrame(items, "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.score for r in decontaminate.find_leaks(_docs(spark, rows), items).collect()}
    assert got == {(0, 0): 0.6, (1, 1): 0.5, (2, 2): 0.55}


def test_alignment_bounds():
    import numpy as np

    passage, text = np.arange(1, 7), np.array([9, 9, 1, 2, 8, 3, 4, 5, 6, 9])
    assert decontaminate.align(passage, text) == (5.0, 2, 9)
    assert decontaminate.align(passage, np.array([9, 9]))[0] == 0


def test_licenses_named_or_quoted(spark):
    mit = licenses.TEMPLATES[3][1]
    rows = [(1, "Words.\nReleased under the MIT License.", None, None), (2, mit.replace("free of charge", "at no cost").lower(), None, None),
            (3, "This license to print money is under review.", None, None), (4, None, None, None)]
    got = {r.doc_id: r for r in licenses.find_licenses(_docs(spark, rows)).collect()}
    assert {k: r.license for k, r in got.items()} == {1: "MIT", 2: "MIT"}
    assert (got[1].coverage, got[1].first_byte) == (1, 7) and 0.9 < got[2].coverage < 1
    assert licenses.patience([1, 2, 3, 4, 5], [9, 1, 2, 7, 4, 5]) == [(0, 1), (1, 2), (3, 4), (4, 5)]


def test_repeated_notices_are_found(spark):
    mit, short = licenses.TEMPLATES[3][1], "Released under the MIT License."
    between = " ".join(f"name{k}" for k in range(20))
    rows = [(1, f"Some words.\n{short}\n{short}\nMore words.", None, None), (2, f"First part. {mit}\n{between}\n{mit} Last part.", None, None),
            (3, "Some words. " + f"{short}\n" * 5000 + "More words.", None, None)]
    got = {r.doc_id: r for r in licenses.find_licenses(_docs(spark, rows)).collect()}
    assert {k: (r.license, r.coverage, r.first_byte) for k, r in got.items()} == {1: ("MIT", 1, 12), 2: ("MIT", 1, 12), 3: ("MIT", 1, 12)}
    assert got[1].end_byte == 12 + len(short) - 1


def test_like_licenses_are_told_apart(spark):
    gnu = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} as published by "
           "the Free Software Foundation; either version {} of the License, or (at your option) any later version.")
    bsd = {t[0]: t[1] for t in licenses.TEMPLATES if t[0].startswith("BSD") and len(t[1]) > 100}
    expected = {
        gnu.format("General Public License", "2"): "GPL-2.0-or-later",
        gnu.format("General Public License", "3"): "GPL-3.0-or-later",
        gnu.format("Lesser General Public License", "2.1"): "LGPL-2.1-or-later",
        gnu.format("Affero General Public License", "3"): "AGPL-3.0-or-later",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "This work is licensed under the GNU General Public License, version 2.": "GPL-2.0",
        "Licensed under CC BY 4.0.": "CC-BY-4.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "Licensed under CC BY-NC-SA 3.0.": "CC-BY-NC-SA-3.0",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.": "CC-BY-NC-4.0",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.": "CC-BY-4.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": "MPL-2.0",
        "Released under the ISC License.": "ISC",
        "Released under the Example License.": None,
        **{text: name for name, text in bsd.items()},
    }
    rows = [(k, f"Some words. {text} More words.", None, None) for k, text in enumerate(expected)]
    got = {k: None for k in range(len(rows))} | {r.doc_id: r.license for r in licenses.find_licenses(_docs(spark, rows)).collect()}
    assert dict(zip(expected, got.values())) == expected
    every = [(k, f"Some words. {t[1]} More words.", None, None) for k, t in enumerate(licenses.TEMPLATES)]
    assert sorted((r.doc_id, r.license) for r in licenses.find_licenses(_docs(spark, every)).collect()) == [
        (k, t[0]) for k, t in enumerate(licenses.TEMPLATES)]
