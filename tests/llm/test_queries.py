"""All text queries and the corpus pipeline on empty tables, and on odd rows with clashing column names."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tallyframe.llm import queries

# Made-up texts: a passage, a near copy, and texts that are missing, empty, foreign or without letters.
PASSAGE = " ".join(f"Word{k} of the made up passage number {k % 7}." for k in range(60))
ROWS = [(1, PASSAGE, "en", "a"), (2, PASSAGE.replace("Word5 ", "word "), "en", None), (3, None, None, "b"), (4, "", "en", "b"), (5, "猫和狗坐在垫子上", None, "a"),
        (6, "12 + 3", "en", "a"), (7, "der Hund und die Katze sitzen auf der Matte", "de", "c")]
CLASHING = ("end", "copies", "size", "cell", "score", "n", "row", "number", "_row", "path_words", "held_out")
PER_DOCUMENT = (queries.document_token_counts, queries.document_token_file, queries.document_languages, queries.document_mix, queries.document_quality,
                queries.document_near_duplicates, queries.document_repeats, queries.document_infill)
OTHERS = (queries.benchmark_leaks, queries.document_licenses, queries.document_collocations, queries.embedding_matches)


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    found = {}
    for name, rows in (("empty", []), ("odd", ROWS)):
        found[name] = root = str(tmp_path_factory.mktemp(name))
        docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
        docs.withColumns({c: F.lit("x") for c in CLASHING}).write.parquet(f"{root}/documents.parquet")
        spark.createDataFrame([(1, PASSAGE[:300])][:len(rows)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
        vectors = [(0, [1.0, 2.0]), (20, [2.0, 1.0]), (21, None)][:len(rows)]
        spark.createDataFrame(vectors, "vec_id long, embedding array<float>").write.parquet(f"{root}/embeddings.parquet")
    return found


@pytest.mark.parametrize("query", [*PER_DOCUMENT, *OTHERS], ids=lambda q: q.__name__)
def test_queries_take_empty_and_odd_tables(spark, folders, query):
    assert query(spark, folders["empty"]).count() == 0
    got = query(spark, folders["odd"])
    if query in PER_DOCUMENT:
        assert sorted(r.doc_id for r in got.select("doc_id").collect()) == [r[0] for r in ROWS]


def test_language_is_a_learned_one_if_there_are_letters(spark, folders):
    got = {r.doc_id: r for r in queries.document_languages(spark, folders["odd"]).collect()}
    assert (got[5].lang_pred in ("en", "de"), got[5].score) == (True, 0)
    assert all(got[k].lang_pred == "und" for k in (3, 4, 6))


def test_pipeline_keeps_clean_documents(spark, folders):
    assert corpus_pipeline.run(spark, folders["empty"]).count() == 0
    # The passages hold the benchmark item, and only the German text is left.
    assert {r.doc_id for r in corpus_pipeline.run(spark, folders["odd"]).collect()} == {7}
