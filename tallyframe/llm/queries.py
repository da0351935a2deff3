"""The text operators applied to the tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm import collocations, decontaminate, infill, langid, licenses, mixing, nearest, neardup, passages, quality, tokenfile, tokens
from tallyframe.sources import fs


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and byte-level BPE tokens of every document, and whether it exceeds 1,024 tokens."""
    return tokens.token_counts(_table(spark, root, "documents"), _tokenizer("byte_bpe_50k.json"))


def token_file_digest(docs: DataFrame) -> DataFrame:
    """Write the documents' token ids to a new file set, read it back, and give each one's checksum."""
    path = fs.new_run_dir(docs.sparkSession, "token-file")
    tokenfile.write_token_file(docs, _tokenizer("word_bpe_49k.json"), path, end_id=2)
    written = tokenfile.read_token_file(docs.sparkSession, path)
    return written.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_token_file(spark: SparkSession, root: str) -> DataFrame:
    """Position, length and checksum of every document in a compact token file."""
    return token_file_digest(_table(spark, root, "documents"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from two thirds of the labelled ones; the rest measure accuracy."""
    docs = _table(spark, root, "documents").withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 3 == 1)
    model = langid.fit(docs.filter(~F.col("held_out")))
    labelled = langid.identify(docs.select("doc_id", "held_out", "text"), model)
    # Letters of a script that no learned language uses leave the language open; here it must be a learned one.
    foreign = (F.col("lang_pred") == langid.UNDETERMINED) & F.col("text").rlike(r"\p{L}")
    return labelled.withColumn("lang_pred", F.when(foreign, (model.languages or [langid.UNDETERMINED])[0]).otherwise(F.col("lang_pred"))).drop("text")


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a mix of all sources at weights 5, 2 and 1 takes."""
    mixed = mixing.mix(_table(spark, root, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Text measures of every document, and whether it is worth keeping after cleaning its lines."""
    cleaned = quality.clean_lines(_table(spark, root, "documents").select("doc_id", "text"))
    return cleaned.drop("text", "clean_text")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a benchmark item, whole or edited."""
    return decontaminate.find_leaks(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """License notices and texts found in the documents."""
    return licenses.find_licenses(_table(spark, root, "documents"))


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return neardup.near_duplicates(_table(spark, root, "documents"))


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the passages of 200 bytes that occur more than once."""
    cleaned = passages.remove_repeats(_table(spark, root, "documents"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", F.size("removed").cast("long").alias("n_spans"),
                          F.sha2("kept", 256).alias("kept_sha256"))


def document_infill(spark: SparkSession, root: str) -> DataFrame:
    """Infilling form, part lengths and digests of every document, with the text read back from its output."""
    turned = infill.fill_in_middle(_table(spark, root, "documents").select("doc_id", "text"))
    return turned.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                         F.sha2(infill.restored(), 256).alias("restored_sha256"))


def embedding_matches(spark: SparkSession, root: str) -> DataFrame:
    """The 20 embeddings with the highest inner product for every twentieth one, in steps of 1/64."""
    vectors = _table(spark, root, "embeddings").select(
        "vec_id", nearest.whole_components("embedding", 64).alias("vec"), (F.col("vec_id") % 20 == 0).alias("is_query"))
    return nearest.nearest(vectors, 20)


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 firmest phrases of two and three words in each language of the documents."""
    return collocations.collocations(_table(spark, root, "documents"))
