"""Token counts and token files against the tokenizers library on whole texts."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tallyframe.llm import tokenfile, tokens

# Made-up texts that stress piece boundaries; the special-token string is on purpose.
TEXTS = ["a b", "a  b", "a\nb\n\nc ", "<|endoftext|> x<|endoftext|>", "it's, we're 'tis .", "é à b  c", "", None,
         "x.\n y,z 1,2 3.4", " \n ", "ÀÉ ß ẞ İ Σας", "don't. U.S.A, ok...", "a.\tb\r\nc", " x 　y é.", "word " * 3000]


def _docs(spark):
    rows = [(k, t, "clash") for k, t in enumerate(TEXTS)] + [(3, "repeated id", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")


def _path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_counts_equal_whole_text_encoding(spark, name):
    whole = Tokenizer.from_file(_path(name))
    docs = _docs(spark)
    got = sorted(map(tuple, tokens.token_counts(docs, _path(name), limit=100).collect()))
    want = sorted((r.doc_id, len((r.text or "").encode()), n := len(whole.encode(r.text or "", add_special_tokens=False)), n > 100)
                  for r in docs.collect())
    assert got == want


def test_token_file_round_trip(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tokenfile, "BLOCK_TOKENS", 40)
    whole = Tokenizer.from_file(_path("word_bpe_49k.json"))
    docs = _docs(spark).repartition(4)
    tokenfile.write_token_file(docs, _path("word_bpe_49k.json"), f"{tmp_path}/set", end_id=2)
    got = sorted(tokenfile.read_token_file(spark, f"{tmp_path}/set").collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == sorted(r.doc_id for r in docs.collect())
    assert [r.start for r in got] == np.cumsum([0, *(r.n_tokens for r in got[:-1])]).tolist()
    want = sorted(zlib.crc32(np.array([*whole.encode(r.text or "", add_special_tokens=False).ids, 2], dtype="<u4").tobytes())
                  for r in docs.collect())
    assert sorted(zlib.crc32(r.ids) for r in got) == want


def test_empty_table_gives_an_empty_file_set(spark, tmp_path):
    none = _docs(spark).limit(0)
    assert tokens.token_counts(none, _path("byte_bpe_50k.json")).count() == 0
    tokenfile.write_token_file(none, _path("word_bpe_49k.json"), f"{tmp_path}/set", end_id=2)
    assert tokenfile.read_token_file(spark, f"{tmp_path}/set").count() == 0


def test_code_lengths_are_optimal_and_limited():
    counts = np.array([0, 1, 1, 2, 4, 8, 16, 32])
    free = tokenfile.code_lengths(counts, 16)
    assert (free[1:] * counts[1:]).sum() == 6 + 6 + 2 * 5 + 4 * 4 + 8 * 3 + 16 * 2 + 32
    tight = tokenfile.code_lengths(counts, 3)
    assert tight[0] == 0 and tight.max() == 3 and (0.5 ** tight[1:]).sum() <= 1
