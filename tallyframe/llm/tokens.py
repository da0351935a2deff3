"""Token ids and token counts of whole texts, with a public tokenizer file.

A text is cut into pieces at boundaries that no token crosses, equal pieces are encoded once, and the
results are put together again. The result equals encoding the whole text at once.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.textarrays import Text, chunks, per_row

PIECE_CHUNK_BYTES = 4 << 20
CACHED_PIECES = 150_000
_ENCODE_AT_ONCE = 4096

# Lead bytes of the characters outside ASCII that count as white space.
_LEADS = (0xC2, 0xE1, 0xE2, 0xE3)
_WORD = re.compile("[ \n]?([A-Za-zÀ-ÖØ-öø-ÿ]+)")


def piece_starts(text: Text) -> np.ndarray:
    """Byte positions at which pieces begin.

    A piece begins with each row, at a single space or line feed between two characters that are not
    white space, and at a full stop or comma after a Latin letter. Byte-level and word-level BPE
    split there in any case, and no special token contains such a place.
    """
    data = text.data
    if not len(data):
        return np.empty(0, dtype=np.int64)
    visible = data > 0x20
    before = visible.copy()
    for back, leads in ((1, _LEADS[:1]), (2, _LEADS[1:])):
        high = data[back:] >= 0x80
        before[back:] &= ~(high & np.isin(data[:-back], leads))
    after = visible & ~np.isin(data, _LEADS)
    letter = ((data | 0x20) >= 0x61) & ((data | 0x20) <= 0x7A)
    letter[1:] |= (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)
    cut = np.zeros(len(data), dtype=bool)
    middle = data[1:-1]
    cut[1:-1] = ((middle == 0x20) | (middle == 0x0A)) & before[:-2] & after[2:]
    cut[1:] |= ((data[1:] == 0x2E) | (data[1:] == 0x2C)) & letter[:-1]
    cut[text.offsets[:-1][text.offsets[:-1] < text.offsets[1:]]] = True
    return np.flatnonzero(cut)


def _byte_letters() -> dict[int, str]:
    """Byte-level BPE writes printable Latin-1 bytes as themselves and the others from U+0100 on."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = (b for b in range(256) if b not in plain)
    return {b: chr(0x100 + k) for k, b in enumerate(others)}


class PieceEncoder:
    """Encodes pieces with a tokenizer file and remembers the latest ones."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.latest: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.letters = _byte_letters()
        self.plain = None
        probes = ["and", "Étude", "straße", "unbelievably", "A"]
        for prepare in (lambda space, word: space + word, lambda space, word: word.lower()):
            self.plain = prepare
            if all(self._word(space, w) == self._whole([space + w])[0] for w in probes for space in ("", " ")):
                break
        else:
            self.plain = None

    def _word(self, space: str, word: str) -> bytes:
        """Ids of a piece that is one word of Latin letters, straight from the tokenizer's model."""
        shown = self.plain(space, word)
        if space or not shown.isascii():
            shown = shown.encode().decode("latin-1").translate(self.letters)
        return array("I", [t.id for t in self.tokenizer.model.tokenize(shown)]).tobytes()

    def _whole(self, pieces: list[str]) -> list[bytes]:
        """Ids of any pieces, through all steps of the tokenizer."""
        found = []
        for k in range(0, len(pieces), _ENCODE_AT_ONCE):
            done = self.tokenizer.encode_batch_fast(pieces[k:k + _ENCODE_AT_ONCE], add_special_tokens=False)
            found += [array("I", e.ids).tobytes() for e in done]
        return found

    def encode(self, pieces: list[str]) -> list[bytes]:
        """Ids of each piece as little-endian 32-bit integers."""
        if len(self.latest) > CACHED_PIECES:
            self.latest, self.older = {}, self.latest
        latest, older, rest = self.latest, self.older, []
        found: list[bytes | None] = []
        for piece in pieces:
            ids = latest.get(piece)
            if ids is None:
                ids = older.get(piece)
                if ids is None and self.plain and piece[0] != "\n" and (word := _WORD.fullmatch(piece)):
                    ids = self._word(piece[:word.start(1)], word[1])
                if ids is None:
                    rest.append(len(found))
                else:
                    latest[piece] = ids
            found.append(ids)
        for k, ids in zip(rest, self._whole([pieces[k] for k in rest]), strict=True):
            found[k] = latest[pieces[k]] = ids
        return found


@cache
def encoder(name: str) -> PieceEncoder:
    """One encoder per worker process; ``name`` is a file that the session ships to its executors."""
    return PieceEncoder(SparkFiles.get(name))


def ship(df: DataFrame, tokenizer_path: str) -> str:
    """Send a tokenizer file to all executors and return the name under which they find it."""
    df.sparkSession.sparkContext.addFile(tokenizer_path)
    return tokenizer_path.rstrip("/").rpartition("/")[2]


def encoded_pieces(text: Text, name: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[bytes]]:
    """Row and dictionary index of each piece, and token count and ids of each distinct piece."""
    starts = piece_starts(text)
    offsets = np.append(starts, len(text.data)).astype(np.int64)
    pieces = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(text.data))
    distinct = pieces.dictionary_encode()
    ids = encoder(name).encode(distinct.dictionary.to_pylist())
    lengths = np.fromiter(map(len, ids), dtype=np.int64, count=len(ids)) // 4
    return text.rows_of(starts), distinct.indices.to_numpy(), lengths, ids


def token_counts(docs: DataFrame, tokenizer_path: str, limit: int = 1024) -> DataFrame:
    """Number of tokens of every text, without special tokens at its ends.

    Returns ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit``
    tokens), one row per input row. A null text counts as empty and has 0 tokens. Repeated rows and
    null ids are kept as they are; other columns of ``docs`` are ignored. Strings of special tokens
    inside a text count as the tokenizer file has them. Batches are balanced by bytes.
    """
    name = ship(docs, tokenizer_path)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, text in chunks(batches, limit=PIECE_CHUNK_BYTES):
            rows, index, lengths, _ = encoded_pieces(text, name)
            tokens = per_row(rows, len(text), lengths[index])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(text.offsets)), pa.array(tokens)],
                names=["doc_id", "n_bytes", "n_tokens"])

    slim = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    counted = slim.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
