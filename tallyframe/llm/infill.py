"""Fill-in-the-middle training texts: cut a text into three parts and move the middle to the end.

One match of a repeated group takes in a whole text and remembers the end of every repetition, which are
the places at which a text may be cut.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKS = "<[PSM]>"
RATE = 50
SUFFIX_FIRST_RATE = 80
SEED = "42:"
# A word with the blanks before it, or the blanks at the end of the text.
UNITS = r"([\x20\x09-\x0D]*+[^\x20\x09-\x0D]++|[\x20\x09-\x0D]++)*"
# The matcher needs about 300 bytes for each unit, so texts beyond this length are matched in stretches.
STRETCH = 1 << 20
ADDED = StructType().add("form", StringType()).add("n", LongType()).add("prefix_chars", LongType()).add(
    "middle_chars", LongType()).add("output", StringType())


@cache
def _patterns():
    import regex

    return regex.compile(UNITS), regex.compile(r"(?<=[^\x20\x09-\x0D])[\x20\x09-\x0D]")


def unit_ends(text: str) -> array:
    """The end of every unit of ``text``, in characters."""
    units, word_end = _patterns()
    ends, start = array("q"), 0
    while start < len(text):
        border = word_end.search(text, start + STRETCH) if len(text) - start > STRETCH else None
        stop = border.start() if border else len(text)
        ends.extend(units.fullmatch(text, start, stop).ends(1))
        start = stop
    return ends


def cuts(text: str, first: int, second: int) -> tuple[int, int, int]:
    """Number of units of ``text``, and the ends of the prefix and of the middle in characters.

    Of n units, the prefix has ``first % (n + 1)`` and prefix and middle together ``second % (n + 1)``, or
    the other way round if that is fewer.
    """
    ends = unit_ends(text)
    low, high = sorted((first % (len(ends) + 1), second % (len(ends) + 1)))
    return len(ends), ends[low - 1] if low else 0, ends[high - 1] if high else 0


def arrange(text: str, form: str, low: int, high: int) -> str:
    """``text`` with its parts marked and in the order of ``form``."""
    prefix, middle, suffix = text[:low], text[low:high], text[high:]
    if form == "psm":
        return f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"
    if form == "spm":
        return f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    return text


def _draws(key: Column, seed: str) -> list[Column]:
    """Four whole numbers below 2^32 that depend on the key and the seed alone."""
    digest = F.sha2(F.concat(F.lit(seed), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)]


def _transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string())
    for batch in batches:
        text, first, second, form = batch.columns[-4:]
        start, size, rows = 0, 0, []
        for k in range(batch.num_rows):
            whole, how = text[k].as_py(), form[k].as_py()
            n, low, high = cuts(whole, first[k].as_py(), second[k].as_py())
            moved = how != "plain"
            rows.append((n, low if moved else None, high - low if moved else None, arrange(whole, how, low, high)))
            size += len(whole)
            if size > STRETCH or k == batch.num_rows - 1:
                columns = [pa.array(c, type=t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)]
                own = batch.slice(start, len(rows)).columns
                yield pa.RecordBatch.from_arrays([*own[:-4], own[-1], *columns], names=[*batch.schema.names[:-4], *ADDED.names])
                start, size, rows = k + 1, 0, []


def fill_in_middle(docs: DataFrame, rate: int = RATE, suffix_first_rate: int = SUFFIX_FIRST_RATE, seed: str = SEED) -> DataFrame:
    """Turn ``rate`` percent of the texts into infilling examples, chosen and cut by a hash of ``doc_id``.

    Adds ``form``, ``n`` (units of the text), ``prefix_chars``, ``middle_chars`` and ``output``. The form is
    ``spm`` (suffix, prefix, middle) for ``suffix_first_rate`` percent of the examples and ``psm`` for the
    others; each part follows its mark. All other texts are ``plain``: they are their own output and have no
    part lengths. So are empty texts and texts that hold a mark themselves. A null text counts as empty and a
    null ``doc_id`` as one without digits. All rows and columns of ``docs`` stay, except that columns with the
    added names are replaced; rows with the same ``doc_id`` draw the same numbers.
    """
    kept = docs.drop(*ADDED.names)
    first, second, third, fourth = _draws(F.col("doc_id"), seed)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    plain = (text == "") | text.rlike(MARKS) | (third % 100 >= rate)
    form = F.when(plain, "plain").when(fourth % 100 < suffix_first_rate, "spm").otherwise("psm")
    drawn = docs.select(*(F.col(f"`{c}`") for c in kept.columns), text, first, second, form)
    return drawn.mapInArrow(_transform, StructType([*kept.schema, *ADDED]))


def restored(output: str = "output", form: str = "form") -> Column:
    """The original text of a result of :func:`fill_in_middle`."""
    parts = F.split(F.col(output), MARKS)
    first, second, middle = (F.element_at(parts, k) for k in (2, 3, 4))
    return F.when(F.col(form) == "plain", F.col(output)).when(
        F.col(form) == "psm", F.concat(first, middle, second)).otherwise(F.concat(second, middle, first))
