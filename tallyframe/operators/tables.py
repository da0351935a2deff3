"""Joins, unions, ordering and sampling of whole tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.functions import key_hash, qcol
from tallyframe.operators.ranks import hash_row_number


def left_lookup(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a keyed table's columns; ``other`` must be unique on ``keys`` so the row count is kept."""
    return df.join(other, list(keys), "left")


def attach_to_spine(spine: DataFrame, features: DataFrame, key: str = "SK_ID_CURR") -> DataFrame:
    """One row per spine key: keys without history get NULL features, history without a key is dropped."""
    return spine.join(features, key, "left")


def assemble_blocks(blocks: Mapping[str, DataFrame] | Sequence[DataFrame], key: str = "SK_ID_CURR",
                    shared: Sequence[str] = ("split",)) -> DataFrame:
    """Place blocks side by side with left joins on ``key``, the first block being the spine.

    A feature name that appears in two blocks, in whatever case, is rejected rather than silently duplicated. Columns in
    ``shared`` (such as ``split``) are taken from the first block only.
    """
    frames = list(blocks.values()) if isinstance(blocks, Mapping) else list(blocks)
    names = list(blocks) if isinstance(blocks, Mapping) else [str(i) for i in range(len(frames))]
    seen: dict[str, str] = {c.lower(): names[0] for c in frames[0].columns}
    out = frames[0]
    for name, frame in zip(names[1:], frames[1:]):
        cols = [c for c in frame.columns if c != key and c not in shared]
        clash = [c for c in cols if c.lower() in seen]
        if clash:
            raise ValueError(f"block {name!r} repeats columns of block {seen[clash[0].lower()]!r}: {clash[:5]}")
        seen.update({c.lower(): name for c in cols})
        out = out.join(frame.select(qcol(key), *map(qcol, cols)), key, "left")
    return out


def keep_members(df: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key occurs in ``keys`` (a semi-join: no duplication, no added columns)."""
    return df.join(keys, list(on), "left_semi")


def head_rows(df: DataFrame, n: int, order_by: Sequence[str]) -> DataFrame:
    """The first ``n`` rows by an explicit order (a bounded top-n, merged from per-partition tops)."""
    return df.orderBy(*order_by).limit(n)


def sample_rows(df: DataFrame, fraction_denominator: int = 10, key: str = "SK_ID_CURR",
                seed: int = 0) -> DataFrame:
    """Exactly ``floor(N / fraction_denominator)`` rows without replacement.

    Rows are taken in the order of ``key_hash(seed:key)``, so each key is equally likely and the
    draw does not depend on partitioning. Positions come from ``hash_row_number``; no task ranks
    more than one hash range.
    """
    hashed = df.withColumn("__h", key_hash(f"sample{seed}:", key))
    ranked = hash_row_number(hashed, "__h", key, [], out="__i", with_total="__n")
    return ranked.where(F.col("__i") < F.floor(F.col("__n") / fraction_denominator)).drop("__h", "__i", "__n")


def union_splits(train: DataFrame, test: DataFrame, split_col: str = "split") -> DataFrame:
    """Append test to train by column name, tagging each row's split; absent columns become NULL."""
    return train.withColumn(split_col, F.lit("train")).unionByName(
        test.withColumn(split_col, F.lit("test")), allowMissingColumns=True
    )


def stack_folds(frames: Sequence[DataFrame], fold_col: str = "fold", start: int = 1) -> DataFrame:
    """Stack per-fold results, adding a 1-based fold number; duplicates are kept."""
    out = None
    for i, f in enumerate(frames, start=start):
        f = f.withColumn(fold_col, F.lit(i).cast("int"))
        out = f if out is None else out.unionByName(f)
    return out


def rank_importance(importances: DataFrame) -> DataFrame:
    """Importances by descending importance, then feature name."""
    return importances.orderBy(F.desc("importance"), F.asc("feature"))


def top_features(fold_importances: DataFrame, n: int = 40) -> DataFrame:
    """The ``n`` features with the highest mean importance over folds, ranked from 1; ties by name."""
    means = fold_importances.groupBy("feature").agg(F.avg("importance").cast("double").alias("mean_importance"))
    top = means.orderBy(F.desc("mean_importance"), F.asc("feature")).limit(n)
    # A window over at most n rows assigns the ranks.
    from pyspark.sql import Window

    w = Window.orderBy(F.desc("mean_importance"), F.asc("feature"))
    return top.withColumn("rank", F.row_number().over(w).cast("int"))
