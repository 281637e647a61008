"""Steps that several training-data operators share."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from amity.workspace import checkpoint_root

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, without lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and read back from a new Parquet table in the shared checkpoint folder.

    Unlike a checkpoint, later steps read only the columns they need.
    """
    path = f"{checkpoint_root(df.sparkSession)}/stored/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def small_side(rows: DataFrame, most: int = 1_000_000) -> DataFrame:
    """``rows``, marked for broadcast if there are at most ``most``; a join shuffles more of them.

    Meant for stored rows of a few bytes each, which are quick to count.
    """
    return F.broadcast(rows) if rows.count() <= most else rows


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name), F.lit(""))


def set_aside(docs: DataFrame, *own: str) -> tuple[DataFrame, list[Column]]:
    """``docs`` with only the columns ``own`` under their names, and the columns that restore it.

    The others travel in one struct, so that their names cannot clash with an operator's.
    """
    others = {c: f"c{i}" for i, c in enumerate(docs.columns) if c not in own}
    packed = F.struct(F.lit(0).alias("none"), *[F.col(f"`{c}`").alias(name) for c, name in others.items()])
    return docs.select(*own, packed.alias("_others")), [
        F.col(c) if c in own else F.col(f"_others.{others[c]}").alias(c) for c in docs.columns]
