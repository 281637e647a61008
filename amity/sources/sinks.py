"""Writers for results: headerless CSV, centre files, reports and labelled points."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def delimited_line(df: DataFrame) -> Column:
    """A row as comma-separated text: nothing quoted, null as an empty field.

    A comma or line break inside text would shift the fields after it, so each becomes a space.
    """
    fields = []
    for f in df.schema.fields:
        text = F.col(f"`{f.name}`").cast("string")
        if isinstance(f.dataType, T.StringType):
            text = F.translate(text, ",\r\n", "   ")
        fields.append(F.coalesce(text, F.lit("")))
    return F.array_join(F.array(*fields), ",")


def write_csv(df: DataFrame, path: str) -> None:
    """Headerless comma-separated text, as ``read_delimited`` reads it."""
    df.select(delimited_line(df).alias("value")).write.mode("overwrite").text(path)


def vector_text(cols: list[str]) -> Column:
    """Coordinates joined as ``a,b,c`` using the string form of doubles."""
    return F.concat_ws(",", *[F.col(c).cast("double").cast("string") for c in cols])


def write_centers(centers: DataFrame, path: str, cols: list[str], id_col: str = "cluster_id",
                  with_ids: bool = True) -> None:
    """Centres as ``id<TAB>a,b,c`` lines (or ``a,b,c`` without ids), in id order.

    A centre set has K rows, so it is written as one ordered file.
    """
    line = (F.concat_ws("\t", F.col(id_col).cast("string"), vector_text(cols))
            if with_ids else vector_text(cols))
    (centers.select(F.col(id_col), line.alias("value"))
     .coalesce(1).sortWithinPartitions(id_col).select("value")
     .write.mode("overwrite").text(path))


def write_labelled(df: DataFrame, path: str, cols: list[str], id_col: str = "cluster_id") -> None:
    """Every labelled row as ``id<TAB>a,b,c``, written in parallel."""
    (df.select(F.concat_ws("\t", F.col(id_col).cast("string"), vector_text(cols)).alias("value"))
     .write.mode("overwrite").text(path))


def write_report(report: DataFrame, path: str, cols: list[str], noun: str,
                 converged: bool, iterations: int) -> None:
    """A status line, a blank line, a heading, then ``<noun> i: a,b,c`` per centre."""
    status = (f"Converged after {iterations} iterations." if converged
              else f"Stopped after {iterations} iterations without converging.")
    spark = report.sparkSession
    head = spark.createDataFrame([(-3, status), (-2, ""), (-1, f"Final {noun.lower()}s:")],
                                 "ord INT, value STRING")
    body = report.select(
        F.col("cluster_id").alias("ord"),
        F.concat(F.lit(f"{noun} "), F.col("cluster_id").cast("string"), F.lit(": "),
                 vector_text(cols)).alias("value"))
    (head.unionByName(body).coalesce(1).sortWithinPartitions("ord").select("value")
     .write.mode("overwrite").text(path))
