"""Readers for the plain-text inputs: delimited tables, point files and seed files.

Point and seed files are comma-separated coordinates, one vector per line.  A
seed file's line number is the cluster id of that seed, so seed files are read
whole (they hold K lines) and numbered by line, never by storage order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A plain decimal number: optional sign, digits, optional '.' followed by digits.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def read_delimited(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Headerless, unquoted comma-separated text with a declared positional schema.

    Quotes and backslashes are ordinary characters.  Extra fields are dropped; missing,
    empty or unparsable fields become null.
    """
    fields = F.split("value", ",", -1)
    return spark.read.option("lineSep", "\n").text(path).select(fields.alias("f")).select(*[
        F.nullif(F.get("f", F.lit(i)), F.lit("")).try_cast(f.dataType).alias(f.name) for i, f in enumerate(schema)])


def strip_one_cr(col: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(col, "\r\\z", "")


def parse_lines(lines: DataFrame, line_col: str = "line", dims: int = 3,
                names: tuple[str, ...] = ("x", "y", "z")) -> DataFrame:
    """Parse comma-separated vectors, keeping every line with a validity reason.

    ``reason`` is ``blank`` for an empty or all-space line, ``field_count`` when
    the line does not have ``dims`` fields, ``not_a_number`` when a field (spaces
    around it removed) is not a plain decimal number, and null for a valid line.
    The coordinate columns are doubles for valid lines and null otherwise.
    """
    text = strip_one_cr(F.col(line_col))
    fields = F.split(text, ",", -1)
    trimmed = [F.trim(fields.getItem(i)) for i in range(dims)]
    all_numbers = None
    for t in trimmed:
        ok = F.coalesce(t.rlike(PLAIN_DECIMAL), F.lit(False))
        all_numbers = ok if all_numbers is None else (all_numbers & ok)
    reason = (F.when(text.rlike("^ *\\z"), F.lit("blank"))
              .when(F.size(fields) != dims, F.lit("field_count"))
              .when(~all_numbers, F.lit("not_a_number")))
    out = lines.withColumn("reason", reason)
    valid = F.col("reason").isNull()
    coords = [F.when(valid, trimmed[i].cast("double")).alias(names[i]) for i in range(dims)]
    return out.select("*", *coords).withColumn("valid", valid)


def parse_point_lines(point_lines: DataFrame) -> DataFrame:
    """Raw point-file lines as (file_name, line_offset, x, y, z, valid, reason)."""
    parsed = parse_lines(point_lines)
    return parsed.select("file_name", "line_offset", "x", "y", "z", "valid", "reason")


def parse_seed_lines(seed_lines: DataFrame) -> DataFrame:
    """Seed-file lines as centres: (seed_file, cluster_id, x, y, z, k).

    ``cluster_id`` is the 0-based line number and ``k`` the line count of the
    file.  Seed files hold a handful of lines, so the count is a small
    aggregate joined back on the file name.
    """
    text = strip_one_cr(F.col("line"))
    fields = F.split(text, ",", -1)
    parsed = seed_lines.select(
        "seed_file",
        F.col("line_no").cast("int").alias("cluster_id"),
        *[F.trim(fields.getItem(i)).cast("double").alias(c) for i, c in enumerate(("x", "y", "z"))],
    )
    sizes = seed_lines.groupBy("seed_file").agg(F.count(F.lit(1)).cast("int").alias("k"))
    return parsed.join(sizes, "seed_file").select("seed_file", "cluster_id", "x", "y", "z", "k")


def seeds_from_lines(seed_lines: DataFrame, seed_file: str, max_k: int = 10_000) -> list[list[float]]:
    """The centres of one seed file, in line order, as a K x 3 list.

    A seed set is a handful of vectors; it is brought to the driver so that
    every clustering round can carry it inside the plan as literals.
    """
    rows = (parse_seed_lines(seed_lines.where(F.col("seed_file") == seed_file))
            .orderBy("cluster_id").limit(max_k + 1).collect())
    if not rows:
        raise ValueError(f"seed file {seed_file!r} has no lines")
    if len(rows) > max_k:
        raise ValueError(f"seed file {seed_file!r} has more than {max_k} centres")
    ids = [r["cluster_id"] for r in rows]
    if ids != list(range(len(rows))):
        raise ValueError(f"seed file {seed_file!r} does not number its lines 0..K-1")
    centers = [[r["x"], r["y"], r["z"]] for r in rows]
    for i, c in enumerate(centers):
        if any(v is None for v in c):
            raise ValueError(f"seed {i} of {seed_file!r} is not three numbers")
    return centers


#: Like a plain decimal, or with an exponent.
_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def read_vector_files(spark: SparkSession, path: str, length: int) -> DataFrame:
    """Point files as (file_name, line, vector), one vector of ``length`` numbers per line.

    A line that holds anything else ends the job that reads it, with an error that quotes
    the start of the line and names its file.
    """
    lines = spark.read.text(path).select(F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("line"))
    fields = F.transform(F.split(strip_one_cr(F.col("line")), ",", -1), lambda f: F.trim(f))
    message = F.concat(F.lit(f"expected {length} comma-separated numbers in "), F.col("file_name"), F.lit(", found: "),
                       F.substring("line", 1, 200))
    fits = (F.size("fields") == length) & F.forall("fields", lambda f: f.rlike(_NUMBER))
    return lines.withColumn("fields", fields).select("file_name", "line", F.when(
        fits, F.transform("fields", lambda f: f.try_cast("double"))).otherwise(
        F.raise_error(message).cast("array<double>")).alias("vector"))


def read_center_file(spark: SparkSession, path: str) -> list[list[float]]:
    """A saved centre file (``x,y,z`` or ``id<TAB>x,y,z`` per line) as a K x d list.

    The file is read whole so that line order gives the cluster ids; a centre
    file holds K lines.
    """
    text = spark.read.text(path, wholetext=True).collect()
    if len(text) != 1:
        raise ValueError(f"expected one centre file at {path}")
    centers = []
    for raw in text[0][0].splitlines():
        line = raw.rstrip("\r")
        if not line.strip():
            continue
        if "\t" in line:
            line = line.split("\t", 1)[1]
        centers.append([float(v) for v in line.split(",")])
    if not centers:
        raise ValueError(f"centre file {path} is empty")
    if len({len(c) for c in centers}) > 1:
        raise ValueError(f"the lines of centre file {path} differ in length")
    return centers
