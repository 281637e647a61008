"""Where jobs keep their outputs and restartable state.

Everything a job writes (result files, per-round clustering state, streaming
checkpoints and sinks) goes under the folder the cluster names in
``spark.checkpoint.dir``, which is shared storage on a real cluster.  Only when
the session has no such setting (a local test session) do we pick a folder
under the session's warehouse directory and register it as the checkpoint dir.
"""

from __future__ import annotations

import hashlib
import json
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


#: Raise this when saved state changes its form or meaning, so that jobs start anew.
STATE_VERSION = 1


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, registered once if missing."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        current = spark.sparkContext.getCheckpointDir()
        # Spark adds a per-application subfolder; jobs key their state by the
        # folder the user chose so that a new application finds it again.
        base = current.rstrip("/").rsplit("/", 1)[0] if current else None
    if not base:
        base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_amity_checkpoints"
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, without lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def fingerprint(**params) -> str:
    """A short stable name for a job's inputs and parameters."""
    text = json.dumps({"v": STATE_VERSION, **params}, sort_keys=True, default=str)
    return hashlib.sha1(text.encode()).hexdigest()[:16]


NAMESPACE_KEY = "amity.workspace.namespace"


def job_dir(spark: SparkSession, job: str, **params) -> str:
    """A folder for one job run, stable for equal inputs so restarts find it.

    Setting ``amity.workspace.namespace`` in the session keeps the state of
    separate, independent runs of the same jobs apart.
    """
    namespace = spark.conf.get(NAMESPACE_KEY, "") or "default"
    return f"{checkpoint_root(spark)}/amity/{namespace}/{job}/{fingerprint(**params)}"


def run_dir(folder: str) -> str:
    """A new folder inside ``folder``, so that a run never replaces what an earlier one returned."""
    return f"{folder}/run={uuid.uuid4().hex}"


def read_parquet_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing was written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One of the Parquet tables stored as ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(base_dir, name))


def save_result(df: DataFrame, out_dir: str, csv: bool = True) -> DataFrame:
    """Write a job's result once as Parquet (exact) and as headerless CSV, return it.

    The returned DataFrame reads the written Parquet, so collecting it does not
    run the job a second time.
    """
    from amity.sources.sinks import write_csv

    out_dir = run_dir(out_dir)
    df.write.parquet(f"{out_dir}/table")
    saved = df.sparkSession.read.parquet(f"{out_dir}/table")
    if csv:
        write_csv(saved, f"{out_dir}/csv")
    return saved


def source_stamp(spark: SparkSession, path: str) -> str:
    """A digest of the files under ``path`` (names, sizes, modification times).

    Saved job state keyed by it is not reused once the input is rewritten.
    Only the listing is read, not the file contents.
    """
    listing = (spark.read.format("binaryFile").load(path)
               .select("path", "length", "modificationTime").collect())
    text = "|".join(sorted(f"{r[0]}:{r[1]}:{r[2]}" for r in listing))
    return hashlib.sha1(text.encode()).hexdigest()[:16]
