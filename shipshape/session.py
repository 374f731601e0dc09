"""Where jobs keep checkpoints and outputs.

Jobs write only below the session's shared checkpoint folder
(``spark.checkpoint.dir``), which a cluster points at storage every executor
can reach. Each run takes a fresh sub-folder, so nothing is ever overwritten
or removed behind a caller's back.
"""

from __future__ import annotations

import datetime as _dt
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set with ``setCheckpointDir``).

    A purely local session without one gets a new temporary folder, as its
    tasks run on this machine. On a cluster the folder must be set.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[[^]]*\])?", context.master):
            raise RuntimeError("spark.checkpoint.dir is not set: point it at a folder that every executor can reach")
        root = tempfile.mkdtemp(prefix="shipshape-")
        context.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` below the checkpoint root."""
    stamp = _dt.datetime.now(_dt.UTC).strftime("%Y%m%dT%H%M%S")
    return f"{checkpoint_root(spark)}/shipshape/{job}/{stamp}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint into the shared folder, so lost executors cannot force a long replay."""
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{checkpoint_root(spark)}/rdd-checkpoints")
    # cached first, so the rows are computed once for both the count and the checkpoint files
    cached = df.persist()
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()


def case_sensitive_session(spark: SparkSession) -> SparkSession:
    """A session of the same application that tells column names apart by case.

    One-hot columns keep their level's case (``Deck_A`` next to ``Deck_a``).
    Tables that belong to this session can be selected from, written and read
    like any other. The caller's settings are taken over and stay unchanged.
    """
    own = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            own.conf.set(key, value)
    own.conf.set("spark.sql.caseSensitive", "true")
    return own


@contextmanager
def case_sensitive(spark: SparkSession) -> Iterator[None]:
    """Resolve column names case-sensitively while writing or reading an encoded table.

    One-hot columns keep their level's case (``Sex_female`` next to
    ``Sex_Female``); Parquet readers and writers reject such names unless
    names are case-sensitive. The previous setting is restored afterwards.
    """
    key = "spark.sql.caseSensitive"
    before = spark.conf.get(key, "false")
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, before)
