"""Session helpers: where jobs put intermediate and output data.

Jobs that write keep their files under the shared folder the cluster names in
``spark.checkpoint.dir``; that folder is read from the session, never assumed.
"""

from __future__ import annotations

import uuid
import zlib

from pyspark.sql import SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; raises if the cluster names none."""
    folder = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise ValueError("spark.checkpoint.dir is not set; name a shared folder for job data")
    return folder.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of ``name`` under the checkpoint folder."""
    return f"{checkpoint_dir(spark)}/mensa-{name}-{uuid.uuid4().hex[:12]}"


def input_folder(spark: SparkSession, name: str, source: str) -> str:
    """The one folder for the output of ``name`` over the input ``source`` under the checkpoint folder."""
    return f"{checkpoint_dir(spark)}/mensa-{name}-of-{zlib.crc32(source.encode()):08x}"
