"""Where jobs write: a fresh folder per run under the cluster's shared folder.

Jobs that write tables (landing, publishing, exports, streaming checkpoints)
put their output under the folder the session names in ``spark.checkpoint.dir``.
That folder is shared by every executor on a cluster, so written tables and
checkpoints survive the loss of any one machine.  Each run gets its own
subfolder, so reruns never collide and nothing has to be cleared first.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext._jsc.sc().getCheckpointDir()
        folder = folder.get() if folder.isDefined() else None
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder shared by all executors"
        )
    return folder.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of ``job``."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{shared_folder(spark)}/tripmart/{job}/{stamp}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a folder of its own and read back.

    What follows uses the result as often as it likes, and Spark knows its size.
    """
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
