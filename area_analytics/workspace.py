"""Where jobs keep their own files.

Jobs that store intermediate or published data need a folder every executor can reach. The
cluster names one in ``spark.checkpoint.dir``; jobs read it from the session and never fall back
to a machine-local folder. Each call takes a fresh subfolder, so a DataFrame returned earlier
keeps its files while later calls write elsewhere.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; an error when it is unset."""
    root = spark.conf.get(CHECKPOINT_SETTING, None)
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_SETTING} is not set; name a folder that every executor can reach"
        )
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the shared root for one run of a job."""
    return f"{shared_root(spark)}/area_analytics/{label}-{uuid.uuid4().hex}"


def job_folder(spark: SparkSession, label: str) -> str:
    """A stable folder under the shared root for state that outlives one call (tables)."""
    return f"{shared_root(spark)}/area_analytics/{label}"
