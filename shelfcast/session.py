"""Session helpers: where jobs keep their tables, checkpoints and stream state.

A cluster names one shared folder in ``spark.checkpoint.dir``; every stored table,
stream checkpoint and lineage checkpoint of this package lives below it. Only a
local-mode session without that setting gets a fresh scratch folder of its own.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

_LOCAL_ROOTS: dict[str, str] = {}


def work_root(spark: SparkSession) -> str:
    """The shared folder for this package's outputs, from ``spark.checkpoint.dir``."""
    conf_value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not conf_value:
        try:
            conf_value = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            conf_value = None
    if conf_value:
        return conf_value.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a shared folder before running shelfcast jobs on a cluster")
    app = spark.sparkContext.applicationId
    if app not in _LOCAL_ROOTS:
        _LOCAL_ROOTS[app] = tempfile.mkdtemp(prefix="shelfcast-")
        spark.sparkContext.setCheckpointDir(_LOCAL_ROOTS[app] + "/checkpoints")
    return _LOCAL_ROOTS[app]


def source_tag(path: str) -> str:
    """A short stable tag for a source location, so outputs of different inputs never mix."""
    return hashlib.sha1(path.rstrip("/").encode()).hexdigest()[:12]


def job_dir(spark: SparkSession, job: str, source: str, work_dir: str | None = None) -> str:
    """The folder owned by one job over one source."""
    base = (work_dir or work_root(spark)).rstrip("/")
    return f"{base}/{job}/{source_tag(source)}"
