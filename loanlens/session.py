"""Session helpers: the shared work folder and a session for local runs."""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from loanlens import __version__


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write their tables and cut lineage there. When the session names no
    folder (a local run or a test), a fresh one is made once per session and
    set as the checkpoint directory. On a cluster that is an error, since
    executors could not see the folder.
    """
    jsc = spark.sparkContext._jsc
    current = jsc.sc().getCheckpointDir()
    if current.isDefined():
        return str(current.get()).rstrip("/")
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local") or master.startswith("local-cluster"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="loanlens-")
    spark.sparkContext.setCheckpointDir(local)
    spark.conf.set("spark.checkpoint.dir", local)
    return local


def _input_tag(spark: SparkSession, data_dir: str) -> str:
    """A short tag that changes when any file below the input folder changes.

    Files are listed by Spark, so the folder may be in any store it reads, and
    only their names, sizes and times are looked at.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(data_dir)
    seen = files.select(F.xxhash64("path", "length", "modificationTime").alias("h")).agg(F.count("h"), F.bit_xor("h")).first()
    return hashlib.sha1(f"{data_dir}:{__version__}:{seen[0]}:{seen[1]}".encode()).hexdigest()[:12]


def workspace(spark: SparkSession, data_dir: str) -> str:
    """Folder for the tables built from one input folder."""
    return f"{checkpoint_root(spark)}/loanlens/{_input_tag(spark, data_dir)}"


def local_session(cores: int = 8, shuffle_partitions: int = 8, app_name: str = "loanlens") -> SparkSession:
    """A local session sized for one machine, with adaptive execution on."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, once per SparkContext.

    Grouped-map and Arrow UDFs call helpers of this package inside Python
    workers. The package is zipped and added with ``addPyFile``, the same
    way ``spark-submit --py-files`` distributes code to executors.
    """
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    import zipfile

    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="loanlens-pkg-")
    archive = os.path.join(out_dir, "loanlens.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _dirs, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(key)
