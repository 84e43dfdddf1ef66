"""Session settings and shared working folders."""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed for; applied only where the session leaves them unset.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # the state of streams on disk, not in the executors' heap
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # a micro-batch saves what it changed, not the whole state
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    for key, value in RECOMMENDED_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    When a local session names none, a fresh folder is made and set as the
    checkpoint folder so that ``DataFrame.checkpoint`` works.  On a cluster, whose
    machines could not share such a folder, that is an error.
    """
    sc = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base:
        if not sc.master.split("[")[0] == "local":
            raise RuntimeError("set spark.checkpoint.dir to a folder that the whole cluster shares")
        base = tempfile.mkdtemp(prefix="plantilla-run-")
        spark.conf.set("spark.checkpoint.dir", base)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(base)
    return base.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared folder for one job run."""
    return f"{shared_dir(spark)}/plantilla/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """Cut lineage with a reliable checkpoint into the shared folder, so the plan
    above this point restarts from files that survive the loss of any executor."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


_SHIPPED: set[str] = set()


def ship_code(spark: SparkSession) -> None:
    """Make this package importable by Python workers (for Pandas UDFs and
    stateful Pandas functions), as ``--py-files`` would.

    Spark itself hands the archive to the executors, so the folder it is packed
    in need not be shared.  Done once per application; skipped when the package
    was itself deployed as an archive."""
    app = spark.sparkContext.applicationId
    package = os.path.dirname(os.path.abspath(__file__))
    if app in _SHIPPED or not os.path.isdir(package):
        return
    folder = os.path.realpath(tempfile.mkdtemp(prefix="plantilla-code-"))
    archive = shutil.make_archive(os.path.join(folder, "plantilla"), "zip", os.path.dirname(package), "plantilla")
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)
