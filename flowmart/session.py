"""Session settings and the shared folders jobs write to.

Jobs store tables under a *store root* and cut lineage or keep stream state
under the cluster's checkpoint folder. Both come from the session:

* store root: ``spark.flowmart.store`` if set, else ``<spark.sql.warehouse.dir>/flowmart``;
* checkpoint root: the SparkContext checkpoint folder (``spark.checkpoint.dir``);
  when the session has none, one is set under the store root.

On a cluster both settings name shared storage, so any executor and a
restarted driver see the same files.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

STORE_CONF = "spark.flowmart.store"

# Settings for a standalone run; a cluster submit overrides these with its own.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "flowmart", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the defaults above."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _join(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/"), *[p.strip("/") for p in parts]])


def store_root(spark: SparkSession) -> str:
    """Folder under which named tables are stored."""
    root = spark.conf.get(STORE_CONF, None)
    if root:
        return root.rstrip("/")
    return _join(spark.conf.get("spark.sql.warehouse.dir"), "flowmart")


def store_path(spark: SparkSession, *parts: str) -> str:
    """A path under the store root."""
    return _join(store_root(spark), *parts)


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's checkpoint folder (``spark.checkpoint.dir``).

    When the session names none, one is set under the store root. The
    SparkContext is pointed at the same folder so `DataFrame.checkpoint`
    writes there too.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None) or \
        spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    target = store_path(spark, "_checkpoints")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(target)
    return target


def checkpoint_path(spark: SparkSession, *parts: str) -> str:
    """A path under the checkpoint root."""
    return _join(checkpoint_root(spark), *parts)
