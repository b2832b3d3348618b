"""A Spark session configured for the shop's jobs.

The jobs run on any session; this helper only collects the settings that
matter for them at scale, so a deployment can start from them.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings the jobs are designed around. Adaptive execution re-plans at run
# time: it coalesces small shuffle partitions, splits skewed ones (a hot
# product or account), and turns joins against small aggregates into
# broadcasts. Input splits of 256 MB keep tasks few but bounded.
RECOMMENDED_CONFIG = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "static",
    # Checkpointed intermediates (such as the aggregate the three reports
    # share) are removed once no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    app_name: str = "shop-analytics",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """A session with the recommended settings.

    ``shuffle_partitions`` should give shuffle partitions of a few hundred MB
    at the expected input size (adaptive execution coalesces from there);
    ``checkpoint_dir`` must be shared storage on a cluster.
    """
    builder = SparkSession.builder.appName(app_name)
    if master is not None:
        builder = builder.master(master)
    settings = dict(RECOMMENDED_CONFIG)
    if shuffle_partitions is not None:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if checkpoint_dir is not None:
        settings["spark.checkpoint.dir"] = checkpoint_dir
    settings.update(extra or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
