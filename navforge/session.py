"""Session settings the jobs are planned for.

The jobs rely on adaptive query execution for three things: choosing a
broadcast join from the actual size of an aggregated side, splitting a
shuffle partition that a hot key (a busy fund, a large export) makes much
larger than the rest, and coalescing small shuffle partitions. These are
Spark defaults in recent versions; ``recommended_conf`` states them so a
deployment that turned them off can turn them back on.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def recommended_conf() -> dict[str, str]:
    return dict(RECOMMENDED_CONF)


def with_recommended_conf(builder: SparkSession.Builder) -> SparkSession.Builder:
    """Apply the recommended settings to a session builder."""
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder
