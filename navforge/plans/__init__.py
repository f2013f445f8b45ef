"""Jobs of ``(spark, folder)``, the NAV build pipeline and resumable ingestion."""
