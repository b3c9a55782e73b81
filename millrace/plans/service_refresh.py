"""Entry point that refreshes the ingest service's log tables and daily reports.

Ingests provenance events, request logs and application logs, then
rebuilds the processor, request-error and error-signature reports from the
stored ingested tables.  Every table is written to its own location under
the run root by overwrite, so a rerun, or a restart after a stop at any
step, produces the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.plans import applogs, provenance, weblogs
from millrace.session import fresh_location


def service_logs_refresh(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Ingest the three logs, rebuild the daily reports; rows per stored table."""
    root = root or fresh_location(spark, "service_logs")
    events = provenance.flow_event_ingest(spark, source_dir, root=f"{root}/flow_event_ingest")
    requests = weblogs.request_log_ingest(spark, source_dir, root=f"{root}/request_log_ingest")
    records = applogs.app_log_ingest(spark, source_dir, root=f"{root}/app_log_ingest")
    reports = {
        "processor_daily_throughput": provenance.processor_days(events),
        "request_error_rates": weblogs.error_rates(requests.filter("parsed")),
        "error_signature_counts": applogs.error_signatures(records),
    }
    stored = {"flow_event_ingest": events, "request_log_ingest": requests, "app_log_ingest": records}
    for name, df in reports.items():
        df.write.mode("overwrite").parquet(f"{root}/{name}")
        stored[name] = spark.read.parquet(f"{root}/{name}")
    counts = [df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("table_name"), "n_rows")
              for name, df in stored.items()]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
