"""kontor: back-office workflow KPIs on Spark.

Turns order, intake, appointment and invoice tables into working-day calendars,
cleansed star-schema facts, backlog, expiry and controlling KPIs, a one-row
dashboard and a daily KPI history. Also ships Spark jobs for host-log
redaction, threshold alerts with cooldowns and Markdown link audits.

Layout:
  functions/  column-level building blocks (calendar, date cleansing, slugs, redaction)
  operators/  DataFrame -> DataFrame transformations (dimensions, facts, KPIs, reports, logs, links)
  sources/    reading the warehouse tables and the stores this library writes
  streaming/  Structured Streaming jobs (alert cooldown, expiry change feed)
  plans/      end-to-end jobs taking (spark, location) that compose the above
"""

from kontor.rules import Rules, DEFAULT_RULES

__all__ = ["Rules", "DEFAULT_RULES"]
