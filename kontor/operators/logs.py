"""Host log jobs: redaction, metric parsing, alerts and their cooldown, host checks, processes and outages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kontor.functions.redact import redact
from kontor.session import new_run_dir

# A metric record: bracketed stamp, then KEY=value pairs separated by single
# spaces, optionally one trailing space. Values are "..." strings or have no space.
_KEY = r"[A-Z][A-Z0-9_]*"
_VALUE = r'(?:"[^"]*"|[^ "][^ ]*|)'
METRIC_LINE = rf"^\[(\d{{4}}-\d{{2}}-\d{{2}} \d{{2}}:\d{{2}}:\d{{2}})\] {_KEY}={_VALUE}(?: {_KEY}={_VALUE})*+ ?$"
PAIR = rf'({_KEY})=("[^"]*"|[^ "][^ ]*|)'
NUMBER = r"^(\d+(?:\.\d+)?)(%|MB/s|MB)?$"

# Threshold rules: (metric, comparison, limit, alert key, level).
THRESHOLD_RULES = (
    ("CPU_LOAD", ">", 80.0, "perf_high_cpu", "ALERT"),
    ("MEM_USAGE", ">", 85.0, "perf_high_memory", "ALERT"),
    ("PG_CACHE_HIT", "<", 95.0, "perf_low_cache_hit", "WARNING"),
)


def redact_logs(df: DataFrame, col: str = "line", mask_ips: bool = False, escape: bool = True) -> DataFrame:
    """Every row kept, ``col`` rewritten by :func:`kontor.functions.redact.redact`."""
    return df.withColumn(col, redact(F.col(col), mask_ips, escape))


def is_metric_line(col: Column) -> Column:
    """Whether a line is a metric record with a stamp that exists; 30 February makes it free text."""
    return F.coalesce(col.rlike(METRIC_LINE) & _stamp(col).isNotNull(), F.lit(False))


def _stamp(line: Column) -> Column:
    return F.substring(line, 2, 19).try_cast("timestamp_ntz")


def parse_metrics_log(lines: DataFrame, dedupe: bool = True, keep: tuple[str, ...] = ()) -> DataFrame:
    """One typed row per ``KEY=value`` pair of each metric line; re-shipped copies count once.

    ``keep`` names further columns of the lines to carry along.

    Lines are filtered and de-duplicated on ``(host, line_no)`` before the pairs
    are exploded, so the shuffle carries raw lines rather than pairs.
    """
    metric = lines.where(is_metric_line(F.col("line")))
    if dedupe:
        metric = metric.dropDuplicates(["host", "line_no"])
    body = F.expr("substring(line, 23)")  # after the 22-character "[yyyy-MM-dd HH:mm:ss] " prefix
    pairs = metric.select(
        "host", "line_no", *keep,
        _stamp(F.col("line")).alias("ts"),
        F.arrays_zip(F.regexp_extract_all(body, F.lit(PAIR), 1).alias("metric"),
                     F.regexp_extract_all(body, F.lit(PAIR), 2).alias("token")).alias("pairs"))
    exploded = pairs.select("host", "line_no", *keep, "ts", F.explode("pairs").alias("p"))
    token = F.col("p.token")
    raw = F.when(token.startswith('"') & token.endswith('"') & (F.length(token) >= 2),
                 F.expr("substring(p.token, 2, length(p.token) - 2)")).otherwise(token)
    num = F.regexp_extract(raw, NUMBER, 1)
    unit = F.regexp_extract(raw, NUMBER, 2)
    is_num = raw.rlike(NUMBER)
    return exploded.select(
        "host", "line_no", "ts", F.col("p.metric").alias("metric"), raw.alias("raw"),
        F.when(is_num, num.cast("double")).alias("value"),
        F.when(is_num & (unit != ""), unit).alias("unit"), *keep,
    )


def quarantine_lines(lines: DataFrame, redacted: bool = True) -> DataFrame:
    """Lines that are not metric records (free text, junk, empty, NULL), optionally redacted."""
    bad = lines.where(~is_metric_line(F.col("line")))
    return redact_logs(bad) if redacted else bad


def threshold_alerts(samples: DataFrame, rules=THRESHOLD_RULES, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per metric line and fired rule; values exactly at a limit and NULL values fire nothing.

    ``keep`` names further columns of the samples to carry along.
    """
    fired = None
    key = None
    level = None
    for metric, op, limit, alert_key, lvl in rules:
        hit = (F.col("metric") == metric) & ((F.col("value") > limit) if op == ">" else (F.col("value") < limit))
        fired = hit if fired is None else fired | hit
        key = F.when(hit, F.lit(alert_key)) if key is None else key.when(hit, F.lit(alert_key))
        level = F.when(hit, F.lit(lvl)) if level is None else level.when(hit, F.lit(lvl))
    return samples.where(fired).select("host", "line_no", "ts", key.alias("alert_key"), level.alias("level"), "value", *keep)


# Host measures that the log states as a share, and the raw values that they come from.
HOST_SHARES = {"cpu": ("CPU_LOAD", "CPU_1MIN", "CPU_CORES"), "mem": ("MEM_USAGE", "MEM_USED", "MEM_TOTAL")}


def derived_host_measures(samples: DataFrame, tolerance: float = 1.0) -> DataFrame:
    """CPU and memory shares worked out from the raw values of each metric line, beside the stated ones.

    Takes the rows of :func:`parse_metrics_log`. ``deviates`` marks a line where only one of both is known or
    they differ by more than ``tolerance`` percentage points. A measure that a line says nothing about has no row.
    """
    used = sorted({metric for metrics in HOST_SHARES.values() for metric in metrics})
    values = [F.max(F.when(F.col("metric") == m, F.col("value"))).alias(m) for m in used]
    lines = samples.groupBy("host", "line_no", "ts").agg(*values)
    shares = F.explode(F.array(*(
        F.struct(F.lit(name).alias("measure"), F.col(stated).alias("stated"), F.when(F.col(whole) > 0, 100 * F.col(part) / F.col(whole)).alias("derived"))
        for name, (stated, part, whole) in HOST_SHARES.items())))
    rows = lines.select("host", "line_no", "ts", shares.alias("s")).select("host", "line_no", "ts", "s.*").where("stated IS NOT NULL OR derived IS NOT NULL")
    # rounding takes away what binary fractions add to a difference
    apart = F.round(F.abs(F.col("stated") - F.col("derived")), 9) > tolerance
    return rows.withColumn("deviates", F.coalesce(apart, F.lit(True)))


def daily_health(samples: DataFrame, rules=THRESHOLD_RULES) -> DataFrame:
    """One row of green, yellow and red flags per host and day, for measures and components.

    Takes the rows of :func:`parse_metrics_log`. A measure beyond its limit once, or one report of a fault, sets
    the day's flag; a flag without any value or report is NULL. ``overall`` is the worst flag.
    """
    def flag(bad: Column, colour: str) -> Column:
        return F.when(F.max(bad), F.lit(colour)).when(F.count(bad) > 0, F.lit("green"))

    names = {"perf_high_cpu": "cpu", "perf_high_memory": "memory", "perf_low_cache_hit": "cache_hit"}
    flags = []
    for metric, op, limit, key, level in rules:
        beyond = F.col("value") > limit if op == ">" else F.col("value") < limit
        flags.append(flag(F.when(F.col("metric") == metric, beyond), "red" if level == "ALERT" else "yellow").alias(names[key]))
    component, faulty = _component(F.col("metric")), F.coalesce(_faulty(F.col("metric"), F.col("raw")), F.lit(False))
    parts = ("postgresql", "docker", "raid")
    flags += [flag(F.when(component == part, faulty), "red").alias(part) for part in parts]
    days = samples.groupBy("host", F.to_date("ts").alias("day")).agg(*flags)
    every = F.array(*names.values(), *parts)
    worst = F.coalesce(*(F.when(F.array_contains(F.array_compact(every), colour), colour) for colour in ("red", "yellow", "green")))
    return days.withColumn("overall", worst)


def slowest_statements(counters: DataFrame, k: int = 10, preview: int = 60) -> DataFrame:
    """The ``k`` statements of each host with the highest mean time, ranked; ties by queryid.

    ``counters`` holds (host, queryid, query, calls, ms): how often a statement ran and the time of each call.
    """
    calls = F.sum("calls")
    total = F.sum(F.col("calls") * F.col("ms")).cast("decimal(18,2)")
    stats = counters.groupBy("host", "queryid").agg(
        F.min("query").alias("query"), calls.cast("bigint").alias("calls"), total.alias("total_ms"), F.max("ms").cast("decimal(18,2)").alias("max_ms"))
    exact = F.col("total_ms") / F.col("calls").cast("decimal(18,0)")
    rank = F.row_number().over(Window.partitionBy("host").orderBy(exact.desc(), "queryid"))
    return stats.withColumn("rank", rank).where(F.col("rank") <= k).select(
        "host", "rank", "queryid", F.left("query", F.lit(preview)).alias("query_preview"), "calls", "total_ms",
        (F.col("total_ms").cast("double") / F.col("calls")).alias("mean_ms"), "max_ms")


def epoch_seconds(ts: Column) -> Column:
    """Seconds since 1970 of a timestamp without time zone."""
    return F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts)


def _following(alerts: DataFrame, keys: list[str], cooldown: int, bucket_seconds: int) -> DataFrame:
    """Add to each alert ``at`` the first one of its key that is at least ``cooldown`` later, as ``then``.

    Looked up from the end of each time bucket of a key; where a bucket has none, the first alert of the
    next bucket that has one is taken, out of a table with one row for each bucket.
    """
    seconds = F.col("at.s")
    asked = alerts.select(*keys, (seconds + cooldown).alias("s"), F.lit(0).alias("kind"), F.lit(None).cast(alerts.schema["at"].dataType).alias("found"), "at")
    both = alerts.select(*keys, seconds.alias("s"), F.lit(1).alias("kind"), F.col("at").alias("found"), "at").union(asked)
    both = both.withColumn("bucket", F.floor(F.col("s") / bucket_seconds))
    backwards = Window.partitionBy(*keys, "bucket").orderBy(F.desc("s"), F.desc("kind"), F.desc("found"))
    both = both.withColumn("later", F.last("found", ignorenulls=True).over(backwards.rowsBetween(Window.unboundedPreceding, 0)))
    buckets = both.groupBy(*keys, "bucket").agg(F.min("found").alias("first"))
    after = Window.partitionBy(*keys).orderBy(F.desc("bucket")).rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.select(F.struct(*keys, "bucket").alias("place"), F.last("first", ignorenulls=True).over(after).alias("beyond"))
    asked = both.where("kind = 0").withColumn("place", F.struct(*keys, "bucket"))
    return asked.join(buckets, "place").select("at", F.coalesce("later", "beyond").alias("then"))


def apply_cooldown(alerts: DataFrame, keys: list[str], cooldown: int, ts: str = "ts",
                   order: str = "line_no", bucket_seconds: int | None = None) -> DataFrame:
    """Alerts emitted under a per-key cooldown measured from the last *emitted* alert.

    Taking a key's alerts by ``ts`` (ties by ``order``): the first is emitted; a
    later one is emitted once ``cooldown`` seconds have passed since the last
    emitted one. Suppressed alerts do not extend the window.

    Each alert points to the first one that could follow it. The emitted ones are
    those on the chain of pointers from a key's first alert, found by pointer
    doubling: each round marks where marked alerts point to, then lets every
    pointer skip as far again. So a storm of any length takes logarithmically many
    rounds, and its alerts are spread over all tasks. The alerts are written to the
    shared work folder first, since every round reads them.
    """
    if cooldown <= 0:
        return alerts
    spark = alerts.sparkSession
    run = new_run_dir(spark, "cooldown")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{run}/{name}")
        return spark.read.parquet(f"{run}/{name}")

    at = F.struct(*keys, epoch_seconds(F.col(ts)).alias("s"), F.col(order).alias("o"))
    alerts = stored(alerts.withColumn("at", at), "alerts")
    nodes = alerts.select(*keys, "at").distinct()
    first = nodes.groupBy(*keys).agg(F.min("at").alias("at")).select("at", F.lit(True).alias("emitted"))
    chain = _following(nodes, keys, cooldown, bucket_seconds or max(86400, cooldown * 24))
    chain = stored(chain.join(first, "at", "left").withColumn("emitted", F.coalesce("emitted", F.lit(False))), "chain-0")
    turn = 0
    while not (marked := chain.where("emitted AND then IS NOT NULL")).isEmpty():
        turn += 1
        reached = marked.select(F.col("then").alias("at"), F.lit(True).alias("reached"))
        further = chain.select(F.col("at").alias("then"), F.col("then").alias("next"))
        chain = stored(chain.join(reached, "at", "left").join(further, "then", "left")
                       .select("at", F.col("next").alias("then"), (F.col("emitted") | F.col("reached").isNotNull()).alias("emitted")), f"chain-{turn}")
    return alerts.dropDuplicates(["at"]).join(chain.where("emitted"), "at", "left_semi").drop("at")


def heaviest_processes(samples: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` heaviest processes of each monitor run, by CPU and by memory.

    A run is one ``(host, ts)``. Re-shipped rows count once, unmeasured ones not at all; ties go to
    the lower pid, then by name. Returns host, ts, resource (``cpu`` or ``mem``), rank, pid, process, value.
    """
    usage = F.explode(F.array(*(F.struct(F.lit(r).alias("resource"), F.col(r).alias("value")) for r in ("cpu", "mem"))))
    rows = (samples.distinct().select("host", "ts", "pid", "process", usage.alias("u"))
            .select("host", "ts", "u.resource", "pid", "process", "u.value").where("value IS NOT NULL"))
    order = Window.partitionBy("host", "ts", "resource").orderBy(F.col("value").desc(), "pid", "process")
    return (rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("host", "ts", "resource", "rank", "pid", "process", "value"))


def alert_report(alerts: DataFrame, heaviest: DataFrame) -> DataFrame:
    """Every alert with the heaviest processes of its monitor run, in the resource that it warns of."""
    resource = F.when(F.col("alert_key") == "perf_high_cpu", "cpu").when(F.col("alert_key") == "perf_high_memory", "mem")
    usage = heaviest.withColumnRenamed("value", "usage")
    return (alerts.withColumn("resource", resource).join(usage, ["host", "ts", "resource"], "left")
            .select("host", "alert_key", "line_no", "ts", "value", "rank", "pid", "process", "usage"))


def _degraded_array(raid: Column) -> Column:
    """Whether a disk array lacks a member, as in ``[U_]``, ``(F)``, ``: inactive`` or ``[2/1]``."""
    wanted, present = (F.regexp_extract_all(raid, F.lit(r"\[(\d+)/(\d+)\]"), F.lit(g)) for g in (1, 2))
    short = F.exists(F.arrays_zip(wanted.alias("n"), present.alias("m")), lambda x: x["m"].cast("double") < x["n"].cast("double"))
    return raid.rlike(r"\[U*_[U_]*\]|\(F\)|:\s*inactive") | short


def _component(metric: Column) -> Column:
    """The part of a host that a metric reports on."""
    return (F.when(metric.isin("PG_STATUS", "PG_CONNECTIONS"), "postgresql")
            .when(metric.isin("DOCKER_STATUS", "DOCKER_WEBAPP"), "docker").when(metric == "RAID_STATUS", "raid"))


def _faulty(metric: Column, raw: Column) -> Column:
    return F.when(metric.isin("PG_STATUS", "DOCKER_STATUS"), raw == "DOWN").when(metric == "RAID_STATUS", _degraded_array(raw))


def host_outages(samples: DataFrame, bucket: str = "DAY") -> DataFrame:
    """Unbroken runs of reports that a host's database, container service or disk array is at fault.

    Takes the rows of :func:`parse_metrics_log`. Returns host, component, start_line_no, started_at,
    ended_at (time of the next healthy report, NULL while there is none) and samples. Reports are
    joined into runs within time buckets first, so that only runs of a busy host meet in one task.
    """
    component, faulty = _component(F.col("metric")), _faulty(F.col("metric"), F.col("raw"))
    reports = (samples.withColumn("component", component).where("component IS NOT NULL")
               .groupBy("host", "line_no", "ts", "component").agg(F.max(F.coalesce(faulty, F.lit(False))).alias("faulty"))
               .select("host", "component", F.date_trunc(bucket, "ts").alias("bucket"), "faulty",
                       F.struct("ts", "line_no").alias("start"), F.lit(1).cast("long").alias("samples")))

    def joined(rows: DataFrame, *keys: str) -> DataFrame:
        in_order = Window.partitionBy(*keys).orderBy("start")
        changed = (F.col("faulty") != F.lag("faulty").over(in_order)).cast("int")
        return (rows.withColumn("changed", changed).withColumn("run", F.sum(F.coalesce("changed", F.lit(0))).over(in_order))
                .groupBy(*keys, "run", "faulty").agg(F.min("start").alias("start"), F.sum("samples").alias("samples")).drop("run"))

    runs = joined(joined(reports, "host", "component", "bucket"), "host", "component")
    ended = F.lead("start.ts").over(Window.partitionBy("host", "component").orderBy("start"))
    return runs.withColumn("ended_at", ended).where("faulty").select(
        "host", "component", F.col("start.line_no").alias("start_line_no"), F.col("start.ts").alias("started_at"), "ended_at", "samples")
