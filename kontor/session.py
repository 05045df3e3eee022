"""Session helpers: a tuned builder, the run's reference date and the shared work folder."""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid

from pyspark.sql import SparkSession

from kontor.rules import DEFAULT_AS_OF, DEFAULT_NOW

AS_OF_CONF = "kontor.as_of"
NOW_CONF = "kontor.now"


def build_session(master: str | None = None, app_name: str = "kontor", **conf: str) -> SparkSession:
    """A session with adaptive execution on; on a cluster, leave ``master`` unset.

    Constraint propagation is switched off: the dashboard combines dozens of
    joins, aggregates and scalar subqueries, where inferring constraints costs
    more planning time than it saves, and the jobs state their pushable
    filters (raw date windows, key filters) explicitly.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.constraintPropagation.enabled": "false",
    }
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def resolve_as_of(spark: SparkSession, as_of: dt.date | str | None = None) -> dt.date:
    """The reference date: the argument, else ``kontor.as_of`` from the session, else the default."""
    if as_of is None:
        as_of = spark.conf.get(AS_OF_CONF, None) or DEFAULT_AS_OF
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    if isinstance(as_of, dt.datetime):
        as_of = as_of.date()
    return as_of


def resolve_now(spark: SparkSession, now: dt.datetime | str | None = None) -> dt.datetime:
    """The run time stamped into audit columns: argument, else ``kontor.now``, else the default."""
    if now is None:
        now = spark.conf.get(NOW_CONF, None) or DEFAULT_NOW
    if isinstance(now, str):
        now = dt.datetime.fromisoformat(now)
    return now


def work_root(spark: SparkSession) -> str:
    """The shared folder for stores, checkpoints and stream state.

    It is the cluster's ``spark.checkpoint.dir``. Only a local-mode session
    without one gets a fresh scratch folder of its own, so that tests and
    single-machine runs work; a cluster session without the setting fails.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="kontor-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder for one run of a job, unique per call, under the shared work folder."""
    return f"{work_root(spark).rstrip('/')}/kontor-runs/{job}-{uuid.uuid4().hex[:12]}"


def default_store_path(spark: SparkSession, location: str | None, store: str = "expiry") -> str:
    """The standing store of a warehouse location under the shared work folder.

    The nightly job publishes there by default and the dashboard reads from
    there, so an interactive dashboard for the refreshed date does not redo the
    appointment aggregation.
    """
    import hashlib

    place = location or f"{spark.catalog.currentCatalog()}.{spark.catalog.currentDatabase()}"
    tag = hashlib.sha1(place.encode()).hexdigest()[:12]
    return f"{work_root(spark).rstrip('/')}/kontor-stores/{store}-{tag}"
