"""Status history per monitoring session: what happened while the monitor was stopped is unknown."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foreman.operators.ordered import carry, time_slice
from foreman.operators.status import ORDER, SLICE_SECONDS, period_table, status_changes

DAY_SECONDS = 86_400


def session_spans(sessions: DataFrame) -> DataFrame:
    """When each session ran: ``SessionId, SessionStart, SessionEnd`` (NULL while it is running).

    A session ends at its stop or at the next one's start, whichever comes
    first, so sessions never overlap; one that crashed has no stop of its own.
    The table has one row per start of the monitor, so one window may sort it.
    """
    following = F.lead("started_at").over(Window.orderBy("started_at", "session_id"))
    return (sessions.select(F.col("session_id").alias("SessionId"), F.col("started_at").alias("SessionStart"),
                            F.least("stopped_at", following).alias("SessionEnd"))
            .where("SessionEnd IS NULL OR SessionEnd > SessionStart"))


def in_sessions(samples: DataFrame, spans: DataFrame) -> DataFrame:
    """The samples observed during a session, with its ``SessionId``."""
    latest = samples.agg(F.max("observed_at")).scalar()
    until = F.least("SessionEnd", latest)
    days = (spans.where(F.col("SessionStart") <= until)
            .withColumn("__day", F.explode(F.sequence(time_slice("SessionStart", DAY_SECONDS),
                                                      time_slice(until, DAY_SECONDS)))))
    inside = (F.col("observed_at") >= F.col("SessionStart")) & (
        F.col("SessionEnd").isNull() | (F.col("observed_at") < F.col("SessionEnd")))
    return (samples.withColumn("__day", time_slice("observed_at", DAY_SECONDS)).join(days, "__day")
            .where(inside).select(*samples.columns, "SessionId"))


def session_changes(samples: DataFrame, spans: DataFrame) -> DataFrame:
    """Status changes within each session; a machine's first sample there always counts as one."""
    return status_changes(in_sessions(samples, spans), keys=("SessionId", "equipment_id"))


def session_history(changes: DataFrame, spans: DataFrame, equipment: DataFrame,
                    primary_resources: DataFrame) -> DataFrame:
    """Status periods that end with the machine's next change or with their session."""
    periods = carry(changes, ["SessionId", "equipment_id"], ORDER, F.col("observed_at"),
                    time_slice("observed_at", SLICE_SECONDS), "__next", reverse=True)
    periods = (periods.join(spans.select("SessionId", "SessionEnd"), "SessionId")
               .withColumn("ToDate", F.coalesce("__next", "SessionEnd")))
    return period_table(periods, equipment, primary_resources, first=["SessionId"])
