"""The scheduler's stored status periods: details, opening, closing, publishing.

A period is ``[FromDate, ToDate)`` on one resource in one status; a NULL
``ToDate`` means the period is still open.  These operators apply the
monitor's procedures to whole DataFrames: the clock (``as_of``) is always an
argument, and each returns the new period or calendar table.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foreman.functions.columns import (add_days, add_hours, cut, epoch_micros, minutes_crossed, ntz,
                                       sentinel)
from foreman.operators.ordered import carry, time_slice
from foreman.operators.status import LEVELS, ORDER
from foreman.sources.schemas import PERIODS

PERIOD_COLUMNS = [f.name for f in PERIODS.fields]
STATUS_KEY = ["ResourceId", "TimeCategory", "Level1", "Level2", "Level3", "Level4"]
PUBLISHED_DATASET = 15
RETENTION_DAYS = 5


def period_details(periods: DataFrame, primary_resources: DataFrame, planning_equipment: DataFrame) -> DataFrame:
    """Stored periods with their length in whole minutes and their machine's MES id.

    Inner joins period -> resource (by id) -> planning equipment (by name),
    so periods without a listed resource vanish and repeated names multiply
    rows.  ``MinutesInState`` counts minute boundaries crossed; NULL while open.
    """
    res = primary_resources.select(F.col("Id").alias("__rid"), F.col("Name").alias("__rname"))
    names = planning_equipment.select(F.col("EquipmentName").alias("__ename"),
                                                        F.col("EquipmentId").alias("Name"))
    joined = (periods.join(res, periods["ResourceId"] == F.col("__rid"))
              .join(names, F.col("__rname") == F.col("__ename")))
    return joined.select("Id", "ResourceId", "FromDate", "ToDate",
                         minutes_crossed("FromDate", "ToDate").alias("MinutesInState"),
                         "TimeCategory", "Level1", "Level2", "Level3", "Level4", "Name", "Consumed")


def status_opens_named(named_changes: DataFrame) -> DataFrame:
    """Status changes, already carrying ``ResourceId``, as calls that open a period.

    Text is cut to 50 characters and NULL levels become '', as the stored
    procedure's parameters hold them.
    """
    return named_changes.select(
        F.col("sample_id").alias("Id"), F.col("equipment_id").alias("EquipmentId"),
        "ResourceId", F.col("observed_at").alias("FromDate"),
        cut("time_category").alias("TimeCategory"),
        *[F.coalesce(cut(c), F.lit("")).alias(f"Level{i}") for i, c in enumerate(LEVELS, 1)],
        F.col("sample_id"))


def status_closes(opens: DataFrame, slice_seconds: int = 3600) -> DataFrame:
    """Closes implied by a sequence of opens.

    Every open after a machine's first closes, at its ``FromDate``, the
    status of the machine's immediately preceding open.
    """
    prev = F.struct(*[F.col(c) for c in STATUS_KEY])
    d = carry(opens.withColumn("observed_at", F.col("FromDate")), ["EquipmentId"], ORDER, prev,
              time_slice("FromDate", slice_seconds), "__prev")
    return d.where(F.col("__prev").isNotNull()).select(
        *[F.col(f"__prev.{c}").alias(c) for c in STATUS_KEY], F.col("FromDate").alias("CloseAt"))


def open_periods(periods: DataFrame, opens: DataFrame) -> DataFrame:
    """Append one open period per open; existing open periods are not looked for."""
    new = opens.select(
        "Id", "ResourceId", F.lit(None).cast("long").alias("TemplateId"), F.lit(0).alias("IsException"),
        "FromDate", F.lit(None).cast("timestamp_ntz").alias("ToDate"), "TimeCategory",
        "Level1", "Level2", "Level3", "Level4", F.lit(0).alias("Consumed"))
    return periods.select(*PERIOD_COLUMNS).unionByName(new)


def _with_next_close(open_rows: DataFrame, closes: DataFrame, strictly_after: bool,
                     slice_seconds: int) -> DataFrame:
    """Each open period with the earliest matching close at or after (or after) its start.

    An as-of lookup written as one ordered scan: periods and closes of one
    status key are merged into a single time line, and each open period takes
    the nearest close that follows it.  The scan runs backwards through time
    in slices (see ``operators.ordered``), so a busy status key is spread
    over many tasks and no pairs of periods and closes are ever formed.  The
    period's row travels along the line, so nothing is looked up by its id.
    """
    row = F.struct(*PERIOD_COLUMNS)
    closes = closes.where(F.col("ResourceId").isNotNull())
    line = (open_rows.select(*STATUS_KEY, F.col("FromDate").alias("__t"), F.lit(1).alias("__kind"),
                             row.alias("__row"), F.lit(None).cast("timestamp_ntz").alias("__close"))
            .unionByName(closes.select(*STATUS_KEY, F.col("CloseAt").alias("__t"), F.lit(0).alias("__kind"),
                                       F.col("CloseAt").alias("__close")), allowMissingColumns=True))
    # Scanning backwards in time, a close at the same instant as a period's
    # start counts when "at or after" (close sorts later, so it is seen first).
    kind = F.col("__kind") if strictly_after else (1 - F.col("__kind"))
    line = line.withColumn("__tie", kind)
    found = carry(line, STATUS_KEY, ["__t", "__tie"], F.col("__close"),
                  time_slice("__t", slice_seconds), "__next", reverse=True, inclusive=True)
    return found.where(F.col("__kind") == 1).select("__row.*", "__next")


def close_periods(periods: DataFrame, closes: DataFrame, strictly_after: bool = False,
                  slice_seconds: int = 3600) -> DataFrame:
    """Close every open period whose resource, category and four levels match a close.

    The period's ``ToDate`` becomes the earliest matching close not before
    its ``FromDate`` (strictly after with ``strictly_after``) and
    ``Consumed`` 0.  Duplicate open periods all close; periods with a NULL
    resource never do; no match changes nothing.  Periods may share an id.
    """
    may_close = F.col("ToDate").isNull() & F.col("ResourceId").isNotNull()
    found = _with_next_close(periods.where(may_close), closes, strictly_after, slice_seconds)
    closing = F.col("__next").isNotNull()
    found = (found.withColumn("Consumed", F.when(closing, F.lit(0)).otherwise(F.col("Consumed")))
             .withColumn("ToDate", F.col("__next")))
    return periods.where(~may_close).select(*PERIOD_COLUMNS).unionByName(found.select(*PERIOD_COLUMNS))


def record_status_periods(periods: DataFrame, opens: DataFrame, slice_seconds: int = 3600) -> DataFrame:
    """Apply a sequence of status changes to the stored periods: close, then open.

    New open periods are appended; then every open period (stored or new)
    with a resource closes at the earliest matching close strictly after its
    start.
    """
    closes = status_closes(opens, slice_seconds)
    appended = open_periods(periods, opens)
    return close_periods(appended, closes, strictly_after=True, slice_seconds=slice_seconds)


def finalize_periods(periods: DataFrame, as_of: str) -> DataFrame:
    """Close all open periods at ``as_of`` and reset their ``Consumed`` flag.

    Both columns are computed from the old ``ToDate`` in one projection; all
    others stay, so the monitor's own table can be closed too.
    """
    is_open = F.col("ToDate").isNull()
    return periods.withColumns({"ToDate": F.when(is_open, ntz(as_of)).otherwise(F.col("ToDate")),
                                "Consumed": F.when(is_open, F.lit(0)).otherwise(F.col("Consumed"))})


def mark_consumed(periods: DataFrame) -> DataFrame:
    """Every period marked consumed by the scheduler."""
    return periods.withColumn("Consumed", F.lit(1))


def purge_periods(periods: DataFrame, as_of: str, days: float = RETENTION_DAYS) -> DataFrame:
    """Drop periods that ended before ``as_of - days``; open periods stay."""
    cutoff = add_days(ntz(as_of), -days)
    return periods.where(F.col("ToDate").isNull() | (F.col("ToDate") >= cutoff))


def states_frame(spark, states: Mapping[str, int]) -> DataFrame:
    return spark.createDataFrame([(int(v), k) for k, v in states.items()], "Id long, Name string")


def calendar_exceptions(periods: DataFrame, calendar_states: DataFrame, offset_hours: float | None,
                        dataset_id: int = PUBLISHED_DATASET) -> DataFrame:
    """One calendar exception per stored period, whatever its category or flags.

    The state is looked up by name (left join, so unknown categories give a
    NULL ``StateId``); an open end becomes ``FromDate + offset_hours``, NULL
    without an offset.
    """
    states = calendar_states.select(F.col("Id").alias("StateId"), F.col("Name").alias("__state"))
    joined = periods.join(states, periods["TimeCategory"] == F.col("__state"), "left")
    end = (F.coalesce(F.col("ToDate"), add_hours("FromDate", offset_hours)) if offset_hours is not None
           else F.col("ToDate"))
    return joined.select(
        "ResourceId", "TemplateId", "StateId", F.lit(1).alias("IsException"), "FromDate",
        end.alias("ToDate"), sentinel().alias("ReferenceDate"), F.lit(0).alias("ReferenceDateType"),
        F.lit(0.0).alias("Efficiency"), F.lit(1.0).alias("CostFactor"), F.lit(dataset_id).alias("DatasetId"))


def published_scope(dataset_id: int = PUBLISHED_DATASET) -> Column:
    return ((F.col("IsException") == 1) & (F.col("CostFactor") == 1)
            & (F.col("DatasetId") == dataset_id))


def downtime_offset(settings: DataFrame) -> float | None:
    """The assumed length of an open period in hours; several settings rows fail the job."""
    rows = settings.select("DowntimeOffsetHours").limit(2).collect()
    if len(rows) > 1:
        raise ValueError("the scheduler has several rows of settings")
    return rows[0][0] if rows else None


def publish_downtime(calendar: DataFrame, periods: DataFrame, calendar_states: DataFrame,
                     offset_hours: float | None, as_of: str, days: float = RETENTION_DAYS,
                     dataset_id: int = PUBLISHED_DATASET) -> tuple[DataFrame, DataFrame]:
    """Publish periods as calendar exceptions, then mark and purge the periods.

    Returns ``(calendar, periods)``, both derived from the same ``periods``
    snapshot: the calendar loses its previous publication (rows in scope;
    a NULL in the scope test keeps the row) and gains one exception per
    period; the periods are all marked consumed, then expired ones purged,
    so an expired period is published once more before it goes.  Write the
    calendar first: a retry after a failure between the writes is harmless.
    In a calendar with an ``Id``, kept rows keep theirs and new ones get unused ones.
    """
    from foreman.operators.sync import replace_where
    exceptions = calendar_exceptions(periods, calendar_states, offset_hours, dataset_id)
    if "Id" in calendar.columns:
        highest = calendar.agg(F.max("Id")).first()[0] or 0
        exceptions = exceptions.withColumn("Id", F.monotonically_increasing_id() + highest + 1)
    new_calendar = replace_where(calendar, exceptions, published_scope(dataset_id))
    new_periods = purge_periods(mark_consumed(periods), as_of, days)
    return new_calendar, new_periods


def open_period_audit(periods: DataFrame) -> DataFrame:
    """Resources with more than one open period (NULL resource is one group)."""
    status = F.struct(*[F.col(c) for c in ["TimeCategory", *[f"Level{i}" for i in range(1, 5)]]])
    return (periods.where(F.col("ToDate").isNull()).groupBy("ResourceId")
            .agg(F.count(F.lit(1)).alias("OpenPeriods"), F.min("FromDate").alias("EarliestFrom"),
                 F.max("FromDate").alias("LatestFrom"), F.min(status).alias("__lo"), F.max(status).alias("__hi"))
            .where(F.col("OpenPeriods") >= 2)
            .select("ResourceId", "OpenPeriods", "EarliestFrom", "LatestFrom",
                    (F.col("__lo") == F.col("__hi")).alias("SameStatus")))


def period_overlaps(periods: DataFrame, slice_seconds: int = 86400) -> DataFrame:
    """Pairs of periods of one resource whose ``[FromDate, ToDate)`` ranges overlap.

    Each period is compared only with the periods that started before it and
    are still running at its start.  Those are found through the running
    maximum end of the earlier periods: a period overlaps earlier ones only
    if that maximum lies after its start, so the pair join only sees
    periods that do overlap something.  The candidate join is bounded by the
    overlaps themselves, never by all pairs of a resource.
    """
    far = ntz("9999-12-31 23:59:59")
    p = periods.where(F.col("ResourceId").isNotNull()).select(
        "Id", "ResourceId", "FromDate", "ToDate", F.coalesce("ToDate", far).alias("__end"))
    # running max end over periods that start earlier (ties by Id)
    d = carry(p, ["ResourceId"], ["FromDate", "Id"], F.col("__end"), time_slice("FromDate", slice_seconds),
              "__reach", how="max")
    hit = d.where(F.col("__reach") > F.col("FromDate"))
    # A period b with an overlapping earlier-starting period a: a started at or
    # before b and is still open at b's start.  Join b with the periods of its
    # resource that are active at b.FromDate, by day slices of a's span.
    earlier = p.select(F.col("Id").alias("a_id"), F.col("ResourceId").alias("a_res"),
                       F.col("FromDate").alias("a_from"), F.col("__end").alias("a_end"), F.col("ToDate").alias("a_to"))
    return _overlap_pairs(hit, earlier, slice_seconds)


def _overlap_pairs(hit: DataFrame, earlier: DataFrame, slice_seconds: int) -> DataFrame:
    b = hit.select(F.col("Id").alias("b_id"), F.col("ResourceId").alias("b_res"),
                   F.col("FromDate").alias("b_from"), F.col("ToDate").alias("b_to"),
                   time_slice("FromDate", slice_seconds).alias("__s"))
    # each earlier period is listed under every slice its range touches up to
    # the latest start that any later period of the resource can have
    last_start = hit.groupBy("ResourceId").agg(F.max("FromDate").alias("__last"))
    a = earlier.join(last_start, earlier["a_res"] == last_start["ResourceId"]).where(
        F.col("a_from") <= F.col("__last"))
    a = a.withColumn("__s", F.explode(F.sequence(
        time_slice("a_from", slice_seconds),
        time_slice(F.least(F.col("a_end"), F.col("__last")), slice_seconds))))
    pairs = b.join(a, (F.col("b_res") == F.col("a_res")) & (b["__s"] == a["__s"]))
    before = (F.col("a_from") < F.col("b_from")) | ((F.col("a_from") == F.col("b_from")) & (F.col("a_id") < F.col("b_id")))
    far = ntz("9999-12-31 23:59:59")
    b_end = F.coalesce(F.col("b_to"), far)
    overl = before & (F.col("a_end") > F.col("b_from")) & (F.col("a_from") < b_end)
    res = pairs.where(overl).select(
        F.least("a_id", "b_id").alias("Id"), F.greatest("a_id", "b_id").alias("OtherId"),
        F.col("b_res").alias("ResourceId"), F.col("b_from").alias("OverlapStart"),
        F.when(F.col("a_to").isNull() & F.col("b_to").isNull(), F.lit(None).cast("timestamp_ntz"))
        .otherwise(F.least(F.col("a_end"), b_end)).alias("OverlapEnd"))
    return res


def period_overlap_summary(periods: DataFrame, as_of: str, slice_seconds: int = 86_400) -> DataFrame:
    """Per resource with overlapping periods: their pairs, and the minutes before ``as_of`` that two or more share.

    A period shares the time from its start until the latest end among the
    periods that started before it.  Those stretches can overlap again, so each
    counts only from where the earlier ones have ended.
    """
    pairs = period_overlaps(periods).groupBy("ResourceId").agg(F.count("*").alias("Pairs"))
    spans = periods.where(F.col("ResourceId").isNotNull()).select(
        "ResourceId", "Id", "FromDate", F.least(F.coalesce("ToDate", ntz(as_of)), ntz(as_of)).alias("End"))
    spans = spans.where("End > FromDate")
    order, day = ["FromDate", "Id"], time_slice("FromDate", slice_seconds)
    spans = carry(spans, ["ResourceId"], order, F.col("End"), day, "Reach", how="max")
    shared = spans.where("Reach > FromDate").withColumn("End", F.least("End", "Reach"))
    shared = carry(shared, ["ResourceId"], order, F.col("End"), day, "Counted", how="max")
    start = F.greatest("FromDate", "Counted")
    micros = F.greatest(F.lit(0), epoch_micros(F.col("End")) - epoch_micros(start))
    minutes = shared.groupBy("ResourceId").agg((F.sum(micros) / 60_000_000).alias("OverlapMinutes"))
    return pairs.join(minutes, "ResourceId", "left").select(
        "ResourceId", "Pairs", F.coalesce("OverlapMinutes", F.lit(0.0)).alias("OverlapMinutes"))
