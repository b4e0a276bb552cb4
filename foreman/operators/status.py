"""Machine status samples: validation, latest and first status, change detection,
and the batch rebuild of status periods.

Samples are ordered per machine by (``observed_at``, ``sample_id``).  A
status is a time category plus four optional reason levels.  The monitor
compares each sample with the last *accepted* one and, in its default mode,
treats a NULL level as equal to anything; that comparison is not transitive,
so it is a sequential fold.  Three facts keep the fold small and parallel: an
exact repeat of the previous sample is never a change; a change of time
category always is, so the fold restarts there; and what a slice of a run
between such changes makes of any earlier status fits in a short summary
(``_outcomes``), so the slices of a long run are folded side by side.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import groupby, islice

import pandas as pd
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from foreman.functions.columns import cut, seconds_between
from foreman.operators.equipment import resolve_resource
from foreman.operators.ordered import carry, time_slice
from foreman.session import checkpointed, ship_package
from foreman.sources.schemas import STATUS_SAMPLES

LEVELS = ["level1", "level2", "level3", "level4"]
STATUS = ["time_category", *LEVELS]
SAMPLE_COLUMNS = [f.name for f in STATUS_SAMPLES.fields]
ORDER = ["observed_at", "sample_id"]
# Default slice of observation time for ordered scans (see operators.ordered): a day of one machine.
SLICE_SECONDS = 86_400
# Sample ids in a slice of landing order.  All machines share them, so with thousands of machines
# a narrow slice holds hardly more than one sample of each.
LANDING_SLICE = 5_000_000


def landing_slice(width: int = LANDING_SLICE) -> F.Column:
    """Slice number of a sample in landing order."""
    return F.floor(F.col("sample_id") / F.lit(width)).cast("long")


def known_machines(equipment: DataFrame) -> DataFrame:
    return equipment.select(F.col("equip_pk").alias("equipment_id")).where(
        F.col("equipment_id").isNotNull()).distinct()


def valid_samples(samples: DataFrame, equipment: DataFrame) -> DataFrame:
    """One row per ``sample_id`` of known equipment, values as delivered.

    Redelivered copies share their ``sample_id`` and are exact copies, so
    keeping any one of them is deterministic.
    """
    known = known_machines(equipment)
    return (samples.join(known, "equipment_id", "left_semi")
            .dropDuplicates(["sample_id"]).select(*SAMPLE_COLUMNS))


def known_samples(samples: DataFrame, equipment: DataFrame) -> DataFrame:
    """Samples of known equipment, copies not yet removed (a broadcast semi join)."""
    known = known_machines(equipment)
    return samples.join(known, "equipment_id", "left_semi").select(*SAMPLE_COLUMNS)


def quarantined_samples(samples: DataFrame, equipment: DataFrame) -> DataFrame:
    """Samples of machines missing from ``equipment``, once per ``sample_id``."""
    known = known_machines(equipment)
    return (samples.join(known, "equipment_id", "left_anti")
            .dropDuplicates(["sample_id"]).select(*SAMPLE_COLUMNS))


def _extreme_sample(samples: DataFrame, latest: bool) -> DataFrame:
    ranked = F.struct(*[F.col(c) for c in ORDER], *[F.col(c) for c in SAMPLE_COLUMNS if c not in ORDER])
    agg = F.max(ranked) if latest else F.min(ranked)
    return (samples.groupBy("equipment_id").agg(agg.alias("__s"))
            .select(*[F.col("__s")[c].alias(c) for c in SAMPLE_COLUMNS]))


def initial_statuses(samples: DataFrame) -> DataFrame:
    """Each machine's first sample by (``observed_at``, ``sample_id``).

    A plain aggregation, so partial aggregation absorbs a machine with many
    samples before the shuffle.
    """
    return _extreme_sample(samples, latest=False)


def current_statuses(samples: DataFrame) -> DataFrame:
    """Each machine's latest sample by (``observed_at``, ``sample_id``), late arrivals included."""
    return _extreme_sample(samples, latest=True)


def _with_previous(samples: DataFrame, slice_seconds: int) -> DataFrame:
    return carry(samples, ["equipment_id"], ORDER, F.struct(*[F.col(c) for c in STATUS]),
                 time_slice("observed_at", slice_seconds), "__prev")


def _same_as_previous() -> F.Column:
    same = F.lit(True)
    for c in STATUS:
        same = same & F.col(f"__prev.{c}").eqNullSafe(F.col(c))
    return F.col("__prev").isNotNull() & same


def status_changes_strict(samples: DataFrame, slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """Samples whose category or any level differs from the preceding sample's.

    NULL equals only NULL.  The first sample of every machine is kept.
    """
    d = _with_previous(samples, slice_seconds)
    return d.where(~_same_as_previous()).select(*SAMPLE_COLUMNS)


def first_of_repeats(inside: WindowSpec) -> F.Column:
    """Whether a sample's status differs from the one before it in the window; true for the first."""
    status = F.struct(*STATUS)
    return ~F.lag(status).over(inside).eqNullSafe(status)


_PART = ["equipment_id", "__run", "__slice"]


def _differ(accepted: Sequence, levels: Sequence) -> bool:
    """Whether a level is known on both sides and unequal."""
    return any(a is not None and b is not None and a != b for a, b in zip(accepted, levels))


def _fold_parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Keep the samples that differ from the last kept sample of their run.

    Rows arrive sorted by part of a run, then time.  ``__accepted`` holds the
    levels in force before the part, NULL where a run starts; the fold state
    survives across Arrow batches.
    """
    current = accepted = None
    for batch in batches:
        keep = []
        for *key, before, status in zip(*[batch[c].tolist() for c in _PART], batch["__accepted"].tolist(),
                                        zip(*[batch[c].tolist() for c in LEVELS])):
            if key != current:
                current, accepted = key, before
            changed = accepted is None or _differ(accepted, status)
            if changed:
                accepted = status
            keep.append(changed)
        yield batch.loc[keep].drop(columns=["__run", "__slice", "__accepted"])


def _outcomes(statuses: Sequence[tuple]) -> list[tuple[tuple, tuple]]:
    """What a part of a run makes of the status before it, without knowing that status.

    The first sample kept in the part is the first appearance of some status,
    and all later ones follow from it.  So each status is listed, in order of
    first appearance, with the status in force at the end if it is the first kept.
    """
    nearest: dict[tuple, int] = {}
    last = list(statuses)
    for i in range(len(statuses) - 1, -1, -1):
        following = min((at for other, at in nearest.items() if _differ(statuses[i], other)), default=i)
        last[i] = last[following]
        nearest[statuses[i]] = i
    return [(status, last[at]) for status, at in sorted(nearest.items(), key=lambda item: item[1])]


def _parts(batches: Iterator[pd.DataFrame], columns: Sequence[str]) -> Iterator[tuple[tuple, Iterator[tuple]]]:
    """Each part of a run, as its key and ``__start``, with the values of ``columns`` in its rows."""
    rows = (row for batch in batches for row in zip(*[batch[c].tolist() for c in [*_PART, "__start", *columns]]))
    for key, members in groupby(rows, key=lambda row: row[:4]):
        yield key, (row[4:] for row in members)


def _frames(rows: Iterator[tuple], columns: Sequence[str], size: int = 10_000) -> Iterator[pd.DataFrame]:
    while chunk := list(islice(rows, size)):
        yield pd.DataFrame(chunk, columns=columns)


def _summarise_parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``_outcomes`` of every part, one row per status; of a run's first part only the first sample's counts."""
    found = ((*key, at, list(first), list(last)) for key, statuses in _parts(batches, LEVELS)
             for at, (first, last) in enumerate(_outcomes(list(statuses))[:1 if key[3] else None]))
    return _frames(found, [*_PART, "__start", "at", "first", "last"])


def _accepted_before(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Follow each run from part to part: the levels in force before every part but its first."""
    def follow() -> Iterator[tuple]:
        accepted = None
        for (*part, start), outcomes in _parts(batches, ["first", "last"]):
            if not start:
                yield *part, accepted
            accepted = next((last for first, last in outcomes if start or _differ(accepted, first)), accepted)

    return _frames(follow(), [*_PART, "__accepted"])


def _mark_runs(samples: DataFrame, slice_seconds: int, keys: Sequence[str]) -> DataFrame:
    """Drop exact repeats of the previous sample and number the category runs.

    One ordered scan in two levels (see ``operators.ordered``): inside each
    (machine, slice) windows give the previous sample, the latest run start
    and the slice's first and last rows; the first row of every slice then
    carries the slice across slices through a small window over slices.
    Repeats inside a slice, most of all samples, are dropped before the rest.
    Adds ``__run``, the ``sample_id`` that starts the sample's run of equal
    categories.
    """
    inside = Window.partitionBy(*keys, "__slice").orderBy(*ORDER)
    whole = inside.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    d = samples.withColumn("__slice", time_slice("observed_at", slice_seconds))
    d = checkpointed(d.withColumn("__first", first_of_repeats(inside)).where("__first").drop("__first"))
    d = d.select("*", *[F.lag(c).over(inside).alias(f"__lag_{c}") for c in STATUS],
                 F.row_number().over(inside).alias("__rn"))
    start_inside = (F.col("__lag_time_category").isNotNull()
                    & (F.col("__lag_time_category") != F.col("time_category")))
    d = d.withColumn("__start_in", F.when(start_inside, F.col("sample_id")))
    d = d.select("*",
                 F.last("__start_in", ignorenulls=True)
                 .over(inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("__run_in"),
                 F.last("__start_in", ignorenulls=True).over(whole).alias("__slice_last_run"),
                 F.last(F.struct(*[F.col(c) for c in STATUS])).over(whole).alias("__slice_last"))

    across = Window.partitionBy(*keys).orderBy("__slice")
    slices = d.where(F.col("__rn") == 1).select(
        *keys, "__slice", F.col("time_category").alias("__first_cat"),
        F.col("sample_id").alias("__first_sid"), "__slice_last", "__slice_last_run")
    slices = slices.withColumn("__prev_last", F.lag("__slice_last").over(across))
    first_starts = (F.col("__prev_last").isNull()
                    | (F.col("__prev_last.time_category") != F.col("__first_cat")))
    slices = slices.withColumn("__first_run", F.when(first_starts, F.col("__first_sid")))
    slices = slices.withColumn("__end_run", F.coalesce(F.col("__slice_last_run"), F.col("__first_run")))
    carried = F.last("__end_run", ignorenulls=True).over(across.rowsBetween(Window.unboundedPreceding, -1))
    slices = slices.select(*[F.col(k).alias(f"__k_{k}") for k in keys], F.col("__slice").alias("__k_slice"),
                           "__prev_last", F.coalesce(F.col("__first_run"), carried).alias("__slice_run"))

    same_slice = F.col("__slice") == F.col("__k_slice")
    for k in keys:
        same_slice = same_slice & (F.col(k) == F.col(f"__k_{k}"))
    joined = d.join(slices, same_slice, "left")
    first_row = F.col("__rn") == 1
    same = F.lit(True)
    for c in STATUS:
        prev_c = F.when(first_row, F.col(f"__prev_last.{c}")).otherwise(F.col(f"__lag_{c}"))
        same = same & prev_c.eqNullSafe(F.col(c))
    has_prev = ~first_row | F.col("__prev_last").isNotNull()
    return (joined.where(~(has_prev & same))
            .withColumn("__run", F.coalesce(F.col("__run_in"), F.col("__slice_run")))
            .select(*SAMPLE_COLUMNS, *[k for k in keys if k not in SAMPLE_COLUMNS], "__run", "__slice"))


def status_changes(samples: DataFrame, slice_seconds: int = SLICE_SECONDS,
                   keys: Sequence[str] = ("equipment_id",)) -> DataFrame:
    """Samples at which a machine's status changes; a NULL level matches anything.

    Per machine in (``observed_at``, ``sample_id``) order: keep the first
    sample and each one whose category differs from the last kept sample, or
    which has a level that is non-NULL on both sides and different.  Exact
    comparison (case, spaces and accents count).

    Redelivered copies need not be removed first: a copy equals the sample
    before it, and an exact repeat is never a change.  Samples of unknown
    machines must be filtered out by the caller (``known_samples``).
    With more ``keys`` than the machine, the comparison starts afresh in each
    of their groups; those columns stay in the result.
    """
    spark = samples.sparkSession
    ship_package(spark)
    marked = checkpointed(_mark_runs(samples, slice_seconds, keys))
    run = ["equipment_id", "__run"]
    # Runs of one slice are folded at once; longer ones need the status before each slice.
    long_runs = (marked.groupBy(*run).agg(F.min("__slice").alias("__from"), F.max("__slice").alias("__to"))
                 .where("__from < __to").drop("__to"))
    parts = (marked.join(long_runs, run).withColumn("__start", F.col("__slice") == F.col("__from"))
             .select(*_PART, "__start", *ORDER, *LEVELS))
    key = "equipment_id long, __run long, __slice long"
    outcomes = (parts.repartition(*_PART).sortWithinPartitions(*_PART, *ORDER)
                .mapInPandas(_summarise_parts, f"{key}, __start boolean, at int, first array<string>, last array<string>"))
    before = (outcomes.repartition(*run).sortWithinPartitions(*_PART, "at")
              .mapInPandas(_accepted_before, f"{key}, __accepted array<string>"))
    ready = (marked.join(before, _PART, "left").select(*marked.columns, "__accepted")
             .repartition(*_PART).sortWithinPartitions(*_PART, *ORDER))
    return ready.mapInPandas(_fold_parts, marked.drop("__run", "__slice").schema)


def machine_names(equipment: DataFrame) -> DataFrame:
    """Machine id to name: the smallest ``equip_name`` per ``equip_pk``."""
    return (equipment.groupBy("equip_pk").agg(F.min("equip_name").alias("ResourceName"))
            .select(F.col("equip_pk").alias("EquipmentId"), "ResourceName"))


def name_machines(df: DataFrame, equipment: DataFrame, primary_resources: DataFrame,
                  id_column: str = "equipment_id") -> DataFrame:
    """Add ``ResourceName`` and ``ResourceId`` to rows keyed by machine id.

    An id without an equipment row, or a used name listed under several
    resource ids, fails the job.
    """
    names = machine_names(equipment).withColumnRenamed("EquipmentId", "__eq_id")
    named = df.join(names, df[id_column] == names["__eq_id"], "left")
    named = named.withColumn(
        "ResourceName",
        F.when(F.col("__eq_id").isNull(),
               F.raise_error(F.concat(F.lit("unknown equipment id "), F.col(id_column).cast("string"))))
        .otherwise(F.col("ResourceName"))).drop("__eq_id")
    return resolve_resource(named, primary_resources)


def status_history(changes: DataFrame, equipment: DataFrame, primary_resources: DataFrame,
                   slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """Status periods rebuilt from status changes.

    Each change opens a period that the machine's next change closes; the
    last stays open.  Periods are keyed by machine, so a machine without a
    scheduler resource still closes its periods.  Text is cut to 50
    characters after change detection, and NULL levels become ''.
    """
    periods = carry(changes, ["equipment_id"], ORDER, F.col("observed_at"),
                    time_slice("observed_at", slice_seconds), "ToDate", reverse=True)
    return period_table(periods, equipment, primary_resources)


def period_table(periods: DataFrame, equipment: DataFrame, primary_resources: DataFrame,
                 first: Sequence[str] = ()) -> DataFrame:
    """Status changes with a ``ToDate`` as rows of the period table, after the ``first`` columns."""
    named = name_machines(periods, equipment, primary_resources)
    return named.select(
        *first,
        F.col("sample_id").alias("Id"),
        F.col("equipment_id").alias("EquipmentId"),
        cut("ResourceName").alias("ResourceName"),
        F.col("ResourceId"),
        F.lit(None).cast("long").alias("TemplateId"),
        F.lit(0).alias("IsException"),
        F.col("observed_at").alias("FromDate"),
        F.col("ToDate"),
        cut("time_category").alias("TimeCategory"),
        *[F.coalesce(cut(c), F.lit("")).alias(f"Level{i}") for i, c in enumerate(LEVELS, 1)],
        F.lit(0).alias("Consumed"))


def late_samples(samples: DataFrame, slice_width: int = LANDING_SLICE) -> DataFrame:
    """Samples observed before some earlier-landed sample of the same machine.

    Adds ``LagSeconds``: how far the sample's ``observed_at`` lies behind the
    greatest ``observed_at`` among the machine's samples with a smaller
    ``sample_id``.  The scan runs in landing (``sample_id``) order, sliced
    into ranges of ``slice_width`` ids.
    """
    d = carry(samples, ["equipment_id"], ["sample_id"], F.col("observed_at"), landing_slice(slice_width), "__seen", how="max")
    return (d.where(F.col("__seen") > F.col("observed_at"))
            .withColumn("LagSeconds", seconds_between("observed_at", "__seen")).drop("__seen"))
