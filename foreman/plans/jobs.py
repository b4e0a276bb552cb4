"""Runnable jobs: each takes a session and a data location and returns a DataFrame.

A data location holds the exported tables as ``<location>/<table>.parquet``.
Jobs whose purpose is to change a stored table write the new table to a
fresh folder under the session's shared checkpoint dir and return it read
back, so the result is what a later job would read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foreman.operators import capacity, effectiveness, estimates, forecast, orders, periods, reports, sessions, status
from foreman.operators import equipment as eqp
from foreman.session import checkpointed, run_dir
from foreman.sources.tables import read_source, write_table

# Site settings used by the scheduled jobs.
AS_OF = "2026-06-29 00:00:00"
COMPLETED_END_HOURS = 6.0
DOWNTIME_OFFSET_HOURS = 1.5
CALENDAR_STATES = {"Run": 1, "Down": 2}


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_source(spark, name, data_dir)


def _written(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    path = run_dir(spark, purpose)
    write_table(df, path)
    return spark.read.parquet(path)


# ----------------------------------------------------------------- equipment

def planning_equipment(spark: SparkSession, data_dir: str) -> DataFrame:
    return eqp.equipment_names(_t(spark, data_dir, "equipment"), _t(spark, data_dir, "equipment_class"))


def equipment_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-plant planning equipment: name, MES id and superior."""
    return planning_equipment(spark, data_dir)


def equipment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every equipment row's top-level ancestor and depth."""
    return eqp.equipment_rollup(_t(spark, data_dir, "equipment"))


# -------------------------------------------------------------------- orders

def _chain(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.order_chain(_t(spark, data_dir, "mes_orders"), _t(spark, data_dir, "entries"),
                              _t(spark, data_dir, "equipment_spec"), planning_equipment(spark, data_dir))


def order_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header orders joined to their work orders' root operations and planned machines."""
    return orders.order_operations(_chain(spark, data_dir))


def order_info_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scheduler's 49-column order and operation feed."""
    return orders.order_info(_chain(spark, data_dir))


def ordered_order_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order feed sorted by order id and sequence, as the orders import reads it."""
    return orders.ordered_order_feed(order_info_feed(spark, data_dir))


def run_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Theoretical run rate per operation."""
    return orders.run_rates(_t(spark, data_dir, "entries"), _t(spark, data_dir, "segment_properties"))


def _order_tools(spark: SparkSession, data_dir: str) -> DataFrame:
    tools = orders.tool_chain(_t(spark, data_dir, "tool_spec"), _t(spark, data_dir, "tool_item"),
                              _t(spark, data_dir, "tool_version"))
    return orders.order_tools(_chain(spark, data_dir), tools)


def order_tools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header-order operations expanded to the tools they need."""
    return _order_tools(spark, data_dir)


def partition_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order tool rows with the count of rows naming the same tool in the same order."""
    return orders.tool_row_counts(_order_tools(spark, data_dir))


def tool_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scheduler's tool view: one row per order and tool name."""
    return orders.tool_details(_order_tools(spark, data_dir))


def completed_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual times of completed operations for the actuals update."""
    return orders.completed_operations(order_info_feed(spark, data_dir), COMPLETED_END_HOURS)


def fill_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """MES orders with NULLs replaced by typed defaults."""
    return orders.order_defaults(_t(spark, data_dir, "mes_orders"))


def normalize_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed operation durations converted to days."""
    return orders.normalized_durations(_t(spark, data_dir, "entries"))


def impute_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Operation ends with a missing end set to start plus six hours."""
    return orders.imputed_ends(_t(spark, data_dir, "entries"), COMPLETED_END_HOURS)


# ------------------------------------------------------------ status samples

def valid_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return status.valid_samples(_t(spark, data_dir, "status_samples"), _t(spark, data_dir, "equipment"))


def ingest_status_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land valid samples (and quarantine unknown machines) as tables; return the valid ones."""
    samples, equipment = _t(spark, data_dir, "status_samples"), _t(spark, data_dir, "equipment")
    base = run_dir(spark, "ingest_status_samples")
    write_table(status.quarantined_samples(samples, equipment), f"{base}/quarantine")
    write_table(status.valid_samples(samples, equipment), f"{base}/samples")
    return spark.read.parquet(f"{base}/samples")


def initial_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each machine's first reported status."""
    return status.initial_statuses(valid_samples(spark, data_dir))


def current_machine_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each machine's latest reported status."""
    return status.current_statuses(valid_samples(spark, data_dir))


def known_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return status.known_samples(_t(spark, data_dir, "status_samples"), _t(spark, data_dir, "equipment"))


def _changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status changes, checkpointed: several later branches read them."""
    return checkpointed(status.status_changes(known_samples(spark, data_dir)))


def status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples at which a machine's status changes (NULL levels match anything)."""
    return status.status_changes(known_samples(spark, data_dir))


def status_changes_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples that differ from the preceding sample in any value."""
    return status.status_changes_strict(valid_samples(spark, data_dir))


def resolve_equipment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The name of each machine that reports status."""
    return eqp.resolve_equipment(valid_samples(spark, data_dir), _t(spark, data_dir, "equipment"))


def resolve_resource(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scheduler resource id of each reporting machine's name."""
    names = resolve_equipment(spark, data_dir)
    return eqp.resolve_resource(names, _t(spark, data_dir, "primary_resources"))


def _history_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return status.status_history(_changes(spark, data_dir), _t(spark, data_dir, "equipment"),
                                 _t(spark, data_dir, "primary_resources"))


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rebuilt status history, checkpointed for the reports that read it."""
    return checkpointed(_history_plan(spark, data_dir))


def status_history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Machine status periods rebuilt in batch, written as a period table beside the samples of unknown machines."""
    base = run_dir(spark, "status_history")
    unknown = status.quarantined_samples(_t(spark, data_dir, "status_samples"), _t(spark, data_dir, "equipment"))
    write_table(unknown, f"{base}/quarantine")
    write_table(_history_plan(spark, data_dir), f"{base}/periods")
    return spark.read.parquet(f"{base}/periods")


def monitor_session_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Machine status periods per monitoring session, written as a period table."""
    spans = sessions.session_spans(_t(spark, data_dir, "monitor_sessions"))
    changes = checkpointed(sessions.session_changes(known_samples(spark, data_dir), spans))
    history = sessions.session_history(changes, spans, _t(spark, data_dir, "equipment"),
                                       _t(spark, data_dir, "primary_resources"))
    return _written(spark, history, "session_history")


def late_sample_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per machine: samples that landed after later-observed ones, and the worst lag."""
    return reports.late_sample_report(status.late_samples(valid_samples(spark, data_dir)))


# ------------------------------------------------------------------ periods

def _periods(spark: SparkSession, data_dir: str) -> DataFrame:
    return _t(spark, data_dir, "periods")


def period_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored periods with minutes in state and the machine's MES id."""
    return periods.period_details(_periods(spark, data_dir), _t(spark, data_dir, "primary_resources"),
                                  planning_equipment(spark, data_dir))


def finalize_periods_on_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """All open periods closed at the stop time, written as the new period table."""
    return _written(spark, periods.finalize_periods(_periods(spark, data_dir), AS_OF), "finalize_periods")


def period_overlap_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per resource: how many stored periods overlap, and for how long."""
    return periods.period_overlap_summary(_periods(spark, data_dir), AS_OF)


def mark_consumed(spark: SparkSession, data_dir: str) -> DataFrame:
    """All periods marked consumed."""
    return periods.mark_consumed(_periods(spark, data_dir))


def purge_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods within the retention window, open ones included."""
    return periods.purge_periods(_periods(spark, data_dir), AS_OF)


def calendar_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One calendar exception per stored period."""
    states = periods.states_frame(spark, CALENDAR_STATES)
    return periods.calendar_exceptions(_periods(spark, data_dir), states, DOWNTIME_OFFSET_HOURS)


def publish_downtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scheduler calendar with all stored periods published into it; the periods are written beside it."""
    states = _t(spark, data_dir, "code_lists").where("List = 'calendar_state'").select("Id", "Name")
    calendar, stored = periods.publish_downtime(_t(spark, data_dir, "calendar"), _periods(spark, data_dir), states,
                                                periods.downtime_offset(_t(spark, data_dir, "settings")), AS_OF)
    base = run_dir(spark, "publish_downtime")
    write_table(calendar, f"{base}/calendar")
    write_table(stored, f"{base}/periods")
    return spark.read.parquet(f"{base}/calendar").drop("Id")


def open_period_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resources with more than one open period."""
    return periods.open_period_audit(_periods(spark, data_dir))


def period_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of overlapping periods of one resource."""
    return periods.period_overlaps(_periods(spark, data_dir))


def _opens(spark: SparkSession, data_dir: str) -> DataFrame:
    changes = _changes(spark, data_dir)
    named = status.name_machines(changes, _t(spark, data_dir, "equipment"),
                                 _t(spark, data_dir, "primary_resources"))
    return periods.status_opens_named(named)


def open_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored periods plus one open period per status change."""
    return periods.open_periods(_periods(spark, data_dir), _opens(spark, data_dir))


def close_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored open periods closed by the status changes that follow them."""
    closes = periods.status_closes(_opens(spark, data_dir))
    return periods.close_periods(_periods(spark, data_dir), closes)


def record_status_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status changes recorded into the stored periods (close, then open), written back."""
    recorded = periods.record_status_periods(_periods(spark, data_dir), _opens(spark, data_dir))
    return _written(spark, recorded, "record_status_periods")


# ------------------------------------------------------------------ reports

def state_minutes_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes per machine, day and time category from the rebuilt history."""
    return reports.state_minutes_by_day(_history_plan(spark, data_dir), AS_OF)


def downtime_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed downtime by first and second reason level."""
    return reports.downtime_by_reason(_history_plan(spark, data_dir))


def machine_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of tracked time each machine spent running."""
    return reports.machine_availability(_history_plan(spark, data_dir), AS_OF)


def flapping_machines_topk(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten machines whose status changes most often."""
    return reports.flapping_machines(status.status_changes(known_samples(spark, data_dir)), 10)


def mtbf_mttr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failures, mean repair minutes and mean hours between failures per machine."""
    return reports.mtbf_mttr(_history_plan(spark, data_dir))


def stoppages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive non-running periods merged into stoppages."""
    return reports.stoppages(_history(spark, data_dir))


def downtime_by_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed downtime hours per production line."""
    return reports.downtime_by_line(_history_plan(spark, data_dir), _t(spark, data_dir, "equipment"))


def order_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed share of each header order's operations."""
    return reports.order_progress(order_info_feed(spark, data_dir))


def workcenter_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open planned days per workcenter and due week."""
    return reports.workcenter_load(order_info_feed(spark, data_dir))


def late_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header orders finished after their due date."""
    return reports.late_orders(order_info_feed(spark, data_dir))


def scrap_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scrap of completed operations per product segment."""
    return reports.scrap_rate_by_segment(_t(spark, data_dir, "entries"))


def resource_capacity_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours per day that each scheduler resource can work."""
    return capacity.resource_capacity_by_day(_t(spark, data_dir, "calendar"))


def capacity_vs_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open planned work per workcenter and due week beside its working hours."""
    return capacity.capacity_vs_load(workcenter_load(spark, data_dir), resource_capacity_by_day(spark, data_dir),
                                     _t(spark, data_dir, "primary_resources"))


def run_rate_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Theoretical run rates beside the rates that completed operations achieved."""
    return capacity.run_rate_calibration(_t(spark, data_dir, "entries"), _t(spark, data_dir, "segment_properties"))


def oee_by_machine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overall equipment effectiveness per machine, with its three factors."""
    return effectiveness.oee_by_machine(_history(spark, data_dir), _t(spark, data_dir, "equipment"),
                                        _t(spark, data_dir, "entries"), run_rates(spark, data_dir), AS_OF,
                                        COMPLETED_END_HOURS)


def operation_downtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Operations interrupted by downtime of their machine."""
    return effectiveness.operation_downtime(_history(spark, data_dir), _t(spark, data_dir, "equipment"),
                                            _t(spark, data_dir, "entries"), AS_OF, COMPLETED_END_HOURS)


def line_bottlenecks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Machines whose downtime holds up others on their line."""
    return effectiveness.line_bottlenecks(_history(spark, data_dir), _t(spark, data_dir, "equipment"), AS_OF)


def _mapped_order_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    from foreman.plans.imports import order_fields
    return order_fields(order_info_feed(spark, data_dir))


def duplicate_sync_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order-import keys given more than once by the feed."""
    from foreman.plans.imports import ORDER_KEYS, ORDER_VALUES
    return reports.duplicate_keys(_mapped_order_feed(spark, data_dir), ORDER_KEYS, ORDER_VALUES)


def resource_name_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resources that match planning equipment only when case and trailing spaces are ignored."""
    return reports.resource_name_mismatches(_t(spark, data_dir, "primary_resources"),
                                            planning_equipment(spark, data_dir))


def unknown_spec_equipment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Specified machine names that are not planning equipment."""
    return reports.unknown_spec_equipment(_t(spark, data_dir, "equipment_spec"), planning_equipment(spark, data_dir))


def missing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed operations without a usable run rate."""
    return reports.missing_rates(order_info_feed(spark, data_dir), run_rates(spark, data_dir))


def orphan_work_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Work orders whose header reference matches no order."""
    return reports.orphan_work_orders(_t(spark, data_dir, "mes_orders"))


def tool_version_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tool definitions with several version rows."""
    return reports.tool_version_conflicts(_t(spark, data_dir, "tool_version"))


def tool_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tools by the number of header orders that need them."""
    return reports.tool_demand(tool_details(spark, data_dir))


# ---------------------------------------------------------------- estimates

def approx_distinct_reason_combos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct reason combinations per time category."""
    return estimates.distinct_reason_combos(valid_samples(spark, data_dir))


def approx_machines_per_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct machines per first-level reason."""
    return estimates.machines_per_reason(valid_samples(spark, data_dir))


def approx_period_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate period length quantiles per time category."""
    return estimates.period_length_quantiles(_history_plan(spark, data_dir))


def approx_top_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most frequent category and first-level reason pairs, estimated."""
    return estimates.top_reasons(valid_samples(spark, data_dir), 20)


def predict_operation_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted run hours of unfinished operations."""
    return forecast.predict_operation_hours(_t(spark, data_dir, "entries"))


def operation_hours_model_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out error of the run-hours model beside the median baseline."""
    return forecast.operation_hours_quality(_t(spark, data_dir, "entries"))


# ------------------------------------------------------------------- imports

def _empty(spark: SparkSession, schema) -> DataFrame:
    return spark.createDataFrame([], schema)


def import_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The resource list mirrored from planning equipment, written back."""
    from foreman.plans import imports
    new = imports.import_resources(_t(spark, data_dir, "primary_resources"), planning_equipment(spark, data_dir))
    return _written(spark, new, "resources")


def append_new_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The resource list with missing planning equipment names appended."""
    from foreman.plans import imports
    return imports.append_new_resources(_t(spark, data_dir, "primary_resources"), planning_equipment(spark, data_dir))


def delete_old_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The resource list without names that are no longer planning equipment."""
    from foreman.plans import imports
    return imports.delete_old_resources(_t(spark, data_dir, "primary_resources"), planning_equipment(spark, data_dir))


def import_resource_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resource groups mirrored from planning equipment names, written back."""
    from foreman.plans import imports
    from foreman.sources.schemas import RESOURCE_GROUPS
    groups = imports.import_resource_groups(_empty(spark, RESOURCE_GROUPS), planning_equipment(spark, data_dir))
    return _written(spark, groups, "resource_groups")


def import_equipment_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group-to-resource links appended after the groups import, written back."""
    from foreman.plans import imports
    from foreman.sources.schemas import EQUIPMENT_LINKS
    groups = import_resource_groups(spark, data_dir)
    links = imports.import_equipment_links(_empty(spark, EQUIPMENT_LINKS), groups, planning_equipment(spark, data_dir))
    return _written(spark, links, "equipment_links")


def import_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scheduler's order table after upserting the order feed, written back."""
    from foreman.plans import imports
    from foreman.sources.schemas import SCHEDULE_ORDERS
    new = imports.import_orders(_empty(spark, SCHEDULE_ORDERS), order_info_feed(spark, data_dir))
    return _written(spark, new, "schedule_orders")


def order_resource_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each scheduled operation with the run rates of its operation name."""
    from foreman.plans import imports
    return imports.order_resource_rates(import_orders(spark, data_dir), run_rates(spark, data_dir))


def import_order_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Operation resource rates rebuilt after the orders import, written back."""
    from foreman.plans import imports
    from foreman.sources.schemas import ORDER_RESOURCES
    links = imports.import_order_resources(_empty(spark, ORDER_RESOURCES), import_orders(spark, data_dir),
                                           run_rates(spark, data_dir))
    return _written(spark, links, "order_resources")


def update_completed_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order table after writing actuals of completed operations, written back."""
    from foreman.plans import imports
    new = imports.update_completed_operations(import_orders(spark, data_dir), completed_operations(spark, data_dir))
    return _written(spark, new, "schedule_orders_actuals")


# ------------------------------------------------------------- views, loads

def feeds(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The five scheduler feeds by view name."""
    return {
        "equipment_names": planning_equipment(spark, data_dir),
        "order_info": order_info_feed(spark, data_dir),
        "mes_run_rates": run_rates(spark, data_dir),
        "period_details": period_details(spark, data_dir),
        "tool_details": tool_details(spark, data_dir),
    }


def sql_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the five feeds as SQL views and count their rows through SQL."""
    from foreman.plans import views
    views.register_views(spark, feeds(spark, data_dir))
    return views.view_row_counts(spark)


def publish_feed_tables(spark: SparkSession, data_dir: str, schema: str = "scheduler_feeds") -> DataFrame:
    """Store the five feeds as catalog tables of ``schema``; return the rows found in each."""
    from foreman.plans import views
    stored = {"equipment_names": planning_equipment, "order_info_feed": order_info_feed, "run_rates": run_rates,
              "tool_details": tool_details, "period_details": period_details}
    return views.publish_tables(spark, {name: feed(spark, data_dir) for name, feed in stored.items()}, schema)


def load_mes_extract(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Load the extract's tables into lake tables, replacing earlier content.

    Every table is read with its declared schema before anything is written,
    so a missing or retyped column fails the load up front.  Returns one row
    per table with rows read and rows written.
    """
    from foreman.sources.schemas import EXTRACT_TABLES
    tables = {n: _t(spark, data_dir, n) for n in EXTRACT_TABLES}
    base = target or run_dir(spark, "lake")
    for name, df in tables.items():
        write_table(df, f"{base}/{name}")
    counts = None
    for name, df in tables.items():
        read = df.agg(F.count(F.lit(1)).alias("RowsRead")).withColumn("__t", F.lit(name))
        written = (spark.read.parquet(f"{base}/{name}").agg(F.count(F.lit(1)).alias("RowsWritten"))
                   .withColumn("__t", F.lit(name)))
        row = read.join(written, "__t").select(F.col("__t").alias("TableName"), "RowsRead", "RowsWritten")
        counts = row if counts is None else counts.unionByName(row)
    return counts


def machine_down_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each machine's estimated chance of going down in the hour after the as-of time."""
    return forecast.machine_down_risk(_history(spark, data_dir), AS_OF)


def machine_down_risk_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the risk of going down is predicted in the last week, beside a constant risk."""
    return forecast.down_risk_quality(_history(spark, data_dir), "2026-06-22 00:00:00", AS_OF)

