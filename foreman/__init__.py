"""Spark jobs for shop-floor planning data and machine status history.

The package turns MES extracts (orders, operations, equipment, tooling) into
planning feeds for a production scheduler, keeps the scheduler's tables in step
with those feeds through keyed merges, and turns raw machine-status samples,
in batch or as a stream, into a history of status periods and calendar
exceptions.  Everything is expressed with DataFrames so that Catalyst plans
the joins, aggregations and shuffles.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
