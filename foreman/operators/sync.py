"""Keyed table synchronisation: the merge modes of the scheduler's imports.

Each function returns the new target table; writing it is up to the caller.
Keys compare with exact binary equality.  A source is first reduced to one
row per key (``first_per_key``) and rows with a NULL key part are skipped,
so that a merge is deterministic and a second run with the same source
changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MATCH = "__matched"


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row with the lowest ``order_by`` values (ascending, NULLs first).

    Without ``order_by`` all non-key columns decide, in column order.  Written
    as a ``min`` over a struct, so it aggregates partially before the
    shuffle and a key with many rows costs no more than any other.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    order = list(order_by) if order_by is not None else rest
    tail = [c for c in rest if c not in order]
    packed = F.struct(*[F.col(c).alias(f"o{i}") for i, c in enumerate(order)],
                      *[F.col(c).alias(f"t{i}") for i, c in enumerate(tail)])
    picked = df.groupBy(*keys).agg(F.min(packed).alias("__row"))
    fields = {c: F.col(f"__row.o{i}") for i, c in enumerate(order)}
    fields.update({c: F.col(f"__row.t{i}") for i, c in enumerate(tail)})
    return picked.select(*[F.col(c) if c in keys else fields[c].alias(c) for c in df.columns])


def prepare_source(source: DataFrame, keys: Sequence[str], order_by: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a NULL key part and keep one row per key."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return first_per_key(source.where(cond), keys, order_by)


def append_new(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Insert source rows whose key the target lacks; the target is untouched.

    Columns the source lacks are NULL in the new rows.
    """
    src = prepare_source(source, keys)
    new = src.join(target.select(*keys), list(keys), "left_anti")
    return target.unionByName(new.select(*[c for c in new.columns if c in target.columns]),
                              allowMissingColumns=True)


def update_current(target: DataFrame, source: DataFrame, keys: Sequence[str],
                   order_by: Sequence[str] | None = None) -> DataFrame:
    """Overwrite the mapped (source) columns of matched target rows, NULLs included.

    Unmatched rows and unmapped columns stay as they are; no row is added
    or removed.
    """
    src = prepare_source(source, keys, order_by)
    values = [c for c in src.columns if c not in keys and c in target.columns]
    right = src.select(*[F.col(k).alias(f"__s_{k}") for k in keys],
                       *[F.col(c).alias(f"__s_{c}") for c in values], F.lit(True).alias(_MATCH))
    cond = F.lit(True)
    for k in keys:
        cond = cond & (F.col(k) == F.col(f"__s_{k}"))
    joined = target.join(right, cond, "left")
    out = []
    for c in target.columns:
        if c in values:
            out.append(F.when(F.col(_MATCH), F.col(f"__s_{c}")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def delete_old(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the target rows whose key the source has (a NULL key never matches)."""
    return target.join(source.select(*keys).distinct(), list(keys), "left_semi").select(*target.columns)


def replace_all(target: DataFrame | None, source: DataFrame, keys: Sequence[str] = (),
                order_by: Sequence[str] | None = None) -> DataFrame:
    """Clear the target, then load the source (one row per key when keys are given).

    The old target is never scanned; only its column list is used.
    """
    src = prepare_source(source, keys, order_by) if keys else source
    if target is None:
        return src
    cols = [c for c in target.columns]
    return target.limit(0).unionByName(src.select(*[c for c in src.columns if c in cols]),
                                       allowMissingColumns=True)


def sync_table(target: DataFrame, source: DataFrame, keys: Sequence[str], append: bool = True,
               update: bool = True, delete: bool = True,
               order_by: Sequence[str] | None = None) -> DataFrame:
    """Any mix of append, update and delete in one full outer join.

    - append: source keys missing from the target are inserted;
    - update: matched rows take the source's mapped values;
    - delete: target rows whose key the source lacks are removed.
    """
    src = prepare_source(source, keys, order_by)
    values = [c for c in src.columns if c not in keys and c in target.columns]
    right = src.select(*[F.col(k).alias(f"__s_{k}") for k in keys],
                       *[F.col(c).alias(f"__s_{c}") for c in values], F.lit(True).alias(_MATCH))
    left = target.withColumn("__in_target", F.lit(True))
    cond = F.lit(True)
    for k in keys:
        cond = cond & (F.col(k) == F.col(f"__s_{k}"))
    joined = left.join(right, cond, "full_outer")
    in_target = F.coalesce(F.col("__in_target"), F.lit(False))
    in_source = F.coalesce(F.col(_MATCH), F.lit(False))
    keep = (in_target & in_source) | (in_target & F.lit(not delete)) | (~in_target & F.lit(append))
    out = []
    for c in target.columns:
        if c in keys:
            out.append(F.when(in_target, F.col(c)).otherwise(F.col(f"__s_{c}")).alias(c))
        elif c in values:
            pick_source = (in_source & F.lit(update)) | ~in_target
            out.append(F.when(pick_source, F.col(f"__s_{c}")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.when(in_target, F.col(c)).alias(c))
    return joined.where(keep).select(*out)


def sync_matrix(links: DataFrame, source: DataFrame, parents: DataFrame, parent_keys: Sequence[str],
                child_keys: Sequence[str], clear: bool = False,
                order_by: Sequence[str] | None = None) -> DataFrame:
    """Load child rows of existing parents into a link table.

    Source rows whose parent key has no row in ``parents`` are skipped.  With
    ``clear`` all earlier links go first; otherwise only new (parent, child)
    pairs are appended.
    """
    keys = list(parent_keys) + list(child_keys)
    present = parents.select(*parent_keys).distinct()
    src = source.join(present, list(parent_keys), "left_semi")
    if clear:
        return replace_all(links, src, keys, order_by)
    return append_new(links, src, keys)


def replace_where(target: DataFrame, rows: DataFrame, predicate: Column) -> DataFrame:
    """Delete the target rows in a scope and insert new ones.

    Rows where the predicate is NULL are outside the scope and survive.
    """
    kept = target.where(~F.coalesce(predicate, F.lit(False)))
    return kept.unionByName(rows.select(*target.columns))
