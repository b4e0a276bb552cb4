"""Equipment dimension: planning equipment, name and resource lookups, roll-ups."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foreman.functions.columns import cut
from foreman.session import checkpointed

PLANNING_CLASS = "Wi-equipment"


def equipment_names(equipment: DataFrame, equipment_class: DataFrame,
                    class_name: str = PLANNING_CLASS) -> DataFrame:
    """In-plant equipment of one class: ``EquipmentName, EquipmentId, EquipmentSuperior``.

    The class name is compared exactly as stored (case and spaces count); a
    NULL flag, class or class name never qualifies.  Repeated names stay.
    """
    classes = (equipment_class.where(F.col("equip_class_name") == F.lit(class_name))
               .select("equip_class_pk"))
    return (equipment.where(F.col("equip_in_plant") == 1)
            .join(classes, "equip_class_pk")
            .select(F.col("equip_name").alias("EquipmentName"),
                    F.col("equip_id").alias("EquipmentId"),
                    F.col("equip_superior").alias("EquipmentSuperior")))


def resolve_equipment(machine_ids: DataFrame, equipment: DataFrame,
                      id_column: str = "equipment_id") -> DataFrame:
    """Name each machine id: ``EquipmentId, ResourceName``.

    The name is the smallest ``equip_name`` of the equipment rows with that
    ``equip_pk``.  An id without an equipment row fails the job.
    """
    names = equipment.groupBy("equip_pk").agg(F.min("equip_name").alias("ResourceName"))
    ids = machine_ids.select(F.col(id_column).alias("EquipmentId")).distinct()
    joined = ids.join(names, ids["EquipmentId"] == names["equip_pk"], "left")
    return joined.select(
        "EquipmentId",
        F.when(F.col("equip_pk").isNull(),
               F.raise_error(F.concat(F.lit("unknown equipment id "), F.col("EquipmentId").cast("string"))))
        .otherwise(F.col("ResourceName")).alias("ResourceName"))


def resource_ids(primary_resources: DataFrame) -> DataFrame:
    """Scheduler resources by name, with the number of rows sharing each name."""
    return (primary_resources.where(F.col("Name").isNotNull())
            .groupBy("Name").agg(F.min("Id").alias("__rid"), F.count(F.lit(1)).alias("__matches")))


def resolve_resource(df: DataFrame, primary_resources: DataFrame, name_column: str = "ResourceName",
                     output: str = "ResourceId", length: int = 50) -> DataFrame:
    """Add the scheduler resource id of a resource name.

    The first ``length`` characters of the name must equal a resource's
    ``Name`` exactly.  No match gives NULL; a name listed under several ids
    fails the job, like a scalar subquery returning more than one row.
    """
    lookup = resource_ids(primary_resources)
    key = cut(name_column, length)
    joined = df.join(lookup, key == lookup["Name"], "left")
    # The check names the row's own text, so the optimizer cannot evaluate it
    # on lookup rows that no input row uses.
    rid = (F.when((F.col("__matches") > 1) & key.isNotNull(),
                  F.raise_error(F.concat(F.lit("resource name matches several resources: "), key)))
           .otherwise(F.col("__rid")))
    return joined.withColumn(output, rid).drop("__rid", "__matches", lookup["Name"])


def equipment_rollup(equipment: DataFrame, checkpoint: bool = True) -> DataFrame:
    """Follow each equipment row's superiors to its top ancestor.

    The parent of a row is the row whose ``equip_name`` equals its
    ``equip_superior`` (smallest ``equip_pk`` if several).  Output
    ``equip_pk, equip_name, Root, Depth``: ``Root`` is the name of the first
    row without a parent, ``Depth`` the steps taken; both NULL on a cycle.

    Pointer jumping: every round doubles the distance each pointer covers, so
    a chain of length n resolves in about log2(n) joins.
    """
    parents = equipment.groupBy(F.col("equip_name").alias("__pname")).agg(F.min("equip_pk").alias("parent_pk"))
    nodes = (equipment.select("equip_pk", "equip_name", "equip_superior")
             .join(parents, F.col("equip_superior") == F.col("__pname"), "left")
             .select("equip_pk", "equip_name", "parent_pk"))
    # state: ptr = ancestor reached so far, dist = steps to it, done = ptr has no parent
    state = nodes.select(
        "equip_pk", "equip_name",
        F.coalesce("parent_pk", "equip_pk").alias("ptr"),
        F.when(F.col("parent_pk").isNull(), 0).otherwise(1).alias("dist"),
        F.col("parent_pk").isNull().alias("done"))
    total = equipment.count()
    rounds = max(1, math.ceil(math.log2(total + 1)) + 1)
    for i in range(rounds):
        step = state.select(F.col("equip_pk").alias("s_pk"), F.col("ptr").alias("s_ptr"),
                            F.col("dist").alias("s_dist"), F.col("done").alias("s_done"))
        state = (state.join(step, state["ptr"] == step["s_pk"], "left")
                 .select("equip_pk", "equip_name",
                         F.when(F.col("done"), F.col("ptr")).otherwise(F.col("s_ptr")).alias("ptr"),
                         F.when(F.col("done"), F.col("dist"))
                         .otherwise(F.col("dist") + F.col("s_dist")).alias("dist"),
                         (F.col("done") | F.col("s_done")).alias("done")))
        if checkpoint and i % 4 == 3:
            state = checkpointed(state)
        if i >= 2 and state.where(~F.col("done")).limit(1).count() == 0:
            break
    names = equipment.select(F.col("equip_pk").alias("r_pk"), F.col("equip_name").alias("Root"))
    return (state.join(names, state["ptr"] == names["r_pk"], "left")
            .select("equip_pk", "equip_name",
                    F.when(F.col("done"), F.col("Root")).alias("Root"),
                    F.when(F.col("done"), F.col("dist")).cast("int").alias("Depth")))
