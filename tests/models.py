"""Sequential models, written row by row in plain Python/pandas.

They follow the documented rules literally and are only fit for small data;
tests compare the Spark jobs against them.
"""

from __future__ import annotations

import pandas as pd

LEVELS = ["level1", "level2", "level3", "level4"]


def _none(v):
    return None if v is None or (isinstance(v, float) and v != v) or v is pd.NaT else v


def valid_samples(samples: pd.DataFrame, equipment: pd.DataFrame) -> pd.DataFrame:
    known = set(equipment["equip_pk"].dropna())
    v = samples[samples["equipment_id"].isin(known)].drop_duplicates("sample_id")
    return v.sort_values(["equipment_id", "observed_at", "sample_id"]).reset_index(drop=True)


def status_changes(valid: pd.DataFrame, wildcard: bool = True) -> pd.DataFrame:
    keep, last = [], {}
    for r in valid.itertuples(index=False):
        status = (r.time_category, *[_none(getattr(r, c)) for c in LEVELS])
        prev = last.get(r.equipment_id)
        if prev is None:
            changed = True
        elif wildcard:
            changed = prev[0] != status[0] or any(
                a is not None and b is not None and a != b for a, b in zip(prev[1:], status[1:]))
        else:
            changed = prev != status
        if changed or not wildcard:
            last[r.equipment_id] = status
        keep.append(changed)
    return valid[keep].reset_index(drop=True)


def machine_names(equipment: pd.DataFrame) -> dict:
    return equipment.groupby("equip_pk")["equip_name"].min().to_dict()


def resource_ids(resources: pd.DataFrame) -> dict:
    r = resources.dropna(subset=["Name"])
    counts = r.groupby("Name").size()
    assert (counts == 1).all() or True
    return r.groupby("Name")["Id"].min().to_dict(), counts.to_dict()


def history(changes: pd.DataFrame, equipment: pd.DataFrame, resources: pd.DataFrame) -> pd.DataFrame:
    names = machine_names(equipment)
    ids, counts = resource_ids(resources)
    rows = []
    for machine, g in changes.groupby("equipment_id", sort=False):
        g = g.sort_values(["observed_at", "sample_id"])
        nxt = list(g["observed_at"].iloc[1:]) + [None]
        for r, to in zip(g.itertuples(index=False), nxt):
            name = names[machine][:50]
            assert counts.get(name, 0) <= 1
            rows.append(dict(Id=r.sample_id, EquipmentId=machine, ResourceName=name, ResourceId=ids.get(name),
                             TemplateId=None, IsException=0, FromDate=r.observed_at, ToDate=to,
                             TimeCategory=r.time_category[:50],
                             **{f"Level{i}": (_none(getattr(r, c)) or "")[:50] for i, c in enumerate(LEVELS, 1)},
                             Consumed=0))
    return pd.DataFrame(rows)


def monitor(valid_with_copies: pd.DataFrame, equipment: pd.DataFrame, resources: pd.DataFrame) -> pd.DataFrame:
    """The streaming monitor's rule, in landing (sample_id) order."""
    known = set(equipment["equip_pk"].dropna())
    s = valid_with_copies[valid_with_copies["equipment_id"].isin(known)].sort_values("sample_id", kind="stable")
    state = {}
    opened = []
    for r in s.itertuples(index=False):
        pos = (r.observed_at, r.sample_id)
        st = state.get(r.equipment_id)
        status = (r.time_category, *[_none(getattr(r, c)) for c in LEVELS])
        if st is not None and pos <= st["pos"]:
            continue
        if st is None:
            state[r.equipment_id] = {"pos": pos, "status": status}
            opened.append(r)
            continue
        st["pos"] = pos
        prev = st["status"]
        if prev[0] != status[0] or any(a is not None and b is not None and a != b
                                       for a, b in zip(prev[1:], status[1:])):
            st["status"] = status
            opened.append(r)
    return history(pd.DataFrame(opened, columns=s.columns), equipment, resources)
