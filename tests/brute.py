"""Plain-Python versions of jobs, for checking on small tables."""

from __future__ import annotations

import pyarrow.parquet as pq


def rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def replay_changes(base: list[dict], changes: list[dict], key: str, columns: list[str]):
    """Applies changes one at a time in change_id order; returns the final
    rows by key and, per applied change, the row before and after it."""
    state = {r[key]: dict(r) for r in base}
    seen, steps = set(), []
    for ch in sorted(changes, key=lambda c: c["change_id"]):
        if ch["change_id"] in seen or ch[key] not in state:
            seen.add(ch["change_id"])
            continue
        seen.add(ch["change_id"])
        before = dict(state[ch[key]])
        for c in ch["assigned"]:
            if c in columns:
                state[ch[key]][c] = ch[c]
        steps.append((ch, before, dict(state[ch[key]])))
    return state, steps


def spark_rows(df) -> list[dict]:
    return [r.asDict() for r in df.collect()]
