"""Fragments for the DuckDB reference SQL that tests compare the jobs with.

The reference SQL states each result from scratch over the delivered tables
(registered as views under their table names), independently of the
incremental Spark path. DuckDB writes doubles in plain notation and dates as
``yyyy-MM-dd``, matching the fingerprint's text forms for the delivered values.
"""

from __future__ import annotations

from tidemark.entities import Entity

OPEN_END_SQL = "TIMESTAMP '9999-12-31 23:59:59'"


def fingerprint_sql(entity: Entity, columns: list[str] | None = None) -> str:
    cols = columns or entity.fingerprint_columns
    parts = ", ".join(f"coalesce(cast({c} as varchar), '␀')" for c in cols)
    return f"sha256(concat_ws('||', {parts}))"


def accept_sql(entity: Entity) -> str:
    cond = " and ".join(f"{k} is not null" for k in entity.key)
    for c in entity.date_text:
        cond += (
            f" and ({c} is null or trim({c}) = '' or (regexp_full_match(trim({c}), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')"
            f" and try_cast(trim({c}) as date) is not null))"
        )
    return cond


def versions_sql(entity: Entity) -> str:
    """CTEs ``acc``, ``firsts``, ``ver`` (key, h, _valid_from, _valid_to, _is_current, _loaded_at), ``vrows``."""
    key = ", ".join(entity.key)
    return f"""
acc as (select *, {fingerprint_sql(entity)} as h from {entity.table} where {accept_sql(entity)}),
firsts as (select {key}, h, min(delivered_at) as t from acc group by all),
pick as (select {key}, t, max(h) as h from firsts group by all),
ver as (
  select {key}, h, t as _valid_from,
         coalesce(lead(t) over (partition by {key} order by t), {OPEN_END_SQL}) as _valid_to,
         lead(t) over (partition by {key} order by t) is null as _is_current,
         min(t) over (partition by {key}) as _loaded_at
  from pick),
onerow as (select distinct on ({key}, h) * from acc order by {key}, h, delivered_at),
vrows as (select onerow.*, ver._valid_from, ver._valid_to, ver._is_current, ver._loaded_at
          from ver join onerow using ({key}, h))
"""
