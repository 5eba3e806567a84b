"""The parsing rules of :mod:`tagtrends.functions.text` and
:mod:`tagtrends.functions.tags` stated as DuckDB SQL.

They build reference queries: an independent formulation of a result over
the same tables (registered as views under their table names), used to test
the Spark plans.  Only the tests and the entry points run them.
"""

from __future__ import annotations

from tagtrends.functions.tags import TagSource

_DAY = r"^\s*([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})\s*$"
_DECIMAL = r"^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))\s*$"
_WHOLE = r"^\s*([+-]?[0-9]+)\s*$"


def day_sql(c: str) -> str:
    """A real year-month-day date, else NULL."""
    def part(i: int) -> str:
        return f"regexp_extract({c}, '{_DAY}', {i})"

    return (
        f"(CASE WHEN regexp_matches({c}, '{_DAY}') THEN TRY_CAST(concat({part(1)}, '-', "
        f"lpad({part(2)}, 2, '0'), '-', lpad({part(3)}, 2, '0')) AS DATE) END)"
    )


def decimal_sql(c: str) -> str:
    """A plain decimal number as DOUBLE, else NULL."""
    return f"(CASE WHEN regexp_matches({c}, '{_DECIMAL}') THEN TRY_CAST(regexp_extract({c}, '{_DECIMAL}', 1) AS DOUBLE) END)"


def whole_sql(c: str) -> str:
    """A whole number as BIGINT, else NULL."""
    return f"(CASE WHEN regexp_matches({c}, '{_WHOLE}') THEN TRY_CAST(regexp_extract({c}, '{_WHOLE}', 1) AS BIGINT) END)"


def _valid_json(c: str) -> str:
    return f"(CASE WHEN json_valid({c}) THEN {c} END)"


def tag_status_sql(source: TagSource, c: str | None = None) -> str:
    """'none', 'valid' or 'invalid' for a tag cell, as ``parse_tags`` decides."""
    c = c or f'"{source.column}"'
    v = _valid_json(c)
    checks = ["json_type(e) = 'OBJECT'"]
    for f in source.fields:
        path = f"'$.\"{f.key}\"'"
        if f.dtype == "string":
            right = f"json_type(e, {path}) = 'VARCHAR'"
        else:
            width = "INTEGER" if f.dtype == "int" else "BIGINT"
            right = (
                f"json_type(e, {path}) IN ('UBIGINT', 'BIGINT') "
                f"AND TRY_CAST(json_extract_string(e, {path}) AS {width}) IS NOT NULL"
            )
        missing = "" if f.required else f" OR coalesce(json_type(e, {path}), 'NULL') = 'NULL'"
        checks.append(f"(coalesce({right}, false){missing})")
    element = " AND ".join(checks)
    ok = (
        f"(json_type({v}) = 'ARRAY' AND coalesce(list_bool_and(list_transform("
        f"json_extract({v}, '$[*]'), lambda e: coalesce({element}, false))), true))"
    )
    none = f"{c} IS NULL OR (coalesce({ok}, false) AND json_array_length({v}) = 0)"
    if source.no_id_means_none:
        none += f" OR NOT contains({c}, 'id')"
    return f"(CASE WHEN {none} THEN 'none' WHEN coalesce({ok}, false) THEN 'valid' ELSE 'invalid' END)"


def tag_fields_sql(source: TagSource, e: str = "e") -> str:
    """The lifted fields of one JSON element ``e`` under their output names."""
    out = []
    for f in source.fields:
        path = f"'$.\"{f.key}\"'"
        if f.dtype in ("int", "bigint"):
            t = "INTEGER" if f.dtype == "int" else "BIGINT"
            out.append(
                f"(CASE WHEN json_type({e}, {path}) IN ('UBIGINT', 'BIGINT') "
                f"THEN TRY_CAST(json_extract_string({e}, {path}) AS {t}) END) AS {f.name}"
            )
        else:
            out.append(
                f"(CASE WHEN json_type({e}, {path}) = 'VARCHAR' THEN json_extract_string({e}, {path}) END) AS {f.name}"
            )
    return ", ".join(out)


def tag_rows_sql(source: TagSource, table: str, keep: str, distinct: bool = False) -> str:
    """One row per valid tag element of each row of ``table``, with ``keep``."""
    v = _valid_json(f'"{source.column}"')
    elements = f"json_extract({v}, '$[*]')"
    if distinct:
        elements = f"list_distinct({elements})"
    return (
        f"SELECT {keep}, {tag_fields_sql(source)} FROM ("
        f"SELECT *, unnest({elements}) AS e FROM {table} "
        f"WHERE {tag_status_sql(source)} = 'valid')"
    )


MEASURED_FILMS_SQL = (
    "SELECT *, "
    + day_sql("release_date")
    + " AS day, "
    + decimal_sql("vote_count")
    + " AS votes, "
    + decimal_sql("vote_average")
    + " AS rating FROM films"
)

LATEST_FILMS_SQL = (
    "SELECT * FROM (" + MEASURED_FILMS_SQL + ") QUALIFY row_number() OVER (PARTITION BY id ORDER BY exported_at DESC) = 1"
)


def cumulative_sql(rows_sql: str, keys: list[str], horizon: str | None = None) -> str:
    """The gap-free cumulative series over ``rows_sql`` (keys, day, votes, rating).

    Stated as running window sums over per-day totals and an ASOF join from a
    generated calendar, unlike the Spark plan's segment explosion.
    """
    k = ", ".join(keys)
    on = " AND ".join(f"c.{x} = r.{x}" for x in keys)
    cut = f"AND day <= DATE '{horizon}'" if horizon else ""
    end = f"DATE '{horizon}'" if horizon else "(SELECT max(day) FROM daily)"
    return f"""
WITH tr AS ({rows_sql}),
daily AS (
  SELECT {k}, day, sum(votes) AS w, sum(votes * rating) AS vw
  FROM tr WHERE day IS NOT NULL {cut} GROUP BY ALL),
run AS (
  SELECT {k}, day,
    sum(w) OVER (PARTITION BY {k} ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cw,
    sum(vw) OVER (PARTITION BY {k} ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cvw
  FROM daily),
cal AS (
  SELECT {k}, CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST({end} AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS d
  FROM (SELECT {k}, min(day) AS lo FROM daily GROUP BY ALL))
SELECT CAST(strftime(c.d, '%Y%m%d') AS INTEGER) AS date, {', '.join('c.' + x for x in keys)},
  CAST(r.cw AS DOUBLE) AS vote_count,
  CAST(r.cvw AS DOUBLE) / NULLIF(CAST(r.cw AS DOUBLE), 0) AS vote_average,
  CAST(year(c.d) AS INTEGER) AS year
FROM cal c ASOF JOIN run r ON {on} AND c.d >= r.day
"""
