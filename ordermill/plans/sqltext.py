"""Helpers for the DuckDB SQL that states what each job returns."""

from __future__ import annotations

import re

AMOUNT_TABLES = ("shop_orders", "orders_ex", "detail_target")


def with_plain_amounts(sql: str) -> str:
    """Read ``amount`` through its text form in every order table the statement uses.

    DuckDB trusts Parquet column statistics that leave NaN out, so over a
    Parquet view it can fold ``isnan(amount)`` to false or skip row groups
    holding NaN amounts.  Shadowing each table with a CTE that passes the
    amount through text (exact for doubles, NaN included) removes those
    statistics without changing any value.
    """
    used = [t for t in AMOUNT_TABLES if re.search(rf"\b{t}\b", sql)]
    if not used:
        return sql
    ctes = ",\n".join(f"{t} AS (SELECT * REPLACE (CAST(CAST(amount AS VARCHAR) AS DOUBLE) AS amount) FROM {t})"
                      for t in used)
    body = sql.strip()
    if body[:4].upper() == "WITH":
        return f"WITH {ctes},\n{body[4:].lstrip()}"
    return f"WITH {ctes}\n{body}"
