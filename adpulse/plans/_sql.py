"""SQL fragments shared by the reference queries (DuckDB dialect).

The reference queries restate each result as plain join-then-group SQL over
the stored tables, registered as views under their table names.  They are
independent of the DataFrame plans (no pre-aggregation) and serve as their
tests.
"""

# Event type with surrounding spaces removed and case folded.
KIND = "lower(trim(event_type, ' '))"


def ratio_sql(num: str, den: str, scale: int) -> str:
    """Exact ``num / den`` rounded half away from zero to ``scale`` places.

    ``num`` and ``den`` are integral; a zero or NULL ``den`` gives NULL.
    """
    f = 10**scale
    n, d = f"CAST({num} AS HUGEINT)", f"CAST({den} AS HUGEINT)"
    q = f"(sign({n}) * ((2 * {f} * abs({n}) + {d}) // nullif(2 * {d}, 0)))"
    unit = "0." + "0" * (scale - 1) + "1"
    return f"CAST(CAST({q} AS DECIMAL(38,0)) * {unit} AS DECIMAL(38,{scale}))"


def ctr_sql(clicks: str, impressions: str) -> str:
    return ratio_sql(f"100 * ({clicks})", impressions, 2)


def cents(money: str) -> str:
    return f"CAST(({money}) * 100 AS BIGINT)"
