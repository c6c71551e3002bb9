"""Small SQL text builders shared by the DuckDB reference queries that accompany the jobs.

The reference queries state each job's result independently of the Spark plan; tests run them with
DuckDB over the same tables and compare.
"""

from __future__ import annotations


def duck_trim(expr: str) -> str:
    """Removes surrounding white space."""
    return f"regexp_replace({expr}, '^\\s+|\\s+$', '', 'g')"


def duck_truncated_int(expr: str) -> str:
    """Plain signed decimal text truncated toward zero to an integer; NULL otherwise."""
    t = duck_trim(expr)
    return (
        f"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+([.][0-9]+)?') "
        f"THEN TRY_CAST(regexp_extract({t}, '^([+-]?[0-9]+)', 1) AS INTEGER) END)"
    )


def duck_is_decimal(expr: str) -> str:
    t = duck_trim(expr)
    return f"coalesce(regexp_full_match({t}, '[+-]?[0-9]+([.][0-9]+)?'), false)"


def duck_epoch_ts(expr: str) -> str:
    """Epoch seconds as a naive UTC TIMESTAMP."""
    return f"make_timestamp(CAST({expr} AS BIGINT) * 1000000)"


def duck_device(expr: str = "source_file") -> str:
    """Device id: the path segment after /landing/rts/."""
    return f"(CASE WHEN contains({expr}, '/landing/rts/') THEN regexp_extract({expr}, '/landing/rts/([^/]*)', 1) END)"


def duck_haversine(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """Haversine distance in metres on a sphere of radius 6,371,000 m."""
    a = (
        f"(pow(sin(radians({lat2} - {lat1}) / 2), 2) + cos(radians({lat1})) * cos(radians({lat2})) "
        f"* pow(sin(radians({lon2} - {lon1}) / 2), 2))"
    )
    return f"(2 * 6371000.0 * asin(sqrt(least(greatest({a}, 0.0), 1.0))))"


def duck_dmy_date(expr: str) -> str:
    """Strict d/M/yyyy text to DATE; NULL when malformed or not a real date."""
    pat = "^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"
    return (
        f"(CASE WHEN regexp_matches({expr}, '{pat}') THEN TRY_CAST("
        f"regexp_extract({expr}, '{pat}', 3) || '-' || lpad(regexp_extract({expr}, '{pat}', 2), 2, '0') "
        f"|| '-' || lpad(regexp_extract({expr}, '{pat}', 1), 2, '0') AS DATE) END)"
    )


def duck_ymd_date(expr: str) -> str:
    """Date from the first eight characters yyyyMMdd; NULL unless digits forming a real date."""
    head = f"substr({expr}, 1, 8)"
    return (
        f"(CASE WHEN regexp_full_match({head}, '[0-9]{{8}}') THEN TRY_CAST("
        f"substr({head}, 1, 4) || '-' || substr({head}, 5, 2) || '-' || substr({head}, 7, 2) AS DATE) END)"
    )
