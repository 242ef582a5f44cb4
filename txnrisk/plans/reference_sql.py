"""Building blocks of the DuckDB reference SQL that tests compare the jobs against.

The SQL states each result independently of the Spark plan: plain window
functions, exact quantiles and pairwise joins, run over small tables.
"""

from __future__ import annotations

# Event time of the transaction export: the three accepted layouts read as UTC.
EVENT_TIME_SQL = """CASE
    WHEN NOT regexp_full_match(TransactionStartTime,
        '[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}:[0-9]{2}Z| [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN NULL
    WHEN length(TransactionStartTime) = 10 THEN try_strptime(TransactionStartTime, '%Y-%m-%d')
    ELSE try_strptime(substr(TransactionStartTime, 1, 10) || ' ' || substr(TransactionStartTime, 12, 8),
                      '%Y-%m-%d %H:%M:%S')
END"""

DISTINCT_TRANSACTIONS_SQL = "(SELECT DISTINCT * FROM transactions)"

TIMED_TRANSACTIONS_SQL = f"(SELECT *, {EVENT_TIME_SQL} AS event_time FROM {DISTINCT_TRANSACTIONS_SQL})"

STORED_TIMED_SQL = f"(SELECT *, {EVENT_TIME_SQL} AS event_time FROM transactions)"


def union_all(parts) -> str:
    return "\nUNION ALL\n".join(parts)
