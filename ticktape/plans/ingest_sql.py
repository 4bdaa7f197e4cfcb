"""DuckDB statements of the expected results of the ingest queries, over tables csv_feed and json_feed.

It parses lines with DuckDB's own list, JSON and cast functions, sharing no
code with the Spark expressions.
"""

_DATE = r"'[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}'"
_TS = r"'[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}\.[0-9]{1,6}'"
_INT = r"'[+-]?[0-9]+'"
_DEC = r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'"


def _d(x: str) -> str:
    return f"CASE WHEN regexp_full_match({x}, {_DATE}) THEN TRY_CAST({x} AS DATE) END"


def _ts(x: str) -> str:
    return f"CASE WHEN regexp_full_match({x}, {_TS}) THEN TRY_CAST({x} AS TIMESTAMP) END"


def _i(x: str) -> str:
    return f"CASE WHEN regexp_full_match({x}, {_INT}) THEN TRY_CAST({x} AS BIGINT) END"


def _p(x: str) -> str:
    return f"CASE WHEN regexp_full_match({x}, {_DEC}) THEN TRY_CAST({x} AS DECIMAL(18,6)) END"


def _js(k: str) -> str:
    return f"CASE WHEN json_type(j, '$.{k}') = 'VARCHAR' THEN j->>'$.{k}' END"


def _ji(k: str) -> str:
    return (f"CASE WHEN json_type(j, '$.{k}') IN ('BIGINT', 'UBIGINT') "
            f"THEN TRY_CAST(j->>'$.{k}' AS BIGINT) END")


def _jp(k: str) -> str:
    return (f"CASE WHEN json_type(j, '$.{k}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
            f"THEN TRY_CAST(CAST(json_extract(j, '$.{k}') AS VARCHAR) AS DECIMAL(18,6)) END")


# Every feed line with its parsed fields, before classification.
_FIELDS = f"""
  SELECT 'csv' AS feed, line_id, feed_dt, exchange AS feed_exchange, file_name, line_no, line,
         f[3] AS rec_type, len(f) AS n_fields,
         {_d('f[1]')} AS trade_dt, {_ts('f[2]')} AS arrival_tm, f[4] AS symbol,
         {_ts('f[5]')} AS event_tm, {_i('f[6]')} AS event_seq_nb, f[7] AS exchange,
         {_p('f[8]')} AS trade_pr, {_p('f[8]')} AS bid_pr, {_i('f[9]')} AS bid_size,
         {_p('f[10]')} AS ask_pr, {_i('f[11]')} AS ask_size
  FROM (SELECT *, string_split(line, ',') AS f FROM csv_feed)
  UNION ALL
  SELECT 'json', line_id, feed_dt, exchange, file_name, line_no, line,
         {_js('event_type')}, NULL,
         {_d(_js('trade_dt'))}, {_ts(_js('file_tm'))}, {_js('symbol')},
         {_ts(_js('event_tm'))}, {_ji('event_seq_nb')}, {_js('exchange')},
         {_jp('price')}, {_jp('bid_pr')}, {_ji('bid_size')}, {_jp('ask_pr')}, {_ji('ask_size')}
  FROM (SELECT *, CASE WHEN json_valid(line) AND json_type(line) = 'OBJECT'
                       THEN CAST(line AS JSON) END AS j FROM json_feed)
"""

_COMMON_OK = ("trade_dt IS NOT NULL AND arrival_tm IS NOT NULL AND symbol IS NOT NULL "
              "AND event_tm IS NOT NULL AND event_seq_nb IS NOT NULL AND exchange IS NOT NULL")

# One row per feed line: its class and, for good lines, the typed event.
PARSED_FEEDS_SQL = f"""
WITH fields AS ({_FIELDS}),
classed AS (
  SELECT *, CASE
      WHEN rec_type = 'T' AND (feed = 'json' OR n_fields >= 8) AND {_COMMON_OK}
           AND trade_pr IS NOT NULL THEN 'T'
      WHEN rec_type = 'Q' AND (feed = 'json' OR n_fields >= 11) AND {_COMMON_OK}
           AND bid_pr IS NOT NULL AND bid_size IS NOT NULL AND ask_pr IS NOT NULL
           AND ask_size IS NOT NULL THEN 'Q'
      ELSE 'B' END AS partition
  FROM fields
)
SELECT feed, line_id, feed_dt, feed_exchange, file_name, line_no, line,
       CASE WHEN partition <> 'B' THEN trade_dt END AS trade_dt,
       CASE WHEN partition <> 'B' THEN rec_type END AS rec_type,
       CASE WHEN partition <> 'B' THEN symbol END AS symbol,
       CASE WHEN partition <> 'B' THEN exchange END AS exchange,
       CASE WHEN partition <> 'B' THEN event_tm END AS event_tm,
       CASE WHEN partition <> 'B' THEN event_seq_nb END AS event_seq_nb,
       CASE WHEN partition <> 'B' THEN arrival_tm END AS arrival_tm,
       CASE WHEN partition = 'T' THEN trade_pr END AS trade_pr,
       CASE WHEN partition = 'Q' THEN bid_pr END AS bid_pr,
       CASE WHEN partition = 'Q' THEN bid_size END AS bid_size,
       CASE WHEN partition = 'Q' THEN ask_pr END AS ask_pr,
       CASE WHEN partition = 'Q' THEN ask_size END AS ask_size,
       partition
FROM classed
"""

INGEST_FEEDS_SQL = f"""
SELECT trade_dt, rec_type, symbol, exchange, event_tm, event_seq_nb, arrival_tm,
       trade_pr, bid_pr, bid_size, ask_pr, ask_size, partition
FROM ({PARSED_FEEDS_SQL})
"""

QUARANTINE_BAD_LINES_SQL = f"""
SELECT feed, line_id, feed_dt, feed_exchange AS exchange, file_name, line_no, line
FROM ({PARSED_FEEDS_SQL}) WHERE partition = 'B'
"""

INGEST_QUALITY_REPORT_SQL = f"""
SELECT feed, feed_dt, file_name, count(*) AS lines,
       count(*) FILTER (WHERE partition = 'T') AS trades,
       count(*) FILTER (WHERE partition = 'Q') AS quotes,
       count(*) FILTER (WHERE partition = 'B') AS bad
FROM ({PARSED_FEEDS_SQL}) GROUP BY feed, feed_dt, file_name
"""

DUPLICATE_FEED_LINES_SQL = """
SELECT feed, line, count(*) AS copies, min(line_id) AS first_line_id
FROM (SELECT 'csv' AS feed, line, line_id FROM csv_feed
      UNION ALL SELECT 'json', line, line_id FROM json_feed)
GROUP BY feed, line HAVING count(*) > 1
"""
