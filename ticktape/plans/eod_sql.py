"""DuckDB statements of the expected results of the end-of-day queries, over tables landing_events,
trades_eod and quotes_eod."""

_KEY = "trade_dt, symbol, exchange, event_tm, event_seq_nb"
_COMPLETE = ("trade_dt IS NOT NULL AND symbol IS NOT NULL AND exchange IS NOT NULL "
             "AND event_tm IS NOT NULL AND event_seq_nb IS NOT NULL AND arrival_tm IS NOT NULL")
_ORDER_ALL = ("arrival_tm DESC, trade_pr DESC NULLS LAST, bid_pr DESC NULLS LAST, "
              "bid_size DESC NULLS LAST, ask_pr DESC NULLS LAST, ask_size DESC NULLS LAST")
_ORDER_T = "arrival_tm DESC, trade_pr DESC NULLS LAST"
_ORDER_Q = ("arrival_tm DESC, bid_pr DESC NULLS LAST, bid_size DESC NULLS LAST, "
            "ask_pr DESC NULLS LAST, ask_size DESC NULLS LAST")
_EVENT = ("trade_dt, rec_type, symbol, exchange, event_tm, event_seq_nb, arrival_tm, "
          "trade_pr, bid_pr, bid_size, ask_pr, ask_size")
_TRADE = "trade_dt, symbol, exchange, event_tm, event_seq_nb, arrival_tm, trade_pr"
_QUOTE = "trade_dt, symbol, exchange, event_tm, event_seq_nb, arrival_tm, bid_pr, bid_size, ask_pr, ask_size"

EOD_LOAD_SQL = f"""
SELECT {_EVENT} FROM landing_events
WHERE partition IN ('T', 'Q') AND {_COMPLETE}
QUALIFY row_number() OVER (PARTITION BY rec_type, {_KEY} ORDER BY {_ORDER_ALL}) = 1
"""

MERGE_LATE_TRADE_CORRECTIONS_SQL = f"""
SELECT 'T' AS rec_type, {_TRADE} FROM (
  SELECT {_TRADE} FROM trades_eod
  UNION ALL
  SELECT {_TRADE} FROM landing_events WHERE partition = 'T' AND {_COMPLETE}
)
QUALIFY row_number() OVER (PARTITION BY {_KEY} ORDER BY {_ORDER_T}) = 1
"""

MERGE_LATE_QUOTE_CORRECTIONS_SQL = f"""
SELECT trade_dt, 'Q' AS rec_type, symbol, exchange, event_tm, event_seq_nb, arrival_tm,
       bid_pr, bid_size, ask_pr, ask_size FROM (
  SELECT {_QUOTE} FROM quotes_eod
  UNION ALL
  SELECT {_QUOTE} FROM landing_events WHERE partition = 'Q' AND {_COMPLETE}
)
QUALIFY row_number() OVER (PARTITION BY {_KEY} ORDER BY {_ORDER_Q}) = 1
"""

RELOAD_EOD_DATES_SQL = f"""
WITH d AS (SELECT DISTINCT trade_dt FROM landing_events WHERE partition = 'T' AND trade_dt IS NOT NULL)
SELECT rec_type, {_TRADE} FROM trades_eod WHERE trade_dt NOT IN (SELECT trade_dt FROM d)
UNION ALL
SELECT 'T', {_TRADE} FROM (
  SELECT {_TRADE} FROM landing_events WHERE partition = 'T' AND {_COMPLETE}
  QUALIFY row_number() OVER (PARTITION BY {_KEY} ORDER BY {_ORDER_T}) = 1)
"""


def _late(cls: str, table: str, cols: str, order: str) -> str:
    return f"""
  SELECT '{cls}' AS rec_type, {_KEY}, s.arrival_tm AS stored_arrival_tm,
         v.latest_arrival_tm, v.versions, w.from_landing = 1 AS replaced
  FROM (SELECT {_KEY}, count(*) AS versions, max(arrival_tm) AS latest_arrival_tm
        FROM landing_events WHERE partition = '{cls}' AND arrival_tm IS NOT NULL GROUP BY ALL) v
  JOIN (SELECT * FROM {table} QUALIFY row_number() OVER (PARTITION BY {_KEY} ORDER BY {order}) = 1) s
    USING ({_KEY})
  JOIN (SELECT * FROM (
          SELECT {cols}, 0 AS from_landing FROM {table}
          UNION ALL
          SELECT {cols}, 1 FROM landing_events WHERE partition = '{cls}' AND arrival_tm IS NOT NULL)
        QUALIFY row_number() OVER (PARTITION BY {_KEY} ORDER BY {order}, from_landing) = 1) w
    USING ({_KEY})"""


LATE_CORRECTION_REPORT_SQL = (_late("T", "trades_eod", _TRADE, _ORDER_T) + "\nUNION ALL"
                              + _late("Q", "quotes_eod", _QUOTE, _ORDER_Q))

EOD_KEY_CHECK_SQL = f"""
SELECT 'trades_eod' AS table_name, {_KEY}, count(*) AS rows FROM trades_eod GROUP BY ALL
HAVING count(*) > 1 OR bool_or(trade_dt IS NULL OR symbol IS NULL OR exchange IS NULL OR event_tm IS NULL
       OR event_seq_nb IS NULL OR arrival_tm IS NULL OR trade_pr IS NULL)
UNION ALL
SELECT 'quotes_eod', {_KEY}, count(*) FROM quotes_eod GROUP BY ALL
HAVING count(*) > 1 OR bool_or(trade_dt IS NULL OR symbol IS NULL OR exchange IS NULL OR event_tm IS NULL
       OR event_seq_nb IS NULL OR arrival_tm IS NULL OR bid_pr IS NULL OR bid_size IS NULL
       OR ask_pr IS NULL OR ask_size IS NULL)
"""

LATEST_VERSION_TIES_SQL = f"""
SELECT {_EVENT} FROM landing_events
WHERE partition IN ('T', 'Q') AND {_COMPLETE}
QUALIFY arrival_tm = max(arrival_tm) OVER (PARTITION BY rec_type, {_KEY})
"""

CORRECT_QUOTES_NARROW_KEY_SQL = f"""
SELECT trade_dt, rec_type, symbol, exchange, event_tm, event_seq_nb, arrival_tm,
       bid_pr, bid_size, ask_pr, ask_size
FROM landing_events
WHERE partition = 'Q' AND trade_dt IS NOT NULL AND symbol IS NOT NULL
  AND event_seq_nb IS NOT NULL AND arrival_tm IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY trade_dt, symbol, event_seq_nb
  ORDER BY {_ORDER_Q}, event_tm DESC NULLS LAST, exchange DESC NULLS LAST,
           rec_type DESC NULLS LAST) = 1
"""

SUPERSEDED_RECORDS_SQL = f"""
SELECT {_EVENT} FROM (
  SELECT {_EVENT}, row_number() OVER (PARTITION BY rec_type, {_KEY} ORDER BY {_ORDER_ALL}) AS rn
  FROM landing_events WHERE partition IN ('T', 'Q') AND {_COMPLETE})
WHERE rn > 1
"""

CORRECTION_SUMMARY_SQL = f"""
WITH r AS (SELECT * FROM landing_events WHERE partition IN ('T', 'Q') AND {_COMPLETE}),
k AS (SELECT rec_type, {_KEY}, count(*) AS n, count(DISTINCT ({_EVENT})) AS d FROM r GROUP BY ALL)
SELECT rec_type, trade_dt, exchange, sum(n) AS rows_in, count(*) AS records,
       sum(n) - count(*) AS superseded, sum(n - d) AS resent,
       count(*) FILTER (WHERE d > 1) AS corrected
FROM k GROUP BY rec_type, trade_dt, exchange
"""

RECORD_VERSIONS_SQL = f"""
WITH top AS (
  SELECT trade_dt, symbol, event_seq_nb FROM landing_events
  WHERE partition IN ('T', 'Q') AND trade_dt IS NOT NULL AND symbol IS NOT NULL AND event_seq_nb IS NOT NULL
  GROUP BY ALL ORDER BY count(*) DESC, trade_dt, symbol, event_seq_nb LIMIT 1)
SELECT {_EVENT} FROM landing_events JOIN top USING (trade_dt, symbol, event_seq_nb)
WHERE partition IN ('T', 'Q')
"""
