"""DuckDB statements of the expected results of the analytics queries, over tables trades_eod,
quotes_eod and landing_events."""

_KEY = "trade_dt, symbol, exchange, event_tm, event_seq_nb"
_COMPLETE = ("trade_dt IS NOT NULL AND symbol IS NOT NULL AND exchange IS NOT NULL "
             "AND event_tm IS NOT NULL AND event_seq_nb IS NOT NULL AND arrival_tm IS NOT NULL")

# Corrected trades (t), corrected quotes (q), 30-minute moving averages (ma),
# the trading calendar (cal) and the closes of each day (closes).
_BASE = f"""
t AS (SELECT * FROM trades_eod WHERE {_COMPLETE}
      QUALIFY row_number() OVER (PARTITION BY {_KEY} ORDER BY arrival_tm DESC, trade_pr DESC NULLS LAST) = 1),
q AS (SELECT * FROM quotes_eod WHERE {_COMPLETE}
      QUALIFY row_number() OVER (PARTITION BY {_KEY} ORDER BY arrival_tm DESC, bid_pr DESC NULLS LAST,
        bid_size DESC NULLS LAST, ask_pr DESC NULLS LAST, ask_size DESC NULLS LAST) = 1),
ma AS (SELECT trade_dt, symbol, exchange, event_tm, event_seq_nb, CAST(trade_pr AS DOUBLE) AS trade_pr,
              CAST(sum(trade_pr) OVER w AS DOUBLE) / count(trade_pr) OVER w AS mov_avg_pr
       FROM t WINDOW w AS (PARTITION BY trade_dt, symbol ORDER BY event_tm
                           RANGE BETWEEN INTERVAL 30 MINUTE PRECEDING AND CURRENT ROW)),
cal AS (SELECT trade_dt, lag(trade_dt) OVER (ORDER BY trade_dt) AS prior_dt
        FROM (SELECT trade_dt FROM trades_eod WHERE trade_dt IS NOT NULL
              UNION SELECT trade_dt FROM quotes_eod WHERE trade_dt IS NOT NULL)),
closes AS (SELECT * FROM ma QUALIFY row_number() OVER (PARTITION BY trade_dt, symbol, exchange
                                                       ORDER BY event_tm DESC, event_seq_nb DESC) = 1)
"""

MOVING_AVG_SQL = f"WITH {_BASE} SELECT * FROM ma"

SYMBOL_MOVING_AVG_SQL = f"""
WITH {_BASE},
last AS (SELECT max(trade_dt) AS d FROM trades_eod),
top AS (SELECT symbol FROM trades_eod, last WHERE trade_dt = last.d
        GROUP BY symbol ORDER BY count(*) DESC, symbol LIMIT 1)
SELECT ma.* FROM ma, last, top WHERE ma.trade_dt = last.d AND ma.symbol = top.symbol
"""

TRADING_CALENDAR_SQL = f"WITH {_BASE} SELECT trade_dt, prior_dt FROM cal"

SAVE_PRIOR_CLOSE_TABLE_SQL = f"""
WITH {_BASE}
SELECT cal.trade_dt, cal.prior_dt, c.symbol, c.exchange, c.mov_avg_pr AS close_pr
FROM closes c JOIN cal ON cal.prior_dt = c.trade_dt
"""

DAILY_CLOSE_SUMMARY_SQL = f"""
WITH {_BASE},
g AS (SELECT trade_dt, symbol, exchange, count(*) AS trades, min(event_tm) AS first_tm,
             max(event_tm) AS last_tm FROM ma GROUP BY ALL)
SELECT g.*, c.trade_pr AS close_pr, c.mov_avg_pr AS close_mov_avg_pr
FROM g JOIN closes c USING (trade_dt, symbol, exchange)
"""

ASOF_NEXT_TRADE_SQL = f"""
WITH {_BASE},
tick AS (SELECT * FROM ma QUALIFY row_number() OVER (PARTITION BY trade_dt, symbol, event_tm
                                                     ORDER BY event_seq_nb, exchange) = 1)
SELECT q.trade_dt, q.symbol, q.exchange, q.event_tm, q.event_seq_nb,
       tick.trade_pr AS next_trade_pr, tick.mov_avg_pr AS next_mov_avg_pr
FROM q ASOF LEFT JOIN tick
  ON q.trade_dt = tick.trade_dt AND q.symbol = tick.symbol AND q.event_tm <= tick.event_tm
"""

CROSSED_QUOTES_SQL = f"""
WITH {_BASE}
SELECT trade_dt, symbol, exchange, event_tm, event_seq_nb, bid_pr, ask_pr,
       CASE WHEN bid_pr = ask_pr THEN 'locked' ELSE 'crossed' END AS state
FROM q WHERE bid_pr >= ask_pr
"""

SYMBOL_ACTIVITY_SQL = f"""
WITH {_BASE},
c AS (SELECT trade_dt, symbol, exchange, sum(is_t) AS trades, sum(1 - is_t) AS quotes
      FROM (SELECT trade_dt, symbol, exchange, 1 AS is_t FROM t
            UNION ALL SELECT trade_dt, symbol, exchange, 0 FROM q) GROUP BY ALL)
SELECT trade_dt, symbol, exchange, CAST(trades AS BIGINT) AS trades, CAST(quotes AS BIGINT) AS quotes,
       CAST(trades + quotes AS DOUBLE) / sum(trades + quotes) OVER (PARTITION BY trade_dt) AS share
FROM c
"""

APPROX_DISTINCT_SYMBOLS_SQL = """
SELECT trade_dt, coalesce(q.n, 0) AS quoting_symbols, coalesce(t.n, 0) AS trading_symbols
FROM (SELECT trade_dt, count(DISTINCT symbol) AS n FROM quotes_eod WHERE trade_dt IS NOT NULL GROUP BY 1) q
FULL JOIN (SELECT trade_dt, count(DISTINCT symbol) AS n FROM trades_eod WHERE trade_dt IS NOT NULL GROUP BY 1) t
USING (trade_dt)
"""

APPROX_SPREAD_QUANTILES_SQL = f"""
WITH {_BASE},
r AS (SELECT trade_dt, symbol, sp, row_number() OVER (PARTITION BY trade_dt, symbol ORDER BY sp) AS rn,
             count(*) OVER (PARTITION BY trade_dt, symbol) AS n
      FROM (SELECT trade_dt, symbol, CAST(ask_pr - bid_pr AS DOUBLE) AS sp FROM q))
SELECT trade_dt, symbol, any_value(n) AS quotes,
       max(sp) FILTER (WHERE rn = ceil(0.5 * n)) AS p50_spread,
       max(sp) FILTER (WHERE rn = ceil(0.99 * n)) AS p99_spread
FROM r GROUP BY trade_dt, symbol
"""

ARRIVAL_LAG_QUANTILES_SQL = """
WITH l AS (SELECT trade_dt, exchange, (epoch_us(arrival_tm) - epoch_us(event_tm)) / 1e6 AS lag
           FROM landing_events WHERE partition IN ('T', 'Q')
             AND event_tm IS NOT NULL AND arrival_tm IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY trade_dt, exchange ORDER BY lag) AS rn,
             count(*) OVER (PARTITION BY trade_dt, exchange) AS n FROM l)
SELECT trade_dt, exchange, any_value(n) AS rows_in,
       max(lag) FILTER (WHERE rn = ceil(0.5 * n)) AS p50_lag_s,
       max(lag) FILTER (WHERE rn = ceil(0.99 * n)) AS p99_lag_s
FROM r GROUP BY trade_dt, exchange
"""

SORT_RECORDS_SQL = """
SELECT row_number() OVER (ORDER BY trade_dt, symbol, event_seq_nb, exchange, event_tm) AS rank_no,
       rec_type, trade_dt, symbol, exchange, event_tm, event_seq_nb, arrival_tm, trade_pr
FROM trades_eod
"""

FIRST_N_RECORDS_SQL = """
SELECT row_number() OVER (ORDER BY trade_dt NULLS FIRST, symbol NULLS FIRST, exchange NULLS FIRST,
         event_tm NULLS FIRST, event_seq_nb NULLS FIRST, rec_type NULLS FIRST, arrival_tm NULLS FIRST,
         trade_pr NULLS FIRST, bid_pr NULLS FIRST, bid_size NULLS FIRST, ask_pr NULLS FIRST,
         ask_size NULLS FIRST) AS rank_no,
       trade_dt, rec_type, symbol, exchange, event_tm, event_seq_nb, arrival_tm,
       trade_pr, bid_pr, bid_size, ask_pr, ask_size
FROM landing_events WHERE partition IN ('T', 'Q')
ORDER BY rank_no LIMIT 20
"""

RENAME_EOD_COLUMNS_SQL = """
SELECT rec_type AS rec_type_df, trade_dt AS trade_dt_df, symbol AS symbol_df, exchange AS exchange_df,
       event_tm AS event_tm_df, event_seq_nb AS event_seq_nb_df, arrival_tm AS arrival_tm_df,
       trade_pr AS trade_pr_df
FROM trades_eod
"""

PUBLISH_EOD_TABLES_SQL = """
SELECT rec_type, trade_dt, symbol, exchange, event_tm, event_seq_nb, arrival_tm, trade_pr FROM trades_eod
"""

BEST_BID_OFFER_SQL = f"""
WITH {_BASE},
ex AS (SELECT DISTINCT exchange AS ex FROM q),
last_of_time AS (SELECT * FROM q QUALIFY row_number() OVER (
                   PARTITION BY trade_dt, symbol, exchange, event_tm ORDER BY event_seq_nb DESC) = 1),
probe AS (SELECT q.trade_dt, q.symbol, q.exchange, q.event_tm, q.event_seq_nb, ex.ex FROM q, ex),
m AS (SELECT p.*, o.bid_pr, o.ask_pr FROM probe p ASOF LEFT JOIN last_of_time o
        ON p.trade_dt = o.trade_dt AND p.symbol = o.symbol AND p.ex = o.exchange AND p.event_tm >= o.event_tm)
SELECT trade_dt, symbol, exchange, event_tm, event_seq_nb, max(bid_pr) AS best_bid_pr, min(ask_pr) AS best_ask_pr,
       CAST(min(ask_pr) - max(bid_pr) AS DOUBLE) AS best_spread
FROM m GROUP BY trade_dt, symbol, exchange, event_tm, event_seq_nb
"""

SYMBOL_DAY_DENSITY_SQL = f"""
WITH {_BASE},
e AS (SELECT trade_dt, symbol, date_trunc('minute', event_tm) AS minute, 1 AS t, 0 AS q FROM t
      UNION ALL SELECT trade_dt, symbol, date_trunc('minute', event_tm), 0, 1 FROM q),
m AS (SELECT trade_dt, symbol, minute, sum(t) AS t, sum(q) AS q FROM e GROUP BY ALL),
top AS (SELECT trade_dt, symbol, minute, t + q AS n FROM m
        QUALIFY row_number() OVER (PARTITION BY trade_dt, symbol ORDER BY t + q DESC, minute) = 1)
SELECT trade_dt, symbol, CAST(sum(m.t) AS BIGINT) AS trades, CAST(sum(m.q) AS BIGINT) AS quotes,
       any_value(top.minute) AS busiest_minute, CAST(any_value(top.n) AS BIGINT) AS busiest_minute_events
FROM m JOIN top USING (trade_dt, symbol) GROUP BY trade_dt, symbol
"""
