import pytest

from ticktape.plans import analytics as A
from ticktape.plans import analytics_sql as S

from .conftest import assert_same_rows, duck, duck_rows, rows_of

CASES = [
    (A.moving_avg_window, S.MOVING_AVG_SQL),
    (A.save_moving_avg_table, S.MOVING_AVG_SQL),
    (A.export_moving_avg_csv, S.MOVING_AVG_SQL),
    (A.symbol_moving_avg, S.SYMBOL_MOVING_AVG_SQL),
    (A.trading_calendar, S.TRADING_CALENDAR_SQL),
    (A.save_prior_close_table, S.SAVE_PRIOR_CLOSE_TABLE_SQL),
    (A.daily_close_summary, S.DAILY_CLOSE_SUMMARY_SQL),
    (A.asof_next_trade, S.ASOF_NEXT_TRADE_SQL),
    (A.crossed_quotes, S.CROSSED_QUOTES_SQL),
    (A.best_bid_offer, S.BEST_BID_OFFER_SQL),
    (A.symbol_activity, S.SYMBOL_ACTIVITY_SQL),
    (A.symbol_day_density, S.SYMBOL_DAY_DENSITY_SQL),
    (A.approx_distinct_symbols, S.APPROX_DISTINCT_SYMBOLS_SQL),
    (A.approx_spread_quantiles, S.APPROX_SPREAD_QUANTILES_SQL),
    (A.arrival_lag_quantiles, S.ARRIVAL_LAG_QUANTILES_SQL),
    (A.sort_records, S.SORT_RECORDS_SQL),
    (A.first_n_records, S.FIRST_N_RECORDS_SQL),
    (A.rename_eod_columns, S.RENAME_EOD_COLUMNS_SQL),
    (A.publish_eod_tables, S.PUBLISH_EOD_TABLES_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("query,sql", CASES, ids=IDS)
def test_matches_duckdb_statement(spark, sf, query, sql):
    assert_same_rows(rows_of(query(spark, sf)), duck_rows(duck(sf), sql))


@pytest.mark.parametrize("query,sql", CASES, ids=IDS)
def test_odd_rows(spark, odd, query, sql):
    assert_same_rows(rows_of(query(spark, odd)), duck_rows(duck(odd), sql))
