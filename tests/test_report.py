from ticktape.plans.report import QUOTE_REPORT_SQL, build_quote_report, quote_report
from ticktape.sources.tables import read_quotes, read_trades

from .conftest import assert_same_rows, duck, duck_rows, rows_of


def test_quote_report_matches_duckdb_statement(spark, sf):
    got = rows_of(quote_report(spark, sf))
    want = duck_rows(duck(sf), QUOTE_REPORT_SQL)
    assert_same_rows(got, want)


def test_quote_report_on_odd_rows(spark, odd):
    got = rows_of(build_quote_report(read_trades(spark, odd), read_quotes(spark, odd)))
    want = duck_rows(duck(odd), QUOTE_REPORT_SQL)
    assert_same_rows(got, want)
