import pytest

from ticktape.plans import jobs, report

from .conftest import assert_same_rows, duck, duck_rows, rows_of

CASES = [
    (report.quote_report_for_dates, report.QUOTE_REPORT_FOR_DATES_SQL),
    (jobs.refresh_report_after_corrections, jobs.REFRESH_REPORT_AFTER_CORRECTIONS_SQL),
    (jobs.end_to_end_report, jobs.END_TO_END_REPORT_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("query,sql", CASES, ids=IDS)
def test_matches_duckdb_statement(spark, sf, query, sql):
    assert_same_rows(rows_of(query(spark, sf)), duck_rows(duck(sf), sql))


@pytest.mark.parametrize("query,sql", CASES, ids=IDS)
def test_odd_rows(spark, odd, query, sql):
    assert_same_rows(rows_of(query(spark, odd)), duck_rows(duck(odd), sql))


def test_merged_tables_are_not_corrected_again(spark, sf, monkeypatch):
    def again(rows):
        raise AssertionError("a merge leaves one row for each record")

    monkeypatch.setattr(report, "corrected_trades", again)
    monkeypatch.setattr(report, "corrected_quotes", again)
    assert jobs.end_to_end_report(spark, sf).count() > 0
