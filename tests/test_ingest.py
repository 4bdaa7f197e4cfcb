import pytest

from ticktape.plans import ingest
from ticktape.plans.ingest_sql import (DUPLICATE_FEED_LINES_SQL, INGEST_FEEDS_SQL,
                                       INGEST_QUALITY_REPORT_SQL, QUARANTINE_BAD_LINES_SQL)

from .conftest import assert_same_rows, duck, duck_rows, rows_of

CASES = [
    (ingest.ingest_feeds, INGEST_FEEDS_SQL),
    (ingest.quarantine_bad_lines, QUARANTINE_BAD_LINES_SQL),
    (ingest.ingest_quality_report, INGEST_QUALITY_REPORT_SQL),
    (ingest.duplicate_feed_lines, DUPLICATE_FEED_LINES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_statement(spark, sf, query, sql):
    assert_same_rows(rows_of(query(spark, sf)), duck_rows(duck(sf), sql))


@pytest.mark.parametrize("query,sql", CASES[:2], ids=[c[0].__name__ for c in CASES[:2]])
def test_odd_rows(spark, odd, query, sql):
    assert_same_rows(rows_of(query(spark, odd)), duck_rows(duck(odd), sql))
