import pytest

from ticktape.plans import eod
from ticktape.plans import eod_sql as S

from .conftest import assert_same_rows, duck, duck_rows, rows_of

CASES = [
    (eod.eod_load, S.EOD_LOAD_SQL),
    (eod.merge_late_trade_corrections, S.MERGE_LATE_TRADE_CORRECTIONS_SQL),
    (eod.merge_late_quote_corrections, S.MERGE_LATE_QUOTE_CORRECTIONS_SQL),
    (eod.reload_eod_dates, S.RELOAD_EOD_DATES_SQL),
    (eod.late_correction_report, S.LATE_CORRECTION_REPORT_SQL),
    (eod.eod_key_check, S.EOD_KEY_CHECK_SQL),
    (eod.latest_version_ties, S.LATEST_VERSION_TIES_SQL),
    (eod.correct_quotes_narrow_key, S.CORRECT_QUOTES_NARROW_KEY_SQL),
    (eod.superseded_records, S.SUPERSEDED_RECORDS_SQL),
    (eod.correction_summary, S.CORRECTION_SUMMARY_SQL),
    (eod.record_versions, S.RECORD_VERSIONS_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("query,sql", CASES, ids=IDS)
def test_matches_duckdb_statement(spark, sf, query, sql):
    assert_same_rows(rows_of(query(spark, sf)), duck_rows(duck(sf), sql))


@pytest.mark.parametrize("query,sql", CASES, ids=IDS)
def test_odd_rows(spark, odd, query, sql):
    assert_same_rows(rows_of(query(spark, odd)), duck_rows(duck(odd), sql))


def test_merge_refuses_a_table_with_duplicate_keys(spark, sf):
    import tempfile

    from pyspark.sql import functions as F

    from ticktape.operators.quality import DuplicateKeyError
    from ticktape.sources.dated_tables import read_dated, replace_dates
    from ticktape.sources.tables import read_landing, read_trades

    path = tempfile.mkdtemp(prefix="ticktape-dup-") + "/trades"
    trades = read_trades(spark, sf)
    landing = read_landing(spark, sf)
    landed = {r.trade_dt for r in landing.where("partition = 'T'").select("trade_dt").distinct().collect()}
    day = min(landed & {r.trade_dt for r in trades.select("trade_dt").distinct().collect()})
    # A stored row copied with a later arrival time: the same key twice.
    twin = trades.where(F.col("trade_dt") == day).limit(1).withColumn("arrival_tm", F.col("arrival_tm") + F.expr("INTERVAL 1 SECOND"))
    replace_dates(trades.unionByName(twin), path)
    before = sorted(read_dated(spark, path).collect())
    with pytest.raises(DuplicateKeyError):
        eod.merge_into_table(spark, path, eod.incoming_versions(landing, "T"), "T")
    assert sorted(read_dated(spark, path).collect()) == before
