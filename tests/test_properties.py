"""Randomised checks of the time-ordered operators against brute force.

Trades and quotes are invented for the test: a few symbols, two days, times
drawn from a small grid so that equal timestamps and frame edges are common.
"""

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ticktape.operators.timeseries import asof_match, trailing_mean

DAYS = [dt.date(2030, 6, 3), dt.date(2030, 6, 4)]
BASE = [dt.datetime(2030, 6, 3, 9, 30), dt.datetime(2030, 6, 4, 9, 30)]
STEP = dt.timedelta(minutes=10)

trade_rows = st.lists(st.tuples(st.sampled_from([0, 1]), st.sampled_from(["AA", "BB"]),
                                st.sampled_from(["N", "Q", "P"]), st.integers(0, 24),
                                st.integers(0, 3), st.integers(1, 9999)),
                      min_size=1, max_size=60)
quote_rows = st.lists(st.tuples(st.sampled_from([0, 1]), st.sampled_from(["AA", "BB", "CC"]),
                                st.integers(-2, 26), st.integers(0, 3)), min_size=1, max_size=30)


def _trades(rows):
    out, seen = [], set()
    for d, sym, ex, step, micro, px in rows:
        t = BASE[d] + step * STEP + dt.timedelta(microseconds=micro)
        key = (DAYS[d], sym, ex, t, step)
        if key in seen:
            continue
        seen.add(key)
        out.append((DAYS[d], sym, ex, t, step, Decimal(px) / 100))
    return out


SCHEMA = ("trade_dt date, symbol string, exchange string, event_tm timestamp_ntz, "
          "event_seq_nb long, trade_pr decimal(18,6)")


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=trade_rows, window_steps=st.integers(1, 6), piece_rows=st.sampled_from([1, 3, 10, 1 << 20]))
def test_trailing_mean_matches_brute_force(spark, rows, window_steps, piece_rows):
    trades = _trades(rows)
    window = STEP * window_steps
    got = {(r.trade_dt, r.symbol, r.exchange, r.event_tm, r.event_seq_nb): r.mov_avg_pr
           for r in trailing_mean(spark.createDataFrame(trades, SCHEMA), window,
                                  piece_rows=piece_rows).collect()}
    for d, sym, ex, t, seq, _ in trades:
        frame = [p for (d2, s2, _, t2, _, p) in trades if d2 == d and s2 == sym and t - window <= t2 <= t]
        want = float(sum(frame)) / len(frame)
        assert got[(d, sym, ex, t, seq)] == want


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(t_rows=trade_rows, q_rows=quote_rows, direction=st.sampled_from(["backward", "forward"]),
       piece_rows=st.sampled_from([1, 3, 10, 1 << 20]))
def test_asof_matches_brute_force(spark, t_rows, q_rows, direction, piece_rows):
    trades = _trades(t_rows)
    quotes = [(DAYS[d], sym, BASE[d] + step * STEP + dt.timedelta(microseconds=m), i)
              for i, (d, sym, step, m) in enumerate(q_rows)]
    left = spark.createDataFrame(quotes, "trade_dt date, symbol string, event_tm timestamp_ntz, qid long")
    right = spark.createDataFrame(trades, SCHEMA)
    got = {r.qid: r.trade_pr for r in asof_match(left, right, ["trade_pr"], direction=direction,
                                                 piece_rows=piece_rows).collect()}
    for d, sym, t, qid in quotes:
        same = [(t2, seq, ex, p) for (d2, s2, ex, t2, seq, p) in trades if d2 == d and s2 == sym]
        if direction == "backward":
            cands = [c for c in same if c[0] <= t]
            want = max(cands)[3] if cands else None
        else:
            cands = [c for c in same if c[0] >= t]
            want = min(cands)[3] if cands else None
        assert got[qid] == want


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=trade_rows, piece_rows=st.sampled_from([1, 3, 10, 1 << 20]))
def test_latest_per_member_matches_brute_force(spark, rows, piece_rows):
    from ticktape.operators.timeseries import latest_per_member

    quotes = _trades(rows)
    members = ["N", "P", "Q"]
    df = spark.createDataFrame(quotes, SCHEMA)
    out = latest_per_member(df, "exchange", members, ["trade_pr"], piece_rows=piece_rows)
    got = {(r.trade_dt, r.symbol, r.exchange, r.event_tm, r.event_seq_nb):
           tuple(None if r[f"_latest_{i}"] is None else r[f"_latest_{i}"].trade_pr for i in range(3))
           for r in out.collect()}
    for d, sym, ex, t, seq, _ in quotes:
        want = []
        for m in members:
            cands = [(t2, s2, p) for (d2, sy2, e2, t2, s2, p) in quotes if d2 == d and sy2 == sym and e2 == m and t2 <= t]
            want.append(max(cands)[2] if cands else None)
        assert got[(d, sym, ex, t, seq)] == tuple(want)


def test_correction_is_idempotent_and_order_free(spark, sf):
    from pyspark.sql import functions as F

    from ticktape.operators.corrections import latest_versions

    from .conftest import rows_of

    landing = spark.read.parquet(f"{sf}/landing_events.parquet").where("partition IN ('T', 'Q')")
    once = latest_versions(landing, per_rec_type=True)
    twice = latest_versions(once, per_rec_type=True)
    shuffled = latest_versions(landing.orderBy(F.rand(3)).repartition(7), per_rec_type=True)
    assert rows_of(once) == rows_of(twice) == rows_of(shuffled)


def test_later_trades_never_change_a_backward_match(spark, sf):
    from pyspark.sql import functions as F

    from ticktape.plans.report import asof_quote_trade, corrected_quotes, moving_averages

    from .conftest import rows_of

    trades = moving_averages(spark.read.parquet(f"{sf}/trades_eod.parquet"))
    quotes = corrected_quotes(spark.read.parquet(f"{sf}/quotes_eod.parquet")).select(
        "trade_dt", "symbol", "exchange", "event_tm", "event_seq_nb")
    # Every removed trade is later in its day than every quote kept.
    cut = F.hour("event_tm") < 12
    early_quotes = quotes.where(cut)
    full = rows_of(asof_quote_trade(early_quotes, trades, piece_rows=5))
    pruned = rows_of(asof_quote_trade(early_quotes, trades.where(cut), piece_rows=5))
    assert full == pruned and len(full) > 0
