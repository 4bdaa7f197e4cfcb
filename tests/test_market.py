"""Market quality, executions, price bars and sequence gaps against row-by-row versions. All rows are made up for the tests."""

import datetime as dt
import math
import random
import statistics
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest

from ticktape.operators.sequences import missing_ranges
from ticktape.plans import market

from .conftest import assert_same_rows, duck, duck_rows, rows_of

DAY = dt.date(2020, 8, 5)
OPEN = dt.datetime(2020, 8, 5, 9, 30)
COLUMNS = "trade_dt date, symbol string, exchange string, event_tm timestamp_ntz, event_seq_nb long, "


def ticks(rng, count, span_us):
    """Rows of two symbols on three exchanges, many of them at equal times."""
    for i in range(count):
        yield (DAY, rng.choice(["SYMA", "syma"]), rng.choice("XYZ"), OPEN + dt.timedelta(microseconds=rng.randrange(span_us)), i)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    quotes = [(*t, Decimal(rng.randint(95, 101)) / 8, Decimal(rng.randint(99, 105)) / 8) for t in ticks(rng, 300, 900)]
    quotes.append((DAY, "ONCE", "X", OPEN, 1, Decimal(1), Decimal(2)))
    trades = [(*t, Decimal(rng.randint(94, 106)) / 8) for t in ticks(rng, 200, 1000)]
    trades.append((DAY, "NONE", "X", OPEN, 1, Decimal(1)))
    return trades, quotes


@pytest.fixture(scope="module")
def tables(spark, rows):
    return (spark.createDataFrame(rows[0], COLUMNS + "trade_pr decimal(18,6)"),
            spark.createDataFrame(rows[1], COLUMNS + "bid_pr decimal(18,6), ask_pr decimal(18,6)"))


def standing(quotes, symbol, at):
    """Best bid and ask at a time, from each exchange's latest quote."""
    latest = {}
    for q in sorted((q for q in quotes if q[1] == symbol and q[3] <= at), key=lambda q: (q[3], q[4])):
        latest[q[2]] = q
    return (max(q[5] for q in latest.values()), min(q[6] for q in latest.values())) if latest else (None, None)


@pytest.mark.parametrize("piece_rows", [7, 1 << 20])
def test_market_quality(rows, tables, piece_rows):
    found = {r.symbol: r for r in market.market_quality(tables[1], piece_rows).collect()}
    assert set(found) == {"SYMA", "syma", "ONCE"}
    for symbol, r in found.items():
        times = sorted({q[3] for q in rows[1] if q[1] == symbol})
        held = [(ask - bid, (b - a) // dt.timedelta(microseconds=1))
                for a, b in zip(times, times[1:]) for bid, ask in [standing(rows[1], symbol, a)]]
        total = sum(us for _, us in held)
        assert (r.quotes, r.observed_s) == (sum(q[1] == symbol for q in rows[1]), total / 1e6)
        assert r.locked_s == sum(us for s, us in held if s == 0) / 1e6
        assert r.crossed_s == sum(us for s, us in held if s < 0) / 1e6
        assert r.avg_spread == (pytest.approx(float(sum(Fraction(s) * us for s, us in held) / total)) if total else None)


@pytest.mark.parametrize("piece_rows", [7, 1 << 20])
def test_execution_report(rows, tables, piece_rows):
    expected = []
    for t in rows[0]:
        bid, ask = standing(rows[1], t[1], t[3])
        if bid is None:
            expected.append((*t[:5], float(t[5]), None, None, None, None, None))
            continue
        above = 2 * t[5] - bid - ask
        expected.append((*t[:5], float(t[5]), float(bid), float(ask), "buy" if above > 0 else "sell" if above < 0 else "mid",
                         float(abs(above)), t[5] > ask or t[5] < bid))
    assert rows_of(market.execution_report(*tables, piece_rows)) == sorted(expected, key=lambda r: tuple((v is not None, v) for v in r))


@pytest.mark.parametrize("piece_rows", [4, 9, 1 << 20])
def test_judged_prices(rows, tables, piece_rows):
    n, k, slack = 4, Decimal(2), Decimal("0.1")
    expected = []
    for symbol in {t[1] for t in rows[0]}:
        day = sorted((t for t in rows[0] if t[1] == symbol), key=lambda t: (t[3], t[4], t[2]))
        for i, t in enumerate(day):
            near = [Fraction(x[5]) for x in day[max(0, i - n):i] + day[i + 1:i + 1 + n]]
            if not near:
                expected.append((*t[:5], float(t[5]), 0, None, None, None))
                continue
            median = statistics.median(near)
            deviation = sum(abs(p - median) for p in near) / len(near)
            suspect = abs(Fraction(t[5]) - median) > Fraction(k) * deviation + Fraction(slack) if len(near) >= n else None
            expected.append((*t[:5], float(t[5]), len(near), float(median), pytest.approx(float(deviation)), suspect))
    found = rows_of(market.judge_prices(tables[0], n, float(k), float(slack), piece_rows))
    assert found == sorted(expected, key=lambda r: r[:5])
    assert {r[-1] for r in found} == {True, False, None}


def test_bars(spark):
    at = lambda h, m, s=0: dt.datetime(2020, 8, 5, h, m, s)
    trades = spark.createDataFrame([(DAY, "SYMA", "X", at(9, 30), 1, Decimal(10)), (DAY, "SYMA", "Y", at(9, 30), 1, Decimal(12)),
                                    (DAY, "SYMA", "X", at(9, 34, 59), 2, Decimal(9)), (DAY, "SYMA", "X", at(9, 45), 3, Decimal(11))],
                                   COLUMNS + "trade_pr decimal(18,6)")
    assert [tuple(r)[2:] for r in market.bars(trades).orderBy("bar_start").collect()] == [
        (at(9, 30), 3, 10.0, 12.0, 9.0, 9.0), (at(9, 35), 0, 9.0, 9.0, 9.0, 9.0), (at(9, 40), 0, 9.0, 9.0, 9.0, 9.0),
        (at(9, 45), 1, 11.0, 11.0, 11.0, 11.0)]
    with pytest.raises(ValueError):
        market.bars(trades, 7)


@pytest.mark.parametrize("per_block,days", [(3, 1), (512, 20)])
def test_peers(spark, per_block, days):
    rng = np.random.default_rng(5)
    common, rows, wide = rng.normal(size=(4, 30)), [], {}
    for i in range(9):
        for day in range(4):
            closes = 100 * np.exp(np.cumsum(common[day] * (i % 3) + rng.normal(size=30)) / 100) if i else np.full(30, 5.0)
            closes[rng.integers(30)] = 0 if i == 4 else closes[0]
            start = int(rng.integers(5))
            for at in range(start, 30):
                rows.append((DAY + dt.timedelta(day), f"S{i}", OPEN + dt.timedelta(day, 300 * at), float(closes[at])))
                if at > start and closes[at] > 0 and closes[at - 1] > 0:
                    wide.setdefault(f"S{i}", {})[day, at] = math.log(closes[at] / closes[at - 1])
    table = spark.createDataFrame(rows, "trade_dt date, symbol string, bar_start timestamp_ntz, close_pr double")
    returns = pd.DataFrame(wide)
    expected = []
    for symbol in returns:
        known = [(-round(returns[symbol].corr(returns[p]), 6), p, int((returns[symbol].notna() & returns[p].notna()).sum()))
                 for p in returns if p != symbol and "S0" not in (p, symbol)]
        near = sorted(r for r in known if r[2] >= 100)[:3]
        expected += [(symbol, i + 1, p, pytest.approx(-c, abs=1.1e-6), n) for i, (c, p, n) in enumerate(near)]
    assert rows_of(market.peers(table, 3, 100, per_block=per_block, days=days)) == expected
    assert market.peers(table.limit(0)).count() == 0


def test_missing_ranges_over_many_tasks(spark):
    rng = random.Random(1)
    numbers = sorted({rng.randint(-50, 400) for _ in range(150)} | {5000})
    rows = [("X", n) for n in numbers for _ in range(rng.randint(1, 2))] + [("Y", 3), ("x", None), (None, 4)]
    expected = [("X", a + 1, b - 1, b - a - 1) for a, b in zip(numbers, numbers[1:]) if b > a + 1]
    assert rows_of(missing_ranges(spark.createDataFrame(rows, "exchange string, n long"), ["exchange"], "n", 16)) == expected


@pytest.mark.parametrize("query,sql", [(market.missing_sequence_ranges, market.MISSING_SEQUENCE_RANGES_SQL),
                                       (market.price_bars, market.PRICE_BARS_SQL),
                                       (market.symbol_peers, market.SYMBOL_PEERS_SQL)], ids=["gaps", "bars", "peers"])
@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_queries(spark, request, folder, query, sql):
    root = request.getfixturevalue(folder)
    assert_same_rows(rows_of(query(spark, root)), duck_rows(duck(root), sql))
