"""Time-ordered operators over irregular series, split into pieces of bounded size.

A symbol's trades of one day form one series. A window partitioned by
``(trade_dt, symbol)`` would put a very busy symbol in a single task, so the
operators here split a series of more than ``piece_rows`` rows into pieces:

* rows are counted per instant, and a new piece starts after every
  ``piece_rows`` rows, so pieces are equally large however the rows are spread
  over the day; only rows of the same microsecond stay together;
* within a piece, ordinary running windows do the work;
* across pieces, a small table (one row per piece) carries totals or the last
  match on, and is joined back.

Every result is exact: decimal values are summed as two long halves of their
unscaled value and rebuilt once per row, and frames are delimited in
microseconds. Work is linear in the rows; no pairs of rows are formed.
"""

from __future__ import annotations

import datetime as _dt
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticktape.schema import KEY
from ticktape.session import materialize

# Rows of one series that a task takes at a time.
PIECE_ROWS = 1 << 20
# A row finds its piece among those that begin in its minute.
_SLICE_US = 60_000_000

_UNIT_MICROS = {
    "microsecond": 1, "millisecond": 1_000, "second": 1_000_000,
    "minute": 60_000_000, "hour": 3_600_000_000, "day": 86_400_000_000,
}


def duration_micros(value: str | int | _dt.timedelta) -> int:
    """Microseconds in a duration given as ``"30 minutes"``, a timedelta or an int."""
    if isinstance(value, _dt.timedelta):
        micros = (value.days * 86_400 + value.seconds) * 1_000_000 + value.microseconds
    elif isinstance(value, int):
        micros = value
    else:
        text = value.strip().lower()
        if not re.fullmatch(r"(\s*\d+\s*[a-z]+\s*)+", text):
            raise ValueError(f"not a duration: {value!r}")
        micros = 0
        for n, unit in re.findall(r"(\d+)\s*([a-z]+)", text):
            unit = unit[:-1] if unit.endswith("s") else unit
            if unit not in _UNIT_MICROS:
                raise ValueError(f"unknown time unit in {value!r}")
            micros += int(n) * _UNIT_MICROS[unit]
    if micros <= 0:
        raise ValueError(f"duration must be positive: {value!r}")
    return micros


def epoch_micros(col: str | Column) -> Column:
    """Microseconds since 1970-01-01 of a zone-less timestamp, as bigint."""
    c = F.col(col) if isinstance(col, str) else col
    return F.timestamp_diff("MICROSECOND", F.lit(_dt.datetime(1970, 1, 1)).cast("timestamp_ntz"), c)


def _slice() -> Column:
    return F.floor(F.col("_t") / F.lit(_SLICE_US))


def piece_starts(rows: DataFrame, by: Sequence[str], piece_rows: int = PIECE_ROWS) -> DataFrame:
    """Where the pieces begin of every series with more than ``piece_rows`` rows, as a written table.

    ``rows`` holds ``by`` and the bigint time ``_t``. The result has one row per
    such series and minute with rows: ``by``, ``_slice`` and ``_pieces``, an array
    of ``(start, piece)``. Counts are running totals within a minute plus the
    total of the minutes before it, so no task sees a whole series. It fits every
    step over rows at these times, so that a job with several steps finds it once.
    """
    # Written first: the join below then knows how few these series are, and doesn't shuffle the rows.
    large = materialize(rows.groupBy(*by).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > piece_rows).select(*by),
                        "busy-series")
    instants = (rows.join(large, list(by), "left_semi").withColumn("_slice", _slice())
                    .groupBy(*by, "_slice", "_t").agg(F.count(F.lit(1)).alias("_n")))
    in_slice = Window.partitionBy(*by, "_slice").orderBy("_t").rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(*by).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (instants.groupBy(*by, "_slice").agg(F.sum("_n").alias("_n"))
                       .select(*by, "_slice", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset")))
    before = F.col("_offset") + F.col("_before")
    starts = (instants.withColumn("_before", F.coalesce(F.sum("_n").over(in_slice), F.lit(0)))
                      .join(offsets, [*by, "_slice"])
                      .groupBy(*by, "_slice", F.floor(before / F.lit(piece_rows)).alias("piece"))
                      .agg(F.min("_t").alias("start"))
                      .groupBy(*by, "_slice").agg(F.collect_list(F.struct("start", "piece")).alias("_pieces")))
    return materialize(starts, "pieces")


def in_pieces(rows: DataFrame, by: Sequence[str], piece_rows: int = PIECE_ROWS, starts: DataFrame | None = None) -> DataFrame:
    """``rows`` with ``_b``, the number of their piece, in the order of the time ``_t``.

    It is null in a series of up to ``piece_rows`` rows, which is one piece.
    ``starts`` are the :func:`piece_starts` of rows that include these, where a job has them already.
    """
    if starts is None:
        starts = piece_starts(rows.select(*by, "_t"), by, piece_rows)
    begun = F.filter("_pieces", lambda p: p["start"] <= F.col("_t"))
    return (rows.withColumn("_slice", _slice()).join(starts, [*by, "_slice"], "left")
                .withColumn("_b", F.array_max(F.transform(begun, lambda p: p["piece"])))
                .drop("_slice", "_pieces"))


def running_totals(df: DataFrame, by: Sequence[str], order: Sequence[str], values: Sequence[str],
                   piece_rows: int = PIECE_ROWS, starts: DataFrame | None = None) -> DataFrame:
    """Adds ``_sum_<v>`` for each of ``values`` and ``_cnt``: sums and the count of
    non-null ``values[0]`` over all rows of the same ``by`` group ordered at or
    before each row by ``order`` (peers included).

    ``order`` must start with the bigint time column ``_t``. Null values add
    nothing, so rows with null values act as probes.
    """
    base = in_pieces(df, by, piece_rows, starts)
    w_in = (Window.partitionBy(*by, "_b").orderBy(*order)
            .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    within = base.select("*", *[F.sum(v).over(w_in).alias(f"_in_{v}") for v in values],
                         F.count(values[0]).over(w_in).alias("_in_cnt"))
    totals = base.where(F.col("_b").isNotNull()).groupBy(*by, "_b").agg(
        *[F.sum(v).alias(f"_bs_{v}") for v in values], F.count(values[0]).alias("_bs_cnt"))
    w_b = Window.partitionBy(*by).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*by, "_b", *[F.sum(f"_bs_{v}").over(w_b).alias(f"_os_{v}") for v in values],
                            F.sum("_bs_cnt").over(w_b).alias("_os_cnt"))
    out = within.join(offsets, [*by, "_b"], "left")
    sums = {f"_sum_{v}": F.coalesce(F.col(f"_os_{v}"), F.lit(0)) + F.coalesce(F.col(f"_in_{v}"), F.lit(0))
            for v in values}
    sums["_cnt"] = F.coalesce(F.col("_os_cnt"), F.lit(0)) + F.col("_in_cnt")
    drop = ["_b", "_in_cnt", "_os_cnt"] + [f"_{k}_{v}" for v in values for k in ("in", "os")]
    return out.withColumns(sums).drop(*drop)


# Decimal values are summed exactly as two longs: the high and low 30 bits of
# their unscaled value. Each half of a sum of n values stays below n * 2**30.
_HALF_BITS = 30


def _split_decimal(c: Column, scale: int) -> tuple[Column, Column]:
    unscaled = (c * F.lit(10 ** scale)).cast("long")
    return F.shiftright(unscaled, _HALF_BITS), unscaled.bitwiseAND(F.lit((1 << _HALF_BITS) - 1))


def _join_decimal(hi: Column, lo: Column, scale: int) -> Column:
    unscaled = hi.cast("decimal(38,0)") * F.lit(1 << _HALF_BITS) + lo.cast("decimal(38,0)")
    return unscaled * F.lit(10 ** -scale).cast(f"decimal({scale + 1},{scale})") if scale else unscaled


def trailing_mean(df: DataFrame, window: str | int | _dt.timedelta = "30 minutes",
                  value: str = "trade_pr", by: Sequence[str] = ("trade_dt", "symbol"),
                  ts: str = "event_tm", ids: Sequence[str] = KEY, out: str = "mov_avg_pr",
                  piece_rows: int = PIECE_ROWS, starts: DataFrame | None = None) -> DataFrame:
    """Adds ``out``: the mean of ``value`` over rows of the same ``by`` group with
    ``ts`` in ``[ts - window, ts]``, both ends included, ties all counted.

    The frame sum is the running sum up to the row minus the running sum
    strictly before ``ts - window``; the latter is read at a probe row placed at
    ``ts - window``. ``ids`` must identify rows uniquely. Decimal values are
    summed exactly; the mean is the exact frame sum as double over the count.
    ``starts``: see :func:`in_pieces`; they must know the times of the probes too.
    """
    w_us = duration_micros(window)
    by = list(by)
    ids = list(ids)
    rest = [c for c in df.columns if c not in ids]
    vtype = df.schema[value].dataType
    exact = isinstance(vtype, T.DecimalType) and vtype.precision <= 18
    if exact:
        hi, lo = _split_decimal(F.col(value), vtype.scale)
        parts = {"_vh": hi, "_vl": lo}
    else:
        parts = {"_v": F.col(value)}
    # Each row yields two points in one pass: itself (adding its value) and a
    # probe at ts - window (adding nothing) where the frame's lower edge is read.
    edge = F.explode(F.array(
        F.struct(F.lit(1).alias("_kind"), F.col("_t").alias("_pt"), F.lit(True).alias("_upper"),
                 *[p.alias(n) for n, p in parts.items()]),
        F.struct(F.lit(0).alias("_kind"), (F.col("_t") - F.lit(w_us)).alias("_pt"), F.lit(False).alias("_upper"),
                 *[F.lit(None).cast(T.LongType() if exact else vtype).alias(n) for n in parts])))
    points = (df.withColumn("_t", epoch_micros(ts))
                .select(*ids, *rest, edge.alias("_e"))
                .select(*ids, *rest, F.col("_e._pt").alias("_t"), "_e._kind", "_e._upper",
                        *[f"_e.{n}" for n in parts]))
    points = running_totals(points, by, ["_t", "_kind"], list(parts), piece_rows, starts)

    def signed(c: str) -> Column:
        return F.when(F.col("_upper"), F.col(c)).otherwise(-F.col(c))

    frames = points.groupBy(*ids).agg(
        *[F.max(F.when(F.col("_upper"), F.col(c))).alias(c) for c in rest],
        *[F.sum(signed(f"_sum_{n}")).alias(f"_f{n}") for n in parts],
        F.sum(signed("_cnt")).alias("_fc"))
    total = (_join_decimal(F.col("_f_vh"), F.col("_f_vl"), vtype.scale) if exact else F.col("_f_v"))
    return (frames.withColumn(out, F.try_divide(total.cast("double"), F.col("_fc").cast("double")))
                  .select(*df.columns, out))


def asof_match(left: DataFrame, right: DataFrame, payload: Sequence[str],
               by: Sequence[str] = ("trade_dt", "symbol"), ts: str = "event_tm",
               ties: Sequence[str] = ("event_seq_nb", "exchange"), direction: str = "backward",
               names: Sequence[str] | None = None, piece_rows: int = PIECE_ROWS,
               starts: DataFrame | None = None) -> DataFrame:
    """As-of join: each ``left`` row with ``payload`` of one ``right`` row of the
    same ``by`` group.

    ``backward``: the right row with the greatest ``(ts, *ties)`` whose ``ts`` is
    at or before the left row's. ``forward``: the smallest ``(ts, *ties)`` with
    ``ts`` at or after it. Right rows at the left row's own time count. Payload
    is null when nothing matches. Output: left columns, then the payload columns
    renamed to ``names``. Both inputs are read more than once (to find the
    pieces, and to carry matches across them), so costly inputs are best
    materialized first. ``starts``: see :func:`in_pieces`.
    """
    if direction not in ("backward", "forward"):
        raise ValueError("direction must be 'backward' or 'forward'")
    by = list(by)
    names = list(names or payload)
    tie_keys = [f"_k{i}" for i in range(len(ties))]
    rows = right.select(*by, epoch_micros(ts).alias("_t"), F.lit(0).alias("_kind"),
                        *[F.col(c).alias(k) for c, k in zip(ties, tie_keys)],
                        F.struct(epoch_micros(ts).alias("t"), *ties, *payload).alias("_m"))
    probes = left.select(*by, epoch_micros(ts).alias("_t"), F.lit(1).alias("_kind"),
                         *[c for c in left.columns if c not in by])
    both = in_pieces(rows.unionByName(probes, allowMissingColumns=True), by, piece_rows, starts)
    back = direction == "backward"
    # Within a piece, rows run in match order (trades before quotes at equal
    # times); a quote takes the last trade seen.
    order = [F.col("_t").asc() if back else F.col("_t").desc(), F.col("_kind").asc(),
             *[F.col(k).asc() if back else F.col(k).desc() for k in tie_keys]]
    w_in = (Window.partitionBy(*by, "_b").orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    hits = both.withColumn("_hit", F.last("_m", ignorenulls=True).over(w_in)).where(F.col("_kind") == 1)
    # Across pieces, each piece's best right row is carried to the later pieces
    # of its series. The RANGE frame stops one piece short, so a piece never
    # carries into itself.
    pick = F.max if back else F.min
    best = both.where(F.col("_b").isNotNull()).groupBy(*by, "_b").agg(pick("_m").alias("_bm"))
    w_b = (Window.partitionBy(*by).orderBy(F.col("_b").asc() if back else F.col("_b").desc())
           .rangeBetween(Window.unboundedPreceding, -1))
    carry = best.select(*by, "_b", pick("_bm").over(w_b).alias("_carry"))
    matched = hits.join(carry, [*by, "_b"], "left").withColumn("_match", F.coalesce("_hit", "_carry"))
    return matched.select(*left.columns, *[F.col(f"_match.{p}").alias(n) for p, n in zip(payload, names)])


def latest_per_member(df: DataFrame, member: str, members: Sequence[str], values: Sequence[str],
                      by: Sequence[str] = ("trade_dt", "symbol"), ts: str = "event_tm",
                      tie: str = "event_seq_nb", piece_rows: int = PIECE_ROWS) -> DataFrame:
    """Each row with, for every value ``m`` of ``members``, the ``values`` of the
    latest row of its ``by`` group whose ``member`` column is ``m`` and whose
    ``ts`` is at or before the row's (greatest ``(ts, tie)``; rows at the same
    time all count). Adds one struct column ``_latest_<i>`` per member, null
    when that member has no row yet.

    ``members`` is a short list (e.g. the exchanges), so each row gains a fixed
    number of columns and no row is repeated. Split into pieces like
    :func:`asof_match`.
    """
    by = list(by)
    base = in_pieces(df.withColumn("_t", epoch_micros(ts)), by, piece_rows)
    marks = [F.when(F.col(member) == F.lit(m), F.struct(F.col("_t").alias("t"), F.col(tie).alias("tie"),
                                                          *[F.col(v) for v in values])).alias(f"_m{i}")
             for i, m in enumerate(members)]
    x = base.select("*", *marks)
    w_in = (Window.partitionBy(*by, "_b").orderBy("_t")
            .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    x = x.select("*", *[F.max(f"_m{i}").over(w_in).alias(f"_h{i}") for i in range(len(members))])
    per_piece = x.where(F.col("_b").isNotNull()).groupBy(*by, "_b").agg(*[F.max(f"_m{i}").alias(f"_bm{i}") for i in range(len(members))])
    w_b = Window.partitionBy(*by).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_piece.select(*by, "_b", *[F.max(f"_bm{i}").over(w_b).alias(f"_c{i}")
                                          for i in range(len(members))])
    out = x.join(carry, [*by, "_b"], "left")
    return out.select(*df.columns, *[F.coalesce(f"_h{i}", f"_c{i}").alias(f"_latest_{i}")
                                     for i in range(len(members))])


def with_next_instant(instants: DataFrame, by: Sequence[str], out: str = "_next", piece_rows: int = PIECE_ROWS) -> DataFrame:
    """``instants`` (one row for each ``by`` and bigint time ``_t``) with the time of the group's next row, null for its last.

    Within a piece it is the following row; a piece's last row takes the first time of the next piece.
    """
    by = list(by)
    base = in_pieces(instants, by, piece_rows)
    following = F.lead("_t").over(Window.partitionBy(*by, "_b").orderBy("_t"))
    firsts = base.where(F.col("_b").isNotNull()).groupBy(*by, "_b").agg(F.min("_t").alias("_first"))
    later = firsts.select(*by, "_b", F.lead("_first").over(Window.partitionBy(*by).orderBy("_b")).alias("_later"))
    return (base.withColumn("_following", following).join(later, [*by, "_b"], "left")
                .select(*instants.columns, F.coalesce("_following", "_later").alias(out)))


def with_neighbours(df: DataFrame, value: str, n: int, by: Sequence[str] = ("trade_dt", "symbol"), ts: str = "event_tm",
                    ties: Sequence[str] = ("event_seq_nb", "exchange"), out: str = "neighbours",
                    piece_rows: int = PIECE_ROWS) -> DataFrame:
    """Adds ``out``: an array of ``value`` in the ``n`` rows before and the ``n`` rows after each row
    of its ``by`` group, in the order of ``(ts, *ties)``. At a group's ends there are fewer.

    Rows are numbered through their pieces and cut into blocks of equally many rows.
    The ``n`` rows at each edge of a block are also sent to the block beyond it, so
    that every row meets all its neighbours there. Rows must differ in ``(ts, *ties)``.
    """
    by, width = list(by), max(piece_rows, n)
    base = in_pieces(df.withColumn("_t", epoch_micros(ts)), by, piece_rows)
    earlier = Window.partitionBy(*by).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (base.where(F.col("_b").isNotNull()).groupBy(*by, "_b").agg(F.count(F.lit(1)).alias("_n"))
                   .select(*by, "_b", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")))
    place = F.row_number().over(Window.partitionBy(*by, "_b").orderBy("_t", *ties)) - 1
    numbered = (base.withColumn("_place", place).join(offsets, [*by, "_b"], "left")
                    .withColumn("_place", F.col("_place") + F.coalesce("_before", F.lit(0))))

    def block(at: Column) -> Column:
        return F.floor(at / F.lit(width))

    at = F.col("_place")
    sent = numbered.withColumn("_block", F.explode(F.array_distinct(F.array(block(at - n), block(at), block(at + n)))))
    order = Window.partitionBy(*by, "_block").orderBy("_place")
    near = F.concat(F.collect_list(value).over(order.rowsBetween(-n, -1)), F.collect_list(value).over(order.rowsBetween(1, n)))
    return sent.withColumn(out, near).where(F.col("_block") == block(at)).select(*df.columns, out)


def last_by(df: DataFrame, by: Sequence[str], order: Sequence[str], values: dict[str, Column]) -> DataFrame:
    """Per group, the values of the row with the greatest ``order`` (a partial aggregate)."""
    s = F.struct(*[F.col(c) for c in order], *[v.alias(k) for k, v in values.items()])
    return (df.groupBy(*by).agg(F.max(s).alias("_last"))
              .select(*by, *[F.col(f"_last.{k}").alias(k) for k in values]))

