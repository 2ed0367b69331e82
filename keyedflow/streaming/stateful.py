"""Keyed state on streams with ``applyInPandasWithState``.

Each step receives one key's rows of a micro-batch (possibly in several Arrow
chunks), sorts them by the arrival ``order`` column, continues from the state
saved for the key, emits one row per input row, and saves the new state. The
state store is checkpointed with the query, so a restarted query continues
where it stopped. A key's rows of one micro-batch are processed by one Python
call, so the micro-batch size bounds the memory a hot key needs. Steps for
streams with very many keys handle a block of keys in each call instead.

Pandas arithmetic on int64 wraps silently, so every running sum is checked
against an exact Python-integer bound and raises on overflow, as the SQL forms
do under ANSI mode.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from keyedflow.streaming.blocks import map_blocks
from keyedflow.streaming.exact import integer_columns, restored, with_marked_nulls

_INT64_MAX = np.iinfo(np.int64).max
MISSING = "__missing"
# Rows that a task of the last-n product holds before it passes them on.
HELD_ROWS = 200_000


def _check_range(base: int, values: np.ndarray) -> None:
    """Raise if a running sum of ``values`` starting at ``base`` could leave int64."""
    bound = abs(int(base)) + int(np.abs(values.astype(object)).sum()) if len(values) else abs(int(base))
    if bound > _INT64_MAX:
        raise OverflowError("running total out of the 64-bit range")


def _with_marked_value(stream: DataFrame, value: str) -> DataFrame:
    """Nulls of ``value`` as zeros and marked: pandas would turn the column into floats and round large values."""
    return stream.withColumn(MISSING, F.col(value).isNull()).withColumn(value, F.coalesce(value, F.lit(0)).cast("long"))


RUNNING_STATE = "total long, least long, last_ms long, ttl_total long, seen boolean"


def running_step(
    keys: list[str],
    order: list[str],
    value: str,
    time_ms: str | None,
    ttl_ms: int | None,
    out_cols: list[str],
    release_expired: bool = False,
):
    """A state step computing, per row of a key in ``order``:

    ``prior_total``/``total`` (sum of non-null values before / including the
    row), ``least`` (true running minimum, null until a value is seen) and, when
    ``ttl_ms`` is given, ``ttl_prior``/``ttl_total``: the same totals since the
    state last expired (a row at least ``ttl_ms`` of ``time_ms`` after the key's
    previous row restarts them). ``out_cols`` are the input columns to copy.

    With ``release_expired`` the query must carry an event-time watermark and
    run with an event-time timeout: each write arms the key's timeout at its
    last event time plus ``ttl_ms``, and once the watermark passes it no row
    the query still accepts could find the state alive, so it is removed.
    """

    def step(key, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        pdf = pd.concat(list(chunks), ignore_index=True)
        if pdf.empty:
            return
        pdf = pdf.sort_values(order, kind="stable").reset_index(drop=True)
        if state.exists:
            total, least, last_ms, ttl_total, seen = state.get
        else:
            total, least, last_ms, ttl_total, seen = 0, None, None, 0, False
        has = ~pdf[MISSING].to_numpy(dtype=bool)
        vals = pdf[value].to_numpy(dtype=np.int64)
        _check_range(total, vals)
        incl = total + np.cumsum(vals)
        prior = incl - vals
        # Running minimum over non-null values, continuing from the state.
        big = np.where(has, vals, _INT64_MAX)
        run_min = np.minimum.accumulate(big)
        if least is not None:
            run_min = np.minimum(run_min, least)
        seen_now = np.logical_or.accumulate(has) | bool(seen)
        least_col = pd.array(np.where(seen_now, run_min, 0), dtype="Int64")
        least_col[~seen_now] = pd.NA
        out = pdf[out_cols].copy()
        if value in out_cols:
            out[value] = pd.arrays.IntegerArray(vals, ~has)
        out["prior_total"] = prior
        out["total"] = incl
        out["least"] = least_col
        new_ttl_total = ttl_total
        if ttl_ms is not None:
            ms = pdf[time_ms].to_numpy().astype(np.int64)
            prev = np.empty(len(ms), dtype=object)
            prev[0] = last_ms
            prev[1:] = ms[:-1]
            restart = np.array(
                [p is None or int(m) - int(p) >= ttl_ms for p, m in zip(prev, ms)], dtype=bool
            )
            segment = np.cumsum(restart)
            # Total carried into the first segment when the first row does not restart.
            carry = 0 if restart[0] else int(ttl_total)
            seg_cum = pd.Series(vals).groupby(segment).cumsum().to_numpy()
            ttl_incl = seg_cum + np.where(segment == 0, carry, 0)
            out["ttl_total"] = ttl_incl
            out["ttl_prior"] = ttl_incl - vals
            new_ttl_total = int(ttl_incl[-1])
            last_ms = int(ms[-1])
        else:
            out["ttl_total"] = 0
            out["ttl_prior"] = 0
        new_least = None if not seen_now[-1] else int(run_min[-1])
        state.update((int(incl[-1]), new_least, last_ms, new_ttl_total, bool(seen_now[-1])))
        if release_expired and last_ms is not None:
            state.setTimeoutTimestamp(max(last_ms + ttl_ms, state.getCurrentWatermarkMs() + 1))
        yield out[[*out_cols, "prior_total", "total", "least", "ttl_prior", "ttl_total"]]

    return step


def _check_ranges(bases: np.ndarray, codes: np.ndarray, values: np.ndarray) -> None:
    """Raise if the running sum of any key could leave int64; only sums that come near are added up exactly."""
    sums = np.bincount(codes, np.abs(values.astype(float)), len(bases)) + np.abs(bases.astype(float))
    for code in np.flatnonzero(sums > _INT64_MAX // 2):
        _check_range(bases[code], values[codes == code])


def running_block_step(value: str, out_cols: list[str]):
    """The columns of ``running_step`` without expiry, for a block of keys (state: total, least value)."""

    def step(codes: np.ndarray, rows: pd.DataFrame, states: list) -> pd.DataFrame:
        total = np.array([0 if s is None else s[0] for s in states], np.int64)
        least = np.array([_INT64_MAX if s is None or s[1] is None else s[1] for s in states], np.int64)
        seen = np.array([s is not None and s[1] is not None for s in states])
        has = ~rows[MISSING].to_numpy(dtype=bool)
        vals = rows[value].to_numpy(dtype=np.int64)
        _check_ranges(total, codes, vals)
        incl = total[codes] + pd.Series(vals).groupby(codes).cumsum().to_numpy()
        run_min = pd.Series(np.where(has, vals, _INT64_MAX)).groupby(codes).cummin().to_numpy()
        run_min = np.minimum(run_min, least[codes])
        seen_now = pd.Series(has.astype(np.int64)).groupby(codes).cummax().to_numpy(dtype=bool) | seen[codes]
        out = rows[out_cols].copy()
        if value in out_cols:
            out[value] = pd.arrays.IntegerArray(vals, ~has)
        last = np.zeros(len(states), np.int64)
        last[codes] = np.arange(len(codes))
        states[:] = [
            (t, m if s else None) for t, m, s in zip(incl[last].tolist(), run_min[last].tolist(), seen_now[last].tolist())
        ]
        return out.assign(
            prior_total=incl - vals, total=incl, least=pd.arrays.IntegerArray(run_min, ~seen_now), ttl_prior=0, ttl_total=0
        )

    return step


def stream_running(
    stream: DataFrame,
    keys: list[str],
    order: list[str],
    value: str,
    out_cols: list[str],
    out_schema: str,
    time_ms: str | None = None,
    ttl_ms: int | None = None,
    release_expired: bool = False,
) -> DataFrame:
    """Running totals and minimum per key on a stream (one row out per row in).

    ``out_schema`` declares ``out_cols`` followed by the running columns
    ``prior_total, total, least, ttl_prior, ttl_total``. With
    ``release_expired`` (and ``ttl_ms``), expired key state is removed once the
    stream's event-time watermark passes it; rows behind the watermark are then
    dropped by Spark, as for every watermarked stateful operator, so choose the
    watermark delay as the lateness the job must tolerate.
    """
    if release_expired and ttl_ms is None:
        raise ValueError("releasing expired state needs ttl_ms")
    if ttl_ms is None:
        marked = _with_marked_value(stream, value)
        return map_blocks(marked, keys, order, running_block_step(value, out_cols), out_schema, "total long, least long")
    timeout = GroupStateTimeout.EventTimeTimeout if release_expired else GroupStateTimeout.NoTimeout
    return _with_marked_value(stream, value).groupBy(*keys).applyInPandasWithState(
        running_step(keys, order, value, time_ms, ttl_ms, out_cols, release_expired),
        outputStructType=out_schema,
        stateStructType=RUNNING_STATE,
        outputMode="append",
        timeoutConf=timeout,
    )


def count_group_step(order: str, value: str, n: int, keys: list[str]):
    """A state step emitting each complete group of ``n`` consecutive rows of a key.

    State holds the open group: its number, row count, first and last order
    and partial sum (null while every value so far is null). Groups are summed
    over the arrays of a micro-batch, without a step per row.
    """

    def step(key, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        pdf = pd.concat(list(chunks), ignore_index=True)
        if pdf.empty:
            return
        pdf = pdf.sort_values(order, kind="stable")
        group_no, count, first, last, total = state.get if state.exists else (0, 0, None, None, None)
        place, there = pdf[order].to_numpy(), ~pdf[MISSING].to_numpy(dtype=bool)
        values = pdf[value].to_numpy(dtype=np.int64)
        _check_range(total or 0, values)
        # Where each group starts in these rows; the first continues the open one.
        starts = np.arange(-count, len(pdf), n)
        starts[0] = 0
        firsts, lasts = place[starts].tolist(), place[np.append(starts[1:], len(pdf)) - 1].tolist()
        sums, known = np.add.reduceat(values, starts).tolist(), np.add.reduceat(there.astype(np.int64), starts) > 0
        sums = [s if k else None for s, k in zip(sums, known)]
        if count:
            firsts[0] = first
            sums[0] = total if sums[0] is None else sums[0] + (total or 0)
        groups = pd.DataFrame(
            {
                **dict(zip(keys, key)),
                "group_no": np.arange(group_no, group_no + len(starts)),
                f"first_{order}": firsts,
                f"last_{order}": lasts,
                "total": pd.array(sums, "Int64"),
            }
        )
        complete, left = divmod(count + len(pdf), n)
        open_group = (left, firsts[-1], lasts[-1], sums[-1]) if left else (0, None, None, None)
        state.update((group_no + complete, *open_group))
        if complete:
            yield groups[:complete]

    return step


def stream_count_window(stream: DataFrame, keys: list[str], order: str, value: str, n: int) -> DataFrame:
    """Groups of ``n`` consecutive rows per key, emitted once when the group fills.

    Only the open group (at most ``n - 1`` rows, kept as a partial aggregate)
    lives in the checkpointed state, so a group may span micro-batches.
    """
    key_schema = ", ".join(f"{k} {t}" for k, t in stream.select(*keys).dtypes)
    order_type = dict(stream.dtypes)[order]
    return _with_marked_value(stream, value).groupBy(*keys).applyInPandasWithState(
        count_group_step(order, value, n, keys),
        outputStructType=f"{key_schema}, group_no long, first_{order} {order_type}, last_{order} {order_type}, total long",
        stateStructType=f"group_no long, count long, first {order_type}, last {order_type}, total long",
        outputMode="append",
        timeoutConf=GroupStateTimeout.NoTimeout,
    )


def last_n_step(order: str, value: str, n: int, key_cols: list[str]):
    """A step for a block of keys and windows that keeps the last ``n`` (order, value) pairs of
    each and returns their product after every micro-batch that touches it."""

    def step(codes: np.ndarray, rows: pd.DataFrame, states: list) -> pd.DataFrame:
        held = [(c, o, v) for c, pairs in enumerate(states) if pairs is not None for o, v in zip(*pairs)]
        held = np.array(held, np.int64).reshape(-1, 3)
        new = np.column_stack([codes, rows[order].to_numpy(np.int64), rows[value].to_numpy(np.int64)])
        code, place, score = np.concatenate([held, new]).T
        by = np.lexsort((score, place, code))
        every = np.arange(len(states))
        latest = by[np.searchsorted(code[by], every, "right")[code[by]] - np.arange(len(by)) <= n]
        starts = np.searchsorted(code[latest], every)
        ends = np.append(starts[1:], len(latest))
        # Products of Python integers are exact.
        products = np.multiply.reduceat(score[latest].astype(object), starts)
        if max(map(abs, products)) > _INT64_MAX:
            raise OverflowError("product out of the 64-bit range")
        orders, vals = place[latest].tolist(), score[latest].tolist()
        states[:] = [(orders[a:b], vals[a:b]) for a, b in zip(starts.tolist(), ends.tolist())]
        firsts = np.unique(codes, return_index=True)[1]
        return rows[key_cols].iloc[firsts].assign(product=products.astype(np.int64), n_used=ends - starts)

    return step


def _latest_rows(keys: list[str], order: str, n: int):
    """A step for ``mapInPandas`` that passes on each key's last ``n`` rows, as far as a task can tell."""

    def cut(held: list[pd.DataFrame]) -> pd.DataFrame:
        return pd.concat(held).sort_values(order).groupby(keys, dropna=False, sort=False).tail(n)

    def step(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += len(batch)
            if size > HELD_ROWS:
                rows = cut(held)
                held, size = [rows], len(rows)
                # Rows that hardly get fewer are passed on, so that none is sorted again and again.
                if size > HELD_ROWS // 2:
                    yield rows
                    held, size = [], 0
        if held:
            yield cut(held)

    return step


def stream_last_n_product(
    stream: DataFrame, keys: list[str], time: str, size: str, order: str, value: str, n: int
) -> DataFrame:
    """Product of the last ``n`` values per key and window, updated as rows arrive.

    The state holds at most ``n`` pairs per key and window, instead of the whole
    window, and tasks drop all other rows before the shuffle. The output is in update form: take the latest row per key and window.
    """
    windowed = stream.where(F.col(value).isNotNull()).withColumn("__w", F.window(time, size)).withColumn(
        "window_start", F.col("__w.start")
    ).withColumn("window_end", F.col("__w.end")).drop("__w")
    key_cols = [*keys, "window_start", "window_end"]
    key_schema = ", ".join(f"{k} {t}" for k, t in windowed.select(*key_cols).dtypes)
    latest = windowed.select(*key_cols, order, value)
    latest = latest.mapInPandas(_latest_rows([*keys, "window_start"], order, n), latest.schema)
    return map_blocks(
        latest,
        key_cols,
        [order],
        last_n_step(order, value, n, key_cols),
        f"{key_schema}, product long, n_used int",
        "orders array<long>, vals array<long>",
        output_mode="update",
        windows=True,
    )


def id_step(order: str, shard_index: dict, shard_count: int, shard_col: str):
    """A state step numbering each shard's rows from 1 in ``order``, continuing
    from the shard's saved count; id = shard index + n * shard count."""

    def step(key, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        pdf = pd.concat(list(chunks), ignore_index=True)
        if pdf.empty:
            return
        pdf = pdf.sort_values(order, kind="stable").reset_index(drop=True)
        seen = state.get[0] if state.exists else 0
        n = seen + np.arange(1, len(pdf) + 1, dtype=np.int64)
        index = shard_index[key[0]]
        out = pd.DataFrame({shard_col: key[0], order: pdf[order], "id": index + n * shard_count})
        state.update((int(seen + len(pdf)),))
        yield out

    return step


def stream_assign_ids(
    stream: DataFrame, shard: str, order: str, shards: list, out: str = "id"
) -> DataFrame:
    """Coordination-free ids on a stream: shard ``i`` of the known ``shards``
    numbers its ``n``-th row ``i + n * len(shards)``; counters live in state."""
    index = {s: i for i, s in enumerate(sorted(shards))}
    types = dict(stream.dtypes)
    return stream.groupBy(shard).applyInPandasWithState(
        id_step(order, index, len(index), shard),
        outputStructType=f"{shard} {types[shard]}, {order} {types[order]}, {out} long",
        stateStructType="seen long",
        outputMode="append",
        timeoutConf=GroupStateTimeout.NoTimeout,
    )


def stateful_map(
    stream: DataFrame,
    keys: list[str],
    order: list[str],
    step,
    output_schema: str,
    state_schema: str,
    many_keys: bool = False,
) -> DataFrame:
    """Apply a user step to each key's rows in ``order``, with per-key state.

    ``step(key, rows, state)`` receives the key tuple, the key's rows of one
    micro-batch as a pandas DataFrame sorted by ``order``, with whole numbers in
    nullable integer columns, so that nulls round nothing, and the saved state
    (a tuple matching ``state_schema``, or ``None`` at first). It returns
    ``(output_rows, new_state)``: a pandas DataFrame matching ``output_schema``
    and the tuple to save (``None`` removes the state). The state is
    checkpointed with the query, so a restarted query continues from it.

    With ``many_keys=True``, which is much faster where most keys have few rows, one call
    ``step(codes, rows, states)`` handles many keys. ``rows`` are in ``order`` across keys;
    row ``i`` belongs to the key whose saved state is ``states[codes[i]]``. The step replaces
    the states in that list and returns the output rows.
    """
    if many_keys:
        return map_blocks(stream, keys, order, step, output_schema, state_schema)

    integers = integer_columns(stream, keys)

    def run(key, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        pdf = pd.concat(list(chunks), ignore_index=True)
        if pdf.empty:
            return
        pdf = restored(pdf, integers).sort_values(order, kind="stable").reset_index(drop=True)
        out, new_state = step(key, pdf, state.get if state.exists else None)
        if new_state is None:
            if state.exists:
                state.remove()
        else:
            state.update(tuple(new_state))
        if out is not None and len(out):
            yield out

    return with_marked_nulls(stream, integers).groupBy(*keys).applyInPandasWithState(
        run,
        outputStructType=output_schema,
        stateStructType=state_schema,
        outputMode="append",
        timeoutConf=GroupStateTimeout.NoTimeout,
    )


def prior_total_step(value: str, out_cols: list[str]):
    """A user step for ``stateful_map``: the total of the key's earlier values
    before each row (state: the total so far, absent at first)."""

    def step(key, rows: pd.DataFrame, state):
        total = 0 if state is None else int(state[0])
        vals = rows[value].fillna(0).astype("int64").to_numpy()
        _check_range(total, vals)
        incl = total + np.cumsum(vals)
        out = rows[out_cols].copy()
        out["prior_total"] = incl - vals
        return out, (int(incl[-1]),)

    return step
