"""Keyed state in blocks of keys: one Python call steps through many keys.

A call per key costs about a millisecond however few rows the key has, so a stream with
millions of keys would spend its time on calls. Here keys are dealt into blocks by their
hash. A call gets all rows that a micro-batch has for a block, and the block's state in
the checkpoint has an entry for each of its keys.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from keyedflow.operators.windows import WINDOW_END, WINDOW_START
from keyedflow.streaming.exact import integer_columns, restored, with_marked_nulls

KEY, BLOCK, STRETCH = "__key", "__block", "__stretch"
BLOCKS = 256
# Windows are kept apart by time as well, so that new rows do not touch the state of old windows.
STRETCH_WINDOWS = 100

# step(codes, rows, states): row i belongs to the key numbered codes[i], whose saved state is
# states[codes[i]] (None at first). The step replaces the states in place and returns its rows.
BlockStep = Callable[[np.ndarray, pd.DataFrame, list], "pd.DataFrame | None"]


def block_of(keys: list[str], blocks: int = BLOCKS) -> Column:
    """The block that a row's key is dealt to."""
    return F.pmod(F.xxhash64(*keys), F.lit(blocks)).cast("int").alias(BLOCK)


def stretch_of_windows() -> Column:
    """The stretch of successive windows that a row's window lies in."""
    length = f"(unix_micros({WINDOW_END}) - unix_micros({WINDOW_START}))"
    return F.expr(f"unix_micros({WINDOW_START}) div ({STRETCH_WINDOWS} * {length})").alias(STRETCH)


def map_blocks(
    stream: DataFrame, keys: list[str], order: list[str], step: BlockStep, output_schema: str, state_schema: str,
    output_mode: str = "append", windows: bool = False,
) -> DataFrame:
    """Run ``step`` over the rows of each block in ``order``, with a state of ``state_schema`` for every key.

    With ``windows``, the keys belong to windows, whose bounds are columns of ``stream``.
    Whole numbers, keys included, reach the step exactly, even beside nulls.
    A step that sets a key's state to None removes it.
    """
    integers = integer_columns(stream, [])
    fields = StructType.fromDDL(state_schema).fields
    saved_as = StructType(
        [StructField("keys", ArrayType(StringType())), *(StructField(f.name, ArrayType(f.dataType)) for f in fields)]
    )

    def run(block, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(chunks), ignore_index=True)
        if rows.empty:
            return
        rows = rows.sort_values(order, kind="stable").reset_index(drop=True)
        codes, names = pd.factorize(rows.pop(KEY))
        rows = restored(rows, integers)
        saved = {}
        if state.exists:
            held, *columns = state.get
            saved = dict(zip(held, zip(*columns)))
        states = [saved.get(name) for name in names]
        out = step(codes, rows, states)
        saved.update(zip(names, states))
        saved = {name: values for name, values in saved.items() if values is not None}
        if saved:
            state.update((list(saved), *(list(column) for column in zip(*saved.values()))))
        elif state.exists:
            state.remove()
        if out is not None and len(out):
            yield out

    # Keys of any type are told apart by their text.
    text = F.to_json(F.struct(*keys), {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}).alias(KEY)
    groups = {BLOCK: block_of(keys)} | ({STRETCH: stretch_of_windows()} if windows else {})
    dealt = with_marked_nulls(stream.select("*", text, *groups.values()), integers)
    return dealt.groupBy(*groups).applyInPandasWithState(
        run,
        outputStructType=output_schema,
        stateStructType=saved_as,
        outputMode=output_mode,
        timeoutConf=GroupStateTimeout.NoTimeout,
    )
