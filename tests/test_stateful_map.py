"""The generic keyed-state step on a replayed stream equals the table form."""

from __future__ import annotations

import os

from keyedflow.plans import sales
from keyedflow.session import configure, work_dir
from keyedflow.sources.replay import Replay
from keyedflow.sources.tables import read_table
from keyedflow.operators import ingest
from keyedflow.streaming.runner import run_replay
from keyedflow.streaming.stateful import prior_total_step, stateful_map
from oracle_check import rows_of


def test_user_step_prior_totals_match_table_form(spark, sf_small):
    configure(spark)
    base = work_dir(spark, "user_step")
    replay = Replay(read_table(spark, sf_small, "sales_log"), "published_at", os.path.join(base, "in"), 3)
    out = os.path.join(base, "out")
    cols = ["partition", "offset", "key", "amount"]
    schema = "partition int, offset long, key string, amount int, prior_total long"

    def start(streams, ckpt):
        accepted = ingest.parse_sales_lines(streams[0])
        res = stateful_map(
            accepted, ["key"], ["published_at", "partition", "offset"],
            prior_total_step("amount", cols), schema, "total long",
        )
        return (
            res.writeStream.format("parquet")
            .option("path", out)
            .option("checkpointLocation", os.path.join(ckpt, "q"))
        )

    run_replay(spark, replay, start, os.path.join(base, "ckpt"))
    got = spark.read.schema(schema).parquet(out).toPandas()
    expected = sales.prior_sale_totals(spark, sf_small).toPandas()
    assert rows_of(got) == rows_of(expected[got.columns])
