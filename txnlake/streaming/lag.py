"""Sustained-lag warning on a stream of offset scrapes, with per-series state.

Each series (topic, partition, consumer group) keeps the time of the last
sample it processed and the start of its current breach run. Samples of a
series are expected in time order; a repeated sample (same time) counts once.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from txnlake.operators.lag import LAG_LIMIT, SERIES, SUSTAIN_SECONDS

# Ship this module's functions to Python workers by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

STATE_SCHEMA = "last_us bigint, run_start_us bigint"
ALERT_SCHEMA = (
    "topic string, partition int, consumer_group string, sample_ts timestamp, lag bigint, breach_start timestamp"
)


def _alert_fn(limit: int, sustain_us: int):
    def fn(key, pdfs, state):
        pdf = pd.concat(list(pdfs), ignore_index=True)
        last_us, run_start = (state.get if state.exists else (None, None))
        pdf = pdf.sort_values("_us", kind="stable").drop_duplicates("_us")
        if last_us is not None:
            pdf = pdf[pdf["_us"] > last_us]
        us = pdf["_us"].to_numpy(dtype=np.int64)
        lag = pdf["lag"].astype("float64").to_numpy()
        starts = np.full(len(us), -1, dtype=np.int64)
        for i in range(len(us)):
            if not np.isnan(lag[i]) and lag[i] > limit:
                if run_start is None:
                    run_start = int(us[i])
                starts[i] = run_start
            else:
                run_start = None
        if len(us):
            state.update((int(us[-1]), run_start))
        fire = (starts >= 0) & (us - starts >= sustain_us)
        out = pdf[fire].copy()
        out["breach_start"] = pd.to_datetime(starts[fire], unit="us", utc=True)
        out["lag"] = out["lag"].astype("int64")
        yield out[["topic", "partition", "consumer_group", "sample_ts", "lag", "breach_start"]]

    return fn


def lag_alert_stream(samples: DataFrame, limit: int = LAG_LIMIT, sustain_seconds: int = SUSTAIN_SECONDS) -> DataFrame:
    """Alerting samples (lag above ``limit`` held for ``sustain_seconds``)."""
    staged = samples.select(
        *SERIES,
        "sample_ts",
        (F.col("end_offset") - F.col("committed_offset")).alias("lag"),
        F.unix_micros("sample_ts").alias("_us"),
    )
    return staged.groupBy(*SERIES).applyInPandasWithState(
        _alert_fn(limit, sustain_seconds * 1_000_000), ALERT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )


def start_lag_monitor(samples: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    writer = (
        lag_alert_stream(samples)
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
