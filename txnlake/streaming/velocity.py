"""Ten-minute velocity on a stream with list state.

Window functions are not available on streams, so the times of earlier events are
kept in state. Events are dealt into one key for each hour and each of ``user_groups``
groups of users. A key reads its times at once and appends those of the micro-batch at
once: a user mostly has few events in an hour, so single look-ups would take far longer
than the counting. A micro-batch reads only the hours that its own events touch and
writes only its own events.

An event near the end of an hour also goes to the next hour's key, as context only;
every event then finds its whole window under its own key. No task ever holds more
than one key's rows, and a very active user spreads over as many keys as it has hours.

Rows of a key are processed in arrival (``seq``) order. A late event counts the
events of its own window that are still remembered; output already emitted is never
revised. An event is forgotten some days after it arrived, whatever the event times
are, and no record is ever dropped for being late. Rejected records pass through
under keys of their own and never touch state.
"""

from __future__ import annotations

import sys
from bisect import bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from txnlake.functions.timeparse import micros
from txnlake.operators.velocity import DEFAULT_BUCKET_US, DEFAULT_WINDOW_US, in_buckets

# Ship this module's classes to Python workers by value, so executors need
# no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

USER_GROUPS = 16
REMEMBER_DAYS = 7


class TrailingCounts(StatefulProcessor):
    """Adds to each row how many events of its user lie in the window that ends
    with it, itself included.

    Rows come as few columns, because each one costs: ``seq`` (negative for
    context), the packed pass-through ``row``, the hashed ``user`` and the event
    time ``at``. Their names must not start with an underscore to get here."""

    def __init__(self, window_us: int, remember_days: float | None):
        self.window_us = window_us
        self.ttl_ms = None if remember_days is None else int(remember_days * 86_400_000)

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.events = handle.getListState("events", "users binary, times binary", self.ttl_ms)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        if key[1] < 0:  # rejected records
            for frame in rows:
                yield self._output(frame, [None] * len(frame))
            return
        frame = pd.concat(list(rows), ignore_index=True)
        frame = frame.iloc[frame["seq"].where(frame["seq"] >= 0, -frame["seq"] - 1).argsort()]
        users, at = frame["user"].to_numpy("int64"), frame["at"].to_numpy("int64")
        times: dict[int, list[int]] = {user: [] for user in users.tolist()}
        for earlier in self.events.get():
            for user, then in zip(*(np.frombuffer(part, "int64").tolist() for part in earlier), strict=True):
                if user in times:
                    times[user].append(then)
        for held in times.values():
            held.sort()
        counts = []
        for user, now in zip(users.tolist(), at.tolist(), strict=True):
            held = times[user]
            insort(held, now)
            counts.append(bisect_right(held, now) - bisect_right(held, now - self.window_us))
        self.events.appendValue((users.tobytes(), at.tobytes()))
        yield self._output(frame, counts)

    @staticmethod
    def _output(frame: pd.DataFrame, counts: list[int | None]) -> pd.DataFrame:
        out = pd.DataFrame({"seq": frame["seq"].to_numpy(), "row": frame["row"].to_numpy(), "velocity": pd.array(counts, dtype="Int64")})
        return out[out["seq"] >= 0]

    def close(self) -> None:
        pass


# Pass-through columns cross into Python packed as one JSON string; timestamps
# keep their microseconds.
_TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def velocity_stream(
    validated: DataFrame,
    output_schema: str,
    window_us: int = DEFAULT_WINDOW_US,
    bucket_us: int = DEFAULT_BUCKET_US,
    remember_days: float | None = REMEMBER_DAYS,
    user_groups: int = USER_GROUPS,
) -> DataFrame:
    """Add ``velocity`` to a validated record stream (columns ``seq``,
    ``status``, ``user_id``, ``event_time`` and the pass-through columns of
    ``output_schema`` minus ``velocity``). Invalid rows get null velocity.

    ``remember_days`` bounds the state: an event that comes later than that after
    its neighbours no longer counts them, but is put out like any other. None
    keeps all. ``user_groups`` is about the number of cores; it and the window must
    stay the same for as long as a checkpoint is used. The query has to run on a
    state store with list state; :func:`txnlake.streaming.start.start` sees to it.
    """
    out_cols = [f.split()[0] for f in output_schema.split(",")]
    fields = [f.strip() for f in output_schema.split(",") if f.split()[0] not in ("velocity", "seq")]
    packed = F.to_json(F.struct(*[F.col(f.split()[0]) for f in fields]), {"timestampFormat": _TS_FORMAT})
    valid = F.col("status") == "valid"
    hourly = in_buckets(validated.withColumn("_us", F.when(valid, micros(F.col("event_time"))).otherwise(0)), "_us", window_us, bucket_us)
    own = F.col("_bucket") == F.col("_own_bucket")
    user = F.xxhash64("user_id")
    keyed = hourly.select(
        F.when(own, F.col("seq")).otherwise(-F.col("seq") - 1).alias("seq"),
        F.when(own, packed).alias("row"),
        user.alias("user"),
        F.col("_us").alias("at"),
        F.col("_bucket").alias("hour"),
        F.when(valid, F.pmod(user, F.lit(user_groups)))
        .otherwise(-1 - F.pmod(F.col("seq"), F.lit(user_groups))).cast("long").alias("group"),
    )
    scored = keyed.groupBy("hour", "group").transformWithStateInPandas(
        TrailingCounts(window_us, remember_days), "seq bigint, row string, velocity bigint", "append", "processingTime"
    )
    row = F.from_json("row", ", ".join(fields), {"timestampFormat": _TS_FORMAT})
    # Filters stay above a generator; below, each of them would read every row once more.
    return scored.select("seq", "velocity", F.inline(F.array(row))).select(*out_cols)
