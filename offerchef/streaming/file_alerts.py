"""Alerts for announced offer files that are still incomplete some hours after their first line.

Every landing file has a timer that runs on the landing times of all files. So an alert is
raised when its time has come, even if nothing more arrives for the file itself, and only once: the
timers are part of the stream's progress, and a restart goes on with them.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from offerchef.streaming.offers import LINES_SCHEMA, exists, file_stream

ALERTS = "source_file string, first_line_at timestamp, alert_at timestamp, landed_lines bigint, expected_lines bigint"


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Lines per file and landing time, so that a file with very many lines stays small."""
    for batch in batches:
        yield batch.groupby(["source_file", "loaded_at", "micros"], as_index=False).size().rename(columns={"size": "n"})


def _watch(hours: int):
    """Keeps for each file how many lines landed when, until its alert is due."""
    wait = hours * 3_600_000_000

    def run(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        landed = json.loads(state.get[0]) if state.exists else {}
        if landed is None:  # the alert's time is over; later lines change nothing
            return
        for batch in batches:
            for at, n in zip(batch["micros"].tolist(), batch["n"].tolist()):
                landed[str(at)] = landed.get(str(at), 0) + n
        first = min(map(int, landed))
        due = first + wait
        if state.hasTimedOut or due // 1000 < state.getCurrentWatermarkMs():
            state.update((json.dumps(None),))
            known = sum(n for at, n in landed.items() if int(at) <= due)
            yield pd.DataFrame({"source_file": [key[0]], "first_micros": [first], "alert_micros": [due], "landed_lines": [known]})
        else:
            state.update((json.dumps(landed),))
            state.setTimeoutTimestamp(max(due // 1000, state.getCurrentWatermarkMs() + 1))

    return run


def start_file_alerts(spark: SparkSession, source: str, manifest: DataFrame, target: str, hours: int = 6,
                      max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append alerts for the lines that land at ``source`` to the table at ``target``.

    ``manifest`` has the announced lines of each file; others give no alert. Lines should come in the order
    of their landing. An alert is raised once lines have landed after its time, by the millisecond.
    """
    lines = file_stream(spark, source, LINES_SCHEMA, max_files_per_trigger).select(
        "source_file", "loaded_at", F.unix_micros("loaded_at").alias("micros")
    )
    counted = lines.mapInPandas(_count, "source_file string, loaded_at timestamp, micros long, n long").withWatermark("loaded_at", "0 seconds")
    due = counted.groupBy("source_file").applyInPandasWithState(
        _watch(hours), "source_file string, first_micros long, alert_micros long, landed_lines long", "landed string",
        "append", GroupStateTimeout.EventTimeTimeout,
    )
    alerts = due.join(manifest.select("source_file", F.col("n_lines").alias("expected_lines")), "source_file").where("landed_lines < expected_lines")
    return (
        alerts.select(
            "source_file", F.timestamp_micros("first_micros").alias("first_line_at"), F.timestamp_micros("alert_micros").alias("alert_at"),
            "landed_lines", "expected_lines",
        )
        .writeStream.format("parquet").outputMode("append")
        .option("path", f"{target}/alerts").option("checkpointLocation", f"{target}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )


def read_alerts(spark: SparkSession, target: str) -> DataFrame:
    path = f"{target}/alerts"
    return spark.read.schema(ALERTS).parquet(path) if exists(spark, path) else spark.createDataFrame([], ALERTS)
