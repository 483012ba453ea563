"""Track the latest rows per ticker in keyed state, so a micro-batch's cost depends only on the tickers it contains."""

from collections.abc import Iterator
from functools import partial

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import unix_micros
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tickloom.streaming.packing import serialize_row, deserialize_rows


def track_latest_rows(stream_df: DataFrame, length: int) -> DataFrame:
    """Emit the latest ``length`` rows so far for each ``ticker`` in a batch, keeping the first arrival per timestamp.

    Rows are trimmed before the shuffle, so a hot ticker contributes at most ``length`` rows per Arrow batch.
    """

    def trim_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield pdf.drop_duplicates(["ticker", "at"]).sort_values("at").groupby(
                "ticker"
            ).tail(length)

    serialized_df = stream_df.select(
        "ticker", unix_micros("time").alias("at"), serialize_row()
    )
    latest_df = (
        serialized_df.mapInPandas(trim_batches, serialized_df.schema)
        .groupBy("ticker")
        .applyInPandasWithState(
            partial(_update_latest_rows, length=length),
            outputStructType="row string",
            stateStructType="times array<bigint>, rows array<string>",
            outputMode="update",
            timeoutConf=GroupStateTimeout.NoTimeout,
        )
    )
    return deserialize_rows(latest_df, stream_df.schema)


def _update_latest_rows(
    key: tuple, arrivals: Iterator[pd.DataFrame], state: GroupState, length: int
) -> Iterator[pd.DataFrame]:
    latest_rows = dict(zip(*state.get)) if state.exists else {}
    for pdf in arrivals:
        latest_rows = dict(
            sorted((dict(zip(pdf["at"].tolist(), pdf["row"])) | latest_rows).items())[
                -length:
            ]
        )
    state.update((list(latest_rows), list(latest_rows.values())))
    yield pd.DataFrame({"row": list(latest_rows.values())})
