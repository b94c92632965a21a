"""Track each player's latest results in Spark's state store.

A batch's players are spread across the whole key space, so a file-based table would need a full scan for every batch.
The state store loads only the groups that appear in the batch. Each call into Python costs milliseconds, so players
are hashed into a fixed number of buckets, and all players in a bucket are updated in one call.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

FORM_LENGTH = 10
# Part of the state layout: changing this value makes existing checkpoints incompatible.
NUM_PLAYER_BUCKETS = 4096

_RESULTS_SCHEMA = pa.schema(
    dict.fromkeys(["player", "hero", "result"], pa.string())
    | dict.fromkeys(["micros", "match_id", "sides"], pa.int64())
)
_STATE_SCHEMA = "results binary"
_FORM_SCHEMA = (
    "player string, match_count bigint, form string, last_hero string, micros bigint"
)


def compute_running_form(sides_df: DataFrame) -> DataFrame:
    """Emit updated form for each player in a batch. Input sides must be deduplicated, timestamped and decided."""
    result_exprs = (
        "unix_micros(played_at) AS micros",
        "match_id",
        "hero",
        "IF(win = 1, 'W', 'L') AS result",
    )
    results_df = sides_df.selectExpr("player", *result_exprs, "1L AS sides")
    latest_df = results_df.mapInArrow(_pre_aggregate_batches, results_df.schema)
    buckets = latest_df.withColumn(
        "group", F.pmod(F.xxhash64("player"), NUM_PLAYER_BUCKETS)
    ).groupBy("group")
    form_df = buckets.applyInPandasWithState(
        _update_state,
        _FORM_SCHEMA,
        _STATE_SCHEMA,
        "update",
        GroupStateTimeout.NoTimeout,
    )
    return form_df.withColumn("last_played_at", F.timestamp_micros("micros")).drop(
        "micros"
    )


def _pre_aggregate_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Reduce each batch to the latest results per player before the shuffle."""
    for batch in filter(len, batches):
        yield from _get_latest_results(pa.Table.from_batches([batch])).to_batches()


def _get_latest_results(results: pa.Table) -> pa.Table:
    """Return the latest results grouped by player, oldest first. Each player's last row holds their ``sides`` total."""
    player_codes = (
        results["player"].combine_chunks().dictionary_encode().indices.to_numpy()
    )
    sort_indices = np.lexsort(
        (results["match_id"].to_numpy(), results["micros"].to_numpy(), player_codes)
    )
    recency_rank = (
        np.cumsum(np.bincount(player_codes))[player_codes[sort_indices]]
        - 1
        - np.arange(len(sort_indices))
    )
    latest_indices = sort_indices[recency_rank < FORM_LENGTH]
    is_last = recency_rank[recency_rank < FORM_LENGTH] == 0
    match_counts = (
        np.bincount(player_codes, results["sides"].to_numpy()).astype(np.int64)[
            player_codes[latest_indices]
        ]
        * is_last
    )
    return (
        results.drop_columns(["sides"])
        .take(latest_indices)
        .append_column("sides", pa.array(match_counts))
    )


def _update_state(
    _: tuple, batches: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Merge incoming results into a bucket's state, and emit a form row for each player with new results."""
    recent_results = (
        pa.ipc.open_stream(state.get[0]).read_all()
        if state.exists
        else pa.Table.from_batches([], _RESULTS_SCHEMA)
    )
    updated_players = pa.array([], pa.string())
    for batch in batches:
        new_results = pa.table(
            [pa.array(batch[field.name], field.type) for field in _RESULTS_SCHEMA],
            schema=_RESULTS_SCHEMA,
        )
        recent_results = _get_latest_results(
            pa.concat_tables([recent_results, new_results])
        )
        updated_players = pa.chunked_array(
            [updated_players, *new_results["player"].chunks]
        ).unique()
    state_buffer = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="lz4", use_threads=False)
    with pa.ipc.new_stream(state_buffer, _RESULTS_SCHEMA, options=options) as writer:
        writer.write_table(recent_results)
    state.update((state_buffer.getvalue().to_pybytes(),))

    last_indices = np.flatnonzero(recent_results["sides"].to_numpy())
    last_results = recent_results.take(last_indices)
    form = pc.binary_join(
        pa.ListArray.from_arrays(
            np.append(0, last_indices + 1), recent_results["result"].combine_chunks()
        ),
        "",
    )
    columns = {
        "match_count": last_results["sides"],
        "form": form,
        "last_hero": last_results["hero"],
        "micros": last_results["micros"],
    }
    form_table = pa.table({"player": last_results["player"]} | columns)
    yield form_table.filter(pc.is_in(form_table["player"], updated_players)).to_pandas(
        use_threads=False
    )
