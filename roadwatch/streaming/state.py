"""Stream state that does not keep a row per message.

Offsets of a topic partition are cut into blocks.  A block's state is a bit per
offset, and once all bits are set only a short marker is left of it.  There is
no watermark, so a message counts however late it arrives.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from roadwatch.schemas import POSITION

PAYLOAD_BLOCK = 256     # messages with payloads that a task holds at once
BLOCK = 2048            # messages without payloads
FULL = b""


def new_offsets(seen: bytes | None, places: np.ndarray, size: int) -> tuple[bytes, np.ndarray]:
    """Marks places of a block as seen; tells which were not, each only at its first mention."""
    if seen == FULL:
        return FULL, np.zeros(len(places), dtype=bool)
    bits = np.unpackbits(np.frombuffer(seen or bytes(size // 8), dtype=np.uint8))
    fresh = np.zeros(len(places), dtype=bool)
    fresh[np.unique(places, return_index=True)[1]] = True
    fresh &= bits[places] == 0
    bits[places] = 1
    return (FULL if bits.all() else np.packbits(bits).tobytes()), fresh


def _update(stream: DataFrame, block: int, function, output: T.StructType, state: str) -> DataFrame:
    keyed = stream.withColumn("_block", F.floor(F.col("offset") / block))
    return keyed.groupBy("topic", "partition", "_block").applyInPandasWithState(
        function, output, state, "append", GroupStateTimeout.NoTimeout)


def first_copies(stream: DataFrame, block: int = PAYLOAD_BLOCK) -> DataFrame:
    """Each message position once, whatever was read again and in whatever order."""
    columns = stream.columns

    def keep(key: tuple, rows: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        seen = state.get[0] if state.exists else None
        for batch in rows:
            seen, fresh = new_offsets(seen, batch["offset"].to_numpy() % block, block)
            yield batch.loc[fresh, columns]
        state.update((seen,))

    return _update(stream, block, keep, stream.schema, "seen binary")


FRAME, DETECTIONS = 0, 1


def match_detections(frames: DataFrame, detections: DataFrame, block: int = BLOCK) -> DataFrame:
    """Frames (position, camera, ts, decodes) with the ``class_id`` of their detections, each once.

    Whichever arrives first waits in the state.  A matched frame leaves two bits
    there, so the state grows only with frames that are never scored.
    """
    none = lambda kind: F.lit(None).cast(kind)
    halves = frames.select(*POSITION, F.lit(FRAME).alias("half"), "camera", F.unix_micros("ts").alias("us"), "decodes",
                           none("array<int>").alias("class_id")).unionByName(
        detections.select(*POSITION, F.lit(DETECTIONS).alias("half"), none("string").alias("camera"),
                          none("long").alias("us"), none("boolean").alias("decodes"), "class_id"))
    output = T.StructType([*frames.select(*POSITION).schema.fields, *T.StructType.fromDDL(
        "camera string, us long, decodes boolean, class_id array<int>").fields])

    names = output.names

    def match(key: tuple, rows: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        *seen, waiting = state.get if state.exists else (None, None, "[{}, {}]")
        waiting, found = json.loads(waiting), []
        for batch in rows:
            for half in (FRAME, DETECTIONS):
                own = batch[batch["half"] == half]
                seen[half], fresh = new_offsets(seen[half], own["offset"].to_numpy() % block, block)
                for row in own[fresh].itertuples():
                    offset = str(row.offset)
                    content = ([row.camera, int(row.us), bool(row.decodes)] if half == FRAME
                               else None if row.class_id is None else [int(c) for c in row.class_id])
                    if offset in waiting[1 - half]:
                        other = waiting[1 - half].pop(offset)
                        frame, classes = (content, other) if half == FRAME else (other, content)
                        found.append((*key[:2], row.offset, *frame, classes))
                    else:
                        waiting[half][offset] = content
        state.update((*seen, json.dumps(waiting)))
        yield pd.DataFrame(found, columns=names)

    matched = _update(halves, block, match, output, "frames binary, detections binary, waiting string")
    return matched.withColumn("ts", F.timestamp_micros("us")).drop("us")
