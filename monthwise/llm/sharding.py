"""Assign documents to shards using a Maglev consistent hashing lookup table.

Each shard's id determines a preference order over the slots of a prime-sized table. The table is
filled round-robin, with each shard taking its most preferred free slot, so slot counts differ by
at most one and adding or removing a shard moves few documents between the others. A document's
slot is a hash of its key. The table's size is independent of the data, so it is broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import cycle, islice

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthwise.functions.columns import named
from monthwise.sources.sinks import write_partitioned

DEFAULT_SLOTS = 65_537
MAX_SLOTS = 2**21


def _is_prime(number: int) -> bool:
    return number > 1 and all(
        number % divisor for divisor in range(2, math.isqrt(number) + 1)
    )


def _slot_preferences(shard: int, slots: int) -> Iterator[int]:
    """Return the shard's slot permutation. Any stride visits every slot, as `slots` is prime."""
    shard_key = str(shard).encode()
    offset = xxhash.xxh3_64_intdigest(shard_key, seed=1) % slots
    stride = xxhash.xxh3_64_intdigest(shard_key, seed=2) % (slots - 1) + 1
    return ((offset + step * stride) % slots for step in range(slots))


def build_lookup_table(
    shards: int | Iterable[int], slots: int = DEFAULT_SLOTS
) -> list[int]:
    """Return the shard id of each slot. `shards` is either the ids or a count (ids start at 0).

    Keep `slots` fixed when the shards change. With 100 slots per shard, slot counts differ by 1%.
    """
    shard_ids = sorted(set(range(shards) if isinstance(shards, int) else shards))
    if not 0 < len(shard_ids) <= slots <= MAX_SLOTS or not _is_prime(slots):
        raise ValueError(
            f"need a shard, and a prime number of slots from theirs to {MAX_SLOTS}"
        )
    preferences = {shard: _slot_preferences(shard, slots) for shard in shard_ids}
    slot_to_shard: dict[int, int] = {}
    for shard in islice(cycle(shard_ids), slots):
        slot_to_shard[
            next(slot for slot in preferences[shard] if slot not in slot_to_shard)
        ] = shard
    return [slot_to_shard[slot] for slot in range(slots)]


def assign_shards(
    docs: DataFrame,
    shards: int | Iterable[int],
    key: str = "doc_id",
    slots: int = DEFAULT_SLOTS,
) -> DataFrame:
    """Add `slot` and `shard` columns without a shuffle.

    Keys of any type are hashed as strings. Equal keys map to the same shard, as do all nulls.
    """
    slot_to_shard = pa.array(build_lookup_table(shards, slots), pa.int32())
    lookup_table = pa.table(
        {"slot": pa.array(range(slots), pa.int32()), "shard": slot_to_shard}
    )
    slot = F.pmod(F.xxhash64(named(key).cast("string")), F.lit(slots)).cast("int")
    docs_with_slot = docs.withColumn("slot", slot).drop("shard")
    joined = docs_with_slot.join(
        F.broadcast(docs.sparkSession.createDataFrame(lookup_table)), "slot"
    )
    return joined.select(*map(named, docs_with_slot.columns), "shard")


def write_shards(
    sharded_docs: DataFrame, output_dir: str, name: str = "shards"
) -> DataFrame:
    """Write the documents as Parquet partitioned by shard, and read them back.

    Rebalancing coalesces small shards and splits large ones, so hot keys do not cause stragglers.
    """
    path = write_partitioned(
        sharded_docs.hint("rebalance", "shard"), output_dir, name, "shard"
    )
    return sharded_docs.sparkSession.read.schema(sharded_docs.schema).parquet(path)
