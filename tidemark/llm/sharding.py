"""Placement of rows on shards through a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a table of
prime size.  The shards take turns, each claiming the first slot of its order
that is still free, until the table is full.  Shards get slots as evenly as
their weights allow, and when a shard comes or goes, few rows move between the
others.  A row's key is hashed to a slot, and the small table is broadcast, so
placing a row costs one look-up and no shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from hashlib import blake2b

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLOTS = 65_537  # a prime; about a hundred slots or more for each shard keep the load even


def lookup_table(shards: Sequence[str] | Mapping[str, int], slots: int = SLOTS) -> list[str]:
    """The shard of each slot.  ``shards`` may map names to whole weights."""
    weights = dict(shards) if isinstance(shards, Mapping) else dict.fromkeys(shards, 1)
    turns = [name for name in sorted(weights) for _ in range(weights[name])]
    if not turns or len(turns) > slots or slots < 2 or any(slots % k == 0 for k in range(2, int(slots**0.5) + 1)):
        raise ValueError("give at least one shard, and a prime number of slots that is not below the weights' sum")
    preferences = {name: _preferences(name, slots) for name in weights}
    table: list[str | None] = [None] * slots
    free = slots
    while free:
        for name in turns[:free]:
            slot = next(slot for slot in preferences[name] if table[slot] is None)
            table[slot] = name
            free -= 1
    return table


def _preferences(name: str, slots: int):
    seed = blake2b(name.encode(), digest_size=16).digest()
    start = int.from_bytes(seed[:8], "big") % slots
    step = int.from_bytes(seed[8:], "big") % (slots - 1) + 1
    return ((start + k * step) % slots for k in range(slots))


def assign_shards(
    rows: DataFrame, key_columns: Sequence[str], shards: Sequence[str] | Mapping[str, int], slots: int = SLOTS
) -> DataFrame:
    """``rows`` with the columns ``slot`` and ``shard``, which replace columns of these names.

    Rows with equal keys share a shard, so choose a key that spreads them: a
    unique id rather than a source that may hold a third of the rows.  NULL is
    a key like any other.
    """
    # as many rows as slots, whatever the data: small enough to broadcast
    table = rows.sparkSession.createDataFrame(list(enumerate(lookup_table(shards, slots))), "slot int, shard string")
    key = F.xxhash64(*[F.col(c) for c in key_columns], *[F.col(c).isNull() for c in key_columns])
    placed = rows.drop("shard").withColumn("slot", F.pmod(key, F.lit(slots)).cast("int"))
    columns = [*[c for c in placed.columns if c != "slot"], "slot", "shard"]
    return placed.join(F.broadcast(table), "slot", "left").select(columns)
