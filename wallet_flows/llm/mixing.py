"""Interleaves the sources of a corpus so that every stretch of it keeps target weights.

Each source is cut into blocks of about equal text volume. Pfair scheduling
orders the blocks: the j-th block of a source with share w is released in slot
floor((j - 1) / w) and due by slot ceil(j / w), and every slot takes the released
block that is due first. At any slot a source is then less than one block away
from its share, until it has no blocks left. Then either the others go on in their order, so
that every document is there once, or, with ``repeat``, the source starts anew as often as it takes until the
source that lasts longest is through, so that the weights hold to the end.

The schedule is periodic, because shares are whole numbers of slots per round.
One round depends on the shares alone; Spark applies it to the blocks. A block is
chosen by a hash of the document, so no source, however large, is ever sorted or
numbered in one task, and documents are shuffled within their source.

Cases: a null source is a source of its own. A source without a weight, or with
weight 0 or less, comes after all others. Null and empty texts count as one character.
Repeated rows get the same slot. An empty table gives an empty result.
"""

from __future__ import annotations

import heapq
import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wallet_flows.functions.local import local_frame
from wallet_flows.llm.columns import free_name

# Slots of a round; more sources than a tenth of it lengthen the round.
ROUND_SLOTS = 1_000
# Text volume of a block, in characters.
BLOCK_CHARS = 200_000
# Slots of a stretch, the part of the mix within which later steps may reorder documents.
STRETCH_SLOTS = 50
# Sources up to which their table of a row each is broadcast; beyond it, Spark chooses the join.
BROADCAST_SOURCES = 100_000


def tempered_weights(docs: DataFrame, power: float = 0.5, source_col: str = "source") -> dict[str | None, float]:
    """Weights that grow with a source's documents to a power below 1, which lifts small sources."""
    return {row[0]: row["count"] ** power for row in docs.groupBy(source_col).count().collect()}


def slots_per_round(weights: dict[str | None, float], slots: int = ROUND_SLOTS) -> dict[str | None, int]:
    """Whole slots per round in proportion to the weights, at least one each."""
    live = {s: w for s, w in weights.items() if w is not None and w > 0}
    if not live:
        return {}
    slots, total = max(slots, 10 * len(live)), math.fsum(live.values())
    shares = {s: max(1, int(slots * w / total)) for s, w in live.items()}
    by_rest = sorted(live, key=lambda s: (shares[s] - slots * live[s] / total, s is None, s or ""))
    for s in by_rest[: max(0, slots - sum(shares.values()))]:
        shares[s] += 1
    return shares


def one_round(shares: dict[str | None, int]) -> list[tuple[str | None, int]]:
    """The (source, block number from 0) of each slot: released blocks, earliest deadline first."""
    slots = sum(shares.values())
    window = lambda s, j: (j * slots // shares[s], -(-(j + 1) * slots // shares[s]))
    names = sorted(shares, key=lambda s: (s is None, s or ""))
    waiting = [(*window(s, 0), k, 0) for k, s in enumerate(names)]
    heapq.heapify(waiting)
    due: list[tuple[int, int, int]] = []
    order = []
    for slot in range(slots):
        while waiting and waiting[0][0] <= slot:
            _, deadline, k, j = heapq.heappop(waiting)
            heapq.heappush(due, (deadline, k, j))
        _, k, j = heapq.heappop(due)
        order.append((names[k], j))
        if j + 1 < shares[names[k]]:
            heapq.heappush(waiting, (*window(names[k], j + 1), k, j + 1))
    return order


def schedule(
    docs: DataFrame,
    weights: dict[str | None, float],
    block_chars: int = BLOCK_CHARS,
    source_col: str = "source",
    text_col: str = "text",
    id_col: str = "doc_id",
    repeat: bool = False,
) -> DataFrame:
    """docs with ``block`` (within the source, from 0) and ``slot`` (place of that block in the mix).

    With ``repeat``, a document of a source that runs out early has a row for each time it is due, and a column ``copy``
    before these two numbers them from 0. Sources without a weight are not repeated.
    """
    shares = slots_per_round(weights)
    places: dict[str | None, list[int]] = {s: [] for s in shares}
    for slot, (source, _) in enumerate(one_round(shares)):
        places[source].append(slot)
    size = F.greatest(F.length(F.coalesce(text_col, F.lit(""))), F.lit(1))
    volumes = docs.groupBy(F.col(source_col).cast("string")).agg(F.sum(size)).collect()
    blocks = {source: -(-chars // block_chars) for source, chars in volumes}
    rounds = max((Fraction(n, shares[s]) for s, n in blocks.items() if s in shares), default=0)
    name, own, due, taken = (free_name(docs, c) for c in ("_source", "_blocks", "_due", "_places"))
    plan = local_frame(
        docs.sparkSession,
        [(s, n, math.ceil(rounds * shares[s]) if s in shares else n, places.get(s)) for s, n in blocks.items()],
        f"{name} string, {own} bigint, {due} bigint, {taken} array<int>",
    )
    if len(volumes) <= BROADCAST_SOURCES:
        plan = F.broadcast(plan)

    unit = F.pmod(F.xxhash64(F.lit("block"), id_col, F.coalesce(text_col, F.lit(""))), F.lit(1 << 40)) / float(1 << 40)
    copy, block, slot = (free_name(docs, c) for c in ("copy", "block", "slot"))
    number = F.floor(unit * F.col(own)).cast("long")
    joined = docs.join(plan, F.col(source_col).cast("string").eqNullSafe(F.col(name)))
    if repeat:
        last = F.floor((F.col(due) - number - 1) / F.col(own)).cast("long")
        joined = joined.withColumn(copy, F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(last, F.lit(0)))))
        number = number + F.col(copy) * F.col(own)
    joined = joined.withColumn(block, number)
    per_round, slots = F.size(taken), sum(shares.values())
    in_mix = F.floor(F.col(block) / per_round) * slots + F.get(taken, (F.col(block) % per_round).cast("int"))
    return joined.withColumn(slot, F.coalesce(in_mix, F.lit((1 << 62)) + F.col(block)).cast("long")).drop(name, own, due, taken)


def mix(docs: DataFrame, weights: dict[str | None, float], id_col: str = "doc_id", stretch_slots: int | None = None, **options) -> DataFrame:
    """docs in training order: partitions, and the rows within them, follow the schedule.

    The options are those of ``schedule``. With ``stretch_slots``, a last column numbers the stretches of so many slots, each of which keeps the weights.
    """
    planned = schedule(docs, weights, id_col=id_col, **options)
    block, slot = planned.columns[-2:]
    order = [F.col(slot), F.xxhash64(F.lit("order"), id_col)]
    mixed = planned.repartitionByRange(*order).sortWithinPartitions(*order)
    if stretch_slots:
        mixed = mixed.withColumn(free_name(docs, "stretch"), F.expr(f"{slot} div {stretch_slots}"))
    return mixed.drop(block, slot)
