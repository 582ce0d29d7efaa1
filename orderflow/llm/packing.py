"""Pack tokenised documents into sequences of equal capacity, in few sequences.

Lengths are whole numbers up to the capacity, so the packing is planned on the
histogram of lengths, whose size doesn't depend on the data, and the documents
are dealt to the plan by their rank within their length:

1. Linear grouping: large lengths are split into groups of equal cardinality and
   rounded up to their group's largest.
2. The few rounded sizes are packed by configurations: column generation solves
   the linear relaxation, whose whole multiples are used.
3. Actual lengths take the places of the rounded ones.
4. What is left goes by best fit, the largest first, into the remaining room.

Rounding up costs room where lengths are many and varied, and best fit alone wastes it
where few sizes must be combined. So both are planned and the one with fewer sequences
is used.
"""

from __future__ import annotations

import heapq
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderflow.llm.batches import map_texts
from orderflow.llm.pieces import read_definition, shared_encoder
from orderflow.llm.storage import materialize

GROUPS = 64
#: Lengths above this part of the capacity are large.
LARGE = 1 / 8


def configurations(sizes: list[int], demand: list[int], capacity: int) -> list[tuple[list[int], int]]:
    """Ways to fill a sequence with the given sizes, and how often to use each.

    Solves the linear relaxation of the cutting-stock problem by the simplex
    method; each new column is the best filling at the current prices, found by
    dynamic programming. The multiples are rounded down.
    """
    n, steps = len(sizes), np.array(sizes)
    basis = np.diag([capacity // s for s in sizes]).astype(float)
    demand_left = np.array(demand, dtype=float)
    for _ in range(50 * n):
        inverse = np.linalg.inv(basis)
        amounts, prices = inverse @ demand_left, inverse.sum(0)
        # Shifted by the capacity, so that sizes over the room find no filling there.
        best, last = np.full(2 * capacity + 1, -np.inf), np.full(capacity + 1, -1)
        best[capacity : capacity + min(sizes)] = 0
        for room in range(min(sizes), capacity + 1):
            values = best[capacity + room - steps] + prices
            i = int(values.argmax())
            best[capacity + room] = best[capacity + room - 1]
            if values[i] > best[capacity + room] + 1e-12:
                best[capacity + room], last[room] = values[i], i
        if best[-1] <= 1 + 1e-7:
            break
        column, room = np.zeros(n), capacity
        while room > 0:
            if last[room] < 0:
                room -= 1
            else:
                column[last[room]] += 1
                room -= sizes[last[room]]
        change = inverse @ column
        ratios = np.where(change > 1e-9, np.maximum(amounts, 0) / np.where(change > 1e-9, change, 1), np.inf)
        basis[:, int(ratios.argmin())] = column
    amounts = np.linalg.solve(basis, demand_left)
    return [(basis[:, j].astype(int).tolist(), int(amounts[j] + 1e-6)) for j in range(n) if amounts[j] >= 1 - 1e-6]


class Plan:
    """Places for counts of lengths: (length, first rank, how many, first sequence, offset).

    The documents of a length take the places in the order of their ranks, one
    per sequence and consecutive sequences within a place.
    """

    def __init__(self, counts: dict[int, int], capacity: int, by_configurations: bool = True):
        self.capacity, self.left, self.places = capacity, dict(counts), []
        self.ranks: dict[int, int] = defaultdict(int)
        self.room: dict[int, list[tuple[int, int]]] = defaultdict(list)
        self.sequences = 0
        if by_configurations:
            self._large()
        for length in sorted(self.left, reverse=True):
            self._best_fit(length)

    def _place(self, length: int, many: int, sequence: int, offset: int) -> None:
        self.places.append((length, self.ranks[length], many, sequence, offset))
        self.ranks[length] += many
        self.left[length] -= many

    def _large(self) -> None:
        lengths = [n for n in sorted(self.left) if n > self.capacity * LARGE and self.left[n]]
        total = sum(self.left[n] for n in lengths)
        groups: list[list[int]] = []
        filled = 0
        for n in lengths:
            if not groups or filled >= total * len(groups) / GROUPS:
                groups.append([])
            groups[-1].append(n)
            filled += self.left[n]
        if not groups:
            return
        demand = [sum(self.left[n] for n in g) for g in groups]
        for filling, times in configurations([g[-1] for g in groups], demand, self.capacity):
            runs = [(self.sequences, times, 0)]  # first sequence, how many, tokens used
            self.sequences += times
            for group, uses in zip(groups, filling):
                for _ in range(uses):
                    runs = [part for run in runs for part in self._fill(group, *run)]
            for sequence, many, used in runs:
                self.room[self.capacity - used].append((sequence, many))

    def _fill(self, group: list[int], sequence: int, many: int, used: int) -> list[tuple[int, int, int]]:
        """Put one document of the group, the longest first, into each sequence of a run."""
        runs = []
        for length in reversed(group):
            take = min(many, self.left[length])
            if take:
                self._place(length, take, sequence, used)
                runs.append((sequence, take, used + length))
                sequence, many = sequence + take, many - take
        return runs + ([(sequence, many, used)] if many else [])

    def _best_fit(self, length: int) -> None:
        fitting = [r for r, runs in self.room.items() if r >= length and runs]
        heapq.heapify(fitting)
        while self.left[length]:
            if not fitting:
                many = max(self.left[length] // (self.capacity // length), 1)
                self.room[self.capacity].append((self.sequences, many))
                self.sequences += many
                heapq.heappush(fitting, self.capacity)
            room = fitting[0]
            if not self.room[room]:
                heapq.heappop(fitting)
                continue
            sequence, many = self.room[room].pop()
            take = min(many, self.left[length])
            self._place(length, take, sequence, self.capacity - room)
            if take < many:
                self.room[room].append((sequence + take, many - take))
            if room > length:
                self.room[room - length].append((sequence, take))
                if room - length >= length:
                    heapq.heappush(fitting, room - length)


def shortest_plan(counts: dict[int, int], capacity: int) -> Plan:
    """The plan with fewer sequences, of best fit alone and after configurations."""
    return min((Plan(counts, capacity, way) for way in (False, True)), key=lambda plan: plan.sequences)


def pack(docs: DataFrame, capacity: int = 1024, end_id: int = 2, tokenizer: str | None = None) -> DataFrame:
    """One row per piece of a document: its place in a sequence of at most capacity tokens.

    A document is its ids and end_id; a missing text has only the latter. Longer
    ones are cut from the end into full pieces, so only the first may be shorter.
    Returns doc_id, piece, start (the document's ids before it), length, ids_crc32,
    sequence_id and offset; places in a sequence leave no gap. tokenizer is the path
    of a definition for the tokenizers library, byte_bpe_50k.json in TOKENIZER_DIR by
    default. Rows that repeat an id are packed one by one. Other columns are ignored.
    """
    definition = read_definition("byte_bpe_50k.json", tokenizer)
    end = np.array([end_id], dtype="<u4").tobytes()

    def start():
        encode = shared_encoder(definition)

        def compute(texts: list[str | None]) -> tuple[list, list]:
            lengths, sums = [], []
            for ids in encode(texts):
                ids += end
                n = len(ids) // 4
                cuts = [0, *range(n % capacity or capacity, n + 1, capacity)]
                lengths.append(n)
                sums.append([zlib.crc32(ids[4 * a : 4 * b]) for a, b in zip(cuts, cuts[1:])])
            return lengths, sums

        return compute

    tokens = map_texts(docs, ["doc_id"], "n_tokens long, sums array<long>", start)
    first = (F.col("n_tokens") - 1) % capacity + 1
    tokens = materialize(
        tokens.select("*", F.spark_partition_id().alias("task"), F.monotonically_increasing_id().alias("row"), first.alias("first")),
        "packing-tokens",
    )

    # A document's rank among those of its first piece's length: its rank within
    # the task that read it, after the documents of the tasks before.
    shares = tokens.groupBy("first", "task").count()
    before = Window.partitionBy("first").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    shares = shares.select("first", "task", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier"))
    own = Window.partitionBy("first", "task").orderBy("row")
    ranked = tokens.withColumn("rank", F.row_number().over(own) - 1).join(shares, ["first", "task"])
    ranked = ranked.withColumn("rank", F.col("rank") + F.col("earlier"))

    counts = {r["first"]: r["count"] for r in tokens.groupBy("first").count().collect()}
    plan = shortest_plan(counts, capacity)
    places = np.array(sorted(plan.places), dtype=np.int64).reshape(-1, 5)
    key = places[:, 0] << 44 | places[:, 1]

    def deal(batches):
        for batch in batches:
            length, rank = batch.column("first").to_numpy(), batch.column("rank").to_numpy()
            at = np.searchsorted(key, length << 44 | rank, side="right") - 1
            sequence, offset = places[at, 3] + rank - places[at, 1], places[at, 4]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "row", "first", "sums")), pa.array(sequence), pa.array(offset)],
                names=["doc_id", "row", "first", "sums", "sequence", "offset"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    dealt = ranked.select("doc_id", "row", "first", "sums", F.col("rank").cast("long").alias("rank")).mapInArrow(
        deal, f"doc_id {kind}, row long, first long, sums array<long>, sequence long, offset long"
    )
    pieces = dealt.select("*", F.posexplode("sums").alias("piece", "ids_crc32"))
    is_first = F.col("piece") == 0
    # A full piece is a sequence of its own. Its number is negative: the row's
    # number in the high bits and the piece's in the low ones keep it apart.
    return pieces.select(
        "doc_id",
        "piece",
        F.when(is_first, 0).otherwise(F.col("first") + (F.col("piece") - 1) * F.lit(capacity)).cast("long").alias("start"),
        F.when(is_first, F.col("first")).otherwise(capacity).cast("long").alias("length"),
        "ids_crc32",
        F.when(is_first, F.col("sequence")).otherwise(-_full_sequence()).alias("sequence_id"),
        F.when(is_first, F.col("offset")).otherwise(0).cast("long").alias("offset"),
    )


def _full_sequence():
    """A number for a full piece: task (20 bits), row within it (22), piece (21)."""
    task, row = F.shiftright("row", 33), F.col("row").bitwiseAND(F.lit((1 << 33) - 1))
    return F.shiftleft(task, 43) + F.shiftleft(row, 21) + F.col("piece")
