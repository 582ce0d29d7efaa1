"""Documents joined by the Jaccard similarity of their word n-gram sets, exactly.

The distance between two sets is 1 minus their Jaccard similarity, a metric. The
join first sets aside the sets that have no partner: any linked set shares one of
every size - ceil(t * size) + 1 members, so a set with that many n-grams of its own
links with nothing. The others are joined in three steps that never lose a link:

1. Pivot parts. The universe of n-grams is cut into parts by hash. Two linked sets
   differ in at most (1 - t) / (1 + t) * (|a| + |b|) n-grams, so of one part more
   than that, at least one holds the same n-grams of both. Documents meet in the
   region of each part's content. There they are tied if parity sketches of their
   sets allow a link: a sketch bit tells whether an odd number of n-grams falls on
   it, so two sketches differ in no more bits than the sets in n-grams. Connected
   members form a neighbourhood. N-grams that many documents share tie nobody, at
   any size of the corpus.
2. Pivot documents. Inside a neighbourhood each document goes to the Voronoi region
   of its nearest pivot and, where the triangle inequality allows a partner across
   the border, to that region too. Regions are split again until they are small or
   splitting no longer helps.
3. In a small region sets are compared by their rarest n-grams first, and only where
   the two documents aren't yet connected.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.functions.components import connected_components
from orderflow.llm.batches import map_texts, small_parts
from orderflow.llm.hot_keys import left_join
from orderflow.llm.id_filter import likely_in, not_in
from orderflow.llm.storage import materialize
from orderflow.llm.words import hash_ngrams, hash_words, mix

#: Most n-grams that one task of the last step holds of one neighbourhood; larger
#: neighbourhoods are compared block by block.
BLOCK_GRAMS = 4_000_000
#: Pivots that a task gathers before it sends them on, and n-grams of the sets for
#: whose pivots there is one more task.
LOAD_PIVOTS = 1_000_000
BUCKET_GRAMS = 1_000_000
#: The same for the steps that send pivots, of which there are fewer than n-grams.
PIVOT_GRAMS = 4_000_000
LEAF = 64
PIVOTS = 8
#: A set's own n-grams are counted among this many times those that it may lack.
WITNESSES = 2
#: Most 64-bit words of a set's sketch. Sketches of far larger sets rule out fewer links.
MAX_SKETCH = 32
#: Regions up to this size are compared all at once, larger ones member by member.
SMALL_REGION = 16


def gram_sets(texts: list[str | None], n: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's set of n-gram hashes, sorted, one after the other, and their bounds.

    A text with fewer than n words has its whole word sequence as only member,
    one without words has none.
    """
    words, bounds = hash_words(texts)
    grams, whole = hash_ngrams(words, bounds, n)
    counts = np.diff(bounds)
    text = np.repeat(np.arange(len(texts)), counts)
    for i in np.flatnonzero((counts > 0) & (counts < n)):
        at, size = bounds[i], int(counts[i])
        grams[at] = hash_ngrams(words[at : at + size], np.array([0, size]), size)[0][0] + np.uint64(size)
        whole[at] = True
    grams, text = grams[whole], text[whole]
    order = np.lexsort((grams, text))
    grams, text = grams[order], text[order]
    first = np.ones(len(grams), dtype=bool)
    first[1:] = (grams[1:] != grams[:-1]) | (text[1:] != text[:-1])
    return grams[first], np.searchsorted(text[first], np.arange(len(texts) + 1))


def _size_class(size: int) -> int:
    """Sizes of one class differ by less than the square root of two."""
    return (int(size) ** 2).bit_length()


def _largest(size_class: int) -> int:
    return math.isqrt((1 << size_class) - 1)


def _parts(size_class: int, percent: int) -> tuple[int, int]:
    """The parts into which a class's sets are cut, and how many may be empty.

    Linked sets differ in at most `apart` parts, so more than `spare` parts are
    the same in both. Where a set has no more than `spare` empty parts, one of
    those holds something.
    """
    apart = (100 - percent) * 2 * _largest(size_class) // (100 + percent)
    spare = 3 + apart // 50 + math.isqrt(apart) // 2 if apart else 0
    return apart + 1 + spare, spare


def pivot_parts(grams: np.ndarray, size_class: int, percent: int) -> np.ndarray:
    """One pivot per part of a set: the hash of the part's number and of all it holds.

    Sets of one class are cut alike. Empty parts count only for a set that has more
    of them than `_parts` allows.
    """
    parts, spare = _parts(size_class, percent)
    spread = mix(grams)
    part = (spread % np.uint64(parts)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    first = np.flatnonzero(np.diff(part[order], prepend=-1))
    content = np.zeros(parts, dtype=np.uint64)
    used = part[order][first]
    content[used] = np.add.reduceat(mix(spread[order] + np.uint64(7)), first)
    numbers = np.arange(parts, dtype=np.uint64)
    pivots = mix(content + mix(numbers * np.uint64(256) + np.uint64(size_class)))
    return pivots[used] if parts - len(used) <= spare else pivots


def parity_sketch(grams: np.ndarray, size_class: int) -> np.ndarray:
    """A bit for every two n-grams of the class's largest set, each the parity of those that fall on it."""
    bits = 64 * min(-(-_largest(size_class) // 128), MAX_SKETCH)
    odd = np.bincount((mix(grams + np.uint64(13)) % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.uint64)


def pivots_by_class(grams: np.ndarray, key: int, percent: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Pivots and the row (key, size, sketch) of a set, for its class and each of larger sets that it can link with."""
    found = []
    for size_class in range(_size_class(len(grams)), _size_class(100 * len(grams) // percent) + 1):
        head = np.array([key, len(grams)], dtype=np.int64).view(np.uint64)
        found.append((pivot_parts(grams, size_class, percent), np.concatenate([head, parity_sketch(grams, size_class)])))
    return found


class Sets:
    """Sorted n-gram sets with their distances and links."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.sets, self.percent = sets, percent
        self.sizes = np.array([len(s) for s in sets], dtype=np.int64)
        self.radius = 1 - percent / 100

    def shared(self, one: int, others: np.ndarray) -> np.ndarray:
        """How many members each of the others has in common with one."""
        grams = np.concatenate([self.sets[i] for i in others])
        mine = self.sets[one]
        at = np.minimum(np.searchsorted(mine, grams), len(mine) - 1)
        return np.add.reduceat((mine[at] == grams).astype(np.int64), np.concatenate([[0], np.cumsum(self.sizes[others])[:-1]]))

    def linked(self, one: int, others: np.ndarray) -> np.ndarray:
        both = self.shared(one, others)
        return 100 * both >= self.percent * (self.sizes[one] + self.sizes[others] - both)

    def distance(self, one: int, others: np.ndarray) -> np.ndarray:
        both = self.shared(one, others)
        return 1 - both / (self.sizes[one] + self.sizes[others] - both)


class Union:
    """Connected classes of the numbers below n."""

    def __init__(self, n: int):
        self.root = np.arange(n)

    def find(self, i: int) -> int:
        while self.root[i] != i:
            self.root[i] = self.root[self.root[i]]
            i = self.root[i]
        return i

    def join(self, i: int, j: int) -> None:
        a, b = self.find(i), self.find(j)
        if a != b:
            self.root[max(a, b)] = min(a, b)


def join_region(sets: Sets, members: np.ndarray, classes: Union) -> None:
    """Connect all linked members: split by pivots while that helps, then compare."""
    if len(members) <= LEAF:
        return _compare(sets, members, classes)
    pivots = members[np.linspace(0, len(members) - 1, PIVOTS).astype(int)]
    far = np.stack([sets.distance(p, members) for p in pivots])
    for p, row in zip(pivots, far):
        for i in members[row <= sets.radius + 1e-12]:
            if sets.linked(p, np.array([i]))[0]:
                classes.join(p, i)
    nearest = far.min(0)
    # If a and b are linked and a's nearest pivot is p, then b is within twice the
    # radius of being nearest to p too, so b's copy in p's region meets a.
    inside = far <= nearest + 2 * sets.radius + 1e-9
    if inside.sum(1).max() > 0.7 * len(members):
        return _compare(sets, members, classes)
    for row, own in zip(inside, far == nearest):
        if own.any():
            join_region(sets, members[row], classes)


def _compare(sets: Sets, members: np.ndarray, classes: Union) -> None:
    """Connect linked members by an index of each set's rarest n-grams.

    Of two linked sets each lacks at most size - ceil(t * size) members of the
    other, so they share one of the first that many plus one in any fixed order.
    """
    grams, df = np.unique(np.concatenate([sets.sets[i] for i in members]), return_counts=True)
    index: dict[int, list[int]] = {}
    for i in members[np.argsort(sets.sizes[members], kind="stable")]:
        own = sets.sets[i]
        count = df[np.searchsorted(grams, own)]
        lacking = len(own) - -(-sets.percent * len(own) // 100)
        rare = own[np.lexsort((own, count))[: lacking + 1]]
        partners: set[int] = set()
        for g in rare[df[np.searchsorted(grams, rare)] > 1].tolist():
            held = index.setdefault(g, [])
            partners.update(held)
            held.append(int(i))
        waiting = [j for j in partners if 100 * sets.sizes[j] >= sets.percent * sets.sizes[i] and classes.find(j) != classes.find(i)]
        while waiting:
            some, waiting = waiting[:256], waiting[256:]
            for j in np.array(some)[sets.linked(i, np.array(some))]:
                classes.join(int(i), int(j))
            waiting = [j for j in waiting if classes.find(j) != classes.find(i)]


def _describe(n: int, percent: int) -> Callable[[], Callable]:
    """Per text: the size and the hash of its set, and how many of its n-grams are witnesses."""

    def start() -> Callable:
        def compute(texts: list[str | None]) -> tuple[np.ndarray, list, np.ndarray]:
            grams, bounds = gram_sets(texts, n)
            keys = [_set_key(grams[a:b]) if b > a else None for a, b in zip(bounds[:-1], bounds[1:])]
            witnesses = np.concatenate([[0], np.cumsum(_is_witness(grams, percent))])
            return np.diff(bounds), keys, np.diff(witnesses[bounds])

        return compute

    return start


def _is_witness(grams: np.ndarray, percent: int) -> np.ndarray:
    """A share of all n-grams, the same ones in every text."""
    return grams % np.uint64(1000) < min(WITNESSES * (100 - percent) * 10 + 50, 1000)


def _set_key(grams: np.ndarray) -> int:
    return int(mix(np.array([mix(grams + np.uint64(len(grams))).sum()], np.uint64)).view(np.int64)[0])


MANY = -(1 << 63)


def _shared(grams: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The pairs (n-gram, key) in order and once, and which n-grams have several keys."""
    order = np.lexsort((keys, grams))
    grams, keys = grams[order], keys[order]
    new = np.ones(len(grams), dtype=bool)
    new[1:] = (grams[1:] != grams[:-1]) | (keys[1:] != keys[:-1])
    grams, keys = grams[new], keys[new]
    same = grams[1:] == grams[:-1]
    several = np.zeros(len(grams), dtype=bool)
    several[1:] |= same
    several[:-1] |= same
    return grams, keys, several | (keys == MANY)


def _credits(keys: np.ndarray) -> bytes:
    """(key, how often it occurs) of all keys but MANY."""
    return np.stack(np.unique(keys[keys != MANY], return_counts=True), axis=1).astype(np.int64).tobytes()


def _deal_witnesses(n: int, percent: int, buckets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Texts to packed witnesses with their sets' keys, one row per range of n-grams.

    An n-gram that several sets of one load hold goes on once, with MANY for a key,
    and its sets are credited with it at once, so a frequent one costs a row per load.
    """
    edges = np.array([(i << 64) // buckets for i in range(1, buckets)], dtype=np.uint64)

    def pack(load: dict[int, np.ndarray]) -> pa.RecordBatch:
        keys = np.repeat(np.array(list(load), np.int64), [len(x) for x in load.values()])
        grams, keys, several = _shared(np.concatenate(list(load.values())), keys)
        credits = np.frombuffer(_credits(keys[several]), np.int64).reshape(-1, 2)
        keys = np.where(several, MANY, keys)
        once = np.ones(len(grams), dtype=bool)
        once[1:] = ~several[1:] | (grams[1:] != grams[:-1])
        grams, keys = grams[once], keys[once]
        cuts = [0, *np.searchsorted(grams, edges).tolist(), len(grams)]
        rows = [{"bucket": i, "grams": grams[a:b].tobytes(), "set_keys": keys[a:b].tobytes(), "credits": credits[i::buckets].tobytes()}
                for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:]))]
        kinds = {"bucket": pa.int32(), "grams": pa.binary(), "set_keys": pa.binary(), "credits": pa.binary()}
        return pa.RecordBatch.from_pylist(rows, schema=pa.schema(kinds))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        load: dict[int, np.ndarray] = {}
        size = 0
        for batch in batches:
            for part in small_parts(batch, 0):
                grams, bounds = gram_sets(part.column(0).to_pylist(), n)
                for a, b in zip(bounds[:-1], bounds[1:]):
                    if b > a and (key := _set_key(grams[a:b])) not in load:
                        load[key] = grams[a:b][_is_witness(grams[a:b], percent)]
                        size += len(load[key])
                if size >= LOAD_PIVOTS:
                    yield pack(load)
                    load, size = {}, 0
        if load:
            yield pack(load)

    return run


def _sum_credits(pairs: np.ndarray) -> np.ndarray:
    """Each key once, with the sum of its credits."""
    keys, place = np.unique(pairs[:, 0], return_inverse=True)
    return np.stack([keys, np.bincount(place, pairs[:, 1], len(keys)).astype(np.int64)], axis=1)


def _credit_bucket(shares: int) -> Callable[[pa.Table], pa.Table]:
    """How many witnesses of each set other sets hold too, within one range of n-grams.

    The counts are packed into one row per share of the sets, for `_credit_share`.
    """

    def run(table: pa.Table) -> pa.Table:
        grams, keys, earned = (
            np.frombuffer(b"".join(table.column(name).to_pylist()), kind)
            for name, kind in (("grams", np.uint64), ("set_keys", np.int64), ("credits", np.int64))
        )
        _, keys, several = _shared(grams, keys)
        pairs = _sum_credits(np.concatenate([earned.reshape(-1, 2), np.frombuffer(_credits(keys[several]), np.int64).reshape(-1, 2)]))
        share = pairs[:, 0] % shares
        return pa.table({"share": pa.array(range(shares), pa.int32()), "credits": pa.array([pairs[share == i].tobytes() for i in range(shares)], pa.binary())})

    return run


def _credit_share(table: pa.Table) -> pa.Table:
    """The credits of each set, from all ranges of n-grams."""
    pairs = _sum_credits(np.frombuffer(b"".join(table.column("credits").to_pylist()), np.int64).reshape(-1, 2))
    return pa.table({"set_key": pairs[:, 0], "shared": pairs[:, 1]})


def _with_possible_partners(docs: DataFrame, sets: DataFrame, n: int, percent: int) -> DataFrame:
    """The sets that lack enough n-grams of their own to rule out a link.

    A set that occurs in several loads may be credited twice with an n-gram, which
    only keeps it in the join.
    """
    buckets = max(1, math.ceil((sets.agg(F.sum("witnesses")).first()[0] or 0) / BUCKET_GRAMS))
    kind = "bucket int, grams binary, set_keys binary, credits binary"
    packed = docs.select("text").mapInArrow(_deal_witnesses(n, percent, buckets), kind)
    credited = packed.groupBy("bucket").applyInArrow(_credit_bucket(-(-buckets // 8)), "share int, credits binary")
    shared = credited.groupBy("share").applyInArrow(_credit_share, "set_key long, shared long")
    lacking = F.col("size") - F.ceil(F.col("size") * percent / 100)
    own = F.col("witnesses") - F.coalesce("shared", F.lit(0))  # a small set may have no witness at all, and partners still
    return sets.join(shared, "set_key", "left").filter(own <= lacking).drop("shared", "witnesses")


def ties(pivots: np.ndarray, owners: np.ndarray, sets: np.ndarray, percent: int) -> np.ndarray:
    """Pairs of keys that connect all members of each pivot's region whose sketches allow a link.

    Each pivot belongs to the row of sets that owners names; sets has (key, size,
    sketch), with sketches of one length.
    """
    sets, same = np.unique(sets, axis=0, return_inverse=True)
    owners = same.reshape(-1)[owners]
    order = np.lexsort((owners, pivots))
    pivots, owners = pivots[order], owners[order]
    new = np.ones(len(pivots), dtype=bool)
    new[1:] = (pivots[1:] != pivots[:-1]) | (owners[1:] != owners[:-1])
    pivots, owners = pivots[new], owners[new]
    keys, sizes, sketches = sets[:, 0].view(np.int64), sets[:, 1].astype(np.int64), sets[:, 2:]
    first = np.flatnonzero(np.diff(pivots, prepend=~pivots[:1]))
    members = np.diff(first, append=len(pivots))
    following = np.repeat(first + members, members) - np.arange(len(pivots)) - 1

    def close(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        a, b = owners[a], owners[b]
        apart = np.bitwise_count(sketches[a] ^ sketches[b]).sum(1, dtype=np.int64)
        return apart * (100 + percent) <= (100 - percent) * (sizes[a] + sizes[b])

    found = [np.zeros((0, 2), np.int64)]
    here = np.flatnonzero(np.repeat(members <= SMALL_REGION, members))
    for step in range(1, SMALL_REGION):
        here = here[following[here] >= step]
        tied = here[close(here, here + step)]
        found.append(np.stack([owners[tied], owners[tied + step]], axis=1))
    for at, size in zip(first[members > SMALL_REGION].tolist(), members[members > SMALL_REGION].tolist()):
        left = np.arange(at, at + size)
        while len(left) > 1:
            waiting, left = [left[0]], left[1:]
            while waiting and len(left):
                one = waiting.pop()
                tied = close(np.array([one]), left)
                found.append(np.stack([np.full(tied.sum(), owners[one]), owners[left[tied]]], axis=1))
                waiting.extend(left[tied])
                left = left[~tied]
    return keys[np.unique(np.concatenate(found), axis=0)]


def _deal_pivots(n: int, percent: int, buckets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Texts to packed pivots and their sets, one row per range of pivots and length of the sketches."""
    edges = np.array([(i << 64) // buckets for i in range(1, buckets)], dtype=np.uint64)
    kinds = {"bucket": pa.int32(), "width": pa.int32(), "pivots": pa.binary(), "owners": pa.binary(), "sets": pa.binary()}

    def pack(load: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        rows = []
        for width in {len(own) for _, own in load}:
            some = [x for x in load if len(x[1]) == width]
            pivots, sets = np.concatenate([x for x, _ in some]), np.stack([own for _, own in some])
            owners = np.repeat(np.arange(len(some), dtype=np.int32), [len(x) for x, _ in some])
            order = np.argsort(pivots)
            pivots, owners = pivots[order], owners[order]
            cuts = [0, *np.searchsorted(pivots, edges).tolist(), len(pivots)]
            for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
                if b > a:
                    here, places = np.unique(owners[a:b], return_inverse=True)
                    packed = (pivots[a:b], places.astype(np.int32), sets[here])
                    rows.append(dict(zip(kinds, (i, width, *(x.tobytes() for x in packed)))))
        return pa.RecordBatch.from_pylist(rows, schema=pa.schema(kinds))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        load: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
        size = 0
        for batch in batches:
            for part in small_parts(batch, 0):
                grams, bounds = gram_sets(part.column(0).to_pylist(), n)
                for a, b in zip(bounds[:-1], bounds[1:]):
                    if b > a and (key := _set_key(grams[a:b])) not in load:
                        load[key] = pivots_by_class(grams[a:b], key, percent)
                        size += sum(len(pivots) for pivots, _ in load[key])
                if size >= LOAD_PIVOTS:
                    yield pack([x for found in load.values() for x in found])
                    load, size = {}, 0
        if load:
            yield pack([x for found in load.values() for x in found])

    return run


def _tie_bucket(percent: int) -> Callable[[pa.Table], pa.Table]:
    """Ties between the sets that share a pivot of one range."""

    def run(table: pa.Table) -> pa.Table:
        width, pivots, owners, sets, held = table.column("width")[0].as_py(), [], [], [], 0
        for row in table.to_pylist():
            pivots.append(np.frombuffer(row["pivots"], np.uint64))
            owners.append(np.frombuffer(row["owners"], np.int32) + held)
            sets.append(np.frombuffer(row["sets"], np.uint64).reshape(-1, width))
            held += len(sets[-1])
        pairs = ties(*map(np.concatenate, (pivots, owners, sets)), percent)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    return run


def _join_task(percent: int) -> Callable[[pa.Table], pa.Table]:
    def run(table: pa.Table) -> pa.Table:
        places = table.column("place").to_pylist()
        keys = table.column("set_key").to_numpy()
        sets = [np.frombuffer(x, np.uint64) for x in table.column("grams").to_pylist()]
        regions: dict[tuple, list[int]] = {}
        for i, place in enumerate(places):
            regions.setdefault(tuple(place.values()), []).append(i)
        a, b = [], []
        for members in regions.values():
            if len(members) > 1:
                own, classes = Sets([sets[i] for i in members], percent), Union(len(members))
                join_region(own, np.arange(len(members)), classes)
                for i, m in enumerate(members):
                    if (root := classes.find(i)) != i:
                        a.append(keys[m])
                        b.append(keys[members[root]])
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return run


def link_components(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of docs: doc_id, n_shingles and component_id.

    Two documents link when their sets of n-word shingles, A-Z in lower case, have
    a Jaccard similarity of percent / 100 or more (above 50). component_id is the
    smallest doc_id that links reach from a row, itself included. A text shorter
    than n words has its word sequence as only shingle; a missing or blank text has
    none and links with nothing. A null doc_id is ignored in that minimum; it stays
    the component_id only where the whole component has no other. Rows that repeat
    an id are joined by their texts like all others. Other columns are ignored.
    """
    described = materialize(map_texts(docs, ["doc_id"], "n_shingles long, set_key long, witnesses long", _describe(n, percent)), "jaccard-sizes")
    sets = materialize(
        described.filter("set_key is not null").groupBy("set_key").agg(
            F.min("doc_id").alias("first_id"), F.count("*").alias("copies"), F.first("n_shingles").alias("size"),
            F.first("witnesses").alias("witnesses"),
        ),
        "jaccard-sets",
    )
    possible = materialize(_with_possible_partners(docs, sets, n, percent), "jaccard-possible")

    # Computing the n-grams from the texts again costs less than keeping them on disk.
    buckets = max(1, math.ceil((possible.agg(F.sum("size")).first()[0] or 0) / PIVOT_GRAMS))
    texts = likely_in(docs.select("doc_id", "text"), "doc_id", possible.select("first_id")).select("text")
    packed = texts.mapInArrow(_deal_pivots(n, percent, buckets), "bucket int, width int, pivots binary, owners binary, sets binary")
    edges = packed.groupBy("bucket", "width").applyInArrow(_tie_bucket(percent), "a long, b long")
    near = connected_components(edges).withColumnRenamed("node", "set_key").join(possible, "set_key")

    links = materialize(_links_within(docs, materialize(near, "jaccard-neighbourhoods"), n, percent), "jaccard-links")
    classes = connected_components(links)
    joined = sets.join(classes, sets["set_key"] == classes["node"], "left").withColumn(
        "component", F.coalesce("component", "set_key")
    )
    lowest = joined.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labelled = materialize(joined.join(lowest, "component").select("set_key", "copies", "component_id"), "jaccard-classes")
    rows = described.select("doc_id", "n_shingles", F.coalesce("set_key", F.xxhash64("doc_id")).alias("set_key"))
    found = left_join(rows, labelled, "set_key", "copies", described.count(), "doc_id")
    own = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return found.select("doc_id", "n_shingles", own.alias("component_id"))


def _links_within(docs: DataFrame, near: DataFrame, n: int, percent: int) -> DataFrame:
    """Links (a, b) between the set keys of each neighbourhood, enough to connect all linked ones.

    A neighbourhood of more than BLOCK_GRAMS n-grams is cut into blocks, and every
    pair of blocks is one region, so no task holds more than two blocks of it.
    """
    blocks = near.groupBy("component").agg(F.ceil(F.sum("size") / BLOCK_GRAMS).cast("int").alias("blocks"))
    members = near.join(blocks, "component").select("first_id", F.col("set_key").alias("own_key"), "component", "blocks")
    tasks = max(1, math.ceil((near.agg(F.sum("size")).first()[0] or 0) / (BLOCK_GRAMS / 4)))
    wanted = materialize(members, "jaccard-members")
    texts = likely_in(docs.select("doc_id", "text"), "doc_id", wanted.select("first_id"))
    texts = texts.join(wanted, F.col("doc_id").eqNullSafe(F.col("first_id")))

    def start() -> Callable:
        def compute(batch: list[str | None]) -> tuple[list, list]:
            grams, bounds = gram_sets(batch, n)
            own = [grams[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
            return [_set_key(x) if len(x) else None for x in own], [x.tobytes() for x in own]

        return compute

    # A row that only shares its id with the wanted document has another set.
    sets = (
        map_texts(texts, ["own_key", "component", "blocks"], "set_key long, grams binary", start)
        .filter("set_key = own_key")
        .withColumn("block", F.pmod("set_key", "blocks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("set_key", "grams", F.struct("component", F.least("block", "other"), F.greatest("block", "other")).alias("place"))
    )
    dealt = sets.withColumn("task", F.pmod(F.xxhash64("place"), F.lit(tasks)))
    return dealt.groupBy("task").applyInArrow(_join_task(percent), "a long, b long")


def drop_near_duplicates(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """One document of each component, the one with the smallest id, with all its columns.

    A row without an id can't be told from others without one, so it always stays.
    Rows that repeat both the id and the text of a kept one are one document.
    """
    found = link_components(docs, n, percent).groupBy("doc_id").agg(F.min("component_id").alias("kept_id"), F.count("*").alias("rows"))
    marked = materialize(found.filter("doc_id != kept_id or rows > 1"), "jaccard-dropped")
    # Only ids given several times need a look at their texts; all other rows pass or
    # go by their id alone, so their texts aren't shuffled for it.
    single = not_in(docs, "doc_id", marked.select("doc_id"))
    several = marked.filter("doc_id = kept_id").select("doc_id")
    repeated = likely_in(docs, "doc_id", several).join(several, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return single.select(docs.columns).unionByName(repeated.select(docs.columns))
