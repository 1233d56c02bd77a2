"""Join documents whose sets of word n-grams are similar, without missing a pair.

A text becomes its set of distinct n-gram hashes. Equal sets are one *class*.
The join then works on classes:

1. *Groups.* An n-gram's hash puts it into one of ``g`` groups. Two sets of
   similarity ``t`` differ in at most ``a * (1 - t) / t`` members, ``a`` being
   the smaller size, so with more groups than that, at least one group has the
   same members in both. The hash of a group's members is thus a join key that
   no linked pair escapes, while sets that share a passage seldom share one. There
   are a quarter more groups than needed, so linked sets share many keys. Only
   classes that share as many with others go on to the next steps. To find them,
   keys travel as packed numbers, not as rows.
2. *Hubs.* In a few rounds, every class is compared with one class of another
   component that it shares a key with. Each round picks its hubs by another hash.
   This joins a family of near copies after a few comparisons for each. Pairs whose
   sizes or count vectors rule out a link are refused before their sets are fetched.
3. *Count-vector R-tree.* Where a key still spans several components, classes
   are points whose coordinates are the sizes of coarser groups. An R-tree over
   the points finds the pairs whose summed coordinate minima, an upper bound of
   the overlap, allow a link. Of many finer groups, each class keeps whether their
   sizes are odd; the groups in which two classes differ are nearly as many as their
   differing members, which refuses most pairs that don't link. At first, only as
   many pairs are proposed as could join the components of a block. Once these are
   compared, all that are left between separate components are.
4. *Verification.* Every proposed pair is compared set against set.
5. *Links.* Linked classes are always in one component, so comparing all sets of a
   component with each other finds every link. They are compared in blocks that
   return counts, as a family of near copies has far more links than members.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattshift.llm.components import connected_components
from wattshift.llm.scratch import broadcast_if_small, saved
from wattshift.llm.words import in_slices, mix, sequence_hashes, texts_of, window_hashes, word_hashes

COORDINATES = 128
PARITY_GROUPS = 2048
HUB_ROUNDS = 2
LEAF = 16
TILE = 1000
PROPOSING_ROUNDS = 1
PAIRS_AT_ONCE = 4096
COMPARED_SETS = 200
COMPARED_MEMBERS = 500_000
MEMBERS_AT_ONCE = 4096
DESCRIBED_AT_ONCE = 1000
KEY_BUCKETS = 256
LOW_HALF = 0xFFFFFFFF


def ngram_set(text: bytes, n: int) -> np.ndarray:
    """Sorted distinct hashes of a text's n-grams; a shorter text is one n-gram."""
    words = word_hashes(text, lower_case=True)
    if 0 < len(words) < n:
        return sequence_hashes(words, np.array([0]), np.array([len(words)]))
    return np.unique(window_hashes(words, n))


def count_vector(members: np.ndarray) -> np.ndarray:
    return np.bincount((members & np.uint64(COORDINATES - 1)).astype(np.int64), minlength=COORDINATES)


def parities(members: np.ndarray) -> np.ndarray:
    """Which of the finer groups have an odd number of members, as bits."""
    group = ((members >> np.uint64(8)) & np.uint64(PARITY_GROUPS - 1)).astype(np.int64)
    return np.packbits(np.bincount(group, minlength=PARITY_GROUPS) & 1)


def signature(members: np.ndarray) -> bytes:
    """Count vector and parities of a set."""
    return count_vector(members).astype("<i4").tobytes() + parities(members).tobytes()


def read_signatures(signatures: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Count vectors and parities, a row for each set."""
    rows = np.frombuffer(b"".join(signatures), np.uint8).reshape(-1, 4 * COORDINATES + PARITY_GROUPS // 8)
    return np.ascontiguousarray(rows[:, : 4 * COORDINATES]).view("<i4"), np.ascontiguousarray(rows[:, 4 * COORDINATES :]).view(np.uint64)


def most_overlap(a: np.ndarray, b: np.ndarray, sizes_a: np.ndarray, sizes_b: np.ndarray) -> np.ndarray:
    """The largest intersection that the parities of two sets allow: each group in
    which they differ has a member that only one of them has."""
    return (sizes_a + sizes_b - np.bitwise_count(a ^ b).sum(1, dtype=np.int64)) // 2


def set_id(members: np.ndarray) -> int:
    """Equal for equal sets."""
    return int((np.bitwise_xor.reduce(mix(members)) ^ mix(members + np.uint64(1)).sum()).view(np.int64))


class SizeBands:
    """Ranges of set sizes, each with its number of groups.

    A pair belongs to the band of its smaller set, so a set near the lower edge of
    its band also takes part in the bands below from which it can have partners.
    """

    GROWTH = 1.4

    def __init__(self, percent: int):
        self.percent = percent

    def bounds(self, size: int) -> list[int]:
        """First size of each band up to the one that holds ``size``, and of the next."""
        edges = [1]
        while edges[-1] <= size:
            edges.append(max(edges[-1] + 1, int(edges[-1] * self.GROWTH)))
        return edges

    def groups(self, largest: int) -> tuple[int, int]:
        """Groups of a band, and how many of them may be empty without mattering.

        One group more than there can be differences would do. The spare ones see
        to it that a pair agrees on many groups with members, so that empty groups need
        no key, unless a set has more empty groups than there are spare ones.
        """
        differences = largest * (100 - self.percent) // self.percent
        spare = 1 + differences // 4 if differences else 0
        return differences + 1 + spare, spare

    def _dealt(self, members: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """For each band that a set takes part in: its number, its spare groups, the group
        of every member, and which groups have any."""
        size = len(members)
        edges = self.bounds(size)
        for band in range(len(edges) - 2, -1, -1):
            largest = edges[band + 1] - 1
            if 100 * min(size, largest) < self.percent * size:
                break
            n_groups, spare = self.groups(largest)
            if n_groups == 1:
                break
            group = ((members >> np.uint64(16)) % np.uint64(n_groups)).astype(np.int64)
            yield band, spare, group, np.bincount(group, minlength=n_groups) > 0

    def keys(self, members: np.ndarray) -> np.ndarray:
        """The join keys of a set. Sets that only link with their equals have none."""
        found, mixed = [np.empty(0, np.uint64)], mix(members)
        for band, spare, group, filled in self._dealt(members):
            content = np.zeros(len(filled), np.uint64)
            np.add.at(content, group, mixed)
            if np.count_nonzero(~filled) > spare:
                filled[:] = True
            place = np.arange(len(filled), dtype=np.uint64) + np.uint64(band << 32)
            found.append(mix(content + mix(place))[filled])
        return np.concatenate(found)

    def least_shared(self, members: np.ndarray) -> int:
        """How many of its keys a set has in common with each one that it links with, at least."""
        spare = [1 + spare - np.count_nonzero(~filled) for _, spare, _, filled in self._dealt(members)]
        return max(1, min(spare, default=1))


def least_overlap(a, b, percent: int):
    """The smallest intersection of linked sets of sizes ``a`` and ``b``."""
    return -(-percent * (a + b) // (100 + percent))


def overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many members each set on the left has in common with each on the right."""
    sides = []
    for sets in (left, right):
        members, owners = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        order = np.argsort(members)
        sides.append((members[order], owners[order], len(sets)))
    common = np.intersect1d(sides[0][0], sides[1][0])
    found = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(common), MEMBERS_AT_ONCE):
        chosen = common[start : start + MEMBERS_AT_ONCE]
        tables = []
        for members, owners, n in sides:
            near = slice(np.searchsorted(members, chosen[0]), np.searchsorted(members, chosen[-1], "right"))
            place = np.searchsorted(chosen, members[near])
            is_common = chosen[place] == members[near]
            table = np.zeros((n, len(chosen)), np.float32)
            table[owners[near][is_common], place[is_common]] = 1
            tables.append(table)
        found += (tables[0] @ tables[1].T).astype(np.int64)
    return found


class CountTree:
    """A packed R-tree over count vectors that joins its points with each other.

    A leaf holds neighbours in the order of size and first coordinates, and is
    described by its largest coordinates and its smallest size.
    """

    def __init__(self, points: np.ndarray, sizes: np.ndarray):
        self.order = np.lexsort((points[:, 1], points[:, 0], sizes))
        self.points, self.sizes = points[self.order], sizes[self.order]
        self.starts = np.arange(0, len(points), LEAF)
        self.high = np.maximum.reduceat(self.points, self.starts)
        self.low = np.minimum.reduceat(self.sizes, self.starts)

    def pairs(self, percent: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions of every two points whose overlap may be large enough."""
        found = [np.empty((2, 0), np.int64)]
        for leaf, start in enumerate(self.starts):
            bound = np.minimum(self.high[leaf], self.high[leaf:]).sum(1)
            near = self.starts[leaf:][bound >= least_overlap(self.low[leaf], self.low[leaf:], percent)]
            others = (near[:, None] + np.arange(LEAF)).ravel()
            others = others[others < len(self.points)]
            own = np.arange(start, min(start + LEAF, len(self.points)))
            bound = np.minimum(self.points[own, None], self.points[others]).sum(2)
            enough = bound >= least_overlap(self.sizes[own, None], self.sizes[others], percent)
            left, right = np.nonzero(enough & (own[:, None] < others))
            found.append(np.stack([own[left], others[right]]))
        return tuple(self.order[np.concatenate(found, axis=1)])


def _describe(documents: DataFrame, n: int, bands: SizeBands) -> DataFrame:
    """``doc_id``, size and class of every document's set, and the ``least`` number of
    keys that it shares with a linked one."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, DESCRIBED_AT_ONCE):
            sets = [ngram_set(text, n) for text in texts_of(batch)]
            columns = [map(len, sets), map(set_id, sets), map(bands.least_shared, sets)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *[pa.array(list(column), pa.int64()) for column in columns]],
                ["doc_id", "size", "set_id", "least"],
            )

    return documents.select("doc_id", "text").mapInArrow(describe, "doc_id long, size long, set_id long, least long")


def _shared_keys(documents: DataFrame, n: int, bands: SizeBands) -> DataFrame:
    """How many keys the sets of each ``owner``, the lower half of a ``set_id``, share with others.

    A key and its owner are packed into one number. Half a key is enough to tell it from
    the others in its bucket; the few that are taken for equal only add to the counts.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, DESCRIBED_AT_ONCE):
            sets = {set_id(members): members for members in (ngram_set(text, n) for text in texts_of(batch))}
            keys = [bands.keys(members) for members in sets.values()]
            owners = np.repeat(np.array(list(sets), np.int64).view(np.uint64), list(map(len, keys)))
            keys = np.concatenate([np.empty(0, np.uint64), *keys])
            bucket = (keys & np.uint64(KEY_BUCKETS - 1)).astype(np.int16)
            order = np.argsort(bucket, kind="stable")
            packed = ((keys & ~np.uint64(LOW_HALF)) | (owners & np.uint64(LOW_HALF)))[order]
            names, starts = np.unique(bucket[order], return_index=True)
            parts = [part.tobytes() for part in np.split(packed, starts[1:])] if len(names) else []
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.int32()), pa.array(parts, pa.binary())], ["bucket", "packed"])

    def count(bucket: pd.DataFrame) -> pd.DataFrame:
        packed = np.unique(np.frombuffer(b"".join(bucket["packed"]), np.uint64))
        key = packed >> np.uint64(32)
        is_next = np.append(key[1:] == key[:-1], False)
        is_shared = is_next | np.roll(is_next, 1)
        owners, counts = np.unique(packed[is_shared] & np.uint64(LOW_HALF), return_counts=True)
        return pd.DataFrame({"owner": owners.astype(np.int64), "n_shared": counts})

    packed = documents.select("text").mapInArrow(pack, "bucket int, packed binary")
    counts = packed.groupBy("bucket").applyInPandas(count, "owner long, n_shared long")
    return counts.groupBy("owner").agg(F.sum("n_shared").alias("n_shared"))


def _members(documents: DataFrame, n: int, bands: SizeBands) -> DataFrame:
    """``doc_id``, the n-gram hashes of the given documents, their signatures and join keys."""

    def list_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, DESCRIBED_AT_ONCE):
            sets = [ngram_set(text, n) for text in texts_of(batch)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array([members.view(np.int64) for members in sets], pa.list_(pa.int64())),
                    pa.array(list(map(len, sets)), pa.int64()),
                    pa.array(list(map(signature, sets)), pa.binary()),
                    pa.array([bands.keys(members).view(np.int64) for members in sets], pa.list_(pa.int64())),
                ],
                ["doc_id", "members", "size", "counts", "keys"],
            )

    return documents.select("doc_id", "text").mapInArrow(
        list_members, "doc_id long, members array<long>, size long, counts binary, keys array<long>"
    )


def _allowed(pairs: DataFrame, signatures: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs ``a``, ``b`` whose sizes and count vectors allow a link."""
    sides = [signatures.select(F.col("rep").alias(s), F.col("size").alias(f"size_{s}"), F.col("counts").alias(f"counts_{s}")) for s in "ab"]
    ratio = 100 * F.least("size_a", "size_b") >= percent * F.greatest("size_a", "size_b")

    def allow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points, bits = zip(*[read_signatures(batch.column(f"counts_{s}").to_pylist()) for s in "ab"], strict=True)
            sizes = [batch.column(f"size_{s}").to_numpy() for s in "ab"]
            most = np.minimum(np.minimum(*points).sum(1), most_overlap(*bits, *sizes))
            is_allowed = most >= least_overlap(*sizes, percent)
            yield batch.select(["a", "b"]).filter(pa.array(is_allowed))

    known = pairs.join(sides[0], "a").join(sides[1], "b").where(ratio)
    return known.select("a", "b", "size_a", "size_b", "counts_a", "counts_b").mapInArrow(allow, "a long, b long")


def _linked(pairs: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs ``a``, ``b`` of documents whose sets are similar enough."""
    pairs = saved(pairs, "pairs")
    hubs = saved(pairs.select("b").distinct(), "hubs")
    own = members.withColumnsRenamed({"doc_id": "a", "members": "of_a"}).join(broadcast_if_small(pairs, 24), "a")
    others = members.withColumnsRenamed({"doc_id": "b", "members": "of_b"}).join(broadcast_if_small(hubs, 16), "b")
    overlap = F.size(F.array_intersect("of_a", "of_b"))
    union = F.size("of_a") + F.size("of_b") - overlap
    linked = own.join(others, "b").where(100 * overlap >= percent * union)
    return saved(linked.select("a", "b"), "linked")


def _with_components(shared: DataFrame, links: DataFrame | None) -> DataFrame:
    """Keys and their classes, with the component that the links so far give each."""
    if links is None:
        return shared.withColumn("component", F.col("rep"))
    components = connected_components(links).withColumnRenamed("node", "rep")
    return shared.join(components, "rep", "left").withColumn("component", F.coalesce("component", "rep"))


def _open_keys(known: DataFrame, *columns: Column) -> DataFrame:
    """Keys whose classes are in more than one component."""
    first, last = F.min("component").alias("first"), F.max("component").alias("last")
    return known.groupBy("key").agg(first, last, *columns).where("first <> last").drop("first", "last")


def _hub_pairs(known: DataFrame, seed: int) -> DataFrame:
    """Each class with one class of another component that it shares a key with."""

    def pick(*columns: str) -> Column:
        return F.min(F.struct(F.xxhash64(F.lit(seed), F.col(columns[0])).alias("order"), *columns))

    hubs = _open_keys(known, pick("rep", "component").alias("hub"))
    return (
        known.join(hubs, "key")
        .where("component <> hub.component")
        .select("rep", F.col("hub.rep").alias("b"))
        .groupBy("rep")
        .agg(pick("b").alias("hub"))
        .select(F.col("rep").alias("a"), F.col("hub.b").alias("b"))
    )


def _in_blocks(rows: DataFrame, loads: DataFrame) -> DataFrame:
    """Deal the rows of each ``key`` to blocks in which every two of them meet.

    ``loads`` has each key's ``load``, its rows measured in tiles. A key is cut into
    tiles, every two of which meet in a ``block`` of their own, so that none holds
    more than two. Blocks are many and often small, so they are put into as many
    ``bucket``s as there are tiles in all blocks. A row's ``tile`` is the same in
    each of its blocks; ``other`` is the one that it meets there.
    """
    loads = saved(loads.withColumn("tiles", F.floor("load") + 1), "loads")
    buckets = int(loads.agg(F.sum(F.col("load") * F.col("tiles"))).first()[0] or 0) + 1
    return (
        rows.join(broadcast_if_small(loads.select("key", "tiles"), 16), "key")
        .withColumn("tile", F.pmod(F.xxhash64("rep"), "tiles"))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)))
        .withColumn("block", F.xxhash64("key", F.least("tile", "other"), F.greatest("tile", "other")))
        .withColumn("bucket", F.pmod("block", F.lit(buckets)))
        .drop("key", "tiles")
    )


def _link_counts(classes: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """``rep`` and ``n_links``, the documents of other classes that a class links with.

    ``classes`` has ``rep``, ``component``, ``size`` and ``copies`` (documents) of
    every class that has a link.
    """
    load = F.greatest(F.count("*") / COMPARED_SETS, F.sum("size") / COMPARED_MEMBERS)
    rows = classes.withColumnRenamed("component", "key")
    blocks = _in_blocks(rows.drop("size"), rows.groupBy("key").agg(load.alias("load")))

    def count(bucket: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"rep": [], "n_links": []}, dtype="int64")]
        for _, block in bucket.drop_duplicates(["block", "rep"]).groupby("block", sort=False):
            is_first = (block["tile"] <= block["other"]).to_numpy()
            is_second = (block["tile"] >= block["other"]).to_numpy()
            left, right = block[is_first], block[is_second]
            if left.empty or right.empty:
                continue
            overlap = overlaps(list(left["members"]), list(right["members"]))
            sizes = [side["members"].map(len).to_numpy() for side in (left, right)]
            linked = 100 * overlap >= percent * (sizes[0][:, None] + sizes[1] - overlap)
            linked &= left["rep"].to_numpy()[:, None] != right["rep"].to_numpy()
            found.append(pd.DataFrame({"rep": left["rep"], "n_links": linked @ right["copies"].to_numpy()}))
            if not is_first.all():
                found.append(pd.DataFrame({"rep": right["rep"], "n_links": left["copies"].to_numpy() @ linked}))
        return pd.concat(found)

    return (
        blocks.join(members.withColumnRenamed("doc_id", "rep"), "rep")
        .groupBy("bucket")
        .applyInPandas(count, "rep long, n_links long")
        .groupBy("rep")
        .agg(F.sum("n_links").alias("n_links"))
    )


def close_pairs(signatures: list[bytes], sizes: np.ndarray, components: np.ndarray, percent: int, is_last: bool) -> np.ndarray:
    """Positions of sets in different components that may link, a row for each pair.

    Unless it ``is_last``, only pairs that join components are returned, the closest
    first: never more than there are sets.
    """
    points, bits = read_signatures(signatures)
    left, right = CountTree(points, sizes).pairs(percent)
    found, spare = [np.empty((0, 2), np.int64)], [np.empty(0, np.int64)]
    for start in range(0, len(left), PAIRS_AT_ONCE):
        a, b = left[start : start + PAIRS_AT_ONCE], right[start : start + PAIRS_AT_ONCE]
        apart = components[a] != components[b]
        a, b = a[apart], b[apart]
        room = most_overlap(bits[a], bits[b], sizes[a], sizes[b]) - least_overlap(sizes[a], sizes[b], percent)
        found.append(np.column_stack([a, b])[room >= 0])
        spare.append(room[room >= 0])
    pairs = np.concatenate(found)
    if is_last:
        return pairs
    names, place = np.unique(components, return_inverse=True)
    above, chosen = list(range(len(names))), []

    def top(node: int) -> int:
        while above[node] != node:
            above[node] = node = above[above[node]]
        return node

    for number in np.argsort(-np.concatenate(spare), kind="stable").tolist():
        a, b = (top(node) for node in place[pairs[number]].tolist())
        if a != b:
            above[a] = b
            chosen.append(number)
            if len(chosen) == len(names) - 1:
                break
    return pairs[chosen]


def _tree_pairs(crowded: DataFrame, percent: int, is_last: bool = True) -> DataFrame:
    """Pairs of classes in the same key, but not yet in the same component, that may link.

    ``crowded`` has ``key``, ``rep``, ``component``, ``size`` and ``counts``. Keys with the
    same classes are searched once.
    """
    keys = crowded.groupBy("key").agg(
        (F.count("*") / TILE).alias("load"), F.sum(F.xxhash64("rep").cast("decimal(38,0)")).alias("who")
    )
    blocks = _in_blocks(crowded, keys.dropDuplicates(["load", "who"]).drop("who"))

    def search(bucket: pd.DataFrame) -> pd.DataFrame:
        found = [np.empty((0, 2), np.int64)]
        for _, block in bucket.groupby("block", sort=False):
            reps, sizes, components = (block[c].to_numpy() for c in ("rep", "size", "component"))
            found.append(reps[close_pairs(list(block["counts"]), sizes, components, percent, is_last)])
        return pd.DataFrame(np.sort(np.concatenate(found), axis=1), columns=["a", "b"]).drop_duplicates()

    in_buckets = blocks.select("bucket", "block", "rep", "component", "size", "counts")
    return in_buckets.groupBy("bucket").applyInPandas(search, "a long, b long").distinct()


def similar_documents(documents: DataFrame, n: int = 5, percent: int = 80, count_links: bool = True) -> DataFrame:
    """Every document with its similar ones: how many there are, and their group.

    Texts are lower-cased (A-Z) and split at white space; a set holds the distinct
    runs of ``n`` words, or the whole text where it has fewer. Documents link when
    ``100 * intersection >= percent * union``. Returns ``doc_id``, ``n_shingles``
    (set size), ``component_id``, the smallest ``doc_id`` reachable by links, and
    ``n_links``, the number of other documents that it links with itself. Callers
    that need the groups alone can do without ``n_links``.
    A missing text, or one without words, has an empty set and no links.
    Repeated rows of one ``doc_id`` are repeated in the result, and count as others.
    """
    bands = SizeBands(percent)
    sets = saved(_describe(documents, n, bands), "sets")
    classes = saved(
        sets.where("size > 0")
        .groupBy("set_id", "size")
        .agg(F.min("doc_id").alias("rep"), F.count("*").alias("copies"), F.min("least").alias("least")),
        "classes",
    )
    owners = classes.withColumn("owner", F.col("set_id").bitwiseAND(F.lit(LOW_HALF)))
    compared = owners.join(_shared_keys(documents, n, bands), "owner").where("n_shared >= least")
    compared = saved(compared.select(F.col("rep").alias("doc_id")).distinct(), "compared")
    # Only classes that may have a link are ever compared, so only these get signatures.
    described = saved(_members(documents.join(broadcast_if_small(compared, 16), "doc_id"), n, bands), "members")
    keys = described.select(F.explode("keys").alias("key"), F.col("doc_id").alias("rep"))
    # Keys with the same classes lead to the same comparisons, so one of them is enough.
    who = F.sum(F.xxhash64("rep").cast("decimal(38,0)")).alias("who")
    spans = keys.groupBy("key").agg(F.min("rep").alias("a"), F.max("rep").alias("b"), F.count("*").alias("n"), who)
    spans = saved(spans.where("a <> b").groupBy("a", "b", "n", "who").agg(F.min("key").alias("key")).select("key"), "shared-keys")
    shared = saved(keys.join(broadcast_if_small(spans, 16), "key").distinct(), "shared")
    members = described.select("doc_id", "members")
    signatures = described.select(F.col("doc_id").alias("rep"), "size", "counts")

    links = None
    for seed in range(HUB_ROUNDS):
        pairs = _allowed(_hub_pairs(_with_components(shared, links), seed), signatures, percent)
        found = _linked(pairs, members, percent)
        links = found if links is None else links.union(found)
    for round_number in range(PROPOSING_ROUNDS + 1):
        known = _with_components(shared, links)
        crowded = known.join(_open_keys(known), "key").join(signatures, "rep")
        pairs = _tree_pairs(crowded, percent, is_last=round_number == PROPOSING_ROUNDS)
        links = links.union(_linked(pairs, members, percent))
    components = connected_components(links).withColumnRenamed("node", "rep")
    own = F.when(F.col("size") == 0, F.col("doc_id"))
    columns = ["doc_id", F.col("size").alias("n_shingles"), F.coalesce(own, "component", "rep").alias("component_id")]
    if count_links:
        linked = saved(components.join(classes.select("rep", "size", "copies"), "rep"), "linked-classes")
        components = saved(linked.select("rep", "component").join(_link_counts(linked, members, percent), "rep"), "components")
        columns.append((F.coalesce("n_links", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))).alias("n_links"))
    return (
        sets.select("doc_id", "size", "set_id")
        .join(classes.select("set_id", "size", "rep", "copies"), ["set_id", "size"], "left")
        .join(components, "rep", "left")
        .select(*columns)
    )
