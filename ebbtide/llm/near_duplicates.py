"""Groups of near-duplicate documents: an exact Jaccard join on word shingles, grouped by prefix.

Two similar sets must share shingles among their rarest ones, so each document is filed only under a prefix of its
shingles, the rarest first. Documents that share prefix shingles with the same leader are compared with it and fall into
groups. Then pairs of groups are filtered by the prefix shingles they share, and only the members of the pairs that
remain are compared, without those that share too few shingles with the other group as a whole. No link between documents
of different groups is missed, and pairs within a group are never listed.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from ebbtide.llm.codes import mix, pieces, word_hashes, words
from ebbtide.llm.components import components
from ebbtide.llm.tables import saved
from ebbtide.session import run_folder

WORDS = 5
PLACES = np.array([0x9FB21C651E98DF25, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB,
                   0x8EBC6AF09C88C6E3], np.uint64)  # odd 64-bit factors, one for each word of a shingle
SKETCH_BITS = 22  # shingles are counted in so many buckets (16 MB), whatever the corpus
FILTER_BITS = 24  # documents to compare are marked in so many bits (2 MB)
SEEN = 1 << 20  # sets remembered by a task to file equal ones once


def shingle_sets(texts) -> Iterator[tuple[int, np.ndarray]]:
    """Row and sorted hashes of the distinct shingles of each text: of five words, or of all if there are fewer."""
    row, held = -1, []
    for piece in pieces(texts):
        piece = piece.lowered()
        starts, ends, before = words(piece)
        hashes = word_hashes(piece, starts, ends)
        for owner, first, last in zip(piece.rows.tolist(), before[:-1].tolist(), before[1:].tolist(), strict=True):
            if owner != row and held:
                yield row, _shingles(held)
                held = []
            row = owner
            held.append(hashes[first:last])
    if held:
        yield row, _shingles(held)


def _shingles(parts: list[np.ndarray]) -> np.ndarray:
    hashes = parts[0] if len(parts) == 1 else np.concatenate(parts)
    size = min(len(hashes), WORDS)
    if not size:
        return hashes
    count = len(hashes) - size + 1
    sums = hashes[:count] * PLACES[0] + np.uint64(size)
    for i in range(1, size):
        sums += hashes[i:i + count] * PLACES[i]
    sums = mix(sums)
    sums.sort()
    return sums[np.append(True, sums[1:] != sums[:-1])]


def margin(size):
    """How many prefix shingles two similar sets share at least, if the smaller has this size."""
    return np.maximum(size // 20, 1)


def prefix_size(size: int) -> int:
    """Similar sets overlap in 80% of the larger one at least, so all but that, and the margin, must be filed."""
    return size - (4 * size + 4) // 5 + int(margin(size))


def _summaries(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Size and signature of each document's set; at the end a row with the shingles' count in each bucket."""
    counts = np.zeros(1 << SKETCH_BITS, np.uint32)
    for frame in frames:
        sizes, ones, others = (np.zeros(len(frame), np.int64) for _ in range(3))
        waiting, length = [], 0
        for row, found in shingle_sets(frame["text"]):
            sizes[row] = len(found)
            ones[row], others[row] = _signature(found)
            waiting.append(found >> np.uint64(64 - SKETCH_BITS))
            length += len(found)
            if length > 1 << 21:
                counts += np.bincount(np.concatenate(waiting).astype(np.int64), minlength=len(counts)).astype(np.uint32)
                waiting, length = [], 0
        if waiting:
            counts += np.bincount(np.concatenate(waiting).astype(np.int64), minlength=len(counts)).astype(np.uint32)
        yield pd.DataFrame({"doc": frame["doc_id"], "n": sizes, "s1": ones, "s2": others, "table": None})
    yield pd.DataFrame({"doc": [None], "n": [0], "s1": [0], "s2": [0], "table": [_packed(counts)]})


def _packed(table: np.ndarray) -> bytes:
    return zlib.compress(table.tobytes(), 1)


def _signature(found: np.ndarray) -> tuple[int, int]:
    with np.errstate(over="ignore"):
        return tuple(np.array([mix(found).sum(), mix(found ^ PLACES[0]).sum()], np.uint64).view(np.int64).tolist())


def _merged(tables: DataFrame, join: np.ufunc, size: int) -> np.ndarray:
    """One array out of the packed ones in the column table, in steps: neither the driver nor a task gets many."""
    def merge(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(size, np.uint32)
        for frame in frames:
            for table in frame["table"]:
                join(total, np.frombuffer(zlib.decompress(table), np.uint32), out=total)
        yield pd.DataFrame({"table": [_packed(total)]})

    parts = int(tables.count() ** 0.5) + 1
    merged = tables.repartition(parts).mapInPandas(merge, "table binary").repartition(4).mapInPandas(merge, "table binary")
    total = np.zeros(size, np.uint32)
    for row in merged.collect():
        join(total, np.frombuffer(zlib.decompress(row["table"]), np.uint32), out=total)
    return total


def _filing(counts: np.ndarray) -> Callable:
    """Prefix shingles of documents, as numbers that put shingles of rare buckets first, each with its place (spot)."""
    level = np.minimum(counts.astype(np.int64) * 512 // (int(counts.mean()) + 1), 2047).astype(np.uint16)

    def file(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: set = set()
        for frame in frames:
            ids = frame["doc_id"].to_numpy()
            keys, spots, docs, sizes = [], [], [], []
            for row, found in shingle_sets(frame["text"]):
                mark = _signature(found)
                if not len(found) or mark in seen:
                    continue
                if len(seen) >= SEEN:
                    seen.clear()
                seen.add(mark)
                common = level[found >> np.uint64(64 - SKETCH_BITS)].astype(np.uint64)
                ranked = common << np.uint64(52) | found >> np.uint64(12)
                taken = prefix_size(len(found))
                keys.append(np.sort(np.partition(ranked, taken - 1)[:taken]).view(np.int64))
                spots.append(np.arange(taken, dtype=np.int32))
                docs.append(ids[row])
                sizes.append(len(found))
            if keys:
                times = [len(part) for part in keys]
                yield pd.DataFrame({"key": np.concatenate(keys), "doc": np.repeat(np.array(docs, np.int64), times),
                                    "n": np.repeat(np.array(sizes, np.int32), times), "spot": np.concatenate(spots)})
    return file


def _shared(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Out of rows sorted by key and doc, those whose key has other rows, each with the first doc of its key."""
    held, told = None, True  # the row before: key, doc, n, spot, leader; and whether it has been returned
    for frame in frames:
        if frame.empty:
            continue
        rows = [frame[name].to_numpy() for name in ("key", "doc", "n", "spot")]
        if held:
            rows = [np.append(before, column) for before, column in zip(held, rows, strict=False)]
        keys, docs, sizes, spots = rows
        equal = keys[1:] == keys[:-1]
        starts = np.maximum.accumulate(np.where(np.append(True, ~equal), np.arange(len(keys)), 0))
        leaders = docs[starts]
        if held:
            leaders[keys == held[0]] = held[-1]
        common = np.append(False, equal) | np.append(equal, False)
        if held and told:
            common[0] = False
        held, told = (*(column[-1] for column in rows), leaders[-1]), bool(common[-1])
        yield pd.DataFrame({"key": keys[common], "doc": docs[common], "n": sizes[common], "spot": spots[common],
                            "leader": leaders[common]})


def _spots(docs: np.ndarray) -> np.ndarray:
    return mix(docs.astype(np.int64).view(np.uint64)) >> np.uint64(64 - FILTER_BITS)


def _marks(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    marked = np.zeros(1 << FILTER_BITS, bool)
    for frame in frames:
        marked[_spots(frame["doc"].to_numpy())] = True
    yield pd.DataFrame({"table": [_packed(np.packbits(marked).view(np.uint32))]})


def _sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """(doc, shingles) of the wanted documents and a few others, without shuffling any text."""
    packed = _merged(wanted.mapInPandas(_marks, "table binary"), np.bitwise_or, 1 << FILTER_BITS - 5)

    def collect(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        marked = np.unpackbits(packed.view(np.uint8)).astype(bool)
        for frame in frames:
            frame = frame[marked[_spots(frame["doc_id"].to_numpy())]]
            found = [shingles.tobytes() for _, shingles in shingle_sets(frame["text"])]
            yield pd.DataFrame({"doc": frame["doc_id"].to_numpy(), "shingles": found})
    return docs.mapInPandas(collect, "doc long, shingles binary")


@F.pandas_udf(BooleanType())
def _similar(ones: pd.Series, others: pd.Series) -> pd.Series:
    def similar(one: bytes, other: bytes) -> bool:
        a, b = np.frombuffer(one, np.uint64), np.frombuffer(other, np.uint64)
        both = np.concatenate([a, b])
        both.sort()
        common = int((both[1:] == both[:-1]).sum())
        return 100 * common >= 80 * (len(a) + len(b) - common)
    return pd.Series([similar(one, other) for one, other in zip(ones, others, strict=True)], dtype=bool)


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    one = sets.select(F.col("doc").alias("a"), F.col("shingles").alias("one"))
    other = sets.select(F.col("doc").alias("b"), F.col("shingles").alias("other"))
    return pairs.join(one, "a").join(other, "b").where(_similar("one", "other")).select("a", "b")


def _rest(size: Column) -> Column:
    """How many shingles of a set are not filed."""
    return F.floor((4 * size + 4) / 5) - F.greatest(F.floor(size / 20), F.lit(1))


def _needed(one: Column, other: Column) -> Column:
    """How many filed shingles similar sets of these sizes have in common at least."""
    return F.floor((4 * (one + other) + 8) / 9) - F.greatest(_rest(one), _rest(other))


def _near_groups(filed: DataFrame) -> DataFrame:
    """Pairs (g, h) of groups that may hold similar documents; g has no fewer filed shingles than h.

    The first shingle that similar sets share has all their common ones behind it, so it stands near the front in both.
    """
    groups = filed.groupBy("key", "group").agg(F.min("n").alias("least"), F.max("n").alias("most"),
                                               F.max(F.col("n") - F.col("spot")).alias("behind"))
    groups = groups.where(5 * F.col("behind") >= 4 * F.col("least"))
    one, other = groups.alias("one"), groups.alias("other")
    close = (5 * F.col("one.most") >= 4 * F.col("other.least")) & (5 * F.col("other.most") >= 4 * F.col("one.least"))
    ahead = 9 * F.least("one.behind", "other.behind") >= 4 * (F.col("one.least") + F.col("other.least"))
    near = (one.join(other, (F.col("one.key") == F.col("other.key")) & (F.col("one.group") < F.col("other.group"))
                     & close & ahead)
            .select(F.col("one.group").alias("g"), F.col("other.group").alias("h")).distinct())
    size = filed.groupBy("group").agg(F.count("*").alias("rows"))
    g, h = (size.select(F.col("group").alias(name), F.struct("rows", "group").alias(f"size_{name}")) for name in "gh")
    ordered = near.join(g, "g").join(h, "h")
    return ordered.select(F.greatest("size_g", "size_h")["group"].alias("g"), F.least("size_g", "size_h")["group"].alias("h"))


def _within_reach(filed: DataFrame, near: DataFrame, folder: str) -> DataFrame:
    """(g, doc): documents of the groups h that may be similar to one of the group g, for the pairs (g, h) in near.

    A document shares with one of g at most the shingles common in g, and those rare in g that the other one has and h knows.
    Both are counted for a document and a whole group, so a large group is not compared member by member with each
    document that resembles it.
    """
    size = filed.groupBy("group").agg(F.countDistinct("doc").alias("docs"))
    keys = filed.groupBy("group", "key").agg(F.count("*").alias("holders")).join(size, "group")
    g = keys.select(F.col("group").alias("g"), "key", (2 * F.col("holders") > F.col("docs")).alias("common"))
    h = keys.select(F.col("group").alias("h"), "key")
    both = saved(near.join(h, "h").join(g, ["g", "key"]), folder, "common-keys")

    theirs = filed.select("key", F.col("group").alias("h"), "doc", "n")
    theirs = both.join(theirs, ["h", "key"]).groupBy("g", "h", "doc", "n").agg(F.count_if("common").alias("common"))
    own = filed.select("key", F.col("group").alias("g"), F.col("doc").alias("member"), F.col("n").alias("size"))
    rare = both.where(~F.col("common")).join(own, ["g", "key"])
    rare = rare.groupBy("g", "h", "member", "size").agg(F.count("*").alias("rare"))
    rare = rare.groupBy("g", "h", "size").agg(F.max("rare").alias("rare"))
    reach = theirs.join(own.select("g", "size").distinct(), "g").join(rare, ["g", "h", "size"], "left")
    most = F.col("common") + F.coalesce("rare", F.lit(0))
    similar = (5 * F.col("n") >= 4 * F.col("size")) & (5 * F.col("size") >= 4 * F.col("n"))
    return reach.where(similar & (most >= _needed(F.col("n"), F.col("size")))).select("g", "doc").distinct()


def _common_keys(filed: DataFrame, near: DataFrame, folder: str) -> DataFrame:
    """(one_a, na, one_b, nb) for each filed shingle that documents of near groups share, if one is within reach of the other's group."""
    reach = _within_reach(filed, near, folder)
    first = filed.select("key", F.col("doc").alias("one_a"), F.col("n").alias("na"), F.col("group").alias("g"))
    second = filed.select("key", "doc", F.col("n").alias("nb")).join(reach, "doc").withColumnRenamed("doc", "one_b")
    return second.join(first, ["key", "g"]).select("one_a", "na", "one_b", "nb")


def _open_pairs(filed: DataFrame, folder: str) -> DataFrame:
    """Pairs (a, b) of documents in different groups that may be similar, from filed (key, doc, n, spot, group)."""
    mixed = filed.groupBy("key").agg(F.min("group").alias("low"), F.max("group").alias("high"))
    filed = filed.join(mixed.where(F.col("low") < F.col("high")).select("key"), "key")
    near = _near_groups(filed)
    # Documents of a group with equal size and filed shingles have equal counts with any other, so one stands for all of them.
    alike = filed.groupBy("group", "n", "doc").agg(F.xxhash64(F.sort_array(F.collect_list("key"))).alias("prefix"))
    stands = alike.groupBy("group", "n", "prefix").agg(F.min("doc").alias("one"))
    members = alike.join(stands, ["group", "n", "prefix"]).select("doc", "one")
    standing = saved(filed.join(stands.select(F.col("one").alias("doc")).distinct(), "doc"), folder, "standing")
    pairs = (_common_keys(standing, near, folder).groupBy("one_a", "one_b", "na", "nb").agg(F.count("*").alias("keys"))
             .where(F.col("keys") >= _needed(F.col("na"), F.col("nb"))))
    a, b = (members.select(F.col("one").alias(f"one_{name}"), F.col("doc").alias(name)) for name in "ab")
    return pairs.join(a, "one_a").join(b, "one_b").select("a", "b")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id of every row of docs (doc_id long, text).

    Texts are cut into words at white space, A-Z lowered. Two documents are linked if their sets of five-word shingles have a
    Jaccard similarity of at least 0.8; component_id is the smallest doc_id that links lead to. A text of fewer words is
    one shingle; a null text or one without words has none and no link. A row without a doc_id has no links and a null
    component. Rows of equal doc_id are one document for links.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "near-duplicates")
    docs = docs.select("doc_id", "text")
    named = docs.where(F.col("doc_id").isNotNull())
    passed = saved(docs.mapInPandas(_summaries, "doc long, n long, s1 long, s2 long, table binary"), folder, "summaries")
    counts = _merged(passed.where(F.col("table").isNotNull()).select("table"), np.add, 1 << SKETCH_BITS)
    rows = passed.where(F.col("table").isNull()).select("doc", "n", "s1", "s2")
    copies = rows.where(F.col("n") > 0).groupBy("n", "s1", "s2").agg(F.min("doc").alias("first"))
    rows = saved(rows.join(copies, ["n", "s1", "s2"], "left").select("doc", "n", F.coalesce("first", "doc").alias("first")),
                 folder, "rows")

    filed = named.mapInPandas(_filing(counts), "key long, doc long, n int, spot int").repartition("key").sortWithinPartitions("key", "doc")
    filed = saved(filed.mapInPandas(_shared, "key long, doc long, n int, spot int, leader long"), folder, "filed")
    led = filed.where(F.col("doc") != F.col("leader")).groupBy("doc", "leader").agg(F.count("*").alias("keys"))
    led = led.groupBy("doc").agg(F.max_by("leader", F.struct("keys", -F.col("leader"))).alias("leader"))
    led = saved(led.select(F.col("doc").alias("a"), F.col("leader").alias("b")), folder, "led")
    enough = filed.groupBy("doc").agg(F.count("*").alias("keys"), F.first("n").alias("n"))
    enough = enough.where(F.col("keys") >= F.floor(F.col("n") / 20)).select("doc")
    sets = saved(_sets(named, enough), folder, "sets")
    links = saved(_verified(led, sets), folder, "leader-links")

    first_of = rows.where(F.col("doc").isNotNull()).groupBy("doc").agg(F.min("first").alias("first"))
    links = _between_firsts(links, first_of)
    groups = components(links, f"{folder}/groups")
    member = first_of.join(groups, F.col("first") == F.col("node"), "left").select(
        "doc", F.coalesce("component", "first").alias("group"))
    open_pairs = saved(_open_pairs(saved(filed.join(enough, "doc").join(member, "doc").select("key", "doc", "n", "spot", "group"),
                                         folder, "grouped"), folder), folder, "open-pairs")
    found = _between_firsts(_verified(open_pairs, sets), first_of)
    whole = components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).union(found), f"{folder}/all")
    return rows.join(whole, F.col("first") == F.col("node"), "left").select(
        F.col("doc").alias("doc_id"), F.col("n").alias("n_shingles"), F.coalesce("component", "first").alias("component_id"))


def _between_firsts(links: DataFrame, first_of: DataFrame) -> DataFrame:
    """Links with each document replaced by the first of its exact copies."""
    a, b = (first_of.select(F.col("doc").alias(name), F.col("first").alias(f"first_{name}")) for name in "ab")
    return links.join(a, "a").join(b, "b").select(F.col("first_a").alias("a"), F.col("first_b").alias("b"))
