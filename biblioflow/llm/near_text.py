"""Near-duplicate texts by order MinHash.

A sketch samples the few five-word shingles with the smallest hashes, told
apart by occurrence, and keeps them in text order. Texts that agree in a
sketch share both wording and order, as small edits leave them. Candidates
are then aligned in full.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biblioflow.llm.batches import WordMemo, written
from biblioflow.llm.components import connected_components

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Two long texts with similarity 0.8 agree in one sketch with probability
#: 0.8 ** 4, so they miss all 20 about once in 30,000 times; texts of about ten
#: shingles do so about once in 3,000 times.
SKETCHES = 20
SHINGLES_PER_SKETCH = 4
#: Two texts with similarity 0.8 and at most this many shingles between them are
#: equal or differ by one shingle that only one of them has.
FEW_SHINGLES = 9
#: Texts of a bucket whose shingles meet in one task at a time.
BLOCK = 200
#: The same for parity maps, which are much smaller.
MAP_BLOCK = 2000


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    return (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53) ^ (x >> np.uint64(29))


def occurrence_shingles(words: np.ndarray) -> np.ndarray:
    """Hash of each shingle and of how often it has occurred before, in text order.

    A text of fewer than five words is one shingle.
    """
    k = min(SHINGLE_WORDS, len(words))
    if not k:
        return np.empty(0, np.uint64)
    n = len(words) - k + 1
    out = np.full(n, k, np.uint64)
    for i in range(k):
        out = mix(out + words[i:i + n])
    order = np.argsort(out, kind="stable")
    same = np.concatenate([[False], out[order][1:] == out[order][:-1]])
    if same.any():
        place = np.arange(n)
        seen = place - np.maximum.accumulate(np.where(same, 0, place))
        out[order] = mix(out[order] + seen.astype(np.uint64))
    return out


def order_sketches(shingles: np.ndarray) -> np.ndarray:
    """One code for each sketch of a text."""
    seeds = mix(np.arange(1, SKETCHES + 1, dtype=np.uint64))
    keys = mix(shingles[None, :] ^ seeds[:, None])
    picks = min(SHINGLES_PER_SKETCH, len(shingles))
    chosen = np.argpartition(keys, picks - 1, axis=1)[:, :picks]
    chosen.sort(axis=1)  # text order
    code = seeds.copy()
    for i in range(picks):
        code = mix(code + shingles[chosen[:, i]])
    return code


def short_codes(shingles: np.ndarray) -> np.ndarray:
    """Codes of a short text's whole shingle list and of the list without each one shingle.

    Short texts that differ by one shingle always share one of them.
    """
    n = len(shingles)
    if not 4 <= n <= FEW_SHINGLES:
        return np.empty(0, np.uint64)
    lists = [shingles] + [np.delete(shingles, i) for i in range(n) if n > 4]
    codes = np.array([len(x) + SKETCHES for x in lists], np.uint64)
    for k, own in enumerate(lists):
        for i in range(len(own)):
            codes[k:k + 1] = mix(codes[k:k + 1] + own[i:i + 1])
    return codes


def aligned_similarity(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> float:
    """Shingles that a banded alignment matches, over all shingles of both texts.

    Texts as similar as ``least`` can't shift a shingle out of the band. 0 if
    even the shared shingles in any order are too few.
    """
    common, at, to = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    if len(common) < least * (len(a) + len(b) - len(common)):
        return 0.0
    to = to[np.argsort(at)]
    at = np.sort(at)
    to = to[np.abs(at - to) <= math.ceil((len(a) + len(b)) * (1 - least) / (1 + least))]
    if (np.diff(to) > 0).all():
        matched = len(to)
    else:  # the longest chain that keeps the order
        tails: list[int] = []
        for x in to.tolist():
            i = bisect_left(tails, x)
            tails[i:i + 1] = [x]
        matched = len(tails)
    return matched / (len(a) + len(b) - matched)


def parity_map(shingles: np.ndarray) -> bytes:
    """For each slot, whether an odd number of shingles falls into it; 2 to 4 slots a shingle.

    A shingle that only one of two texts has changes one slot, so two maps
    never differ in more slots than the texts differ in shingles.
    """
    slots = 1 << max(8, (2 * len(shingles) - 1).bit_length())
    slot = ((shingles >> np.uint64(32)) & np.uint64(slots - 1)).astype(np.int64)
    return np.packbits((np.bincount(slot, minlength=slots) & 1).astype(np.uint8), bitorder="little").tobytes()


def folded(parity: np.ndarray, width: int) -> np.ndarray:
    """``parity`` as the map of the same text with fewer slots."""
    while len(parity) > width:
        parity = parity[:len(parity) // 2] ^ parity[len(parity) // 2:]
    return parity


def closest_partners(own: np.ndarray, side: np.ndarray, sizes: np.ndarray, maps: list[np.ndarray], least: float) -> np.ndarray:
    """For each text the place of the closest one that may be similar to it, or -1.

    Only texts of different classes (``own``) and sides count; those of side 2
    all meet. ``sizes`` are shingle counts in rising order. Texts of a
    similarity of ``least`` or more always pass, as their maps can't differ by
    more than their shingles.
    """
    apart_share = (1 - least) / (1 + least)
    ends = np.searchsorted(sizes, sizes / least * (1 + 1e-9), "right")
    widths = np.array([len(m) for m in maps])
    best, partner = np.full(len(maps), np.inf), np.full(len(maps), -1)
    for width in np.unique(widths):
        low, high = np.searchsorted(widths, [width, width + 1])
        stack = np.stack([folded(m, width) for m in maps[low:ends[high - 1]]])
        for i in range(low, high):
            others = slice(i + 1, ends[i])
            fits = (own[others] != own[i]) & ((side[i] == 2) | (side[others] != side[i]))
            j = np.flatnonzero(fits) + i + 1
            apart = np.bitwise_count(stack[j - low] ^ stack[i - low]).sum(axis=1)
            near = apart <= apart_share * (sizes[i] + sizes[j]) + 1e-9
            j, apart = j[near], apart[near]
            if len(j):
                if apart.min() < best[i]:
                    best[i], partner[i] = apart.min(), j[apart.argmin()]
                closer = apart < best[j]
                best[j[closer]], partner[j[closer]] = apart[closer], i
    return partner


class Shingler:
    """Shingles of whole texts; words are compared in lower case."""

    def __init__(self) -> None:
        self.memo, self.hashes = WordMemo(), np.empty(0, np.uint64)

    def __call__(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        if len(self.memo) >= self.memo.limit:
            self.__init__()
        at, sizes = self.memo.numbers((t or "").lower().split() for t in texts)
        fresh = [xxhash.xxh3_64_intdigest(w.encode("utf-8", "surrogatepass")) for w in self.memo.fresh]
        self.hashes, self.memo.fresh = np.concatenate([self.hashes, np.array(fresh, np.uint64)]), []
        words, stop = self.hashes[at], 0
        for n in sizes.tolist():
            yield occurrence_shingles(words[stop:stop + n])
            stop += n


def text_sketches(texts: DataFrame) -> DataFrame:
    """(content, codes) for ``texts`` (content, text); no codes for a text without words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler()
        for batch in batches:
            codes = [np.concatenate([order_sketches(s), short_codes(s)]).view(np.int64) if len(s) else []
                     for s in shingler(batch.column(1).to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(codes, pa.list_(pa.int64()))], names=["content", "codes"])

    return texts.mapInArrow(run, "content string, codes array<long>")


def text_shingles(texts: DataFrame) -> DataFrame:
    """(content, shingles, parity, size) for ``texts`` (content, text)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler()
        for batch in batches:
            data = [(s.tobytes(), parity_map(s), len(s)) for s in shingler(batch.column(1).to_pylist())]
            made = [pa.array([x[i] for x in data], kind) for i, kind in enumerate((pa.binary(), pa.binary(), pa.int32()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *made], names=["content", "shingles", "parity", "size"])

    return texts.mapInArrow(run, "content string, shingles binary, parity binary, size int")


def similar_pairs(pairs: DataFrame, shingles: DataFrame, least: float) -> DataFrame:
    """Classes (class_a, class_b) of the ``pairs`` (a, b, class_a, class_b) whose texts align well enough."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [aligned_similarity(np.frombuffer(x.as_py(), np.uint64), np.frombuffer(y.as_py(), np.uint64), least) >= least
                    for x, y in zip(batch.column("of_a"), batch.column("of_b"))]
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    for side in ("a", "b"):
        pairs = pairs.join(shingles.select(F.col("content").alias(side), F.col("shingles").alias("of_" + side)), side)
    return pairs.select("class_a", "class_b", "of_a", "of_b").mapInArrow(run, "class_a string, class_b string").distinct()


def united_classes(component: DataFrame, links: DataFrame) -> DataFrame:
    """``component`` with all classes united that any of the ``links`` (class_a, class_b) ties together."""
    united = connected_components(links.toDF("a", "b")).toDF("component", "joined")
    return component.join(united, "component", "left").select("content", F.coalesce("joined", "component").alias("component"))


def class_links(classes: list[str], shingles: list[np.ndarray], first: np.ndarray, second: np.ndarray, least: float) -> list[tuple[str, str]]:
    """Links that join the classes of similar texts, one of ``first`` and one of ``second`` (places in the lists)."""
    if len(first) > len(second):
        first, second = second, first
    own = np.unique(classes, return_inverse=True)[1]
    sizes = np.array([len(s) for s in shingles])
    distinct, at = np.unique(np.concatenate([shingles[j] for j in second]), return_inverse=True)
    starts = np.cumsum(sizes[second]) - sizes[second]
    links = []
    for i in first:
        if (own[second] == own[i]).all():
            continue
        place = np.minimum(np.searchsorted(distinct, shingles[i]), len(distinct) - 1)
        held = np.zeros(len(distinct), np.int32)
        held[place[distinct[place] == shingles[i]]] = 1
        common = np.add.reduceat(held[at], starts)
        for j in second[common >= least * (sizes[i] + sizes[second] - common)]:
            if own[i] != own[j] and aligned_similarity(shingles[i], shingles[j], least) >= least:
                links.append((classes[i], classes[j]))
                own[own == own[j]] = own[i]
    return links


def each_meeting(rows: DataFrame, meet: Callable[[pa.Table], pa.RecordBatch], schema: str) -> DataFrame:
    """What ``meet`` returns for the rows of each meeting; ``rows`` are sorted by it, their first column."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            keys = batch.column(0).to_numpy(zero_copy_only=False)
            cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
            for start, end in zip(cuts, cuts[1:]):
                if held and held[0].column(0)[0].as_py() != keys[start]:
                    yield meet(pa.Table.from_batches(held))
                    held = []
                held.append(batch.slice(start, end - start))
        if held:
            yield meet(pa.Table.from_batches(held))

    return rows.mapInArrow(run, schema)


def compare_blocks(placed: DataFrame, shingles: DataFrame, least: float) -> DataFrame:
    """Links (class_a, class_b) between all similar texts that share an open bucket."""
    def meet(table: pa.Table) -> pa.RecordBatch:
        side = table["side"].to_numpy()
        own = [np.frombuffer(s.as_py(), np.uint64) for s in table["shingles"]]
        first, second = np.flatnonzero(side != 1), np.flatnonzero(side != 0)
        links = class_links(table["component"].to_pylist(), own, first, second, least) if len(first) and len(second) else []
        return pa.RecordBatch.from_arrays([pa.array([x[i] for x in links], pa.string()) for i in (0, 1)], names=["class_a", "class_b"])

    rows = block_rows(placed, shingles.select("content", "shingles"), BLOCK).drop("code", "content")
    return each_meeting(rows, meet, "class_a string, class_b string").distinct()


def possible_partners(placed: DataFrame, shingles: DataFrame, least: float) -> DataFrame:
    """The closest text of another class for each text of an open bucket that may have a similar one there.

    Returns code, a, b, class_a, class_b, where ``a`` is the text. A text that
    is missing here for a code has no similar text of another class in that
    bucket.
    """
    names = ["code", "a", "b", "class_a", "class_b"]

    def meet(table: pa.Table) -> pa.RecordBatch:
        table = table.sort_by("size")
        own = table["component"].combine_chunks().dictionary_encode().indices.to_numpy()
        maps = [np.frombuffer(m.as_py(), np.uint64) for m in table["parity"]]
        partner = closest_partners(own, table["side"].to_numpy(), table["size"].to_numpy(), maps, least)
        a = table.take(np.flatnonzero(partner >= 0))
        b = table.take(partner[partner >= 0])
        found = [a["code"], a["content"], b["content"], a["component"], b["component"]]
        return pa.RecordBatch.from_arrays([c.combine_chunks() for c in found], names=names)

    rows = block_rows(placed, shingles.select("content", "parity", "size"), MAP_BLOCK)
    return each_meeting(rows, meet, "code long, a string, b string, class_a string, class_b string")


def open_buckets(members: DataFrame, component: DataFrame) -> DataFrame:
    """Texts in the buckets that hold several classes.

    Returns code, content, weight, component, main (size n and component of
    the bucket's largest class) and others (texts outside that class).
    """
    placed = members.join(component, "content")
    classes = placed.groupBy("code", "component").agg(F.count("*").alias("n"))
    buckets = classes.groupBy("code").agg(F.max(F.struct("n", "component")).alias("main"), F.sum("n").alias("size"))
    buckets = buckets.withColumn("others", F.col("size") - F.col("main.n")).where("others > 0").drop("size")
    return placed.join(buckets, "code")


def ordered_pairs(pairs: DataFrame) -> DataFrame:
    """Distinct ``pairs`` (a, b, class_a, class_b), whichever text comes first."""
    ends = [F.struct(F.col(c).alias("content"), F.col(k).alias("component")) for c, k in (("a", "class_a"), ("b", "class_b"))]
    pairs = pairs.select(F.least(*ends).alias("x"), F.greatest(*ends).alias("y")).distinct()
    return pairs.select(F.col("x.content").alias("a"), F.col("y.content").alias("b"),
                        F.col("x.component").alias("class_a"), F.col("y.component").alias("class_b"))


def hub_pairs(placed: DataFrame) -> DataFrame:
    """Pairs (a, b, class_a, class_b) of each text and the hub of its largest open bucket.

    The hub is the text that shares its codes with the most texts, as the
    original of many copies does. Once the bucket has a class of several
    texts, the hub is one outside of it.
    """
    free = placed.where("main.n = 1 or component != main.component")
    hubs = free.groupBy("code").agg(F.max(F.struct("weight", "content", "component")).alias("hub"))
    largest = placed.groupBy("content", "component").agg(F.max(F.struct(F.col("main.n") + F.col("others"), "code")).alias("bucket"))
    pairs = largest.select("content", "component", "bucket.code").join(hubs, "code").where("component != hub.component")
    return ordered_pairs(pairs.select(F.col("content").alias("a"), F.col("hub.content").alias("b"),
                                      F.col("component").alias("class_a"), F.col("hub.component").alias("class_b")))


def block_rows(placed: DataFrame, data: DataFrame, block: int) -> DataFrame:
    """Rows in which all texts of an open bucket meet that may differ in class, sorted by meeting.

    Returns meeting, side, code, component, content and the columns of
    ``data``. Side 0 meets side 1, and side 2 meets itself. The largest class
    is in blocks of its own, which only meet the others' blocks, so the work
    grows with the pairs that are still open.
    """
    others, main = F.ceil(F.col("others") / block).cast("int"), F.ceil(F.col("main.n") / block).cast("int")
    inside = F.col("component") == F.col("main.component")
    own = F.when(inside, others + F.pmod(F.xxhash64("content"), main)).otherwise(F.pmod(F.xxhash64("content"), others)).cast("int")
    met = F.explode(F.sequence(F.lit(0), F.when(inside, others).otherwise(others + main) - 1))
    rows = placed.select("code", "content", "component", own.alias("own"), met.alias("other"))
    side = F.when(F.col("own") == F.col("other"), 2).otherwise((F.col("own") > F.col("other")).cast("int"))
    meeting = F.xxhash64("code", F.least("own", "other"), F.greatest("own", "other"))
    rows = rows.select(meeting.alias("meeting"), side.alias("side"), "code", "component", "content").join(data, "content")
    parts = int(placed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.select("meeting", *[c for c in rows.columns if c != "meeting"])
    return rows.repartition(parts, "meeting").sortWithinPartitions("meeting")


def content_links(texts: DataFrame, least: float) -> DataFrame:
    """(content, component) of the texts that have a near duplicate.

    Texts with a common code meet in a bucket; linked texts count as one class.

    1. Each text is compared with the hub of its largest bucket, which settles
       most of a large group without its pairs. This is repeated while it finds
       links and some bucket has many texts outside its largest class.
    2. Small maps of the shingles tell which texts of a bucket can't be similar
       to any other class there; these leave it. The others are compared with
       the closest text of another class, until that links few of them.
    3. All texts that are still in a bucket with other classes are compared,
       block by block.
    """
    sketches = written(text_sketches(texts).groupBy("content").agg(F.first("codes").alias("codes")), "sketches")
    rows = sketches.select("content", F.explode("codes").alias("code"))
    shared = rows.groupBy("code").agg(F.count("*").alias("n")).where("n > 1")
    members = written(rows.join(shared, "code"), "buckets")
    weights = members.groupBy("content").agg(F.sum("n").alias("weight"))
    members = written(members.drop("n").join(weights, "content"), "members")
    involved = weights.select("content")
    shingles = written(text_shingles(texts.join(involved, "content", "left_semi")).dropDuplicates(["content"]), "shingles")
    component = involved.withColumn("component", F.col("content"))
    placed = written(open_buckets(members, component), "open-buckets")
    while True:
        found = written(similar_pairs(hub_pairs(placed), shingles, least), "links")
        if found.isEmpty():
            break
        component = written(united_classes(component, found), "classes")
        placed = written(open_buckets(members, component), "open-buckets")
        if placed.where(F.col("others") > MAP_BLOCK).isEmpty():
            break
    while True:
        partners = written(possible_partners(placed, shingles, least), "partners")
        found = written(similar_pairs(ordered_pairs(partners.drop("code")), shingles, least), "links")
        if not found.isEmpty():
            component = written(united_classes(component, found), "classes")
        still = partners.select("code", F.col("a").alias("content")).distinct()
        members = members.join(still, ["code", "content"], "left_semi")
        placed = written(open_buckets(members, component), "open-buckets")
        members = placed.select("code", "content", "weight")
        if found.count() * 100 <= partners.count():
            break
    return united_classes(component, written(compare_blocks(placed, shingles, least), "links"))


def group_near_duplicates(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """Classes of near-duplicate texts of ``docs`` (doc_id, text).

    Returns doc_id, class_id (the smallest doc_id of its class), kept (true for
    one row of each class) and content (a digest of the text). Equal texts are
    one class. A null text, or one without words, is a class of its own. Of
    rows that repeat doc_id and text, the first counts as kept.
    """
    named = docs.select("doc_id", F.md5(F.col("text").cast("binary")).alias("content"), "text")
    component = content_links(named.select("content", "text").where("text rlike '\\\\S'"), least)
    rows = named.select("doc_id", F.when(F.expr("text rlike '\\\\S'"), F.col("content")).alias("content"))
    rows = rows.groupBy("doc_id", "content").agg(F.count("*").alias("repeats"))
    rows = rows.join(component, "content", "left")
    rows = rows.withColumn("class", F.coalesce("component", "content"))
    # The smallest id, nulls last; equal ids by content.
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "content"))
    best = rows.where("class is not null").groupBy("class").agg(first.alias("first"))
    rows = rows.join(best, "class", "left")
    kept = F.col("class").isNull() | (F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("content") == F.col("first.content")))
    return rows.select("doc_id", F.when(F.col("class").isNull(), F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("class_id"),
                       kept.alias("kept"), "content", "repeats")


def drop_near_duplicates(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """``docs`` with one row of each class of near-duplicate texts, all columns kept.

    Rows with a null text, or one without words, all stay.
    """
    found = group_near_duplicates(docs, least).where("kept and content is not null").select("doc_id", "content", "repeats")
    worded = F.coalesce(F.expr("text rlike '\\\\S'"), F.lit(False))
    # In a struct, the columns of ``docs`` can have any names.
    own = docs.where(worded).select(F.struct("*").alias("document"), F.md5(F.col("text").cast("binary")).alias("digest"))
    own = own.join(found, (F.col("digest") == F.col("content")) & F.col("document.doc_id").eqNullSafe(F.col("doc_id")))
    once = own.where("repeats = 1").unionByName(own.where("repeats > 1").dropDuplicates(["digest"]))
    return once.select("document.*").unionByName(docs.where(~worded))
