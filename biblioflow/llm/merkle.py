"""Document fingerprints: Merkle trees over segments, paragraphs and sections.

Equal roots mean equal texts. Where roots differ, the branches that differ
lead to the edited places, and the share of equal leaves says how much of the
text is the same.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: A word ends a segment if its length and last letter add up to a multiple of
#: this, so that the cuts depend on the text near them and survive edits elsewhere.
CUT = 4
#: A paragraph ends a section if the first byte of its digest is a multiple of this.
PARAGRAPHS_PER_SECTION = 8
_WORD = re.compile(r"\S+\s*|\s+")


def _digest(data: bytes) -> bytes:
    return blake2b(data, digest_size=16).digest()


def segments(paragraph: str) -> list[str]:
    """A paragraph cut behind some of its words, wherever they occur. Put together, the segments are the paragraph."""
    words, out, start = _WORD.findall(paragraph), [], 0
    for end, word in enumerate(words, 1):
        bare = word.rstrip()
        if bare and (len(bare) + ord(bare[-1])) % CUT == 0:
            out.append("".join(words[start:end]))
            start = end
    return [*out, "".join(words[start:])] if start < len(words) else out


def fingerprint(text: str) -> str:
    """Root, sections, paragraphs and leaves of a text's tree.

    ``root|section:paragraph.leaf.leaf,paragraph...;section...``: each node is
    the digest of the nodes right below it, and a leaf that of its segment.
    All digests have 128 bits when the node above is made; of sections and
    paragraphs 64 bits are written down, and of leaves 32.
    """
    sections: list[bytes] = []
    written: list[str] = []
    nodes: list[bytes] = []
    paragraphs: list[str] = []

    def close() -> None:
        sections.append(_digest(b"".join(nodes)))
        written.append(sections[-1].hex()[:16] + ":" + ",".join(paragraphs))
        nodes.clear()
        paragraphs.clear()

    for line in text.splitlines(keepends=True):
        leaves = [_digest(s.encode("utf-8", "surrogatepass")) for s in segments(line)]
        nodes.append(_digest(b"".join(leaves)))
        paragraphs.append(".".join([nodes[-1].hex()[:16], *(leaf.hex()[:8] for leaf in leaves)]))
        if nodes[-1][0] % PARAGRAPHS_PER_SECTION == 0:
            close()
    if nodes:
        close()
    return _digest(b"".join(sections)).hex() + "|" + ";".join(written)


def _paragraphs(print_: str) -> list[list[str]]:
    """(paragraph, leaf, leaf, ...) of each paragraph."""
    body = print_.partition("|")[2]
    return [p.split(".") for s in body.split(";") if s for p in s.partition(":")[2].split(",")]


def likeness(a: str, b: str) -> float:
    """Share of leaves that two fingerprints have in common, 0 to 1.

    Compares the trees from the root down and opens only the branches that the
    other tree lacks. 1 only for equal texts; two empty texts are equal.
    """
    if a[:32] == b[:32]:
        return 1.0
    same, left, right = 0, [a], [b]
    # What parts a node from those below it, and these from each other. A node is written with all that lies below.
    for below, between in ("|;", ":,", ".."):
        x, y = (Counter(n for node in nodes for n in node.partition(below)[2].split(between) if n) for nodes in (left, right))
        shared = x & y
        same += shared.total() if below == "." else sum(node.count(".") * n for node, n in shared.items())
        left, right = list((x - shared).elements()), list((y - shared).elements())
    return min(2 * same / max(1, a.count(".") + b.count(".")), 1 - 1e-9)


def edited_paragraphs(a: str, b: str) -> list[int]:
    """Numbers of the paragraphs of ``a`` that ``b`` does not have."""
    left = Counter(p[0] for p in _paragraphs(b))
    out = []
    for i, (node, *_) in enumerate(_paragraphs(a)):
        left[node] -= 1
        if left[node] < 0:
            out.append(i)
    return out


def with_next_text(docs: DataFrame, run, schema: str) -> DataFrame:
    """``run`` over (doc_id, text, next text) in descending doc_id order.

    The row after the last is the first. Equal ids follow by text, null ids
    come last, and null texts count as empty. Text crosses the network once:
    every range of ids is one sorted partition, which also gets the first row
    of the range behind it.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    edges = docs.select(F.percentile_approx("doc_id", [i / parts for i in range(1, parts)], 100_000)).first()[0] if parts > 1 else None
    edges = sorted(set(edges or []), reverse=True)
    # Range 0 has the largest ids; ids equal to an edge stay together.
    number = F.lit(len(edges)) - F.size(F.filter(F.array(*[F.lit(e) for e in edges]).cast("array<double>"), lambda e: e < F.col("doc_id"))) if edges else F.lit(0)
    docs = docs.withColumn("range", F.coalesce(number, F.lit(len(edges))).cast("int"))
    order = F.struct(F.col("doc_id").isNotNull().alias("known"), "doc_id", "text")
    heads = docs.groupBy("range").agg(F.max(order).alias("head"))
    # One row per range; the window puts each head with the range before it.
    everywhere = Window.orderBy("range")
    last = F.max("range").over(Window.partitionBy())
    heads = heads.select(F.coalesce(F.lag("range").over(everywhere), last).alias("range"),
                         "head.doc_id", "head.text", F.lit(1).alias("is_head"))
    both = docs.withColumn("is_head", F.lit(0)).unionByName(heads)
    by_range = both.repartitionById(max(1, len(edges) + 1), "range")
    ordered = by_range.sortWithinPartitions("range", "is_head", F.col("doc_id").desc_nulls_last(), F.col("text").desc())
    return ordered.select("doc_id", "text", "is_head").mapInArrow(run, schema)


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of ``docs`` (doc_id, text) and of texts with a replaced end.

    The second half of each text gives way to the beginning of the next
    document in descending order of doc_id, as when a page is overwritten
    halfway. Returns doc_id, n_chars, edited, fingerprint, edited_fingerprint,
    near_edited and near_next: the likeness to the edited text and to the next
    document. The only row of a table is its own next document.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "n_chars", "edited", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
        kinds = [None, pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
        waiting = None
        for batch in batches:
            out = []
            kinds[0] = batch.schema.field("doc_id").type
            for doc_id, text, is_head in zip(*(c.to_pylist() for c in batch.columns)):
                own = fingerprint(text)
                if waiting:
                    before, before_text, before_own = waiting
                    n = len(before_text)
                    edited = before_text[:n - n // 2] + text[:n // 2]
                    changed = fingerprint(edited)
                    out.append((before, n, edited, before_own, changed, likeness(before_own, changed), likeness(before_own, own)))
                waiting = None if is_head else (doc_id, text, own)
            columns = list(zip(*out)) or [()] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return with_next_text(docs, run, f"doc_id {kind}, n_chars long, edited string, fingerprint string, "
                                     "edited_fingerprint string, near_edited double, near_next double")
