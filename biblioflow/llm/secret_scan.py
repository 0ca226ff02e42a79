"""Secrets in texts: an inverted index of trigrams picks the texts that each rule has to read.

A rule's regular expression is turned into a Boolean query over trigrams: any
of some alternatives, each a set of trigrams that a matching text must hold.
The index lists the texts that hold each of those trigrams; intersecting its
lists leaves few candidates, and only they are searched for the rule. A rule
without such trigrams, such as one for long hexadecimal numbers, reads every text.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from re import _parser as regex_tree

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biblioflow.llm.batches import written


@dataclass(frozen=True)
class SecretRule:
    """A kind of secret; a match counts if its group ``value`` has at least ``shortest`` characters.

    ``pattern`` must mean the same to Java and to Python. Matches are leftmost
    and don't overlap, those that are too short included.
    """

    kind: str
    pattern: str
    value: int = 0
    shortest: int = 1


#: Values given to a name that speaks of a secret, access keys, and long hexadecimal numbers.
GENERAL_RULES = (
    SecretRule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    SecretRule("access", "AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", "[0-9a-f]{24,}"),
)
#: Keys and tokens whose issuers give them a fixed beginning.
ISSUED_RULES = (
    SecretRule("private_key", "-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    SecretRule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    SecretRule("repository_token", "gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("chat_token", "xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("map_key", "AIza[A-Za-z0-9_-]{35}"),
    SecretRule("payment_key", "sk_live_[A-Za-z0-9]{16,}"),
)

#: Stands for text that the pattern leaves open.
_GAP = "\0"
#: A part of a pattern that spells more texts than this counts as open.
_MOST_ALTERNATIVES = 100


def _spelled(nodes) -> set[str]:
    """Every text that a part of a pattern can match, in lower case, with gaps for what it leaves open."""
    texts = {""}
    for kind, value in nodes:
        if kind is regex_tree.LITERAL:
            part = {chr(value).lower()}
        elif kind is regex_tree.SUBPATTERN:
            part = _spelled(value[-1])
        elif kind is regex_tree.BRANCH:
            part = set().union(*map(_spelled, value[1]))
        elif kind in (regex_tree.MAX_REPEAT, regex_tree.MIN_REPEAT):
            least, most, body = value
            once = _spelled(body)
            part = once if most == 1 else {text + _GAP for text in once}
            part = part if least else {""} | part
        else:
            part = {_GAP}
        texts = {a + b for a in texts for b in part}
        if len(texts) > _MOST_ALTERNATIVES:
            texts = {_GAP}
    return texts


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Alternative sets of lower-case trigrams, one of which every match holds whole; none if all texts must be read."""
    alternatives = {frozenset(run[i:i + 3] for run in text.split(_GAP) for i in range(len(run) - 2))
                    for text in _spelled(regex_tree.parse(pattern))}
    if frozenset() in alternatives:
        return []
    least = [a for a in alternatives if not any(b < a for b in alternatives)]
    return sorted(least, key=sorted)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, also where ``use`` needs it per element of an array."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def trigram_index(texts: DataFrame, trigrams: Sequence[str]) -> DataFrame:
    """Postings ``(trigram, key)`` of the given lower-case trigrams over ``texts`` (key, text)."""
    listed = F.array(*[F.lit(t) for t in sorted(trigrams)])
    held = _once(F.lower("text"), lambda text: F.filter(listed, lambda t: F.contains(text, t)))
    return texts.select("key", F.explode(held).alias("trigram")).select("trigram", "key")


def candidates(index: DataFrame, queries: dict[str, list[frozenset[str]]]) -> DataFrame:
    """``(key, kinds)``: texts that hold all trigrams of an alternative of each of ``kinds``."""
    wanted = index.sparkSession.createDataFrame(
        [(kind, number, len(alternative), trigram) for kind, query in queries.items()
         for number, alternative in enumerate(query) for trigram in sorted(alternative)],
        "kind string, alternative int, size int, trigram string")
    held = (index.join(F.broadcast(wanted), "trigram").groupBy("key", "kind", "alternative", "size")
            .agg(F.collect_set("trigram").alias("trigrams")).where(F.size("trigrams") == F.col("size")))
    return held.groupBy("key").agg(F.collect_set("kind").alias("kinds"))


def running_totals(values: Column) -> Column:
    """Each value plus all before it. Totals of blocks are summed apart, so that long arrays take little time."""
    block = 200
    last = lambda a: F.coalesce(F.get(a, F.size(a) - 1), F.lit(0))

    def totals(part: Column) -> Column:
        return F.reduce(part, F.array().cast("array<int>"), lambda done, v: F.concat(done, F.array(last(done) + v)))

    def in_blocks(all_values: Column) -> Column:
        numbers = F.sequence(F.lit(0), (F.size(all_values) / block).cast("int"))
        return F.transform(numbers, lambda b: totals(F.slice(all_values, b * block + 1, F.lit(block))))

    def joined(blocks: Column) -> Column:
        sums = F.transform(blocks, last)
        before = F.zip_with(totals(sums), sums, lambda total, own: total - own)
        return F.flatten(F.zip_with(blocks, before, lambda b, start: F.transform(b, lambda v: v + start)))

    return _once(_once(values, in_blocks), joined)


def _spans(text: Column, rule: SecretRule, place: int) -> Column:
    """Spans ``(start, place, kind, end)`` of a rule's matches, counted in code points."""
    matches = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.value))
    lengths = F.transform(matches, F.char_length)
    # One more text lies between the matches than there are matches; its entry is dropped with the short ones.
    ends = running_totals(F.zip_with(F.split(text, rule.pattern, -1), lengths,
                                     lambda before, m: F.char_length(before) + F.coalesce(m, F.lit(0))))
    found = F.filter(F.arrays_zip(ends.alias("end"), lengths.alias("length"), values.alias("value")),
                     lambda x: F.char_length(x["value"]) >= rule.shortest)
    return F.transform(found, lambda x: F.struct((x["end"] - x["length"]).alias("start"), F.lit(place).alias("place"),
                                                 F.lit(rule.kind).alias("kind"), x["end"].alias("end")))


def find_secrets(docs: DataFrame, rules: Sequence[SecretRule] = GENERAL_RULES + ISSUED_RULES) -> DataFrame:
    """``docs`` with ``secrets``, an array of ``(kind, start, end)`` by start, then by the order of ``rules``.

    ``docs`` has ``doc_id`` and ``text``. Offsets count code points, the end is
    exclusive. Null and empty texts have an empty array, repeated rows keep
    theirs, an empty table gives an empty one, and texts of any length are
    read whole. A column of ``docs`` called ``secrets`` is replaced; all others stay.
    """
    queries = {rule.kind: trigram_query(rule.pattern) for rule in rules}
    queries = {kind: query for kind, query in queries.items() if query}
    # The id keeps copies of one text apart, so that a crowd of them is no hot key.
    rows = docs.drop("secrets").select(F.struct("*").alias("document"), F.xxhash64("doc_id", "text").alias("key"))
    text = F.coalesce("document.text", F.lit(""))
    trigrams = {trigram for query in queries.values() for alternative in query for trigram in alternative}
    index = trigram_index(rows.select("key", text.alias("text")), sorted(trigrams))
    chosen = written(candidates(index, queries), "secret-candidates")

    def found(place: int, rule: SecretRule) -> Column:
        searched = F.array_contains("kinds", rule.kind) if rule.kind in queries else text.rlike(rule.pattern)
        return F.when(searched, _spans(text, rule, place))

    parts = F.filter(F.array(*[found(i, r) for i, r in enumerate(rules)]), lambda p: p.isNotNull())
    return rows.join(chosen, "key", "left").select("document.*", F.transform(
        F.array_sort(F.flatten(parts)),
        lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))).alias("secrets"))
