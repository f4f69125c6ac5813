"""Secret scan: fixed patterns, plus character Markov models for secrets without one.

Three patterns find assigned passwords and keys, access key ids and long hex
strings. Other long tokens are judged by two first-order Markov models over
characters, one of random strings and one of ordinary identifiers: a token is
reported when the log-likelihood ratio of the two exceeds a margin. The models
are character-pair counts over labelled samples, beside fixed shares for every
alphabet that secrets use and for the usual styles of identifiers, rulers, numbers and
UUIDs: what a corpus happens to hold, such as hex keys and prose alone, doesn't decide
what is found.

Everything is Spark SQL on single rows: no shuffle, no Python, and work that
stays close to linear in the length of a text. Null and empty texts hold no
spans. Spans count code points; the end is exclusive.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quillstack.llm.common import read_table
from quillstack.llm.identifier_words import WORDS

MARK = "[SECRET]"

#: Characters the Markov models tell apart; any other counts as one further state.
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
_STATES = len(ALPHABET) + 1

#: Alphabets of random strings: base62, base64, base32 and hex.
SECRET_ALPHABETS = (ALPHABET[:62], ALPHABET[:64], ALPHABET[:26] + "234567", "0123456789abcdef")

#: Pairs that each of these alphabets counts for, and random samples at most.
_SHARE = 50_000.0

#: How many observations the frequency of a single character counts for in a pair's.
_LEAN = 5.0

_BLOCK = 256


@dataclass(frozen=True)
class Kind:
    """One kind of span: every match of ``pattern`` whose secret part passes ``accept``.

    ``group`` is the secret part; it must end where the match ends.
    """

    name: str
    pattern: str
    group: int
    accept: Callable[[Column], Column]


ASSIGN = Kind(
    "assign",
    r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    2, lambda value: F.length(value) >= 12,
)
ACCESS = Kind("access", "AKIA[A-Z0-9]{14,}", 0, lambda value: F.lit(True))
HEX = Kind("hex", "[0-9a-f]{16,}", 0, lambda value: F.lit(True))
BASE = (ASSIGN, ACCESS, HEX)
LONG_TOKEN = "[A-Za-z0-9+/_=-]{20,}"
#: A run of characters as in secrets, or a value after a sign as in assignments. No span or sample stands in a text without one.
LONG_RUN = "[A-Za-z0-9+/_=-]{16}"
VALUE = r"""[:=]\x20*["']?[A-Za-z0-9+/_.=-]{12}"""
#: Words joined as in identifiers. It never goes back over what it has matched: going
#: back needs a stack as deep as the token is long.
PLAIN_WORDS = r"\b(?:[-_/]?+[A-Za-z][a-z]++)++\b"


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed a single time however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def may_hold_secrets(text: Column) -> Column:
    """Whether ``text`` is worth a closer look. Most texts aren't, and the first patterns are cheap."""
    return text.rlike(VALUE) | (text.rlike(r"\S{16}") & text.rlike(LONG_RUN))


def _sums_before(values: Column, start: Column) -> Column:
    return F.aggregate(
        values,
        F.struct(start.cast("long").alias("total"), F.array().cast("array<bigint>").alias("seen")),
        lambda acc, v: F.struct((acc["total"] + v).alias("total"), F.concat(acc["seen"], F.array(acc["total"])).alias("seen")),
        lambda acc: acc["seen"],
    )


def running_starts(lengths: Column) -> Column:
    """For an array of lengths, the sum of all earlier ones at each place.

    Appending to an array copies it, so the sums are built in blocks: the cost
    doesn't grow with the square of the number of matches in a text.
    """

    def summed(blocks: Column) -> Column:
        totals = F.transform(blocks, lambda b: F.aggregate(b, F.lit(0).cast("long"), lambda a, v: a + v))
        return F.flatten(F.zip_with(blocks, _sums_before(totals, F.lit(0)), _sums_before))

    def starts(lengths: Column) -> Column:
        blocks = F.transform(
            F.sequence(F.lit(0), F.floor((F.size(lengths) - 1) / _BLOCK).cast("int")),
            lambda i: F.slice(lengths, i * _BLOCK + 1, _BLOCK),
        )
        return F.when(F.size(lengths) > 0, once(blocks, summed)).otherwise(F.array().cast("array<bigint>"))

    return once(lengths, starts)


def _pieces(text: Column, kind: Kind) -> Column:
    """Per match: the text before it (since the last one), the match, its secret
    part, whether it is accepted. One last entry has the text after all matches."""
    found = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    secret = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(kind.group)) if kind.group else found
    return F.transform(
        F.arrays_zip(F.split(text, kind.pattern, -1).alias("gap"), found.alias("found"), secret.alias("secret")),
        lambda p: F.struct(
            p["gap"].alias("gap"), F.coalesce(p["found"], F.lit("")).alias("found"), F.coalesce(p["secret"], F.lit("")).alias("secret"),
            (p["found"].isNotNull() & kind.accept(p["secret"])).alias("accepted"),
        ),
    )


def spans(text: Column, kind: Kind) -> Column:
    """Array of (start, rank of the kind, kind, end) for the accepted matches, in order."""

    def placed(pieces: Column) -> Column:
        starts = running_starts(F.transform(pieces, lambda p: F.length(p["gap"]) + F.length(p["found"])))
        return F.zip_with(pieces, starts, lambda p, s: F.when(p["accepted"], F.struct(
            (s + F.length(p["gap"])).alias("start"), F.lit([k.name for k in BASE].index(kind.name) if kind in BASE else len(BASE)).alias("rank"),
            F.lit(kind.name).alias("kind"), (s + F.length(p["gap"]) + F.length(p["found"])).alias("end"),
        )))

    none = F.array().cast("array<struct<start:bigint,rank:int,kind:string,end:bigint>>")
    return once(text, lambda t: F.when(
        t.rlike(kind.pattern), F.filter(once(_pieces(t, kind), placed), lambda s: s.isNotNull())
    ).otherwise(none))


def replaced(text: Column, kind: Kind, new: Callable[[Column], Column]) -> Column:
    """``text`` with ``new(secret part)`` in place of each accepted secret part."""

    def joined(text: Column) -> Column:
        return F.array_join(F.transform(_pieces(text, kind), lambda p: F.concat(
            p["gap"],
            F.when(p["accepted"], F.concat(p["found"].substr(F.lit(1), F.length(p["found"]) - F.length(p["secret"])), new(p["secret"]))).otherwise(p["found"]),
        )), "")

    return once(text, lambda t: F.when(t.rlike(kind.pattern), joined(t)).otherwise(t))


def _letters(token: Column) -> Column:
    """Each character's place in the alphabet, from 1; 0 for any other."""
    return F.transform(F.filter(F.split(token, ""), lambda c: c != ""), lambda c: F.instr(F.lit(ALPHABET), c))


def _random_pairs(alphabet: str) -> list[float]:
    """Expected pair counts of random strings of 32 characters, ``_SHARE`` in all."""
    states = [ALPHABET.index(c) + 1 for c in alphabet]
    pairs = [0.0] * _STATES**2
    for c in states:
        pairs[c] = _SHARE / 32 / len(states)
        for last in states:
            pairs[last * _STATES + c] = _SHARE * 31 / 32 / len(states) ** 2
    return pairs


def _identifiers() -> Iterator[str]:
    """Three words each, in the usual styles; some end in a number."""
    n = len(WORDS)
    for i in range(n):
        words = [WORDS[(i + k * n // 3) % n] for k in range(3)]
        capitals = [w.capitalize() for w in words]
        numbered = words if i % 4 else [*words, str(i // 4 % 10)]
        yield from (joint.join(numbered) for joint in "_-/")
        yield from ("_".join(numbered).upper(), "".join(words), "".join(capitals), words[0] + "".join(capitals[1:]))


#: Ordinary tokens that repeat or lack words: characters that follow each other in them, and how often each such
#: pair counts beside the identifiers' pairs. Rulers and separators; sequences of bases; numbers; ids in hex digits, in
#: which dashes are what random strings lack.
PLAIN_SETS = (("+/_=-", 400.0), ("acgt", 300.0), ("ACGT", 300.0), ("0123456789", 40.0), ("0123456789abcdef", 1.5), ("0123456789ABCDEF", 1.5))
_REPEATED, _DASHED = 60.0, 300.0


def _plain_pairs() -> Iterator[tuple[str, str, float]]:
    yield from ((c, c, _REPEATED) for c in ALPHABET)
    for characters, weight in PLAIN_SETS:
        yield from ((a, b, weight) for a in characters for b in characters)
    for digit in "0123456789abcdefABCDEF":
        yield from ((digit, "-", _DASHED), ("-", digit, _DASHED))


def _identifier_pairs() -> list[float]:
    pairs = [0.0] * _STATES**2
    for last, c, weight in _plain_pairs():
        pairs[(ALPHABET.index(last) + 1) * _STATES + ALPHABET.index(c) + 1] += weight
    for name in _identifiers():
        last = 0
        for c in name:
            state = ALPHABET.index(c) + 1
            pairs[last * _STATES + state] += 1
            last = state
    return pairs


def _beside(known: list[float], samples: list[float], most: float) -> list[float]:
    """``known`` plus ``samples``, scaled down to ``most`` pairs if there are more."""
    scale = min(1.0, most / max(sum(samples), 1.0))
    return [k + scale * s for k, s in zip(known, samples, strict=True)]


def pair_log_ratios(samples: DataFrame) -> list[float]:
    """log P(character | previous one) in random strings over that in ordinary
    identifiers, for each pair, from samples (value, is_random).

    The counts are one aggregation over all samples; the result has a fixed
    size, one number for each pair of states. Pairs seen rarely lean on how common
    the character is by itself. Samples add to what is known of each class, but never
    outweigh it: many keys of one alphabet don't hide those of another.
    """
    codes = F.col("codes")
    pairs = F.zip_with(F.concat(F.array(F.lit(0)), F.slice(codes, F.lit(1), F.size(codes) - 1)), codes, lambda a, b: a * _STATES + b)
    counts = (
        samples.where(F.length("value") > 0)
        .select("is_random", _letters(F.col("value")).alias("codes"))
        .select("is_random", F.explode_outer(pairs).alias("pair"))
        .groupBy("is_random", "pair").count().collect()
    )
    seen = {True: [0.0] * _STATES**2, False: [0.0] * _STATES**2}
    for row in counts:
        if row["is_random"] is not None:
            seen[row["is_random"]][row["pair"]] += row["count"]

    def logs(pairs: list[float]) -> list[float]:
        single = [sum(pairs[c::_STATES]) + 0.5 for c in range(_STATES)]
        total, out = sum(single), []
        for last in range(0, len(pairs), _STATES):
            row = pairs[last:last + _STATES]
            out += [math.log((n + _LEAN * s / total) / (sum(row) + _LEAN)) for n, s in zip(row, single, strict=True)]
        return out

    strings = [sum(shares) for shares in zip(*map(_random_pairs, SECRET_ALPHABETS), strict=True)]
    names = _identifier_pairs()
    random, ordinary = _beside(strings, seen[True], _SHARE), _beside(names, seen[False], sum(names))
    return [a - b for a, b in zip(logs(random), logs(ordinary), strict=True)]


def random_token(log_ratios: list[float], margin: float = 12.0) -> Kind:
    """Long tokens that the models take for random strings by ``margin`` or more (natural log)."""
    table = F.split(F.lit(",".join(f"{x:.4f}" for x in log_ratios)), ",").cast("array<double>")

    def accept(token: Column) -> Column:
        return F.aggregate(
            _letters(token),
            F.struct(F.lit(0).alias("last"), F.lit(0.0).alias("sum")),
            lambda acc, c: F.struct(c.alias("last"), (acc["sum"] + F.get(table, acc["last"] * _STATES + c)).alias("sum")),
            lambda acc: acc["sum"],
        ) >= margin

    return Kind("random", LONG_TOKEN, 0, accept)


def corpus_samples(docs: DataFrame) -> DataFrame:
    """Labelled samples from texts: what the fixed patterns find is random, long
    tokens made of letters alone are ordinary."""
    text = F.col("text")
    assigned = F.filter(F.regexp_extract_all(text, F.lit(ASSIGN.pattern), F.lit(2)), lambda v: (F.length(v) >= 16) & v.rlike("[0-9]"))
    found = F.concat(assigned, *(F.regexp_extract_all(text, F.lit(k.pattern), F.lit(0)) for k in (ACCESS, HEX)))
    plain = F.regexp_extract_all(text, F.lit(PLAIN_WORDS), F.lit(0))

    def labelled(values: Column, label: bool) -> Column:
        return F.transform(values, lambda v: F.struct(v.alias("value"), F.lit(label).alias("is_random")))

    samples = F.concat(labelled(found, True), labelled(F.filter(plain, lambda v: F.length(v) >= 16), False))
    # Without "outer", Spark computes the samples a second time to leave out texts that have none.
    return docs.where(may_hold_secrets(text)).select(F.inline_outer(samples)).where("value IS NOT NULL")


def blanked(text: Column) -> Column:
    """``text`` with the secrets that fixed patterns find replaced by as many spaces."""
    for kind in BASE:
        text = replaced(text, kind, lambda s: F.repeat(F.lit(" "), F.length(s)))
    return text


def with_spans(docs: DataFrame, log_ratios: list[float]) -> DataFrame:
    """``docs`` plus ``base_spans`` (fixed patterns) and ``random_spans`` (the models),
    each an array ordered by start, then kind. The two don't overlap in their secret parts."""
    text = F.when(may_hold_secrets(F.col("text")), F.col("text")).otherwise("")
    found = F.transform(F.array(text), lambda t: F.struct(
        F.array_sort(F.concat(*(spans(t, k) for k in BASE))).alias("base_spans"),
        spans(blanked(t), random_token(log_ratios)).alias("random_spans"),
    ))
    return docs.drop("base_spans", "random_spans").select("*", F.inline_outer(found))


def redacted(docs: DataFrame, log_ratios: list[float]) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by a mark, and ``n_chars`` (if
    there is such a column) brought up to date. No row is dropped; null texts stay null."""
    text = F.col("text")
    for kind in (*BASE, random_token(log_ratios)):
        text = replaced(text, kind, lambda s: F.lit(MARK))
    out = docs.withColumn("text", F.when(may_hold_secrets(F.col("text")), text).otherwise(F.col("text")))
    if "n_chars" not in docs.columns:
        return out
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how many secrets each pattern finds, a digest of those spans, and all spans."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")

    def listed(found: Column) -> Column:
        return F.array_join(F.transform(found, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    def number(kind: Kind) -> Column:
        return F.size(F.filter("base_spans", lambda s: s["kind"] == kind.name)).cast("long").alias(f"n_{kind.name}")

    return with_spans(docs, pair_log_ratios(corpus_samples(docs))).select(
        "doc_id", *map(number, BASE), F.sha2(listed(F.col("base_spans")), 256).alias("base_sha256"),
        listed(F.array_sort(F.concat("base_spans", "random_spans"))).alias("spans"),
    )
