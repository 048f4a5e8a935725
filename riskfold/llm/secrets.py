"""Passwords, keys and other random strings in texts, with positions, in SQL functions alone."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskfold.llm.tables import text_or_empty
from riskfold.session import cut_lineage

# Known forms.  Shorter values, keys and runs do not count; of an assigned value only the match tells its length.
ASSIGNED = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = "AKIA[A-Z0-9]{16,}+"
HEX_RUN = "(?<![0-9a-f])[0-9a-f]{24,}+"
KINDS = ["assign", "access", "hex", "random"]

# Any other unbroken run of at least this many characters of an encoding may be random.
CANDIDATE = "(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+"
# Long strings are tested in pieces, so that no array of single characters grows with them.
PIECE = 1024
# Share of wrong ones among the strings of one class that are reported as random.
FALSE_DISCOVERIES = 0.01
# Normal deviates that runs and neighbours of random characters exceed once in a thousand times.
LARGEST_DEVIATE = 3.29
LENGTH_CLASSES = [32, 64, 128]

# Percent shares of the letters a to z in English prose.
LETTER_SHARES = [8.2, 1.5, 2.8, 4.3, 12.7, 2.2, 2.0, 6.1, 7.0, 0.15, 0.77, 4.0, 2.4,
                 6.7, 7.5, 1.9, 0.095, 6.0, 6.3, 9.1, 2.8, 0.98, 2.4, 0.15, 2.0, 0.074]


@dataclass(frozen=True)
class Encoding:
    """An alphabet, the strings written in it, and how often two and three characters of ordinary ones agree."""

    pattern: str
    alphabet: str
    pairs: float
    triples: float


def _agreement(shares: list[float]) -> tuple[float, float]:
    total = sum(shares)
    return sum((s / total) ** 2 for s in shares), sum((s / total) ** 3 for s in shares)


_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Ordinary strings of hex digits are decimal numbers, all others are words.
ENCODINGS = [
    Encoding("^(?:[0-9a-f]+|[0-9A-F]+)$", "0123456789ABCDEF", *_agreement([1.0] * 10)),
    Encoding("^[A-Z2-7]+$", _UPPER + "234567", *_agreement(LETTER_SHARES)),
    Encoding("", _UPPER + _UPPER.lower() + "0123456789+/", *_agreement(LETTER_SHARES)),
]


def _below(z: Column) -> Column:
    """Chance that a normal deviate is below ``z``, to seven digits."""
    t = 1 / (1 + 0.2316419 * F.abs(z))
    series = t * (0.319381530 + t * (-0.356563782 + t * (1.781477937 + t * (-1.821255978 + t * 1.330274429))))
    tail = F.exp(-z * z / 2) / math.sqrt(2 * math.pi) * series
    return F.when(z < 0, tail).otherwise(1 - tail)


def _walk(text: Column, alphabet: Column, half: Column) -> Column:
    """Sums over a string's characters, valued by their place in the alphabet.

    ``x`` and ``xx`` sum values and squares, ``xy`` the products of neighbours, ``upper`` counts
    characters of the alphabet's second half and ``turns`` the changes between its halves.
    """
    names = ["last", "x", "xx", "xy", "upper", "turns"]

    def add(now: Column, char: Column) -> Column:
        value, last = F.instr(alphabet, char).cast("double"), now["last"]
        turn = (last > 0) & ((last > half) != (value > half))
        new = [value, now["x"] + value, now["xx"] + value * value, now["xy"] + last * value,
               now["upper"] + (value > half).cast("double"), now["turns"] + turn.cast("double")]
        return F.struct(*[c.alias(n) for n, c in zip(names, new)])

    pieces = F.regexp_extract_all(text, F.lit(f".{{1,{PIECE}}}"), F.lit(0))
    return F.aggregate(pieces, F.struct(*[F.lit(0.0).alias(n) for n in names]),
                       lambda total, piece: F.aggregate(F.split(piece, ""), total, add))


def test_randomness(df: DataFrame, text: str) -> DataFrame:
    """Adds ``group`` and ``p`` for the strings of a column; null strings get null.

    Each string is read in the smallest alphabet that has all its characters.  ``p`` is the chance that
    an ordinary string of its length uses the alphabet as evenly, by the chi-squared statistic: short
    ones never look very random.  It is 1 where runs within half of the alphabet or the correlation of
    neighbours are not those of random characters.  ``group`` names the alphabet and a class of length.
    """
    def by_encoding(values: list) -> Column:
        chosen = F.when(F.col(text).isNull(), None)
        for encoding, value in zip(ENCODINGS, values):
            chosen = chosen.when(F.col(text).rlike(encoding.pattern), F.lit(value))
        return chosen

    alphabets = [e.alphabet for e in ENCODINGS]
    read = df.withColumns({
        "_encoding": by_encoding(list(range(len(ENCODINGS)))), "_alphabet": by_encoding(alphabets),
        "_size": by_encoding([float(len(a)) for a in alphabets]), "_pairs": by_encoding([e.pairs for e in ENCODINGS]),
        "_triples": by_encoding([e.triples for e in ENCODINGS])})
    # The two signs beyond letters and digits have two forms each; hex digits have two cases.
    read = read.withColumn("_text", F.when(F.col("_encoding") == 0, F.upper(text)).otherwise(F.translate(text, "-_", "+/")))
    n = F.length("_text").cast("double")
    squares = F.aggregate(F.split("_alphabet", ""), F.lit(0.0), lambda total, char: total + F.pow(
        F.length("_text") - F.length(F.replace(F.col("_text"), char, F.lit(""))), F.lit(2.0)))
    read = read.withColumns({"_n": n, "_squares": squares, "_walk": _walk(F.col("_text"), F.col("_alphabet"), F.col("_size") / 2)})

    n, size, pairs, triples, walk = (F.col(c) for c in ("_n", "_size", "_pairs", "_triples", "_walk"))
    chi = size * F.col("_squares") / n - n
    ordinary = size * ((n - 1) * pairs + 1) - n
    # Each two equal characters add twice the alphabet's size over n to the statistic.
    deviation = 2 * size / n * F.sqrt(n * (n - 1) / 2 * (pairs - pairs * pairs)
                                      + n * (n - 1) * (n - 2) * (triples - pairs * pairs))
    turns = 2 * walk["upper"] * (n - walk["upper"]) / n
    turns_deviation = F.sqrt(F.greatest(turns * (turns - 1) / (n - 1), F.lit(0.0)))
    mean = walk["x"] / n
    spread = walk["xx"] / n - mean * mean
    correlation = (walk["xy"] / (n - 1) - mean * mean) / F.when(spread > 0, spread)
    random = ((F.abs(walk["turns"] - turns) <= LARGEST_DEVIATE * turns_deviation)
              & (F.abs(correlation) * F.sqrt(n) <= LARGEST_DEVIATE))
    length_class = sum((n >= c).cast("int") for c in LENGTH_CLASSES)
    return read.select(*df.columns, (F.col("_encoding") * (len(LENGTH_CLASSES) + 1) + length_class).alias("group"),
                       F.when(F.col(text).isNull(), None).when(random, _below((chi - ordinary) / deviation)).otherwise(1.0)
                       .alias("p"))


def discovery_limits(tested: DataFrame, rate: float = FALSE_DISCOVERIES) -> dict[int, float]:
    """The largest ``p`` of each ``group`` at which at most ``rate`` of the strings found are wrong ones.

    This is the Benjamini-Hochberg limit.  Instead of sorting, it starts at ``rate`` and lowers each
    limit to what the exact count of strings below it allows, until none changes.
    """
    n = {r["group"]: r["count"] for r in tested.groupBy("group").count().collect()}
    limits = {group: rate for group in n}
    while limits:
        limit = F.coalesce(*[F.when(F.col("group") == g, F.lit(x)) for g, x in limits.items()])
        found = {r["group"]: r["n"] for r in tested.groupBy("group").agg(F.count_if(F.col("p") <= limit).alias("n")).collect()}
        lower = {g: rate * found[g] / n[g] for g in n}
        if lower == limits:
            break
        limits = lower
    return limits


def find_secrets(docs: DataFrame, rate: float = FALSE_DISCOVERIES) -> DataFrame:
    """Positions of all secrets in every text, of known forms and of any other random string.

    Known forms are values assigned to a name such as ``password`` (6 characters or more), access keys
    that begin with AKIA (20 or more) and runs of lower-case hex digits (24 or more).  Besides these,
    unbroken strings of 20 or more characters of an encoding are tested for randomness
    (:func:`test_randomness`); of the different ones reported, at most ``rate`` are expected to be
    wrong (:func:`discovery_limits`).  Those that overlap a known form are left out.

    Each text is scanned once, and only lengths and candidate strings leave that scan.  A null text is
    empty; rows that repeat are scanned each for itself.

    Returns one row per input row: ``doc_id, spans``, an array of ``start, kind, end`` in order, where
    ``kind`` is a place in ``KINDS`` and positions count characters, the end exclusive.
    """
    forms = [(ASSIGNED, lambda m: F.length(F.regexp_extract(m, ASSIGNED, 2)) >= 6)]
    forms += [(pattern, lambda m: F.lit(True)) for pattern in (ACCESS_KEY, HEX_RUN, CANDIDATE)]
    texts = docs.select("doc_id", F.monotonically_increasing_id().alias("_row"), text_or_empty().alias("_text"))
    matched = texts.select("*", *[F.regexp_extract_all("_text", F.lit(pattern), F.lit(0)).alias(f"_m{k}")
                                  for k, (pattern, _) in enumerate(forms)])

    def entries(k: int, pattern: str, holds) -> Column:
        """Every match with the length of the text between it and the one before."""
        def entry(match: Column, gap: Column) -> Column:
            return F.struct(F.lit(k).alias("kind"), F.length(gap).alias("gap"), F.length(match).alias("length"),
                            holds(match).alias("holds"), (match if k == len(KINDS) - 1 else F.lit(None).cast("string"))
                            .alias("candidate"))
        # After the last match comes one more gap.
        gaps = F.slice(F.split("_text", pattern, -1), F.lit(1), F.size(f"_m{k}"))
        return F.when(F.size(f"_m{k}") > 0, F.zip_with(f"_m{k}", gaps, entry)).otherwise(F.array())

    found = cut_lineage(matched.select("doc_id", "_row", F.concat(
        *[entries(k, pattern, holds) for k, (pattern, holds) in enumerate(forms)]).alias("entries")))
    each = found.where("size(entries) > 0").select("doc_id", "_row", F.posexplode("entries").alias("at", "e"))
    each = test_randomness(each.select("doc_id", "_row", "at", "e.*"), "candidate")
    by_kind = Window.partitionBy("_row", "kind").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    placed = (each.withColumn("same", F.xxhash64("candidate", "length")).drop("candidate").repartition("_row")
              .withColumn("end", F.sum(F.col("gap") + F.col("length")).over(by_kind))
              .withColumn("start", F.col("end") - F.col("length")))
    placed = cut_lineage(placed.select("doc_id", "_row", "kind", "start", "end", "holds", "group", "p", "same"))

    limits = discovery_limits(cut_lineage(placed.where("p is not null").select("group", "p", "same").distinct()), rate)
    limit = F.coalesce(*[F.when(F.col("group") == g, F.lit(x)) for g, x in limits.items()], F.lit(0.0))
    known = F.col("kind") < len(KINDS) - 1
    order = Window.partitionBy("_row").orderBy("start", "kind")
    before = F.max(F.when(known & F.col("holds"), F.col("end"))).over(order.rowsBetween(Window.unboundedPreceding, 0))
    after = F.min(F.when(known & F.col("holds"), F.col("start"))).over(order.rowsBetween(0, Window.unboundedFollowing))
    free = (F.coalesce(before, F.lit(0)) <= F.col("start")) & (F.coalesce(after, F.col("end")) >= F.col("end"))
    span = F.struct("start", "kind", "end")
    spans = (placed.withColumn("reported", F.when(known, F.col("holds")).otherwise((F.col("p") <= limit) & free))
             .groupBy("_row", "doc_id").agg(F.array_sort(F.collect_list(F.when(F.col("reported"), span))).alias("spans")))
    none = F.array().cast(spans.schema["spans"].dataType)
    return spans.select("doc_id", "spans").unionByName(
        found.where("size(entries) = 0").select("doc_id", none.alias("spans")))


def write_spans(spans: Column | str) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")
