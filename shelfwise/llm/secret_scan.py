"""Secrets in texts: fixed patterns, and random strings found by Markov models.

Patterns find assignments to names such as ``password``, access keys and long
hexadecimal numbers. Their values train a character Markov model of random
strings, the ordinary words around them one of identifiers. Long tokens that
are much likelier under the first model are reported as well.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"(AKIA[A-Z0-9]{14,})"
HEX = r"([0-9a-f]{16,})"
TOKEN = r"([A-Za-z0-9+/_-]{20,})"
KINDS = ("assign", "access", "hex", "random")
#: Shortest value of an assignment.
ASSIGNED = 12
#: Words that the model of identifiers takes from each text with a secret.
SAMPLE_WORDS = 100
#: Smallest log-likelihood ratio of a reported token.
LEAST_RATIO = math.log(1000)
MASK = "[secret]"


def _spans(text: Column, pattern: str, kind: int, keep) -> Column:
    """start, kind and end of the pattern's matches, from left to right, whose value passes ``keep``."""
    # Each match also takes in the text since the one before, so that lengths add up to places.
    stepped = F.lit(rf"\G((?s:.*?))({pattern})")
    gap, whole, value = (F.regexp_extract_all(text, stepped, F.lit(i)) for i in (1, 2, 3))
    found = F.arrays_zip(gap.alias("gap"), whole.alias("whole"), value.alias("value"))
    none = F.array().cast("array<struct<start:int,kind:int,end:int>>")

    def add(state: Column, x: Column) -> Column:
        start = state["at"] + F.length(x["gap"])
        end = start + F.length(x["whole"])
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(keep(x["value"]), F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

    spans = F.aggregate(found, F.struct(F.lit(0).alias("at"), none.alias("spans")), add)["spans"]
    return F.when(text.rlike(pattern), spans).otherwise(none)


def fit_ratios(docs: DataFrame, text: str = "text") -> list[float]:
    """Log-likelihood ratio, random string against identifier, of each pair of ASCII characters (128 x first + second).

    Learns from all texts in which a pattern finds a secret. Pairs never seen
    count once; without any secret all ratios are 0.
    """
    t = F.col(text)
    some = docs.filter(t.rlike("|".join((ASSIGN, ACCESS, HEX)))).select(t.alias("text"))
    values = F.concat(*[F.regexp_extract_all("text", F.lit(p), F.lit(1)) for p in (ASSIGN, ACCESS, HEX)])
    words = F.slice(F.regexp_extract_all("text", F.lit("([A-Za-z_]{6,})"), F.lit(1)), 1, SAMPLE_WORDS)
    labelled = some.select(
        F.explode(
            F.concat(
                F.transform(F.filter(values, lambda v: F.length(v) >= ASSIGNED), lambda v: F.struct(F.lit(1).alias("secret"), v.alias("token"))),
                F.transform(words, lambda w: F.struct(F.lit(0).alias("secret"), w.alias("token"))),
            )
        ).alias("s")
    ).select("s.*")
    pairs = labelled.select("secret", F.explode(F.expr("transform(sequence(1, length(token) - 1), i -> substring(token, i, 2))")).alias("pair"))
    counts = {(r["secret"], r["pair"]): r["count"] for r in pairs.groupBy("secret", "pair").count().collect()}
    if not any(secret for secret, _ in counts):
        return [0.0] * 128 * 128
    letters = 65
    first: dict[tuple[int, str], int] = {}
    for (secret, pair), count in counts.items():
        first[secret, pair[0]] = first.get((secret, pair[0]), 0) + count

    def log_chance(secret: int, a: str, b: str) -> float:
        return math.log((counts.get((secret, a + b), 0) + 1) / (first.get((secret, a), 0) + letters))

    return [log_chance(1, chr(a), chr(b)) - log_chance(0, chr(a), chr(b)) for a in range(128) for b in range(128)]


def find_secrets(docs: DataFrame, ratios: list[float], text: str = "text") -> DataFrame:
    """``docs`` with ``secrets``: start, kind (number in KINDS) and end of each, in code points, in order.

    ``random`` secrets don't overlap others. A null text has none.
    """
    t = F.coalesce(F.col(text), F.lit(""))
    table = F.split(F.lit(",".join(f"{x:.6g}" for x in ratios)), ",").cast("array<double>")

    def is_random(token: Column) -> Column:
        codes = F.transform(F.split(token, ""), lambda c: F.ascii(c))
        pairs = F.zip_with(codes, F.slice(codes, 2, F.length(token)), lambda a, b: F.get(table, a * 128 + b))
        return F.aggregate(pairs, F.lit(0.0), lambda total, x: total + F.coalesce(x, F.lit(0.0))) >= LEAST_RATIO

    docs = docs.withColumn(
        "__base",
        F.sort_array(
            F.concat(
                _spans(t, ASSIGN, 0, lambda v: F.length(v) >= ASSIGNED),
                _spans(t, ACCESS, 1, lambda v: F.lit(True)),
                _spans(t, HEX, 2, lambda v: F.lit(True)),
            )
        ),
    ).withColumn("__more", _spans(t, TOKEN, 3, is_random))
    apart = F.filter("__more", lambda m: ~F.exists("__base", lambda b: (b["start"] < m["end"]) & (m["start"] < b["end"])))
    return docs.withColumn("secrets", F.sort_array(F.concat("__base", apart))).drop("__base", "__more")


def describe(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def mask_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with MASK in place of every secret of find_secrets; texts without one stay as they are."""

    def add(state: Column, s: Column) -> Column:
        gap = F.substring(F.col(text), state["at"] + 1, F.greatest(F.lit(0), s["start"] - state["at"]))
        fresh = s["start"] >= state["at"]
        return F.struct(
            F.greatest(state["at"], s["end"]).alias("at"),
            F.when(fresh, F.concat(state["text"], gap, F.lit(MASK))).otherwise(state["text"]).alias("text"),
        )

    masked = F.aggregate("secrets", F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), add)
    rest = F.substring(F.col(text), masked["at"] + 1, F.length(text))
    return docs.withColumn(text, F.when(F.size("secrets") > 0, F.concat(masked["text"], rest)).otherwise(F.col(text)))
