"""Secrets in texts: known forms, and strings that look random.

Three patterns find assigned passwords and tokens, access keys and long
hexadecimal strings.  Further candidates are long strings that mix letters and
digits.  For each, an encoding is inferred (16, 36 or 64 symbols), and three tests
ask whether a random string in it would look so: chi-squared uniformity of the
symbols, runs above and below the middle of the alphabet, and serial correlation.
Uniformity is tested for single symbols and for capitals, small letters and digits as
groups, which sets names and paths apart that are too short to tell by single symbols.

Random strings have evenly spread p-values, while identifiers and prose pile up
near zero, the more so the longer they are.  A fixed limit by length therefore finds
a random string whether it is alone or copied many times.  Where an encoding and length
class has many distinct strings, those with p-values above one half tell how many are
random.  If clearly more than 5 % of the accepted ones aren't, the limit of the class rises.

Everything runs as DataFrame expressions.  Positions count code points.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ["assign", "access", "hex", "random"]
# Pattern, group whose length counts, and least length, of each base kind.
BASE = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
}
CANDIDATE = r"[A-Za-z0-9+/_-]{20,}"
BASE64 = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
BASE36 = "0123456789abcdefghijklmnopqrstuvwxyz"
BINS = 20
BLOCK = 64
MAX_FALSE_SHARE = 0.05

_SPAN = "array<struct<start: int, kind: int, end: int>>"
_CANDIDATE = "array<struct<start: int, text: string>>"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _larger(a: Column, b: Column) -> Column:
    return F.greatest(a, b)


def _of_earlier(values: Column, start: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """For each item, all items before it merged into ``start``.

    Whole blocks are merged once, so that the work stays close to the number of items.
    """
    def merged(items: Column, first: Column, n: Column) -> Column:
        return F.aggregate(F.slice(items, first + 1, n), start, merge)

    def blocks(items: Column) -> Column:
        last = F.floor(F.size(items) / BLOCK).cast("int")
        return F.transform(F.sequence(F.lit(0), last), lambda b: merged(items, b * BLOCK, F.lit(BLOCK)))

    def each(items: Column, before: Column) -> Column:
        return F.transform(items, lambda _, i: merge(
            F.get(before, F.floor(i / BLOCK).cast("int")), merged(items, i - i % BLOCK, i % BLOCK)))

    return _let(values, lambda items: _let(blocks(items), lambda whole: _let(
        F.transform(whole, lambda _, b: merged(whole, F.lit(0), b)), lambda before: each(items, before))))


def _occurrences(text: Column, pattern: str, group: int) -> Column:
    """Start, end and length of a group, of every leftmost match that doesn't overlap the last."""
    found = F.struct(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("whole"),
                     F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("group"),
                     F.split(text, pattern, -1).alias("gaps"))

    def steps(parts: Column) -> Column:
        return F.transform(parts["whole"], lambda match, i: F.length(F.get(parts["gaps"], i)) + F.length(match))

    def places(parts: Column, steps: Column) -> Column:
        return _let(_of_earlier(steps, F.lit(0), lambda a, b: a + b), lambda before: F.transform(
            parts["whole"], lambda match, i: _let(F.get(before, i) + F.get(steps, i), lambda end: F.struct(
                (end - F.length(match)).alias("start"), end.alias("end"),
                F.length(F.get(parts["group"], i)).alias("size"), match.alias("text")))))

    return _let(found, lambda parts: _let(steps(parts), lambda steps: places(parts, steps)))


def _base_spans(text: Column) -> Column:
    return F.array_sort(F.concat(*[_spans_of_kind(text, k) for k in range(len(BASE))]))


def _spans_of_kind(text: Column, kind: int) -> Column:
    pattern, group, least = BASE[KINDS[kind]]
    some = F.filter(_occurrences(text, pattern, group), lambda m: m["size"] >= least)
    spans = F.transform(some, lambda m: F.struct(
        m["start"].alias("start"), F.lit(kind).alias("kind"), m["end"].alias("end")))
    return F.when(_may_have(text, KINDS[kind]), spans).otherwise(F.array().cast(_SPAN))


def _may_have(text: Column, kind: str) -> Column:
    """A cheap test that every text with a match passes."""
    if kind == "assign":
        lower = F.lower(text)
        return reduce(or_, [F.contains(lower, F.lit(w)) for w in ("passw", "secret", "token", "apikey", "api_key")])
    if kind == "access":
        return F.contains(text, F.lit("AKIA"))
    return text.rlike("(?<![0-9a-f])[0-9a-f]{16}")


def count_kind(spans: str, kind: int) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def _candidates(text: Column) -> Column:
    some = F.filter(_occurrences(text, CANDIDATE, 0),
                    lambda m: m["text"].rlike("[0-9]") & m["text"].rlike("[A-Za-z]"))
    listed = F.transform(some, lambda m: F.struct(m["start"].alias("start"), m["text"].alias("text")))
    return F.when(text.rlike("(?<![A-Za-z0-9+/_-])" + CANDIDATE), listed).otherwise(F.array().cast(_CANDIDATE))


def _apart(spans: str, candidates: str) -> Column:
    """The candidates that overlap no span.

    In one order by start, a span that overlaps a candidate either began before it,
    and then the last end so far tells, or comes right after it.
    """
    both = F.array_sort(F.concat(
        F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.lit("").alias("text"))),
        F.transform(candidates, lambda c: F.struct(
            c["start"].alias("start"), (c["start"] + F.length(c["text"])).alias("end"), c["text"].alias("text")))))

    def apart(items: Column) -> Column:
        ends = F.transform(items, lambda m: F.when(m["text"] == "", m["end"]).otherwise(0))
        marked = _let(_of_earlier(ends, F.lit(0), _larger), lambda last: F.transform(items, lambda m, i: _let(
            F.get(items, i + 1), lambda after: F.when(
                (m["text"] != "") & (F.get(last, i) <= m["start"])
                & ~F.coalesce((after["text"] == "") & (after["start"] < m["end"]), F.lit(False)), m))))
        return F.filter(marked, lambda m: m.isNotNull())

    return F.when(F.size(candidates) > 0, _let(both, apart)).otherwise(
        F.array().cast("array<struct<start: int, end: int, text: string>>"))


def _tail(z: Column) -> Column:
    """Upper tail of the normal distribution, by a logistic approximation."""
    z = F.greatest(F.lit(-8.0), F.least(F.lit(8.0), z))
    return 1 / (1 + F.exp(1.5976 * z + 0.07056 * z * z * z))


def _symbols(text: Column) -> Column:
    """Size of the inferred alphabet."""
    return (F.when(text.rlike("^([0-9a-f]+|[0-9A-F]+)$"), 16)
            .when(text.rlike("^([0-9a-z]+|[0-9A-Z]+)$"), 36).otherwise(64))


def randomness(text: Column) -> Column:
    """Encoding size, length class and combined p-value of a string under randomness."""
    def codes(of: Column) -> Column:
        plain = F.when(of["k"] == 64, F.translate(of["text"], "-_", "+/")).otherwise(F.lower(of["text"]))
        alphabet = F.when(of["k"] == 64, BASE64).otherwise(BASE36)
        return F.transform(F.filter(F.split(plain, ""), lambda c: c != ""),
                           lambda c: F.instr(alphabet, c).cast("double") - 1)

    def moments(of: Column) -> Column:
        x = of["x"]
        return F.struct(of["k"].alias("k"), x.alias("x"), F.size(x).cast("double").alias("n"),
                        (F.aggregate(x, F.lit(0.0), lambda s, y: s + y) / F.size(x)).alias("mean"),
                        F.arrays_zip(F.slice(x, F.lit(1), F.size(x) - 1).alias("a"),
                                     F.slice(x, F.lit(2), F.size(x) - 1).alias("b")).alias("steps"))

    def verdict(of: Column) -> Column:
        k, x, n, mean, steps = (of[name] for name in ("k", "x", "n", "mean", "steps"))
        squares = F.aggregate(F.array_distinct(x), F.lit(0.0), lambda s, v: s + F.pow(
            F.size(F.filter(x, lambda y: y == v)), F.lit(2.0)))
        uneven = (k * squares / n - n - (k - 1)) / F.sqrt(2 * (k - 1) * (n - 1) / n)
        high = F.size(F.filter(x, lambda y: y >= k / 2)).cast("double")
        runs = 1 + F.size(F.filter(steps, lambda s: (s["a"] >= k / 2) != (s["b"] >= k / 2)))
        both = 2 * high * (n - high)
        run_sd = F.sqrt(F.greatest(both * (both - n) / (n * n * (n - 1)), F.lit(1e-6)))
        spread = F.aggregate(x, F.lit(1e-9), lambda s, y: s + (y - mean) * (y - mean))
        serial = F.aggregate(steps, F.lit(0.0), lambda s, p: s + (p["a"] - mean) * (p["b"] - mean)) / spread
        first = F.size(F.filter(x, lambda y: y < F.when(k == 64, 26).otherwise(10))).cast("double")
        second = F.size(F.filter(x, lambda y: (y >= 26) & (y < 52))).cast("double")
        off = lambda count, share: F.pow(count - n * share, F.lit(2.0)) / (n * share)
        kinds = F.when(k == 64, F.exp(-(off(first, F.lit(26 / 64)) + off(second, F.lit(26 / 64))
                                        + off(n - first - second, F.lit(12 / 64))) / 2)).otherwise(
            2 * _tail(F.sqrt(off(first, 10 / k) / (1 - 10 / k))))
        least = F.least(_tail(uneven), kinds, 2 * _tail(F.abs(runs - 1 - both / n) / run_sd),
                        2 * _tail(F.abs(serial + 1 / n) * F.sqrt(n)), F.lit(1.0))
        return F.struct(k.alias("symbols"), F.floor(F.log2(n)).cast("int").alias("length_class"),
                        (1 - F.pow(1 - least, F.lit(4.0))).alias("p"))

    known = F.struct(_symbols(text).alias("k"), text.alias("text"))
    return _let(known, lambda of: _let(F.struct(of["k"].alias("k"), codes(of).alias("x")),
                                       lambda of: _let(moments(of), verdict)))


def least_p(length_class: Column) -> Column:
    """Least accepted p-value of a length class with nothing learned about it."""
    return F.greatest(F.lit(0.001), 0.16 / F.pow(F.lit(2.0), length_class))


def thresholds(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Raised limits by encoding and length class, learned from the distinct strings of all texts.

    The result has at most 3 encodings x 31 length classes.  No limit is above one half.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    limits = [least_p(F.col("length_class")), *[F.lit(b / BINS) for b in range(1, BINS // 2 + 1)]]
    found = (docs.select(F.explode(_candidates(text)).alias("c")).select("c.text").distinct()
             .select(F.inline(F.array(randomness(F.col("text")))))  # computed once for all counts
             .groupBy("symbols", "length_class")
             .agg(*[F.count_if(F.col("p") >= limit).alias(f"n{i}") for i, limit in enumerate(limits)]))
    random = 2 * F.col(f"n{len(limits) - 1}")

    def fits(i: int) -> Column:
        """Whether the strings that aren't random are few, or no more than chance explains."""
        n = F.col(f"n{i}")
        return n - random * (1 - limits[i]) <= MAX_FALSE_SHARE * n + 2 * F.sqrt(n)

    raised = F.coalesce(*[F.when(fits(i), F.greatest(limits[0], limit)) for i, limit in enumerate(limits)])
    return found.where(~fits(0)).select("symbols", "length_class", raised.alias("least"))


def find_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Adds ``base_spans`` and ``spans`` to the documents; columns of these names are replaced.

    Both are arrays of ``start``, ``kind`` (a place in ``KINDS``) and ``end``, ordered so.
    ``spans`` adds to the base ones the random strings that touch none of them.  A
    null or empty text has no spans.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    limits = thresholds(docs, text_col).groupBy().agg(F.map_from_entries(F.collect_list(F.struct(
        F.col("symbols") * 100 + F.col("length_class"), "least"))).alias("_least"))
    found = (docs.drop("base_spans", "spans").withColumn("base_spans", _base_spans(text))
             .withColumn("_candidates", _candidates(text)).join(F.broadcast(limits)))

    def passes(c: Column) -> Column:
        return _let(randomness(c["text"]), lambda r: r["p"] >= F.coalesce(
            F.try_element_at("_least", r["symbols"] * 100 + r["length_class"]), least_p(r["length_class"])))

    added = F.transform(F.filter(_apart("base_spans", "_candidates"), passes), lambda c: F.struct(
        c["start"].alias("start"), F.lit(3).alias("kind"), c["end"].alias("end")))
    return (found.withColumn("spans", F.array_sort(F.concat("base_spans", added.cast(_SPAN))))
            .drop("_candidates", "_least"))


def span_text(spans: str) -> Column:
    """``kind:start:end`` of every span, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def redact(docs: DataFrame, text_col: str = "text", mark: str = "[REDACTED]") -> DataFrame:
    """The documents with every secret replaced by ``mark``; overlapping ones become one mark."""
    found = find_secrets(docs.withColumn("_text", F.col(text_col)), "_text")

    ends = F.transform("spans", lambda s: s["end"])

    def pieces(done: Column) -> Column:
        """What stands before each span and its mark, cut from the stretch of text that its block covers."""
        def block(b: Column) -> Column:
            begin, after = F.get(done, b * BLOCK), F.coalesce(F.get(done, (b + 1) * BLOCK), F.length("_text"))
            return _let(F.struct(begin.alias("begin"), F.substring("_text", begin + 1, after - begin).alias("part")),
                        lambda of: F.array_join(F.transform(F.slice("spans", b * BLOCK + 1, F.lit(BLOCK)), lambda s, i: _let(
                            F.get(done, b * BLOCK + i), lambda at: F.when(s["start"] >= at, F.concat(
                                F.substring(of["part"], at - of["begin"] + 1, s["start"] - at), F.lit(mark))).otherwise(""))), ""))

        return F.array_join(F.transform(F.sequence(F.lit(0), F.floor((F.size("spans") - 1) / BLOCK).cast("int")), block), "")

    clean = F.concat(_let(_of_earlier(ends, F.lit(0), _larger), pieces),
                     F.substring("_text", F.array_max(ends) + 1, F.length("_text")))
    return found.withColumn(text_col, F.when(F.size("spans") > 0, clean).otherwise(F.col("_text"))).select(
        *[F.col(f"`{c}`") for c in docs.columns])
