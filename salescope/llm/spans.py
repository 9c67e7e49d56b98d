"""Places of pattern matches in texts, with Spark SQL functions only.

A span is a struct ``(start, end, value)``: code points, end exclusive.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPAN = "array<struct<start:bigint,end:bigint,value:string>>"


# Matches whose places are summed up in one go; a long row of them is cut into such pieces, so time stays near linear.
PIECE = 16


def named(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` mentions it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def in_pieces(items: Column) -> Column:
    """An array's items in arrays of ``PIECE``."""
    return named(items, lambda items: F.when(F.size(items) > 0, F.transform(
        F.sequence(F.lit(0), F.floor((F.size(items) - 1) / PIECE).cast("int")),
        lambda k: F.slice(items, k * PIECE + 1, F.lit(PIECE)))).otherwise(F.array()))


def matches(text: Column, pattern: str | Column, group: int = 0) -> Column:
    """Spans of all leftmost, non-overlapping matches of ``pattern`` in ``text``, in order.

    ``value`` is the given group of the match. The text between the matches
    tells where each begins; the pattern must not match the empty string.
    """
    pattern = F.lit(pattern)
    whole = F.regexp_extract_all(text, pattern, F.lit(0))
    values = whole if group == 0 else F.regexp_extract_all(text, pattern, F.lit(group))
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), whole.alias("match"), values.alias("value"))
    length = lambda part: (F.length(part["gap"]) + F.coalesce(F.length(part["match"]), F.lit(0))).cast("bigint")

    def sums(sizes: Column, first: Column) -> Column:
        return F.aggregate(sizes, F.array(first), lambda at, size: F.concat(at, F.array(F.element_at(at, -1) + size)))

    def placed(piece: Column, begin: Column) -> Column:
        return named(sums(F.transform(piece, length), begin), lambda at: F.transform(piece, lambda part, k: F.struct(
            (F.get(at, k) + F.length(part["gap"])).alias("start"), F.get(at, k + 1).alias("end"), part["value"].alias("value"))))

    def by_piece(pieces: Column) -> Column:
        sizes = F.transform(pieces, lambda piece: F.aggregate(piece, zero, lambda total, part: total + length(part)))
        return named(sums(sizes, zero), lambda at: F.flatten(F.transform(pieces, lambda piece, k: placed(piece, F.get(at, k)))))

    zero = F.lit(0).cast("bigint")
    spans = named(parts, lambda parts: F.when(F.size(parts) <= PIECE, placed(parts, zero)).otherwise(named(in_pieces(parts), by_piece)))
    # The last part is the text after the last match.
    return F.when(F.regexp_like(text, pattern), F.filter(spans, lambda s: s["value"].isNotNull())).otherwise(F.array().cast(SPAN))


def apart(spans: DataFrame, others: DataFrame) -> DataFrame:
    """The rows of ``spans`` that overlap none of ``others`` in the same text.

    Both have ``text_key, start, end``. Each text's spans are swept in order, so
    time grows with their number, not with that of their pairs.
    """
    rows = spans.withColumn("other", F.lit(False)).unionByName(
        others.select("text_key", "start", "end", F.lit(True).alias("other")), allowMissingColumns=True)
    forth = Window.partitionBy("text_key").orderBy("start")
    back = Window.partitionBy("text_key").orderBy(F.desc("start"))
    return (rows.withColumn("reached", F.max(F.when(F.col("other"), F.col("end"))).over(forth))
            .withColumn("next", F.min(F.when(F.col("other"), F.col("start"))).over(back))
            .where(~F.col("other") & (F.coalesce("reached", F.lit(0)) <= F.col("start"))
                   & (F.col("next").isNull() | (F.col("next") >= F.col("end")))).drop("other", "reached", "next"))


def listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined; spans have a ``kind``."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def of_kind(kind: str, spans: Column) -> Column:
    """Spans with their kind in front."""
    return F.transform(spans, lambda s: F.struct(
        F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value")))
