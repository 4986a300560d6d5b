"""Dense row ids in a given order without a single-partition sort.

Rows that have a line number keep their places (``number_lines``).  Others are grouped into ordered buckets whose sizes are bounded (a range of a
unique sequence number, or one calendar date).  Bucket sizes are counted with
a partial aggregate, turned into running offsets over the small bucket table,
and each row's id is its bucket offset plus its rank inside the bucket.  Every
step is distributed; only the per-bucket counts are ever in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def assign_dense_ids(df: DataFrame, bucket: Column, order: list[Column | str],
                     id_col: str = "id") -> DataFrame:
    """Add ``id_col``: 1..n following (bucket, *order), with no gaps.

    ``bucket`` must be non-decreasing in the wanted order and must keep each
    bucket to a bounded number of rows.
    """
    tagged = df.withColumn("_bucket", bucket)
    sizes = tagged.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_bucket",
        (F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"),
    ).fillna(0, subset=["_offset"])
    local = F.row_number().over(Window.partitionBy("_bucket").orderBy(*order))
    return (
        tagged.withColumn("_local", local)
        .join(offsets, "_bucket")
        .withColumn(id_col, (F.col("_offset") + F.col("_local")).cast("bigint"))
        .drop("_bucket", "_local", "_offset")
    )


# Numbers of one range are the positions of a bitmap, which Spark limits to this many bits.
_RANGE_BITS = 15


def number_lines(df: DataFrame, line: str = "line_no", id_col: str = "id") -> DataFrame:
    """Add ``id_col``: 1..n in the order of the whole number ``line``, with no gaps.

    Rows stay where they are.  What is sent to them is a row for each range of 32,768
    numbers: how many rows come before it and, if some of its numbers are missing, a
    bitmap of those that are there.  Only rows of ranges in which a number comes twice
    are moved and ranked.
    """
    place = F.col(line).bitwiseAND((1 << _RANGE_BITS) - 1)
    tagged = df.withColumn("_range", F.shiftright(line, _RANGE_BITS))
    ranges = tagged.groupBy("_range").agg(
        F.count(F.lit(1)).alias("_n"), F.min(line).alias("_first"), F.max(line).alias("_last"),
        F.bitmap_construct_agg(place).alias("_bits"))
    before = F.sum("_n").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    ranges = ranges.select(
        "_range", "_first", F.coalesce(before, F.lit(0)).alias("_before"),
        (F.bitmap_count("_bits") == F.col("_n")).alias("_once"),
        F.when(F.col("_last") - F.col("_first") >= F.col("_n"), F.col("_bits")).alias("_bits"))

    def numbered(which: Column, rank: Column) -> DataFrame:
        rows = tagged.join(F.broadcast(ranges.filter(which)), "_range")
        return rows.withColumn(id_col, (F.col("_before") + rank).cast("bigint")).select(*df.columns, id_col)

    # The set bits up to a row's own: those of the bytes before its byte, and the lower ones in it.
    byte = F.shiftright(place, 3).cast("int")
    own = F.conv(F.hex(F.substring("_bits", byte + 1, F.lit(1))), 16, 10).cast("int")
    lower = F.element_at(F.array(*[F.lit((2 << i) - 1) for i in range(8)]), place.bitwiseAND(7).cast("int") + 1)
    present = F.bitmap_count(F.substring("_bits", F.lit(1), byte)) + F.bit_count(own.bitwiseAND(lower))
    return numbered(F.col("_once"), F.coalesce(present, F.col(line) - F.col("_first") + 1)).unionByName(
        numbered(~F.col("_once"), F.row_number().over(Window.partitionBy("_range").orderBy(line))))


def line_bucket(line_no: Column | str, width: int = 1 << 16) -> Column:
    """Bucket of a unique sequence number: at most ``width`` rows per bucket."""
    c = F.col(line_no) if isinstance(line_no, str) else line_no
    return F.floor(c / F.lit(width))
