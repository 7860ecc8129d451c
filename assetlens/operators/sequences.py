"""Order-dependent steps that stay parallel when one key dominates.

A window partitioned by a key sends all of that key's rows to one task.  One
scanned address or one chatty user can hold a third of all rows, and a
global running maximum has no key at all.  The helpers here split the
order into buckets of bounded size, do the ordered work inside each
(key, bucket), carry each bucket's summary across buckets over a table that
has only one row per (key, bucket), and join that carry back.  Results are
exactly those of the single-partition window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assetlens.operators.common import keep_whole

DEFAULT_ROWS_PER_BUCKET = 2_000_000


def bucket_edges(df: DataFrame, order_col: str, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> list[int]:
    """Ascending values that cut ``order_col`` into buckets of about ``rows_per_bucket`` rows.

    The cuts are approximate quantiles, so outlying values and bursts leave
    the buckets even.  An input of one bucket has no edges.  Reads only the
    order column; the driver holds one number per bucket.
    """
    buckets = -(-df.count() // rows_per_bucket)
    if buckets <= 1:
        return []
    shares = [i / buckets for i in range(1, buckets)]
    return sorted({int(edge) for edge in df.approxQuantile(order_col, shares, 0.25 / buckets)})


def bucket_of(order: Column, edges: list[int]) -> Column:
    """How many edges are not above ``order``, by binary search (0 for null)."""
    if not edges:
        return F.lit(0)
    values = F.split(F.lit(",".join(map(str, edges))), ",").cast("array<bigint>")
    steps = F.array(*[F.lit(1 << k) for k in reversed(range(len(edges).bit_length()))])
    return F.aggregate(
        steps, F.lit(0), lambda found, step: F.when(F.get(values, found + step - 1) <= order, found + step).otherwise(found)
    )


def previous_within(
    df: DataFrame,
    keys: list[str],
    order_col: str,
    value_cols: list[str],
    out_col: str = "prev",
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    edges: list[int] | None = None,
) -> DataFrame:
    """Add ``out_col``: a struct of ``value_cols`` of the previous row within
    ``keys`` in ``order_col`` order (null for a key's first row).

    ``order_col`` must be unique within a key.  ``edges`` come from
    :func:`bucket_edges`, best computed on the raw source column; by default
    they are computed on ``df``.
    """
    edges = bucket_edges(df, order_col, rows_per_bucket) if edges is None else edges
    b = df.withColumn("_bucket", bucket_of(F.col(order_col), edges))
    values = F.struct(*[F.col(c) for c in value_cols])
    local = Window.partitionBy(*keys, "_bucket").orderBy(order_col)
    b = b.withColumn("_local_prev", F.lag(values).over(local)).withColumn(
        "_is_last", F.lead(F.col(order_col)).over(local).isNull()
    )
    b = keep_whole(b)
    # Each bucket's summary is its last windowed row, so both branches read
    # one shuffle of the input instead of re-reading and re-parsing it.
    summary = b.filter("_is_last").select(*keys, "_bucket", values.alias("_v"))
    across = Window.partitionBy(*keys).orderBy("_bucket")
    summary = summary.select(*keys, "_bucket", F.lag("_v").over(across).alias("_carry"))
    joined = b.join(summary, [*keys, "_bucket"], "left")
    prev = F.when(F.col("_local_prev").isNull(), F.col("_carry")).otherwise(F.col("_local_prev"))
    return joined.withColumn(out_col, prev).drop("_bucket", "_local_prev", "_carry", "_is_last")


def max_before(
    df: DataFrame,
    order_col: str,
    value_col: str,
    out_col: str,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    edges: list[int] | None = None,
) -> DataFrame:
    """Add ``out_col``: the greatest ``value_col`` over all rows earlier in
    ``order_col`` order, across the whole table (null for the first row).

    Each bucket's running maximum is a window over that bucket only; the
    maxima of earlier buckets come from a table with one row per bucket, which
    is no larger than the list of edges and so is broadcast.  ``edges`` as in
    :func:`previous_within`.
    """
    edges = bucket_edges(df, order_col, rows_per_bucket) if edges is None else edges
    b = df.withColumn("_bucket", bucket_of(F.col(order_col), edges))
    local = (
        Window.partitionBy("_bucket")
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    b = b.withColumn("_local_max", F.max(value_col).over(local)).withColumn(
        "_is_last", F.lead(F.col(order_col)).over(Window.partitionBy("_bucket").orderBy(order_col)).isNull()
    )
    b = keep_whole(b)
    per_bucket = b.filter("_is_last").select(
        "_bucket", F.greatest("_local_max", value_col).alias("_bucket_max")
    )
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select("_bucket", F.max("_bucket_max").over(earlier).alias("_carry"))
    joined = b.join(F.broadcast(carry), "_bucket", "left")
    return joined.withColumn(out_col, F.greatest("_local_max", "_carry")).drop(
        "_bucket", "_local_max", "_carry", "_is_last"
    )


def time_blocks_with_lookahead(
    df: DataFrame, time_col: str, within: int, block: int | None = None
) -> DataFrame:
    """Assign rows to time blocks of ``block`` (>= ``within``) units and copy
    each row that lies less than ``within`` after its block's start into the
    previous block as well.

    Adds ``_block`` and ``_home`` (true for the row's own block).  A block
    then holds every row that can follow one of its own rows by less than
    ``within``, so patterns bounded by ``within`` are found exactly by a
    window over (key, block), started only from home rows.
    """
    block = max(block or within, within)
    home = df.withColumn("_block", F.floor(F.col(time_col) / F.lit(block)).cast("bigint")).withColumn(
        "_home", F.lit(True)
    )
    ahead = (
        home.filter(F.col(time_col) - F.col("_block") * F.lit(block) < F.lit(within))
        .withColumn("_block", F.col("_block") - 1)
        .withColumn("_home", F.lit(False))
    )
    return home.unionByName(ahead)


def running_max_within(
    df: DataFrame,
    keys: list[str],
    order_cols: list[str],
    value_col,
    out_col,
    time_col: str,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    edges: list[int] | None = None,
) -> DataFrame:
    """Add ``out_col``: the greatest ``value_col`` over the rows of the same
    ``keys`` up to and including this one in ``order_cols`` order.

    ``value_col`` and ``out_col`` may be lists of the same length to carry
    several maxima in one pass.  ``time_col`` (a number, the leading order
    column) defines the buckets.  Within a (key, bucket) this is a running
    window; the maxima of a key's earlier buckets come from a table with one
    row per (key, bucket), joined back on the same (key, bucket)
    partitioning the window already uses.
    """
    values = [value_col] if isinstance(value_col, str) else list(value_col)
    outs = [out_col] if isinstance(out_col, str) else list(out_col)
    edges = bucket_edges(df, time_col, rows_per_bucket) if edges is None else edges
    b = df.withColumn("_bucket", bucket_of(F.col(time_col), edges))
    local = (
        Window.partitionBy(*keys, "_bucket")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    ordered = Window.partitionBy(*keys, "_bucket").orderBy(*order_cols)
    marks = {f"_local{i}": F.max(v).over(local) for i, v in enumerate(values)}
    b = keep_whole(b.withColumns(marks | {"_is_last": F.lead(F.lit(1)).over(ordered).isNull()}))
    summary = b.filter("_is_last").select(
        *keys, "_bucket", *[F.col(f"_local{i}").alias(f"_bmax{i}") for i in range(len(values))]
    )
    across = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(
        *keys, "_bucket", *[F.max(f"_bmax{i}").over(across).alias(f"_carry{i}") for i in range(len(values))]
    )
    joined = b.join(carry, [*keys, "_bucket"], "left")
    joined = joined.withColumns({o: F.greatest(f"_local{i}", f"_carry{i}") for i, o in enumerate(outs)})
    return joined.drop("_bucket", "_is_last", *[f"_local{i}" for i in range(len(values))],
                       *[f"_carry{i}" for i in range(len(values))])


def next_above(rows: DataFrame, value: Column, marks: DataFrame, mark: Column, columns: list[str], out_col: str,
               edges: list[int] | None = None) -> DataFrame:
    """Add ``out_col``: a struct of ``columns`` of the first of ``marks`` whose
    ``mark`` is greater than the row's ``value`` (null if there is none).

    Both are whole numbers.  Of equal marks, the one with the smallest columns
    counts; these are numbers as well.
    """
    # Going from the greatest value down, the last mark passed is the answer.
    # A row comes before the marks equal to its value, so it does not see them.
    kind = marks.select(F.struct(mark.cast("long").alias("_m"), *[F.col(c).cast("long").alias(c) for c in columns]).alias("_n")).schema["_n"].dataType
    asked = rows.select(F.struct(*rows.columns).alias("_row"), (-2 * value - 1).cast("long").alias("_o"), F.lit(None).cast(kind).alias("_n"))
    named = F.struct((-mark).cast("long").alias("_m"), *[(-F.col(c)).cast("long").alias(c) for c in columns])
    given = marks.select(F.lit(None).cast(asked.schema["_row"].dataType).alias("_row"), (-2 * mark).cast("long").alias("_o"), named.alias("_n"))
    found = max_before(asked.unionByName(given), "_o", "_n", "_found", edges=edges).where("_row is not null")
    negated = F.struct(*[(-F.col(f"_found.{c}")).alias(c) for c in columns])
    return found.select("_row.*", F.when(F.col("_found").isNotNull(), negated).alias(out_col))


def number_rows(df: DataFrame, order_cols: list[str], out_col: str, edges: list[int] | None = None) -> DataFrame:
    """Add ``out_col``: each row's place in ``order_cols`` order, from 0.

    The first order column is a number and defines the buckets; rows are
    numbered inside each bucket and moved up by the number of rows before it.
    """
    edges = bucket_edges(df, order_cols[0]) if edges is None else edges
    b = df.withColumn("_bucket", bucket_of(F.col(order_cols[0]), edges))
    counts = b.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    # One row per bucket, no more than there are edges.
    before = counts.select("_bucket", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy("_bucket").orderBy(*order_cols)) - 1 + F.col("_before")
    return b.join(F.broadcast(before), "_bucket").withColumn(out_col, place).drop("_bucket", "_before")
