"""Relational operators shared by the jobs.

Each is a composition of built-in DataFrame operations, written so that a
key holding a large share of the rows never forces all of those rows
through one task: grouped results go through partial (map-side)
aggregation, per-group winners through a partial group limit, and
medians through per-value counts whose size is bounded by the value
domain rather than by the row count.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spindle.session import ensure_checkpoint_dir

# Largest table a job broadcasts after checking its size.
DEFAULT_BROADCAST_ROWS = 2_000_000
DEFAULT_BROADCAST_BYTES = 128 << 20


def row_bytes(df: DataFrame) -> Column:
    """About how much memory a row takes when it is broadcast."""
    return sum((F.coalesce(F.octet_length(c), F.lit(0)) if t in ("string", "binary") else F.lit(0) for c, t in df.dtypes),
               F.lit(16 + 16 * len(df.columns)))


# ---------------------------------------------------------------- joins

def broadcast_when_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS,
                         materialize: bool = True,
                         max_bytes: int = DEFAULT_BROADCAST_BYTES) -> tuple[DataFrame, bool]:
    """Mark ``df`` for broadcast only after checking it has at most
    ``max_rows`` rows and takes at most ``max_bytes``.

    With ``materialize`` the table is first written to the shared
    checkpoint folder, so an aggregate is computed once, not once for the
    check and again for the join. Returns (table, broadcast?); beyond the
    bound the caller's join falls back to a shuffled join (with adaptive
    skew handling).
    """
    if materialize:
        ensure_checkpoint_dir(df.sparkSession)
        df = df.checkpoint(eager=True)
    n, size = df.agg(F.count("*"), F.coalesce(F.sum(row_bytes(df)), F.lit(0))).first()
    if n <= max_rows and size <= max_bytes:
        return F.broadcast(df), True
    return df, False


def join_in_slices(big: DataFrame, small: DataFrame, key: str,
                   max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Inner join that never shuffles ``big``: ``small`` is computed once and
    broadcast, in as many slices by ``key`` as keep each within ``max_bytes``;
    ``big`` is scanned once per slice."""
    ensure_checkpoint_dir(small.sparkSession)
    small = small.checkpoint(eager=True)
    size = small.agg(F.sum(row_bytes(small))).first()[0] or 0
    n = max(1, -(-size // max_bytes))
    slices = [small.where(F.pmod(F.hash(key), F.lit(n)) == i) if n > 1 else small for i in range(n)]
    return reduce(DataFrame.unionByName, [big.join(F.broadcast(s), key) for s in slices])


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner",
               max_rows: int = DEFAULT_BROADCAST_ROWS,
               materialize: bool = True) -> DataFrame:
    """Join ``big`` to ``small``, broadcasting ``small`` when its checked
    size allows, else shuffling both sides."""
    side, _ = broadcast_when_small(small, max_rows, materialize)
    return big.join(side, on, how)


def membership_flag(df: DataFrame, probe: Column, lookup: DataFrame,
                    lookup_col: str, out: str, max_rows: int = DEFAULT_BROADCAST_ROWS
                    ) -> DataFrame:
    """Add ``out`` = 1 when ``probe`` equals some value of
    ``lookup[lookup_col]``, else 0 (NULL gives 0). Repeated lookup values
    never multiply rows."""
    values = lookup.select(F.col(lookup_col).alias("_member")).where(
        F.col("_member").isNotNull()).distinct()
    values, _ = broadcast_when_small(values, max_rows)
    joined = df.withColumn("_probe", probe).join(
        values, F.col("_probe") == F.col("_member"), "left")
    return (joined.withColumn(out, F.when(F.col("_member").isNotNull(), 1).otherwise(0))
                  .drop("_probe", "_member"))


def pair_measures(df: DataFrame, keys: list[str], kind: str, left: str,
                  right: str, value: str, left_name: str, right_name: str
                  ) -> DataFrame:
    """Put two measures of the same key on one row: every ``left`` row of
    a key paired with every ``right`` row of that key (repeats multiply,
    a key lacking either gives no row)."""
    a = df.where(F.col(kind) == left).select(*keys, F.col(value).alias(left_name))
    b = df.where(F.col(kind) == right).select(*keys, F.col(value).alias(right_name))
    return a.join(b, keys, "inner")


# ------------------------------------------------------ per-group winners

def top_per_group(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Every row whose ``value`` equals its group's maximum (ties kept).

    Rows with a NULL key or value are dropped. The ``rank() == 1`` filter
    lets Spark insert a partial group limit before the shuffle, so only
    each task's local leaders are exchanged.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(value).desc())
    cond = F.col(value).isNotNull()
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return (df.where(cond).withColumn("_rank", F.rank().over(w))
              .where(F.col("_rank") == 1).drop("_rank"))


def argmax_one(df: DataFrame, keys: list[str], value: str, label: str) -> DataFrame:
    """One row per group: the maximum ``value``; ties go to the greatest
    ``label``. A single partial aggregation."""
    best = F.max(F.struct(F.col(value).alias("v"), F.col(label).alias("l")))
    return (df.where(F.col(value).isNotNull() & F.col(label).isNotNull())
              .groupBy(*keys).agg(best.alias("_best"))
              .select(*keys, F.col("_best.l").alias(label), F.col("_best.v").alias(value)))


def argmax_concat(df: DataFrame, keys: list[str], value: str, label: str,
                  sep: str = ", ") -> DataFrame:
    """One row per group: the maximum ``value`` and the distinct tied
    labels, sorted and joined by ``sep``."""
    leaders = top_per_group(df.where(F.col(label).isNotNull()), keys, value)
    return (leaders.groupBy(*keys)
                   .agg(F.max(value).alias(value),
                        F.array_join(F.array_sort(F.collect_set(label)), sep).alias(label))
                   .select(*keys, label, value))


def join_group_max(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Rows equal to their group's maximum, by aggregating and joining
    back (same rows as :func:`top_per_group` for non-NULL keys). While the
    maxima are small enough to broadcast, no row is sorted or shuffled."""
    maxes = df.groupBy(*keys).agg(F.max(value).alias("_max"))
    return join_small(df, maxes, keys).where(F.col(value) == F.col("_max")).drop("_max")


def union_keep_min(a: DataFrame, b: DataFrame, key: str, cost: str,
                   tie: str | None = None) -> DataFrame:
    """Bag union, then the cheapest row per key (ties to the smallest
    ``tie`` column when given)."""
    u = a.unionByName(b)
    others = [c for c in u.columns if c not in (key, cost)]
    order = [F.col(cost)] + ([F.col(tie)] if tie else []) + [F.col(c) for c in others if c != tie]
    best = F.min(F.struct(*[o.alias(f"_{i}") for i, o in enumerate(order)],
                          *[F.col(c).alias(c) for c in others]))
    return (u.groupBy(key).agg(best.alias("_b"))
             .select(key, F.col("_b._0").alias(cost), *[F.col(f"_b.{c}").alias(c) for c in others]))


# ------------------------------------------------------------ aggregates

def exact_mean(value: Column) -> Column:
    """Mean of a DECIMAL column: exact decimal sum over the count, as a
    double (NULL when there is no non-NULL value)."""
    return F.try_divide(F.sum(value).cast("double"), F.count(value).cast("double"))


def exact_summary(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Per group: ``count`` of non-NULL values, their exact ``total``, the
    exact ``average`` (total over count, as a double) and the exact
    ``median`` (the middle value, or the mean of the two middle values).

    Everything comes from one per-value count table: a partial
    aggregation to (key, value, count), then a running count per group.
    Memory and the per-group sort are bounded by the number of distinct
    values (for DECIMAL(7,2), at most 2*10^7), never by the number of
    rows, so a group holding most rows costs no more than a small one.
    Groups whose values are all NULL still get a row (count 0).
    """
    v = F.col(value)
    counts = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    known_c = F.when(v.isNotNull(), F.col("_c"))
    running = Window.partitionBy(*keys).orderBy(value).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*keys)
    ranked = (counts.withColumn("_hi", F.sum(known_c).over(running))
                    .withColumn("_n", F.coalesce(F.sum(known_c).over(whole), F.lit(0)))
                    .withColumn("_lo", F.col("_hi") - F.col("_c") + 1)
                    .withColumn("_m1", F.floor((F.col("_n") + 1) / 2))
                    .withColumn("_m2", F.floor(F.col("_n") / 2) + 1))

    def pick(m):
        inside = v.isNotNull() & (F.col("_lo") <= F.col(m)) & (F.col(m) <= F.col("_hi"))
        return F.max(F.when(inside, v))

    summary = ranked.groupBy(*keys).agg(
        F.sum(known_c).alias("_count"), F.sum(v * F.col("_c")).alias("total"),
        pick("_m1").alias("_v1"), pick("_m2").alias("_v2"))
    return summary.select(
        *keys, F.coalesce(F.col("_count"), F.lit(0)).alias("count"), "total",
        F.try_divide(F.col("total").cast("double"), F.col("_count").cast("double")).alias("average"),
        ((F.col("_v1") + F.col("_v2")) / 2).cast("double").alias("median"))


def exact_median(df: DataFrame, keys: list[str], value: str,
                 out: str = "median") -> DataFrame:
    """Exact median of ``value`` per group (see :func:`exact_summary`);
    groups without a non-NULL value are left out."""
    summary = exact_summary(df.where(F.col(value).isNotNull()), keys, value)
    return summary.select(*keys, F.col("median").alias(out))


def pearson(df: DataFrame, x: str, y: str) -> DataFrame:
    """One row (r, r2): population Pearson correlation over complete pairs;
    NULL with fewer than two pairs or zero variance on either side."""
    pairs = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    r = F.try_divide(F.covar_pop(F.col(x).cast("double"), F.col(y).cast("double")),
                     F.stddev_pop(F.col(x).cast("double")) * F.stddev_pop(F.col(y).cast("double")))
    return pairs.agg(r.alias("r")).select("r", (F.col("r") * F.col("r")).alias("r2"))


def linear_fit_columns(x: Column, y: Column) -> list[Column]:
    """Least-squares slope and intercept of y on x, NULL until two distinct
    x values are seen. Usable in batch and streaming aggregations."""
    return [F.regr_slope(y, x).alias("slope"), F.regr_intercept(y, x).alias("intercept")]


# --------------------------------------------------------- running sums

def steps_to_threshold(df: DataFrame, key: str, order: list[str], value: str,
                       threshold, out: str = "steps") -> DataFrame:
    """Per ``key``: the 1-based position, in ``order``, of the first row at
    which the running sum of ``value`` reaches ``threshold`` (NULL if it
    never does; negative values lower the sum). Rows with NULL ``value``
    are skipped; every key present gets a row.

    Two levels keep a key with a very large share of the rows from
    landing in one task: a window per (key, first order column) computes
    in-bucket running sums and peaks, a window per key over the small
    bucket summaries finds the bucket where the sum first reaches the
    threshold, and only that bucket's rows are scanned for the exact row.
    """
    bucket, rest = order[0], order[1:]
    rows = df.where(F.col(value).isNotNull()).select(key, *order, value)
    in_bucket = Window.partitionBy(key, bucket).orderBy(*rest).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    rows = (rows.withColumn("_pos", F.row_number().over(
                    Window.partitionBy(key, bucket).orderBy(*rest)))
                .withColumn("_prefix", F.sum(value).over(in_bucket)))
    buckets = rows.groupBy(key, bucket).agg(
        F.count(F.lit(1)).alias("_n"), F.sum(value).alias("_sum"),
        F.max("_prefix").alias("_peak"))
    before = Window.partitionBy(key).orderBy(bucket).rowsBetween(
        Window.unboundedPreceding, -1)
    buckets = (buckets.withColumn("_sum_before", F.coalesce(F.sum("_sum").over(before), F.lit(0)))
                      .withColumn("_n_before", F.coalesce(F.sum("_n").over(before), F.lit(0))))
    crossing = (buckets.where(F.col("_sum_before") + F.col("_peak") >= threshold)
                       .groupBy(key).agg(F.min(F.struct(bucket, "_sum_before", "_n_before")).alias("_x"))
                       .select(key, F.col(f"_x.{bucket}").alias(bucket),
                               F.col("_x._sum_before").alias("_sum_before"),
                               F.col("_x._n_before").alias("_n_before")))
    hits = (rows.join(crossing, [key, bucket])
                .where(F.col("_sum_before") + F.col("_prefix") >= threshold)
                .groupBy(key).agg((F.min("_pos") + F.first("_n_before")).cast("int").alias(out)))
    keys = df.select(key).distinct()
    return keys.join(hits, key, "left")


# ----------------------------------------------------------------- keyed

def latest_per_key(df: DataFrame, keys: list[str], order: list[str] | None = None
                   ) -> DataFrame:
    """One row per key: the last by ``order`` (any one when no order)."""
    if not order:
        return df.dropDuplicates(keys)
    w = Window.partitionBy(*keys).orderBy(*[F.col(o).desc() for o in order])
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def upsert(base: DataFrame, updates: DataFrame, keys: list[str],
           order: list[str] | None = None) -> DataFrame:
    """Merge ``updates`` into ``base``: an update replaces the base row with
    the same key, otherwise it is added; among several updates of one key
    the last by ``order`` wins.

    Both inputs are read once and meet in a single shuffle on the key: the
    union is ranked per key with updates ahead of the base.
    """
    columns = base.columns
    tagged = (base.select(*columns, F.lit(0).alias("_src"))
                  .unionByName(updates.select(*columns, F.lit(1).alias("_src"))))
    ranking = [F.col("_src").desc()] + [F.col(o).desc() for o in (order or [])]
    w = Window.partitionBy(*keys).orderBy(*ranking)
    return (tagged.withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
                  .select(*columns))
