"""Daily vote-weighted rating series per tag.

The central question of the library: for a tag (a genre, keyword, company,
person...) and a calendar day, how many votes have all items released up to
that day gathered, and what is their vote-weighted mean rating?

The naive plan copies every tagged item onto every later day and aggregates;
its intermediate size is *items x days*.  Here the work is ordered so that the
big input is only ever aggregated:

1. ``daily_totals``: group the tagged rows by (tag, day) into sums of votes
   and rating*votes.  Partial aggregation combines rows before
   the shuffle, so a hot tag or a film exported thousands of times costs no
   more shuffle than its number of distinct release days.
2. ``cumulative_daily``: per tag, ordered by day, take running sums and the
   next release day, then explode each (tag, day) row over the days until the
   next release (or the horizon).  The window sorts at most one row per
   release day per tag, and the explosion only creates output rows.

Sums are doubles, like the measures, so no number of votes is too large and no
rating too fine.  Whole votes add up exactly as far as doubles count, to 2^53;
weighted ratings can differ in their last digits when rows come in another order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagtrends.functions.text import date_key, year_of_key

# Parts into which the rows of one day and tag are divided for a join.
SHARE_PARTS = 16

# Days in a piece of a series that is written in one go; a multiple of 8, see each_day.
PIECE_DAYS = 512

VOTES = "votes"
RATING = "rating"
WEIGHT_SUM = "w"
WEIGHTED_RATING_SUM = "vw"


def weighted_sums(votes: Column | str, rating: Column | str) -> list[Column]:
    """Aggregates ``w = sum(votes)`` and ``vw = sum(rating * votes)``.

    ``sum`` skips NULLs, so a record without votes adds to neither and a
    record with votes but no rating adds to ``w`` only; both stay NULL while
    no record contributes.
    """
    v, r = (F.col(c) if isinstance(c, str) else c for c in (votes, rating))
    return [F.sum(v).alias(WEIGHT_SUM), F.sum(v * r).alias(WEIGHTED_RATING_SUM)]


def mean_rating(vw: Column | str, w: Column | str) -> Column:
    """``vw / w`` as a double, NULL when either is NULL or ``w`` is 0."""
    vw = F.col(vw) if isinstance(vw, str) else vw
    w = F.col(w) if isinstance(w, str) else w
    return F.try_divide(vw.cast("double"), F.when(w != 0, w.cast("double")))


def daily_totals(
    rows: DataFrame,
    keys: Sequence[str],
    day: str = "day",
    votes: str = VOTES,
    rating: str = RATING,
) -> DataFrame:
    """One row per (keys, day) with the sums ``w`` and ``vw``."""
    return rows.groupBy(*keys, day).agg(*weighted_sums(votes, rating))


def weighted_rating(
    rows: DataFrame,
    keys: Sequence[str],
    day: str = "day",
    votes: str = VOTES,
    rating: str = RATING,
) -> DataFrame:
    """Total votes and vote-weighted mean rating per release day and key."""
    daily = daily_totals(rows, keys, day, votes, rating)
    return daily.select(
        date_key(day).alias("date"),
        *keys,
        F.col(WEIGHT_SUM).cast("double").alias("vote_count"),
        mean_rating(WEIGHTED_RATING_SUM, WEIGHT_SUM).alias("vote_average"),
    )


def latest_day(rows: DataFrame, day: str = "day") -> Column:
    """The greatest ``day`` of ``rows`` as a scalar subquery column."""
    return rows.agg(F.max(day)).scalar()


def latest_total_day(daily: DataFrame, day: str = "day") -> Column:
    """The greatest ``day`` of ``daily_totals`` rows, as a scalar subquery.

    The maximum is taken over a struct of every column of ``daily`` so that
    column pruning leaves the subquery's aggregation identical to the main
    query's: Spark then reuses the shuffled daily totals instead of scanning
    and parsing the input a second time.
    """
    rest = [c for c in daily.columns if c != day]
    return daily.agg(F.max(F.struct(day, *rest)).alias("_last")).scalar()[day]


def cumulative_daily(
    rows: DataFrame,
    keys: Sequence[str],
    day: str = "day",
    votes: str = VOTES,
    rating: str = RATING,
    horizon: Column | str | None = None,
) -> DataFrame:
    """Gap-free daily cumulative votes and weighted rating per key.

    ``rows`` hold one tagged record each with a non-null ``day`` (date) and
    double ``votes``/``rating`` (NULL allowed).  Each series starts on its
    first release day and runs through ``horizon`` (a date literal or
    column); by default the horizon is the latest day in ``rows``.  Records
    released after an explicit horizon are ignored.

    Columns: ``date`` (yyyyMMdd int), the keys, ``vote_count``,
    ``vote_average`` (doubles) and ``year``.
    """
    if horizon is None:
        daily = daily_totals(rows, keys, day, votes, rating)
        end = latest_total_day(daily, day)
    else:
        end = F.to_date(F.lit(horizon)) if isinstance(horizon, str) else horizon
        daily = daily_totals(rows.filter(F.col(day) <= end), keys, day, votes, rating)
    return cumulate_days(daily, keys, day, end)


def running_segments(daily: DataFrame, keys: Sequence[str], day: str, end: Column) -> DataFrame:
    """Per key and release day: the running sums and the day range they hold.

    ``_from`` is the release day, ``_to`` the day before the key's next
    release day (or ``end``), ``_cw``/``_cvw`` the running sums.

    The per-day sums are small next to what is filled from them, so adaptive
    execution would merge their shuffle into very few partitions and leave
    the filling to one or two tasks.  Partitioning them by key into the
    session's shuffle partition count (a fixed-count repartition, which
    adaptive execution keeps) spreads the filling over the cluster; the
    window reuses that partitioning, so no shuffle is added.
    """
    parts = int(daily.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    by_day = Window.partitionBy(*keys).orderBy(day)
    running = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.repartition(parts, *keys).select(
        *keys,
        F.col(day).alias("_from"),
        F.coalesce(F.date_sub(F.lead(day).over(by_day), 1), end).alias("_to"),
        F.sum(WEIGHT_SUM).over(running).alias("_cw"),
        F.sum(WEIGHTED_RATING_SUM).over(running).alias("_cvw"),
    )


def each_day(spans: DataFrame, first: str, last: Column | str, day: str) -> DataFrame:
    """Repeats each row on every day from ``first`` to ``last``, as ``day`` in place of ``first``.

    Filled tables are far larger than what they are filled from, so their
    files must stay small.  Spans are cut at fixed days into pieces, and each
    partition has the whole pieces of the same days one after the other.  The
    values of a piece then are one run, and its days the same sequence as in
    the piece before, which columnar files store as a reference.
    """
    others = [c for c in spans.columns if c != first]
    end = F.col(last) if isinstance(last, str) else last

    def piece(day: Column) -> Column:
        return F.floor(F.unix_date(day) / PIECE_DAYS).cast("int")

    def start(number: Column) -> Column:
        return F.date_from_unix_date(number * PIECE_DAYS)

    spans = spans.withColumn("_end", end).filter(F.col(first) <= F.col("_end"))
    cut_up = spans.withColumn("_piece", F.explode(F.sequence(piece(F.col(first)), piece(F.col("_end")))))
    pieces = cut_up.select(
        *others,
        "_piece",
        F.greatest(first, start(F.col("_piece"))).alias("_first"),
        F.least("_end", F.date_sub(start(F.col("_piece") + 1), 1)).alias("_last"),
    )
    whole = F.date_diff("_last", "_first") == PIECE_DAYS - 1
    ordered = pieces.sortWithinPartitions(whole, "_piece")
    return ordered.select(*others, F.explode(F.sequence("_first", "_last")).alias(day))


def cumulate_days(daily: DataFrame, keys: Sequence[str], day: str, end: Column) -> DataFrame:
    """Running sums over ``daily_totals`` rows, filled to one row per day.

    The two measures are computed once per segment, before the explosion
    repeats them on every day of the segment.
    """
    segments = running_segments(daily, keys, day, end).select(
        *keys,
        "_from",
        "_to",
        F.col("_cw").cast("double").alias("vote_count"),
        mean_rating("_cvw", "_cw").alias("vote_average"),
    )
    dated = each_day(segments, "_from", "_to", "_day").withColumn("date", date_key("_day"))
    return dated.select(
        "date",
        *keys,
        "vote_count",
        "vote_average",
        year_of_key("date").alias("year"),
    )


def hold_values(changes: DataFrame, keys: Sequence[str], day: str, end: Column) -> DataFrame:
    """Repeats each row of ``changes`` (one per key and day) on every day until the key's next one, or ``end``.

    ``date`` (yyyyMMdd) and ``year`` replace ``day``.
    """
    parts = int(changes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    until = F.coalesce(F.date_sub(F.lead(day).over(Window.partitionBy(*keys).orderBy(day)), 1), end)
    others = [c for c in changes.columns if c != day]
    spread = changes.repartition(parts, *keys).withColumn("_to", until)
    filled = each_day(spread, day, "_to", "_day").withColumn("date", date_key("_day"))
    return filled.select("date", *others, year_of_key("date").alias("year"))


def year_end_values(
    rows: DataFrame,
    keys: Sequence[str],
    day: str = "day",
    votes: str = VOTES,
    rating: str = RATING,
) -> DataFrame:
    """The cumulative series' last value in every year, without filling days.

    A series' last row in year y is on min(31 December y, horizon).  Each
    running segment emits only the years whose last day it contains, so the
    work is proportional to segments plus years, not to days.
    """
    daily = daily_totals(rows, keys, day, votes, rating)
    end = latest_total_day(daily, day)
    segments = running_segments(daily, keys, day, end)
    years = segments.select(
        *keys,
        "_to",
        "_cw",
        "_cvw",
        F.explode(F.sequence(F.year("_from"), F.year("_to"))).alias("year"),
    )
    at = F.least(F.make_date(F.col("year"), F.lit(12), F.lit(31)), end)
    snap = years.withColumn("_at", at).filter(F.col("_at") <= F.col("_to"))
    return snap.select(
        F.col("year").cast("int").alias("year"),
        *keys,
        date_key("_at").alias("date"),
        F.col("_cw").cast("double").alias("vote_count"),
        mean_rating("_cvw", "_cw").alias("vote_average"),
    )


def fill_days(rows: DataFrame, day: str = "day", horizon: Column | None = None) -> DataFrame:
    """Repeat each dated row on every day from its own day to the horizon.

    The expand-first form of the series: its output is *rows x days*, so it is
    meant for inspection and for testing the aggregate-first plan, not for
    feeding large aggregations.  ``date`` replaces ``day`` as yyyyMMdd.

    The rows are spread over the shuffle partitions before the expansion:
    a small input can sit in one scan partition, and its expansion would
    then run as one task.
    """
    end = latest_day(rows, day) if horizon is None else horizon
    others = [c for c in rows.columns if c != day]
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return each_day(rows.repartition(parts), day, end, "_d").select(*others, date_key("_d").alias("date"))


def share_of_total(
    rows: DataFrame,
    keys: Sequence[str],
    day: str = "day",
    votes: str = VOTES,
) -> DataFrame:
    """Each row's share of its (day, keys) group's total votes.

    Group totals come from a partially aggregated ``groupBy`` joined back on
    the group key, rather than an unordered window, which would put every row
    of a busy (day, tag) group into one task.  For the join each group is
    divided into SHARE_PARTS parts by a hash of its rows, with a copy of the
    total for each, so a busy group is spread over as many tasks.
    Rows with NULL votes keep their row with a NULL share.
    """
    group = [day, *keys]
    parts = F.explode(F.sequence(F.lit(0), F.lit(SHARE_PARTS - 1)))
    totals = rows.groupBy(*group).agg(F.sum(votes).alias("_total")).withColumn("_part", parts)
    spread = rows.withColumn("_part", F.pmod(F.xxhash64(*rows.columns), F.lit(SHARE_PARTS)).cast("int"))
    total = F.col("_total")
    return spread.join(totals, [*group, "_part"]).select(
        date_key(day).alias("date"),
        *keys,
        F.col(votes).alias("vote_count"),
        total.alias("total"),
        F.try_divide(F.col(votes), F.when(total != 0, total)).alias("share"),
    )
