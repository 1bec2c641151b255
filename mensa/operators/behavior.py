"""Customer movement: consecutive visits, transitions, stay rates and return intervals.

Each account's visits are ordered by (ts, merchant_id, amount), unique per
account, and every visit is paired with the same account's next visit (k
visits give k - 1 pairs, across day boundaries, with no gap limit).

A plain ``lead`` over ``Window.partitionBy(account)`` would sort the whole
history of an account in one task, and one account can hold a large share of
all rows.  :func:`consecutive_visits` therefore deals the visits once, by account
and week, and pairs them inside each week.  Only the first and the last visit of
each account-week move again, to pair the last of one week with the first of
the account's next.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mensa.functions.calendar import seconds_between
from mensa.functions.filters import in_venues

VISIT_ORDER = ("ts", "merchant_id", "amount")


def consecutive_visits(
    tx: DataFrame,
    state: Sequence[str],
    entity: str = "account_id",
    order: Sequence[str] = VISIT_ORDER,
    split: F.Column | None = None,
    keep_last: bool = False,
) -> DataFrame:
    """Pair every visit with the entity's next visit.

    Returns ``entity``, ``src_<c>`` and ``dst_<c>`` for each state and order
    column (so ``src_ts`` and ``dst_ts`` too).  ``split`` (default: the week
    of ``ts``) cuts each entity's history into independently sorted pieces; it
    must be non-decreasing in ``order``.  With ``keep_last`` the entity's last
    visit is returned too, with NULL ``dst_*``, so every visit appears exactly
    once as a source.

    The default piece is the week: a very busy account is sorted a week at a
    time, and the window that joins the weeks holds one row per active week of an
    account.  In shorter pieces most customers have a single visit, so that nearly
    every visit would move twice.
    """
    split = F.date_trunc("week", F.col("ts")) if split is None else split
    # The order columns lead, so that the least and greatest struct are the first and the last visit.
    fields = list(dict.fromkeys([*order, *state]))
    visits = tx.select(entity, split.alias("_split"), F.struct(*fields).alias("v"))
    # Explicit: rows that a join has already dealt by entity alone would keep that partitioning.
    visits = visits.repartition(entity, "_split")

    inner = Window.partitionBy(entity, "_split").orderBy("v")
    within = visits.select(entity, F.col("v").alias("a"), F.lead("v").over(inner).alias("b")).where("b IS NOT NULL")
    ends = visits.groupBy(entity, "_split").agg(F.min("v").alias("first"), F.max("v").alias("last"))
    onward = F.lead("first").over(Window.partitionBy(entity).orderBy("_split"))
    across = ends.select(entity, F.col("last").alias("a"), onward.alias("b"))
    pairs = within.union(across if keep_last else across.where("b IS NOT NULL"))
    return pairs.select(
        entity,
        *[F.col(f"a.{c}").alias(f"src_{c}") for c in fields],
        *[F.col(f"b.{c}").alias(f"dst_{c}") for c in fields],
    )


def venue_transitions(tx: DataFrame) -> DataFrame:
    """Directed venue -> next venue pair counts: src, dst, n."""
    pairs = consecutive_visits(tx, ["venue"])
    return pairs.groupBy(F.col("src_venue").alias("src"), F.col("dst_venue").alias("dst")).agg(
        F.count(F.lit(1)).alias("n")
    )


def stall_transitions(tx: DataFrame) -> DataFrame:
    """Directed stall -> next stall pair counts; a stall is (venue, stall)."""
    pairs = consecutive_visits(tx, ["venue", "stall"])
    return pairs.groupBy("src_venue", "src_stall", "dst_venue", "dst_stall").agg(
        F.count(F.lit(1)).alias("n")
    )


def _stay(same: F.Column) -> list[F.Column]:
    return [
        F.sum(F.when(same, F.col("n")).otherwise(F.lit(0))).alias("stay"),
        F.sum("n").alias("out"),
    ]


def venue_stay_rate(transitions: DataFrame) -> DataFrame:
    """Per source venue: self-transitions, all outgoing ones and their percent."""
    return (
        transitions.groupBy(F.col("src").alias("venue"))
        .agg(*_stay(F.col("src") == F.col("dst")))
        .withColumn("stay_pct", F.lit(100.0) * F.col("stay") / F.col("out"))
        .select("venue", "stay", "out", "stay_pct")
    )


def stall_visits(tx: DataFrame) -> DataFrame:
    """Every visit with its stall and, when there is one, the account's next stall."""
    return consecutive_visits(tx, ["venue", "stall"], keep_last=True)


def stall_edges(visits: DataFrame) -> DataFrame:
    """Counts and source amounts per (stall, next stall), the next stall NULL for last visits.

    Bounded by stalls x (stalls + 1) rows; every per-stall behaviour figure
    follows from it.
    """
    return visits.groupBy("src_venue", "src_stall", "dst_venue", "dst_stall").agg(
        F.count(F.lit(1)).alias("n"), F.sum("src_amount").alias("total")
    )


def stall_stay_stats(edges: DataFrame) -> DataFrame:
    """Per stall: rows, amount, self-transitions and outgoing transitions, from :func:`stall_edges`."""
    has_next = F.col("dst_venue").isNotNull()
    same = has_next & (F.col("src_venue") == F.col("dst_venue")) & (F.col("src_stall") == F.col("dst_stall"))
    return edges.groupBy(F.col("src_venue").alias("venue"), F.col("src_stall").alias("stall")).agg(
        F.sum("n").alias("n"),
        F.sum("total").alias("total"),
        F.sum(F.when(same, F.col("n")).otherwise(F.lit(0))).alias("stay"),
        F.sum(F.when(has_next, F.col("n")).otherwise(F.lit(0))).alias("out"),
    )


def stall_transitions_from_edges(edges: DataFrame) -> DataFrame:
    """The stall -> next stall counts of :func:`stall_edges`."""
    return edges.where(F.col("dst_venue").isNotNull()).select(
        "src_venue", "src_stall", "dst_venue", "dst_stall", "n"
    )


def stay_rate_columns(stats: DataFrame) -> DataFrame:
    return stats.select(
        "venue",
        "stall",
        "stay",
        "out",
        F.when(F.col("out") > 0, F.lit(100.0) * F.col("stay") / F.col("out")).alias("stay_pct"),
    )


def stall_stay_rate(tx: DataFrame) -> DataFrame:
    """Per stall of ``tx``: stay, out and stay percent (NULL with no outgoing pair).

    One pass: each visit is a source exactly once, so stalls seen only as an
    account's last visit are kept with out = 0.
    """
    return stay_rate_columns(stall_stay_stats(stall_edges(stall_visits(tx))))


def price_and_stay(stats: DataFrame) -> DataFrame:
    """Mean price and stay percent per stall, rounded half up to 2 places, from :func:`stall_stay_stats`."""
    return stats.select(
        "venue",
        "stall",
        round_half_up(F.col("total"), F.col("n")).alias("price"),
        F.when(F.col("out") > 0, round_half_up(F.col("stay") * 100, F.col("out"))).alias("stay_pct"),
    )


def round_half_up(numerator: F.Column, denominator: F.Column, places: int = 2) -> F.Column:
    """numerator / denominator rounded half up on the exact decimal quotient, as a double."""
    q = numerator.cast("decimal(38,10)") / denominator.cast("decimal(20,0)")
    return F.round(q, places).cast("double")


def price_vs_stay(tx: DataFrame) -> DataFrame:
    """Per stall: mean price and stay percent, both rounded half up to 2 places."""
    return price_and_stay(stall_stay_stats(stall_edges(stall_visits(tx))))


def price_vs_stay_for_venue(tx: DataFrame, venue: int = 1) -> DataFrame:
    """The price-versus-stay rows of one venue; stays still count pairs into any stall."""
    return price_vs_stay(tx).where(in_venues([venue]))


def dining_companions(tx: DataFrame, within_seconds: int = 60, min_days: int = 2) -> DataFrame:
    """Pairs of accounts that pay right after one another at a terminal on ``min_days`` dates or more.

    The payments of a terminal are paired like the visits of an account, a
    week at a time, so a busy terminal is spread over many tasks.
    """
    pairs = consecutive_visits(tx, ["venue", "date"], "merchant_id", ("ts", "account_id", "amount"))
    meetings = pairs.where(
        (F.col("src_account_id") != F.col("dst_account_id"))
        & (seconds_between(F.col("src_ts"), F.col("dst_ts")) <= within_seconds)
    )
    both = [F.col("src_account_id"), F.col("dst_account_id")]
    daily = meetings.groupBy(
        F.least(*both).alias("account_a"), F.greatest(*both).alias("account_b"),
        F.col("src_date").alias("date"), F.col("src_venue").alias("venue"),
    ).agg(F.count(F.lit(1)).alias("n"))
    return (
        daily.groupBy("account_a", "account_b")
        .agg(
            F.sum("n").alias("meetings"),
            F.size(F.collect_set("date")).cast("bigint").alias("days"),
            F.size(F.collect_set("venue")).cast("bigint").alias("venues"),
        )
        .where(F.col("days") >= min_days)
    )


def frequent_venue_paths(tx: DataFrame, min_pct: float = 1.0, least_length: int = 3, most_length: int = 1000) -> DataFrame:
    """Paths over ``least_length`` venues or more that at least ``min_pct`` percent of all customer days contain.

    A customer day is an account's visits of one date, in order; it contains a path if the venues occur
    in that order, with other visits between them or not.  Days with the same venues in the same order are
    counted together.  Paths grow by one venue at a time, and only paths that are frequent themselves grow:
    of each day the venues behind a path's first occurrence are kept, and the next venue is one of those.
    Days that are too short for a listed path count in the total only.
    """
    # Explicit: rows that a join has already dealt by account alone would keep that partitioning.
    visits = tx.select("account_id", "date", F.struct("ts", "merchant_id", "amount", "venue").alias("v"))
    in_order = F.sort_array(F.collect_list("v"))
    days = (
        visits.repartition("account_id", "date")
        .groupBy("account_id", "date")
        .agg(F.transform(in_order, lambda v: v["venue"]).alias("rest"))
        .groupBy("rest")
        .agg(F.count(F.lit(1)).alias("n"))
        .checkpoint()
    )
    total = days.agg(F.sum("n")).first()[0] or 0
    behind = days.where(F.size("rest") >= least_length).select(F.lit("").alias("path"), "rest", "n")
    listed = None
    for length in range(1, most_length + 1):
        following = behind.select("path", "rest", "n", F.explode(F.array_distinct("rest")).alias("venue"))
        grown = following.select(
            F.concat_ws(">", F.nullif("path", F.lit("")), "venue").alias("path"),
            F.expr("slice(rest, int(array_position(rest, venue)) + 1, size(rest))").alias("rest"),
            "n",
        )
        frequent = grown.groupBy("path").agg(F.sum("n").alias("days")).where(F.col("days") * 100 >= F.lit(min_pct) * total)
        frequent = frequent.withColumn("length", F.lit(length)).checkpoint()
        if length >= least_length or frequent.isEmpty():
            listed = frequent if listed is None else listed.union(frequent)
        if frequent.isEmpty():
            break
        long_enough = F.size("rest") >= max(1, least_length - length)
        going_on = grown.where(long_enough).join(F.broadcast(frequent.select("path")), "path", "left_semi")
        behind = going_on.groupBy("path", "rest").agg(F.sum("n").alias("n")).checkpoint()
    return listed.select("path", "length", "days", (F.lit(100.0) * F.col("days") / F.lit(max(total, 1))).alias("pct"))


def return_interval_by_venue(tx: DataFrame) -> DataFrame:
    """Per source venue: pairs, same-venue pairs and the mean gap to the next visit in hours."""
    pairs = consecutive_visits(tx, ["venue"]).withColumn(
        "gap_h", seconds_between(F.col("src_ts"), F.col("dst_ts")) / F.lit(3600.0)
    )
    same = F.col("src_venue") == F.col("dst_venue")
    return pairs.groupBy(F.col("src_venue").alias("venue")).agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count_if(same).alias("same_venue"),
        F.avg("gap_h").alias("mean_gap_hours"),
        F.avg(F.when(same, F.col("gap_h"))).alias("mean_same_gap_hours"),
    )


def _stationary(pdf: pd.DataFrame, tol: float, max_iter: int) -> pd.DataFrame:
    states = sorted(pdf["src"].unique())
    index = {s: i for i, s in enumerate(states)}
    m = len(states)
    p = [[0.0] * m for _ in range(m)]
    out = pdf.groupby("src")["n"].sum()
    for src, dst, n in pdf[["src", "dst", "n"]].itertuples(index=False):
        if dst in index:
            p[index[src]][index[dst]] = n / out[src]
    pi = [1.0 / m] * m
    for _ in range(max_iter):
        nxt = [sum(pi[i] * p[i][j] for i in range(m)) for j in range(m)]
        total = sum(nxt)
        nxt = [x / total for x in nxt]
        done = max(abs(a - b) for a, b in zip(nxt, pi)) <= tol
        pi = nxt
        if done:
            break
    return pd.DataFrame({"venue": states, "share": pi})


def transition_stationary_share(
    tx: DataFrame, transitions: DataFrame | None = None, tol: float = 1e-12, max_iter: int = 100_000
) -> DataFrame:
    """Long-run venue shares implied by the transition probabilities, beside observed shares.

    The transition counts are aggregated by Spark; the stationary vector is
    found by power iteration over that venue-by-venue table, whose size is
    bounded by the number of venues squared, inside one grouped pandas task.
    """
    transitions = venue_transitions(tx) if transitions is None else transitions
    edges = transitions.select(
        F.lit(0).alias("_g"), F.col("src").cast("long"), F.col("dst").cast("long"), F.col("n").cast("long")
    )
    shares = edges.groupBy("_g").applyInPandas(
        lambda pdf: _stationary(pdf, tol, max_iter), schema="venue long, share double"
    )
    counts = tx.groupBy("venue").agg(F.count(F.lit(1)).alias("n"))
    observed = counts.select(
        F.col("venue").cast("long").alias("venue"),
        (F.col("n") / F.sum("n").over(Window.partitionBy())).alias("observed_share"),
    )
    return shares.join(observed, "venue", "left").select(
        F.col("venue").cast("int").alias("venue"), "share", "observed_share"
    )
