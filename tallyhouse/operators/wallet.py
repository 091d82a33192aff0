"""Wallet activity: accepted events at known publishers, split into redemption and spending.

The publisher join is an inner join that drops events of unknown publishers and
repeats events of publishers listed twice, so it changes totals although no
report shows the name. The totals plans below pre-aggregate events per
(month, publisher, class) before the join and weight each group by how many
times its publisher is listed: the join then touches one row per group instead
of one per event, and a publisher holding a large share of all events is
collapsed map-side before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.expressions import OpenMonth, accepted, in_month, is_redemption, utc_month

EVENT_COLUMNS = ("publisher_id", "product", "amount", "accepted", "updated_at")


def accepted_events(events: DataFrame, month: OpenMonth | None = None) -> DataFrame:
    """Events with ``accepted = 1``, cut to ``month`` (every month when None)."""
    df = events.where(accepted("accepted"))
    if month is not None:
        df = df.where(in_month(events, "updated_at", month))
    return df


def join_publishers(events: DataFrame, publishers: DataFrame) -> DataFrame:
    """Every event paired with each publisher row of the same id (inner join)."""
    return events.join(publishers, events.publisher_id == publishers.id, "inner").select(
        *EVENT_COLUMNS, "id", "name"
    )


def with_publisher_name(events: DataFrame, publishers: DataFrame) -> DataFrame:
    """Events kept whole, plus ``publisher_name`` from every publisher row of their id."""
    p = publishers.select(F.col("id"), F.col("name").alias("publisher_name"))
    return events.join(p, events.publisher_id == p.id, "inner").select(*EVENT_COLUMNS, "publisher_name")


def wallet_activity(events: DataFrame, publishers: DataFrame, month: OpenMonth) -> DataFrame:
    """The month's accepted events, each with its publisher's name."""
    return with_publisher_name(accepted_events(events, month), publishers)


def project_star(events: DataFrame, publishers: DataFrame) -> DataFrame:
    """Accepted events of every month, kept whole, with the publisher name added."""
    return with_publisher_name(accepted_events(events), publishers)


def _event_groups(events: DataFrame, month: OpenMonth | None, key: tuple[str, Column] | None) -> DataFrame:
    """Accepted events per (key, publisher, class): row count and amount sum.

    ``key`` is a named period column such as the UTC month or day; None groups a
    fixed month by publisher and class alone.
    """
    df = accepted_events(events, month).where(F.col("publisher_id").isNotNull())
    keys = [key[1].alias(key[0])] if key is not None else []
    return df.groupBy(*keys, "publisher_id", is_redemption("product").alias("redeem")).agg(
        F.count(F.lit(1)).alias("events"), F.sum("amount").alias("amount_sum")
    )


def wallet_terms(weight) -> dict[str, Column]:
    """What one weighted event group adds to each wallet measure.

    A redemption group adds its rows and amount to the redemption side and 0 to
    spending, and the reverse; a NULL amount sum stays NULL and is skipped.
    """
    r = F.col("redeem")
    rows = F.col("events") * weight
    amount = F.col("amount_sum") * weight
    return {
        "trx_redeem": F.when(r, rows).otherwise(F.lit(0)),
        "rev_redeem": F.when(r, amount).otherwise(F.lit(0)),
        "trx_spend": F.when(r, F.lit(0)).otherwise(rows),
        "rev_spend": F.when(r, F.lit(0)).otherwise(amount),
    }


def _split_measures(weight) -> list:
    """The four wallet measures summed over weighted event groups."""
    return [F.sum(t).alias(name) for name, t in wallet_terms(weight).items()]


def open_month_groups(events: DataFrame, month: OpenMonth) -> DataFrame:
    """Accepted events of ``month`` per (publisher, class)."""
    return _event_groups(events, month, None)


def event_groups(events: DataFrame, keys: list) -> DataFrame:
    """Accepted events with a publisher id per (``keys``, publisher, class): rows and amount."""
    df = events.where(accepted("accepted") & F.col("publisher_id").isNotNull())
    return df.groupBy(*keys, "publisher_id", is_redemption("product").alias("redeem")).agg(
        F.count(F.lit(1)).alias("events"), F.sum("amount").alias("amount_sum")
    )


def weighted_groups(groups: DataFrame, publishers: DataFrame) -> DataFrame:
    """Event groups of listed publishers with ``listed``, how often their publisher is listed.

    The dimension collapses to one row per id, at most its own size, which the
    planner broadcasts when small.
    """
    listed = publishers.groupBy("id").agg(F.count(F.lit(1)).alias("listed"))
    return groups.join(listed, groups.publisher_id == listed.id, "inner")


def totals_from_groups(groups: DataFrame, publishers: DataFrame, group) -> DataFrame:
    """The four wallet measures per ``group`` from event groups.

    ``groups`` is shaped like :func:`event_groups`; several partial rows per key
    (for example one per micro-batch) are fine, as every measure is a sum. Each
    group is weighted by how many times its publisher is listed.
    """
    return weighted_groups(groups, publishers).groupBy(group).agg(*_split_measures(F.col("listed")))


def wallet_totals(
    events: DataFrame, publishers: DataFrame, month: OpenMonth | None, by: tuple[str, Column] | None = None
) -> DataFrame:
    """Redemption and spending counts and revenue of wallet activity, per period.

    By default the period is the UTC month: ``month`` fixed gives zero rows or
    one, ``month`` None one row per month with activity. ``by`` names another
    period column, e.g. the UTC day.
    """
    if by is None and month is None:
        by = ("month", utc_month(events, "updated_at"))
    g = open_month_groups(events, month) if by is None else _event_groups(events, month, by)
    group = F.col(by[0]) if by is not None else F.lit(month.start).alias("month")
    return totals_from_groups(g, publishers, group)


def publisher_activity(events: DataFrame, publishers: DataFrame) -> DataFrame:
    """Monthly redemption and spending per publisher id and name, over all months."""
    g = _event_groups(events, None, ("month", utc_month(events, "updated_at")))
    p = publishers.select("id", F.col("name").alias("publisher_name"))
    j = g.join(p, g.publisher_id == p.id, "inner")
    return j.groupBy("publisher_id", "publisher_name", "month").agg(*_split_measures(F.lit(1)))


def monthly_redeem(events: DataFrame, publishers: DataFrame, month: OpenMonth, unit: str) -> DataFrame:
    """Redemption count and revenue of the month; no row without activity."""
    t = wallet_totals(events, publishers, month)
    return t.select(F.lit(unit).alias("type"), "month", "trx_redeem", "rev_redeem")


def monthly_spend(events: DataFrame, publishers: DataFrame, month: OpenMonth, unit: str) -> DataFrame:
    """Spending count and revenue of the month; no row without activity."""
    t = wallet_totals(events, publishers, month)
    return t.select(F.lit(unit).alias("type"), "month", "trx_spend", "rev_spend")


def top_publishers(events: DataFrame, publishers: DataFrame, month: OpenMonth, k: int = 10) -> DataFrame:
    """The ``k`` publishers with the most spending revenue in the month.

    Each event counts once even if its publisher is listed twice: events are
    aggregated per publisher first and the aggregates semi-joined with the
    dimension, so no event row meets the join. Ties go to the smaller publisher
    id. The top-k runs per partition first and only ``k`` rows per partition
    reach the final ranking.
    """
    spend = ~is_redemption("product")
    per = accepted_events(events, month).groupBy("publisher_id").agg(
        F.sum(F.when(spend, F.lit(1)).otherwise(F.lit(0))).alias("trx_spend"),
        F.coalesce(F.sum(F.when(spend, F.col("amount"))), F.lit(0)).alias("rev_spend"),
    )
    ids = publishers.select("id")
    per = per.join(ids, per.publisher_id == ids.id, "left_semi")
    top = per.orderBy(F.col("rev_spend").desc(), F.col("publisher_id").asc()).limit(k)
    w = Window.orderBy(F.col("rev_spend").desc(), F.col("publisher_id").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("place"), "publisher_id", "rev_spend", "trx_spend"
    )


def classify_products(events: DataFrame) -> DataFrame:
    """Each distinct product value (NULL included) with its class and event count."""
    return events.groupBy("product").agg(F.count(F.lit(1)).alias("events")).select(
        "product", is_redemption("product").alias("is_redemption"), "events"
    )


def split_amount(events: DataFrame) -> DataFrame:
    """Each event's amount split into a redemption part and a spending part."""
    r = is_redemption("product")
    return events.select(
        "product",
        "amount",
        F.when(r, F.col("amount")).otherwise(F.lit(0)).alias("redeem_part"),
        F.when(r, F.lit(0)).otherwise(F.col("amount")).alias("spend_part"),
    )


def events_per_month(events: DataFrame) -> DataFrame:
    """Per UTC month of ``updated_at``: all events and accepted events."""
    return (
        events.select(utc_month(events, "updated_at").alias("month"), accepted("accepted").alias("ok"))
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.sum(F.when(F.col("ok"), F.lit(1)).otherwise(F.lit(0))).alias("accepted_events"),
        )
    )


def class_counts_per_month(events: DataFrame) -> DataFrame:
    """Per month, accepted events inside and outside the redemption class."""
    df = accepted_events(events).select(
        utc_month(events, "updated_at").alias("month"), is_redemption("product").alias("r")
    )
    return df.groupBy("month").agg(
        F.sum(F.when(F.col("r"), F.lit(1)).otherwise(F.lit(0))).alias("redeem_events"),
        F.sum(F.when(F.col("r"), F.lit(0)).otherwise(F.lit(1))).alias("spend_events"),
    )


def class_sums_per_month(events: DataFrame) -> DataFrame:
    """Per month, accepted event amounts summed inside and outside the redemption class."""
    df = accepted_events(events).select(
        utc_month(events, "updated_at").alias("month"), is_redemption("product").alias("r"), "amount"
    )
    return df.groupBy("month").agg(
        F.sum(F.when(F.col("r"), F.col("amount")).otherwise(F.lit(0))).alias("redeem_amount"),
        F.sum(F.when(F.col("r"), F.lit(0)).otherwise(F.col("amount"))).alias("spend_amount"),
    )


def publisher_name_conflicts(events: DataFrame, publishers: DataFrame) -> DataFrame:
    """Publisher ids listed more than once, and how many event rows the repeats add.

    The reports pair each accepted event with every listing of its publisher, so
    an id listed ``n`` times multiplies its events by ``n``; ``extra_event_rows``
    is the number of rows those repeats add over all months.
    """
    listed = publishers.groupBy("id").agg(
        F.count(F.lit(1)).alias("listings"), F.countDistinct("name").alias("distinct_names")
    ).where(F.col("listings") > 1)
    per_id = accepted_events(events).groupBy("publisher_id").agg(F.count(F.lit(1)).alias("accepted_events"))
    j = listed.join(per_id, listed.id == per_id.publisher_id, "left")
    n = F.coalesce("accepted_events", F.lit(0))
    return j.select(
        "id",
        "listings",
        "distinct_names",
        n.alias("accepted_events"),
        (n * (F.col("listings") - 1)).alias("extra_event_rows"),
    )
