"""Jobs over each user's course of payments: bursts across countries, and new payments against earlier ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payscope.functions.text import is_blank_duck, strip_outer_whitespace, strip_outer_whitespace_duck
from payscope.schemas import SCHEMAS
from payscope.sources.tables import read_table

MICROS = 1_000_000


def all_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored and newly delivered transactions in their shared columns, equal rows once."""
    columns = SCHEMAS["incoming_transactions"].fieldNames()
    tables = [read_table(spark, data_dir, name).select(columns) for name in ("transactions", "incoming_transactions")]
    return tables[0].union(tables[1]).distinct()


def compared(column: str):
    """A country or device as it is compared: upper case, without outer white space."""
    return F.upper(strip_outer_whitespace(column))


def country_bursts(payments: DataFrame, countries: int = 3, minutes: int = 5) -> DataFrame:
    """Moments at which a user's payments of the last minutes come from several countries.

    A window needs only the rows of its own minutes, so each user's course is
    cut into hours, and rows near the end of an hour are also given to the
    next one. A user with a tenth of all payments is thus spread over as many
    tasks as there are hours.
    """
    span, hour = minutes * 60 * MICROS, 3600 * MICROS
    rows = payments.select("user_id", "timestamp", F.unix_micros("timestamp").alias("at"), compared("country").alias("country"))
    rows = rows.where("user_id is not null and at is not null and country != ''")
    own = F.call_function("div", F.col("at") - F.pmod("at", F.lit(hour)), F.lit(hour))
    reached = F.call_function("div", F.col("at") + span - F.pmod(F.col("at") + span, F.lit(hour)), F.lit(hour))
    rows = rows.withColumn("own", own).withColumn("hour", F.explode(F.sequence("own", reached)))
    recent = Window.partitionBy("user_id", "hour").orderBy("at").rangeBetween(-span, Window.currentRow)
    windows = rows.select(
        "user_id",
        F.col("timestamp").alias("window_end"),
        (F.col("own") == F.col("hour")).alias("ends_here"),
        F.min("timestamp").over(recent).alias("first_at"),
        F.count("*").over(recent).alias("purchases"),
        F.sort_array(F.collect_set("country").over(recent)).alias("countries"),
    )
    return windows.where(F.col("ends_here") & (F.size("countries") >= countries)).drop("ends_here").distinct()


def payments_near(payments: DataFrame, new: DataFrame) -> DataFrame:
    """The payments that can share a burst of up to an hour's length with a new one that ends it: same user, same or previous hour."""
    hour = F.date_trunc("hour", "timestamp")
    hours = new.select("user_id", F.explode(F.array(hour, hour - F.expr("interval 1 hour"))).alias("hour")).distinct()
    return payments.withColumn("hour", hour).join(hours, ["user_id", "hour"], "left_semi").drop("hour")


def user_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, the moments when payments in at least three countries fall within five minutes."""
    return country_bursts(all_payments(spark, data_dir))


def against_history(new: DataFrame, payments: DataFrame) -> DataFrame:
    """Each new payment's user before it: earlier payments, the latest of them, their mean amount, and whether
    the country and the device are new to the user.

    `payments` holds distinct rows, the new ones among them; those of users
    without a new payment are left out before anything is summed. Sums are taken per
    moment, then per hour, then over the user's earlier hours, so that no task
    orders all payments of a busy user.
    """
    known = payments.where("user_id is not null and timestamp is not null").join(new.select("user_id").distinct(), "user_id", "left_semi")
    finite = F.when(F.abs("amount") < float("inf"), F.col("amount"))
    moments = known.groupBy("user_id", "timestamp").agg(F.count("*").alias("rows"), F.sum(finite).alias("total"), F.count(finite).alias("amounts"))
    moments = moments.withColumn("hour", F.date_trunc("hour", "timestamp"))
    hours = moments.groupBy("user_id", "hour").agg(
        *(F.sum(name).alias(name) for name in ("rows", "total", "amounts")), F.max("timestamp").alias("timestamp")
    )

    def before(rows: DataFrame, keys: list[str], order: str, prefix: str) -> DataFrame:
        earlier = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        sums = {f"{prefix}_{name}": F.coalesce(F.sum(name).over(earlier), F.lit(0)) for name in ("rows", "total", "amounts")}
        return rows.withColumns(sums | {f"{prefix}_at": F.max("timestamp").over(earlier)})

    in_hour = before(moments, ["user_id", "hour"], "timestamp", "hour").drop("rows", "total", "amounts")
    in_past = before(hours, ["user_id"], "hour", "past").drop("rows", "total", "amounts", "timestamp")
    history = in_hour.join(in_past, ["user_id", "hour"]).select(
        "user_id",
        "timestamp",
        (F.col("hour_rows") + F.col("past_rows")).alias("earlier"),
        F.coalesce("hour_at", "past_at").alias("previous_at"),
        F.try_divide(F.col("hour_total") + F.col("past_total"), F.col("hour_amounts") + F.col("past_amounts")).alias("mean_amount"),
    )
    out = new.withColumns({"country_key": compared("country"), "device_key": compared("device_type")})
    out = out.join(history, ["user_id", "timestamp"], "left").withColumn("earlier", F.coalesce("earlier", F.lit(0)))
    for column, key in (("country", "country_key"), ("device_type", "device_key")):
        seen = known.groupBy("user_id", compared(column).alias(key)).agg(F.min("timestamp").alias(f"{column}_since"))
        out = out.join(seen, ["user_id", key], "left")

    def is_new(column: str, key: str):
        return F.when((F.col(key) != "") & (F.col("earlier") > 0), F.col(f"{column}_since") >= F.col("timestamp"))

    return out.select(
        "transaction_id", "user_id", "earlier", "previous_at", "mean_amount",
        is_new("country", "country_key").alias("new_country"), is_new("device_type", "device_key").alias("new_device"),
    )


RULES = tuple((countries, minutes) for countries in (2, 3, 4) for minutes in (1, 5, 15, 60))


def flagged_by_rules(payments: DataFrame, rules: tuple[tuple[int, int], ...] = RULES) -> DataFrame:
    """Per rule (least countries, minutes): payments it flags, how much of the labelled fraud it catches, and both shares.

    A payment is flagged if its user's payments of the last minutes, its own
    moment included, come from at least so many countries. `payments` holds
    distinct rows. A user's course is cut into spans much longer than the
    longest rule, and payments near the end of a span are also given to the
    next one, so that a busy user is spread over many tasks.
    """
    reach = max(minutes for _, minutes in rules) * 60 * MICROS
    span = 12 * reach
    moments = (
        payments.select("user_id", F.unix_micros("timestamp").alias("at"), compared("country").alias("country"), "is_fraud")
        .where("user_id is not null and at is not null and country != ''")
        .groupBy("user_id", "at", "country")
        .agg(F.count("*").alias("rows"), F.count_if(F.col("is_fraud") == 1).alias("fraud"))
    )
    own, reached = (F.floor((F.col("at") + more) / F.lit(span)) for more in (0, reach))
    moments = moments.withColumn("own", own).withColumn("span", F.explode(F.sequence("own", reached)))

    def seen(minutes: int):
        recent = Window.partitionBy("user_id", "span").orderBy("at").rangeBetween(-minutes * 60 * MICROS, Window.currentRow)
        return F.size(F.collect_set("country").over(recent))

    windows = sorted({minutes for _, minutes in rules})
    counted = moments.select("own", "span", "rows", "fraud", *(seen(minutes).alias(f"in_{minutes}") for minutes in windows)).where("own = span")
    sums = {"all": F.sum("fraud")}
    for number, (countries, minutes) in enumerate(rules):
        hit = F.col(f"in_{minutes}") >= countries
        sums |= {f"flagged_{number}": F.sum(F.when(hit, F.col("rows"))), f"caught_{number}": F.sum(F.when(hit, F.col("fraud")))}
    totals = counted.agg(*(F.coalesce(total, F.lit(0)).alias(name) for name, total in sums.items()))
    found = [
        F.struct(F.lit(c).alias("countries"), F.lit(m).alias("minutes"), F.col(f"flagged_{n}").alias("flagged"), F.col(f"caught_{n}").alias("caught"))
        for n, (c, m) in enumerate(rules)
    ]
    return totals.select("all", F.explode(F.array(*found)).alias("rule")).select(
        "rule.*", F.try_divide("rule.caught", "rule.flagged").alias("precision"), F.try_divide("rule.caught", "all").alias("recall")
    )


def backtest_velocity_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the rule on bursts across countries would have flagged among past payments, under stricter and looser settings."""
    return flagged_by_rules(read_table(spark, data_dir, "transactions").distinct())


def incoming_against_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each newly delivered payment compares with its user's earlier ones."""
    new = read_table(spark, data_dir, "incoming_transactions").distinct()
    return against_history(new, all_payments(spark, data_dir))


INCOMING_AGAINST_HISTORY_SQL = f"""
WITH paid AS (
    SELECT transaction_id, user_id, amount, category, timestamp, country, device_type FROM transactions
    UNION
    SELECT transaction_id, user_id, amount, category, timestamp, country, device_type FROM incoming_transactions
), incoming AS (SELECT DISTINCT * FROM incoming_transactions)
SELECT n.transaction_id, n.user_id, count(p.timestamp) AS earlier, max(p.timestamp) AS previous_at,
       avg(p.amount) FILTER (WHERE isfinite(p.amount)) AS mean_amount,
       CASE WHEN count(p.timestamp) > 0 AND NOT {is_blank_duck('n.country')} THEN NOT coalesce(bool_or(
           upper({strip_outer_whitespace_duck('p.country')}) = upper({strip_outer_whitespace_duck('n.country')})), false) END AS new_country,
       CASE WHEN count(p.timestamp) > 0 AND NOT {is_blank_duck('n.device_type')} THEN NOT coalesce(bool_or(
           upper({strip_outer_whitespace_duck('p.device_type')}) = upper({strip_outer_whitespace_duck('n.device_type')})), false) END AS new_device
FROM incoming n LEFT JOIN paid p ON p.user_id = n.user_id AND p.timestamp < n.timestamp
GROUP BY n.transaction_id, n.user_id, n.country, n.device_type
"""

USER_VELOCITY_SQL = f"""
WITH paid AS (
    SELECT transaction_id, user_id, amount, category, timestamp, country, device_type FROM transactions
    UNION
    SELECT transaction_id, user_id, amount, category, timestamp, country, device_type FROM incoming_transactions
), rows AS (
    SELECT user_id, timestamp, upper({strip_outer_whitespace_duck('country')}) AS country FROM paid
    WHERE user_id IS NOT NULL AND timestamp IS NOT NULL
), named AS (SELECT * FROM rows WHERE country <> '')
SELECT e.user_id, e.timestamp AS window_end, min(r.timestamp) AS first_at, count(*) AS purchases,
       list_sort(list(DISTINCT r.country)) AS countries
FROM (SELECT DISTINCT user_id, timestamp FROM named) e
JOIN named r ON r.user_id = e.user_id AND r.timestamp BETWEEN e.timestamp - INTERVAL 5 MINUTE AND e.timestamp
GROUP BY e.user_id, e.timestamp HAVING count(DISTINCT r.country) >= 3
"""

BACKTEST_VELOCITY_RULE_SQL = f"""
WITH named AS (
    SELECT user_id, timestamp, upper({strip_outer_whitespace_duck('country')}) AS country, coalesce(is_fraud = 1, false) AS fraud
    FROM (SELECT DISTINCT * FROM transactions) WHERE user_id IS NOT NULL AND timestamp IS NOT NULL AND NOT {is_blank_duck('country')}
), seen AS (
    {' UNION ALL '.join(f"""SELECT fraud, {minutes} AS minutes, count(DISTINCT country) OVER (PARTITION BY user_id ORDER BY timestamp
        RANGE BETWEEN INTERVAL {minutes} MINUTE PRECEDING AND CURRENT ROW) AS found FROM named""" for minutes in (1, 5, 15, 60))}
)
SELECT countries, minutes, count(*) FILTER (WHERE found >= countries) AS flagged,
       count(*) FILTER (WHERE found >= countries AND fraud) AS caught,
       caught / nullif(flagged, 0) AS precision, caught / nullif(count(*) FILTER (WHERE fraud), 0) AS recall
FROM seen CROSS JOIN (VALUES (2), (3), (4)) rules(countries) GROUP BY countries, minutes
"""
