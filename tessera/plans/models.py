"""Forecasting demand and suggesting themes, as aggregations and joins on Spark.

Both models are fitted from sufficient statistics computed with ``groupBy`` (sums per
product, token counts per theme), so fitting is one distributed pass and scoring is a
join; no data is collected to the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.plans.orders import CODES, catalogue, coded_lines, order_date
from tessera.sources.tables import Tables
from tessera.session import pin

# Weeks forecast ahead.
HORIZON_WEEKS = 4


def weekly_lines(order_feed: DataFrame) -> DataFrame:
    """Order lines per product and week (weeks start on Monday)."""
    lines = coded_lines(order_feed, ["ordersdate"]).withColumn("week", F.date_trunc("week", order_date()).cast("date"))
    return lines.filter(F.col("week").isNotNull()).groupBy(*CODES, "week").agg(
        F.count(F.lit(1)).alias("lines"), F.max(order_date()).alias("last_day"))


def demand_forecast(order_feed: DataFrame, products: DataFrame,
                    horizon_weeks: int = HORIZON_WEEKS) -> DataFrame:
    """Least-squares linear trend of weekly order lines per catalogue product over all
    complete weeks of the feed (weeks without orders count as 0), projected ``horizon_weeks``
    ahead and floored at 0. Products that were never ordered are forecast 0. ``short`` marks the weeks from
    which the cumulative forecast exceeds the product's stock.

    Weeks without orders are never materialised: with x = 0..n-1 over the window, the
    sums of x and x^2 are closed forms and zero weeks add nothing to the sums of y and
    x*y, so the fit needs only the weeks that have orders."""
    weekly = pin(weekly_lines(order_feed), "weekly-lines")
    first_week, last_day = weekly.agg(F.min("week"), F.max("last_day")).first()
    last_week, n = None, 1
    if last_day:  # the week of the last day counts if that day is its Sunday
        last_week = last_day + dt.timedelta(days=1)
        last_week -= dt.timedelta(days=last_week.weekday() + 7)
        n = max(1, (last_week - first_week).days // 7 + 1)
    windowed = (weekly.withColumn("x", F.lit(n - 1) - (F.datediff(F.lit(last_week).cast("date"), "week") / 7).cast("int"))
                .filter(F.col("x").between(0, n - 1)))
    stats = windowed.groupBy(*CODES).agg(
        F.sum("lines").cast("double").alias("sy"), F.sum(F.col("x") * F.col("lines")).cast("double").alias("sxy"))
    cat = catalogue(products).select(*CODES, "pro_stock")
    stats = cat.join(stats, CODES, "left").fillna(0.0, ["sy", "sxy"])
    sx, sxx = n * (n - 1) / 2.0, (n - 1) * n * (2 * n - 1) / 6.0
    denominator = (n * sxx - sx * sx) or 1.0
    slope: Column = (F.lit(n) * F.col("sxy") - F.lit(sx) * F.col("sy")) / F.lit(denominator)
    intercept: Column = (F.col("sy") - slope * F.lit(sx)) / F.lit(n)
    fitted = stats.select(*CODES, "pro_stock", F.lit(last_week).cast("date").alias("last_week"), slope.alias("slope"), intercept.alias("intercept"))
    ahead = fitted.withColumn("horizon", F.explode(F.sequence(F.lit(1), F.lit(horizon_weeks))))
    forecast = ahead.select(
        *CODES, "pro_stock", F.date_add("last_week", F.col("horizon") * 7).alias("week_start"), "horizon",
        F.greatest(F.lit(0.0), F.col("intercept") + F.col("slope") * (F.lit(n - 1) + F.col("horizon")))
        .alias("forecast_lines"))
    cumulative = F.sum("forecast_lines").over(Window.partitionBy(*CODES).orderBy("horizon"))
    return (forecast.withColumn("short", cumulative > F.col("pro_stock"))
            .select(*CODES, "week_start", "horizon", "forecast_lines", "pro_stock", "short"))


# Tokens of name and description: runs of letters or digits, lower case.
TOKEN_PATTERN = r"[^\p{L}\p{N}]+"


def puzzle_tokens(products: DataFrame) -> DataFrame:
    """(pro_code, man_code, theme, token, n): token counts of every puzzle's name and
    description."""
    text = F.lower(F.concat_ws(" ", F.col("pro_name"), F.col("pro_description")))
    puzzles = products.filter(F.rtrim("pro_type") == "PUZZLE").select(
        F.rtrim("pro_code").alias("pro_code"), F.rtrim("man_code").alias("man_code"),
        F.rtrim("pro_theme").alias("theme"), F.explode(F.split(text, TOKEN_PATTERN)).alias("token"))
    return (puzzles.filter(F.col("token") != "")
            .groupBy("pro_code", "man_code", "theme", "token").agg(F.count(F.lit(1)).alias("n")))


def fit_theme_model(tokens: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Multinomial naive Bayes with add-one smoothing from labelled puzzles: returns
    (token weights per theme, theme table with prior and per-token penalty)."""
    labelled = tokens.filter(F.col("theme").isNotNull())
    counts = pin(labelled.groupBy("theme", "token").agg(F.sum("n").alias("c")), "theme-tokens")
    docs = labelled.select("pro_code", "man_code", "theme").distinct()
    per_theme = pin(docs.groupBy("theme").agg(F.count(F.lit(1)).alias("docs"))
                    .join(counts.groupBy("theme").agg(F.sum("c").alias("tokens")), "theme"), "themes")
    # Two numbers of the whole model: vocabulary size and number of labelled puzzles.
    vocabulary = counts.agg(F.countDistinct("token")).first()[0] or 0
    total_docs = per_theme.agg(F.sum("docs")).first()[0] or 1
    themes = per_theme.select("theme", F.log(F.col("docs") / F.lit(total_docs)).alias("log_prior"),
                              F.log(F.col("tokens") + F.lit(vocabulary)).alias("log_norm"))
    weights = counts.select("theme", "token", F.log(F.col("c") + 1).alias("w"))
    return weights, themes


def suggest_themes(tokens: DataFrame, weights: DataFrame, themes: DataFrame) -> DataFrame:
    """Best theme per puzzle among themes sharing at least one token with it:
    log prior + sum(n * log(count + 1)) - (all tokens of the puzzle) * log(norm)."""
    length = tokens.groupBy("pro_code", "man_code").agg(F.sum("n").alias("length"))
    shared = (tokens.select("pro_code", "man_code", "token", "n").join(weights, "token")
              .groupBy("pro_code", "man_code", "theme").agg(F.sum(F.col("n") * F.col("w")).alias("evidence")))
    scored = (shared.join(themes, "theme").join(length, ["pro_code", "man_code"])
              .withColumn("score", F.col("log_prior") + F.col("evidence") - F.col("length") * F.col("log_norm")))
    return scored.groupBy("pro_code", "man_code").agg(
        F.max_by("theme", F.struct("score", "theme")).alias("suggested_theme"), F.max("score").alias("score"))


def theme_classifier(products: DataFrame) -> DataFrame:
    """Suggested theme for every puzzle that has none, learnt from the puzzles that do. A puzzle that shares
    no word with any of them gets the most common theme, without a score."""
    tokens = puzzle_tokens(products)
    weights, themes = fit_theme_model(tokens)
    unlabelled = tokens.filter(F.col("theme").isNull())
    common = themes.orderBy(F.desc("log_prior"), "theme").first()
    puzzles = products.filter((F.rtrim("pro_type") == "PUZZLE") & F.col("pro_theme").isNull()).select(
        F.rtrim("pro_code").alias("pro_code"), F.rtrim("man_code").alias("man_code")).distinct()
    return (puzzles.join(suggest_themes(unlabelled, weights, themes), ["pro_code", "man_code"], "left")
            .withColumn("suggested_theme", F.coalesce("suggested_theme", F.lit(common["theme"] if common else None))))


def run_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return demand_forecast(t.order_feed, t.products)


def run_theme_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return theme_classifier(Tables(spark, tables_dir).products)
