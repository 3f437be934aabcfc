"""Learned estimates: click probability, fair listing price, next-day views.

All three are fitted with DataFrame aggregations or Spark ML, so training
scales with the cluster; nothing is collected except a handful of fitted
parameters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adstream.functions.text import ascii_digits, numeric_price, strip
from adstream.operators.listings import latest_per_code
from adstream.operators.ordered import chunked_first_after

# ---------------------------------------------------------------- click model


def label_views(views: DataFrame, clicks: DataFrame,
                within: dt.timedelta = dt.timedelta(hours=48)) -> DataFrame:
    """Each complete view with ``clicked``: the same user clicked the same ad
    within ``within`` after it (at or after the view time)."""
    keep = F.col("ad_id").isNotNull() & F.col("timestamp").isNotNull() & F.col("uuid").isNotNull()
    v = views.where(keep).select("ad_id", "uuid", "timestamp", F.lit(0).alias("k"))
    c = clicks.where(keep).select("ad_id", "uuid", "timestamp", F.lit(1).alias("k"))
    # clicks sort after views at the same instant, so a simultaneous click
    # follows the view; the scan is chunked by hour per (ad, user)
    seq = chunked_first_after(v.unionByName(c), ["ad_id", "uuid"], "timestamp",
                              F.col("k") == 1, "k", "next_click").where(F.col("k") == 0)
    gap = F.unix_micros("next_click") - F.unix_micros("timestamp")
    clicked = F.coalesce(gap <= F.lit(int(within.total_seconds() * 1_000_000)), F.lit(False))
    return seq.select("ad_id", "uuid", "timestamp", clicked.alias("clicked"))


def fit_beta_prior(per_ad: DataFrame, min_strength: float = 1.0) -> tuple[float, float]:
    """Method-of-moments Beta(alpha, beta) prior of per-ad click rates.

    Uses views-weighted mean and variance of the ads' observed rates; the
    result is two numbers, the only values brought to the driver.
    """
    rate = F.col("clicked_views") / F.col("views")
    stats = per_ad.agg(
        (F.sum("clicked_views") / F.sum("views")).alias("m"),
        (F.sum(F.col("views") * (rate ** 2)) / F.sum("views")).alias("m2"),
        F.avg(1.0 / F.col("views")).alias("inv_n")).first()
    m = float(stats["m"] or 0.0)
    if m <= 0.0 or m >= 1.0:
        return 1.0, 1.0
    var = max(float(stats["m2"]) - m * m, 0.0)
    # remove the binomial noise of finite views from the observed variance
    noise = m * (1 - m) * float(stats["inv_n"] or 0.0)
    true_var = var - noise
    if true_var <= 0:
        strength = 1e6
    else:
        strength = max(m * (1 - m) / true_var - 1.0, min_strength)
    return m * strength, (1 - m) * strength


def click_probability(views: DataFrame, clicks: DataFrame,
                      within: dt.timedelta = dt.timedelta(hours=48)) -> tuple[DataFrame, tuple]:
    """Per ad: views, views followed by a click, and the posterior mean click
    probability under the fitted Beta prior (ads with few views shrink toward
    the site-wide rate)."""
    labeled = label_views(views, clicks, within)
    per_ad = labeled.groupBy("ad_id").agg(
        F.count(F.lit(1)).alias("views"), F.count_if("clicked").alias("clicked_views"))
    per_ad = per_ad.checkpoint()
    alpha, beta = fit_beta_prior(per_ad)
    scored = per_ad.withColumn(
        "click_probability",
        (F.col("clicked_views") + F.lit(alpha)) / (F.col("views") + F.lit(alpha + beta)))
    return scored, (alpha, beta)


def click_model_log_loss(views: DataFrame, clicks: DataFrame, split: dt.datetime,
                         within: dt.timedelta = dt.timedelta(hours=48)) -> dict:
    """Held-out check: fit on views before ``split``, score views after it.

    Returns the mean log-loss of the model and of the site-wide rate.
    """
    from adstream.functions.times import ts_lit
    labeled = label_views(views, clicks, within)
    train = labeled.where(F.col("timestamp") < ts_lit(split))
    test = labeled.where(F.col("timestamp") >= ts_lit(split))
    per_ad = train.groupBy("ad_id").agg(F.count(F.lit(1)).alias("views"),
                                        F.count_if("clicked").alias("clicked_views"))
    alpha, beta = fit_beta_prior(per_ad)
    base = alpha / (alpha + beta)
    p_ad = per_ad.select("ad_id", ((F.col("clicked_views") + alpha)
                                   / (F.col("views") + alpha + beta)).alias("p"))
    scored = test.join(p_ad, "ad_id", "left").withColumn("p", F.coalesce("p", F.lit(base)))
    eps = 1e-6
    p = F.least(F.greatest(F.col("p"), F.lit(eps)), F.lit(1 - eps))
    b = F.lit(min(max(base, eps), 1 - eps))
    y = F.col("clicked").cast("double")
    row = scored.agg(
        F.avg(-(y * F.log(p) + (1 - y) * F.log(1 - p))).alias("model"),
        F.avg(-(y * F.log(b) + (1 - y) * F.log(1 - b))).alias("baseline"),
        F.count(F.lit(1)).alias("n")).first()
    return {"model": row["model"], "baseline": row["baseline"], "n": row["n"]}


# ---------------------------------------------------------------- price model

# Model years below this are solar-calendar years; 621 years separate the two.
SOLAR_YEAR_LIMIT = 1500
SOLAR_TO_GREGORIAN = 621
# Stands in for a missing year; ``no_year`` then carries the difference.
USUAL_YEAR = 2015.0


def listing_features(listings: DataFrame) -> DataFrame:
    """Features of stored listings: make, make and model, Gregorian model year,
    mileage and price.  A missing make or year is a case of its own."""
    year = ascii_digits(strip(F.col("year"))).try_cast("int")
    greg = F.when(year < SOLAR_YEAR_LIMIT, year + SOLAR_TO_GREGORIAN).otherwise(year)
    km = ascii_digits(F.translate(F.col("mileage"), ",٬", ""))
    km_num = F.regexp_extract(km, r"^([0-9]+)", 1).try_cast("double")
    return listings.select(
        "code", "car_brand", "car_name", "year", "mileage", "price",
        F.concat_ws("|", F.lit("make"), "car_brand").alias("make"),
        F.concat_ws("|", F.lit("model"), F.coalesce("car_brand", F.lit("")), "car_name").alias("make_model"),
        F.coalesce(greg.cast("double"), F.lit(USUAL_YEAR)).alias("model_year"), greg.isNull().cast("double").alias("no_year"),
        F.log1p(F.coalesce(km_num, F.lit(0.0))).alias("log_km"),
        numeric_price(F.col("price")).alias("value"))


REG_GRID = [0.001, 0.1, 10.0, 1000.0]


def fit_price_model(listings: DataFrame, reg_grid: list[float] | None = None, seed: int = 7):
    """A ridge model of log(price) on make, make+model, model year and mileage.

    Training uses one row per code (its latest listing), so re-listings of
    one car cannot sit on both sides of a validation split.  The ridge
    strength is chosen by cross-validation, so where these features carry no
    price signal the model falls back to the mean.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.evaluation import RegressionEvaluator
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
    from pyspark.ml.regression import LinearRegression
    from pyspark.ml.tuning import CrossValidator, ParamGridBuilder

    feats = (listing_features(latest_per_code(listings)).where(F.col("value").isNotNull())
             .withColumn("label", F.log(F.col("value").cast("double"))))
    stages = [
        StringIndexer(inputCols=["make", "make_model"], outputCols=["brand_i", "model_i"],
                      handleInvalid="keep"),
        OneHotEncoder(inputCols=["brand_i", "model_i"], outputCols=["brand_v", "model_v"],
                      handleInvalid="keep"),
        VectorAssembler(inputCols=["brand_v", "model_v", "model_year", "no_year", "log_km"],
                        outputCol="features"),
    ]
    lr = LinearRegression(featuresCol="features", labelCol="label", elasticNetParam=0.0)
    grid = ParamGridBuilder().addGrid(lr.regParam, reg_grid or REG_GRID).build()
    folds = CrossValidator(estimator=Pipeline(stages=stages + [lr]), estimatorParamMaps=grid,
                           evaluator=RegressionEvaluator(metricName="rmse"), numFolds=4, seed=seed)
    return folds.fit(feats).bestModel


def score_listings(model, listings: DataFrame) -> DataFrame:
    """Every listing with a fair price."""
    pred = model.transform(listing_features(listings))
    return pred.select("code", "car_brand", "car_name", "year", "mileage", "price",
                       F.round(F.exp("prediction")).cast("long").alias("fair_price"))


def listing_price_model(listings: DataFrame) -> DataFrame:
    """Fit on stored listings, estimate a fair price for every current one."""
    model = fit_price_model(listings)
    return score_listings(model, latest_per_code(listings))


# ---------------------------------------------------------------- views forecast


def views_forecast(views: DataFrame, forecast_date=None, history_days: int = 28,
                   alpha: float = 0.05) -> DataFrame:
    """Next-day views per ad: an exponentially weighted level of daily views.

    Hourly counts are summed to days; each ad's last ``history_days`` days
    before ``forecast_date`` (missing days count 0) are weighted
    alpha * (1 - alpha)^k, k = days back - 1, and normalised.  Without a date
    the forecast is for the day after the last busy day: one with at least a
    tenth of the site's median daily views, so that stray times in the future
    do not move it.
    """
    kept = views.where(F.col("ad_id").isNotNull() & F.col("timestamp").isNotNull())
    hourly = kept.groupBy("ad_id", F.date_trunc("hour", "timestamp").alias("hour")) \
        .agg(F.count(F.lit(1)).alias("n"))
    daily = hourly.groupBy("ad_id", F.to_date("hour").alias("d")).agg(F.sum("n").alias("n"))
    if forecast_date is None:
        site = daily.groupBy("d").agg(F.sum("n").alias("n"))
        usual = site.select(F.percentile_approx("n", 0.5)).scalar()
        target = F.date_add(site.where(F.col("n") * 10 >= usual).select(F.max("d")).scalar(), 1)
    else:
        target = F.to_date(F.lit(str(forecast_date)[:10]))
    recent = daily.select("ad_id", "n", F.date_diff(target, F.col("d")).alias("back")) \
        .where((F.col("back") >= 1) & (F.col("back") <= history_days))
    weight = F.lit(alpha) * F.pow(F.lit(1 - alpha), F.col("back") - 1)
    norm = sum(alpha * (1 - alpha) ** k for k in range(history_days))
    per_ad = recent.groupBy("ad_id").agg(F.sum(weight * F.col("n")).alias("s"))
    return per_ad.select("ad_id", target.alias("forecast_date"),
                         (F.col("s") / F.lit(norm)).alias("views_forecast"))
