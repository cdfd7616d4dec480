"""Queries that train, save, load and apply the post sentiment model."""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotelens.config import fresh_dir, work_dir
from quotelens.functions import calendar as cal
from quotelens.operators import posts as ps
from quotelens.operators import sentiment as se
from quotelens.operators import ticks as tk
from quotelens.sources.tables import read_table

HOLD_OUT_MODULUS = 5


def _training(spark: SparkSession, base: str) -> DataFrame:
    return se.training_rows(read_table(spark, base, "sentiment_training"))


def training_rows_load(spark: SparkSession, base: str) -> DataFrame:
    """Labelled training rows: text present, label cast to a 0/1 int."""
    return _training(spark, base)


def training_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Training messages tokenized as the model tokenizes them."""
    return se.tokens(_training(spark, base)).select("id", "words")


def training_term_buckets(spark: SparkSession, base: str) -> DataFrame:
    """Hashed term counts of each distinct training message."""
    distinct = _training(spark, base).select("id", "message").distinct()
    return se.term_buckets(distinct).select("id", "message", "bucket", "tf")


def _split(train: DataFrame):
    held = (F.col("id") % HOLD_OUT_MODULUS) == 0
    return train.where(~held), train.where(held)


def _model_path(spark: SparkSession, base: str) -> str:
    """A path that depends on the training rows alone, wherever they are stored."""
    rows = read_table(spark, base, "sentiment_training")
    stamp = rows.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)"))).first()
    digest = hashlib.sha1(f"{stamp[0]}|{stamp[1]}".encode()).hexdigest()[:16]
    return f"{work_dir(spark)}/sentiment-model-{digest}"


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.format("binaryFile").load(path)
        return True
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return False
        raise


def fitted_model_path(spark: SparkSession, base: str) -> str:
    """Path of the sentiment model fitted on this folder's training rows (fitted and saved once).

    A marker written after the model tells a complete model from one whose saving broke off, which is fitted again.
    """
    path = _model_path(spark, base)
    if not _exists(spark, f"{path}-complete"):
        fit_rows, _ = _split(_training(spark, base))
        _save_shared(spark, se.fit_sentiment(fit_rows), path)
    return path


def _save_shared(spark: SparkSession, model: PipelineModel, path: str) -> None:
    se.save_model(model, path, overwrite=True)
    spark.range(1).write.mode("ignore").parquet(f"{path}-complete")


def sentiment_model_training(spark: SparkSession, base: str, model_path: str | None = None,
                             overwrite: bool = False) -> DataFrame:
    """Fit the classifier on the non-held-out rows, save it, and predict the held-out rows.

    Without ``model_path`` the model goes where the scoring jobs look for it, or to a new folder if they have one for these
    rows. An existing path is replaced only with ``overwrite``.
    """
    train = _training(spark, base)
    fit_rows, held = _split(train)
    model = se.fit_sentiment(fit_rows)
    shared = _model_path(spark, base)
    if model_path or _exists(spark, f"{shared}-complete"):
        se.save_model(model, model_path or fresh_dir(spark, "sentiment-model"), overwrite=overwrite)
    else:
        _save_shared(spark, model, shared)
    distinct_held = held.select("id", "message", "label").distinct()
    return se.score(model, distinct_held).select("id", "label", "prediction")


def sentiment_model_selection(spark: SparkSession, base: str, candidates: tuple[float, ...] = (0.0001, 0.001, 0.01, 0.1),
                              model_path: str | None = None) -> DataFrame:
    """Choose the L2 penalty by cross-validation, fit the model with it on all training rows and save it for the scoring jobs.

    Returns reg_param, n_heldout, accuracy and chosen per candidate: the most accurate, ties to the larger penalty. Without ``model_path`` the
    model goes to a new folder; an existing path is never replaced.
    """
    train = _training(spark, base)
    tried = se.compare_regularisation(train, list(candidates))
    best = max(tried, key=lambda t: (t[2], t[0]))[0]
    if tried[0][1]:
        se.save_model(se.fit_sentiment(train, reg_param=best), model_path or fresh_dir(spark, "sentiment-model-selected"))
    rows = [(float(c), n, right / n if n else None, c == best) for c, n, right in tried]
    return spark.createDataFrame(rows, "reg_param double, n_heldout long, accuracy double, chosen boolean")


def _model(spark: SparkSession, base: str):
    return se.load_model(fitted_model_path(spark, base))


def post_sentiment_batch(spark: SparkSession, base: str) -> DataFrame:
    """Predicted sentiment of every decodable message in the post-topic history."""
    decoded = ps.decode_post_messages(read_table(spark, base, "post_messages"), keep=["partition", "offset"]) \
        .where(F.col("text").isNotNull()).select("partition", "offset", "text")
    return se.score(_model(spark, base), decoded, "text", keep=["partition", "offset", "text"])


def _tag_day_predictions(spark: SparkSession, base: str) -> DataFrame:
    """One row per (post, tag) with the post's exchange day and predicted class; each post is scored once."""
    env = read_table(spark, base, "post_envelopes")
    posts = (env.where(F.col("data").isNotNull() & F.col("data.text").isNotNull())
             .select(F.col("data.text").alias("text"), ps.exchange_day_of_iso("data.created_at").alias("day"),
                     ps.tx.trimmed_tags("matching_rules").alias("tags"))
             .where(F.col("day").isNotNull() & (F.size("tags") > 0)))
    scored = se.score(_model(spark, base), posts, "text", keep=["day", "tags"])
    return scored.select(F.explode("tags").alias("tag"), "day", "prediction")


def tag_sentiment_daily(spark: SparkSession, base: str) -> DataFrame:
    """Daily share of positive posts per search tag."""
    return (_tag_day_predictions(spark, base)
            .groupBy("tag", "day")
            .agg(F.count(F.lit(1)).alias("n_posts"), F.count_if(F.col("prediction") == 1.0).alias("n_positive"))
            .withColumn("positive_share", F.col("n_positive") / F.col("n_posts")))


def _sentiment_by_stock(spark: SparkSession, base: str) -> DataFrame:
    names = read_table(spark, base, "sector_members").select("stock_code", F.col("stock_name").alias("tag")).distinct()
    return tag_sentiment_daily(spark, base).join(names, "tag")


def _daily_returns(ticks: DataFrame) -> DataFrame:
    """Return of each symbol's latest valid tick of a day against the last close; NULL where that is 0."""
    latest = (tk.valid_ticks(ticks)
              .select("stock_code", cal.trade_date("time").alias("trade_date"),
                      F.struct("time", "_id").alias("_k"), "lastPrice", "lastClose")
              .groupBy("stock_code", "trade_date")
              .agg(F.max_by(F.struct("lastPrice", "lastClose"), "_k").alias("_last")))
    return latest.select("stock_code", "trade_date",
                         F.when(F.col("_last.lastClose") != 0,
                                F.col("_last.lastPrice") / F.col("_last.lastClose") - 1).alias("daily_return"))


def sentiment_vs_returns(spark: SparkSession, base: str) -> DataFrame:
    """Each stock's daily post sentiment next to its daily price return."""
    by_stock = _sentiment_by_stock(spark, base).withColumnRenamed("day", "trade_date")
    return by_stock.join(_daily_returns(read_table(spark, base, "quote_ticks")), ["stock_code", "trade_date"]).select(
        "stock_code", "trade_date", "n_posts", "positive_share", "daily_return")


def sentiment_lead_lag(spark: SparkSession, base: str) -> DataFrame:
    """One row: correlation of stocks' daily positive share with their return on the next trading day, across all stocks."""
    returns = _daily_returns(read_table(spark, base, "quote_ticks"))
    sentiment = _sentiment_by_stock(spark, base).select("stock_code", "day", "positive_share")
    return lead_lag(sentiment, returns)


def lead_lag(sentiment: DataFrame, returns: DataFrame) -> DataFrame:
    """n_pairs, n_stocks and correlation of ``positive_share`` (stock_code, day) with ``daily_return`` on the first trade_date after it.

    Days on which any symbol has a row in ``returns`` are trading days. Pairs without a return are left out; the correlation is
    NULL when either side doesn't vary.
    """
    # One row per calendar day, so the ordered window is small.
    days = (sentiment.select("day", F.lit(None).cast("date").alias("trading"))
            .unionByName(returns.select(F.col("trade_date").alias("day"), F.col("trade_date").alias("trading")))
            .groupBy("day").agg(F.max("trading").alias("trading")))
    later = Window.orderBy(F.col("day").desc()).rowsBetween(Window.unboundedPreceding, -1)
    following = days.select("day", F.last("trading", ignorenulls=True).over(later).alias("trade_date"))
    pairs = (sentiment.join(following, "day").join(returns, ["stock_code", "trade_date"])
             .where(F.col("daily_return").isNotNull() & ~F.isnan("daily_return")))
    varies = (F.min("positive_share") < F.max("positive_share")) & (F.min("daily_return") < F.max("daily_return"))
    spread = F.stddev_pop("positive_share") * F.stddev_pop("daily_return")
    return pairs.agg(F.count(F.lit(1)).alias("n_pairs"), F.count_distinct("stock_code").alias("n_stocks"),
                     F.when(varies, F.try_divide(F.covar_pop("positive_share", "daily_return"), spread)).alias("correlation"))
