"""Bursts of posts: the periods in which a tag drew far more posts than its share of all posts."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_CHOICE = "struct<gain:double,days:int,spans:array<struct<first:int,last:int>>>"


def burst_periods(counts: DataFrame, rate: float = 2.0) -> DataFrame:
    """tag, start_day, end_day, n_posts, expected_posts and gain of every burst; ``counts`` has tag, day and n_posts.

    The days are those on which any tag has posts. A tag's expected posts on a day are its total times the day's share of all posts. A burst is a run
    of neighbouring days whose posts a rate ``rate`` times the expected one explains better, by more than ln(number of days), the price of a
    start. Two states, quiet and burst, are followed over the days of a tag; the best way that ends in each is kept, of equally
    good ones that with the fewest days in bursts. A tag without a burst has no row.
    """
    # One row per calendar day, so neither this window nor a tag's list of days is large.
    days = counts.groupBy("day").agg(F.sum("n_posts").alias("on_day"))
    everything = Window.partitionBy()
    days = days.select("day", (F.row_number().over(Window.orderBy("day")) - 1).alias("i"), (F.col("on_day") / F.sum("on_day").over(everything)).alias("share"),
                       F.count(F.lit(1)).over(everything).alias("n_days"))
    calendar = days.agg(F.array_sort(F.collect_list(F.struct("i", "day", "share"))).alias("calendar"))
    tags = counts.join(days, "day").groupBy("tag").agg(F.sum("n_posts").alias("total"), F.map_from_entries(F.collect_list(F.struct("i", "n_posts"))).alias("posts"))
    tags = tags.withColumn("calendar", calendar.scalar()).select("tag", F.transform("calendar", lambda d: F.struct(
        d["day"].alias("day"), F.coalesce(F.col("posts")[d["i"]], F.lit(0)).cast("long").alias("n"), (F.col("total") * d["share"]).alias("expected"))).alias("days"))

    start = F.log(F.size("days").cast("double"))

    def better(a: Column, b: Column) -> Column:
        """Gains that differ by rounding only are equal."""
        even = F.abs(a["gain"] - b["gain"]) <= 1e-9
        return F.when((~even & (a["gain"] > b["gain"])) | (even & (a["days"] <= b["days"])), a).otherwise(b)

    def follow(way: Column, i: Column) -> Column:
        day = F.get("days", i)
        value = day["n"] * math.log(rate) - (rate - 1) * day["expected"]
        spans = way["burst"]["spans"]
        longer = F.struct((way["burst"]["gain"] + value).alias("gain"), (way["burst"]["days"] + 1).alias("days"), F.concat(
            F.slice(spans, 1, F.greatest(F.size(spans) - 1, F.lit(0))), F.array(F.struct(F.element_at(spans, -1)["first"].alias("first"), i.alias("last")))).alias("spans"))
        begun = F.struct((way["quiet"]["gain"] + value - start).alias("gain"), (way["quiet"]["days"] + 1).alias("days"),
                         F.concat(way["quiet"]["spans"], F.array(F.struct(i.alias("first"), i.alias("last")))).alias("spans"))
        burst = F.when(F.size(spans) > 0, better(longer, begun)).otherwise(begun)
        return F.struct(better(way["quiet"], way["burst"]).cast(_CHOICE).alias("quiet"), burst.cast(_CHOICE).alias("burst"))

    nothing = F.from_json(F.lit('{"gain": 0, "days": 0, "spans": []}'), _CHOICE)
    impossible = F.from_json(F.lit('{"gain": -1e300, "days": 0, "spans": []}'), _CHOICE)
    chosen = F.aggregate(F.sequence(F.lit(0), F.size("days") - 1), F.struct(nothing.alias("quiet"), impossible.alias("burst")), follow, lambda way: better(way["quiet"], way["burst"])["spans"])
    found = tags.select("tag", "days", F.explode(chosen).alias("span")).withColumn("within", F.slice("days", F.col("span.first") + 1, F.col("span.last") - F.col("span.first") + 1))
    n = F.aggregate("within", F.lit(0).cast("long"), lambda a, d: a + d["n"])
    expected = F.aggregate("within", F.lit(0.0), lambda a, d: a + d["expected"])
    return found.select("tag", F.get("within", 0)["day"].alias("start_day"), F.element_at("within", -1)["day"].alias("end_day"), n.alias("n_posts"), expected.alias("expected_posts"),
                        (n * math.log(rate) - (rate - 1) * expected - start).alias("gain"))
