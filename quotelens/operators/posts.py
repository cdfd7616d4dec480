"""Post envelopes and post-topic messages: extraction, cleaning, validation, merging, shaping.

Envelope operators are row-local (``select``/``filter``) or hash aggregates; the
per-post merge keeps one version per root id with ``max_by`` over an ordering
struct, which pre-aggregates on the map side.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotelens.functions import calendar as cal
from quotelens.functions import codec, text as tx
from quotelens.functions.once import once
from quotelens.sources.tables import write_json_archive, write_topic


def envelope_texts(envelopes: DataFrame) -> DataFrame:
    """post_id and text of every envelope carrying text (empty and white-space texts kept)."""
    return (envelopes.where(F.col("data").isNotNull() & F.col("data.text").isNotNull())
            .select(F.col("data.id").alias("post_id"), F.col("data.text").alias("text")))


def envelope_tokens(envelopes: DataFrame) -> DataFrame:
    """post_id and cleaned tokens of every envelope carrying text."""
    return envelope_texts(envelopes).select("post_id", tx.cleaned_tokens("text").alias("tokens"))


def term_counts(envelopes: DataFrame, top: int = 100) -> DataFrame:
    """The ``top`` most frequent non-empty cleaned tokens with their counts and rank.

    Counting is a hash aggregate; only the final top-k goes through a single task.
    """
    terms = (envelope_tokens(envelopes)
             .select(F.explode(tx.nonempty_tokens("tokens")).alias("term"))
             .groupBy("term").agg(F.count(F.lit(1)).alias("n")))
    best = terms.orderBy(F.col("n").desc(), F.col("term").asc()).limit(top)
    return best.withColumn("rank", F.row_number().over(Window.orderBy(F.col("n").desc(), F.col("term").asc())))


def _tagged(envelopes: DataFrame) -> DataFrame:
    """Envelopes with data, exploded once per distinct trimmed non-empty tag."""
    return (envelopes.where(F.col("data").isNotNull())
            .select("data", F.explode(tx.trimmed_tags("matching_rules")).alias("tag")))


def exchange_day_of_iso(c: str | Column, strict: bool = False) -> Column:
    """UTC+8 calendar date of an ISO-8601 'Z' time string; NULL for other forms."""
    ts = tx.parse_iso_utc(c, strict)
    return cal.trade_date(F.unix_millis(ts))


def tag_post_counts_daily(envelopes: DataFrame) -> DataFrame:
    """Envelope rows and distinct posts per tag and exchange-calendar day."""
    return (_tagged(envelopes)
            .select("tag", F.col("data.id").alias("post_id"),
                    once(exchange_day_of_iso("data.created_at")).alias("day"))
            .where(F.col("day").isNotNull())
            .groupBy("tag", "day")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("post_id").alias("n_posts")))


def approx_distinct_terms_per_tag(envelopes: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows and approximate vocabulary size (HyperLogLog++) per tag, in one aggregation.

    Each tagged envelope explodes into its tokens (or one empty row); position 0 or
    NULL marks the envelope itself for the exact row count.
    """
    tagged = _tagged(envelopes.where(F.col("data.text").isNotNull()))
    exploded = tagged.select("tag", F.posexplode_outer(tx.nonempty_tokens(tx.cleaned_tokens("data.text")))
                             .alias("_pos", "term"))
    return (exploded.groupBy("tag")
            .agg(F.count_if(F.coalesce(F.col("_pos") == 0, F.lit(True))).alias("n_rows"),
                 F.approx_count_distinct("term", rsd).alias("approx_terms")))


def rule_match_counts(envelopes: DataFrame) -> DataFrame:
    """Envelope rows and distinct posts per (rule id, tag) exactly as stored; rule ids stay text."""
    return (envelopes.where(F.col("data").isNotNull())
            .select(F.col("data.id").alias("post_id"), F.explode("matching_rules").alias("rule"))
            .select(F.col("rule.id").alias("rule_id"), F.col("rule.tag").alias("tag"), "post_id")
            .groupBy("rule_id", "tag")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("post_id").alias("n_posts")))


RULE_ID_PATTERN = r"^[0-9]{1,20}\z"


def validation_reason(data: str = "data", rules: str = "matching_rules") -> Column:
    """First failing check of an envelope, or NULL when it is valid."""
    d = F.col(data)
    text = d["text"]
    pid = d["id"]
    hist = d["edit_history_tweet_ids"]
    created = d["created_at"]
    r = F.col(rules)
    blank = F.regexp_replace(text, f"{tx.UNICODE_SPACE_CLASS}+", "") == F.lit("")
    bad_id = (pid.isNull() | (pid == "") | hist.isNull() | (F.size(hist) == 0)
              | ~F.coalesce(F.element_at(hist, -1) == pid, F.lit(False)))
    bad_time = created.isNotNull() & tx.parse_iso_utc(created, strict=True).isNull()
    bad_rule = F.exists(r, lambda x: x.isNull() | x["id"].isNull() | ~x["id"].rlike(RULE_ID_PATTERN))
    return (F.when(d.isNull(), F.lit("no_data"))
            .when(text.isNull() | blank, F.lit("no_text"))
            .when(bad_id, F.lit("bad_id"))
            .when(bad_time, F.lit("bad_time"))
            .when(r.isNull() | (F.size(r) == 0), F.lit("no_rule"))
            .when(bad_rule, F.lit("bad_rule_id")))


def validate_envelopes(envelopes: DataFrame) -> DataFrame:
    """Each envelope with post_id, valid and its first failing reason (NULL when valid)."""
    return (envelopes.withColumn("reason", validation_reason())
            .withColumn("valid", F.col("reason").isNull())
            .withColumn("post_id", F.col("data.id")))


def _version_rank() -> Column:
    # Most history ids, then later created_at (NULL or unparseable oldest), then larger id, then larger text.
    return F.struct(F.size("data.edit_history_tweet_ids").alias("h"),
                    tx.parse_iso_utc("data.created_at").alias("t"),
                    F.col("data.id").alias("i"), F.col("data.text").alias("x"))


def current_posts(envelopes: DataFrame) -> DataFrame:
    """One current row per root post id: the latest edit, with the number of distinct versions."""
    cand = envelopes.where(F.col("data").isNotNull() & (F.size("data.edit_history_tweet_ids") > 0))
    return (cand.select(F.element_at("data.edit_history_tweet_ids", 1).alias("root_id"), "data",
                        _version_rank().alias("_rank"))
            .groupBy("root_id")
            .agg(F.max_by("data", "_rank").alias("_best"), F.count_distinct("data.id").alias("n_versions"))
            .select("root_id", F.col("_best.id").alias("post_id"), F.col("_best.text").alias("text"),
                    F.col("_best.created_at").alias("created_at"), "n_versions"))


def post_versions(envelopes: DataFrame) -> DataFrame:
    """Per root post id the latest edit with its rank, and the ids of all versions seen."""
    cand = envelopes.where(F.col("data").isNotNull() & (F.size("data.edit_history_tweet_ids") > 0))
    return (cand.select(F.element_at("data.edit_history_tweet_ids", 1).alias("root_id"), "data",
                        _version_rank().alias("_rank"))
            .groupBy("root_id")
            .agg(F.max_by("data", "_rank").alias("best"), F.max("_rank").alias("best_rank"),
                 F.collect_set("data.id").alias("version_ids")))


def combined_versions(parts: DataFrame) -> DataFrame:
    """One row per root from the ``post_versions`` of several inputs, in whatever order they came.

    The same input twice changes nothing, and an older version never replaces a newer one.
    """
    return (parts.groupBy("root_id")
            .agg(F.max_by("best", "best_rank").alias("best"), F.max("best_rank").alias("best_rank"),
                 F.array_distinct(F.flatten(F.collect_set("version_ids"))).alias("version_ids")))


def post_table_view(merged: DataFrame) -> DataFrame:
    """The readable columns of a merged post table."""
    return merged.select("root_id", F.col("best.id").alias("post_id"), F.col("best.text").alias("text"),
                         F.col("best.created_at").alias("created_at"),
                         F.size(F.filter("version_ids", lambda x: x.isNotNull())).cast("long").alias("n_versions"))


def _uuid_from(seed: Column) -> Column:
    h = F.md5(seed)
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def rule_id_for(term: Column) -> Column:
    """A stable 19-digit rule id for a search term (from 10^18 to 10^19 - 1)."""
    h = F.conv(F.substring(F.sha2(F.coalesce(term, F.lit("")), 256), 1, 15), 16, 10).cast("decimal(20,0)")
    return (F.pmod(h, F.lit(9_000_000_000_000_000_000).cast("decimal(20,0)"))
            + F.lit(1_000_000_000_000_000_000).cast("decimal(20,0)")).cast("string")


def build_posts(drafts: DataFrame, anchored_numbering: bool = False) -> DataFrame:
    """Shape generated text blocks into post rows: one per kept line, with stable ids.

    Lines are split at LF, stripped of Unicode white space, and empty ones dropped;
    list numbering is removed up to the first '. '. Ids derive from (batch_id, line_no)
    and the search term, so a rerun yields identical ids.
    """
    lines = drafts.select("batch_id", "search_term", "generated_at",
                          F.posexplode(tx.kept_lines("body")).alias("_pos", "_line"))
    return lines.select(
        "batch_id", (F.col("_pos") + 1).cast("int").alias("line_no"),
        _uuid_from(F.concat_ws(":", F.lit("post"), F.col("batch_id").cast("string"),
                               (F.col("_pos") + 1).cast("string"))).alias("post_id"),
        tx.strip_numbering("_line", anchored_numbering).alias("text"),
        tx.iso_utc("generated_at").alias("created_at"),
        F.col("search_term").alias("tag"),
        rule_id_for(F.col("search_term")).alias("rule_id"))


def posts_to_envelopes(posts: DataFrame) -> DataFrame:
    """Wrap post rows into the social-stream envelope (data + matching_rules)."""
    return posts.select(
        F.struct(F.array("post_id").alias("edit_history_tweet_ids"), F.col("post_id").alias("id"),
                 F.col("text"), F.col("created_at")).alias("data"),
        F.array(F.struct(F.col("rule_id").alias("id"), F.col("tag"))).alias("matching_rules"))


def publishable_messages(envelopes: DataFrame) -> DataFrame:
    """Comma-free message text and its UTF-8 JSON payload for each envelope with text."""
    msg = tx.strip_commas(F.col("data.text"))
    return (envelopes.where(F.col("data").isNotNull() & F.col("data.text").isNotNull())
            .select(msg.alias("message"))
            .withColumn("value", codec.encode_message("message")))


def draft_messages(posts: DataFrame) -> DataFrame:
    """The topic message of every built post: batch_id, line_no, comma-free text and its UTF-8 JSON payload."""
    return (posts.select("batch_id", "line_no", tx.strip_commas("text").alias("message"))
            .withColumn("value", codec.encode_message("message")))


def publish_drafts(drafts: DataFrame, archive: str, topic: str, fmt: str = "kafka", path: str | None = None,
                   options: dict[str, str] | None = None) -> None:
    """Shape generated text blocks into posts, save their envelopes as JSON under ``archive`` and publish each post.

    Post ids derive from the blocks, so publishing the same blocks again sends the same posts.
    """
    posts = build_posts(drafts)
    write_json_archive(posts_to_envelopes(posts), archive)
    write_topic(draft_messages(posts), topic, fmt, path, options)


def decode_post_messages(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Raw post-topic rows -> message (payload as text) and text (the JSON "message" string)."""
    keep = keep or []
    payload = codec.payload_text("value")
    return (messages.select(*keep, payload.alias("message"))
            .select(*keep, "message",
                    codec.parsed_once(codec.decode_message("message")["message"]).alias("text")))


def route_envelopes(validated: DataFrame, post_path: str, quarantine_path: str, mode: str = "append") -> None:
    """Write valid envelopes to the post table and failing ones, with their reason, to quarantine."""
    validated = validated.persist()
    try:
        validated.where(F.col("valid")).select("data", "matching_rules").write.mode(mode).parquet(post_path)
        validated.where(~F.col("valid")).select("data", "matching_rules", "reason") \
            .write.mode(mode).parquet(quarantine_path)
    finally:
        validated.unpersist()


def _add_versions(versions: DataFrame, root: str) -> None:
    merge = f"m-{uuid.uuid4().hex}"
    versions.write.parquet(f"{root}/merges/merge_id={merge}")
    versions.sparkSession.range(1).select(F.lit(merge).alias("merge_id")).write.mode("append").parquet(f"{root}/complete")


def stored_versions(spark: SparkSession, root: str) -> DataFrame:
    """One row per root post from all completed merges of a post table."""
    complete = spark.read.parquet(f"{root}/complete")
    return combined_versions(spark.read.parquet(f"{root}/merges").join(complete, "merge_id", "left_semi").drop("merge_id"))


def merge_into_post_table(spark: SparkSession, envelopes: DataFrame, root: str) -> DataFrame:
    """Merge envelopes into the post table under ``root`` and return its current view.

    A merge writes the versions of its own input only, to a new folder, and then lists that folder as complete. Readers combine the
    listed ones, so they never see half a merge, and what a broken-off merge left behind is ignored.
    """
    _add_versions(post_versions(envelopes), root)
    return post_table_view(stored_versions(spark, root))


def fold_post_table(spark: SparkSession, root: str, out: str) -> None:
    """Write the post table anew under ``out`` as a single merge, so that readers combine fewer folders."""
    _add_versions(stored_versions(spark, root), out)
