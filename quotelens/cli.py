"""Standalone entry points for the production jobs.

    python -m quotelens.cli <job> [options]

Topics are Kafka topics when ``--kafka-servers`` is given, otherwise folders of
recorded topic files (``--source``). Streaming jobs run until stopped unless
``--once`` asks them to drain what is available and exit.
"""

from __future__ import annotations

import argparse
import sys

from quotelens.config import build_session


def _options(args) -> dict[str, str]:
    """Broker address and the ``--option`` settings of a topic."""
    given = dict(o.split("=", 1) for o in args.option)
    return {"kafka.bootstrap.servers": args.kafka_servers, **given} if args.kafka_servers else given


def _topic(spark, args, topic: str, source: str | None = None):
    from quotelens.streaming.topics import topic_source
    return topic_source(spark, topic, fmt="kafka" if args.kafka_servers else "parquet", path=None if args.kafka_servers else source or args.source,
                        starting_offsets=args.starting_offsets, options=_options(args))


def _wait(query, args) -> None:
    query.awaitTermination()


def _setting(text: str) -> str:
    if "=" not in text:
        raise argparse.ArgumentTypeError("write key=value")
    return text


def _add_broker(p, default_topic: str | None = None, out: bool = False) -> None:
    p.add_argument("--topic", default=default_topic, required=default_topic is None)
    p.add_argument("--kafka-servers")
    p.add_argument("--option", action="append", default=[], type=_setting, metavar="KEY=VALUE",
                   help="setting of the topic source or sink, such as kafka.security.protocol=SSL or maxOffsetsPerTrigger=100000; repeatable")
    if out:
        p.add_argument("--out", help="write the messages to this folder instead of Kafka")


def parser() -> argparse.ArgumentParser:
    root = argparse.ArgumentParser(prog="quotelens")
    sub = root.add_subparsers(dest="job", required=True)

    p = sub.add_parser("store-append", help="append a downloaded tick batch to the store as is")
    p.add_argument("--landing", required=True)
    p.add_argument("--store", required=True)

    p = sub.add_parser("ingest", help="append only the downloaded ticks the store does not hold")
    p.add_argument("--landing", required=True)
    p.add_argument("--store", required=True)
    p.add_argument("--sector")
    p.add_argument("--members", help="sector membership table, needed with --sector")

    p = sub.add_parser("settle", help="write the ticks that ingest-stream landed to a new store, one row per record id")
    p.add_argument("--landed", required=True)
    p.add_argument("--store", required=True)

    p = sub.add_parser("replay", help="publish stored ticks to the tick topic in time order per symbol")
    p.add_argument("--store", required=True)
    _add_broker(p, "stock", out=True)

    p = sub.add_parser("repair", help="write a store that holds each tick once, and set surplus copies aside")
    p.add_argument("--store", required=True)
    p.add_argument("--out", required=True, help="the new store")
    p.add_argument("--quarantine", required=True)

    p = sub.add_parser("cluster", help="write a copy of the store that serves lookups by stock, by time and by record id from few files")
    p.add_argument("--store", required=True)
    p.add_argument("--out", required=True, help="the new store")
    p.add_argument("--files", type=int)

    p = sub.add_parser("publish-drafts", help="shape generated text blocks into posts, save their envelopes and publish them")
    p.add_argument("--drafts", required=True)
    p.add_argument("--archive", required=True, help="new folder for the envelopes, as JSON")
    _add_broker(p, "twitter", out=True)

    p = sub.add_parser("publish-posts", help="publish post envelopes as they arrive in a folder")
    p.add_argument("--envelopes", required=True)
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--once", action="store_true", help="publish what is there, then stop")
    _add_broker(p, "twitter", out=True)

    p = sub.add_parser("train", help="fit and save the sentiment model from a labelled CSV")
    p.add_argument("--training", required=True)
    p.add_argument("--model", required=True)
    p.add_argument("--overwrite", action="store_true")
    p.add_argument("--multiline", action="store_true", help="the CSV has line breaks inside quoted fields")

    p = sub.add_parser("factor-sentiment", help="live table of imbalance and post sentiment per stock and hour, from both topics")
    _add_broker(p, "stock")
    p.add_argument("--post-topic", default="twitter")
    p.add_argument("--starting-offsets", default="earliest")
    p.add_argument("--source", help="folder of recorded tick messages when no Kafka servers are given")
    p.add_argument("--post-source", help="folder of recorded post messages")
    p.add_argument("--aliases", required=True, help="table of stock_code and alias")
    p.add_argument("--model", required=True)
    p.add_argument("--table", required=True)
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--once", action="store_true", help="process what is available, then stop")

    for name, text in [("clean-posts", "clean post messages into tokens"),
                       ("score-posts", "classify post messages with a saved model"),
                       ("tick-factors", "compute factors of each tick message"),
                       ("signals", "emit imbalance signals for each tick message"),
                       ("stale-alerts", "raise an alert for each stock that falls silent during trading"),
                       ("ingest-stream", "land tick messages by batch and trade date")]:
        p = sub.add_parser(name, help=text)
        _add_broker(p)
        p.add_argument("--starting-offsets", default="earliest")
        p.add_argument("--source", help="folder of recorded topic files when no Kafka servers are given")
        p.add_argument("--table", required=True, help="output table: a folder, or a table name for score-posts")
        p.add_argument("--checkpoint", required=True)
        p.add_argument("--once", action="store_true", help="process what is available, then stop")
        if name == "score-posts":
            p.add_argument("--model", required=True)
            p.add_argument("--text", default="message", choices=["message", "payload", "trimmed"],
                           help="text the model reads: decoded text, raw payload or cleaned text")
        if name == "signals":
            p.add_argument("--buy-below", type=float, default=-0.3)
            p.add_argument("--sell-above", type=float, default=0.3)
        if name == "stale-alerts":
            p.add_argument("--minutes", type=int, default=30, help="length of a silence")
            p.add_argument("--summary", required=True, help="folder for the first and last ticks that alerts follow from")
        if name == "ingest-stream":
            p.add_argument("--quarantine", required=True)

    return root


def run(spark, argv: list[str]) -> None:
    """Run one job with an existing session."""
    args = parser().parse_args(argv)
    from quotelens.operators import sentiment as se
    from quotelens.operators import store as st
    from quotelens.streaming import jobs

    if args.job == "store-append":
        st.append_ticks(spark, args.landing, args.store)
    elif args.job == "ingest":
        landing = spark.read.parquet(args.landing)
        if args.sector:
            landing = st.member_landing(landing, spark.read.parquet(args.members), args.sector)
        st.ingest_new_ticks(spark, landing, [args.store], args.store)
    elif args.job == "settle":
        st.write_store(st.landed_ticks(spark, args.landed), args.store, mode="errorifexists")
    elif args.job == "replay":
        from quotelens.operators.replay import publish_replay
        ticks = spark.read.parquet(args.store)
        publish_replay(ticks, args.topic, fmt="kafka" if args.kafka_servers else "parquet", path=args.out, options=_options(args))
    elif args.job == "repair":
        st.repair_store(spark.read.parquet(args.store), args.out, args.quarantine)
    elif args.job == "cluster":
        from quotelens.operators.layout import cluster_store
        cluster_store(spark.read.parquet(args.store), args.out, args.files)
    elif args.job == "stale-alerts":
        from quotelens.streaming.silences import start_stale_symbol_alerts
        _wait(start_stale_symbol_alerts(_topic(spark, args, args.topic), args.summary, args.table, args.checkpoint, args.minutes * 60_000, available_now=args.once), args)
    elif args.job == "publish-drafts":
        from quotelens.operators.posts import publish_drafts
        publish_drafts(spark.read.parquet(args.drafts), args.archive, args.topic, "kafka" if args.kafka_servers else "parquet", args.out, _options(args))
    elif args.job == "publish-posts":
        from quotelens.schemas import ENVELOPE_SCHEMA
        envelopes = spark.readStream.schema(ENVELOPE_SCHEMA).parquet(args.envelopes)
        _wait(jobs.start_post_publish_stream(envelopes, args.topic, args.checkpoint, "kafka" if args.kafka_servers else "parquet", args.out,
                                             _options(args), available_now=args.once), args)
    elif args.job == "train":
        from quotelens.sources.tables import read_training_csv
        model = se.fit_sentiment(se.training_rows(read_training_csv(spark, args.training, args.multiline)))
        se.save_model(model, args.model, overwrite=args.overwrite)
    elif args.job == "clean-posts":
        _wait(jobs.start_post_clean_stream(_topic(spark, args, args.topic), args.table, args.checkpoint,
                                           available_now=args.once), args)
    elif args.job == "score-posts":
        _wait(jobs.start_post_sentiment_stream(spark, _topic(spark, args, args.topic), args.model, args.table,
                                               args.checkpoint, available_now=args.once, text_col=args.text), args)
    elif args.job == "tick-factors":
        _wait(jobs.start_tick_factor_stream(_topic(spark, args, args.topic), args.table, args.checkpoint,
                                            available_now=args.once), args)
    elif args.job == "signals":
        _wait(jobs.start_signal_stream(_topic(spark, args, args.topic), args.table, args.checkpoint,
                                       args.buy_below, args.sell_above, available_now=args.once), args)
    elif args.job == "factor-sentiment":
        table = jobs.factor_sentiment_hours(se.load_model(args.model), spark.read.parquet(args.aliases))
        messages = jobs.both_topics(_topic(spark, args, args.topic), _topic(spark, args, args.post_topic, args.post_source))
        _wait(jobs.start_running_table(messages, table, args.table, args.checkpoint, available_now=args.once), args)
    elif args.job == "ingest-stream":
        _wait(jobs.start_tick_stream_ingest(_topic(spark, args, args.topic), args.table, args.quarantine,
                                            args.checkpoint, available_now=args.once), args)


def main(argv: list[str] | None = None) -> None:
    args = parser().parse_args(argv)
    spark = build_session(f"quotelens-{args.job}")
    try:
        run(spark, argv if argv is not None else sys.argv[1:])
    finally:
        spark.stop()


if __name__ == "__main__":
    main()
