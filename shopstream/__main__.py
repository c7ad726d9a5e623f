"""Command line: run a job, the scheduled refresh, or the Bronze ingest.

    python -m shopstream job fct_conversion_funnel /data/shop --output /lake/reports/funnel
    python -m shopstream refresh --bronze /lake/bronze --silver /lake/silver --gold /lake/gold
    python -m shopstream silver --bronze /lake/bronze --silver /lake/silver
    python -m shopstream gold --silver /lake/silver --gold /lake/gold
    python -m shopstream dashboards --gold /lake/gold --output /lake/dashboards
    python -m shopstream checks --silver /lake/silver
    python -m shopstream ingest --source /landing/shop_events --bronze /lake/bronze
    python -m shopstream ingest --kafka broker:9092 --topic shop_events --bronze /lake/bronze
    python -m shopstream follow --source /landing/shop_events --lake /lake
"""

from __future__ import annotations

import argparse
import datetime as _dt
import inspect

from shopstream.session import build_session


def _job_names() -> list[str]:
    from shopstream.plans import jobs
    return sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction)
                  if not n.startswith("_") and f.__module__ == jobs.__name__
                  and list(inspect.signature(f).parameters)[:2] == ["spark", "data_dir"])


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="shopstream")
    sub = parser.add_subparsers(dest="command", required=True)

    job = sub.add_parser("job", help="run one job over a data folder")
    job.add_argument("name", choices=_job_names())
    job.add_argument("data_dir")
    job.add_argument("--output", help="write the result here as Parquet instead of showing it")
    job.add_argument("--show", type=int, default=20)

    ref = sub.add_parser("refresh", help="check Bronze, upsert Silver, run checks, rebuild Gold")
    ref.add_argument("--bronze", required=True)
    ref.add_argument("--silver", required=True)
    ref.add_argument("--gold", required=True)
    ref.add_argument("--run-id", default=None)

    slv = sub.add_parser("silver", help="only upsert Silver from Bronze")
    slv.add_argument("--bronze", required=True)
    slv.add_argument("--silver", required=True)

    gld = sub.add_parser("gold", help="only check stored Silver and rebuild Gold from it")
    gld.add_argument("--silver", required=True)
    gld.add_argument("--gold", required=True)

    dsh = sub.add_parser("dashboards", help="rebuild the dashboard tables from stored Gold")
    dsh.add_argument("--gold", required=True)
    dsh.add_argument("--output", required=True)

    chk = sub.add_parser("checks", help="run the data checks on stored Silver; exit 1 on failure")
    chk.add_argument("--silver", required=True)

    ing = sub.add_parser("ingest", help="stream messages from a landing folder into Bronze")
    source = ing.add_mutually_exclusive_group(required=True)
    source.add_argument("--source", help="landing folder or glob of message files")
    source.add_argument("--kafka", metavar="SERVERS", help="bootstrap servers; needs the Kafka connector")
    ing.add_argument("--topic", default="shop_events")
    ing.add_argument("--starting-offsets", default="latest", help="where the first start begins")
    ing.add_argument("--bronze", required=True)
    ing.add_argument("--checkpoint", default=None)
    ing.add_argument("--once", action="store_true", help="process what is there, then stop")

    fol = sub.add_parser("follow", help="carry messages from a landing folder through Bronze, Silver and Gold")
    fol.add_argument("--source", required=True, help="landing folder or glob of message files")
    fol.add_argument("--lake", required=True)
    fol.add_argument("--once", action="store_true", help="process what is there, then stop")

    args = parser.parse_args(argv)
    spark = build_session("shopstream")

    if args.command == "job":
        from shopstream.plans import jobs
        result = getattr(jobs, args.name)(spark, args.data_dir)
        if args.output:
            result.write.mode("errorifexists").parquet(args.output)
        else:
            result.show(args.show, truncate=False)
    elif args.command == "refresh":
        from shopstream.plans import refresh
        run_time = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
        run_id = args.run_id or run_time.strftime("%Y-%m-%dT%H")
        refresh.hourly_refresh(spark, args.bronze, args.silver, args.gold, run_id,
                               run_time).show(truncate=False)
    elif args.command == "silver":
        from shopstream.plans import refresh
        from shopstream.streaming.ingest import read_bronze
        refresh.silver_refresh(spark, read_bronze(spark, args.bronze), args.silver).show(truncate=False)
    elif args.command == "gold":
        from shopstream.operators.quality import assert_checks_pass
        from shopstream.plans import refresh
        assert_checks_pass(refresh.run_data_checks(spark, args.silver))
        refresh.gold_build(spark, args.silver, args.gold).show(truncate=False)
    elif args.command == "dashboards":
        from shopstream.plans import refresh
        refresh.publish_dashboards(spark, args.gold, args.output).show(truncate=False)
    elif args.command == "checks":
        from shopstream.operators.quality import DataCheckError, assert_checks_pass
        from shopstream.plans import refresh
        results = refresh.run_data_checks(spark, args.silver).cache()
        results.show(truncate=False)
        try:
            assert_checks_pass(results)
        except DataCheckError as err:
            raise SystemExit(f"data checks failed: {err}") from err
    elif args.command == "follow":
        from shopstream.plans.continuous import run_continuous_refresh
        run_continuous_refresh(spark, args.source, args.lake, available_now=args.once)
        if not args.once:
            spark.streams.awaitAnyTermination()
    else:
        from shopstream.sources.messages import kafka_stream
        from shopstream.streaming import ingest
        source = args.source or kafka_stream(spark, args.kafka, args.topic, args.starting_offsets)
        if args.once:
            ingest.run_bronze_ingest(spark, source, args.bronze, args.checkpoint)
        else:
            ingest.start_bronze_ingest(spark, source, args.bronze,
                                       args.checkpoint).awaitTermination()


if __name__ == "__main__":
    main()
