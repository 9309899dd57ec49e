"""Command line entry points.

    python -m clicktrail page-conversion LOG_PATH FUNNELS_PARQUET
    python -m clicktrail hot-products FOLDER [--k 3]
    python -m clicktrail ingest SOURCE TABLE QUARANTINE CHECKPOINT
    python -m clicktrail generate OUT_FOLDER [--sessions 10] [--actions 200] [--seed 42]

The session comes from spark-submit or the local defaults; set
spark.checkpoint.dir to a folder all executors can reach.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="clicktrail")
    sub = parser.add_subparsers(dest="command", required=True)
    conv = sub.add_parser("page-conversion", help="print funnel conversion from text logs")
    conv.add_argument("log_path")
    conv.add_argument("funnels")
    hot = sub.add_parser("hot-products", help="print the hot products report")
    hot.add_argument("folder")
    hot.add_argument("--k", type=int, default=3)
    ing = sub.add_parser("ingest", help="ingest text log files as they land, until stopped")
    for name in ("source", "table", "quarantine", "checkpoint"):
        ing.add_argument(name)
    gen = sub.add_parser("generate", help="write a synthetic tab-separated action log")
    gen.add_argument("out")
    gen.add_argument("--sessions", type=int, default=10)
    gen.add_argument("--actions", type=int, default=200)
    gen.add_argument("--seed", type=int, default=42)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("clicktrail").getOrCreate()
    if args.command == "page-conversion":
        from clicktrail.plans.sessions import conversion_from_text_log, print_page_conversion
        print_page_conversion(conversion_from_text_log(
            spark, args.log_path, spark.read.parquet(args.funnels)))
    elif args.command == "hot-products":
        from clicktrail.plans.products import hot_products
        for row in hot_products(spark, args.folder, args.k).toLocalIterator():
            print("\t".join("NULL" if v is None else str(v) for v in row))
    elif args.command == "generate":
        from clicktrail.sources.action_log import write_action_log
        from clicktrail.sources.synthetic import synthetic_actions
        write_action_log(synthetic_actions(spark, args.sessions, args.actions, args.seed),
                         args.out)
    else:
        from clicktrail.streaming import ingest
        ingest.start_ingest(ingest.text_log_stream(spark, args.source), args.table,
                            args.quarantine, args.checkpoint,
                            available_now=False).awaitTermination()


if __name__ == "__main__":
    main()
