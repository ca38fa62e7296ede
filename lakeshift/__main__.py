"""Command line: run one racing drop load or one shop refresh.

    python -m lakeshift racing-load --raw <raw root> --warehouse <root> --file-date 2021-03-28
    python -m lakeshift shop-refresh --landing <landing root> --store <store root>

The session comes from ``spark-submit`` (or a local one); set
``spark.checkpoint.dir`` to a folder the cluster shares.
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from lakeshift.plans import racing
from lakeshift.session import RECOMMENDED_CONF, shared_dir
from lakeshift.sources.files import DATED_LAYOUT
from lakeshift.streaming import ShopStreams


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="lakeshift")
    sub = parser.add_subparsers(dest="command", required=True)
    load = sub.add_parser("racing-load", help="take one dated drop through the racing tables")
    load.add_argument("--raw", required=True)
    load.add_argument("--warehouse", required=True)
    load.add_argument("--file-date", required=True)
    load.add_argument("--full-refresh", action="store_true")
    load.add_argument("--layout", default=DATED_LAYOUT)
    shop = sub.add_parser("shop-refresh", help="land new shop files, advance histories, refresh summaries")
    shop.add_argument("--landing", required=True)
    shop.add_argument("--store", required=True)
    args = parser.parse_args(argv)

    builder = SparkSession.builder.appName(f"lakeshift {args.command}")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    shared_dir(spark)
    if args.command == "racing-load":
        report = racing.load_drop(spark, args.raw, racing.Warehouse(args.warehouse), args.file_date,
                                  full_refresh=args.full_refresh, layout=args.layout)
        print(json.dumps({"file_date": report.file_date, "null_key_rows": report.null_key_rows}))
    else:
        streams = ShopStreams(args.landing, args.store)
        streams.run(spark)
        streams.refresh_summaries(spark, F.current_timestamp())
        print(json.dumps({row["feed"]: row["rows_landed"] for row in streams.landed(spark).collect()}))
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
