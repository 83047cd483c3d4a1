"""Command-line entry point for the layer jobs, for a scheduler or ``spark-submit``.

    spark-submit --py-files retailstar.zip retailstar/cli.py land \\
        --url jdbc:postgresql://db/store --partitions 64 s3a://bucket/lake
    spark-submit --py-files retailstar.zip retailstar/cli.py refresh s3a://bucket/lake

``land`` exports every source table over JDBC to ``<lake>/landing``;
``normalize``, ``consolidate`` and ``refresh`` (both) build the later layers, and
``load`` does it all. ``daily`` does the same but writes only tables whose
source has changed since its last run. ``--recode corrected`` is the gender recode to choose for
real data, and ``--separate-lists`` is for a database of fourteen tables, with
each code list in a table of its own.
Each prints one JSON line with the rows written per table. JDBC credentials
come from the Spark configuration (``spark.retailstar.jdbc.user`` and
``spark.retailstar.jdbc.password``), never from the command line.
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import SparkSession

from retailstar.functions.recode import GENDER_PRESETS
from retailstar.operators.normalize import default_rules

# Columns that split the growing tables into ranges for a parallel export.
SPLIT_COLUMNS = {
    "sale": "id", "sale_item": "id_sale", "product": "id", "employee": "id",
    "shopper": "id", "customer": "id", "provider": "id", "supplier": "id",
}


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="retailstar", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("land", "normalize", "consolidate", "refresh", "load", "daily"):
        p = sub.add_parser(name)
        p.add_argument("lake")
        if name not in ("normalize", "daily"):
            p.add_argument("--separate-lists", action="store_true", help="the source has fourteen tables")
        if name in ("land", "load", "daily"):
            p.add_argument("--url", required=True, help="JDBC URL of the source database")
            p.add_argument("--driver", help="JDBC driver class")
            p.add_argument(
                "--split", action="append", default=[], metavar="TABLE=COLUMN",
                help="read TABLE in ranges of COLUMN; growing tables are split by an id unless told otherwise",
            )
            p.add_argument("--partitions", type=int, default=8)
        if name in ("consolidate", "refresh", "load"):
            p.add_argument("--sort", action="store_true", help="sort each star table by its key")
        if name in ("normalize", "refresh", "load", "daily"):
            p.add_argument("--recode", choices=sorted(GENDER_PRESETS), default="as_written", help="gender recode")
        if name in ("normalize", "refresh", "load"):
            p.add_argument(
                "--schema", action="append", default=[], metavar="TABLE=DDL",
                help="read TABLE with this schema instead of inferring it (one pass less)",
            )
    return parser


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> dict[str, int]:
    """Run one layer job and return (and print) the rows written per table."""
    from retailstar.plans import daily, layers
    from retailstar.sources.jdbc import JdbcSource
    from retailstar.sources.lake import Lake
    from retailstar.sources.tables import SEPARATE_TABLES, SOURCE_TABLES

    args = _parser().parse_args(argv)
    spark = spark or SparkSession.builder.appName(f"retailstar {args.command}").getOrCreate()
    lake = Lake(args.lake)
    if args.command in ("land", "load", "daily"):
        options = {}
        conf = spark.sparkContext.getConf()
        for key in ("user", "password"):
            value = conf.get(f"spark.retailstar.jdbc.{key}")
            if value:
                options[key] = value
        if args.driver:
            options["driver"] = args.driver
        splits = SPLIT_COLUMNS | dict(s.split("=", 1) for s in args.split)
        tables = SEPARATE_TABLES if getattr(args, "separate_lists", False) else SOURCE_TABLES
        source = JdbcSource(spark, args.url, tables, splits, args.partitions, **options)
    if args.command in ("land", "load"):
        counts = layers.land(source, lake, tables)
    if args.command in ("normalize", "refresh", "load"):
        rules, schemas = default_rules(args.recode), dict(s.split("=", 1) for s in args.schema)
    if args.command == "normalize":
        counts = layers.normalize(spark, lake, rules, schemas=schemas)
    elif args.command == "consolidate":
        counts = layers.consolidate(spark, lake, sort=args.sort, separate_lists=args.separate_lists)
    elif args.command in ("refresh", "load"):
        counts = layers.refresh(spark, lake.root, rules, args.sort, schemas, args.separate_lists)
    elif args.command == "daily":
        stored = daily.refresh_changed(spark, source, lake, default_rules(args.recode), args.recode)
        counts = {f"{row.layer}/{row.table_name}": row.row_count for row in stored.where("rewritten").collect()}
    print(json.dumps(counts, sort_keys=True))
    return counts


if __name__ == "__main__":
    main(sys.argv[1:])
