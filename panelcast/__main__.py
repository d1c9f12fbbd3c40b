"""Run one job or report from the command line and write its result as Parquet.

    python -m panelcast panels.house_yoy_growth /data/feeds /data/out/house_yoy
    python -m panelcast housing.housing_forecast_job /data/feeds /data/out/housing_rows --format csv

The first argument names a function of ``(spark, root)`` in ``panelcast.plans``
as ``module.function``; ``root`` holds one Parquet file per table.  The session
is taken from the environment (``spark-submit`` settings, ``spark.checkpoint.dir``).
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m panelcast", description=__doc__.splitlines()[0])
    parser.add_argument("query", help="module.function below panelcast.plans, e.g. panels.house_yoy_growth")
    parser.add_argument("root", help="folder with one <table>.parquet per input table")
    parser.add_argument("out", help="folder to write the result to (replaced)")
    parser.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    args = parser.parse_args(argv)

    module_name, _, function_name = args.query.rpartition(".")
    module = importlib.import_module(f"panelcast.plans.{module_name}")
    query = getattr(module, function_name)
    spark = SparkSession.builder.appName(f"panelcast {args.query}").getOrCreate()
    result = query(spark, args.root)
    writer = result.write.mode("overwrite")
    if args.format == "csv":
        writer.option("header", "true").csv(args.out)
    else:
        writer.parquet(args.out)


if __name__ == "__main__":
    main()
