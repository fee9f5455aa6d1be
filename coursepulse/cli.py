"""Run one job over a folder of platform tables and write its result as Parquet.

    python -m coursepulse plans.engagement:course_popularity /data/platform /data/reports/popularity

``JOB`` names a function ``(spark, root) -> DataFrame`` as ``module:function`` inside the
package. Under ``spark-submit`` the master and the shuffle partitions come from the launcher. The
output folder must not exist yet: the runner never replaces data it did not write.
"""

from __future__ import annotations

import argparse
import importlib
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from coursepulse.session import build_session


def resolve(job: str) -> Callable[[SparkSession, str], DataFrame]:
    """The job function named ``module:function`` (module relative to the package)."""
    module_name, _, function_name = job.partition(":")
    if not module_name or not function_name:
        raise ValueError(f"expected module:function, got {job!r}")
    module = importlib.import_module(f"coursepulse.{module_name}")
    function = getattr(module, function_name, None)
    if not callable(function):
        raise ValueError(f"coursepulse.{module_name} has no job {function_name!r}")
    return function


def run(spark: SparkSession, job: str, root: str, out: str) -> str:
    """Run ``job`` over the tables in ``root`` and write the result to ``out`` (which must be new)."""
    resolve(job)(spark, root).write.mode("errorifexists").parquet(out)
    return out


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="coursepulse", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="module:function, e.g. plans.engagement:course_popularity")
    parser.add_argument("root", help="folder holding <table>.parquet inputs")
    parser.add_argument("out", help="new folder for the result")
    parser.add_argument("--master", default=None, help="Spark master when not launched by spark-submit")
    args = parser.parse_args(argv)
    spark = build_session(args.master, shuffle_partitions=None)
    run(spark, args.job, args.root, args.out)
