"""Run one job from the command line, for example under ``spark-submit``.

    python -m marquee gold_movie_genre_language /data/deliveries \\
        --param file_date=2024-12-30 --lake /lake --output /exports/gold_2024_12_30

Without ``--output`` the first rows are shown. Without ``--lake`` write jobs use
a fresh lake under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect

from marquee.operators.tables import Lake
from marquee.plans import analytics, catalogue, gold, loads, pipeline, quality, reports
from marquee.session import build_session
from marquee.streaming import movies as streaming

MODULES = [loads, gold, reports, pipeline, catalogue, quality, analytics, streaming]


def jobs() -> dict:
    """Every public function of the job modules taking (spark, tables_dir, ...)."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def _value(text: str):
    for cast in (int, float):
        try:
            return cast(text)
        except ValueError:
            pass
    return text


def main(argv: list[str] | None = None) -> None:
    registry = jobs()
    parser = argparse.ArgumentParser(prog="python -m marquee", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted(registry))
    parser.add_argument("tables_dir", help="folder of delivered <table>.parquet files")
    parser.add_argument("--param", action="append", default=[], metavar="NAME=VALUE",
                        help="job parameter, repeatable")
    parser.add_argument("--lake", help="root folder of the lake tables to write")
    parser.add_argument("--output", help="write the result as Parquet to this folder")
    parser.add_argument("--rows", type=int, default=20, help="rows to show without --output")
    args = parser.parse_args(argv)

    spark = build_session("marquee-" + args.job)
    fn = registry[args.job]
    kwargs = dict(p.split("=", 1) for p in args.param)
    kwargs = {k: _value(v) if k not in ("file_date", "a", "b", "environment") else v
              for k, v in kwargs.items()}
    if args.lake and "lake" in inspect.signature(fn).parameters:
        kwargs["lake"] = Lake(spark, args.lake)
    result = fn(spark, args.tables_dir, **kwargs)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
