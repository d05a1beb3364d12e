"""Data-quality audits of deliveries, loads and references between tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee import schemas
from marquee.functions.parse import parse_date, parse_double, parse_int
from marquee.operators.tables import Lake
from marquee.plans import loads, silver
from marquee.plans.model import Catalogue

# Typed movie fields and the parser each one goes through, in file order.
TYPED_MOVIE_FIELDS = [
    ("movieId", parse_int), ("budget", parse_double), ("yearReleaseDate", parse_int),
    ("releaseDate", parse_date), ("revenue", parse_double), ("durationTime", parse_int),
    ("voteAverage", parse_double), ("voteCount", parse_int),
]


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def movie_load_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw movie lines the loads reject, with the reason and the number of lines."""
    return silver.movie_rejections(Catalogue(spark, tables_dir).raw.movie_raw())


def quarantine_redelivery_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each rejected movie line, the next batch that delivered the same movie validly.

    An id text that does not parse names no movie and is never redelivered.
    """
    cat = Catalogue(spark, tables_dir)
    rejected = silver.movie_rejections(cat.raw.movie_raw()).withColumn("_id", parse_int("movieId"))
    valid = cat.movies.select(F.col("movie_id").alias("_id"), F.col("file_date").alias("_later"))
    found = (rejected.where(F.col("_id").isNotNull()).join(valid, "_id").where("_later > file_date")
             .groupBy("_id", "file_date").agg(F.min("_later").alias("redelivered_date")))
    return (rejected.join(found, ["_id", "file_date"], "left")
            .select("file_date", "movieId", "reason", "lines",
                    F.col("redelivered_date").isNotNull().alias("redelivered"), "redelivered_date"))


def link_quarantine_report(spark: SparkSession, tables_dir: str, lake: Lake | None = None) -> DataFrame:
    """Rows that the link loads rejected, per link table, batch and reason, from their quarantine tables.

    Without a lake, all batches are loaded into a new one first.
    """
    if lake is None:
        lake = Lake.fresh(spark)
        for load in (loads.load_movies_languages, loads.load_movies_genres, loads.load_productions_countries,
                     loads.load_movies_companies):
            load(spark, tables_dir, lake=lake)
    return _union_all([
        lake.read(f"quarantine_{table}").select(F.lit(table).alias("link_table"), "file_date", "reason",
                                                F.col("rows").alias("rejected_rows"))
        for table in schemas.LINK_TABLES if lake.attached(f"quarantine_{table}", "file_date")])


def movie_parse_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch and typed field: values that fail to parse and values that are empty.

    One pass over the raw lines computes all sixteen counters per batch; the
    result is then turned into one row per field.
    """
    raw = Catalogue(spark, tables_dir).raw.movie_raw()
    sums = []
    for name, parser in TYPED_MOVIE_FIELDS:
        c = F.col(name)
        empty = c.isNull() | (c == "")
        sums.append(F.sum(F.when(~empty & parser(c).isNull(), 1).otherwise(0)).alias(f"f_{name}"))
        sums.append(F.sum(F.when(empty, 1).otherwise(0)).alias(f"e_{name}"))
    per_batch = raw.groupBy("file_date").agg(*sums)
    rows = F.array(*[F.struct(F.lit(name).alias("column_name"),
                              F.col(f"f_{name}").cast("bigint").alias("failed_lines"),
                              F.col(f"e_{name}").cast("bigint").alias("empty_lines"))
                     for name, _ in TYPED_MOVIE_FIELDS])
    return per_batch.select("file_date", F.inline(rows))


def movie_batch_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch: lines received, loaded, rejected, collapsed, new and redelivered movies."""
    cat = Catalogue(spark, tables_dir)
    lines = (cat.movie_lines.groupBy("file_date")
             .agg(F.count(F.lit(1)).alias("raw_lines"),
                  F.count_if(F.col("movie_id").isNull()).alias("bad_id_lines")))
    groups = cat.movie_groups
    first = (groups.where("accepted").groupBy("movie_id")
             .agg(F.min("file_date").alias("first_file_date")))
    flagged = groups.join(first, "movie_id", "left")
    per_batch = flagged.groupBy("file_date").agg(
        F.count_if("accepted").alias("loaded_rows"),
        F.sum(F.when(~F.col("accepted"), F.col("lines")).otherwise(0)).alias("conflict_lines"),
        F.sum(F.when(F.col("accepted"), F.col("lines") - 1).otherwise(0)).alias("repeat_lines"),
        F.count_if(F.col("accepted") & (F.col("file_date") == F.col("first_file_date")))
        .alias("new_movies"),
        F.count_if(F.col("accepted") & (F.col("file_date") > F.col("first_file_date")))
        .alias("redelivered_movies"))
    counters = ["loaded_rows", "bad_id_lines", "conflict_lines", "repeat_lines", "new_movies",
                "redelivered_movies"]
    out = lines.join(per_batch, "file_date", "left")
    return out.select("file_date", F.col("raw_lines").cast("bigint"),
                      *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counters])


def orphan_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link rows whose non-null dimension id is missing from the dimension."""
    cat = Catalogue(spark, tables_dir)
    frames = []
    for table, id_col in schemas.LINK_TABLES.items():
        links = cat.links(table).where(F.col(id_col).isNotNull())
        missing = links.join(cat.known_ids(id_col), id_col, "left_anti")
        frames.append(missing.groupBy(F.col(id_col).alias("missing_id"))
                      .agg(F.count(F.lit(1)).alias("link_rows"),
                           F.count_distinct("movie_id").alias("movies"))
                      .select(F.lit(table).alias("link_table"), "missing_id", "link_rows",
                              "movies"))
    return _union_all(frames)


def late_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link (movie, batch) pairs without a silver movie row in that batch."""
    cat = Catalogue(spark, tables_dir)
    movies = cat.movies.select(F.col("movie_id").cast("bigint").alias("movie_id"), "file_date")
    first = movies.groupBy("movie_id").agg(F.min("file_date").alias("first_file_date"))
    frames = []
    for table in schemas.LINK_TABLES:
        pairs = (cat.links(table).groupBy("movie_id", "file_date")
                 .agg(F.count(F.lit(1)).alias("link_rows"))
                 .join(movies, ["movie_id", "file_date"], "left_anti")
                 .join(first, "movie_id", "left"))
        earlier = F.coalesce(F.col("first_file_date") < F.col("file_date"), F.lit(False))
        frames.append(pairs.select(F.lit(table).alias("link_table"), "movie_id", "file_date",
                                   earlier.alias("earlier_delivery"), "link_rows"))
    return _union_all(frames)


def link_batch_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per link table and batch: rows, distinct links, repeats, null ids and movies."""
    cat = Catalogue(spark, tables_dir)
    frames = []
    for table, id_col in schemas.LINK_TABLES.items():
        distinct_rows = (cat.links(table).groupBy("file_date", "movie_id", id_col)
                         .agg(F.count(F.lit(1)).alias("n")))
        per_batch = distinct_rows.groupBy("file_date").agg(
            F.sum("n").alias("total_rows"),
            F.count_if(F.col(id_col).isNotNull()).alias("distinct_links"),
            F.sum(F.when(F.col(id_col).isNull(), F.col("n")).otherwise(0)).alias("null_id_rows"))
        movies = (distinct_rows.select("file_date", "movie_id").distinct()
                  .groupBy("file_date").agg(F.count(F.lit(1)).alias("movies")))
        frames.append(per_batch.join(movies, "file_date").select(
            F.lit(table).alias("link_table"), "file_date",
            F.col("total_rows").cast("bigint"), F.col("distinct_links").cast("bigint"),
            F.col("null_id_rows").cast("bigint"),
            (F.col("total_rows") - F.col("distinct_links") - F.col("null_id_rows"))
            .cast("bigint").alias("repeat_rows"),
            F.col("movies").cast("bigint")))
    return _union_all(frames)


def movies_missing_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current movies lacking a language, genre, country or company link in their batch."""
    cat = Catalogue(spark, tables_dir)
    flags = {"movies_languages": "no_language", "movies_genres": "no_genre",
             "productions_countries": "no_country", "movies_companies": "no_company"}
    keys = cat.current.select(F.col("movie_id").cast("bigint").alias("movie_id"), "file_date")
    kinds = _union_all([
        cat.links(table).where(F.col(id_col).isNotNull())
        .select("movie_id", "file_date", F.lit(flags[table]).alias("kind"))
        for table, id_col in schemas.LINK_TABLES.items()])
    present = (kinds.join(keys, ["movie_id", "file_date"], "left_semi")
               .groupBy("movie_id")
               .agg(*[F.max(F.col("kind") == f).alias(f) for f in flags.values()]))
    out = keys.join(present, "movie_id", "left").select(
        F.col("movie_id").cast("int").alias("movie_id"), "file_date",
        *[(~F.coalesce(F.col(f), F.lit(False))).alias(f) for f in flags.values()])
    any_missing = reduce(lambda a, b: a | b, [F.col(f) for f in flags.values()])
    return out.where(any_missing)


def company_name_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batches where a company's set of delivered names differs from its previous delivery."""
    companies = Catalogue(spark, tables_dir).raw.productions_companies()
    names = (companies.groupBy("company_id", "file_date")
             .agg(F.array_sort(F.collect_set("company_name")).alias("new_names")))
    w = Window.partitionBy("company_id").orderBy("file_date")
    with_prev = names.select("company_id", "file_date", "new_names",
                             F.lag("file_date").over(w).alias("previous_file_date"),
                             F.lag("new_names").over(w).alias("old_names"))
    return (with_prev.where(F.col("previous_file_date").isNotNull()
                            & (F.col("old_names") != F.col("new_names")))
            .select("company_id", "file_date", "previous_file_date", "old_names", "new_names"))


def company_delivery_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per company: first and last delivering batch, batches, distinct names and rows."""
    companies = Catalogue(spark, tables_dir).raw.productions_companies()
    per_batch = (companies.groupBy("company_id", "file_date", "company_name")
                 .agg(F.count(F.lit(1)).alias("n")))
    spans = per_batch.groupBy("company_id").agg(
        F.min("file_date").alias("first_file_date"), F.max("file_date").alias("last_file_date"),
        F.sum("n").alias("rows"))
    batches = (per_batch.select("company_id", "file_date").distinct()
               .groupBy("company_id").agg(F.count(F.lit(1)).alias("batches")))
    names = (per_batch.where(F.col("company_name").isNotNull())
             .select("company_id", "company_name").distinct()
             .groupBy("company_id").agg(F.count(F.lit(1)).alias("names")))
    return (spans.join(batches, "company_id").join(names, "company_id", "left")
            .select("company_id", "first_file_date", "last_file_date",
                    F.col("batches").cast("bigint"),
                    F.coalesce(F.col("names"), F.lit(0)).cast("bigint").alias("names"),
                    F.col("rows").cast("bigint")))


def top_companies_by_links(spark: SparkSession, tables_dir: str, top: int = 20) -> DataFrame:
    """The companies with the most distinct movie links, with their share of all links."""
    links = (Catalogue(spark, tables_dir).links("movies_companies")
             .where(F.col("company_id").isNotNull())
             .select("movie_id", "company_id", "file_date").distinct())
    per_company = links.groupBy("company_id").agg(
        F.count(F.lit(1)).alias("links"), F.count_distinct("movie_id").alias("movies"))
    total = per_company.select(F.sum("links")).scalar()
    order = Window.orderBy(F.desc("links"), F.asc("company_id"))
    return (per_company.withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= top)
            .select(F.col("rank").cast("int"), "company_id", "links",
                    F.col("movies").cast("bigint"), (F.col("links") / total).alias("share")))


def language_snapshot_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Languages added, removed or renamed between consecutive snapshots."""
    raw = Catalogue(spark, tables_dir).raw.language_raw()
    snaps = silver.language_snapshots(raw)
    dates = raw.select("file_date").distinct()
    pairs = (dates.withColumn("prev", F.lag("file_date").over(Window.orderBy("file_date")))
             .where(F.col("prev").isNotNull()))
    new = snaps.join(pairs, "file_date").select(
        "file_date", "language_id", F.col("language_name").alias("new_name"))
    old = (snaps.withColumnRenamed("file_date", "prev").join(pairs, "prev")
           .select("file_date", "language_id", F.col("language_name").alias("old_name")))
    marked = (new.withColumn("in_new", F.lit(True))
              .join(old.withColumn("in_old", F.lit(True)), ["file_date", "language_id"], "full")
              .fillna(False, ["in_new", "in_old"]))
    change = (F.when(~F.col("in_old"), "added").when(~F.col("in_new"), "removed")
              .otherwise("renamed"))
    return (marked.where(~F.col("in_old") | ~F.col("in_new")
                         | ~F.col("old_name").eqNullSafe(F.col("new_name")))
            .select("file_date", "language_id", change.alias("change"), "old_name", "new_name"))


def gold_missing_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movie deliveries without a row in a gold table, with every reason: a year out of range or a missing kind of link."""
    cat = Catalogue(spark, tables_dir)
    dimensions = {"language": ("movies_languages", "language_id", cat.known_ids("language_id"), []),
                  "genre": ("movies_genres", "genre_id", cat.known_ids("genre_id"), []),
                  "country": ("productions_countries", "country_id", cat.known_ids("country_id"), []),
                  "company": ("movies_companies", "company_id", cat.company_deliveries, ["file_date"])}
    linked = None
    for kind, (table, id_col, known, batch) in dimensions.items():
        found = (cat.links(table).join(known, [id_col, *batch], "left_semi")
                 .select("movie_id", "file_date", F.lit(kind).alias("kind")))
        linked = found if linked is None else linked.unionByName(found)
    linked = linked.groupBy("movie_id", "file_date").agg(F.collect_set("kind").alias("kinds"))
    movies = (cat.movies.select(F.col("movie_id").cast("bigint").alias("movie_id"), "file_date", "year_release_date")
              .join(linked, ["movie_id", "file_date"], "left").withColumn("kinds", F.coalesce("kinds", F.array().cast("array<string>"))))

    def missing(table: str, least_year: int, *kinds: str) -> Column:
        in_range = F.coalesce(F.col("year_release_date") >= least_year, F.lit(False))
        needed = F.array_except(F.array(*map(F.lit, kinds)), F.col("kinds"))
        return F.struct(F.lit(table).alias("gold_table"), F.array_sort(
            F.when(in_range, needed).otherwise(F.array_append(needed, F.lit("year")))).alias("reasons"))

    return (movies.select(F.col("movie_id").cast("int").alias("movie_id"), "file_date", F.inline(F.array(
        missing("results_movie_genre_language", 2000, "language", "genre"),
        missing("results_country_prod_company", 2010, "country", "company"))))
        .where(F.size("reasons") > 0).select("gold_table", "movie_id", "file_date", "reasons"))
