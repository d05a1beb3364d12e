"""Reports over the current catalogue: each movie counted once, in its latest version.

Every report joins current movies with current links (see ``plans.model``) and
aggregates; Spark combines partial aggregates before each shuffle, so a hot genre,
country or company costs one row per map task, not one per movie.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.parse import parse_double
from marquee.operators.graph import connected_components
from marquee.operators.ranking import percent_rank_within
from marquee.operators.sampling import bernoulli_sample
from marquee.operators.sketches import approx_distinct_by
from marquee.plans.model import Catalogue
from marquee.session import checkpoint_root


def _linked(cat: Catalogue, table: str, *columns: str) -> DataFrame:
    """Current links of ``table`` with the given current-movie columns."""
    return cat.current_links(table, columns)


def country_distinct_movie_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country: distinct current movies and their budget and revenue, each movie once."""
    cat = Catalogue(spark, tables_dir)
    per_country = (_linked(cat, "productions_countries", "budget", "revenue")
                   .groupBy("country_id")
                   .agg(F.count(F.lit(1)).alias("movies"),
                        F.sum("budget").alias("total_budget"),
                        F.sum("revenue").alias("total_revenue"),
                        F.avg("revenue").alias("avg_revenue")))
    return (per_country.join(cat.countries, "country_id")
            .select("country_id", "country_name", "movies", "total_budget", "total_revenue",
                    "avg_revenue"))


def genre_year_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per genre and release year: current movies, mean vote, total revenue."""
    cat = Catalogue(spark, tables_dir)
    return (_linked(cat, "movies_genres", "year_release_date", "vote_average", "revenue")
            .where(F.col("year_release_date").isNotNull())
            .groupBy("genre_id", "year_release_date")
            .agg(F.count(F.lit(1)).alias("movies"),
                 F.avg("vote_average").alias("avg_vote"),
                 F.sum("revenue").alias("total_revenue")))


def _id_sets(links: DataFrame, id_col: str, alias: str) -> DataFrame:
    """Each movie's set of linked ids, sorted. A set is bounded by the dimension size."""
    return links.groupBy("movie_id").agg(F.array_sort(F.collect_set(id_col)).alias(alias))


def language_genre_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct current movies for every (language, genre) pair they combine.

    Movies are first grouped by their (language set, genre set); only the
    distinct combinations are expanded to pairs, so no per-movie pairs travel.
    """
    cat = Catalogue(spark, tables_dir)
    langs = _id_sets(cat.current_language_links(), "language_id", "langs")
    genres = _id_sets(cat.current_genre_links(), "genre_id", "genres")
    combos = langs.join(genres, "movie_id").groupBy("langs", "genres").agg(
        F.count(F.lit(1)).alias("n"))
    return (combos.select(F.explode("langs").alias("language_id"), "genres", "n")
            .select("language_id", F.explode("genres").alias("genre_id"), "n")
            .groupBy("language_id", "genre_id").agg(F.sum("n").alias("movies")))


def company_yearly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per company and release year: current movies, total budget and revenue."""
    cat = Catalogue(spark, tables_dir)
    return (_linked(cat, "movies_companies", "year_release_date", "budget", "revenue")
            .where(F.col("year_release_date").isNotNull())
            .groupBy("company_id", "year_release_date")
            .agg(F.count(F.lit(1)).alias("movies"),
                 F.sum("budget").alias("total_budget"),
                 F.sum("revenue").alias("total_revenue")))


def _country_company_movies(cat: Catalogue) -> DataFrame:
    """(country_id, company_id, movie_id, revenue) for current movies linked to both.

    Both link sides carry the same current-movie columns, so Spark computes the
    current versions once and reuses the exchange.
    """
    countries = cat.current_country_links("revenue")
    companies = cat.current_company_links("revenue").drop("revenue")
    return countries.join(companies, "movie_id").select("country_id", "company_id", "movie_id",
                                                        "revenue")


def company_rank_by_country(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    """Top companies per country by the revenue of the current movies they share."""
    cat = Catalogue(spark, tables_dir)
    pairs = (_country_company_movies(cat).where(F.col("revenue").isNotNull())
             .groupBy("country_id", "company_id").agg(F.sum("revenue").alias("revenue")))
    rank = F.rank().over(Window.partitionBy("country_id").orderBy(F.desc("revenue")))
    return (pairs.withColumn("rank", rank).where(F.col("rank") <= top)
            .select("country_id", "company_id", "revenue", F.col("rank").cast("int")))


def top_movies_per_genre(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    """The highest-grossing current movies of each genre, ties included."""
    cat = Catalogue(spark, tables_dir)
    rows = _linked(cat, "movies_genres", "title", "revenue").where(F.col("revenue").isNotNull())
    rank = F.rank().over(Window.partitionBy("genre_id").orderBy(F.desc("revenue")))
    return (rows.withColumn("rank", rank).where(F.col("rank") <= top)
            .select("genre_id", "movie_id", F.col("rank").cast("int"), "title", "revenue"))


def genre_roi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total revenue over total budget per genre, for current movies with a real budget."""
    cat = Catalogue(spark, tables_dir)
    return (_linked(cat, "movies_genres", "budget", "revenue")
            .where((F.col("budget") > 0) & F.col("revenue").isNotNull())
            .groupBy("genre_id")
            .agg(F.count(F.lit(1)).alias("movies"), F.sum("budget").alias("total_budget"),
                 F.sum("revenue").alias("total_revenue"))
            .withColumn("roi", F.col("total_revenue") / F.col("total_budget")))


def weighted_rating_by_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vote-weighted mean rating per genre."""
    cat = Catalogue(spark, tables_dir)
    rows = (_linked(cat, "movies_genres", "vote_average", "vote_count")
            .where(F.col("vote_average").isNotNull() & (F.col("vote_count") > 0)))
    return (rows.groupBy("genre_id")
            .agg(F.count(F.lit(1)).alias("movies"),
                 F.sum(F.col("vote_count").cast("bigint")).alias("total_votes"),
                 F.sum(F.col("vote_average") * F.col("vote_count")).alias("weighted"))
            .select("genre_id", "movies", "total_votes",
                    (F.col("weighted") / F.col("total_votes")).alias("weighted_rating")))


def runtime_median_by_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median runtime per genre.

    ``percentile`` keeps a value-to-count map per group and merges maps across
    partial aggregates, so its state is bounded by the distinct runtimes.
    """
    cat = Catalogue(spark, tables_dir)
    return (_linked(cat, "movies_genres", "duration_time")
            .where(F.col("duration_time") > 0)
            .groupBy("genre_id")
            .agg(F.count(F.lit(1)).alias("movies"),
                 F.percentile(F.col("duration_time").cast("double"), 0.5).alias("median_runtime")))


def _yearly_revenue(cat: Catalogue, table: str, id_col: str) -> DataFrame:
    return (_linked(cat, table, "year_release_date", "revenue")
            .where(F.col("year_release_date").isNotNull())
            .groupBy(id_col, "year_release_date")
            .agg(F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue")))


def country_revenue_running_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country and release year: revenue and the running total over years."""
    cat = Catalogue(spark, tables_dir)
    yearly = _yearly_revenue(cat, "productions_countries", "country_id")
    running = Window.partitionBy("country_id").orderBy("year_release_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return yearly.withColumn("running_revenue", F.sum("revenue").over(running))


def genre_revenue_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per genre and year: revenue, the previous year's revenue and the growth rate."""
    cat = Catalogue(spark, tables_dir)
    yearly = _yearly_revenue(cat, "movies_genres", "genre_id")
    prev = yearly.select("genre_id", (F.col("year_release_date").cast("bigint") + 1).alias("year_release_date"),
                         F.col("revenue").alias("prev_revenue"))
    out = yearly.join(prev, ["genre_id", "year_release_date"], "left")
    growth = F.when(F.col("prev_revenue") != 0,
                    (F.col("revenue") - F.col("prev_revenue")) / F.col("prev_revenue"))
    return out.select("genre_id", "year_release_date", "revenue", "prev_revenue",
                      growth.alias("growth"))


def revenue_percentile_in_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each current movie's percent rank of revenue within its release year.

    Exact, and computed so that a release year holding much of the catalogue is
    spread over many tasks (see ``operators.ranking``).
    """
    cat = Catalogue(spark, tables_dir)
    rows = (cat.current.where(F.col("revenue").isNotNull() & F.col("year_release_date").isNotNull())
            .select("movie_id", "year_release_date", "revenue"))
    ranked = percent_rank_within(rows, "year_release_date", "revenue")
    return ranked.select("movie_id", "year_release_date", "revenue", "percent_rank")


def genre_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of genres sharing current movies, with their Jaccard similarity.

    Movies are grouped by genre set first; pairs are generated from the distinct
    sets only, weighted by how many movies carry each set.
    """
    cat = Catalogue(spark, tables_dir)
    links = cat.current_genre_links()
    sets = _id_sets(links, "genre_id", "genres").groupBy("genres").agg(F.count(F.lit(1)).alias("n"))
    pairs = F.expr("flatten(transform(genres, (a, i) -> transform("
                   "slice(genres, i + 2, greatest(size(genres) - i - 1, 0)), "
                   "b -> named_struct('genre_a', a, 'genre_b', b))))")
    together = (sets.select(F.explode(pairs).alias("p"), "n")
                .groupBy(F.col("p.genre_a").alias("genre_a"), F.col("p.genre_b").alias("genre_b"))
                .agg(F.sum("n").alias("movies")))
    per_genre = links.groupBy("genre_id").agg(F.count(F.lit(1)).alias("n"))
    a = per_genre.select(F.col("genre_id").alias("genre_a"), F.col("n").alias("n_a"))
    b = per_genre.select(F.col("genre_id").alias("genre_b"), F.col("n").alias("n_b"))
    return (together.join(a, "genre_a").join(b, "genre_b")
            .select("genre_a", "genre_b", "movies",
                    (F.col("movies") / (F.col("n_a") + F.col("n_b") - F.col("movies"))).alias("jaccard")))


def release_month_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current movies, revenue and mean vote per calendar month of release."""
    cat = Catalogue(spark, tables_dir)
    return (cat.current.where(F.col("release_date").isNotNull())
            .groupBy(F.month("release_date").alias("release_month"))
            .agg(F.count(F.lit(1)).alias("movies"), F.sum("revenue").alias("total_revenue"),
                 F.avg("vote_average").alias("avg_vote")))


def language_share_by_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch, the share of its delivered movies that carry each language."""
    cat = Catalogue(spark, tables_dir)
    movies = cat.movies.select(F.col("movie_id").cast("bigint").alias("movie_id"), "file_date")
    per_batch = movies.groupBy("file_date").agg(F.count(F.lit(1)).alias("batch_movies"))
    links = (cat.links("movies_languages").where(F.col("language_id").isNotNull())
             .select("movie_id", "language_id", "file_date").distinct()
             .join(cat.known_ids("language_id"), "language_id", "left_semi"))
    linked = (links.join(movies, ["movie_id", "file_date"], "left_semi")
              .groupBy("file_date", "language_id").agg(F.count(F.lit(1)).alias("movies")))
    return (linked.join(per_batch, "file_date")
            .select("file_date", "language_id", "movies",
                    (F.col("movies") / F.col("batch_movies")).alias("share")))


def country_company_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movies and revenue per (country, company), per country and overall.

    Each movie counts once per output row. The subtotals count every movie
    linked to a country, with or without a company.
    """
    cat = Catalogue(spark, tables_dir)
    linked = cat.current_country_links("revenue")
    triples = _country_company_movies(cat)
    def level(name: str, keys: list[str]) -> DataFrame:
        scoped = triples if len(keys) == 2 else linked.select(*keys, "movie_id", "revenue").distinct()
        agg = scoped.groupBy(*keys).agg(F.count(F.lit(1)).alias("movies"),
                                        F.sum("revenue").alias("revenue"))
        country = F.col("country_id") if "country_id" in keys else F.lit(None).cast("bigint")
        company = F.col("company_id") if "company_id" in keys else F.lit(None).cast("bigint")
        return agg.select(F.lit(name).alias("level"), country.alias("country_id"),
                          company.alias("company_id"), "movies", "revenue")
    return (level("country_company", ["country_id", "company_id"])
            .unionByName(level("country", ["country_id"]))
            .unionByName(level("all", [])))


def popularity_rank_by_year(spark: SparkSession, tables_dir: str, top: int = 20) -> DataFrame:
    """The most popular current movies of each release year, ties included."""
    cat = Catalogue(spark, tables_dir)
    rows = (cat.current.select("movie_id", "year_release_date", "title",
                               parse_double("popularity").alias("popularity"))
            .where(F.col("year_release_date").isNotNull() & F.col("popularity").isNotNull()))
    rank = F.rank().over(Window.partitionBy("year_release_date").orderBy(F.desc("popularity")))
    return (rows.withColumn("rank", rank).where(F.col("rank") <= top)
            .select("year_release_date", "movie_id", F.col("rank").cast("int"), "popularity",
                    "title"))


# Budget bands: upper bounds (exclusive) and their labels, in ascending order.
BUDGET_BANDS = [(1_000_000, "under_1m"), (10_000_000, "1m_10m"), (100_000_000, "10m_100m")]


def budget_band_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current movies per release decade and budget band."""
    cat = Catalogue(spark, tables_dir)
    budget = F.col("budget")
    band = F.when(budget.isNull(), "missing").when(budget <= 0, "zero")
    for bound, label in BUDGET_BANDS:
        band = band.when(budget < bound, label)
    band = band.otherwise("100m_plus")
    decade = (F.floor(F.col("year_release_date") / 10) * 10).cast("int")
    return (cat.current.groupBy(decade.alias("decade"), band.alias("band"))
            .agg(F.count(F.lit(1)).alias("movies")))


def approx_budget_quantiles_by_genre(spark: SparkSession, tables_dir: str,
                                     accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th budget percentiles per genre.

    ``percentile_approx`` keeps a mergeable quantile summary per group, so a hot
    genre never gathers its budgets in one place; rank error is at most n/accuracy.
    """
    cat = Catalogue(spark, tables_dir)
    q = F.percentile_approx("budget", [0.5, 0.9, 0.99], accuracy)
    return (_linked(cat, "movies_genres", "budget").where(F.col("budget") > 0)
            .groupBy("genre_id").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("genre_id", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def revenue_budget_fit_by_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per genre, a least-squares line of ln(revenue) on ln(budget).

    Built-in regression aggregates update running moments, so the fit is one
    partial-then-final aggregation per genre.
    """
    cat = Catalogue(spark, tables_dir)
    rows = (_linked(cat, "movies_genres", "budget", "revenue")
            .where((F.col("budget") > 0) & (F.col("revenue") > 0))
            .select("genre_id", F.log("budget").alias("x"), F.log("revenue").alias("y")))
    fit = rows.groupBy("genre_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_slope("y", "x").alias("slope"),
        F.regr_intercept("y", "x").alias("intercept"),
        F.var_pop("x").alias("vx"), F.var_pop("y").alias("vy"),
        F.corr("x", "y").alias("r"))
    r2 = F.when(F.col("vy") > 0, F.col("r") * F.col("r"))
    return (fit.where((F.col("n") >= 2) & (F.col("vx") > 0))
            .select("genre_id", "n", "slope", "intercept", r2.alias("r2")))


def approx_distinct_movies_by_company(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct movies per company over all batches (exact when small)."""
    links = Catalogue(spark, tables_dir).links("movies_companies")
    return approx_distinct_by(links, "company_id", "movie_id", "approx_movies")


def sample_movies_by_genre(spark: SparkSession, tables_dir: str, fraction: float = 0.1,
                           seed: int = 17) -> DataFrame:
    """A reproducible Bernoulli sample of current (genre, movie) pairs with titles."""
    cat = Catalogue(spark, tables_dir)
    pairs = _linked(cat, "movies_genres", "title")
    return bernoulli_sample(pairs, fraction, seed, "genre_id", "movie_id").select(
        "genre_id", "movie_id", "title")


def company_collaboration_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clusters of companies connected through current movies they co-produced."""
    cat = Catalogue(spark, tables_dir)
    checkpoint_root(spark)
    return connected_components(cat.current_company_links(), "company_id", "movie_id")
