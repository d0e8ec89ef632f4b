"""Movie jobs over ``movies``, ``movie_cast``, ``movie_genres`` and ``movie_ratings``.

The feature table for rating models is composed from four building blocks,
each a job of its own: star power per actor, a country rarity factor per movie,
the three rarest genres per movie and the top-billed names per movie. The graph
jobs build a property graph of movies, actors and directors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfold.operators import graph as gr
from sparkfold.operators import relational as rel
from sparkfold.session import cut_lineage, fresh_folder
from sparkfold.tables import read_table

UNKNOWN_ACTOR = "not_applicable"
# Placeholder names for missing second and third billing (chosen by movie id parity).
PLACEHOLDER_EVEN = "George Spelvin"
PLACEHOLDER_ODD = "Georgette Spelvin"


def _cast(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "movie_cast").where(F.col("actor_id") != UNKNOWN_ACTOR)


def keyed_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Each movie's genres as a sorted set of distinct values."""
    sets = rel.keyed_sets(read_table(spark, folder, "movie_genres"), "movie_id", "genre")
    return sets.select("movie_id", F.col("values").alias("genres"), F.col("n_values").cast("int").alias("n_genres"))


KEYED_SETS_SQL = """
SELECT movie_id, list_sort(list(DISTINCT genre)) AS genres, CAST(COUNT(DISTINCT genre) AS INTEGER) AS n_genres
FROM movie_genres GROUP BY movie_id
"""


def table_preview(spark: SparkSession, folder: str) -> DataFrame:
    """First ten movies by id, each with the table's total row count."""
    return rel.preview_with_total(read_table(spark, folder, "movies"), [F.col("id")], 10)


TABLE_PREVIEW_SQL = """
SELECT (SELECT COUNT(*) FROM movies) AS total_rows, * FROM movies ORDER BY id LIMIT 10
"""


def star_power_of(cast: DataFrame) -> DataFrame:
    """Per actor: top-three billings, billings four to seven, and 2 x top3 + mid; actors with top3 >= 1."""
    agg = cast.groupBy("actor_id").agg(
        F.count_if(F.col("ranking").between(1, 3)).alias("top3"),
        F.count_if(F.col("ranking").between(4, 7)).alias("mid"),
    )
    return agg.where(F.col("top3") >= 1).select(
        "actor_id", "top3", "mid", (2 * F.col("top3") + F.col("mid")).cast("long").alias("total_pop")
    )


def star_power(spark: SparkSession, folder: str) -> DataFrame:
    """Popularity score per actor from billing positions."""
    return star_power_of(_cast(spark, folder))


STAR_POWER_SQL = f"""
SELECT actor_id, top3, mid, 2 * top3 + mid AS total_pop FROM (
  SELECT actor_id, COUNT(*) FILTER (WHERE ranking BETWEEN 1 AND 3) AS top3,
         COUNT(*) FILTER (WHERE ranking BETWEEN 4 AND 7) AS mid
  FROM movie_cast WHERE actor_id <> '{UNKNOWN_ACTOR}' GROUP BY actor_id) WHERE top3 >= 1
"""


def country_rarity_of(movies: DataFrame) -> DataFrame:
    """1 - (movies of the same country / movies with a country), rounded half up to two decimals."""
    known = movies.where(F.col("country").isNotNull()).select(F.col("id").alias("movie_id"), "country")
    per_country = known.groupBy("country").agg(F.count(F.lit(1)).alias("n_c"))
    total = known.agg(F.count(F.lit(1)).alias("n_all"))
    share = F.col("n_c").cast("decimal(20,0)") / F.col("n_all").cast("decimal(20,0)")
    factors = per_country.crossJoin(total).select(
        "country", F.round(F.lit(1).cast("decimal(20,0)") - share, 2).cast("decimal(18,2)").alias("country_factor")
    )
    return known.join(factors, "country").select("movie_id", "country", "country_factor")


def country_rarity(spark: SparkSession, folder: str) -> DataFrame:
    """Rarity factor per movie from how common its production country is."""
    return country_rarity_of(read_table(spark, folder, "movies"))


COUNTRY_RARITY_SQL = """
WITH k AS (SELECT id AS movie_id, country FROM movies WHERE country IS NOT NULL),
c AS (SELECT country, COUNT(*) AS n_c FROM k GROUP BY country)
SELECT k.movie_id, k.country,
  CAST(ROUND(1 - CAST(c.n_c AS DECIMAL(38, 18)) / (SELECT COUNT(*) FROM k), 2) AS DECIMAL(18, 2)) AS country_factor
FROM k JOIN c USING (country)
"""


def rarest_genres_of(genres: DataFrame) -> DataFrame:
    """Each movie's three rarest genres (rarity = movies per genre, ties by text); gaps repeat the rarest."""
    distinct = genres.select("movie_id", "genre").distinct()
    ranks = distinct.groupBy("genre").agg(F.count(F.lit(1)).alias("_movies"))
    ranked = distinct.join(ranks, "genre")
    per_movie = ranked.groupBy("movie_id").agg(
        F.slice(F.array_sort(F.collect_list(F.struct("_movies", "genre"))), 1, 3).alias("_top")
    )
    g = F.col("_top")
    first = g.getItem(0)["genre"]
    return per_movie.select(
        "movie_id",
        first.alias("genre1"),
        F.coalesce(F.try_element_at(g, F.lit(2))["genre"], first).alias("genre2"),
        F.coalesce(F.try_element_at(g, F.lit(3))["genre"], first).alias("genre3"),
    )


def rarest_genres(spark: SparkSession, folder: str) -> DataFrame:
    """Each movie's three rarest genres as three columns."""
    return rarest_genres_of(read_table(spark, folder, "movie_genres"))


RAREST_GENRES_SQL = """
WITH d AS (SELECT DISTINCT movie_id, genre FROM movie_genres),
r AS (SELECT genre, COUNT(*) AS m FROM d GROUP BY genre),
o AS (SELECT d.movie_id, d.genre, row_number() OVER (PARTITION BY d.movie_id ORDER BY r.m, d.genre) AS k
      FROM d JOIN r USING (genre))
SELECT movie_id, MAX(genre) FILTER (WHERE k = 1) AS genre1,
  COALESCE(MAX(genre) FILTER (WHERE k = 2), MAX(genre) FILTER (WHERE k = 1)) AS genre2,
  COALESCE(MAX(genre) FILTER (WHERE k = 3), MAX(genre) FILTER (WHERE k = 1)) AS genre3
FROM o GROUP BY movie_id
"""


def top_cast_of(cast: DataFrame) -> DataFrame:
    """Names billed first, second and third per movie, with placeholders for missing second and third."""
    top = cast.where(F.col("ranking").between(1, 3))
    wide = top.groupBy("movie_id").agg(
        *[F.max(F.when(F.col("ranking") == k, F.col("actor_name"))).alias(f"_a{k}") for k in (1, 2, 3)]
    )
    even = F.col("movie_id") % 2 == 0
    ph2 = F.when(even, F.lit(PLACEHOLDER_EVEN)).otherwise(F.lit(PLACEHOLDER_ODD))
    ph3 = F.when(even, F.lit(PLACEHOLDER_ODD)).otherwise(F.lit(PLACEHOLDER_EVEN))
    return wide.select(
        "movie_id",
        F.col("_a1").alias("actor1"),
        F.coalesce("_a2", ph2).alias("actor2"),
        F.coalesce("_a3", ph3).alias("actor3"),
    )


def top_cast_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Names billed first, second and third per movie as three columns."""
    return top_cast_of(_cast(spark, folder))


TOP_CAST_PIVOT_SQL = f"""
SELECT movie_id, MAX(actor_name) FILTER (WHERE ranking = 1) AS actor1,
  COALESCE(MAX(actor_name) FILTER (WHERE ranking = 2),
           CASE WHEN movie_id % 2 = 0 THEN '{PLACEHOLDER_EVEN}' ELSE '{PLACEHOLDER_ODD}' END) AS actor2,
  COALESCE(MAX(actor_name) FILTER (WHERE ranking = 3),
           CASE WHEN movie_id % 2 = 0 THEN '{PLACEHOLDER_ODD}' ELSE '{PLACEHOLDER_EVEN}' END) AS actor3
FROM movie_cast WHERE actor_id <> '{UNKNOWN_ACTOR}' AND ranking BETWEEN 1 AND 3 GROUP BY movie_id
"""

BAD_CAST_NOTE = "bad_actor_ranking"


def movie_feature_table(movies: DataFrame, cast: DataFrame, genres: DataFrame) -> DataFrame:
    """Star power scaled by country, imputed audience rating, their blend, top-billed names, rarest genres."""
    cast = cast.where(F.col("actor_id") != UNKNOWN_ACTOR)
    power = star_power_of(cast).select("actor_id", "total_pop")
    top_rows = cast.where(F.col("ranking").between(1, 3)).join(power, "actor_id")
    power_sum = top_rows.groupBy("movie_id").agg(F.sum("total_pop").cast("long").alias("star_power_sum"))
    critics = F.col("rt_all_critics_rating").try_cast("double")
    aud = F.col("rt_audience_rating").try_cast("double")
    mean_aud = movies.where(aud > 0).agg(F.round(F.avg(aud), 1).alias("mean_aud"))
    base = (
        movies.where(
            (critics > 0)
            & (F.col("note").isNull() | (F.col("note") != BAD_CAST_NOTE))
            & F.col("country").isNotNull()
            & F.col("director_name").isNotNull()
        )
        .select(
            "id",
            "title",
            "year",
            "country",
            "director_name",
            critics.alias("critics_rating"),
            aud.alias("_aud"),
        )
        .crossJoin(mean_aud)
    )
    rarity = country_rarity_of(movies).select(F.col("movie_id").alias("id"), "country_factor")
    feats = (
        base.join(power_sum.withColumnRenamed("movie_id", "id"), "id")
        .join(rarest_genres_of(genres).withColumnRenamed("movie_id", "id"), "id")
        .join(top_cast_of(cast).withColumnRenamed("movie_id", "id"), "id")
        .join(rarity, "id")
    )
    audience = F.when(F.coalesce(F.col("_aud"), F.lit(0.0)) == 0, F.col("mean_aud")).otherwise(F.round("_aud", 1))
    star_country = F.col("star_power_sum") * F.col("country_factor").cast("double")
    first_word = F.substring_index(F.col("actor1"), " ", 1)
    ends_a = F.when(
        F.col("actor1").contains(" ") & (F.substring(first_word, -1, 1) == "a"), F.lit("T")
    ).otherwise(F.lit("F"))
    return feats.select(
        "id",
        "title",
        "year",
        "country",
        "director_name",
        "actor1",
        "actor2",
        "actor3",
        "critics_rating",
        "star_power_sum",
        star_country.alias("star_country"),
        audience.alias("audience"),
        (star_country / 100 + audience).alias("star_aud"),
        "genre1",
        "genre2",
        "genre3",
        ends_a.alias("actor1_ends_a"),
    )


def movie_features(spark: SparkSession, folder: str) -> DataFrame:
    """The movie feature table, written for model fitting and read back."""
    feats = movie_feature_table(
        read_table(spark, folder, "movies"), read_table(spark, folder, "movie_cast"), read_table(spark, folder, "movie_genres")
    )
    path = fresh_folder(spark, "movie-features")
    feats.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def build_graph(movies: DataFrame, cast: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Movie, Actor and Director nodes; ACTS_IN and DIRECTED edges."""
    cast = cast.where(F.col("actor_id") != UNKNOWN_ACTOR)
    movie_nodes = movies.select(F.lit("Movie").alias("label"), F.col("id").cast("string").alias("node_id"), F.col("title").alias("name"))
    actor_nodes = cast.groupBy("actor_id").agg(F.max("actor_name").alias("name")).select(
        F.lit("Actor").alias("label"), F.col("actor_id").alias("node_id"), "name"
    )
    directors = movies.where(F.col("director_name").isNotNull())
    director_nodes = directors.select("director_name").distinct().select(
        F.lit("Director").alias("label"), F.col("director_name").alias("node_id"), F.col("director_name").alias("name")
    )
    acts = cast.groupBy("actor_id", "movie_id").agg(F.min("ranking").alias("role")).select(
        F.lit("ACTS_IN").alias("label"), F.col("actor_id").alias("src"), F.col("movie_id").cast("string").alias("dst"), "role"
    )
    directed = directors.select(
        F.lit("DIRECTED").alias("label"),
        F.col("director_name").alias("src"),
        F.col("id").cast("string").alias("dst"),
        F.lit(None).cast("int").alias("role"),
    ).distinct()
    nodes = movie_nodes.unionByName(actor_nodes).unionByName(director_nodes)
    return nodes, acts.unionByName(directed)


def movie_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Property graph of movies, actors and directors, with node and edge tables written separately."""
    nodes, edges = build_graph(read_table(spark, folder, "movies"), read_table(spark, folder, "movie_cast"))
    root = fresh_folder(spark, "movie-graph")
    nodes.write.mode("overwrite").parquet(f"{root}/nodes")
    edges.write.mode("overwrite").parquet(f"{root}/edges")
    return gr.stack(spark.read.parquet(f"{root}/nodes"), spark.read.parquet(f"{root}/edges"))


MOVIE_GRAPH_SQL = f"""
WITH c AS (SELECT * FROM movie_cast WHERE actor_id <> '{UNKNOWN_ACTOR}')
SELECT 'node' AS kind, 'Movie' AS label, CAST(id AS VARCHAR) AS node_id, title AS name, NULL::VARCHAR AS src,
  NULL::VARCHAR AS dst, NULL::INTEGER AS role FROM movies
UNION ALL SELECT 'node', 'Actor', actor_id, MAX(actor_name), NULL, NULL, NULL FROM c GROUP BY actor_id
UNION ALL SELECT DISTINCT 'node', 'Director', director_name, director_name, NULL, NULL, NULL FROM movies WHERE director_name IS NOT NULL
UNION ALL SELECT 'edge', 'ACTS_IN', NULL, NULL, actor_id, CAST(movie_id AS VARCHAR), MIN(ranking) FROM c GROUP BY actor_id, movie_id
UNION ALL SELECT DISTINCT 'edge', 'DIRECTED', NULL, NULL, director_name, CAST(id AS VARCHAR), NULL FROM movies WHERE director_name IS NOT NULL
"""

MERGE_CUTOFF_YEAR = 1990


def merge_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Merge every movie and cast record into a graph of the pre-1990 movies, twice; the second merge adds nothing."""
    movies = read_table(spark, folder, "movies")
    cast = read_table(spark, folder, "movie_cast")
    old = movies.where(F.col("year") < MERGE_CUTOFF_YEAR)
    nodes, edges = build_graph(old, cast.join(old.select(F.col("id").alias("movie_id")), "movie_id", "left_semi"))
    batch_nodes, batch_edges = build_graph(movies, cast)
    root = fresh_folder(spark, "graph-merge")
    for step in ("once", "twice"):
        nodes, edges = gr.merge(nodes, edges, batch_nodes, batch_edges)
        nodes.write.mode("overwrite").parquet(f"{root}/{step}/nodes")
        edges.write.mode("overwrite").parquet(f"{root}/{step}/edges")
        nodes, edges = spark.read.parquet(f"{root}/{step}/nodes"), spark.read.parquet(f"{root}/{step}/edges")
    return gr.stack(nodes, edges)


MERGE_GRAPH_SQL = MOVIE_GRAPH_SQL


def most_cast(pairs: DataFrame) -> DataFrame:
    """The actor in the most movies, ties to the smaller id."""
    return rel.top_k(pairs.groupBy("src").agg(F.count(F.lit(1)).alias("n")), [F.col("n").desc(), F.col("src").asc()], 1).select("src")


def co_actors(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct actors sharing at least one movie with the actor cast in the most movies."""
    cast = _cast(spark, folder)
    pairs = cast.select(F.col("actor_id").alias("src"), F.col("movie_id").alias("dst")).distinct()
    start = most_cast(pairs)
    shared = gr.co_neighbours(pairs.withColumn("label", F.lit("ACTS_IN")), start, "ACTS_IN")
    return shared.select(F.col("src").alias("actor_id"), F.col("shared").cast("long").alias("shared"))


CO_ACTORS_SQL = f"""
WITH p AS (SELECT DISTINCT actor_id, movie_id FROM movie_cast WHERE actor_id <> '{UNKNOWN_ACTOR}'),
s AS (SELECT actor_id FROM p GROUP BY actor_id ORDER BY COUNT(*) DESC, actor_id LIMIT 1),
m AS (SELECT movie_id FROM p WHERE actor_id IN (SELECT actor_id FROM s))
SELECT actor_id, COUNT(*) AS shared FROM p
WHERE movie_id IN (SELECT movie_id FROM m) AND actor_id NOT IN (SELECT actor_id FROM s) GROUP BY actor_id
"""


def actor_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Fewest shared-movie steps from the actor in the most movies to every other actor, null where there is no way."""
    pairs = cut_lineage(_cast(spark, folder).select(F.col("actor_id").alias("src"), F.col("movie_id").alias("dst")).distinct())
    reached = gr.steps_from(pairs, most_cast(pairs))
    return pairs.select("src").distinct().join(reached, "src", "left").select(F.col("src").alias("actor_id"), F.col("steps").alias("distance"))


ACTOR_DISTANCE_SQL = f"""
WITH RECURSIVE p AS (SELECT DISTINCT actor_id, movie_id FROM movie_cast WHERE actor_id <> '{UNKNOWN_ACTOR}'),
s AS (SELECT actor_id FROM p GROUP BY actor_id ORDER BY COUNT(*) DESC, actor_id LIMIT 1),
e AS (SELECT DISTINCT a.actor_id AS a, b.actor_id AS b FROM p a JOIN p b USING (movie_id)),
r AS (SELECT actor_id, 0 AS d FROM s UNION SELECT e.b, r.d + 1 FROM r JOIN e ON e.a = r.actor_id WHERE r.d < 12)
SELECT p.actor_id, CAST(MIN(r.d) AS INTEGER) AS distance FROM (SELECT DISTINCT actor_id FROM p) p LEFT JOIN r USING (actor_id) GROUP BY 1
"""


def _rating_counts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "movie_ratings").groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.count_if(F.col("rating") == 1).alias("likes"),
        F.count_if(F.col("rating") == 0).alias("dislikes"),
    )


def _titles(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "movies").select(F.col("id").alias("movie_id"), "title")


def rank_by_like_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Top 25 movies by share of likes among their ratings."""
    counts = _rating_counts(spark, folder).withColumn("like_rate", F.col("likes") / F.col("n_ratings"))
    top = rel.top_k(counts, [F.col("like_rate").desc(), F.col("n_ratings").desc(), F.col("movie_id").asc()], 25)
    return top.join(_titles(spark, folder), "movie_id", "left").select(
        "rank", "movie_id", "title", "likes", "n_ratings", "like_rate"
    )


RANK_BY_LIKE_RATE_SQL = """
WITH c AS (SELECT movie_id, COUNT(*) AS n_ratings, COUNT(*) FILTER (WHERE rating = 1) AS likes FROM movie_ratings GROUP BY 1),
t AS (SELECT *, CAST(likes AS DOUBLE) / n_ratings AS like_rate FROM c ORDER BY like_rate DESC, n_ratings DESC, movie_id LIMIT 25)
SELECT CAST(row_number() OVER (ORDER BY like_rate DESC, n_ratings DESC, movie_id) AS INTEGER) AS rank, t.movie_id, m.title,
  t.likes, t.n_ratings, t.like_rate
FROM t LEFT JOIN movies m ON m.id = t.movie_id
"""

PRIOR_A = 2
PRIOR_B = 2


def rank_by_posterior(spark: SparkSession, folder: str) -> DataFrame:
    """Top 25 movies by the posterior mode of their like probability under a Beta(2, 2) prior."""
    counts = _rating_counts(spark, folder).withColumn("n", F.col("likes") + F.col("dislikes"))
    alpha = F.lit(PRIOR_A) + F.col("likes")
    beta = F.lit(PRIOR_B) + F.col("dislikes")
    scored = counts.withColumn("posterior_mode", (alpha - 1) / (alpha + beta - 2))
    top = rel.top_k(scored, [F.col("posterior_mode").desc(), F.col("n").desc(), F.col("movie_id").asc()], 25)
    return top.join(_titles(spark, folder), "movie_id", "left").select(
        "rank", "movie_id", "title", "likes", "dislikes", "posterior_mode"
    )


RANK_BY_POSTERIOR_SQL = f"""
WITH c AS (SELECT movie_id, COUNT(*) FILTER (WHERE rating = 1) AS likes, COUNT(*) FILTER (WHERE rating = 0) AS dislikes
           FROM movie_ratings GROUP BY 1),
s AS (SELECT *, likes + dislikes AS n,
        CAST({PRIOR_A} + likes - 1 AS DOUBLE) / ({PRIOR_A} + {PRIOR_B} + likes + dislikes - 2) AS posterior_mode FROM c),
t AS (SELECT * FROM s ORDER BY posterior_mode DESC, n DESC, movie_id LIMIT 25)
SELECT CAST(row_number() OVER (ORDER BY posterior_mode DESC, n DESC, movie_id) AS INTEGER) AS rank, t.movie_id, m.title,
  t.likes, t.dislikes, t.posterior_mode
FROM t LEFT JOIN movies m ON m.id = t.movie_id
"""


def compare_rankings(spark: SparkSession, folder: str) -> DataFrame:
    """The like-rate and posterior top-25 lists side by side (full outer join on movie)."""
    a = rank_by_like_rate(spark, folder).select("movie_id", F.col("rank").alias("like_rank"))
    b = rank_by_posterior(spark, folder).select("movie_id", F.col("rank").alias("posterior_rank"))
    both = a.join(b, "movie_id", "full")
    return both.join(_titles(spark, folder), "movie_id", "left").select("movie_id", "title", "like_rank", "posterior_rank")


COMPARE_RANKINGS_SQL = f"""
WITH a AS (SELECT movie_id, rank AS like_rank FROM ({RANK_BY_LIKE_RATE_SQL})),
b AS (SELECT movie_id, rank AS posterior_rank FROM ({RANK_BY_POSTERIOR_SQL}))
SELECT COALESCE(a.movie_id, b.movie_id) AS movie_id, m.title, a.like_rank, b.posterior_rank
FROM a FULL OUTER JOIN b ON a.movie_id = b.movie_id LEFT JOIN movies m ON m.id = COALESCE(a.movie_id, b.movie_id)
"""
