"""Movie catalogue jobs: dimensions, facts, integrity metrics and skew-safe reports.

Ratings are heavily skewed (a test account holds a large share of rows), so
reports aggregate ratings per movie before joining any other table.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.windows import latest_per_key, top_n_per_group
from tessera.session import new_run_path, output_path
from tessera.sources.tables import read_table

# Genre text meaning "no genres".
NO_GENRES = "(no genres listed)"
# Valid rating values: 0.5 to 5.0 in steps of 0.5.
VALID_RATINGS = [x / 2 for x in range(1, 11)]
# White space removed around and collapsed inside tags: space, tab and line breaks.
TAG_SPACE = r"[ \t\r\n]+"


def _write(spark: SparkSession, df: DataFrame, name: str, target: str | None) -> DataFrame:
    path = target or new_run_path(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def movie_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linked movies with the year split from the trimmed title and genres as a list."""
    m = read_table(spark, data_dir, "movies").where(F.col("imdb_id").isNotNull())
    t = F.regexp_replace("title", r"^\s+|\s+$", "")
    year = F.regexp_extract(t, r"\(([0-9]{4})\)$", 1)
    has_year = t.rlike(r"\([0-9]{4}\)$")
    title = F.when(has_year, F.regexp_replace(F.regexp_replace(t, r"\([0-9]{4}\)$", ""), r"^\s+|\s+$", "")).otherwise(t)
    genres = F.when(F.col("genres") == NO_GENRES, F.array().cast("array<string>")).otherwise(
        F.split("genres", r"\|", -1))
    return m.select("movie_id", title.alias("title"), F.when(has_year, year.cast("int")).alias("release_year"),
                    genres.alias("genres"), "imdb_id", "tmdb_id")


def movie_dimension(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write and return the movie dimension."""
    return _write(spark, movie_rows(spark, data_dir), "movie_dimension", target).select(
        "movie_id", "title", "release_year", "genres", "imdb_id", "tmdb_id")


MOVIE_DIMENSION_SQL = r"""
WITH t AS (SELECT *, regexp_replace(title, '^\s+|\s+$', '', 'g') AS tt FROM movies WHERE imdb_id IS NOT NULL)
SELECT movie_id,
       CASE WHEN regexp_matches(tt, '\([0-9]{4}\)$')
            THEN regexp_replace(regexp_replace(tt, '\([0-9]{4}\)$', ''), '^\s+|\s+$', '', 'g') ELSE tt END AS title,
       CASE WHEN regexp_matches(tt, '\([0-9]{4}\)$') THEN CAST(regexp_extract(tt, '\(([0-9]{4})\)$', 1) AS INTEGER)
       END AS release_year,
       CASE WHEN genres = '(no genres listed)' THEN []::VARCHAR[] ELSE string_split(genres, '|') END AS genres,
       imdb_id, tmdb_id
FROM t
"""


def movie_genre_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (movie, genre) pairs of the movie dimension."""
    return movie_rows(spark, data_dir).select("movie_id", F.explode("genres").alias("genre")).distinct()


MOVIE_GENRE_BRIDGE_SQL = """
SELECT DISTINCT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies
WHERE imdb_id IS NOT NULL AND genres <> '(no genres listed)'
"""


def rating_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: first and last rating time and distinct UTC days with a rating."""
    r = read_table(spark, data_dir, "movie_ratings").withColumn("ts", F.timestamp_seconds("rated_ts"))
    return r.groupBy("user_id").agg(F.min("ts").alias("first_seen_ts"), F.max("ts").alias("last_seen_ts"),
                                    F.count_distinct(F.to_date("ts")).alias("activity_days"))


RATING_USER_ACTIVITY_SQL = """
SELECT user_id, to_timestamp(min(rated_ts)) AS first_seen_ts, to_timestamp(max(rated_ts)) AS last_seen_ts,
       COUNT(DISTINCT CAST(make_timestamp(rated_ts * 1000000) AS DATE))::BIGINT AS activity_days
FROM movie_ratings GROUP BY 1
"""


def rating_rows(spark: SparkSession, data_dir: str, load_date: str = "2026-03-01") -> DataFrame:
    """Latest non-NULL rating per (user, movie): greatest rated_ts, then the larger rating."""
    r = read_table(spark, data_dir, "movie_ratings").where(F.col("rating").isNotNull())
    latest = latest_per_key(r, ["user_id", "movie_id"], ["rated_ts", "rating"], [])
    return latest.select("user_id", "movie_id", "rating", F.timestamp_seconds("rated_ts").alias("rated_at"),
                         F.to_date(F.timestamp_seconds("rated_ts")).alias("rated_date"),
                         F.lit(_dt.date.fromisoformat(load_date)).alias("load_date"))


def rating_fact(spark: SparkSession, data_dir: str, load_date: str = "2026-03-01",
                target: str | None = None) -> DataFrame:
    """Write and return the rating fact."""
    return _write(spark, rating_rows(spark, data_dir, load_date), "rating_fact", target).select(
        "user_id", "movie_id", "rating", "rated_at", "rated_date", "load_date")


RATING_FACT_SQL = """
SELECT user_id, movie_id, rating, to_timestamp(rated_ts) AS rated_at,
       CAST(make_timestamp(rated_ts * 1000000) AS DATE) AS rated_date, DATE '2026-03-01' AS load_date
FROM (SELECT *, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_ts DESC, rating DESC) AS rn
      FROM movie_ratings WHERE rating IS NOT NULL) WHERE rn = 1
"""


def clean_tag(c):
    """Trim and collapse white space (space, tab, line breaks) and lower-case by Unicode rules."""
    return F.lower(F.regexp_replace(F.regexp_replace(c, f"^{TAG_SPACE}|{TAG_SPACE}$", ""), TAG_SPACE, " "))


def tag_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_table(spark, data_dir, "movie_tags").withColumn("tag", clean_tag(F.col("tag")))
    return (t.where(F.col("tag").isNotNull() & (F.col("tag") != ""))
            .select("user_id", "movie_id", "tag", F.timestamp_seconds("tagged_ts").alias("tagged_at")).distinct())


def tag_fact(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write and return the tag fact with cleaned, de-duplicated tags."""
    return _write(spark, tag_rows(spark, data_dir), "tag_fact", target).select("user_id", "movie_id", "tag",
                                                                               "tagged_at")


TAG_CTE = r"""
tf AS (SELECT DISTINCT user_id, movie_id,
         lower(regexp_replace(regexp_replace(tag, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[ \t\r\n]+', ' ', 'g')) AS tag,
         to_timestamp(tagged_ts) AS tagged_at
       FROM movie_tags WHERE tag IS NOT NULL)
"""

TAG_FACT_SQL = "WITH " + TAG_CTE + "SELECT * FROM tf WHERE tag <> ''"


def tag_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each word over all cleaned tags (split at single spaces)."""
    return (tag_rows(spark, data_dir).select(F.explode(F.split("tag", " ", -1)).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("occurrences")))


TAG_WORD_COUNTS_SQL = "WITH " + TAG_CTE + """
SELECT word, COUNT(*)::BIGINT AS occurrences FROM (SELECT unnest(string_split(tag, ' ')) AS word FROM tf
WHERE tag <> '') GROUP BY 1
"""


def ratings_integrity_report(spark: SparkSession, data_dir: str, run_date: str | None = None,
                             audit: str | None = None) -> DataFrame:
    """Integrity metrics of the rating and tag loads, appended to an audit table with the run date."""
    ratings = read_table(spark, data_dir, "movie_ratings")
    tags = read_table(spark, data_dir, "movie_tags")
    movies = read_table(spark, data_dir, "movies").select("movie_id").distinct()
    valid = F.col("rating").isin(*VALID_RATINGS)
    base = ratings.agg(
        F.count(F.lit(1)).cast("double").alias("ratings_rows"),
        (F.count_if(F.col("user_id").isNull() | F.col("movie_id").isNull()) * 100.0
         / F.count(F.lit(1))).cast("double").alias("ratings_null_id_pct"),
        F.count_if(F.col("rating").isNull() | ~valid).cast("double").alias("ratings_invalid_rows"))
    r_orph = ratings.join(movies, "movie_id", "left_anti").agg(
        F.count(F.lit(1)).cast("double").alias("ratings_orphan_rows"))
    t_orph = tags.join(movies, "movie_id", "left_anti").agg(F.count(F.lit(1)).cast("double").alias("tags_orphan_rows"))
    pairs = (ratings.groupBy("user_id", "movie_id").agg(F.count(F.lit(1)).alias("c")).where(F.col("c") > 1)
             .agg(F.count(F.lit(1)).cast("double").alias("ratings_repeated_pairs")))
    names = ["ratings_rows", "ratings_null_id_pct", "ratings_orphan_rows", "tags_orphan_rows",
             "ratings_repeated_pairs", "ratings_invalid_rows"]
    wide = base.join(r_orph).join(t_orph).join(pairs)
    metrics = wide.select(F.explode(F.array(*[F.struct(F.lit(n).alias("metric"), F.col(n).alias("value"))
                                              for n in names])).alias("m")).select("m.*")
    run_id = uuid.uuid4().hex
    audit = audit or output_path(spark, "ratings_integrity_audit")
    day = _dt.date.fromisoformat(run_date) if run_date else _dt.date.today()
    metrics.withColumn("run_date", F.lit(day)).withColumn("run_id", F.lit(run_id)).write.mode("append").parquet(audit)
    return spark.read.parquet(audit).where(F.col("run_id") == run_id).select("metric", "value")


RATINGS_INTEGRITY_REPORT_SQL = """
SELECT 'ratings_rows' AS metric, COUNT(*)::DOUBLE AS value FROM movie_ratings
UNION ALL SELECT 'ratings_null_id_pct', COUNT(*) FILTER (WHERE user_id IS NULL OR movie_id IS NULL) * 100.0 / COUNT(*)
  FROM movie_ratings
UNION ALL SELECT 'ratings_orphan_rows', COUNT(*)::DOUBLE FROM movie_ratings r
  WHERE NOT EXISTS (SELECT 1 FROM movies m WHERE m.movie_id = r.movie_id)
UNION ALL SELECT 'tags_orphan_rows', COUNT(*)::DOUBLE FROM movie_tags t
  WHERE NOT EXISTS (SELECT 1 FROM movies m WHERE m.movie_id = t.movie_id)
UNION ALL SELECT 'ratings_repeated_pairs', COUNT(*)::DOUBLE FROM (SELECT user_id, movie_id FROM movie_ratings
  GROUP BY 1, 2 HAVING COUNT(*) > 1)
UNION ALL SELECT 'ratings_invalid_rows', COUNT(*) FILTER (WHERE rating IS NULL OR rating NOT IN
  (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0))::DOUBLE FROM movie_ratings
"""


def movie_rating_skew_report(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Rating count, sum and mean for the k most rated movies and in total, over ratings with a movie.

    Ratings are aggregated per movie before the join, so the join carries
    one row per movie whatever the skew of movies or users.
    """
    per = (read_table(spark, data_dir, "movie_ratings").groupBy("movie_id")
           .agg(F.count(F.lit(1)).alias("ratings"), F.sum("rating").alias("rating_sum"),
                F.count("rating").alias("rated")))
    movies = read_table(spark, data_dir, "movies").select("movie_id", "title")
    joined = per.join(movies, "movie_id")
    top = (joined.orderBy(F.desc("ratings"), F.asc("movie_id")).limit(k)
           .select(F.lit("top").alias("row_type"),
                   F.row_number().over(Window.orderBy(F.desc("ratings"), F.asc("movie_id"))).cast("int").alias("rank"),
                   "movie_id", "title", "ratings", "rating_sum",
                   F.try_divide(F.col("rating_sum"), F.col("rated").cast("double")).alias("mean_rating")))
    total = joined.agg(F.sum("ratings").alias("ratings"), F.sum("rating_sum").alias("rating_sum"),
                       F.sum("rated").alias("rated")).select(
        F.lit("total").alias("row_type"), F.lit(0).alias("rank"), F.lit(None).cast("bigint").alias("movie_id"),
        F.lit(None).cast("string").alias("title"), F.col("ratings").cast("bigint").alias("ratings"), "rating_sum",
        F.try_divide(F.col("rating_sum"), F.col("rated").cast("double")).alias("mean_rating"))
    return top.unionByName(total)


MOVIE_RATING_SKEW_REPORT_SQL = """
WITH j AS (SELECT r.movie_id, m.title, r.rating FROM movie_ratings r JOIN movies m ON r.movie_id = m.movie_id),
p AS (SELECT movie_id, title, COUNT(*) AS ratings, SUM(rating) AS rating_sum, AVG(rating) AS mean_rating
      FROM j GROUP BY 1, 2)
SELECT * FROM (SELECT 'top' AS row_type, CAST(row_number() OVER (ORDER BY ratings DESC, movie_id) AS INTEGER) AS rank,
               movie_id, title, ratings::BIGINT AS ratings, rating_sum, mean_rating FROM p
               ORDER BY ratings DESC, movie_id LIMIT 20)
UNION ALL
SELECT 'total', 0, NULL, NULL, COUNT(*)::BIGINT, SUM(rating), AVG(rating) FROM j
"""


def top_movies_per_genre(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The n movies with most rating-fact rows per genre, with their mean rating."""
    per_movie = (rating_rows(spark, data_dir).groupBy("movie_id")
                 .agg(F.count(F.lit(1)).alias("ratings"), F.avg("rating").alias("mean_rating")))
    bridge = movie_genre_bridge(spark, data_dir)
    per_genre = bridge.join(per_movie, "movie_id")
    top = top_n_per_group(per_genre, ["genre"], [F.desc("ratings"), F.asc("movie_id")], n)
    return top.select("genre", F.col("rank").cast("int"), "movie_id", "ratings", "mean_rating")


TOP_MOVIES_PER_GENRE_SQL = "WITH b AS (" + MOVIE_GENRE_BRIDGE_SQL + "), f AS (" + RATING_FACT_SQL + """),
p AS (SELECT b.genre, f.movie_id, COUNT(*) AS ratings, AVG(f.rating) AS mean_rating FROM f JOIN b USING (movie_id)
      GROUP BY 1, 2)
SELECT genre, CAST(rk AS INTEGER) AS rank, movie_id, ratings::BIGINT AS ratings, mean_rating FROM (
  SELECT *, row_number() OVER (PARTITION BY genre ORDER BY ratings DESC, movie_id) AS rk FROM p) WHERE rk <= 5
"""


def ratings_with_user_activity(spark: SparkSession, data_dir: str, hot_users: int = 20) -> DataFrame:
    """Every rating row with its user's first and last rating time and active days.

    A few users hold a large share of ratings, so the rows of the
    ``hot_users`` most frequent ones are spread over as many tasks as they
    need; the result equals the plain join whatever the skew.
    """
    from tessera.operators.joins import join_hot_keys
    from tessera.operators.relational import top_k_frequent
    ratings = read_table(spark, data_dir, "movie_ratings")
    activity = rating_user_activity(spark, data_dir)
    hot = top_k_frequent(ratings, "user_id", hot_users)
    joined = join_hot_keys(ratings, activity, "user_id", hot)
    return joined.select("user_id", "movie_id", "rating", F.timestamp_seconds("rated_ts").alias("rated_at"),
                         "first_seen_ts", "last_seen_ts", "activity_days")


RATINGS_WITH_USER_ACTIVITY_SQL = """
WITH a AS (""" + RATING_USER_ACTIVITY_SQL + """)
SELECT r.user_id, r.movie_id, r.rating, to_timestamp(r.rated_ts) AS rated_at, a.first_seen_ts, a.last_seen_ts,
       a.activity_days
FROM movie_ratings r JOIN a ON a.user_id = r.user_id
"""


def movie_activity_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Everything users did with films in one table: ratings and tags, each distinct entry once."""
    ratings = read_table(spark, data_dir, "movie_ratings").select(
        "user_id", "movie_id", F.lit("rating").alias("kind"), F.timestamp_seconds("rated_ts").alias("happened_at"),
        "rating")
    tags = read_table(spark, data_dir, "movie_tags").select(
        "user_id", "movie_id", F.lit("tag").alias("kind"), F.timestamp_seconds("tagged_ts").alias("happened_at"),
        "tag")
    return ratings.unionByName(tags, allowMissingColumns=True).distinct()


MOVIE_ACTIVITY_TIMELINE_SQL = """
SELECT user_id, movie_id, 'rating' AS kind, to_timestamp(rated_ts) AS happened_at, rating, NULL::VARCHAR AS tag
FROM movie_ratings
UNION
SELECT user_id, movie_id, 'tag', to_timestamp(tagged_ts), NULL, tag FROM movie_tags
"""
