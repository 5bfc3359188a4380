"""Seller ranking: parse scraped seller pages, filter by country, normalise, score and rank.

Every step is a column expression over the seller table; the only global
values (minimum and maximum of each input, and the score cut) are one-row
aggregates used as scalar subqueries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.aggregates import exact_percentiles
from tessera.operators.joins import row_index
from tessera.session import new_run_path
from tessera.sources.tables import read_table

# Phone and fax numbers in legal notices, and the label removed from each match.
PHONE_PATTERN = r"((Telefon|Telefax|Fax|\+)+[:. ]?([0-9 -/().]*[0-9]))"
PHONE_LABEL = "Telefon:"
# E-mail addresses in legal notices, and the label removed from each match.
EMAIL_PATTERN = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Z|a-z]{2,}"
EMAIL_LABEL = "E-Mail:"
# Countries whose sellers are left out of the ranking.
DEFAULT_EXCLUDE = ["CN"]
# Score weights.
W_POSITIVE, W_NEGATIVE, W_HERO, W_PRODUCTS, W_BRANDS = 0.40, 0.25, 0.15, 0.10, 0.10
NORMALISED = ["product_count", "positive_ratings", "brand_count", "neg_12m_pct", "hero1_ratings", "hero2_ratings"]
NORMALISED_NAMES = {"product_count": "n_product_count", "positive_ratings": "n_positive_ratings",
                    "brand_count": "n_brand_count", "neg_12m_pct": "n_neg_12m", "hero1_ratings": "n_hero1",
                    "hero2_ratings": "n_hero2"}


def read_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "seller_pages")


def _whole_number(c):
    """``c`` as a bigint when it is a whole decimal number, else NULL."""
    return F.when(c.rlike(r"\A[0-9]+\z"), c.try_cast("bigint"))


def _token(text: str, index: int):
    return F.try_element_at(F.split(F.col(text), " ", -1), F.lit(index))


def metrics(df: DataFrame) -> DataFrame:
    """Product count, rating percentage, rating count and positive ratings parsed from the page texts."""
    product_count = _whole_number(F.regexp_replace(_token("product_count_text", -2), ",", ""))
    rating_pct = _whole_number(F.regexp_replace(_token("ratings_text", 1), "%", "")).try_cast("int")
    count2 = _whole_number(F.regexp_replace(_token("ratings_text", -2), "[(,]", ""))
    count3 = _whole_number(F.regexp_replace(_token("ratings_text", -3), "[(,]", ""))
    rating_count = F.coalesce(count2, count3)
    return df.select("*", product_count.alias("product_count"), rating_pct.alias("rating_pct"),
                     rating_count.alias("rating_count")).withColumn(
        # The product of two large counts fits a decimal, but perhaps not the result's type.
        "positive_ratings", F.floor(F.col("rating_count").cast("decimal(20,0)") * F.col("rating_pct") / 100).try_cast("bigint"))


def seller_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed product count, rating percentage, rating count and positive ratings per seller."""
    return metrics(read_sellers(spark, data_dir)).select("seller_id", "product_count", "rating_pct", "rating_count",
                                                         "positive_ratings")


def contacts(df: DataFrame) -> DataFrame:
    """All phone or fax numbers and all e-mail addresses of the legal notice, each comma-joined."""
    phones = F.transform(F.regexp_extract_all(F.col("details_text"), F.lit(PHONE_PATTERN), 0),
                         lambda m: F.replace(m, F.lit(PHONE_LABEL), F.lit("")))
    emails = F.transform(F.regexp_extract_all(F.col("details_text"), F.lit(EMAIL_PATTERN), 0),
                         lambda m: F.replace(m, F.lit(EMAIL_LABEL), F.lit("")))
    return df.select("*", F.array_join(phones, ",").alias("phones"), F.array_join(emails, ",").alias("emails"))


def seller_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phones and e-mails extracted from each seller's legal notice."""
    return contacts(read_sellers(spark, data_dir)).select("seller_id", "phones", "emails")


def identity(df: DataFrame, exclude: list[str]) -> DataFrame:
    """Country (last two characters of the address without spaces) and business name; excluded
    countries are dropped, sellers with an unknown country are kept."""
    country = F.right(F.replace(F.col("business_address"), F.lit(" "), F.lit("")), F.lit(2))
    name = F.substring_index(F.col("business_name_text"), ":", -1)
    out = df.select("*", country.alias("country"), name.alias("business_name"))
    return out.where(F.col("country").isNull() | ~F.col("country").isin(*exclude))


def seller_identity(spark: SparkSession, data_dir: str, exclude: list[str] | None = None) -> DataFrame:
    """Country code and business name of every seller outside the excluded countries."""
    return identity(read_sellers(spark, data_dir), DEFAULT_EXCLUDE if exclude is None else exclude).select("seller_id", "country",
                                                                                     "business_name")


def normalise(df: DataFrame, cols: list[str], names: dict) -> DataFrame:
    """Min-max normalise ``cols`` over the non-NULL values of ``df``: 0 for a zero range, NULL stays NULL."""
    bounds = df.agg(*[F.min(c).alias(f"min_{c}") for c in cols], *[F.max(c).alias(f"max_{c}") for c in cols])
    out = df
    for c in cols:
        lo = bounds.select(F.col(f"min_{c}").cast("double")).scalar()
        hi = bounds.select(F.col(f"max_{c}").cast("double")).scalar()
        x = F.col(c).cast("double")
        out = out.withColumn(names[c], F.when(x.isNull(), None).when(hi == lo, 0.0).otherwise((x - lo) / (hi - lo)))
    return out


def normalised(spark: SparkSession, data_dir: str, exclude: list[str] | None = None) -> DataFrame:
    kept = metrics(identity(read_sellers(spark, data_dir), DEFAULT_EXCLUDE if exclude is None else exclude))
    n = normalise(kept, NORMALISED, NORMALISED_NAMES)
    return n.withColumn("hero", (F.col("n_hero1") + F.col("n_hero2")) / 2)


def seller_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised ranking inputs of the sellers that pass the country filter."""
    return normalised(spark, data_dir).select("seller_id", *NORMALISED_NAMES.values(), "hero")


def score_column():
    """Weighted score; NULL when any input is NULL."""
    return (W_POSITIVE * F.col("n_positive_ratings") + W_NEGATIVE * (1 - F.col("n_neg_12m"))
            + W_HERO * F.col("hero") + W_PRODUCTS * F.col("n_product_count") + W_BRANDS * F.col("n_brand_count"))


def seller_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted seller score."""
    return normalised(spark, data_dir).select("seller_id", score_column().alias("score"))


def rank_sellers(spark: SparkSession, data_dir: str, quantile: float = 0.25, target: str | None = None) -> DataFrame:
    """Sellers scoring at or above the interpolated ``quantile`` of scores, best first, with contacts.

    The ranked table is written and returned.  Ranks come from a distributed
    row index, not a single-partition window.
    """
    scored = contacts(normalised(spark, data_dir)).withColumn("score", score_column())
    valid = scored.where(F.col("score").isNotNull())
    cut = exact_percentiles(valid.select("score"), [], "score", {"cut": quantile}).select("cut").scalar()
    kept = valid.where(F.col("score") >= cut).select("seller_id", "business_name", "country", "phones", "emails",
                                                     "score")
    ranked = row_index(kept, [F.desc("score"), F.asc("seller_id")], "_i")
    out = ranked.select((F.col("_i") + 1).cast("int").alias("rank"), "seller_id", "business_name", "country",
                        "phones", "emails", "score")
    path = target or new_run_path(spark, "ranked_sellers")
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).orderBy("rank")


SELLER_METRICS_CTE = r"""
m AS (SELECT *,
  CASE WHEN regexp_full_match(replace(string_split(product_count_text, ' ')[-2], ',', ''), '[0-9]+')
       THEN TRY_CAST(replace(string_split(product_count_text, ' ')[-2], ',', '') AS BIGINT) END AS product_count,
  CASE WHEN regexp_full_match(replace(string_split(ratings_text, ' ')[1], '%', ''), '[0-9]+')
       THEN TRY_CAST(replace(string_split(ratings_text, ' ')[1], '%', '') AS INTEGER) END AS rating_pct,
  COALESCE(
    CASE WHEN regexp_full_match(regexp_replace(string_split(ratings_text, ' ')[-2], '[(,]', '', 'g'), '[0-9]+')
         THEN TRY_CAST(regexp_replace(string_split(ratings_text, ' ')[-2], '[(,]', '', 'g') AS BIGINT) END,
    CASE WHEN len(string_split(ratings_text, ' ')) >= 3
          AND regexp_full_match(regexp_replace(string_split(ratings_text, ' ')[-3], '[(,]', '', 'g'), '[0-9]+')
         THEN TRY_CAST(regexp_replace(string_split(ratings_text, ' ')[-3], '[(,]', '', 'g') AS BIGINT) END)
    AS rating_count
  FROM seller_pages),
mm AS (SELECT *, CAST(floor(rating_count * rating_pct / 100) AS BIGINT) AS positive_ratings FROM m)
"""

SELLER_METRICS_SQL = "WITH " + SELLER_METRICS_CTE + """
SELECT seller_id, product_count, rating_pct, rating_count, positive_ratings FROM mm
"""

SELLER_CONTACTS_SQL = r"""
SELECT seller_id,
  array_to_string(list_transform(regexp_extract_all(details_text, '((Telefon|Telefax|Fax|\+)+[:. ]?([0-9 -/().]*[0-9]))'),
                                 lambda x: replace(x, 'Telefon:', '')), ',') AS phones,
  array_to_string(list_transform(regexp_extract_all(details_text, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Z|a-z]{2,}'),
                                 lambda x: replace(x, 'E-Mail:', '')), ',') AS emails
FROM seller_pages
"""

SELLER_IDENTITY_CTE = """
idn AS (SELECT *, right(replace(business_address, ' ', ''), 2) AS country,
               split_part(business_name_text, ':', -1) AS business_name FROM mm),
kept AS (SELECT * FROM idn WHERE country IS NULL OR country <> 'CN')
"""

SELLER_IDENTITY_SQL = "WITH " + SELLER_METRICS_CTE + "," + SELLER_IDENTITY_CTE + """
SELECT seller_id, country, business_name FROM kept
"""


def _norm_sql(c: str, name: str) -> str:
    return (f"CASE WHEN {c} IS NULL THEN NULL WHEN max({c}) OVER () = min({c}) OVER () THEN 0.0 "
            f"ELSE ({c} - min({c}) OVER ()) / (max({c}) OVER () - min({c}) OVER ()) END AS {name}")


SELLER_NORMALIZED_CTE = "n AS (SELECT seller_id, country, business_name, details_text, " + ", ".join(
    _norm_sql(c, NORMALISED_NAMES[c]) for c in NORMALISED) + " FROM kept)"

SELLER_NORMALIZED_SQL = "WITH " + SELLER_METRICS_CTE + "," + SELLER_IDENTITY_CTE + "," + SELLER_NORMALIZED_CTE + """
SELECT seller_id, n_product_count, n_positive_ratings, n_brand_count, n_neg_12m, n_hero1, n_hero2,
       (n_hero1 + n_hero2) / 2 AS hero FROM n
"""

SELLER_SCORES_CTE = """
s AS (SELECT *, 0.40 * n_positive_ratings + 0.25 * (1 - n_neg_12m) + 0.15 * ((n_hero1 + n_hero2) / 2)
                + 0.10 * n_product_count + 0.10 * n_brand_count AS score FROM n)
"""

SELLER_SCORES_SQL = ("WITH " + SELLER_METRICS_CTE + "," + SELLER_IDENTITY_CTE + "," + SELLER_NORMALIZED_CTE + ","
                     + SELLER_SCORES_CTE + "SELECT seller_id, score FROM s")

RANK_SELLERS_SQL = ("WITH " + SELLER_METRICS_CTE + "," + SELLER_IDENTITY_CTE + "," + SELLER_NORMALIZED_CTE + ","
                    + SELLER_SCORES_CTE + r""",
c AS (SELECT quantile_cont(score, 0.25) AS cut FROM s WHERE score IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY score DESC, seller_id) AS INTEGER) AS rank, seller_id, business_name, country,
  array_to_string(list_transform(regexp_extract_all(details_text, '((Telefon|Telefax|Fax|\+)+[:. ]?([0-9 -/().]*[0-9]))'),
                                 lambda x: replace(x, 'Telefon:', '')), ',') AS phones,
  array_to_string(list_transform(regexp_extract_all(details_text, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Z|a-z]{2,}'),
                                 lambda x: replace(x, 'E-Mail:', '')), ',') AS emails,
  score
FROM s, c WHERE score IS NOT NULL AND score >= c.cut ORDER BY score DESC, seller_id
""")
