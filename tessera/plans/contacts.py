"""Contact list jobs: completeness, duplicates, shares, name parsing and masking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import strip_all
from tessera.operators.aggregates import value_shares
from tessera.operators.graphs import connected_components
from tessera.session import dataset_path
from tessera.sources.tables import read_table

# Role that sees e-mail addresses unmasked.
UNMASKED_ROLE = "ANALYST"
# Replacement for everything up to and including the last '@' of a masked e-mail.
MASK = "******@"


def read_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "contacts")


def _missing(c: str):
    return F.col(c).isNull() | (F.col(c) == "")


def contact_missing_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contacts missing (NULL or empty) an e-mail, phone or address, with a flag per field."""
    flags = [_missing(c).alias(f"missing_{c}") for c in ("email", "phone", "address")]
    return (read_contacts(spark, data_dir).select("contact_id", *flags)
            .where(F.col("missing_email") | F.col("missing_phone") | F.col("missing_address")))


CONTACT_MISSING_FIELDS_SQL = """
SELECT contact_id, COALESCE(email, '') = '' AS missing_email, COALESCE(phone, '') = '' AS missing_phone,
       COALESCE(address, '') = '' AS missing_address
FROM contacts WHERE COALESCE(email, '') = '' OR COALESCE(phone, '') = '' OR COALESCE(address, '') = ''
"""


def contact_gender_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and percentage share (2 decimals, half up) of each non-NULL gender value as stored."""
    return value_shares(read_contacts(spark, data_dir), "gender", "contacts", "pct")


CONTACT_GENDER_SHARES_SQL = """
SELECT gender, COUNT(*)::BIGINT AS contacts,
       CAST(round(COUNT(*) * 100.0 / SUM(COUNT(*)) OVER (), 2) AS DECIMAL(5,2)) AS pct
FROM contacts WHERE gender IS NOT NULL GROUP BY 1
"""


def contact_duplicate_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """E-mail addresses (as stored) held by two or more contacts."""
    c = read_contacts(spark, data_dir).where(~_missing("email"))
    return c.groupBy("email").agg(F.count(F.lit(1)).alias("contacts")).where(F.col("contacts") >= 2)


CONTACT_DUPLICATE_EMAILS_SQL = """
SELECT email, COUNT(*)::BIGINT AS contacts FROM contacts WHERE email <> '' GROUP BY 1 HAVING COUNT(*) >= 2
"""


def contact_duplicate_phone_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every contact whose phone (as stored) is shared with another contact, with the copy count.

    Shared phones are found by aggregation and joined back; a phone held by
    very many contacts is a skewed join key that adaptive execution splits.
    """
    c = read_contacts(spark, data_dir).where(~_missing("phone")).select("contact_id", "phone")
    shared = c.groupBy("phone").agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)
    return c.join(shared, "phone").select("contact_id", "phone", "copies")


CONTACT_DUPLICATE_PHONE_ROWS_SQL = """
SELECT contact_id, phone, copies::BIGINT AS copies FROM (
  SELECT contact_id, phone, COUNT(*) OVER (PARTITION BY phone) AS copies FROM contacts WHERE phone <> '')
WHERE copies >= 2
"""


def email_domain():
    """Text after the last '@' of an e-mail containing '@', else NULL."""
    return F.when(F.col("email").contains("@"), F.substring_index("email", "@", -1))


def contact_domains_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contacts and distinct e-mail domains (compared exactly) per gender value."""
    return (read_contacts(spark, data_dir).groupBy("gender")
            .agg(F.count(F.lit(1)).alias("contacts"), F.count_distinct(email_domain()).alias("domains")))


CONTACT_DOMAINS_BY_GENDER_SQL = """
SELECT gender, COUNT(*)::BIGINT AS contacts,
       COUNT(DISTINCT CASE WHEN contains(email, '@') THEN split_part(email, '@', -1) END)::BIGINT AS domains
FROM contacts GROUP BY 1
"""


def email_name_parts(df: DataFrame, email: str = "email") -> DataFrame:
    """First, middle and last name from the local part of an e-mail.

    local = text before the first '@' (the whole text without one).  first =
    up to its first '.', last = after its last '.', both the local part when
    it has no dot; middle = between the dots when there are exactly two.
    """
    local = F.substring_index(F.col(email), "@", 1)
    dots = F.length(local) - F.length(F.replace(local, F.lit("."), F.lit("")))
    return df.select("*",
                     F.substring_index(local, ".", 1).alias("first_name"),
                     F.when(dots == 2, F.split(local, r"\.", -1)[1]).alias("middle_name"),
                     F.substring_index(local, ".", -1).alias("last_name"))


def contact_email_name_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name parts of every contact's e-mail local part."""
    c = read_contacts(spark, data_dir).where(F.col("email").isNotNull()).select("contact_id", "email")
    return email_name_parts(c).select("contact_id", "email", "first_name", "middle_name", "last_name")


CONTACT_EMAIL_NAME_PARTS_SQL = """
WITH l AS (SELECT contact_id, email, split_part(email, '@', 1) AS loc FROM contacts WHERE email IS NOT NULL)
SELECT contact_id, email, split_part(loc, '.', 1) AS first_name,
       CASE WHEN length(loc) - length(replace(loc, '.', '')) = 2 THEN split_part(loc, '.', 2) END AS middle_name,
       split_part(loc, '.', -1) AS last_name
FROM l
"""


def mask_emails(df: DataFrame, role: str, column: str = "email") -> DataFrame:
    """Mask ``column`` for every role but the unmasked one.

    Everything up to and including the last '@' becomes six asterisks and
    '@' when at least one character precedes that '@'; other values are kept.
    """
    if role == UNMASKED_ROLE:
        return df
    masked = F.regexp_replace(F.col(column), r"(?s)^.+@", MASK)
    return df.withColumn(column, masked)


def contact_masked_emails(spark: SparkSession, data_dir: str, role: str = "PUBLIC",
                          target: str | None = None) -> DataFrame:
    """Contacts with e-mails masked for ``role``, published as that role's table."""
    out = mask_emails(read_contacts(spark, data_dir), role)
    target = target or dataset_path(spark, "contacts_published", data_dir, f"role={role}")
    out.write.mode("overwrite").parquet(target)
    published = spark.read.parquet(target).select("contact_id", "email", "phone", "address", "gender")
    published.createOrReplaceTempView(f"contacts_{role.lower()}")
    return published


CONTACT_MASKED_EMAILS_SQL = """
SELECT contact_id, regexp_replace(email, '^.+@', '******@', 's') AS email, phone, address, gender FROM contacts
"""


def contact_gender_group_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each contact with the number of contacts sharing its gender value (NULLs counted together).

    Counted by aggregation and joined back NULL-safely, since a gender value
    holds a large share of all rows and a window would put it in one task.
    """
    c = read_contacts(spark, data_dir).select("contact_id", "gender")
    sizes = c.groupBy("gender").agg(F.count(F.lit(1)).alias("gender_contacts")).withColumnRenamed("gender", "_g")
    return (c.join(sizes, c.gender.eqNullSafe(sizes._g))
            .select("contact_id", "gender", "gender_contacts"))


CONTACT_GENDER_GROUP_SIZE_SQL = """
SELECT contact_id, gender, COUNT(*) OVER (PARTITION BY gender)::BIGINT AS gender_contacts FROM contacts
"""


def contact_person_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contacts that are the same person: linked by a shared e-mail or phone, directly or through other contacts.

    Contacts that share a value are linked with the first of them, not with
    each other, so a value that very many contacts share adds one link each.
    """
    contacts = read_contacts(spark, data_dir).select("contact_id", F.lower(strip_all("email")).alias("email"), strip_all("phone").alias("phone"))
    named = contacts.select("contact_id", F.explode(F.array(
        *[F.struct(F.lit(kind).alias("kind"), F.col(kind).alias("value")) for kind in ("email", "phone")])).alias("shared")).where(
        "shared.value <> ''")
    first = named.groupBy("shared").agg(F.min("contact_id").alias("b"), F.count(F.lit(1)).alias("n")).where("n > 1")
    people = connected_components(named.join(first, "shared").select(F.col("contact_id").alias("a"), "b"))
    found = contacts.select("contact_id").join(people, F.col("contact_id") == F.col("node"), "left").select(
        "contact_id", F.coalesce("root", "contact_id").alias("person_id"))
    sizes = found.groupBy("person_id").agg(F.count(F.lit(1)).alias("contacts"))
    return found.join(sizes, "person_id").select("contact_id", "person_id", "contacts")


CONTACT_PERSON_GROUPS_SQL = """
WITH RECURSIVE v AS (SELECT contact_id, 'e' || lower(trim(email, E' \\t\\r\\n')) AS value FROM contacts WHERE trim(email, E' \\t\\r\\n') <> ''
                     UNION ALL SELECT contact_id, 'p' || trim(phone, E' \\t\\r\\n') FROM contacts WHERE trim(phone, E' \\t\\r\\n') <> ''),
l AS (SELECT DISTINCT a.contact_id AS a, b.contact_id AS b FROM v a JOIN v b USING (value) WHERE a.contact_id <> b.contact_id),
r AS (SELECT contact_id, contact_id AS other FROM contacts UNION SELECT r.contact_id, l.b FROM r JOIN l ON l.a = r.other),
p AS (SELECT contact_id, min(other) AS person_id FROM r GROUP BY 1)
SELECT contact_id, person_id, COUNT(*) OVER (PARTITION BY person_id) AS contacts FROM p
"""
