"""Text, array, map and semi-structured column expressions.

All are built-in Spark functions, so they run inside whole-stage code
generation; these helpers only fix the exact rules (which white space, which
separator, what a miss returns).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_all(c) -> Column:
    """Remove leading and trailing white space of any kind (tabs and line breaks too)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def collapse_spaces(c) -> Column:
    """Strip and replace each inner run of white space by one space."""
    return F.regexp_replace(strip_all(c), r"\s+", " ")


def title_case(c) -> Column:
    """Capitalise the first letter of each space-separated word, lower-case the rest."""
    return F.initcap(_col(c))


def digits_as_int(c) -> Column:
    """All digits of the text joined into a bigint; NULL when there are none or it overflows."""
    digits = F.regexp_replace(_col(c), r"[^0-9]", "")
    return F.when(F.length(digits) > 0, digits.try_cast("bigint"))


def all_matches(c, pattern: str) -> Column:
    """Every non-overlapping match of ``pattern``, left to right."""
    return F.regexp_extract_all(_col(c), F.lit(pattern), 0)


def floor_div(a, b) -> Column:
    """Floor division (rounds toward negative infinity), NULL for a zero divisor."""
    return F.floor(F.try_divide(_col(a).cast("double"), _col(b).cast("double"))).cast("bigint")


def split_explode(df, col: str, sep: str, with_position: bool = False):
    """One row per item of delimited text (first normal form); ``pos`` is 0-based when requested."""
    import re
    items = F.split(F.col(col), re.escape(sep), -1)
    if with_position:
        return df.select("*", F.posexplode(items).alias("pos", "item"))
    return df.select("*", F.explode(items).alias("item"))


def map_overlay(base, overlay, remove_keys: list[str] | None = None) -> Column:
    """``base`` without ``remove_keys``, then overlaid by ``overlay`` (overlay wins on shared keys)."""
    b = _col(base)
    drop = F.array(*[F.lit(k) for k in (remove_keys or [])])
    ov = _col(overlay)
    kept = F.map_filter(b, lambda k, v: ~F.array_contains(F.concat(drop, F.map_keys(ov)), k))
    return F.map_concat(kept, ov)


def json_path(c, path: str) -> Column:
    """Value at a JSON path of JSON text, as text; NULL when missing or the text is not JSON."""
    return F.get_json_object(_col(c), path)


def strict_json(c) -> Column:
    """The text as VARIANT if all of it is one JSON value, else NULL.

    The parser ignores what follows the first value, so the text is parsed as
    a member of an object and as the only element of an array.
    """
    held = F.try_parse_json(F.concat(F.lit('{"v":'), _col(c), F.lit("}")))
    listed = F.try_parse_json(F.concat(F.lit("["), _col(c), F.lit("]")))
    alone = F.try_variant_get(listed, "$[0]", "variant").isNotNull() & F.try_variant_get(listed, "$[1]", "variant").isNull()
    return F.when(alone, F.try_variant_get(held, "$.v", "variant"))


def variant_path(c, path: str, sql_type: str) -> Column:
    """Typed value at a path (``$.a.b[0]``) of JSON text parsed as VARIANT; a miss or bad cast is NULL.

    Keys are case-sensitive and array indexes 0-based.
    """
    return F.try_variant_get(strict_json(c), path, sql_type)


def variant_flatten(df, c: str, path: str = "$"):
    """One row per object entry or array element under ``path`` (pos, key, value)."""
    df = df.withColumn("_v", F.try_variant_get(strict_json(c), path, "variant"))
    df.createOrReplaceTempView("_tessera_variant_src")
    return df.sparkSession.sql(
        "SELECT s.*, f.pos, f.key, f.value FROM _tessera_variant_src s, LATERAL variant_explode_outer(s._v) f"
    ).drop("_v")
