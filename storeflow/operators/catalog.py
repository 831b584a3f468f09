"""Ragged title-catalogue lines: quarantine, split, type and repair.

Input is one row per physical line of headerless tab-separated catalogue
files (``line``, usually with ``file_name`` and ``line_no``). A good line has
twelve fields. Everything here is a narrow projection or filter over the
lines, so a whole catalogue is cleaned in one pass with no shuffle; only the
top-k and statistics steps aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeflow.functions.columns import strict_int

CATALOG_COLUMNS = [
    "show_id",
    "type",
    "title",
    "director",
    "cast",
    "country",
    "date_added",
    "release_year",
    "rating",
    "duration",
    "listed_in",
    "description",
]
FIELD_COUNT = len(CATALOG_COLUMNS)
INT_FIELDS = {"show_id", "release_year"}

# The content types a catalogue row may carry.
ALLOWED_TYPES = ["Movie", "TV Show"]


def fields(line: Column) -> Column:
    """Tab-separated fields of a line; trailing empty fields are kept."""
    return F.split(line, "\t", -1)


def is_comment(line: Column) -> Column:
    return line.startswith("#")


def comment_lines(lines: DataFrame) -> DataFrame:
    """Lines whose first character is ``#``."""
    return lines.filter(is_comment(F.col("line")))


def content_lines(lines: DataFrame) -> DataFrame:
    """Lines that are neither empty nor comments, with their field count."""
    line = F.col("line")
    return lines.filter((line != "") & ~is_comment(line)).withColumn(
        "field_count", F.size(fields(line)).cast("int")
    )


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Content lines whose field count is not twelve, marked too many or too few."""
    counted = content_lines(lines).filter(F.col("field_count") != FIELD_COUNT)
    position = [c for c in ("file_name", "line_no") if c in lines.columns]
    return counted.select(
        *position,
        "line",
        "field_count",
        F.when(F.col("field_count") > FIELD_COUNT, "too_many").otherwise("too_few").alias("problem"),
    )


def split_fields_keyed(lines: DataFrame) -> DataFrame:
    """Good lines split into the twelve catalogue columns, keeping the line's position.

    ``type`` is the raw field, before any imputation. ``file_name`` and
    ``line_no`` are kept when the input has them.
    """
    good = content_lines(lines).filter(F.col("field_count") == FIELD_COUNT)
    parts = fields(F.col("line"))
    cols = [c for c in ("file_name", "line_no") if c in lines.columns]
    for i, name in enumerate(CATALOG_COLUMNS):
        value = F.get(parts, i)
        cols.append((strict_int(value) if name in INT_FIELDS else value).alias(name))
    return good.select(*cols)


def split_fields(lines: DataFrame) -> DataFrame:
    """Good lines split into the twelve catalogue columns; ``type`` is still raw."""
    return split_fields_keyed(lines).select(*CATALOG_COLUMNS)


def imputed_type(raw_type: Column, duration: Column) -> Column:
    """Keep an allowed type; otherwise a duration in minutes means a movie, else a show."""
    return (
        F.when(raw_type.isin(*ALLOWED_TYPES), raw_type)
        .when(F.coalesce(duration.endswith("min"), F.lit(False)), F.lit("Movie"))
        .otherwise(F.lit("TV Show"))
    )


def clean_catalog(lines: DataFrame) -> DataFrame:
    """Typed catalogue rows from good lines, with the content type imputed."""
    rows = split_fields(lines)
    return rows.withColumn("type", imputed_type(F.col("type"), F.col("duration"))).select(
        *CATALOG_COLUMNS
    )


def invalid_category(lines: DataFrame) -> DataFrame:
    """Good lines whose type is blank or outside the allowed values, before imputation."""
    rows = split_fields(lines)
    return rows.filter(~F.col("type").isin(*ALLOWED_TYPES)).select(
        "show_id",
        F.col("type").alias("raw_type"),
        "duration",
        (F.col("type") == "").alias("blank"),
    )


def name_list(c: Column) -> Column:
    """Comma-separated names, trimmed, empty pieces dropped."""
    return F.filter(F.transform(F.split(c, ","), lambda x: F.trim(x)), lambda x: x != "")


def longest_cast(catalog: DataFrame, k: int = 10) -> DataFrame:
    """Titles with the largest cast, ties kept: ``place`` is one plus the rows ahead.

    The cast size of the k-th row comes from a distributed top-k (each task
    keeps its own k largest). Rows at or above it are then kept where they
    are, and their place comes from a table with one row per distinct size
    at the top (at most k rows), so a large group of tied rows never has to
    meet in one task.
    """
    sized = catalog.select(
        "show_id", "title", F.size(name_list(F.col("cast"))).cast("int").alias("cast_size")
    )
    kth = sized.orderBy(F.col("cast_size").desc()).limit(k).agg(F.min("cast_size")).first()[0]
    if kth is None:
        return sized.withColumn("place", F.lit(None).cast("int")).limit(0)
    top = sized.filter(F.col("cast_size") >= kth)
    sizes = top.groupBy("cast_size").agg(F.count(F.lit(1)).alias("_n"))
    ahead = Window.orderBy(F.col("cast_size").desc()).rowsBetween(Window.unboundedPreceding, -1)
    places = sizes.select(
        "cast_size", (F.lit(1) + F.coalesce(F.sum("_n").over(ahead), F.lit(0))).cast("int").alias("place")
    )
    return top.join(F.broadcast(places), "cast_size").select("show_id", "title", "cast_size", "place")


def split_person_names(catalog: DataFrame) -> DataFrame:
    """One row per director name: first, middle and last name by blank-separated words."""
    named = catalog.select("show_id", F.posexplode(name_list(F.col("director"))).alias("pos", "name"))
    words = F.filter(F.split(F.col("director_name"), " "), lambda x: x != "")
    n = F.size(words)
    return named.select(
        "show_id",
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("name").alias("director_name"),
    ).select(
        "show_id",
        "position",
        "director_name",
        F.get(words, 0).alias("first_name"),
        F.when(n > 2, F.array_join(F.slice(words, 2, n - 2), " ")).alias("middle_name"),
        F.when(n >= 2, F.get(words, n - 1)).alias("last_name"),
    )


# Date formats seen in the catalogue, tried in order: a guard pattern that
# the whole text must match, and the datetime pattern that parses it.
DATE_FORMATS = [
    (r"^[A-Z][a-z]+ [0-9]{1,2}, [0-9]{4}$", "MMMM d, yyyy"),
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "yyyy-MM-dd"),
    (r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$", "dd/MM/yyyy"),
    (r"^[0-9]{2} [A-Z][a-z]{2} [0-9]{4}$", "dd MMM yyyy"),
]


def parse_free_date(c: Column) -> Column:
    """Date of free text: the first listed format whose pattern fits the trimmed text."""
    text = F.trim(c)
    expr = None
    for guard, fmt in DATE_FORMATS:
        parsed = F.to_date(F.try_to_timestamp(text, F.lit(fmt)))
        expr = F.when(text.rlike(guard), parsed) if expr is None else expr.when(text.rlike(guard), parsed)
    return expr


def normalize_dates(catalog: DataFrame) -> DataFrame:
    return catalog.select("show_id", "date_added", parse_free_date(F.col("date_added")).alias("added_on"))
