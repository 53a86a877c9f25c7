"""One spelling for each city, whatever case, accents, blanks and typing errors records have."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

#: Shorter names differ by a letter too often to call that an error.
LEAST_CHARACTERS = 6
#: How much more common the right spelling must be.
LEAST_RATIO = 20


def plain_name(name: str) -> str:
    """Lower case, without accents and outer blanks, inner blanks single."""
    letters = unicodedata.normalize("NFD", name.lower())
    return " ".join("".join(c for c in letters if not unicodedata.category(c).startswith("M")).split())


@F.arrow_udf(StringType())
def _plain(names: pa.Array) -> pa.Array:
    return pa.array([None if n is None else plain_name(n) for n in names.to_pylist()], pa.string())


def _corrections(plain: DataFrame) -> DataFrame:
    """Misspelled names with the name that each most likely means.

    Two names that differ by one character become equal when that one is left out of
    either, so names meet only those with a variant in common.
    """
    without = F.transform(F.sequence(F.lit(1), F.length("name")), lambda i: F.concat(
        F.substring("name", F.lit(1), i - 1), F.substring("name", i + 1, F.length("name"))))
    variants = plain.where(F.length("name") >= LEAST_CHARACTERS - 1).withColumn(
        "variant", F.explode(F.array_distinct(F.concat(F.array("name"), without))))
    rare = variants.where(F.length("name") >= LEAST_CHARACTERS)
    common = variants.where(F.col("weight") >= LEAST_RATIO).select("state", "variant", F.col("name").alias("right"), F.col("weight").alias("right_weight"))
    close = (F.col("right_weight") >= LEAST_RATIO * F.col("weight")) & (F.levenshtein("name", "right") == 1)
    best = F.min(F.struct((-F.col("right_weight")).alias("order"), F.col("right").alias("right")))
    return rare.join(common, ["state", "variant"]).where(close).groupBy("state", "name").agg(best["right"].alias("right"))


def city_standard_names(records: DataFrame) -> DataFrame:
    """Each recorded state and city with its standard name and its number of records.

    ``records`` has a row per record with ``state`` and ``city``; rows without either
    are left out. A name is taken for an error of a name at least 20 times as common in
    its state that one typed character leads to, and so on from there.
    """
    spelled = (records.where(F.col("state").isNotNull() & F.col("city").isNotNull()).groupBy("state", "city")
               .agg(F.count("*").alias("records")).withColumn("name", _plain("city")))
    plain = spelled.groupBy("state", "name").agg(F.sum("records").alias("weight"))
    meant = _corrections(plain)
    heaviest, steps = plain.agg(F.max("weight")).first()[0] or 0, 1
    # Each correction leads to a name 20 times as common, which bounds the chain; every round doubles the steps taken.
    while LEAST_RATIO ** (steps + 1) <= heaviest:
        further = meant.select("state", F.col("name").alias("right"), F.col("right").alias("further"))
        meant = meant.join(further, ["state", "right"], "left").select("state", "name", F.coalesce("further", "right").alias("right"))
        steps *= 2
    return spelled.join(meant, ["state", "name"], "left").select("state", "city", F.coalesce("right", "name").alias("standard_city"), "records")
