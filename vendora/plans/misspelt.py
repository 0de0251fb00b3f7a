"""Customers entered twice with a typing error in the name.

Two names one error apart have a form in common: the name itself or the name without
one of its characters.  Names are therefore joined on those forms, so only names that
nearly agree are ever compared.  A name has about as many forms as characters, so the
forms travel as hashes, without the names; these come in for the names that met.
Namesakes share one entry; customers come in when the pairs of names are known.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.store import Store, conform


def plain_text(column: str) -> Column:
    """Lower case, one space between words, none at the ends."""
    return F.lower(F.trim(F.regexp_replace(column, " +", " ")))


def _forms(state: Column, name: Column) -> Column:
    """Hashes, within the state, of the name and of the name without each of its characters."""
    shorter = F.transform(F.sequence(F.lit(1), F.char_length(name)), lambda i: F.xxhash64(
        state, F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.char_length(name)))))
    return F.array_distinct(F.concat(F.array(F.xxhash64(state, name)), shorter))


def _swapped(a: Column, b: Column) -> Column:
    """Whether two neighbouring characters of ``a`` change places in ``b``."""
    size = F.char_length(a)
    return (size == F.char_length(b)) & (size > 1) & F.exists(
        F.sequence(F.lit(1), F.greatest(size - 1, F.lit(1))),
        lambda i: F.concat(F.substring(a, F.lit(1), i - 1), F.substring(a, i + 1, F.lit(1)),
                           F.substring(a, i, F.lit(1)), F.substring(a, i + 2, size)) == b)


def similar_names(names: DataFrame) -> DataFrame:
    """``(state, name, other)``: different names of one state that are one typing error apart."""
    marked = names.select("state", "name", F.xxhash64("state", "name").alias("mark"))
    keyed = marked.select("mark", F.explode(_forms(F.col("state"), F.col("name"))).alias("form"))
    # Both sides are the same rows under the same names, so Spark shuffles them once.
    met = (keyed.alias("a").join(keyed.alias("b"), F.col("a.form") == F.col("b.form")).where("a.mark < b.mark")
           .select("a.mark", F.col("b.mark").alias("other_mark")).distinct())
    other = marked.select(F.col("state").alias("other_state"), F.col("name").alias("other"),
                          F.col("mark").alias("other_mark"))
    near = (F.levenshtein("name", "other", 1) == 1) | _swapped(F.col("name"), F.col("other"))
    return (met.join(marked, "mark").join(other, "other_mark").where(F.col("state") == F.col("other_state")).where(near)
            .select("state", F.least("name", "other").alias("name"), F.greatest("name", "other").alias("other")))


def find_misspelt_customers(spark: SparkSession, store_dir: str) -> DataFrame:
    """Pairs of customers of one state whose names are equal or one typing error apart."""
    people = (Store(spark, store_dir).customers
              .select("customer_id", plain_text("name").alias("name"), plain_text("state").alias("state"))
              .where("name <> '' AND state <> ''").distinct())
    names = people.select("state", "name").distinct()
    pairs = similar_names(names).withColumn("errors", F.lit(1)).unionByName(
        names.select("state", "name", F.col("name").alias("other"), F.lit(0).alias("errors")))
    first = people.withColumnRenamed("customer_id", "one")
    second = people.select("state", F.col("name").alias("other"), F.col("customer_id").alias("two"))
    found = (first.join(pairs, ["state", "name"]).join(second, ["state", "other"])
             .where((F.col("errors") == 1) & (F.col("one") != F.col("two")) | (F.col("one") < F.col("two"))))
    return conform(found.select(F.least("one", "two").alias("customer_a"), F.greatest("one", "two").alias("customer_b"),
                                "errors"), "customer_a bigint, customer_b bigint, errors int")
