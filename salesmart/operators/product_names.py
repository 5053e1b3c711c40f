"""Products that carry the same or a slightly misspelt name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.operators.components import connected_components, name_components
from salesmart.storage import Workspace


def compared_name(name: Column | str) -> Column:
    """A name in lower case, without outer spaces and with single inner ones."""
    return F.lower(F.trim(F.regexp_replace(name, " +", " ")))


def _spellings(name: Column) -> Column:
    """Texts that two names share exactly if they are one edit apart.

    Names that differ in one character agree once it is left out at the same
    place, and names with two neighbours swapped agree once these are sorted.
    """
    places = F.sequence(F.lit(1), F.char_length(name))

    def without(i: Column) -> Column:
        rest = F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.char_length(name)))
        return F.struct(F.lit("replaced").alias("edit"), i.alias("place"), rest.alias("rest"))

    def ordered(i: Column) -> Column:
        pair = F.array_join(F.sort_array(F.array(F.substring(name, i, F.lit(1)), F.substring(name, i + 1, F.lit(1)))), "")
        rest = F.concat(F.substring(name, F.lit(1), i - 1), pair, F.substring(name, i + 2, F.char_length(name)))
        return F.struct(F.lit("swapped").alias("edit"), i.alias("place"), rest.alias("rest"))

    return F.concat(F.transform(places, without), F.transform(places, ordered))


def same_product_names(products: DataFrame) -> DataFrame:
    """Group product ids that carry the same or a slightly misspelt name.

    Names are alike if they are equal or one edit apart (a character inserted, removed
    or replaced, or two neighbours swapped) and hold the same digits in the
    same order, as digits give sizes.  Alike names are found by equality of texts made from them, so
    no pairs of names are tried.  Returns ``product_id``, ``group_id`` (the group's first
    product) and the product's ``names``, for products that are in a group of two or more.
    """
    work = Workspace(products.sparkSession, "product-names")
    named = products.select("product_id", compared_name("product_name").alias("name"))
    named = work.store(named.where("product_id is not null and name <> ''").distinct(), "products")
    distinct = named.groupBy("name").agg(F.min("product_id").alias("first_id"), F.count("*").alias("copies"))
    names = work.store(distinct.withColumn("node", F.monotonically_increasing_id()), "names")

    digits = F.regexp_replace("name", "[^0-9]", "").alias("digits")
    spelt = names.select("node", digits, F.explode(_spellings(F.col("name"))).alias("s")).select("node", "digits", "s.*")
    # Names that share a spelling differ in one character at most, so these groups stay small.
    alike = spelt.groupBy("digits", "edit", "place", "rest").agg(F.min("node").alias("a"), F.collect_set("node").alias("others"))
    alike = alike.where(F.size("others") > 1).select("a", F.explode("others").alias("b"))
    whole = names.select(F.col("node").alias("a"), digits, F.col("name").alias("rest"))
    shorter = spelt.where("edit = 'replaced'").join(whole, ["digits", "rest"]).select("a", F.col("node").alias("b"))
    nodes = named.join(names, "name").select("product_id", "name", "node")
    nodes = work.store(nodes, "nodes")
    owners = nodes.groupBy("product_id").agg(F.min("node").alias("a"))
    owned = nodes.join(owners, "product_id").select("a", F.col("node").alias("b"))
    labels = connected_components(alike.unionByName(shorter).unionByName(owned), work)
    groups = name_components(names.select("node", "first_id", "copies"), labels, work)
    found = nodes.join(groups, "node").groupBy("product_id").agg(
        F.min("component_id").alias("group_id"), F.sort_array(F.collect_set("name")).alias("names")
    )
    found = work.store(found, "found")
    shared = found.where("product_id <> group_id").select("group_id").distinct()
    return found.join(shared, "group_id", "left_semi").select("product_id", "group_id", "names")
