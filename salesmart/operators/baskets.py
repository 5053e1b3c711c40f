"""Baskets: products bought together, and baskets posted twice."""

from __future__ import annotations

from fractions import Fraction
from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.measures import MONEY_DECIMAL
from salesmart.storage import Workspace


def market_basket_rules(fct: DataFrame, min_support: float = 0.001) -> DataFrame:
    """Products often bought together, as rules with support, confidence and lift.

    A basket is the set of products of one transaction; returns and lines without
    a transaction or product don't count.  A set of products is frequent if at
    least ``min_support`` of all baskets hold it, compared exactly.  Each
    frequent set of two or more gives one rule for each of its products as
    consequent: ``antecedent`` (the others, sorted), ``consequent``, ``transactions``,
    ``support``, ``confidence`` and ``lift``.  No basket gives no rule.
    """
    sold = fct.where("quantity > 0 and transaction_id is not null and product_id is not null")
    baskets = sold.groupBy("transaction_id").agg(F.sort_array(F.collect_set("product_id")).alias("items"))
    baskets = Workspace(fct.sparkSession, "baskets").store(baskets.select("items"), "baskets")
    total = baskets.count()
    least = max(1, ceil(Fraction(str(min_support)) * total))
    # The miner rounds its share up to whole baskets; half a basket less is safe from rounding.
    mined = FPGrowth(itemsCol="items", minSupport=(least - 0.5) / max(total, 1)).fit(baskets).freqItemsets
    sets = mined.select(F.sort_array("items").alias("items"), F.col("freq").alias("transactions"))
    rules = sets.where(F.size("items") > 1).select("items", "transactions", F.explode("items").alias("consequent"))
    rules = rules.withColumn("antecedent", F.array_remove("items", F.col("consequent")))
    given = sets.select(F.col("items").alias("antecedent"), F.col("transactions").alias("given"))
    single = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("consequent"), F.col("transactions").alias("alone"))
    confidence = F.col("transactions") / F.col("given")
    return rules.join(given, "antecedent").join(single, "consequent").select(
        "antecedent",
        "consequent",
        "transactions",
        (F.col("transactions") / total).alias("support"),
        confidence.alias("confidence"),
        (confidence / (F.col("alone") / total)).alias("lift"),
    )


def reposted_baskets(fct: DataFrame) -> DataFrame:
    """Baskets that a store posted again under another transaction id.

    Baskets are equal if store, date and the set of their lines (product, quantity
    and amount) are equal.  Each set is reduced to a fingerprint of 128 bits that does not
    depend on the order of lines, so no basket is gathered in one row.  Returns for
    each group of equal baskets its ``store_id``, ``date``, ``transaction_ids``,
    and one basket's number of ``lines`` and ``amount``.
    """
    line = [F.col("product_id"), F.col("quantity"), F.col("total_amount")]
    line += [c.isNull() for c in line]  # a missing value is not the same as a zero
    store = F.upper(F.trim("store_id"))
    baskets = fct.where("transaction_id is not null").groupBy("transaction_id").agg(
        F.max(F.when(store != "", store)).alias("store_id"),
        F.max("transaction_date").alias("date"),
        F.count("*").alias("lines"),
        F.bit_xor(F.xxhash64(F.lit(1), *line)).alias("_first"),
        F.bit_xor(F.xxhash64(F.lit(2), *line)).alias("_second"),
        F.round(F.sum(F.col("total_amount").cast(MONEY_DECIMAL)), 2).cast("double").alias("amount"),
    )
    groups = baskets.where("store_id is not null and date is not null").groupBy("store_id", "date", "lines", "_first", "_second")
    groups = groups.agg(F.sort_array(F.collect_list("transaction_id")).alias("transaction_ids"), F.min("amount").alias("amount"))
    return groups.where(F.size("transaction_ids") > 1).select("store_id", "date", "transaction_ids", "lines", "amount")
