"""Which fields of a record imply others, as an ISBN should imply one title.

Equal values put records into classes. A field implies another if no class holds two values of the
other one. Classes of two fields refine those of either, and a class of one record can break no rule, so
values that occur once are dropped at each step and only what is left is combined further.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folioflow import KEY
from folioflow.session import materialise

RULE = ["field_a", "field_b", "implied_field"]


def field_values(fields: DataFrame, records: DataFrame) -> DataFrame:
    """One value for each record and field, the greatest in binary order; NULL and '' are no values."""
    filled = fields.filter(F.col("value").isNotNull() & (F.col("value") != ""))
    return filled.join(records.select(*KEY), KEY, "left_semi").groupBy(*KEY, "field_id").agg(F.max("value").alias("value"))


def _shared(classes: DataFrame, *key: str) -> DataFrame:
    """Rows whose class holds other records too."""
    again = classes.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    return classes.join(again, list(key), "left_semi")


def _classes(values: DataFrame) -> DataFrame:
    """Classes of more than one record by one field (twice the same) or two: record, fields and digest."""
    one = _shared(values.select(*KEY, "field_id", F.md5("value").alias("digest")), "field_id", "digest")
    each = one.groupBy(*KEY).agg(F.array_sort(F.collect_list(F.struct("field_id", "digest"))).alias("f"))
    pairs = F.flatten(F.transform("f", lambda a: F.transform(
        F.filter("f", lambda b: b["field_id"] > a["field_id"]),
        lambda b: F.struct(a["field_id"].alias("field_a"), b["field_id"].alias("field_b"), F.md5(F.concat(a["digest"], b["digest"])).alias("digest")),
    )))
    two = _shared(each.select(*KEY, F.explode(pairs).alias("p")).select(*KEY, "p.*"), "field_a", "field_b", "digest")
    return one.select(*KEY, F.col("field_id").alias("field_a"), F.col("field_id").alias("field_b"), "digest").unionByName(two)


def _rule_sizes(values: DataFrame) -> DataFrame:
    """For every rule, how many records have all its fields. Records with the same fields count together."""
    alike = (
        values.groupBy(*KEY).agg(F.array_sort(F.collect_list("field_id")).alias("f")).groupBy("f").agg(F.count(F.lit(1)).alias("n"))
    )
    for column in RULE:
        alike = alike.withColumn(column, F.explode("f"))
    rules = alike.filter("field_a <= field_b and implied_field not in (field_a, field_b)")
    return rules.groupBy(*RULE).agg(F.sum("n").alias("n_items"))


def field_dependencies(values: DataFrame) -> DataFrame:
    """Test every rule 'equal values in field_a and field_b mean equal values in implied_field'.

    Returns a row for each rule whose fields occur together: n_items (records with all its fields),
    n_tested (those that share their implying values with another of them) and n_exceptions (the fewest
    of these to leave out so that the rule holds). ``field_a`` = ``field_b`` stands for a single field.
    """
    values = materialise(values, "field-values")
    implied = values.select(*KEY, F.struct(F.col("field_id").alias("implied_field"), F.md5("value").alias("value")).alias("v"))
    others = implied.groupBy(*KEY).agg(F.collect_list("v").alias("others"))
    tested = (
        _classes(values).join(others, KEY)
        .select("field_a", "field_b", "digest", F.explode("others").alias("o"))
        .select("field_a", "field_b", "digest", "o.*").filter("implied_field not in (field_a, field_b)")
        .groupBy(*RULE, "digest", "value").agg(F.count(F.lit(1)).alias("n"))
        .groupBy(*RULE, "digest").agg(F.sum("n").alias("n"), F.max("n").alias("most")).filter("n > 1")
        .groupBy(*RULE).agg(F.sum("n").alias("n_tested"), F.sum(F.col("n") - F.col("most")).alias("n_exceptions"))
    )
    return _rule_sizes(values).join(tested, RULE, "left").na.fill(0, ["n_tested", "n_exceptions"])


def rule_exceptions(values: DataFrame, field_a: int, field_b: int, implied_field: int) -> DataFrame:
    """Records that break a rule: those without the most frequent implied value (on ties the smallest)
    among the records that share their implying values. Returns the key, ``value`` and ``expected``."""
    wide = values.filter(F.col("field_id").isin(field_a, field_b, implied_field)).groupBy(*KEY).agg(
        *(F.max(F.when(F.col("field_id") == f, F.col("value"))).alias(name) for name, f in (("a", field_a), ("b", field_b), ("value", implied_field)))
    ).dropna()
    counted = wide.groupBy("a", "b", "value").agg(F.count(F.lit(1)).alias("n"))
    usual = counted.groupBy("a", "b").agg(F.min(F.struct(-F.col("n"), "value")).getField("value").alias("expected"))
    return wide.join(usual, ["a", "b"]).filter("value != expected").select(*KEY, "value", "expected")
