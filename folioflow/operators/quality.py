"""Data-quality checks on the source tables: quarantines, conflicts and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from folioflow import KEY
from folioflow.functions.text import is_blank
from folioflow.operators.assemble import PDF_MIME
from folioflow.operators.common import distinct_items, guarded_broadcast, is_record_type
from folioflow.session import materialise, write_by_shard


def _item_keys(items: DataFrame) -> DataFrame:
    return items.select(*KEY).distinct()


def _without_repeats(rows: DataFrame) -> DataFrame:
    """The distinct rows. Only rows whose hash occurs again are compared, so long values of others stay in place."""
    hashed = rows.withColumn("row_hash", F.xxhash64(*rows.columns))
    again = materialise(
        hashed.groupBy("row_hash").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("row_hash"), "repeated-rows"
    )
    single = hashed.join(again, "row_hash", "left_anti").select(rows.columns)
    return single.unionByName(hashed.join(again, "row_hash", "left_semi").select(rows.columns).distinct())


def split_orphan_fields(fields: DataFrame, items: DataFrame, deletions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantined) attribute rows; quarantined rows have no item row in their shard."""
    rows = _without_repeats(fields)
    # Items are matched by their keys alone. Few keys are missing as a rule, and then no value moves for them.
    missing = materialise(fields.select(*KEY).distinct().join(_item_keys(items), KEY, "left_anti"), "missing-items")
    # A row without a key has no item either.
    clean = rows.filter(F.col("shard_id").isNotNull() & F.col("item_id").isNotNull()).join(missing, KEY, "left_anti")
    deleted = deletions.select(*KEY).distinct().withColumn("logged_deleted", F.lit(True))
    found = [F.col(f"r.{k}").eqNullSafe(F.col(f"m.{k}")) for k in KEY]
    orphans = rows.alias("r").join(missing.alias("m"), found, "left_semi").join(deleted, KEY, "left").select(
        "shard_id", "item_id", "field_id", "value",
        F.coalesce("logged_deleted", F.lit(False)).alias("logged_deleted"),
    )
    return clean, orphans


def orphan_field_rows(fields: DataFrame, items: DataFrame, deletions: DataFrame) -> DataFrame:
    return split_orphan_fields(fields, items, deletions)[1]


def split_dangling_links(links: DataFrame, creators: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantined) authorship links; quarantined ones name a creator missing in the shard."""
    rows = links.distinct()
    keys = creators.select("shard_id", "creator_id").distinct()
    on = ["shard_id", "creator_id"]
    return rows.join(keys, on, "left_semi"), rows.join(keys, on, "left_anti")


def dangling_creator_links(links: DataFrame, creators: DataFrame) -> DataFrame:
    return split_dangling_links(links, creators)[1].select(
        "shard_id", "item_id", "creator_id", "creator_type_id", "order_index"
    )


def write_split(clean: DataFrame, quarantined: DataFrame, path: str) -> DataFrame:
    """Write clean rows to ``path/clean`` and quarantined rows to ``path/quarantine``; returns the latter."""
    write_by_shard(clean, f"{path}/clean")
    return write_by_shard(quarantined, f"{path}/quarantine")


def orphan_attachments(attachments: DataFrame, items: DataFrame) -> DataFrame:
    """Attachments that cannot reach a document, with the reason flags."""
    keys = _item_keys(items)
    parents = keys.select("shard_id", F.col("item_id").alias("source_item_id"), F.lit(True).alias("parent_found"))
    own = keys.withColumn("own_found", F.lit(True))
    flagged = attachments.join(parents, ["shard_id", "source_item_id"], "left").join(own, KEY, "left")
    out = flagged.select(
        "shard_id",
        "item_id",
        "source_item_id",
        F.col("source_item_id").isNull().alias("no_parent"),
        (F.col("source_item_id").isNotNull() & F.col("parent_found").isNull()).alias("missing_parent"),
        F.col("own_found").isNull().alias("no_item_row"),
    )
    return out.filter(F.col("no_parent") | F.col("missing_parent") | F.col("no_item_row"))


def conflicting_field_values(fields: DataFrame) -> DataFrame:
    """(item, field) keys with two or more distinct non-NULL values, and the value assembly picks."""
    agg = fields.groupBy(*KEY, "field_id").agg(
        F.count_distinct("value").alias("n_values"),
        F.count(F.lit(1)).alias("n_rows"),
        F.max("value").alias("chosen"),
    )
    return agg.filter(F.col("n_values") >= 2)


def author_order_conflicts(links: DataFrame) -> DataFrame:
    """(item, order_index) positions held by two or more distinct links."""
    agg = links.distinct().groupBy(*KEY, "order_index").agg(
        F.count(F.lit(1)).alias("n_links"),
        F.array_sort(F.collect_list("creator_id")).alias("creator_ids"),
    )
    return agg.filter(F.col("n_links") >= 2)


def field_value_profile(fields: DataFrame) -> DataFrame:
    """Per field: rows, items, missing, empty and blank values, distinct values, lengths."""
    v = F.col("value")
    return fields.groupBy("field_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("shard_id", "item_id").alias("n_items"),
        F.count_if(v.isNull()).alias("n_null"),
        F.count_if(v == F.lit("")).alias("n_empty"),
        F.count_if((v != F.lit("")) & is_blank(v)).alias("n_blank"),
        F.count_distinct(v).alias("n_distinct"),
        F.max(F.char_length(v)).alias("max_chars"),
        F.avg(F.char_length(v)).alias("avg_chars"),
    )


def attachment_mime_mix(attachments: DataFrame) -> DataFrame:
    """Attachments per shard and raw MIME type, with hash and parent presence."""
    h = F.col("storage_hash")
    return attachments.groupBy("shard_id", "mime_type").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(h.isNotNull() & (h != F.lit(""))).alias("n_with_hash"),
        F.count_if(h == F.lit("")).alias("n_empty_hash"),
        F.count_if(F.col("source_item_id").isNull()).alias("n_no_parent"),
    ).withColumn("counts_as_pdf", F.coalesce(F.col("mime_type") == F.lit(PDF_MIME), F.lit(False)))


def creator_role_breakdown(links: DataFrame, creators: DataFrame) -> DataFrame:
    """Authorship links per shard and creator role, with dangling and unusable counts."""
    names = creators.select(
        "shard_id", "creator_id",
        (F.col("first_name").isNotNull() & F.col("last_name").isNotNull()).alias("usable"),
    ).dropDuplicates(["shard_id", "creator_id"])
    j = links.distinct().join(names, ["shard_id", "creator_id"], "left")
    return j.groupBy("shard_id", "creator_type_id").agg(
        F.count(F.lit(1)).alias("n_links"),
        F.count_distinct("item_id").alias("n_items"),
        F.count_if(F.col("usable").isNull()).alias("n_dangling"),
        F.count_if(~F.col("usable")).alias("n_unusable"),
    )


def deletion_log_delay(deletions: DataFrame) -> DataFrame:
    """Per shard: how late deletions reach the log, in whole seconds."""
    micros = F.timestamp_diff("MICROSECOND", F.col("deleted_at"), F.col("logged_at"))
    d = deletions.distinct().withColumn("delay_s", F.floor(micros / F.lit(1_000_000)).cast("long"))
    per_item = d.groupBy("shard_id", "item_id").agg(F.count(F.lit(1)).alias("rows"))
    repeated = per_item.groupBy("shard_id").agg(F.count_if(F.col("rows") > 1).alias("n_repeated_items"))
    stats = d.groupBy("shard_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.max("delay_s").alias("max_delay_s"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY delay_s)").cast("long").alias("median_delay_s"),
        F.count_if(F.col("delay_s") > 86_400).alias("n_over_1d"),
    )
    return stats.join(repeated, "shard_id")


def shard_size_report(lib) -> DataFrame:
    """Per catalog shard: distinct rows of each source table and its share of all items."""
    items = lib.items.distinct()

    def per_shard(df: DataFrame, name: str, cond=None) -> DataFrame:
        agg = F.count(F.lit(1)) if cond is None else F.count_if(cond)
        return df.groupBy("shard_id").agg(agg.alias(name))

    catalog = guarded_broadcast(lib.catalog.select("shard_id", "state"))
    counts = [
        per_shard(items, "n_items"),
        per_shard(items, "n_records", is_record_type()),
        per_shard(lib.fields.distinct(), "n_field_rows"),
        per_shard(lib.creators.distinct(), "n_creators"),
        per_shard(lib.links.distinct(), "n_links"),
        per_shard(lib.attachments.distinct(), "n_attachments"),
    ]
    out = catalog
    for c in counts:
        out = out.join(c, "shard_id", "left")
    names = ["n_items", "n_records", "n_field_rows", "n_creators", "n_links", "n_attachments"]
    out = out.select("shard_id", "state", *[F.coalesce(F.col(n), F.lit(0)).cast("long").alias(n) for n in names])
    # One row per catalog shard: the total over this small table is cheap.
    total = F.sum("n_items").over(Window.partitionBy())
    return out.withColumn("share_of_items", F.col("n_items") / total)


def item_type_mix(items: DataFrame) -> DataFrame:
    """Items per shard and type (NULL type its own group), with timeless items and newest time."""
    return distinct_items(items).groupBy("shard_id", "item_type_id").agg(
        F.count(F.lit(1)).alias("n_items"),
        F.count_if(F.col("modified_at").isNull()).alias("n_no_time"),
        F.max("modified_at").alias("newest"),
    )


def daily_change_activity(items: DataFrame) -> DataFrame:
    """Distinct items changed per shard and day, with trailing seven-day and running totals."""
    daily = (
        items.filter(F.col("modified_at").isNotNull())
        .select("shard_id", "item_id", F.to_date("modified_at").alias("day"))
        .groupBy("shard_id", "day")
        .agg(F.count_distinct("item_id").alias("n_changed"))
        .withColumn("day_no", F.unix_date("day"))
    )
    by_day = Window.partitionBy("shard_id").orderBy("day_no")
    return daily.select(
        "shard_id",
        "day",
        "n_changed",
        F.sum("n_changed").over(by_day.rangeBetween(-6, 0)).alias("n_7d"),
        F.sum("n_changed").over(by_day.rowsBetween(Window.unboundedPreceding, 0)).alias("n_cumulative"),
    )
