"""Load new catalogue items and corrections from manually entered text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, min_by, struct, when

from duedesk.operators.constraints import (
    convert_text,
    exceeds_width,
    has_missing_required,
)
from duedesk.operators.joins import join_lookups, union_all
from duedesk.plans.changes.ledger import (
    ACCEPTED,
    OutcomeLog,
    append_accepted,
    is_accepted,
)
from duedesk.schemas import CATALOGUE, INTAKE
from duedesk.sources.scratch import materialise
from duedesk.sources.store import Store

NEW_ITEM_LOG = OutcomeLog("new_item", "intake_id")
CORRECTION_LOG = OutcomeLog("item_correction", "intake_id")

_DETAIL_COLUMNS = CATALOGUE.columns[1:]


def validate_intake(intake: DataFrame) -> DataFrame:
    """Add each row's ``outcome`` and a ``typed`` struct of its values cast to the catalogue schema."""
    outcome = (
        when(has_missing_required(INTAKE), "missing")
        .when(isnotnull("failed_columns"), "bad_value")
        .when(exceeds_width(INTAKE), "too_long")
        .otherwise(ACCEPTED)
    )
    return convert_text(intake, CATALOGUE).withColumn("outcome", outcome)


def load_new_items(store: Store, intake: DataFrame) -> None:
    """Append valid rows that have no ``item_id``. Duplicate titles or ISBNs are treated as separate copies."""
    requests = NEW_ITEM_LOG.new_calls(store, intake.filter(isnull("item_id")))
    if requests is None:
        return
    validated = materialise(validate_intake(requests))
    typed_columns = (
        when(is_accepted(), col("typed")[name]).alias(name)
        for name in _DETAIL_COLUMNS[1:]
    )
    items = validated.select("intake_id", "outcome", "item_title", *typed_columns)
    keyed = append_accepted(store, CATALOGUE, items, "intake_id")
    NEW_ITEM_LOG.record(
        store,
        keyed.select(
            "intake_id",
            "outcome",
            "item_id",
            "item_title",
            "year_of_publication",
            "added_date",
        ),
    )
    NEW_ITEM_LOG.refuse(store, validated.filter(~is_accepted()), INTAKE.columns)


def apply_item_corrections(store: Store, intake: DataFrame) -> None:
    """Overwrite each item with its latest valid correction by ``intake_id``, regardless of arrival order."""
    requests = CORRECTION_LOG.new_calls(store, intake.filter(isnotnull("item_id")))
    if requests is None:
        return
    stored = store.read(CATALOGUE).select(
        "item_id", struct(*CATALOGUE.columns).alias("stored")
    )
    outcome = when(is_accepted() & isnull("stored"), "unknown_item").otherwise(
        col("outcome")
    )
    validated = materialise(
        join_lookups(validate_intake(requests), stored).withColumn("outcome", outcome)
    )
    latest_requests = (
        validated.filter(is_accepted())
        .groupBy("item_id")
        .agg(F.max("intake_id").alias("intake_id"))
    )
    effective = CORRECTION_LOG.not_overtaken(
        store, latest_requests, "item_id", is_accepted()
    )
    flagged = validated.join(
        effective.select("intake_id", lit(True).alias("decides")), "intake_id", "left"
    )
    should_update = col("decides") & (col("typed") != col("stored"))
    store.upsert(CATALOGUE, flagged.filter(should_update).select("typed.*"), "item_id")
    replaced = when(should_update, col("stored")).alias("replaced")
    CORRECTION_LOG.record(
        store, flagged.select("intake_id", "outcome", "item_id", replaced)
    )
    CORRECTION_LOG.refuse(store, validated.filter(~is_accepted()), INTAKE.columns)


def typed_load(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Cast raw catalogue text to the declared types and report the columns that fail to cast.

    Publishes successfully cast rows as ``typed_intake`` and the rest, with their original text, as
    ``rejected_intake``. The catalogue is not modified.
    """
    store = Store(spark, data_dir, store_dir)
    converted = materialise(
        convert_text(store.read(INTAKE).dropDuplicates(["intake_id"]), CATALOGUE)
    )
    failed = isnotnull("failed_columns")
    store.replace(
        "typed_intake",
        converted.filter(~failed).select(
            "intake_id", "entered_at", "received_at", "typed.*"
        ),
    )
    store.replace("rejected_intake", converted.filter(failed).drop("typed"))
    store.publish()
    return converted.select(
        "intake_id",
        "typed.year_of_publication",
        "typed.added_date",
        "typed.lost_or_removed_date",
        "failed_columns",
    )


def append_rows(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load new catalogue items from raw text: cast, validate, assign sequential keys and append."""
    store = Store(spark, data_dir, store_dir)
    load_new_items(store, store.read(INTAKE))
    store.publish()
    return store.read(NEW_ITEM_LOG.outcomes)


def merge_catalogue_updates(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Upsert the catalogue: apply corrections, losses and removals to stored items and insert new ones."""
    store = Store(spark, data_dir, store_dir)
    intake = store.read(INTAKE)
    # Apply corrections first so that a mistyped key cannot match an item inserted by this run.
    apply_item_corrections(store, intake)
    load_new_items(store, intake)
    store.publish()

    inserted = (
        store.read(NEW_ITEM_LOG.outcomes)
        .filter(is_accepted())
        .select("item_id", lit(True).alias("is_new"))
    )
    corrected = store.read(CORRECTION_LOG.outcomes).filter(isnotnull("replaced"))
    affected_items = (
        union_all([inserted, corrected])
        .groupBy("item_id")
        .agg(
            F.max("is_new").alias("is_new"),
            min_by("replaced", "intake_id").alias("original"),
        )
    )
    has_changed = col("original") != struct(*CATALOGUE.columns)
    action = (
        when(col("is_new"), "inserted")
        .when(has_changed, "updated")
        .otherwise("unchanged")
    )
    merged = store.read(CATALOGUE).join(affected_items, "item_id", "left")
    return merged.select(*CATALOGUE.columns, action.alias("merge_action"))
