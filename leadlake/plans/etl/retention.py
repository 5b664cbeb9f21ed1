"""Data retention: purge people who have been inactive since a cutoff from the stored tables."""

from collections.abc import Mapping, Sequence
from datetime import datetime, timezone
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from leadlake.functions.answers import QUESTION_REFS
from leadlake.functions.text import normalize_text
from leadlake.operators.gold import build_leads
from leadlake.operators.joins import (
    SemiJoinFilter,
    build_semi_join_filter,
    lookup_join,
    bloom_semi_join,
)
from leadlake.plans.inputs import load_bookings, load_silver
from leadlake.session import run_concurrently
from leadlake.sources.files import list_names, publish_text, read_text
from leadlake.sources.scratch import (
    release_staged,
    new_scratch_folder,
    staged,
    temporary_folder,
)
from leadlake.sources.tables import publish_parquet

ANSWERS = "form_answers"
SUBMISSIONS = "form_submissions"
BOOKINGS = "call_bookings"
LEADS = "leads"

# Tables that hold personal data, mapped to the id column that links each row to a person.
RECORD_ID_COLUMNS = {
    ANSWERS: "landing_id",
    SUBMISSIONS: "landing_id",
    BOOKINGS: "booking_id",
    LEADS: "landing_id",
}

AUDIT_TABLE = "purge_account"

RETENTION_CUTOFF = datetime(2025, 6, 1, tzinfo=timezone.utc)


def parse_cutoff(text: str) -> datetime:
    """Parse an ISO date or timestamp, assuming UTC unless it specifies an offset."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)


def purge(
    spark: SparkSession, cutoff: datetime, stored_dir: str, purged_dir: str
) -> DataFrame:
    """Write the four stored tables without inactive people, and return the audit table.

    Both folders hold each table as ``<name>.parquet``. Purged rows are never written under
    ``purged_dir``, and the audit table stored there has ids but no contact data. ``stored_dir`` is
    not modified: erasure is only complete once its owner replaces it with the new folder.

    Each table is published atomically, and rerunning after an interruption writes the missing ones.
    An output folder that holds unrelated tables, or those of a different cutoff, is rejected.
    """
    _claim_output_folder(
        spark,
        purged_dir,
        f"{stored_dir} since {cutoff.astimezone(timezone.utc).isoformat()}",
    )
    existing_names = list_names(spark, purged_dir)
    audit_path = f"{purged_dir}/{AUDIT_TABLE}.parquet"
    if f"{AUDIT_TABLE}.parquet" not in existing_names:
        tables = _read_tables(spark, stored_dir)
        with staged(_summarize_records(tables)) as records, staged(
            _with_person_last_activity(records)
        ) as before:
            flagged_records = before.withColumn(
                "stays", F.col("last_active_at") >= cutoff
            )
            missing_tables = {
                name: tables[name]
                for name in tables
                if f"{name}.parquet" not in existing_names
            }
            _write_retained_rows(flagged_records, missing_tables, purged_dir)
            publish_parquet(
                _build_purge_audit(before, _read_tables(spark, purged_dir)), audit_path
            )
    return spark.read.parquet(audit_path)


def _claim_output_folder(spark: SparkSession, folder: str, label: str) -> None:
    marker_path = f"{folder}/_purge"
    has_tables = any(name.endswith(".parquet") for name in list_names(spark, folder))
    if not has_tables and read_text(spark, marker_path) is None:
        publish_text(spark, marker_path, label)
    if read_text(spark, marker_path) != label:
        raise FileExistsError(f"{folder} is in use. Give this purge a new folder.")


def _read_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {
        name: spark.read.parquet(f"{folder}/{name}.parquet")
        for name in RECORD_ID_COLUMNS
    }


def _record_id(name: str) -> Column:
    return F.col(RECORD_ID_COLUMNS[name]).cast("string").alias("record_id")


def _summarize_records(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each landing id and booking with its ``person``, own last activity and row counts.

    Only minima, maxima and sums are used, so partial aggregation collapses a replayed id's rows
    before the shuffle.
    """

    def select_landing_rows(name: str, column: Column) -> DataFrame:
        return tables[name].select(_record_id(name), F.lit(1).alias(name), column)

    email = F.when(
        F.col("question_ref") == QUESTION_REFS["email"], F.col("answer_value")
    )
    active_at = F.greatest("landed_at_ts", "submitted_at_ts").alias("active_at")
    landings = (
        select_landing_rows(ANSWERS, email.alias("email"))
        .unionByName(
            select_landing_rows(SUBMISSIONS, active_at), allowMissingColumns=True
        )
        .unionByName(select_landing_rows(LEADS, active_at), allowMissingColumns=True)
        .groupBy("record_id")
        .agg(
            F.min("email").alias("email"),
            F.max("active_at").alias("active_at"),
            *(F.sum(name).alias(name) for name in (ANSWERS, SUBMISSIONS, LEADS)),
        )
    )
    changes_by_booking = tables[BOOKINGS].groupBy(_record_id(BOOKINGS))
    bookings = changes_by_booking.agg(
        F.max_by("invitee_email", "updated_at").alias("email"),
        F.max("updated_at").alias("active_at"),
        F.count("*").alias(BOOKINGS),
    )
    has_id = F.isnotnull("record_id")
    return landings.unionByName(bookings, allowMissingColumns=True).select(
        "record_id",
        F.when(has_id, normalize_text("email")).alias("person"),
        F.when(has_id, F.col("active_at")).alias("active_at"),
        *RECORD_ID_COLUMNS,
    )


def _with_person_last_activity(records: DataFrame) -> DataFrame:
    """Return each landing id and booking with its person's last activity and its row counts."""
    person_activity = records.groupBy("person").agg(F.max("active_at").alias("latest"))
    return lookup_join(
        records, person_activity, ["person"], spread_by=["record_id"]
    ).select(
        "record_id",
        F.coalesce("latest", "active_at").alias("last_active_at"),
        *RECORD_ID_COLUMNS,
    )


def _write_retained_rows(
    flagged_records: DataFrame, tables: Mapping[str, DataFrame], folder: str
) -> None:
    """Publish the retained rows. Tables with the same id column share one semi-join filter."""
    spark = flagged_records.sparkSession
    key_fields = {
        name: table.schema[RECORD_ID_COLUMNS[name]] for name, table in tables.items()
    }

    def write_table(name: str, join_filter: SemiJoinFilter | None) -> None:
        publish_parquet(
            _filter_retained_rows(flagged_records, name, tables[name], join_filter),
            f"{folder}/{name}.parquet",
        )

    def write_tables_for_key(key: StructField) -> None:
        table_names = [name for name in tables if key_fields[name] == key]
        join_filter = build_semi_join_filter(
            _get_retention_flags(flagged_records, table_names, key), key.name
        )
        try:
            run_concurrently(
                spark,
                *(partial(write_table, name, join_filter) for name in table_names),
            )
        finally:
            if join_filter:
                release_staged(join_filter.filters, join_filter.mistaken)

    run_concurrently(
        spark, *(partial(write_tables_for_key, key) for key in set(key_fields.values()))
    )


def _get_retention_flags(
    flagged_records: DataFrame, table_names: Sequence[str], key: StructField
) -> DataFrame:
    """Return these tables' ids, cast to their stored type, with row counts and the ``stays`` flag."""
    return flagged_records.filter(
        reduce(or_, (F.col(name) > 0 for name in table_names))
    ).select(
        F.col("record_id").try_cast(key.dataType).alias(key.name), *table_names, "stays"
    )


def _filter_retained_rows(
    flagged_records: DataFrame,
    name: str,
    table: DataFrame,
    join_filter: SemiJoinFilter | None,
) -> DataFrame:
    """Filter the table to rows whose id has the ``stays`` flag set, leaving the rows unchanged."""
    key = RECORD_ID_COLUMNS[name]
    retention_flags = _get_retention_flags(
        flagged_records, [name], table.schema[key]
    ).withColumnRenamed(name, "count")
    return bloom_semi_join(table, retention_flags, key, join_filter)


def _build_purge_audit(
    before: DataFrame, purged_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Build one audit row per table and id, with ``rows_after`` counted from the written output.

    Each id is shuffled once with the counts for all its tables, then unpivoted to a row per table.
    """
    key = ["is_booking", "record_id"]
    id_dfs = (
        df.select(F.lit(name == BOOKINGS), _record_id(name), F.lit(name)).toDF(
            *key, "table_name"
        )
        for name, df in purged_tables.items()
    )
    count_exprs = (
        F.count_if(F.col("table_name") == name).alias(f"{name}_after")
        for name in purged_tables
    )
    after = reduce(DataFrame.union, id_dfs).groupBy(*key).agg(*count_exprs)
    stack_args = ", ".join(
        f"'{name}', {name}, coalesce({name}_after, 0)" for name in purged_tables
    )
    return (
        before.withColumn("is_booking", F.isnotnull(BOOKINGS))
        .join(after, key, "left")
        .selectExpr(
            "*",
            f"stack({len(purged_tables)}, {stack_args}) AS (table_name, rows_before, rows_after)",
        )
        .filter("rows_before > 0")
        .select(
            "table_name", "record_id", "last_active_at", "rows_before", "rows_after"
        )
    )


def store_tables(spark: SparkSession, data_dir: str, stored_dir: str) -> None:
    """Copy the fact tables and bookings to a new folder, and add the lead table built from them."""
    silver = load_silver(spark, data_dir)
    tables = {
        ANSWERS: silver.answers,
        SUBMISSIONS: silver.submissions,
        BOOKINGS: load_bookings(spark, data_dir),
        LEADS: build_leads(silver),
    }
    write_tasks = (
        partial(publish_parquet, df, f"{stored_dir}/{name}.parquet")
        for name, df in tables.items()
    )
    run_concurrently(spark, *write_tasks)


def retention_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge everyone inactive since 1 June 2025 from copies of the facts, bookings and leads.

    Returns one row per table and landing id or booking, with row counts before and after. A person
    is identified by email address, and all their rows are retained if they landed, submitted or had
    a booking updated at or after the cutoff. An id without an email is evaluated on its own
    activity, and rows without an id are dropped. The unpurged copies are deleted at the end; the
    input tables are not modified.
    """
    with temporary_folder(spark, "unpurged") as stored_dir:
        store_tables(spark, data_dir, stored_dir)
        return purge(
            spark, RETENTION_CUTOFF, stored_dir, new_scratch_folder(spark, "purged")
        )
