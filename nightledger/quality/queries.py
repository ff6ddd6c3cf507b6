"""Data quality checks exposed as queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from nightledger.plans import star
from nightledger.plans.cleaning import MEDIAN_FILL_COLUMNS, Cleaner
from nightledger.quality import audits, constraints
from nightledger.quality.report import quality_report
from nightledger.runtime import run_concurrently
from nightledger.schemas import (
    DIM_LISTING,
    DIM_LOCATION,
    DIM_ROOM_TYPE,
    FACT_AVAILABILITY,
)
from nightledger.sources.tables import InputTableCatalog, read_table


def raw_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the record count, ragged records, missing columns and missing values per CSV file."""
    return audits.audit_files(read_table(spark, data_dir, "raw_files"))


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the quality report that a rebuild would produce, without writing any tables."""
    return quality_report(
        star.build_tables(Cleaner(InputTableCatalog(spark, data_dir)))
    )


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null and duplicate primary keys in each of the five built tables."""
    tables = star.build_tables(
        Cleaner(InputTableCatalog(spark, data_dir)), keys_only=True
    )
    return constraints.build_primary_key_report(tables)


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orphan rows for each of the four foreign keys between the built tables."""
    tables = star.build_tables(
        Cleaner(InputTableCatalog(spark, data_dir)), keys_only=True
    )
    return constraints.build_foreign_key_report(tables)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in every required column of the built tables."""
    return constraints.build_not_null_report(
        star.build_tables(Cleaner(InputTableCatalog(spark, data_dir)))
    )


def check_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the dimension values that exceed the length, range or precision of their column."""
    cleaner = Cleaner(InputTableCatalog(spark, data_dir))
    cleaner.medians(MEDIAN_FILL_COLUMNS)
    room_types, locations = run_concurrently(
        spark,
        [
            lambda: star.room_type_dimension(cleaner),
            lambda: star.build_location_dimension(cleaner),
        ],
    )
    narrowed_columns = [
        field.name for field in constraints.get_narrowed_fields(DIM_LISTING)
    ]
    listings = star.select_listing_attributes(cleaner, narrowed_columns)
    return constraints.build_type_overflow_report(
        {DIM_ROOM_TYPE: room_types, DIM_LOCATION: locations, DIM_LISTING: listings}
    )


def unreadable_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw price and date strings that cleaning silently converts to null."""
    return audits.count_unparseable_values(InputTableCatalog(spark, data_dir))


def calendar_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gaps and duplicates in each listing's calendar, expecting one row per night."""
    raw_tables = InputTableCatalog(spark, data_dir)
    return audits.measure_calendar_coverage(
        raw_tables["listings"], raw_tables["calendar"]
    )


def review_count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each listing's reported review count with its count in the reviews table."""
    raw_tables = InputTableCatalog(spark, data_dir)
    return audits.reconcile_reviews(raw_tables["listings"], raw_tables["reviews"])


def imputed_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each month's revenue comes from imputed prices or null availability."""
    return audits.compute_revenue_by_price_source(
        Cleaner(InputTableCatalog(spark, data_dir))
    )
