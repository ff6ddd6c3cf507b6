"""Entry points that fit and apply each model to a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from nightledger.models.area_effects import adjusted_area_prices
from nightledger.models.bookings import forecast_booking_rates, predict_night_bookings
from nightledger.models.closures import correct_for_closures
from nightledger.models.listing_prices import predict_listing_prices
from nightledger.models.segments import segment_listings
from nightledger.plans.cleaning import Cleaner
from nightledger.plans.market import RawMarket
from nightledger.sources.tables import InputTableCatalog, read_table


def mix_adjusted_area_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate neighbourhood price levels, controlling for room type and capacity."""
    return adjusted_area_prices(read_table(spark, data_dir, "listings"))


def listing_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster listings into six market segments by price, booking rate and review count."""
    catalog = InputTableCatalog(spark, data_dir)
    return segment_listings(catalog["listings"], catalog["calendar"])


def listing_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each listing's price, for detecting mispricing and imputing missing prices."""
    return predict_listing_prices(read_table(spark, data_dir, "listings"))


def night_booking_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the booking probability for each night in the calendar's last four weeks."""
    catalog = InputTableCatalog(spark, data_dir)
    return predict_night_bookings(catalog["listings"], catalog["calendar"])


def booking_rate_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each area's daily booking rate four weeks ahead, alongside the actual rate."""
    return forecast_booking_rates(RawMarket.in_folder(spark, data_dir))


def blocked_night_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each listing's occupancy and revenue, excluding likely host closures."""
    catalog = InputTableCatalog(spark, data_dir)
    return correct_for_closures(Cleaner(catalog), catalog["calendar_updates"])


def stated_closure_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct all listings' occupancy and revenue with closure odds fitted on host statements."""
    catalog = InputTableCatalog(spark, data_dir)
    return correct_for_closures(
        Cleaner(catalog), catalog["calendar_updates"], catalog["host_statements"]
    )
