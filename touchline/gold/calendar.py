"""The date dimension."""

from pyspark.sql import DataFrame

from touchline.frames import TableProvider, union_all
from touchline.functions import array_of
from touchline.functions.dates import to_date_key, date_key_to_season
from touchline.silver.entities import DATED_ENTITIES

# Month names displayed in reports, starting with January.
MONTH_NAMES = "Enero Febrero Marzo Abril Mayo Junio Julio Agosto Septiembre Octubre Noviembre Diciembre".split()


def build_date_dimension(silver: TableProvider) -> DataFrame:
    """Build one row per day for the full range of years covered by the dated silver tables."""
    return generate_calendar_rows(get_year_range(silver))


def get_year_range(silver: TableProvider) -> DataFrame:
    """Return one row with the dated silver tables' ``first_year`` and ``last_year``, both null if the tables are empty."""
    dates_df = union_all(
        silver(entity.name).selectExpr(f"{entity.date_column} AS day")
        for entity in DATED_ENTITIES
    )
    return dates_df.selectExpr(
        "year(min(day)) AS first_year", "year(max(day)) AS last_year"
    )


def generate_calendar_rows(year_range_df: DataFrame) -> DataFrame:
    """Generate one row per day from ``first_year`` through ``last_year``."""
    return (
        year_range_df.selectExpr("explode(sequence(first_year, last_year)) AS year")
        .selectExpr(
            "year",
            "explode(sequence(make_date(year, 1, 1), make_date(year, 12, 31))) AS full_date",
        )
        .selectExpr(
            f"{to_date_key('full_date')} AS date_key",
            "full_date",
            "year",
            "quarter(full_date) AS quarter",
            "month(full_date) AS month",
            f"element_at({array_of(MONTH_NAMES)}, month(full_date)) AS month_name",
            "weekofyear(full_date) AS iso_week",
            f"{date_key_to_season(to_date_key('full_date'))} AS season",
        )
    )
