"""Privacy audits of the users' cloaking squares. None of them depends on random surrogate selection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geocloak.operators import audits
from geocloak.operators.anonymity import squares_for
from geocloak.operators.density import density_map
from geocloak.plans.inputs import (
    K,
    resolve_output_folder,
    read_pois,
    read_reports,
    read_users,
)
from geocloak.sources.results import write_results
from geocloak.sources.tables import read_table

PERCENTS = (10, 25, 50, 75, 90, 95, 99)


def expansion_profile(spark: SparkSession, data_dir: str, *, k: int = K) -> DataFrame:
    """Count the finished and pending squares in each expansion round."""
    return audits.expansion_profile(_squares(spark, data_dir, k))


def anonymous_density_map(
    spark: SparkSession, data_dir: str, *, k: int = K, output: str | None = None
) -> DataFrame:
    """Write a user density map with at least `k` users per cell to `<output>/map`."""
    cells = density_map(read_users(spark, data_dir), k).withColumnRenamed(
        "n_points", "n_users"
    )
    published = write_results(cells, f"{resolve_output_folder(spark, output)}/map")
    return published.select("level", "cell_x", "cell_y", "n_users")


def approx_square_size_quantiles(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = K,
    percents: tuple[int, ...] = PERCENTS,
) -> DataFrame:
    """Estimate quantiles of the squares' half side lengths, to quantify typical and worst-case precision loss."""
    return audits.size_quantiles(_squares(spark, data_dir, k), percents)


def true_location_exposure(
    spark: SparkSession, data_dir: str, *, k: int = K
) -> DataFrame:
    """Compute the probability that each user's surrogate is their true position."""
    exposures = audits.with_exposure(_squares(spark, data_dir, k))
    return exposures.selectExpr(
        "id AS user_id", "n_candidates", "n_at_position", "exposure"
    )


def users_per_square(spark: SparkSession, data_dir: str, *, k: int = K) -> DataFrame:
    """Count the other users in each square, since `k` POIs do not guarantee an anonymity set of `k` users."""
    return audits.users_per_square(
        _squares(spark, data_dir, k), read_users(spark, data_dir)
    )


def expected_displacement(
    spark: SparkSession, data_dir: str, *, k: int = K
) -> DataFrame:
    """Compute each user's minimum, mean and maximum displacement from cloaking, in kilometres."""
    return audits.expected_displacement(
        read_users(spark, data_dir), read_pois(spark, data_dir), k
    )


def candidate_category_diversity(
    spark: SparkSession, data_dir: str, *, k: int = K
) -> DataFrame:
    """Measure the category diversity of each user's candidate POIs. Low diversity leaks the type of place visited."""
    pois = read_pois(spark, data_dir, "category")
    return audits.category_diversity(read_users(spark, data_dir), pois, k)


def surrogate_reidentification(
    spark: SparkSession, data_dir: str, *, k: int = K
) -> DataFrame:
    """Compute each candidate surrogate's re-identification risk, assuming the attacker knows all positions."""
    return audits.reidentification_risk(
        read_users(spark, data_dir), read_pois(spark, data_dir), k
    )


def repeated_report_leakage(
    spark: SparkSession, data_dir: str, *, k: int = K
) -> DataFrame:
    """Measure expected exact disclosures and averaging-attack error when each report is cloaked independently."""
    reports = read_reports(spark, data_dir, "user_id").filter("user_id IS NOT NULL")
    return audits.repeated_report_leakage(reports, read_pois(spark, data_dir), k)


def area_privacy_report(spark: SparkSession, data_dir: str, *, k: int = K) -> DataFrame:
    """Summarise square sizes and the number of users at risk of exposure per service area."""
    areas = read_table(spark, data_dir, "service_areas")
    return audits.area_privacy_report(_squares(spark, data_dir, k), areas)


def _squares(spark: SparkSession, data_dir: str, k: int) -> DataFrame:
    return squares_for(read_users(spark, data_dir), read_pois(spark, data_dir), k)
