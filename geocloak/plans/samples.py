"""Random sampling jobs for experiments and spot checks."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, SparkSession

from geocloak.operators import sampling
from geocloak.operators.skew import salted_join
from geocloak.plans.inputs import SEED, resolve_output_folder, read_pois, read_reports
from geocloak.sources.results import write_results
from geocloak.sources.scratch import materialize

# Default ratio of POIs to sampled users in a study.
POIS_PER_USER = 30


def sample_points(
    spark: SparkSession, data_dir: str, *, n: int | None = None, seed: int = SEED
) -> DataFrame:
    """Samples `n` POIs (10% by default) without replacement, in random order."""
    pois = read_pois(spark, data_dir)
    n = ceil(pois.count() / 10) if n is None else n
    return sampling.sample_points(pois, n, seed).withColumnRenamed("id", "poi_id")


def study_users(
    spark: SparkSession, data_dir: str, *, n: int | None = None, seed: int = SEED
) -> DataFrame:
    """Samples `n` test users from the POIs with replacement, by default one per 30 POIs."""
    pois = read_pois(spark, data_dir)
    return sampling.sample_users(
        pois, ceil(pois.count() / POIS_PER_USER) if n is None else n, seed
    )


def study_user_locations(
    spark: SparkSession, data_dir: str, *, n: int | None = None, seed: int = SEED
) -> DataFrame:
    """Maps each `study_users` location to the last POI sampled at that location."""
    return sampling.build_location_lookup(study_users(spark, data_dir, n=n, seed=seed))


def sample_users_with_lookup(
    spark: SparkSession,
    data_dir: str,
    *,
    n: int | None = None,
    seed: int = SEED,
    output: str | None = None,
) -> DataFrame:
    """Samples `n` test users, by default as many as there are POIs, and joins each to its location's source POI.

    Writes the lookup table, with one row per sampled location, to `<output>/lookup`.
    """
    pois = read_pois(spark, data_dir)
    users = materialize(
        sampling.sample_users(pois, pois.count() if n is None else n, seed)
    )
    lookup = write_results(
        sampling.build_location_lookup(users),
        f"{resolve_output_folder(spark, output)}/lookup",
    )
    return salted_join(users, lookup, ["x", "y"]).select(
        *users.columns, "lookup_poi_id"
    )


def random_report_per_user(
    spark: SparkSession, data_dir: str, *, seed: int = SEED
) -> DataFrame:
    """Samples one report per user, so that frequently reporting devices do not bias a study."""
    reports = read_reports(spark, data_dir, "user_id").filter("user_id IS NOT NULL")
    sampled_reports = sampling.pick_random_per_group(reports, "user_id", "id", seed)
    return sampled_reports.selectExpr("user_id", "id AS report_id", "x", "y")
