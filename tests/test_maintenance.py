"""Tests for incremental maintenance of stored catalogues and squares across runs."""

from pathlib import Path

from geocloak.maintenance.catalogue import PoiCatalogue
from geocloak.maintenance.squares import SquareExpansion, SquareTable
from geocloak.operators.anonymity import squares_for
from geocloak.operators.points import valid_points
from geocloak.plans import ingest_sql, squares_sql
from geocloak.plans.inputs import read_pois, read_users
from geocloak.plans.squares import resume_square_expansion
from geocloak.sources.tables import SCHEMAS, read_table
from tests.awkward import START_TIME
from tests.brute import to_dataframe
from tests.compare import assert_tables_equal, rows, run_sql


def get_part_file_mtimes(directory: Path) -> dict[Path, int]:
    return {path: path.stat().st_mtime_ns for path in directory.rglob("part-*")}


def test_catalogue_merge_is_order_independent_and_idempotent(spark, tables, tmp_path):
    catalogue = PoiCatalogue(spark, str(tmp_path))
    changes = read_table(spark, tables, "poi_changes")
    catalogue.load(read_table(spark, tables, "pois"))
    for predicate in ("change_kind = 'delete'", "change_kind != 'delete'", "true"):
        catalogue.merge(changes.filter(predicate))
    assert_tables_equal(catalogue.read(), run_sql(ingest_sql.MERGE_POI_CHANGES, tables))
    assert catalogue.moves(3, 3).isEmpty()


def test_resumed_expansion_does_not_rewrite_finished_squares(spark, tables, tmp_path):
    inputs = read_users(spark, tables), read_pois(spark, tables), 10
    first_run = SquareExpansion(spark, str(tmp_path))
    first_run.run(*inputs, last_round=3)
    finished_rows = rows(first_run.finished())
    initial_mtimes = get_part_file_mtimes(tmp_path)
    assert rows(first_run.pending().select("rounds").distinct()) == [(3,)]

    second_run = SquareExpansion(spark, str(tmp_path))
    second_run.run(*inputs)
    final_mtimes = get_part_file_mtimes(tmp_path)
    assert (
        initial_mtimes.items() < final_mtimes.items() and second_run.pending().isEmpty()
    )
    assert rows(second_run.finished().filter("finished_in_run = 1")) == finished_rows

    SquareExpansion(spark, str(tmp_path)).run(*inputs)
    assert get_part_file_mtimes(tmp_path) == final_mtimes


def test_expansion_job_resumes_after_stop(spark, tables, tmp_path):
    paused = resume_square_expansion(
        spark, tables, stop_at_pause=True, output=str(tmp_path)
    )
    assert rows(paused.selectExpr("max(rounds)", "max(finished_in_run)")) == [(3, 1)]
    resumed = resume_square_expansion(spark, tables, output=str(tmp_path))
    assert_tables_equal(resumed, run_sql(squares_sql.RESUME_SQUARE_EXPANSION, tables))
    final_mtimes = get_part_file_mtimes(tmp_path)
    resume_square_expansion(spark, tables, output=str(tmp_path))
    assert get_part_file_mtimes(tmp_path) == final_mtimes


def test_incremental_update_handles_deleted_and_recreated_squares(spark, tmp_path):
    pois = to_dataframe(spark, {1: (0, 0), 2: (1, 0), 3: (50, 50), 4: (51, 50)})
    users = to_dataframe(spark, {7: (-2, 0), 8: (50, 51)})
    catalogue = PoiCatalogue(spark, f"{tmp_path}/catalogue")
    catalogue.load(pois.selectExpr("id AS poi_id", "x", "y", "'shop' AS category"))
    squares = SquareTable(spark, f"{tmp_path}/squares", users, k=2)
    squares.build(pois)

    def merge_and_verify(*batches):
        for changes in batches:
            change_rows = [
                (change_id, poi, kind, START_TIME, x, y, None)
                for change_id, poi, kind, x, y in changes
            ]
            catalogue.merge(spark.createDataFrame(change_rows, SCHEMAS["poi_changes"]))
        changed_users = rows(squares.follow(catalogue).select("id"))
        recomputed = squares_for(users, valid_points(catalogue.read(), "poi_id"), 2)
        assert rows(squares.read()) == rows(recomputed.select(*squares.read().columns))
        return changed_users

    # The new POI is outside user 7's square, but closer to the user than their current anchor.
    assert merge_and_verify(
        [(1, 5, "create", -3.9, 0.0)], [(2, 99, "delete", None, None)]
    ) == [(7,)]
    assert merge_and_verify(
        [(2 + poi, poi, "delete", None, None) for poi in (1, 2, 3, 4)]
    ) == [(7,), (8,)]
    assert merge_and_verify([(9, 1, "create", 0.0, 0.0)]) == [(7,), (8,)]
    assert squares.follow(catalogue).isEmpty()
