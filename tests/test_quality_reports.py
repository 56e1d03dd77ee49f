"""Quality reports agree with their row-by-row SQL statements, on the
regular tables and on the copy with NULLs, repeated rows and keys."""

import pytest

from reelhouse.plans import quality
from reelhouse.sinks.snapshot import read_snapshot
from tests.conftest import assert_same, duck

CASES = [
    (quality.drop_incomplete_rows, quality.DROP_INCOMPLETE_ROWS_SQL),
    (quality.incomplete_row_quarantine, quality.INCOMPLETE_ROW_QUARANTINE_SQL),
    (quality.normalize_columns, quality.NORMALIZE_COLUMNS_SQL),
    (quality.conform_to_declared_schema, quality.CONFORM_TO_DECLARED_SCHEMA_SQL),
    (quality.show_id_lookup, quality.SHOW_ID_LOOKUP_SQL),
    (quality.lenient_year_values, quality.LENIENT_YEAR_VALUES_SQL),
    (quality.unparseable_year_report, quality.UNPARSEABLE_YEAR_REPORT_SQL),
    (quality.title_match_key, quality.TITLE_MATCH_KEY_SQL),
    (quality.title_key_collisions, quality.TITLE_KEY_COLLISIONS_SQL),
    (quality.id_case_collisions, quality.ID_CASE_COLLISIONS_SQL),
    (quality.dedup_by_show_id, quality.DEDUP_BY_SHOW_ID_SQL),
    (quality.dedup_by_title_key, quality.DEDUP_BY_TITLE_KEY_SQL),
    (quality.dedup_key_fallback, quality.DEDUP_KEY_FALLBACK_SQL),
    (quality.stage_row_counts, quality.STAGE_ROW_COUNTS_SQL),
    (quality.null_profile_by_file, quality.NULL_PROFILE_BY_FILE_SQL),
    (quality.header_drift_report, quality.HEADER_DRIFT_REPORT_SQL),
    (quality.relanded_records, quality.RELANDED_RECORDS_SQL),
    (quality.conflicting_versions_report, quality.CONFLICTING_VERSIONS_REPORT_SQL),
]


@pytest.mark.parametrize("plan,query", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_report_matches_sql(spark, request, which, plan, query):
    folder = request.getfixturevalue(which)
    assert_same(plan(spark, folder), duck(folder), query)


def test_quarantine_and_clean_rows_partition_the_input(spark, odd, tmp_path):
    out = quality.incomplete_row_quarantine(spark, odd, str(tmp_path))
    clean = read_snapshot(spark, str(tmp_path / "clean"))
    rows = spark.read.parquet(f"{odd}/title_rows.parquet")
    assert out.count() + clean.count() == rows.count()
