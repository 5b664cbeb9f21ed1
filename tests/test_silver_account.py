"""Test the column profile that the cleaning job reports for the silver tables it writes."""

from leadlake import schemas
from leadlake.operators.silver import SilverTables
from leadlake.plans.etl.cleaning import profile_silver
from tests.support import make_df, collect_sorted_rows, parse_utc


def test_profile_compares_values_exactly_and_reports_zeros_for_empty_tables(spark):
    # Both instants are 01:30 local time in the test time zone because of the DST transition.
    rows = [
        {"landing_id": "", "landed_at_ts": parse_utc("2025-11-02 05:30:00")},
        {"landing_id": "", "landed_at_ts": parse_utc("2025-11-02 06:30:00")},
        {},
    ]
    silver = SilverTables(
        make_df(spark, [], schemas.SILVER_ANSWERS),
        make_df(spark, rows, schemas.SILVER_SUBMISSIONS),
        make_df(spark, [], schemas.SILVER_QUESTIONS),
    )
    column_stats = {
        row[:2]: row[2:] for row in collect_sorted_rows(profile_silver(silver))
    }
    assert len(column_stats) == 20
    assert column_stats["form_submissions_f", "landed_at_ts"] == (3, 1, 2)
    assert column_stats["form_submissions_f", "landing_id"] == (3, 1, 1)
    assert column_stats["form_submissions_f", "utm_source"] == (3, 3, 0)
    assert column_stats["form_answers_f", "answer_value"] == (0, 0, 0)
