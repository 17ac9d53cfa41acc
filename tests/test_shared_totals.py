"""Check that metrics derived from the study's shared aggregates match those from the raw rows."""

from datetime import datetime

import pytest

from standpipe.operators import places, queues
from tests.support import assert_rows, make_df

START = datetime(2024, 7, 1, 8)
END = datetime(2024, 7, 8, 8)


@pytest.mark.parametrize(
    ("times", "duration"),
    [
        ([], (None,) * 3),
        ([None], (None,) * 3),
        ([END, None, START, END], (START, END, 7)),
    ],
)
def test_survey_duration_from_hourly_queue_aggregates(spark, times, duration):
    hourly_df = queues.aggregate_hourly_queues(
        make_df(spark, "visits", *[{"time_of_record": ts} for ts in times])
    )
    assert_rows(
        queues.survey_duration(queues.record_times_from_hourly(hourly_df)), [duration]
    )


@pytest.mark.parametrize(
    ("types", "share"),
    [([], None), ([None], 0.0), (["Rural", "Rural", "RURAL", None, "Urban"], 60.0)],
)
def test_rural_share_from_location_report_matches_raw_rows(spark, types, share):
    locations_df = make_df(
        spark,
        "locations",
        *[{"location_type": location_type} for location_type in types]
    )
    type_counts_df = places.location_report(locations_df).filter("level = 'type'")
    assert_rows(places.rural_share(type_counts_df, "n_locations"), [(share,)])
    assert_rows(places.rural_share(locations_df), [(share,)])
