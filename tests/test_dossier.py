"""Tests for the per-source dossier: edge-case rows and the columns that get shuffled."""

import re
from datetime import datetime

from standpipe.plans.register import source_dossier
from tests.support import assert_rows, settings, write_tables


def test_location_and_visit_history_handle_nulls_and_duplicates(spark, tmp_path):
    early = datetime(2024, 7, 1)
    late = datetime(2024, 7, 2)
    tables = {
        "water_source": [("A",), ("A",), ("B",), ("C",), ("D",), ("E",), (None,)],
        "visits": [
            *[(2, "L1", "A", late, 1, 10)] * 2,
            (1, "L2", "A", early, 2, 0),
            (3, "L2", "A", None, 1, 30),
            (4, None, "B", early, 1),
            (5, "L1", "B", late, 1),
            (6, "unknown", "C", None, 1),
            (7, "L1", "D", early, None, 5),
            (8, "L1", None, early, 1, 5),
        ],
        "water_quality": [(1, 3), (2, 9), (2, 9), (3, None), (8, 1)],
        "locations": [
            ("L1", None, "North", "Ford"),
            ("L2", None, "South", "Mill"),
            (None,),
        ],
        "well_pollution": [("A", None, 1.0), ("A", None, 2.0), ("E", None, 0.5)],
    }
    dossier = source_dossier(spark, write_tables(tmp_path, tables, files=2))
    assert_rows(
        dossier.drop("type_of_water_source", "number_of_people_served"),
        [
            ("A", "L1", "North", "Ford", 3, early, late, 20.0, 6.0, 2.0),
            ("B", None, None, None, 2, early, late, None, None, None),
            ("C", "unknown", None, None, 1, None, None, None, None, None),
            ("D", None, None, None, 1, early, early, 5.0, None, None),
            ("E", None, None, None, 0, None, None, None, None, 0.5),
            (None, None, None, None, 0, None, None, None, None, None),
        ],
    )


def test_no_shuffle_includes_both_location_and_history_columns(spark, odd_dir, capsys):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        source_dossier(spark, odd_dir).explain("formatted")
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    location_shuffles = [
        columns for columns in shuffle_inputs if "location_id" in columns
    ]
    assert location_shuffles
    assert not [
        columns for columns in location_shuffles if re.search("time|_seen", columns)
    ]
