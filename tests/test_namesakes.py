import math
import random
from statistics import median

from tests.builders import events, make_df, stored
from tests.compare import assert_same_rows
from tidegauge.functions.geography import EARTH_RADIUS_KM
from tidegauge.operators.medians import exact_medians
from tidegauge.quality.namesakes import find_ambiguous_places


def test_medians_are_exact_for_sparse_dense_and_tied_values(spark):
    rng = random.Random(1)
    groups = {
        key: [
            (rng.gauss(0, 10.0 ** (2 - key % 12)), rng.randint(1, 3))
            for _ in range(key)
        ]
        for key in range(1, 60)
    } | {0: [(-0.0, 1), (0.0, 2), (0.0, 1), (7.0, 4)]}
    rows = [
        (key, *pair)
        for key, weighted_values in groups.items()
        for pair in weighted_values
    ]
    medians_df = exact_medians(
        make_df(spark, "key INT, value DOUBLE, weight BIGINT", rows), (1, 2**-10)
    )
    assert dict(medians_df.collect()) == {
        key: median(value for value, weight in weighted_values for _ in range(weight))
        for key, weighted_values in groups.items()
    }


def test_distant_place_is_flagged_and_missing_coordinates_yield_null(spark):
    locations = [
        *[("Spratly, South China Sea", "0", "114")] * 4,
        ("Spratly, South China Sea", "91", "114"),
        ("SCARBOROUGHS", "-1", "-65"),
        ("SCARBOROUGHS", "1", "-67"),
        ("Natuna", "4", None),
        ("Manila", "14", "121"),
        (None, "0", "0"),
    ]
    rows = [
        stored(event_code=str(i), action_geo=place, action_lat=lat, action_long=long)
        for i, (place, lat, long) in enumerate(locations)
    ]
    assert_same_rows(
        find_ambiguous_places(events(spark, rows)).collect(),
        [
            ("Spratly, South China Sea", "south china sea", 5, 0.0, 114.0, 0.0, False),
            (
                "SCARBOROUGHS",
                "scarborough",
                2,
                0.0,
                -66.0,
                math.pi * EARTH_RADIUS_KM,
                True,
            ),
            ("Natuna", "natuna", 1, None, None, None, None),
        ],
    )
