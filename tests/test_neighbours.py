"""Tests for lookalike search and segmentation, checked against brute-force pairwise distances."""

import numpy as np
import pytest

from spendlens.columns import CARD_COL, RATIO_FEATURES
from spendlens.models.segments import segment_cards
from spendlens.operators.lookalikes import find_nearest_businesses
from spendlens.plans import features, inputs_sql
from tests.support import run_sql, table, to_pandas

RATIO_COLUMNS = list(RATIO_FEATURES)


def make_profiles(spark, rows, card_type="long"):
    """Build profiles from ``(card, label, *ratios)`` rows; omitted trailing ratios are null."""
    schema = f"{CARD_COL} {card_type}, label int, " + ", ".join(
        f"{name} double" for name in RATIO_COLUMNS
    )
    return table(spark, schema, rows)


def assert_nearest_within_tolerance(matches, profiles, tolerance):
    points = (
        profiles[profiles[CARD_COL] != -1]
        .set_index(["label", CARD_COL])[RATIO_COLUMNS]
        .fillna(0)
    )
    consumers = points.loc[0]
    businesses = points.loc[1]
    assert sorted(matches[CARD_COL]) == sorted(consumers.index)
    for card, match, distance in matches.itertuples(index=False):
        distances = (
            (businesses.drop(card, errors="ignore") - consumers.loc[card]) ** 2
        ).sum(axis=1) ** 0.5
        assert distance == pytest.approx(distances[match], abs=1e-12)
        assert distance <= tolerance * distances.min() + 1e-12


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_every_consumer_matches_approximate_nearest_business(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    matches = to_pandas(features.business_lookalikes(spark, data_dir))
    assert_nearest_within_tolerance(
        matches, to_pandas(run_sql(data_dir, inputs_sql.CARD_PROFILES)), 1.1
    )


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("tolerance", [1.0, 1.1])
def test_tolerance_holds_across_many_cells_and_tiles(profiles, tolerance):
    matches = find_nearest_businesses(profiles, tolerance, cell_points=30, tile_rows=20)
    assert_nearest_within_tolerance(to_pandas(matches), to_pandas(profiles), tolerance)


def test_excludes_self_matches_with_duplicate_points(spark):
    rng = np.random.default_rng(2)
    points = [[0.5, 0.5]] * 100 + rng.random((200, 2)).round(2).tolist()
    rows = [
        (f"card {index}", label, *point)
        for index, point in enumerate(points)
        for label in (0, 1)
    ]
    profiles = make_profiles(spark, rows, card_type="string")
    assert_nearest_within_tolerance(
        to_pandas(find_nearest_businesses(profiles, 1.0, cell_points=1)),
        to_pandas(profiles),
        1.0,
    )


@pytest.mark.parametrize(
    "businesses, expected",
    [
        ([], {(1, None, None), (2, None, None)}),
        ([(1, 1, 0.25), (None, 1, 0.0)], {(1, None, None), (2, 1, 0.75)}),
    ],
)
def test_match_is_null_without_eligible_business(spark, businesses, expected):
    matches = find_nearest_businesses(
        make_profiles(spark, [(1, 0, 0.0), (2, 0, 1.0), *businesses])
    )
    assert set(map(tuple, matches.collect())) == expected


def test_segments_converge_and_are_numbered_by_size(spark, medium_dir, profiles):
    rows = to_pandas(features.behaviour_segments(spark, medium_dir))
    rows = rows.merge(to_pandas(profiles.where("label = 0")), how="outer", on=CARD_COL)
    points = rows[RATIO_COLUMNS].fillna(0)
    segment = rows["segment"].to_numpy()
    distances = np.linalg.norm(
        points.to_numpy()[:, None] - points.groupby(segment).mean().to_numpy(), axis=2
    )
    sizes = np.bincount(segment)

    assert len(sizes) == 8 and list(sizes) == sorted(sizes, reverse=True)
    assert (rows["segment_size"] == sizes[segment]).all()
    np.testing.assert_allclose(
        rows["distance"], distances[np.arange(len(rows)), segment], atol=1e-12
    )
    assert (distances.argmin(axis=1) == segment).mean() > 0.98
    assert (rows["distance"] ** 2).sum() < 0.65 * (
        (points - points.mean()) ** 2
    ).to_numpy().sum()


def test_fewer_distinct_points_than_segments(spark):
    profiles = make_profiles(spark, [(1, 0, 0.0), (2, 0, None), (None, 0, 1.0)])
    assert set(map(tuple, segment_cards(profiles).collect())) == {
        (1, 0, 2, 0.0),
        (2, 0, 2, 0.0),
        (None, 1, 1, 0.0),
    }
