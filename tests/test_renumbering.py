"""Check that keys are assigned and remapped correctly, avoiding a shuffle where possible."""

import pytest
from tallyard.operators.ordering import assign_identity
from tests.support import make_df, collect_sorted


@pytest.mark.parametrize(
    "places, unbroken",
    [
        ([63, 65, 64, -1, 0], True),
        ([1, 2, 4, 5, 6], False),
        ([1, 1, 3, 5, 6], False),
        ([1, None, 3, 5, 6], False),
        ([1, 2, 3, 3, 4], False),
    ],
)
def test_assign_identity_skips_sort_only_for_contiguous_ranges(
    cluster, places, unbroken
):
    def record_store_call(df):
        store_calls.append(df)
        return df

    df = make_df(cluster, group=["a", "a", "a", None, None], place=places)
    store_calls = []
    result = assign_identity(
        df, ["place"], within="group", store_unsorted=record_store_call
    )
    assert [key for _, _, key in collect_sorted(result.rows)] == [1, 2, 1, 2, 3]
    assert result.counts == {"a": 3, None: 2} and bool(store_calls) == unbroken
