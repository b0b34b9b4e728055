from decimal import Decimal

import pytest

from tallygraph.operators.keyed import lookup
from tests.comparison import sorted_rows
from tests.support import create_dataframe


@pytest.mark.parametrize("nulls_match", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize(
    ("key_type", "number"), [("bigint", int), ("decimal(12,2)", Decimal)]
)
def test_lookup_with_mixed_join_key_types_matches_standard_join(
    spark, key_type, number, how, nulls_match
):
    left_df = create_dataframe(
        spark, "k int, a string", [(0, "a"), (1, "b"), (1, "c"), (5, "d"), (None, "e")]
    )
    lookup_df = create_dataframe(
        spark,
        f"k {key_type}, b string",
        [(number(0), "x"), (number(1), "y"), (number(2), "z"), (None, "n")],
    )
    expected_df = left_df.join(
        lookup_df,
        left_df.k.eqNullSafe(lookup_df.k) if nulls_match else left_df.k == lookup_df.k,
        how,
    ).drop(lookup_df.k)

    actual = sorted_rows(lookup(left_df, lookup_df, "k", how, nulls_match))

    assert actual == sorted_rows(expected_df)
    match_count = 3 + nulls_match
    assert (
        len(actual)
        == {
            "inner": match_count,
            "left_semi": match_count,
            "left_anti": 5 - match_count,
            "left": 5,
        }[how]
    )
