"""Tests for selecting k from an SSE curve with the elbow method."""

import pytest

from answerscape.bounded import create_local_df
from answerscape.operators.selection import find_elbow
from answerscape.queries.tuning import select_k
from tests import made_up
from tests.helpers import rows


@pytest.mark.parametrize(
    ("errors", "signed", "gain"),
    [
        pytest.param([1000, 400, 200, 180, 175], 30, 40, id="falling"),
        pytest.param([5, 5, 5], 25, 25, id="flat"),
        pytest.param([10, 20, 30], 35, 30, id="rising"),
        pytest.param(
            [100, 200, 210, 215], 40, 30, id="exactly a tenth is not below a tenth"
        ),
        pytest.param([30, 20, 10], 30, 25, id="no elbow"),
    ],
)
def test_each_elbow_rule_selects_expected_k(spark, errors, signed, gain):
    sse_curve = [(f"k{k}", k, float(sse)) for k, sse in zip(range(25, 60, 5), errors)]
    elbow_df = find_elbow(
        create_local_df(
            spark, reversed(sse_curve), "model_name string, k int, sse double"
        )
    )
    assert dict(rows(elbow_df, "rule", "k")) == {"signed": signed, "gain": gain}


def test_select_k_requires_at_least_two_models(spark, tmp_path):
    tables = made_up.awkward_tables()
    tables_dir = made_up.write_tables(
        tmp_path, tables | {"fit_settings": tables["fit_settings"][:1]}
    )
    with pytest.raises(ValueError, match="at least two models, got 1"):
        select_k(spark, tables_dir)
