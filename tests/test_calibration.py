"""Fitted person weights against the totals they have to reach, computed plainly."""

import pandas as pd
import pytest

from diaryfuse import jobs
from diaryfuse.plans.calibration import fit_margins

KEYS = {"Age_B01ID": "ageband", "Sex_B01ID": "male", "HHoldGOR_B02ID": "region"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_totals_agree(spark, data_root, folder):
    table = f"{data_root}/{folder}"
    fitted = jobs.calibrate_person_weights(spark, table).toPandas()
    donors = jobs.harmonise_donors(spark, table).toPandas().rename(columns={v: k for k, v in KEYS.items()})
    people = jobs.build_person_activity(spark, table).toPandas().merge(jobs.read_table(spark, table, "individuals").toPandas()[["IndividualID", "W2"]])
    donors, people = donors[donors.weightla_truepop > 0], people[people.W2 > 0]
    for key in KEYS:
        donors, people = donors[donors[key] >= 0], people[people[key] >= 0]
    for _ in range(30):
        for key in KEYS:
            both = set(donors[key]) & set(people[key])
            donors, people = donors[donors[key].isin(both)], people[people[key].isin(both)]
    assert sorted(fitted.IndividualID) == sorted(people.IndividualID)
    if fitted.converged.any():
        for key in KEYS:
            gap = fitted.groupby(key).weight.sum() / donors.groupby(key).weightla_truepop.sum() - 1
            assert gap.abs().max() < 1e-6
        ratio = fitted.assign(r=fitted.weight / fitted.W2).groupby(list(KEYS)).r
        assert (ratio.max() / ratio.min() - 1).max() < 1e-12
    assert folder == "odd" or fitted.converged.all()


def test_a_fit_that_cannot_converge_is_reported():
    people = pd.DataFrame({"a": [1, 2], "b": [1, 2], "weight": [1.0, 1.0]})  # the codes of a and b only occur together
    wanted = pd.DataFrame({"a": [1, 2, 1, 2], "b": [1, 2, 2, 1], "weight": [1.0, 1.0, 4.0, 1.0]})
    fit = fit_margins(people, wanted, ["a", "b"], rounds=50)
    assert not fit.converged and (fit.totals.wanted != fit.totals.reached).any()


def test_one_sided_categories_and_scale():
    people = pd.DataFrame({"a": [1, 1, 2, 3], "b": [1, 2, 2, 1], "weight": [1.0, 2.0, 3.0, 4.0]})
    wanted = pd.DataFrame({"a": [1, 2, 1, 9], "b": [1, 2, 2, 3], "weight": [5.0, 6.0, 7.0, 8.0]})
    one, other = fit_margins(people, wanted, ["a", "b"]), fit_margins(people.assign(weight=people.weight * 1000), wanted, ["a", "b"])
    assert one.converged and set(one.cells.a) == {1, 2}
    assert (one.cells.factor / other.cells.factor / 1000 - 1).abs().max() < 1e-9
    assert fit_margins(people[:0], wanted, ["a", "b"]).converged
