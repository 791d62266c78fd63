"""The fit of consumption against a plain least-squares fit with one column per country, on made-up months."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from enerflow.plans import studies

COLUMNS = "energy_product_id long, energy_product string, country_id long, month date, used double, price double, gdp double"


def test_fit_equals_least_squares_with_country_columns(spark):
    draw = np.random.default_rng(6)
    rows, terms, target = [], [], []
    for country in range(4):
        for at in range(40):
            month, price, gdp = dt.date(2020 + at // 12, at % 12 + 1, 1), float(draw.uniform(20, 90)), float(draw.uniform(1e9, 5e12))
            used = float(np.exp(country - 0.4 * np.log(price) + 0.7 * np.log(gdp) + 0.1 * (month.month == 2) + 0.05 * draw.normal()))
            rows.append((1, "Gas", country, month, used, price, gdp))
            terms.append([np.log(price), np.log(gdp), *(month.month == m for m in range(2, 13)), *(country == c for c in range(4))])
            target.append(np.log(used))
    terms, target = np.array(terms, float), np.array(target)
    coefficients, rest, *_ = np.linalg.lstsq(terms, target)
    errors = np.sqrt(rest[0] / (len(target) - terms.shape[1]) * np.diag(np.linalg.inv(terms.T @ terms)))
    # The second product has too few months to tell its terms apart.
    found = studies.fit_consumption(spark.createDataFrame(rows + [(2, "Oil", *r[2:]) for r in rows[:5]], COLUMNS)).collect()
    gas = {r.term: r for r in found if r.energy_product_id == 1}
    assert list(gas) == studies.TERMS and gas["price"].coefficient == pytest.approx(-0.4, abs=0.05)
    for at, term in enumerate(studies.TERMS):
        assert (gas[term].coefficient, gas[term].standard_error) == (pytest.approx(coefficients[at]), pytest.approx(errors[at]))
    assert {(r.coefficient, r.standard_error, r.observations) for r in found if r.energy_product_id == 2} == {(None, None, 5)}
