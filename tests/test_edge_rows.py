"""Cleaning, checks and reports on the hand-built edge rows, against
values worked out by hand."""

from __future__ import annotations

from datetime import date

import pytest

from churnlens.operators import cleaning, quality
from churnlens.plans import analytics as A

import fixtures


@pytest.fixture(scope="module")
def raw(spark):
    return fixtures.customers(spark), fixtures.transactions(spark)


@pytest.fixture(scope="module")
def clean(raw):
    c, t = raw
    return cleaning.clean_customers(c), cleaning.clean_transactions(t)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_clean_customers_bounds_median_and_bands(clean):
    got = {r.customer_id: r for r in clean[0].collect()}
    assert sorted(got) == ["C01", "C02", "C03", "C04", "C05", "C06", "C07", "C08", "C13", "C14"]
    # Median of kept ages 18, 24, 25, 44, 55, 90 is 34.5, truncated to 34.
    assert {k: (v.age, v.age_group) for k, v in got.items()} == {
        "C01": (18, "18-24"), "C02": (24, "18-24"), "C03": (25, "25-34"), "C04": (44, "35-44"),
        "C05": (55, "55+"), "C06": (90, "55+"), "C07": (34, "25-34"), "C08": (34, "25-34"),
        "C13": (34, "25-34"), "C14": (34, "25-34")}
    assert got["C03"].gender == "Other" and got["C04"].gender == "Other"
    assert got["C13"].gender == "m" and got["C14"].gender == " F"
    assert got["C03"].city == "Unknown" and got["C03"].plan == "Free"
    assert got["C01"].tenure_days == 1095 and got["C01"].signup_date == date(2021, 1, 1)


def test_clean_transactions_first_copy_fence_and_median(clean):
    got = {r.transaction_id: r for r in clean[1].collect()}
    # T08 (negative) and T09 (above Q3 + 3 IQR = 152.5) are dropped.
    assert sorted(got) == ["T01", "T02", "T03", "T04", "T05", "T06", "T07", "T10", "T11", "T12"]
    assert got["T01"].amount == 10.0, "the first copy wins over a later conflicting one"
    assert got["T07"].amount == pytest.approx(30.005) and got["T12"].amount == pytest.approx(30.005)
    assert got["T03"].product_type == "Unknown" and got["T12"].product_type == "Unknown"
    assert got["T05"].txn_month == "2022-12" and got["T05"].txn_quarter == "2022Q4"


def test_cleaning_audit_law(raw):
    audit = dict(rows(cleaning.cleaning_audit(*raw)))
    assert audit == {"duplicates_removed": 3, "outliers_removed": 2,
                     "clean_customers": 10, "clean_transactions": 10}
    assert sum(audit[k] for k in ("duplicates_removed", "outliers_removed",
                                  "clean_transactions")) == len(fixtures.TRANSACTION_ROWS)


def test_quality_checks(raw):
    c, t = raw
    assert rows(quality.invalid_range(c, "age")) == [(6,)]
    assert rows(quality.negative_values(t, "amount")) == [(1,)]
    assert rows(quality.duplicate_keys(t, ["transaction_id"])) == [(3,)]
    (q1, q3, lower, upper, n), = rows(quality.iqr_outliers(t, "amount"))
    assert (q1, q3, lower, upper, n) == pytest.approx((13.75, 42.5, -72.5, 128.75, 1))
    nulls = rows(quality.null_counts({"customers_raw": c, "transactions_raw": t}))
    assert nulls == [("customers_raw", "age", 1), ("customers_raw", "gender", 1),
                     ("customers_raw", "city", 2), ("customers_raw", "plan", 1),
                     ("transactions_raw", "amount", 3), ("transactions_raw", "product_type", 3)]
    issues = rows(quality.quality_issues(c, t))
    assert [r[0] for r in issues] == list(range(1, len(issues) + 1))
    assert [(r[1], r[3], r[4]) for r in issues[-4:]] == [
        ("DUPLICATE", "transaction_id", 3), ("OUTLIERS", "amount", 1),
        ("INVALID", "age", 6), ("NEGATIVE", "amount", 1)]


def test_churn_queries(clean):
    c, _ = clean
    assert rows(A.churn_by_plan(c)) == [("Pro", 2, 2, 100.0), ("Basic", 3, 1, 33.3),
                                        ("Free", 4, 1, 25.0), ("Enterprise", 1, 0, 0.0)]
    assert rows(A.churn_by_age_group(c)) == [("18-24", 2, 1, 50.0), ("25-34", 5, 2, 40.0),
                                             ("35-44", 1, 1, 100.0), ("55+", 2, 0, 0.0)]


def test_spend_and_revenue_queries(clean):
    c, t = clean
    assert rows(A.spend_by_churn_status(c, t)) == [(0, "Retained", 3, 24.0, 120.02),
                                                   (1, "Churned", 3, 23.33, 70.0)]
    assert rows(A.revenue_by_city(c, t)) == [("Delhi", 3, 90.01, 22.5), ("Pune", 2, 70.0, 23.33),
                                             ("Unknown", 1, 30.01, 30.01)]
    assert rows(A.monthly_trend(t)) == [
        ("2022-01", 2, 40.01, 2), ("2022-02", 2, 20.0, 2), ("2022-03", 2, 90.0, 2),
        ("2022-04", 1, 30.01, 1), ("2022-05", 1, 30.01, 1), ("2022-12", 1, 40.0, 1),
        ("2023-01", 1, 50.0, 1)]
    assert rows(A.revenue_by_product(t)) == [
        ("Addon", 3, 100.01), ("One-time", 2, 100.0), ("Unknown", 2, 60.01),
        ("Refund", 1, 30.01), ("Subscription", 2, 10.0)]


def test_orphans_and_inactive(raw, clean):
    c, t = clean
    orphans = {r.customer_id: (r.in_raw, r.txns, r.amount)
               for r in A.orphan_transactions(c, t, raw[0]).collect()}
    assert orphans == {"C11": (True, 1, 50.0), "C99": (False, 1, 60.0)}
    inactive = sorted(r.customer_id for r in A.inactive_customers(c, t).collect())
    assert inactive == ["C06", "C08", "C13", "C14"]
