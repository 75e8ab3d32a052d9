"""Property checks for queries with no exact SQL equivalent, verified by brute force or on held-out rows."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa

from spendlens.queries.common import BOOKS_SQL, ROSTER_LINES_SQL, sql_signature
from tests.comparison import assert_same_rows, run_sql


class Result:
    """A query's output, exposed to SQL as the table ``result`` alongside the input tables and standard reports."""

    def __init__(self, rows: pa.Table, data_dir: str):
        self.rows = rows
        self.data_dir = data_dir

    def sql(self, query: str) -> pa.Table:
        return run_sql(
            self.data_dir, f"WITH {BOOKS_SQL} SELECT * FROM ({query})", result=self.rows
        )

    def frame(self, query: str) -> pd.DataFrame:
        return self.sql(query).to_pandas()

    def value(self, query: str) -> object:
        return self.sql(query)[0][0].as_py()

    def assert_none(self, query: str) -> None:
        assert self.sql(query).to_pylist()[:3] == []

    def assert_columns_equal(self, query: str) -> None:
        expected = self.sql(query)
        assert_same_rows(self.rows.select(expected.column_names), expected)


def size_adjusted_ratios(result: Result) -> None:
    result.assert_columns_equal(
        "SELECT entity_id, category, total::DOUBLE AS total FROM categories WHERE total > 0"
    )
    result.assert_none(
        "FROM result WHERE (expected > 0 AND abs(ratio * expected / total - 1) < 1e-12) IS NOT TRUE"
    )
    for margin_col in ("entity_id", "category"):
        result.assert_none(
            f"SELECT 1 FROM result GROUP BY {margin_col} HAVING abs(sum(expected) / sum(total) - 1) > 1e-9"
        )
    result.assert_none(
        """SELECT x.category, y.category FROM result x JOIN result y USING (entity_id)
           GROUP BY ALL HAVING max(x.expected / y.expected) / min(x.expected / y.expected) > 1 + 1e-9"""
    )


def audit_sample(result: Result) -> None:
    population_sql = """(
        SELECT entity_id, voucher, sum(amount)::DOUBLE AS total, count(*) OVER own AS voucher_count,
               (row_number() OVER (own ORDER BY voucher) - 0.5) / voucher_count AS by_voucher,
               (row_number() OVER (own ORDER BY sum(amount), voucher) - 0.5) / voucher_count AS by_total
        FROM paid GROUP BY entity_id, voucher WINDOW own AS (PARTITION BY entity_id))"""
    result.assert_columns_equal(
        f"""SELECT entity_id, voucher_count / least(voucher_count, 5) AS weight FROM {population_sql}
            QUALIFY row_number() OVER (PARTITION BY entity_id) <= 5"""
    )
    sample_pdf = result.frame(
        f"FROM {population_sql} SEMI JOIN result USING (entity_id, voucher, total, voucher_count)"
    )
    assert len(sample_pdf) == result.rows.num_rows
    for rank_col in ("by_voucher", "by_total"):
        assert abs((sample_pdf[rank_col] - 0.5).sum()) <= 2 * np.sqrt(len(sample_pdf))


def approx_amount_quantiles(result: Result) -> None:
    result.assert_columns_equal(
        "SELECT dept_name, category, unnest([50, 90, 99]) AS pct, count(*) AS payments FROM ledger GROUP BY 1, 2"
    )
    result.assert_none(
        """SELECT r.dept_name, r.category, pct FROM result r JOIN ledger l
               ON r.dept_name IS NOT DISTINCT FROM l.dept_name AND r.category IS NOT DISTINCT FROM l.category
           GROUP BY ALL
           HAVING count(*) FILTER (amount::DOUBLE = estimate) = 0
               OR count(*) FILTER (amount::DOUBLE < estimate) > (pct / 100 + 0.005) * count(*) + 1
               OR count(*) FILTER (amount::DOUBLE <= estimate) < (pct / 100 - 0.005) * count(*) - 1"""
    )


def approx_distinct_vendors(result: Result) -> None:
    exact_counts_sql = """(
        SELECT ['year', 'department', NULL, 'all'][grouping(dept_name, year) + 1] AS grain, dept_name, year,
               count(*) AS payments, count(DISTINCT vendor) AS vendors
        FROM ledger WHERE vendor IS NOT NULL GROUP BY ROLLUP (dept_name, year) HAVING count(*) > 0)"""
    result.assert_columns_equal(f"SELECT * EXCLUDE vendors FROM {exact_counts_sql}")
    result.assert_none(f"""FROM result r
            JOIN {exact_counts_sql} e ON (r.grain, r.dept_name, r.year) IS NOT DISTINCT FROM (e.grain, e.dept_name, e.year)
            WHERE abs(vendor_estimate - vendors) > greatest(2, 0.05 * vendors)""")


def approx_frequent_vendors(result: Result) -> None:
    result.assert_none(
        """FROM (SELECT vendor, count(*) AS entries, sum(count(*)) OVER () AS n
                 FROM ledger WHERE vendor IS NOT NULL GROUP BY vendor) FULL JOIN result USING (vendor)
           WHERE CASE WHEN row_estimate IS NULL THEN entries >= 0.005 * n
                      ELSE entries IS NULL OR entries < 0.004 * n OR all_rows <> n
                           OR abs(row_estimate - entries) > 0.001 * n END"""
    )


def similar_entities(result: Result) -> None:
    ratios_pdf = result.frame(
        "SELECT entity_id, hash(category) AS axis, ratio AS value FROM normalized WHERE ratio <> 0"
    )
    profiles = _pivot_to_matrix(ratios_pdf)
    k = min(5, max(len(profiles) - 1, 0))
    neighbours_pdf = result.frame(
        "FROM result ORDER BY entity_id, similarity DESC, peer_id"
    )
    assert neighbours_pdf["entity_id"].tolist() == profiles.index.repeat(k).tolist()
    assert neighbours_pdf["place"].tolist() == list(range(1, k + 1)) * len(profiles)
    result.assert_none(
        "SELECT entity_id, peer_id FROM result GROUP BY ALL HAVING count(*) > 1 OR entity_id = peer_id"
    )
    if k:
        assert recall(profiles, neighbours_pdf, k) >= 0.8


def recall(profiles: pd.DataFrame, neighbours_pdf: pd.DataFrame, k: int) -> float:
    """Return recall@k against a brute-force search, asserting that the reported cosine similarities are correct."""
    unit_vectors = profiles.to_numpy() / np.linalg.norm(profiles, axis=1, keepdims=True)
    entity_indices, peer_indices = (
        profiles.index.get_indexer(neighbours_pdf[name])
        for name in ("entity_id", "peer_id")
    )
    np.testing.assert_allclose(
        neighbours_pdf["similarity"],
        (unit_vectors[entity_indices] * unit_vectors[peer_indices]).sum(axis=1),
        atol=1e-9,
    )
    # Each profile's best match is itself, so its k-th neighbour has rank k + 1.
    chunks = np.array_split(unit_vectors, len(unit_vectors) // 500 + 1)
    kth_similarity = np.concatenate(
        [
            np.partition(chunk @ unit_vectors.T, -k - 1)[:, -k - 1].copy()
            for chunk in chunks
        ]
    )
    return (
        neighbours_pdf["similarity"] >= kth_similarity[entity_indices] - 1e-6
    ).mean()


def learn_alias_matcher(result: Result) -> None:
    result.assert_columns_equal(
        """SELECT alias AS program, entity_id AS known_entity_id FROM crosswalk SEMI JOIN entities USING (entity_id)
           UNION SELECT program, NULL FROM scoped ANTI JOIN crosswalk ON program = alias WHERE program IS NOT NULL"""
    )
    result.assert_none(
        """FROM result WHERE (predicted_entity_id IS NULL) <> (confidence IS NULL) OR confidence NOT BETWEEN 0 AND 1
           OR (predicted_entity_id IS NOT NULL AND predicted_entity_id NOT IN (SELECT entity_id FROM entities))"""
    )
    labelled_pdf = result.frame("FROM result WHERE known_entity_id IS NOT NULL")
    if len(labelled_pdf) >= 100:
        assert (
            labelled_pdf["known_entity_id"] == labelled_pdf["predicted_entity_id"]
        ).mean() >= 0.93


def learn_payment_category(result: Result) -> None:
    training_labels_sql = (
        "(SELECT category FROM ledger WHERE year < 2017 AND category IS NOT NULL)"
    )
    result.assert_columns_equal(
        """SELECT voucher, voucher_line, distribution_line, year, month_num, vendor, dept_name, program,
                  amount::DOUBLE AS amount, category
           FROM ledger WHERE year >= 2017 OR category IS NULL"""
    )
    result.assert_none(
        f"FROM result WHERE (predicted_category IN {training_labels_sql}) IS NOT TRUE AND EXISTS {training_labels_sql}"
    )
    result.assert_none(
        """SELECT vendor, program, dept_name, month_num, amount FROM result
           GROUP BY ALL HAVING count(DISTINCT predicted_category) > 1"""
    )
    if result.value("SELECT count(category) FROM result") >= 1000:
        assert (
            result.value("SELECT avg((category = predicted_category)::INT) FROM result")
            >= 0.85
        )


def learn_expected_spend(result: Result) -> None:
    result.assert_columns_equal(
        """SELECT entity_id, sum(amount)::DOUBLE / count(DISTINCT year) AS yearly_spend
           FROM paid WHERE headcount > 0 GROUP BY entity_id HAVING sum(amount) > 0"""
    )
    pdf = result.rows.to_pandas()
    assert (np.isfinite(pdf["expected_spend"]) & (pdf["expected_spend"] > 0)).all()
    np.testing.assert_allclose(
        pdf["spend_index"], pdf["yearly_spend"] / pdf["expected_spend"]
    )
    if len(pdf) >= 100:
        baseline_error = (
            np.log(pdf["yearly_spend"] / pdf["yearly_spend"].median()).abs().mean()
        )
        assert np.log(pdf["spend_index"]).abs().mean() <= 0.75 * baseline_error


def cluster_spending_profiles(result: Result) -> None:
    profiles = _pivot_to_matrix(
        result.frame(
            """SELECT entity_id, category AS axis, total / sum(total) OVER (PARTITION BY entity_id) AS value
               FROM categories WHERE total > 0 AND category IS NOT NULL"""
        )
    )
    pdf = result.frame(
        "SELECT *, hash(entity_type) AS kind FROM result JOIN entities USING (entity_id) ORDER BY 1"
    )
    assert pdf["entity_id"].tolist() == profiles.index.tolist()
    if pdf.empty:
        return
    labels = pdf["cluster_id"].to_numpy()
    assert set(labels) <= set(range(6)) and len(set(labels)) == min(
        6, len(profiles.round(12).drop_duplicates())
    )
    centroids = profiles.groupby(labels).mean()
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assigned_distances = distances[
        np.arange(len(pdf)), centroids.index.get_indexer(labels)
    ]
    np.testing.assert_allclose(pdf["distance"], assigned_distances, atol=1e-9)
    assert (assigned_distances <= distances.min(axis=1) + 1e-12).mean() >= 0.95
    if len(pdf) >= 100:
        residuals_by_type = profiles - profiles.groupby(
            pdf["kind"].to_numpy()
        ).transform("mean")
        assert (assigned_distances**2).sum() <= 0.9 * (
            residuals_by_type.to_numpy() ** 2
        ).sum()


def forecast_monthly_spend(result: Result) -> None:
    result.assert_columns_equal("""SELECT entity_id, shown::INT AS month_num,
                  sum(if(year = 2016 AND m.month_num = shown, total, 0))::DOUBLE AS actual,
                  sum(if(year = 2015 AND m.month_num = shown, total, 0))::DOUBLE AS last_year
           FROM monthly m, range(1, 13) AS months(shown) WHERE m.month_num BETWEEN 1 AND 12
           GROUP BY entity_id, shown HAVING bool_or(year = 2015)""")
    pdf = result.rows.to_pandas()
    assert np.isfinite(pdf["forecast"]).all()
    if pdf["entity_id"].nunique() >= 100:
        errors = {
            name: (pdf[name] - pdf["actual"]).abs().sum()
            for name in ("forecast", "last_year")
        }
        assert errors["forecast"] <= 0.9 * errors["last_year"]
        assert abs(pdf["forecast"].sum() / pdf["actual"].sum() - 1) <= 0.15


def infer_successor_schools(result: Result) -> None:
    result.assert_none(
        "FROM result WHERE (successor_entity_id IS NULL) <> (basis IS NULL)"
    )
    result.assert_none("FROM result WHERE probability NOT BETWEEN 0 AND 1")
    result.assert_none(
        "SELECT book, program FROM result GROUP BY ALL HAVING count(*) > 1"
    )
    result.assert_none(
        f"""WITH dated AS (
                SELECT book, program, {sql_signature("vendor")} AS payee, year * 12 + month_num AS month
                FROM (SELECT 'ledger' AS book, * FROM ledger UNION ALL SELECT 'contract_ledger', * FROM contract_ledger)
                WHERE month_num BETWEEN 1 AND 12),
            taken AS (
                SELECT r.book, r.program, count(DISTINCT earlier.payee) AS shared
                FROM result r JOIN dated earlier USING (book, program) JOIN crosswalk ON entity_id = successor_entity_id
                JOIN dated later ON (later.book, later.program, later.payee) = (r.book, alias, earlier.payee)
                WHERE basis = 'vendors' AND later.month - last_year * 12 - last_month_num BETWEEN -2 AND 18
                GROUP BY ALL)
            FROM result LEFT JOIN taken USING (book, program)
            WHERE basis = 'vendors' AND (shared_vendors BETWEEN 1 AND shared) IS NOT TRUE"""
    )


def link_roster_editions(result: Result) -> None:
    loaded_roster_sql = f"(WITH {ROSTER_LINES_SQL} FROM loaded_roster)"
    result.assert_columns_equal(
        f"SELECT file_name, line_no, entity_id AS stated_entity_id FROM {loaded_roster_sql}"
    )
    result.assert_none(
        f"""SELECT entity, address, latitude, longitude, headcount, entity_type, band
            FROM result JOIN {loaded_roster_sql} USING (file_name, line_no)
            GROUP BY ALL HAVING count(DISTINCT [linked_entity_id]) > 1"""
    )
    pdf = result.frame("FROM result LEFT JOIN entities ON entity_id = stated_entity_id")
    known_pdf = pdf.dropna(subset="entity_id")
    new_pdf = pdf[pdf["entity_id"].isna() & pdf["stated_entity_id"].notna()]
    if known_pdf["entity_id"].nunique() >= 100:
        assert (known_pdf["linked_entity_id"] == known_pdf["entity_id"]).mean() >= 0.99
        assert new_pdf["linked_entity_id"].notna().mean() <= 0.2


def _pivot_to_matrix(long_pdf: pd.DataFrame) -> pd.DataFrame:
    return long_pdf.pivot(index="entity_id", columns="axis", values="value").fillna(0.0)


PROPERTY_CHECKS = {
    check.__name__: check
    for check in (
        size_adjusted_ratios,
        audit_sample,
        approx_amount_quantiles,
        approx_distinct_vendors,
        approx_frequent_vendors,
        similar_entities,
        learn_alias_matcher,
        learn_payment_category,
        learn_expected_spend,
        cluster_spending_profiles,
        forecast_monthly_spend,
        infer_successor_schools,
        link_roster_editions,
    )
}
