"""Test specification comparisons at their threshold boundaries."""

import pytest

from cataloom.operators import spec_insights
from cataloom.operators.similarity import identical_products
from tests.support import assert_rows


@pytest.fixture
def specified(catalog_of):
    """Return a factory that builds a catalog from (product, name, value) extended spec lines.

    Products default to the "Kettles" category.
    """

    def build_catalog(ext, main=(), uncategorized=()):
        categorized = {prodid for prodid, *_ in ext} - set(uncategorized)
        main = [*main, *((prodid, "Category", "Kettles") for prodid in categorized)]
        texts = {"Basics", *(text for _, *line in [*ext, *main] for text in line)}
        terms = [(repr(text), text) for text in texts]
        return catalog_of(
            main_lines=[(prodid, *map(repr, line), 1) for prodid, *line in main],
            ext_lines=[
                (prodid, *map(repr, ["Basics", *line])) for prodid, *line in ext
            ],
            main_terms=terms,
            ext_terms=terms,
        )

    return build_catalog


def test_no_conflict_when_specs_share_a_value(specified):
    catalog = specified(
        ext=[("A", "Finish", "Teal"), ("B", "Finish", "teal"), ("C", "Finish", None)]
        * 2,
        main=[
            (prodid, "Finish", value) for prodid in "ABC" for value in ("Teal", "Chalk")
        ],
    )
    conflicts_df = spec_insights.spec_conflicts(catalog)
    assert_rows(conflicts_df, [("B", "Finish", ("Chalk", "Teal"), ("teal",))])


def test_spec_gaps_require_80_percent_attribute_coverage(specified):
    ext = [(prodid, 'Lid "A"', None) for prodid in "ABCD"]
    ext += [(prodid, "Spout", "Yes") for prodid in "ABCCCZ"] + [("E", None, "Yes")]
    gaps_df = spec_insights.spec_gaps(specified(ext, uncategorized="Z"))
    assert_rows(gaps_df, [("E", "Basics", 'Lid "A"', "Kettles", 0.8)])


def test_facet_share_counts_multivalued_product_once(specified):
    ext = [("A", "Room", "Hall"), ("A", "Room", "Shed"), *[("B", "Room", "Shed")] * 2]
    ext += [("C", "Room", None), ("Z", "Room", "Hall")]
    facets_df = spec_insights.spec_facets(specified(ext, uncategorized="Z")).drop(
        "head", "name"
    )
    assert_rows(
        facets_df,
        [
            ("Kettles", "Hall", 1, 0.5),
            ("Kettles", "Shed", 2, 1.0),
            (None, "Hall", 1, 1.0),
        ],
    )


def test_exact_factor_of_ten_from_median_is_not_an_outlier(specified):
    masses = [
        "0.029999 g",
        "0.03 g",
        "0.2 g",
        "0.4 g",
        "3 g",
        "3.000001 g",
        "900 kg",
        "900g",
    ]
    catalog = specified([(f"P{n}", "Mass", mass) for n, mass in enumerate(masses)])
    outliers_df = spec_insights.find_measurement_outliers(catalog).select(
        "amount", "median"
    )
    assert_rows(outliers_df, [(0.029999, 0.3), (3.000001, 0.3)])


def test_identical_products_ignore_duplicates_order_and_nulls(specified):
    ext = [("B", "Lid", "Yes"), ("B", "Spout", "No"), ("B", "Spout", "No")]
    ext += [("A", "Spout", "No"), ("A", "Lid", "Yes"), ("A", "Room", None)]
    ext += [("C", "Lid", "No"), ("C", "Spout", "Yes"), ("D", "Lid", "Yes")]
    assert_rows(identical_products(specified(ext)), [("A", "A", 2), ("B", "A", 2)])
