"""Tests for image renditions, variants and gallery ordering."""

import pytest
from pyspark.errors import PySparkException

from cataloom.operators import images
from cataloom.operators.selection import select_products
from tests.support import assert_rows


@pytest.fixture
def pictured(catalog_of):
    """Return a catalog factory that takes (prodid, guid, imageid, width, weight) tuples.

    The guid is used as both the asset ID and its URL.
    """

    def build_catalog(*renditions):
        attributes = [
            (guid, code, value)
            for _, guid, imageid, width, weight in renditions
            for code, value in [(3, width), (4, "10"), (7, weight), (8, imageid)]
        ]
        return catalog_of(
            assets=[(guid, 15, guid) for _, guid, *_ in renditions],
            links=[(prodid, guid) for prodid, guid, *_ in renditions],
            attributes=[(guid, code, repr(value)) for guid, code, value in attributes],
            attribute_values=list({(repr(value), value) for *_, value in attributes}),
        )

    return build_catalog


def make_image_renditions(imageid, weight, widths=("75", "200", "400"), prodid="P"):
    return [
        (prodid, f"{imageid}{n}", imageid, width, weight)
        for n, width in enumerate(widths)
    ]


def test_only_plain_integers_are_parsed_as_numbers(pictured):
    valid_widths = {"+75": 75, " 0200\n": 200, "-2147483648": -(2**31), None: None}
    invalid_widths = [
        "75px",
        "400.0",
        "1e3",
        "",
        "2147483648",
        "٧٥",
        "7 5",
        "\N{NO-BREAK SPACE}75",
    ]
    catalog = pictured(
        *make_image_renditions("a", "1", [*valid_widths, *invalid_widths])
    )
    assert_rows(
        images.build_image_renditions(catalog).select("width"),
        [(n,) for n in valid_widths.values()],
    )
    dropped_df = images.dropped_renditions(catalog).select("bad_numbers")
    assert_rows(dropped_df, [(f"width={text}",) for text in invalid_widths])


def test_strict_mode_fails_only_for_selected_products(pictured):
    catalog = pictured(
        *make_image_renditions("a", "1"),
        *make_image_renditions("b", "1", ["75px"], prodid="Q"),
    )
    assert (
        images.build_image_renditions(
            select_products(catalog, "P"), strict=True
        ).count()
        == 3
    )
    with pytest.raises(PySparkException, match="Image b0 of product Q has width=75px"):
        images.build_image_renditions(catalog, strict=True).collect()


def test_tied_widths_produce_all_variant_combinations(pictured):
    renditions_df = images.build_image_renditions(
        pictured(*make_image_renditions("a", "1", ["75", "200", "400"] * 2))
    )
    assert images.build_image_variants(renditions_df).distinct().count() == 8


def test_variants_require_both_thumbnails_and_can_reuse_one_as_full_size(pictured):
    catalog = pictured(
        *make_image_renditions("a", "1", ["75", "200"]),
        *make_image_renditions("b", "1", ["200", "400"]),
    )
    variants_df = images.build_image_variants(images.build_image_renditions(catalog))
    assert_rows(variants_df.select("full", "s200", "p75"), [("a1", "a1", "a0")])


def test_image_ids_are_scoped_per_product(pictured):
    catalog = pictured(("P", "small", "a", "75", "1"), ("Q", "large", "a", "200", "1"))
    assert images.build_image_variants(images.build_image_renditions(catalog)).isEmpty()


def test_gallery_sorts_by_weight_descending_with_nulls_first(pictured):
    weights = {"a": "-2147483648", "b": "9", "c": None, "d": "10", "e": "9"}
    catalog = pictured(
        *(
            row
            for imageid, weight in weights.items()
            for row in make_image_renditions(imageid, weight)
        )
    )
    renditions_df = images.build_image_renditions(catalog)
    gallery = (
        images.build_image_gallery(images.build_image_variants(renditions_df))
        .first()
        .images
    )
    assert [image.full for image in gallery] == ["c2", "d2", "b2", "e2", "a2"]
    assert_rows(images.standard_image(renditions_df), [("P", *gallery[0])])
