"""Define the product document layout and render it from a product's sections.

*Sections* are typed columns, such as the list of ``images``. *Members* are the top-level entries
of the document, as JSON text; several members can reference the same section.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, get, when

from cataloom.codes import (
    BOX_CONTENTS,
    KEY_SELLING_POINTS,
    MARKETING_TEXT,
    PRODUCT_FEATURES,
)
from cataloom.functions.json_text import (
    build_json_object,
    render_template,
    concat_members,
    json_string,
    json_value,
    get_template_placeholders,
)
from cataloom.operators.content import Pairing

# Keys and fixed headings that consumers expect, in document order. "$name" is a section placeholder.
_MARKETING = {"name": "Marketing Description", "lines": "$marketing"}
_FEATURES = {"head": "Product Features", "items": "$features"}
SELLING_POINTS = {"name": "Key Selling Points", "lines": "$selling_points"}

PICTURE_MEMBERS = {
    "ccs-tiled-gallery": {"images": "$images"},
    "ccs-gallery": {"images": "$images"},
    "ccs-standard-image": {"json_array_elements": "$first_image"},
}
TEXT_MEMBERS = {
    "ccs-mkt-desc": {"lines": "$marketing"},
    "ccs-in-the-box": {"lines": "$box"},
    "ccs-features": {"items": "$features"},
    "ccs-ksp-features": {"features": _FEATURES},
    "ccs-mkt-ksp-features": {"mktDesc": _MARKETING, "features": _FEATURES},
}
SPEC_MEMBERS = {
    "ccs-standard-desc": "$description",
    "ccs-product-name": "$description",
    "ccs-main-spec": {"items": "$main_spec"},
    "ccs-ext-spec": {"blocks": "$ext_spec"},
}
MEMBERS = PICTURE_MEMBERS | TEXT_MEMBERS | SPEC_MEMBERS

_WITH_SELLING_POINTS = {
    "ccs-ksp-features": {"features": _FEATURES, "ksp": SELLING_POINTS}
}

# Members that use one of these sections are omitted if it is missing; other lists render as null.
_OPTIONAL_SECTIONS = {"images", "first_image", "description"}

_ITEMS = "array<struct<name:string,lines:string>>"
SECTION_TYPES = {
    "description": "string",
    "images": "array<struct<full:string,w:int,h:int,s200:string,p75:string>>",
    "marketing": "array<string>",
    "selling_points": "array<string>",
    "box": "array<string>",
    "features": _ITEMS,
    "main_spec": _ITEMS,
    "ext_spec": f"array<struct<head:string,items:{_ITEMS}>>",
}


@dataclass(frozen=True)
class DocumentOptions:
    """Options for customizing the standard document.

    Attributes:
        selling_points: include the key selling points, which are omitted by default.
        plain_text: leave text from XML unescaped, for consumers that do not render markup.
        omit_empty: omit members that have no data, rather than rendering null lists.
        pairing: how to pair lists of feature names and texts that differ in length.
        strict_numbers: fail on a non-integer image attribute, rather than drop the image.
        features_from: id of a product whose features are used in every document.
    """

    selling_points: bool = False
    plain_text: bool = False
    omit_empty: bool = False
    pairing: Pairing = "pad"
    strict_numbers: bool = False
    features_from: str | None = None

    @property
    def media_types(self) -> list[int]:
        """The XML media types included in the document."""
        default_types = [MARKETING_TEXT, BOX_CONTENTS, PRODUCT_FEATURES]
        return (
            [*default_types, KEY_SELLING_POINTS]
            if self.selling_points
            else default_types
        )

    @property
    def templates(self) -> dict[str, Any]:
        """The template of each member."""
        return MEMBERS | _WITH_SELLING_POINTS if self.selling_points else MEMBERS


DEFAULT_OPTIONS = DocumentOptions()


def render_document_members(
    sections_df: DataFrame,
    options: DocumentOptions = DEFAULT_OPTIONS,
    keys: Iterable[str] = MEMBERS,
) -> DataFrame:
    """Replace section columns with a JSON text column for each of ``keys``; null where omitted.

    Each section is rendered once, however many members reference it. Other columns are kept.
    """
    members, used_sections = [], {}
    for key in keys:
        template = options.templates[key]
        placeholders = get_template_placeholders(template)
        used_sections |= dict.fromkeys(placeholders)
        member = render_template(template)
        if options.omit_empty or _OPTIONAL_SECTIONS.issuperset(placeholders):
            member = when(_any_present(placeholders), member)
        members.append(member.alias(key))
    rendered_df = sections_df.withColumns(
        {name: _render_section_json(name, options) for name in used_sections}
    )
    other_columns = [
        name
        for name in sections_df.columns
        if name not in (*SECTION_TYPES, "described")
    ]
    return rendered_df.select(*other_columns, *members)


def member_text(keys: Iterable[str]) -> Column:
    """Concatenate :func:`render_document_members` columns into a possibly empty JSON fragment."""
    return concat_members({key: key for key in keys})


def render_document() -> Column:
    """Build the JSON document from a row of :func:`render_document_members` output."""
    return build_json_object(member_text(MEMBERS))


def _render_section_json(section: str, options: DocumentOptions) -> Column:
    if section == "description":
        is_present = "description IS NOT NULL" if options.omit_empty else "described"
        return when(expr(is_present), json_string(section))
    return json_value(get("images", 0) if section == "first_image" else section)


def _any_present(sections: Sequence[str]) -> Column:
    return expr(" OR ".join(f"{section} IS NOT NULL" for section in sections))
