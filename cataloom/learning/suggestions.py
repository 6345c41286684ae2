"""Suggests values for missing product specification attributes.

Candidate values come from four evidence sources:

* ``main_spec``: a line with the same name in the product's main specification.
* ``text``: a value used in the product's category that appears in its description or XML text.
* ``similar_products``: the most common value among products that share an XML document with it.
* ``category``: the most common value in the product's category.

Confidence is estimated per source and attribute from products where the attribute is populated.
For example, variants share a manufacturer but not a model code, and a text match on "No" is not
informative for any attribute.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, count, expr, lower, xxhash64

from cataloom.functions.scalars import words
from cataloom.operators.content import (
    TEXT_TABLES,
    join_matching_links,
    extract_display_text,
)
from cataloom.operators.spec_insights import (
    ATTRIBUTE_KEY,
    spec_gaps,
    get_distinct_spec_values,
    compute_value_shares,
)
from cataloom.operators.specs import (
    SPEC_TABLES,
    main_spec_rows,
    get_product_categories,
    get_standard_description,
)
from cataloom.plans.concurrency import run_concurrently
from cataloom.plans.reshape import union_all
from cataloom.plans.sizing import will_broadcast
from cataloom.plans.skew import bloom_filter_join, skew_join
from cataloom.plans.staging import stage, stage_if_large
from cataloom.plans.windows import with_group_totals
from cataloom.sources.catalog import Catalog

_SLOT = ["prodid", *ATTRIBUTE_KEY]
_FACET = ["category", *ATTRIBUTE_KEY]
_PROPOSAL = [*_SLOT, "lines", "evidence", "confidence"]

# Prefix length, in words, used to search for a value in free text. Most values fit entirely.
_LEAD_WORDS = 3


def suggest_values(catalog: Catalog, min_coverage: float = 0.8) -> DataFrame:
    """Return ``prodid, head, name, suggested_value, evidence, confidence`` for each spec gap.

    Gaps come from :func:`~cataloom.operators.spec_insights.spec_gaps`. The highest-confidence
    suggestion is kept for each gap; ``confidence`` estimates the probability that it is correct.
    """
    catalog.require(*SPEC_TABLES, *TEXT_TABLES, "descriptions")
    spec_values, peer_groups, gaps, categories = run_concurrently(
        catalog.spark,
        lambda: get_distinct_spec_values(catalog).where("category IS NOT NULL"),
        lambda: _assign_peer_groups(catalog),
        lambda: stage(spec_gaps(catalog, min_coverage)),
        lambda: stage(get_product_categories(catalog)),
    )
    # Join peer groups while the values are still partitioned by product to avoid a shuffle.
    known = stage(
        skew_join(spec_values, peer_groups, "prodid", "left", like=catalog.ext_lines)
    )
    # Only (category, attribute) pairs with at least one gap need statistics.
    gap_facets = stage(gaps.select(*_FACET).distinct())
    known = skew_join(known, gap_facets, _FACET, "left_semi")
    if not will_broadcast(gap_facets):
        # Stage the result so its three consumers don't each repeat the shuffle.
        known = stage(known)
    value_shares = stage(compute_value_shares(known))

    def extract_candidates() -> DataFrame:
        main_spec_candidates = _extract_main_spec_candidates(
            catalog, categories, gap_facets
        )
        return union_all(
            [
                main_spec_candidates,
                _extract_text_candidates(catalog, categories, value_shares),
            ]
        )

    suggestion_dfs = run_concurrently(
        catalog.spark,
        lambda: _suggest_from_candidates(extract_candidates(), known, gaps),
        lambda: _suggest_from_peers(peer_groups, known, gaps),
        lambda: _suggest_from_category(value_shares, gaps),
    )
    best_suggestion = expr("max(struct(confidence, evidence, lines)) AS best")
    return (
        union_all(df.select(*_PROPOSAL) for df in suggestion_dfs)
        .groupBy(*_SLOT)
        .agg(best_suggestion)
        .selectExpr(
            *_SLOT, "best.lines AS suggested_value", "best.evidence", "best.confidence"
        )
    )


def _extract_main_spec_candidates(
    catalog: Catalog, categories: DataFrame, facets: DataFrame
) -> DataFrame:
    """Return main specification lines as candidate values for attributes with the same name."""
    lines = main_spec_rows(catalog).where("lines IS NOT NULL")
    categorized = skew_join(lines, categories, "prodid", like=catalog.main_lines)
    matched = skew_join(categorized, facets, ["category", "name"])
    return matched.selectExpr(*_SLOT, "lines", "'main_spec' AS evidence")


def _extract_text_candidates(
    catalog: Catalog, categories: DataFrame, value_shares: DataFrame
) -> DataFrame:
    """Return values found in a product's text that are used by multiple products in its category."""
    phrase_col = array_join(words(lower("lines")), " ").alias("phrase")
    phrases = stage(
        value_shares.where("product_count > 1").select(*_FACET, "lines", phrase_col)
    )
    description_matches = _match_phrases(
        get_standard_description(catalog), "prodid", "description", phrases
    )
    document_matches = _match_phrases(
        extract_display_text(catalog.content), "contentguid", "text", phrases
    )
    all_matches = union_all(
        [
            description_matches,
            join_matching_links(catalog, stage_if_large(document_matches)),
        ]
    )
    mentions = stage_if_large(all_matches.select("prodid", "phrase").distinct())
    matched = skew_join(
        skew_join(mentions, categories, "prodid"), phrases, ["category", "phrase"]
    )
    return matched.selectExpr(*_SLOT, "lines", "'text' AS evidence")


def _match_phrases(
    texts: DataFrame, id_col: str, text: str, phrases: DataFrame
) -> DataFrame:
    """Return ``id_col, phrase`` for each of the ``phrases`` found anywhere in a row's text."""
    tokenized = stage_if_large(texts.select(id_col, words(lower(text)).alias("words")))
    ngrams = (
        tokenized.selectExpr("*", "posexplode_outer(words) AS (start, word)")
        .selectExpr("*", f"explode(sequence(1, {_LEAD_WORDS})) AS length")
        .selectExpr(
            id_col, "start", "array_join(slice(words, start + 1, length), ' ') AS lead"
        )
    )
    prefixes = phrases.selectExpr(
        f"substring_index(phrase, ' ', {_LEAD_WORDS}) AS lead",
        "size(split(phrase, ' ')) AS length",
    )
    prefix_matches = bloom_filter_join(ngrams, stage(prefixes.distinct()), "lead")
    phrase_expr = "array_join(slice(words, place.start + 1, place.length), ' ')"
    candidates = (
        prefix_matches.groupBy(id_col)
        .agg(expr("collect_set(struct(start, length)) AS places"))
        .join(tokenized, id_col)
        .selectExpr(
            id_col, f"explode(transform(places, place -> {phrase_expr})) AS phrase"
        )
    )
    return skew_join(stage_if_large(candidates), phrases, "phrase", "left_semi")


def _suggest_from_candidates(
    candidates: DataFrame, known: DataFrame, gaps: DataFrame
) -> DataFrame:
    """Return candidates for gaps, scored by their source's per-attribute accuracy on known values."""
    # Known values are only compared for equality, so shuffle them as 64-bit hashes.
    attribute_hash = xxhash64(*ATTRIBUTE_KEY).alias("attribute")
    labels = known.where("is_first").select(
        "prodid", attribute_hash, expr("xxhash64(lines) answer")
    )
    keyed_candidates = stage_if_large(candidates).select("*", attribute_hash)
    labeled = skew_join(keyed_candidates, labels, ["prodid", "attribute"], "left")
    evaluated = stage(
        labeled.selectExpr(*candidates.columns, "xxhash64(lines) = answer AS correct")
    )
    source_confidence = evaluated.groupBy(*ATTRIBUTE_KEY, "evidence").agg(
        expr("count_if(correct) / (count(correct) + 1) AS confidence")
    )
    gap_candidates = skew_join(
        evaluated.where("correct IS NULL"), gaps, _SLOT, "left_semi"
    )
    return skew_join(
        gap_candidates, stage_if_large(source_confidence), [*ATTRIBUTE_KEY, "evidence"]
    )


def _assign_peer_groups(catalog: Catalog) -> DataFrame:
    """Return ``prodid, peers``, choosing each product's shared XML document with the fewest products."""
    links = stage_if_large(
        join_matching_links(catalog, catalog.content.select("contentguid")).distinct()
    )
    shared_links = with_group_totals(
        links, ["contentguid"], {"users": count("*")}
    ).where("users > 1")
    smallest_group = expr("min(struct(users, contentguid)).contentguid AS peers")
    return stage(shared_links.groupBy("prodid").agg(smallest_group))


def _suggest_from_peers(
    peer_groups: DataFrame, known: DataFrame, gaps: DataFrame
) -> DataFrame:
    """Suggest the most common value in the product's peer group for each gap.

    Values are aggregated per group, avoiding a pairwise self-join. For large groups, confidence
    approaches the top value's vote share; for small ones, it depends more on how often peer groups
    are unanimous on the attribute.
    """
    group_key = ["peers", *ATTRIBUTE_KEY]
    peer_gaps = stage(skew_join(gaps, peer_groups, "prodid"))
    peer_values = known.where("is_first AND peers IS NOT NULL")
    group_modes = (
        bloom_filter_join(
            peer_values,
            peer_gaps.select(*group_key).distinct(),
            group_key,
            "left_semi",
            like=peer_groups,
        )
        .groupBy(*group_key, "lines")
        .agg(expr("count(*) AS votes"))
        .groupBy(*group_key)
        .agg(expr("max(struct(votes, lines)) AS top"), expr("sum(votes) AS voters"))
        .selectExpr(*group_key, "top.*", "voters")
    )
    agreement_aggs = {
        "polls": expr("count_if(voters > 1)"),
        "unanimous": expr("count_if(voters > 1 AND votes = voters)"),
    }
    scored = with_group_totals(
        stage_if_large(group_modes), ATTRIBUTE_KEY, agreement_aggs
    ).selectExpr(
        "*",
        "'similar_products' AS evidence",
        "(votes - 1 + unanimous / (polls + 1)) / voters AS confidence",
    )
    return skew_join(peer_gaps, scored, group_key)


def _suggest_from_category(value_shares: DataFrame, gaps: DataFrame) -> DataFrame:
    """Suggest the most common value in the product's category for each gap."""
    category_modes = value_shares.groupBy(*_FACET).agg(
        expr("max(struct(share, product_count, lines)) AS top")
    )
    # Discount low counts: a value seen on only one product gets zero confidence.
    confidence_expr = (
        "top.share * (top.product_count - 1) / top.product_count AS confidence"
    )
    suggestions = skew_join(gaps, stage_if_large(category_modes), _FACET)
    return suggestions.selectExpr(
        "*", "top.lines", "'category' AS evidence", confidence_expr
    )
