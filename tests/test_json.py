"""Tests for splitting and merging JSON objects. The malformed inputs are synthetic."""

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from cataloom import register_json_functions
from cataloom.functions.ordering import SortOrder
from cataloom.operators.json_tables import json_from_members, json_members, json_merge
from cataloom.plans.reshape import create_literal_table
from tests.support import assert_rows, get_physical_plan, collect_rows

DEEPLY_NESTED_JSON = "[" * 2000 + "]" * 2000
MERGE_CASES = [
    ('{"a":1}', '{"a":"1"}', '{"a":1,"a":"1"}'),
    (None, ' {\n"a" : [ 1.50 , {"b" : "},"} ] } ', '{"a":[ 1.50 , {"b" : "},"} ]}'),
    ('{"\\u00e9\\/\\n":"\\u00e9\\/"}', "{ }", '{"é/\\n":"\\u00e9\\/"}'),
    (
        f'{{"n":{"9" * 5000}}}',
        f'{{"d":{DEEPLY_NESTED_JSON}}}',
        f'{{"n":{"9" * 5000},"d":{DEEPLY_NESTED_JSON}}}',
    ),
    ("{}", "{}", None),
    (None, None, None),
]
INVALID_JSON_OBJECTS = [
    "",
    "null",
    "[{}]",
    '"{}"',
    "{'a':1}",
    '{"a":1,}',
    '{"a":01}',
    '{"a":NaN}',
    '{"a":"\t"}',
    '{"a":"\\x41"}',
    '{"a" 1}',
    '{"a":}',
    '{"a":1 "b":2}',
    '{"a":1,,"b":2}',
    '{"a":1',
    "{,}",
    "{1:2}",
    '{"\\ud800":1}',
    "{}{}",
    "{} ok",
    "\N{NO-BREAK SPACE}{}",
]

VALUES = st.recursive(
    st.none() | st.booleans() | st.integers() | st.text(max_size=5),
    lambda children: (
        st.lists(children, max_size=3)
        | st.dictionaries(st.text(max_size=3), children, max_size=3)
    ),
    max_leaves=4,
)
VALUE_TEXTS = st.builds(json.dumps, VALUES, indent=st.sampled_from([None, 1]))
MEMBERS = st.lists(
    st.tuples(st.text('a"\\,:{}\né📦', max_size=3), VALUE_TEXTS), max_size=3
)
OBJECTS = st.lists(MEMBERS, min_size=12, max_size=12)
few_examples = settings(max_examples=5, deadline=None, derandomize=True, database=None)


def written(members, space=" "):
    serialized_members = [
        f"{json.dumps(key, ensure_ascii=bool(space))}{space}:{value}"
        for key, value in members
    ]
    return f"{space}{{{f'{space},'.join(serialized_members)}{space}}}"


def test_merges_objects_without_shuffle(spark):
    input_df = create_literal_table(
        spark, [case[:2] for case in MERGE_CASES], "a string, b string"
    )
    merged_df = json_merge(input_df, ["a", "b"])
    assert_rows(merged_df, [(*case, False) for case in MERGE_CASES])
    assert "Exchange" not in get_physical_plan(merged_df)


def test_json_functions_are_callable_from_sql(spark):
    register_json_functions(spark)
    cases = [*MERGE_CASES, ('{"a":1}', "[1]", None)]
    input_df = create_literal_table(
        spark, [case[:2] for case in cases], "a string, b string"
    )
    assert_rows(input_df.selectExpr("*", "json_merge(a, b)"), cases)
    assert_rows(
        spark.sql("""SELECT inline(json_members('{"a": 1.50}'))"""), [("a", "1.50")]
    )


def test_merge_rejects_malformed_or_non_object_json(spark):
    input_df = create_literal_table(
        spark,
        [('{"a":1}', text) for text in INVALID_JSON_OBJECTS],
        "a string, b string",
    )
    merged_df = json_merge(input_df, ["a", "b"]).drop("a")
    assert_rows(merged_df, [(text, None, True) for text in INVALID_JSON_OBJECTS])


def test_strict_mode_fails_on_rejected_input(spark):
    input_df = create_literal_table(
        spark, [("{}", None), ("{}", "[1]")], "a string, b string"
    )
    assert json_merge(input_df.where("b IS NULL"), ["a", "b"], strict=True).count() == 1
    with pytest.raises(
        PySparkException, match=r"Only JSON objects can be merged.*\[1\]"
    ):
        json_merge(input_df, ["a", "b"], strict=True).collect()


@few_examples
@given(OBJECTS)
def test_members_round_trip_with_raw_values_preserved(spark, objects):
    input_df = create_literal_table(
        spark, list(enumerate(map(written, objects))), "id int, json string"
    )
    members_df = json_members(input_df, "json").drop("json")
    assert_rows(
        members_df,
        [
            (n, pos, *member)
            for n, members in enumerate(objects)
            for pos, member in enumerate(members)
        ],
    )
    assert_rows(
        json_from_members(members_df, ["id"], SortOrder(ascending=("pos",))),
        [
            (n, written(members, space=""), len(members))
            for n, members in enumerate(objects)
            if members
        ],
    )


@few_examples
@given(OBJECTS)
def test_merge_is_associative(spark, objects):
    json_strings = list(map(written, objects))
    triples = list(zip(json_strings, json_strings[1:], json_strings[2:]))
    input_df = create_literal_table(spark, triples, "a string, b string, c string")

    def merge_in_two_steps(first_columns, second_columns):
        intermediate_df = (
            json_merge(input_df, first_columns)
            .withColumnRenamed("merged", "inner")
            .drop("rejected")
        )
        return collect_rows(json_merge(intermediate_df, second_columns).drop("inner"))

    assert merge_in_two_steps(["a", "b"], ["inner", "c"]) == merge_in_two_steps(
        ["b", "c"], ["a", "inner"]
    )


def test_validation_is_independent_of_nesting_depth(spark):
    def nest_deeply(fragment):
        return '{"a" : [ 1, ' * 25_000 + fragment + ' ] , "b":{}}' * 25_000

    valid = ['"]}"', "[ ]", '{"k":[true,null,-1.5e3]}']
    invalid = ["", "[1,]", "[1}", '{"k":1,}', '{"k" 1}', "{1:2}", "NaN", "1 2", "["]
    rows = [
        (fragment, nest_deeply(fragment), '{"z":0}') for fragment in valid + invalid
    ]
    merged_df = json_merge(
        create_literal_table(spark, rows, "core string, a string, b string"), ["a", "b"]
    )
    assert {
        row.core: row.merged for row in merged_df.where("NOT rejected").collect()
    } == {
        fragment: '{"a":'
        + nest_deeply(fragment)[7:].removesuffix(' , "b":{}}')
        + ',"b":{},"z":0}'
        for fragment in valid
    }
