"""Tests for property mappings, JSON functions and request payloads."""

import json

import pytest
from pyspark.sql.functions import parse_json

from ferryline.functions.json_values import (
    is_valid_json,
    parse_json_object,
    json_values_equal,
)
from ferryline.operators.mapping import with_payloads
from ferryline.sources import configuration, schemas
from ferryline.sources.configuration import PropertyMappings, load_won_stages
from tests.support import MAPPINGS, collect_by_key, change, make_df


def collect_request_items(spark, changes):
    """Return each change's parsed request item or skip reason, keyed by row ID."""
    payloads_df = with_payloads(make_df(spark, schemas.QUEUE, changes), MAPPINGS)
    results = collect_by_key(payloads_df, "row_id", "payload", "skip_reason")
    return {
        row_id: reason or json.loads(payload)
        for row_id, (payload, reason) in results.items()
    }


def test_mapping_renames_keys_and_preserves_json_types(spark):
    cases = {
        '{"src_mail": "a@x.example", "src_spend": 1200}': {
            "email": "a@x.example",
            "spend": 1200,
        },
        '{"src_spend": "1200", "unknown": 1, "SRC_MAIL": "x"}': {"spend": "1200"},
        '{"src_mail": null, "src_spend": 0.5}': {"spend": 0.5},
        '{"src_mail": "", "src_spend": 0, "src_tags": false}': {
            "email": "",
            "spend": 0,
            "tags": False,
        },
        '{"src_spend": 123456789012345678901234567890}': {
            "spend": 123456789012345678901234567890
        },
        '{"src_tags": {"b": [1, "é"], "a": null}}': {"tags": '{"a":null,"b":[1,"é"]}'},
        json.dumps({"src_mail": '"🌿\n'}): {"email": '"🌿\n'},
        json.dumps({"src_mail": "é" * 100_000}): {"email": "é" * 100_000},
    }
    items = collect_request_items(
        spark, [change(text, properties=text) for text in cases]
    )
    for text, expected in cases.items():
        assert json.dumps(items[text]["properties"], sort_keys=True) == json.dumps(
            expected, sort_keys=True
        )


def test_edge_case_values_follow_spark_json_parser(spark):
    cases = {
        "[1.0,2.50,1e3]": "[1,2.5,1000.0]",
        "1e400": "Infinity",
        '{"\N{FULLWIDTH TILDE}":1,"😀":2}': '{"😀":2,"\N{FULLWIDTH TILDE}":1}',
    }
    deeply_nested = "[" * 1100 + "]" * 1100
    items = collect_request_items(
        spark,
        [
            change(value, properties=f'{{"src_tags": {value}}}')
            for value in [*cases, deeply_nested]
        ],
    )
    assert items.pop(deeply_nested) == "BAD_JSON"
    assert {value: item["properties"]["tags"] for value, item in items.items()} == cases


def test_rejects_oversized_mappings_file_before_parsing(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(configuration, "MAX_FILE_BYTES", 5)
    (tmp_path / "mappings.json").write_text("not even JSON")
    with pytest.raises(ValueError, match="over 5 bytes"):
        PropertyMappings.from_json_file(spark, str(tmp_path / "mappings.json"))


def test_prefers_target_id_and_falls_back_to_business_key(spark):
    business_key_fields = {
        "business_key": "a@x.example",
        "business_key_property": "email",
    }
    items = collect_request_items(
        spark,
        [
            change("id", target_id="123", **business_key_fields),
            change("zero", target_id="0"),
            change("blank", target_id=" "),
            change("key", target_id="", **business_key_fields),
        ],
    )
    properties = {"properties": {"spend": 1}}
    assert items == {
        "id": {"id": "123", **properties},
        "zero": {"id": "0", **properties},
        "blank": {"id": " ", **properties},
        "key": {"id": "a@x.example", "idProperty": "email", **properties},
    }


def test_invalid_changes_get_first_matching_skip_reason(spark):
    changes = [
        change("array", properties="[]", target_id=None),
        change("empty", properties="{}", target_id=None),
        change("only null", properties='{"src_mail": null}'),
        change("unknown type", object_type="tickets"),
        change("no id", target_id=None),
        change(
            "unnamed key",
            target_id=None,
            business_key="a@x.example",
            business_key_property="",
        ),
    ]
    assert collect_request_items(spark, changes) == {
        "array": "BAD_JSON",
        "empty": "NO_PROPERTIES",
        "only null": "NO_PROPERTIES",
        "unknown type": "NO_PROPERTIES",
        "no id": "NO_IDENTITY",
        "unnamed key": "NO_IDENTITY",
    }


def test_json_validation_requires_single_complete_value(spark):
    objects = ["{}", ' {"a": 1}\n']
    non_objects = ["null", "17", '"{}"', "[{}]"]
    # Intentionally malformed JSON.
    invalid = [
        None,
        "",
        " ",
        '{"a": 1} x',
        "{}]",
        "{},{}",
        "1,3",
        '{"a": 1,}',
        "{'a': 1}",
        "NaN",
        '{"a',
    ]
    input_df = spark.createDataFrame(
        [(text,) for text in objects + non_objects + invalid], "text string"
    )
    result_df = input_df.withColumns(
        {
            "valid": is_valid_json("text"),
            "object": parse_json_object("text").isNotNull(),
        }
    )
    assert collect_by_key(result_df, "text", "valid", "object") == {
        **dict.fromkeys(objects, (True, True)),
        **dict.fromkeys(non_objects, (True, False)),
        **dict.fromkeys(invalid, (False, False)),
    }


def test_json_equality_requires_matching_types(spark):
    equal_pairs = [
        ("12e3", "12000"),
        ("1.50", "1.5"),
        (json.dumps("é"), '"é"'),
        ("1e40", "10e39"),
    ]
    unequal_pairs = [
        ("1", '"1"'),
        ("1", "true"),
        (str(2**53 + 1), str(2**53)),
        ("1e-20", "0"),
        ("1", None),
    ]
    pairs_df = spark.createDataFrame(
        equal_pairs + unequal_pairs, "one string, other string"
    )
    is_equal = json_values_equal(parse_json("one"), parse_json("other"))
    assert [row.same for row in pairs_df.withColumn("same", is_equal).collect()] == [
        True
    ] * 4 + [False] * 5


def test_mappings_load_identically_from_file_and_table(spark, tmp_path):
    mapping_config = {"contacts": {"a": "x", "b.c": "y"}, "deals": {"a": "x"}}
    path = tmp_path / "mappings.json"
    path.write_text(json.dumps(mapping_config, indent=2))
    file_mappings = PropertyMappings.from_json_file(spark, str(path))
    assert file_mappings.entries == [
        ("contacts", "a", "x"),
        ("contacts", "b.c", "y"),
        ("deals", "a", "x"),
    ]
    assert (
        PropertyMappings.from_table(file_mappings.as_table(spark)).entries
        == file_mappings.entries
    )


def test_rejects_ambiguous_or_malformed_mappings():
    with pytest.raises(ValueError, match="two source keys feed 'x'"):
        PropertyMappings.from_dict({"contacts": {"a": "x", "b": "x"}})
    with pytest.raises(ValueError, match="'a' is mapped twice"):
        PropertyMappings([("contacts", "a", "x"), ("contacts", "a", "y")])
    with pytest.raises(ValueError, match="expected source keys"):
        PropertyMappings.from_dict({"contacts": {"a": None}})


def test_rejects_conflicting_or_oversized_stage_tables(spark, monkeypatch):
    stages_df = make_df(
        spark,
        schemas.WON_STAGES,
        [{"pipeline": "sales", "won_stage": name} for name in "abc"],
    )
    with pytest.raises(ValueError, match="more than one won stage"):
        load_won_stages(stages_df)
    monkeypatch.setattr(configuration, "MAX_ENTRIES", 2)
    with pytest.raises(ValueError, match="too many"):
        load_won_stages(stages_df)
