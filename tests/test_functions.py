import hashlib
import json
import random
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql.functions import col, isnotnull, struct

from grantlake.arguments import parse_years, get_scheduled_years, resolve_utc_time
from grantlake.functions import dates, paths
from grantlake.functions.json_text import (
    is_valid_json,
    explode_json_members,
    parse_json_members,
    with_parsed_json,
)
from grantlake.functions.keys import build_surrogate_key
from grantlake.functions.verbatim import extract_raw_json_elements
from grantlake.operators.conform import conform_to_schema
from tests.support import get_executed_plan, make_df, collect_sorted_rows

JSON_SCHEMA = {
    "name": "string",
    "n": "int",
    "items": [{"id": "bigint", "ok": "boolean"}],
}


def evaluate_on_parsed_json(spark, texts, column) -> dict:
    df = make_df(spark, "text string", [(text,) for text in texts])
    return dict(
        collect_sorted_rows(
            with_parsed_json(df, "text", JSON_SCHEMA, "record").select("text", column)
        )
    )


def test_type_mismatches_become_null_without_affecting_other_fields(spark):
    expected = {
        '{"name": 7, "n": 7}': ("7", 7, None),
        '{"name": "a", "n": "12"}': ("a", None, None),
        '{"name": "a", "n": 12.0}': ("a", None, None),
        '{"name": "a", "n": 99999999999}': ("a", None, None),
        '{"name": true, "n": 1}': (None, 1, None),
        '{"name": {"a": 1}, "n": 1}': (None, 1, None),
        '{"name": "true"}': ("true", None, None),
        '{"name": "[]"}': ("[]", None, None),
        '{"name": "a", "name": "b"}': ("b", None, None),
        '{"items": {"id": 1}}': (None, None, None),
        '{"items": [{"id": "1", "ok": true}, null]}': (
            None,
            None,
            [(None, True), None],
        ),
        '{"items": [5, {"id": 2, "ok": "Y"}], "n": 3}': (None, 3, [None, (2, None)]),
    }
    assert evaluate_on_parsed_json(spark, expected, "record") == expected


def test_json_fields_are_parsed_independently(spark):
    cases = {
        '"name": 12345678.5': ("12345678.5", None, None),
        '"name": 5.0': ("5.0", None, None),
        '"name": -1.50e400': ("-1.50e400", None, None),
        '"name": 99999999999999999999': ("99999999999999999999", None, None),
        '"name": " 1.5\\" x", "n": 1': (' 1.5" x', 1, None),
        '"name": "", "n": 1, "n": "one"': ("", None, None),
        '"name": "a", "name": {"a": 1}': (None, None, None),
        '"n": 1, "n": 2, "items": [{"id": 1}, 7]': (None, 2, [(1, None), None]),
        '"items": [{"id": 1.5, "ok": false}, {"id": 3}]': (
            None,
            None,
            [(None, False), (3, None)],
        ),
    }
    sibling_fields = [
        '"title": "plain"',
        '"title": "[18F] imaging"',
        '"title": true, "title": 0.5',
    ]
    expected = {
        f"{{{fields}, {sibling}}}": cases[fields]
        for fields in cases
        for sibling in sibling_fields
    }
    df = make_df(spark, "text string", zip(expected))
    parsed_df = with_parsed_json(
        df, "text", JSON_SCHEMA | {"title": "string"}, "record"
    )
    assert (
        dict(
            collect_sorted_rows(
                parsed_df.select("text", col("record").dropFields("title"))
            )
        )
        == expected
    )


def test_parsing_requires_exactly_one_json_value(spark):
    # Synthetic, intentionally malformed JSON.
    malformed = [
        "",
        " ",
        "{bad",
        '{"n": 1',
        '{"n": 1} x',
        "{}{}",
        "{},{}",
        "{}]",
        "{}]}",
        "{'n': 1}",
    ]
    malformed += [
        '{"n": NaN}',
        '{"n": 1,}',
        '{"name": "a\tb"}',
        '{"n": 01}',
        '{}],"x":[{}',
        None,
    ]
    malformed += ["{},null,null]}", "{},null", '{},{},{}],"x":[{}']
    malformed += ['{"name":"B"},null,null],"x":[1', '{}],"items":[{}']
    non_objects = ["null", "42", '"text"', "true", '[{"n": 1}]']
    objects = ["{}", ' {"n": 1} ', '{"unknown": [1, {"a": null}]}']
    checks = struct(
        is_valid_json("text"),
        isnotnull("record"),
        parse_json_members("text").isNotNull(),
    )
    assert evaluate_on_parsed_json(
        spark, malformed + non_objects + objects, checks
    ) == {
        **dict.fromkeys(malformed, (False, False, False)),
        **dict.fromkeys(non_objects, (True, False, False)),
        **dict.fromkeys(objects, (True, True, True)),
    }


def test_member_types_are_inferred_from_literal_syntax(spark):
    literals_by_type = {
        "null": ["null"],
        "boolean": ["false"],
        "integer": ["-0", "9" * 20, "9" * 50],
        "float": ["1.0", "1e2", "1e400", "9" * 20 + ".0"],
        "string": ['"1"', '""', '"true"', json.dumps('\\"' * 50_000)],
        "array": ["[]", '[1, "a"]'],
        "object": ["{}", '{"b": 1, "b": 2}'],
    }
    cases = {
        f'{{"a": 0, "a": {v}}}': json_type
        for json_type, values in literals_by_type.items()
        for v in values
    }
    members = explode_json_members(
        make_df(spark, "text string, copy string", zip(cases, cases)), "text"
    )
    assert collect_sorted_rows(members, "copy", "json_type") == sorted(cases.items())
    assert collect_sorted_rows(members.select("field_name").distinct()) == [("a",)]


def test_strings_beyond_default_parser_limit_are_parsed_in_full(spark):
    df = spark.range(1).selectExpr(
        "to_json(struct(repeat('ab', 11e6 + id) AS name)) AS text"
    )
    parsed_df = with_parsed_json(df, "text", JSON_SCHEMA, "record")
    assert collect_sorted_rows(parsed_df, "length(record.name)") == [(22_000_000,)]


def test_filter_on_parsed_field_does_not_reparse_json(spark):
    df = spark.range(3).selectExpr("to_json(struct(id AS n)) AS text")
    parsed_df = with_parsed_json(df, "text", JSON_SCHEMA, "record")
    plan = get_executed_plan(
        parsed_df.filter("record.n > 0").select("record.name", "record.items")
    )
    # The second full parse is the syntax check, which only runs for records with parse errors.
    assert (
        plan.count("from_json(StructField(seal_") == 2
        and plan.count("StructField(unused") == 1
    )


def test_array_elements_are_extracted_verbatim(spark):
    elements = [
        '{"a": 1.50, "b":"\\u00e9 ],"}',
        "0.1234567890123456789012",
        "1e400",
        '"5"',
        "null",
    ]
    expected = {
        '{"x": {"results": [1]}, "results" : [ '
        + " , ".join(elements)
        + ' ], "y": []}': elements,
        json.dumps({"results": [{"a": "b\nc"}]}, indent=0): ['{ "a": "b\\nc" }'],
        '{"results": [1], "results": [2]}': ["2"],
        **dict.fromkeys(
            ['{"results": [1, 2', '{"results": [1]} x', '{"results": [NaN]}'], []
        ),
        **dict.fromkeys(
            ['{"results": [1 2]}', '{"results": [1,]}', '{"results": [1],}'], []
        ),
        **dict.fromkeys(
            ['{"results": "[1]"}', '[{"results": [1]}]', "{}", "", None], []
        ),
    }
    assert (
        evaluate_on_parsed_json(
            spark, expected, extract_raw_json_elements("text", "results")
        )
        == expected
    )


def test_fuzzed_json_results_match_strict_parser(spark):
    # Fuzz a synthetic page by deleting, inserting and overwriting characters.
    valid_json = '{"name":"a\\"b","items":[{"id":1,"ok":true},null],"results":[{"n":[2]},"x",3.5],"n":4}'
    rng, texts = random.Random(0), set()
    for _ in range(6000):
        text = valid_json
        for _ in range(rng.randint(1, 2)):
            pos = rng.randrange(len(text))
            replacement = rng.choice(["", *'{}[]",:\\ 1x'])
            text = text[:pos] + replacement + text[pos + rng.choice([0, 1, 1, 9]) :]
        texts.add(text)

    def compute_expected(text):
        try:
            value = json.loads(text)
        except ValueError:
            return False, False, []
        results = value.get("results") if isinstance(value, dict) else None
        return (
            True,
            isinstance(value, dict),
            results if isinstance(results, list) else [],
        )

    checks = struct(
        is_valid_json("text"),
        isnotnull("record"),
        extract_raw_json_elements("text", "results"),
    )
    actual = {
        text: (is_valid, is_object, [json.loads(element) for element in elements])
        for text, (is_valid, is_object, elements) in evaluate_on_parsed_json(
            spark, texts, checks
        ).items()
    }
    assert {
        text: result
        for text, result in actual.items()
        if result != compute_expected(text)
    } == {}
    assert sum(is_valid for is_valid, _, _ in actual.values()) > 300


def test_lenient_and_documented_date_parsing(spark):
    jan_2, jan_1 = date(2024, 1, 2), date(2024, 1, 1)
    expected = {
        "2024-01-02T23:59:59.5": (jan_2, jan_2, "fraction"),
        "2024-01-02T12:00:00": (jan_2, jan_2, "seconds"),
        "2024-01-02": (jan_2, jan_2, "date"),
        "2024-01-02T23:00:00-05:00": (jan_2, None, "unparsed"),
        "2024-01-02T25:00:00": (jan_2, None, "unparsed"),
        "2024-01-02\n": (jan_2, None, "unparsed"),
        " 2024-1-2 ": (jan_2, None, "unparsed"),
        "2024-01": (jan_1, None, "unparsed"),
        "2024": (jan_1, None, "unparsed"),
        **dict.fromkeys(
            ["2024-02-30", "01/02/2024", "202401", ""], (None, None, "unparsed")
        ),
    }
    parsers = (dates.lenient_date, dates.documented_date, dates.documented_format)
    assert (
        evaluate_on_parsed_json(
            spark, expected, struct(*[parse(col("text")) for parse in parsers])
        )
        == expected
    )


def test_extracts_metadata_from_file_paths(spark):
    nov_3 = date(2024, 11, 3)
    expected = {
        "a/projects_FY2024_2024-11-03_batch0012_020413.jsonl": (2024, nov_3, 12, None),
        "year=2024/month=11/day=03/projects_FY2023_batch0000.jsonl": (
            2023,
            None,
            0,
            nov_3,
        ),
        "projects_FY2024_2024-02-30_batch1_batch0002.jsonl": (2024, None, None, None),
        "projects_FY2024_2024-11-03_.jsonl.tmp": (None, nov_3, None, None),
        "projects_FY2024_2024-11-03_.jsonl/other": (None, None, None, None),
    }
    extractors = (paths.name_year, paths.name_date, paths.name_batch, paths.folder_date)
    assert (
        evaluate_on_parsed_json(
            spark, expected, struct(*[extract("text") for extract in extractors])
        )
        == expected
    )


def test_surrogate_keys_use_underscore_separator_and_may_collide(spark):
    df = make_df(spark, "a string, b string", [("A_B", "C"), ("A", "B_C"), ("é", None)])
    digests = [
        (hashlib.md5(text.encode()).hexdigest(),) for text in ("A_B_C", "A_B_C", "é_")
    ]
    assert collect_sorted_rows(df.select(build_surrogate_key("a", "b"))) == sorted(
        digests
    )


def test_conform_to_schema_reorders_and_safely_casts_columns(spark):
    raw_df = make_df(
        spark, "x int, d string, n string, raw string", [(1, "2024-3", "many", "7")]
    )
    conformed_df = conform_to_schema(
        raw_df, {"raw": "int", "n": "bigint", "d": "date"}, skip=["raw"]
    )
    assert conformed_df.dtypes == [("raw", "string"), ("n", "bigint"), ("d", "date")]
    assert collect_sorted_rows(conformed_df) == [("7", None, date(2024, 3, 1))]
    with pytest.raises(ValueError, match="missing columns: absent"):
        conform_to_schema(raw_df, {"absent": "int"})


@pytest.mark.parametrize(
    "given", [[2024, 2023], "2024, 2023", "[2024, 2023]", "2024,2023,2024"]
)
def test_parse_years_accepts_list_csv_and_json(given):
    assert parse_years(given) == [2024, 2023]


@pytest.mark.parametrize(
    "given", ["", "[]", [], "24", "2024,x", "2022-2019", "[2024.5]", "[2024"]
)
def test_parse_years_rejects_invalid_input(given):
    with pytest.raises(ValueError):
        parse_years(given)


def test_year_ranges_and_run_times():
    assert parse_years("2019-2021,2024") == [2019, 2020, 2021, 2024]
    assert get_scheduled_years(date(2025, 1, 5)) == [2025, 2024]
    local_time = datetime(2024, 1, 1, 23, tzinfo=timezone(timedelta(hours=-2)))
    assert resolve_utc_time(local_time).day == 2
    assert resolve_utc_time(datetime(2024, 1, 2, 1)) == local_time
