"""All numbers, addresses and keys in this module are synthetic or published test values."""

import re
import string
from datetime import date, datetime

import pytest
from pyspark.sql.functions import expr, lit

from grantlake.llm.pii import feistel_permute, pseudonymize, depseudonymize
from tests.llm.corpus import documents, make_edge_case_documents, generate_text
from tests.support import get_executed_plan, collect_sorted_rows

KEY = "a key for the tests"

PII_SAMPLES = {
    "4111111111111111": "card",
    "4111 1111 1111 1111": "card",
    "3782-822463-10005": "card",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "DE89370400440532013000": "iban",
    "123-45-6789": "ssn",
    "+1 (555) 555-0100": "phone",
    "555.555.0100": "phone",
    "+44 20 7946 0958": "phone",
    "192.0.2.1": "ip",
    "2020-02-29": "date",
    "02/29/2020": "date",
    "29.02.2020": "date",
    "February 29, 2020": "date",
    "29 February 2020": "date",
}


def passes_luhn(number):
    digits = [int(digit) for digit in reversed(number) if digit.isdigit()]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])
    ) % 10 == 0


def passes_mod_97(iban):
    rotated = (iban[4:] + iban[:4]).replace(" ", "")
    return int("".join(str(int(character, 36)) for character in rotated)) % 97 == 1


def rewritten(spark, texts, key=KEY):
    result_df = pseudonymize(documents(spark, texts), key)
    return [text for _, text in collect_sorted_rows(result_df, "doc_id", "text")]


@pytest.mark.parametrize(("rows", "columns"), [(17, 97), (10, 10), (2, 7)])
def test_feistel_network_is_reversible_permutation(spark, rows, columns):
    def make_rank_struct(column_name):
        return expr(
            f"named_struct('number', {column_name}, 'rows', {rows}L, 'columns', {columns}L)"
        )

    permuted_df = spark.range(rows * columns).withColumn(
        "image", feistel_permute(make_rank_struct("id"), lit(KEY))
    )
    round_trips = collect_sorted_rows(
        permuted_df.withColumn(
            "back", feistel_permute(make_rank_struct("image"), lit(KEY), backwards=True)
        )
    )
    original, permuted, restored = map(list, zip(*round_trips))
    assert original == restored == sorted(permuted) != permuted


def test_pseudonyms_are_valid_format_preserving_and_consistent(spark):
    pseudonyms = dict(zip(PII_SAMPLES, rewritten(spark, PII_SAMPLES)))
    for value, pseudonym in pseudonyms.items():
        assert pseudonym != value
        if PII_SAMPLES[value] not in ("ip", "date"):
            assert re.sub(r"\d", "9", pseudonym) == re.sub(r"\d", "9", value)
        assert PII_SAMPLES[value] != "card" or (
            passes_luhn(pseudonym) and pseudonym[0] == value[0]
        )
        assert PII_SAMPLES[value] != "iban" or passes_mod_97(pseudonym)

    assert (
        pseudonyms["4111 1111 1111 1111"].replace(" ", "")
        == pseudonyms["4111111111111111"]
    )
    assert pseudonyms["+1 (555) 555-0100"][-4:] == pseudonyms["555.555.0100"][-4:]
    long_form_date = datetime.strptime(
        pseudonyms["February 29, 2020"], "%B %d, %Y"
    ).date()
    assert date.fromisoformat(pseudonyms["2020-02-29"]) == long_form_date
    assert set(rewritten(spark, PII_SAMPLES, key="another key")).isdisjoint(
        pseudonyms.values()
    )


def test_depseudonymize_restores_long_text_exactly(spark):
    text = "".join(
        f"{generate_text(n, 5000)} ({value}), {value}.\n"
        for n, value in enumerate(PII_SAMPLES)
    )
    pseudonymized_df = pseudonymize(documents(spark, [text]), KEY)
    (row,) = pseudonymized_df.collect()
    assert not any(value in row.text for value in PII_SAMPLES)
    assert row.pii_counts == {
        "card": 6,
        "iban": 4,
        "ssn": 2,
        "phone": 6,
        "ip": 2,
        "date": 10,
    }
    assert collect_sorted_rows(
        depseudonymize(documents(spark, [row.text]), KEY), "text"
    ) == [(text,)]
    assert "Python" not in get_executed_plan(pseudonymized_df)


def test_non_pii_lookalikes_are_unchanged(spark):
    texts = [
        "4111111111111112",
        "GB83 WEST 1234 5698 7654 32",
        "666-45-6789",
        "2021-02-29",
    ]
    texts += [
        "1.2.3.4.5",
        "256.1.1.1",
        "x4111111111111111",
        "0.4111111111111111",
        "version 4.0",
    ]
    assert rewritten(spark, texts) == texts


def test_email_pseudonyms_preserve_format_and_domain(spark):
    addresses = [
        f"<{local_part}@example.com>." for local_part in ("Zoé.7", "zoé.7", "zoe.7")
    ]
    capitalized, lowercase, unaccented = rewritten(spark, addresses)
    assert re.fullmatch(r"<[a-z]{3}\.\d@example\.com>\.", capitalized)
    assert capitalized == lowercase != unaccented


def test_email_pseudonyms_are_collision_free_and_reversible(spark):
    local_parts = [
        f"{letter}.{digit}"
        for letter in string.ascii_lowercase
        for digit in string.digits
    ]
    short_addresses = [f"{local_part}@example.com" for local_part in local_parts]
    addresses = [*short_addresses, "x@example.org", f"{'long+name_7' * 5}@example.org"]

    pseudonyms = rewritten(spark, addresses)

    assert (
        sorted(pseudonyms[: len(short_addresses)])
        == short_addresses
        != pseudonyms[: len(short_addresses)]
    )
    assert len({pseudonym[0] for pseudonym in pseudonyms[:10]}) > 1
    restored = collect_sorted_rows(
        depseudonymize(documents(spark, pseudonyms), KEY), "doc_id", "text"
    )
    assert restored == list(enumerate(addresses))


def test_phone_with_country_code_or_parentheses_is_pseudonymized_for_any_area_code(
    spark,
):
    phone_numbers = ["+1 (136) 555-0100", "(099) 555-0100", "+1-199-555-0100"]

    *pseudonyms, ambiguous_number = rewritten(spark, [*phone_numbers, "136-555-0100"])

    assert ambiguous_number == "136-555-0100"
    for number, pseudonym in zip(phone_numbers, pseudonyms):
        assert pseudonym != number and re.sub(r"\d", "9", pseudonym) == re.sub(
            r"\d", "9", number
        )
        assert re.sub(r"\D", "", pseudonym)[-10] in "01"
    restored = collect_sorted_rows(
        depseudonymize(documents(spark, pseudonyms), KEY), "doc_id", "text"
    )
    assert restored == list(enumerate(phone_numbers))


def test_date_pseudonym_is_consistent_with_or_without_leading_zeros(spark):
    date_formats = {
        "1980-03-05": "%Y-%m-%d",
        "1980/03/05": "%Y/%m/%d",
        "3/5/1980": "%m/%d/%Y",
    }
    dates = set(
        map(datetime.strptime, rewritten(spark, date_formats), date_formats.values())
    )
    assert len(dates) == 1 and dates != {datetime(1980, 3, 5)}


def test_handles_edge_case_rows(spark):
    docs_df = make_edge_case_documents(spark)
    result_df = pseudonymize(docs_df.withColumn("pii_counts", lit(1)), KEY)
    assert collect_sorted_rows(result_df.drop("pii_counts")) == collect_sorted_rows(
        docs_df
    )
    assert {len(row.pii_counts) for row in result_df.collect()} == {0}
    assert pseudonymize(docs_df.limit(0), KEY).isEmpty()
    with pytest.raises(ValueError, match="key"):
        pseudonymize(docs_df, "")
