"""Tests for PII pseudonymisation. All addresses, numbers, keys and secrets are synthetic."""

from __future__ import annotations

import hashlib
import random
import re
import subprocess
import sys
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.llm.made_up import make_documents_df, make_text, collect_sorted
from trackspark.llm.feistel import FeistelCipher
from trackspark.llm.pseudonyms import pseudonymise, pseudonymise_documents
from trackspark.llm.queries import (
    PSEUDONYM_KEY_SETTING,
    PSEUDONYM_KEY_ENV_VAR,
    get_pseudonym_key,
    pseudonymised_texts,
)

KEY = "a key made up for the tests"
PII_VALUES = {
    "email": "Jo.Doe7@mail.example.com",
    "lower_email": "jo.doe7@mail.example.com",
    "other_email": "renée@mail.example.com",
    "card": "4111111111111111",
    "spaced_card": "4111 1111 1111 1111",
    "short_card": "3782 822463 10005",
    "iban": "GB82 WEST 1234 5698 7654 32",
    "ssn": "219-09-9999",
    "phone": "+1 (415) 555-0134",
    "plain_phone": "415-555-0134",
    "foreign_phone": "+44 20 7946 0958",
    "ip": "192.0.2.55",
    "iso_date": "2024-02-29",
    "dotted_date": "29.02.2024",
    "us_date": "02/29/2024",
    "long_date": "February 29, 2024",
    "first_date": "1 January 1900",
    "last_date": "2099-12-31",
    "access_key": "AKIA" + "MADEUP2FOR3TESTS",
    "password": 'password = "0123456789abcdef',
    "marked_password": "password=hunter2!Xyz9",
    "long_token": "token: " + "made7up" * 400,
    "long_key": "ghp_" + "Made8Up" * 30,
    "web_token": "eyJtYWRl.dXA3-Zm9y.dGVzdHM_",
    "long_email": "jo" * 40 + "@" + "a." * 12 + "example",
    "card_after_year": "2024 4111 1111 1111 1111",
    "two_cards": "4111-1111-1111-1111 5500 0000 0000 0004 1234",
    "iban_before_year": "BE68 5390 0754 7034 2024",
    "spaced_phone": "415 555 0134",
    "ipv6": "2001:db8::8a2e:370:7334",
    "day_first_date": "25/12/1980",
    "slashed_date": "2020/03/04",
    "unpadded_date": "3/4/2020",
    "short_month_date": "Mar 4, 2020",
}
NON_PII_TEXT = "4111111111111112, 2023-02-29, 1899-12-31, 666-12-3456, 300.1.2.3, v1.2.3.4.5, 3.14159, GB00WEST12345698765432"


@pytest.fixture(scope="module")
def hidden(spark) -> dict[str, str]:
    rows = [
        (doc_id, f"See {value}, or ({value}).")
        for doc_id, value in enumerate(PII_VALUES.values())
    ]
    result = pseudonymise_documents(make_documents_df(spark, rows), KEY).collect()
    pairs = [
        re.fullmatch(r"See (.*), or \((.*)\)\.", row.text).groups()
        for row in sorted(result)
    ]
    assert all(first == second for first, second in pairs)
    return dict(zip(PII_VALUES, (first for first, _ in pairs)))


def shape(text: str) -> str:
    return "".join(
        "9" if c.isdigit() else "A" if c.isupper() else "a" if c.islower() else c
        for c in text
    )


def is_luhn_valid(number: str) -> bool:
    digits = [int(c) for c in reversed(number.replace(" ", ""))]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])
    ) % 10 == 0


def test_replaces_values_and_preserves_format(hidden):
    assert all(hidden[name] != value for name, value in PII_VALUES.items())
    for name in PII_VALUES.keys() - {
        "long_date",
        "first_date",
        "unpadded_date",
        "short_month_date",
    }:
        assert shape(hidden[name]) == shape(PII_VALUES[name])
    assert re.fullmatch('password = "[0-9a-f]+', hidden["password"])


def test_pseudonyms_are_valid(hidden):
    assert is_luhn_valid(hidden["card"]) and is_luhn_valid(hidden["short_card"])
    iban = hidden["iban"].replace(" ", "")
    assert int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1
    assert all(int(octet) < 256 for octet in hidden["ip"].split("."))
    assert 1900 <= date.fromisoformat(hidden["last_date"]).year < 2100


def test_pseudonyms_are_consistent_across_formats(hidden):
    assert (
        hidden["spaced_card"].replace(" ", "")
        == hidden["card"]
        == hidden["two_cards"][:19].replace("-", "")
    )
    assert hidden["card_after_year"] == "2024 " + hidden["spaced_card"] and hidden[
        "iban_before_year"
    ].endswith(" 2024")
    assert "0000" not in hidden["two_cards"] and "Zm9y" not in hidden["web_token"]
    assert re.sub(r"\D", "", hidden["phone"]) == "1" + hidden["plain_phone"].replace(
        "-", ""
    )
    assert hidden["email"].lower() == hidden["lower_email"]
    assert hidden["email"].split("@")[1] == hidden["other_email"].split("@")[1]
    date_formats = {
        "iso_date": "%Y-%m-%d",
        "dotted_date": "%d.%m.%Y",
        "us_date": "%m/%d/%Y",
        "long_date": "%B %d, %Y",
    }
    assert (
        len(
            {
                datetime.strptime(hidden[name], date_format)
                for name, date_format in date_formats.items()
            }
        )
        == 1
    )


def test_restores_original_text_only_with_same_key(spark, hidden):
    docs_df = make_documents_df(spark, [(1, "; ".join(hidden.values()))])
    assert pseudonymise_documents(docs_df, KEY, restore=True).first().text == "; ".join(
        PII_VALUES.values()
    )
    assert (
        PII_VALUES["ip"]
        not in pseudonymise_documents(docs_df, "another key", ["ip"], restore=True)
        .first()
        .text
    )


def test_cipher_is_a_permutation(spark):
    permuted = FeistelCipher(KEY).permute(
        F.expr("array(id % 3, id div 3 % 10, id div 30)"), F.lit([3, 10, 7])
    )
    numbers = [
        a + 3 * b + 30 * c
        for ((a, b, c),) in spark.range(210).select(permuted).collect()
    ]
    assert sorted(numbers) == list(range(210))
    assert sum(old == new for old, new in enumerate(numbers)) < 10


def reference_feistel(kind: str, digits: list[int], radices: list[int]) -> list[int]:
    def sha256(*parts: object) -> str:
        return hashlib.sha256(":".join(map(str, parts)).encode()).hexdigest()

    digits = list(digits)
    for round_index in range(10):
        seed = sha256(
            KEY, kind, round_index, *radices, *digits[1 - round_index % 2 :: 2]
        )
        for pos in range(round_index % 2, len(digits), 2):
            digits[pos] = (digits[pos] + int(sha256(seed, pos)[:15], 16)) % radices[pos]
    return digits


def reference_pseudonymise_cards(groups: list[str]) -> str:
    pos, groups = 0, list(groups)
    while pos + 4 <= len(groups):
        number = "".join(groups[pos : pos + 4])
        if (
            number[0] in "23456"
            and (len(groups) == 4 or number[:2] != "20")
            and is_luhn_valid(number)
        ):
            prefix = number[: 1 + (number[0] == "2")]
            digits = [int(digit) for digit in number[len(prefix) : -1]]
            body = prefix + "".join(
                map(str, reference_feistel("card", digits, [10] * len(digits)))
            )
            card = next(
                body + digit for digit in "0123456789" if is_luhn_valid(body + digit)
            )
            groups[pos : pos + 4] = re.findall("....", card)
            pos += 3
        pos += 1
    return " ".join(groups)


def reference_pseudonymise_date(text: str) -> str:
    def parse_date(date_str: str) -> tuple[str | None, datetime | None]:
        for date_format in ("%m/%d/%Y", "%d/%m/%Y"):
            try:
                return date_format, datetime.strptime(date_str, date_format)
            except ValueError:
                continue
        return None, None

    date_format, day = parse_date(text)
    while date_format and 1900 <= day.year < 2100:
        high, low = reference_feistel(
            "date", divmod((day - datetime(1900, 1, 1)).days, 17), [4297, 17]
        )
        day = datetime(1900, 1, 1) + timedelta(17 * high + low)
        if parse_date(day.strftime(date_format))[0] == date_format:
            return day.strftime(date_format)
    return text


def test_random_cards_and_dates_match_reference_implementation(spark):
    rng, rows, expected = random.Random(6), [], []
    for doc_id in range(400):
        groups = [f"{rng.randrange(1500, 7500)}" for _ in range(rng.randrange(3, 12))]
        day = (
            f"{rng.randrange(32):02}/{rng.randrange(15):02}/{rng.randrange(1880, 2120)}"
        )
        rows.append((doc_id, f"paid {' '.join(groups)} on {day}."))
        expected.append(
            (
                doc_id,
                f"paid {reference_pseudonymise_cards(groups)} on {reference_pseudonymise_date(day)}.",
            )
        )
    assert 50 < len(set(rows) & set(expected)) < 200
    assert (
        sorted(pseudonymise_documents(make_documents_df(spark, rows), KEY).collect())
        == expected
    )


def test_preserves_edge_case_rows_and_non_pii_values(spark, hidden):
    large_text = " ".join(
        [
            make_text(1, 100_000),
            "a." * 200_000,
            "token=" * 100_000,
            "4000 " * 20_000,
            "end",
        ]
    )
    rows = [
        (1, None),
        (2, ""),
        (3, NON_PII_TEXT),
        (3, NON_PII_TEXT),
        (None, f"{large_text} {PII_VALUES['ip']}"),
    ]
    result_df = pseudonymise_documents(make_documents_df(spark, rows, ["kinds"]), KEY)
    assert collect_sorted(result_df) == [
        (*row, "kinds") for row in (*rows[:-1], (None, f"{large_text} {hidden['ip']}"))
    ]
    assert pseudonymise_documents(make_documents_df(spark, []), KEY, ["ip"]).isEmpty()
    with pytest.raises(ValueError):
        pseudonymise(F.col("text"), "")


def test_key_precedence_is_session_config_then_env_var_then_random_per_run(
    spark, configure, monkeypatch
):
    monkeypatch.delenv(PSEUDONYM_KEY_ENV_VAR, raising=False)
    script = (
        "from trackspark.llm.queries import _random_key; print(_random_key(), end='')"
    )
    subprocess_key = subprocess.check_output(
        [sys.executable, "-c", script], cwd=Path(__file__).parents[2], text=True
    )
    assert get_pseudonym_key(spark) == get_pseudonym_key(spark) != subprocess_key
    monkeypatch.setenv(PSEUDONYM_KEY_ENV_VAR, KEY)
    assert get_pseudonym_key(spark) == KEY
    configure(PSEUDONYM_KEY_SETTING, KEY.upper())
    assert get_pseudonym_key(spark) == KEY.upper()


def test_sample_table_is_pseudonymised_without_python_udfs_or_shuffle(
    spark, sample_dir
):
    pii_pattern = re.compile(
        r"\S+@\S+|\b[2-6]\d{15}\b|\+1 \(\d+\) \d+-\d+|(?:\d+\.){3}\d+|AKIA\w+|password=\w+|token = \"\w+"
    )
    originals = dict(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    result_df = pseudonymised_texts(spark, sample_dir)
    for row in result_df.collect():
        values = pii_pattern.findall(originals[row.doc_id])
        invalid_cards = [
            value for value in values if value.isdigit() and not is_luhn_valid(value)
        ]
        assert row.n_replaced == len(values) - len(invalid_cards)
        assert [value for value in values if value in row.text] == invalid_cards
        assert pii_pattern.sub("", row.text) == pii_pattern.sub(
            "", originals[row.doc_id]
        )
    assert not re.search(
        "Python|Arrow|Exchange",
        result_df._jdf.queryExecution().executedPlan().toString(),
    )
