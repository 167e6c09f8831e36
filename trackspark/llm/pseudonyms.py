"""Replace personally identifiable information (PII) with keyed, format-preserving pseudonyms.

A card number maps to another card number with a valid check digit, a date to another valid date, and so on. The mapping
is deterministic across documents and collision-free, so it needs no lookup table or shuffle. The whole transformation
is a single projection of built-in functions.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date
from functools import partial
from string import ascii_lowercase, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackspark.llm.expressions import let
from trackspark.llm.feistel import FeistelCipher

_ACCENTED_LETTERS = "àáâãäåæçèéêëìíîïñòóôõöøùúûüý"
_FIRST_DATE = date(1900, 1, 1)
# Radices that encode the 73,049 days from 1900 to 2099 as a two-digit mixed-radix number.
_DAY_RADICES = (4297, 17)
# Each cycle-walking step terminates with probability above 0.4, so no date comes close to this limit.
_MAX_CYCLE_WALK_STEPS = 100

_MONTH = "(?:January|February|March|April|May|June|July|August|September|October|November|December)"
_SHORT_MONTH = "(?:Jan|Feb|Mar|Apr|Jun|Jul|Aug|Sep|Oct|Nov|Dec)"
# Each entry is (regex, datetime format, optional predicate for dates that match no earlier entry in this format).
DATE_FORMATS = (
    (r"\d{4}-\d\d-\d\d", "yyyy-MM-dd", None),
    (r"\d{4}/\d\d/\d\d", "yyyy/MM/dd", None),
    (r"\d\d\.\d\d\.\d{4}", "dd.MM.yyyy", None),
    (r"\d\d/\d\d/\d{4}", "MM/dd/yyyy", None),
    (r"\d\d/\d\d/\d{4}", "dd/MM/yyyy", lambda month, day: day > 12),
    (
        r"[1-9]\d?/[1-9]\d?/\d{4}",
        "M/d/yyyy",
        lambda month, day: (month < 10) | (day < 10),
    ),
    (
        r"[1-9]\d?/[1-9]\d?/\d{4}",
        "d/M/yyyy",
        lambda month, day: (month < 10) & (day > 12),
    ),
    (rf"{_MONTH} [1-9]\d?, \d{{4}}", "MMMM d, yyyy", None),
    (rf"[1-9]\d? {_MONTH} \d{{4}}", "d MMMM yyyy", None),
    (
        rf"{_SHORT_MONTH} [1-9]\d?, \d{{4}}",
        "MMM d, yyyy",
        lambda month, day: month != 5,
    ),
    (rf"[1-9]\d? {_SHORT_MONTH} \d{{4}}", "d MMM yyyy", lambda month, day: month != 5),
)

# Country codes by IBAN length.
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}


def _pseudonymise_email(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymise an email address, preserving its top-level domain. Equal domains map to equal pseudonyms."""
    alphabets = (ascii_lowercase, digits, _ACCENTED_LETTERS)
    local_part, host, tld = (
        F.regexp_extract(value, r"(.+)(@.+)(\..+)", group) for group in (1, 2, 3)
    )
    encrypted = F.transform(
        F.array(local_part, host),
        lambda part: cipher.permute_characters(part, alphabets),
    )
    return F.concat_ws("", encrypted, tld)


def _pseudonymise_card(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymise a card number, preserving its network prefix: one digit, or two if the number starts with 2."""

    def append_check_digit(payload: Column) -> Column:
        reversed_digits = F.reverse(F.split(payload, "")).cast("array<int>")
        weighted = F.transform(
            reversed_digits,
            lambda d, i: F.when((i % 2 == 0) & (d < 9), d * 2 % 9).otherwise(d),
        )
        total = F.aggregate(weighted, F.lit(0), lambda acc, d: acc + d)
        return F.concat(payload, F.pmod(-total, F.lit(10)).cast("string"))

    def replace_if_valid(number: Column) -> Column:
        payload = F.left(number, F.length(number) - 1)
        prefix_len = 1 + number.startswith("2").cast("int")
        new_payload = F.concat(
            F.left(payload, prefix_len),
            cipher.permute_characters(F.substr(payload, prefix_len + 1), [digits]),
        )
        return F.when(
            append_check_digit(payload) == number,
            _replace_characters(value, r"\d", let(new_payload, append_check_digit)),
        )

    return let(_extract_digits(value), replace_if_valid)


def _pseudonymise_card_groups(run: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymise valid card numbers in a run of four-digit groups, matching four consecutive groups left to right.

    A group that looks like a year (20xx) cannot start a card number unless the run has exactly four groups.
    """

    def pseudonymise_candidate(groups: Column, group: Column, index: Column) -> Column:
        is_valid_start = group.rlike("^[2-6]") & (
            ~group.startswith("20") | (F.size(groups) == 4)
        )
        number = F.concat_ws("", *(groups[index + offset] for offset in range(4)))
        return F.when(
            is_valid_start & (index + 4 <= F.size(groups)),
            _pseudonymise_card(number, cipher),
        )

    def replace_cards(groups: Column, cards: Column) -> Column:
        # Mark each group with its offset within a selected card, or "x" if it is not part of one.
        markers = F.concat_ws(
            "", F.transform(cards, lambda card: F.nvl2(card, F.lit("v"), F.lit("x")))
        )
        offsets = F.split(F.regexp_replace(markers, "v...", "0123"), "").try_cast(
            "array<int>"
        )

        def replace_group(offset: Column, index: Column) -> Column:
            return F.coalesce(
                F.substr(cards[index - offset], 4 * offset + 1, F.lit(4)), groups[index]
            )

        return F.when(
            markers.contains("v"),
            _replace_matches(run, r"\d{4}", F.transform(offsets, replace_group)),
        )

    def find_and_replace_cards(groups: Column) -> Column:
        cards = F.transform(
            groups, lambda group, index: pseudonymise_candidate(groups, group, index)
        )
        return let(cards, partial(replace_cards, groups))

    return let(F.split(run, "[ -]"), find_and_replace_cards)


def _pseudonymise_iban(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymise an IBAN, preserving its country code."""
    country = F.left(value, F.lit(2))
    compact = F.replace(value, F.lit(" "))

    def build_iban(account: Column) -> Column:
        numbers = F.transform(
            F.split(F.concat(account, country), ""),
            lambda c: F.conv(c, 36, 10).cast("int"),
        )
        remainder = F.aggregate(
            numbers,
            F.lit(0),
            lambda acc, n: (acc * F.when(n < 10, 10).otherwise(100) + n) % 97,
        )
        return F.format_string("%s%02d%s", country, 98 - remainder * 100 % 97, account)

    old_account = F.substr(compact, F.lit(5))
    new_account = cipher.permute_characters(old_account, [digits, ascii_lowercase])
    return F.when(
        build_iban(old_account) == compact,
        _replace_characters(value, r"\w", let(new_account, build_iban)),
    )


def _pseudonymise_ssn(value: Column, cipher: FeistelCipher) -> Column:
    numbers = cipher.permute_numbers(
        F.split(value, "-"), [(1, 666, 667, 900), (1, 100), (1, 10_000)]
    )
    return F.when(~value.startswith("666"), _format_numbers("%03d-%02d-%04d", numbers))


def _pseudonymise_north_american_phone(value: Column, cipher: FeistelCipher) -> Column:
    national = F.right(_extract_digits(value), F.lit(10))
    parts = F.array(
        F.substring(national, 1, 3),
        F.substring(national, 4, 3),
        F.substring(national, 7, 4),
    )
    numbers = cipher.permute_numbers(
        parts, [(0, 200, 1000), (0, 200, 1000), (0, 10_000)]
    )
    return _replace_characters(
        value, r"(?<!\+)\d", _format_numbers("%03d%03d%04d", numbers)
    )


def _pseudonymise_international_phone(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymise a phone number, preserving the first two digits, which identify the country or region."""
    number = _extract_digits(value)
    return _replace_characters(
        value,
        r"\d",
        F.overlay(
            number, cipher.permute_characters(F.substr(number, F.lit(3)), [digits]), 3
        ),
    )


def _pseudonymise_ip_address(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymise an IPv4 address, preserving the number of digits in each octet."""
    octets = cipher.permute_numbers(F.split(value, r"\."), [(0, 10, 100, 256)] * 4)
    return F.array_join(octets.cast("array<string>"), ".")


def _pseudonymise_date(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymise a date, parsing it with the first matching format.

    The pseudonym must resolve to the same format, so it is re-permuted while it matches an earlier one (cycle walking).
    """
    low_radix = _DAY_RADICES[1]

    def try_parse(index: int, pattern: str, fmt: str) -> Column:
        day = F.try_to_date(value, fmt)
        is_match = value.rlike(f"^{pattern}$") & day.isNotNull()
        return F.when(
            is_match,
            F.struct(
                F.lit(index).alias("layout"),
                day.alias("day"),
                F.lit(False).alias("is_done"),
            ),
        )

    def permute_date(day: Column) -> Column:
        day_offset = F.datediff(day, F.lit(_FIRST_DATE))
        radix_digits = F.array(F.floor(day_offset / low_radix), day_offset % low_radix)
        permuted = cipher.permute_numbers(
            radix_digits, [(0, radix) for radix in _DAY_RADICES]
        )
        return F.date_add(
            F.lit(_FIRST_DATE),
            let(permuted, lambda pair: (pair[0] * low_radix + pair[1]).cast("int")),
        )

    def update_state(state: Column, day: Column) -> Column:
        format_checks = (
            predicate(F.month(day), F.day(day)) if predicate else F.lit(True)
            for *_, predicate in DATE_FORMATS
        )
        return state.withField("day", day).withField(
            "is_done", day.isNull() | F.array(*format_checks)[state["layout"]]
        )

    def step(state: Column, _: Column) -> Column:
        return F.when(
            ~state["is_done"],
            let(permute_date(state["day"]), partial(update_state, state)),
        ).otherwise(state)

    def format_date(state: Column) -> Column:
        formats = F.lit([fmt for _, fmt, _ in DATE_FORMATS])
        return F.call_function("date_format", state["day"], formats[state["layout"]])

    initial_state = F.coalesce(
        *(
            try_parse(index, pattern, fmt)
            for index, (pattern, fmt, _) in enumerate(DATE_FORMATS)
        )
    )
    return F.aggregate(
        F.array_repeat(F.lit(0), _MAX_CYCLE_WALK_STEPS),
        initial_state,
        step,
        format_date,
    )


def _pseudonymise_secret(label: str, value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymise a secret, preserving the prefix matched by ``label``. Hexadecimal values remain hexadecimal."""
    alphabets = (digits, ascii_lowercase[:6], ascii_lowercase[6:])
    encrypted = cipher.permute_characters(
        F.regexp_replace(value, f"^{label}", ""), alphabets
    )
    return F.concat(F.regexp_extract(value, f"^{label}", 0), encrypted)


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def _format_numbers(fmt: str, numbers: Column) -> Column:
    return let(
        numbers,
        lambda parts: F.when(
            parts.isNotNull(), F.format_string(fmt, parts[0], parts[1], parts[2])
        ),
    )


def _replace_characters(value: Column, pattern: str, characters: Column) -> Column:
    """Replace successive matches of ``pattern`` in ``value`` with successive characters from ``characters``."""
    return _replace_matches(value, pattern, F.split(characters, ""))


def _replace_matches(text: Column, pattern: str, replacements: Column) -> Column:
    """Replace successive matches of ``pattern`` in ``text`` with the elements of the ``replacements`` array."""
    return F.concat_ws(
        "",
        F.zip_with(
            F.split(text, pattern),
            replacements,
            lambda segment, repl: F.concat_ws("", segment, repl),
        ),
    )


@dataclass(frozen=True)
class PiiFormat:
    """One text format of a PII kind. ``pseudonym`` returns null for a match that fails validation."""

    kind: str
    pattern: str
    pseudonym: Callable[[Column, FeistelCipher], Column]


def _build_spaced_iban_pattern(length: int, countries: str) -> str:
    """Build a regex for spaced IBANs. Length is fixed per country, so trailing text never matches as an extra group."""
    n_groups, remainder = divmod(length - 4, 4)
    last_group = rf" [A-Z\d]{{{remainder}}}" if remainder else ""
    return rf"(?:{countries.replace(' ', '|')})\d\d(?: [A-Z\d]{{4}}){{{n_groups}}}{last_group}"


# Values have no length limit. Quantifiers are possessive or apply to single characters, so matching takes linear time.
_SPACED_IBAN = "|".join(
    _build_spaced_iban_pattern(*entry) for entry in IBAN_COUNTRIES.items()
)
_NEXT_DIGIT_GROUP = r"[ -]\d{4}(?![\p{L}\d]|\.\d|[-/]\d\d[-/]\d)"
_OCTET = r"(?:0|[1-9]\d{0,2})"
_HEXTET = r"\p{XDigit}{1,4}"
_IPV6 = rf"{_HEXTET}(?::{_HEXTET}){{7}}|\p{{XDigit}}{{4}}(?::{_HEXTET}){{0,5}}:(?::{_HEXTET}){{1,6}}"
_KEY_PREFIX = "(?:AKIA|ASIA|gh[pousr]_)"
_WEB_TOKEN_PREFIX = "eyJ"
_SECRET_ASSIGNMENT = (
    r"""(?i:password|passwd|secret|token|api[_-]?key)["']? *+[=:] *+["']?"""
)
# An assigned secret has at least eight characters, including a digit. Symbols may appear anywhere except at the end.
_SECRET_SYMBOLS = r"!#$%*+./?@^_~&-"
_SECRET_VALUE = rf"(?=[\p{{L}}{_SECRET_SYMBOLS}]*+\d)(?=[\p{{L}}\d{_SECRET_SYMBOLS}]{{8}})(?:[{_SECRET_SYMBOLS}]*+[\p{{L}}\d]++)++"

# If two formats match at the same position, the one listed first takes precedence.
PII_FORMATS = (
    PiiFormat(
        "email",
        r"(?<![._%+-])[\p{L}\d._%+-]++@[\p{L}\d-][\p{L}\d.-]*\.[A-Za-z]{2,}+",
        _pseudonymise_email,
    ),
    PiiFormat("card", r"[2-6]\d{12,18}|3\d{3}[ -]\d{6}[ -]\d{5}", _pseudonymise_card),
    PiiFormat(
        "card",
        rf"[2-6]\d{{3}}(?:[ -]\d{{4}}){{3}}(?:{_NEXT_DIGIT_GROUP})*+",
        _pseudonymise_card_groups,
    ),
    PiiFormat(
        "iban",
        rf"(?=[A-Z]{{2}}\d\d)(?:[A-Z\d]{{15,34}}|{_SPACED_IBAN})",
        _pseudonymise_iban,
    ),
    PiiFormat("ssn", r"\d{3}-\d\d-\d{4}", _pseudonymise_ssn),
    PiiFormat(
        "phone",
        r"(?:\+1[ .-]?\(?\d{3}\)?[ .-]?\d{3}[ .-]?|\(\d{3}\) ?\d{3}[ .-]|[2-9]\d\d[ .-][2-9]\d\d[ .-])\d{4}",
        _pseudonymise_north_american_phone,
    ),
    PiiFormat(
        "phone", r"\+[2-9](?:[ ()-]{0,2}\d){7,14}", _pseudonymise_international_phone
    ),
    PiiFormat("ip", rf"{_OCTET}(?:\.{_OCTET}){{3}}", _pseudonymise_ip_address),
    PiiFormat(
        "ip", rf"(?=[A-Fa-f:]{{0,39}}\d)(?:{_IPV6})", partial(_pseudonymise_secret, "")
    ),
    PiiFormat(
        "date",
        "|".join(dict.fromkeys(pattern for pattern, *_ in DATE_FORMATS)),
        _pseudonymise_date,
    ),
    PiiFormat(
        "secret",
        rf"{_KEY_PREFIX}[A-Za-z\d]{{16,}}+",
        partial(_pseudonymise_secret, _KEY_PREFIX),
    ),
    PiiFormat(
        "secret",
        rf"(?<![_-]){_WEB_TOKEN_PREFIX}[\w-]++\.[\w-]++\.[\w-]++",
        partial(_pseudonymise_secret, _WEB_TOKEN_PREFIX),
    ),
    PiiFormat(
        "secret",
        _SECRET_ASSIGNMENT + _SECRET_VALUE,
        partial(_pseudonymise_secret, _SECRET_ASSIGNMENT),
    ),
)
PII_KINDS = tuple(dict.fromkeys(fmt.kind for fmt in PII_FORMATS))

# A match must not be part of a longer word or number. A trailing "T" is allowed to support timestamps.
_BEFORE = r"(?<![\p{L}\d])(?<!\d\.)"
_AFTER = r"(?![\p{L}\d&&[^T]]|\.\d)"
# Text that fails this prefilter cannot match any format, so the full search is skipped.
_PREFILTER_PATTERN = rf"[\d@]|{_KEY_PREFIX}|{_WEB_TOKEN_PREFIX}"


def pseudonymise(
    text: Column, key: str, kinds: Collection[str] = PII_KINDS, restore: bool = False
) -> Column:
    """Return a struct of the pseudonymised ``text`` and the ``kinds`` of the replaced values, in order of appearance.

    Matches that fail validation (an invalid check digit, 30 February, a year outside 1900 to 2099) are left unchanged.
    Set ``restore`` and use the same key to recover the original values. The only exception is a card number whose
    pseudonym happens to form a valid card with a preceding four-digit group. The key appears as a literal in the
    query plan, so add it to ``spark.sql.redaction.string.regex`` if plans are logged.
    """
    if not key or not kinds or not set(kinds) <= set(PII_KINDS):
        raise ValueError(f"a key and some of the kinds {PII_KINDS} are needed")
    formats = [fmt for fmt in PII_FORMATS if fmt.kind in kinds]
    pii_pattern = f"{_BEFORE}(?:{'|'.join(fmt.pattern for fmt in formats)}){_AFTER}"
    cipher = FeistelCipher(key, inverse=restore)

    def try_pseudonymise(fmt: PiiFormat, value: Column) -> Column:
        pseudonym = F.when(
            value.rlike(f"^(?:{fmt.pattern})$"),
            fmt.pseudonym(value, cipher.tweaked(fmt.kind)),
        )
        return let(
            pseudonym,
            lambda result: F.when(
                result.isNotNull(), _build_replacement_struct(result, fmt.kind)
            ),
        )

    def get_replacement(value: Column) -> Column:
        return F.coalesce(
            *(try_pseudonymise(fmt, value) for fmt in formats),
            _build_replacement_struct(value, None),
        )

    def apply_replacements(replacements: Column) -> Column:
        new_text = F.when(
            F.size(replacements) > 0,
            _replace_matches(text, pii_pattern, replacements["value"]),
        ).otherwise(text)
        return F.struct(
            new_text.alias("text"),
            F.filter(replacements["kind"], F.isnotnull).alias("kinds"),
        )

    matches = F.when(
        text.rlike(_PREFILTER_PATTERN),
        F.regexp_extract_all(text, F.lit(pii_pattern), 0),
    ).otherwise(F.array())
    return let(F.transform(matches, get_replacement), apply_replacements)


def _build_replacement_struct(value: Column, kind: str | None) -> Column:
    return F.struct(value.alias("value"), F.lit(kind).cast("string").alias("kind"))


def pseudonymise_documents(
    docs: DataFrame, key: str, kinds: Collection[str] = PII_KINDS, restore: bool = False
) -> DataFrame:
    """Apply :func:`pseudonymise` to the full ``text`` of each document.

    Null and empty texts and all other columns are unchanged. Duplicate rows produce identical results, and empty input
    returns no rows.
    """
    return docs.withColumn(
        "text", pseudonymise(F.col("text"), key, kinds, restore)["text"]
    )
