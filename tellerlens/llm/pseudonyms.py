"""Keyed, format-preserving pseudonymization of PII: identifiers, dates and email addresses.

Candidates are matched by regex and validated per PII type, then a Feistel network permutes them
within the valid values of that type. The mapping is deterministic and one-to-one, so it preserves
referential integrity across documents without a lookup table or a shuffle.
"""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_max,
    array_min,
    array_prepend,
    array_repeat,
    char,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    date_add,
    date_format,
    datediff,
    element_at,
    floor,
    format_string,
    left,
    lit,
    lpad,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    size,
    split,
    substr,
    transform,
    try_to_date,
    when,
    zip_with,
)

from tellerlens.llm.common import let
from tellerlens.llm.feistel import Feistel

# Country codes by IBAN length, from the ISO 13616 registry.
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK|FI|FK|FO|GL|NL|SD",
    19: "MK|SI",
    20: "AT|BA|EE|KZ|LT|LU|MN|XK",
    21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA",
    23: "AE|GI|IL|IQ|OM|SO|TL",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "LY|PT|ST",
    26: "IS|TR",
    27: "BI|DJ|FR|GR|IT|MC|MR|SM",
    28: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV",
    29: "BR|EG|PS|QA|UA",
    30: "JO|KW|MU|YE",
    31: "MT|SC",
    32: "LC",
    33: "RU",
}

# Java regexes for each PII type. An IBAN's registered length is tried first; otherwise, trailing
# digits or uppercase letters could be matched as an extra group.
MAILBOX_CHARACTER = r"[\w\u00c0-\u024f.%+-]"
EMAIL = rf"(?<!{MAILBOX_CHARACTER}){MAILBOX_CHARACTER}++@(?:[\w-]{{1,63}}\.){{1,8}}[A-Za-z]{{2,24}}"
REGISTERED_IBAN = "|".join(
    rf"(?:{countries})\d{{2}}(?: ?[A-Z\d]){{{length - 4}}}"
    for length, countries in IBAN_COUNTRIES.items()
)
OTHER_IBAN = r"[A-Z]{2}\d{2}(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: \d[A-Z\d]{0,2})?)"
IBAN = rf"(?=[A-Z]{{2}}\d)(?:{REGISTERED_IBAN}|{OTHER_IBAN})"
CARD = r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}"
DIGIT_GROUP_SEQUENCE = r"\d{4}(?:[ -]\d{4}(?!\w|\.\d|-\d\d-|[ -]\d{6}[ -]\d{4}|@)){4,}+"
IPV4 = r"\d{1,3}(?:\.\d{1,3}){3}"
SOCIAL_SECURITY = r"\d{3}-\d{2}-\d{4}"
PHONE = r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}|\+[1-9](?:[ .()-]{0,2}\d){7,14}"
MONTH = "(?:January|February|March|April|May|June|July|August|September|October|November|December)"

# Date regexes mapped to Spark datetime formats. Slashes imply month first; dots imply day first.
DATE_LAYOUTS = {
    r"\d{4}-\d{2}-\d{2}": "yyyy-MM-dd",
    r"\d{2}/\d{2}/\d{4}": "MM/dd/yyyy",
    r"\d{1,2}/\d{1,2}/\d{4}": "M/d/yyyy",
    r"\d{2}\.\d{2}\.\d{4}": "dd.MM.yyyy",
    r"\d{1,2}\.\d{1,2}\.\d{4}": "d.M.yyyy",
    rf"{MONTH} \d{{1,2}}, \d{{4}}": "MMMM d, yyyy",
    rf"\d{{1,2}} {MONTH} \d{{4}}": "d MMMM yyyy",
}

# ITU-T E.164 calling codes: match one- and two-digit codes, then fall back to three digits.
COUNTRY_CODE = r"^(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"

# Dates are permuted within the 17 * 4297 days from 1900 through 2099.
FIRST_DAY = date(1900, 1, 1)
DAY_RADICES = (17, 4297)

# Boundary checks: don't match inside a word, a decimal or a longer dotted number.
_NUMBER_START = r"(?=[\d+(A-Z])(?<!\d\.)"
_NUMBER_END = r"(?:(?=T\d\d:)|(?!\w|\.\d))"


def pseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """Replace PII in `text` with pseudonyms and update `n_chars` if present.

    | PII type | Validation | Preserved |
    | --- | --- | --- |
    | payment card | 13 to 19 digits that pass the Luhn check | first digit, validity |
    | IBAN | mod-97 checksum | country, letters, validity |
    | phone number | North American, or 8 to 15 digits after `+` | country code |
    | IPv4 address | four octets up to 255 | digit count of each octet |
    | US social security number | within the issued ranges | validity |
    | date | 1900 through 2099, in one of `DATE_LAYOUTS` | format |
    | email address | local part and dotted domain | domain, case, letter and digit positions |

    Separators are preserved and don't affect the mapping: a card or date gets the same pseudonym
    in any format. Anyone with `key` or the query plan can reverse the mapping with `restore`. In a
    longer sequence of four-digit groups, a card may start at any group that doesn't look like a
    year; if two cards overlap, the first takes precedence.

    Each row is processed independently and in full, so duplicates are preserved and empty input
    gives empty output. Null or empty text and all other columns are unchanged.
    """
    return _rewrite_pii(docs, Feistel(key))


def restore(docs: DataFrame, key: str) -> DataFrame:
    """Reverse `pseudonymize`. Zero padding in dates may differ from the original.

    In a longer sequence of four-digit groups, a card is not restored if its pseudonym starts like a
    year, or happens to pass the Luhn check in combination with the preceding groups.
    """
    return _rewrite_pii(docs, Feistel(key, inverse=True))


def _rewrite_pii(docs: DataFrame, cipher: Feistel) -> DataFrame:
    numeric_rewriters = {
        IBAN: _rewrite_iban,
        DIGIT_GROUP_SEQUENCE: _rewrite_card_sequence,
        CARD: _rewrite_card,
        IPV4: _rewrite_ipv4,
        SOCIAL_SECURITY: _rewrite_ssn,
        "|".join(DATE_LAYOUTS): _rewrite_date,
        PHONE: _rewrite_phone,
    }
    pii_pattern = rf"(?<!\w)(?:{EMAIL}|{_NUMBER_START}(?:{'|'.join(numeric_rewriters)}){_NUMBER_END})"

    def rewrite_match(value: Column) -> Column:
        """Apply the first rewriter that accepts the value; each returns null for invalid input."""
        rewriters = ({EMAIL: _rewrite_email} | numeric_rewriters).items()
        candidates = [
            when(_is_full_match(value, pattern), rewrite(value, cipher))
            for pattern, rewrite in rewriters
        ]
        return coalesce(*candidates, value)

    text = col("text")
    rewritten = _replace_matches(
        text, pii_pattern, transform(_extract_matches(text, pii_pattern), rewrite_match)
    )
    result = docs.withColumn(
        "text", when(text.rlike(r"[\d@]"), rewritten).otherwise(text)
    )
    if "n_chars" in docs.columns:
        result = result.withColumn("n_chars", coalesce(F.length("text"), "n_chars"))
    return result


def _rewrite_card(value: Column, cipher: Feistel) -> Column:
    def rewrite(digits: Column) -> Column:
        middle_digits = _permute_digits(
            cipher, "card", F.slice(digits, 2, size(digits) - 2)
        )
        new_digits = let(
            array_prepend(middle_digits, digits[0]),
            lambda payload: array_append(payload, _luhn_digit(payload)),
        )
        return when(_is_valid_card(digits), _replace_matches(value, r"\d", new_digits))

    return let(_extract_numbers(value, r"\d"), rewrite)


def _rewrite_card_sequence(value: Column, cipher: Feistel) -> Column:
    """Mark each group that starts a valid card with `*`, then rewrite the marked cards by regex."""
    card_pattern = r"\*\d{4}(?:[ -]\*?\d{4}){3}"

    def mark_card_starts(groups: Column) -> Column:
        def mark_group(group: Column, index: Column) -> Column:
            digits = _extract_numbers(
                array_join(F.slice(groups, index + 1, 4), ""), r"\d"
            )
            is_card_start = ~group.rlike("^(?:19|20)") & let(digits, _is_valid_card)
            return when(is_card_start, concat(lit("*"), group)).otherwise(group)

        return array_join(transform(groups, mark_group), "")

    def rewrite(marked_text: Column) -> Column:
        cards = transform(
            _extract_matches(marked_text, card_pattern),
            lambda card: _rewrite_card(card, cipher),
        )
        return replace(_replace_matches(marked_text, card_pattern, cards), lit("*"))

    return let(let(_extract_matches(value, r"\d{4}[ -]?"), mark_card_starts), rewrite)


def _is_valid_card(digits: Column) -> Column:
    payload = F.slice(digits, 1, size(digits) - 1)
    return (digits[0] > 0) & (_luhn_digit(payload) == element_at(digits, -1))


def _luhn_digit(payload: Column) -> Column:
    def apply_weight(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 1, digit)
            .when(digit > 4, 2 * digit - 9)
            .otherwise(2 * digit)
        )

    return pmod(
        -_fold(transform(reverse(payload), apply_weight), lambda a, b: a + b), lit(10)
    )


def _rewrite_iban(value: Column, cipher: Feistel) -> Column:
    country = left(value, lit(2))
    bban = substr(value, lit(5))

    def build_iban(bban: Column) -> Column:
        def update_remainder(remainder: Column, character: Column) -> Column:
            number = conv(character, 36, 10).cast("long")
            return (remainder * when(number > 9, 100).otherwise(10) + number) % 97

        remainder = _fold(
            _extract_matches(concat(bban, country, lit("00")), r"\w"), update_remainder
        )
        return concat(country, lpad((98 - remainder).cast("string"), 2, "0"), bban)

    digits = _permute_digits(cipher, "iban", _extract_numbers(bban, r"\d"))
    return when(
        build_iban(bban) == value,
        let(_replace_matches(bban, r"\d", digits), build_iban),
    )


def _rewrite_phone(value: Column, cipher: Feistel) -> Column:
    def rewrite(digits: Column) -> Column:
        country_code = regexp_extract(regexp_replace(value, r"\D", ""), COUNTRY_CODE, 0)
        prefix_length = when(value.startswith("+"), F.length(country_code)).otherwise(
            size(digits) - 10
        )
        national_digits = _permute_digits(
            cipher, "phone", F.slice(digits, prefix_length + 1, size(digits))
        )
        return _replace_matches(
            value, r"\d", concat(F.slice(digits, 1, prefix_length), national_digits)
        )

    return let(_extract_numbers(value, r"\d"), rewrite)


def _rewrite_ipv4(value: Column, cipher: Feistel) -> Column:
    def select_by_width(
        one_digit: int, two_digits: int, three_digits: int, octet: Column
    ) -> Column:
        return (
            when(octet < 10, one_digit)
            .when(octet < 100, two_digits)
            .otherwise(three_digits)
        )

    def rewrite(octets: Column) -> Column:
        lower_bounds = transform(octets, partial(select_by_width, 0, 10, 100))
        radices = transform(octets, partial(select_by_width, 10, 90, 156))
        offsets = cipher.permute(
            "ipv4", zip_with(octets, lower_bounds, lambda a, b: a - b), radices
        )
        address = concat_ws(
            ".", zip_with(offsets, lower_bounds, lambda a, b: (a + b).cast("string"))
        )
        return when(array_max(octets) <= 255, address)

    return let(_extract_numbers(value, r"\d+"), rewrite)


def _rewrite_ssn(value: Column, cipher: Feistel) -> Column:
    """Permute within valid SSNs: area 001 to 899 except 666, and nonzero group and serial."""

    def format_ssn(offsets: Column) -> Column:
        area = offsets[0] + when(offsets[0] < 665, 1).otherwise(2)
        return format_string("%03d-%02d-%04d", area, offsets[1] + 1, offsets[2] + 1)

    def rewrite(parts: Column) -> Column:
        area = parts[0]
        symbols = array(
            area - when(area < 666, 1).otherwise(2), parts[1] - 1, parts[2] - 1
        )
        permuted = cipher.permute("social security", symbols, lit([898, 99, 9999]))
        is_valid = (array_min(parts) > 0) & (area != 666) & (area < 900)
        return when(is_valid, let(permuted, format_ssn))

    return let(_extract_numbers(value, r"\d+"), rewrite)


def _rewrite_date(value: Column, cipher: Feistel) -> Column:
    high_radix, low_radix = DAY_RADICES

    def apply_matching_format(convert: Callable[[str], Column]) -> Column:
        formats = DATE_LAYOUTS.items()
        return coalesce(
            *(
                when(_is_full_match(value, pattern), convert(fmt))
                for pattern, fmt in formats
            )
        )

    def format_date(symbols: Column) -> Column:
        new_date = date_add(
            lit(FIRST_DAY), (symbols[0] * low_radix + symbols[1]).cast("int")
        )
        return apply_matching_format(partial(date_format, new_date))

    def rewrite(day_offset: Column) -> Column:
        symbols = array(floor(day_offset / low_radix), day_offset % low_radix)
        permuted = cipher.permute("date", symbols, lit([high_radix, low_radix]))
        return when(
            day_offset.between(0, high_radix * low_radix - 1),
            let(permuted, format_date),
        )

    return let(
        datediff(apply_matching_format(partial(try_to_date, value)), lit(FIRST_DAY)),
        rewrite,
    )


def _rewrite_email(value: Column, cipher: Feistel) -> Column:
    local_char_pattern = r"[A-Za-z\d](?=[^@]*@)"

    def select_by_char_class(
        digit: int, upper: int, lower: int, code: Column
    ) -> Column:
        return (
            when(code <= ord("9"), digit).when(code <= ord("Z"), upper).otherwise(lower)
        )

    def rewrite(codes: Column) -> Column:
        lower_bounds = transform(
            codes, partial(select_by_char_class, ord("0"), ord("A"), ord("a"))
        )
        radices = transform(codes, partial(select_by_char_class, 10, 26, 26))
        offsets = cipher.permute(
            "email", zip_with(codes, lower_bounds, lambda a, b: a - b), radices
        )
        return _replace_matches(
            value,
            local_char_pattern,
            zip_with(offsets, lower_bounds, lambda a, b: char(a + b)),
        )

    codes = transform(
        _extract_matches(value, local_char_pattern),
        lambda character: F.ascii(character),
    )
    return when(F.length(value) <= 254, let(codes, rewrite))


def _permute_digits(cipher: Feistel, domain: str, digits: Column) -> Column:
    return cipher.permute(domain, digits, array_repeat(lit(10), size(digits)))


def _is_full_match(value: Column, pattern: str) -> Column:
    return value.rlike(f"^(?:{pattern})$")


def _extract_matches(text: Column, pattern: str) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def _extract_numbers(text: Column, pattern: str) -> Column:
    return _extract_matches(text, pattern).cast("array<long>")


def _replace_matches(text: Column, pattern: str, replacements: Column) -> Column:
    """Replace the n-th match of `pattern` with the n-th element of `replacements`."""
    segments = split(text, pattern)
    replacement_strings = replacements.cast("array<string>")
    return concat_ws(
        "",
        zip_with(
            segments,
            replacement_strings,
            lambda segment, repl: concat_ws("", segment, repl),
        ),
    )


def _fold(values: Column, merge: Callable[[Column, Column], Column]) -> Column:
    return aggregate(values, lit(0).cast("long"), merge)
