"""Generate surrogate values that preserve the entity kind, script, gender and format of the original."""

import hashlib
import hmac
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetmeter.llm.entities import KEY_PREFIXES
from fleetmeter.llm.expressions import eval_once

Alphabets = Sequence[tuple[str, str]]

_DIGITS = ("[0-9]", "0123456789")
_HEXADECIMAL = (_DIGITS, ("[a-f]", "abcdef"))
# Replacements come from the first matching character class. Vowels map to vowels to keep names pronounceable.
_ALPHABETS = (
    _DIGITS,
    ("[aeiouà-æè-ïò-öø-ü]", "aeiou"),
    (r"\p{IsLatin}", "bcdfghjklmnprstvwz"),
    ("[аеёиоуыэюя]", "аеиоу"),
    (r"\p{IsCyrillic}", "бвгдзклмнпрстф"),
    ("[αεηιουωάέήίόύώ]", "αεηιο"),
    (r"\p{IsGreek}", "βγδζκλμνπρτφ"),
    (r"\p{IsArabic}", "بتجحدرسعفقكلمن"),
    (r"\p{IsHebrew}", "בגדהזחלמסקרשת"),
    (r"\p{IsDevanagari}", "कगचजतदनपबमरलस"),
    (r"\p{IsHan}", "山川林田中明华文安平"),
    (r"\p{IsHiragana}", "あかさたなはまやらわ"),
    (r"\p{IsKatakana}", "アカサタナハマヤラワ"),
    (r"\p{IsHangul}", "가나다라마바사아자하"),
    (r"[\p{L}\p{N}]", "abcdefghijklmnopqrstuvwxyz"),
)
# Suffixes that indicate the gender of a Slavic or Greek surname.
_GENDERED_ENDINGS = "ова|ева|ина|ская|ов|ев|ин|ский|ová|ova|eva|ska|ov|ev|ski|ου|ος|ης"
# From this attempt on, formats with few possible surrogates may be widened to allow more.
_WIDEN_FROM_ATTEMPT = 3


def build_name_mapping(groups: Iterable[Sequence[str]], key: str) -> dict[str, str]:
    """Map each name one-to-one to a different name in its group, using a cyclic order determined by ``key``."""

    def hash_name(name: str) -> bytes:
        return hmac.digest(key.encode(), name.encode(), hashlib.sha256)

    cycles = [sorted(group, key=hash_name) for group in groups]
    return {name: cycle[i - 1] for cycle in cycles for i, name in enumerate(cycle)}


def _seeded_randint(limit: Column | int, *seeds: Column) -> Column:
    return F.pmod(F.xxhash64(*seeds), F.lit(limit)).cast("int")


def _randomize_chars(
    value: Column, seed: Column, alphabets: Alphabets = _ALPHABETS
) -> Column:
    """Replace each letter and digit with a random one of the same character class and case."""

    def replace_char(char: Column, index: Column) -> Column:
        lower = F.lower(char)
        alphabet = F.coalesce(
            *(F.when(lower.rlike(pattern), letters) for pattern, letters in alphabets),
            lower,
        )
        sampled = eval_once(
            alphabet,
            lambda letters: letters.substr(
                _seeded_randint(F.length(letters), seed, index) + 1, F.lit(1)
            ),
        )
        return eval_once(
            sampled,
            lambda new_char: F.when(char == lower, new_char).otherwise(
                F.upper(new_char)
            ),
        )

    return F.array_join(F.transform(F.split(value, ""), replace_char), "")


def _fake_word(kind: Column, value: Column, seed: Column, attempt: int) -> Column:
    """Randomize a value, preserving its key prefix, top-level domain or gendered suffix, depending on its kind."""
    pattern = (
        F.when(kind == "email", r"^()(.*)(\.[^.]*)$")
        .when(kind == "surname", f"^()(..+?)({_GENDERED_ENDINGS})?$")
        .when(kind == "secret", f"^((?:{KEY_PREFIXES})(?=.{{16}}))?(.*)()$")
        .otherwise("^()(.*)()$")
    )
    prefix, body, suffix = (
        F.regexp_extract_all(value, pattern, group)[0] for group in (1, 2, 3)
    )
    extra_syllables = F.when(
        kind.isin("email", "surname"), max(attempt - _WIDEN_FROM_ATTEMPT + 1, 0)
    ).otherwise(0)
    padded_body = F.concat(
        body, F.repeat(F.lower(F.right(body, F.lit(2))), extra_syllables)
    )
    return F.concat(prefix, _randomize_chars(padded_body, seed), suffix)


def _luhn_sum(digits: Column) -> Column:
    def weight_digit(digit: Column, from_right: Column) -> Column:
        return (
            F.when(from_right % 2 == 1, F.translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    return F.aggregate(
        F.transform(F.split(F.reverse(digits), ""), weight_digit),
        F.lit(0),
        lambda acc, x: acc + x,
    )


def _fake_card_number(value: Column, seed: Column) -> Column:
    """Generate a card number with the same leading network digit and Luhn validity as the original."""
    body = F.concat(
        F.left(value, F.lit(1)),
        _randomize_chars(value.substr(F.lit(3), F.length(value)), seed, [_DIGITS]),
    )

    def append_check_digit(digits: Column) -> Column:
        check_digit = F.pmod(
            _luhn_sum(value) - _luhn_sum(F.concat(digits, F.lit("0"))), F.lit(10)
        )
        return F.concat(digits, check_digit.cast("string"))

    return eval_once(body, append_check_digit)


def _fake_iban(value: Column, seed: Column) -> Column:
    """Generate an IBAN with the same country code and valid check digits (ISO 7064 mod 97, A-Z as 10-35)."""
    country = F.left(value, F.lit(2))

    def update_mod97(remainder: Column, char: Column) -> Column:
        number = F.conv(char, 36, 10).cast("int")
        return (remainder * F.when(number < 10, 10).otherwise(100) + number) % 97

    def build_iban(account: Column) -> Column:
        remainder = F.aggregate(
            F.split(F.concat(account, country, F.lit("00")), ""), F.lit(0), update_mod97
        )
        return F.concat(
            country, F.lpad((98 - remainder).cast("string"), 2, "0"), account
        )

    return eval_once(
        _randomize_chars(value.substr(F.lit(5), F.length(value)), seed, _ALPHABETS[:3]),
        build_iban,
    )


def _fake_ipv4(value: Column, seed: Column, attempt: int) -> Column:
    """Generate an IPv4 address, preserving each octet's digit count on attempts before ``_WIDEN_FROM_ATTEMPT``."""

    def replace_octet(octet: Column, index: Column) -> Column:
        if attempt >= _WIDEN_FROM_ATTEMPT:
            return (_seeded_randint(254, seed, index) + 1).cast("string")
        range_start, range_size = (
            F.lit(by_length)[F.length(octet) - 1]
            for by_length in ([1, 10, 100], [9, 90, 155])
        )
        return (range_start + _seeded_randint(range_size, seed, index)).cast("string")

    return F.array_join(F.transform(F.split(value, r"\."), replace_octet), ".")


def generate_surrogate(
    kind: Column, value: Column, seed: Column, attempt: int
) -> Column:
    """Generate a seeded, format-preserving surrogate for an entity of any kind except ``given_name``."""
    is_hexadecimal = kind.isin("secret", "ipv6") & value.rlike("^[0-9A-Fa-f:-]+$")
    return (
        F.when(kind == "card", _fake_card_number(value, seed))
        .when(kind == "iban", _fake_iban(value, seed))
        .when(kind == "ipv4", _fake_ipv4(value, seed, attempt))
        .when(is_hexadecimal, _randomize_chars(value, seed, _HEXADECIMAL))
        .otherwise(_fake_word(kind, value, seed, attempt))
    )


def match_mention_format(kind: Column, mention: Column, surrogate: Column) -> Column:
    """Format a surrogate to match the separators, leading codes or capitalisation of a mention."""

    def replace_char(char: Column, index: Column) -> Column:
        from_right = F.regexp_count(
            mention.substr(index + 1, F.length(mention)), F.lit("[A-Z0-9]")
        )
        should_replace = char.rlike("[A-Z0-9]") & (from_right <= F.length(surrogate))
        return F.when(
            should_replace, surrogate.substr(-from_right, F.lit(1))
        ).otherwise(char)

    return (
        F.when(
            kind.isin("phone", "card", "ssn", "iban"),
            F.array_join(F.transform(F.split(mention, ""), replace_char), ""),
        )
        .when(
            kind.isin("email", "ipv6") & (mention == F.upper(mention)),
            F.upper(surrogate),
        )
        .otherwise(surrogate)
    )
