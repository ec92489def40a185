"""PII kind definitions: regex patterns, validators and context keywords.

Patterns use Java regex syntax. Quantifiers are possessive and match only from the start of a run,
so text of any length is scanned in linear time without growing the stack.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat,
    conv,
    endswith,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    reverse,
    substr,
    substring,
    transform,
    when,
    zip_with,
)

from packflow.llm.corpus import let


@dataclass(frozen=True)
class PiiKind:
    """A PII detection rule: matches of ``pattern`` that pass ``confirm`` get the base ``score``.

    Nearby ``support`` keywords raise the score and ``oppose`` keywords lower it. ``hint`` is a
    cheap regex prefilter: only texts that match it are searched.
    """

    name: str
    pattern: str
    score: float
    confirm: Callable[[Column], Column] = lambda match: lit(True)
    support: str = ""
    oppose: str = ""
    hint: str = "[0-9]"


def passes_luhn(digits: Column) -> Column:
    """Return whether the digits pass the Luhn (mod 10) checksum."""

    def weight_digit(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    return (
        _array_sum(transform(_base36_values(reverse(digits)), weight_digit)) % 10 == 0
    )


def mod_97(text: Column) -> Column:
    """Compute an arbitrary-length number modulo 97, mapping the letters A-Z to 10-35."""

    def update_remainder(remainder: Column, value: Column) -> Column:
        return (remainder * when(value < 10, 10).otherwise(100) + value) % 97

    return aggregate(_base36_values(text), lit(0), update_remainder)


def _base36_values(text: Column) -> Column:
    symbols = regexp_extract_all(text, lit("[0-9A-Z]"), 0)
    return transform(symbols, lambda symbol: conv(symbol, 36, 10).cast("int"))


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0), lambda total, value: total + value)


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def _is_ipv4(match: Column) -> Column:
    return match.rlike(
        r"\A(?:0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2})(?:\.|\z)){4}\z"
    )


def _is_card(match: Column) -> Column:
    return let(
        _extract_digits(match),
        lambda digits: F.length(digits).between(12, 19) & passes_luhn(digits),
    )


def _is_phone(match: Column) -> Column:
    return F.length(_extract_digits(match)).between(9, 15)


def _is_iban(match: Column) -> Column:
    return mod_97(concat(substr(match, lit(5)), substring(match, 1, 4))) == 1


def _is_nir(match: Column) -> Column:
    digits = _extract_digits(match)
    return 97 - mod_97(substring(digits, 1, 13)) == substring(digits, 14, 2).cast("int")


def _is_dni(match: Column) -> Column:
    check_letter = substr(
        lit(_DNI_LETTERS), _extract_digits(match).cast("int") % 23 + 1, lit(1)
    )
    return endswith(match, check_letter)


def _is_ssn(match: Column) -> Column:
    return ~match.rlike(r"\A(?:000|666|9)|-00-|-0000")


def _is_routing_number(match: Column) -> Column:
    weights = lit([3, 7, 1] * 3)
    return (
        _array_sum(
            zip_with(
                _base36_values(match), weights, lambda digit, weight: digit * weight
            )
        )
        % 10
        == 0
    )


def _is_ipv6(match: Column) -> Column:
    num_groups, num_double_colons = (
        regexp_count(match, lit(pattern)) for pattern in ("[^:]+", "(?=::)")
    )
    has_valid_counts = when(num_double_colons == 0, num_groups == 8).otherwise(
        (num_double_colons == 1) & num_groups.between(3, 7)
    )
    return has_valid_counts & ~match.rlike(r"\A:[^:]|[^:]:\z")


def _mixes_letters_and_digits(match: Column) -> Column:
    return (regexp_count(match, lit("[0-9]+")) >= 3) & match.rlike("[A-Za-z]")


# Spanish DNI check letters, indexed by the number modulo 23.
_DNI_LETTERS = "TRWAGMYFPDXBNJZSQVHLCKE"

# Country codes grouped by IBAN length.
_IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI NL",
    19: "SI",
    20: "AT EE LT LU",
    21: "CH HR LI LV",
    22: "BG DE GB IE RS",
    23: "AE IL",
    24: "AD CZ ES PK RO SA SE SK",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC SM",
    28: "CY HU PL",
    29: "BR EG UA",
    31: "MT",
}
_IBAN_PATTERN = "|".join(
    f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[0-9A-Z]){{{length - 4}}}"
    for length, countries in _IBAN_LENGTHS.items()
)

# Context keywords cover English, German, French and Spanish.
_PHONE_WORDS = (
    "phone telephone tel mobile cell call fax telefon handy téléphone teléfono móvil"
)
_SERIAL_NUMBER_WORDS = (
    "order invoice serial tracking isbn sku rechnung facture commande factura pedido"
)

# These four kinds always meet the default score threshold, even with opposing keywords nearby.
BASE_KINDS = (
    PiiKind(
        "email",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.85,
        support="email mail contact kontakt courriel correo",
        oppose="ssh scp git",
        hint="@",
    ),
    PiiKind(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        0.75,
        _is_ipv4,
        support="ip address host server client login adresse serveur dirección servidor",
        oppose="version release build section chapter kapitel chapitre versión capítulo",
    ),
    PiiKind(
        "card",
        r"[0-9](?:[ -]?[0-9]){11,}+",
        0.75,
        _is_card,
        support="card credit debit visa mastercard amex cvv karte kreditkarte carte tarjeta",
        oppose=f"{_SERIAL_NUMBER_WORDS} imei",
    ),
    PiiKind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        0.75,
        _is_phone,
        _PHONE_WORDS,
        _SERIAL_NUMBER_WORDS,
    ),
)

# Kinds with a base score below 0.5 are prone to false positives and need a supporting keyword.
EXTENDED_KINDS = (
    PiiKind(
        "iban",
        rf"(?=[A-Z]{{2}}[0-9])(?<!\w)(?:{_IBAN_PATTERN})(?!\w)",
        0.85,
        _is_iban,
        support="iban account bank transfer konto compte virement cuenta banco",
    ),
    PiiKind(
        "nir",
        r"[12](?<!\w.)(?: ?[0-9]{2}){3}(?: ?[0-9]{3}){2} ?[0-9]{2}(?!\w)",
        0.45,
        _is_nir,
        "nir insee sécurité sociale sécu",
        _SERIAL_NUMBER_WORDS,
    ),
    PiiKind(
        "dni",
        r"[0-9](?<!\w.)[0-9]{7}-?[A-Z](?!\w)",
        0.55,
        _is_dni,
        "dni nif documento identidad",
        _SERIAL_NUMBER_WORDS,
    ),
    PiiKind(
        "ssn",
        r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        0.5,
        _is_ssn,
        "ssn social security taxpayer",
        _SERIAL_NUMBER_WORDS,
    ),
    PiiKind(
        "routing",
        r"[0-9](?<!\w.)[0-9]{8}(?!\w)",
        0.3,
        _is_routing_number,
        "routing aba rtn",
    ),
    PiiKind(
        "local_phone",
        r"[(0-9](?<![\w+(.-].)(?<![0-9)] .)(?:[ ().-]{0,2}[0-9]){8,}+(?!\w)",
        0.3,
        lambda match: _is_phone(match) & ~_is_ipv4(match),
        _PHONE_WORDS,
        _SERIAL_NUMBER_WORDS,
    ),
    PiiKind(
        "ipv6",
        r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}+:){2,8}+[0-9A-Fa-f]{0,4}+(?![\w:])",
        0.6,
        _is_ipv6,
        support="ip ipv6 address host server client adresse dirección",
        hint=":[0-9A-Fa-f]{0,4}+:",
    ),
    PiiKind(
        "secret",
        r"(?<![\w-])[\w-]{20,}+",
        0.3,
        _mixes_letters_and_digits,
        support="token secret password key apikey bearer passwort contraseña clave",
        oppose="commit checksum hash sha1 sha256 md5",
    ),
)

KINDS = (*BASE_KINDS, *EXTENDED_KINDS)
