"""The kinds of personal data: how candidates are found, and what the labelers know about them.

Patterns are Java's. Look-behinds and possessive repeats keep their time linear and their stack flat on long runs.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    forall,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    reverse,
    split,
    transform,
    when,
)

# Common given names and surnames in English, German, French and Spanish.
GIVEN_NAMES = """alice ana andrea andrew anna anne antonio barbara carlos carmen charles claire daniel david elena
    elizabeth emily emma george hans helen isabel jacques james jane jean jennifer jessica john jose josé joseph juan
    julia karen klaus laura linda lisa luis maria marie maría mark mary matthew michael nancy olivia patricia paul peter
    pierre richard robert sarah sophie stefan susan thomas ursula william""".split()
SURNAMES = """anderson becker bernard brown clark davis doe dubois durand fernandez fernández fischer garcia garcía
    gonzalez gonzález harris jackson johnson jones lee lewis lopez lópez martin martinez martínez meyer miller moore
    moreau müller nguyen patel perez pérez petit robinson rodriguez rodríguez sanchez sánchez schmidt schneider smith
    taylor thompson wagner walker weber williams wilson""".split()
# Capitalised words that cannot start a person's name, and suffixes that indicate an organisation or place.
GIVEN_NAME_STOPWORDS = "The This That And But For From With Dear Hello Hi Thanks Contact Call Ask Mr Mrs Ms Dr Herr Frau".split()
SURNAME_STOPWORDS = "Inc Ltd Corp Company Bank University Street Road Avenue Park City County River Lake States".split()
STREET_TYPES = (
    "Street St Road Rd Avenue Ave Lane Drive Boulevard Blvd Way Court Place".split()
)
# Keywords indicating that the following number is not PII.
NON_PII_CUES = "version|release|build|isbn|order|invoice|sku|part|serial|item|ticket|section|figure|table|chapter"


def one_of(words: list[str]) -> str:
    return f"(?:{'|'.join(words)})"


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: octet.rlike("^0*+(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9]?)$"),
    )


def _is_card_number(value: Column) -> Column:
    digits = regexp_extract_all(reverse(value), lit("[0-9]"), 0)
    weighted_digits = transform(
        digits, lambda digit, index: digit.cast("int") * (1 + index % 2)
    )
    luhn_sum = aggregate(
        weighted_digits, lit(0), lambda acc, x: acc + when(x > 9, x - 9).otherwise(x)
    )
    return length(_extract_digits(value)).between(13, 19) & (luhn_sum % 10 == 0)


def _is_phone_number(value: Column) -> Column:
    return length(_extract_digits(value)).between(9, 15)


@dataclass(frozen=True)
class PiiKind:
    """Detection rules for one kind of PII.

    ``pattern`` extracts candidates from texts that match the cheaper prefilter pattern ``needs``.
    A kind with ``is_valid`` is a base kind: its candidates are accepted if and only if they pass validation. Other
    kinds use the classifier. The remaining fields are patterns the labelers use to vote for or against a candidate;
    the first five match the candidate itself, and the cues match the few words preceding it.
    """

    name: str
    pattern: str
    needs: str = "[0-9]"
    is_valid: Callable[[Column], Column] | None = None
    well_formed: str | None = None
    ill_formed: str | None = None
    known_start: str | None = None
    known_end: str | None = None
    foreign_end: str | None = None
    cues: str | None = None
    counter_cues: str = NON_PII_CUES


EMAIL_CUES = "e-?mail|mail|mailto|write to|contact|reach"
PHONE_CUES = "phone|telephone|tel|mobile|cell|fax|call|dial"
COMMON_TLD_PATTERN = "(?i)\\b(com|org|net|edu|gov|de|fr|es|uk)$"

PII_KINDS = (
    PiiKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs="@",
        is_valid=lambda value: lit(True),
        well_formed=r"\.[A-Za-z]{2,}$",
        known_end=COMMON_TLD_PATTERN,
        foreign_end=r"\.(png|jpe?g|gif|svg)$",
        cues=EMAIL_CUES,
    ),
    PiiKind(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        is_valid=_is_ip_address,
        cues="ip|host|client|server|address",
    ),
    PiiKind(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        is_valid=_is_card_number,
        known_start=r"^(4[0-9]|5[1-5]|3[47]|6[05]).{11}",
        cues="card|visa|mastercard|amex|credit|debit",
    ),
    PiiKind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        is_valid=_is_phone_number,
        known_start=r"^\+(1|7|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-5])",
        cues=PHONE_CUES,
    ),
    PiiKind(
        "name",
        rf"\p{{Lu}}(?<![\p{{L}}\p{{N}}].)\p{{Ll}}++(?= \p{{Lu}})(?<!\b{one_of(GIVEN_NAME_STOPWORDS)})"
        r"(?: \p{Lu}\.)?(?: \p{Lu}\p{Ll}++(?:-\p{Lu}\p{Ll}++)?){1,2}",
        needs=" ",
        well_formed=r" \p{Lu}\. ",
        ill_formed=r"(?:^| )(\S+) \1(?: |$)",
        known_start=f"(?iu)^{one_of(GIVEN_NAMES)} ",
        known_end=f"(?iu)[ -]{one_of(SURNAMES)}$",
        foreign_end=f" {one_of(SURNAME_STOPWORDS)}$",
        cues="mr|mrs|ms|dr|prof|herr|frau|madame|monsieur|señora?|dear|name|signed|regards|patient|contact",
        counter_cues="the|an?",
    ),
    PiiKind(
        "local_phone",
        r"(?<![0-9-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9-])",
        well_formed=r"^\(?[2-9][0-9]{2}\)?[ .-]?[2-9][0-9]{2}[.-]",
        known_start=r"^\(",
        cues=PHONE_CUES,
    ),
    PiiKind(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        well_formed="^[0-8]",
        ill_formed="^(000|666|9)|-00-|0000$",
        cues="ssn|social security",
    ),
    PiiKind(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?\b",
        well_formed=r"([0-9] ?){10}",
        known_start="^(AT|BE|CH|DE|DK|ES|FI|FR|GB|IE|IT|NL|NO|PL|PT|SE)",
        cues="iban|account|transfer",
    ),
    PiiKind(
        "street",
        rf"\b[0-9]{{1,5}}(?: \p{{Lu}}\p{{Ll}}++){{1,3}}? {one_of(STREET_TYPES)}\b",
        well_formed="^[1-9]",
        known_end="(Street|Road|Avenue|Lane|Boulevard)$",
        cues="address|lives|living|resides|ship to",
    ),
    PiiKind(
        "birth_date",
        r"\b(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4})\b",
        cues="born|birth|birthday|dob|geboren",
    ),
    PiiKind(
        "spelled_email",
        r"(?<![\w.-])[\w.-]++ ?[\[(]at[\])] ?[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)++",
        needs=r"[\[(]at[\])]",
        well_formed="[A-Za-z]{2}$",
        known_end=COMMON_TLD_PATTERN,
        cues=EMAIL_CUES,
    ),
)
BASE_KINDS = tuple(kind.name for kind in PII_KINDS if kind.is_valid)
