"""PII kind definitions: candidate patterns, validators, gazetteers and context keywords.

Quantifiers are possessive and matches are anchored to the start of a character run. This does not
change the matches, but keeps Java's regex engine linear and avoids stack overflows on very long runs.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    conv,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    substring,
    when,
)

from starloom.llm.expressions import let

# Gazetteers. Entries are lowercase patterns separated by whitespace.
EMAIL_TLDS = (
    "com org net edu gov io info eu uk de fr es it nl ch at ca au us in br jp cn ru"
)
CARD_ISSUER_PREFIXES = "4 5[1-5] 2[2-7] 34 35 36 37 6011 62 65"
DIALLING_CODES = (
    "1 7 20 27 30 31 32 33 34 39 41 43 44 45 46 47 48 49 52 54 55 61 81 82 86 90 91"
)
AREA_CODES = "202 206 212 213 214 303 305 310 312 404 408 415 416 512 602 617 646 650 702 713 718"
TOLL_FREE_CODES = "800 833 844 855 866 877 888"
IBAN_COUNTRIES = "at be ch cz de dk es fi fr gb gr ie it lu nl no pl pt ro se"
KEY_PREFIXES = "akia asia aiza ghp_ gho_ github_pat_ glpat- hf_ sk- sk_live_ xox[abp]-"
GIVEN_NAMES = """
    ahmed alice ana andreas anna antonio barbara carlos carmen charles claire daniel david elena
    elizabeth emily emma fatima francisco hans isabel jacques james jane javier jean jennifer
    jessica john josé joseph juan julia karen klaus laura linda luis manuel maria marie mary michael
    michel mohammed monika nathalie olga patricia paul peter pierre priya richard robert sabine
    sarah sophie stefan susan thomas ursula wei william wolfgang"""
PLACE_WORDS = "avenue bank college county inc island license ltd park road school street university"
TITLES = "mr mrs ms miss dr prof herr frau mme mlle sr sra dear"
# Keywords indicating that the following number or code is not PII.
NON_PII_KEYWORDS = """
    build checksum commit digest ean hash invoice isbn md5 order release revision section serial
    sha sha1 sha256 sku tracking uuid version"""
NEVER_MATCH_PATTERN = "(?!)"


def any_of(patterns: str) -> str:
    return f"(?:{'|'.join(patterns.split())})"


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ipv4_address(value: Column) -> Column:
    octet = "0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9][0-9]?)?"
    return value.rlike(rf"^{octet}\.{octet}\.{octet}\.{octet}$")


def _passes_luhn(value: Column) -> Column:
    def validate_digits(digits: Column) -> Column:
        def add_digit(acc: Column, pos: Column) -> Column:
            weighted = (F.ascii(substring(digits, -pos, lit(1))) - 48) * (2 - pos % 2)
            return acc + when(weighted > 9, weighted - 9).otherwise(weighted)

        checksum = aggregate(sequence(lit(1), length(digits)), lit(0), add_digit)
        return when(length(digits).between(13, 19), checksum % 10 == 0).otherwise(False)

    return let(_extract_digits(value), validate_digits)


def _passes_mod_97(value: Column) -> Column:
    def update_remainder(remainder: Column, character: Column) -> Column:
        char_value = conv(character, 36, 10).cast("int")
        return (remainder * when(char_value > 9, 100).otherwise(10) + char_value) % 97

    rotated = regexp_replace(value, "^(....)(.*)$", "$2$1")
    return (
        aggregate(regexp_extract_all(rotated, lit(r"\w"), 0), lit(0), update_remainder)
        == 1
    )


def _looks_random(value: Column) -> Column:
    """Check whether letters and digits alternate.

    Non-alternating values without lowercase letters return null, as they may be keys or constants.
    """
    alternates = regexp_count(value, lit("[0-9][A-Za-z]|[A-Za-z][0-9]")) >= 2
    return when(alternates, True).when(value.rlike("[a-z]"), False)


@dataclass(frozen=True)
class PiiKind:
    """Detection rules for one kind of PII.

    ``pattern`` extracts candidates from texts that pass the cheap prefilter named by ``needs``.
    The regex labeler votes using ``well_formed``, which may return null to abstain. The gazetteer
    votes for matches of ``known`` and against matches of ``harmless``. The context labeler looks for
    ``cues`` before the candidate. ``share`` is the prior probability that a candidate is PII. If
    ``certain`` is set, candidates are classified by ``well_formed`` alone.
    """

    name: str
    pattern: str
    needs: str
    well_formed: Callable[[Column], Column]
    cues: str
    known: str = NEVER_MATCH_PATTERN
    harmless: str = NEVER_MATCH_PATTERN
    share: float = 0.2
    certain: bool = False


PII_KINDS = (
    PiiKind(
        "email",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs="at_sign",
        well_formed=lambda value: lit(True),
        cues="contact correo courriel email from kontakt mail mailto write",
        known=rf"\.{any_of(EMAIL_TLDS)}$",
        harmless=r"^(?:no-?reply|info|support)@|\.(?:png|jpg|invalid|test)$",
        share=0.7,
        certain=True,
    ),
    PiiKind(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        needs="digit",
        well_formed=_is_ipv4_address,
        cues="address adresse client from host ip login server",
        harmless=r"^(?:0|10|127|169\.254|192\.168|255)\.",
        share=0.6,
        certain=True,
    ),
    PiiKind(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        needs="digit",
        well_formed=_passes_luhn,
        cues="amex card carte credit debit karte mastercard tarjeta visa",
        known=rf"^(?=.{{13}}){any_of(CARD_ISSUER_PREFIXES)}",
        harmless=r"^(?:4111[ -]?1111|4242[ -]?4242|0000[ -]?0000)",
        certain=True,
    ),
    PiiKind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        needs="digit",
        well_formed=lambda value: length(_extract_digits(value)).between(9, 15),
        cues="call cell fax mobile phone tel telefon telephone teléfono téléphone",
        known=rf"^\+{any_of(DIALLING_CODES)}",
        share=0.6,
        certain=True,
    ),
    PiiKind(
        "local_phone",
        r"[(0-9](?<![\w+.(-].|[0-9] .)"
        r"(?:(?<=\()[0-9]{3}\) ?|(?<!\()[0-9]{2}[ .-])[0-9]{3}[ .-][0-9]{4}\b",
        needs="digit",
        well_formed=lambda value: _extract_digits(value).rlike("^[2-9]..[2-9]"),
        cues="call cell fax mobile phone tel telefon telephone teléfono téléphone",
        known=rf"^\(?{any_of(AREA_CODES)}",
        harmless=rf"^\(?{any_of(TOLL_FREE_CODES)}",
    ),
    PiiKind(
        "national_id",
        r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        needs="digit",
        well_formed=lambda value: ~value.rlike("^(?:000|666|9)|-00-|-0000"),
        cues="security social ssn taxpayer",
        harmless="^123-45-6789$",
    ),
    PiiKind(
        "iban",
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        needs="digit",
        well_formed=_passes_mod_97,
        cues="account bank compte cuenta iban konto transfer",
        known=f"^{any_of(IBAN_COUNTRIES)}",
    ),
    PiiKind(
        "secret",
        r"(?<![\w-])(?=[\w-]{12})(?![0-9-]++(?!\w))"
        rf"(?=[A-Za-z_-]*+[0-9]|(?i:{any_of(KEY_PREFIXES)})[A-Z_]{{16}})[\w-]++",
        needs="text",
        well_formed=_looks_random,
        cues="apikey authorization bearer credentials? key passwd password secret token",
        known=f"^{any_of(KEY_PREFIXES)}",
        harmless="example|placeholder|x{8}|0{8}",
    ),
    PiiKind(
        "name",
        rf"\p{{Lu}}(?<!\p{{L}}.)\p{{Ll}}++ \p{{Lu}}(?<!\b(?i:{any_of(TITLES)}) .)\p{{Ll}}++",
        needs="text",
        well_formed=lambda value: lit(None).cast("boolean"),
        cues=f"{TITLES} author name named nom nombre patient signed sincerely",
        known=f"^{any_of(GIVEN_NAMES)} ",
        harmless=f" {any_of(PLACE_WORDS)}$",
        share=0.05,
    ),
)
