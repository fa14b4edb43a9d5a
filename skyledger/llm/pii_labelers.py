"""PII candidate patterns and labeling functions, which vote 1 (PII), -1 (not PII) or 0 (abstain).

Each candidate has a ``kind``, the matched ``value``, and its context in ``before`` and ``after``.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.llm.text import any_of, bind_once

_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"

# Valid matches are always treated as PII. The lookbehinds and possessive quantifiers don't change what matches; they
# keep matching linear and avoid stack overflows on long runs of letters or digits. The card pattern skips short numbers.
BASE_PATTERNS = {
    "email": rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9]){11,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

# Matches are treated as PII only if the classifier accepts them.
PROPOSED_PATTERNS = {
    "telephone": r"(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}",
    "ssn": r"[0-9]{3}-[0-9]{2}-[0-9]{4}",
    "secret": r"\b(?=[\w-]{20})(?=[A-Za-z_-]{0,40}+[0-9])(?=[0-9_-]{0,40}+[A-Za-z])[\w-]++",
    "name": r"\p{Lu}(?<![\p{L}\p{N}].)\p{Ll}++(?: \p{Lu}\p{Ll}++)++",
}

PATTERNS = BASE_PATTERNS | PROPOSED_PATTERNS

# Standard format of each PII kind.
_FORMAT_PATTERNS = {
    "email": r"[A-Za-z0-9][^@]{0,63}@.{1,250}\.[A-Za-z]{2,24}",
    "ip": r"[1-9][0-9]{0,2}(?:\.(?:0|[1-9][0-9]{0,2})){3}",
    "card": r"[0-9]{16,19}|[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?:\1[0-9]{1,3})?",
    "phone": r"\+[1-9][0-9]{0,2}[ .-]?(?:\([0-9]{1,4}\) ?)?[0-9][0-9 .-]{4,16}",
    "telephone": r"\(?[2-9][0-9]{2}\)?[ .-]?[2-9].*",
    "ssn": r"(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000).*",
}

# Known card issuer prefixes and country calling codes.
_ISSUER_PATTERNS = {
    "card": "^" + any_of("2[2-7] 3[4-8] 4 5[1-5] 6011 62 64[4-9] 65"),
    "phone": r"^\+" + any_of("1 2[0-7] 3 4 5 6 7 8[1246] 9"),
}

# API key prefixes of widely used services.
_KEY_PREFIXES = "AIza AKIA ASIA gh[opsu]_ github_pat_ glpat- hf_ sk- sk_live_ xox[abp]-"

# Common given names.
_GIVEN_NAMES = (
    "Ahmed Alice Ana Andrea Anna Anne Antonio Barbara Carlos Carmen Charles Claire Daniel David Elena Elizabeth "
    "Emma Fatima Francisco Hans Isabel James Jane Jean Jennifer John José Joseph Juan Julia Klaus Laura Linda "
    "Luis Manuel Maria María Marie Mary Michael Mohammed Olivia Patricia Paul Peter Pierre Priya Richard Robert "
    "Sabine Sarah Sophie Stefan Susan Thomas Ursula Wei William"
)

# Words that indicate an organisation, place or other non-person entity.
_NON_PERSON_WORDS = "Airport Avenue Bank City College Company Foundation Inc Licen[cs]e Museum Public Street University"

# Values that don't identify a person: role mailboxes, reserved and well-known IP addresses, and toll-free numbers.
_NON_PERSONAL_PATTERNS = {
    "email": "(?i)^"
    + any_of(
        "abuse admin contact help info no-?reply postmaster sales support webmaster"
    )
    + "@",
    "ip": "^" + any_of(r"0\. 127\. 255\. 1\.1\.1\.1$ 8\.8\.8\.8$"),
    "telephone": r"^\(?" + any_of("800 833 844 855 866 877 888"),
}

# Context keywords that typically precede each PII kind.
_POSITIVE_CONTEXT_WORDS = {
    "email": "contact correo courriel e-?mail mail mailto reach write",
    "ip": "address client from host ip server",
    "card": "amex card carte credit kreditkarte mastercard payment tarjeta visa",
    "phone": "call cell fax mobile phone tel telefon teléfono téléphone",
    "telephone": "call cell fax mobile phone tel telefon teléfono téléphone",
    "ssn": "security ssn taxpayer",
    "secret": "apikey auth bearer credentials? key passwd password secret token",
    "name": "dear dr frau herr madame mme monsieur mr mrs ms name patient prof señor señora signed",
}

# Context keywords that typically precede a non-personal identifier.
_NEGATIVE_CONTEXT_WORDS = "build checksum commit digest hash invoice isbn md5 order part release serial sha[0-9]* sku version"


def match_by_kind(
    patterns: Mapping[str, str], match_fn: Callable[[str], Column]
) -> Column:
    """Apply ``match_fn`` to the pattern for the candidate's kind, or return null if that kind has no pattern."""
    return F.coalesce(
        *(
            F.when(F.col("kind") == kind, match_fn(pattern))
            for kind, pattern in patterns.items()
        )
    )


def is_valid() -> Column:
    """Return whether a base pattern match passes validation for its kind, or null for non-base kinds."""
    digits = F.regexp_replace("value", "[^0-9]", "")
    octet = "0*+(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{0,2})"
    return (
        F.when(F.col("kind") == "email", True)
        .when(
            F.col("kind") == "ip", F.col("value").rlike(rf"^{octet}(?:\.{octet}){{3}}$")
        )
        .when(
            F.col("kind") == "card",
            F.length(digits).between(16, 19) & _passes_luhn(digits),
        )
        .when(F.col("kind") == "phone", F.length(digits).between(8, 15))
    )


def _passes_luhn(digits: Column) -> Column:
    def weight_digit(digit: Column, index_from_right: Column) -> Column:
        return bind_once(
            digit * (index_from_right % 2 + 1),
            lambda x: F.when(x > 9, x - 9).otherwise(x),
        )

    weighted_digits = F.transform(
        F.regexp_extract_all(F.reverse(digits), F.lit("."), 0).cast("array<int>"),
        weight_digit,
    )
    return F.aggregate(weighted_digits, F.lit(0), lambda acc, x: acc + x) % 10 == 0


def _vote(is_for: Column | bool = False, is_against: Column | bool = False) -> Column:
    return F.when(F.lit(is_for), 1).when(F.lit(is_against), -1).otherwise(0)


def _is_preceded_by(words: str) -> Column:
    """Return whether one of ``words`` precedes the candidate, with at most two other words in between."""
    return F.lower("before").rlike(
        rf"(?<!\p{{L}}){any_of(words)}(?:\P{{L}}++\p{{L}}++){{0,2}}\P{{L}}*+$"
    )


def _vote_format() -> Column:
    has_standard_format = match_by_kind(
        _FORMAT_PATTERNS, lambda pattern: F.col("value").rlike(f"^(?:{pattern})$")
    )
    return _vote(has_standard_format, ~has_standard_format)


def _vote_check_digits() -> Column:
    return _vote(F.col("valid"), ~F.col("valid"))


def _vote_placeholder() -> Column:
    is_placeholder = F.regexp_replace("value", "[ .()-]", "").rlike(
        r"(.)\1{6}|12345678"
    )
    return _vote(is_against=is_placeholder | F.col("value").rlike(r"^(\p{L}++) \1\b"))


def _vote_issuer() -> Column:
    has_known_prefix = match_by_kind(_ISSUER_PATTERNS, F.col("value").rlike)
    return _vote(has_known_prefix, ~has_known_prefix)


def _vote_key_prefix() -> Column:
    return _vote(
        match_by_kind({"secret": f"^{any_of(_KEY_PREFIXES)}"}, F.col("value").rlike)
    )


def _vote_name_words() -> Column:
    is_non_person = match_by_kind(
        {"name": rf"\b{any_of(_NON_PERSON_WORDS)}\b"}, F.col("value").rlike
    )
    return _vote(
        ~is_non_person & F.col("value").rlike(rf"^(?:\S+ )?{any_of(_GIVEN_NAMES)} "),
        is_non_person,
    )


def _vote_non_personal() -> Column:
    return _vote(is_against=match_by_kind(_NON_PERSONAL_PATTERNS, F.col("value").rlike))


def _vote_positive_context() -> Column:
    return _vote(match_by_kind(_POSITIVE_CONTEXT_WORDS, _is_preceded_by))


def _vote_negative_context() -> Column:
    return _vote(is_against=_is_preceded_by(_NEGATIVE_CONTEXT_WORDS))


def _vote_embedded() -> Column:
    return _vote(
        is_against=F.col("before").rlike(r"[\p{L}\p{N}/]\z")
        | F.col("after").rlike(r"^[.-]?[0-9]|^[\p{L}/]")
    )


@dataclass(frozen=True)
class Labeler:
    """A labeling function and a prior estimate of its accuracy."""

    name: str
    vote: Callable[[], Column]
    reliability: float


LABELERS = (
    Labeler("regex: layout", _vote_format, 0.8),
    Labeler("regex: check digits", _vote_check_digits, 0.95),
    Labeler("regex: placeholder", _vote_placeholder, 0.95),
    Labeler("gazetteer: issuers", _vote_issuer, 0.8),
    Labeler("gazetteer: key prefixes", _vote_key_prefix, 0.95),
    Labeler("gazetteer: names", _vote_name_words, 0.85),
    Labeler("gazetteer: impersonal", _vote_non_personal, 0.95),
    Labeler("context: cue", _vote_positive_context, 0.9),
    Labeler("context: counter-cue", _vote_negative_context, 0.95),
    Labeler("context: embedded", _vote_embedded, 0.9),
)
