"""High-confidence PII rules, candidate span generators, and candidate feature extraction.

Patterns use possessive or bounded quantifiers and only match from the start of a character run, which prevents
catastrophic backtracking and stack overflows.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    exists,
    length,
    lit,
    regexp_count,
    regexp_extract,
    struct,
    transform,
    when,
)

from tickloom.functions.expressions import let
from tickloom.llm.frames import sanitize_text
from tickloom.llm.pii.matching import (
    digit_count,
    has_only_octets,
    find_matches_with_offsets,
    passes_iban_check,
    passes_luhn,
)
from tickloom.operators.records import cached_expression

PII_TYPES = ("email", "ip", "card", "phone", "national_id", "account", "secret")


class PatternRecognizer(NamedTuple):
    """Finds matches of `pattern` that pass `check`. Texts that fail the `clue` prefilter cannot match and are skipped."""

    kind: str
    clue: str
    pattern: str
    check: Callable[[Column], Column] | None = None

    def matches(self, text: Column, prefilters: Column) -> Column:
        regex_matches = find_matches_with_offsets(text, self.pattern)
        if self.check:
            regex_matches = F.filter(
                regex_matches, lambda match: self.check(match["value"])
            )
        return when(prefilters[self.clue], regex_matches).otherwise(array())


RULES = (
    PatternRecognizer(
        "email",
        "at_sign",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    PatternRecognizer(
        "ip", "digit", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", has_only_octets
    ),
    PatternRecognizer(
        "card",
        "digit",
        r"[0-9](?:[ -]?[0-9])++",
        lambda value: digit_count(value).between(12, 19) & passes_luhn(value),
    ),
    PatternRecognizer(
        "phone",
        "digit",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: digit_count(value).between(9, 15),
    ),
)

_AT = r"(?: ?@ ?| ?[\[(](?:at|AT)[\])] ?| at | AT )"
_DOT = r"(?:\.| ?[\[(](?:dot|DOT|\.)[\])] ?| dot | DOT )"
_MAILBOX = r"(?<![\p{L}0-9._%+-])[\p{L}0-9._%+-]{1,64}+"
_DOMAIN_LABEL = r"[\p{L}0-9-]{1,63}+"
_CARD_SUFFIX = r"(?:(?:[0-9*xX]{4}[ .-]?){2}[0-9]{4}|[0-9]{6}[ .-]?[0-9]{5})"

CANDIDATE_GENERATORS = (
    # Email addresses in any script, including those obfuscated with spaces or a spelled-out "at" or "dot".
    PatternRecognizer(
        "email",
        "any_at",
        rf"{_MAILBOX}{_AT}{_DOMAIN_LABEL}(?:{_DOT}{_DOMAIN_LABEL}){{1,6}}",
    ),
    # IPv4 addresses with plain or bracketed (defanged) dots, and IPv6 addresses.
    PatternRecognizer(
        "ip",
        "digit",
        r"(?<![0-9.])[0-9]{1,3}+(?:(?:\.|[\[(]\.[\])])[0-9]{1,3}+){3}(?![0-9])",
    ),
    PatternRecognizer(
        "ip",
        "colon",
        r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}+:){2,7}[0-9A-Fa-f]{1,4}+(?![\w:])",
    ),
    # Payment card digit groups, which may be masked or followed by other numbers.
    PatternRecognizer(
        "card", "digit", rf"(?<![0-9])[0-9]{{4}}[ .-]?{_CARD_SUFFIX}(?![0-9])"
    ),
    # Seven to fifteen digits with any of the usual separators.
    PatternRecognizer(
        "phone", "digit", r"(?<![\w+(])\(?\+?[0-9](?:[ ()./-]{0,2}[0-9]){6,14}(?![0-9])"
    ),
    PatternRecognizer(
        "national_id", "digit", r"(?<![\w-])[0-9]{3}([ -]?)[0-9]{2}\1[0-9]{4}(?![\w-])"
    ),
    PatternRecognizer(
        "account",
        "digit",
        r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[0-9A-Z]{4}){2,7}(?: ?[0-9]{1,3})?(?!\w)",
    ),
    # Long tokens that contain a digit or are uppercase, and values in key-value assignments.
    PatternRecognizer(
        "secret",
        "digit",
        r"(?<![\w+/-])(?=[A-Za-z_+/-]{0,255}+[0-9])[\w+/-]{16,256}+(?![\w+/-])={0,2}",
    ),
    PatternRecognizer("secret", "key_prefix", r"(?<!\w)[0-9A-Z]{16,64}+(?!\w)"),
    PatternRecognizer("secret", "assignment", r"""(?<=[=:] ?["']?)[^\s"',;]{6,256}+"""),
)

# Context keywords that indicate each PII type, followed by those that indicate a non-PII number or code.
_CONTEXT_KEYWORDS = {
    "email": "e-?mail|mail|contact|write|reach|courriel|correo|kontakt",
    "ip": "ip|ipv4|ipv6|host|server|client|address|login",
    "card": "card|visa|mastercard|amex|credit|debit|karte|carte|tarjeta",
    "phone": "phone|telephone|tel|call|mobile|cell|fax|telefon|téléphone|tél|teléfono",
    "national_id": "ssn|social security|taxpayer|tax id|national id",
    "account": "iban|account|bank|transfer|konto|compte|cuenta",
    "secret": "password|passwd|pwd|secret|token|key|apikey|bearer|passwort|mot de passe|contraseña",
}
_NON_PII_KEYWORDS = (
    "order|invoice|isbn|version|release|build|commit|checksum|sha|md|serial|part|item|sku|ticket|ref|total|price|date|"
    "page|pages|section|model|timestamp|population|uuid"
)
# API key and token prefixes used by well-known services.
_KEY_PREFIXES = "AKIA|ASIA|AIza|gh[pousr]_|glpat-|[sr]k[_-]|xox[abprs]-|eyJ"


@cached_expression
def certain_spans() -> Column:
    """Return the `kind`, `start` and `end` of every `RULES` match in the `text` column."""
    text = sanitize_text()

    def find_spans(rule: PatternRecognizer, prefilters: Column) -> Column:
        return transform(
            rule.matches(text, prefilters),
            lambda match: _make_span(lit(rule.kind), match),
        )

    return let(
        _evaluate_prefilters(text, RULES),
        lambda prefilters: concat(*(find_spans(rule, prefilters) for rule in RULES)),
    )


@cached_expression
def candidate_spans() -> Column:
    """Return `kind`, `start`, `end` and `features` for every `CANDIDATE_GENERATORS` match in `text`. Spans may overlap."""
    text = sanitize_text()

    def generate_candidates(index: int, prefilters: Column) -> Column:
        generator = CANDIDATE_GENERATORS[index]
        return transform(
            generator.matches(text, prefilters),
            lambda match: struct(
                match.alias("match"),
                lit(generator.kind).alias("kind"),
                lit(index).alias("generator"),
                _follows_keyword(
                    match["before"], _CONTEXT_KEYWORDS[generator.kind]
                ).alias("is_announced"),
            ),
        )

    def generate_all_candidates(prefilters: Column) -> Column:
        return concat(
            *(
                generate_candidates(index, prefilters)
                for index in range(len(CANDIDATE_GENERATORS))
            )
        )

    def featurize(candidate: Column) -> Column:
        features = array(
            *(
                feature.cast("double")
                for feature in _extract_features(candidate).values()
            )
        )
        return _make_span(candidate["kind"], candidate["match"]).withField(
            "features", features
        )

    return transform(
        let(_evaluate_prefilters(text, CANDIDATE_GENERATORS), generate_all_candidates),
        featurize,
    )


def _make_span(pii_type: Column, match: Column) -> Column:
    return struct(
        pii_type.alias("kind"), match["start"].alias("start"), match["end"].alias("end")
    )


def _evaluate_prefilters(
    text: Column, recognizers: tuple[PatternRecognizer, ...]
) -> Column:
    def contains_any(*substrings: str) -> Column:
        return exists(lit(list(substrings)), lambda substring: text.contains(substring))

    prefilters = {
        "digit": text.rlike("[0-9]"),
        "at_sign": contains_any("@"),
        "any_at": contains_any("@", "(", "[", " dot ", " DOT "),
        "colon": contains_any(":"),
        "assignment": contains_any("=", ":"),
        "key_prefix": contains_any("AKIA", "ASIA"),
    }
    return struct(
        *(
            expr.alias(name)
            for name, expr in prefilters.items()
            if any(name == r.clue for r in recognizers)
        )
    )


def _follows_keyword(left_context: Column, keywords: str) -> Column:
    """Check whether any of `keywords` appears among the last three words of `left_context`."""
    return left_context.rlike(
        rf"(?iu)(?<!\p{{L}})(?:{keywords})(?:\P{{L}}++\p{{L}}++){{0,2}}\P{{L}}*+\z"
    )


def _extract_features(candidate: Column) -> dict[str, Column]:
    value, left_context, right_context = (
        candidate["match"][field] for field in ("value", "before", "after")
    )

    def count_matches(pattern: str) -> Column:
        return regexp_count(value, lit(pattern))

    def match_length(pattern: str) -> Column:
        return length(regexp_extract(value, pattern, 0))

    format_features = {
        "length": length(value),
        "digits": digit_count(value),
        "share_of_small_letters": count_matches("[a-z]") / length(value),
        "share_of_capitals": count_matches("[A-Z]") / length(value),
        "changes_of_character_class": count_matches(
            "[a-z](?=[A-Z0-9])|[0-9](?=[A-Za-z])|[A-Z](?=[0-9])"
        ),
        "digit_groups": count_matches("[0-9]+"),
        "first_group": match_length("[0-9]+"),
        "last_group": match_length(r"[0-9]*\z"),
        "dots": count_matches(r"\."),
        "hyphens": count_matches("-"),
        "colons": count_matches(":"),
        "slashes": count_matches("/"),
        "brackets": count_matches(r"[\[(]"),
        "is_hex": value.rlike(r"\A[0-9A-Fa-f:-]+\z"),
        "has_dialling_prefix": value.rlike(r"\A[+(0]"),
        "has_key_prefix": value.rlike(rf"\A(?:{_KEY_PREFIXES})"),
        "has_mask_or_gap": value.rlike("[*xX]{4}|::"),
        "has_year": value.rlike("(?<![0-9])(?:19|20)[0-9]{2}(?![0-9])"),
        "ends_like_a_domain": value.rlike(
            r"(?i)[^a-z](?:com|org|net|edu|gov|info|io|uk|de|fr|es)\z"
        ),
        "passes_luhn": passes_luhn(value),
        "passes_iban_check": passes_iban_check(value),
        "has_only_octets": has_only_octets(value),
    }
    context_features = {
        "is_announced": candidate["is_announced"],
        "is_announced_as_harmless": _follows_keyword(left_context, _NON_PII_KEYWORDS),
        "is_assigned": left_context.rlike(r"""[=:] ?["']?\z"""),
        "continues_something": left_context.rlike(r"(?:[\p{L}0-9$€£#/.-]|[0-9] )\z"),
        "is_continued": right_context.rlike(r"\A(?:[\p{L}%]|[ .,:/-][0-9]|[./-]\p{L})"),
    }
    generator_features = {
        f"generator_{index}": candidate["generator"] == index
        for index in range(len(CANDIDATE_GENERATORS))
    }
    return {**format_features, **context_features, **generator_features}
