"""Synthetic labelled sentences for bootstrapping a model when no annotated texts are available.

Every value is randomly generated from a template; none is real personal data or a working credential.
"""

from __future__ import annotations

import re
import string
from random import Random
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tickloom.session import create_literal_df

NUM_EXAMPLE_SENTENCES = 8000

# Template syntax: <d3> is three digits, <l2-5> is two to five lowercase letters, and {a|b} is either a or b.
_ALPHABETS = {
    "d": string.digits,
    "n": "23456789",
    "l": string.ascii_lowercase,
    "u": string.ascii_uppercase,
    "h": "0123456789abcdef",
    "k": string.ascii_uppercase + "234567",
    "a": string.ascii_letters + string.digits,
}
_OCTET = "{<n1>|<n1><d1>|1<d2>|2{0|1|2|3|4}<d1>}"
_MAILBOX = "<l3-8>{|.<l4-8>|_<l3-6>|<d2>|.<d2>}"
_DOMAIN_END = "{com|org|net|edu|de|fr|es|io}"
_MONTH = "{0<n1>|10|11|12}"
_DAY = "{0<n1>|1<d1>|2<d1>}"
_YEAR = "{19|20}<d2>"
_MINUTE_OR_SECOND = "{0|1|2|3|4|5}<d1>"


class ExampleTemplate(NamedTuple):
    """A template for values of PII type `kind`, or non-PII values if None. `{|...}` makes the `lead` prefix optional."""

    kind: str | None
    lead: str
    value: str


_EMAIL_PREFIX = "{||email: |write to |contact |mail me: }"
_IP_PREFIX = "{||IP |host |client address |login from }"
_CARD_PREFIX = "{||card |Visa: |credit card no. |Karte }"
_PHONE_PREFIXES = "phone: |call |call me on |Tel. |mobile |fax |Telefon: |teléfono "
_SECRET_PREFIXES = '{password|passwd|pwd|secret|token|api_key|access key|Passwort}{=|: | = |="| = "|: \'}'
_NUMBER_PREFIXES = "order |order no. |invoice #|serial |item |ticket |ref: |part "

_TEMPLATES = (
    ExampleTemplate(
        "email",
        _EMAIL_PREFIX,
        f"{_MAILBOX}{{@| @ }}<l4-9>{{|<d1>.<l5-7>}}.{_DOMAIN_END}",
    ),
    ExampleTemplate(
        "email",
        _EMAIL_PREFIX,
        f"{_MAILBOX}{{ at | [at] |(at)|[AT]}}<l4-9>{{ dot | [dot] |(dot)|[.]}}{_DOMAIN_END}",
    ),
    ExampleTemplate(
        "email",
        _EMAIL_PREFIX,
        f"<l2-4>{{é|ü|ñ|}}<l1-3>{{@| [at] |(at)}}<l4-9>.{_DOMAIN_END}",
    ),
    ExampleTemplate("ip", _IP_PREFIX, ".".join([_OCTET] * 4)),
    ExampleTemplate("ip", _IP_PREFIX, "{[.]|(.)}".join([_OCTET] * 4)),
    ExampleTemplate(
        "ip",
        _IP_PREFIX,
        "{2001|2a02|fe80}:<h3-4>:<h1-4>:<h1-4>:<h1-4>:<h4>:<h3-4>:<h4>",
    ),
    ExampleTemplate(
        "ip", _IP_PREFIX, "{2001:<h3-4>|2a02:<h4>:<h2>|fe80}::<h1-4>{|:<h4>|:<h4>:<h3>}"
    ),
    ExampleTemplate("card", _CARD_PREFIX, "{4|5}<d15>"),
    ExampleTemplate(
        "card", _CARD_PREFIX, "{4|5}<d3>{ <d4> <d4> |-<d4>-<d4>-|.<d4>.<d4>.}<d4>"
    ),
    ExampleTemplate(
        "card",
        _CARD_PREFIX,
        "{37<d2> <d6> <d5>|4<d3>{ **** **** |-XXXX-XXXX-|xxxxxxxx}<d4>}",
    ),
    ExampleTemplate(
        "phone",
        f"{{|||||{_PHONE_PREFIXES}}}",
        "{|+1 }{(<n1><d2>) <d3>-|<n1><d2>-<d3>-|<n1><d2>.<d3>.|<n1><d2> <d3> }<d4>",
    ),
    ExampleTemplate(
        "phone",
        f"{{|||||{_PHONE_PREFIXES}}}",
        "{+|00}<n2> {|(0)}<n1><d1-2> <d3-4>{ |-|}<d4>",
    ),
    ExampleTemplate(
        "phone",
        f"{{|||||{_PHONE_PREFIXES}}}",
        "0<n1>{<d1-3>{ |/|-}<d6-7>| <d2> <d2> <d2> <d2>|<d1> <d4> <d4>}",
    ),
    ExampleTemplate(
        "phone",
        f"{{{_PHONE_PREFIXES}}}",
        "{<n1><d8-9>|<n1><d2>-<d4>|<n1><d2> <d3> <d3>}",
    ),
    ExampleTemplate(
        "national_id", "{|SSN |SSN: |social security number }", "<d3>-<d2>-<d4>"
    ),
    ExampleTemplate(
        "national_id",
        "{SSN |SSN: |social security no. |tax id }",
        "{<d9>|<d3> <d2> <d4>}",
    ),
    ExampleTemplate(
        "account",
        "{|IBAN |IBAN: |account |transfer to }",
        "{DE00<d18>|ES00<d20>|GB00<u4><d14>|FR00<d23>}",
    ),
    ExampleTemplate(
        "account", "{|IBAN |IBAN: |Konto }", "{DE00 <d4>|GB00 <u4>} <d4> <d4> <d4> <d2>"
    ),
    ExampleTemplate(
        "secret", f"{{||{_SECRET_PREFIXES}}}", "{AKIA|ASIA}{<k16>|<k16>|<u16>}"
    ),
    ExampleTemplate(
        "secret",
        f"{{||{_SECRET_PREFIXES}}}",
        "{ghp_<a36>|sk_live_<a24>|sk-<a32-48>|AIza<a35>|xoxb-<d11>-<a24>}",
    ),
    ExampleTemplate(
        "secret", f"{{{_SECRET_PREFIXES}|Bearer |token }}", "{<h16-64>|<a16-44>}"
    ),
    ExampleTemplate(
        "secret", _SECRET_PREFIXES, "{<l6-12>|<u1><l4-8><d1-4>{|!}|<a8-15>|<h8-15>}"
    ),
    ExampleTemplate(
        None,
        "{|date: |on }",
        f"{{{_YEAR}-{_MONTH}-{_DAY}|{_DAY}.{_MONTH}.{_YEAR}|{_MONTH}/{_DAY}/{_YEAR}}}",
    ),
    ExampleTemplate(
        None,
        "{|at |time: }",
        f"{{|{_YEAR}-{_MONTH}-{_DAY}{{ |T}}}}1<d1>:{_MINUTE_OR_SECOND}:{_MINUTE_OR_SECOND}",
    ),
    ExampleTemplate(
        None,
        "{|pages |from }",
        f"{{{_YEAR}{{-| - |/| }}{_YEAR}|({_YEAR}-{_YEAR})|<n1><d3>-<n1><d3>}}",
    ),
    ExampleTemplate(
        None,
        "{|total |price: |$|population }",
        "<n1><d0-2>{ <d3> <d3>|.<d3>.<d3>|<d4-6>.<d2>|.<d6-12>}",
    ),
    ExampleTemplate(None, "", "<d1-2> <d1-3> <d1-2> <d1-3> <d1-2>{| <d1-2> <d2>}"),
    ExampleTemplate(None, f"{{|||{_NUMBER_PREFIXES}|timestamp }}", "<n1><d6-19>"),
    ExampleTemplate(
        None, "", "{0|<d1>}{<d14-15>|<d3> <d4> <d4> <d4>|<d3>-<d4>-<d4>-<d4>}"
    ),
    ExampleTemplate(
        None,
        f"{{{_NUMBER_PREFIXES}}}",
        "{<d3>-<d7>|<d2>-<d4>-<d4>|<d4>-<d4>-<d4>-<d4>|0<d7-10>|<d9>}",
    ),
    ExampleTemplate(
        None, f"{{||{_NUMBER_PREFIXES}}}", "{<u2><d10-20>|<u3>-<d4>-<u2><d6-8>}"
    ),
    ExampleTemplate(None, "{|ISBN |ISBN: }", "{978-|}<d1>-<d3>-<d5>-<d1>"),
    ExampleTemplate(
        None, "{version |release |build |v|section }", "<d1-2>.<d1-2>.<d1-4>.<d1-3>"
    ),
    ExampleTemplate(None, "", "<n1>.<n3>.<n3>.<d3>"),
    ExampleTemplate(None, "{|commit |checksum: |sha256=|md5 }", "{<h32>|<h40>|<h64>}"),
    ExampleTemplate(None, "{|uuid |id=|request: }", "<h8>-<h4>-4<h3>-<h4>-<h12>"),
    ExampleTemplate(
        None,
        "{|see |https:|path=}",
        "{//<l5-9>.com|}/<l3-9>/<l3-8>{-|_|/}<d1-4>{|/<l4-9>}",
    ),
    ExampleTemplate(
        None,
        "",
        "{<l4-9>{-|_}<l3-9>{-|_}<l2-6><d1-4>|<l14-24><d1-2>|<l3-6><u1><l4-8><u1><l4-8><d1-2>}",
    ),
    ExampleTemplate(None, "{ASIA |SLOVAKIA }", "<u16-26>"),
    ExampleTemplate(
        None,
        '<l3-9>{=|: | = |="| = "}',
        "{<l6-14>|<u1><l5-12>|<l4-8><d1-3>|<l3-6>_<l3-8>|#<h6>|<d6-8>}",
    ),
    ExampleTemplate(
        None,
        "(<l3-6>) ",
        "<l3-8>{ at | @ }{<d1-2>.<d2>|<l3-8>.<u1><l2-6>|<l3-8> dot <l4-8>}",
    ),
    ExampleTemplate(None, "", "{<d1-2>:<d1-2>:<d1-2>|{add|face|bad|a}::{add|feed|b}}"),
)


def example_sentences(
    spark: SparkSession, count: int = NUM_EXAMPLE_SENTENCES, seed: int = 0
) -> DataFrame:
    """Generate rows of `text` and ground-truth `spans`, each with one PII value or hard negative among random words."""
    rng = Random(seed)
    sentences = [
        _generate_sentence(_TEMPLATES[i % len(_TEMPLATES)], rng) for i in range(count)
    ]
    return create_literal_df(
        spark,
        sentences,
        "text string, spans array<struct<kind: string, start: int, end: int>>",
    )


def _generate_sentence(
    template: ExampleTemplate, rng: Random
) -> tuple[str, list[dict]]:
    prefix = _expand_template(
        "{|<u1><l1-7> <l2-9> |<l2-9> <l2-4>{ |, |. |\n}}" + template.lead, rng
    )
    value = _expand_template(template.value, rng)
    if template.kind == "card":
        value = _with_luhn_check_digit(value)
    if template.kind == "account":
        value = _with_iban_check_digits(value)
    closing_quote = prefix[-1] if prefix.endswith(("'", '"')) else ""
    suffix = _expand_template(
        closing_quote
        + "{| <l2-9> <l2-6>| <u1><l2-8>|, <l2-9>|\n<u1><l2-8>| <n1><d1>.<d1-3>}",
        rng,
    )
    span = {
        "kind": template.kind,
        "start": len(prefix),
        "end": len(prefix) + len(value),
    }
    return prefix + value + suffix, [span] if template.kind else []


def _expand_template(template: str, rng: Random) -> str:
    def expand_placeholder(match: re.Match) -> str:
        length = rng.randint(int(match[2]), int(match[3] or match[2]))
        return "".join(rng.choices(_ALPHABETS[match[1]], k=length))

    while "{" in template:
        template = re.sub(
            r"\{([^{}]*)\}", lambda match: rng.choice(match[1].split("|")), template
        )
    return re.sub(r"<([a-z])([0-9]+)(?:-([0-9]+))?>", expand_placeholder, template)


def _with_luhn_check_digit(number: str) -> str:
    digits = [
        int(character) for character in reversed(number[:-1]) if character.isdigit()
    ]
    total = sum(
        digit if i % 2 else sum(divmod(2 * digit, 10)) for i, digit in enumerate(digits)
    )
    return f"{number[:-1]}{-total % 10}"


def _with_iban_check_digits(iban: str) -> str:
    number = "".join(
        str(int(character, 36)) for character in iban[4:] + iban[:4] if character != " "
    )
    return f"{iban[:2]}{98 - int(number) % 97:02d}{iban[4:]}"
