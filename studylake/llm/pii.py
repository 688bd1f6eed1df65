"""Finding personal data: a pattern proposes a span, a validator confirms it, and the words nearby adjust its score.

Everything is a column expression, so a scan needs no shuffle and no Python. Its cost lies in the patterns, each of
which is tried at every character, so a cheap test first rules out the texts in which a pattern cannot match.
"""

import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studylake.llm.arrays import array_sum, bind_once
from studylake.llm.documents import text_or_empty
from studylake.llm.spans import find_matches, span

CONTEXT_CHARS = 40
POSITIVE_CONTEXT_BOOST = 0.3
NEGATIVE_CONTEXT_PENALTY = 0.2
# Context words suggesting that a nearby number or address is not PII.
NEGATIVE_CONTEXT_WORDS = "dummy|example|invoice|isbn|order|sample|serial|test|version"


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn_sum(digits: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (index % 2 + 1)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    return array_sum(F.transform(F.split(F.reverse(digits), ""), luhn_term))


def _modulo_97(characters: Column) -> Column:
    """Compute an arbitrary-length number modulo 97, reading the letters A to Z as 10 to 35."""
    values = F.transform(
        F.split(characters, ""), lambda character: F.conv(character, 36, 10).cast("int")
    )
    return F.aggregate(
        values,
        F.lit(0),
        lambda acc, value: (acc * F.when(value > 9, 100).otherwise(10) + value) % 97,
    )


def is_card_number(value: Column) -> Column:
    """Check that the value has 13 to 19 digits and a valid Luhn checksum."""
    return bind_once(
        _extract_digits(value),
        lambda digits: F.length(digits).between(13, 19) & (_luhn_sum(digits) % 10 == 0),
    )


def is_iban(value: Column) -> Column:
    """Check that the value has 15 to 34 characters and equals 1 modulo 97 with the first four moved to the end."""

    def validate(iban: Column) -> Column:
        return F.length(iban).between(15, 34) & (
            _modulo_97(F.concat(iban.substr(5, 30), iban.substr(1, 4))) == 1
        )

    return bind_once(F.replace(value, F.lit(" ")), validate)


def is_french_social_number(value: Column) -> Column:
    """Validate a French NIR: the first 13 digits modulo 97 plus the two-digit checksum must equal 97."""
    return bind_once(
        _extract_digits(value),
        lambda digits: _modulo_97(digits.substr(1, 13))
        + digits.substr(14, 2).cast("int")
        == 97,
    )


def is_ip_address(value: Column) -> Column:
    """Check that every octet is at most 255."""
    return F.forall(
        F.split(value, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def has_identifying_number(text: Column) -> Column:
    """Check whether the text contains an identifier-like number. Plain years, dates and prices do not count."""
    dotted_quad = r"\.\d++\.\d++\.\d"
    after_country_code = r"\d(?<=[A-Z]{2}\d{2})"
    eight_more_digits = r"(?:\)?[ .-]?\d){8}"
    # All three alternatives share a leading digit, so any other character is rejected with one comparison.
    return text.rlike(rf"\d(?:{dotted_quad}|{after_country_code}|{eight_more_digits})")


@dataclass(frozen=True)
class Recognizer:
    """How to find one kind of personal data. A valid match starts with the score `confidence`.

    Only texts that pass `may_match` are searched, so it must hold for every text in which `pattern` matches.
    Recognizers with the same `may_match` share one test of each text.
    """

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column]
    confidence: float
    supporting_words: str
    may_match: Callable[[Column], Column] = lambda text: F.lit(True)

    def spans(self, text: Column) -> Column:
        """Return a scored span for each valid match."""
        valid_matches = F.filter(
            find_matches(text, self.pattern),
            lambda match: self.is_valid(match["value"]),
        )
        return F.transform(
            valid_matches, lambda match: span(self.kind, match, self._score(match))
        )

    def _score(self, match: Column) -> Column:
        context_chars = F.lit(CONTEXT_CHARS)
        context = F.concat_ws(
            " ",
            F.right(match["before"], context_chars),
            F.left(match["after"], context_chars),
        )

        def context_contains(words: str) -> Column:
            return context.rlike(rf"(?iU)\b(?:{words})\b").cast("int")

        adjustment = (
            context_contains(self.supporting_words) * POSITIVE_CONTEXT_BOOST
            - context_contains(NEGATIVE_CONTEXT_WORDS) * NEGATIVE_CONTEXT_PENALTY
        )
        return F.round(F.least(adjustment + self.confidence, F.lit(1.0)), 2)


# List the characters explicitly: Java checks them with a single lookup, but checks ranges sequentially.
_EMAIL_LOCAL_CHAR = f"[{string.ascii_letters}{string.digits}._%+-]"
# Match a full run of those characters, or the rest of the run after the previous match.
_EMAIL_LOCAL_PART = rf"(?<!{_EMAIL_LOCAL_CHAR}(?!\G))(?>{_EMAIL_LOCAL_CHAR}+)"

# Lookbehinds and possessive quantifiers keep matching linear and avoid stack overflows on very long runs.
RECOGNIZERS = (
    Recognizer(
        kind="email",
        pattern=rf"{_EMAIL_LOCAL_PART}@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        is_valid=lambda value: F.lit(True),
        confidence=0.8,
        supporting_words="contact|correo|courriel|e-?mail|mail|write",
        may_match=lambda text: text.contains("@"),
    ),
    Recognizer(
        kind="ip",
        pattern=r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        is_valid=is_ip_address,
        confidence=0.7,
        supporting_words="address|adresse|client|host|ip|login|server",
        may_match=has_identifying_number,
    ),
    Recognizer(
        kind="card",
        pattern=r"[0-9](?:[ -]?[0-9]){12,}+",
        is_valid=is_card_number,
        confidence=0.7,
        supporting_words="amex|card|carte|credit|debit|karte|kreditkarte|mastercard|tarjeta|visa",
        may_match=has_identifying_number,
    ),
    Recognizer(
        kind="phone",
        pattern=r"\+[0-9][ ().0-9-]+[0-9]",
        is_valid=lambda value: F.length(_extract_digits(value)).between(9, 15),
        confidence=0.7,
        supporting_words="call|fax|mobile|phone|t[eé]l|telefon|teléfono|t[eé]l[eé]phone",
        may_match=lambda text: text.contains("+"),
    ),
    Recognizer(
        kind="iban",
        pattern=r"[A-Z]{2}[0-9]{2}(?<!\w{5})(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
        is_valid=is_iban,
        confidence=0.9,
        supporting_words="account|bank|compte|cuenta|iban|konto|transfer",
        may_match=has_identifying_number,
    ),
    # The next three are prone to false positives, so they need a supporting word to reach the default `min_score`.
    Recognizer(
        kind="nir",
        pattern=r"[12](?<!\w{2}) ?[0-9]{2} ?[01][0-9] ?[0-9]{2} ?[0-9]{3} ?[0-9]{3} ?[0-9]{2}(?!\w)",
        is_valid=is_french_social_number,
        confidence=0.4,
        supporting_words="insee|nir|sécu|sécurité sociale",
        may_match=has_identifying_number,
    ),
    Recognizer(
        kind="ssn",
        pattern=r"[0-9]{3}(?<![\w-]{4})-[0-9]{2}-[0-9]{4}(?![\w-])",
        is_valid=lambda value: ~value.rlike("^(?:000|666|9)|-00-|0000$"),
        confidence=0.4,
        supporting_words="social security|ssn|taxpayer",
        may_match=has_identifying_number,
    ),
    Recognizer(
        kind="localphone",
        pattern=r"(?=[(2-9])(?<![\w+(]|[0-9][ .-])(?:\([2-9][0-9]{2}\) ?|[2-9][0-9]{2}[ .-])[0-9]{3}[ .-][0-9]{4}\b",
        is_valid=lambda value: F.lit(True),
        confidence=0.3,
        supporting_words="call|fax|mobile|phone|tel|telephone",
        may_match=has_identifying_number,
    ),
)


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Add a `personal_data` column of spans scoring at least `min_score`, ordered by recognizer and then start.

    Recognizers run independently, so spans of different kinds may overlap. A match that fails validation is dropped
    and its substrings are not retried. At the default `min_score`, negative context never removes a valid email
    address, IP address, card number, international phone number or IBAN. Use `spans.redact` to mask the spans.

    All rows and other columns are preserved, and duplicate rows get the same spans. Null or empty texts have no
    spans, long texts are scanned in full, and empty input gives empty output.
    """
    text = text_or_empty()
    prefilters = list(dict.fromkeys(recognizer.may_match for recognizer in recognizers))

    def run_recognizer(recognizer: Recognizer, passed: Column) -> Column:
        return F.when(
            passed[prefilters.index(recognizer.may_match)], recognizer.spans(text)
        ).otherwise(F.array())

    prefilter_results = F.array(*[prefilter(text) for prefilter in prefilters])
    candidates = bind_once(
        prefilter_results,
        lambda passed: F.concat(
            *[run_recognizer(recognizer, passed) for recognizer in recognizers]
        ),
    )
    return docs.withColumn(
        "personal_data",
        F.filter(candidates, lambda candidate: candidate["score"] >= min_score),
    )
