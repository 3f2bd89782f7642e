"""PII detection and redaction using only row-level DataFrame functions, with no shuffle.

A regular expression finds candidate spans, a validator such as the Luhn or mod-97 checksum confirms them, and
context keywords raise or lower each span's score. Offsets are 0-based code point positions; ends are exclusive.

The patterns are possessive and only start at viable match positions, so they run in linear time without growing
the stack, even on a megabyte of digits or letters.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.llm.expressions import let, text_or_empty, total, exclusive_prefix_sums

MIN_SCORE = 0.5
CONTEXT_CHARS = 40
POSITIVE_CONTEXT_BONUS = 0.3
NEGATIVE_CONTEXT_PENALTY = 0.2

# Words that suggest a number identifies a thing rather than a person.
NEGATIVE_CONTEXT_WORDS = (
    "order",
    "invoice",
    "serial",
    "tracking",
    "isbn",
    "sku",
    "version",
    "build",
    "sample",
    "dummy",
)

_SPANS_TYPE = (
    "ARRAY<STRUCT<start: INT, priority: INT, end: INT, kind: STRING, score: DOUBLE>>"
)
_PAGE_CHARS = 512


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Validate the Luhn checksum (ISO/IEC 7812).

    After doubling every second digit from the right, the digit sum must be a multiple of 10.
    """

    def luhn_value(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 1, F.translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    return total(F.transform(F.split(F.reverse(digits), ""), luhn_value)) % 10 == 0


def passes_mod97(account: Column) -> Column:
    """Validate the IBAN checksum (ISO 13616).

    After moving the first four characters to the end and mapping A-Z to 10-35, the number must equal 1 mod 97.
    """
    rotated = F.concat(F.substr(account, F.lit(5)), F.left(account, F.lit(4)))
    values = F.transform(
        F.split(rotated, ""), lambda char: F.conv(char, 36, 10).cast("int")
    )
    return (
        F.aggregate(
            values,
            F.lit(0),
            lambda acc, x: (acc * F.when(x < 10, 10).otherwise(100) + x) % 97,
        )
        == 1
    )


def _is_card(match: Column) -> Column:
    return let(
        _digits(match),
        lambda digits: F.length(digits).between(12, 19) & passes_luhn(digits),
    )


def _is_iban(match: Column) -> Column:
    return let(
        F.replace(match, F.lit(" ")),
        lambda account: F.length(account).between(15, 34) & passes_mod97(account),
    )


def _is_phone(match: Column) -> Column:
    return F.length(_digits(match)).between(9, 15)


def _is_ip(match: Column) -> Column:
    return F.forall(
        F.split(match, r"\."),
        lambda octet: octet.rlike("^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$"),
    )


def _is_ssn(match: Column) -> Column:
    """Reject SSNs that are never issued: area 000, 666 or 900 and above, group 00, or serial 0000."""
    return ~match.rlike("^(000|666|9)|-00-|-0000$")


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one type of PII.

    Matches are leftmost and non-overlapping; a match that fails validation is not retried.
    ``pattern`` must not match the empty string, and only runs on texts containing a character from ``triggers``.
    ``score`` is the base score of a validated match with no context keywords nearby.
    """

    kind: str
    pattern: str
    triggers: str
    score: float
    supporting_words: Sequence[str]
    validator: Callable[[Column], Column] | None = None


_DIGITS = "0123456789"
_REST_OF_CARD = "(?:[0-9]{14,15}|[0-9]{3}(?:[ -][0-9]{4}){3})(?![0-9])"
_CARD_WORDS = (
    "card",
    "credit",
    "debit",
    "visa",
    "mastercard",
    "amex",
    "cvv",
    "expires",
)
_PHONE_WORDS = ("phone", "telephone", "tel", "mobile", "cell", "fax", "call")

# These score high enough to be reported in any context.
BASE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        triggers="@",
        score=0.9,
        supporting_words=("email", "mail", "mailto", "contact"),
    ),
    Recognizer(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        triggers=_DIGITS,
        score=0.7,
        supporting_words=("ip", "address", "host", "client", "login"),
        validator=_is_ip,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        triggers=_DIGITS,
        score=0.7,
        supporting_words=_CARD_WORDS,
        validator=_is_card,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        triggers="+",
        score=0.7,
        supporting_words=_PHONE_WORDS,
        validator=_is_phone,
    ),
)

# The first three are reported unless negative context lowers their score; the others require positive context.
# The embedded recognizers catch numbers that the base pattern merges with adjacent digits, such as an expiry date.
CONTEXT_RECOGNIZERS = (
    Recognizer(
        "embedded_card",
        rf"[2-9](?<![0-9]{{2}})(?:(?<=[0-9][ -].){_REST_OF_CARD}|{_REST_OF_CARD}(?=[ -][0-9]))",
        triggers=_DIGITS,
        score=0.5,
        supporting_words=_CARD_WORDS,
        validator=_is_card,
    ),
    Recognizer(
        "embedded_phone",
        r"\+(?=(?:[ ().-]*+[0-9]){16})[1-9](?:[ ().-]{0,2}[0-9]){8,14}(?![0-9])",
        triggers="+",
        score=0.5,
        supporting_words=_PHONE_WORDS,
    ),
    Recognizer(
        "iban",
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4})(?: (?![A-Z]++\b)[A-Z0-9]{1,4}){2,7})(?!\w)",
        triggers=_DIGITS,
        score=0.6,
        supporting_words=(
            "iban",
            "account",
            "bank",
            "transfer",
            "konto",
            "compte",
            "cuenta",
        ),
        validator=_is_iban,
    ),
    Recognizer(
        "ssn",
        r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        triggers="-",
        score=0.3,
        supporting_words=("ssn", "social security", "taxpayer"),
        validator=_is_ssn,
    ),
    Recognizer(
        "local_phone",
        r"[(0-9](?<![\w+(].)(?<![0-9][ .-].)(?:(?<=\()[0-9]{3}\) ?|(?<!\()[0-9]{2}[ .-])[0-9]{3}[ .-][0-9]{4}(?!\w)",
        triggers=_DIGITS,
        score=0.3,
        supporting_words=_PHONE_WORDS,
    ),
)

RECOGNIZERS = (*BASE_RECOGNIZERS, *CONTEXT_RECOGNIZERS)


def _split_into_pages(text: Column) -> Column:
    """Split text into fixed-size pages, so that offset lookups avoid scanning the UTF-8 string from the start."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_PAGE_CHARS}}}+"), 0)


def _paged_substring(pages: Column, start: Column, end: Column) -> Column:
    first_page = (start / _PAGE_CHARS).cast("int")
    span_pages = F.slice(
        pages, first_page + 1, (end / _PAGE_CHARS).cast("int") - first_page + 1
    )
    return F.substr(F.array_join(span_pages, ""), start % _PAGE_CHARS + 1, end - start)


def _contains_keyword(context: Column, keywords: Sequence[str]) -> Column:
    alternatives = "|".join(rf"\Q{word}\E" for word in keywords) or "(?!)"
    return context.rlike(rf"(?iu)\b(?:{alternatives})\b").cast("int")


def _validated_matches(text: Column, recognizer: Recognizer) -> Column:
    """Return ``(start, end)`` for each valid match. Spark exposes no match offsets, so they are summed from lengths."""

    def to_valid_span(match: Column, end: Column) -> Column:
        is_valid = recognizer.validator(match) if recognizer.validator else F.lit(True)
        return F.when(
            is_valid, F.struct((end - F.length(match)).alias("start"), end.alias("end"))
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, recognizer.pattern), 1, F.size(matches))
        lengths = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        ends = let(
            lengths,
            lambda sizes: F.zip_with(
                exclusive_prefix_sums(sizes), sizes, lambda pos, size: pos + size
            ),
        )
        return F.when(
            F.size(matches) > 0,
            F.filter(F.zip_with(matches, ends, to_valid_span), lambda x: x.isNotNull()),
        )

    has_trigger = F.exists(
        F.lit(list(recognizer.triggers)), lambda char: text.contains(char)
    )
    return F.when(
        has_trigger,
        let(F.regexp_extract_all(text, F.lit(recognizer.pattern), 0), locate_matches),
    )


def _scored_spans(text: Column, recognizer: Recognizer, priority: int) -> Column:
    def score_span(span: Column, pages: Column) -> Column:
        before = _paged_substring(
            pages, F.greatest(span["start"] - CONTEXT_CHARS, F.lit(0)), span["start"]
        )
        after = _paged_substring(pages, span["end"], span["end"] + CONTEXT_CHARS)
        adjustment = let(
            F.concat_ws(" ", before, after),
            lambda context: POSITIVE_CONTEXT_BONUS
            * _contains_keyword(context, recognizer.supporting_words)
            - NEGATIVE_CONTEXT_PENALTY
            * _contains_keyword(context, NEGATIVE_CONTEXT_WORDS),
        )
        score = F.round(F.least(recognizer.score + adjustment, F.lit(1.0)), 2)
        return F.struct(
            span["start"], F.lit(priority), span["end"], F.lit(recognizer.kind), score
        )

    def score_spans(spans: Column) -> Column:
        scored = let(
            _split_into_pages(text),
            lambda pages: F.transform(spans, lambda span: score_span(span, pages)),
        )
        return F.when(F.array_size(spans) > 0, scored.cast(_SPANS_TYPE)).otherwise(
            F.array().cast(_SPANS_TYPE)
        )

    return let(_validated_matches(text, recognizer), score_spans)


def pii_spans(
    text: Column | str,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> Column:
    """Return an array of ``(kind, start, end, score)`` PII spans, sorted by start and then by recognizer order.

    Spans of different kinds may overlap. A null or empty text produces an empty array.
    """

    def find_spans(full_text: Column) -> Column:
        spans = F.concat(
            *(
                _scored_spans(full_text, recognizer, i)
                for i, recognizer in enumerate(recognizers)
            )
        )
        return F.sort_array(F.filter(spans, lambda span: span["score"] >= min_score))

    fields = ("kind", "start", "end", "score")
    return F.transform(
        let(text_or_empty(text), find_spans),
        lambda span: F.struct(*(span[f].alias(f) for f in fields)),
    )


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span with a tag like ``<EMAIL>``. Overlapping spans are merged under the first span's tag."""

    def redact(pages: Column, ends: Column) -> Column:
        # With starts and ends sorted independently, span n starts a new merged span only at or after ends[n].
        def render_segment(span: Column, n: Column) -> Column:
            tag = F.concat(F.lit("<"), F.upper(span["kind"]), F.lit(">"))
            return F.when(
                span["start"] >= ends[n],
                F.concat(_paged_substring(pages, ends[n], span["start"]), tag),
            )

        suffix = F.substr(text, F.element_at(ends, -1) + 1)
        return F.concat(F.array_join(F.transform(spans, render_segment), ""), suffix)

    sorted_ends = F.array_prepend(F.sort_array(spans["end"]), 0)
    redacted = let(
        _split_into_pages(text),
        lambda pages: let(sorted_ends, lambda ends: redact(pages, ends)),
    )
    return F.when(F.size(spans) > 0, redacted).otherwise(text)


def detect_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add or replace ``spans`` with the :func:`pii_spans` of ``text``, preserving all rows and other columns."""
    return docs.withColumn("spans", pii_spans("text", recognizers, min_score))


def redact_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Redact PII in ``text`` with :func:`redact_spans`, preserving all rows, other columns and nulls."""
    spans = pii_spans("text", recognizers, min_score)
    return docs.withColumn(
        "text", let(spans, lambda detected: redact_spans(F.col("text"), detected))
    )
