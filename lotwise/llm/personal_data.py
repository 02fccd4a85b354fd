"""Detection and masking of personal data (PII), using only built-in Spark functions and no shuffle.

A regex finds candidate spans, a validator checks them, and context keywords adjust their score.
Patterns never retry within a run of characters, so matching is linear in the length of any text.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.llm.array_columns import let, prefix_scan
from lotwise.llm.documents import sanitise_text

_CUE_POINTS, _DOUBT_POINTS = 30, 20
_CHARS_BEFORE, _CHARS_AFTER = 40, 20
_SPANS_TYPE = (
    "ARRAY<STRUCT<start: INT, order: INT, end: INT, kind: STRING, points: INT>>"
)


@dataclass(frozen=True)
class Recogniser:
    """A detection rule for one kind of PII. A validated match has a base score of `points` out of 100.

    `cues` and `doubts` are regex alternations of context keywords that raise and lower the score.
    `needs` is a prefilter regex: texts that don't match it are skipped.
    """

    kind: str
    pattern: str
    confirm: Callable[[Column], Column]
    points: int
    cues: str
    doubts: str = "order|invoice|serial|isbn|sku|version|tracking"
    needs: str = "[0-9]"


def passes_luhn(digits: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        value = digit.cast("int") * (index % 2 + 1)
        return F.when(value > 9, value - 9).otherwise(value)

    weighted_digits = F.transform(F.split(F.reverse(digits), ""), weight_digit)
    return (
        F.aggregate(weighted_digits, F.lit(0), lambda total, value: total + value) % 10
        == 0
    )


def passes_mod_97(account: Column) -> Column:
    """Check the ISO 7064 checksum, with country and check digits moved last and letters as 10 to 35."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(value > 9, 100).otherwise(10) + value) % 97

    rotated = F.concat(F.substr(account, F.lit(5)), F.left(account, F.lit(4)))
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _always_valid(match: Column) -> Column:
    return F.lit(True)


def _is_ip(match: Column) -> Column:
    return F.forall(F.split(match, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_card(match: Column) -> Column:
    return F.when(
        F.length(_extract_digits(match)).between(14, 19),
        passes_luhn(_extract_digits(match)),
    )


def _is_card_with_expiry(match: Column) -> Column:
    return passes_luhn(F.left(_extract_digits(match), F.lit(16)))


def _is_phone(match: Column) -> Column:
    return F.length(_extract_digits(match)).between(10, 15)


def _is_iban(match: Column) -> Column:
    account = F.replace(match, F.lit(" "))
    return F.length(account).between(15, 34) & passes_mod_97(account)


def _is_social_security_number(match: Column) -> Column:
    return ~match.rlike("^(000|666|9)|-00-|-0000")


# Countries whose IBANs end in a full group of four, keyed by the group count after the check digits.
# If a word such as BIC or an amount follows, only the country code determines where the IBAN ends.
_IBAN_GROUPS = {
    3: "BE",
    4: "AT|BA|EE|KZ|LT|LU|MN|XK",
    5: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    6: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV",
    7: "LC",
}
_IBAN_BODY = "|".join(
    [
        rf"(?<=(?:{codes})..)(?: ?[A-Z0-9]{{4}}){{{n}}}"
        for n, codes in _IBAN_GROUPS.items()
    ]
    + [r"(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?"]
)
_CARD_KEYWORDS = "card|credit|debit|visa|mastercard|amex|karte|carte|tarjeta"
_PHONE_KEYWORDS = "phone|telephone|tel|call|mobile|cell|fax|telefon|téléphone|teléfono"
RECOGNISERS = (
    Recogniser(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        _always_valid,
        points=85,
        cues="email|mail|contact|write|courriel|correo",
        doubts="git|ssh",
        needs="@",
    ),
    Recogniser(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        _is_ip,
        points=70,
        cues="ip|address|host|server|client|login",
    ),
    Recogniser(
        "card", r"[0-9](?:[ -]?[0-9])++", _is_card, points=80, cues=_CARD_KEYWORDS
    ),
    Recogniser(
        "phone", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone, points=70, cues=_PHONE_KEYWORDS
    ),
    Recogniser(
        "iban",
        rf"[A-Z](?<!\w{{2}})[A-Z][0-9]{{2}}(?:{_IBAN_BODY})\b",
        _is_iban,
        points=80,
        cues="iban|account|bank|transfer|konto|compte|cuenta",
    ),
    Recogniser(
        "ssn",
        r"[0-9](?<![\w-]{2})[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        _is_social_security_number,
        points=40,
        cues="ssn|social security|taxpayer",
    ),
    Recogniser(
        "local_phone",
        r"(?=[(0-9])(?<![\w+(-])(?<![0-9][ .])"
        r"(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}\b",
        _always_valid,
        points=35,
        cues=_PHONE_KEYWORDS,
    ),
    # The plain card pattern would read the expiry month as two more digits and fail the checksum.
    Recogniser(
        "dated_card",
        r"[2-6](?<![0-9]{2})[0-9]{3}(?:[ -]?[0-9]{4}){3} (?:0[1-9]|1[0-2])/(?:20)?[0-9]{2}\b",
        _is_card_with_expiry,
        points=80,
        cues=_CARD_KEYWORDS,
    ),
)


def find_personal_data(
    docs: DataFrame,
    min_score: float = 0.5,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
) -> DataFrame:
    """Add `personal_spans`: each match's `kind`, `start`, `end` (in code points) and `score`.

    Each kind uses leftmost, non-overlapping matching. A match that fails validation is dropped,
    and its substrings are not retried. At the default `min_score`, validated emails, IP addresses,
    cards with or without an expiry date, international phone numbers and IBANs are always
    reported, while the other kinds need a supporting context keyword.

    Spans of different kinds may overlap. They are sorted by start, then by recogniser order. Null
    and empty texts have no spans, and duplicate rows get identical results. Long texts are not
    truncated. Empty input gives empty output, and other columns pass through unless an output
    column has the same name.
    """

    def find_spans(text: Column) -> Column:
        by_prefilter: dict[str, list[Column]] = {}
        for order, recogniser in enumerate(recognisers):
            by_prefilter.setdefault(recogniser.needs, []).append(
                _find_candidate_spans(text, recogniser, order)
            )
        candidates = (
            _spans_or_empty(text.rlike(regex), F.concat(*spans))
            for regex, spans in by_prefilter.items()
        )
        return F.concat(F.array().cast(_SPANS_TYPE), *candidates)

    accepted_spans = F.filter(
        let(sanitise_text(), find_spans), lambda span: span["points"] / 100 >= min_score
    )
    scored_spans = F.transform(
        F.sort_array(accepted_spans),
        lambda span: F.struct(
            *(span[name].alias(name) for name in ("kind", "start", "end")),
            (F.least(span["points"], F.lit(100)) / 100).alias("score"),
        ),
    )
    return docs.withColumn("personal_spans", scored_spans)


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span with `[KIND]`. Overlapping spans are merged under the first span's mask."""

    def join_segments(spans: Column, utf32: Column, max_ends: Column) -> Column:
        def build_segment(span: Column, index: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, index - 1), F.lit(0))
            mask = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            prefix = _slice_utf32(utf32, prev_end, span["start"])
            return F.when(span["start"] >= prev_end, F.concat(prefix, mask))

        suffix = _slice_utf32(utf32, F.element_at(max_ends, -1), F.length(text))
        return F.concat(F.array_join(F.transform(spans, build_segment), ""), suffix)

    def apply_masks(spans: Column) -> Column:
        masked_text = let(
            F.encode(text, "UTF-32"),
            lambda utf32: let(
                prefix_scan(spans["end"], F.greatest),
                lambda max_ends: join_segments(spans, utf32, max_ends),
            ),
        )
        return F.when(F.size(spans) > 0, masked_text).otherwise(text)

    return let(spans, apply_masks)


def _find_candidate_spans(text: Column, recogniser: Recogniser, order: int) -> Column:
    """Return one recogniser's spans, with offsets from the cumulative lengths of matches and gaps."""

    def build_spans(matches: Column, gaps: Column, ends: Column) -> Column:
        return F.transform(
            matches,
            lambda match, index: F.struct(
                (ends[index] - F.length(match)).alias("start"),
                F.lit(order).alias("order"),
                ends[index].alias("end"),
                F.lit(recogniser.kind).alias("kind"),
                _score_match(recogniser, gaps[index], match, gaps[index + 1]).alias(
                    "points"
                ),
            ),
        )

    def locate_matches(matches: Column, gaps: Column) -> Column:
        lengths = F.transform(
            matches, lambda match, index: F.length(gaps[index]) + F.length(match)
        )
        return let(
            prefix_scan(lengths, operator.add),
            lambda ends: build_spans(matches, gaps, ends),
        )

    def convert_to_spans(matches: Column) -> Column:
        spans = let(
            F.split(text, recogniser.pattern),
            lambda gaps: locate_matches(matches, gaps),
        )
        return _spans_or_empty(F.exists(matches, recogniser.confirm), spans)

    return let(
        F.regexp_extract_all(text, F.lit(recogniser.pattern), 0), convert_to_spans
    )


def _score_match(
    recogniser: Recogniser, before: Column, match: Column, after: Column
) -> Column:
    """Return the base score adjusted for context keywords, or null if the match fails validation."""
    context = (
        F.right(before, F.lit(_CHARS_BEFORE)),
        F.left(after, F.lit(_CHARS_AFTER)),
    )

    def has_keyword(keywords: str) -> Column:
        return F.concat_ws(" ", *context).rlike(rf"(?iU)\b(?:{keywords})\b").cast("int")

    adjustment = _CUE_POINTS * has_keyword(
        recogniser.cues
    ) - _DOUBT_POINTS * has_keyword(recogniser.doubts)
    return F.when(recogniser.confirm(match), recogniser.points + adjustment)


def _spans_or_empty(condition: Column, spans: Column) -> Column:
    return F.when(condition, spans).otherwise(F.array().cast(_SPANS_TYPE))


def _slice_utf32(utf32: Column, start: Column, end: Column) -> Column:
    """Slice UTF-32 bytes by code point and decode them. The fixed width avoids scanning the text.

    A space is temporarily prepended so that the decoder doesn't strip a leading byte order mark.
    """
    sliced = F.substr(utf32, 4 * start + 1, 4 * (end - start))
    return F.substr(
        F.decode(F.concat(F.encode(F.lit(" "), "UTF-32"), sliced), "UTF-32"), F.lit(2)
    )
