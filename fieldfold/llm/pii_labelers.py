"""PII candidate patterns and the labeling functions that vote on them: +1 for PII, -1 for not PII, 0 to abstain.

Everything here is a built-in column expression over a candidate's ``value`` and the text ``before`` and
``after`` it. The patterns are possessive and anchored at the start of a run, so they match in linear time and
cannot overflow the stack on long runs of letters or digits.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Gazetteers: common first names, suffixes of non-person entity names, and known issuer prefixes.
FIRST_NAMES = """
    Ahmed Alice Ana Andreas Anna Antonio Barbara Camille Carlos Carmen Charles Claire Daniel David Elena Elizabeth
    Emma Fatima Francisco Hans Isabel James Jane Javier Jean Jennifer John José Joseph Juan Julia Klaus Laura Linda
    Louis Lucía Luis Manuel Maria María Marie Mary Michael Michel Mohammed Monika Nathalie Nicolas Olga Patricia Paul
    Peter Philippe Pierre Priya Richard Robert Sabine Sarah Sophie Stefan Susan Thomas Ursula Wei William Wolfgang
"""
NOT_SURNAMES = "Avenue Bank City Commons Company Corporation Foundation Inc Institute License Ltd Street University"
TOP_LEVEL_DOMAINS = "at au be br ca ch cn com de edu es eu fr gov in info io it jp mx net nl org ru uk us"
CALLING_CODES = (
    "1 7 20 27 30 31 32 33 34 39 41 43 44 45 46 47 48 49 52 54 55 61 81 82 86 90 91"
)
CARD_ISSUERS = "4 34 37 51 52 53 54 55 65 6011"
IBAN_COUNTRIES = "AT BE CH DE DK ES FI FR GB IE IT LU NL NO PL PT SE"
KEY_PREFIXES = "AIza AKIA ghp_ github_pat_ glpat- sk- sk_live_ xoxb- xoxp-"
UNROUTABLE_NETWORKS = r"0\. 127\. 255\."

# Context words indicating that the value after them is a non-personal identifier.
IMPERSONAL_CUES = "build checksum commit doi invoice isbn md5 order release serial sha sku tracking version"
# Words that introduce a name, in English, German, French and Spanish.
TITLES = "author contact dear dr frau herr madame monsieur mr mrs ms name prof señor señora signed"

# Number of context characters captured on each side of a candidate.
CONTEXT_CHARS = 40


def _regex_alternation(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _is_card_number(value: Column) -> Column:
    """Check that the value has 12 to 19 digits and passes the Luhn check."""

    def apply_luhn_weight(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 1, F.translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    checksum = F.aggregate(
        F.transform(F.split(F.reverse(_extract_digits(value)), ""), apply_luhn_weight),
        F.lit(0),
        lambda acc, x: acc + x,
    )
    return F.when(
        F.length(_extract_digits(value)).between(12, 19), checksum % 10 == 0
    ).otherwise(False)


def _is_iban(value: Column) -> Column:
    """Validate the mod-97 checksum: move the first four characters to the end, map letters to 10-35, expect 1."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        number = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(number < 10, 10).otherwise(100) + number) % 97

    rotated = F.regexp_replace(F.replace(value, F.lit(" ")), "^(.{4})(.*)$", "$2$1")
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


@dataclass(frozen=True)
class PiiKind:
    """Detection rules for one kind of PII.

    Candidates are the leftmost non-overlapping matches of ``pattern`` in texts that match the ``needs``
    prefilter. ``well_formed`` returns true, false, or null to abstain. ``listed`` and ``excluded`` are the
    positive and negative gazetteer patterns. If ``certain`` is set, every well-formed value counts as PII.
    """

    name: str
    pattern: str
    needs: str
    cues: str
    well_formed: Callable[[Column], Column] = lambda _: F.lit(None).cast("boolean")
    listed: str = "(?!)"
    excluded: str = "(?!)"
    certain: bool = False


PII_KINDS = (
    PiiKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs="@",
        cues="contact correo courriel email mail mailto",
        well_formed=lambda _: F.lit(True),
        listed=rf"(?i)\.{_regex_alternation(TOP_LEVEL_DOMAINS)}$",
        certain=True,
    ),
    PiiKind(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        needs="[0-9]",
        cues="address client host ip login",
        well_formed=_is_ip_address,
        excluded=f"^{_regex_alternation(UNROUTABLE_NETWORKS)}",
        certain=True,
    ),
    PiiKind(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        needs="[0-9]",
        cues="amex card carte karte kreditkarte mastercard tarjeta visa",
        well_formed=_is_card_number,
        listed=rf"^(?={_regex_alternation(CARD_ISSUERS)})(?:[0-9][\x20-]?){{15,16}}$",
        excluded="^.{0,11}$",
        certain=True,
    ),
    PiiKind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        needs="[0-9]",
        cues="call fax mobile phone tel telefon teléfono téléphone",
        well_formed=lambda value: F.length(_extract_digits(value)).between(9, 15),
        listed=rf"^\+{_regex_alternation(CALLING_CODES)}.{{7,18}}$",
        certain=True,
    ),
    PiiKind(
        "telephone",
        r"(?:\([0-9]{2,5}\)\x20?|(?<![0-9])[0-9]{3,5}[\x20./-])[0-9]{3,4}[\x20.-][0-9]{4}(?![0-9])",
        needs="[0-9]",
        cues="call fax mobile phone tel telefon teléfono téléphone",
        well_formed=lambda value: F.when(value.startswith("("), True),
    ),
    PiiKind(
        "ssn",
        r"[0-9]{3}-[0-9]{2}-[0-9]{4}",
        needs="[0-9]",
        cues="security ssn taxpayer",
        well_formed=lambda value: ~value.rlike("^(?:000|666|9)|-00-|-0000"),
    ),
    PiiKind(
        "iban",
        r"[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[0-9]{1,3})?",
        needs="[0-9]",
        cues="account compte cuenta iban konto",
        well_formed=_is_iban,
        listed=f"^{_regex_alternation(IBAN_COUNTRIES)}",
    ),
    PiiKind(
        "secret",
        r"(?<![\w-])[\w-]{20,}+",
        needs="[0-9]",
        cues="apikey bearer credential key passwd password secret token",
        well_formed=lambda value: F.when(
            ~(value.rlike("[0-9]") & value.rlike("[A-Za-z]")), False
        ),
        listed=f"^{_regex_alternation(KEY_PREFIXES)}",
    ),
    PiiKind(
        "name",
        rf"(?=\p{{Lu}})(?<!\p{{L}})(?!(?iu:{_regex_alternation(TITLES)})\x20)\p{{Lu}}\p{{Ll}}++(?:\x20\p{{Lu}}\p{{Ll}}++){{1,2}}",
        needs=r"\x20",
        cues=TITLES,
        listed=rf"^{_regex_alternation(FIRST_NAMES)}\x20",
        excluded=rf"\x20{_regex_alternation(NOT_SURNAMES)}$",
    ),
)


def _vote(is_positive: Column, is_negative: Column) -> Column:
    return F.when(is_negative, -1).when(is_positive, 1).otherwise(0)


def _is_preceded_by_cue(cues: str) -> Column:
    """Check whether a cue word ends at most 16 characters before the candidate, on the same line."""
    return F.col("before").rlike(
        rf"(?iu)(?<!\p{{L}}){_regex_alternation(cues)}(?!\p{{L}}).{{0,16}}\z"
    )


def _vote_by_format(kind: PiiKind) -> Column:
    return F.coalesce(2 * kind.well_formed(F.col("value")).cast("int") - 1, F.lit(0))


def _vote_by_boundary(_: PiiKind) -> Column:
    """Vote against candidates embedded in a longer word or number."""
    is_embedded = F.col("before").rlike(r"(?:[\p{L}0-9]|[0-9][.-])\z") | F.col(
        "after"
    ).rlike(r"^(?:[\p{L}0-9]|[.-][0-9])")
    return _vote(F.lit(False), is_embedded)


def _vote_by_gazetteer(kind: PiiKind) -> Column:
    return _vote(F.col("value").rlike(kind.listed), F.col("value").rlike(kind.excluded))


def _vote_by_context(kind: PiiKind) -> Column:
    return _vote(_is_preceded_by_cue(kind.cues), _is_preceded_by_cue(IMPERSONAL_CUES))


@dataclass(frozen=True)
class Labeler:
    """A labeling function and its prior accuracy, used until one is estimated from the corpus."""

    name: str
    vote: Callable[[PiiKind], Column]
    assumed_accuracy: float


LABELERS = (
    Labeler("format", _vote_by_format, 0.95),
    Labeler("boundary", _vote_by_boundary, 0.97),
    Labeler("gazetteer", _vote_by_gazetteer, 0.8),
    Labeler("context", _vote_by_context, 0.85),
)

# Extra classifier features that no labeler covers, each defined as a (column, pattern) pair.
REGEX_FEATURES = {
    "is_quoted": ("before", r"""["']\z"""),
    "is_assigned": ("before", r"""[=:]\x20?["']?\z"""),
    "opens_sentence": ("before", r"(?:^|\n|[.!?]\x20)\z"),
    "has_groups": ("value", r"[\x20-]"),
    "is_long": ("value", "^.{16}"),
}
