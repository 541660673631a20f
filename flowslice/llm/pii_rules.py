"""PII detection patterns and the labeling functions that vote on ambiguous candidates."""

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import regex

FOR, AGAINST, ABSTAIN = 1, -1, 0
CONTEXT_CHARS = 48


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    probability: float = 1.0


class Candidate(NamedTuple):
    """A possible PII span. ``words``, ``before`` and ``after`` are lowercased and in text order."""

    kind: str
    start: int
    end: int
    text: str
    words: list[str]
    before: list[str]
    after: list[str]
    opens_sentence: bool


def extract_digits(text: str) -> str:
    return NON_DIGITS.sub("", text)


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _is_ip_address(match: str) -> bool:
    octets = (octet.lstrip("0") for octet in match.split("."))
    return all(
        len(octet) < 3 or (len(octet) == 3 and octet <= "255") for octet in octets
    )


def _is_card(match: str) -> bool:
    return (
        len(match) >= 13
        and 13 <= len(digits := extract_digits(match)) <= 19
        and passes_luhn(digits)
    )


def _is_phone(match: str) -> bool:
    return 9 <= len(extract_digits(match)) <= 15


DIGIT = re.compile("[0-9]")
NON_DIGITS = re.compile("[^0-9]+")
WORD = re.compile(r"[^\W\d_]+")

# Strict rules: a pattern per kind, plus a validator for numeric kinds. The lookbehinds do not
# change what matches; they avoid retrying at every position in a long run of characters.
EMAIL = regex.compile(
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
)
STRICT_NUMBER_RULES: dict[str, tuple[re.Pattern, Callable[[str], bool]]] = {
    "ip": (re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}"), _is_ip_address),
    "card": (re.compile(r"[0-9](?:[ -]?[0-9])+"), _is_card),
    "phone": (re.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone),
}
BASE_KINDS = ["email", *STRICT_NUMBER_RULES]

# Gazetteers of common names and of words that indicate streets, titles and organisations.
GIVEN_NAMES = set(
    "ahmed alice ana andrea anna anne antonio barbara bob carlos carmen charles chen claire "
    "daniel david elena elizabeth emily emma fatima francisco hans isabel ivan james jane "
    "javier jean jennifer jessica john jorge jose joseph josé juan julia jürgen karen klaus "
    "laura linda lisa luis manuel maria marie mary maría michael miguel mohammed nathalie "
    "nicolas olga olivia patricia paul pedro peter pierre priya richard robert sabine sarah "
    "sofia sophie stefan susan thomas ursula wei william wolfgang yuki".split()
)
FAMILY_NAMES = set(
    "ali anderson becker bernard brown chen davis doe dubois dupont durand fernandez "
    "fernández fischer garcia garcía gonzalez gonzález hernandez hoffmann ivanov jackson "
    "johnson jones khan kim kumar lee lefebvre leroy li lopez lópez martin martinez "
    "martínez meyer miller moore moreau müller nguyen patel perez petit pérez rodriguez "
    "rodríguez rossi sanchez schmidt schneider silva singh smith sánchez tanaka taylor "
    "thompson wagner wang weber williams wilson zhang".split()
)
TITLES = set(
    "dr frau herr madame miss mme monsieur mr mrs ms prof señor señora sr sra".split()
)
STREET_WORDS = set(
    "ave avenida avenue blvd boulevard calle court drive lane place rd road rue st street "
    "way".split()
)
NAME_STOPWORDS = set(
    "a and association bank city college company corporation county court department for "
    "foundation general group in inc institute international lake license ltd national new "
    "north of on park public river road school software south states street the this united "
    "university".split()
)
CARD_PREFIXES = ("34", "37", "4", "51", "52", "53", "54", "55", "6011", "65")
EMAIL_TLDS = {"com", "de", "edu", "es", "fr", "gov", "io", "net", "org", "uk"}

# Context cues: nearby words that are evidence for or against a candidate's kind.
CUES_BEFORE = {
    "person": TITLES
    | set("author contact customer dear hello name patient regards".split()),
    "street": set(
        "address adresse deliver dirección live lives resides ship wohnt".split()
    ),
    "birth_date": set(
        "birth birthday born dob geboren nacido nacimiento naissance née".split()
    ),
    "national_id": set("insurance passport security social ssn taxpayer".split()),
    "account": set("account bank compte cuenta iban konto transfer".split()),
    "local_phone": set(
        "call cell fax mobile phone tel telefon teléfono téléphone".split()
    ),
    "card_like": set(
        "amex card carte credit debit karte mastercard tarjeta visa".split()
    ),
    "spelled_email": set("contact email mail reach write".split()),
}
CUES_AFTER_PERSON = set("aged asked born died lives said says told works wrote".split())
NEGATIVE_CUES = set(
    "build chapter invoice isbn item model order page published release released serial sku "
    "tracking updated version".split()
)
UNITS = set(
    "bytes dollars eur euros gb inc items kg km ltd mb miles percent units usd".split()
)

# Loose patterns for candidate generation, and stricter patterns for each kind's typical format.
NAME = "[A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]{1,24}"
AFTER_TITLE = r"(?:(?<=[DMS]r|Ms)|(?<=Mrs|Sra)|(?<=Prof))\. "
CAPITALISED_RUN = re.compile(
    rf"{NAME}(?=[ .-]{{1,2}}[A-ZÀ-Þ])(?:(?:[ -]| [A-Z]\. |{AFTER_TITLE}){NAME})+"
)
NAME_PART = re.compile(NAME)
SPELLED_AT = re.compile(r"[\[(]at[\])]", re.IGNORECASE)
SPELLED_EMAIL = re.compile(
    r"\b[\w.+-]{1,64} ?[\[(]at[\])] ?[\w-]{1,63}(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]{1,63})+",
    re.IGNORECASE,
)
CANDIDATE_NUMBER_PATTERNS = {
    "account": r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?",
    "national_id": r"[0-9]{3}[ -][0-9]{2}[ -][0-9]{4}",
    "birth_date": r"[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4}",
    "card_like": r"[0-9](?:[ -]?[0-9]){12,18}",
    "local_phone": r"(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-])[0-9]{3,4}[ .-]?[0-9]{3,4}",
    "street": rf"[0-9]{{1,5}},?(?: (?:rue|calle|de|la|du)){{0,3}}(?: {NAME}){{1,4}}",
}
CANDIDATE_NUMBER = re.compile(
    r"(?=[0-9A-Z(])(?<![\w.+-])(?:%s)(?![\w-])"
    % "|".join(
        f"(?P<{kind}>{pattern})" for kind, pattern in CANDIDATE_NUMBER_PATTERNS.items()
    )
)
TYPICAL_FORMS = {
    "person": re.compile(rf"{NAME} [A-Z]\. {NAME}"),
    "national_id": re.compile(r"\d{3}-\d\d-\d{4}"),
    "card_like": re.compile(r"\d{4}([ -])\d{4}\1\d{4}\1\d{4}"),
    "local_phone": re.compile(
        r"\(\d{3}\) ?\d{3}-\d{4}|\d{3}([.-])\d{3}\1\d{4}|0\d+[ /][\d ]+"
    ),
    "spelled_email": SPELLED_EMAIL,
}
KINDS = [*BASE_KINDS, *CUES_BEFORE]


def find_strict_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each base kind that pass validation."""
    spans = (
        [Span("email", *match.span()) for match in EMAIL.finditer(text)]
        if "@" in text
        else []
    )
    if first_digit := DIGIT.search(text):
        for kind, (pattern, is_valid) in STRICT_NUMBER_RULES.items():
            matches = pattern.finditer(text, max(first_digit.start() - 1, 0))
            spans += [
                Span(kind, *match.span()) for match in matches if is_valid(match[0])
            ]
    return spans


def find_candidates(text: str, strict_spans: list[Span]) -> Iterator[Candidate]:
    """Yield loose pattern matches that do not overlap ``strict_spans``, with their context."""
    covered = bytearray(len(text) if strict_spans else 0)
    for span in strict_spans:
        covered[span.start : span.end] = b"\1" * (span.end - span.start)
    for kind, start, end in _match_loose_patterns(text):
        if 1 not in covered[start:end]:
            span_text = text[start:end]
            before = text[max(start - CONTEXT_CHARS, 0) : start]
            parts = (span_text, before, text[end : end + CONTEXT_CHARS])
            words = [WORD.findall(part.lower()) for part in parts]
            opens_sentence = before.rstrip(" ")[-1:] in ".!?\n"
            yield Candidate(kind, start, end, span_text, *words, opens_sentence)


def _match_loose_patterns(text: str) -> Iterator[tuple[str, int, int]]:
    for name_match in CAPITALISED_RUN.finditer(text):
        if name_span := _find_name_span(name_match):
            yield "person", *name_span
    if first_digit := DIGIT.search(text):
        matches = CANDIDATE_NUMBER.finditer(text, max(first_digit.start() - 2, 0))
        yield from ((match.lastgroup, *match.span()) for match in matches)
    if ("[" in text or "(" in text) and SPELLED_AT.search(text):
        yield from (
            ("spelled_email", *match.span()) for match in SPELLED_EMAIL.finditer(text)
        )


def _find_name_span(name_match: re.Match) -> tuple[int, int] | None:
    """Return the span of a name within a run of capitalised words, or None.

    The span starts at the first known given name, or else after any leading titles and greetings.
    """
    parts = list(NAME_PART.finditer(name_match.string, *name_match.span()))
    given_names = [part for part in parts[:-1] if part[0].lower() in GIVEN_NAMES]
    non_cues = [part for part in parts if part[0].lower() not in CUES_BEFORE["person"]]
    return (
        ((given_names or non_cues)[0].start(), name_match.end()) if non_cues else None
    )


def _vote(evidence_for: object, evidence_against: object = False) -> int:
    return AGAINST if evidence_against else FOR if evidence_for else ABSTAIN


def typical_form(candidate: Candidate) -> int:
    pattern = TYPICAL_FORMS.get(candidate.kind)
    return _vote(pattern and pattern.fullmatch(candidate.text))


def plausible_digits(candidate: Candidate) -> int:
    """Vote based on checksums, unissued number ranges and placeholders such as 000-000-0000."""
    digits = extract_digits(candidate.text)
    if candidate.kind == "account":
        iban = candidate.text.replace(" ", "")
        is_valid = (
            int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
        )
        return _vote(is_valid, not is_valid)
    if candidate.kind == "card_like":
        return _vote(passes_luhn(digits), not passes_luhn(digits))
    never_issued = candidate.kind == "national_id" and re.match(
        r"000|666|9|...00", digits
    )
    return _vote(False, never_issued or (len(digits) > 5 and len(set(digits)) == 1))


def known_beginning(candidate: Candidate) -> int:
    if candidate.kind == "card_like":
        return FOR if candidate.text.startswith(CARD_PREFIXES) else AGAINST
    if candidate.kind == "person":
        return _vote(
            candidate.words[0] in GIVEN_NAMES, candidate.words[0] in NAME_STOPWORDS
        )
    return _vote(candidate.kind == "street" and candidate.words[0] in STREET_WORDS)


def known_ending(candidate: Candidate) -> int:
    if candidate.kind == "person":
        return _vote(
            candidate.words[-1] in FAMILY_NAMES, candidate.words[-1] in NAME_STOPWORDS
        )
    suffixes = {"street": STREET_WORDS, "spelled_email": EMAIL_TLDS}.get(candidate.kind)
    return _vote(suffixes and candidate.words[-1] in suffixes)


def words_before(candidate: Candidate) -> int:
    context = (
        candidate.before[-2:] if candidate.kind == "person" else candidate.before[-4:]
    )
    has_cue = CUES_BEFORE[candidate.kind].intersection(context)
    return _vote(has_cue, NEGATIVE_CUES.intersection(candidate.before[-2:]))


def words_after(candidate: Candidate) -> int:
    has_cue = candidate.kind == "person" and CUES_AFTER_PERSON.intersection(
        candidate.after[:2]
    )
    return _vote(has_cue, UNITS.intersection(candidate.after[:1]))


def sentence_opening(candidate: Candidate) -> int:
    """Vote against names at the start of a sentence, where capitalisation is uninformative."""
    after_title = TITLES.intersection(candidate.before[-1:])
    return _vote(
        False,
        candidate.kind == "person" and candidate.opens_sentence and not after_title,
    )


REGEX_LABELERS = (typical_form, plausible_digits)
GAZETTEER_LABELERS = (known_beginning, known_ending)
CONTEXT_LABELERS = (words_before, words_after, sentence_opening)
LABELERS = REGEX_LABELERS + GAZETTEER_LABELERS + CONTEXT_LABELERS
