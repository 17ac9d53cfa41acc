"""Synthetic labeled PII examples for unannotated corpora.

Synthetic names, addresses and numbers are inserted into passages from the corpus, so a tagger
learns both the PII formats and the corpus's ordinary text. Each entity is introduced once by a cue
such as a title, and may be mentioned again without one. Decoys (hard negatives) use the same
formats but are unlabeled, and have either no cue or a non-PII cue such as a place or order number.
"""

import random
import re
import string
from collections.abc import Iterator

from standpipe.llm.personal_patterns import Span, passes_luhn, find_pattern_spans

# Context cues that precede each kind of PII, in English, German, French and Spanish.
_ENTITY_CUES = {
    "name": (
        "Mr. |Mr |Mrs. |Mrs |Ms. |Ms |Dr. |Dr |Prof. |Dear |my name is |Name: |signed by "
        "|Regards,\n|Sincerely,\n|Author: |Patient: |Herr |Frau |ich heiße |Monsieur |Madame "
        "|Mme |je m'appelle |Señor |Señora |Sra. |me llamo "
    ),
    "address": "||lives at |Address: |send it to |wohnt in |Adresse: |habite au |Dirección: ",
    "email": "|||write to |Email: |E-Mail: |courriel : |correo: ",
    "phone": (
        "call |call me on |call us at |phone |Phone: |phone number is |Tel. |Tel: |Fax: |mobile "
        "|Telefon: |téléphone : |teléfono: "
    ),
    "card": "card |card number |Card: |Visa |Mastercard |Kreditkarte |carte bancaire |tarjeta ",
    "ip": "|||IP |from host ",
    "identifier": (
        "SSN |SSN: |social security number |passport |passport number |IBAN |IBAN: |tax ID "
        "|account number |Ausweisnummer |passeport |DNI "
    ),
}
# Formats per kind: # is a digit, ^ an uppercase letter, ~ a hex digit; W and w are synthetic words.
_ENTITY_TEMPLATES = {
    "name": "{W}|{W}|{W} {W}|{W} {W}|{W} {W}|{W} ^. {W}|{W} {W}-{W}",
    "address": (
        "## {W} Street|### {W} Road|#### {W} Avenue|# {W} Lane|## {W} {W} Drive|### {W} Street"
        "|## {W} Road|{W} Straße ##|{W} Weg #|## rue {W}|# avenue {W}|Calle {W} ##|Avenida {W} ###"
    ),
    "email": (
        "{w}.{w}@{w}.org|{w}##@{w}.{w}.com|{w} [at] {w} [dot] com|{w}.{w} [at] {w} [dot] org"
        "|{w}(at){w}.net|{w} (at) {w} (dot) org|{w} at {w} dot com|{w} @ {w}.com"
    ),
    "phone": (
        "(###) ###-####|###-###-####|###.###.####|###-####|0## #### ####|0### ######"
        "|0# ## ## ## ##|### ### ###|+## ### #######|+# (###) ###-####"
    ),
    "card": "#### #### #### ####|####-####-####-####|################|**** **** **** ####",
    "ip": "1##.##.#.1##|##.1##.2#.##|2001:db8:~~~~:~~~~::~~~|fe80::~~~~:~~~~:~~~~:~~~~",
    "identifier": "###-##-####|^########|########^|#########|^^## #### #### #### #### ##",
}
# Context cues for decoys: values that look like PII but are not.
_DECOY_CUES = {
    "name": "||||||||||in |from |the |near |by |Chapter |Project |Home: |nach |à |en ",
    "number": "|||||order |order number |Invoice: |ISBN |page |version |serial |Nr. |total: ",
}
_DECOY_NUMBER_TEMPLATES = (
    "#|##|###|####|#.#|#.#.#|##:##|##:##:##|####-##-##|##/##/####|#,###.##|## {W}"
    "|~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~|~~~~~~~~-~~~~-~~~~-~~~~-~~~~~~~~~~~~"
)
_ONSETS = "b br c ch d f g gr h j k l m n p r s sh st t v w z".split()
_RIMES = "a e i o u y an el er in on or ar is ett ock".split()
_TRAILING_SEPARATORS = (" ", " ", " ", " ", ", ", ", ", ". ", ".\n", "\n")
_DECOYS_PER_PASSAGE = 3

# (cue, value to insert, PII kind or None for a decoy)
_Insertion = tuple[str, str, str | None]


def planted(passage: str, seed: int) -> tuple[str, list[Span]]:
    """Insert entities and decoys between the passage's words and return the text and its PII spans.

    Pattern matches are also labeled as PII, whether or not they were inserted.
    """
    rng = random.Random(seed)
    insertions = [*_generate_entity(rng, rng.choice(list(_ENTITY_CUES)))]
    if rng.random() < 0.5:
        insertions += _generate_entity(rng, "name")
    for _ in range(_DECOYS_PER_PASSAGE):
        insertions += _generate_decoy(rng)
    if rng.random() < 0.1:
        insertions.append(("", _generate_long_decoy(rng, passage), None))
    rng.shuffle(insertions)

    existing_spans = find_pattern_spans([passage])[0]
    word_starts = (word.start() for word in re.finditer(r"\S+", passage))
    valid_offsets = [
        pos
        for pos in word_starts
        if not any(start < pos < end for _, start, end in existing_spans)
    ]
    offsets = sorted(
        rng.sample(valid_offsets, min(len(valid_offsets), len(insertions)))
    )
    # If the passage is too short, pad it with one synthetic word per remaining insertion.
    segments = [
        passage[start:end] for start, end in zip([0, *offsets], [*offsets, None])
    ]
    while len(segments) <= len(insertions):
        segments[-1] += " "
        segments.append(_generate_word(rng))

    text, spans = _capitalize_first(segments[0]), []
    for (cue, value, kind), segment in zip(insertions, segments[1:], strict=True):
        text += _capitalize_first(cue) if text.rstrip(" ")[-1:] in ".\n" else cue
        if kind:
            spans.append((kind, len(text), len(text) + len(value)))
        separator = rng.choice(
            [". ", "\n"] if segment[:1].isupper() else _TRAILING_SEPARATORS
        )
        text += (
            value
            + separator
            + (segment if separator in ", " else _capitalize_first(segment))
        )
    return text, sorted(
        {*spans, *find_pattern_spans([text])[0]}, key=lambda span: (*span[1:], span)
    )


def _generate_entity(rng: random.Random, kind: str) -> Iterator[_Insertion]:
    value = _fill_template(rng, _choose_option(rng, _ENTITY_TEMPLATES[kind]))
    if kind == "card" and value[0].isdigit() and rng.random() < 0.7:
        candidates = (value[:-1] + digit for digit in string.digits)
        value = next(
            card for card in candidates if passes_luhn(re.sub("[ -]", "", card))
        )
    yield _choose_option(rng, _ENTITY_CUES[kind]), value, kind
    for mention in _generate_mentions(rng, value, kind == "name"):
        yield "", mention, kind
    if kind == "name" and rng.random() < 0.2:
        yield "", ".".join(
            re.findall("[a-z]+", value.lower())
        ) + f"@{_generate_word(rng)}.org", "email"


def _generate_decoy(rng: random.Random) -> Iterator[_Insertion]:
    is_name = rng.random() < 0.65
    number_templates = [_DECOY_NUMBER_TEMPLATES] * 2 + [
        _ENTITY_TEMPLATES[kind] for kind in ("phone", "card", "identifier")
    ]
    value = _fill_template(
        rng,
        _choose_option(
            rng, _ENTITY_TEMPLATES["name"] if is_name else rng.choice(number_templates)
        ),
    )
    yield _choose_option(rng, _DECOY_CUES["name" if is_name else "number"]), value, None
    for mention in _generate_mentions(rng, value, is_name):
        yield "", mention, None


def _generate_long_decoy(rng: random.Random, passage: str) -> str:
    """Generate a decoy longer than any entity: a headline, a number sequence or a repeated word."""
    words = passage.title().split() or [_generate_word(rng)]
    repeated_word = rng.choice([*words, "at", "dot"])
    numbers = [_fill_template(rng, "#" * n) for n in (1, 2, 3, 4, 4)]
    tokens = rng.choices(
        rng.choice([words, numbers, [repeated_word]]), k=rng.randint(8, 20)
    )
    return " ".join(tokens)


def _generate_mentions(rng: random.Random, value: str, is_name: bool) -> list[str]:
    """Generate repeat mentions of a value. Names may be shortened, uppercased or possessive."""
    if not is_name:
        return [value] * rng.choice([0, 0, 1])
    first, last = value.split()[0], value.split()[-1]
    variants = [value, first, last, last, last, last.upper(), last + "s"]
    return rng.choices(variants, k=rng.choice([0, 1, 1, 2, 3]))


def _fill_template(rng: random.Random, template: str) -> str:
    generators = {
        "#": lambda: rng.choice(string.digits),
        "^": lambda: rng.choice(string.ascii_uppercase),
        "~": lambda: rng.choice("0123456789abcdef"),
        "{w}": lambda: _generate_word(rng),
        "{W}": lambda: _generate_word(rng).title(),
    }
    return re.sub(r"[#^~]|\{[wW]\}", lambda match: generators[match[0]](), template)


def _generate_word(rng: random.Random) -> str:
    syllables = range(rng.choice([1, 2, 2, 2, 3, 3]))
    return "".join(rng.choice(_ONSETS) + rng.choice(_RIMES) for _ in syllables)


def _capitalize_first(text: str) -> str:
    return text[:1].upper() + text[1:]


def _choose_option(rng: random.Random, options: str) -> str:
    return rng.choice(options.split("|"))
