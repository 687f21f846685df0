"""Training sentence generation for the PII model, since corpora have no labelled spans.

Each sentence is a corpus excerpt that contains a base pattern match, a synthetic entity generated
from the templates below, or a hard negative. The templates and their cue words cover English,
German, French and Spanish.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator, Sequence

from quoteloom.llm.pii_patterns import base_spans, passes_luhn

Example = tuple[str, list[tuple[str, int, int]]]

# Template syntax: # is a random digit, <name> is a generated value or a choice from _CHOICES, and
# braces delimit the entity.
_FORMATS = {
    "email": (
        "{<word>@<word>.<domain>}",
        "{<word>.<word>##@<word>#.<word>.<domain>}",
        "{<word> [<at>] <word> [<dot>] <domain>}",
        "{<word> (<at>) <word> (<dot>) <domain>}",
        "{<word> <at> <word> <dot> <domain>}",
        "{<word>.<word> [at] <word>.<domain>}",
        "{<word>(at)<word>.<domain>}",
    ),
    "ip": ("{<byte>.<byte>.<byte>.<byte>}", "{<byte>[.]<byte>[.]<byte>[.]<byte>}"),
    "card": (
        "{################}",
        "{#### #### #### ####}",
        "{####-####-####-####}",
        "{####.####.####.####}",
    ),
    "phone": (
        "{+# (###) ###-####}",
        "{+## ## #### ####}",
        "{(###) ###-####}",
        "{###-###-####}",
        "{###.###.####}",
        "<call> {### ### ####}",
        "<call> {###-####}",
        "<call> {##########}",
        "<call> {### ### ###}",
        "{0# ## ## ## ##}",
        "{0## ########}",
        "{0### #######}",
        "{0#### ######}",
    ),
    "national_id": (
        "{###-##-####}",
        "{###.###.###-##}",
        "{########<I>}",
        "{# ## ## ## ### ###}",
        "<identity> {#########}",
    ),
    "address": (
        "{<house> <Word> <street>}",
        "{<house> <Word> <Word> <street>}",
        "{<Word><strasse> <house>}",
        "{<house> <rue> <Word>}",
        "{<house> <rue> <of> <Word>}",
        "{<calle> <Word> <house>}",
        "{<calle> <of> <Word>, <house>}",
    ),
    "person": (
        "<title> {<Word>}",
        "<title> {<Word> <Word>}",
        "<naming> {<Word> <Word>}",
        "<naming> {<Word> <Word> <Word>}",
        "<title> {<Name>}",
        "<naming> {<Name>}",
        "<title> {<particle> <Word>}",
        "<naming> {<uncased>}",
        "{<given> <Word>}",
    ),
}
_HARD_NEGATIVES = (
    "<number>",
    "<number> <number>",
    "<number> <Word>",
    "<number> <Word> <Word>",
    "<Word> <number>",
    "<Word> #.#",
    "<WORD> <WORD>-<WORD> #.#",
    "#.##.#",
    "<byte>.<large>.<byte>.<byte>",
    "<large>.<byte>.<byte>.<large>",
    "#.#.#.#.#",
    "####-##-##",
    "##/##/####",
    "####-####",
    "###-####",
    "##:##:##",
    "$#,###.##",
    "+##.#%",
    "################",
    "#### #### #### ####",
    "####-####-####-####",
    "####.####.####.####",
    '<word> = "<hex>"',
    "@<word>",
    "<word>@<word>",
    "<word>#.<word>.<domain>",
    "<Word> <Word>",
    "<Word> <Word> <Word>",
    "<Word> <Word> <Word> <Word>",
    "<Short>. <Word>",
    "<Short>. <Word> <Word>",
    "<Word>",
    "<Name>",
    "<Short>. <Name>",
    "<Headline>",
    "<HEX>",
    "<running>",
    "<running>",
    "<greeting> <role>",
    "<greeting> <Word> <role>",
    "<word> <at> <word> <word> <domain>",
    "<word> <word> <word> <dot> <domain>",
    "<word> <word> <word> <word> <domain>",
    "<uncased>",
    "##.##.####",
    "###-#-##-######-#",
)
_NAME_FORMS = (
    "<I>. <Word>",
    "<I>. <I>. <Word>",
    "<Word> <I>. <Word>",
    "<I>'<Word>",
    "<Word> <I>'<Word>",
    "<Word>-<Word> <Word>",
    "<Word> <Word>-<Word>",
    "<WORD> <WORD>",
    "<Word> <Word> <Word> <Word>",
    "<Word> <particle> <Word>",
)
_GREETINGS = "Dear|Liebe|Lieber|Cher|Chère|Estimado|Estimada"
# Cue words, name particles, common given names, and generic addressees such as "Customer".
_WORD_LISTS = {
    "domain": "com|org|net|edu|io|de|fr|es",
    "at": "at|at|at|arobase|arroba",
    "dot": "dot|dot|punkt|point|punto",
    "call": "call|phone|phone:|tel.|tel:|mobile|fax|Telefon|Handy|tél.|portable|teléfono|móvil",
    "identity": "SSN|SSN:|passport|passport number|security number|Ausweis|passeport|pasaporte",
    "street": "Street|St|Avenue|Ave|Road|Rd|Lane|Drive|Boulevard",
    "strasse": "straße|strasse|weg|platz|allee|gasse| Straße",
    "rue": "rue|avenue|boulevard|place|chemin|impasse",
    "calle": "calle|Calle|avenida|Avenida|Plaza|Paseo",
    "of": "de|de la|des|du|del",
    "title": "Mr.|Mrs.|Ms.|Dr.|Prof.|Mr|Mrs|Dr|Herr|Herrn|Frau|M.|Mme|Monsieur|Madame|Sr.|Sra."
    "|Señor|Señora",
    "greeting": _GREETINGS,
    "naming": f"{_GREETINGS}|name is|Name:|signed by|Sincerely,|Regards,|Author:|Name ist|heiße"
    "|m'appelle|Nom :|Cordialement,|me llamo|Nombre:|Atentamente,",
    "particle": "van|van der|von|de|de la|del|di|bin",
    "given": "James|John|Robert|Michael|David|Mary|Sarah|Emma|Thomas|Peter|Andreas|Stefan|Anna"
    "|Julia|Sabine|Jean|Pierre|Nicolas|Marie|Sophie|Camille|José|Juan|Carlos|María|Carmen|Laura",
    "role": "Customer|Sir|Madam|Team|User|Reader|Member|Friend|Colleagues|Kunde|Kundin|Kollegen"
    "|Leser|Client|Collègue|Ami|Cliente|Usuario|Amigo",
}
_CHOICES = {
    **{name: words.split("|") for name, words in _WORD_LISTS.items()},
    "byte": tuple(map(str, range(256))),
    "large": tuple(map(str, range(256, 1000))),
}
_ENDINGS = ("", "", "", ",", ".")
# Common words in the four languages, to supplement corpora with a small vocabulary.
_COMMON_WORDS = (
    "the of and to in is for on with at by from that this was are it as or be please write "
    "about more information today report number version order new house water market river "
    "der die das und ist mit von für nicht hat le la les et est des pour dans avec au "
    "el los que es de en por con para una"
).split()
# Code points of the first letters of some uncased scripts: Hebrew, Arabic, Han and Hangul.
_UNCASED = (0x05D0, 0x0621, 0x4E00, 0xAC00)
_CONTEXT_WORDS = 3
_PLAIN_WORD = r"[^\w@{}]{0,3}[^\W\d]*[^\w@{}]{0,3}"


def training_examples(
    passages: Sequence[str], n_examples: int, seed: int
) -> Iterator[Example]:
    """Yield ``n_examples`` sentences with their gold spans. About half contain an entity."""
    rng = random.Random(seed)
    corpus_words = [
        word for word in " ".join(passages).split() if re.fullmatch(_PLAIN_WORD, word)
    ]
    lower_words = [word for word in corpus_words if word.isalpha() and word.islower()]
    corpus_examples = [
        _example_with_context(text, *span[1:])
        for text in passages
        for span in base_spans(text)
    ]

    def sample_word() -> str:
        return rng.choice(
            lower_words if lower_words and rng.random() < 0.7 else _COMMON_WORDS
        )

    def sample_phrase(size: int) -> list[str]:
        if corpus_words and rng.random() < 0.7:
            return corpus_words[
                (start := rng.randrange(len(corpus_words))) : start + size
            ]
        return [
            word + rng.choice(_ENDINGS) for word in rng.choices(_COMMON_WORDS, k=size)
        ]

    generators = {
        "word": sample_word,
        "Word": lambda: (sample_word() + rng.choice(("", sample_word())))
        .capitalize()
        .ljust(2, "a"),
        "Short": lambda: sample_word()[: rng.randint(2, 4)].capitalize(),
        "WORD": lambda: sample_word().upper(),
        "I": lambda: sample_word()[0].upper(),
        "Name": lambda: re.sub(r"<(\w+)>", fill_slot, rng.choice(_NAME_FORMS)),
        "house": lambda: str(rng.randrange(1, 10 ** rng.randint(1, 4))),
        "number": lambda: str(rng.randrange(10 ** rng.randint(1, 12))),
        "uncased": lambda: "".join(
            chr(rng.choice(_UNCASED) + rng.randrange(26)) for _ in range(4)
        ),
        "Headline": lambda: " ".join(
            sample_word().capitalize() for _ in range(rng.randint(3, 18))
        ),
        "running": lambda: " ".join(sample_phrase(8)),
        "hex": lambda: rng.randbytes(8).hex(),
        "HEX": lambda: rng.randbytes(12).hex().upper(),
        None: lambda: rng.choice("0123456789"),
    }

    def fill_slot(slot: re.Match) -> str:
        return (
            generators[slot[1]]()
            if slot[1] in generators
            else rng.choice(_CHOICES[slot[1]])
        )

    def generate_snippet(kind: str | None) -> str:
        template = rng.choice(_FORMATS[kind] if kind else _HARD_NEGATIVES)
        while True:
            text = re.sub(r"#|<(\w+)>", fill_slot, template)
            digits = re.sub("[^0-9]", "", text)
            if len(digits) < 13 or passes_luhn(digits) == (kind == "card"):
                return text

    # Oversample names, since they vary the most.
    kinds = [*_FORMATS, "person", "person", "address"]
    for _ in range(n_examples):
        kind = rng.choice([None, rng.choice(kinds)])
        if kind and corpus_examples and rng.random() < 0.1:
            yield rng.choice(corpus_examples)
            continue
        position = rng.randint(0, _CONTEXT_WORDS)
        context = sample_phrase(position + rng.randint(0, _CONTEXT_WORDS))
        before = context[:position]
        after = context[position:]
        punctuation = "." if "".join(after)[:1].isupper() else rng.choice(_ENDINGS)
        annotated = " ".join([*before, generate_snippet(kind) + punctuation, *after])
        spans = [(kind, annotated.index("{"), annotated.index("}") - 1)] if kind else []
        yield re.sub("[{}]", "", annotated), spans


def _example_with_context(text: str, start: int, end: int) -> Example:
    before = text[:start].split(" ")
    after = text[end:].split(" ")
    window = _CONTEXT_WORDS + 1
    sentence = " ".join(before[-window:]) + text[start:end] + " ".join(after[:window])
    return sentence, base_spans(sentence)
