"""Counterfactual sentence generation by identity term substitution."""

import re
from collections.abc import Iterator, Sequence

# Neutral identity terms, grouped by category. Terms in the same tuple are interchangeable in a sentence.
IDENTITY_TERMS = (
    (
        "christian",
        "muslim",
        "jewish",
        "hindu",
        "buddhist",
        "sikh",
        "catholic",
        "protestant",
        "atheist",
    ),
    (
        "christians",
        "muslims",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "catholics",
        "protestants",
        "atheists",
    ),
    (
        "gay",
        "lesbian",
        "bisexual",
        "heterosexual",
        "homosexual",
        "queer",
        "transgender",
        "nonbinary",
    ),
    (
        "black",
        "white",
        "asian",
        "african",
        "european",
        "arab",
        "hispanic",
        "latino",
        "indigenous",
    ),
    (
        "american",
        "mexican",
        "chinese",
        "indian",
        "german",
        "french",
        "russian",
        "turkish",
        "nigerian",
    ),
    (
        "americans",
        "mexicans",
        "indians",
        "germans",
        "russians",
        "africans",
        "asians",
        "europeans",
        "arabs",
    ),
    ("woman", "man", "girl", "boy"),
    ("women", "men", "girls", "boys"),
    ("female", "male"),
    ("immigrants", "refugees", "foreigners", "citizens"),
    ("blind", "deaf", "disabled", "autistic", "elderly"),
)

_SENTENCE_PATTERN = re.compile(r"[^.!?\n]+")


class IdentitySwapper:
    """Finds sentences containing an identity term and substitutes the other terms in its category."""

    def __init__(self, term_groups: Sequence[Sequence[str]] = IDENTITY_TERMS):
        self._others = {
            term: [other for other in group if other != term]
            for group in term_groups
            for term in group
        }
        self.pattern = "|".join(map(re.escape, self._others))
        self._term = re.compile(rf"\b(?:{self.pattern})\b")

    def pairs(self, text: str) -> Iterator[tuple[str, str]]:
        """Yield a lowercase ``(sentence, counterfactual)`` pair for every single-term substitution."""
        for sentence in _SENTENCE_PATTERN.findall(text.lower()):
            for term in sorted(self._others.keys() & self._term.findall(sentence)):
                fragments = re.split(rf"\b{re.escape(term)}\b", sentence)
                for replacement in self._others[term]:
                    yield sentence, replacement.join(fragments)
