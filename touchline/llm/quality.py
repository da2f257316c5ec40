"""Document quality filtering based on heuristic rules and distance from per-language reference distributions.

Each text is summarized by two histograms: character classes, and a language's most common words plus one bin
for all other words. Each is compared with the language's reference using the Jensen-Shannon distance, from
0 (identical) to 1 (disjoint). Markup, all-caps text, tables and keyword lists are far from every reference.

Words are split on ASCII whitespace. A null or empty text has no words and fails the base rules. Rows are scored
independently, so duplicate rows get the same result. Each row is compared with the nearest reference, so a
null or mislabeled ``lang`` is tolerated; if its language has no reference, only the base rules apply.
"""

import sys
import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.arrays import (
    MEGABYTE,
    rebatch_by_size,
    get_bytes_and_offsets,
    lengths_to_parent_indices,
    split_words,
)
from touchline.llm.documents import doc_id, text
from touchline.llm.workers import Batches, make_arrow_udf, map_batches
from touchline.storage.scratch import staged

SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\v\f\r"
# Characters are classified by explicit listing first, then by Unicode category. The first match applies.
_EXPLICIT_CLASSES = {"space": WHITE_SPACE, "symbol": SYMBOLS, "stop": ".,。、，"}
_CATEGORY_CLASSES = {
    "lower": ("Ll",),
    "upper": ("Lu", "Lt"),
    "caseless": ("L", "M"),
    "digit": ("N",),
    "punctuation": ("P",),
    "sign": ("S",),
    "other": ("C", "Z"),
}
CHARACTER_CLASSES = (*_EXPLICIT_CLASSES, *_CATEGORY_CLASSES)

# Function words are short, so longer words are excluded when selecting a language's common words.
MAX_COMMON_WORD_LENGTH = 6
_WORD_STRIP_CHARS = ".,;:!?¿¡\"'()[]«»“”„‘’"
_REPEAT_WINDOW = 3
_SCORE_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "base_failed boolean, kept boolean, nearest_lang string, char_distance double, word_distance double"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a document must meet to pass the quality filter.

    The base rules require at least ``min_words`` words, with at most ``max_repeat_percent`` of them in repeated
    trigrams. Histograms of small samples are noisy, so each distance check applies only from a minimum
    length, and its threshold is raised by the sampling noise expected at the document's length.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_char_distance: float = 0.3
    max_word_distance: float = 0.25
    min_chars_to_compare: int = 200
    min_words_to_compare: int = 50


@dataclass(frozen=True)
class LanguageReference:
    """A language's distributions over ``CHARACTER_CLASSES`` and common words, with a final bin for other words."""

    lang: str
    class_shares: tuple[float, ...]
    common_words: tuple[str, ...]
    word_shares: tuple[float, ...]


def jensen_shannon_distance(
    counts: np.ndarray, reference_probs: Sequence[float]
) -> np.ndarray:
    """Return the square root of the base-2 Jensen-Shannon divergence between each row of counts and a reference."""

    def entropy(distribution: np.ndarray) -> np.ndarray:
        return -(
            distribution * np.log2(np.where(distribution > 0, distribution, 1))
        ).sum(axis=-1)

    p = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    q = np.asarray(reference_probs)
    return np.sqrt(np.maximum(entropy((p + q) / 2) - (entropy(p) + entropy(q)) / 2, 0))


def fit_references(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    common_words: int = 16,
    min_documents: int = 5,
    max_languages: int = 500,
) -> list[LanguageReference]:
    """Fit a reference for each ``lang`` value, including null, from all of its prose documents.

    A document is prose if it passes the base rules and has at most one symbol per ten words. A language needs
    ``min_documents`` of them. To bound the collect, raises ``ValueError`` if more than ``max_languages`` qualify.
    """

    def count_batches(batches: Batches) -> Batches:
        for batch in rebatch_by_size(batches, MEGABYTE):
            yield from _count_by_language(
                _TextProfile(batch["text"]), batch["lang"], rules
            )

    schema = "lang string, kind string, item string, n bigint"
    partial_counts = map_batches(
        docs.select(_lang_column(docs), text()), count_batches, schema
    )
    with staged(
        partial_counts.groupBy("lang", "kind", "item").agg(F.sum("n").alias("n"))
    ) as counts:
        languages = counts.where(
            f"kind = 'total' AND item = 'documents' AND n >= {min_documents}"
        ).select("lang")
        if languages.count() > max_languages:
            raise ValueError(f"lang has more than {max_languages} values")
        top_items = (
            counts.selectExpr(
                "*",
                "row_number() OVER (PARTITION BY lang, kind ORDER BY n DESC, item) AS place",
            )
            .where(f"place <= {max(common_words, len(CHARACTER_CLASSES))}")
            .join(languages, "lang", "left_semi")
            .collect()
        )

    by_language = {}
    for row in sorted(top_items, key=lambda row: (row.lang, row.place)):
        by_language.setdefault(row.lang, {"class": {}, "word": {}, "total": {}})[
            row.kind
        ][row.item] = row.n
    return [
        _build_reference(lang, counts, common_words)
        for lang, counts in by_language.items()
    ]


def score_quality(
    docs: DataFrame,
    references: Sequence[LanguageReference],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Compute quality metrics and a pass/fail flag for every row, without a shuffle.

    ``word_chars`` counts code points in words, ``n_dup_lines`` non-blank lines that duplicate an earlier line,
    and ``n_repeat_words`` words in repeated trigrams. Distances are measured to the nearest reference,
    ``nearest_lang``. A distance is null, and its check is skipped, if the text is below the minimum length or
    the row's language has no reference. ``kept`` is true if the base rules and both distance checks pass.
    """

    def score_batches(batches: Batches) -> Batches:
        for batch in rebatch_by_size(batches, MEGABYTE):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], **_score_batch(batch, references, rules)}
            )

    return map_batches(
        docs.select(doc_id(), _lang_column(docs), text()),
        score_batches,
        f"doc_id bigint, {_SCORE_SCHEMA}",
    )


def drop_low_quality(
    docs: DataFrame,
    references: Sequence[LanguageReference],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return the rows that pass :func:`score_quality`, preserving all columns."""

    def passes_quality_checks(langs: pa.Array, texts: pa.Array) -> pa.Array:
        batches = rebatch_by_size(
            [pa.record_batch({"lang": langs, "text": texts})], MEGABYTE
        )
        return pa.array(
            np.concatenate(
                [_score_batch(batch, references, rules)["kept"] for batch in batches]
            )
        )

    return docs.where(
        make_arrow_udf(docs.sparkSession, passes_quality_checks, "boolean")(
            _lang_column(docs), text()
        )
    )


def _lang_column(docs: DataFrame) -> Column:
    """Return the ``lang`` column, defaulting to an empty string if it is null or missing."""
    return (
        F.coalesce(F.col("lang").cast("string"), F.lit(""))
        if "lang" in docs.columns
        else F.lit("")
    ).alias("lang")


@cache
def _build_char_class_table() -> np.ndarray:
    """Build a lookup table from code point to character class index."""

    @cache
    def get_class_index(category: str) -> int:
        name = next(
            name
            for name, prefixes in _CATEGORY_CLASSES.items()
            if category.startswith(prefixes)
        )
        return CHARACTER_CLASSES.index(name)

    table = np.fromiter(
        map(
            get_class_index,
            map(unicodedata.category, map(chr, range(sys.maxunicode + 1))),
        ),
        np.uint8,
    )
    for name, characters in _EXPLICIT_CLASSES.items():
        table[list(map(ord, characters))] = CHARACTER_CLASSES.index(name)
    return table


def _dictionary_encode(values: pa.Array | np.ndarray) -> np.ndarray:
    """Encode values as dense integer codes, with equal values sharing a code."""
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)


class _TextProfile:
    """Per-text character and word statistics for a batch."""

    def __init__(self, texts: pa.Array):
        self._texts = texts
        words, self.owners = split_words(texts)
        encoded_words = words.dictionary_encode()
        self.word_codes = encoded_words.indices.to_numpy()
        self.plain_words = pc.utf8_lower(
            pc.utf8_trim(encoded_words.dictionary, _WORD_STRIP_CHARS)
        )
        self.n_words = self._per_text(self.owners)

        code_points = np.frombuffer(
            get_bytes_and_offsets(texts)[0].tobytes().decode().encode("utf-32-le"),
            "<u4",
        )
        n_classes = len(CHARACTER_CLASSES)
        flat_indices = (
            np.repeat(
                np.arange(len(texts)) * n_classes, pc.utf8_length(texts).to_numpy()
            )
            + _build_char_class_table()[code_points]
        )
        self.classes = np.bincount(
            flat_indices, minlength=len(texts) * n_classes
        ).reshape(-1, n_classes)
        self.n_chars = self.classes.sum(axis=1)
        self.n_symbols = self.classes[:, CHARACTER_CLASSES.index("symbol")]
        self.word_chars = (
            self.n_chars - self.classes[:, CHARACTER_CLASSES.index("space")]
        )

    def _per_text(self, text_indices: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices, minlength=len(self._texts))

    @cached_property
    def n_repeat_words(self) -> np.ndarray:
        starts = np.flatnonzero(
            self.owners[: 1 - _REPEAT_WINDOW] == self.owners[_REPEAT_WINDOW - 1 :]
        )
        prefixes = self.owners[starts]
        # An n-gram can repeat only if all its prefixes do, so most candidates are pruned early.
        for step in range(_REPEAT_WINDOW):
            prefixes = _dictionary_encode(
                prefixes * len(self.plain_words) + self.word_codes[starts + step]
            )
            is_repeated = np.bincount(prefixes)[prefixes] > 1
            starts = starts[is_repeated]
            prefixes = prefixes[is_repeated]
        is_covered = np.zeros(len(self.owners), bool)
        is_covered[starts[:, None] + np.arange(_REPEAT_WINDOW)] = True
        return self._per_text(self.owners[is_covered])

    @cached_property
    def n_dup_lines(self) -> np.ndarray:
        line_lists = pc.split_pattern(self._texts, "\n")
        lines = line_lists.flatten()
        text_indices = lengths_to_parent_indices(line_lists.value_lengths().to_numpy())
        is_nonblank = pc.binary_length(pc.ascii_trim(lines, WHITE_SPACE)).to_numpy() > 0
        distinct_keys = np.unique(
            (text_indices * len(lines) + _dictionary_encode(lines))[is_nonblank]
        )
        return self._per_text(text_indices[is_nonblank]) - self._per_text(
            distinct_keys // len(lines)
        )

    def fails(self, rules: QualityRules) -> np.ndarray:
        return (self.n_words < rules.min_words) | (
            100 * self.n_repeat_words > rules.max_repeat_percent * self.n_words
        )

    def count_words(
        self, vocabulary: Sequence[str]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Count vocabulary words per text, returning text indices, word indices and nonzero counts."""
        vocab_indices = pc.index_in(
            self.plain_words, value_set=pa.array(vocabulary, pa.string())
        ).fill_null(-1)
        word_indices = vocab_indices.to_numpy()[self.word_codes]
        vocab_size = max(len(vocabulary), 1)
        flat_indices, counts = np.unique(
            (self.owners * vocab_size + word_indices)[word_indices >= 0],
            return_counts=True,
        )
        return *np.divmod(flat_indices, vocab_size), counts


def _count_by_language(
    profile: _TextProfile, langs: pa.Array, rules: QualityRules
) -> Batches:
    """Yield one batch's partial reference counts, aggregated by language."""
    is_prose = ~profile.fails(rules) & (10 * profile.n_symbols <= profile.n_words)
    encoded_langs = langs.dictionary_encode()
    lang_indices = encoded_langs.indices.to_numpy().astype(np.int64)

    def build_batch(
        kind: str, items: pa.Array, flat_indices: np.ndarray, counts: np.ndarray
    ) -> pa.RecordBatch:
        lang, item = np.divmod(flat_indices, max(len(items), 1))
        columns = {
            "lang": encoded_langs.dictionary.take(lang),
            "kind": pa.repeat(kind, len(flat_indices)),
            "item": items.take(item),
        }
        return pa.record_batch({**columns, "n": counts})

    totals = np.stack([np.ones_like(profile.n_words), profile.n_words], axis=1)
    for kind, items, counts in ("class", CHARACTER_CLASSES, profile.classes), (
        "total",
        ("documents", "words"),
        totals,
    ):
        sums = np.zeros((len(encoded_langs.dictionary), len(items)), np.int64)
        np.add.at(sums, lang_indices[is_prose], counts[is_prose])
        yield build_batch(kind, pa.array(items), np.flatnonzero(sums), sums[sums > 0])

    words = profile.plain_words
    is_eligible = pc.and_(
        pc.less_equal(pc.utf8_length(words), MAX_COMMON_WORD_LENGTH),
        pc.utf8_is_alpha(words),
    )
    word_mask = (
        is_prose[profile.owners]
        & is_eligible.to_numpy(zero_copy_only=False)[profile.word_codes]
    )
    flat_indices = (
        lang_indices[profile.owners[word_mask]] * len(words)
        + profile.word_codes[word_mask]
    )
    yield build_batch("word", words, *np.unique(flat_indices, return_counts=True))


def _build_reference(
    lang: str, counts: dict[str, dict[str, int]], common_words: int
) -> LanguageReference:
    n_chars = max(sum(counts["class"].values()), 1)
    n_words = max(counts["total"].get("words", 0), 1)
    top_word_counts = dict(list(counts["word"].items())[:common_words])
    return LanguageReference(
        lang,
        tuple(counts["class"].get(name, 0) / n_chars for name in CHARACTER_CLASSES),
        tuple(top_word_counts),
        tuple(
            count / n_words
            for count in (
                *top_word_counts.values(),
                n_words - sum(top_word_counts.values()),
            )
        ),
    )


def _score_batch(
    batch: pa.RecordBatch, references: Sequence[LanguageReference], rules: QualityRules
) -> dict[str, np.ndarray | pa.Array]:
    profile = _TextProfile(batch["text"])
    langs = pa.array([reference.lang for reference in references], pa.string())
    nearest, char_distances, word_distances = _find_nearest_references(
        profile, references
    )
    is_comparable = pc.or_(
        pc.equal(batch["lang"], ""), pc.is_in(batch["lang"], value_set=langs)
    )
    no_reference = (nearest < 0) | ~is_comparable.to_numpy(zero_copy_only=False)
    skip_char_check = no_reference | (profile.n_chars < rules.min_chars_to_compare)
    skip_word_check = no_reference | (profile.n_words < rules.min_words_to_compare)
    n_word_bins = max(
        (len(reference.word_shares) for reference in references), default=1
    )
    char_check_passed = skip_char_check | (
        char_distances
        <= _adjust_limit_for_sample_size(
            rules.max_char_distance, len(CHARACTER_CLASSES), profile.n_chars
        )
    )
    word_check_passed = skip_word_check | (
        word_distances
        <= _adjust_limit_for_sample_size(
            rules.max_word_distance, n_word_bins, profile.n_words
        )
    )
    base_failed = profile.fails(rules)
    return {
        "n_words": profile.n_words,
        "word_chars": profile.word_chars,
        "n_symbols": profile.n_symbols,
        "n_dup_lines": profile.n_dup_lines,
        "n_repeat_words": profile.n_repeat_words,
        "base_failed": base_failed,
        "kept": ~base_failed & char_check_passed & word_check_passed,
        "nearest_lang": langs.take(
            pa.array(nearest, mask=skip_char_check & skip_word_check)
        ),
        "char_distance": pa.array(char_distances, mask=skip_char_check),
        "word_distance": pa.array(word_distances, mask=skip_word_check),
    }


def _find_nearest_references(
    profile: _TextProfile, references: Sequence[LanguageReference]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's nearest reference index (-1 if none) and its character and word distances.

    The nearest reference minimizes the sum of both distances. Ties go to the first reference.
    """
    vocabulary = sorted(
        {word for reference in references for word in reference.common_words}
    )
    text_indices, word_indices, counts = profile.count_words(vocabulary)
    word_to_index = {word: index for index, word in enumerate(vocabulary)}
    n_texts = len(profile.n_words)
    nearest = np.full(n_texts, -1)
    min_distances = np.full((2, n_texts), np.inf)
    for index, reference in enumerate(references):
        bins = np.full(len(vocabulary), -1)
        bins[[word_to_index[word] for word in reference.common_words]] = np.arange(
            len(reference.common_words)
        )
        histograms = np.zeros((n_texts, len(reference.word_shares)), np.int64)
        histograms[text_indices, bins[word_indices]] = counts
        histograms[:, -1] = profile.n_words - histograms[:, :-1].sum(axis=1)
        char_distances = jensen_shannon_distance(
            profile.classes, reference.class_shares
        )
        distances = np.stack(
            [char_distances, jensen_shannon_distance(histograms, reference.word_shares)]
        )
        is_nearer = distances.sum(axis=0) < min_distances.sum(axis=0)
        nearest[is_nearer], min_distances[:, is_nearer] = index, distances[:, is_nearer]
    return nearest, *min_distances


def _adjust_limit_for_sample_size(
    limit: float, n_bins: int, sample_sizes: np.ndarray
) -> np.ndarray:
    """Raise a distance limit to allow for the divergence expected from sampling noise at each sample size."""
    return np.sqrt(
        limit**2 + (n_bins - 1) / (8 * np.log(2) * np.maximum(sample_sizes, 1))
    )
