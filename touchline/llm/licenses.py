"""Licence scans of file trees, in built-in functions only.

Headers and licence files are sparse TF-IDF vectors of their words and word pairs, and are matched to the
templates by cosine through a join on the terms. A file without a licence of its own inherits that of the
nearest directory above it that holds a licence file.

A header is looked for in the whole text, since notices also stand at the end: each sentence and each paragraph
with a licence cue is tried, then all such paragraphs together, and a licence file as a whole too.
"""

from collections.abc import Sequence
from functools import reduce
from math import log
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.frames import create_report_df
from touchline.llm.documents import doc_id, text
from touchline.llm.license_templates import (
    LICENSE_KEYWORDS,
    ALL_RIGHTS_RESERVED,
    TEMPLATES,
)
from touchline.llm.skew import salted_lookup_join
from touchline.storage.scratch import materialize

MIN_SIMILARITY = 0.6
UNKNOWN_LICENSE = "NOASSERTION"

_LICENSE_FILE_PATTERN = r"(?i)^(licen[cs]e|copying|unlicense)([-_][^.]*(\.\d+)*)?(\.(txt|md|rst|html|lesser))?$"
# A line without letters or digits, such as a bare comment mark, ends a paragraph.
_PARAGRAPH_END_PATTERN = r"\n[^\p{L}\p{N}\n]*\n"
_SENTENCE_END_PATTERN = r"\n|\. "


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    cues: Sequence[str] = LICENSE_KEYWORDS,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """The licence of every row of ``doc_id``, ``path`` and ``text``; ``templates`` are pairs of licence and wording.

    * ``own_license`` and its ``similarity``: the best match in the file itself, or null. A grant goes before
      "all rights reserved", a longer match before a shorter one, and a tie to the name that sorts last.
    * ``matched_licenses``: every licence that is the best match of some passage of the file, in name order. It shows
      those of bundled works too, and those that the text only names.
    * ``license``: the own one, or else that of the directory ``inherited_from``, or else null. Several licence
      files in one directory are joined with ``AND``. One that matches nothing gives ``NOASSERTION``, so its
      directory does not fall back on a more generous ancestor.

    Paths are separated by slashes, and the root is the empty string. A row without a path inherits nothing, and
    a null or empty text has no licence of its own. Rows with a null or repeated id or path are each reported.
    """
    scanned = materialize(_extract_candidate_passages(files, cues))
    passages = scanned.select("serial", F.explode("passages").alias("passage"))
    matches = _match_templates(
        passages.select("passage").distinct(), templates, min_similarity
    )
    own = (
        salted_lookup_join(
            passages.select("serial", _passage_key()),
            matches,
            "passage_key",
            spread_by="serial",
        )
        .where("license IS NOT NULL")
        .groupBy("serial")
        .agg(
            F.expr(
                f"max(struct(license <> '{ALL_RIGHTS_RESERVED}', evidence, license, similarity)) AS best"
            ),
            F.expr("sort_array(collect_set(license)) AS matched_licenses"),
        )
        .selectExpr(
            "serial",
            "best.license AS own_license",
            "best.similarity",
            "matched_licenses",
        )
    )
    judged = materialize(scanned.drop("passages").join(own, "serial", "left"))
    return salted_lookup_join(
        judged, _resolve_directory_licenses(judged), "directory", spread_by="serial"
    ).selectExpr(
        "doc_id",
        "path",
        "own_license",
        "similarity",
        "coalesce(matched_licenses, array()) AS matched_licenses",
        "coalesce(own_license, inherited) AS license",
        "IF(own_license IS NULL, ancestor, NULL) AS inherited_from",
    )


def _extract_candidate_passages(files: DataFrame, cues: Sequence[str]) -> DataFrame:
    """Each file's place in the tree and its candidate passages. Nothing later needs the text."""

    def has_cue(passage: Column) -> Column:
        return reduce(or_, (passage.contains(cue) for cue in cues))

    path = F.col("path").cast("string")
    steps = F.filter(F.split(path, "/"), lambda step: ~step.isin("", "."))
    located = files.select(
        doc_id(),
        path.alias("path"),
        steps.alias("steps"),
        F.lower(text()).alias("text"),
    ).select(
        "*",
        F.monotonically_increasing_id().alias("serial"),
        F.expr(
            "array_join(slice(steps, 1, greatest(size(steps) - 1, 0)), '/') AS directory"
        ),
        F.coalesce(
            F.try_element_at("steps", F.lit(-1)).rlike(_LICENSE_FILE_PATTERN),
            F.lit(False),
        ).alias("is_license_file"),
        F.when(
            has_cue(F.col("text")),
            F.filter(F.split("text", _PARAGRAPH_END_PATTERN), has_cue),
        ).alias("paragraphs"),
    )
    sentences = F.flatten(
        F.transform(
            "paragraphs",
            lambda part: F.filter(F.split(part, _SENTENCE_END_PATTERN), has_cue),
        )
    )
    wholes = F.array_compact(
        F.array(
            F.array_join("paragraphs", "\n"),
            F.when(F.col("is_license_file"), F.col("text")),
        )
    )
    passages = F.array_distinct(F.concat(sentences, "paragraphs", wholes)).alias(
        "passages"
    )
    return located.select(
        "serial", "doc_id", "path", "directory", "is_license_file", passages
    )


def _passage_key() -> Column:
    return F.unhex(F.sha2("passage", 256)).alias("passage_key")


def _extract_terms(passages: DataFrame) -> DataFrame:
    """In place of ``passage``, one row per word and pair of words in it as ``term``, and their number, ``n_terms``."""
    plain = F.regexp_replace(
        F.replace(F.lower("passage"), F.lit("licenc"), F.lit("licens")),
        r"(?<=\d)\.0\b",
        "",
    )
    others = passages.drop("passage").columns
    pairs = "array_compact(transform(words, (word, place) -> concat(word, ' ', get(words, place + 1))))"
    return (
        passages.withColumn(
            "words", F.regexp_extract_all(plain, F.lit(r"\p{L}+|\d+(?:\.\d+)?"), 0)
        )
        .selectExpr(
            *others,
            "2 * size(words) - 1 AS n_terms",
            f"concat(words, {pairs}) AS terms",
        )
        .select(*others, "n_terms", F.explode_outer("terms").alias("term"))
    )


def _match_templates(
    passages: DataFrame, templates: Sequence[tuple[str, str]], min_similarity: float
) -> DataFrame:
    """For each passage with a near template: its ``license``, the cosine, and the dot product as ``evidence``.

    A term's weight is its count times its smoothed inverse frequency among the licences, so a file's result does
    not depend on the files scanned with it. Each occurrence of a term that no template has weighs the most.
    """
    licenses = len({name for name, _ in templates})
    columns = {"template": "int", "license": "string", "passage": "string"}
    wordings = create_report_df(
        passages.sparkSession,
        columns,
        [(number, *pair) for number, pair in enumerate(templates)],
    )
    idf = f"1 + ln({licenses + 1} / (1 + size(collect_set(license) OVER (PARTITION BY term))))"
    # The postings are as large as the list of templates, which the caller holds in memory.
    postings = materialize(
        _extract_terms(wordings)
        .groupBy("template", "license", "term")
        .count()
        .selectExpr("*", f"{idf} AS idf")
        .selectExpr(
            "*",
            "count * idf / sqrt(sum(pow(count * idf, 2)) OVER (PARTITION BY template)) AS unit",
        )
    )

    passage = "OVER (PARTITION BY passage_key)"
    unknown = f"(n_terms - sum(count) {passage}) * {(1 + log(licenses + 1)) ** 2}D"
    vectors = (
        _extract_terms(passages.select(_passage_key(), "passage"))
        .join(F.broadcast(postings.select("term", "idf").distinct()), "term")
        .groupBy("passage_key", "n_terms", "term", "idf")
        .count()
        .selectExpr("*", "count * idf AS weight")
        .selectExpr(
            "passage_key",
            "term",
            "weight",
            f"sqrt(sum(weight * weight) {passage} + {unknown}) AS norm",
        )
    )
    # Rounding hides the order of additions, so equal matches tie.
    return (
        vectors.join(
            F.broadcast(postings.select("term", "template", "license", "unit")), "term"
        )
        .groupBy("passage_key", "template", "license")
        .agg(
            F.expr("round(sum(weight * unit / norm), 6) AS similarity"),
            F.expr("round(sum(weight * unit), 6) AS evidence"),
        )
        .where(F.col("similarity") >= min_similarity)
        .groupBy("passage_key")
        .agg(F.expr("max(struct(similarity, license, evidence)) AS best"))
        .select("passage_key", "best.*")
    )


def _resolve_directory_licenses(files: DataFrame) -> DataFrame:
    """For each directory at or below a licence file, the nearest such ``ancestor`` and what is ``inherited``."""
    declared = (
        files.where("is_license_file")
        .groupBy(F.col("directory").alias("ancestor"))
        .agg(
            F.sort_array(
                F.collect_set(F.coalesce("own_license", F.lit(UNKNOWN_LICENSE)))
            ).alias("names")
        )
        .selectExpr("ancestor", "array_join(names, ' AND ') AS inherited")
    )
    ancestors = "transform(sequence(0, size(steps)), depth -> array_join(slice(steps, 1, depth), '/'))"
    lineage = materialize(
        files.select("directory")
        .dropna()
        .distinct()
        .selectExpr("directory", "split(directory, '/') AS steps")
        .selectExpr("directory", f"explode({ancestors}) AS ancestor")
    )
    return (
        salted_lookup_join(lineage, declared, "ancestor", spread_by="directory")
        .where("inherited IS NOT NULL")
        .groupBy("directory")
        .agg(
            F.expr(
                "max(struct(length(ancestor) AS depth, ancestor, inherited)) AS nearest"
            )
        )
        .select("directory", "nearest.ancestor", "nearest.inherited")
    )
