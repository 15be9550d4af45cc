"""Detect each file's license from its own header, falling back to the nearest license file.

Headers and license files are matched against templates by the cosine similarity of sparse TF-IDF
vectors of word unigrams and bigrams. IDF is computed over the licenses rather than the corpus, so
it measures how well a term distinguishes licenses regardless of their popularity, and a file's
result does not depend on what else is scanned. Everything runs as DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tradehall.llm.corpus import deduplicate_by_id
from tradehall.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from tradehall.operators.joins import aggregate, with_columns, lookup
from tradehall.sources.scratch import scratch_table

UNRECOGNIZED = "NOASSERTION"

_LICENSE_FILE_PATTERN = (
    r"(?i)^(un)?(licen[sc]e|copying)([-_.](?!py$|js$|c$|h$|go$|rs$|java$).*)?$"
)
# A sentence containing any of these keywords is treated as part of a license header.
_LICENSE_KEYWORD_PATTERN = r"(?i)licen[sc]|copyright|rights|permission|redistribut|public domain|creative commons|gpl|cc[- 0]"
_SENTENCE_BREAK = r"\n|(?<=[.!?]) +(?=\p{Lu})"


def scan_licenses(
    files: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    min_similarity: float = 0.55,
) -> DataFrame:
    """Return the effective `license`, `origin`, `declared_by` file and `similarity` for each `doc_id`.

    `files` must have `doc_id`, `repository`, a slash-separated `path`, and `text`. The origin is
    `header` for a notice anywhere in the file itself, `license file` for a file such as LICENSE or
    COPYING, and `inherited` for the nearest license file in the same or an ancestor directory of the
    repository. A license file that matches no template is reported as `UNRECOGNIZED` and still
    overrides those in ancestor directories. If a file has no license, all columns except `doc_id`
    are null.

    A license grant takes precedence over "all rights reserved", and a longer match over a shorter
    one. Ties are broken by license name, then `doc_id`. A null repository is treated as unnamed, a
    null path as being in the root directory, and null or empty text as declaring no license. Long
    texts are not truncated. Duplicate rows are counted once, rows with a null `doc_id` are dropped,
    and extra columns are ignored. Empty input returns an empty result.
    """
    files = deduplicate_by_id(files).selectExpr(
        "doc_id",
        "text",
        "coalesce(repository, '') as repository",
        "filter(split(coalesce(path, ''), '/'), step -> step not in ('', '.')) as steps",
    )
    files = with_columns(
        files,
        directory="array_join(slice(steps, 1, greatest(size(steps) - 1, 0)), '/')",
        is_license_file=f"coalesce(try_element_at(steps, -1) rlike r'{_LICENSE_FILE_PATTERN}', false)",
    )
    files = _with_candidate_passages(files).select(
        "doc_id", "repository", "directory", "is_license_file", "passages"
    )
    files = scratch_table(files)

    passages = files.selectExpr("doc_id", "explode(passages) as wording")
    passages = with_columns(passages, passage="unhex(sha2(wording, 256))")
    distinct_passages = passages.select("passage", "wording").distinct()
    matches = _match_templates(distinct_passages, templates).where(
        f"similarity >= {min_similarity}"
    )
    matched_passages = lookup(
        passages,
        matches,
        "passage",
        "inner",
        match="struct(license, similarity, extent)",
    )
    file_claims = _select_best_claims(
        matched_passages.selectExpr("doc_id", "doc_id as declared_by", "match.*"),
        ["doc_id"],
    )

    unrecognized_claim = f"struct('{UNRECOGNIZED}' as license, doc_id as declared_by, 0D as similarity, 0D as extent)"
    files = files.drop("passages").join(file_claims, "doc_id", "left")
    files = scratch_table(
        with_columns(
            files,
            claim=f"coalesce(claim, if(is_license_file, {unrecognized_claim}, null))",
        )
    )
    files = lookup(
        files,
        _resolve_inherited_licenses(files),
        ["repository", "directory"],
        above="claim",
    )
    return with_columns(
        files,
        origin="""case when is_license_file then 'license file' when claim is not null then 'header'
                       when above is not null then 'inherited' end""",
        claim="coalesce(claim, above)",
    ).select(
        "doc_id", "claim.license", "origin", "claim.declared_by", "claim.similarity"
    )


def _with_candidate_passages(files: DataFrame) -> DataFrame:
    """Add a `passages` column of text spans that may declare a license.

    Candidates are each sentence containing a license keyword, both alone and with the next two
    sentences (to catch line-wrapped notices); all of those sentences combined, as the header; and
    the full text of a license file.
    """
    files = with_columns(
        files,
        sentences=f"if(text rlike r'{_LICENSE_KEYWORD_PATTERN}', split(text, r'{_SENTENCE_BREAK}'), array())",
    )
    files = with_columns(
        files,
        cued=f"array_compact(transform(sentences, (s, i) -> if(s rlike r'{_LICENSE_KEYWORD_PATTERN}', i, null)))",
    )
    files = with_columns(
        files,
        nearby="array_distinct(flatten(transform(cued, i -> sequence(i, i + 2))))",
    )
    return with_columns(
        files,
        passages="""array_remove(array_distinct(concat(
            transform(cued, i -> sentences[i]),
            transform(cued, i -> concat_ws(' ', sentences[i], get(sentences, i + 1), get(sentences, i + 2))),
            array(array_join(transform(nearby, i -> get(sentences, i)), ' ')),
            array(if(is_license_file, coalesce(text, ''), ''))
        )), '')""",
    )


def _term_frequencies(rows: DataFrame, *keys: str) -> DataFrame:
    """Compute the sublinear frequency `tf` of each unigram and bigram `term` in each row's `wording`."""
    normalized_expr = r"regexp_replace(replace(lower(wording), 'licenc', 'licens'), r'(?<=\d)\.0(?!\d)', '')"
    tokenized = with_columns(
        rows,
        words=rf"regexp_extract_all({normalized_expr}, r'\p{{L}}+|\d+(?:\.\d+)?', 0)",
    )
    bigrams_expr = "transform(slice(words, 2, size(words)), (word, i) -> concat(words[i], ' ', word))"
    terms = tokenized.selectExpr(
        *keys, f"explode(concat(words, {bigrams_expr})) as term"
    )
    return aggregate(terms, [*keys, "term"], tf="1 + ln(count(*))")


def _match_templates(
    passages: DataFrame, templates: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return the `license` and cosine `similarity` of the best-matching template for each `passage`.

    `extent` measures how much of the passage matches, as the length of its projection onto the template.
    """
    template_rows = [
        (name, text) for name, variants in templates.items() for text in variants
    ]
    table = pa.table(
        [range(len(template_rows)), *map(list, zip(*template_rows))],
        ["template", "license", "wording"],
    )
    template_terms = _term_frequencies(
        passages.sparkSession.createDataFrame(table).coalesce(1), "template", "license"
    )

    def idf_expr(licenses_with_term: str) -> str:
        return f"1 + ln({len(templates) + 1} / (1 + {licenses_with_term}))"

    template_terms = with_columns(
        template_terms,
        idf=idf_expr("size(collect_set(license) over (partition by term))"),
    )
    template_terms = with_columns(
        template_terms,
        unit="tf * idf / sqrt(sum(pow(tf * idf, 2)) over (partition by template))",
    )
    # Safe to broadcast: there is one row per template term, regardless of the input size.
    postings = broadcast(
        aggregate(
            template_terms,
            ["term", "idf"],
            postings="collect_list(struct(template, license, unit))",
        )
    )

    terms = _term_frequencies(passages.repartition("passage"), "passage").join(
        postings, "term", "left"
    )
    terms = with_columns(terms, weight=f"tf * coalesce(idf, {idf_expr('0')})")
    terms = with_columns(
        terms, norm="sqrt(sum(weight * weight) over (partition by passage))"
    )
    similarities = aggregate(
        terms.selectExpr("passage", "weight", "norm", "inline(postings)"),
        ["passage", "template", "license"],
        similarity="round(sum(weight * unit / norm), 9)",
        extent="round(sum(weight * unit), 6)",
    )
    best_match_expr = (
        "min_by(struct(license, similarity, extent), struct(-similarity, license))"
    )
    return aggregate(similarities, "passage", best=best_match_expr).select(
        "passage", "best.*"
    )


def _select_best_claims(claims: DataFrame, keys: list[str]) -> DataFrame:
    """Return the top-ranked `claim` per key, as a struct of `license`, `declared_by`, `similarity` and `extent`."""
    sort_keys = f"license = '{UNRECOGNIZED}', license = '{ALL_RIGHTS_RESERVED}', -extent, license, declared_by"
    return aggregate(
        claims,
        keys,
        claim=f"min_by(struct(license, declared_by, similarity, extent), struct({sort_keys}))",
    )


def _resolve_inherited_licenses(files: DataFrame) -> DataFrame:
    """Return the `claim` of the nearest license file in or above each `directory` of each `repository`."""
    dir_keys = ["repository", "directory"]
    dir_claims = _select_best_claims(
        files.where("is_license_file").select(*dir_keys, "claim.*"), dir_keys
    )
    ancestors_expr = "transform(sequence(0, size(split(directory, '/'))), n -> substring_index(directory, '/', n))"
    ancestors = (
        files.select(*dir_keys)
        .distinct()
        .selectExpr(*dir_keys, f"explode(array_distinct({ancestors_expr})) as ancestor")
    )
    ancestor_claims = lookup(
        ancestors,
        dir_claims,
        {"repository": "repository", "ancestor": "directory"},
        "inner",
        claim="claim",
    )
    return aggregate(ancestor_claims, dir_keys, claim="max_by(claim, length(ancestor))")
