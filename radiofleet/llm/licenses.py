"""License detection: match notices to templates by TF-IDF cosine and propagate licenses down the directory tree."""

import math
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from radiofleet.llm.columns import document_key, indices, bind_once
from radiofleet.llm.license_templates import ALL_RIGHTS_RESERVED, builtin_templates
from radiofleet.sources.scratch import materialize, materialize_outcome

LICENSE_FILE_PATTERN = (
    r"(?i)(^|/)((apache|bsd|mit)[-_])?((un)?licen[cs]e|copying)([-_]([\w+-]|\.\d)*+)?"
    r"(\.(lesser|lib|apache|bsd|mit|gpl))?(\.(txt|md|rst))?$"
)
# Prefilter: text is compared with the templates only if it contains one of these keywords, ignoring case.
KEYWORD_PATTERN = (
    r"licen[cs]|copyright|rights reserved|permission|redistribut|proprietary"
    r"|public domain|creative commons|cc[ -]by|cc0|gpl"
    r"|commercial|(?:use|purposes)\W{1,9}only|not\W{1,9}evil|advertising\W{1,9}materials|commons clause"
)
# Patterns for generic license or proprietary declarations, and for references to a license file.
DECLARATION_PATTERN = (
    r"(?is)\b(?:licen[cs]ed|released|distributed|governed|subject)\W{1,9}(?:under|by|to)\b.{0,80}?(?:licen[cs]e|gpl)"
    r"|\blicen[cs]ed\W{1,9}under\b|proprietary\W{1,9}and\W{1,9}confidential|confidential\W{1,9}and\W{1,9}proprietary"
)
FILE_REFERENCE_PATTERN = r"(?s)\b(?i:licen[cs]e|copying)(?:\.\w{2,3})?\W{1,9}file\b|\b(?i:see|file)\b.{0,40}?\b(?:LICEN[CS]E|COPYING)\b"
# Usage restrictions. Matched separately because one such sentence barely changes a license's cosine similarity.
RESTRICTION_PATTERN = (
    r"(?i)\b(?:commons clause|good not evil|advertising materials mentioning|attribution non-?commercial"
    r"|(?:non-?commercial|academic|educational|evaluation|personal|research) (?:use|purposes) only"
    r"|(?:only|solely) for non-?commercial (?:use|purposes)"
    r"|(?:not (?:be )?(?:used )?(?:for|in) (?:any )?|no )commercial (?:use|purpose|product|application)s?"
    r"|commercial use (?:\w+ ){0,5}(?:forbidden|prohibited|not allowed|not permitted|requires))\b"
).replace(" ", r"\W{1,9}")
UNKNOWN = "unknown"

_COMMENT_BLOCK_PATTERN = r"(?m)(?:^[ \t]*+(?:#|//|/\*|\*|--|;|%).*+\R?)++"
_COMMENT_DELIMITERS = (
    ('"""', '"""'),
    ("'''", "'''"),
    (r"/\*", r"\*/"),
    ("<!--", "-->"),
)
# Each comment style is matched separately, so an unmatched opening delimiter cannot hide a block of another style.
# An unclosed block extends to the end of the text, which keeps matching linear.
_BLOCK_PATTERNS = (
    _COMMENT_BLOCK_PATTERN,
    *(rf"(?s){opening}.*?(?:{closing}|\z)" for opening, closing in _COMMENT_DELIMITERS),
)
_BLANK_LINE_PATTERN = r"\n\s*\n"
_SPDX_TAG_PATTERN = r"SPDX-License-Identifier:[ \t]*+[\w(][\w.+() -]*+"
# In a license file, a versioned title or a sufficiently long paragraph counts as a statement of license terms.
_LICENSE_TERMS_PATTERN = (
    r"(?is)licen[cs]e\b.{0,40}?(?:\bv(?:ersion)?\W*+\d|\d\.\d)|\A\s*+(?:\S++\s++){25}"
)
_VERSION_PATTERN = r"\d+(?:\.\d+)?"
_MAX_PARAGRAPH_INDEX = 2**31 - 1
# Minimum similarity for matching a whole license file. Below this, the file may only be quoting the template.
_FULL_MATCH_SIMILARITY = 0.9

# Notice types, in ascending order of precedence.
_RESERVATION, _DECLARED, _POINTING, _RECOGNISED, _UNKNOWN_TAG = range(5)


def _extract_terms(text: Column) -> Column:
    """Tokenize text into words and version numbers (without a trailing ``.0``), and return unigrams and bigrams."""
    normalized = F.regexp_replace(
        F.replace(F.lower(text), F.lit("licenc"), F.lit("licens")), r"(?<=\d)\.0\b", ""
    )
    return bind_once(
        F.regexp_extract_all(normalized, F.lit(rf"\p{{L}}+|{_VERSION_PATTERN}"), 0),
        lambda words: F.concat(
            words,
            F.transform(
                indices(F.size(words) - 1),
                lambda i: F.concat_ws(" ", words[i], words[i + 1]),
            ),
        ),
    )


def _term_frequencies(texts: DataFrame, *key_cols: str) -> DataFrame:
    terms = texts.select(
        *key_cols, F.explode(_extract_terms(F.col("text"))).alias("term")
    )
    return terms.groupBy(*key_cols, "term").agg((1 + F.log(F.count("*"))).alias("tf"))


def _build_template_index(templates: DataFrame) -> tuple[DataFrame, float]:
    """Return an inverted index of the templates (``term``, ``idf``, ``postings``) and the IDF for unseen terms.

    A posting holds the term's weight in a template's unit vector and flags whether the term is the template's
    version, taken to be the first number in its text.
    """
    version = F.get(
        F.filter(
            _extract_terms(F.col("text")),
            lambda term: term.rlike(rf"\A{_VERSION_PATTERN}\z"),
        ),
        0,
    )
    distinct_templates = templates.select("license", "text").dropna().distinct()
    keyed_templates = distinct_templates.withColumns(
        {"template": F.xxhash64("license", "text"), "version": version}
    )
    max_idf = 1 + math.log(1 + distinct_templates.count())
    weight = F.col("tf") * F.col("idf")
    template = F.struct(
        "template",
        "license",
        "length",
        F.col("version").isNotNull().alias("has_version"),
    )
    is_version = F.col("term").eqNullSafe(F.col("version")).alias("is_version")
    posting = F.struct(
        template.alias("template"),
        (weight / F.col("length")).alias("unit_weight"),
        is_version,
    )
    index = (
        _term_frequencies(keyed_templates, "template", "license", "version")
        .withColumn(
            "idf", max_idf - F.log(1 + F.count("*").over(Window.partitionBy("term")))
        )
        .withColumn(
            "length", F.sqrt(F.sum(weight**2).over(Window.partitionBy("template")))
        )
        .groupBy("term", "idf")
        .agg(F.collect_list(posting).alias("postings"))
    )
    return materialize(index), max_idf


def _match_templates(
    passages: DataFrame, templates: DataFrame, min_similarity: float, min_margin: float
) -> DataFrame:
    """Return the ``match`` for each ``passage`` whose best license meets ``min_similarity`` and ``min_margin``.

    Vectors are sparse, so passages and templates are joined on shared terms only. Out-of-vocabulary terms indicate a
    different license, so they get the maximum IDF. ``evidence`` is the similarity scaled by the template's L2 norm.
    """
    index, max_idf = _build_template_index(templates)
    weight = F.col("tf") * F.coalesce("idf", F.lit(max_idf))
    terms = materialize(_term_frequencies(passages, "passage"))
    norm_aggs = F.sum(weight**2).alias("square"), F.sum(
        F.when(F.col("idf").isNotNull(), weight**2)
    ).alias("known")
    # The ratio of a passage's in-vocabulary norm to its full norm bounds the cosine, which prunes most ordinary prose.
    squared_norms = (
        terms.join(index.drop("postings"), "term", "left")
        .groupBy("passage")
        .agg(*norm_aggs)
    )
    candidates = materialize(
        squared_norms.filter(
            F.col("known") >= min_similarity**2 * F.col("square") - 1e-6
        )
    )

    similarity = F.round(
        F.sum(weight * F.col("unit_weight") / F.sqrt("square")), 6
    ).alias("similarity")
    evidence = F.round(F.col("similarity") * F.col("template.length"), 6).alias(
        "evidence"
    )
    ranked = F.sort_array(F.collect_list("closest"), asc=False).alias("ranked")
    best = F.col("ranked")[0]
    runner_up = F.coalesce(F.get("ranked", 1)["similarity"], F.lit(0.0))
    match = F.struct(
        *(best[name].alias(name) for name in ("evidence", "license", "similarity"))
    )
    return (
        terms.join(candidates, "passage")
        .join(index, "term")
        .select("*", F.inline("postings"))
        .groupBy("passage", "template")
        .agg(similarity, F.bool_or("is_version").alias("names_version"))
        .filter("names_version OR NOT template.has_version")
        .groupBy("passage", "template.license")
        .agg(
            F.max(F.struct("similarity", evidence, "template.license")).alias("closest")
        )
        .groupBy("passage")
        .agg(ranked)
        .filter(
            best["similarity"]
            >= F.greatest(F.lit(min_similarity), runner_up + min_margin)
        )
        .select("passage", match.alias("match"))
    )


def _notice_struct(text: Column, first: Column, last: Column) -> Column:
    return F.struct(text.alias("text"), first.alias("first"), last.alias("last"))


def _extract_paragraph_notices(paragraphs: Column, keyword_pattern: str) -> Column:
    """Extract paragraphs with a keyword, their lines, and consecutive runs of them (e.g. one license's clauses)."""

    def build_notices(has_keyword: Column) -> Column:
        positions = F.filter(indices(F.size(has_keyword)), lambda i: has_keyword[i])
        starts, ends = (
            F.filter(
                positions, lambda i: ~F.get(has_keyword, i + step).eqNullSafe(True)
            )
            for step in (-1, 1)
        )

        def merge_paragraphs(i: Column, j: Column) -> Column:
            return _notice_struct(
                F.array_join(F.slice(paragraphs, i + 1, j - i + 1), "\n\n"), i, j
            )

        def expand_paragraph(i: Column) -> Column:
            texts = F.array_append(F.split(paragraphs[i], "\n"), paragraphs[i])
            return F.transform(texts, lambda text: _notice_struct(text, i, i))

        return F.concat(
            F.zip_with(starts, ends, merge_paragraphs),
            F.flatten(F.transform(positions, expand_paragraph)),
        )

    return bind_once(
        F.transform(paragraphs, lambda paragraph: paragraph.rlike(keyword_pattern)),
        build_notices,
    )


def _extract_notices(
    text: Column, is_license_file: Column, keyword_pattern: str
) -> Column:
    """Extract the SPDX tags, lines, paragraphs, paragraph runs, comments and docstrings that contain a keyword.

    For license files, the full text is used instead of comment blocks. A notice's ``first`` and ``last`` paragraph
    indices only matter in license files.
    """
    # The inline flag avoids creating a lowercased copy of the text.
    keyword_pattern = f"(?i){keyword_pattern}"
    blocks = F.concat(
        *(
            F.regexp_extract_all(text, F.lit(pattern), 0)
            for pattern in (*_BLOCK_PATTERNS, _SPDX_TAG_PATTERN)
        )
    )
    file_level_texts = F.when(is_license_file, F.array(text)).otherwise(blocks)
    notices = F.concat(
        bind_once(
            F.split(text, _BLANK_LINE_PATTERN),
            lambda paragraphs: _extract_paragraph_notices(paragraphs, keyword_pattern),
        ),
        F.transform(
            file_level_texts,
            lambda passage: _notice_struct(
                passage, F.lit(0), F.lit(_MAX_PARAGRAPH_INDEX)
            ),
        ),
    )
    return F.when(
        text.rlike(keyword_pattern),
        F.filter(notices, lambda notice: notice["text"].rlike(keyword_pattern)),
    )


def _unknown_match() -> Column:
    return F.expr(
        f"struct(0D AS evidence, '{UNKNOWN}' AS license, double(NULL) AS similarity)"
    )


def _select_primary_findings(findings: DataFrame) -> DataFrame:
    """Return the ``best`` finding from each ``document``'s first statement of license terms, plus ``has_rider``.

    ``has_rider`` flags a usage restriction. A license file may append third-party licenses; restrictions from the
    first of those onward are attributed to the third parties and ignored.
    """
    doc_window = Window.partitionBy("document")
    first = F.col("first")
    strength = F.col("best.strength")
    is_third_party = (strength == _RECOGNISED) & F.expr(
        "first > lead AND best.match.license != own.match.license"
    )
    return (
        findings.withColumn(
            "lead",
            F.min(F.when(strength > _RESERVATION, F.col("last"))).over(doc_window),
        )
        .withColumn(
            "own",
            F.expr("max(IF(lead IS NULL OR first <= lead, best, NULL))").over(
                doc_window
            ),
        )
        .withColumn("appendix", F.min(F.when(is_third_party, first)).over(doc_window))
        .filter("appendix IS NULL OR last < appendix")
        .groupBy("document")
        .agg(F.max("own").alias("best"), F.bool_or("has_rider").alias("has_rider"))
    )


def _detect_declared_licenses(notices: DataFrame, templates: DataFrame) -> DataFrame:
    """Resolve each ``document``'s notices to at most one ``match``. Each input notice has a nullable ``match``."""
    text = F.col("text")
    match = F.col("match")
    in_license_file = F.col("is_license_file")
    is_tag = text.rlike(rf"\A{_SPDX_TAG_PATTERN}\z")
    is_reserved = match["license"] == ALL_RIGHTS_RESERVED
    is_whole_file = in_license_file & (F.col("last") == _MAX_PARAGRAPH_INDEX)
    # SPDX identifiers that differ by one letter are different licenses, so text with a tag requires an exact match.
    threshold = (
        F.when(text.contains("SPDX-License-Identifier"), 1)
        .when(is_whole_file, _FULL_MATCH_SIMILARITY)
        .otherwise(0)
    )
    is_declaration = is_tag | F.when(
        in_license_file, text.rlike(_LICENSE_TERMS_PATTERN)
    ).otherwise(text.rlike(DECLARATION_PATTERN))
    is_recognized = (
        match.isNotNull() & (match["similarity"] >= threshold) & ~is_reserved
    )
    strength = (
        F.when(is_tag & ~is_recognized, _UNKNOWN_TAG)
        .when(is_recognized, _RECOGNISED)
        .when(~in_license_file & text.rlike(FILE_REFERENCE_PATTERN), _POINTING)
        .when(is_declaration, _DECLARED)
        .when(is_reserved, _RESERVATION)
    )
    resolved_match = F.when(strength.isin(_RECOGNISED, _RESERVATION), match).otherwise(
        _unknown_match()
    )
    first, last = (
        F.when(in_license_file, F.col(name)).otherwise(0).alias(name)
        for name in ("first", "last")
    )
    finding = F.struct(strength.alias("strength"), resolved_match.alias("match"))
    findings = (
        notices.select(
            "document",
            first,
            last,
            finding.alias("best"),
            text.rlike(RESTRICTION_PATTERN).alias("has_rider"),
        )
        .filter("best.strength IS NOT NULL OR has_rider")
        .groupBy("document", "first", "last")
        .agg(F.max("best").alias("best"), F.bool_or("has_rider").alias("has_rider"))
    )
    restrictive_licenses = (
        templates.filter(text.rlike(RESTRICTION_PATTERN))
        .select(F.col("license").alias("restrictive"))
        .distinct()
    )
    return (
        _select_primary_findings(findings)
        .filter(F.col("has_rider") | (F.col("best.strength") != _POINTING))
        .join(
            restrictive_licenses,
            F.col("best.match.license") == F.col("restrictive"),
            "left",
        )
        .withColumn("overruled", F.expr("has_rider AND restrictive IS NULL"))
        .select(
            "document",
            F.when(F.col("overruled"), _unknown_match())
            .otherwise(F.col("best.match"))
            .alias("match"),
        )
    )


def _find_nearest_license_files(files: DataFrame) -> DataFrame:
    """Return the nearest license file in or above each ``folder`` as ``inherited``. Ties go to the shortest path."""
    folder_license = F.max_by(
        F.struct("match", "path"), F.struct(-F.length("path"), "path", "match")
    )
    license_files = files.filter("is_license_file AND match IS NOT NULL").groupBy(
        F.col("folder").alias("ancestor")
    )
    ancestor = F.col("folder").withField(
        "names", F.slice("folder.names", 1, F.col("depth"))
    )
    return (
        files.select("folder")
        .distinct()
        .withColumn("depth", F.explode(indices(F.array_size("folder.names") + 1)))
        .join(
            materialize(license_files.agg(folder_license.alias("grant"))),
            ancestor == F.col("ancestor"),
        )
        .groupBy("folder")
        .agg(F.max_by("grant", "depth").alias("inherited"))
    )


def scan_licenses(
    files: DataFrame,
    templates: DataFrame | None = None,
    min_similarity: float = 0.6,
    min_margin: float = 0.005,
    keyword_pattern: str = KEYWORD_PATTERN,
) -> DataFrame:
    """Detect the license of each file.

    Returns ``doc_id``, ``repo``, ``path``, ``license``, ``similarity``, ``origin`` and ``license_path`` per input row.

    ``files`` has ``doc_id``, ``repo``, ``path`` and ``text``; ``templates`` has ``license`` and ``text``. A notice
    matches the template with the highest cosine similarity, provided it contains that template's version (its first
    number) and no other license scores within ``min_margin``. If a file has several matches, the one covering the most
    template text is used; in a license file, only matches that start at its first statement of terms are considered.
    ``origin`` is then ``license_file`` or ``header``.

    An unmatched license file, SPDX tag or declaration yields the license ``unknown``, which is inherited like any
    other. A reference to the license file takes precedence over an unmatched declaration or a bare "All rights
    reserved". A ``RESTRICTION_PATTERN`` match such as "for non-commercial use only" also yields ``unknown``, unless the
    matched license's own templates contain a restriction, or it follows a different license appended to a license file.

    A file without its own license inherits from the nearest license file in or above its folder (``origin`` is
    ``inherited``, or ``none`` if there is no such file). ``license_path`` is the file the license came from. Texts are
    read once, only their notices are shuffled, and notices are deduplicated before scoring.

    - A null or empty text has no notices and can inherit, even if it is a license file. Long texts are not truncated.
    - A null ``repo`` is its own repository. A null ``path`` inherits nothing, and a null ``doc_id`` is passed through.
    - Licenses tied on similarity produce no match. Notices tied on evidence resolve to the last license by name, and
      among license files in one folder the shortest name is used. Duplicate rows are preserved.
    - Empty input gives an empty result, and with no templates no license is recognized. Other columns are ignored.
    """
    path, text = F.col("path"), F.col("text")
    is_license_file = F.coalesce(
        path.rlike(LICENSE_FILE_PATTERN) & text.rlike(r"\S"), F.lit(False)
    )
    dir_names = F.filter(
        F.split(F.regexp_replace(path, "[^/]*$", ""), "/"),
        lambda name: ~name.isin("", "."),
    )
    scanned = materialize(
        files.select(
            document_key("path"),
            F.struct("repo", dir_names.alias("names")).alias("folder"),
            path,
            is_license_file.alias("is_license_file"),
            _extract_notices(text, is_license_file, keyword_pattern).alias("notices"),
        )
    )
    notices = scanned.select(
        "document", "is_license_file", F.inline("notices")
    ).withColumn("passage", F.md5(text))
    templates = (
        builtin_templates(files.sparkSession) if templates is None else templates
    )
    passages = notices.select("passage", "text").distinct()
    match_passages = partial(
        _match_templates, passages, templates, min_similarity, min_margin
    )
    matches = materialize_outcome(files.sparkSession, match_passages)
    declared_licenses = materialize(
        _detect_declared_licenses(notices.join(matches, "passage", "left"), templates)
    )
    match = F.coalesce("match", F.when(F.col("is_license_file"), _unknown_match()))
    matched = materialize(
        scanned.drop("notices")
        .join(declared_licenses, "document", "left")
        .withColumn("match", match)
    )

    has_match = F.col("match").isNotNull()
    effective_license = F.when(has_match, F.struct("match", "path")).otherwise(
        F.col("inherited")
    )
    origin = (
        F.when(
            has_match,
            F.when(F.col("is_license_file"), "license_file").otherwise("header"),
        )
        .when(effective_license.isNotNull(), "inherited")
        .otherwise("none")
    )
    return matched.join(
        materialize(_find_nearest_license_files(matched)), "folder", "left"
    ).select(
        "document.doc_id",
        "folder.repo",
        path,
        effective_license["match"]["license"].alias("license"),
        effective_license["match"]["similarity"].alias("similarity"),
        origin.alias("origin"),
        effective_license["path"].alias("license_path"),
    )
