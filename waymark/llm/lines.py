"""Boilerplate removal based on per-site line frequency. Uses only DataFrame functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waymark.llm.frames import (
    WORD,
    wrap_in_struct,
    broadcast_if_small,
    freeing_shuffles,
    salted_join,
)
from waymark.operators.lookups import aggregate_per_key
from waymark.runtime import drop_materialized, materialize, materialize_with_metrics

# Minimum size ratio and bigram containment for a text to count as a revision of its reference text ("model").
_REVISION_SIZE, _REVISION_PAIRS = 0.8, 0.6
# Keep a line, wherever else it occurs, if at least this fraction of the pages containing it are revisions.
_REVISION_SHARE = 0.9


def extract_host(url: Column | str) -> Column:
    """Return the lower-case host of a URL, or null if it has none."""
    return F.lower(F.try_parse_url(url, F.lit("HOST")))


def _line_key(line: Column) -> Column:
    """Return the hash of the trimmed line, or null if the line is blank."""
    trimmed = F.btrim(line, F.lit(" \t\r"))
    return F.when(trimmed != "", F.xxhash64(trimmed))


def _line_keys(text: Column | str) -> Column:
    return F.transform(F.split(text, "\n"), _line_key)


def _bigram_hashes(text: Column | str) -> Column:
    """Return the distinct hashes of word bigrams within lines. The last word of each line is also hashed alone."""

    def hash_bigrams(words: Column) -> Column:
        return F.transform(
            words, lambda word, index: F.xxhash64(word, F.get(words, index + 1))
        )

    words_by_line = F.transform(
        F.split(text, "\n"), lambda line: F.regexp_extract_all(line, F.lit(WORD), 0)
    )
    return F.array_distinct(F.flatten(F.transform(words_by_line, hash_bigrams)))


def _materialize_lookup(lookup: DataFrame) -> DataFrame:
    """Materialize a narrow lookup table of numeric columns and broadcast it if it is small enough."""
    materialized, metrics = materialize_with_metrics(lookup, n_rows=F.count("*"))
    return broadcast_if_small(
        materialized, 24 * len(lookup.columns) * metrics["n_rows"]
    )


def _find_revisions(texts: DataFrame, matches: DataFrame) -> DataFrame:
    """Return (site, digest, model) for texts whose infrequent lines are edits of their reference text.

    Editing a word changes only two bigrams in its line, whereas original content shares few with the reference.
    """
    frequent_lines = aggregate_per_key(
        matches, ["site", "digest"], F.collect_set("line").alias("frequent")
    )
    is_similar_size = (
        F.least("size", "model_size") / F.greatest("size", "model_size")
        >= _REVISION_SIZE
    )
    pairs = matches.filter(is_similar_size).select("site", "digest", "model").distinct()
    pairs = materialize(pairs.join(frequent_lines, ["site", "digest"]))

    candidate_digests = _materialize_lookup(pairs.select("digest").distinct())
    unique_texts = materialize(
        texts.join(candidate_digests, "digest", "left_semi")
        .select("digest", "text")
        .distinct()
    )
    references = unique_texts.join(
        pairs.select(F.col("model").alias("digest")).distinct(), "digest"
    )
    references = materialize(
        references.select(
            F.col("digest").alias("model"), _bigram_hashes("text").alias("known")
        )
    )
    rare_lines = F.filter(
        F.split("text", "\n"),
        lambda line: ~F.array_contains("frequent", _line_key(line)),
    )
    candidates = (
        pairs.join(unique_texts, "digest")
        .withColumn("own", _bigram_hashes(F.array_join(rare_lines, "\n")))
        .drop("text")
    )
    joined = salted_join(candidates, references, "model", "digest", keys=pairs)
    is_edit = F.size(F.array_intersect("own", "known")) >= _REVISION_PAIRS * F.size(
        "own"
    )
    revisions = _materialize_lookup(
        joined.filter(is_edit).select(
            "site", "digest", "model", F.lit(True).alias("is_revision")
        )
    )
    drop_materialized(pairs, unique_texts, references)
    return revisions


def _flag_revisions(texts: DataFrame, matches: DataFrame) -> DataFrame:
    """Set ``is_revision`` on each frequent-line match whose text revises the most duplicated text with that line."""
    reference = F.min(
        F.struct(
            -F.col("copies"),
            F.col("digest").alias("model"),
            F.col("size").alias("model_size"),
        )
    )
    references = matches.groupBy("site", "line").agg(reference.alias("choice"))
    matches = matches.join(
        _materialize_lookup(
            references.select("site", "line", "choice.model", "choice.model_size")
        ),
        ["site", "line"],
    )
    matches = materialize(matches)
    return matches.join(
        _find_revisions(texts, matches), ["site", "digest", "model"], "left"
    )


@freeing_shuffles()
def _find_boilerplate_lines(
    pages: DataFrame, max_ratio: float, min_pages: int, spare_revisions: bool
) -> DataFrame:
    """Return the (site, line) keys to drop. All counts are pre-aggregated to avoid skew from hot sites or lines."""
    digest = F.conv(F.substring(F.md5("text"), 1, 15), 16, 10).cast("long")
    texts = pages.select(
        "site", digest.alias("digest"), F.octet_length("text").alias("size"), "text"
    )
    with_lines = texts.withColumn("lines", F.array_distinct(_line_keys("text")))
    unique_pages = materialize(
        with_lines.groupBy("site", "digest", "size", "lines").agg(
            F.count("*").alias("copies")
        )
    )
    site_totals = _materialize_lookup(
        unique_pages.groupBy("site").agg(F.count("*").alias("site_pages"))
    )

    def filter_frequent(counts: DataFrame) -> DataFrame:
        candidates = counts.filter(F.col("pages") >= min_pages).join(
            site_totals, "site"
        )
        return _materialize_lookup(
            candidates.filter(F.col("pages") / F.col("site_pages") > max_ratio).select(
                "site", "line"
            )
        )

    lines = unique_pages.withColumn("line", F.explode("lines")).drop("lines")
    boilerplate = filter_frequent(
        lines.groupBy("site", "line").agg(F.count("line").alias("pages"))
    )
    if spare_revisions:
        flagged = _flag_revisions(texts, lines.join(boilerplate, ["site", "line"]))
        n_revisions = F.count("is_revision")
        counts = flagged.groupBy("site", "line").agg(
            (F.count("*") - n_revisions + 1).alias("pages"),
            (n_revisions / F.count("*")).alias("share"),
        )
        boilerplate = filter_frequent(counts.filter(F.col("share") < _REVISION_SHARE))
    drop_materialized(unique_pages)
    return boilerplate


def drop_boilerplate(
    docs: DataFrame,
    site: Column | str = "source",
    text_col: str = "text",
    max_ratio: float = 0.01,
    min_pages: int = 5,
    count_col: str | None = None,
    drop_emptied: bool = False,
    spare_revisions: bool = False,
) -> DataFrame:
    """Remove from each document the lines that occur on more than ``max_ratio`` of its site's pages.

    A line must also occur on at least ``min_pages`` pages, so that small sites do not lose all their content.
    ``site`` is a column name or an expression such as ``extract_host("url")``. If given, ``count_col`` holds the
    number of dropped lines. Other columns pass through, regardless of their names.

    Exact duplicates within a site count as one page, but every distinct text counts separately, so a frequently
    revised text looks like a template. Set ``spare_revisions`` to preserve its lines ahead of near-duplicate
    detection: pages then count as one if their other lines are edits of the most duplicated text containing the
    line. A page with original content always counts separately, however short that content is.

    Text is split on line feeds and lines are trimmed for comparison. Blank lines are kept. A line counts once
    per page. Rows with a null site are grouped as one site. Null and empty texts are unchanged and count as one
    page each. A page containing only boilerplate becomes blank, or is dropped if ``drop_emptied`` is set. Lines
    and texts are counted by hash. Empty input yields empty output.
    """
    pages = wrap_in_struct(docs, site=F.xxhash64(site), text=F.col(text_col))
    # Include all hashable columns in the join key so that duplicate texts still spread across partitions.
    key_cols = [
        pages.row[name]
        for name, dtype in docs.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    pages = pages.withColumn(
        "page",
        F.struct("site", F.xxhash64(*key_cols), F.crc32(F.col("text").cast("binary"))),
    )

    lines = pages.select(
        "page", "site", F.posexplode_outer(_line_keys("text")).alias("position", "line")
    )
    matches = lines.join(
        _find_boilerplate_lines(pages, max_ratio, min_pages, spare_revisions),
        ["site", "line"],
    )
    drop_positions = aggregate_per_key(
        matches, ["page"], F.collect_set("position").alias("dropped")
    )

    joined = pages.select("row", "page").join(drop_positions, "page", "left")
    joined = joined.withColumn("lines", F.split(joined.row[text_col], "\n"))
    keep_positions = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "dropped"
    )
    cleaned_text = F.array_join(
        F.transform(keep_positions, lambda position: F.get("lines", position)), "\n"
    )
    if drop_emptied:
        joined = joined.filter(F.col("dropped").isNull() | cleaned_text.rlike(WORD))
    row = joined.row.withField(
        f"`{text_col}`", F.coalesce(cleaned_text, joined.row[text_col])
    )
    if count_col:
        row = row.withField(
            f"`{count_col}`", F.coalesce(F.array_size("dropped"), F.lit(0)).cast("long")
        )
    return joined.select(row.alias("row")).select("row.*")
