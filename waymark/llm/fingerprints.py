"""I-Match document fingerprints with randomised lexicons, using only built-in DataFrame functions.

Based on Chowdhury et al. (2002) and Kolcz, Chowdhury and Alspector (2004). Very common terms are uninformative
and very rare ones are often noise, so a signature hashes only the sorted, distinct terms within an inverse
document frequency (IDF) range. Changing a single one of these terms changes the signature, so additional
signatures hash random subsets of the lexicon. Smaller subsets tolerate larger edits.

Short or heavily duplicated texts may have no terms in the IDF range. To cover them, all terms outside the
range form a secondary lexicon, which is split into random subsets and hashed the same way.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waymark.llm.frames import broadcast_if_small, freeing_shuffles, text_or_empty
from waymark.operators.columns import with_pushdown_barrier
from waymark.runtime import materialize_with_metrics

# Fraction of the lexicon sampled for each signature; the first is standard I-Match.
LEXICON_FRACTIONS = tuple(0.83**step for step in range(32))
# The secondary lexicon is split into 2**SECONDARY_BITS subsets.
SECONDARY_BITS = 5


def _extract_terms(text: Column | str) -> Column:
    """Tokenize text into distinct lowercase alphanumeric terms."""
    return F.array_distinct(
        F.regexp_extract_all(F.lower(text_or_empty(text)), F.lit(r"[\p{L}\p{N}]+"), 0)
    )


@freeing_shuffles()
def idf_lexicon(
    docs: DataFrame, text_col: str = "text", min_idf: float = 3.0, max_idf: float = 7.0
) -> DataFrame:
    """Return a materialized table of each ``term`` with an IDF between ``min_idf`` and ``max_idf``, inclusive.

    IDF is ln(total rows / rows containing the term), counting duplicate rows and rows without text.
    Regardless of corpus size, the lexicon holds at most e^max_idf times the average number of terms per
    document. It is broadcast only if its measured size is small enough. Empty input yields an empty lexicon.
    """
    n_docs = docs.count()
    doc_frequencies = (
        docs.select(F.explode_outer(_extract_terms(text_col)).alias("term"))
        .groupBy("term")
        .count()
    )
    terms_in_range = doc_frequencies.filter(
        F.log(F.lit(n_docs) / F.col("count")).between(min_idf, max_idf)
    )
    lexicon, metrics = materialize_with_metrics(
        terms_in_range.select("term").dropna(), size=F.sum(F.octet_length("term") + 32)
    )
    return broadcast_if_small(lexicon, metrics["size"])


def _primary_subset(codes: Column, subset_id: int, fraction: float) -> Column:
    max_hash = round(fraction * (1 << 32)) - (1 << 31) - 1
    return F.filter(codes, lambda code: F.hash(code, F.lit(subset_id)) <= max_hash)


def _secondary_subset(codes: Column, subset_ids: Column, subset_id: Column) -> Column:
    """Slice one subset from the sorted codes. Subsets are contiguous because the high bits hold the subset id."""
    length = F.size(subset_ids) - F.size(F.array_remove(subset_ids, subset_id))
    return F.slice(
        codes,
        F.greatest(F.array_position(subset_ids, subset_id), F.lit(1)).cast("int"),
        length,
    )


def fingerprint(
    docs: DataFrame,
    lexicon: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    fractions: Sequence[float] = LEXICON_FRACTIONS,
) -> DataFrame:
    """Return (id, n_terms, signatures) per id, with its lexicon term count and one hash per term subset.

    There is one subset per entry in ``fractions``, followed by the secondary lexicon's subsets. A signature is
    null if the text has no terms in that subset. Texts are not truncated, and term order and frequency are
    ignored. Null text is treated as empty, so all its signatures are null. Rows with the same id, including null,
    are merged into one document with the union of their terms. Other columns are ignored. Empty input yields no rows.
    """
    terms = docs.select(
        F.col(id_col).alias("id"),
        F.explode_outer(_extract_terms(text_col)).alias("term"),
    )
    joined = terms.join(
        lexicon.select("term", F.lit(True).alias("in_band")), "term", "left"
    )
    # Encode each term as 31 bits of its hash. Terms in the IDF range get negative codes.
    term_hash = F.when(
        F.col("term").isNotNull(), F.shiftrightunsigned(F.hash("term"), 1)
    )
    code = F.when(F.col("in_band"), F.bitwise_not(term_hash)).otherwise(term_hash)
    doc_codes = joined.groupBy("id").agg(
        F.sort_array(F.collect_set(code)).alias("codes")
    )

    primary = F.filter("codes", lambda code: code < 0)
    secondary = F.filter("codes", lambda code: code >= 0)
    subset_ids = F.transform(
        secondary, lambda code: F.shiftright(code, 31 - SECONDARY_BITS)
    )
    split_codes = doc_codes.select(
        "id",
        primary.alias("primary"),
        secondary.alias("secondary"),
        subset_ids.alias("subsets"),
    )
    split_codes = with_pushdown_barrier(split_codes)
    code_subsets = F.concat(
        F.array(
            *(
                _primary_subset(split_codes.primary, subset_id, fraction)
                for subset_id, fraction in enumerate(fractions)
            )
        ),
        F.transform(
            F.sequence(F.lit(0), F.lit((1 << SECONDARY_BITS) - 1)),
            lambda subset_id: _secondary_subset(
                split_codes.secondary, split_codes.subsets, subset_id
            ),
        ),
    )
    signatures = F.transform(
        code_subsets,
        lambda codes, index: F.when(F.size(codes) > 0, F.xxhash64(index, codes)),
    )
    return split_codes.select("id", F.size("primary").cast("long"), signatures).toDF(
        id_col, "n_terms", "signatures"
    )


def signature_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching signatures, skipping positions where both are null, or 1 if all are null."""
    matches = F.zip_with(
        left, right, lambda a, b: F.when(a.isNotNull() | b.isNotNull(), a.eqNullSafe(b))
    )
    match_ratio = F.try_divide(
        F.size(F.filter(matches, lambda is_match: is_match)),
        F.size(F.array_compact(matches)),
    )
    return F.coalesce(match_ratio, F.lit(1.0))


def format_signatures(signatures: Column | str) -> Column:
    """Format signatures as colon-separated hex values, with an empty field for each null."""
    return F.lower(
        F.array_join(
            F.transform(signatures, lambda value: F.lpad(F.hex(value), 16, "0")),
            ":",
            "",
        )
    )
